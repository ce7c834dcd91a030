"""Queries that run each corpus operator with its production settings on a directory of tables."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.llm.batches import sanitize_text
from authsift.llm.clustering import cluster_vectors
from authsift.llm.fingerprints import fingerprint
from authsift.llm.html_extraction import extract_main_text
from authsift.llm.near_duplicates import near_duplicate_classes
from authsift.llm.packing import pack_documents
from authsift.llm.pseudo_likelihood import score_documents, train_masked_model
from authsift.llm.quality import assess_quality
from authsift.llm.substrings import remove_repeated_passages
from authsift.llm.subwords import PieceModel
from authsift.llm.suffix_array import remove_repeated_bytes
from authsift.llm.tables import load, stored
from authsift.llm.tokenizing import ByteBpe, tokenizer_file
from authsift.llm.top_k import quantize, top_k
from authsift.llm.toxicity import THRESHOLD, ToxicityModel, train_toxicity
from authsift.llm.vectors import MAX_LONG, to_integer_vectors
from authsift.llm.whitening import fit_whitening

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
EMBEDDING_DIMENSIONS = 64
WHITENING_OFFSET = 1_000_000

# Brute-force DuckDB SQL equivalent of ``nearest_neighbours``.
NEAREST_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed 1024-token training sequences."""
    packed = pack_documents(
        load(spark, data_dir, "documents"), ByteBpe(tokenizer_file(BYTE_BPE_FILE))
    )
    return packed.drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(load(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = load(spark, data_dir, "documents")
    score = build_toxicity_model(spark, docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", _is_held_out().alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = load(spark, data_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 100-byte substrings that occur earlier in the corpus."""
    return remove_repeated_bytes(load(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "bigint(size(removed)) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = stored(quantize(load(spark, data_dir, "embeddings")), "vectors")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word passages that are duplicated in the corpus."""
    normalized_text = F.trim(
        F.regexp_replace(sanitize_text(), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    cleaned = remove_repeated_passages(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "row.doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's threshold-scaled fingerprint."""
    return load(spark, data_dir, "documents").select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(load(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether decoding restores its text."""
    model = PieceModel(tokenizer_file(PIECE_MODEL_FILE))
    encoded = load(spark, data_dir, "documents").withColumn("ids", model.encode())
    is_lossless = (model.decode() == sanitize_text()).alias("round_trip")
    return encoded.select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), is_lossless
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's k-means cluster (k=16, 3 iterations), with the inertia and a centroid digest."""
    vectors = to_integer_vectors(load(spark, data_dir, "embeddings"))
    centroids, inertias, assignments = cluster_vectors(vectors, EMBEDDING_DIMENSIONS)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    return assignments.withColumns(
        {
            "cluster_inertia": _get_array_element(
                [min(total, MAX_LONG) for total in inertias], "bigint", F.col("cluster")
            ),
            "inertia": F.lit(min(sum(inertias), MAX_LONG)).cast("bigint"),
            "centroid_sha256": _get_array_element(digests, "string", F.col("cluster")),
        }
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 32 whitened principal components, one per row, with their explained variance."""
    vectors = stored(
        to_integer_vectors(
            load(spark, data_dir, "embeddings"), offset=WHITENING_OFFSET
        ),
        "vectors",
    )
    whitening = fit_whitening(vectors, fill=WHITENING_OFFSET)
    components = whitening.apply(vectors).select(
        "vec_id", "deviation", F.posexplode("whitened")
    )
    return components.select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitening.mean.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        _get_array_element(whitening.explained.tolist(), "double", F.col("pos")).alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors)).alias("identity_error"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, its posterior probability of being good, and whether it is kept."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    documents = assess_quality(load(spark, data_dir, "documents")).documents
    return documents.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def build_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity classifier on ``docs`` using the labels in ``data_dir``, excluding the 25% holdout set."""
    return train_toxicity(docs, load(spark, data_dir, "labels").filter(~_is_held_out()))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _get_array_element(values: list, value_type: str, index: Column) -> Column:
    return F.get(F.lit(values).cast(f"array<{value_type}>"), index)
