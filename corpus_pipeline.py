"""Build packed training sequences from raw documents, removing toxic texts, duplicates and repeated passages.

Every stage handles texts of any length without truncation, treats null text as empty, and returns no rows for empty
input. Extra columns, regardless of name, pass through every stage except the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.llm.near_duplicates import drop_near_duplicates
from authsift.llm.packing import pack_documents
from authsift.llm.queries import BYTE_BPE_FILE, build_toxicity_model
from authsift.llm.substrings import remove_repeated_passages
from authsift.llm.tables import load, stored
from authsift.llm.tokenizing import ByteBpe, tokenizer_file
from authsift.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the ``labels`` table in ``sf_dir``.

    A score equal to the threshold counts as toxic. Duplicate rows get the same result; rows with a null ID are scored too.
    """
    return drop_toxic(docs, build_toxicity_model(spark, docs, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest ID per group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages. Drop documents that lose all their words, but keep those that had none."""
    cleaned = remove_repeated_passages(docs).filter(
        "n_removed = 0 or n_removed < n_words"
    )
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated_row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk every document, assigning each chunk a position in a 1024-token sequence.

    Empty text yields only the end token. Duplicate rows are all packed, and equal-length chunks are interchangeable.
    """
    return pack_documents(docs, ByteBpe(tokenizer_file(BYTE_BPE_FILE)))


STAGES = [
    ("toxicity", without_toxic),
    ("near_dedup", without_copies),
    ("substring_dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Each stage writes Parquet that the next one reads."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
