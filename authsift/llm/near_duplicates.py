"""Near-duplicate detection using Order MinHash candidates, verified by banded alignment.

Two texts are candidates if any of their sketches match, and share an edge if their word edit distance is small enough.
A class is a connected component. Large buckets never drop candidates, and no bucket is expanded into all its pairs:

1. Exact duplicates are collapsed into one node, keyed by content hash.
2. Each bucket member is aligned with the bucket's leader. This resolves a group of near duplicates in linear time.
3. Buckets that still contain multiple classes are partitioned into tiles of bounded size. Within a tile, members of
   different classes are prefiltered using exact lower bounds on the edit distance, computed from short signatures.
   Only those that pass are joined with their words and aligned.

Every join has a materialised table on one side, so adaptive query execution can split skewed keys on the other.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.alignment import within_edit_distance
from authsift.llm.arrays import binary_array, flat_bytes, list_array, owners
from authsift.llm.batches import batched_arrow_udf, sanitize_text
from authsift.llm.order_minhash import OrderMinHash, label_occurrences
from authsift.llm.tables import stored
from authsift.llm.words import Words
from authsift.operators.graphs import connected_components

NULL_ID_SENTINEL = np.iinfo(np.int64).max
# Scattered edits to 20% of the words leave two texts with only 20% of their shingles in common.
HASHER = OrderMinHash(samples=2, sketches=96)
# Approximate number of words per side of a tile. Each text counts as its word count plus MEMBER_WORDS of overhead.
TILE_WORDS = 1 << 19
MEMBER_WORDS = 256
SIGNATURE_BITS = 2048
PAIR_BATCH_SIZE = 512
SCREEN_BATCH_SIZE = 1 << 14


def near_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: OrderMinHash = HASHER,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return each input row's ``doc_id`` and ``class_id``, the smallest id in its near-duplicate class.

    Candidates match if their similarity, 1 - word edit distance / longer word count, is at least ``threshold``.
    Case and differences in ASCII whitespace are ignored. Null, empty and blank texts form one class. Duplicate rows
    share a class, and a class whose ids are all null has a null ``class_id``. Other columns are ignored, and empty
    input returns no rows. Each text is sketched and aligned within a single task, regardless of length.
    """
    hashed_docs = _with_content_hash(docs.select("doc_id", "text"))
    nodes = _find_duplicate_components(hashed_docs, threshold, hasher, tile_words)
    class_ids = stored(
        nodes.groupBy("component").agg(F.min("id").alias("class_id")), "class-names"
    )
    node_classes = stored(
        nodes.join(class_ids, "component").select("node", "class_id"), "classes"
    )
    return hashed_docs.join(node_classes, "node").select(
        "row.doc_id", F.nullif("class_id", F.lit(NULL_ID_SENTINEL)).alias("class_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    hasher: OrderMinHash = HASHER,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each of the ``near_duplicate_classes``, preserving all columns."""
    hashed_docs = _with_content_hash(docs)
    nodes = _find_duplicate_components(hashed_docs, threshold, hasher, tile_words)
    representatives = (
        nodes.groupBy("component")
        .agg(F.min(F.struct("id", "node")).alias("first"))
        .select("first.*")
    )
    return (
        hashed_docs.join(representatives, ["id", "node"], "semi")
        .dropDuplicates(["id", "node"])
        .select("row.*")
    )


def _with_content_hash(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias("id"),
        F.substring(F.unhex(F.sha2(sanitize_text(), 256)), 1, 16).alias("node"),
    )


def _find_duplicate_components(
    hashed_docs: DataFrame, threshold: float, hasher: OrderMinHash, tile_words: int
) -> DataFrame:
    """Return the ``node``, smallest ``id`` and ``component`` of each distinct text."""
    texts = hashed_docs.select(
        "id", "node", F.lower(sanitize_text("row.text")).alias("text")
    )
    sketch_udf = batched_arrow_udf(
        partial(_sketch_texts, hasher), "n_words bigint, sketches array<bigint>"
    )
    sketched = texts.select("id", "node", sketch_udf("text").alias("of")).select(
        "id", "node", "of.*"
    )
    nodes = stored(
        sketched.groupBy("node", "n_words", "sketches").agg(F.min("id").alias("id")),
        "sketches",
    )

    entries = nodes.select("node", "n_words", F.explode("sketches").alias("sketch"))
    # Use the shortest text as leader: when a bucket comes from a shared passage, it is the most similar to the rest.
    buckets = entries.groupBy("sketch").agg(
        F.min(F.struct("n_words", "node")).alias("leader"), F.count("*").alias("n")
    )
    members = stored(
        entries.join(stored(buckets.filter("n > 1").drop("n"), "buckets"), "sketch"),
        "members",
    )

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "id", "node", "sketches"
    )
    encode_udf = batched_arrow_udf(
        _words_and_signatures, "words binary, signature binary"
    )
    words = texts.join(candidates, ["id", "node"]).dropDuplicates(["id", "node"])
    words = stored(
        words.withColumn("of", encode_udf("text")).select("node", "sketches", "of.*"),
        "words",
    )

    followers = members.filter("node != leader.node")
    edges = stored(_links_to_leaders(followers, words, threshold), "links")
    follower_components = stored(
        _with_components(followers.drop("leader"), edges), "components"
    )
    edges = edges.union(
        stored(
            _links_in_tiles(follower_components, words, threshold, tile_words), "links"
        )
    )
    return stored(_with_components(nodes.select("node", "id"), edges), "components")


def _with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    joined = df.join(connected_components(edges), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _links_to_leaders(
    followers: DataFrame, words: DataFrame, threshold: float
) -> DataFrame:
    length_filtered = followers.filter(
        F.col("leader.n_words") >= F.floor(threshold * F.col("n_words"))
    )
    pairs = length_filtered.selectExpr("node as a", "leader.node as b").distinct()
    for side in "ab":
        pairs = pairs.join(
            words.selectExpr(f"node as {side}", f"words as {side}_words"), side
        )
    is_similar_udf = batched_arrow_udf(partial(_align_pairs, threshold), "boolean")
    return pairs.filter(is_similar_udf("a_words", "b_words")).select("a", "b")


def _links_in_tiles(
    followers: DataFrame, words: DataFrame, threshold: float, tile_words: int
) -> DataFrame:
    """Find edges between different classes in each bucket by comparing pairs of partitions (tiles).

    Partitions of the smaller classes come first, then those of the largest, which need no comparison with each other.
    """
    class_sizes = followers.groupBy("sketch", "component").agg(
        F.sum(F.col("n_words") + MEMBER_WORDS).alias("size")
    )
    buckets = class_sizes.groupBy("sketch").agg(
        F.max(F.struct("size", "component"))["component"].alias("largest"),
        F.ceil((F.sum("size") - F.max("size")) / tile_words).alias("small_parts"),
        F.ceil(F.max("size") / tile_words).alias("large_parts"),
    )
    members = followers.join(
        stored(buckets.filter("small_parts > 0"), "mixed-buckets"), "sketch"
    )
    earlier_sketches = F.expr(
        "slice(sketches, 1, int(array_position(sketches, sketch)) - 1) as earlier_sketches"
    )
    members = members.join(words.drop("words"), "node").selectExpr(
        "*",
        "if(component = largest, small_parts + pmod(hash(node), large_parts), pmod(hash(node), small_parts)) as part",
        "explode(sequence(0, small_parts + if(component = largest, 0, large_parts) - 1)) as other",
    )
    member_columns = ["sketch", "part", "other", "node", "component", "n_words"]
    tile_keys = ["sketch", F.least("part", "other"), F.greatest("part", "other")]
    schema = members.select(member_columns).schema
    by_tile = members.select(*member_columns, "signature", earlier_sketches).groupBy(
        *tile_keys
    )
    candidates = stored(
        by_tile.applyInArrow(
            lambda tile: _filter_candidate_members(threshold, tile), schema
        ),
        "hopeful-members",
    )
    candidates = candidates.join(words, "node").select(
        *member_columns, "signature", earlier_sketches, "words"
    )
    return candidates.groupBy(*tile_keys).applyInArrow(
        lambda tile: _link_tile(threshold, tile), "a binary, b binary"
    )


def _filter_candidate_members(threshold: float, tile: pa.Table) -> pa.Table:
    """Keep members with a candidate match in another class, ignoring pairs that share an earlier sketch."""
    has_candidate = np.zeros(len(tile), bool)
    for pairs in _deduplicate_pairs(
        tile, _candidate_pair_batches(tile, _encode_class_ids(tile), threshold)
    ):
        has_candidate[pairs] = True
    return tile.drop_columns(["signature", "earlier_sketches"]).filter(has_candidate)


def _link_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Return the edges of a spanning forest connecting the tile's classes that contain similar texts."""
    words, offsets = _flat_words(tile["words"].combine_chunks())
    class_ids, edges = _encode_class_ids(tile), []
    for pairs in _deduplicate_pairs(
        tile, _candidate_pair_batches(tile, class_ids, threshold)
    ):
        pairs = pairs[class_ids[pairs[:, 0]] != class_ids[pairs[:, 1]]]
        for a, b in pairs[_are_similar(words, offsets, *pairs.T, threshold)]:
            if class_ids[a] != class_ids[b]:
                edges.append((a, b))
                class_ids[class_ids == class_ids[b]] = class_ids[a]
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table([tile["node"].take(indices) for indices in endpoints], ["a", "b"])


def _encode_class_ids(tile: pa.Table) -> np.ndarray:
    return (
        tile["component"].combine_chunks().dictionary_encode().indices.to_numpy().copy()
    )


def _candidate_pair_batches(
    tile: pa.Table, class_ids: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs from different classes. The caller may merge ``class_ids`` between batches."""
    part, other_part, lengths = (
        tile[name].to_numpy() for name in ("part", "other", "n_words")
    )
    signatures = (
        flat_bytes(tile["signature"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(tile), -1)
    )
    # A bit set in only one signature implies a word missing from the other text, and therefore an edit.
    collisions = lengths - np.bitwise_count(signatures).sum(axis=1, dtype=np.int64)
    left_idx = np.flatnonzero(part <= other_part)
    right_idx = np.flatnonzero(part >= other_part)
    for block in np.array_split(
        left_idx, len(left_idx) * len(right_idx) // SCREEN_BATCH_SIZE + 1
    ):
        max_lengths = np.maximum.outer(lengths[block], lengths[right_idx])
        min_overlap = max_lengths - _max_edit_distance(max_lengths, threshold)
        is_eligible = (class_ids[block, None] != class_ids[right_idx]) & (
            (block[:, None] < right_idx) | (part[0] != other_part[0])
        )
        row, column = np.nonzero(
            is_eligible
            & (np.minimum.outer(lengths[block], lengths[right_idx]) >= min_overlap)
        )
        a, b = block[row], right_idx[column]
        shared_bits = np.bitwise_count(signatures[a] & signatures[b]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = (
            shared_bits + np.minimum(collisions[a], collisions[b])
            >= min_overlap[row, column]
        )
        yield a[is_candidate], b[is_candidate]


def _deduplicate_pairs(
    tile: pa.Table, pair_batches: Iterator[tuple[np.ndarray, np.ndarray]]
) -> Iterator[np.ndarray]:
    """Drop pairs that share an earlier sketch, so each is compared only under its first match, and rebatch the rest."""
    earlier_sketches = (
        tile["earlier_sketches"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)
    )
    pairs = np.empty((0, 2), np.int64)
    for a, b in pair_batches:
        pairs = np.vstack(
            (
                pairs,
                np.column_stack((a, b))[
                    (earlier_sketches[a] != earlier_sketches[b]).all(axis=1)
                ],
            )
        )
        while len(pairs) >= PAIR_BATCH_SIZE:
            yield pairs[:PAIR_BATCH_SIZE]
            pairs = pairs[PAIR_BATCH_SIZE:]
    if len(pairs):
        yield pairs


def _sketch_texts(hasher: OrderMinHash, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    sketches = hasher.sketch(words.hashes(), words.counts)
    sketch_lists = list_array(
        sketches.ravel(), np.arange(len(texts) + 1) * hasher.sketches
    )
    return pa.StructArray.from_arrays(
        [words.counts, sketch_lists], ["n_words", "sketches"]
    )


def _words_and_signatures(texts: pa.Array) -> pa.Array:
    """Encode each text as 32-bit word hashes and a bitmap signature in which each word occurrence sets one bit."""
    words = Words.of(texts)
    codes = words.hashes().astype(np.uint32)
    bits = np.zeros((len(texts), SIGNATURE_BITS), bool)
    bits[
        owners(words.counts),
        label_occurrences(codes.astype(np.uint64), words.counts) % SIGNATURE_BITS,
    ] = True
    signatures = binary_array(
        np.packbits(bits), np.arange(len(texts) + 1) * SIGNATURE_BITS // 8
    )
    columns = [binary_array(codes.view(np.uint8), 4 * words.offsets), signatures]
    return pa.StructArray.from_arrays(columns, ["words", "signature"])


def _flat_words(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat_bytes(codes)
    return data.view(np.uint32), offsets // 4


def _align_pairs(threshold: float, a_codes: pa.Array, b_codes: pa.Array) -> pa.Array:
    a, b = np.arange(2 * len(a_codes)).reshape(2, -1)
    return pa.array(
        _are_similar(
            *_flat_words(pa.concat_arrays([a_codes, b_codes])), a, b, threshold
        )
    )


def _are_similar(
    words: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    threshold: float,
) -> np.ndarray:
    lengths = np.diff(offsets)
    return within_edit_distance(
        words,
        offsets,
        a,
        b,
        _max_edit_distance(np.maximum(lengths[a], lengths[b]), threshold),
    )


def _max_edit_distance(length: np.ndarray, threshold: float) -> np.ndarray:
    """Return the largest edit distance that meets the threshold. An epsilon includes ties despite rounding error."""
    return np.floor(length * (1 - threshold) + 1e-6).astype(np.int64)
