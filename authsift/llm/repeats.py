"""Exact detection of repeated text windows, shared by both substring deduplication operators.

1. Each task splits its texts into runs of windows that share a key, and deduplicates identical runs within a batch.
2. The runs are range-partitioned into buckets by splitters sampled from the keys. A hot key is itself a splitter,
   often several times over, and is salted across all the buckets that it borders.
3. Each bucket is streamed in key order and searched in blocks of bounded size.
4. If a key spans a block or bucket boundary, each block emits one copy of each of that key's windows, and those
   are compared across blocks.

The runs are about three times as large as the text, so the buckets are processed in waves. Each wave rereads the
input and frees its shuffle files before the next begins. Hashes and samples only affect partitioning; repeats are
always determined by comparing the text itself.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authsift.llm.arrays import (
    binary_array,
    run_start_mask,
    ragged_indices,
    flat_bytes,
    merge_spans,
    mix64,
    owners,
    substrings,
)
from authsift.llm.batches import bounded_batches, map_texts
from authsift.llm.minimisers import Runs
from authsift.llm.tables import stored
from authsift.session import cached, shuffle_partitions

# Maximum total weight (bytes times windows) of a block's runs. This bounds the total size of the block's windows.
BLOCK_WEIGHT = 48 << 20
SAMPLES_PER_BUCKET = 100
MAX_SAMPLES = 1_000_000

# A row represents ``count`` windows starting at token ``first`` of a document. A null text marks confirmed repeats.
MATCH_SCHEMA = "doc bigint, variant int, first int, count int, text binary"
BUCKETED_RUN_SCHEMA = f"{MATCH_SCHEMA}, key binary, is_spread boolean, bucket int"


class WindowScheme(ABC):
    """Strategy for splitting text into windows and sorting the windows of a block."""

    #: Number of tokens in a window.
    window: int
    #: Whether the first occurrence of a repeated window is kept.
    keeps_first: bool

    @abstractmethod
    def cut(self, texts: pa.Array) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
        """Return the runs (keyed by fixed-width byte strings), their byte buffer, and their start and end offsets."""

    @abstractmethod
    def locate(self, run_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of every window in every run."""

    @abstractmethod
    def sort(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Return small integer ranks, equal iff the windows are. Windows in different ``groups`` are never equal."""


def with_repeats(
    docs: DataFrame, scheme: WindowScheme, waves: int, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return each ``row`` of ``docs`` as a struct, with its binary ``text`` and the token ``spans`` of its repeats.

    Documents are ordered by ``doc_id``, nulls last. Rows with the same ``doc_id`` and ``text`` count as one document;
    different texts with the same id are separate documents, ordered by hash.
    """
    text = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row",
        F.coalesce(
            F.col("row.doc_id").cast("bigint"), F.lit(np.iinfo(np.int64).max)
        ).alias("doc"),
        F.hash(F.col("row.doc_id").isNull(), text).alias("variant"),
    )
    texts = keyed.select("doc", "variant", text.alias("text"))
    buckets_per_wave = shuffle_partitions(docs.sparkSession)
    splitters = _sample_splitters(texts, scheme, waves * buckets_per_wave)

    matches = []
    for wave in range(waves):
        buckets = range(wave * buckets_per_wave, (wave + 1) * buckets_per_wave)
        runs = texts.mapInArrow(
            partial(_partition_runs, scheme, splitters, buckets), BUCKETED_RUN_SCHEMA
        )
        sorted_runs = (
            runs.repartitionById(buckets_per_wave, F.col("bucket"))
            .sortWithinPartitions("key")
            .drop("bucket")
        )
        matches.append(
            stored(
                sorted_runs.mapInArrow(
                    partial(_find_bucket_repeats, scheme, block_weight), MATCH_SCHEMA
                ),
                "repeats",
            )
        )
    matches = reduce(DataFrame.union, matches)

    repeats = matches.filter("text is null").union(
        _find_cross_block_repeats(matches.filter("text is not null"), scheme)
    )
    span = F.struct(
        F.col("first").alias("start"),
        (F.col("first") + F.col("count") + scheme.window - 1).alias("end"),
    )
    spans = repeats.groupBy("doc", "variant").agg(F.collect_set(span).alias("spans"))
    return keyed.join(spans.hint("merge"), ["doc", "variant"], "left").select(
        "row", text.alias("text"), "spans"
    )


def merge_covered_spans(spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge the ``spans`` from ``with_repeats`` into maximal token ranges and return their rows, starts and ends."""
    row_idx = owners(pc.list_value_length(spans).fill_null(0).to_numpy())
    starts, ends = merge_spans(
        *(row_idx << 32 | bound.to_numpy() for bound in spans.flatten().flatten())
    )
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def _sample_splitters(
    texts: DataFrame, scheme: WindowScheme, buckets: int
) -> np.ndarray:
    """Return quantiles of a bounded key sample. Keys are counted first so that each task can sample independently."""

    def extract_keys(batch: pa.RecordBatch) -> pa.RecordBatch:
        runs, *_ = scheme.cut(batch["text"])
        return pa.record_batch({"key": _build_key_column(runs.key)})

    sample_size = min(SAMPLES_PER_BUCKET * buckets, MAX_SAMPLES)
    sampled_texts = texts.sample(
        min(1.0, sample_size / 4 / max(texts.count(), 1)), seed=0
    )
    with cached(map_texts(sampled_texts, extract_keys, "key binary")) as candidate_keys:
        sampled_keys = candidate_keys.sample(
            min(1.0, sample_size / max(candidate_keys.count(), 1)), seed=0
        ).toArrow()
    keys = np.sort(np.array(sampled_keys["key"].to_pylist(), "S"))
    return keys[np.arange(1, buckets) * len(keys) // buckets] if len(keys) else keys


def _partition_runs(
    scheme: WindowScheme,
    splitters: np.ndarray,
    buckets: range,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_batches(batches):
        runs, data, starts, ends = scheme.cut(batch["text"])
        low, high = (
            np.searchsorted(splitters, runs.key, side) for side in ("left", "right")
        )
        bucket = low + _document_salts(batch)[runs.row] % (high - low + 1)
        in_wave = np.flatnonzero((bucket >= buckets.start) & (bucket < buckets.stop))
        text = substrings(data, starts[in_wave], ends[in_wave])
        rows = _build_match_batch(
            batch, runs.row[in_wave], runs.first[in_wave], runs.count[in_wave], text
        )

        repeats, is_representative = _deduplicate_runs(rows, scheme)
        routed = _with_routing_columns(
            rows,
            _build_key_column(runs.key[in_wave]),
            (low < high)[in_wave],
            bucket[in_wave] - buckets.start,
        )
        yield routed.filter(is_representative)
        null_keys = pa.nulls(len(repeats), pa.binary())
        yield _with_routing_columns(
            repeats,
            null_keys,
            np.zeros(len(repeats), bool),
            _document_salts(repeats) % len(buckets),
        )


def _find_bucket_repeats(
    scheme: WindowScheme, weight: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pending, split_key = None, None
    for batch in batches:
        # Confirmed repeats have a null key, so they sort first.
        n_confirmed = batch["key"].null_count
        yield batch[:n_confirmed].drop_columns(["key", "is_spread"])
        pending = (
            batch[n_confirmed:]
            if pending is None
            else pa.concat_batches([pending, batch[n_confirmed:]])
        )
        while (end := _find_block_end(pending, weight)) < len(pending):
            key_start = pc.index(pending["key"], pending["key"][end]).as_py()
            if key_start:
                end = key_start
            else:
                split_key = pending["key"][end]
            yield from _find_block_repeats(scheme, pending[:end], split_key)
            pending = pending[end:]
    if pending:
        yield from _find_block_repeats(scheme, pending, split_key)


def _find_block_end(runs: pa.RecordBatch, weight: int) -> int:
    weights = (
        pc.binary_length(runs["text"]).to_numpy().astype(np.int64)
        * runs["count"].to_numpy()
    )
    return max(1, int(np.searchsorted(np.cumsum(weights), weight)))


def _find_block_repeats(
    scheme: WindowScheme, runs: pa.RecordBatch, split_key: pa.Scalar | None
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within a block, and one copy of each window whose key also occurs in other blocks."""
    if split_key is not None:
        is_spread = pc.or_(runs["is_spread"], pc.equal(runs["key"], split_key))
        runs = runs.drop_columns("is_spread").append_column("is_spread", is_spread)
    runs = _drop_singleton_runs(runs)
    repeats, is_representative = _deduplicate_runs(runs, scheme)
    yield repeats

    runs = _drop_singleton_runs(runs.filter(is_representative))
    data, (starts, ends) = flat_bytes(runs["text"])[0], scheme.locate(runs["text"])
    run_idx, window_idx = ragged_indices(runs["count"].to_numpy())
    positions = _corpus_positions(runs)[run_idx] + window_idx
    is_repeat, is_representative = _flag_repeats(
        scheme.sort(data, starts, ends, _encode_keys(runs)[run_idx]), positions, scheme
    )
    yield _build_repeat_matches(
        runs,
        run_idx[is_repeat],
        positions[is_repeat],
        np.ones(is_repeat.sum(), np.int32),
    )

    indices = np.flatnonzero(
        is_representative & runs["is_spread"].to_numpy(zero_copy_only=False)[run_idx]
    )
    yield _build_match_batch(
        runs,
        run_idx[indices],
        positions[indices] & 0xFFFFFFFF,
        np.ones(len(indices)),
        substrings(data, starts[indices], ends[indices]),
    )


def _find_cross_block_repeats(windows: DataFrame, scheme: WindowScheme) -> DataFrame:
    # Each block contributes at most one copy of a window.
    position = F.struct("doc", "variant", "first")
    by_text = Window.partitionBy("text")
    is_repeat = F.min(position).over(by_text) < (
        position if scheme.keeps_first else F.max(position).over(by_text)
    )
    return (
        windows.withColumn("is_repeat", is_repeat).filter("is_repeat").drop("is_repeat")
    )


def _deduplicate_runs(
    runs: pa.RecordBatch, scheme: WindowScheme
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return matches for runs that repeat in full, and a mask selecting one representative per distinct run."""
    positions = _corpus_positions(runs)
    is_repeat, is_representative = _flag_repeats(
        runs["text"].dictionary_encode().indices.to_numpy(), positions, scheme
    )
    indices = np.flatnonzero(is_repeat)
    return (
        _build_repeat_matches(
            runs, indices, positions[indices], runs["count"].to_numpy()[indices]
        ),
        is_representative,
    )


def _flag_repeats(
    group_ids: np.ndarray, positions: np.ndarray, scheme: WindowScheme
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the repeated occurrences and for each group's representative (its earliest occurrence)."""
    earliest, latest, representative = np.full(
        (3, len(group_ids) + 1), [[np.iinfo(np.int64).max], [-1], [-1]]
    )
    np.minimum.at(earliest, group_ids, positions)
    np.maximum.at(latest, group_ids, positions)
    is_later = positions > earliest[group_ids]
    representative[group_ids[~is_later]] = np.flatnonzero(~is_later)
    is_repeat = is_later if scheme.keeps_first else (earliest < latest)[group_ids]
    return is_repeat, representative[group_ids] == np.arange(len(group_ids))


def _corpus_positions(runs: pa.RecordBatch) -> np.ndarray:
    """Return corpus-order sort keys that pack the document's rank within this batch and the token offset."""
    doc = runs["doc"].to_numpy()
    variant = runs["variant"].to_numpy()
    order = np.lexsort((variant, doc))
    rank = np.empty(len(runs), np.int64)
    rank[order] = np.cumsum(run_start_mask(doc[order], variant[order]))
    return rank << 32 | runs["first"].to_numpy()


def _encode_keys(runs: pa.RecordBatch) -> np.ndarray:
    return runs["key"].dictionary_encode().indices.to_numpy()


def _drop_singleton_runs(runs: pa.RecordBatch) -> pa.RecordBatch:
    """Drop runs whose key occurs in no other run, in this block or any other."""
    key_ids = _encode_keys(runs)
    return runs.filter(
        pc.or_(runs["is_spread"], pa.array(np.bincount(key_ids)[key_ids] > 1))
    )


def _build_repeat_matches(
    rows: pa.RecordBatch, indices: np.ndarray, positions: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Build matches for the repeated windows of the rows at ``indices``, merging adjacent windows."""
    starts = np.flatnonzero(run_start_mask(positions + counts - np.cumsum(counts)))
    null_texts = pa.nulls(len(starts), pa.binary())
    return _build_match_batch(
        rows,
        indices[starts],
        positions[starts] & 0xFFFFFFFF,
        np.add.reduceat(counts, starts),
        null_texts,
    )


def _build_match_batch(
    rows: pa.RecordBatch,
    indices: np.ndarray,
    first: np.ndarray,
    count: np.ndarray,
    text: pa.Array,
):
    doc_keys = {name: rows[name].take(indices) for name in ("doc", "variant")}
    return pa.record_batch(
        {
            **doc_keys,
            "first": first.astype(np.int32),
            "count": count.astype(np.int32),
            "text": text,
        }
    )


def _with_routing_columns(
    rows: pa.RecordBatch, key: pa.Array, is_spread: np.ndarray, bucket: np.ndarray
) -> pa.RecordBatch:
    columns = dict(zip(rows.column_names, rows.columns))
    return pa.record_batch(
        {
            **columns,
            "key": key,
            "is_spread": is_spread,
            "bucket": bucket.astype(np.int32),
        }
    )


def _document_salts(rows: pa.RecordBatch) -> np.ndarray:
    """Return a pseudorandom salt per document that is deterministic across task retries."""
    return (mix64(rows["doc"].to_numpy().view(np.uint64)) >> np.uint64(32)).view(
        np.int64
    ) ^ rows["variant"].to_numpy()


def _build_key_column(keys: np.ndarray) -> pa.Array:
    return binary_array(keys.view(np.uint8), np.arange(len(keys) + 1) * keys.itemsize)
