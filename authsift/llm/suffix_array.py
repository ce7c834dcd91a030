"""Suffix-array deduplication: remove byte ranges that already occur earlier in the corpus.

A full suffix array would shuffle every byte a hundred times. This one is sparse across the cluster and full within
a bucket. Every substring of ``min_bytes`` has a content-defined anchor; the suffixes at the anchors are
range-partitioned on their leading bytes by sampled splitters, along with the surrounding text. Each bucket sorts the
suffixes at all those positions by multikey quicksort, to a depth of ``min_bytes``, which makes equal substrings
adjacent. Suffixes whose leading bytes equal a splitter are compared across the bucket boundary afterwards.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), and Bentley and Sedgewick,
"Fast Algorithms for Sorting and Searching Strings" (1997).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import (
    ragged_indices,
    flat_bytes,
    ngram_hashes,
    list_array,
    sliding_uint64,
    lengths_to_offsets,
    remove_spans,
)
from authsift.llm.batches import batched_arrow_udf
from authsift.llm.minimisers import Runs, minimiser_runs
from authsift.llm.repeats import (
    BLOCK_WEIGHT,
    WindowScheme,
    merge_covered_spans,
    with_repeats,
)


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    waves: int = 3,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs earlier in the same text or under a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges in order, and the
    ``kept`` bytes, which may end mid-character. Matches may overlap, never span documents and are detected on the
    original input. Null text is treated as empty and null ids sort last. Rows with the same ``doc_id`` and ``text``
    count as one document and get the same result. Other columns are ignored.

    ``waves`` trades scratch disk for passes over the input, and ``block_weight`` controls memory per task. Neither
    affects the result. Each text is processed whole by the task that reads it, regardless of length. Empty input
    returns no rows.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more.")
    annotated = with_repeats(
        docs.select("doc_id", "text"), _Suffixes(min_bytes), waves, block_weight
    )
    remove_udf = batched_arrow_udf(
        _remove_spans, "removed array<struct<start: bigint, end: bigint>>, kept binary"
    )
    n_bytes = F.octet_length("text").cast("bigint").alias("n_bytes")
    return annotated.select(
        "row.doc_id", n_bytes, remove_udf("text", "spans").alias("cut")
    ).select("doc_id", "n_bytes", "cut.*")


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, depth: int, groups: np.ndarray
) -> np.ndarray:
    """Rank suffixes by group, then by their first ``depth`` bytes. Ties share the lowest rank.

    Each partition is split three ways around a pivot, comparing eight bytes at a time, and only the suffixes equal
    to the pivot advance to the next eight. Each step is vectorised across all partitions.
    """
    chunks = sliding_uint64(data)
    ranks = np.empty(len(starts), np.int64)
    suffix_idx = np.random.default_rng(0).permutation(len(starts))
    partition_ids = groups[suffix_idx].astype(np.int64)
    positions = starts[suffix_idx]
    partition_starts = lengths_to_offsets(np.bincount(groups))[:-1]
    prefix_len = np.zeros(len(partition_starts), np.int64)
    while len(suffix_idx):
        # The last eight bytes may overlap bytes already known to be equal.
        key = chunks[
            positions + np.minimum(prefix_len, depth - 8)[partition_ids]
        ].byteswap(inplace=True)
        pivots = np.empty(len(partition_starts), np.uint64)
        pivots[partition_ids] = key
        pivot = pivots[partition_ids]
        child_ids = partition_ids + len(partition_starts) * (
            (key >= pivot).astype(np.int64) + (key > pivot)
        )
        sizes = np.bincount(child_ids, minlength=3 * len(partition_starts))
        less, equal, _ = sizes.reshape(3, -1)
        partition_starts = np.concatenate(
            (partition_starts, partition_starts + less, partition_starts + less + equal)
        )
        prefix_len = np.concatenate((prefix_len, prefix_len + 8, prefix_len))

        unsorted_ids = np.flatnonzero((sizes > 1) & (prefix_len < depth))
        new_ids = np.full(len(sizes), -1)
        new_ids[unsorted_ids] = np.arange(len(unsorted_ids))
        partition_ids = new_ids[child_ids]
        done = np.flatnonzero(partition_ids < 0)
        remaining = np.flatnonzero(partition_ids >= 0)
        ranks[suffix_idx[done]] = partition_starts[child_ids[done]]
        suffix_idx = suffix_idx[remaining]
        partition_ids = partition_ids[remaining]
        positions = positions[remaining]
        partition_starts = partition_starts[unsorted_ids]
        prefix_len = prefix_len[unsorted_ids]
    return ranks


@dataclass(frozen=True)
class _Suffixes(WindowScheme):
    window: int
    keeps_first = True

    def cut(self, texts: pa.Array) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = flat_bytes(texts)
        # Long enough that prefixes rarely match by chance, and short enough that anchors stay sparse.
        prefix_len = 8 * min(max(self.window // 32, 1), 4)

        def extract_prefixes(anchors: np.ndarray) -> np.ndarray:
            return (
                chunks[anchors[:, None] + np.arange(0, prefix_len, 8)]
                .view(f"S{prefix_len}")
                .ravel()
            )

        chunks = np.array(sliding_uint64(data)[:-1])
        runs = minimiser_runs(
            ngram_hashes(chunks, prefix_len // 8, step=8),
            offsets,
            self.window,
            prefix_len,
            extract_prefixes,
        )
        starts = offsets[runs.row] + runs.first
        return runs, data, starts, starts + runs.count + self.window - 1

    def locate(self, run_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        _, offsets = flat_bytes(run_texts)
        run_idx, window_idx = ragged_indices(np.diff(offsets) - self.window + 1)
        starts = offsets[run_idx] + window_idx
        return starts, starts + self.window

    def sort(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        return multikey_quicksort(data, starts, self.window, groups)


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = flat_bytes(texts)
    row_idx, starts, ends = merge_covered_spans(spans)
    ranges = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    removed = list_array(ranges, np.searchsorted(row_idx, np.arange(len(texts) + 1)))
    remaining = remove_spans(
        data, offsets, offsets[row_idx] + starts, offsets[row_idx] + ends
    )
    return pa.StructArray.from_arrays([removed, remaining], ["removed", "kept"])
