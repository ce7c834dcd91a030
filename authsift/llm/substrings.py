"""Substring deduplication: remove every passage of words that occurs more than once in the corpus.

Windows are counted like k-mers in DNA. Consecutive windows that share a minimiser form a super-k-mer, which is
shuffled to that minimiser's bucket as one packed string instead of one string per window. The bucket unpacks
the windows and sorts them, so the counts are exact. See Deorowicz et al., "KMC 2" (2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from authsift.llm.arrays import (
    ragged_indices,
    ngram_hashes,
    lengths_to_offsets,
    substrings,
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
from authsift.llm.words import Words

MINIMISER_WORDS = 5


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, waves: int = 2, block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus, including the first copy.

    Returns one row per input row: the input ``row`` as a struct, ``n_words``, ``n_removed`` and the remaining
    ``text``. Words are split on ASCII whitespace and compared exactly; repeats are detected on the original input.
    A passage is removed with its trailing whitespace, and all other text is unchanged, including nulls. Rows with
    the same ``doc_id`` and ``text`` count as one document and get the same result. A null id is an ordinary id.

    ``waves`` trades scratch disk for passes over the input, and ``block_weight`` controls memory per task. Neither
    affects the result. Each text is processed whole by the task that reads it, regardless of length. Empty input
    returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    annotated = with_repeats(docs, _SuperKmers(window), waves, block_weight)
    remove_udf = batched_arrow_udf(
        _remove_passages, "n_words bigint, n_removed bigint, kept binary"
    )
    return annotated.select("row", remove_udf("text", "spans").alias("cut")).selectExpr(
        "row",
        "cut.n_words",
        "cut.n_removed",
        "if(row.text is null, null, string(cut.kept)) as text",
    )


@dataclass(frozen=True)
class _SuperKmers(WindowScheme):
    window: int
    keeps_first = False

    def cut(self, texts: pa.Array) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray]:
        words = Words.of(texts)
        ngram_size = min(MINIMISER_WORDS, self.window)
        hashes = ngram_hashes(words.hashes(), ngram_size)
        runs = minimiser_runs(
            hashes,
            words.offsets,
            self.window,
            ngram_size,
            lambda idx: hashes[idx].view("S8"),
        )
        packed, word_starts = _pack_words(words)
        first_word = words.offsets[runs.row] + runs.first
        return (
            runs,
            packed,
            word_starts[first_word],
            word_starts[first_word + runs.count + self.window - 1] - 1,
        )

    def locate(self, run_texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words.of(run_texts)
        run_idx, window_idx = ragged_indices(words.counts - self.window + 1)
        first_word = words.offsets[run_idx] + window_idx
        return words.starts[first_word], words.ends[first_word + self.window - 1]

    def sort(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        return (
            pc.rank(substrings(data, starts, ends), tiebreaker="dense")
            .to_numpy()
            .view(np.int64)
        )


def _pack_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of all words, each followed by one space, and their offsets in it."""
    offsets = lengths_to_offsets(words.ends - words.starts + 1)
    packed = np.full(offsets[-1], 0x20, np.uint8)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    packed[is_word_byte] = words.data[words.in_word]
    return packed, offsets


def _remove_passages(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = Words.of(texts)
    row_idx, first_word, end_word = merge_covered_spans(spans)
    n_removed = np.bincount(row_idx, end_word - first_word, len(texts)).astype(np.int64)
    word_starts = np.append(words.starts, len(words.data))
    span_ends = np.minimum(
        word_starts[words.offsets[row_idx] + end_word], words.byte_offsets[row_idx + 1]
    )
    remaining = remove_spans(
        words.data,
        words.byte_offsets,
        word_starts[words.offsets[row_idx] + first_word],
        span_ends,
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_removed, remaining], ["n_words", "n_removed", "kept"]
    )
