"""Language model vocabulary built from corpus-wide word statistics.

Each word has a class and a branch within that class; a model predicts both. The most frequent words get dedicated
classes, and the rest are classified by shape. The most frequent words of each shape get dedicated branches, and the
rest are hashed into shared branches, where they are weighted by count. Singletons (words seen once) model unseen
words: they share their branch's remaining probability mass and use a byte-level fallback, so that every possible word
has a probability.

Tasks hold the most frequent words in memory. The rest of the vocabulary grows with the corpus and is kept in a table.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import ragged_indices, keep_first_bytes, mix64, sliding_uint64
from authsift.llm.batches import map_texts
from authsift.llm.tables import stored
from authsift.llm.words import Words

# A word's shape combines the groups of its first and last bytes. Unlisted bytes form one additional group.
FIRST_BYTE_GROUPS = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    bytes(range(0x80, 0x100)),
)
LAST_BYTE_GROUPS = (
    b"aeiouy",
    b"bcdfghjklmnpqrstvwxz",
    bytes(range(0x80, 0x100)),
    b".!?",
    b",;:",
)
SHAPES = (len(FIRST_BYTE_GROUPS) + 1) * (len(LAST_BYTE_GROUPS) + 1)
DEDICATED_CLASSES = 40
CLASSES = DEDICATED_CLASSES + SHAPES
# Branch ids are unique across shapes. Words with a dedicated class have no branch.
DEDICATED_BRANCHES = HASHED_BRANCHES = 32
BRANCHES = DEDICATED_BRANCHES + HASHED_BRANCHES
NO_BRANCH = -1

# Frequent words get dedicated context symbols; others are hashed by shape and suffix. The last symbol means "no word".
DEDICATED_SYMBOLS = ENDING_SYMBOLS = 2048
SYMBOLS = DEDICATED_SYMBOLS + ENDING_SYMBOLS + 1
END_OF_WORD = ord(" ")


@dataclass(frozen=True)
class Tokens:
    """Encoded words for a batch of texts, where text ``i`` has ``counts[i]`` words.

    ``spelled`` indexes the words missing from the in-memory vocabulary, whose ``log_in_branch`` treats them as unseen.
    """

    symbols: np.ndarray
    classes: np.ndarray
    branches: np.ndarray
    log_in_branch: np.ndarray
    counts: np.ndarray
    hashes: np.ndarray
    spelled: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The top words in frequency order, total and singleton counts per hashed branch, and corpus-wide byte counts.

    ``other_words`` holds the hash (``word``) and ``log_in_branch`` of every remaining word seen more than once.
    """

    words: np.ndarray
    counts: np.ndarray
    shapes: np.ndarray
    hashed_counts: np.ndarray
    once_counts: np.ndarray
    byte_counts: np.ndarray
    other_words: DataFrame | None

    @classmethod
    def of(cls, texts: DataFrame, max_words: int) -> "Lexicon":
        """Count every word in the ``text`` column, keeping at most ``max_words`` of them in memory."""
        batch_counts = map_texts(
            texts, _count_words, "word bigint, shape int, count bigint"
        )
        counts = stored(
            batch_counts.groupBy("word", "shape").agg(F.sum("count").alias("count")),
            "word-counts",
        )
        hashed_branch = (
            F.col("shape") * BRANCHES
            + DEDICATED_BRANCHES
            + F.pmod("word", HASHED_BRANCHES)
        )
        words = counts.where("shape is not null").withColumns(
            {"level": F.floor(8 * F.log2("count")), "branch": hashed_branch}
        )

        histogram = words.groupBy("level", "branch").agg(
            F.count("*").alias("words"), F.sum("count").alias("count")
        )
        level, branch, num_distinct, total = (
            column.to_numpy() for column in histogram.toArrow().columns
        )
        cumulative_words = np.cumsum(np.bincount(level, num_distinct)[::-1])[::-1]
        min_level = max(1, int(np.count_nonzero(cumulative_words > max_words)))
        top_words = (
            words.where(F.col("level") >= min_level)
            .toArrow()
            .sort_by([("count", "descending"), ("word", "ascending")])
        )

        byte_rows = counts.where("shape is null").toArrow()
        byte_counts = np.bincount(
            byte_rows["word"].to_numpy(), byte_rows["count"].to_numpy(), 256
        )
        vocabulary = (top_words[name].to_numpy() for name in ("word", "count", "shape"))
        by_branch = (
            np.bincount(branch, weights, SHAPES * BRANCHES)
            for weights in (total, total * (level == 0))
        )
        lexicon = cls(*vocabulary, *by_branch, byte_counts, None)

        branch_total = F.from_json(
            F.lit(str(lexicon.branch_counts().tolist())), "array<double>"
        )[F.col("branch")]
        tail_words = words.where((F.col("count") > 1) & (F.col("level") < min_level))
        tail_words = tail_words.select(
            "word", F.log(F.col("count") / branch_total).alias("log_in_branch")
        )
        return replace(lexicon, other_words=tail_words)

    def in_memory(self) -> "Lexicon":
        """Return a copy without the ``other_words`` DataFrame, so that it can be sent to executors."""
        return replace(self, other_words=None)

    def class_counts(self) -> np.ndarray:
        dedicated_counts = np.zeros(DEDICATED_CLASSES)
        dedicated_counts[: len(self.counts)] = self.counts[:DEDICATED_CLASSES]
        return np.append(
            dedicated_counts + 1,
            self.branch_counts().reshape(SHAPES, BRANCHES).sum(axis=1),
        )

    def branch_counts(self) -> np.ndarray:
        """Return smoothed branch counts. Each class splits one pseudocount for unseen words across its branches."""
        counts = self.hashed_counts + 1 / BRANCHES
        has_branch = self._branches != NO_BRANCH
        np.subtract.at(counts, _hashed_branches(self.shapes, self.words), self.counts)
        np.add.at(counts, self._branches[has_branch], self.counts[has_branch])
        return counts

    def encode(self, texts: pa.Array) -> Tokens:
        words = Words.of(texts)
        hashes = words.hashes().view(np.int64)
        shape = _shapes(words)
        rank = self._index.get_indexer(hashes)
        is_known = rank >= 0
        suffix_start = np.maximum(words.starts, words.ends - 3)
        suffix = keep_first_bytes(
            sliding_uint64(words.data)[suffix_start], words.ends - suffix_start
        )
        suffix = (
            mix64(suffix * np.uint64(SHAPES) + shape) % np.uint64(ENDING_SYMBOLS)
        ).view(np.int64)
        symbols = np.where(
            is_known & (rank < DEDICATED_SYMBOLS), rank, DEDICATED_SYMBOLS + suffix
        )
        classes = np.where(
            is_known & (rank < DEDICATED_CLASSES), rank, DEDICATED_CLASSES + shape
        )
        branches = _hashed_branches(shape, hashes)
        branches[is_known] = self._branches[rank[is_known]]

        log_known, log_unknown, log_bytes = self._log_probabilities
        log_in_branch = np.empty(len(rank))
        oov_idx = np.flatnonzero(~is_known)
        log_in_branch[is_known] = log_known[rank[is_known]]
        word_idx, byte_idx = ragged_indices((words.ends - words.starts)[oov_idx])
        log_spelling = np.bincount(
            word_idx,
            log_bytes[words.data[words.starts[oov_idx][word_idx] + byte_idx]],
            len(oov_idx),
        )
        log_in_branch[oov_idx] = (
            log_unknown[branches[oov_idx]] + log_spelling + log_bytes[END_OF_WORD]
        )
        return Tokens(
            symbols, classes, branches, log_in_branch, words.counts, hashes, oov_idx
        )

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _branches(self) -> np.ndarray:
        """The branch id of each word in the in-memory vocabulary."""
        branches = _hashed_branches(self.shapes, self.words)
        branches[:DEDICATED_CLASSES] = NO_BRANCH
        for shape in range(SHAPES):
            dedicated_idx = (
                DEDICATED_CLASSES
                + np.flatnonzero(
                    self.shapes[DEDICATED_CLASSES:DEDICATED_SYMBOLS] == shape
                )[:DEDICATED_BRANCHES]
            )
            branches[dedicated_idx] = shape * BRANCHES + np.arange(len(dedicated_idx))
        return branches

    @cached_property
    def _log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Arrays of log P(word | branch) for in-memory words, log P(unseen | branch) and log P(byte)."""
        branch_totals = self.branch_counts()
        known_probs = np.where(
            self._branches == NO_BRANCH,
            1.0,
            self.counts / branch_totals[self._branches],
        )
        unknown_probs = (self.once_counts + 1 / BRANCHES) / branch_totals
        return (
            np.log(known_probs),
            np.log(unknown_probs),
            np.log((self.byte_counts + 1) / (self.byte_counts + 1).sum()),
        )


def _hashed_branches(shapes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (
        shapes.astype(np.int64) * BRANCHES
        + DEDICATED_BRANCHES
        + hashes % HASHED_BRANCHES
    )


def _byte_group_lookup(groups: tuple[bytes, ...]) -> np.ndarray:
    table = np.full(256, len(groups), np.uint8)
    for group_id, members in enumerate(groups):
        table[list(members)] = group_id
    return table


def _shapes(words: Words) -> np.ndarray:
    first = words.data[words.starts]
    last = words.data[words.ends - 1]
    return (
        _byte_group_lookup(FIRST_BYTE_GROUPS)[first]
        * np.uint8(len(LAST_BYTE_GROUPS) + 1)
        + _byte_group_lookup(LAST_BYTE_GROUPS)[last]
    )


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Count words and bytes, returning one row per distinct word and one row with a null shape per byte value."""
    words = Words.of(batch["text"])
    word_ids, unique_hashes = pd.factorize(words.hashes().view(np.int64))
    shapes = np.zeros(len(unique_hashes) + 256, np.int32)
    shapes[word_ids] = _shapes(words)
    byte_counts = np.bincount(words.data[words.in_word], minlength=256)
    byte_counts[END_OF_WORD] = len(word_ids)
    shapes = pa.array(shapes, mask=np.arange(len(shapes)) >= len(unique_hashes))
    columns = [
        np.append(unique_hashes, np.arange(256)),
        shapes,
        np.append(np.bincount(word_ids), byte_counts),
    ]
    return pa.record_batch(columns, ["word", "shape", "count"])
