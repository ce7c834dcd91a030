"""Vectorized whitespace tokenization for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from authsift.llm.arrays import (
    GOLDEN,
    ragged_indices,
    keep_first_bytes,
    flat_bytes,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
)


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as byte ranges delimited by ASCII whitespace.

    Word ``i`` is ``data[starts[i]:ends[i]]``. For text ``n``, ``offsets[n:n + 2]`` gives its word range and
    ``byte_offsets[n:n + 2]`` gives its byte range.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        data, byte_offsets = flat_bytes(texts)
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            data,
            byte_offsets,
            in_word,
            starts,
            ends,
            np.searchsorted(starts, byte_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = (
            keep_first_bytes(windows[self.starts], lengths)
            + lengths.view(np.uint64) * GOLDEN
        )
        long_idx = np.flatnonzero(lengths > 8)
        n_extra = (lengths[long_idx] - 1) // 8
        parent_idx, chunk_idx = ragged_indices(n_extra)
        word_idx = long_idx[parent_idx]
        pos = 8 * (chunk_idx + 1)
        tail = keep_first_bytes(
            windows[self.starts[word_idx] + pos], lengths[word_idx] - pos
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tail + pos.view(np.uint64) * GOLDEN), lengths_to_offsets(n_extra)[:-1]
        )
        return mix64(hashes)
