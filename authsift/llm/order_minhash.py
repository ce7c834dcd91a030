"""Order MinHash sketches, whose collision probability increases as the edit distance between two texts decreases.

Plain MinHash treats a text as a set of shingles. Order MinHash labels each shingle with its occurrence index to
capture repetition, and lists several minimum-hash shingles in text order to capture ordering.
See Marçais et al., "Locality-Sensitive Hashing for the Edit Distance" (2019).
"""

from dataclasses import dataclass

import numpy as np

from authsift.llm.arrays import (
    GOLDEN,
    run_start_mask,
    ragged_indices,
    ngram_hashes,
    mix64,
    lengths_to_offsets,
    owners,
    run_lengths,
)

_HALF = np.uint64(32)
_LOW_HALF = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class OrderMinHash:
    """Compute ``sketches`` independent sketches, each from the ``samples`` lowest-hash shingles of ``shingle`` words.

    A sketch matches between two texts with probability about ``s ** samples``, where ``s`` is their shingle overlap.
    With the defaults, at least one sketch matches for all but one in ten billion pairs at 0.8, and for 98% at 0.5.

    Texts are padded at both ends so that every word appears in the same number of shingles. Otherwise, one edit in
    the middle of a short text would change all of its shingles.
    """

    shingle: int = 5
    samples: int = 3
    sketches: int = 32

    def sketch(self, word_hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return one row of hashed sketches per text. All texts without words get identical sketches."""
        shingle_counts = np.maximum(word_counts, 1) + self.shingle - 1
        padded = np.zeros(shingle_counts.sum(), np.uint64)
        row, word_idx = ragged_indices(word_counts)
        padded[
            lengths_to_offsets(shingle_counts)[row] + self.shingle - 1 + word_idx
        ] = word_hashes
        shingles = label_occurrences(ngram_hashes(padded, self.shingle), shingle_counts)

        # A key's high 32 bits permute the shingles for each sketch, and its low 32 bits store the position.
        high_bits = shingles << _HALF
        positions = np.arange(len(shingles), dtype=np.uint64)
        starts = lengths_to_offsets(shingle_counts)[:-1]
        seeds = mix64(np.arange(1, self.sketches + 1, dtype=np.uint64))
        sampled_positions = np.empty(
            (self.samples, len(word_counts), self.sketches), np.int64
        )
        for sketch_idx, seed in enumerate(seeds):
            keys = high_bits * (seed | np.uint64(1))
            keys |= positions
            for min_positions in sampled_positions[:, :, sketch_idx]:
                min_positions[:] = np.minimum.reduceat(keys, starts) & _LOW_HALF
                keys[min_positions] |= ~_LOW_HALF

        sketch_hashes = seeds
        for ordered_positions in np.sort(sampled_positions, axis=0):
            sketch_hashes = mix64(sketch_hashes + shingles[ordered_positions])
        return sketch_hashes.view(np.int64)


def label_occurrences(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Rehash each value with its occurrence index within its text, so that repeated values get distinct hashes."""
    position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = mix64(hashes + owners(counts).view(np.uint64) * GOLDEN)
    order = (
        np.sort(keys & ~position_mask | np.arange(len(keys), dtype=np.uint64))
        & position_mask
    ).view(np.int64)
    occurrence = np.empty(len(keys), np.int64)
    _, occurrence[order] = ragged_indices(run_lengths(run_start_mask(keys[order])))
    return mix64(hashes + occurrence.view(np.uint64) * GOLDEN)
