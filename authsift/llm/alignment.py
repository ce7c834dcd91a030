"""Vectorized banded alignment of token sequence pairs."""

import numpy as np

from authsift.llm.arrays import ragged_indices, lengths_to_offsets

TOKEN_BATCH_SIZE = 1 << 19


def within_edit_distance(
    tokens: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    max_edits: np.ndarray,
) -> np.ndarray:
    """Return whether the Levenshtein distance between sequences ``a[i]`` and ``b[i]`` is at most ``max_edits[i]``.

    For each edit count, tracks the furthest row reached on each diagonal, restricted to the band of diagonals
    from which the end is still reachable. The cost per pair is its length plus the square of its edit count.
    See Ukkonen, "Algorithms for Approximate String Matching" (1985).
    """
    tokens = np.append(tokens, np.zeros(1, tokens.dtype))
    lengths = np.diff(offsets)
    band_offsets = lengths_to_offsets(2 * max_edits + 3)
    furthest = np.full(band_offsets[-1], -1)
    is_match = np.zeros(len(a), bool)
    active = np.flatnonzero(abs(lengths[a] - lengths[b]) <= max_edits)
    edits = 0
    while len(active):
        n = lengths[a[active]]
        m = lengths[b[active]]
        edits_left = max_edits[active] - edits
        main_diag = band_offsets[active] + max_edits[active] + 1
        min_diag = np.maximum(np.maximum(-edits, -n), m - n - edits_left)
        pair, band_pos = ragged_indices(
            np.minimum(np.minimum(edits, m), m - n + edits_left) - min_diag + 1
        )
        diag = min_diag[pair] + band_pos
        cell = main_diag[pair] + diag
        last_row = np.minimum(n[pair], m[pair] - diag)
        row = np.minimum(
            np.maximum(
                np.maximum(furthest[cell], furthest[cell + 1]) + 1, furthest[cell - 1]
            ),
            last_row,
        )
        pos_a = offsets[a[active]][pair] + row
        pos_b = offsets[b[active]][pair] + row + diag
        furthest[cell] = row + _common_prefix_lengths(
            tokens, pos_a, pos_b, last_row - row
        )

        is_match[active] = furthest[main_diag + m - n] == n
        active = active[~is_match[active] & (edits_left > 0)]
        edits = edits + 1
    return is_match


def _common_prefix_lengths(
    tokens: np.ndarray, pos_a: np.ndarray, pos_b: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    lengths = np.zeros(len(max_lengths), np.int64)
    window_size = 1
    active = np.flatnonzero(tokens[pos_a] == tokens[pos_b])
    while len(active):
        window_size = min(4 * window_size, TOKEN_BATCH_SIZE // len(active) + 1)
        offsets = np.minimum(
            lengths[active, None] + np.arange(window_size), max_lengths[active, None]
        )
        stop_mask = (
            tokens[pos_a[active, None] + offsets]
            != tokens[pos_b[active, None] + offsets]
        ) | (offsets == max_lengths[active, None])
        is_done = stop_mask.any(axis=1)
        lengths[active] += np.where(is_done, stop_mask.argmax(axis=1), window_size)
        active = active[~is_done]
    return lengths
