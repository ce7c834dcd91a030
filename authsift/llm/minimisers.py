"""Group overlapping text windows into runs, so that identical windows can be co-located cheaply.

A window's minimiser is its n-gram with the lowest hash. It depends only on the window's contents, so identical windows
have the same minimiser. Adjacent windows usually share a minimiser too, so they can be shuffled as one span of text.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from authsift.llm.arrays import run_start_mask, ragged_indices, pack_positions


@dataclass(frozen=True)
class Runs:
    """Run ``i`` spans ``count[i]`` windows of text ``row[i]`` from token ``first[i]``, with minimiser ``key[i]``."""

    row: np.ndarray
    first: np.ndarray
    count: np.ndarray
    key: np.ndarray


def minimiser_runs(
    hashes: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    key_fn: Callable[[np.ndarray], np.ndarray],
) -> Runs:
    """Assign each window to exactly one run of at most ``window_size - ngram_size + 1`` windows.

    Sizes are in tokens. ``hashes`` holds the n-gram hash at each position, and ``key_fn`` maps positions to n-gram keys.
    """
    ngrams_per_window = window_size - ngram_size + 1
    packed, position_mask = pack_positions(hashes)
    minimisers = _sliding_minimum(packed, ngrams_per_window)

    is_run_start = run_start_mask(minimisers)
    is_run_start[offsets[:-1][np.diff(offsets) >= window_size]] = True
    start = np.flatnonzero(is_run_start)
    row = np.searchsorted(offsets, start, side="right") - 1
    in_bounds = start + window_size <= offsets[row + 1]
    start, row = start[in_bounds], row[in_bounds]
    key = key_fn((minimisers[start] & position_mask).view(np.int64))

    # In periodic text, the minimiser's position changes with every window but its n-gram does not. Merge all such
    # runs except the first, so that a run that may contain duplicate windows never has a unique key.
    is_merged_start = run_start_mask(row, key)
    is_merged_start |= np.roll(is_merged_start, 1)
    start = start[is_merged_start]
    row = row[is_merged_start]
    key = key[is_merged_start]
    end = np.minimum(
        np.append(start, len(hashes))[1:], offsets[row + 1] - window_size + 1
    )
    run, chunk = ragged_indices(-((start - end) // ngrams_per_window))
    start = start[run] + chunk * ngrams_per_window
    return Runs(
        row[run],
        start - offsets[row[run]],
        np.minimum(ngrams_per_window, end[run] - start),
        key[run],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
