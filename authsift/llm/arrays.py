"""NumPy and Arrow helpers for code that runs on executors.

A batch of texts is one flat array of values and an array of offsets: item ``i`` spans ``offsets[i:i + 2]``.
"""

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN, MIX_A, MIX_B = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_INLINE_VIEW_BYTES = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * MIX_A
    mixed ^= mixed >> np.uint64(31)
    mixed *= MIX_B
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(hashes: np.ndarray, n: int, step: int = 1) -> np.ndarray:
    """Hash the ``n`` values spaced ``step`` apart that start at each position, zero-padding past the end."""
    combined = hashes.copy()
    for shift in range(step, n * step, step):
        combined *= GOLDEN
        combined[:-shift] += hashes[shift:]
    return mix64(combined)


def pack_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Pack each hash's index into its low bits so that a min also gives the argmin. Also returns the index mask."""
    mask = np.uint64(0xFFFFFFFF)
    return hashes & ~mask | np.arange(len(hashes), dtype=np.uint64), mask


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened value's parent item index and its position within that item."""
    parent_indices = owners(lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - lengths_to_offsets(lengths)[parent_indices],
    )


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row. The first row is always True."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def run_lengths(is_run_start: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flat_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), "<u4"
    ), lengths_to_offsets([len(text) for text in strings])


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def substrings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy possibly overlapping ranges of ``data`` into a binary array, using Arrow binary views."""
    lengths = ends - starts
    padded = np.concatenate((data, np.zeros(_INLINE_VIEW_BYTES, np.uint8)))
    prefixes = np.lib.stride_tricks.sliding_window_view(padded, _INLINE_VIEW_BYTES)[
        starts
    ]
    is_inline = lengths <= _INLINE_VIEW_BYTES
    prefixes[is_inline] *= np.arange(_INLINE_VIEW_BYTES) < lengths[is_inline, None]
    # View layout: the length, then either the inlined value or a 4-byte prefix, a buffer index and an offset.
    views = np.column_stack((lengths.astype(np.int32), prefixes.view(np.int32)))
    views[~is_inline, 2], views[~is_inline, 3] = 0, starts[~is_inline]
    buffers = [None, pa.py_buffer(views.ravel()), pa.py_buffer(padded)]
    return pa.Array.from_buffers(pa.binary_view(), len(views), buffers).cast(
        pa.binary()
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, including ``len(data)``, zero-padding past the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_first_bytes(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Zero all but the first ``count`` bytes of values from ``sliding_uint64``."""
    return values & _LOW_BYTE_MASKS[np.minimum(count, 8)]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]


def remove_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove spans of ``data`` from the texts. Spans must be sorted, disjoint, non-empty and each within one text."""
    boundaries = np.concatenate(
        ([0], np.column_stack((starts, ends)).ravel(), [len(data)])
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = lengths_to_offsets(ends - starts)[np.searchsorted(starts, offsets)]
    return binary_array(data[keep_mask], offsets - removed_before)
