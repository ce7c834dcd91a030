"""Helpers for applying vectorized functions to texts in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import run_start_mask, lengths_to_offsets

# Vectorized code uses tens of bytes of memory per byte of text, and is fastest when that fits in the CPU cache.
BATCH_BYTES = 1 << 19
ROW_BYTES = 64


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the Unicode replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def bounded_slices(values: pa.Array, target_size: int = BATCH_BYTES) -> list[slice]:
    """Split an array of texts or lists into consecutive slices that exceed ``target_size`` by at most one value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    starts = lengths_to_offsets(lengths.fill_null(0).to_numpy() + ROW_BYTES)[:-1]
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(starts // target_size)), len(values)]
        )
    ]


def bounded_batches(
    batches: Iterable[pa.RecordBatch], target_size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column."""
    for batch in batches:
        for row_slice in bounded_slices(batch["text"], target_size):
            yield batch[row_slice]


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to size-bounded batches of ``df``, which must have a ``text`` column."""
    return df.mapInArrow(lambda batches: map(func, bounded_batches(batches)), schema)


def batched_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap a function of Arrow arrays as a UDF, with batches bounded by the size of its first argument."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return F.arrow_udf(apply_in_slices, return_type)
