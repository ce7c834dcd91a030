"""Quantize embeddings to integer vectors and convert vector batches to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import ragged_indices

MAX_LONG = 2**63 - 1
# Wide enough to sum 64-bit integers exactly over any realistic row count.
EXACT_SUM_TYPE = pa.decimal128(38, 0)
# Components are clipped to this magnitude, so adding an offset or subtracting two of them still fits in 64 bits.
MAX_COMPONENT = 2**61


def to_integer_vectors(
    embeddings: DataFrame, scale: int = 64, offset: int = 0
) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x) + offset``, returning ``vec_id`` and ``vector``.

    Rows with a null embedding or a null or non-finite component are dropped. All other rows are kept, including
    duplicates and null ids. Other columns are ignored. Scaled values are clipped to a magnitude of 2 ** 61.
    """
    limit = F.lit(float(MAX_COMPONENT))
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform(
        "embedding",
        lambda x: F.floor(F.greatest(-limit, F.least(limit, x.cast("double") * scale)))
        + offset,
    )
    return embeddings.filter(is_finite).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def as_matrix(vectors: pa.Array, width: int | None = None, fill: int = 0) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or padded to ``width`` (by default, the maximum vector length)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    values = vectors.flatten().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    row, column = ragged_indices(lengths)
    matrix = np.full((len(vectors), width), fill, np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def overflow_safe_dtype(bound: int) -> type:
    """Return ``np.int64`` if ``bound`` fits in it, else ``object``: Python integers are slow but never overflow."""
    return np.int64 if bound <= MAX_LONG else object


def magnitude(values: np.ndarray) -> int:
    return int(np.abs(values).max(initial=0))
