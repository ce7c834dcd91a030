"""PCA whitening: project embeddings onto their leading principal components and scale each to unit variance.

Spark computes the exact vector sum, then sums the centred outer products. Only the covariance matrix, whose size
depends on the dimension alone, is collected to the driver, where ``authsift.llm.spectral`` eigendecomposes it.
The components are then broadcast, so vectors are whitened without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from authsift.llm.arrays import list_array
from authsift.llm.spectral import leading_eigenpairs, roundoff_tolerance
from authsift.llm.vectors import (
    EXACT_SUM_TYPE,
    MAX_LONG,
    as_matrix,
    overflow_safe_dtype,
    magnitude,
)

ROW_COUNT = -1


@dataclass(frozen=True)
class Mean:
    """The mean of ``n`` vectors, stored as exact ``sums``. Shorter vectors are padded with ``fill``."""

    n: int
    sums: tuple[int, ...]
    fill: int

    @classmethod
    def of(cls, vectors: DataFrame, fill: int = 0) -> "Mean":
        def compute_partial_sums(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shifted = as_matrix(batch["vector"], fill=fill) - fill
                sums = (
                    shifted.astype(
                        overflow_safe_dtype(len(shifted) * magnitude(shifted))
                    )
                    .sum(axis=0)
                    .tolist()
                )
                totals = pa.array([len(shifted), *sums], EXACT_SUM_TYPE)
                yield pa.record_batch(
                    [np.arange(ROW_COUNT, len(sums)), totals], ["dimension", "total"]
                )

        partials = vectors.select("vector").mapInArrow(
            compute_partial_sums, "dimension bigint, total decimal(38, 0)"
        )
        totals = {
            dimension: int(total)
            for dimension, total in partials.groupBy("dimension").sum("total").collect()
        }
        n = totals.pop(ROW_COUNT, 0)
        return cls(
            n,
            tuple(totals[dimension] + n * fill for dimension in range(len(totals))),
            fill,
        )

    def centre(self, vectors: pa.Array) -> np.ndarray:
        """Return ``x - sums / n``, subtracting the integer part first so a large common offset loses no precision."""
        offsets, remainders = self._offsets(vectors)
        return offsets - remainders / max(self.n, 1)

    def deviations(self, vectors: pa.Array) -> pa.Array:
        """Return the exact sum of ``(n * x - sums) ** 2`` for each vector, or null if it overflows int64."""
        offsets, remainders = self._offsets(vectors)
        in_range = (
            np.square(offsets * float(self.n) - remainders).sum(axis=1) < 1.5 * MAX_LONG
        )
        # Where the floating-point estimate is below this bound, uint64 arithmetic cannot overflow.
        exact_sums = np.square(
            np.abs(offsets * self.n - remainders).astype(np.uint64)
        ).sum(axis=1)
        return pa.array(
            exact_sums.astype(np.int64), mask=~in_range | (exact_sums > MAX_LONG)
        )

    def _offsets(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        quotients, remainders = (
            np.array([divmod(total, self.n) for total in self.sums], np.int64)
            .reshape(-1, 2)
            .T
        )
        return as_matrix(vectors, len(self.sums), self.fill) - quotients, remainders


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA model: unit-norm ``components`` as columns, descending ``variances``, and the total variance."""

    mean: Mean
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    def whiten(self, vectors: pa.Array) -> np.ndarray:
        return self.mean.centre(vectors) @ (self.components / np.sqrt(self.variances))

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``vec_id``, the ``whitened`` vector and the ``deviation`` from the mean, for training or new data."""
        broadcast_model = vectors.sparkSession.sparkContext.broadcast(self)

        def whiten_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whitened = broadcast_model.value.whiten(batch["vector"])
                whitened_lists = list_array(
                    whitened.ravel(), np.arange(len(batch) + 1) * whitened.shape[1]
                )
                columns = [
                    batch["vec_id"],
                    whitened_lists,
                    broadcast_model.value.mean.deviations(batch["vector"]),
                ]
                yield pa.record_batch(columns, ["vec_id", "whitened", "deviation"])

        schema = "vec_id bigint, whitened array<double>, deviation bigint"
        return vectors.select("vec_id", "vector").mapInArrow(whiten_batches, schema)

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of whitened ``vectors`` and the identity."""
        size = len(self.variances)
        return float(
            np.abs(compute_covariance(vectors, self.whiten, size) - np.eye(size)).max(
                initial=0
            )
        )


def fit_whitening(
    vectors: DataFrame, n_components: int = 32, fill: int = 0
) -> WhiteningModel:
    """Fit a whitening model on all rows from ``to_integer_vectors``, using the population covariance (divisor n).

    Zero-variance directions cannot be scaled and are dropped, so low-rank data may yield fewer than ``n_components``:
    none for an empty table, a single vector or identical vectors. Components with equal variance form an arbitrary
    orthonormal basis of their subspace. Rows are not deduplicated, and other columns are ignored.
    Shorter vectors are padded with ``fill`` to the maximum vector length.
    """
    mean = Mean.of(vectors, fill)
    covariance = compute_covariance(vectors, mean.centre, len(mean.sums))
    variances, eigenvectors = leading_eigenpairs(covariance, n_components)
    has_variance = variances > roundoff_tolerance(covariance)
    return WhiteningModel(
        mean,
        eigenvectors[:, has_variance],
        variances[has_variance],
        float(covariance.trace()),
    )


def compute_covariance(
    vectors: DataFrame, centre_fn: Callable[[pa.Array], np.ndarray], size: int
) -> np.ndarray:
    """Compute the ``size`` x ``size`` covariance of ``centre_fn(vector)`` from per-task upper-triangular product sums.

    Appending a column of ones yields the row count and the residual mean from the same matrix product.
    """
    triangle = np.triu_indices(size + 1)

    def sum_outer_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size + 1, size + 1))
        for batch in batches:
            rows = np.column_stack((centre_fn(batch["vector"]), np.ones(len(batch))))
            products += rows.T @ rows
        cells = products[np.triu_indices(size + 1)]
        yield pa.record_batch(
            [np.flatnonzero(cells), cells[cells != 0]], ["cell", "product"]
        )

    partials = vectors.select("vector").mapInArrow(
        sum_outer_products, "cell bigint, product double"
    )
    cells, totals = (
        column.to_numpy()
        for column in partials.groupBy("cell").sum("product").toArrow().columns
    )
    moments = np.zeros((size + 1, size + 1))
    moments[triangle[0][cells], triangle[1][cells]] = moments[
        triangle[1][cells], triangle[0][cells]
    ] = totals
    moments /= max(moments[size, size], 1)
    return moments[:size, :size] - np.outer(moments[size, :size], moments[size, :size])
