"""Exact k-means on integer vectors, using dictionary-encoded subvectors.

The dimensions are split into narrow blocks, in which quantised vectors have low cardinality. Each block is losslessly
encoded once, as a dictionary of distinct subvectors and one code per vector. Each iteration builds a lookup table of
distances from the dictionary entries to the centroids, and a vector's distances are the sum of the rows for its codes.

As in a columnar file, each segment of the table has its own dictionaries. This bounds their size for any input and
avoids hot keys from duplicate vectors. Vectors are never shuffled: tasks emit only per-cluster sums.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.llm.arrays import list_array, lengths_to_offsets
from authsift.llm.tables import stored
from authsift.llm.vectors import (
    EXACT_SUM_TYPE,
    MAX_LONG,
    as_matrix,
    overflow_safe_dtype,
    magnitude,
)

BLOCK_WIDTH = 2
# Codes are two bytes wide, so a segment can hold up to 65,536 vectors.
CODE_DTYPE = np.dtype("<u2")
SEGMENT_ROWS = 16_384
SEGMENT_SCHEMA = "ids array<bigint>, dictionaries array<array<bigint>>, widths array<int>, codes binary"


class ClusteringResult(NamedTuple):
    """K-means output. ``members`` has ``vec_id, cluster, distance``; ``inertias`` sums those distances per cluster."""

    centroids: np.ndarray
    inertias: list[int]
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    dimensions: int,
    k: int = 16,
    rounds: int = 3,
    seed: int = 1,
    block_width: int = BLOCK_WIDTH,
    segment_rows: int = SEGMENT_ROWS,
) -> ClusteringResult:
    """Cluster the rows from ``to_integer_vectors`` that have exactly ``dimensions`` components.

    The initial centroids are the ``k`` vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, or all vectors if
    there are fewer; null ids sort last. Each of the ``rounds`` iterations assigns every vector to the nearest centroid
    by squared Euclidean distance, breaking ties by lowest index, and updates each centroid to the floored mean of its
    vectors. An empty cluster keeps its centroid. A final assignment pass follows the last iteration.

    Duplicate rows are all counted, other columns are ignored, and an empty table yields no centroids and no
    members. All arithmetic is exact, but reported distances are clamped to the maximum signed 64-bit value.
    """
    vectors = vectors.select("vec_id", "vector").filter(F.size("vector") == dimensions)
    segments = stored(
        encode_segments(vectors, block_width, segment_rows),
        "subvector-codes",
        large_rows=True,
    )
    n = segments.agg(F.sum(F.size("ids"))).first()[0] or 0
    centroids = init_centroids(vectors, n, k, seed).reshape(-1, dimensions)
    for _ in range(rounds):
        centroids = update_centroids(segments, centroids)
    members = stored(assign_clusters(segments, centroids), "clusters")
    inertias = dict(
        members.groupBy("cluster")
        .agg(F.sum(F.col("distance").cast("decimal(38, 0)")))
        .collect()
    )
    return ClusteringResult(
        centroids,
        [int(inertias.get(cluster, 0)) for cluster in range(len(centroids))],
        members,
    )


def init_centroids(vectors: DataFrame, n: int, k: int, seed: int) -> np.ndarray:
    """Sample the ``k`` vectors with the smallest seeded id hashes from about ``n`` vectors.

    The smallest hashes have the most leading zeros, so prefiltering on a zero prefix avoids every task sending ``k``
    vectors to the driver. If too few vectors match, the query is retried with a shorter prefix.
    """
    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    hashed = vectors.select(id_hash.alias("lot"), "vector")
    for prefix_length in range(int(math.log(max(n / (4 * k), 1), 16)), -1, -1):
        candidates = (
            hashed.filter(F.col("lot").startswith("0" * prefix_length))
            if prefix_length
            else hashed
        )
        if (
            len(
                sample := candidates.orderBy(F.asc_nulls_last("lot"), "vector")
                .limit(k)
                .collect()
            )
            == k
        ):
            break
    return np.array([row.vector for row in sample], np.int64)


def encode_segments(
    vectors: DataFrame, block_width: int = BLOCK_WIDTH, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Encode each partition as one ``SEGMENT_SCHEMA`` row per ``segment_rows`` vectors. Vector lengths must match."""
    if not 0 < segment_rows <= np.iinfo(CODE_DTYPE).max + 1:
        raise ValueError(
            f"Codes cannot tell apart the subvectors of {segment_rows} rows."
        )

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch(batches, segment_rows):
            yield Segment.encode(
                batch["vec_id"], as_matrix(batch["vector"]), block_width
            ).to_batch()

    return vectors.mapInArrow(encode, SEGMENT_SCHEMA)


def assign_clusters(segments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each encoded vector's ``vec_id``, nearest ``cluster`` and squared ``distance`` to its centroid."""

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            labels, distances = segment.nearest(centroids)
            columns = [
                segment.ids,
                labels.astype(np.int32),
                np.minimum(distances, MAX_LONG).astype(np.int64),
            ]
            yield pa.record_batch(columns, ["vec_id", "cluster", "distance"])

    return segments.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def update_centroids(segments: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task emits one sum per cluster and dimension, regardless of segment count."""
    sums = segments.mapInArrow(
        partial(_cluster_sums, centroids),
        "cell bigint, total decimal(38, 0), size bigint",
    )
    new_centroids = centroids.copy()
    for cell, total, size in (
        sums.groupBy("cell").agg(F.sum("total"), F.sum("size")).collect()
    ):
        new_centroids.flat[cell] = int(total) // size
    return new_centroids


@dataclass(frozen=True)
class Segment:
    """Dictionary-encoded vectors. Block ``b`` of the vector with id ``ids[i]`` is ``dictionaries[b][codes[b, i]]``."""

    ids: pa.Array
    dictionaries: list[np.ndarray]
    codes: np.ndarray

    @classmethod
    def encode(cls, ids: pa.Array, vectors: np.ndarray, block_width: int) -> "Segment":
        blocks = [
            _distinct_rows(vectors[:, offset : offset + block_width])
            for offset in range(0, vectors.shape[1], block_width)
        ]
        return cls(
            ids,
            [entries for entries, _ in blocks],
            np.array([codes for _, codes in blocks], CODE_DTYPE),
        )

    def decode(self) -> np.ndarray:
        return np.hstack(
            [entries[codes] for entries, codes in zip(self.dictionaries, self.codes)]
        )

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each vector's nearest centroid and the squared distance to it."""
        dtype = overflow_safe_dtype(
            centroids.shape[1] * (self._magnitude() + magnitude(centroids)) ** 2
        )
        distances = np.zeros((len(self.ids), len(centroids)), dtype)
        offset = 0
        for entries, codes in zip(self.dictionaries, self.codes):
            block = centroids[:, offset : (offset := offset + entries.shape[1])]
            distance_table = np.square(
                entries.astype(dtype)[:, None] - block.astype(dtype)
            ).sum(axis=2)
            distances += distance_table[codes]
        return distances.argmin(axis=1), distances.min(axis=1)

    def sums(self, labels: np.ndarray, k: int) -> np.ndarray:
        """Return the sum of each cluster's vectors, computed from per-cluster subvector counts."""
        dtype = overflow_safe_dtype(len(self.ids) * self._magnitude())
        sums = []
        for entries, codes in zip(self.dictionaries, self.codes):
            counts = np.bincount(
                labels * len(entries) + codes, minlength=k * len(entries)
            ).reshape(k, -1)
            sums.append(counts.astype(dtype) @ entries.astype(dtype))
        return np.hstack(sums)

    def to_batch(self) -> pa.RecordBatch:
        flat = [entries.ravel() for entries in self.dictionaries]
        lists = {
            "ids": self.ids,
            "dictionaries": list_array(
                np.concatenate(flat),
                lengths_to_offsets([len(values) for values in flat]),
            ),
            "widths": pa.array(
                [entries.shape[1] for entries in self.dictionaries], pa.int32()
            ),
        }
        columns = {
            name: list_array(values, np.array([0, len(values)]))
            for name, values in lists.items()
        }
        return pa.record_batch(columns | {"codes": [self.codes.tobytes()]})

    def _magnitude(self) -> int:
        return max(map(magnitude, self.dictionaries))


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[Segment]:
    for batch in batches:
        for ids, flat, widths, codes in zip(*batch.columns):
            dictionaries = [
                block.values.to_numpy().reshape(-1, width)
                for block, width in zip(flat, widths.as_py())
            ]
            yield Segment(
                ids.values,
                dictionaries,
                np.frombuffer(codes.as_buffer(), CODE_DTYPE).reshape(
                    len(dictionaries), -1
                ),
            )


def _cluster_sums(
    centroids: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    k, dimensions = centroids.shape
    totals = np.zeros(centroids.shape, object)
    sizes = np.zeros(k, np.int64)
    for segment in _iter_segments(batches):
        labels, _ = segment.nearest(centroids)
        totals += segment.sums(labels, k).astype(object)
        sizes += np.bincount(labels, minlength=k)
    cells = np.flatnonzero(np.repeat(sizes, dimensions))
    columns = [
        cells,
        pa.array(totals.flat[cells].tolist(), EXACT_SUM_TYPE),
        sizes[cells // dimensions],
    ]
    yield pa.record_batch(columns, ["cell", "total", "size"])


def _distinct_rows(block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and each input row's index into them."""
    order = np.lexsort(block.T)
    sorted_rows = block[order]
    is_run_start = np.concatenate(
        ([True], (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1))
    )
    codes = np.empty(len(block), np.int64)
    codes[order] = np.cumsum(is_run_start) - 1
    return sorted_rows[is_run_start], codes


def _rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of ``batch_size``. The last batch may be smaller."""
    buffered, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffered, batch[:remaining]])
            buffered = []
            batch = batch[remaining:]
            remaining = batch_size
        buffered = [*buffered, batch]
        remaining = remaining - len(batch)
    if remaining < batch_size:
        yield pa.concat_batches(buffered)
