import math
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from authsift.llm.clustering import (
    Segment,
    cluster_vectors,
    encode_segments,
    init_centroids,
)
from authsift.llm.queries import embedding_clusters
from authsift.llm.vectors import MAX_LONG, to_integer_vectors
from tests.helpers import assert_same_rows, table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int = 3
) -> tuple[list, list[dict]]:
    """Run brute-force k-means using Python's arbitrary-precision integers."""

    def sampling_key(row: tuple) -> tuple:
        return row[0] is None, sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]

    def find_nearest_centroid(vector: list[int]) -> tuple[int, int]:
        return min(
            (sum((a - b) ** 2 for a, b in zip(vector, centroid)), n)
            for n, centroid in enumerate(centroids)
        )

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:k]]
    for _ in range(rounds):
        clusters = [[] for _ in centroids]
        for _, vector in rows:
            clusters[find_nearest_centroid(vector)[1]].append(vector)
        centroids = [
            [sum(x) // len(x) for x in zip(*cluster)] or previous
            for cluster, previous in zip(clusters, centroids)
        ]
    assignments = [(vec_id, *find_nearest_centroid(vector)) for vec_id, vector in rows]
    return centroids, [
        {"vec_id": i, "cluster": n, "distance": min(d, MAX_LONG)}
        for i, d, n in assignments
    ]


def assert_matches_reference_kmeans(
    spark, rows: list[tuple], k: int, **options
) -> None:
    vectors = (
        spark.createDataFrame(rows, VECTOR_SCHEMA)
        .repartition(3)
        .selectExpr("*", "'own' AS cluster", "1 AS lot")
    )
    actual = cluster_vectors(vectors, len(rows[0][1]), k, **options)
    centroids, members = reference_kmeans(rows, k)
    assert actual.centroids.tolist() == centroids
    assert_same_rows(actual.members, members)
    assert actual.inertias == [
        sum(m["distance"] for m in members if m["cluster"] == n)
        for n in range(len(centroids))
    ]


def test_query_matches_reference_kmeans(spark, data_dir):
    rows = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in table(data_dir, "embeddings")
    ]
    centroids, members = reference_kmeans(rows, 16)
    inertias = [
        sum(member["distance"] for member in members if member["cluster"] == n)
        for n in range(16)
    ]
    for member in members:
        digest = sha256(
            ",".join(map(str, centroids[member["cluster"]])).encode()
        ).hexdigest()
        member |= {
            "cluster_inertia": inertias[member["cluster"]],
            "inertia": sum(inertias),
            "centroid_sha256": digest,
        }
    assert_same_rows(embedding_clusters(spark, data_dir), members)


@pytest.mark.parametrize("block_width, segment_rows", [(1, 7), (3, 50), (9, 65_536)])
def test_result_is_independent_of_block_and_segment_size(
    spark, block_width, segment_rows
):
    """A narrow value range forces ties. A third of the rows share a vector, one is duplicated and one has a null ID."""
    rows = list(enumerate(np.random.default_rng(0).integers(-2, 2, (200, 7)).tolist()))
    rows += [(1000 + n, rows[0][1]) for n in range(100)] + [rows[1], (None, [5] * 7)]
    assert_matches_reference_kmeans(
        spark, rows, 16, block_width=block_width, segment_rows=segment_rows
    )


@pytest.mark.parametrize("believed_rows", [0, 3000, 10**7])
def test_initial_centroids_are_independent_of_estimated_row_count(spark, believed_rows):
    vectors = spark.range(3000).selectExpr("id AS vec_id", "array(id) AS vector")
    expected, _ = reference_kmeans([(n, [n]) for n in range(3000)], 16, rounds=0)
    assert init_centroids(vectors, believed_rows, 16, seed=1).tolist() == expected


def test_fewer_vectors_than_clusters_and_empty_clusters(spark):
    assert_matches_reference_kmeans(
        spark, [(1, [-3, 4]), (2, [-3, 4]), (None, [0, -1])], 16
    )


def test_large_components_do_not_lose_precision(spark):
    values = np.random.default_rng(1).integers(-(2**61), 2**61, (30, 3)).tolist()
    assert_matches_reference_kmeans(
        spark, list(enumerate(values + [[x + 1 for x in row] for row in values])), 25
    )


def test_encoding_is_lossless_and_deduplicates_subvectors():
    vectors = np.random.default_rng(2).integers(-3, 3, (500, 5))
    segment = Segment.encode(pa.array(range(500)), vectors, 2)
    assert (segment.decode() == vectors).all()
    assert [len(entries) for entries in segment.dictionaries] == [36, 36, 6]


def test_rejects_segment_size_exceeding_code_range(spark):
    with pytest.raises(ValueError):
        encode_segments(spark.createDataFrame([], VECTOR_SCHEMA), segment_rows=65_537)


def test_invalid_vectors_are_excluded(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 0.0],
        [1.0, 2.0, 3.0],
    ]
    embeddings = spark.createDataFrame(
        [(-1, [-0.01, 0.5]), (-2, [3e38, 0.0]), *enumerate(invalid_vectors)],
        EMBEDDING_SCHEMA,
    )
    actual = cluster_vectors(to_integer_vectors(embeddings), 2)
    assert sorted(actual.centroids.tolist()) == [[-1, 32], [2**61, 0]]
    assert sorted(row.vec_id for row in actual.members.collect()) == [-2, -1]


def test_query_handles_empty_table(spark, tmp_path):
    spark.createDataFrame([], EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert embedding_clusters(spark, str(tmp_path)).collect() == []
