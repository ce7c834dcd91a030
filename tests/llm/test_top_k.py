"""Tests for top-k search against brute-force scoring of all pairs."""

import math
import random

import duckdb
import numpy as np
import pytest

from authsift.llm import queries
from authsift.llm.top_k import Shard, quantize, top_k
from authsift.sources.tables import table_path
from tests.helpers import assert_same_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_top_k(rows, k):
    vectors = {}
    for vec_id, embedding in rows:
        if None not in (vec_id, embedding) and all(
            x is not None and math.isfinite(x) for x in embedding
        ):
            vectors[vec_id] = max(
                vectors.get(vec_id, []), [math.floor(64 * x) for x in embedding]
            )
    for query_id, query in vectors.items():
        scores = {
            vec_id: sum(map(math.prod, zip(query, vector)))
            for vec_id, vector in vectors.items()
        }
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in scores.items()
        )
        for rank, (score, vec_id) in enumerate(
            [hit for hit in ranked if hit[1] != query_id][:k], 1
        ):
            yield {
                "query_id": query_id,
                "rank": rank,
                "vec_id": vec_id,
                "score": -score,
            }


def make_edge_case_vectors():
    """Build edge-case vectors with few distinct components to force ties; a third of the rows share one vector."""
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-3, 3) / 128 for _ in range(4)] if n % 3 else [0.25] * 4)
        for n in range(-5, 400)
    ]
    rows += [
        (400, None),
        (401, [1.0, None]),
        (402, [math.nan]),
        (403, [-math.inf, 1.0]),
        (None, [1.0]),
        (404, []),
    ]
    return rows + [
        rows[7],
        (1, [0.5, 0.5]),
        (405, [1.0] * 9),
        (406, [2.0**24, 1 / 64]),
        (407, [2.0**40, 3 / 64]),
    ]


@pytest.mark.parametrize(
    "rows, shard_rows",
    [
        (make_edge_case_vectors(), 30),
        (make_edge_case_vectors(), 1000),
        (make_edge_case_vectors()[:4], 1),
        ([], 9),
    ],
)
def test_top_k_is_exact_regardless_of_sharding(spark, rows, shard_rows):
    vectors = quantize(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA).selectExpr(
            "*", "'own' as vector", "'own' as score"
        )
    )
    assert_same_rows(top_k(vectors, vectors, 5, shard_rows), brute_force_top_k(rows, 5))


def test_bounds_and_shared_thresholds_prune_clustered_vectors():
    rng = np.random.default_rng(0)
    ids = np.arange(8000)
    vectors = rng.integers(-500, 500, (16, 6))[ids % 16] + rng.integers(
        -20, 20, (8000, 6)
    )
    scores = np.where(ids[:50, None] == ids, -(10**9), vectors[:50] @ vectors.T)
    top_scores = np.sort(scores)[:, -3:]

    baseline_shard = Shard(ids, vectors)
    thresholded_shard = Shard(ids, vectors)
    *_, actual = baseline_shard.search(ids[:50], vectors[:50], np.full(50, -(2**63)), 3)
    assert (
        np.sort(actual.reshape(50, 3)) == top_scores
    ).all() and baseline_shard.scored < scores.size / 2
    *_, actual = thresholded_shard.search(
        ids[:50], vectors[:50], 2 * top_scores[:, -1], 3
    )
    assert not len(actual) and thresholded_shard.scored < baseline_shard.scored / 2


def test_nearest_neighbours_query_matches_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{table_path(data_dir, 'embeddings')}'"
        )
        expected = (
            connection.sql(queries.NEAREST_NEIGHBOURS_SQL).to_arrow_table().to_pylist()
        )
    assert_same_rows(queries.nearest_neighbours(spark, data_dir), expected)
