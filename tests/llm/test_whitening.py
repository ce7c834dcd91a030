import math

import numpy as np
import pytest

from authsift.llm.queries import whitened_embeddings
from authsift.llm.spectral import leading_eigenpairs, polar_factor
from authsift.llm.whitening import fit_whitening
from tests.helpers import table

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"

SPECTRA = {
    "even": np.arange(64.0),
    "graded": 10.0 ** -np.arange(20),
    "repeated": np.repeat([5.0, 2.0, 0.0], 7),
    "clustered": 1 + 1e-13 * np.arange(30),
    "shift on an eigenvalue": np.array([-1.0, 0.0, 1.0]),
    "one outlier": np.array([1e9, *[1.0] * 40]),
    "equal": np.ones(9),
    "zero": np.zeros(4),
    "single": np.array([3.0]),
}


@pytest.mark.parametrize("name", SPECTRA)
@pytest.mark.parametrize("seed", range(5))
def test_eigenpairs_are_accurate_to_double_precision(name, seed):
    spectrum = SPECTRA[name]
    rotation = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(spectrum),) * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = leading_eigenpairs(matrix, 32)
    tolerance = 1e-13 * np.abs(spectrum).max()
    np.testing.assert_allclose(
        values, np.sort(spectrum)[::-1][:32], rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(
        matrix @ vectors, vectors * values, rtol=0, atol=tolerance
    )
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


def test_initial_shift_equal_to_eigenvalue_is_replaced():
    values, _ = leading_eigenpairs(np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]), 3)
    np.testing.assert_allclose(values, [2 + math.sqrt(2), 2, 2 - math.sqrt(2)])


def test_polar_factor_matches_svd():
    matrix = np.random.default_rng(0).standard_normal((40, 40))
    left, _, right = np.linalg.svd(matrix)
    np.testing.assert_allclose(polar_factor(matrix), left @ right, atol=1e-12)


def test_query_matches_dense_eigendecomposition(spark, data_dir):
    rows = sorted(table(data_dir, "embeddings"), key=lambda row: row["vec_id"])
    x = (
        np.floor(64 * np.array([row["embedding"] for row in rows], float)).astype(
            np.int64
        )
        + 1_000_000
    )
    n = len(x)
    centred = (len(x) * x - x.sum(axis=0)) / len(x)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :32]

    result = (
        whitened_embeddings(spark, data_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(n, 32) for name in result.column_names
    }
    assert (actual["component"] == np.arange(1, 33)).all() and (actual["n"] == n).all()
    assert (actual["deviation"].T == np.square(n * x - x.sum(axis=0)).sum(axis=1)).all()
    signs = np.sign((actual["whitened"] * expected).sum(axis=0))
    np.testing.assert_allclose(actual["whitened"] * signs, expected, atol=1e-9)
    np.testing.assert_allclose(
        actual["explained"][0], values[::-1][:32] / values.sum(), rtol=1e-12
    )
    assert 0 < actual["identity_error"].max() < 1e-12


def test_whitening_is_invariant_to_partitioning_and_large_offset(spark):
    values = np.random.default_rng(1).integers(-9, 9, (300, 6)) * np.arange(1, 7)
    results = []
    for offset, num_partitions in [(0, 1), (2**60, 7)]:
        vectors = spark.createDataFrame(
            list(enumerate((values + offset).tolist())), VECTOR_SCHEMA
        ).repartition(num_partitions)
        results.append(sorted(fit_whitening(vectors, 4).apply(vectors).collect()))
    assert [row.deviation for row in results[0]] == [
        row.deviation for row in results[1]
    ]
    np.testing.assert_allclose(
        *([row.whitened for row in rows] for rows in results), atol=1e-12
    )


def test_handles_equal_variances_duplicate_rows_and_column_name_collisions(spark):
    corners = [
        (1, [1, 1, 7]),
        (2, [1, -1, 7]),
        (None, [-1, 1, 7]),
        (4, [-1, -1, 7]),
    ] * 2
    vectors = spark.createDataFrame(corners, VECTOR_SCHEMA).selectExpr(
        "*", "'own' AS whitened", "'own' AS deviation"
    )
    model = fit_whitening(vectors)
    assert (
        model.explained.tolist() == [0.5, 0.5] and model.identity_error(vectors) < 1e-14
    )
    assert [
        (len(row.whitened), row.deviation) for row in model.apply(vectors).collect()
    ] == [(2, 128)] * 8


def test_identity_error_is_measured_on_the_given_vectors(spark):
    model = fit_whitening(spark.createDataFrame([(1, [-1]), (2, [1])], VECTOR_SCHEMA))
    assert model.identity_error(
        spark.createDataFrame([(1, [8]), (2, [12])], VECTOR_SCHEMA)
    ) == pytest.approx(3)


def test_deviation_is_null_on_int64_overflow(spark):
    model = fit_whitening(spark.createDataFrame([(0, [0])], VECTOR_SCHEMA))
    max_safe_value = math.isqrt(2**63 - 1)
    vectors = spark.createDataFrame(
        [(1, [max_safe_value]), (2, [max_safe_value + 1]), (3, [-(2**61)])],
        VECTOR_SCHEMA,
    )
    assert [row.deviation for row in model.apply(vectors).collect()] == [
        max_safe_value**2,
        None,
        None,
    ]


@pytest.mark.parametrize(
    "usable, expected",
    [
        ([], []),
        ([(1, [0.5, 0.25])], []),
        ([(1, [0.5, 0.25]), (2, [0.5, 0.25])], []),
        (
            [(1, []), (2, [0.0, 0.25])],
            [(1, 1, 2, 256, -1.0, 1.0, 0.0), (2, 1, 2, 256, 1.0, 1.0, 0.0)],
        ),
    ],
)
def test_query_handles_degenerate_and_invalid_embeddings(
    spark, tmp_path, usable, expected
):
    invalid_rows = [
        (7, None),
        (8, [None, 1.0]),
        (9, [math.nan, 1.0]),
        (10, [1.0, math.inf]),
    ]
    spark.createDataFrame(usable + invalid_rows, EMBEDDING_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert (
        sorted(map(tuple, whitened_embeddings(spark, str(tmp_path)).collect()))
        == expected
    )
