"""Compare the embedding and quality queries with their reference SQL, on the sample tables plus edge-case rows."""

import math

import pytest

from authsift.llm import queries, queries_sql
from authsift.llm.tables import SCHEMAS, load
from tests.helpers import assert_same_rows
from tests.llm.corpus import DOC_SCHEMA, make_repetitive_rows, run_sql_on


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    valid_vector = [-0.3, 0.01] * 32
    vectors = [
        None,
        *(
            [invalid_value, *valid_vector[1:]]
            for invalid_value in (None, math.nan, -math.inf)
        ),
        *[valid_vector] * 300,
    ]
    edge_cases = {
        "embeddings": spark.createDataFrame(
            [*enumerate(vectors, -999), *[(-1, valid_vector)] * 2],
            SCHEMAS["embeddings"],
        ),
        "documents": spark.createDataFrame(
            [*make_repetitive_rows(), (-99, "a\n\na\r\na\n \n \nb\xa0c 😀\x0b#<>")],
            DOC_SCHEMA,
        ),
    }
    for name, df in edge_cases.items():
        load(spark, data_dir, name).select(df.columns).union(df).write.parquet(
            f"{corpus_dir}/{name}.parquet"
        )
    return corpus_dir


def test_embedding_clusters_match_sql(spark, folder):
    expected = run_sql_on(
        queries_sql.EMBEDDING_CLUSTERS, embeddings=load(spark, folder, "embeddings")
    )
    assert_same_rows(queries.embedding_clusters(spark, folder), expected)


def test_embedding_deviations_match_sql(spark, folder):
    expected = run_sql_on(
        queries_sql.EMBEDDING_DEVIATIONS, embeddings=load(spark, folder, "embeddings")
    )
    assert_same_rows(
        queries.whitened_embeddings(spark, folder)
        .filter("component = 32")
        .select(*expected[0]),
        expected,
    )


def test_base_quality_counts_match_sql(spark, folder):
    expected = run_sql_on(
        queries_sql.BASE_QUALITY_COUNTS, documents=load(spark, folder, "documents")
    )
    assert_same_rows(
        queries.quality_verdicts(spark, folder).select(*expected[0]), expected
    )
