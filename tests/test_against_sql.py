"""Tests that every query with a reference SQL statement matches that statement's result in DuckDB."""

from importlib import import_module

import pytest

from authsift.session import configured, run_together
from tests.helpers import LARGE_SCALE_CONF, assert_same_rows, run_sql

TOPICS = ["alerts", "anomalies", "hunting", "ingest", "places", "reports", "upkeep"]


def queries_with_sql():
    for topic in TOPICS:
        query_module = import_module(f"authsift.plans.{topic}")
        for name, sql in vars(import_module(f"authsift.plans.{topic}_sql")).items():
            query = getattr(query_module, name.lower(), None)
            if name.isupper() and callable(query):
                yield pytest.param(query, sql, id=name.lower())


@pytest.fixture(scope="module")
def session_as_if_huge(spark):
    session = spark.newSession()
    with configured(session, LARGE_SCALE_CONF):
        yield session


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(
    spark, session_as_if_huge, data_dir, odd_dir, empty_dir, query, sql
):
    """Compare results on sample, empty and edge-case data.

    Edge-case data is checked under both the default and large-scale configs. The four comparisons run concurrently.
    """

    def assert_matches_sql(session, input_dir: str) -> None:
        expected = run_sql(sql, input_dir)
        assert expected or input_dir == empty_dir
        assert_same_rows(query(session, input_dir), expected)

    run_together(
        spark,
        lambda: assert_matches_sql(spark, data_dir),
        lambda: assert_matches_sql(spark, empty_dir),
        lambda: assert_matches_sql(spark, odd_dir),
        lambda: assert_matches_sql(session_as_if_huge, odd_dir),
    )
