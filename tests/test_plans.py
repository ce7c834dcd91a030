"""Physical plan tests that catch performance regressions not noticeable on small datasets."""

import re
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from authsift.analytics.alert_review import evidence, incidents, successes_after_alerts
from authsift.analytics.alerts import detect_bruteforce
from authsift.analytics.intake import dedupe, quality_by_day
from authsift.functions.plain_events import is_plain_event
from authsift.operators.prefixes import join_first_prefix_match
from authsift.operators.skew import MIN_SLICE_ROWS
from authsift.plans import anomalies, places, reports
from authsift.session import (
    CHECKPOINT_DIR,
    configured,
    materialize,
    run_together,
    get_shared_dir,
    new_work_dir,
)
from authsift.sources.storage import exists, scratch_scope, write_scratch_table
from authsift.sources.tables import load_events


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("analysis", "scans"),
    [
        (detect_bruteforce, 1),
        (incidents, 1),
        (quality_by_day, 1),
        (evidence, 2),
        (successes_after_alerts, 2),
    ],
)
def test_event_scan_count_across_all_query_jobs(spark, data_dir, analysis, scans):
    events_df = load_events(spark, data_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with configured(spark, {MIN_SLICE_ROWS: "200"}):
        analysis(events_df.mapInArrow(count_rows, events_df.schema)).toArrow()
    assert rows_read.value == scans * events_df.count()


def test_both_rules_share_one_shuffle(spark, data_dir, plan_of):
    assert (
        plan_of(detect_bruteforce(load_events(spark, data_dir))).count("Exchange") == 1
    )


def test_deduplication_does_not_sort(spark, data_dir, plan_of):
    assert "Sort" not in plan_of(dedupe(load_events(spark, data_dir)))


def test_most_events_bypass_xml_parser(spark, data_dir):
    assert (
        load_events(spark, data_dir)
        .agg(F.avg(is_plain_event(F.col("raw_event")).cast("int")))
        .first()[0]
        > 0.8
    )


def test_trailing_window_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(event_time" in plan_of(
        anomalies.recent_ip_failure_features(spark, data_dir)
    )


def test_geo_enrichment_uses_one_broadcast_join_and_no_shuffle(
    spark, data_dir, plan_of
):
    plan = plan_of(places.geo_enrich_failures(spark, data_dir))
    assert set(re.findall(r"Exchange \w+\((\w+)", plan)) == {"List"}
    assert re.findall(r"\w+Join", plan) == ["BroadcastHashJoin"]


def test_prefix_join_plan_does_not_grow_with_distinct_lengths_or_filter(spark, plan_of):
    def explain_join(prefix_expr: str) -> str:
        prefixes_df = spark.range(1, 201).selectExpr(
            "201 - id AS list_pos", f"{prefix_expr} AS prefix"
        )
        joined_df = join_first_prefix_match(
            spark.range(9).selectExpr("string(id) AS text"), "text", prefixes_df
        )
        return plan_of(joined_df.filter("entry.list_pos > 3"))

    fixed_length_plan = explain_join("string(1000 + 2 * id)")
    mixed_length_plan = explain_join("repeat('1', int(id))")
    assert (
        mixed_length_plan.count("\n") == fixed_length_plan.count("\n")
        and mixed_length_plan.count("CASE WHEN") < 15
    )


def test_prefix_list_over_limit_is_not_broadcast(spark, data_dir, as_if_huge, plan_of):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" not in plan_of(places.geo_enrich_failures(spark, data_dir))


def test_daily_top_attackers_applies_group_limit_before_shuffle(
    spark, data_dir, plan_of
):
    assert re.search(
        "WindowGroupLimit.*Partial",
        plan_of(reports.daily_top_attackers(spark, data_dir)),
    )


def test_intermediate_data_uses_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_DIR, tmp_path.as_uri())
    assert new_work_dir(session, "test").startswith(tmp_path.as_uri())
    assert materialize(session.range(3)).count() == 3
    assert len(list(tmp_path.iterdir())) == len(list(tmp_path.glob("*/rdd-*"))) == 1


def test_scratch_scope_deletes_only_its_own_tables_across_threads(spark):
    def write_scratch_file() -> str:
        return write_scratch_table(spark.range(1), "test").inputFiles()[0]

    unscoped_file = write_scratch_file()
    with scratch_scope(spark):
        outer_file = write_scratch_file()
        with scratch_scope(spark):
            inner_files = run_together(spark, write_scratch_file, write_scratch_file)
        assert exists(spark, outer_file) and not any(
            exists(spark, file) for file in inner_files
        )
    assert exists(spark, unscoped_file) and not exists(spark, outer_file)


def test_cluster_session_never_falls_back_to_local_dir():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(cluster_session)
