"""Invariant and accuracy tests for the anomaly model, clustering and sketches."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from authsift.analytics.anomalies import (
    detect_daily_anomalies,
    explain_anomalies,
    score_ips,
)
from authsift.analytics.features import IP_FEATURES, hourly_ip_features, ip_features
from authsift.analytics.report_rows import anomaly_rows
from authsift.analytics.sketches import heavy_hitters
from authsift.functions.times import utc_day
from authsift.operators import isolation_forest
from authsift.operators.isolation_forest import ForestSettings, fit_and_score
from authsift.plans import anomalies, hunting, reports
from authsift.sources.tables import load_events
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    assert_valid_anomaly_scores,
    select_columns,
    to_feature_vector,
    records,
    table,
)
from tests.made_up import make_events_df, login

FEATURE_SCHEMA = (
    "ip string, total_failures long, distinct_user_count long, failures_per_min double"
)


def load_timestamped_failures(data_dir):
    rows = brute_force.timestamped_failures(table(data_dir, "auth_events"))
    hours = (
        row["event_time"].replace(minute=0, second=0, microsecond=0) for row in rows
    )
    return [
        row | {"hour_start": hour, "event_day": hour.date()}
        for row, hour in zip(rows, hours)
    ]


def test_anomalous_ips(spark, any_dir):
    assert_valid_anomaly_scores(
        anomalies.anomalous_ips(spark, any_dir),
        brute_force.recent_features(table(any_dir, "auth_events"), 60),
        0.05,
    )


def test_anomalous_accounts(spark, any_dir):
    user_failures = [
        row for row in load_timestamped_failures(any_dir) if row["username"]
    ]
    features = brute_force.features(
        user_failures, "username", variety=("distinct_ip_count", "ip")
    )
    assert_valid_anomaly_scores(
        anomalies.anomalous_accounts(spark, any_dir), features, 0.05
    )


def test_logs_to_anomalies(spark, any_dir):
    events = brute_force.folder_events(table(any_dir, "log_files"))
    assert_valid_anomaly_scores(
        anomalies.logs_to_anomalies(spark, any_dir),
        brute_force.recent_features(events, 120),
        0.1,
    )


@pytest.mark.parametrize("window", [None, timedelta(minutes=10)])
def test_scores_approximate_larger_reference_forest(spark, data_dir, window):
    rows = records(score_ips(ip_features(load_events(spark, data_dir), window)))
    scores = brute_force.isolation_scores(
        [to_feature_vector(row) for row in rows], trees=1000
    )
    expected = -np.array([scores[to_feature_vector(row)] for row in rows])
    assert [row["anomaly_score"] for row in rows] == pytest.approx(
        expected - np.quantile(expected, 0.05), abs=0.06
    )


def test_scores_depend_on_seed_but_not_partitioning(spark, data_dir):
    features_df = ip_features(load_events(spark, data_dir))
    scores = sorted(score_ips(features_df.coalesce(1)).collect())
    assert scores == sorted(score_ips(features_df.repartition(7)).collect())
    assert scores != sorted(score_ips(features_df, ForestSettings(seed=1)).collect())


@pytest.mark.parametrize("count", [1, 2, 300])
def test_identical_feature_vectors_score_zero(spark, count):
    df = spark.createDataFrame(
        [(str(n), 3, [0, None][n % 2], 1.5) for n in range(count)], FEATURE_SCHEMA
    )
    assert (
        score_ips(df).select("anomaly_score", "anomaly_flag").collect()
        == [(0.0, False)] * count
    )


def test_daily_backfill(spark, any_dir):
    rows_by_day = brute_force.group(
        records(anomalies.daily_anomaly_backfill(spark, any_dir)), "event_day"
    )
    expected = brute_force.group(
        brute_force.features(load_timestamped_failures(any_dir), "event_day", "ip"),
        "event_day",
    )
    assert rows_by_day.keys() == expected.keys()
    for day, rows in rows_by_day.items():
        assert_valid_anomaly_scores(rows, expected[day], 0.05)


def test_daily_scores_match_single_day_run(spark, data_dir, monkeypatch):
    monkeypatch.setattr(isolation_forest, "ROWS_PER_SHARD", 100)
    events_df = load_events(spark, data_dir)
    day = load_timestamped_failures(data_dir)[-1]["event_day"]
    single_day_df = score_ips(
        ip_features(events_df.filter(utc_day("event_time") == day))
    )
    assert_same_rows(
        detect_daily_anomalies(events_df)
        .filter(F.col("event_day") == day)
        .drop("event_day"),
        single_day_df,
    )


def test_saved_model_scores_match_in_memory_model(spark, any_dir):
    rows = records(anomalies.score_with_saved_model(spark, any_dir))
    failures = load_timestamped_failures(any_dir)
    training_features = brute_force.features(
        [row for row in failures if row["event_day"] < failures[-1]["event_day"]],
        "hour_start",
        "ip",
    )
    assert_valid_anomaly_scores(
        [row for row in rows if row["in_training"]], training_features, 0.05
    )
    training_df = spark.createDataFrame(
        training_features, f"hour_start timestamp, {FEATURE_SCHEMA}"
    )
    expected_df = fit_and_score(training_df, ["hour_start", "ip"], IP_FEATURES)[
        0
    ].score(hourly_ip_features(load_events(spark, any_dir)))
    assert_same_rows(select_columns(rows, *expected_df.columns), expected_df)


@pytest.mark.parametrize("training_rows", [0, 1])
def test_model_with_fewer_than_two_training_rows_scores_zero(spark, training_rows):
    df = spark.createDataFrame([(str(n), n, n, 1.0) for n in range(4)], FEATURE_SCHEMA)
    model, _ = fit_and_score(df.limit(training_rows), ["ip"], IP_FEATURES)
    assert {row.anomaly_score for row in model.score(df).collect()} == {0.0}


def test_top_anomalous_ips(spark, any_dir):
    scored = records(score_ips(ip_features(load_events(spark, any_dir))))
    flagged = sorted(
        (row for row in scored if row.pop("anomaly_flag")),
        key=lambda row: (row["anomaly_score"], row["ip"]),
    )
    expected = [
        row | {"rank_no": rank} for rank, row in enumerate(flagged[:100], start=1)
    ]
    assert_same_rows(anomalies.top_anomalous_ips(spark, any_dir), expected)


def test_failures_are_enriched_with_ip_anomaly_scores(spark, any_dir):
    scores_by_ip = {
        row["ip"]: row | {"scored": True}
        for row in records(anomalies.anomalous_ips(spark, any_dir))
    }
    unscored = {"scored": False, "anomaly_score": None, "anomaly_flag": False}
    expected = [
        row | scores_by_ip.get(row["ip"], unscored)
        for row in brute_force.failures(table(any_dir, "auth_events"))
    ]
    flagged_df = anomalies.flag_failure_events(spark, any_dir)
    assert_same_rows(flagged_df, select_columns(expected, *flagged_df.columns))


def test_rules_vs_model_and_report_rows(spark, any_dir):
    failures = load_timestamped_failures(any_dir)
    comparison_df = anomalies.rules_vs_model(spark, any_dir)
    assert_valid_anomaly_scores(
        comparison_df, brute_force.recent_features(failures, 120), 0.1
    )
    alert_counts = Counter(
        alert["flag_value"]
        for alert in brute_force.alerts(failures)
        if alert["flag_type"] == "ip"
        and alert["last_seen"] >= failures[-1]["event_time"] - timedelta(hours=2)
    )
    for row in records(comparison_df):
        assert row["recent_alerts"] == alert_counts[row["ip"]]
        verdicts = (
            ["rule_only", "both"]
            if row["ip"] in alert_counts
            else ["neither", "model_only"]
        )
        assert row["verdict"] == verdicts[row["anomaly_flag"]]
    assert_same_rows(
        anomalies.anomaly_report_rows(spark, any_dir), anomaly_rows(comparison_df)
    )


def test_anomaly_rows_are_formatted_as_strings(spark):
    rows = [
        ("a", 12345, 2, 12345678.006, -0.00001, True),
        ("b", 1, 1, 1e-9, 0.0, False),
    ]
    scored_df = spark.createDataFrame(
        rows, f"{FEATURE_SCHEMA}, anomaly_score double, anomaly_flag boolean"
    )
    assert anomaly_rows(scored_df).collect() == [
        ("a", "12345", "2", "12345678.01", "-0.0000", "True"),
        ("b", "1", "1", "0.00", "0.0000", "False"),
    ]


def test_baseline_and_feature_contributions_sum_to_score(spark, any_dir):
    rows = records(anomalies.explain_anomalies(spark, any_dir))
    flagged_df = (
        anomalies.anomalous_ips(spark, any_dir)
        .filter("anomaly_flag")
        .drop("anomaly_flag")
    )
    assert_same_rows(select_columns(rows, *flagged_df.columns), flagged_df)
    for row in rows:
        total_contribution = sum(row[f"{name}_contribution"] for name in IP_FEATURES)
        assert row["typical_score"] + total_contribution == pytest.approx(
            row["anomaly_score"]
        )


def test_explanation_identifies_injected_outlier_feature(spark):
    def make_failures(ip, failure_count, user_count, interval_seconds):
        return [
            login(i * interval_seconds, ip, f"user{i % user_count}")
            for i in range(failure_count)
        ]

    inliers = [
        row
        for n in range(200)
        for row in make_failures(f"usual{n}", 20 + n % 9, 1 + n % 4, 60 + n % 11)
    ]
    outliers = make_failures("total_failures", 400, 2, 62) + make_failures(
        "distinct_user_count", 24, 24, 65
    )
    outliers += make_failures("failures_per_min", 24, 2, 1)
    main_feature_by_ip = {
        row.ip: row.main_feature
        for row in explain_anomalies(
            make_events_df(spark, inliers + outliers), window=None
        ).collect()
    }
    assert [main_feature_by_ip[name] for name in IP_FEATURES] == IP_FEATURES


def test_attacker_clusters(spark, any_dir):
    rows = records(hunting.attacker_clusters(spark, any_dir))
    assert_same_rows(
        select_columns(rows, "ip", *IP_FEATURES),
        brute_force.features(load_timestamped_failures(any_dir), "ip"),
    )
    if not rows:
        return
    points = np.log1p([to_feature_vector(row) for row in rows])
    labels = np.array([row["cluster_no"] for row in rows])
    means = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert [row["distance"] for row in rows] == pytest.approx(
        np.linalg.norm(points - means[labels], axis=1), abs=1e-9
    )
    assert np.bincount(labels).tolist() == sorted(np.bincount(labels), reverse=True)

    def compute_reference_kmeans_cost(rng) -> float:
        centroids = [rng.choice(points)]
        for step in range(100):
            sq_distances = np.square(points[:, None] - centroids).sum(axis=2)
            if step < 4:
                centroids.append(
                    rng.choice(
                        points,
                        p=sq_distances.min(axis=1) / sq_distances.min(axis=1).sum(),
                    )
                )
            else:
                centroids = [
                    points[sq_distances.argmin(axis=1) == label].mean(axis=0)
                    for label in set(sq_distances.argmin(axis=1))
                ]
        return sq_distances.min(axis=1).sum()

    best_cost = min(
        compute_reference_kmeans_cost(np.random.default_rng(seed)) for seed in range(10)
    )
    assert sum(row["distance"] ** 2 for row in rows) <= 1.1 * best_cost


def test_rolling_distinct_counts(spark, any_dir):
    events = [
        row
        for row in brute_force.fill_null_strings(table(any_dir, "auth_events"))
        if row["event_time"]
    ]
    rows = records(reports.approx_rolling_uniques(spark, any_dir))
    assert {row["event_day"]: row["event_count"] for row in rows} == Counter(
        row["event_time"].date() for row in events
    )
    for row in rows:
        for period, days in (("day", 1), ("week", 7)):
            exact = brute_force.totals(
                [
                    e
                    for e in events
                    if 0 <= (row["event_day"] - e["event_time"].date()).days < days
                ]
            )
            assert row[f"{period}_ips"] == pytest.approx(exact["unique_ips"], rel=0.03)
            assert row[f"{period}_users"] == pytest.approx(
                exact["unique_users"], rel=0.03
            )


def assert_heavy_hitters(actual_df, failures):
    counts = Counter(
        (name, row[name])
        for row in failures
        for name in ("ip", "username")
        if row[name]
    )
    estimates = {
        (row["flag_type"], row["flag_value"]): row for row in records(actual_df)
    }
    assert {
        key for key, count in counts.items() if count * 1000 >= len(failures)
    } <= estimates.keys()
    for key, row in estimates.items():
        assert row["all_failures"] == len(failures)
        assert (
            abs(row["est_failures"] - counts[key]) * 2000
            <= len(failures)
            <= counts[key] * 2000
        )


def test_heavy_hitters(spark, any_dir):
    assert_heavy_hitters(
        reports.approx_heavy_hitters(spark, any_dir),
        brute_force.failures(table(any_dir, "auth_events")),
    )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    failures_df = spark.range(200_000, numPartitions=5).selectExpr(
        "'failed_login' AS event_type",
        "string(if(id % 1000 < 40, id % 1000, id)) AS ip",
        "concat('ü', int(1 / (rand(1) + 1e-6)) * (id % 2) + id * (1 - id % 2)) AS username",
    )
    assert_heavy_hitters(heavy_hitters(failures_df), records(failures_df))


def test_feature_quantiles(spark, any_dir):
    features = brute_force.features(
        load_timestamped_failures(any_dir), "hour_start", "ip"
    )
    rows = records(anomalies.approx_feature_quantiles(spark, any_dir))
    assert (
        len(brute_force.group(rows, "feature", "pct"))
        == len(rows)
        == (12 if features else 0)
    )
    for row in rows:
        values = np.array([feature[row["feature"]] for feature in features])
        assert row["row_count"] == len(values)
        assert (values < row["estimate"]).mean() <= row["pct"] / 100 + 0.001
        assert (values <= row["estimate"]).mean() >= row["pct"] / 100 - 0.001
