"""End-to-end batch job tests: a hand-verified sample day, full datasets, reruns and failure recovery."""

import csv
from collections import Counter
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from authsift import cli
from authsift.analytics import alert_review
from authsift.analytics.alerts import IP_RULE, USER_RULE, detect_bruteforce
from authsift.analytics.intake import is_late
from authsift.analytics.summaries import event_totals
from authsift.functions.times import utc_day
from authsift.jobs.alert_store import AlertStore
from authsift.jobs.event_store import IncrementalEventStore, write_daily_partitions
from authsift.jobs.feature_store import FeatureStore
from authsift.operators.bursts import DROP_SPARSE_ROWS
from authsift.plans import alerts, reports, upkeep
from authsift.session import configured
from authsift.sources.files import load_packed_files
from authsift.sources.publishing import SnapshotDraft, Publication
from authsift.sources.storage import VersionedTable
from authsift.sources.tables import load_events
from tests import brute_force
from tests.brute_force import FIELDS
from tests.helpers import (
    assert_same_rows,
    assert_valid_anomaly_scores,
    select_columns,
    records,
    table,
    write_files,
)
from tests.made_up import (
    START_TIME,
    make_xml_document,
    make_events_df,
    make_csv_extract,
    login,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def small_day(tmp_path):
    """Ten synthetic events: a burst of five failures, three isolated failures and two successes."""
    burst = [login(second, "203.0.113.10", "alice") for second in (1, 30, 60, 90, 110)]
    morning_events = [
        *burst,
        login(300, "198.51.100.22", "bob", 4624),
        login(600, "192.0.2.5", "charlie"),
    ]
    later_events = [
        login(3605, "198.51.100.22", "dan"),
        login(3670, "198.51.100.22", "dan"),
        login(4500, "203.0.113.10", "eve", 4624),
    ]
    return write_files(
        tmp_path / "logs",
        {
            "morning.xml": make_xml_document(morning_events),
            "later.xml": make_xml_document(later_events),
        },
    )


def read_csv(folder) -> list[dict]:
    return [
        row
        for part in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(part.read_text().splitlines(True))
    ]


def lookup_geolocation(ip: str, prefixes: list[dict]) -> dict:
    columns = ["country", "region", "city", "lat", "lon"]
    matches = (
        [entry for entry in prefixes if ip.startswith(entry["ip_prefix"])]
        if brute_force.address(ip)
        else []
    )
    entry = min(
        matches,
        key=lambda entry: entry["list_pos"],
        default=dict(zip(columns, ["Unknown"] * 3 + [0.0] * 2)),
    )
    return select_columns([entry], *columns)[0] | {"geo_known": bool(matches)}


def ip_alerts(events) -> Counter:
    return Counter(
        alert["flag_value"]
        for alert in brute_force.alerts(events)
        if alert["flag_type"] == "ip"
    )


def test_report_matches_sample_day_and_empty_rebuild_overwrites_it(
    spark, small_day, tmp_path
):
    def read_report_table(name: str, *columns: str) -> list:
        return sorted(
            Publication(spark, f"{tmp_path}/report")
            .edition()
            .table(name)
            .select(*columns or "*")
            .collect()
        )

    command = ["report", f"{tmp_path}/extract", f"{tmp_path}/report", "--logs"]
    cli.main([*command, small_day])
    assert read_report_table("key_figures") == [(10, 8, 3, 5, 2)]
    assert read_report_table("failures_by_ip") == [
        ("192.0.2.5", 1, 3),
        ("198.51.100.22", 2, 2),
        ("203.0.113.10", 5, 1),
    ]
    assert Counter(
        row.failures for row in read_report_table("failures_per_minute")
    ) == {0: 57, 1: 3, 2: 1, 3: 1}
    assert read_report_table("map_points", "username", "country") == [
        ("alice", "Exampleland"),
        ("charlie", "Mockistan"),
        ("dan", "Testonia"),
    ]
    assert read_report_table("anomaly_rows", "total_failures", "failures_per_min") == [
        ("1", "1.00"),
        ("2", "1.85"),
        ("5", "2.75"),
    ]
    alert = (
        "2026-03-07 22:00:01+00:00",
        "2026-03-07 22:01:50+00:00",
        "5",
        "IPs:['203.0.113.10'] Users:['alice']",
    )
    assert read_report_table("alert_rows") == [
        ("ip", "203.0.113.10", *alert),
        ("username", "alice", *alert),
    ]

    empty_dir = write_files(tmp_path / "nothing", {})
    cli.main([*command, empty_dir])
    assert read_report_table("key_figures") == [(10, 8, 3, 5, 2)]
    cli.main([*command, empty_dir, "--rebuild"])
    assert read_report_table("key_figures") == [(0, 0, 0, 0, 0)]
    assert read_report_table("alert_rows", "samples") == [("No alerts detected",)]
    assert not any(
        map(
            read_report_table,
            [
                "alerts",
                "failures_by_ip",
                "failures_per_minute",
                "map_points",
                "anomaly_rows",
            ],
        )
    )


def test_alerts_csv_is_sorted_and_overwritten_by_empty_result(
    spark, small_day, tmp_path
):
    command = ["alerts", small_day, f"{tmp_path}/extract", f"{tmp_path}/alerts"]
    cli.main([*command, "--ip-threshold", "2"])
    assert [
        (row["flag_value"], row["first_seen"][14:19], row["sample_users"])
        for row in read_csv(tmp_path / "alerts")
    ] == [
        ("198.51.100.22", "00:05", '["dan"]'),
        ("203.0.113.10", "00:01", '["alice"]'),
        ("203.0.113.10", "01:00", '["alice"]'),
        ("alice", "00:01", '["alice"]'),
    ]
    cli.main([*command, "--ip-window", "1", "--user-window", "1"])
    assert read_csv(tmp_path / "alerts") == []


def test_cli_anomalies_writes_only_flagged_ips(spark, small_day, tmp_path):
    cli.main(["anomalies", small_day, f"{tmp_path}/extract", f"{tmp_path}/flagged"])
    assert [
        (row["ip"], row["anomaly_flag"]) for row in read_csv(tmp_path / "flagged")
    ] == [("203.0.113.10", "true")]
    assert len(read_csv(tmp_path / "extract")) == 10


@pytest.mark.parametrize("command", [["parse"], ["extract"]])
def test_cli_extracts_events(spark, small_day, tmp_path, command):
    cli.main([*command, small_day, f"{tmp_path}/out"])
    assert Counter(row["event_id"] for row in read_csv(tmp_path / "out")) == {
        "4625": 8,
        "4624": 2,
    }


def test_cli_runs_named_query(spark, odd_dir, tmp_path):
    cli.main(["query", "failures_by_ip", odd_dir, f"{tmp_path}/out"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), reports.failures_by_ip(spark, odd_dir)
    )


def test_failure_burst_across_six_accounts_raises_one_ip_alert(spark):
    events = make_events_df(
        spark, [login(20 * i, username=f"user{i}") for i in range(6)]
    )
    actual = (
        detect_bruteforce(events).select("flag_type", "count", "sample_users").collect()
    )
    assert actual == [("ip", 5, [f"user{i}" for i in range(5)])]


def test_each_rule_has_its_own_threshold_and_window(spark, odd_dir, either_route):
    windows = {"ip": timedelta(seconds=30), "username": timedelta(hours=1)}
    rules = replace(IP_RULE, threshold=3, window=windows["ip"]), replace(
        USER_RULE, threshold=8, window=windows["username"]
    )
    expected = brute_force.alerts(table(odd_dir, "auth_events"), (3, 8), windows)
    assert_same_rows(detect_bruteforce(load_events(spark, odd_dir), rules), expected)


def test_dropping_sparse_failures_does_not_change_alerts(spark, any_dir):
    with configured(spark, {DROP_SPARSE_ROWS: "true"}):
        alerts_df = detect_bruteforce(load_events(spark, any_dir))
    assert_same_rows(alerts_df, brute_force.alerts(table(any_dir, "auth_events")))


@pytest.mark.parametrize("approximate", [False, True])
def test_event_totals_with_and_without_blank_values(spark, approximate):
    events = make_events_df(
        spark, [login(0), login(None, "", None), login(1, None, "bob", 4624)]
    )
    assert event_totals(events, approximate=approximate).first() == (3, 2, 2, 3)
    assert event_totals(events, ignore_blank=True, approximate=approximate).first() == (
        3,
        2,
        1,
        2,
    )


def test_single_page_matches_full_pagination(spark, odd_dir):
    alerts_df = alerts.bruteforce_alerts(spark, odd_dir)
    assert_same_rows(
        alert_review.page(alerts_df, 3),
        alert_review.paginate(alerts_df)
        .filter("page_no = 3")
        .select(alerts_df.columns),
    )


def test_logs_to_alerts(spark, any_dir):
    assert_same_rows(
        alerts.logs_to_alerts(spark, any_dir),
        brute_force.alerts(brute_force.folder_events(table(any_dir, "log_files"))),
    )


@pytest.mark.parametrize(
    ("query", "read", "source"),
    [
        (reports.security_report, brute_force.extract_events, "extract_files"),
        (reports.security_report_from_logs, brute_force.folder_events, "log_files"),
    ],
)
def test_report_metrics(spark, any_dir, query, read, source):
    events = read(table(any_dir, source))
    prefixes = table(any_dir, "geo_prefixes")
    failing_ips = {row["ip"] for row in brute_force.failures(events)}
    minutes = [
        row["event_time"].timestamp() // 60
        for row in brute_force.timestamped_failures(events)
    ]
    expected_metrics = brute_force.totals(events) | {
        "alert_count": len(brute_force.alerts(events)),
        "failing_ips": len(failing_ips),
        "located_ips": sum(
            lookup_geolocation(ip, prefixes)["geo_known"] for ip in failing_ips
        ),
        "series_minutes": int(minutes[-1] - minutes[0] + 1) if minutes else 0,
        "scored_ips": len(brute_force.recent_features(events, 120)),
    }
    assert_same_rows(query(spark, any_dir), [expected_metrics])


def test_dashboard_data(spark, any_dir):
    events = brute_force.extract_events(table(any_dir, "extract_files"))
    prefixes = table(any_dir, "geo_prefixes")
    alert_counts, expected = ip_alerts(events), []
    for (ip,), ip_failures in brute_force.group(
        brute_force.failures(events), "ip"
    ).items():
        first_failure = min(
            ip_failures,
            key=lambda row: (
                not row["event_time"],
                row["event_time"] or START_TIME,
                row["username"],
            ),
        )
        counts = {"failures": len(ip_failures), "ip_alerts": alert_counts[ip]}
        expected.append(
            select_columns([first_failure], "ip", "username", "event_time")[0]
            | lookup_geolocation(ip, prefixes)
            | counts
        )
    assert_same_rows(reports.dashboard_data(spark, any_dir), expected)


def test_dashboard_refresh(spark, any_dir):
    events = brute_force.extract_events(table(any_dir, "extract_files"))
    alert_counts = ip_alerts(events)
    features = [
        row | {"ip_alerts": alert_counts[row["ip"]]}
        for row in brute_force.recent_features(events, 60)
    ]
    assert_valid_anomaly_scores(
        reports.dashboard_refresh(spark, any_dir), features, 0.05
    )


def test_refresh_replaces_published_anomalies(spark, small_day, tmp_path):
    command = [
        "dashboard",
        f"{tmp_path}/extract",
        f"{tmp_path}/board",
        "--logs",
        small_day,
    ]
    for extra_args, expected_failures in (([], [1, 2, 5]), (["--refresh"], [1, 2, 2])):
        cli.main([*command, *extra_args])
        snapshot = Publication(spark, f"{tmp_path}/board").edition()
        assert (
            sorted(row.total_failures for row in snapshot.table("anomalies").collect())
            == expected_failures
        )
        assert snapshot.table("cards").collect() == [(10, 8, 3, 2)]


@pytest.mark.parametrize(
    ("extra", "last_table"), [([], "cards"), (["--refresh"], "anomalies")]
)
def test_failed_final_write_preserves_previous_dashboard_snapshot(
    spark, small_day, tmp_path, monkeypatch, extra, last_table
):
    def read_published_tables() -> dict:
        snapshot = Publication(spark, f"{tmp_path}/board").edition()
        return {
            name: sorted(snapshot.table(name).collect()) for name in snapshot.folders
        }

    def failing_write(draft, name, df, original_write=SnapshotDraft.write):
        failing_df = spark.range(1).filter("assert_true(id > 0, 'disk full') IS NULL")
        return original_write(draft, name, failing_df if name == last_table else df)

    cli.main(
        ["dashboard", f"{tmp_path}/extract", f"{tmp_path}/board", "--logs", small_day]
    )
    tables_before = read_published_tables()
    other_day_dir = write_files(
        tmp_path / "other", {"a.csv": make_csv_extract(map(login, range(7)))}
    )
    monkeypatch.setattr(SnapshotDraft, "write", failing_write)
    with pytest.raises(Exception, match="disk full"):
        cli.main(["dashboard", f"{other_day_dir}/a.csv", f"{tmp_path}/board", *extra])
    assert read_published_tables() == tables_before and len(tables_before) == 6


def test_store_events_by_day(spark, any_dir):
    events = brute_force.extract_events(table(any_dir, "extract_files"))
    events_with_day = [
        row | {"day": str(row["event_time"].date()) if row["event_time"] else "unknown"}
        for row in events
    ]
    expected = [
        {
            "event_day": day,
            "event_count": len(day_events),
            "failures": len(brute_force.failures(day_events)),
            "raw_chars": sum(len(row["raw_event"]) for row in day_events),
            "first_time": min(
                filter(None, (row["event_time"] for row in day_events)), default=None
            ),
            "last_time": max(
                filter(None, (row["event_time"] for row in day_events)), default=None
            ),
        }
        for (day,), day_events in brute_force.group(events_with_day, "day").items()
    ]
    assert_same_rows(upkeep.store_events_by_day(spark, any_dir), expected)


def test_reloading_a_day_preserves_other_partitions(spark, tmp_path):
    def load_and_count(seconds: list) -> dict:
        folder = write_files(
            tmp_path / "csv", {"a.csv": make_csv_extract(map(login, seconds))}
        )
        return dict(
            write_daily_partitions(spark, folder, f"{tmp_path}/days")
            .groupBy("event_day")
            .count()
            .collect()
        )

    assert (
        load_and_count([0, 1, SECONDS_PER_DAY, None])
        == load_and_count([0, 1, SECONDS_PER_DAY, None])
        == {"2026-03-07": 2, "2026-03-08": 1, "unknown": 1}
    )
    assert load_and_count([SECONDS_PER_DAY] * 3) == {
        "2026-03-07": 2,
        "2026-03-08": 3,
        "unknown": 1,
    }


def expected_mirror_events(data_dir: str, changes: list[dict]) -> list[dict]:
    files = brute_force.apply_file_changes(table(data_dir, "log_files"), changes)
    return select_columns(brute_force.folder_events(files), "file_path", *FIELDS)


def test_merge_changed_log_files(spark, any_dir):
    assert_same_rows(
        upkeep.merge_changed_log_files(spark, any_dir),
        expected_mirror_events(any_dir, table(any_dir, "log_file_changes")),
    )


def test_merge_is_atomic_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    store = IncrementalEventStore(spark, str(tmp_path))
    changes = load_packed_files(spark, odd_dir, "log_file_changes")
    store.load(load_packed_files(spark, odd_dir, "log_files"))
    store.merge(changes)
    (tmp_path / "manifest/v1/_SUCCESS").unlink()
    assert_same_rows(store.events(), expected_mirror_events(odd_dir, []))

    for batch_df in (
        changes.filter("change_id % 2 = 1"),
        changes.filter("change_id % 2 = 0"),
        changes,
    ):
        store.merge(batch_df)
    assert_same_rows(
        store.events(),
        expected_mirror_events(odd_dir, table(odd_dir, "log_file_changes")),
    )
    assert not (tmp_path / "events/segment=3").exists()


def test_feature_load_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    logins = [
        login(0),
        login(SECONDS_PER_DAY, username="bob"),
        login(-120, received_at=START_TIME + timedelta(days=2)),
    ]
    events = make_events_df(spark, logins)
    FeatureStore(spark, str(tmp_path)).apply(
        events.filter(utc_day("received_at") > F.lit(START_TIME.date()))
    )
    (tmp_path / "features/changes/1/_SUCCESS").unlink()
    for _ in range(2):
        store = FeatureStore(spark, str(tmp_path))
        store.apply(events)
        expected = brute_force.features(brute_force.timestamped_failures(logins), "ip")
        assert_same_rows(select_columns(store.features(), *expected[0]), expected)


def test_feature_load_writes_only_affected_ips_and_reports_rows_added_later(
    spark, tmp_path, caplog
):
    store = FeatureStore(spark, str(tmp_path))
    logins = [login(0, "10.0.0.1"), login(SECONDS_PER_DAY, "10.0.0.2")]
    assert store.apply(make_events_df(spark, logins)) == []
    assert {
        row.ip for row in spark.read.parquet(f"{tmp_path}/features/changes/1").collect()
    } == {"10.0.0.2", None}
    assert store.apply(make_events_df(spark, [*logins, login(1, "10.0.0.3")])) == [
        START_TIME.date()
    ]
    assert "after they were applied" in caplog.text


def test_alert_repair_matches_full_recompute_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    events = load_events(spark, odd_dir)
    store = AlertStore(spark, str(tmp_path))
    store.build(events.filter(~is_late()))
    assert records(store.repair(events, events.filter(is_late())))
    assert not records(store.repair(events, events.filter(is_late())))
    assert_same_rows(store.alerts(), brute_force.alerts(table(odd_dir, "auth_events")))


def test_version_is_committed_when_success_markers_are_disabled(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path), "id long")
    with configured(
        spark, {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    ):
        versioned_table.write(spark.range(3))
    assert versioned_table.read().count() == 3


def test_version_cleanup_preserves_versions_from_earlier_runs(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), "id long").write(spark.range(1))
    reopened_table = VersionedTable(spark, str(tmp_path), "id long")
    for row_count in range(2, 6):
        reopened_table.write(spark.range(row_count))
    assert sorted(folder.name for folder in tmp_path.iterdir()) == ["v0", "v3", "v4"]
    assert (reopened_table.read().count(), reopened_table.read(before=4).count()) == (
        5,
        4,
    )
