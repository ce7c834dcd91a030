"""Tests for out-of-order feeds: every on-time row is either processed or stored as missed, never both."""

import os
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from authsift.jobs.alert_store import AlertStore
from authsift.streaming import dashboard, detection, ingest
from authsift.streaming.feed import close_feed, read_feed
from authsift.streaming.missed import MissedRows
from authsift.streaming.runner import StreamRun
from tests import brute_force, made_up
from tests import stream_expectations as expect
from tests.brute_force import FIELDS
from tests.helpers import assert_same_rows, select_columns, records, write_files

SECONDS_PER_HOUR = 3600
TOLERANCE = timedelta(hours=1)
# The watermark, in seconds, after processing the event at hour nine.
WATERMARK = 7 * SECONDS_PER_HOUR - 30


@pytest.fixture(scope="module")
def deliveries():
    """Synthetic failed logins. The fourth delivery is a collector backlog with events before and after the watermark."""
    backlog = [
        *range(5),
        *(
            WATERMARK + offset
            for offset in (-31, -30, -1, 0, 0.000001, 1, 2, 3, 4, 30, SECONDS_PER_HOUR)
        ),
        None,
    ]
    rows = made_up.numbered(
        map(
            made_up.login,
            [
                SECONDS_PER_HOUR,
                9 * SECONDS_PER_HOUR + 30,
                10 * SECONDS_PER_HOUR,
                *backlog,
            ],
        )
    )
    return [rows[:1], rows[1:2], rows[2:3], rows[3:]]


def create_feed(spark, base_dir, deliveries, table_name="auth_events"):
    input_dir = write_files(base_dir / "in box", {})
    for i, rows in enumerate(deliveries):
        pq.write_table(
            made_up.make_arrow_table(table_name, rows),
            path := f"{input_dir}/[{i}] 100%.parquet",
        )
        os.utime(path, (0, time.time() - 1000 + i))
    close_feed(spark, input_dir)
    return read_feed(spark, input_dir, table_name, max_files_per_batch=1)


def start(spark, base_dir, job, feed):
    run = StreamRun(spark, f"{base_dir}/job", state_partitions=1)
    return run, job(run, feed, tolerance=TOLERANCE)


@pytest.mark.parametrize(
    ("job", "table", "expected", "too_late"),
    [
        (detection.bruteforce_alerts, "alerts", expect.alerts, 9),
        (detection.attack_sessions, "sessions", expect.sessions, 9),
        (detection.success_after_failures, "warnings", expect.warnings, 9),
        (dashboard.failures_per_minute, "minutes", expect.minutes, 6),
        (ingest.dedupe_events, "events", expect.distinct_events, 9),
    ],
)
def test_each_row_is_either_processed_or_stored_as_missed(
    spark, tmp_path, deliveries, job, table, expected, too_late
):
    run, read_output = start(
        spark, tmp_path, job, create_feed(spark, tmp_path, deliveries)
    )
    run.wait()
    missed_rows = deliveries[3][:too_late]
    assert_same_rows(run.missed(table), [row | {"batch": 3} for row in missed_rows])
    assert_same_rows(
        read_output(),
        expected(
            [row for rows in deliveries for row in rows if row not in missed_rows]
        ),
    )


def test_missed_messages_are_stored_as_parsed_events(spark, tmp_path, deliveries):
    input_dir = write_files(tmp_path / "inbox", {})
    for i, rows in enumerate([*deliveries[1:3], deliveries[3][:5]]):
        messages = [
            {
                "message_id": row["record_id"],
                "received_at": row["received_at"],
                "xml_text": made_up.event_xml(row),
            }
            for row in rows
        ]
        pq.write_table(
            made_up.make_arrow_table("event_messages", messages),
            f"{input_dir}/{i}.parquet",
        )
        run, _ = start(
            spark,
            tmp_path,
            detection.messages_to_alerts,
            read_feed(spark, input_dir, "event_messages"),
        )
        run.wait()
    assert_same_rows(
        run.missed("alerts").select(*FIELDS),
        select_columns(brute_force.parse_message_events(messages), *FIELDS),
    )


def test_restart_stores_missed_rows_from_killed_run(spark, tmp_path, deliveries):
    """The backlog arrives in the tenth batch, whose file source log Spark compacts with all earlier batches."""
    feed = create_feed(spark, tmp_path, [deliveries[0]] * 6 + deliveries)
    killed_run, _ = start(spark, tmp_path, ingest.dedupe_events, feed)
    for query in killed_run.queries:
        query.awaitTermination()
    assert killed_run.missed("events").isEmpty()
    for _ in range(2):
        run, _ = start(spark, tmp_path, ingest.dedupe_events, feed)
        run.wait()
        assert_same_rows(
            run.missed("events"), [row | {"batch": 9} for row in deliveries[3][:9]]
        )


def test_in_order_feed_is_never_reread(spark, tmp_path, deliveries, monkeypatch):
    monkeypatch.setattr(
        MissedRows,
        "store",
        lambda _, batch_no: pytest.fail(f"Batch {batch_no} was read again."),
    )
    feed = create_feed(spark, tmp_path, deliveries[:3])
    for _ in range(2):
        run, _ = start(spark, tmp_path, dashboard.failures_per_minute, feed)
        run.wait()
    assert run.missed("minutes").isEmpty()


def test_alert_repair_with_missed_rows_matches_full_recompute(
    spark, tmp_path, deliveries
):
    run, read_output = start(
        spark, tmp_path, ingest.dedupe_events, create_feed(spark, tmp_path, deliveries)
    )
    run.wait()
    store = AlertStore(spark, f"{tmp_path}/alerts")
    missed_df = run.missed("events").select(read_output().columns)
    store.build(read_output())
    assert records(store.repair(read_output().union(missed_df), missed_df))
    assert_same_rows(
        store.alerts(), brute_force.alerts([row for rows in deliveries for row in rows])
    )
