"""Tests for the streaming jobs, restarting after each input file and replaying one uncommitted micro-batch."""

import os
import random
import time
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from authsift import cli
from authsift.analytics.anomalies import detect_anomalous_ips
from authsift.analytics.geo import map_points
from authsift.sources.storage import UpsertTable
from authsift.sources.tables import SCHEMAS, load_prefixes
from authsift.streaming import dashboard, detection, ingest
from authsift.streaming.feed import close_feed, read_feed, watch_files
from authsift.streaming.runner import StreamRun
from tests import brute_force, made_up
from tests import stream_expectations as expect
from tests.brute_force import FIELDS
from tests.helpers import assert_same_rows, select_columns, records, write_files

NUM_DELIVERIES = 3


@pytest.fixture(scope="module")
def logins():
    """Nine hours of continuous synthetic logins, so that attacks and sessions span every batch boundary."""
    rng, rows = random.Random(8), []
    for second in range(0, 9 * 3600, 30):
        for _ in range(rng.choice([0, 1, 1, 2, 7])):
            ip = rng.choice(
                [made_up.GATEWAY_IP] * 6
                + [f"20.0.0.{rng.randrange(20)}"] * 3
                + ["", None]
            )
            row = made_up.login(
                second,
                ip,
                rng.choice(["ann"] * 5 + made_up.EDGE_CASE_USERS),
                rng.choice([4625] * 7 + [4624, 0]),
            )
            row["received_at"] += timedelta(
                seconds=rng.choice([0] * 9 + [-3601, -3600, 1800, 3600, 3601])
            )
            row["event_time"] = row["event_time"] if rng.random() > 0.01 else None
            rows.append(
                row
                | {
                    "raw_event": rng.choice(
                        [made_up.event_xml(row)] * 30 + [None, "", "<Event>"]
                    )
                }
            )
    rows = made_up.numbered(rows)
    return rows + rng.choices(rows, k=200)


def replay_feed(
    spark, base_dir, job, rows, *job_args, name="auth_events"
) -> list[list[dict]]:
    """Return the job's output after each input file, closing the feed with the last. Later files get older mtimes."""
    input_dir = write_files(base_dir / "inbox", {})
    outputs = []
    sorted_rows = sorted(rows, key=lambda row: row["received_at"])
    for i in range(NUM_DELIVERIES):
        batch_rows = sorted_rows[
            i * len(rows) // NUM_DELIVERIES : (i + 1) * len(rows) // NUM_DELIVERIES
        ]
        pq.write_table(
            made_up.make_arrow_table(name, batch_rows), f"{input_dir}/{i}.parquet"
        )
        os.utime(f"{input_dir}/{i}.parquet", (0, time.time() - i * 30 * 86_400))
        if i == NUM_DELIVERIES - 1:
            close_feed(spark, input_dir)
            delete_last_commits(base_dir / "job")
        run = StreamRun(spark, f"{base_dir}/job", state_partitions=2)
        read_output = job(run, read_feed(spark, input_dir, name), *job_args)
        run.wait()
        outputs.append(records(read_output()))
    return outputs


def delete_last_commits(job_dir) -> None:
    for commits_dir in job_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("job", "expected", "hours"),
    [
        (detection.bruteforce_alerts, expect.alerts, 1),
        (detection.attack_sessions, expect.sessions, 1),
        (detection.success_after_failures, expect.warnings, 1),
        (dashboard.failures_per_minute, expect.minutes, 1),
        (ingest.dedupe_events, expect.distinct_events, 72),
    ],
)
def test_append_jobs_emit_incrementally_without_retractions(
    spark, as_if_huge, tmp_path, logins, job, expected, hours
):
    first, second, last = replay_feed(spark, tmp_path, job, logins)
    assert_same_rows(last, expected(logins))
    assert 0 < len(first) < len(second) < len(last)
    assert all(row in last for row in second)
    expected_rejects = [
        row for row in logins if not brute_force.filter_on_time([row], hours)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/job/set_aside"), expected_rejects)


def test_messages_to_alerts(spark, tmp_path, logins):
    messages = [
        {
            "message_id": row["record_id"],
            "received_at": row["received_at"],
            "xml_text": row["raw_event"],
        }
        for row in logins
    ]
    outputs = replay_feed(
        spark, tmp_path, detection.messages_to_alerts, messages, name="event_messages"
    )
    assert_same_rows(outputs[-1], expect.expected_message_alerts(messages))
    stored_df = spark.read.parquet(f"{tmp_path}/job/messages")
    events = brute_force.parse_message_events(messages)
    malformed = [
        row for row in messages if not brute_force.parse_message_root(row["xml_text"])
    ]
    assert_same_rows(
        stored_df.filter("outcome = 'quarantined'").select(*messages[0]), malformed
    )
    assert stored_df.filter("outcome = 'set_aside'").count() == len(events) - len(
        brute_force.filter_on_time(events)
    )


def test_message_job_stages_run_concurrently(spark, tmp_path):
    input_dir = write_files(tmp_path / "inbox", {})
    burst = made_up.numbered(map(made_up.login, range(5)))
    run = StreamRun(
        spark, f"{tmp_path}/job", interval=timedelta(seconds=0.2), state_partitions=1
    )
    read_output = detection.messages_to_alerts(
        run, read_feed(spark, input_dir, "event_messages")
    )
    messages = [
        (row["record_id"], row["received_at"], made_up.event_xml(row))
        for row in burst * 2
    ]
    spark.createDataFrame(messages, SCHEMAS["event_messages"]).write.mode(
        "append"
    ).parquet(input_dir)
    close_feed(spark, input_dir)
    for query in run.queries:
        query.processAllAvailable()
    run.stop()
    assert_same_rows(read_output(), brute_force.alerts(burst))


def test_live_totals(spark, tmp_path, logins):
    outputs = replay_feed(spark, tmp_path, dashboard.live_totals, logins)
    assert outputs[0][0]["total_events"] == len(logins) // NUM_DELIVERIES
    assert_same_rows(outputs[-1], expect.totals(logins))


def test_attacker_map(spark, tmp_path, logins, odd_dir):
    prefixes_df = load_prefixes(spark, odd_dir)
    outputs = replay_feed(spark, tmp_path, dashboard.attacker_map, logins, prefixes_df)
    assert_same_rows(
        outputs[-1], map_points(made_up.make_events_df(spark, logins), prefixes_df)
    )


def test_anomaly_scores_match_batch_job(spark, tmp_path, logins):
    recent_logins = [row for row in logins if row["received_at"] > made_up.at(7 * 3600)]
    outputs = replay_feed(spark, tmp_path, dashboard.anomaly_scores, recent_logins)
    assert_same_rows(
        outputs[-1], detect_anomalous_ips(made_up.make_events_df(spark, recent_logins))
    )


@pytest.mark.parametrize("max_files", [4, None])
def test_watched_files_are_extracted_exactly_once(spark, tmp_path, max_files):
    files = [
        ("_a.xml", "<Event/>"),
        *made_up.make_edge_case_log_texts().items(),
        ("_b.xml", "<Event/>"),
        ("0.xml", ""),
    ]
    for new_files, days_old in ((files[:6], 0), (files[6:], 400)):
        logs_dir = write_files(tmp_path / "logs", dict(new_files))
        for name, _ in new_files:
            os.utime(f"{logs_dir}/{name}", (0, time.time() - days_old * 86_400))
        delete_last_commits(tmp_path / "job")
        run = StreamRun(spark, f"{tmp_path}/job")
        read_output = ingest.extract_events(run, watch_files(run, logs_dir, max_files))
        run.wait()
    expected = brute_force.folder_events(
        [{"file_path": name, "file_text": text} for name, text in files]
    )
    assert_same_rows(
        read_output().drop("raw_event"), select_columns(expected, "file_path", *FIELDS)
    )
    rejected_df = spark.read.parquet(f"{tmp_path}/job/extract").filter(
        "problem IS NOT NULL"
    )
    malformed = [
        name
        for name, text in files
        if brute_force.is_log_file(name) and not brute_force.parse_dom(text)
    ]
    assert sorted(row.file_path for row in rejected_df.collect()) == sorted(malformed)


def test_long_running_job_reports_out_of_order_feed(spark, tmp_path, caplog):
    input_dir = write_files(tmp_path / "inbox", {})
    run = StreamRun(
        spark, f"{tmp_path}/job", interval=timedelta(seconds=0.2), state_partitions=1
    )
    read_output = dashboard.failures_per_minute(run, read_feed(spark, input_dir))
    for i, hour in enumerate([1, 9, 10, 0]):
        made_up.make_events_df(spark, [made_up.login(hour * 3600)]).write.mode(
            "append"
        ).parquet(input_dir)
        run.queries[-1].processAllAvailable()
        assert read_output().count() == min(i, 1)
    run.stop()
    assert "not in the order of arrival" in caplog.text
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_streaming_job_runs_from_cli(spark, tmp_path):
    made_up.make_events_df(spark, map(made_up.login, range(3))).write.parquet(
        f"{tmp_path}/inbox"
    )
    close_feed(spark, f"{tmp_path}/inbox")
    cli.main(
        [
            "stream",
            "alerts",
            f"{tmp_path}/inbox",
            f"{tmp_path}/job",
            "--ip-threshold",
            "3",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/job/alerts").select(
        "flag_type", "count"
    ).collect() == [("ip", 3)]


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id long, batch long", "id", compact_every=2
    )
    expected = {}
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id}L AS batch"
            ),
            batch_id,
        )
        expected |= {batch_id: batch_id, batch_id + 1: batch_id}
        assert dict(table.read().collect()) == expected
