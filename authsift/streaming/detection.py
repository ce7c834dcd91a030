"""Streaming detection jobs. Each detection is appended once, when late data can no longer change it.

Every job starts its queries in a ``StreamRun`` and returns a function that reads its current output.
Rows whose event time is null, or more than ``tolerance`` from their arrival time, go to a quarantine table.
Late rows that the watermark drops from an out-of-order feed are also saved; ``StreamRun.missed`` returns them.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.analytics.alerts import (
    ALERT_SCHEMA,
    DEFAULT_RULES,
    AlertRules,
    bursts_to_alerts,
    find_bursts_by_rule,
    rule_window_micros,
)
from authsift.analytics.attack_patterns import (
    TEN_MINUTES,
    failures_to_spans,
    merge_session_spans,
    successes_after_failures,
    summarise_sessions,
)
from authsift.events import (
    EVENT_FIELDS,
    FLAG_KEY,
    explode_by_flag,
    is_failure,
    is_success,
)
from authsift.functions.times import to_micros
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.logs import parse_messages
from authsift.streaming.feed import is_end_of_feed, is_on_time
from authsift.streaming.ordering import (
    prepare_watermarked_events,
    fold_in_event_time_order,
    keep_missed,
    quarantine_out_of_tolerance,
)
from authsift.streaming.runner import StreamRun

ONE_HOUR = timedelta(hours=1)

PENDING_FAILURE_SCHEMA = "flag_type string, flag_value string, event_time timestamp, counterpart string, weight bigint"
SESSION_SCHEMA = "ip string, started_at timestamp, ended_at timestamp, failures bigint, distinct_user_count bigint"
OPEN_SESSION_SCHEMA = (
    "ip string, start bigint, end bigint, username string, weight bigint"
)
WARNING_SCHEMA = (
    "record_id bigint, event_time timestamp, username string, ip string, "
    "recent_failures bigint, same_ip_failures bigint"
)
RECENT_FAILURE_SCHEMA = (
    "event_time timestamp, username string, ip string, weight bigint"
)


def bruteforce_alerts(
    run: StreamRun,
    feed: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    tolerance: timedelta = ONE_HOUR,
) -> Callable[[], DataFrame]:
    """Apply the brute-force rules to a stream of events."""
    quarantine_out_of_tolerance(run, feed, tolerance)
    keep_missed(run, "alerts", feed, tolerance)
    failures = prepare_watermarked_events(
        feed, is_failure(), _columns("ip", "username"), tolerance
    )
    return _raise_alerts(run, failures, rules, F.col("weight"))


def messages_to_alerts(
    run: StreamRun,
    messages: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    tolerance: timedelta = ONE_HOUR,
) -> Callable[[], DataFrame]:
    """Apply the brute-force rules to a stream of forwarded XML messages, deduplicating redeliveries.

    Messages are parsed once into the ``messages`` table, which is partitioned into ``accepted``, ``set_aside``
    and ``quarantined``. The rules read the ``accepted`` partition as a stream.
    """
    outcome = (
        F.when(is_end_of_feed() | is_on_time(tolerance), "accepted")
        .when(F.col("is_event"), "set_aside")
        .otherwise("quarantined")
    )
    passthrough_columns = ["message_id", "received_at"]
    parsed = parse_messages(messages, passthrough_columns).select(
        *passthrough_columns,
        *EVENT_FIELDS,
        "problem",
        "xml_text",
        outcome.alias("outcome")
    )
    run.append("messages", parsed, "outcome")
    if not run.interval:
        run.wait()

    stored = run.spark.readStream.schema(parsed.schema).parquet(run.path("messages"))
    accepted = stored.filter(F.col("outcome") == "accepted")
    keep_missed(run, "alerts", accepted.drop("outcome"), tolerance)
    # Redeliveries match on all three columns, so they aggregate into one row, which is then given weight 1.
    failures = prepare_watermarked_events(
        accepted, is_failure(), _columns("message_id", "ip", "username"), tolerance
    )
    return _raise_alerts(run, failures, rules, F.lit(1))


def attack_sessions(
    run: StreamRun,
    feed: DataFrame,
    gap: timedelta = TEN_MINUTES,
    tolerance: timedelta = ONE_HOUR,
) -> Callable[[], DataFrame]:
    """Sessionize failed logins by IP address. A session closes after more than ``gap`` of inactivity.

    An open session's state is one row per account rather than a single unbounded set.
    """

    def update_sessions(
        failures: DataFrame, state: DataFrame, horizon_micros: int
    ) -> tuple[DataFrame, DataFrame]:
        session_accounts = materialize(
            merge_session_spans(union([state, failures_to_spans(failures)]), gap)
        )
        is_closed = F.col("end") + to_micros(gap) <= horizon_micros
        return summarise_sessions(
            session_accounts.filter(is_closed)
        ), session_accounts.filter(~is_closed)

    quarantine_out_of_tolerance(run, feed, tolerance)
    keep_missed(run, "sessions", feed, tolerance)
    failures = prepare_watermarked_events(
        feed, is_failure() & (F.col("ip") != ""), _columns("ip", "username"), tolerance
    )
    return fold_in_event_time_order(
        run, "sessions", failures, update_sessions, SESSION_SCHEMA, OPEN_SESSION_SCHEMA
    )


def success_after_failures(
    run: StreamRun,
    feed: DataFrame,
    min_failures: int = 5,
    window: timedelta = TEN_MINUTES,
    tolerance: timedelta = ONE_HOUR,
) -> Callable[[], DataFrame]:
    """Warn on each successful login to an account with at least ``min_failures`` in the preceding ``window``."""

    def detect_warnings(
        logins: DataFrame, state: DataFrame, horizon_micros: int
    ) -> tuple[DataFrame, DataFrame]:
        succeeded = F.col("record_id").isNotNull()
        successes = logins.filter(succeeded).select(
            "record_id", "event_time", "username", "ip"
        )
        failures = union([state, logins.filter(~succeeded).drop("record_id")])
        recent_failures = failures.filter(
            F.unix_micros("event_time") > horizon_micros - to_micros(window)
        )
        return (
            successes_after_failures(successes, failures, min_failures, window),
            recent_failures,
        )

    quarantine_out_of_tolerance(run, feed, tolerance)
    keep_missed(run, "warnings", feed, tolerance)
    columns = {
        **_columns("ip", "username"),
        "record_id": F.when(is_success(), F.col("record_id")),
    }
    logins = prepare_watermarked_events(
        feed,
        (is_failure() | is_success()) & (F.col("username") != ""),
        columns,
        tolerance,
    )
    return fold_in_event_time_order(
        run, "warnings", logins, detect_warnings, WARNING_SCHEMA, RECENT_FAILURE_SCHEMA
    )


def _raise_alerts(
    run: StreamRun, failures: DataFrame, rules: AlertRules, weight: Column
) -> Callable[[], DataFrame]:
    """Start the alert query. Per-key state holds only failures still within the window and not yet in an alert."""

    def detect_alerts(
        finalized: DataFrame, state: DataFrame, horizon_micros: int
    ) -> tuple[DataFrame, DataFrame]:
        keyed = explode_by_flag(
            finalized.withColumn("weight", weight), *(rule.flag_type for rule in rules)
        )
        keyed = union([state, keyed.select(state.columns)])
        bursts = materialize(
            find_bursts_by_rule(keyed, rules, weight="weight", with_unspent=True)
        )
        is_pending = F.col("copies") == 0
        pending = bursts.filter(
            is_pending
            & (F.unix_micros("last_seen") > horizon_micros - rule_window_micros(rules))
        ).select(
            *FLAG_KEY,
            F.col("last_seen").alias("event_time"),
            F.posexplode("counterpart").alias("index", "counterpart")
        )
        # Count each failure once, but retain every counterpart value at its timestamp for the sample lists.
        pending = pending.withColumn("weight", (F.col("index") == 0).cast("long")).drop(
            "index"
        )
        return bursts_to_alerts(bursts.filter(~is_pending), rules), pending

    return fold_in_event_time_order(
        run, "alerts", failures, detect_alerts, ALERT_SCHEMA, PENDING_FAILURE_SCHEMA
    )


def _columns(*names: str) -> Mapping[str, Column]:
    return {name: F.col(name) for name in names}
