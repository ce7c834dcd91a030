"""Alert triage: pagination, incident grouping, evidence lookup and rule tuning."""

from collections.abc import Sequence
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authsift.analytics.alerts import (
    ALERT_ORDER,
    DEFAULT_RULES,
    IP_RULE,
    Rule,
    AlertRules,
    alert_spans,
    find_bursts_by_rule,
    materialize_failures,
    rule_window_micros,
)
from authsift.events import (
    COUNTERPART,
    FLAG_KEY,
    explode_by_flag,
    is_failure,
    timestamped_events,
    timestamped_failures,
    timestamped_successes,
)
from authsift.functions.times import MINUTE, floor_div, to_micros, utc_day
from authsift.operators.bursts import BurstSetting, count_bursts
from authsift.operators.intervals import with_interval_stats
from authsift.operators.ranking import number_rows
from authsift.operators.running import running_totals
from authsift.operators.sessions import merge_spans, join_to_sessions
from authsift.operators.skew import Slices, fits_broadcast
from authsift.operators.stacking import union
from authsift.session import materialize

PAGE_SIZE = 10


def paginate(alerts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add ``row_no`` and ``page_no`` to all alerts, ordering IPs before accounts, then by key and time."""
    # The tiebreaker lets the sort split a large group of identical alerts across partitions.
    materialized = materialize(
        alerts.withColumn("tie", F.monotonically_increasing_id())
    )
    numbered = number_rows(materialized, [*ALERT_ORDER, "tie"])
    page_no = floor_div(F.col("row_no") - 1, page_size) + 1
    return numbered.select("row_no", page_no.alias("page_no"), *alerts.columns)


def page(alerts: DataFrame, page_no: int, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return one page in ``paginate`` order without a full sort. Intended for the first few pages."""
    return (
        alerts.orderBy(*ALERT_ORDER).offset((page_no - 1) * page_size).limit(page_size)
    )


def sliding_counts(events: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return the trailing window's failure count and earliest failure for each key and failure timestamp.

    A reverse-time sweep adds each failure at its expiry time and removes it at its event time,
    so the cost per timestamp is independent of the number of failures in the window.
    """
    is_expiry = F.col("expires")

    def explode_endpoints(df: DataFrame) -> DataFrame:
        endpoint_micros = F.col("happened") + F.when(
            is_expiry, rule_window_micros(rules)
        ).otherwise(0)
        return df.withColumn("expires", F.explode(F.lit([False, True]))).withColumn(
            "at", endpoint_micros
        )

    failures = materialize_failures(events, rules).withColumn(
        "happened", F.unix_micros("event_time")
    )
    totals = running_totals(
        explode_endpoints(failures.groupBy(*FLAG_KEY, "happened").count()),
        Slices.of(explode_endpoints(failures), FLAG_KEY, ["at"]),
        then_by=["expires"],
        backwards=True,
        earlier=(F.sum, F.when(is_expiry, F.col("count")).otherwise(-F.col("count"))),
        earliest=(F.min, F.when(is_expiry, F.col("happened"))),
    )
    return totals.filter(~is_expiry).select(
        *FLAG_KEY,
        F.timestamp_micros("at").alias("event_time"),
        (F.col("earlier") + F.col("count")).alias("window_failures"),
        F.timestamp_micros("earliest").alias("window_first"),
    )


def evidence(events: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return each failed login within an alert, with its raw XML and the number of the key's first matching alert."""
    failures = materialize_failures(events, rules, "record_id")
    records = failures.select(
        *FLAG_KEY, "record_id", F.unix_micros("event_time").alias("at")
    )
    alerts = materialize(
        _alert_intervals(
            failures, rules, F.unix_micros("first_seen"), F.unix_micros("last_seen")
        )
    )
    matched = (
        with_interval_stats(records, alerts, FLAG_KEY)
        .filter(F.col("covering") > 0)
        .select(*FLAG_KEY, "record_id", "ended")
    )
    matched = materialize(matched.distinct())
    # Join the raw XML after the sweep so it is shuffled only once. Prefilter it if the matched IDs fit in a broadcast.
    full_rows = (
        timestamped_events(events).filter(is_failure()).fillna("", ["username", "ip"])
    )
    if fits_broadcast(matched_ids := matched.select("record_id")):
        full_rows = full_rows.join(F.broadcast(matched_ids), "record_id", "semi")
    full_rows = full_rows.dropDuplicates(["record_id"])
    alert_no = (F.col("ended") + 1).alias("alert_no")
    return matched.join(full_rows.hint("merge"), "record_id").select(
        "flag_type",
        "record_id",
        "flag_value",
        alert_no,
        "event_time",
        "username",
        "ip",
        "raw_event",
    )


def incidents(events: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Merge a key's alerts that are at most one rule window apart into incidents, counting all failures in each span."""
    keyed_failures = materialize_failures(events, rules)
    alerts = _alert_intervals(
        keyed_failures, rules, F.unix_micros("first_seen"), F.unix_micros("last_seen")
    )
    incident_spans = merge_spans(
        alerts, FLAG_KEY, rule_window_micros(rules), sums=["weight"]
    )
    failures = keyed_failures.select(
        *FLAG_KEY, "counterpart", F.unix_micros("event_time").alias("at")
    )

    def count_distinct_values(flag_type: str) -> Column:
        return F.when(F.col("flag_type") == flag_type, 1).otherwise(
            F.count_distinct("counterpart")
        )

    return (
        join_to_sessions(failures, incident_spans, FLAG_KEY, rule_window_micros(rules))
        .groupBy(
            *FLAG_KEY,
            F.timestamp_micros("start").alias("started_at"),
            F.timestamp_micros("end").alias("ended_at"),
            F.col("weight").alias("alerts"),
        )
        .agg(
            F.count("*").alias("failures"),
            count_distinct_values("ip").alias("distinct_ips"),
            count_distinct_values("username").alias("distinct_users"),
        )
    )


def successes_after_alerts(
    events: DataFrame,
    rules: AlertRules = DEFAULT_RULES,
    within: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Find likely compromises: successful logins shortly after an alert on the same IP or account."""
    login_columns = ["record_id", "event_time", "username", "ip"]
    successes = explode_by_flag(
        materialize(timestamped_successes(events).select(login_columns))
    ).drop("counterpart")
    last_seen = F.unix_micros("last_seen")
    alerts = materialize(
        _alert_intervals(
            materialize_failures(events, rules),
            rules,
            last_seen,
            last_seen + to_micros(within),
        )
    )
    with_alert_stats = with_interval_stats(
        successes.withColumn("at", F.unix_micros("event_time")), alerts, FLAG_KEY
    )
    alert_columns = [
        F.timestamp_micros("latest_start").alias("alert_last_seen"),
        F.col("covering").alias("alerts"),
    ]
    return (
        with_alert_stats.filter(F.col("covering") > 0)
        .select("flag_type", *login_columns, *alert_columns)
        .distinct()
    )


def threshold_sweep(
    events: DataFrame,
    thresholds: Sequence[int] = (3, 5, 10, 20),
    window_minutes: Sequence[int] = (1, 2, 10, 60),
) -> DataFrame:
    """Count alerts and flagged keys per rule for every threshold and window combination, using a single sort."""
    grid = list(product(thresholds, window_minutes))
    settings = [
        BurstSetting(threshold, minutes * MINUTE) for threshold, minutes in grid
    ]
    counts = count_bursts(
        materialize_failures(events, DEFAULT_RULES), FLAG_KEY, settings
    )
    all_settings = events.sparkSession.range(len(grid), numPartitions=1).select(
        F.col("id").cast("int").alias("setting_no"),
        F.explode(F.lit(list(COUNTERPART))).alias("flag_type"),
    )
    threshold, minutes = (
        F.get(F.lit(list(values)), "setting_no") for values in zip(*grid)
    )
    return (
        union([counts, all_settings])
        .groupBy(
            "flag_type", threshold.alias("threshold"), minutes.alias("window_minutes")
        )
        .agg(
            F.coalesce(F.sum("bursts"), F.lit(0)).alias("alerts"),
            F.count("bursts").alias("flagged_keys"),
        )
    )


def attacker_retention_cohorts(events: DataFrame, rule: Rule = IP_RULE) -> DataFrame:
    """Group IPs into cohorts by first alert date and count how many have failures on later days."""
    cohorts = (
        alert_spans(events, (rule,))
        .groupBy(F.col("flag_value").alias("ip"))
        .agg(utc_day(F.min("last_seen")).alias("cohort_day"))
    )
    daily_failures = (
        timestamped_failures(events)
        .groupBy("ip", utc_day("event_time").alias("day"))
        .count()
    )
    activity = (
        daily_failures.join(cohorts, "ip")
        .filter(F.col("day") >= F.col("cohort_day"))
        .groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_later"))
        .agg(F.count("*").alias("active_ips"), F.sum("count").alias("failures"))
    )
    # Every IP is active on its cohort day, so the maximum equals the cohort size.
    cohort_ips = F.max("active_ips").over(Window.partitionBy("cohort_day"))
    return activity.select(
        "cohort_day",
        "days_later",
        cohort_ips.alias("cohort_ips"),
        "active_ips",
        "failures",
    )


def _alert_intervals(
    failures: DataFrame, rules: AlertRules, start: Column, end: Column
) -> DataFrame:
    return find_bursts_by_rule(failures, rules, listed=()).select(
        *FLAG_KEY,
        start.alias("start"),
        end.alias("end"),
        F.col("copies").alias("weight"),
    )
