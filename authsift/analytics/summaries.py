"""Aggregates and time series for the report and dashboard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authsift.analytics.alerts import DEFAULT_RULES, AlertRules, count_alerts_per_key
from authsift.events import (
    FLAG_KEY,
    explode_by_flag,
    failures,
    fill_null_strings,
    is_failure,
    is_success,
    timestamped_failures,
)
from authsift.functions.event_fields import data_value
from authsift.functions.plain_events import (
    is_plain_event,
    plain_data_value,
    plain_element,
)
from authsift.functions.times import MINUTE, floor_div, period_index, utc_day
from authsift.operators.ranking import number_rows
from authsift.operators.skew import lookup_join
from authsift.operators.stacking import sum_into_single_row, union
from authsift.session import materialize
from authsift.sources.files import spread
from authsift.sources.xml_records import parse_message_records

MINUTES_PER_DAY = 1440


def event_totals(
    events: DataFrame, ignore_blank: bool = False, approximate: bool = False
) -> DataFrame:
    """Return one row with counts of events, failed logins, distinct IPs and distinct usernames.

    By default, distinct counts are exact and include the empty string.
    """

    def count_distinct(col_name: str) -> Column:
        value = F.nullif(col_name, F.lit("")) if ignore_blank else F.col(col_name)
        return (
            F.approx_count_distinct(value, rsd=0.02)
            if approximate
            else F.count_distinct(value)
        )

    return fill_null_strings(events).agg(
        F.count("*").alias("total_events"),
        F.count_if(is_failure()).alias("total_failures"),
        count_distinct("ip").alias("unique_ips"),
        count_distinct("username").alias("unique_users"),
    )


def key_figures(events: DataFrame, rules: AlertRules = DEFAULT_RULES) -> DataFrame:
    """Return ``event_totals`` with the total alert count added."""
    return sum_into_single_row(
        event_totals(events),
        count_alerts_per_key(events, rules).select(
            F.col("alerts").alias("alert_count")
        ),
    )


def failures_by_ip(events: DataFrame) -> DataFrame:
    """Count failed logins per IP and rank the IPs by descending count."""
    counts = failures(events).groupBy("ip").agg(F.count("*").alias("failures"))
    return number_rows(counts, [F.desc("failures"), "ip"])


def failures_per_minute(events: DataFrame) -> DataFrame:
    """Count failed logins per minute from the first failure to the last, filling gaps with zero."""
    counts = materialize(
        timestamped_failures(events)
        .groupBy(period_index("event_time", MINUTE).alias("minute"))
        .count()
    )
    # Generate the time spine in parallel by day, since one outlier timestamp can extend the range by centuries.
    time_spine = (
        counts.agg(F.min("minute").alias("first"), F.max("minute").alias("last"))
        .select(
            F.explode(F.sequence("first", "last", F.lit(MINUTES_PER_DAY))).alias(
                "first"
            ),
            "last",
        )
        .repartition(events.sparkSession.sparkContext.defaultParallelism, "first")
        .select(
            F.explode(
                F.sequence(
                    "first", F.least(F.col("first") + (MINUTES_PER_DAY - 1), "last")
                )
            ).alias("minute")
        )
    )
    return (
        union([counts, time_spine.withColumn("count", F.lit(0))])
        .groupBy(F.timestamp_micros(F.col("minute") * MINUTE).alias("minute_start"))
        .agg(F.sum("count").alias("failures"))
    )


def detect_failure_spikes(
    events: DataFrame, lookback: int = 60, min_failures: int = 10, factor: int = 3
) -> DataFrame:
    """Find minutes with at least ``factor`` times the baseline failure count, along with their top IP.

    The baseline is the mean over the preceding ``lookback`` minutes.
    """
    ip_counts = (
        timestamped_failures(events)
        .groupBy(period_index("event_time", MINUTE).alias("minute"), "ip")
        .count()
    )
    top_ip = F.min(F.struct((-F.col("count")).alias("negated"), "ip"))
    minute_counts = materialize(
        ip_counts.groupBy("minute").agg(
            F.sum("count").alias("failures"), top_ip.alias("busiest")
        )
    )

    # Partition the window into time blocks, replicating the lookback rows so each block is evaluated independently.
    minute = F.col("minute")
    block_size = max(MINUTES_PER_DAY, lookback)
    block_id = floor_div(minute, block_size)
    blocks = minute_counts.withColumn(
        "block",
        F.explode(F.sequence(block_id, floor_div(minute + lookback, block_size))),
    )
    lookback_window = (
        Window.partitionBy("block").orderBy("minute").rangeBetween(-lookback, -1)
    )
    return (
        blocks.withColumn(
            "before", F.coalesce(F.sum("failures").over(lookback_window), F.lit(0))
        )
        .filter(
            (F.col("block") == block_id)
            & (minute >= minute_counts.agg(F.min("minute")).scalar() + lookback)
        )
        .filter(
            (F.col("failures") >= min_failures)
            & (F.col("failures") * lookback >= F.col("before") * factor)
        )
        .select(
            F.timestamp_micros(minute * MINUTE).alias("minute_start"),
            "failures",
            (F.col("before") / lookback).alias("baseline"),
            F.col("busiest.ip").alias("top_ip"),
            (-F.col("busiest.negated")).alias("top_ip_failures"),
        )
    )


def status_counts(events: DataFrame) -> DataFrame:
    """Count events by event ID, type and status, and flag statuses that contradict the event type."""
    counts = materialize(
        events.groupBy("event_type", "event_id", "status").agg(
            F.count("*").alias("event_count")
        )
    )
    totals = counts.groupBy("event_type").agg(F.sum("event_count").alias("of_type"))
    status = F.lower("status")
    return lookup_join(counts, totals, ["event_type"]).select(
        "event_id",
        "event_type",
        "status",
        "event_count",
        (F.col("event_count") / F.col("of_type")).alias("type_share"),
        (
            (is_failure() & (status == "success"))
            | (is_success() & (status == "failure"))
        ).alias("contradicts"),
    )


def daily_top_keys(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top IPs and usernames by failure count, with their share of the daily total."""
    keyed_failures = explode_by_flag(timestamped_failures(events), keep_blank=True)
    counts = keyed_failures.groupBy(
        utc_day("event_time").alias("event_day"), *FLAG_KEY
    ).agg(F.count("*").alias("failures"))
    group_cols = ["event_day", "flag_type"]
    totals = counts.groupBy(group_cols).agg(F.sum("failures").alias("of_day"))
    # Spark applies the row_number limit before the shuffle, so only each task's top N rows per group are shuffled.
    rank_window = Window.partitionBy(group_cols).orderBy(
        F.col("flag_value") == "", F.desc("failures"), "flag_value"
    )
    top_keys = counts.withColumn("rank_no", F.row_number().over(rank_window)).filter(
        F.col("rank_no") <= top_n
    )
    return (
        top_keys.filter(F.col("flag_value") != "")
        .join(totals, group_cols)
        .select(
            *group_cols,
            "rank_no",
            "flag_value",
            "failures",
            (F.col("failures") / F.col("of_day")).alias("day_share")
        )
    )


def logins_by_host(events: DataFrame) -> DataFrame:
    """Count logins by target computer and logon type, which are only available in the raw XML.

    Events that match ``is_plain_event`` use a regex fast path. The rest fall back to the XML parser.
    """
    is_plain = F.col("is_plain")
    failed = F.col("failed")
    logins = events.filter(is_failure() | is_success()).withColumn(
        "is_plain", is_plain_event(F.col("raw_event"))
    )
    grouped = logins.groupBy(
        F.when(is_plain, plain_element("raw_event", "Computer")).alias("computer"),
        F.when(is_plain, plain_data_value("raw_event", "logontype")).alias(
            "logon_type"
        ),
        F.when(~is_plain, F.coalesce("raw_event", F.lit(""))).alias("odd_event"),
        is_failure().alias("failed"),
        F.when(is_failure() & (F.col("ip") != ""), F.col("ip")).alias("ip"),
    )
    grouped = materialize(grouped.count())
    parsed = parse_message_records(
        spread(grouped.filter("odd_event IS NOT NULL")),
        "odd_event",
        ["ip", "failed", "count"],
    )
    return (
        union(
            [
                grouped.filter("odd_event IS NULL"),
                parsed.withColumn("logon_type", data_value("logontype")),
            ]
        )
        .groupBy("computer", "logon_type")
        .agg(
            F.sum(F.when(failed, F.col("count")).otherwise(0)).alias("failures"),
            F.sum(F.when(~failed, F.col("count")).otherwise(0)).alias("successes"),
            F.count_distinct("ip").alias("failing_ips"),
        )
    )
