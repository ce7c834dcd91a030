"""Failed-login features for the anomaly model: total count, distinct user or IP count, and rate."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.events import timestamped_failures
from authsift.functions.times import (
    HOUR,
    MINUTE,
    elapsed_micros,
    to_micros,
    period_start,
    utc_day,
)

IP_FEATURES = ["total_failures", "distinct_user_count", "failures_per_min"]
ACCOUNT_FEATURES = ["total_failures", "distinct_ip_count", "failures_per_min"]
DISTINCT_COUNT_COLUMNS = {"username": "distinct_user_count", "ip": "distinct_ip_count"}


def ip_features(events: DataFrame, window: timedelta | None = None) -> DataFrame:
    """Compute per-IP features over the ``window`` ending at the latest failure. ``None`` or zero uses all failures."""
    failures = timestamped_failures(events)
    if window:
        failures = failures.filter(
            F.col("event_time") >= window_start(failures, window)
        )
    return aggregate_features(failures, "ip")


def hourly_ip_features(events: DataFrame) -> DataFrame:
    return aggregate_features(
        timestamped_failures(events),
        period_start("event_time", HOUR).alias("hour_start"),
        "ip",
    )


def daily_ip_features(events: DataFrame) -> DataFrame:
    return aggregate_features(
        timestamped_failures(events), utc_day("event_time").alias("event_day"), "ip"
    )


def account_features(events: DataFrame) -> DataFrame:
    return aggregate_features(
        timestamped_failures(events).filter(F.col("username") != ""),
        "username",
        variety_of="ip",
    )


def aggregate_features(
    failures: DataFrame,
    *keys: Column | str,
    variety_of: str = "username",
    weight: str | None = None
) -> DataFrame:
    """Aggregate timestamped failures into features by ``keys``. ``weight`` names an optional per-row count column."""
    total = F.sum(weight) if weight else F.count("*")
    return failures.groupBy(*keys).agg(
        total.alias("total_failures"),
        F.count_distinct(variety_of).alias(DISTINCT_COUNT_COLUMNS[variety_of]),
        failure_rate(total, F.min("event_time"), F.max("event_time")).alias(
            "failures_per_min"
        ),
    )


def failure_rate(total: Column, first_seen: Column, last_seen: Column) -> Column:
    """Compute failures per minute between the first and last failure, using a minimum duration of one minute."""
    return total / F.greatest(
        elapsed_micros(first_seen, last_seen) / MINUTE, F.lit(1.0)
    )


def window_start(df: DataFrame, window: timedelta) -> Column:
    """Return the latest ``event_time`` minus ``window``, as a literal to allow predicate pushdown."""
    start = df.agg(F.unix_micros(F.max("event_time")) - to_micros(window)).first()[0]
    return F.timestamp_micros(F.lit(start).cast("long"))
