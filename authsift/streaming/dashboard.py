"""Streaming jobs that maintain the dashboard's live tables.

Each job starts its queries in a ``StreamRun`` and returns a function that reads the table's current state.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.analytics.anomalies import DEFAULT_FOREST, DEFAULT_WINDOW, score_ips
from authsift.analytics.features import aggregate_features, window_start
from authsift.analytics.geo import first_attempts, locate
from authsift.events import (
    FLAG_KEY,
    explode_by_flag,
    fill_null_strings,
    is_failure,
    timestamped_failures,
)
from authsift.functions.times import MINUTE, period_start
from authsift.operators.isolation_forest import ForestSettings
from authsift.operators.stacking import union
from authsift.session import materialize
from authsift.sources.storage import UpsertTable, VersionedTable
from authsift.streaming.detection import ONE_HOUR, RECENT_FAILURE_SCHEMA
from authsift.streaming.feed import is_end_of_feed
from authsift.streaming.ingest import deduplicate_within_batches
from authsift.streaming.ordering import (
    prepare_watermarked_events,
    keep_missed,
    quarantine_out_of_tolerance,
)
from authsift.streaming.runner import StreamRun

TOTALS_SCHEMA = "total_events bigint, total_failures bigint, unique_ips bigint, unique_users bigint, latest_failure timestamp"
MAP_SCHEMA = (
    "ip string, failures bigint, username string, event_time timestamp, "
    "country string, region string, city string, lat double, lon double, geo_known boolean"
)
ANOMALY_SCHEMA = (
    "ip string, total_failures bigint, distinct_user_count bigint, failures_per_min double, "
    "anomaly_score double, anomaly_flag boolean"
)


def failures_per_minute(
    run: StreamRun, feed: DataFrame, tolerance: timedelta = ONE_HOUR
) -> Callable[[], DataFrame]:
    """Append each minute's failure count and exact distinct IP count once the watermark closes its window."""
    quarantine_out_of_tolerance(run, feed, tolerance)
    keep_missed(
        run,
        "minutes",
        feed,
        tolerance,
        due=period_start("event_time", MINUTE) + F.expr("INTERVAL 1 MINUTE"),
    )
    minute_counts_df = (
        prepare_watermarked_events(feed, is_failure(), {"ip": F.col("ip")}, tolerance)
        .groupBy(F.window("event_time", "1 minute"), "ip")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("window")
        .agg(F.sum("weight").alias("failures"), F.count("ip").alias("distinct_ips"))
        .filter(F.col("failures") > 0)
    )
    return run.append(
        "minutes",
        minute_counts_df.select(
            F.col("window.start").alias("minute_start"), "failures", "distinct_ips"
        ),
    )


def live_totals(run: StreamRun, feed: DataFrame) -> Callable[[], DataFrame]:
    """Replace the single row of exact totals after each micro-batch. Late rows are always counted."""
    events_df = fill_null_strings(feed.filter(~is_end_of_feed()))
    distinct_values_df = deduplicate_within_batches(
        explode_by_flag(events_df, keep_blank=True).select(FLAG_KEY), FLAG_KEY
    ).dropDuplicates(FLAG_KEY)
    totals_df = union(
        [events_df.select("event_type", "event_time"), distinct_values_df]
    ).agg(
        F.count("event_type").alias("total_events"),
        F.count_if(is_failure()).alias("total_failures"),
        F.count_if(F.col("flag_type") == "ip").alias("unique_ips"),
        F.count_if(F.col("flag_type") == "username").alias("unique_users"),
        F.max(F.when(is_failure(), F.col("event_time"))).alias("latest_failure"),
    )
    totals_table = VersionedTable(run.spark, run.path("totals"), TOTALS_SCHEMA)
    run.for_each_batch(
        "totals",
        totals_df,
        lambda batch_df, _: totals_table.write(batch_df),
        mode="complete",
    )
    return totals_table.read


def attacker_map(
    run: StreamRun, feed: DataFrame, prefixes: DataFrame
) -> Callable[[], DataFrame]:
    """Geolocate the IPs with failures in each micro-batch and upsert them into the map table."""
    map_table = UpsertTable(run.spark, run.path("map"), MAP_SCHEMA, key="ip")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        map_table.upsert(locate(materialize(batch_df), prefixes), batch_id)

    run.for_each_batch("map", first_attempts(feed), upsert_batch, mode="update")
    return map_table.read


def anomaly_scores(
    run: StreamRun,
    feed: DataFrame,
    window: timedelta = DEFAULT_WINDOW,
    forest: ForestSettings = DEFAULT_FOREST,
) -> Callable[[], DataFrame]:
    """After each micro-batch, refit the model on the ``window`` ending at the latest failure and replace the scores.

    The window only advances, so failures that fall outside it are evicted.
    """
    recent_table = VersionedTable(
        run.spark, run.path("recent_failures"), RECENT_FAILURE_SCHEMA
    )
    scores_table = VersionedTable(run.spark, run.path("anomalies"), ANOMALY_SCHEMA)

    def refit_and_score(batch_df: DataFrame, batch_id: int) -> None:
        combined_df = union([recent_table.read(before=batch_id), batch_df])
        recent_df = combined_df.filter(
            F.col("event_time") >= window_start(combined_df, window)
        )
        recent_df = recent_table.write(
            recent_df.groupBy("event_time", "username", "ip").agg(
                F.sum("weight").alias("weight")
            ),
            batch_id,
        )
        scores_table.write(
            score_ips(aggregate_features(recent_df, "ip", weight="weight"), forest),
            batch_id,
        )

    failures_df = timestamped_failures(feed).select(
        "event_time", "username", "ip", F.lit(1).alias("weight")
    )
    run.for_each_batch("anomalies", failures_df, refit_and_score)
    return scores_table.read
