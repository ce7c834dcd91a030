"""Approximate aggregations using fixed-size sketches, for when exact results would shuffle too much data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.analytics.features import IP_FEATURES
from authsift.events import (
    explode_by_flag,
    failures,
    fill_null_strings,
    timestamped_events,
)
from authsift.functions.times import utc_day

# 2 ** 14 registers give a standard error of 0.8 percent.
HLL_LOG_REGISTERS = 14
# A frequent-items sketch has a maximum error of 3.5 / (map size) times the row count, and a load factor of 0.75.
FREQUENT_ITEMS_ERROR_FACTOR = 3.5 * 0.75
MERGE_GROUPS = 256


def daily_sketches(events: DataFrame) -> DataFrame:
    """Compute each day's event count and HyperLogLog sketches of its IPs and usernames."""
    # Hash the values first because the sketch ignores empty strings.
    ip_sketch, user_sketch = (
        F.hll_sketch_agg(F.xxhash64(name), HLL_LOG_REGISTERS)
        for name in ("ip", "username")
    )
    return (
        fill_null_strings(timestamped_events(events))
        .groupBy(utc_day("event_time").alias("event_day"))
        .agg(
            F.count("*").alias("event_count"),
            ip_sketch.alias("ips"),
            user_sketch.alias("users"),
        )
    )


def rolling_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct IP and username counts from the output of ``daily_sketches``."""
    exploded = sketches.withColumn(
        "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
    )
    is_same_day = F.col("days_later") == 0
    return (
        exploded.groupBy(F.date_add("event_day", "days_later").alias("event_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("event_count"))).alias("event_count"),
            *(
                F.max(F.when(is_same_day, F.hll_sketch_estimate(name))).alias(
                    f"day_{name}"
                )
                for name in ("ips", "users")
            ),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"week_{name}")
                for name in ("ips", "users")
            ),
        )
        .filter(F.col("event_count").isNotNull())
    )


def heavy_hitters(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all IPs and usernames that account for at least ``min_share`` of failed logins.

    False positives are possible, but none has a share below half of ``min_share``.
    The count error is at most half of ``min_share`` times the total number of failures.
    """
    max_items = math.ceil(2 * FREQUENT_ITEMS_ERROR_FACTOR / min_share)
    value = F.nullif("flag_value", F.lit(""))
    # Merge in two stages so that no single task reads a sketch from every input partition.
    partial_sketches = (
        explode_by_flag(failures(events), keep_blank=True)
        .groupBy("flag_type", F.spark_partition_id() % MERGE_GROUPS)
        .agg(
            F.call_function("approx_top_k_accumulate", value, F.lit(max_items)).alias(
                "sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    merged_sketches = partial_sketches.groupBy("flag_type").agg(
        F.call_function("approx_top_k_combine", "sketch", F.lit(max_items)).alias(
            "sketch"
        ),
        F.sum("n").alias("all_failures"),
    )
    return (
        merged_sketches.select(
            "flag_type",
            F.inline(
                F.call_function("approx_top_k_estimate", "sketch", F.lit(max_items))
            ),
            "all_failures",
        )
        .toDF("flag_type", "flag_value", "est_failures", "all_failures")
        .filter(
            F.col("flag_value").isNotNull()
            & (F.col("est_failures") >= F.col("all_failures") * min_share * (1 - 1e-9))
        )
    )


def feature_quantiles(
    features: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate percentiles of each feature, with a rank error of about 1 / ``accuracy``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    summary = features.agg(
        F.count("*").alias("row_count"),
        *(
            F.percentile_approx(F.col(name).cast("double"), quantiles, accuracy).alias(
                name
            )
            for name in IP_FEATURES
        ),
    )
    per_feature = summary.filter(F.col("row_count") > 0).unpivot(
        "row_count", IP_FEATURES, "feature", "estimate"
    )
    return per_feature.select(
        "feature",
        F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "estimate")),
        "row_count",
    )
