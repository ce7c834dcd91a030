"""Sessionization: merge each key's consecutive time spans when they are at most ``max_gap`` apart.

Timestamps and the gap are in microseconds. Spans that start in the same gap-wide time bucket always share a
session, so they are pre-aggregated. Only one row per bucket is sorted, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authsift.functions.times import floor_div
from authsift.operators.skew import lookup_join
from authsift.session import materialize


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    max_gap: Column | int,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Merge (``start``, ``end``) spans into one span per session, summing the ``sums`` columns."""
    aggs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *(F.sum(name).alias(name) for name in sums),
    ]
    key_window = Window.partitionBy(*keys).orderBy("cell")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(*keys, _time_bucket("start", max_gap).alias("cell"))
        .agg(*aggs)
        .withColumn("breaks", F.col("start") - previous_max_end > max_gap)
        .withColumn("session_no", F.count_if("breaks").over(key_window))
        .groupBy(*keys, "session_no")
        .agg(*aggs)
        .drop("session_no")
    )


def join_to_sessions(
    df: DataFrame, sessions: DataFrame, keys: Sequence[str], max_gap: Column | int
) -> DataFrame:
    """Join each row to the session containing its ``at`` timestamp. A time bucket overlaps at most one session."""
    buckets = sessions.withColumn(
        "cell",
        F.explode(
            F.sequence(_time_bucket("start", max_gap), _time_bucket("end", max_gap))
        ),
    )
    joined = lookup_join(
        df.withColumn("cell", _time_bucket("at", max_gap)),
        materialize(buckets),
        [*keys, "cell"],
    )
    return joined.filter(F.col("at").between(F.col("start"), F.col("end"))).drop("cell")


def _time_bucket(time_col: str, max_gap: Column | int) -> Column:
    return floor_div(F.col(time_col), F.lit(max_gap) + 1)
