"""Reorder a feed that is out of order, within a tolerance, into micro-batches in event-time order.

A watermarked aggregation buffers rows until no earlier row can arrive. Its state key includes the timestamp,
so a hot IP address or account is spread across all partitions. Each finalized batch then goes through the same
skew-resistant operators as a batch job, together with the small state carried over from the previous batch.
"""

from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.events import fill_null_strings
from authsift.functions.times import MINUTE, period_start
from authsift.session import materialize, run_together
from authsift.sources.storage import VersionedTable, read_table, overwrite_output
from authsift.streaming.feed import END_OF_FEED, is_end_of_feed, is_on_time
from authsift.streaming.runner import StreamRun

StepFunction = Callable[[DataFrame, DataFrame, int], tuple[DataFrame, DataFrame]]


def quarantine_out_of_tolerance(
    run: StreamRun, feed: DataFrame, tolerance: timedelta
) -> None:
    run.append("set_aside", feed.filter(~is_on_time(tolerance) & ~is_end_of_feed()))


def keep_missed(
    run: StreamRun,
    table: str,
    feed: DataFrame,
    tolerance: timedelta,
    due: Column | None = None,
) -> None:
    """Save on-time rows dropped from ``table`` because the watermark had reached ``due`` (default: event time)."""
    run.keep_missed(
        table,
        feed,
        F.when(is_on_time(tolerance), F.col("event_time") if due is None else due),
    )


def with_watermark(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Watermark ``event_time``. The delay covers twice the tolerance, as one event may be early and the next late."""
    delay = 2 * tolerance + timedelta(minutes=1)
    return events.withWatermark("event_time", f"{delay.total_seconds()} seconds")


def prepare_watermarked_events(
    feed: DataFrame,
    predicate: Column,
    columns: Mapping[str, Column],
    tolerance: timedelta,
) -> DataFrame:
    """Select watermarked ``event_time`` and ``columns`` from on-time rows matching ``predicate``, with ``weight`` 1.

    Other on-time rows and the end-of-feed marker become heartbeats with weight 0, which only advance the watermark.
    """
    is_match = ~is_end_of_feed() & predicate
    event_time = F.when(is_match, F.col("event_time")).otherwise(
        period_start("event_time", MINUTE)
    )
    # The second heartbeat advances the watermark past the first, which then flushes all remaining state.
    timestamps = F.when(
        is_end_of_feed(), F.lit([END_OF_FEED, END_OF_FEED.replace(year=9999)])
    ).otherwise(F.array(event_time))
    events = fill_null_strings(
        feed.filter(is_on_time(tolerance) | is_end_of_feed())
    ).select(
        F.explode(timestamps).alias("event_time"),
        *(F.when(is_match, column).alias(name) for name, column in columns.items()),
        is_match.cast("long").alias("weight"),
    )
    return with_watermark(events, tolerance)


def fold_in_event_time_order(
    run: StreamRun,
    table: str,
    events: DataFrame,
    step: StepFunction,
    output_schema: str,
    state_schema: str,
) -> Callable[[], DataFrame]:
    """Sum ``weight`` per distinct event and pass finalized rows to ``step(rows, state, horizon_micros)``.

    ``events`` comes from ``prepare_watermarked_events``. All rows up to ``horizon_micros`` have been seen.
    ``step`` returns the rows to append to ``table`` and the next state. Both are stored under the batch ID,
    so replaying a batch is idempotent. Returns a function that reads the table.
    """
    aggregated = events.groupBy(*events.drop("weight").columns).agg(
        F.sum("weight").alias("weight")
    )
    state_table = VersionedTable(run.spark, run.path("carry"), state_schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        finalized = materialize(batch)
        horizon_micros = finalized.agg(F.unix_micros(F.max("event_time"))).first()[0]
        if horizon_micros is not None:
            output, next_state = step(
                finalized.filter(F.col("weight") > 0),
                state_table.read(before=batch_id),
                horizon_micros,
            )
            run_together(
                run.spark,
                lambda: overwrite_output(
                    output, run.path(f"{table}/batch={batch_id}"), "parquet"
                ),
                lambda: state_table.write(next_state, batch_id),
            )

    run.for_each_batch(table, aggregated, process_batch)
    return lambda: read_table(run.spark, run.path(table), output_schema).drop("batch")
