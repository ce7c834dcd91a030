"""Streaming sources for feeds: directories where a collector writes Parquet files in ``received_at`` order."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from authsift.functions.times import elapsed_micros, to_micros
from authsift.sources.files import read_files_via_spark, is_log_file
from authsift.sources.listing import (
    LISTING_SCHEMA,
    resolve_file_statuses,
    list_direct_entries,
)
from authsift.sources.locations import location_of
from authsift.sources.storage import (
    exists,
    read_table,
    scratch_scope,
    write_scratch_table,
)
from authsift.sources.tables import SCHEMAS
from authsift.streaming.runner import StreamRun

END_OF_FEED = datetime(9000, 1, 1, tzinfo=UTC)


def read_feed(
    spark: SparkSession,
    folder: str,
    table: str = "auth_events",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a feed with the declared schema of ``auth_events`` or ``event_messages``, oldest files first."""
    return (
        _create_stream_reader(spark, max_files_per_batch)
        .schema(SCHEMAS[table])
        .parquet(folder)
    )


def watch_files(
    run: StreamRun, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Streaming version of ``read_log_files``. Each path is processed once, so files must appear atomically.

    Once per interval, tasks list the folder and append new paths to the run's ``arrivals`` table. The stream reads that
    table, so a replayed batch sees the same files, and the checkpoint has one entry per manifest, not per log file.
    """
    spark = run.spark
    arrivals_path = run.path("arrivals")
    if not (location := location_of(spark, folder)):
        return read_files_via_spark(
            spark, _create_stream_reader(spark, max_files_per_batch), folder
        ).filter(is_log_file())

    @scratch_scope(spark)
    def register_new_files() -> None:
        listed_files = list_direct_entries(spark, location).filter(is_log_file())
        known_files = read_table(spark, arrivals_path, "file_path string").hint("merge")
        new_files = write_scratch_table(
            listed_files.join(known_files, "file_path", "anti"), "new-files"
        )
        if not exists(spark, arrivals_path) or not new_files.isEmpty():
            manifest_writer = (
                resolve_file_statuses(new_files).hint("rebalance").write.mode("append")
            )
            manifest_writer.option(
                "maxRecordsPerFile", max_files_per_batch or 0
            ).parquet(arrivals_path)

    run.repeat(register_new_files)
    return (
        _create_stream_reader(spark, 1 if max_files_per_batch else None)
        .schema(LISTING_SCHEMA)
        .parquet(arrivals_path)
    )


def close_feed(spark: SparkSession, folder: str) -> None:
    """Write an end-of-feed marker so that jobs flush their buffered results.

    Only data advances a watermark, so the marker is a sentinel row with a far-future ``received_at``.
    """
    marker = spark.range(1, numPartitions=1).select(
        F.lit(END_OF_FEED).alias("received_at")
    )
    marker.write.mode("append").parquet(folder)


def is_end_of_feed() -> Column:
    return F.col("received_at") == F.lit(END_OF_FEED)


def is_on_time(tolerance: timedelta) -> Column:
    """Check that ``event_time`` is non-null and within ``tolerance`` of ``received_at``, in either direction."""
    return F.coalesce(
        F.abs(elapsed_micros("event_time", "received_at")) <= to_micros(tolerance),
        F.lit(False),
    )


def _create_stream_reader(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    # By default, Spark ignores files whose modification time is more than a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )
