"""Streaming ingestion: extract events from new log files and deduplicate events.

Every job starts its queries in a ``StreamRun`` and returns a function that reads its current output.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.events import EVENT_COLUMNS, fill_null_strings
from authsift.session import cached
from authsift.sources.files import is_log_file
from authsift.sources.logs import parse_documents
from authsift.sources.storage import read_table, overwrite_output, scratch_scope
from authsift.streaming.feed import is_on_time
from authsift.streaming.ordering import (
    keep_missed,
    quarantine_out_of_tolerance,
    with_watermark,
)
from authsift.streaming.runner import StreamRun

EXTRACT_SCHEMA = (
    "file_path string, event_time timestamp, event_id int, event_type string, username string, ip string, "
    "status string, raw_event string, problem string"
)


def extract_events(run: StreamRun, files: DataFrame) -> Callable[[], DataFrame]:
    """Parse a stream of log files, such as one from ``watch_files``, and append their events exactly once.

    Malformed files are reported in the same write, as rows with a ``problem``. A replayed batch overwrites its output.
    """
    path = run.path("extract")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch), scratch_scope(run.spark):
            parsed = parse_documents(batch, with_raw=True).filter(
                "is_event OR problem IS NOT NULL"
            )
            overwrite_output(
                parsed.select("file_path", *EVENT_COLUMNS, "problem"),
                f"{path}/batch={batch_id}",
                "parquet",
            )

    run.for_each_batch("extract", files.filter(is_log_file()), write_batch)
    return (
        lambda: read_table(run.spark, path, EXTRACT_SCHEMA)
        .filter("problem IS NULL")
        .drop("problem", "batch")
    )


def dedupe_events(
    run: StreamRun, feed: DataFrame, tolerance: timedelta = timedelta(hours=72)
) -> Callable[[], DataFrame]:
    """Append each distinct event on first arrival. State holds its digest until the watermark evicts it."""
    quarantine_out_of_tolerance(run, feed, tolerance)
    keep_missed(run, "events", feed, tolerance)
    events = fill_null_strings(feed.filter(is_on_time(tolerance))).select(EVENT_COLUMNS)
    digest = F.unhex(
        F.sha2(F.to_json(F.struct(*events.drop("event_time").columns)), 256)
    )
    keys = ["event_time", "digest"]
    deduplicated = with_watermark(
        deduplicate_within_batches(events.withColumn("digest", digest), keys), tolerance
    ).dropDuplicates(keys)
    return run.append("events", deduplicated.drop("digest"))


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch. Streaming ``dropDuplicates`` does no map-side deduplication before its shuffle."""

    def deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        indexed = pa.table(batch.select(keys)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        return batch.take(
            indexed.group_by(keys, use_threads=False)
            .aggregate([("row", "min")])["row_min"]
            .to_numpy()
        )

    return stream.mapInArrow(
        lambda batches: map(deduplicate_batch, batches), stream.schema
    )
