"""Recover late rows that a job dropped because they arrived behind its watermark.

This only happens when a feed is out of arrival order, such as when a collector backfills after an outage. Spark counts
these rows and drops them. The query's checkpoint records each batch's input files and watermark, so exactly those rows
can be re-read afterwards, with no overhead for an in-order feed.
"""

import json
import re
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.sources.storage import (
    create_text_file,
    exists,
    is_write_complete,
    list_names,
    read_table,
    read_text_file,
    overwrite_output,
)


@dataclass(frozen=True)
class MissedRows:
    """A table at ``path`` of the late rows that the query using ``checkpoint`` dropped from a Parquet feed.

    A row is late if the watermark had already reached its ``due`` timestamp. Rows with a null ``due`` are never late.
    """

    spark: SparkSession
    checkpoint: str
    path: str
    feed_schema: str
    due: Column

    def read(self) -> DataFrame:
        """Return the late rows with their original feed columns and the ``batch`` in which each arrived."""
        return read_table(self.spark, self.path, f"{self.feed_schema}, batch bigint")

    def store(self, batch_id: int) -> None:
        """Write a batch's late rows to the table. This operation is idempotent."""
        partition_path = f"{self.path}/batch={batch_id}"
        if is_write_complete(self.spark, partition_path) or not exists(
            self.spark, f"{self.checkpoint}/offsets/{batch_id - 1}"
        ):
            return
        # Spark filters late rows using the previous batch's watermark.
        (watermark_ms, start_offset), (_, end_offset) = self._position(
            batch_id - 1
        ), self._position(batch_id)
        if files := self._files(range(start_offset + 1, end_offset + 1)):
            batch = self.spark.read.schema(self.feed_schema).parquet(*files)
            late_rows = batch.filter(
                self.due <= F.timestamp_millis(F.lit(watermark_ms))
            )
            if not late_rows.isEmpty():
                overwrite_output(late_rows, partition_path, "parquet")

    def mark_examined(self, batch_id: int) -> None:
        """Write a marker telling later runs that all late rows up to and including this batch have been stored."""
        if not exists(self.spark, marker_path := f"{self.path}/_examined/{batch_id}"):
            create_text_file(self.spark, marker_path, "")

    def catch_up(self) -> None:
        """Backfill late rows for batches that a killed run left unchecked, if the checkpoint still retains them."""
        last_examined_id = max(self._numbers(f"{self.path}/_examined"), default=0)
        if pending_ids := [
            commit_id
            for commit_id in self._numbers(f"{self.checkpoint}/commits")
            if commit_id > last_examined_id
        ]:
            for batch_id in pending_ids:
                self.store(batch_id)
            self.mark_examined(max(pending_ids))

    def _position(self, batch_id: int) -> tuple[int, int]:
        """Return a batch's watermark in milliseconds and its file source log offset, or -1 if it has no offset."""
        _, metadata, offset, *_ = read_text_file(
            self.spark, f"{self.checkpoint}/offsets/{batch_id}"
        ).splitlines()
        offset_match = re.fullmatch(r'\{"logOffset":(\d+)\}', offset)
        return json.loads(metadata)["batchWatermarkMs"], (
            int(offset_match[1]) if offset_match else -1
        )

    def _files(self, log_offsets: range) -> list[str]:
        """Return a batch's glob-escaped input paths. Collecting is safe: the driver held them to plan the batch."""
        if not log_offsets:
            return []
        # Spark periodically compacts the source log, so one file may also contain all earlier entries.
        log_paths = [
            f"{self.checkpoint}/sources/0/{{{offset},{offset}.compact}}"
            for offset in log_offsets
        ]
        entries = self.spark.read.schema("path string, batchId bigint").json(log_paths)
        batch_paths = (
            entries.filter(F.col("batchId").between(log_offsets[0], log_offsets[-1]))
            .select("path")
            .distinct()
        )
        return [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(path))
            for (path,) in batch_paths.collect()
        ]

    def _numbers(self, folder: str) -> list[int]:
        return [int(name) for name in list_names(self.spark, folder) if name.isdigit()]
