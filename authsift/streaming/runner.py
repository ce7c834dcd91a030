"""Manage a streaming job's queries and the directory that holds its tables and checkpoints."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from authsift.session import configured
from authsift.sources.storage import is_local
from authsift.streaming.missed import MissedRows

logger = logging.getLogger(__name__)

# Keep state off-heap and upload only the changelog on commit. Session settings take precedence.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a local disk, the default checkpoint file manager spawns several shell processes for each file it commits.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class StreamRun:
    """A single run of a streaming job in ``folder``. A later run in the same folder resumes from its checkpoints.

    With an ``interval``, the job keeps polling its feed; otherwise it processes the available data and stops.
    ``state_partitions`` overrides the session's shuffle partition count and cannot change after the first run.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: timedelta | None = None,
        state_partitions: int | None = None,
    ):
        self.spark, self.interval = spark, interval
        self._folder = folder
        self._state_partitions = state_partitions
        self.queries: list[StreamingQuery] = []
        self._chores: list[Callable[[], None]] = []
        self._names: dict[str, str] = {}
        self._examined: dict[str, int] = {}
        self._missed: dict[str, MissedRows] = {}

    def path(self, table: str) -> str:
        return f"{self._folder}/{table}"

    def append(
        self, table: str, stream: DataFrame, *partition_by: str
    ) -> Callable[[], DataFrame]:
        """Append each row of the stream exactly once to a Parquet table. Returns a function that reads the table."""
        self._start(
            table,
            stream.writeStream.format("parquet")
            .option("path", self.path(table))
            .partitionBy(*partition_by),
        )
        return lambda: self.spark.read.schema(stream.schema.toDDL()).parquet(
            self.path(table)
        )

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call ``process_batch`` per micro-batch. On restart, the last batch may be replayed with the same ID."""
        self._start(
            name, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def keep_missed(self, name: str, feed: DataFrame, due: Column) -> None:
        """Save the rows of ``feed`` dropped by the watermark of query ``name``. Call before starting that query."""
        late_rows = MissedRows(
            self.spark,
            self._checkpoint(name),
            self.path(f"missed/{name}"),
            feed.schema.toDDL(),
            due,
        )
        late_rows.catch_up()
        self._missed[name] = late_rows

    def missed(self, name: str) -> DataFrame:
        """Return the late feed rows that table ``name`` does not account for, from this run and earlier ones."""
        return self._missed[name].read()

    def repeat(self, callback: Callable[[], None]) -> None:
        """Run ``callback`` immediately, then once per interval while ``wait`` is running."""
        callback()
        self._chores.append(callback)

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        last_callback_time = time.monotonic()
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                for query in self.queries:
                    self._report_missed_rows(query)
                if (
                    self.interval
                    and time.monotonic() - last_callback_time
                    >= self.interval.total_seconds()
                ):
                    last_callback_time = time.monotonic()
                    for callback in self._chores:
                        callback()
        finally:
            self.stop()

    def stop(self) -> None:
        queries, self.queries = self.queries, []
        for query in reversed(queries):
            query.stop()
        for query in queries:
            self._report_missed_rows(query)
        for name in self._missed.keys() & self._examined.keys():
            self._missed[name].mark_examined(self._examined[name])

    def _report_missed_rows(self, query: StreamingQuery) -> None:
        name = self._names[query.id]
        for progress in query.recentProgress:
            # An idle query reports progress under the ID of a batch that has not run yet.
            if (
                "addBatch" not in progress.durationMs
                or progress.batchId <= self._examined.get(name, -1)
            ):
                continue
            if dropped_count := sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            ):
                message = "Batch %d of the job in %s missed at least %d rows: its feed was not in the order of arrival."
                logger.error(message, progress.batchId, self._folder, dropped_count)
                if name in self._missed:
                    self._missed[name].store(progress.batchId)
            self._examined[name] = progress.batchId

    def _checkpoint(self, name: str) -> str:
        return self.path(f"checkpoints/{name}")

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        if self.interval:
            writer = writer.trigger(
                processingTime=f"{self.interval.total_seconds()} seconds"
            )
        else:
            writer = writer.trigger(availableNow=True)
        conf = self.spark.conf
        defaults = STATE_DEFAULTS | (
            LOCAL_DISK_DEFAULTS if is_local(self.spark, self._folder) else {}
        )
        settings = {
            key: conf.get(key, None) or value for key, value in defaults.items()
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        # A query snapshots the session configuration when it starts.
        with configured(self.spark, settings):
            query = writer.option("checkpointLocation", self._checkpoint(name)).start()
        self.queries.append(query)
        self._names[query.id] = name
