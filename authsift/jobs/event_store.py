"""Incrementally updated event tables: one partitioned by day, and one that mirrors the log directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.events import EVENT_FIELDS, is_failure
from authsift.functions.times import utc_day
from authsift.jobs.extract import load_extract, default_rejects_path, set_aside
from authsift.operators.skew import lookup_join
from authsift.session import materialize, run_together
from authsift.sources.files import Files, is_log_file, read_log_files, spread
from authsift.sources.logs import parse_documents
from authsift.sources.storage import (
    VersionedTable,
    empty_table,
    overwrite_output,
    overwrite_partitions,
    write_scratch_table,
)

FILE_EVENT_SCHEMA = "file_path string, event_time timestamp, event_id int, event_type string, username string, ip string, status string"
MANIFEST_SCHEMA = (
    "file_path string, version struct<at: timestamp, change_id: bigint>, segment int"
)


def write_daily_partitions(
    spark: SparkSession, extract: Files, output: str
) -> DataFrame:
    """Load CSV extracts into a table partitioned by ``event_day``, overwriting only the partitions in the input."""
    events = load_extract(spark, extract, default_rejects_path(output))
    events = events.withColumn(
        "event_day", F.coalesce(utc_day("event_time").cast("string"), F.lit("unknown"))
    )
    return overwrite_partitions(events, output, "event_day")


def describe_daily_partitions(events: DataFrame) -> DataFrame:
    """Return the size and time range of each partition of a table written by ``write_daily_partitions``."""
    return events.groupBy("event_day").agg(
        F.count("*").alias("event_count"),
        F.count_if(is_failure()).alias("failures"),
        F.sum(F.length("raw_event")).alias("raw_chars"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )


class IncrementalEventStore:
    """An event table kept in sync with a log directory by parsing only changed files.

    The initial load and each merge write one segment of events, then a manifest that records each file's
    current version and segment. A segment is visible only once its manifest is committed, so an interrupted
    job leaves either the old table or the new one. Stored events are never rewritten.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._manifest = VersionedTable(spark, f"{path}/manifest", MANIFEST_SCHEMA)

    def load(self, logs: Files) -> None:
        """Run the initial full load of the log directory, unless it has already been committed."""
        if self._manifest.latest_version() is None:
            files = read_log_files(self._spark, logs).withColumn(
                "version", _version("modified_at", F.lit(None))
            )
            self._commit(files, files.select("file_path", "version"))

    def merge(self, changes: DataFrame) -> None:
        """Apply change records with ``change_id``, ``file_path``, ``changed_at``, ``removed`` and ``content``.

        The latest version of each path is kept. On timestamp ties, a change supersedes the initial load and the
        highest ``change_id`` takes precedence, so merges are idempotent and order-independent.
        """
        if self._manifest.latest_version() is None:
            raise RuntimeError(
                f"Load the log folder into {self._path} before merging changes."
            )
        changes = changes.filter(is_log_file()).withColumn(
            "version", _version("changed_at", F.col("change_id"))
        )
        latest = changes.groupBy("file_path").agg(
            F.max(F.struct("version", "removed", "content")).alias("change")
        )
        stored = self._manifest.read().select(
            "file_path", F.col("version").alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.col("change.version") > F.col("stored")
        )
        updates = materialize(
            latest.join(stored, "file_path", "left")
            .filter(is_newer)
            .select("file_path", "change.*")
        )
        if not updates.isEmpty():
            self._commit(
                spread(updates.filter(~F.col("removed"))),
                updates.select("file_path", "version"),
            )

    def events(self) -> DataFrame:
        """Return the events from the current version of each file, with their ``file_path``."""
        next_version = self._manifest.next_version()
        if not next_version:
            return empty_table(self._spark, FILE_EVENT_SCHEMA)
        segments = self._spark.read.schema(f"{FILE_EVENT_SCHEMA}, segment int").parquet(
            f"{self._path}/events"
        )
        changed = self._manifest.read(before=next_version).filter(F.col("segment") > 0)
        joined = lookup_join(
            segments,
            changed.selectExpr("file_path", "segment AS current"),
            ["file_path"],
            "left",
        )
        return joined.filter(F.col("segment") == F.coalesce("current", F.lit(0))).drop(
            "segment", "current"
        )

    def _commit(self, files: DataFrame, versions: DataFrame) -> None:
        segment = self._manifest.next_version()
        parsed = parse_documents(files).select(
            "file_path", "problem", "is_event", *EVENT_FIELDS
        )
        parsed = write_scratch_table(parsed, "events")
        events = parsed.filter("is_event").select("file_path", *EVENT_FIELDS)
        run_together(
            self._spark,
            lambda: set_aside(
                parsed,
                ["file_path", "problem"],
                f"{self._path}/rejected/segment={segment}",
            ),
            lambda: overwrite_output(
                events, f"{self._path}/events/segment={segment}", "parquet"
            ),
        )
        entries = self._manifest.read().unionByName(
            versions.withColumn("segment", F.lit(segment))
        )
        current = entries.groupBy("file_path").agg(
            F.max("version").alias("version"), F.max("segment").alias("segment")
        )
        self._manifest.write(current, segment)


def _version(timestamp_col: str, change_id: Column) -> Column:
    return F.struct(
        F.col(timestamp_col).alias("at"), change_id.cast("long").alias("change_id")
    )
