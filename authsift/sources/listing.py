"""Distributed directory listing. Results stay in a DataFrame, so file names are never collected to the driver.

Spark's built-in listing collects every name on the driver, recurses into all subdirectories, and skips files that are
empty or whose name starts with an underscore.
"""

from collections.abc import Iterator
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.operators.expanding import flat_map_rows
from authsift.operators.stacking import union
from authsift.session import shuffle_partitions
from authsift.sources.locations import Storage
from authsift.sources.storage import write_scratch_table

ENTRY_SCHEMA = "file_path string, location string, status struct<size: bigint, modified_micros: bigint>"
LISTING_SCHEMA = "file_path string, modified_at timestamp, size bigint, location string"


def list_folder(spark: SparkSession, folder: str, wanted: Column) -> DataFrame:
    """List the matching files under a directory breadth-first, distributing subdirectories across tasks.

    ``wanted`` is a predicate on the relative ``file_path``. A subdirectory is traversed only if its path, with a
    trailing '/', also matches.
    """
    entries = list_direct_entries(spark, folder)
    levels = []
    is_dir = F.col("file_path").endswith("/")
    while True:
        levels.append(write_scratch_table(entries.filter(wanted), "listing"))
        if levels[-1].filter(is_dir).isEmpty():
            return union(levels).filter(~is_dir)
        entries = _list_child_entries(
            levels[-1].filter(is_dir).repartition(shuffle_partitions(spark), "location")
        )


def list_direct_entries(spark: SparkSession, folder: str) -> DataFrame:
    """List a directory's immediate children, re-evaluated on each action. Subdirectory paths end in '/'."""
    return _list_child_entries(_create_entry_df(spark, "", folder))


def list_single_file(spark: SparkSession, location: str) -> DataFrame:
    """Return the entry for a single file, with its base name as ``file_path``."""
    return _create_entry_df(spark, unquote(location.rpartition("/")[2]), location)


def resolve_file_statuses(entries: DataFrame) -> DataFrame:
    """Fetch missing file statuses in parallel and return ``LISTING_SCHEMA`` rows, dropping files no longer found."""
    storage = Storage()

    def resolve_status(location: str, listed_status: dict | None) -> list[tuple]:
        status = (
            tuple(listed_status.values()) if listed_status else storage.status(location)
        )
        return [status] if status else []

    repartitioned = entries.repartition(
        shuffle_partitions(entries.sparkSession), "location"
    )
    files = flat_map_rows(
        repartitioned,
        resolve_status,
        ["location", "status"],
        "size bigint, at bigint",
        ["file_path", "location"],
    )
    return files.select(
        "file_path", F.timestamp_micros("at").alias("modified_at"), "size", "location"
    )


def _list_child_entries(directories: DataFrame) -> DataFrame:
    storage = Storage()

    def list_entries(prefix: str, location: str) -> Iterator[tuple]:
        for entry in storage.entries(location):
            yield prefix + entry.name + "/" * entry.is_folder, entry.location, entry.status

    return flat_map_rows(
        directories, list_entries, ["file_path", "location"], ENTRY_SCHEMA, keep=[]
    )


def _create_entry_df(spark: SparkSession, file_path: str, location: str) -> DataFrame:
    entry = F.struct(F.lit(file_path), F.lit(location), F.lit(None)).cast(
        f"struct<{ENTRY_SCHEMA}>"
    )
    return (
        spark.range(1, numPartitions=1).select(entry.alias("entry")).select("entry.*")
    )
