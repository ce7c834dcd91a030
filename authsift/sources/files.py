"""Read directories as tables with one row per file: ``file_path``, ``modified_at``, ``size`` and ``location``.

Any job that accepts a directory also accepts a table with each file's ``content`` instead of a location. Sites with
millions of small exports pack them into Parquet; the content may be string or binary, and ``size`` is optional.
If only Spark's readers can access a directory, small files also carry their ``content``, and large ones a ``uri``.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from authsift.operators.expanding import flat_map_rows
from authsift.operators.stacking import union
from authsift.session import shuffle_partitions
from authsift.sources.listing import (
    resolve_file_statuses,
    list_folder,
    list_single_file,
)
from authsift.sources.locations import Storage, location_of
from authsift.sources.storage import (
    absolute_path,
    has_glob_match,
    is_file,
    write_scratch_table,
)
from authsift.sources.tables import load_table

logger = logging.getLogger(__name__)

Files = str | DataFrame

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
LARGE_FILE_BYTES = "spark.authsift.largeFileBytes"
DEFAULT_LARGE_FILE_BYTES = 8 << 20
MAX_RECORD_BYTES = "spark.authsift.maxRecordBytes"
DEFAULT_MAX_RECORD_BYTES = 256 << 20
TASK_BYTES = 128 << 20
# Estimated cost of opening a file, as the number of bytes that could be parsed in the same time.
OPEN_COST_BYTES = 64 << 10
CONTENT_COLUMNS = ("file_text", "file_bytes", "csv_text")
# Extensions of files that Spark's text source decompresses instead of returning their raw bytes.
COMPRESSED_FILE_PATTERN = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"


class FilesBySize(NamedTuple):
    """``whole`` files include their ``content``. ``large`` files, if any, are referenced by ``location`` or ``uri``."""

    whole: DataFrame
    large: DataFrame | None


def read_files(
    spark: SparkSession, source: Files, wanted: Column | None = None
) -> DataFrame:
    """List a single file or the files under a directory, including empty and hidden ones, without opening them.

    ``wanted`` is a predicate on the relative ``file_path`` of files and of subdirectories (with a trailing '/').
    Only matching subdirectories are traversed.
    """
    wanted = F.lit(True) if wanted is None else wanted
    if isinstance(source, DataFrame):
        return spread(source).filter(wanted)
    if not (location := location_of(spark, source)):
        return read_files_via_spark(spark, spark.read, source).filter(wanted)
    if is_file(spark, source):
        return write_scratch_table(
            resolve_file_statuses(list_single_file(spark, location).filter(wanted)),
            "listing",
        )
    return write_scratch_table(
        resolve_file_statuses(list_folder(spark, location, wanted)), "listing"
    )


def read_log_files(spark: SparkSession, logs: Files) -> DataFrame:
    """List the XML exports in a log directory, without recursing into subdirectories."""
    return read_files(spark, logs, is_log_file())


def read_files_via_spark(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    """Read files from a file system that tasks cannot access directly. Large files are deferred to ``Blocks``."""
    if has_glob_match(spark, path, "_*.{xml,csv}"):
        raise OSError(
            f"Only Spark's readers can open {path}, and they skip its files whose name starts with '_'."
        )
    logger.warning(
        "Only Spark's readers can open %s: they list all its subfolders, and see no empty files.",
        path,
    )
    files = (
        reader.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    status_cols = [F.expr("modificationTime AS modified_at"), F.expr("length AS size")]
    files = files.select(
        _relative_path(spark, path), *status_cols, "content", "_metadata"
    )
    is_large = (F.col("_metadata.file_size") > large_file_bytes(spark)) & ~F.col(
        "file_path"
    ).rlike(COMPRESSED_FILE_PATTERN)
    large = (
        files.filter(is_large)
        .withColumn("uri", F.col("_metadata.file_path"))
        .drop("content")
    )
    return union([files.filter(~is_large), large]).drop("_metadata")


def split_by_size(files: DataFrame) -> FilesBySize:
    """Load small files in roughly balanced partitions, and leave large files to be read in chunks."""
    if is_packed(files):
        return FilesBySize(files, None)
    if "uri" in files.columns:
        large = write_scratch_table(
            files.filter("uri IS NOT NULL").drop("content"), "listing"
        )
        return FilesBySize(
            files.filter("uri IS NULL").drop("uri"), None if large.isEmpty() else large
        )
    spark = files.sparkSession
    is_small = F.col("size") <= large_file_bytes(spark)
    cost_bytes = F.sum(F.when(is_small, F.col("size") + OPEN_COST_BYTES))
    small, large, cost_bytes = files.agg(
        F.count_if(is_small), F.count_if(~is_small), cost_bytes
    ).first()
    num_partitions = max(
        (cost_bytes or 0) // TASK_BYTES + 1,
        min(small, spark.sparkContext.defaultParallelism),
    )
    ranges = (
        files.filter(is_small)
        .repartition(num_partitions, "location")
        .selectExpr("*", "0L AS start", "size AS end")
    )
    return FilesBySize(read_ranges(ranges), files.filter(~is_small) if large else None)


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Explode each file into one row per ``chunk_no``, with its byte range ``start`` to ``end``, and repartition."""
    size = chunk_bytes(files.sparkSession)
    chunks = files.filter("size > 0").withColumn(
        "chunk_no", F.expr(f"explode(sequence(0L, (size - 1) div {size}))")
    )
    return repartition_chunks(chunks).selectExpr(
        "*", f"chunk_no * {size} AS start", f"least(start + {size}, size) AS end"
    )


def repartition_chunks(chunks: DataFrame) -> DataFrame:
    """Repartition chunk rows, which are small but trigger heavy I/O. Based on size alone, Spark would use one task."""
    return chunks.repartition(
        shuffle_partitions(chunks.sparkSession), "location", "chunk_no"
    )


def read_ranges(ranges: DataFrame) -> DataFrame:
    """Read each byte range into ``content``, dropping ``location``, ``start`` and ``end``."""
    storage = Storage()
    range_cols = ["location", "start", "end"]
    keep_cols = ranges.drop(*range_cols).columns
    return flat_map_rows(
        ranges,
        lambda *args: [(storage.read(*args),)],
        range_cols,
        "content binary",
        keep_cols,
    )


def load_packed_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load an input table that stores one file per row, renaming its content column to ``content``."""
    return load_table(spark, data_dir, name).withColumnsRenamed(
        dict.fromkeys(CONTENT_COLUMNS, "content")
    )


def is_packed(files: DataFrame) -> bool:
    """Return whether every file's content is stored inline in its row, regardless of size."""
    return {"location", "uri"}.isdisjoint(files.columns)


def is_log_file() -> Column:
    """Return a predicate matching top-level, non-hidden XML files. Other files are never opened."""
    path = F.col("file_path")
    return path.endswith(".xml") & ~path.contains("/") & ~path.startswith(".")


def large_file_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(LARGE_FILE_BYTES, str(DEFAULT_LARGE_FILE_BYTES)))


def chunk_bytes(spark: SparkSession) -> int:
    """Return the chunk size: an eighth of the large-file threshold, kept even so no UTF-16 code unit is split."""
    return max(large_file_bytes(spark) // 16 * 2, 4)


def max_record_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_RECORD_BYTES, str(DEFAULT_MAX_RECORD_BYTES)))


def spread(rows: DataFrame) -> DataFrame:
    """Repartition across all cores before expensive parsing. Inputs with enough partitions are not shuffled."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    if rows.isStreaming or rows.rdd.getNumPartitions() >= parallelism:
        return rows
    return rows.repartition(parallelism)


def _relative_path(spark: SparkSession, root: str) -> Column:
    """Derive the path relative to ``root`` from the metadata column, so that filters on it prune the file listing."""
    depth = absolute_path(spark, root).rstrip("/").count("/") - is_file(spark, root)
    encoded = F.regexp_replace(
        "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?+(?:/[^/]*){{{depth}}}/", ""
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("file_path")
