"""Read and write result tables on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.session import materialize, new_work_dir

SUCCESS_MARKER = "_SUCCESS"
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# File names produced by a Spark write: metadata only, and data plus metadata.
METADATA_FILE_PATTERN = r"_SUCCESS|_temporary|\.spark-staging-[^/]+|\.[^/]+\.crc"
SPARK_OUTPUT_PATTERN = re.compile(rf"part-\d{{5,}}[-.].+|{METADATA_FILE_PATTERN}")
# Thread-local Spark property, inherited by the threads that ``run_together`` starts.
SCRATCH_FOLDER = "authsift.scratchFolder"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def is_local(spark: SparkSession, path: str) -> bool:
    return _resolve(spark, path)[0].getUri().getScheme() == "file"


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List the direct children of a library-managed directory, fetching all names from the JVM in one call."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return []
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.collection.mutable.ArraySeq.make(paths).mkString(
        "\0"
    )
    return [
        child_path.rpartition("/")[2]
        for child_path in joined_paths.split("\0")
        if child_path
    ]


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Resolve an existing path to its percent-encoded URI on the underlying file system."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.resolvePath(hadoop_path).toUri().toString()


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any direct child of ``directory`` matches the glob ``pattern``."""
    fs, hadoop_path = _resolve(spark, directory)
    return (
        len(
            fs.listStatus(
                hadoop_path, spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
            )
        )
        > 0
    )


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing to a temporary path and renaming it."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".unfinished")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"{path} could not be created.")


@contextmanager
def new_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under ``parent`` and yield its name. Delete it if the block raises."""
    name = uuid.uuid4().hex
    fs, hadoop_path = _resolve(spark, f"{parent}/{name}")
    fs.mkdirs(hadoop_path)
    try:
        yield name
    except Exception:
        fs.delete(hadoop_path, True)
        raise


def write_scratch_table(rows: DataFrame, prefix: str, **options) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in shared storage.

    The table is deleted when the enclosing ``scratch_scope`` exits or, without one, when the application ends.
    Unlike a checkpoint, it is compressed and supports column pruning and predicate pushdown.
    """
    spark = rows.sparkSession
    scratch_dir = spark.sparkContext.getLocalProperty(SCRATCH_FOLDER)
    path = (
        f"{scratch_dir}/{prefix}-{uuid.uuid4().hex}"
        if scratch_dir
        else new_work_dir(spark, prefix)
    )
    rows.write.options(**options).parquet(path)
    fs, hadoop_path = _resolve(spark, scratch_dir or path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Results must be persisted elsewhere."""
    sc = spark.sparkContext
    scratch_dir = new_work_dir(spark, "scratch")
    previous_dir = sc.getLocalProperty(SCRATCH_FOLDER)
    sc.setLocalProperty(SCRATCH_FOLDER, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(SCRATCH_FOLDER, previous_dir)
        fs, hadoop_path = _resolve(spark, scratch_dir)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_bucketed_scratch_table(
    dfs: list[DataFrame], prefix: str, key: str, num_buckets: int, **options
) -> DataFrame:
    """Write ``dfs`` sequentially to a scratch table bucketed by ``key``, so joins on that key avoid a shuffle."""
    spark = dfs[0].sparkSession
    name = f"authsift_{uuid.uuid4().hex}"
    path = new_work_dir(spark, prefix)
    dfs[0].limit(0).write.bucketBy(num_buckets, key).saveAsTable(
        name, format="parquet", path=path, **options
    )
    fs, hadoop_path = _resolve(spark, path)
    fs.deleteOnExit(hadoop_path)
    try:
        for df in dfs:
            df.write.insertInto(name)
        return spark.table(name)
    finally:
        # Dropping an external table keeps its files, and the returned plan already has the bucket spec.
        spark.sql(f"DROP TABLE {name}")


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains the success marker of a completed Spark write."""
    return exists(spark, f"{path}/{SUCCESS_MARKER}")


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file or contains anything other than complete or partial Spark output."""
    return is_file(spark, path) or not all(
        map(SPARK_OUTPUT_PATTERN.fullmatch, list_names(spark, path))
    )


def overwrite_output(
    rows: DataFrame, path: str, file_format: str, is_stored: bool = False, **options
) -> None:
    """Overwrite the output at ``path``, even if ``rows`` is empty. Non-Spark files are never overwritten.

    The new rows are materialized first, so a failed computation leaves the previous output intact.
    Set ``is_stored`` to skip that copy when ``rows`` is read directly from a table at another path.
    """
    if has_non_spark_files(rows.sparkSession, path):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run."
        )
    if not is_stored and is_write_complete(rows.sparkSession, path):
        rows = materialize(rows)
    rows.write.mode("overwrite").format(file_format).options(
        **SUCCESS_MARKER_OPTIONS, **options
    ).save(path)


def overwrite_table(rows: DataFrame, path: str, is_stored: bool = False) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and return the stored table."""
    overwrite_output(rows, path, "parquet", is_stored)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_partitions(rows: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full stored table."""
    # Rebalancing coalesces small partitions into a few files and splits skewed ones across tasks.
    writer = rows.hint("rebalance", partition_col).write.partitionBy(partition_col)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return read_table(rows.sparkSession, path, rows.schema.toDDL())


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    return (
        spark.read.schema(schema).parquet(path)
        if exists(spark, path)
        else empty_table(spark, schema)
    )


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


class VersionedTable:
    """A Parquet table stored as numbered full snapshots, with one directory per version.

    Readers use the latest committed version, so an interrupted write leaves the previous version readable,
    and a new version can be derived from the previous one. Each instance retains only the last two versions
    it wrote; versions from earlier runs are left to the storage retention policy.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: list[str] = []

    def latest_version(self, before: int | None = None) -> int | None:
        matches = (
            re.fullmatch(r"v(\d+)", name)
            for name in list_names(self._spark, self._path)
        )
        for version in sorted(
            (int(match[1]) for match in matches if match), reverse=True
        ):
            if (before is None or version < before) and is_write_complete(
                self._spark, self._folder(version)
            ):
                return version
        return None

    def next_version(self) -> int:
        latest = self.latest_version()
        return 0 if latest is None else latest + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version (below ``before``, if given), or return an empty DataFrame if there is none."""
        version = self.latest_version(before)
        if version is None:
            return empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(self._folder(version))

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write and return a version (the next one by default). An already committed version is left unchanged."""
        version_dir = self._folder(self.next_version() if version is None else version)
        if not is_write_complete(self._spark, version_dir):
            overwrite_output(rows, version_dir, "parquet")
            self._written.append(version_dir)
            _delete_oldest_folders(self._spark, self._written, keep=2)
        return self._spark.read.schema(self._schema).parquet(version_dir)

    def _folder(self, version: int) -> str:
        return f"{self._path}/v{version}"


class UpsertTable:
    """A merge-on-read Parquet table with one row per key, designed for frequent upserts in numbered batches.

    Each batch is written as a delta. Every ``compact_every`` batches, the deltas are compacted into a full
    snapshot and older deltas written by this instance are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        compact_every: int = 20,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._key = key
        self._compact_every = compact_every
        self._full = VersionedTable(spark, f"{path}/full", schema)
        self._written: list[str] = []

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch idempotently. Batch IDs must be consecutive, starting at 0."""
        delta_dir = self._changes(batch_id)
        if not is_write_complete(self._spark, delta_dir):
            overwrite_output(rows, delta_dir, "parquet")
            self._written.append(delta_dir)
        if (batch_id + 1) % self._compact_every == 0:
            self._full.write(self.read(), batch_id)
            _delete_oldest_folders(self._spark, self._written, keep=self._compact_every)

    def read(self) -> DataFrame:
        batch_id = self._full.next_version()
        combined_df = self._full.read(before=batch_id)
        columns = combined_df.columns
        combined_df = combined_df.withColumn("batch_no", F.lit(batch_id - 1))
        while is_write_complete(self._spark, self._changes(batch_id)):
            delta_df = self._spark.read.schema(self._schema).parquet(
                self._changes(batch_id)
            )
            combined_df = combined_df.unionByName(
                delta_df.withColumn("batch_no", F.lit(batch_id))
            )
            batch_id += 1
        return (
            combined_df.groupBy(self._key)
            .agg(F.max_by(F.struct(*columns), "batch_no").alias("row"))
            .select("row.*")
        )

    def _changes(self, batch_id: int) -> str:
        return f"{self._path}/changes/{batch_id}"


def _delete_oldest_folders(
    spark: SparkSession, written_dirs: list[str], keep: int
) -> None:
    """Delete all but the last ``keep`` directories in ``written_dirs`` and remove them from the list."""
    while len(written_dirs) > keep:
        fs, hadoop_path = _resolve(spark, written_dirs.pop(0))
        fs.delete(hadoop_path, True)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
