"""Load corpus tables and materialize intermediate results as scratch tables."""

from pyspark.sql import DataFrame, SparkSession

from authsift.session import configured
from authsift.sources.storage import write_bucketed_scratch_table, write_scratch_table
from authsift.sources.tables import table_path

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
SCRATCH_OPTIONS = {"compression": "zstd", "parquet.block.size": 16 << 20}
# By default, Parquet checks the row group size only every 100 rows.
LARGE_ROW_OPTIONS = {"parquet.page.size.row.check.min": 1}

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_small_batches(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size limit from 64 MB to 4 MB, unless the session already sets it."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, "4m")


def stored(df: DataFrame, purpose: str, large_rows: bool = False) -> DataFrame:
    """Materialize ``df`` as a compressed table in shared storage, so that it survives executor loss.

    Upstream shuffle files are cleaned up immediately. The table is deleted when the application ends.
    """
    with configured(df.sparkSession, {SHUFFLE_FILE_CLEANUP: "true"}):
        return write_scratch_table(
            df, purpose, **SCRATCH_OPTIONS, **(LARGE_ROW_OPTIONS if large_rows else {})
        )


def store_bucketed(
    dfs: list[DataFrame], purpose: str, key: str, num_buckets: int
) -> DataFrame:
    """Like ``stored``, but bucketed to avoid reshuffling large rows. Shuffle files are freed after each DataFrame."""
    with configured(dfs[0].sparkSession, {SHUFFLE_FILE_CLEANUP: "true"}):
        return write_bucketed_scratch_table(
            dfs, purpose, key, num_buckets, **SCRATCH_OPTIONS, **LARGE_ROW_OPTIONS
        )
