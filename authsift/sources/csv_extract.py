"""Read and write the CSV extract: events with a header row, in standard CSV that round-trips without loss."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, TimestampType

from authsift.events import EVENT_COLUMNS
from authsift.functions.arrays import bind
from authsift.functions.text import parse_int, strip
from authsift.functions.times import format_time, parse_time
from authsift.operators.stacking import union
from authsift.sources.csv_ranges import split_packed_files, read_record_ranges
from authsift.sources.files import is_packed, large_file_bytes, split_by_size
from authsift.sources.storage import overwrite_output, write_scratch_table

HEADER_NAMES = {"event_time": "timestamp"}

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_BODY_PATTERN = '"(?>[^"]*)(?:""(?>[^"]*))*+'
FIELD_PATTERN = (
    rf'(?:{QUOTED_BODY_PATTERN}"?+)?+(?>[^,\r\n]*)(?:\r(?!\n)(?>[^,\r\n]*))*+'
)
RECORD_PATTERN = rf"({FIELD_PATTERN}(?:,{FIELD_PATTERN})*+)(?:\r?\n|\z)"
RECORDS_PER_FILE = 250_000
DEFERRED = "deferred"


def write_csv(df: DataFrame, path: str, is_materialized: bool = False) -> None:
    """Overwrite ``path`` with a directory of CSV files. Timestamps are written in UTC and arrays as JSON."""

    def format_column(field) -> Column:
        if isinstance(field.dataType, TimestampType):
            return format_time(field.name)
        return (
            F.to_json(field.name)
            if isinstance(field.dataType, ArrayType)
            else F.col(field.name)
        )

    csv_df = df.select(
        [format_column(field).alias(field.name) for field in df.schema]
    ).withColumnsRenamed(HEADER_NAMES)
    overwrite_output(
        csv_df,
        path,
        "csv",
        is_materialized,
        maxRecordsPerFile=RECORDS_PER_FILE,
        **CSV_OPTIONS,
    )


def read_written_extract(
    spark: SparkSession, path: str, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Read back events just written by ``write_csv``. Files are streamed, so they can be of any size."""
    schema = ", ".join(f"{HEADER_NAMES.get(name, name)} string" for name in columns)
    raw_df = (
        spark.read.schema(schema)
        .options(multiLine=True, enforceSchema=False, **CSV_OPTIONS)
        .csv(path)
    )
    return raw_df.toDF(*columns).fillna("").withColumns(_typed_columns())


def parse_extract_files(
    files: DataFrame, columns: Sequence[str] = EVENT_COLUMNS
) -> DataFrame:
    """Parse untrusted CSV files of any size into a materialized table of ``record_no`` and ``columns``.

    Records are numbered from 1 after each file's header, skipping blank lines. A valid record has seven fields, closed
    quotes and an integer event ID. Invalid records also get a ``problem``, their raw text as ``record``, and their
    ``file_path``. Spark's CSV reader is avoided because it would treat a file truncated inside quotes as complete, and
    would read each file in a single task.
    """
    small, large = split_by_size(files)
    if is_packed(files):
        return _parse_packed(small, columns)
    inputs = [
        small.selectExpr(
            "file_path", "0L AS first_no", "string(NULL) AS flaw", "content"
        )
    ]
    return _parse_records(
        union(inputs if large is None else [*inputs, read_record_ranges(large)]),
        columns,
    )


def _parse_packed(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse packed files. Large rows are deferred to a second pass, so a table without any is scanned only once."""
    is_large = F.octet_length("content") > large_file_bytes(files.sparkSession)
    flagged = files.select(
        "file_path",
        F.when(is_large, 1).otherwise(0).cast("bigint").alias("first_no"),
        F.when(is_large, DEFERRED).alias("flaw"),
        F.when(is_large, DEFERRED)
        .otherwise(F.col("content").cast("string"))
        .alias("content"),
    )
    parsed = _parse_records(flagged, columns)
    is_deferred = F.col("problem").eqNullSafe(DEFERRED)
    if parsed.filter(is_deferred).count() == 0:
        return parsed
    chunks = split_packed_files(files.filter(is_large)).withColumn(
        "flaw", F.lit(None).cast("string")
    )
    return parsed.filter(~is_deferred).unionByName(_parse_records(chunks, columns))


def _parse_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse and validate the complete records in each row's ``content``, numbering them from ``first_no``."""

    def to_fields(record: Column) -> Column:
        return F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({FIELD_PATTERN})")
        )

    records = F.array_remove(
        F.regexp_extract_all(
            F.col("content").cast("string"), F.lit(rf"\G{RECORD_PATTERN}")
        ),
        "",
    )
    fields_needed = 1 + max(map(EVENT_COLUMNS.index, ["event_id", *columns]))
    last_field = F.element_at("fields", -1)
    parse_error = (
        F.when(F.col("flaw").isNotNull(), F.col("flaw"))
        .when(
            last_field.startswith('"')
            & ~_mask_escaped_quotes(last_field).contains('"'),
            "unclosed quotes",
        )
        .when(F.size("fields") != len(EVENT_COLUMNS), "wrong number of fields")
        .when(F.col("event_id").isNull(), "event_id is no integer")
    )
    is_invalid = F.col("problem").isNotNull()
    parsed = (
        chunks.select(
            "file_path",
            "first_no",
            "flaw",
            F.posexplode(F.transform(records, to_fields)).alias("at", "fields"),
        )
        .withColumn("record_no", F.col("first_no") + F.col("at"))
        .filter("record_no > 0")
        .withColumn("texts", F.transform(F.slice("fields", 1, fields_needed), _unquote))
        .withColumns(
            {name: F.get("texts", index) for index, name in enumerate(EVENT_COLUMNS)}
        )
        .withColumns(_typed_columns())
        .withColumn("problem", parse_error)
        .select(
            "record_no",
            *columns,
            "problem",
            F.when(is_invalid, F.array_join("fields", ",")).alias("record"),
            F.when(is_invalid, F.col("file_path")).alias("file_path"),
        )
    )
    return write_scratch_table(parsed, "records")


def _mask_escaped_quotes(quoted_field: Column) -> Column:
    """Drop the opening quote and replace escaped quotes with spaces, so the first remaining quote closes the field."""
    return F.replace(F.substr(quoted_field, F.lit(2)), F.lit('""'), F.lit("  "))


def _unquote(field: Column) -> Column:
    """Unquote and unescape a CSV field. Text after the closing quote is kept verbatim."""

    def strip_quotes(closing_pos: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), closing_pos - 1), F.lit('""'), F.lit('"')
        )
        return F.concat(unescaped, F.substr(field, closing_pos + 2))

    return F.when(
        field.startswith('"'),
        bind(F.instr(_mask_escaped_quotes(field), '"'), strip_quotes),
    ).otherwise(field)


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "event_time": parse_time(strip(F.col("event_time"))),
        "event_id": parse_int(F.col("event_id")),
    }
