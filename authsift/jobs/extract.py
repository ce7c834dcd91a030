"""Parse raw input into an extract of labelled events, and load stored extracts.

Malformed input never fails a job. It is written to a Parquet rejects table, and the reject count is logged.
"""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.events import EVENT_COLUMNS, EVENT_FIELDS
from authsift.session import materialize, run_together
from authsift.sources.csv_extract import (
    parse_extract_files,
    read_written_extract,
    write_csv,
)
from authsift.sources.files import Files, read_files, read_log_files
from authsift.sources.logs import (
    parse_documents,
    parse_pieces,
    salvage_fragments,
    salvage_piece_fragments,
)
from authsift.sources.storage import (
    METADATA_FILE_PATTERN,
    has_non_spark_files,
    is_file,
    is_write_complete,
    overwrite_table,
    scratch_scope,
    write_scratch_table,
)

logger = logging.getLogger(__name__)

UNLABELLED_COLUMNS = [name for name in EVENT_COLUMNS if name != "event_type"]
BAD_RECORD_COLUMNS = ["file_path", "record_no", "problem", "record"]
# Predicate pushdown skips whole Parquet pages, so with small pages a scan for malformed files reads few event rows.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1_000}


class ExtractResult(NamedTuple):
    events: DataFrame
    reused: bool


def extract_events(
    spark: SparkSession,
    logs: Files,
    output: str,
    rejects: str | None = None,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Parse a directory's top-level ``*.xml`` files, overwrite the CSV extract, and return it as stored.

    Files can be of any size. A malformed file produces no events and is recorded in ``rejects``, which defaults to
    ``<output>-rejected``.
    """
    with scratch_scope(spark):
        parsed = parse_documents(read_log_files(spark, logs), with_raw=True)
        required_columns = dict.fromkeys(["file_path", "problem", "is_event", *columns])
        parsed = write_scratch_table(
            parsed.select(*required_columns), "events", **SMALL_PAGE_OPTIONS
        )
        return _write_extract(
            parsed, "file_path", columns, output, rejects, is_stored=True
        )


def parse_logs_to_csv(
    spark: SparkSession, logs: Files, output: str, rejects: str | None = None
) -> DataFrame:
    """Like ``extract_events``, without the ``event_type`` label."""
    return extract_events(spark, logs, output, rejects, UNLABELLED_COLUMNS)


def extract_chunks(
    chunks: DataFrame, output: str, rejects: str | None = None
) -> DataFrame:
    """Like ``extract_events``, for large files stored in chunks. Each event includes its ``file_id``."""
    with scratch_scope(chunks.sparkSession):
        events = _write_extract(
            parse_pieces(chunks),
            "file_id",
            ["file_id", *EVENT_COLUMNS],
            output,
            rejects,
        )
    return events.withColumn("file_id", F.col("file_id").cast("bigint"))


def extract_any_files(
    spark: SparkSession, files: Files, rejects: str, ids: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Parse events from UTF-8, UTF-16 or Latin-1 files with any name. Each event includes its file's ``ids``."""
    keep = list(dict.fromkeys([*ids, "file_path"]))
    parsed = parse_documents(read_files(spark, files), keep)
    parsed = materialize(parsed.select(*keep, "problem", "is_event", *EVENT_FIELDS))
    return (
        set_aside(parsed, [*keep, "problem"], rejects)
        .filter("is_event")
        .select(*ids, *EVENT_FIELDS)
    )


def filter_valid_messages(
    parsed: DataFrame, columns: Sequence[str], rejects: str
) -> DataFrame:
    """Return ``message_id`` and ``columns`` for valid messages. Write the rest to ``rejects`` with their raw XML."""
    messages = materialize(parsed.select("message_id", "problem", "xml_text", *columns))
    return set_aside(messages, ["message_id", "problem", "xml_text"], rejects).select(
        "message_id", *columns
    )


def salvage_files(
    spark: SparkSession, logs: Files, output: str, ids: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Write the intact events of malformed files of any size to ``recovered``, and the rest to ``quarantine``."""
    keep = list(dict.fromkeys([*ids, "file_path"]))
    with scratch_scope(spark):
        return _write_salvage(
            salvage_fragments(read_log_files(spark, logs), keep), keep, ids, output
        )


def salvage_chunks(chunks: DataFrame, output: str) -> DataFrame:
    """Like ``salvage_files``, for large files stored in chunks. Each fragment includes its ``file_id``."""
    with scratch_scope(chunks.sparkSession):
        return _write_salvage(
            salvage_piece_fragments(chunks), ["file_id"], ["file_id"], output
        )


def load_extract(
    spark: SparkSession,
    extract: Files,
    rejects: str,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Load events from an extract directory or file, validating every record regardless of its producer."""
    is_metadata_file = F.col("file_path").rlike(
        rf"(?:\A|/)(?:{METADATA_FILE_PATTERN})(?:/|\z)"
    )
    files = read_files(
        spark, extract, ~is_metadata_file if isinstance(extract, str) else None
    )
    return set_aside(
        parse_extract_files(files, columns), BAD_RECORD_COLUMNS, rejects
    ).select(*columns)


def validate_extract_file(
    spark: SparkSession, path: str, rejects: str | None = None
) -> DataFrame:
    """Validate a CSV extract file of any size. Return each record's ``record_no``, ``accepted`` and, if valid, event.

    Invalid records are written to ``rejects`` (default ``<path>-rejected``) with their number, raw text and error.
    """
    if not is_file(spark, path):
        raise FileNotFoundError(f"{path} is no file.")
    parsed = parse_extract_files(read_files(spark, path))
    set_aside(parsed, BAD_RECORD_COLUMNS, rejects or default_rejects_path(path))
    accepted = F.col("problem").isNull()
    event_columns = (
        F.when(accepted, F.col(name)).alias(name) for name in EVENT_COLUMNS
    )
    return parsed.select("record_no", accepted.alias("accepted"), *event_columns)


def load_or_extract(
    spark: SparkSession,
    logs: Files | None,
    extract: Files,
    refresh: bool = False,
    rejects: str | None = None,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> ExtractResult:
    """Reuse the stored extract, or build it if it is missing or incomplete, or if ``refresh`` is set."""
    rejects = rejects or default_rejects_path(extract)
    is_stored = (
        isinstance(extract, DataFrame)
        or is_write_complete(spark, extract)
        or has_non_spark_files(spark, extract)
    )
    if is_stored and not refresh:
        return ExtractResult(
            load_extract(spark, extract, rejects, columns), reused=True
        )
    if logs is None:
        raise FileNotFoundError(
            f"Building the extract at {extract} needs a log folder."
        )
    return ExtractResult(
        extract_events(spark, logs, extract, rejects).select(*columns), reused=False
    )


def set_aside(rows: DataFrame, columns: Sequence[str], rejects: str) -> DataFrame:
    """Write ``columns`` of rows with a ``problem`` to ``rejects``; return the rest. ``rows`` must be materialized."""
    reject_count = overwrite_table(
        rows.filter(F.col("problem").isNotNull()).select(*columns),
        rejects,
        is_stored=True,
    ).count()
    if reject_count:
        logger.warning("Set aside %d unreadable inputs; see %s", reject_count, rejects)
    return rows.filter(F.col("problem").isNull())


def default_rejects_path(output: Files) -> str:
    if not isinstance(output, str):
        raise ValueError(
            "A table of files has no path to put the rejects beside; name one."
        )
    return f"{output.rstrip('/')}-rejected"


def _write_salvage(
    fragments: DataFrame, keep: Sequence[str], ids: Sequence[str], output: str
) -> DataFrame:
    fragments = materialize(fragments)
    recovered = fragments.filter("recovered").select(
        *keep, "fragment_no", *EVENT_FIELDS
    )
    run_together(
        fragments.sparkSession,
        lambda: overwrite_table(recovered, f"{output}/recovered"),
        lambda: set_aside(
            fragments,
            [*keep, "fragment_no", "problem", "fragment"],
            f"{output}/quarantine",
        ),
    )
    return fragments.select(*ids, "fragment_no", "recovered", *EVENT_FIELDS)


def _write_extract(
    parsed: DataFrame,
    file: str,
    columns: Sequence[str],
    output: str,
    rejects: str | None,
    is_stored: bool = False,
) -> DataFrame:
    """Write events and rejects from one materialized parse result. See ``overwrite_output`` for ``is_stored``."""
    spark = parsed.sparkSession
    run_together(
        spark,
        lambda: set_aside(
            parsed, [file, "problem"], rejects or default_rejects_path(output)
        ),
        lambda: write_csv(
            parsed.filter("is_event").select(*columns), output, is_stored
        ),
    )
    return read_written_extract(spark, output, columns)
