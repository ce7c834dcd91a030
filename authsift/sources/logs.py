"""Parse canonical events from XML log files, forwarded messages and fragments of malformed files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.events import EVENT_FIELDS
from authsift.functions.event_fields import with_event_fields
from authsift.sources.chunks import Chunks
from authsift.sources.files import is_log_file, split_by_size, spread
from authsift.sources.fragments import extract_chunk_fragments, extract_text_fragments
from authsift.sources.xml_records import (
    parse_chunked_records,
    parse_document_records,
    find_malformed_file_chunks,
    find_malformed_documents,
    parse_message_records,
)


def parse_documents(
    files: DataFrame, keep_cols: Sequence[str] = ("file_path",), with_raw: bool = False
) -> DataFrame:
    """Return one row per event. A file with no events yields one row with ``is_event`` false and any ``problem``."""
    return with_event_fields(parse_document_records(files, keep_cols, with_raw))


def parse_messages(
    messages: DataFrame, keep_cols: Sequence[str] = ("message_id",)
) -> DataFrame:
    """Return one row per message. Those that are not well-formed events get a ``problem`` and retain ``xml_text``."""
    records = parse_message_records(spread(messages), "xml_text", keep_cols)
    return with_event_fields(records).withColumnRenamed("raw_event", "xml_text")


def parse_pieces(pieces: DataFrame) -> DataFrame:
    """Like ``parse_documents``, for files that are stored as rows of ``large_log_pieces``."""
    return with_event_fields(
        parse_chunked_records(Chunks.of_pieces(pieces), with_raw=True)
    )


def salvage_fragments(
    files: DataFrame, keep_cols: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Split malformed log files of any size at their event tags and parse each ``fragment`` independently.

    The event fields are null unless the fragment is ``recovered``.
    """
    small, large = split_by_size(files.filter(is_log_file()))
    fragments = extract_text_fragments(
        find_malformed_documents(small, keep_cols), "raw_event", keep_cols
    )
    if large is not None:
        large_file_fragments = extract_chunk_fragments(
            find_malformed_file_chunks(Chunks.of_files(large, keep_cols))
        )
        fragments = fragments.unionByName(large_file_fragments.drop("location"))
    return _parse_fragments(fragments, keep_cols)


def salvage_piece_fragments(pieces: DataFrame) -> DataFrame:
    """Like ``salvage_fragments``, for files that are stored as rows of ``large_log_pieces``."""
    return _parse_fragments(
        extract_chunk_fragments(find_malformed_file_chunks(Chunks.of_pieces(pieces))),
        ["file_id"],
    )


def _parse_fragments(fragments: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return with_event_fields(
        parse_message_records(fragments, "fragment", [*keep_cols, "fragment_no"])
    ).select(
        *keep_cols,
        "fragment_no",
        F.col("is_event").alias("recovered"),
        *(F.when(F.col("is_event"), F.col(name)).alias(name) for name in EVENT_FIELDS),
        "problem",
        F.col("raw_event").alias("fragment"),
    )
