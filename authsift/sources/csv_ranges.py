"""Split CSV files of any size at record boundaries, allowing for line breaks in quoted fields.

A task reading a chunk from the middle of a file cannot know whether it starts inside quotes. It therefore computes a
four-number summary of the chunk for each possible initial parser state. A prefix scan over these summaries gives every
chunk its actual state and the number of preceding records. Tasks then read complete records by byte range, so the text
is never shuffled. For the two-pass approach, see Ge et al., "Speculative Distributed CSV Data Parsing for Big Data
Analytics" (2019).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.operators.expanding import flat_map_rows
from authsift.operators.prefix_scan import prefix_scan
from authsift.session import shuffle_partitions
from authsift.sources.blocks import Blocks
from authsift.sources.files import (
    chunk_bytes,
    repartition_chunks,
    split_into_chunks,
    max_record_bytes,
    read_ranges,
)
from authsift.sources.locations import Storage

QUOTE, COMMA, LF, CR = b'",\n\r'

# Parser states, each with a prefix that reaches it from the start of a line. The state after a closing quote is the
# same as after a comma: in both cases, a following quote enters quoted text.
LINE_START, BLANK_SO_FAR, FIELD_START, UNQUOTED, QUOTED = range(5)
STATE_PREFIXES = (b"", b"\r", b",", b"a", b'"')

CHUNK_SUMMARIES_SCHEMA = (
    "array<struct<state: int, records: bigint, first_end: bigint, last_end: bigint>>"
)


class Outline(NamedTuple):
    """Chunk summary: final parser state, count of records ending in it, and offsets after its first and last line ends."""

    state: int
    records: int
    first_end: int | None
    last_end: int | None


def read_record_ranges(files: DataFrame) -> DataFrame:
    """Read the ``content`` of large files in record-aligned ranges. Files with a ``uri`` are copied and shuffled."""
    if "uri" not in files.columns:
        return read_ranges(compute_record_ranges(files))

    def summarize_block(content: bytes, start: int, end: int, size: int) -> list[tuple]:
        return [(summarize_chunk(content, start, is_last=end == size),)]

    blocks = Blocks.of(files, "\n")
    return blocks.read(
        _split_at_record_boundaries(blocks.chunks(), summarize_block, "content")
    ).drop("location", "start", "end")


def compute_record_ranges(files: DataFrame) -> DataFrame:
    """Compute record-aligned byte ranges (``start`` to ``end``) that cover the file at each ``location``.

    ``first_no`` is the number of a range's first record; the header is 0. A range spans about one chunk or one record.
    An unmatched quote can turn the rest of a file into a single record. A record too large for a task gets its own
    truncated range and a ``flaw`` reporting its byte offsets.
    """
    storage = Storage()

    def summarize_range(location: str, start: int, end: int, size: int) -> list[tuple]:
        return [
            (
                summarize_chunk(
                    storage.read(location, start, end), start, is_last=end == size
                ),
            )
        ]

    return _split_at_record_boundaries(
        split_into_chunks(files), summarize_range, "location"
    )


def split_packed_files(files: DataFrame) -> DataFrame:
    """Split large packed files into record-aligned ``content`` chunks, each with its ``first_no``, and repartition.

    The task reading a row already holds the entire file, so it splits sequentially and always knows the parser state.
    """
    chunk_size = chunk_bytes(files.sparkSession)

    def split_content(content: bytes) -> Iterator[tuple]:
        start, first_no, length = 0, 0, chunk_size
        while start < len(content):
            summary = _outline_chunk(
                LINE_START,
                content[start : start + length],
                start,
                start + length >= len(content),
            )
            if summary.last_end is None:
                length *= 2
            else:
                yield first_no, content[start : summary.last_end]
                start = summary.last_end
                first_no = first_no + summary.records
                length = chunk_size

    binary_files = files.withColumn("content", F.col("content").cast("binary"))
    chunks = flat_map_rows(
        binary_files,
        split_content,
        ["content"],
        "first_no bigint, content binary",
        ["file_path"],
    )
    return chunks.repartition(
        shuffle_partitions(files.sparkSession), "file_path", "first_no"
    )


def summarize_chunk(
    chunk: bytes, start: int = 0, is_last: bool = False
) -> list[Outline]:
    """Summarize the chunk at byte offset ``start`` for each possible initial state. EOF also terminates a record."""
    return [
        _outline_chunk(state, chunk, start, is_last)
        for state in range(len(STATE_PREFIXES))
    ]


def merge_outlines(left: list[dict], right: list[dict]) -> list[dict]:
    """Merge the summaries of two adjacent chunks. ``left`` may cover only a subset of the initial states."""

    def merge_with_right(summary: dict) -> dict:
        successor = right[summary["state"]]
        first_end = (
            successor["first_end"]
            if summary["first_end"] is None
            else summary["first_end"]
        )
        last_end = (
            summary["last_end"]
            if successor["last_end"] is None
            else successor["last_end"]
        )
        return Outline(
            successor["state"],
            summary["records"] + successor["records"],
            first_end,
            last_end,
        )._asdict()

    return list(map(merge_with_right, left))


def _split_at_record_boundaries(
    chunks: DataFrame, summarize: Callable[..., list[tuple]], source_col: str
) -> DataFrame:
    """Align chunks to record boundaries. ``summarize`` takes a chunk's ``source_col``, start, end and file size."""
    max_record_size = max_record_bytes(chunks.sparkSession)
    chunk_size = chunk_bytes(chunks.sparkSession)
    keys = ["file_path", "location"]
    input_cols = [source_col, "start", "end", "size"]
    summaries = flat_map_rows(
        chunks,
        summarize,
        input_cols,
        f"summary {CHUNK_SUMMARIES_SCHEMA}",
        [*keys, "chunk_no"],
    )
    scanned = prefix_scan(
        summaries,
        keys,
        "chunk_no",
        merge_outlines,
        [Outline(LINE_START, 0, 0, 0)._asdict()],
    )
    boundaries = scanned.selectExpr(
        *keys,
        "chunk_no",
        "before[0].records AS first_no",
        "before[0].last_end AS start",
        "summary[before[0].state].first_end AS first_end",
        "after[0].last_end AS end",
    ).filter("first_end IS NOT NULL")
    ranges = F.expr(f"""
        IF(first_end - start <= {max(max_record_size, chunk_size)},
            array(struct(start, end, first_no, string(NULL) AS flaw)),
            array(
                struct(start, start + {chunk_size} AS end, first_no,
                    format_string('too long to read: bytes %d to %d', start, first_end) AS flaw),
                struct(first_end AS start, end, first_no + 1 AS first_no, string(NULL) AS flaw)))
    """)
    return repartition_chunks(boundaries).select(*keys, F.inline(ranges))


def _outline_chunk(state: int, chunk: bytes, start: int, is_last: bool) -> Outline:
    data = np.frombuffer(b"\n" + STATE_PREFIXES[state] + chunk, np.uint8)
    breaks, is_quoted = _find_unquoted_line_breaks(data)
    num_records = np.count_nonzero(np.diff(breaks) - 1 > (data[breaks[1:] - 1] == CR))
    ends = (breaks[1:] + start - len(STATE_PREFIXES[state])).tolist() + [
        start + len(chunk)
    ] * is_last or [None]
    return Outline(
        QUOTED if is_quoted else _unquoted_state(data[breaks[-1] + 1 :]),
        int(num_records),
        ends[0],
        ends[-1],
    )


def _find_unquoted_line_breaks(data: np.ndarray) -> tuple[np.ndarray, bool]:
    """Return the offsets of unquoted line breaks and whether ``data`` ends inside quotes. It must start with LF.

    Only odd-length runs of quotes matter. After a delimiter, such a run toggles the quoted state. Anywhere else it is
    either a closing quote or literal text, so what follows is unquoted in both cases.
    """
    run_starts, run_ends = (
        np.flatnonzero(np.diff(data == QUOTE, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    odd_runs = run_starts[(run_ends - run_starts) % 2 == 1]
    is_toggle = (data[odd_runs - 1] == COMMA) | (data[odd_runs - 1] == LF)
    run_numbers = np.arange(1, len(odd_runs) + 1)
    consecutive_toggles = run_numbers - np.maximum.accumulate(
        np.where(is_toggle, 0, run_numbers)
    )
    is_quoted = np.append(False, consecutive_toggles % 2 == 1)
    breaks = np.flatnonzero(data == LF)
    return breaks[~is_quoted[np.searchsorted(odd_runs, breaks)]], bool(is_quoted[-1])


def _unquoted_state(line: np.ndarray) -> int:
    """Return the parser state after a partial record that does not end inside quotes."""
    if len(line) == 0:
        return LINE_START
    if len(line) == 1 and line[0] == CR:
        return BLANK_SO_FAR
    if line[-1] == QUOTE:
        _, next_quote_opens = _find_unquoted_line_breaks(
            np.concatenate(([LF], line, [QUOTE]))
        )
        return FIELD_START if next_quote_opens else UNQUOTED
    return FIELD_START if line[-1] == COMMA else UNQUOTED
