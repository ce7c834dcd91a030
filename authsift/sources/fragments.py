"""Split malformed XML files of any size at their event tags, treating them as plain text.

A fragment begins at an event's start tag. It ends after the next event end tag, before the next event start tag, or at
EOF, whichever comes first. Fragments are numbered from 1 in each file.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.operators.expanding import flat_map_rows
from authsift.sources.chunks import Chunks, concat_ordered_text
from authsift.sources.files import max_record_bytes

EVENT_START = r"Event[>/ \t\r\n]"
END_TAG = "</Event>"
FRAGMENT = rf"<{EVENT_START}(?:[^<]++|<(?!{EVENT_START}|/Event>))*+(?:{END_TAG})?"
TAG_OVERLAP = len(END_TAG) - 1
FRAGMENT_SUMMARY_SCHEMA = "struct<head: string, tail: string, length: bigint, starts: bigint, last_tag: bigint, is_open: boolean>"

_TAG = re.compile(f"<{EVENT_START}|{END_TAG}")


class FragmentSummary(NamedTuple):
    """A chunk's head, tail, length and start tag count, plus its last tag's offset and whether that is a start tag."""

    head: str
    tail: str
    length: int
    starts: int
    last_tag: int | None
    is_open: bool


def extract_text_fragments(
    files: DataFrame, text_col: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``fragment_no`` and ``fragment`` for files whose full text is in ``text_col``."""
    fragments = files.select(
        *keep_cols, F.posexplode(F.regexp_extract_all(text_col, F.lit(FRAGMENT), 0))
    )
    return fragments.select(
        *keep_cols,
        (F.col("pos") + 1).alias("fragment_no"),
        F.col("col").alias("fragment"),
    )


def extract_chunk_fragments(chunks: Chunks) -> DataFrame:
    """Like ``extract_text_fragments``, for chunked files. Chunks are split in parallel.

    A prefix scan gives each chunk the number of fragments started before it and whether one is still open. Only
    fragments that span chunk boundaries are shuffled for reassembly. A fragment too large for a task is truncated.
    """
    keys = chunks.keys
    max_length = max_record_bytes(chunks.rows.sparkSession)
    scanned = chunks.texts(
        chunks.scan(tally, FRAGMENT_SUMMARY_SCHEMA, merge_tallies, tally("")).drop(
            "after"
        )
    )
    schema = "fragment_no int, text string, excess int, is_whole boolean"
    parts = flat_map_rows(
        scanned,
        partial(_split_chunk, max_length),
        ["before", "text"],
        schema,
        [*keys, "chunk_no"],
    )
    spanning_parts = parts.filter("NOT is_whole").groupBy(*keys, "fragment_no")
    reassembled = spanning_parts.agg(
        concat_ordered_text("chunk_no").alias("text"), F.max("excess").alias("excess")
    )
    return (
        reassembled.unionByName(parts.filter("is_whole").select(reassembled.columns))
        .withColumn("fragment", F.expr("left(text, length(text) - excess)"))
        .drop("text", "excess")
    )


def tally(text: str) -> dict:
    tags = [(tag.start(), tag[0] != END_TAG) for tag in _TAG.finditer(text)] or [
        (None, False)
    ]
    return FragmentSummary(
        text[:TAG_OVERLAP],
        text[-TAG_OVERLAP:],
        len(text),
        sum(is_start for _, is_start in tags),
        *tags[-1],
    )._asdict()


def merge_tallies(first: dict, second: dict) -> dict:
    left = FragmentSummary(**first)
    right = FragmentSummary(**second)
    num_starts = left.starts + right.starts
    last_tag = (left.last_tag, left.is_open)
    for tag in _TAG.finditer(left.tail + right.head):
        if tag.start() < len(left.tail) < tag.end():
            last_tag = left.length - len(left.tail) + tag.start(), tag[0] != END_TAG
            num_starts += last_tag[1]
    if right.last_tag is not None:
        last_tag = left.length + right.last_tag, right.is_open
    head_and_tail = (left.head + right.head)[:TAG_OVERLAP], (left.tail + right.tail)[
        -TAG_OVERLAP:
    ]
    return FragmentSummary(
        *head_and_tail, left.length + right.length, num_starts, *last_tag
    )._asdict()


def _split_chunk(longest: int, context: dict, own_text: str) -> Iterator[tuple]:
    """Yield the fragment parts in a chunk. A tag belongs to the chunk in which it ends.

    If a start tag spans a chunk boundary, its leading characters were already emitted with the previous fragment.
    ``excess`` is the number of characters to trim from that fragment.
    """
    prefix = FragmentSummary(**context)
    text = prefix.tail + own_text
    boundary = len(prefix.tail)
    fragment_no = prefix.starts
    start = (
        boundary
        if prefix.is_open and prefix.length - prefix.last_tag <= longest
        else None
    )
    for tag in _TAG.finditer(text):
        if tag.end() > boundary:
            is_start = tag[0] != END_TAG
            end = tag.start() if is_start else tag.end()
            if start is not None:
                yield fragment_no, text[start:end], max(
                    start - end, 0
                ), fragment_no > prefix.starts
            fragment_no = fragment_no + is_start
            start = end if is_start else None
    if start is not None:
        yield fragment_no, text[start:], 0, False
