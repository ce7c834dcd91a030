"""Match strings against an ordered list of prefixes.

A prefix list has ``list_pos`` and ``prefix`` columns; any others are payload. The strings that start with a prefix form
a contiguous range in byte order, and any two such ranges are nested or disjoint. The list can therefore be flattened
into disjoint ranges with one first match each, so a string needs one lookup regardless of the number of prefix lengths.
"""

import json
import math
from base64 import b64encode
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.skew import fits_broadcast, salted_join


def join_all_prefix_matches(
    df: DataFrame, column: str, prefixes: DataFrame
) -> DataFrame:
    """Join each row to every distinct ``prefix`` that its ``column`` starts with, and that prefix's first ``entry``."""
    prefix_lengths = prefixes.agg(F.collect_set(F.length("prefix"))).first()[0]
    lengths = F.filter(
        F.from_json(F.lit(str(prefix_lengths)), "array<int>"),
        lambda length: length <= F.length(column),
    )
    candidate_prefixes = F.transform(lengths, lambda length: F.left(column, length))
    first_entries = prefixes.groupBy("prefix").agg(
        F.min(_entry_struct(prefixes)).alias("entry")
    )
    return df.withColumn("prefix", F.explode(candidate_prefixes)).join(
        first_entries, "prefix"
    )


def join_first_prefix_match(
    df: DataFrame, column: str, prefixes: DataFrame
) -> DataFrame:
    """Add ``entry``, a struct of the matching row with the smallest ``list_pos``, or null if nothing matches.

    A list small enough to broadcast is flattened into pages of ranges. Binary searches before and after a single join
    find each string's page and range without shuffling ``df``. A larger list is joined to the distinct strings.
    """
    if not fits_broadcast(prefixes):
        matches = join_all_prefix_matches(
            df.select(column).distinct(), column, prefixes
        )
        return salted_join(
            df,
            matches.groupBy(column).agg(F.min("entry").alias("entry")),
            [column],
            "left",
        )

    pages, page_starts, page_size = _build_range_pages(prefixes)
    keyed = df.withColumn("sought", F.col(column).cast("binary"))
    paged = _binary_search(keyed, page_starts, page_size, "page_no").join(
        F.broadcast(pages), "page_no", "left"
    )
    entry = F.when(F.col("sought").isNotNull(), F.get("range_entries", "range_no"))
    return _binary_search(paged, F.col("range_starts"), page_size, "range_no").select(
        *df.columns, _evaluate_once(entry, "entry")
    )


def build_disjoint_ranges(
    prefixes: Sequence[bytes], positions: Sequence[int]
) -> dict[bytes, int | None]:
    """Map each range's lower bound, in ascending order, to the index of its first matching prefix, or ``None``."""
    ranges, stack = {b"": None}, []

    def close_ranges_before(value: bytes) -> None:
        while stack and not value.startswith(prefixes[stack[-1]]):
            if stem := prefixes[stack.pop()].rstrip(b"\xff"):
                ranges[stem[:-1] + bytes([stem[-1] + 1])] = stack[-1] if stack else None

    for prefix, position, index in sorted(
        zip(prefixes, positions, range(len(prefixes)))
    ):
        close_ranges_before(prefix)
        if not stack or position < positions[stack[-1]]:
            stack.append(index)
            ranges[prefix] = index
    close_ranges_before(b"")
    return ranges


def _build_range_pages(prefixes: DataFrame) -> tuple[DataFrame, Column, int]:
    """Return the pages, an array of their start values, and an upper bound on both page count and page size."""
    entries = prefixes.dropna(subset=["prefix", "list_pos"])
    entries = entries.select(
        F.col("prefix").cast("binary"),
        "list_pos",
        _entry_struct(prefixes).alias("entry"),
    )
    # Type strings omit nullability, so this cast makes every field nullable, as a missing entry requires.
    entry_table = entries.withColumn(
        "entry", F.col("entry").cast(dict(entries.dtypes)["entry"])
    ).toArrow()
    ranges = build_disjoint_ranges(
        entry_table["prefix"].to_pylist(), entry_table["list_pos"].to_pylist()
    )
    starts = list(ranges)
    page_size = math.isqrt(len(ranges)) + 1
    offsets = pa.array([*range(0, len(starts), page_size), len(starts)], pa.int32())
    range_entries = (
        entry_table["entry"]
        .combine_chunks()
        .take(pa.array(list(ranges.values()), pa.int64()))
    )
    pages = {
        "page_no": pa.array(range(len(offsets) - 1), pa.int32()),
        "range_starts": pa.ListArray.from_arrays(
            offsets, pa.array(starts, pa.binary())
        ),
        "range_entries": pa.ListArray.from_arrays(offsets, range_entries),
    }
    page_starts = F.lit(
        json.dumps([b64encode(start).decode() for start in starts[::page_size]])
    )
    return (
        prefixes.sparkSession.createDataFrame(pa.table(pages)),
        F.from_json(page_starts, "array<binary>"),
        page_size,
    )


def _binary_search(
    df: DataFrame, starts: Column, max_size: int, output_col: str
) -> DataFrame:
    """Add the index of the last value in ``starts`` <= ``sought``, one bit per projection to stay in codegen."""
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for step in (1 << bit for bit in reversed(range(max_size.bit_length()))):
        df = df.withColumn(
            output_col,
            index
            + F.when(F.get(starts, index + step) <= F.col("sought"), step).otherwise(0),
        )
    return df.withColumn(output_col, _evaluate_once(index, output_col))


def _evaluate_once(expr: Column, output_col: str) -> Column:
    """Wrap ``expr`` in a generator so filter pushdown cannot inline it, which would double its size at every step."""
    return F.explode(F.array(expr)).alias(output_col)


def _entry_struct(prefixes: DataFrame) -> Column:
    return F.struct("list_pos", *prefixes.drop("list_pos", "prefix").columns)
