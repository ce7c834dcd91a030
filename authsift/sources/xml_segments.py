"""Split XML files of any size into small documents that are all well-formed if and only if the file is.

Chunks are summarized in parallel, and a prefix scan over the summaries gives the markup open at the start of each
chunk. The text between a chunk's first and last split points outside any event is wrapped in that context to form a
standalone document. Only the remaining boundary fragments are shuffled and concatenated into similar documents.
The strict parser then validates each document like any small file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authsift.operators.expanding import flat_map_rows
from authsift.operators.running import running_totals
from authsift.operators.skew import Slices, lookup_join
from authsift.session import materialize
from authsift.sources.chunks import Chunks, concat_text_by_group
from authsift.sources.storage import write_scratch_table
from authsift.sources.xml_outlines import (
    INITIAL_SUMMARY,
    SUMMARY_SCHEMA,
    merge_summaries,
    find_outermost_split_points,
    find_nesting_error,
    summarize,
)

SPLIT_SCHEMA = "seam_end string, seam_start string, opening string, first int, last int, closing string"


def split_into_segments(chunks: Chunks) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: standalone XML segments (``content``) and files with nesting errors (``problem``)."""
    keys = chunks.keys
    contexts_df = chunks.scan(
        summarize, SUMMARY_SCHEMA, merge_summaries, INITIAL_SUMMARY
    )
    summaries_df = contexts_df.groupBy(*keys).agg(
        F.max_by("after", "chunk_no").alias("whole")
    )
    validation_df = flat_map_rows(
        summaries_df,
        lambda summary: [(find_nesting_error(summary),)],
        ["whole"],
        "problem string",
        keys,
    )
    nesting_errors_df = materialize(validation_df.filter("problem IS NOT NULL"))

    valid_chunks_df = chunks.texts(
        lookup_join(
            contexts_df.drop("after"), nesting_errors_df.select(keys), keys, "anti"
        )
    )
    splits_df = write_scratch_table(
        flat_map_rows(
            valid_chunks_df,
            _split_chunk,
            ["before", "text"],
            SPLIT_SCHEMA,
            [*keys, "chunk_no"],
        ),
        "cuts",
    )
    interior_df = chunks.texts(
        splits_df.filter("first < last").drop("seam_end", "seam_start")
    )
    interior_df = interior_df.selectExpr(
        *keys, "opening || substr(text, first + 1, last - first) || closing AS text"
    )
    return (
        interior_df.unionByName(
            _merge_boundary_segments(splits_df, keys)
        ).withColumnRenamed("text", "content"),
        nesting_errors_df,
    )


def _split_chunk(before: dict, text: str) -> list[tuple]:
    """Return one ``SPLIT_SCHEMA`` row. A chunk without split points goes entirely into a boundary segment."""
    if not (split_points := find_outermost_split_points(before, text)):
        return [(text, None, None, None, None, None)]
    first, last = split_points
    boundary_fragments = (
        text[: first.place] + first.closing,
        last.opening + text[last.place :],
    )
    return [(*boundary_fragments, first.opening, first.place, last.place, last.closing)]


def _merge_boundary_segments(splits_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    splits_df = splits_df.selectExpr(
        *keys,
        "chunk_no",
        "seam_end",
        "seam_start",
        "int(seam_start IS NOT NULL) AS is_cut",
    )
    numbered_df = running_totals(
        splits_df, Slices.of(splits_df, keys, ["chunk_no"]), seam=(F.sum, "is_cut")
    )
    unpivot_expr = "stack(2, seam - is_cut, seam_end, seam, seam_start) AS (seam, text)"
    fragments_df = numbered_df.selectExpr(*keys, "chunk_no", unpivot_expr).dropna(
        subset="text"
    )
    return concat_text_by_group(fragments_df, [*keys, "seam"], "chunk_no").drop("seam")
