"""Read large XML files as numbered text chunks, from either a directory or a table of file pieces."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.expanding import flat_map_rows
from authsift.operators.prefix_scan import prefix_scan
from authsift.operators.skew import lookup_join
from authsift.session import shuffle_partitions
from authsift.sources.blocks import SMALL_ROW_GROUPS, Blocks
from authsift.sources.encodings import (
    DECLARATION_BYTES,
    MAX_CHAR_BYTES,
    decode_chunk,
    decode_range,
    detect_encoding,
)
from authsift.sources.files import repartition_chunks, split_into_chunks
from authsift.sources.locations import Storage
from authsift.sources.storage import write_scratch_table

PIECES_PER_CHUNK = 64


@dataclass(frozen=True)
class Chunks:
    """File chunks that are cheap to read repeatedly.

    The ``keys`` columns identify a file, and ``chunk_no`` orders its ``rows``. Each row holds either its ``text`` or
    a byte range, which is read only after all joins.
    """

    rows: DataFrame
    keys: list[str]

    @classmethod
    def of_files(cls, files: DataFrame, keep_cols: Sequence[str]) -> "Chunks":
        keys = [*keep_cols, "location"]
        return cls(
            (
                _decode_blocks(Blocks.of(files, "<"), keys)
                if "uri" in files.columns
                else split_into_chunks(files)
            ),
            keys,
        )

    @classmethod
    def of_pieces(cls, pieces: DataFrame) -> "Chunks":
        """Build chunks per ``file_id`` from short ``piece_text`` values, ordered by ``piece_no``, then ``piece_id``."""
        chunk_no = F.floor(F.coalesce("piece_no", F.lit(0)) / PIECES_PER_CHUNK)
        numbered_pieces = pieces.withColumns(
            {"chunk_no": chunk_no, "text": F.make_valid_utf8("piece_text")}
        )
        chunks = concat_text_by_group(
            numbered_pieces, ["file_id", "chunk_no"], "piece_no", "piece_id"
        )
        return cls(write_scratch_table(chunks, "chunks"), ["file_id"])

    def only(self, files: DataFrame) -> "Chunks":
        """Filter to the chunks whose file keys appear in the materialized ``files`` table."""
        return replace(
            self,
            rows=lookup_join(self.rows, files.select(self.keys), self.keys, "semi"),
        )

    def texts(self, metadata: DataFrame | None = None) -> DataFrame:
        """Return the chunks with their ``text``, replacing invalid bytes with NUL.

        If a materialized ``metadata`` table is given, join it and return only the matching chunks.
        """
        df = (
            self.rows
            if metadata is None
            else lookup_join(self.rows, metadata, [*self.keys, "chunk_no"])
        )
        if "text" in df.columns:
            return df
        storage = Storage()
        range_cols = ["location", "start", "end", "size"]
        return flat_map_rows(
            repartition_chunks(df),
            lambda *args: [(decode_range(storage, *args),)],
            range_cols,
            "text string",
        )

    def scan(
        self,
        summarize: Callable[[str], Any],
        summary_type: str,
        merge: Callable,
        initial: Any,
    ) -> DataFrame:
        """Materialize the context ``before`` and ``after`` each chunk using a ``prefix_scan`` of chunk summaries."""
        chunk_keys = [*self.keys, "chunk_no"]
        schema = f"summary {summary_type}"
        summaries = flat_map_rows(
            self.texts(),
            lambda text: [(summarize(text),)],
            ["text"],
            schema,
            chunk_keys,
        )
        return write_scratch_table(
            prefix_scan(summaries, self.keys, "chunk_no", merge, initial).drop(
                "summary"
            ),
            "contexts",
        )


def concat_text_by_group(
    df: DataFrame, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Concatenate ``text`` within each group, ordered by ``order_cols``.

    The explicit partition count keeps parallelism independent of how well the text compresses.
    """
    repartitioned = df.repartition(shuffle_partitions(df.sparkSession), *group_cols)
    return repartitioned.groupBy(*group_cols).agg(
        concat_ordered_text(*order_cols).alias("text")
    )


def concat_ordered_text(*order_cols: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(*order_cols, "text")))["text"], ""
    )


def _decode_blocks(blocks: Blocks, keys: list[str]) -> DataFrame:
    """Decode blocks into a scratch table of ``text`` chunks with the same boundaries as direct byte-range reads."""

    def decode(
        content: bytes, encoding: str, chunk_start: int, chunk_end: int, file_size: int
    ) -> list[tuple]:
        return [(decode_chunk(content, encoding, chunk_start, chunk_end == file_size),)]

    headers = blocks.read(
        blocks.files.selectExpr(
            *keys, "size", "0L start", f"least(size, {DECLARATION_BYTES}) AS end"
        )
    )
    files = flat_map_rows(
        headers,
        lambda header: [(detect_encoding(header),)],
        ["content"],
        "encoding string",
        [*keys, "size"],
    )
    lookback_cols = {
        "border": F.col("start"),
        "start": F.greatest(F.col("start") - MAX_CHAR_BYTES, F.lit(0)),
    }
    chunks = blocks.read(split_into_chunks(files).withColumns(lookback_cols))
    input_cols = ["content", "encoding", "border", "end", "size"]
    decoded_chunks = flat_map_rows(
        chunks, decode, input_cols, "text string", [*keys, "chunk_no"]
    )
    return write_scratch_table(decoded_chunks, "chunks", **SMALL_ROW_GROUPS)
