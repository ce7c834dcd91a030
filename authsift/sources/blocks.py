"""Byte-range access to large files that only Spark's own readers can open.

Spark's binary source reads each file in a single task and rejects files over 2 GB. Its text source splits a file
across tasks, but drops the separators, the UTF-8 byte order mark (BOM) and all byte offsets. Each task therefore
reassembles its lines into blocks of bytes, and running totals of the block lengths give the offsets. The difference
between the file size and the total length shows whether the file had a BOM and a trailing separator. This recovers
the original bytes exactly, in any encoding.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.operators.running import running_totals
from authsift.operators.skew import Slices, lookup_join
from authsift.operators.stacking import union
from authsift.session import shuffle_partitions
from authsift.sources.files import chunk_bytes
from authsift.sources.storage import write_scratch_table

BLOCK_KEY = ["file", "split", "part"]
BLOCK_SCHEMA = "file bigint, split bigint, part bigint, content binary"
FILES_PER_SCAN = 10_000
# Keep row groups small because these rows are large and readers decompress a whole row group at once.
SMALL_ROW_GROUPS = {"parquet.block.size": 4 << 20, "parquet.page.size.row.check.min": 1}

BYTE_ORDER_MARK = """
    CASE WHEN size - total IN (-1, 0) THEN X'' WHEN size - total IN (2, 3) THEN X'EFBBBF'
    ELSE raise_error(location || ' changed while it was being read.') END
"""


@dataclass(frozen=True)
class Blocks:
    """A materialized copy of ``files``, with block data in ``contents`` and a narrow byte-range index in ``places``."""

    files: DataFrame
    contents: DataFrame
    places: DataFrame

    @classmethod
    def of(cls, files: DataFrame, separator: str) -> "Blocks":
        """Copy one or more files into blocks, renaming ``uri`` to ``location``.

        ``separator`` must be an ASCII character that occurs frequently in the files, because the data between two
        separators must fit in a single task's memory.
        """
        files = files.withColumnRenamed("uri", "location")
        locations = (row.location for row in files.select("location").toLocalIterator())
        location_batches = iter(lambda: list(islice(locations, FILES_PER_SCAN)), [])
        contents = union(
            _copy_to_blocks(files.sparkSession, batch, separator)
            for batch in location_batches
        )
        return cls(
            files, contents, _assign_byte_ranges(contents.drop("content"), files)
        )

    def chunks(self) -> DataFrame:
        """Return each block as a variable-length chunk with its ``content`` and ``start`` and ``end`` file offsets."""
        joined = lookup_join(self.contents, self.places, BLOCK_KEY)
        return joined.withColumn(
            "content", F.expr("substr(mark || content, 1, end - start)")
        ).drop(*BLOCK_KEY, "mark")

    def read(self, ranges: DataFrame) -> DataFrame:
        """Read the bytes from ``start`` to ``end`` of ``location`` into ``content`` for each distinct, non-empty range.

        Ranges are first matched to the narrow block index with a range join on chunk-sized bins, so overlaps are
        resolved before any block content is shuffled.
        """
        size = chunk_bytes(ranges.sparkSession)
        bin_expr = f"explode(sequence(start div {size}, (end - 1) div {size})) AS cell"
        blocks = self.places.selectExpr(
            "location", bin_expr, *BLOCK_KEY, "mark", "start AS origin", "end AS bound"
        )
        overlaps = (
            ranges.filter("start < end")
            .selectExpr("*", bin_expr)
            .join(blocks.hint("merge"), ["location", "cell"])
            .withColumns(
                {"low": F.greatest("start", "origin"), "high": F.least("end", "bound")}
            )
            .filter(f"low < high AND low div {size} = cell")
        )
        parts = lookup_join(
            self.contents, write_scratch_table(overlaps, "overlaps"), BLOCK_KEY
        )
        parts = parts.selectExpr(
            *ranges.columns,
            "low",
            "substr(mark || content, low - origin + 1, high - low) AS own",
        )
        repartitioned = parts.repartition(
            shuffle_partitions(ranges.sparkSession), "location", "start"
        )
        return repartitioned.groupBy(ranges.columns).agg(
            F.expr("listagg(own) WITHIN GROUP (ORDER BY low) AS content")
        )


def _copy_to_blocks(
    spark: SparkSession, locations: list[str], separator: str
) -> DataFrame:
    """Copy files to a scratch table with the ``BLOCK_SCHEMA`` columns and each block's ``length``.

    Files are identified by a hash, since a file's path may be longer than its lines.
    """
    patterns = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(location)) for location in locations
    ]
    lines = spark.read.text(patterns, lineSep=separator).selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size) AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS line",
    )
    blocks = lines.mapInArrow(
        partial(_pack_lines_into_blocks, separator.encode("ascii"), chunk_bytes(spark)),
        BLOCK_SCHEMA,
    )
    return write_scratch_table(
        blocks.withColumn("length", F.octet_length("content")),
        "blocks",
        **SMALL_ROW_GROUPS,
    )


def _pack_lines_into_blocks(
    separator: bytes, size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack lines into blocks of at most ``size`` bytes.

    Relies on each task reading its splits one at a time, from start to end.
    """
    part_ids = count()
    for batch in batches:
        files = batch["file"].to_numpy()
        splits = batch["split"].to_numpy()
        lines = batch["line"]
        starts = np.flatnonzero(
            np.append(True, (files[1:] != files[:-1]) | (splits[1:] != splits[:-1]))
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(batch)], lines),
            pa.scalar(separator, lines.type),
        )
        blocks = []
        for file, split, run in zip(
            files[starts].tolist(), splits[starts].tolist(), runs
        ):
            data = run.as_py() + separator
            blocks += [
                (file, split, next(part_ids), data[pos : pos + size])
                for pos in range(0, len(data), size)
            ]
        yield pa.record_batch(
            list(map(pa.array, zip(*blocks))), [*BLOCK_KEY, "content"]
        )


def _assign_byte_ranges(block_lengths: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each block a ``chunk_no`` and byte range in its file. The first block includes any BOM (``mark``)."""
    totals = block_lengths.groupBy("file").agg(F.sum("length").alias("total"))
    files = files.withColumn("file", F.xxhash64("location", "size")).join(
        totals.hint("merge"), "file", "left"
    )
    file_metadata = files.selectExpr(
        "file", "file_path", "location", "size", f"{BYTE_ORDER_MARK} AS mark"
    )
    slices = Slices.of(block_lengths, ["file"], ["split", "part"])
    cumulative_lengths = running_totals(
        block_lengths, slices, chunk_no=(F.sum, F.lit(1)), so_far=(F.sum, "length")
    )
    byte_ranges = lookup_join(
        cumulative_lengths, write_scratch_table(file_metadata, "listing"), ["file"]
    ).selectExpr(
        *BLOCK_KEY,
        "file_path",
        "location",
        "size",
        "chunk_no",
        "IF(chunk_no = 1, mark, X'') AS mark",
        "IF(chunk_no = 1, 0, length(mark) + so_far - length) AS start",
        "least(length(mark) + so_far, size) AS end",
    )
    return write_scratch_table(byte_ranges.filter("start < end"), "places")
