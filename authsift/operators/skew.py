"""Handle data skew by detecting hot keys and distributing their rows across tasks.

A single exposed gateway or built-in account can produce a third of all logins, and neither windows nor
hash partitioning ever split a key. A small sample identifies the keys that exceed the target row count
per task. Sampling affects only partitioning, never the results.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from authsift.session import shuffle_partitions

MIN_SLICE_ROWS = "spark.authsift.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_BROADCAST_BYTES = "spark.authsift.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 64 << 20

# Slices are hash-partitioned, so many small slices are needed to balance the partitions.
SLICES_PER_PARTITION = 16
MAX_SLICE_ROWS = 1_000_000
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slices:
    """A range partitioning of each hot key on the numeric ``order`` columns.

    A point is ``(key hash, *order values)``. Slice ``n`` (1-based) begins at ``starts[n - 1]``;
    a key's first slice has null order values, which sort first. ``lead_ins[n - 1]`` precedes that start
    by at least the requested ``lead_in`` rows of overlap.

    ``shares`` is the input size measured in slices. ``has_heavy_points`` indicates that many rows have
    the same point. No boundary can split those rows, so they should be pre-aggregated.
    """

    keys: Sequence[str]
    order: Sequence[str]
    starts: Sequence[tuple]
    lead_ins: Sequence[tuple]
    shares: int
    has_heavy_points: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        lead_in: int = 0,
    ) -> "Slices":
        """Split each hot key at its quantiles, so that bursts are divided as evenly as steady traffic."""
        sample, step, num_slices = _sample_rows(
            df.select(key_hash(keys), *order_by), max(SAMPLES_PER_SLICE, 8 * lead_in)
        )
        step = max(step, lead_in)
        hot_keys = (
            sorted(_find_split_points(sample, order_by, step, lead_in).collect())
            if num_slices > 1
            else []
        )
        starts, lead_ins = [], []
        for key in hot_keys:
            if key.starts:
                lower_bound = (key.key_hash, *[None] * len(order_by))
                starts += [lower_bound, *key.starts]
                lead_ins += [lower_bound, *key.lead_ins[: len(key.starts)]]
        return cls(
            keys,
            order_by,
            starts,
            lead_ins,
            num_slices,
            any(key.repeats > step for key in hot_keys),
        )

    @property
    def group(self) -> list[str]:
        """The columns to partition by once slices are assigned."""
        return [*self.keys, "slice"]

    def continues(self, slice_no: int) -> bool:
        """Return whether another slice of the same key follows."""
        return 0 < slice_no < len(self.starts) and self.starts[slice_no][1] is not None

    def is_heavy(self) -> Column:
        return key_hash(self.keys).isin(*{start[0] for start in self.starts})

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``slice`` column, which is 0 for keys that are not split."""
        if not self.starts:
            return df.withColumn("slice", F.lit(0))
        assigned = df.withColumns(
            {"point": F.when(self.is_heavy(), self._point()), "slice": F.lit(0)}
        )
        # Binary search, resolving one bit per projection to stay in codegen.
        index = F.col("slice")
        point = F.col("point")
        point_type = assigned.schema["point"].dataType
        for bit in reversed(range(len(self.starts).bit_length())):
            pivots = _array_literal(self.starts[(1 << bit) - 1 :: 2 << bit], point_type)
            next_bit = F.when(point >= F.get(pivots, index), 1).otherwise(0)
            assigned = assigned.withColumn("slice", F.shiftleft(index, 1) + next_bit)
        return assigned.drop("point")

    def assign_with_lead_in(self, df: DataFrame) -> DataFrame:
        """Like ``assign``, but also copy each slice's trailing rows into the next slice, flagged ``is_lead_in``.

        The overlap makes lookbacks within a slice exact, provided that ``df`` contains every sampled point.
        """
        assigned = self.assign(df)
        if not self.starts:
            return assigned.withColumn("is_lead_in", F.lit(False))
        lead_ins = _array_literal(
            self.lead_ins, df.select(self._point()).schema[0].dataType
        )
        in_overlap = (F.col("slice") > 0) & (self._point() >= F.get(lead_ins, "slice"))
        lead_in_flags = F.when(in_overlap, F.lit([False, True])).otherwise(
            F.lit([False])
        )
        return assigned.withColumn("is_lead_in", F.explode(lead_in_flags)).withColumn(
            "slice", F.expr("slice + int(is_lead_in)")
        )

    def _point(self) -> Column:
        return F.struct(key_hash(self.keys), *self.order)


def key_hash(keys: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(0), *keys).alias("key_hash")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit. Nested values are sized by JSON length."""
    var_width_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    ]
    var_width_cols += [
        F.to_json(field.name)
        for field in df.schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
    row_bytes = F.octet_length(F.concat_ws("", *var_width_cols)) + 16 * (
        len(df.columns) + 1
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES))
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner, left, semi or anti join a skewed ``df`` to a materialized ``lookup_df`` with few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise the hot keys of ``df`` are salted.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a sort-merge join, salting the hot keys of ``df`` and replicating their ``lookup_df`` rows per salt."""
    sample, step, num_slices = _sample_rows(
        df.select(key_hash(keys)), SAMPLES_PER_SLICE
    )
    hot_keys = (
        dict(sample.groupBy("key_hash").count().filter(F.col("count") > step).collect())
        if num_slices > 1
        else {}
    )
    if not hot_keys:
        return df.join(lookup_df.hint("merge"), list(keys), how)
    num_salts = F.when(
        key_hash(keys).isin(*hot_keys), max(hot_keys.values()) // step + 1
    ).otherwise(1)
    # The partition ID spreads duplicate rows across salts. Unlike a random salt, it is stable across task retries.
    salted = df.withColumn(
        "salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
    )
    replicated = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def _array_literal(points: Sequence[tuple], point_type: StructType) -> Column:
    points_json = json.dumps([dict(zip(point_type.names, point)) for point in points])
    return F.from_json(F.lit(points_json), ArrayType(point_type))


def _sample_rows(df: DataFrame, samples_per_slice: int) -> tuple[DataFrame, int, int]:
    """Return a sample, the number of sampled rows per slice, and the size of ``df`` measured in slices."""
    spark = df.sparkSession
    row_count = df.count()
    target_rows = min(
        row_count // (SLICES_PER_PARTITION * shuffle_partitions(spark)), MAX_SLICE_ROWS
    )
    rows_per_slice = max(
        int(spark.conf.get(MIN_SLICE_ROWS, str(DEFAULT_MIN_SLICE_ROWS))), target_rows
    )
    step = min(samples_per_slice, rows_per_slice)
    return (
        df.sample(step / rows_per_slice, seed=0),
        step,
        row_count // rows_per_slice + 1,
    )


def _find_split_points(
    sample: DataFrame, order_by: Sequence[str], step: int, lead_in: int
) -> DataFrame:
    """Per hot key, return every ``step``-th distinct point, the points ``lead_in`` earlier, and the duplicate count."""

    def collect_boundaries(output_col: str, offset: int) -> Column:
        point = F.when(
            F.expr(f"n + {offset} > 0 AND (n + {offset}) % {step} = 0"),
            F.struct(*sample.columns),
        )
        return F.sort_array(F.collect_list(point)).alias(output_col)

    points = sample.repartition("key_hash").groupBy(sample.columns).count()
    numbered = points.withColumn(
        "n", F.row_number().over(Window.partitionBy("key_hash").orderBy(*order_by)) - 1
    )
    duplicate_count = F.expr("sum(count - 1) repeats")
    boundaries = numbered.groupBy("key_hash").agg(
        collect_boundaries("starts", 0),
        collect_boundaries("lead_ins", lead_in),
        duplicate_count,
    )
    return boundaries.filter(f"size(starts) > 0 OR repeats > {step}")
