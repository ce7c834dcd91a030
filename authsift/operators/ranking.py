"""Scalable row numbering and exact quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.running import running_totals
from authsift.operators.skew import Slices
from authsift.session import materialize


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` by offsetting each sorted partition by the row count before it."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"part": F.spark_partition_id(), "row_no": F.monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("part").agg(F.min("row_no"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    next_row_no = 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_row_no - first_id
        next_row_no += row_count
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), F.col("part"))
    return sorted_df.withColumn("row_no", F.col("row_no") + offset).drop("part")


def exact_quantile(
    df: DataFrame, keys: Sequence[str], column: str, probability: float
) -> DataFrame:
    """Return each key with the linearly interpolated ``quantile`` of its non-null values.

    Spark's ``percentile`` collects a whole group in one task, so it is used only when there are no hot keys.
    """
    values = df.select(*keys, F.col(column).cast("double").alias("value")).dropna(
        subset="value"
    )
    slices = Slices.of(values, keys, ["value"])
    if not slices.starts:
        return values.groupBy(*keys).agg(
            F.percentile("value", probability).alias("quantile")
        )

    counts = materialize(values.groupBy(*keys, "value").count())
    # Propagate each group's size through a sentinel row that sorts before its values.
    group_sizes = counts.groupBy(*keys).agg(
        F.lit(float("-inf")).alias("value"), F.sum("count").alias("size")
    )
    ranked = running_totals(
        counts.unionByName(group_sizes, allowMissingColumns=True),
        slices,
        then_by=["count"],
        up_to=(F.sum, "count"),
        group_size=(F.max, "size"),
    ).withColumn("target", (F.col("group_size") - 1) * probability)

    def value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("up_to") > rank, F.col("value")))

    lower = value_at_rank(F.floor("target"))
    upper = value_at_rank(F.ceil("target"))
    # Use the same formula as ``percentile`` so that both code paths return bit-identical results.
    target = F.max("target")
    interpolated = (F.ceil(target) - target) * lower + (
        target - F.floor(target)
    ) * upper
    return ranked.groupBy(*keys).agg(
        F.when(lower == upper, lower).otherwise(interpolated).alias("quantile")
    )
