"""Prefilter that drops rows too sparse to belong to a burst, in the JVM and before any sort.

Time is bucketed into cells as wide as the window, so every burst falls within two adjacent cells. A row is kept only
if its cell reaches the threshold when combined with the previous or next cell. Dropping the other rows does not
affect the bursts: none of them falls inside one, and removing rows cannot make the rest denser.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.skew import key_hash, lookup_join
from authsift.sources.storage import write_scratch_table


def dense_rows(
    rows: DataFrame, keys: Sequence[str], threshold: int, window: Column
) -> DataFrame:
    """Filter ``rows`` to those that could belong to a burst.

    ``rows`` should be materialized and have a timestamp ``at`` and an ``events`` count.

    A cell ID is the key hash plus the time bucket index, so adjacent cells have consecutive IDs.
    Only counts per ID are shuffled. ID collisions are harmless and just retain a few extra rows.
    """
    time_bucket = F.call_function("div", F.col("at"), F.greatest(window, F.lit(1)))
    bucketed = rows.withColumn("cell", F.shiftright(key_hash(keys), 2) + time_bucket)
    cell_pairs = bucketed.selectExpr(
        "explode(array(cell, cell + 1)) AS later", "events"
    )
    dense_pairs = (
        cell_pairs.groupBy("later")
        .agg(F.sum("events").alias("events"))
        .filter(F.col("events") >= threshold)
    )
    dense_cells = write_scratch_table(
        dense_pairs.selectExpr("explode(array(later - 1, later)) AS cell"),
        "dense-cells",
    )
    return write_scratch_table(
        lookup_join(bucketed, dense_cells, ["cell"], "semi").drop("cell"), "dense-rows"
    )
