"""Skew-aware running aggregates and lag per key, with hot keys split into slices."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from authsift.operators.skew import Slices

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


COMBINERS = {F.sum: _null_safe_add, F.min: F.least, F.max: F.greatest}


def running_totals(
    df: DataFrame,
    slices: Slices,
    then_by: Sequence[str] = (),
    backwards: bool = False,
    **aggs: AggregateSpec
) -> DataFrame:
    """Add a running ``F.sum``, ``F.min`` or ``F.max`` per key, each given as ``name=(function, column)``.

    Rows are ordered by ``slices.order`` and then by ``then_by``; the window includes the current row.
    Each slice is scanned independently and combined with the totals of the preceding slices. ``slices`` may
    be computed from any cheaper DataFrame with a similar key distribution.
    """
    direction = F.desc if backwards else F.asc
    slice_window = (
        Window.partitionBy(*slices.group)
        .orderBy(*map(direction, [*slices.order, *then_by]))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    scanned = slices.assign(df).withColumns(
        {
            name: agg_fn(column).over(slice_window)
            for name, (agg_fn, column) in aggs.items()
        }
    )
    if not slices.starts:
        return scanned.drop("slice")

    preceding = (
        Window.partitionBy(*slices.keys)
        .orderBy(direction("slice"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = (
        slices.assign(df.filter(slices.is_heavy()))
        .groupBy(*slices.group)
        .agg(*(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items()))
        .select(
            *slices.group,
            F.struct(
                *(
                    agg_fn(name).over(preceding).alias(name)
                    for name, (agg_fn, _) in aggs.items()
                )
            ).alias("carried"),
        )
    )
    combined = {
        name: COMBINERS[agg_fn](F.col(name), F.col("carried")[name])
        for name, (agg_fn, _) in aggs.items()
    }
    # The window has already partitioned the rows by slice, so the join shuffles only the preceding totals.
    return (
        scanned.join(preceding_totals, slices.group, "left")
        .withColumns(combined)
        .drop("slice", "carried")
    )


def with_previous(df: DataFrame, slices: Slices, columns: Sequence[str]) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the key's previous row. Build ``slices`` with ``lead_in=1``."""
    slice_window = Window.partitionBy(*slices.group).orderBy(*slices.order)
    return (
        slices.assign_with_lead_in(df)
        .withColumn("previous", F.lag(F.struct(*columns)).over(slice_window))
        .filter(~F.col("is_lead_in"))
        .drop("slice", "is_lead_in")
    )
