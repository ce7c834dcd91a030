"""Point-in-interval counts using a single sweep, avoiding the row explosion of a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.running import running_totals
from authsift.operators.skew import Slices
from authsift.operators.stacking import union

# Sort order of sweep events with the same timestamp, which makes both interval bounds inclusive.
OPEN, PROBE, CLOSE = range(3)


def with_interval_stats(
    probes: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add statistics on each probe's same-key intervals (``start``, ``end``, ``weight``) as of its time ``at``.

    ``covering`` is the total weight of intervals containing the probe, ``ended`` is the total weight of those that
    ended before it, and ``latest_start`` is the last start at or before it. Identical probes may be deduplicated.
    Both inputs are read more than once.
    """

    def build_event(
        time_col: str, phase: int, opened: Column, closed: Column
    ) -> Column:
        return F.struct(
            F.col(time_col).alias("at"),
            F.lit(phase).alias("phase"),
            opened.alias("opened"),
            closed.alias("closed"),
        )

    def union_with_endpoints(points: DataFrame) -> DataFrame:
        return union(
            [
                points.withColumns(
                    {"phase": F.lit(PROBE), "tie": F.hash(*probes.columns)}
                ),
                endpoints,
            ]
        )

    weight = F.col("weight")
    zero = F.lit(0).cast("long")
    endpoint_events = F.array(
        build_event("start", OPEN, weight, zero),
        build_event("end", CLOSE, zero, weight),
    )
    endpoints = intervals.select(
        *keys, F.inline(endpoint_events), F.lit(0).alias("tie")
    )
    slices = Slices.of(union_with_endpoints(probes), keys, ["at", "phase", "tie"])
    totals = running_totals(
        union_with_endpoints(probes.distinct() if slices.has_heavy_points else probes),
        slices,
        started=(F.sum, "opened"),
        ended=(F.sum, "closed"),
        latest_start=(F.max, F.when(F.col("phase") == OPEN, F.col("at"))),
    )
    return totals.filter(F.col("phase") == PROBE).select(
        *probes.columns,
        F.coalesce(F.col("started") - F.col("ended"), zero).alias("covering"),
        F.coalesce("ended", zero).alias("ended"),
        "latest_start",
    )
