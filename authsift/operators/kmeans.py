"""Low-dimensional k-means that is deterministic regardless of input order or partitioning.

MLlib's initial centres depend on the partitioning, and each of its restarts needs separate passes. Here every
pass, in both k-means++ initialisation and Lloyd's algorithm, is a single aggregation shared by all restarts.
"""

import json
from collections.abc import Sequence
from itertools import groupby
from operator import attrgetter

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from authsift.session import cached, materialize

NUM_RESTARTS = 12
# A restart has converged when updating its centres would reduce its cost by less than this fraction.
MIN_GAIN = 1e-3

Centres = list[list[float]]


def cluster(
    rows: DataFrame, name_col: str, features: Sequence[Column], k: int, seed: int = 42
) -> DataFrame:
    """Add ``cluster_no`` and the ``distance`` to the cluster's mean.

    Clusters are numbered from 0 by descending size, with ties broken by their smallest ``name_col`` value.
    There are ``k`` clusters, or one per distinct point if that is fewer.
    """
    points = materialize(
        rows.withColumn("point", F.array(*features).cast("array<double>"))
    )
    with cached(
        points.groupBy("point").agg(
            F.count("*").alias("weight"), F.min(name_col).alias("name")
        )
    ) as weighted:
        initial_centres = _init_centres(weighted, k, seed)
        if not initial_centres[0]:
            return rows.withColumns({"cluster_no": F.lit(0), "distance": F.lit(0.0)})
        centres, clusters = _fit_best_restart(weighted, initial_centres)

    ranked = sorted(clusters, key=lambda stats: (-stats.size, stats.name))
    cluster_no = (
        F.array_position(
            F.lit([stats.centre for stats in ranked]),
            _nearest_centre_index(_squared_distances(centres)),
        )
        - 1
    )
    distance = F.sqrt(
        F.get(_squared_distances([stats.mean for stats in ranked]), "cluster_no")
    )
    return (
        points.withColumn("cluster_no", cluster_no.cast("int"))
        .withColumn("distance", distance)
        .drop("point")
    )


def _init_centres(points: DataFrame, k: int, seed: int) -> list[Centres]:
    """Choose the initial centres for every restart using k-means++.

    Each centre is sampled with probability proportional to its weight times its squared distance to the nearest
    existing centre, by taking the point with the smallest exponentially distributed key.
    """
    initial_centres = [[] for _ in range(NUM_RESTARTS)]
    for centre_no in range(k):
        uniform = (
            F.pmod(F.xxhash64("point", "restart", F.lit([seed, centre_no])), 2**52)
            + 0.5
        ) / 2**52
        odds = F.col("weight") * F.coalesce(F.array_min("distances"), F.lit(1.0))
        candidates = (
            _with_restart_distances(points, initial_centres)
            .withColumn("odds", odds)
            .filter("odds > 0")
        )
        sampled = candidates.groupBy("restart").agg(
            F.min(F.struct(-F.log(uniform) / F.col("odds"), "point"))["point"]
        )
        for restart, point in sampled.collect():
            initial_centres[restart].append(point)
    return initial_centres


def _fit_best_restart(
    points: DataFrame, initial_centres: list[Centres]
) -> tuple[Centres, list[Row]]:
    """Run Lloyd's algorithm and return the centres and cluster summaries of the lowest-cost restart.

    A restart stops when it converges, or before an update that would leave one of its clusters empty.
    """
    active = dict(enumerate(initial_centres))
    results = {}
    while active:
        summaries = _summarise_clusters(points, list(active.values()))
        previous = active
        active = {}
        for (restart, centres), clusters in zip(previous.items(), summaries):
            if len(clusters) == len(centres):
                cost = float(sum(stats.cost for stats in clusters))
                means = [stats.mean for stats in clusters]
                results[restart] = cost, centres, clusters
                gain = np.square(np.subtract(centres, means)).sum(axis=1) @ [
                    stats.size for stats in clusters
                ]
                if gain > MIN_GAIN * cost + 1e-12:
                    active[restart] = means
    return min(results.values())[1:]


def _summarise_clusters(points: DataFrame, restarts: list[Centres]) -> list[list[Row]]:
    """Return one summary row per non-empty cluster for each restart."""

    def weighted_sum(expr: str) -> str:
        """Build the SQL for a weighted sum, using decimals so that the result is independent of summation order."""
        return f"sum(CAST(weight * {expr} AS decimal(33, 15)))"

    means = ", ".join(
        f"double({weighted_sum(f'point[{axis}]')}) / sum(weight)"
        for axis in range(len(restarts[0][0]))
    )
    aggs = (
        "sum(weight) size",
        "min(name) name",
        f"array({means}) mean",
        f"{weighted_sum('array_min(distances)')} cost",
    )
    grouped = _with_restart_distances(points, restarts).groupBy(
        "restart", _nearest_centre_index(F.col("distances")).alias("centre")
    )
    clusters = sorted(grouped.agg(*map(F.expr, aggs)).collect())
    return [
        list(restart_clusters)
        for _, restart_clusters in groupby(clusters, attrgetter("restart"))
    ]


def _with_restart_distances(points: DataFrame, restarts: list[Centres]) -> DataFrame:
    centres = F.posexplode(
        F.from_json(F.lit(json.dumps(restarts)), "array<array<array<double>>>")
    )
    distances = _squared_distances(restarts[0], "centres[{centre}][{axis}]")
    return points.select("*", centres.alias("restart", "centres")).withColumn(
        "distances", distances
    )


def _squared_distances(
    centres: Centres, coordinate_template: str = "{value!r}D"
) -> Column:
    """Return the squared distance from ``point`` to each centre, as plain arithmetic that supports Spark codegen.

    ``coordinate_template`` is the SQL for one centre coordinate: either the literal ``value`` or a lookup by
    ``centre`` and ``axis`` in a column with the same shape as ``centres``.
    """

    def squared_diff(centre: int, axis: int, value: float) -> str:
        difference = f"(point[{axis}] - ({coordinate_template.format(centre=centre, axis=axis, value=value)}))"
        return f"{difference} * {difference}"

    sums = (
        " + ".join(squared_diff(i, *coord) for coord in enumerate(centre))
        for i, centre in enumerate(centres)
    )
    return F.expr(f"array({', '.join(sums)})").cast("array<double>")


def _nearest_centre_index(distances: Column) -> Column:
    return F.array_position(distances, F.array_min(distances)) - 1
