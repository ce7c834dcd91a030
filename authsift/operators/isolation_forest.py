"""Isolation forest (Liu, Ting and Zhou, ICDM 2008).

Spark samples rows for each tree by hashing row IDs, builds the trees in parallel and scores rows in Arrow
batches, so scores are deterministic for a given seed regardless of input order or partitioning.

A tree is stored as three arrays in heap order, with the root at index 1: the ``feature`` and threshold (``cut``)
of each split, and ``path``, the mean normalised path length of the sample rows under each node. A leaf above
the last level has an infinite threshold, which routes all its rows to the left child.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authsift.operators.ranking import exact_quantile
from authsift.operators.sampling import draw_samples
from authsift.operators.skew import lookup_join
from authsift.session import materialize

NUM_TREES = 100
SAMPLE_SIZE = 256
ROWS_PER_SHARD = 200_000
ROWS_PER_STEP = 512

TREE_SCHEMA = "tree int, feature array<bigint>, cut array<double>, path array<double>"
MODEL_SCHEMA = f"{TREE_SCHEMA}, features array<string>, offset double"


@dataclass(frozen=True)
class ForestSettings:
    """Training parameters. ``contamination`` is the fraction of training rows to flag as anomalies."""

    contamination: float = 0.05
    seed: int = 42

    def __post_init__(self):
        if not 0 < self.contamination <= 0.5:
            raise ValueError("The contamination must be above 0 and at most 0.5.")


@dataclass(frozen=True)
class ForestModel:
    """A fitted isolation forest. It takes about a megabyte, however large the training set."""

    trees: pa.Table
    features: Sequence[str]
    offset: float

    def score(self, rows: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (lower is more anomalous) and ``anomaly_flag`` (true if the score is negative)."""
        return _apply_score_offset(
            _with_normality_score(rows, self.trees, self.features), F.lit(self.offset)
        )

    def explain(self, rows: DataFrame) -> DataFrame:
        """Add the baseline ``typical_score`` and per-feature ``contributions``, which together sum to the row's score.

        Each split on a row's path changes its expected path length; the change is attributed to the split's feature.
        """
        forest = _Forest(self.trees)

        @F.arrow_udf("array<double>")
        def contributions(points: pa.Array) -> pa.Array:
            return pa.array(
                forest.contributions(_to_matrix(points)).tolist(),
                pa.list_(pa.float64()),
            )

        baseline = F.lit(forest.typical_normality() - self.offset)
        return rows.withColumns(
            {
                "typical_score": baseline,
                "contributions": contributions(_point(self.features)),
            }
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        trees = spark.createDataFrame(self.trees, TREE_SCHEMA)
        return trees.withColumns(
            {"features": F.lit(list(self.features)), "offset": F.lit(self.offset)}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "ForestModel":
        arrow_table = table.toArrow()
        trees = arrow_table.drop_columns(["features", "offset"])
        return cls(
            trees, arrow_table["features"][0].as_py(), arrow_table["offset"][0].as_py()
        )


def fit_and_score(
    rows: DataFrame,
    ids: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> tuple[ForestModel, DataFrame]:
    """Fit a forest on ``rows``, identified by the ``ids`` columns, and score them. Null features are treated as 0."""
    rows = materialize(rows)
    row_count = rows.count()
    if row_count:
        trees = _build_trees(
            rows.withColumn("row_count", F.lit(row_count)),
            [],
            ids,
            features,
            settings.seed,
        ).toArrow()
    else:
        trees = _build_tree(np.zeros((1, len(features))), 0, settings.seed)
    scored = materialize(_with_normality_score(rows, trees, features))
    offset = exact_quantile(scored, [], "normality", settings.contamination).first()[0]
    if offset is None:
        offset = _Forest(trees).typical_normality()
    return ForestModel(trees, features, offset), _apply_score_offset(
        scored, F.lit(offset)
    )


def score_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    ids: Sequence[str],
    features: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Fit and score each group independently, like ``fit_and_score``, in one job. The forests stay on the executors."""
    rows = materialize(rows)
    group_counts = materialize(
        rows.groupBy(*group_cols).agg(F.count("*").alias("row_count"))
    )
    with_counts = lookup_join(rows, group_counts, group_cols)
    num_shards = F.ceil(F.col("row_count") / ROWS_PER_SHARD)
    trees = _build_trees(
        with_counts, [*group_cols, "row_count"], ids, features, settings.seed
    )
    tree_shards = trees.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    row_shards = with_counts.select(
        *rows.columns,
        _point(features).alias("point"),
        F.pmod(F.xxhash64(*ids), num_shards).alias("shard"),
    )

    def score_shard(shard: pa.Table, group_trees: pa.Table) -> pa.Table:
        normality = _Forest(group_trees).normality(
            _to_matrix(shard["point"].combine_chunks())
        )
        return shard.drop_columns(["point", "shard"]).append_column(
            "normality", pa.array(normality)
        )

    cogrouped = row_shards.groupBy(*group_cols, "shard").cogroup(
        tree_shards.groupBy(*group_cols, "shard")
    )
    scored = materialize(
        cogrouped.applyInArrow(score_shard, f"{rows.schema.toDDL()}, normality double")
    )
    offsets = materialize(
        exact_quantile(scored, group_cols, "normality", settings.contamination)
    )
    return _apply_score_offset(
        lookup_join(scored, offsets, group_cols), F.col("quantile")
    ).drop("quantile")


def _point(features: Sequence[str]) -> Column:
    values = (
        F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))
        for name in features
    )
    return F.struct(*values)


def _to_matrix(points: pa.StructArray) -> np.ndarray:
    return np.column_stack([values.to_numpy() for values in points.flatten()])


def _with_normality_score(
    rows: DataFrame, trees: pa.Table, features: Sequence[str]
) -> DataFrame:
    forest = _Forest(trees)

    @F.arrow_udf("double")
    def normality(points: pa.Array) -> pa.Array:
        return pa.array(forest.normality(_to_matrix(points)))

    return rows.withColumn("normality", normality(_point(features)))


def _apply_score_offset(scored: DataFrame, offset: Column) -> DataFrame:
    score = F.col("normality") - offset
    return scored.withColumns({"anomaly_score": score, "anomaly_flag": score < 0}).drop(
        "normality"
    )


def _build_trees(
    rows: DataFrame,
    group_cols: Sequence[str],
    ids: Sequence[str],
    features: Sequence[str],
    seed: int,
) -> DataFrame:
    """Build the trees and return one row per group and tree. ``rows`` must have the group size in ``row_count``.

    Each tree is trained on the rows with the lowest ``draw`` hashes; about twice the sample size is shuffled.
    """
    hashed = rows.withColumns(
        {"row_hash": F.xxhash64(F.lit(seed), *ids), "point": _point(features)}
    )
    oversampled = draw_samples(
        hashed, "row_hash", 2 * SAMPLE_SIZE / F.col("row_count"), NUM_TREES, "tree"
    )
    candidates = oversampled.select(
        *group_cols, "tree", F.xxhash64("row_hash", "tree").alias("draw"), "point"
    )

    def fit_tree(group: pa.Table) -> pa.Table:
        sample = group.sort_by("draw").slice(0, SAMPLE_SIZE)
        tree = _build_tree(
            _to_matrix(sample["point"].combine_chunks()), group["tree"][0].as_py(), seed
        )
        return pa.table(
            [*(group[name][:1] for name in group_cols), *tree.columns],
            [*group_cols, *tree.column_names],
        )

    schema = ", ".join(
        [
            *(
                f"{name} {rows.schema[name].dataType.simpleString()}"
                for name in group_cols
            ),
            TREE_SCHEMA,
        ]
    )
    num_tasks = min(NUM_TREES, rows.sparkSession.sparkContext.defaultParallelism)
    return (
        candidates.repartition(num_tasks, *group_cols, "tree")
        .groupBy(*group_cols, "tree")
        .applyInArrow(fit_tree, schema)
    )


def _build_tree(points: np.ndarray, tree_no: int, seed: int) -> pa.Table:
    """Build a tree level by level, splitting each node at a random threshold of a random non-constant feature."""
    rng = np.random.default_rng([seed, tree_no])
    num_rows, num_features = points.shape
    max_depth = math.ceil(math.log2(max(num_rows, 2)))
    feature = np.zeros(2 << max_depth, np.int64)
    threshold = np.full(2 << max_depth, np.inf)
    node, depths = np.ones(num_rows, np.int64), np.zeros(num_rows)
    for level in range(max_depth):
        nodes = np.arange(1 << level)
        low = np.full((len(nodes), num_features), np.inf)
        high = np.full((len(nodes), num_features), -np.inf)
        np.minimum.at(low, node - len(nodes), points)
        np.maximum.at(high, node - len(nodes), points)
        split_features = np.argmax((high > low) + rng.random(low.shape), axis=1)
        low = low[nodes, split_features]
        high = high[nodes, split_features]
        can_split = high > low
        feature[len(nodes) + nodes] = split_features
        low, high = low[can_split], high[can_split]
        threshold[len(nodes) + nodes[can_split]] = np.minimum(
            rng.uniform(low, high), np.nextafter(high, low)
        )
        depths += np.isfinite(threshold[node])
        node = 2 * node + (points[np.arange(num_rows), feature[node]] > threshold[node])

    lengths = (depths + _average_path_length(np.bincount(node)[node])) / max(
        _average_path_length(num_rows), 1
    )
    visited = np.concatenate([node >> shift for shift in range(max_depth + 1)])
    visit_counts = np.bincount(visited, minlength=len(threshold))
    path = np.bincount(
        visited, np.tile(lengths, max_depth + 1), len(threshold)
    ) / np.maximum(visit_counts, 1)
    return pa.table(
        {
            "tree": pa.array([tree_no], pa.int32()),
            "feature": [feature],
            "cut": [threshold],
            "path": [path],
        }
    )


def _average_path_length(size: np.ndarray | int) -> np.ndarray:
    """Return the average path length of a fully grown tree over ``size`` rows."""
    harmonic = np.log(np.maximum(size - 1, 1)) + np.euler_gamma
    return np.where(size > 2, 2 * harmonic - 2 * (size - 1) / size, size - 1)


class _Forest:
    """A forest's trees concatenated into flat arrays for vectorised traversal."""

    def __init__(self, trees: pa.Table):
        sorted_trees = trees.sort_by("tree")
        self.feature, self.cut, self.path = (
            sorted_trees[name].combine_chunks().flatten().to_numpy()
            for name in ("feature", "cut", "path")
        )
        tree_size = len(self.cut) // len(trees)
        self.starts = np.arange(len(trees)) * tree_size
        self.levels = tree_size.bit_length() - 2

    def typical_normality(self) -> float:
        return float(-np.exp2(-self.path[self.starts + 1].mean()))

    def normality(self, points: np.ndarray) -> np.ndarray:
        """Return the negated isolation score: -1 for a row isolated immediately, near 0 for one hard to isolate."""
        unique_points, inverse = np.unique(points, axis=0, return_inverse=True)
        lengths = [
            self.path[self._walk(batch)[-1]].mean(axis=1)
            for batch in self._steps(unique_points)
        ]
        return -np.exp2(-np.concatenate(lengths))[inverse]

    def contributions(self, points: np.ndarray) -> np.ndarray:
        deltas = np.concatenate([self._moves(batch) for batch in self._steps(points)])
        total_delta = deltas.sum(axis=1, keepdims=True)
        score_change = self.typical_normality() * (np.exp2(-total_delta) - 1)
        return deltas * np.divide(
            score_change,
            total_delta,
            out=np.zeros_like(total_delta),
            where=total_delta != 0,
        )

    def _moves(self, points: np.ndarray) -> np.ndarray:
        paths = np.stack(self._walk(points))
        deltas = np.diff(self.path[paths], axis=0)
        features = self.feature[paths[:-1]]
        return np.column_stack(
            [
                (deltas * (features == f)).sum(axis=0).mean(axis=1)
                for f in range(points.shape[1])
            ]
        )

    def _walk(self, points: np.ndarray) -> list[np.ndarray]:
        """Return, for each level, the node that each row reaches in each tree."""
        paths = [np.tile(self.starts + 1, (len(points), 1))]
        for _ in range(self.levels):
            nodes = paths[-1]
            goes_right = (
                np.take_along_axis(points, self.feature[nodes], axis=1)
                > self.cut[nodes]
            )
            paths.append(2 * nodes - self.starts + goes_right)
        return paths

    @staticmethod
    def _steps(points: np.ndarray) -> list[np.ndarray]:
        return np.array_split(points, len(points) // ROWS_PER_STEP + 1)
