"""Exact top-k maximum inner product search, using one ball tree per vector shard.

Each query searches one shard first, then a growing number of shards per round. Its current kth score is passed to the
next round as a threshold, which allows pruning from the root node and filters out lower scores before the shuffle.
See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012).
"""

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from authsift.llm.arrays import ragged_indices
from authsift.llm.tables import stored

SHARD_ROWS = 16_384
LEAF_ROWS = 128
QUERY_BLOCK = 1024
WAVE_GROWTH = 8


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Quantize each ``embedding`` component to ``floor(scale * x)``, returning ``vec_id`` and an integer ``vector``.

    Rows with a null id, a null embedding, or a null or non-finite component are dropped. Rows are deduplicated by id,
    keeping the lexicographically largest vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid_rows = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return valid_rows.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def top_k(
    queries: DataFrame, vectors: DataFrame, k: int = 20, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantize``. Ties are broken by the smaller id, and self-matches are
    excluded. Shorter vectors are zero-padded. Scores are exact within the int64 range and clipped beyond it.
    Other columns are ignored. The result is empty if either input is empty.
    """
    spark = vectors.sparkSession
    n_shards = max(
        -(-vectors.count() // shard_rows), spark.sparkContext.defaultParallelism
    )
    shard_id = F.pmod(F.hash("vec_id"), n_shards)
    sharded_vectors = vectors.select(
        shard_id.alias("shard"), F.lit(False).alias("is_query"), "vec_id", "vector"
    )
    queries = queries.select("vec_id", "vector")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    top_hits = spark.createDataFrame(
        [], "query_id bigint, vec_id bigint, score bigint, rank int"
    ).limit(0)
    searched = 0
    while searched < n_shards:
        shard_offsets = F.sequence(
            F.lit(searched),
            F.lit((searched := min(n_shards, 1 + WAVE_GROWTH * searched)) - 1),
        )
        min_scores = top_hits.filter(F.col("rank") == k).selectExpr(
            "query_id as vec_id", "score as floor"
        )
        probes = queries.join(min_scores, "vec_id", "left").withColumn(
            "step", F.explode(shard_offsets)
        )
        probes = probes.withColumns(
            {
                "shard": F.pmod(shard_id + F.col("step"), n_shards),
                "is_query": F.lit(True),
            }
        )
        combined = sharded_vectors.unionByName(
            probes.drop("step"), allowMissingColumns=True
        )
        partitioned = combined.repartitionById(
            n_shards, F.col("shard")
        ).sortWithinPartitions("is_query")
        hits = partitioned.mapInArrow(
            partial(_search_shard, k), "query_id bigint, vec_id bigint, score bigint"
        )
        ranked = (
            top_hits.drop("rank")
            .union(hits)
            .withColumn("rank", F.row_number().over(rank_window))
        )
        top_hits = stored(ranked.filter(F.col("rank") <= k), "top-k")
    return top_hits.select("query_id", "rank", "vec_id", "score")


@dataclass(frozen=True)
class Ball:
    """A ball tree node with ``members`` within ``radius`` of ``centre``. Internal nodes have two ``children``."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]

    @classmethod
    def around(
        cls, points: np.ndarray, members: np.ndarray, leaf_rows: int = LEAF_ROWS
    ) -> "Ball":
        node_points = points[members]
        centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - centre, axis=1)
        children = ()
        if len(members) > leaf_rows:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            halves = np.array_split(
                members[np.argsort(node_points @ (pivot_a - pivot_b))], 2
            )
            children = tuple(cls.around(points, half, leaf_rows) for half in halves)
        return cls(members, centre, distances.max(), children)

    def upper_bounds(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any member, allowing for rounding error."""
        return queries @ self.centre + norms * (
            self.radius + 1e-9 * (self.radius + np.linalg.norm(self.centre))
        )


class Shard:
    """Integer vectors sorted by id and indexed by a ball tree."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids)
        self.ids = ids[order]
        self.vectors = vectors[order]
        self.root = Ball.around(self.vectors.astype(float), np.arange(len(ids)))
        self.scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query id, vector id and score of each query's top ``k`` hits that meet its minimum score.

        Nodes are visited by descending upper bound. A query prunes any node whose bound cannot reach its kth score.
        """
        size = len(self.ids)
        float_queries = queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        # Pack each hit into one number: score * shard size, plus a tie-breaker that ranks smaller ids higher. Doubles
        # represent this exactly unless the components are very large, in which case we fall back to Python integers.
        score_bound = norms.max() * (
            np.linalg.norm(self.root.centre) + self.root.radius
        )
        dtype = float if (score_bound + 1) * size < 2**52 else object
        queries = queries.astype(dtype)
        top_hits = np.full((len(ids), k), -np.inf, dtype)
        thresholds = min_scores.astype(float)
        counter = count()

        heap = [
            (
                0.0,
                next(counter),
                self.root,
                np.arange(len(ids)),
                np.full(len(ids), np.inf),
            )
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            if not len(active := active[_clip_to_int64(bounds) >= thresholds[active]]):
                continue
            for child in node.children:
                bounds = child.upper_bounds(float_queries[active], norms[active])
                heapq.heappush(
                    heap, (-bounds.max(), next(counter), child, active, bounds)
                )
            if not node.children:
                scores = _clip_to_int64(
                    queries[active] @ self.vectors[node.members].astype(dtype).T
                )
                hits = scores * size + (size - 1 - node.members)
                hits[ids[active, None] == self.ids[node.members]] = -np.inf
                top_hits[active] = np.partition(
                    np.hstack((top_hits[active], hits)), -k, axis=1
                )[:, -k:]
                thresholds[active] = np.maximum(
                    thresholds[active], top_hits[active, 0].astype(float) / size - 1
                )
                self.scored += scores.size

        query, slot = np.nonzero(top_hits > -np.inf)
        scores = top_hits[query, slot] // size
        member = size - 1 - (top_hits[query, slot] % size).astype(np.int64)
        meets_minimum = scores.astype(np.int64) >= min_scores[query]
        return (
            ids[query[meets_minimum]],
            self.ids[member[meets_minimum]],
            scores[meets_minimum].astype(np.int64),
        )


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -(2**63), 2**63 - 1)


def _search_shard(
    k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build the shard's ball tree and stream queries through it in blocks. Vector rows must precede query rows."""
    vector_batches, shard = [], None
    for batch in batches:
        queries = batch[batch["is_query"].false_count :]
        if len(queries) < len(batch):
            vector_batches.append(batch[: len(batch) - len(queries)])
        for start in range(0, len(queries) if vector_batches else 0, QUERY_BLOCK):
            if shard is None:
                rows = pa.concat_batches(vector_batches)
                width = pc.max(pc.list_value_length(rows["vector"])).as_py()
                shard = Shard(
                    rows["vec_id"].to_numpy(), _to_matrix(rows["vector"], width)
                )
            block = queries[start : start + QUERY_BLOCK]
            min_scores = block["floor"].fill_null(-(2**63)).to_numpy()
            hits = shard.search(
                block["vec_id"].to_numpy(),
                _to_matrix(block["vector"], width),
                min_scores,
                k,
            )
            yield pa.record_batch(list(hits), ["query_id", "vec_id", "score"])


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    row, column = ragged_indices(pc.list_value_length(vectors).to_numpy())
    matrix = np.zeros((len(vectors), width), np.int64)
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = vectors.flatten().to_numpy()[in_bounds]
    return matrix
