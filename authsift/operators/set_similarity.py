"""Exact Jaccard self-join by prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008).

With each set's items sorted by ascending frequency, two similar sets must share an item in their prefixes.
Only the prefixes are joined, so an item common to all sets generates no candidates. Identical sets are
deduplicated, no set is ever collected into one row, and every fan-out join is split into tiles.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authsift.operators.running import running_totals
from authsift.operators.skew import Slices, lookup_join
from authsift.session import materialize, shuffle_partitions

ROWS_PER_TILE = 1_000


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int = 1
) -> DataFrame:
    """Find all owner pairs in (``owner``, ``item``) rows whose sets meet ``min_size`` and ``min_similarity``.

    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the Jaccard ``similarity``.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("The similarity must be above 0 and at most 1.")
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    members = materialize(members.distinct())
    fingerprint = F.concat_ws(
        ":", *(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in range(2))
    )
    owners = members.groupBy("owner").agg(
        fingerprint.alias("set"), F.count("*").alias("size")
    )
    owners = materialize(owners.filter(F.col("size") >= min_size))
    sets = materialize(
        owners.groupBy("set", "size").agg(
            F.min("owner").alias("owner"), F.count("*").alias("owners")
        )
    )

    items = _rank_shared_items(lookup_join(members, sets, ["owner"]).drop("owner"))
    similar = _count_shared_items(
        _find_candidate_pairs(items, threshold), items
    ).filter(_meets_threshold(F.col("shared"), threshold, _union_size()))
    identical = sets.filter(F.col("owners") > 1).select(
        *(
            F.col(name).alias(f"{side}_{name}")
            for side in ("small", "large")
            for name in ("set", "size", "owners")
        ),
        F.col("size").alias("shared"),
    )
    return _expand_to_owner_pairs(
        similar.unionByName(identical),
        lookup_join(owners, sets.select("set", "owners"), ["set"]),
    )


def _rank_shared_items(items: DataFrame) -> DataFrame:
    """Return items found in multiple sets, with their ``frequency`` and inclusive suffix length (``left``) per set."""
    frequencies = materialize(
        items.groupBy("item").agg(F.count("*").alias("frequency"))
    )
    items = lookup_join(items, frequencies, ["item"]).withColumn(
        "item_hash", F.xxhash64("item")
    )
    items = materialize(items.filter(F.col("frequency") > 1))
    slices = Slices.of(items, ["set"], ["frequency", "item_hash"])
    return materialize(
        running_totals(
            items, slices, then_by=["item"], backwards=True, left=(F.sum, F.lit(1))
        )
    )


def _find_candidate_pairs(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Find set pairs that share a prefix item and have enough items remaining (``left``) to meet the threshold."""
    overlap = threshold / (1 + threshold)
    small = _alias_join_side(
        items.filter(_meets_threshold(F.col("left"), 2 * overlap, F.col("size"))),
        "small",
        "item",
        "frequency",
    )
    large = _alias_join_side(
        items.filter(_meets_threshold(F.col("left"), threshold, F.col("size"))),
        "large",
        "item",
        "frequency",
    )
    return (
        _tiled_join(small, large, "item", "frequency", F.col("small_set"))
        .filter(
            F.struct("small_size", "small_set") < F.struct("large_size", "large_set")
        )
        .filter(
            _meets_threshold(
                F.least("small_left", "large_left"),
                overlap,
                F.col("small_size") + F.col("large_size"),
            )
        )
        .drop("item", "frequency", "small_left", "large_left")
        .distinct()
    )


def _count_shared_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    small_items = items.select(
        F.col("set").alias("small_set"), F.col("size").alias("small_size"), "item"
    )
    large_items = items.select(F.col("set").alias("large_set"), "item")
    candidate_items = _tiled_join(
        small_items, candidates, "small_set", "small_size", F.col("item")
    )
    shared_items = candidate_items.join(large_items, ["large_set", "item"], "left_semi")
    return shared_items.groupBy(*candidates.columns).agg(F.count("*").alias("shared"))


def _expand_to_owner_pairs(set_pairs: DataFrame, owners: DataFrame) -> DataFrame:
    pairs = set_pairs
    for side in ("small", "large"):
        side_owners = owners.select(
            *(
                F.col(name).alias(f"{side}_{name}")
                for name in ("set", "owners", "owner")
            )
        )
        pairs = _tiled_join(
            side_owners, pairs, f"{side}_set", f"{side}_owners", F.col(f"{side}_owner")
        )
    is_canonical_pair = (F.col("small_set") != F.col("large_set")) | (
        F.col("small_owner") < F.col("large_owner")
    )
    return pairs.filter(is_canonical_pair).select(
        F.least("small_owner", "large_owner").alias("owner_a"),
        F.greatest("small_owner", "large_owner").alias("owner_b"),
        "shared",
        (F.col("shared") / _union_size()).alias("similarity"),
    )


def _tiled_join(
    df: DataFrame, repeated: DataFrame, key: str, group_size: str, tile_by: Column
) -> DataFrame:
    """Join on ``key``, hashing ``df`` into tiles and replicating ``repeated`` to each. Both need ``group_size``."""
    num_tiles = F.ceil(F.col(group_size) / ROWS_PER_TILE)
    join_keys = [key, group_size, "tile"]
    tiled = df.withColumn("tile", F.pmod(F.xxhash64(tile_by), num_tiles))
    # Pin the partition count: the input is small relative to the output, so AQE must not coalesce it.
    tiled = tiled.repartition(shuffle_partitions(df.sparkSession), *join_keys)
    return tiled.join(
        repeated.withColumn("tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))),
        join_keys,
    ).drop("tile")


def _alias_join_side(items: DataFrame, side: str, *join_keys: str) -> DataFrame:
    return items.select(
        *join_keys,
        *(
            F.col(name).alias(f"{side}_{name}")
            for name in ("set", "size", "owners", "left")
        ),
    )


def _union_size() -> Column:
    return F.col("small_size") + F.col("large_size") - F.col("shared")


def _meets_threshold(part: Column, threshold: Fraction, total: Column) -> Column:
    return part * threshold.denominator >= total * threshold.numerator
