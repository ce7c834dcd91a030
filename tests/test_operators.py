"""Tests for the generic operators against brute-force references, on the small- and large-input code paths."""

import operator
import random
from bisect import bisect_right
from datetime import timedelta
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from authsift.operators import set_similarity
from authsift.operators.bursts import (
    DROP_SPARSE_ROWS,
    BurstSetting,
    count_bursts,
    expand_copies,
    find_bursts,
)
from authsift.operators.cells import dense_rows
from authsift.operators.expanding import flat_map_rows
from authsift.operators.graphs import connected_components, earliest_arrival_times
from authsift.operators.kmeans import cluster
from authsift.operators.prefix_scan import FAN_IN, prefix_scan
from authsift.operators.prefixes import build_disjoint_ranges, join_first_prefix_match
from authsift.operators.ranking import exact_quantile, number_rows
from authsift.operators.sampling import draw_samples
from authsift.operators.skew import Slices, salted_join
from authsift.session import configured
from tests import brute_force
from tests.helpers import assert_same_rows, records
from tests.made_up import at


@pytest.fixture(scope="module")
def times_by_key():
    """Event times per key, at rates near the thresholds under test so that runs are often interrupted."""
    rng = random.Random(7)
    gap_choices = [
        [0],
        [0, 0, 0, 0, 0, 0, 11],
        [1],
        [1, 2, 3, 4],
        [0, 5, 10],
        [0, 0, 10],
        [2, 3, 50],
    ]
    sizes = [1, 4, 5, 9, 60, 400]
    return {
        key: [at(int(second)) for second in np.cumsum(rng.choices(gaps, k=size))]
        for key, (gaps, size) in enumerate(product(gap_choices, sizes))
    }


def make_timeline_df(spark, times_by_key):
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    return spark.createDataFrame(rows, "key int, event_time timestamp")


@pytest.mark.parametrize(
    ("threshold", "seconds"), [(1, 10), (2, 0), (3, 10), (5, 10), (7, 15)]
)
def test_bursts_and_unconsumed_events_match_brute_force(
    spark, either_route, times_by_key, threshold, seconds
):
    result_df = find_bursts(
        make_timeline_df(spark, times_by_key),
        ["key"],
        BurstSetting(threshold, seconds * 10**6),
        with_unspent=True,
    )
    window = timedelta(seconds=seconds)
    expected_bursts = []
    expected_unconsumed = []
    for key, times in times_by_key.items():
        key_bursts = brute_force.bursts(times, threshold, window)
        expected_bursts += [
            {"key": key, "first_seen": first, "last_seen": last}
            for first, last in key_bursts
        ]
        tail_indices = range(max(0, len(times) - threshold + 1), len(times))
        expected_unconsumed += [
            {"key": key, "event_time": times[i]}
            for i in tail_indices
            if brute_force.bursts(times[:i], threshold, window) == key_bursts
        ]
    assert_same_rows(expand_copies(result_df.filter("copies > 0")), expected_bursts)
    assert_same_rows(
        result_df.filter("copies = 0").selectExpr("key", "last_seen AS event_time"),
        expected_unconsumed,
    )


def test_count_bursts_with_multiple_settings(spark, either_route, times_by_key):
    grid = list(product([1, 2, 4, 6], [0, 10]))
    settings = [BurstSetting(threshold, seconds * 10**6) for threshold, seconds in grid]
    expected = [
        {"key": key, "setting_no": setting_no, "bursts": len(key_bursts)}
        for (key, times), (setting_no, (threshold, seconds)) in product(
            times_by_key.items(), enumerate(grid)
        )
        if (
            key_bursts := brute_force.bursts(
                times, threshold, timedelta(seconds=seconds)
            )
        )
    ]
    assert_same_rows(
        count_bursts(make_timeline_df(spark, times_by_key), ["key"], settings), expected
    )


@pytest.mark.parametrize(("threshold", "seconds"), [(2, 0), (5, 10)])
def test_dropping_sparse_rows_preserves_bursts(spark, times_by_key, threshold, seconds):
    """Some keys span the Unix epoch, where the time bucket index changes sign."""
    df = make_timeline_df(spark, times_by_key)
    shifted_time = F.timestamp_seconds(
        F.unix_seconds("event_time") - int(at(95).timestamp())
    )
    df = df.union(df.select(-1 - F.col("key"), shifted_time)).withColumn(
        "tag", F.unix_seconds("event_time") % 7
    )
    setting = BurstSetting(threshold, seconds * 10**6)

    def collect_results() -> list:
        burst_dfs = [
            find_bursts(df, ["key"], setting, ["tag"], with_unspent=enabled)
            for enabled in (False, True)
        ]
        return list(
            map(
                records,
                [
                    *burst_dfs,
                    count_bursts(df, ["key"], [setting, BurstSetting(9, 30 * 10**6)]),
                ],
            )
        )

    baseline = collect_results()
    with configured(spark, {DROP_SPARSE_ROWS: "true"}):
        for actual, expected in zip(collect_results(), baseline):
            assert_same_rows(actual, expected)


def test_dense_rows_keeps_only_dense_adjacent_buckets(spark, either_route):
    times = {
        "across a border": [(9, 1), (10, 1), (19, 1)],
        "at once": [(50, 3)],
        "spread": [(9, 1), (15, 1), (20, 1)],
    }
    rows = [
        (key, *row) for key, key_rows in times.items() for row in [*key_rows, (99, 2)]
    ]
    dense_df = dense_rows(
        spark.createDataFrame(rows, "key string, at long, events long"),
        ["key"],
        3,
        F.lit(10),
    )
    assert sorted(dense_df.collect()) == [
        (key, *row) for key in ("across a border", "at once") for row in times[key]
    ]


def test_duplicate_events_are_aggregated_into_counts(spark):
    duplicates_df = spark.range(123_456).select(
        F.lit(1).alias("key"), F.lit(at(0)).alias("event_time")
    )
    bursts_df = find_bursts(duplicates_df, ["key"], BurstSetting(5, 1))
    assert bursts_df.count() <= 2
    assert expand_copies(bursts_df).count() == 123_456 // 5


def test_hot_key_within_one_second_is_sliced_evenly(spark):
    id_col = F.col("id")
    df = spark.range(900_000).select(
        F.when(id_col % 3 == 0, 0).otherwise(id_col % 999).alias("key"),
        id_col.alias("at"),
    )
    sizes = (
        Slices.of(df, ["key"], ["at"])
        .assign(df)
        .groupBy("key", "slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in sizes) < 900_000 / 16
    assert all((row.slice > 0) == (row.key == 0) for row in sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000, numPartitions=32).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    )
    with configured(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"},
    ):
        sizes = (
            salted_join(skewed_df, spark.range(300_000), ["id"])
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in sizes) == 300_000
    assert max(row["count"] for row in sizes) < 60_000


@pytest.mark.parametrize("fraction", [0.0, 0.05, 0.95, 1.0])
def test_exact_quantile(spark, either_route, fraction):
    rng = random.Random(1)
    groups = [
        [3.5],
        [2.0] * 50,
        [rng.gauss(0, 9) for _ in range(501)],
        [float(rng.randrange(9)) for _ in range(300)],
    ]
    df = spark.createDataFrame(
        [(key, x) for key, values in enumerate(groups) for x in [*values, None]],
        "key int, x double",
    )
    expected = [
        {"key": key, "quantile": float(np.quantile(values, fraction))}
        for key, values in enumerate(groups)
    ]
    assert_same_rows(exact_quantile(df, ["key"], "x", fraction), expected)
    assert exact_quantile(df, [], "x", fraction).first()[0] == pytest.approx(
        np.quantile(sum(groups, []), fraction)
    )


def test_rows_are_numbered_across_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_df = number_rows(spark.range(1000), [F.desc("id")])
        assert numbered_df.rdd.getNumPartitions() > 1
        assert sorted(numbered_df.collect()) == [(i, 1000 - i) for i in range(1000)]


def test_first_prefix_takes_precedence_and_empty_prefix_matches_all(
    spark, either_route
):
    prefixes_df = spark.createDataFrame(
        [(3, "ab"), (1, "abc"), (4, "abd"), (9, ""), (5, "ab")],
        "list_pos long, prefix string",
    )
    expected = {"abcd": 1, "abd": 3, "ab": 3, "a": 9, "": 9}
    texts_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(
            join_first_prefix_match(texts_df, "text", prefixes_df)
            .select("text", "entry.list_pos")
            .collect()
        )
        == expected
    )


def test_disjoint_ranges_map_each_text_to_first_matching_prefix():
    rng = random.Random(5)
    texts = [
        bytes(text)
        for length in range(5)
        for text in product(b"\x00\x01\xfe\xff", repeat=length)
    ]
    for _ in range(300):
        prefixes = rng.choices(texts[:85], k=rng.randrange(25))
        ranges = build_disjoint_ranges(prefixes, range(len(prefixes)))
        starts = list(ranges)
        prefix_indices = list(ranges.values())
        assert starts == sorted(starts)
        for text in texts:
            expected = next(
                (
                    index
                    for index, prefix in enumerate(prefixes)
                    if text.startswith(prefix)
                ),
                None,
            )
            assert prefix_indices[bisect_right(starts, text) - 1] == expected


@pytest.mark.parametrize("size", [0, 1, 400])
def test_prefix_join_matches_linear_search(spark, either_route, size):
    rng = random.Random(size)
    alphabet = "1.é\U0010ffff"
    prefixes = [
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(size)
    ]
    texts = {
        "".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(2000)
    } | set(prefixes)
    expected = {
        text: next(
            (i for i, prefix in enumerate(prefixes) if text.startswith(prefix)), None
        )
        for text in texts
    }
    texts_df = spark.createDataFrame(
        [(text,) for text in [*texts, None]], "text string"
    )
    joined_df = join_first_prefix_match(
        texts_df,
        "text",
        spark.createDataFrame(
            list(enumerate(prefixes)), "list_pos long, prefix string"
        ),
    )
    assert dict(joined_df.select("text", "entry.list_pos").collect()) == expected | {
        None: None
    }


@pytest.mark.parametrize("fan_in", ["3", "256"])
def test_prefix_scan_preserves_order_at_any_tree_depth(spark, fan_in):
    rng = random.Random(6)
    positions_by_key = {
        key: sorted(rng.sample(range(-20, 60), size))
        for key, size in enumerate([1, 2, 30, 80])
    }
    rows = [
        (key, position, f"{position} ")
        for key, positions in positions_by_key.items()
        for position in positions
    ]
    expected = [
        (
            key,
            position,
            text,
            prefix := "".join(f"{n} " for n in positions_by_key[key] if n < position),
            prefix + text,
        )
        for key, position, text in rows
    ]
    df = spark.createDataFrame(rows[::-1], "key int, place int, summary string")
    with configured(spark, {FAN_IN: fan_in}):
        assert (
            sorted(prefix_scan(df, ["key"], "place", operator.add, "").collect())
            == expected
        )
        assert (
            prefix_scan(df.limit(0), ["key"], "place", operator.add, "").collect() == []
        )


def test_flat_map_rows_preserves_source_columns_across_batches(spark):
    def expand_row(row_id: int) -> list[tuple]:
        return [(str(row_id) * 1_000_000,)] * row_id

    expanded_df = flat_map_rows(
        spark.range(7, numPartitions=1), expand_row, ["id"], "text string"
    )
    expected = [(row_id, str(row_id)) for row_id in range(7) for _ in range(row_id)]
    assert expanded_df.selectExpr("id", "right(text, 1)").collect() == expected


@pytest.mark.parametrize("chance", [0.002, 0.3])
def test_skip_sampling_draws_each_sample_independently(spark, chance):
    num_rows, num_samples = 30_000, 50
    df = spark.range(num_rows).withColumn("lot", F.xxhash64("id"))
    sampled = draw_samples(df, "lot", F.lit(chance), num_samples, "sample").toArrow()
    membership = np.zeros((num_rows, num_samples))
    np.add.at(membership, (sampled["id"].to_numpy(), sampled["sample"].to_numpy()), 1)
    assert membership.max() == 1
    assert np.abs(membership.sum(axis=0) - num_rows * chance).max() < 4 * np.sqrt(
        num_rows * chance
    )
    assert membership.sum(axis=1).var() == pytest.approx(
        num_samples * chance * (1 - chance), rel=0.05
    )
    assert np.abs(np.corrcoef(membership.T) - np.eye(num_samples)).max() < 0.07
    repartitioned = draw_samples(
        df.repartition(5), "lot", F.lit(chance), num_samples, "sample"
    ).toArrow()
    assert (
        repartitioned.sort_by(
            [("id", "ascending"), ("sample", "ascending")]
        ).to_pydict()
        == sampled.to_pydict()
    )


def test_skip_sampling_does_not_iterate_over_every_sample(spark):
    df = spark.range(1000).withColumn("lot", F.xxhash64("id"))
    assert draw_samples(
        df, "lot", F.lit(1e-9), 2 * 10**9, "sample"
    ).count() == pytest.approx(2000, rel=0.1)
    assert draw_samples(df, "lot", F.lit(7.0), 3, "sample").count() == 3000
    assert draw_samples(df, "lot", F.lit(0.0), 3, "sample").count() == 0


def test_connected_components_of_chain_star_and_isolated_pairs_across_blocks(
    spark, either_route
):
    chain = [f"chain {i}" for i in random.Random(2).sample(range(300), 300)]
    edges = [*zip(chain, chain[1:]), *(("hub 0", f"hub {i}") for i in range(200))]
    edges += [(f"island{i} a", f"island{i} b") for i in range(30)]
    actual = records(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), block_size=40
        )
    )
    assert sorted(row["node"] for row in actual) == sorted(
        {node for edge in edges for node in edge}
    )
    assert all(row["node"].split()[0] == row["component"].split()[0] for row in actual)
    assert len({row["component"] for row in actual}) == 32


@pytest.mark.parametrize(("block_size", "chain"), [(25, 3), (10_000, 500)])
def test_earliest_arrival_times_follow_time_respecting_paths(spark, block_size, chain):
    rng = random.Random(3)
    contacts = [
        (f"n{rng.randrange(60)}", f"n{rng.randrange(60)}", rng.randrange(12))
        for _ in range(110)
    ]
    contacts += [(f"c{i}", f"c{i + 1}", 5) for i in range(chain)]
    arrival_times = {"n0": 2, "n1": 9, "c0": 5, "alone": 1}
    seeds_df = spark.createDataFrame(
        list(arrival_times.items()), "node string, since long"
    )
    result_df = earliest_arrival_times(
        spark.createDataFrame(contacts, "a string, b string, at long"),
        seeds_df,
        block_size,
    )
    for a, b, time in contacts * 110:
        if min(arrival_times.get(a, 99), arrival_times.get(b, 99)) <= time:
            arrival_times |= {
                node: min(time, arrival_times.get(node, 99)) for node in (a, b)
            }
    assert dict(result_df.collect()) == arrival_times


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_find_similar_sets_returns_all_similar_pairs(spark, monkeypatch, threshold):
    monkeypatch.setattr(set_similarity, "ROWS_PER_TILE", 4)
    rng = random.Random(4)
    sets = [
        set(rng.sample(range(18), rng.randint(2, 16))) | {100 + rng.randrange(150)}
        for _ in range(120)
    ]
    sets += [set(range(500, 510))] * 9 + [set(range(500, 507))] * 6
    members_df = spark.createDataFrame(
        [(owner, item) for owner, items in enumerate(sets) for item in items],
        "owner int, item int",
    )
    expected = [
        {
            "owner_a": a,
            "owner_b": b,
            "shared": len(x & y),
            "similarity": len(x & y) / len(x | y),
        }
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= threshold
    ]
    assert_same_rows(
        set_similarity.find_similar_sets(members_df, threshold, min_size=5), expected
    )


def test_kmeans_recovers_known_clusters_regardless_of_partitioning(spark):
    sizes = [5000, 2000, 300, 9]
    centroids = [(0, 0), (9, 0), (0, 9), (60, 60)]
    points = np.repeat(centroids, sizes, axis=0) + np.random.default_rng(5).uniform(
        -1, 1, (sum(sizes), 2)
    )
    points_df = spark.createDataFrame(
        [(name, *point) for name, point in enumerate(points.tolist())],
        "name int, x double, y double",
    )
    actual, repartitioned = (
        sorted(cluster(df, "name", [F.col("x"), F.col("y")], 4).collect())
        for df in (points_df, points_df.repartition(3))
    )
    assert actual == repartitioned
    assert [row.cluster_no for row in actual] == np.repeat(range(4), sizes).tolist()


def test_kmeans_with_fewer_points_than_clusters(spark):
    points_df = spark.createDataFrame(
        [("c", 1.0), ("b", 2.0), ("a", 3.0), ("d", 1.0)], "name string, x double"
    )
    actual = cluster(points_df, "name", [F.col("x")], 5).drop("x").collect()
    assert sorted(actual) == [
        ("a", 1, 0.0),
        ("b", 2, 0.0),
        ("c", 0, 0.0),
        ("d", 0, 0.0),
    ]
