"""Tests that shortcut edges speed up the search for time-respecting paths without changing its results."""

import random
from itertools import groupby
from math import inf
from operator import itemgetter

import pytest

from authsift.operators import graphs

CONTACTS = "a string, b string, at long"
SEEDS = "node string, since long"


def reference_reachability(contacts, seeds) -> dict:
    arrival_times = dict(seeds)
    for time, group in groupby(sorted(contacts, key=itemgetter(2)), itemgetter(2)):
        simultaneous_contacts = list(group)
        for a, b, _ in simultaneous_contacts * len(simultaneous_contacts):
            if min(arrival_times.get(a, inf), arrival_times.get(b, inf)) <= time:
                arrival_times |= {
                    node: min(time, arrival_times.get(node, inf)) for node in (a, b)
                }
    return arrival_times


def search(spark, contacts, seeds, block_size) -> dict:
    input_dfs = spark.createDataFrame(contacts, CONTACTS), spark.createDataFrame(
        list(seeds.items()), SEEDS
    )
    return dict(graphs.earliest_arrival_times(*input_dfs, block_size).collect())


def test_chain_across_hundreds_of_blocks_converges_in_few_passes(spark, monkeypatch):
    chain = [(f"c{i}", f"c{i + 1}", 10 * i + 5) for i in range(300)]
    leaf_contacts = [(f"desk{i}", f"c{i}", 10 * i - 12) for i in range(300)]
    # The last 50 chain nodes are unreachable because the contact linking them occurs too early.
    contacts = [*chain[:250], ("c250", "c251", 0), *chain[251:], *leaf_contacts]
    doubling_calls = []
    original_doubled = graphs._doubled
    monkeypatch.setattr(
        graphs,
        "_doubled",
        lambda shortcuts: doubling_calls.append(1) or original_doubled(shortcuts),
    )
    assert search(spark, contacts, {"c0": 0}, block_size=2) == reference_reachability(
        contacts, {"c0": 0}
    )
    assert 0 < len(doubling_calls) <= 9


@pytest.mark.parametrize("seed", [1, 2])
def test_shortcut_search_matches_reference(spark, either_route, monkeypatch, seed):
    monkeypatch.setattr(graphs, "PLAIN_PASSES", 0)
    rng = random.Random(seed)
    nodes = ["hub"] * 30 + [f"n{i}" for i in range(150)]
    contacts = [
        (rng.choice(nodes), rng.choice(nodes), rng.randrange(40)) for _ in range(220)
    ]
    seeds = {"n0": 3, "n1": 30, "hub": 20, "alone": 1}
    assert search(
        spark, contacts + contacts[:20], seeds, block_size=5
    ) == reference_reachability(contacts, seeds)


@pytest.mark.parametrize(
    ("contacts", "seeds"), [([], {}), ([], {"a": 1}), ([("a", "b", 1)], {})]
)
def test_returns_only_seeds_when_contacts_or_seeds_are_empty(
    spark, monkeypatch, contacts, seeds
):
    monkeypatch.setattr(graphs, "PLAIN_PASSES", 0)
    assert search(spark, contacts, seeds, block_size=5) == seeds
