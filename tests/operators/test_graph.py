import random
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from reelyard.operators.graph import connected_components, resolve_chains, page_rank
from reelyard.operators.pairs import explode_pairs
from tests.support import brute_force
from tests.support.frames import to_multiset


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = {node: node + 1 for node in range(130)}
    cycles = {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2}
    fan_in = dict.fromkeys(range(1000, 1100), 128)
    actual_df = resolve_chains(
        spark.createDataFrame((chain | cycles | fan_in).items(), "node int, next int")
    )
    expected = [(node, 130, 130 - node) for node in chain] + [
        (node, None, None) for node in cycles
    ]
    assert to_multiset(actual_df) == to_multiset(
        expected + [(node, 130, 3) for node in fan_in]
    )


@pytest.mark.parametrize("edges_per_task", [50, 1000])
def test_connected_components_across_partitions(spark, cluster_like, edges_per_task):
    rng = random.Random(0)
    path = list(pairwise(rng.sample(range(-100, 100), 200)))
    star = [(2**62, leaf) for leaf in range(1000, 1200)]
    random_edges = [
        (rng.randint(5000, 5300), rng.randint(5000, 5300)) for _ in range(140)
    ]
    edges = [*path, *star, *random_edges, (777, 777)]
    actual_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    )
    assert to_multiset(actual_df) == to_multiset(
        brute_force.find_connected_components(edges).items()
    )


@pytest.mark.parametrize("teams_per_shard", [5, 1000])
def test_page_rank_with_hub_and_overlapping_teams(spark, cluster_like, teams_per_shard):
    edges = [([0, leaf], leaf % 3 + 1) for leaf in range(1, 25)] + [
        ([1, 2], 5),
        ([30, 31], 1),
    ]
    hyperedges = [(list(range(10, 28)), 2), ([0, 1, 2, 26], 3), ([0, 1, 2, 26], 1)]
    teams = [
        *edges,
        *hyperedges,
        *(([node], 4) for node in range(35)),
        ([], 1),
        (None, 1),
    ]
    weights = np.zeros((35, 35))
    for members, weight in teams:
        for a, b in permutations(members or [], 2):
            weights[a, b] += weight
    degrees = (weights > 0).sum(axis=1)
    weights[degrees == 0] = 1
    scores = np.full(35, 1 / 35)
    for _ in range(6):
        scores = 0.15 / 35 + 0.85 * (scores / weights.sum(axis=1)) @ weights

    teams_df = spark.createDataFrame(teams, "members array<bigint>, weight bigint")
    actual = sorted(
        page_rank(teams_df, iterations=6, teams_per_shard=teams_per_shard).collect()
    )
    assert [row.partners for row in actual] == list(degrees)
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-12)


def test_explode_pairs_returns_all_combinations(spark):
    rows = [("a", [1, 2, 5, 9]), ("b", [2, 5]), ("c", [7]), ("d", [])]
    actual_df = explode_pairs(
        spark.createDataFrame(rows, "name string, ids array<int>"), "ids"
    )
    assert to_multiset(actual_df) == to_multiset(
        (name, *pair) for name, ids in rows for pair in combinations(ids, 2)
    )
