import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm.kd_tree import HIGHEST, LOWEST, KdTree, inner_products
from reelyard.llm.queries import nearest_vectors
from reelyard.llm.search import VectorIndex, quantize
from tests.llm.corpus import run_reference_sql, with_clashing_columns
from tests.support.frames import to_multiset

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def search_all(points, num_queries, k, leaf_size, floor=LOWEST):
    tree = KdTree.build(np.arange(len(points)), points, leaf_size)
    return tree.search(
        np.arange(num_queries), points[:num_queries], np.full(num_queries, floor), k
    )


@settings(max_examples=150)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=50),
    st.integers(1, 6),
    st.integers(1, 8),
)
def test_kd_tree_search_matches_brute_force(rows, k, leaf_size):
    points = np.array(rows)
    scores, ids, _ = search_all(points, len(points), k, leaf_size)
    for query_id, point in enumerate(points):
        expected = sorted(
            (-int(point @ other), vec_id)
            for vec_id, other in enumerate(points)
            if vec_id != query_id
        )[:k]
        assert [
            (-score, vec_id)
            for score, vec_id in zip(scores[query_id], ids[query_id])
            if score > LOWEST
        ] == expected


def test_pruning_skips_most_inner_products_in_low_dimensions():
    points = np.random.default_rng(4).integers(-1000, 1000, (20_000, 3))
    scores, _, products_without_floor = search_all(points, 1, k=5, leaf_size=16)
    *_, products_with_floor = search_all(
        points, 1, k=5, leaf_size=16, floor=scores[0, 0]
    )
    assert products_with_floor <= products_without_floor < 20_000 / 50
    assert search_all(points, 200, k=5, leaf_size=16)[2] < 200 * 20_000 / 20


def test_large_inner_products_are_exact_or_saturate():
    left = np.array([[2**31 + 1], [2**62]])
    right = np.array([[2**31 - 1]])
    assert inner_products(left, right).ravel().tolist() == [2**62 - 1, HIGHEST]


def test_sharded_search_handles_ties_and_malformed_vectors(spark, cluster_like):
    rng = random.Random(4)
    rows = [
        (vec_id, [rng.randint(-3, 3) / 7 for _ in range(4)])
        for vec_id in range(-100, 500)
    ]
    rows += [(vec_id, [0.5] * 4) for vec_id in range(500, 800)]
    malformed_vectors = [
        None,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf] * 4,
        [],
        [9.0],
        [0.1] * 9,
    ]
    rows += [(1000 + 50 * i, vector) for i, vector in enumerate(malformed_vectors)]
    rows += [(None, [9.0] * 4), rows[101], rows[100]]
    embeddings_df = spark.createDataFrame(rows, EMBEDDINGS_SCHEMA)
    vectors_df = with_clashing_columns(
        quantize(embeddings_df, 256), "shard", "floor", "score"
    )
    index = VectorIndex.build(vectors_df, shard_size=200, leaf_size=8)
    actual_df = index.search(vectors_df.where("vec_id % 50 = 0"), k=5, block_size=8)
    assert index.shards == 5 and to_multiset(actual_df) == to_multiset(
        run_reference_sql("nearest_vectors", embeddings=embeddings_df)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_search_with_fewer_than_k_vectors(spark, count):
    vectors_df = spark.range(count, numPartitions=1).selectExpr(
        "id AS vec_id", "array(id) AS vector"
    )
    assert VectorIndex.build(vectors_df).search(vectors_df, k=5).count() == count * (
        count - 1
    )


def test_nearest_vectors_match_reference_sql_on_sample_data(spark, data_root):
    embeddings_df = spark.read.parquet(str(data_root / "sf0.01" / "embeddings.parquet"))
    actual_df = nearest_vectors(spark, str(data_root / "sf0.01"))
    assert to_multiset(actual_df) == to_multiset(
        run_reference_sql("nearest_vectors", embeddings=embeddings_df)
    )
