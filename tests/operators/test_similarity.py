import random
import string
from collections import defaultdict
from itertools import product

from pyspark.sql.functions import split

from reelyard.functions.text import trigrams
from reelyard.operators.similarity import similarity_join, split_hot_buckets
from tests.support import brute_force


def test_splitting_hot_buckets_preserves_all_pairs(spark, cluster_like):
    rng = random.Random(0)
    left_texts, right_texts = (
        {
            "untitledproject" + "".join(rng.choices("abcde", k=rng.randint(2, 7)))
            for _ in range(200)
        }
        | {"ab", "abc"}
        for _ in range(2)
    )
    dfs = [
        spark.createDataFrame(zip([*texts, None]), "text string")
        for texts in (left_texts, right_texts)
    ]
    split_pairs, unsplit_pairs = (
        {
            (a, b): similarity
            for a, b, similarity in similarity_join(
                *dfs, trigrams, 0.75, max_bucket_size
            ).collect()
        }
        for max_bucket_size in (5, 10**6)
    )
    true_pairs = brute_force.find_similar_pairs(left_texts, right_texts, 0.75)
    assert split_pairs == unsplit_pairs
    assert split_pairs.items() <= true_pairs.items() and ("abc", "abc") in split_pairs
    assert len(split_pairs) >= 0.97 * len(true_pairs) > 500


def test_oversized_sub_buckets_are_split_again(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)]
    texts = {
        side: {frozenset(rng.sample(words, 4)) for _ in range(1500)}
        for side in ("left", "right")
    }
    texts["right"] |= {
        text | {words[0]} for text in sorted(texts["left"], key=sorted)[::30]
    }
    rows = [
        (side, " ".join(sorted(text)), len(text), 0, 0)
        for side, side_texts in texts.items()
        for text in side_texts
    ]
    hot_bucket_df = spark.createDataFrame(
        rows, "side string, text string, size int, bitmap bigint, bucket bigint"
    )

    buckets = defaultdict(lambda: {"left": [], "right": []})
    for row in split_hot_buckets(
        hot_bucket_df, lambda column: split(column, " "), 0.75, crowded_above=50
    ).collect():
        buckets[row.bucket][row.side].append(frozenset(row.text.split()))
    candidate_pairs = {
        pair
        for bucket in buckets.values()
        for pair in product(bucket["left"], bucket["right"])
    }
    similar_pairs = {
        (a, b)
        for a, b in product(texts["left"], texts["right"])
        if len(a & b) >= 0.75 * len(a | b)
    }
    assert len(similar_pairs) >= 50 and similar_pairs <= candidate_pairs
    assert (
        max(len(bucket["left"]) + len(bucket["right"]) for bucket in buckets.values())
        <= 50
    )
