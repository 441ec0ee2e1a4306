import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm import near_duplicates
from reelyard.llm.collisions import (
    InvertedIndex,
    MinHashConfig,
    compute_minhash_signatures,
)
from reelyard.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelyard.llm.queries import near_duplicate_components
from reelyard.llm.words import hash_shingles
from tests.llm.corpus import (
    apply_random_edits,
    random_words,
    plain_words,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import brute_force
from tests.support.frames import to_multiset

TEXT_SCHEMA = "doc_id bigint, text string"


def brute_force_clusters(rows, shingle_size):
    def shingle_set(text):
        words = plain_words(text, fold_case=True)
        return {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    doc_shingles = [(doc_id, shingle_set(text)) for doc_id, text in rows]
    valid_docs = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if doc_id is not None and shingles
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(valid_docs, 2)
        if 100 * len(x & y) >= 80 * len(x | y)
    ]
    components = {
        doc_id: doc_id for doc_id, _ in rows
    } | brute_force.find_connected_components(edges)
    return [
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in doc_shingles
    ]


def make_edge_case_rows():
    rng = random.Random(9)
    base = random_words(rng, 150)
    chain = [random_words(rng, 200)]
    long_text = random_words(rng, 20_000)
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    numbers = [str(i) for i in range(103)]
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 7)) for _ in range(150)]
        + [base[:140]] * 30
        + chain
    )
    # Add pairs that are near-duplicates of each other but too far from the cluster center to match it.
    for _ in range(12):
        outlier = apply_random_edits(rng, base, 6)
        texts += [outlier, apply_random_edits(rng, outlier, 2)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        numbers,
        numbers[:83],
        numbers[21:],
        ["a", "b"],
        ["A", "b"],
        ["a"],
    ]
    texts += [
        ["É"],
        ["é"],
        ["x"] * 4,
        ["x"] * 900,
        *(random_words(rng, 60) for _ in range(30)),
    ]
    rng.shuffle(texts)
    rows = [(3 * i - 100, " ".join(words)) for i, words in enumerate(texts)]
    return [
        *rows,
        (5000, None),
        (5001, None),
        (5002, ""),
        (5003, " \n"),
        (None, rows[0][1]),
        rows[1],
        (5002, "a\tb"),
    ]


def test_groups_match_brute_force_when_large_buckets_are_split(spark, cluster_like):
    rows = make_edge_case_rows()
    documents = with_clashing_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(2), "n_shingles", "component"
    )
    actual = find_near_duplicate_groups(
        documents, MinHashConfig(shingle_words=4), shingles_per_task=20_000
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(rows, 4))


def test_shared_boilerplate_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    template = random_words(rng, 170)
    texts = [template + [f"own{i}-{j}" for j in range(30)] for i in range(300)]
    texts += [[*text[:-1], "changed"] for text in texts[:5]]
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]

    second_pass_ids = set()
    original_second_pass = near_duplicates._second_meetings

    def spy_second_pass(members, load):
        second_pass_ids.update(row.doc_id for row in members.collect())
        return original_second_pass(members, load)

    monkeypatch.setattr(near_duplicates, "_second_meetings", spy_second_pass)
    actual = find_near_duplicate_groups(
        spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(2), shingles_per_task=20_000
    )
    assert to_multiset(actual) == to_multiset(brute_force_clusters(rows, 5))
    assert second_pass_ids and second_pass_ids <= {*range(5), *range(300, 305)}


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_edge_case_rows()
    documents = with_clashing_columns(
        spark.createDataFrame(rows, TEXT_SCHEMA).coalesce(2), "component"
    )
    deduplicated = drop_near_duplicates(documents)
    expected = {
        (doc_id,) for doc_id, *_, is_kept in brute_force_clusters(rows, 5) if is_kept
    }
    assert deduplicated.columns == documents.columns and to_multiset(
        deduplicated.select("doc_id")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_groups(
            spark.createDataFrame([], TEXT_SCHEMA).coalesce(1)
        ).count()
        == 0
    )


def test_matches_reference_sql_on_sample_documents(spark, data_root):
    documents = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    actual = near_duplicate_components(spark, str(data_root / "sf0.01"))
    assert to_multiset(actual) == to_multiset(
        run_reference_sql("near_duplicate_components", documents=documents)
    )


@settings(max_examples=50)
@given(st.integers(0, 1000), st.integers(1, 80))
def test_prefix_and_skip_merging_match_full_scan(seed, min_collisions):
    signatures = np.random.default_rng(seed).geometric(0.7, (30, 80))
    index = InvertedIndex(signatures)
    for doc_index in range(1, 30):
        expected = np.flatnonzero(
            (signatures[:doc_index] == signatures[doc_index]).sum(axis=1)
            >= min_collisions
        )
        assert (
            sorted(index.colliding(doc_index, np.ones(doc_index, bool), min_collisions))
            == expected.tolist()
        )


def test_collision_counts_at_jaccard_threshold_match_binomial_model():
    texts = [
        " ".join(f"{pair}-{word}" for word in range(size))
        for pair in range(2000)
        for size in (40, 50)
    ]
    signatures = compute_minhash_signatures(hash_shingles(pa.array(texts), 1), 128)
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collisions.mean(), collisions.var()) == pytest.approx(
        (128 * 0.8, 128 * 0.8 * 0.2), rel=0.1
    )
    assert collisions.min() > MinHashConfig().min_collisions() > 64
