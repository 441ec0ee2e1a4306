import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm.passages import remove_repeated_passages
from reelyard.llm.ragged import RaggedArray, sizes_to_offsets, find_true_runs
from reelyard.llm.windows import (
    PassageMatchConfig,
    SourceText,
    build_compact_windows,
    join_intervals,
    count_nearby_repeats,
    select_probe_positions,
)
from reelyard.llm.words import mix64
from tests.llm.corpus import (
    apply_random_edits,
    random_words,
    plain_words,
    with_clashing_columns,
)

RNG = random.Random(2)


def make_unique_words(count):
    return [f"{word}{RNG.randrange(10**6)}" for word in random_words(RNG, count)]


PASSAGE = make_unique_words(120)
JUST_ENOUGH = make_unique_words(50)
TOO_SHORT = make_unique_words(49)
LONG = make_unique_words(40_000)
OWN = make_unique_words(60)
NEAR_DUPLICATE = [*PASSAGE[:40], "changed", *PASSAGE[41:85], "changed", *PASSAGE[86:]]
REPEATED_PARTS = [make_unique_words(17) for _ in range(3)]
CONCATENATED_PARTS = sum(REPEATED_PARTS, [])
NEAR_DUPLICATE_PARTS = [make_unique_words(50) for _ in range(20)]
TEXTS = {
    0: [
        *make_unique_words(30),
        *PASSAGE,
        *make_unique_words(7),
        *JUST_ENOUGH,
        *make_unique_words(3),
        *TOO_SHORT,
    ],
    1: [*make_unique_words(11), *PASSAGE, *make_unique_words(5)],
    2: [word.encode().upper().decode() for word in PASSAGE],
    3: [*JUST_ENOUGH, *make_unique_words(60), *TOO_SHORT],
    4: [*make_unique_words(20), *NEAR_DUPLICATE, *make_unique_words(20)],
    5: [*OWN, *OWN],
    6: LONG,
    7: [*make_unique_words(3), *LONG[-70:]],
    8: ["again"] * 5000,
    9: ["again"] * 80,
    # Each part of the duplicated passage first occurs in a different document, none of which contains all of it.
    **{
        10 + i: [*make_unique_words(20), *part, *make_unique_words(20)]
        for i, part in enumerate(REPEATED_PARTS * 5)
    },
    30: [*make_unique_words(4), *CONCATENATED_PARTS],
    31: [*CONCATENATED_PARTS, *make_unique_words(4)],
    # Most of each duplicated passage first occurs in one document, which is selected as the source but only partly covers it.
    **{
        100 + i: [*words[: 40 + i % 10], *make_unique_words(10)]
        for i, words in enumerate(NEAR_DUPLICATE_PARTS)
    },
    **{200 + i: words for i, words in enumerate(NEAR_DUPLICATE_PARTS)},
    **{300 + i: words for i, words in enumerate(NEAR_DUPLICATE_PARTS)},
    **{1000 + i: [*make_unique_words(2), *JUST_ENOUGH] for i in range(200)},
}
EDGE_CASE_ROWS = [
    (50, None),
    (51, ""),
    (52, " \n"),
    (None, " ".join(PASSAGE)),
    (5, " ".join(TEXTS[5])),
    (1, "same id"),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        (doc_id, " ".join(words)) for doc_id, words in TEXTS.items()
    ] + EDGE_CASE_ROWS
    documents_df = spark.createDataFrame(rows, "doc_id int, text string").coalesce(3)
    return remove_repeated_passages(
        with_clashing_columns(documents_df, "spans", "n_removed_words")
    ).collect()


def get_removed_spans(cleaned_rows, doc_id):
    return [
        tuple(span)
        for row in cleaned_rows
        if row.doc_id == doc_id
        for span in row.removed_spans
    ]


def test_removes_later_duplicates_at_exact_word_offsets(cleaned):
    assert [get_removed_spans(cleaned, doc_id) for doc_id in range(4)] == [
        [],
        [(11, 131, 0)],
        [(0, 120, 0)],
        [(0, 50, 0)],
    ]
    assert [get_removed_spans(cleaned, doc_id) for doc_id in range(5, 10)] == [
        [],
        [],
        [(3, 73, 6)],
        [],
        [(0, 80, 8)],
    ]


def test_removes_near_duplicate_without_exact_fifty_word_match(cleaned):
    assert get_removed_spans(cleaned, 4) == [(20, 140, 0)]


def test_removes_all_exact_duplicates_without_false_positives(cleaned):
    seen_hashes = set()
    for doc_id, words in TEXTS.items():
        lowercase_words = plain_words(" ".join(words), fold_case=True)
        ngram_hashes = [
            hash(tuple(lowercase_words[start : start + 50]))
            for start in range(len(words) - 49)
        ]
        expected = {
            start + offset
            for start, ngram_hash in enumerate(ngram_hashes)
            if ngram_hash in seen_hashes
            for offset in range(50)
        }
        removed = {
            pos
            for start, end, _ in get_removed_spans(cleaned, doc_id)
            for pos in range(start, end)
        }
        assert removed == expected or doc_id == 4
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        assert (doc_id, remaining_text, len(removed)) in (
            (row.doc_id, row.text, row.n_removed_words) for row in cleaned
        )
        seen_hashes.update(ngram_hashes)


def get_removed_word_positions(spark, texts):
    documents_df = spark.createDataFrame(
        enumerate(map(" ".join, texts)), "doc_id int, text string"
    ).coalesce(3)
    rows = remove_repeated_passages(documents_df).collect()
    return {
        (row.doc_id, pos)
        for row in rows
        for start, end, _ in row.removed_spans
        for pos in range(start, end)
    }


def brute_force_repeated_positions(texts):
    """Return (doc_id, position) for words in near-duplicate passages by comparing each span with all spans of earlier documents."""
    seen_spans, repeated_positions = set(), set()
    for doc_id, words in texts:
        shingles, covered = list(zip(*(words[shift:] for shift in range(5)))), np.zeros(
            len(words), bool
        )
        spans = [
            frozenset(shingles[start : start + 46])
            for start in range(len(shingles) - 45)
        ]
        for start, span in enumerate(spans):
            for other in (
                other
                for other in seen_spans
                if len(span & other) / len(span | other) >= 0.8
            ):
                shared_positions = [
                    pos for pos in range(start, start + 46) if shingles[pos] in other
                ]
                covered[shared_positions[0] : shared_positions[-1] + 5] = True
        seen_spans.update(spans)
        repeated_positions |= {
            (doc_id, pos)
            for low, high in find_true_runs(covered)
            if high - low >= 50
            for pos in range(low, high)
        }
    return repeated_positions


def test_near_duplicate_removal_matches_brute_force(spark):
    # The passages and their edits are synthetic.
    rng, texts, expected = random.Random(5), [], set()
    originals = [
        [f"w{rng.randrange(10**9)}" for _ in range(size)]
        for size in [60] * 20 + [90] * 6 + [50]
    ]
    clusters = [
        [[*words[:20], "x", *words[21:]], words, [*words[:40], "y", *words[41:]]]
        for words in originals[:20]
    ]
    clusters += [
        [apply_random_edits(rng, words, rng.randrange(4)) for _ in range(10)]
        for words in originals[20:-1]
    ]
    # Only the last of many candidate sources meets the similarity threshold.
    hot_passage = originals[-1]
    false_candidates = [
        [*hot_passage[:12], f"x{i}", *hot_passage[13:]] for i in range(100)
    ]
    for cluster in [
        *clusters,
        [*false_candidates, hot_passage, [*hot_passage[:35], "y", *hot_passage[36:]]],
    ]:
        expected |= brute_force_repeated_positions(enumerate(cluster, len(texts)))
        texts += cluster
    removed = get_removed_word_positions(spark, texts)
    assert len(removed & expected) >= 0.98 * len(expected)
    assert removed <= expected and (len(texts) - 1, 35) in removed


def test_checks_candidate_sources_until_exhausted(spark):
    # Synthetic data: each half of the passage occurs in 100 candidate sources, and only the last candidate contains both.
    words = [f"w{i}" for i in range(50)]
    partial_matches = [
        [*words[:pos], f"x{i}", *words[pos + 1 :]]
        for i in range(100)
        for pos in (10, 38)
    ]
    removed = get_removed_word_positions(
        spark, [*partial_matches, words, [*words[:24], "y", *words[25:]]]
    )
    assert {(201, pos) for pos in range(50)} <= removed


def test_preserves_edge_case_rows_and_extra_columns(cleaned):
    assert len(cleaned) == len(TEXTS) + len(EDGE_CASE_ROWS)
    assert set(EDGE_CASE_ROWS) <= {(row.doc_id, row.text) for row in cleaned}
    assert {
        row[name] for row in cleaned for name in ("row", "version", "spans", "odd.name")
    } == {"extra"}


def test_empty_input_returns_no_rows(spark):
    assert (
        remove_repeated_passages(
            spark.createDataFrame([], "doc_id bigint, text string").coalesce(1)
        ).count()
        == 0
    )


@settings(max_examples=200)
@given(
    st.lists(st.lists(st.integers(1, 12), max_size=30), min_size=1, max_size=4),
    st.integers(2, 8),
)
def test_each_span_maps_to_one_compact_window_with_its_min_hash(texts, span_length):
    hashes = RaggedArray(
        mix64(np.array(sum(texts, []), np.uint64)),
        sizes_to_offsets(list(map(len, texts))),
    )
    actual = [
        (start, hashes.values[min_pos])
        for min_pos, first, last in zip(*build_compact_windows(hashes, span_length))
        for start in range(first, last + 1)
    ]
    starts = [
        start
        for low, high in pairwise(hashes.offsets)
        for start in range(low, high - span_length + 1)
    ]
    assert sorted(actual) == [
        (start, hashes.values[start : start + span_length].min()) for start in starts
    ]


def test_assigns_spans_to_source_with_enough_matching_hashes():
    windows = np.array(
        [
            (0, 0, 9, 1),
            (0, 10, 30, 2),
            (1, 5, 20, 1),
            (1, 25, 40, 9),
            (2, 15, 27, 3),
            (2, 28, 40, 9),
        ]
    )
    intervals = join_intervals(
        windows, doc_id=9, passages=PassageMatchConfig(hashes=3, min_hashes=2)
    )
    assert intervals.tolist() == [[1, 5, 9], [1, 15, 20], [2, 25, 27]]


def test_match_requires_shared_tokens_to_be_close_in_source():
    passage, filler = np.split(mix64(np.arange(1, 1000, dtype=np.uint64)), [46])
    split_source = SourceText(
        np.concatenate([passage[:23], filler, passage[23:]]), PassageMatchConfig()
    )
    contiguous_source = SourceText(
        np.concatenate([filler, passage[:41], filler]), PassageMatchConfig()
    )
    assert (split_source.verify(passage)[1], contiguous_source.verify(passage)[1]) == (
        [],
        [(0, 40)],
    )


def test_probes_skip_frequent_tokens_when_match_requires_rare_token():
    tokens = mix64(np.arange(1, 47, dtype=np.uint64))
    doc_freqs = np.full(46, 10**6)
    doc_freqs[20:26] = 2
    positions = select_probe_positions(
        tokens, doc_freqs, np.zeros(46, int), np.ones(50, bool), PassageMatchConfig()
    )
    assert positions.tolist() == list(range(20, 26))


def test_repeated_token_counts_once_per_excerpt():
    assert count_nearby_repeats(np.array([7, 7, 7, 8, 9, 10, 11]), 3).tolist() == [
        2,
        -1,
        -1,
        2,
        1,
        0,
        0,
    ]
