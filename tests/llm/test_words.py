import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm.ragged import RaggedArray
from reelyard.llm.words import TokenizedTexts, rebatch_by_text_size, hash_shingles
from tests.llm.corpus import plain_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aAbÉé\0 \t\n\x0b\xa0🎬", max_size=60), min_size=1, max_size=8
)


def hashes_match_values_one_to_one(hashes, values):
    return (
        len(set(hashes))
        == len(set(values))
        == len(set(zip(hashes, values, strict=True)))
    )


@settings(max_examples=200)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = TokenizedTexts.of(pa.array(["skipped", *texts])[1:]).hashes()
    words = list(map(plain_words, texts))
    assert hashes.sizes.tolist() == list(map(len, words))
    assert hashes_match_values_one_to_one(hashes.values, sum(words, []))


@settings(max_examples=200)
@given(TEXTS_STRATEGY, st.integers(1, 5))
def test_shingles_respect_text_boundaries_and_case_fold_only_ascii(texts, width):
    expected = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in (plain_words(text, fold_case=True) for text in texts)
    ]
    actual = hash_shingles(pa.array(texts, pa.string()), width)
    assert hashes_match_values_one_to_one(actual.values, sum(expected, []))
    assert actual.distinct().sizes.tolist() == [
        len(set(shingles)) for shingles in expected
    ]


def test_hash_depends_on_every_byte_of_long_word():
    words = [
        "x" * pos + "y" + "x" * (100_000 - pos) for pos in (0, 8, 9, 50_000, 100_000)
    ]
    assert len(set(TokenizedTexts.of(pa.array(words)).hashes().values)) == 5


def test_rebatch_splits_and_merges_by_size_without_losing_rows():
    texts = ["x" * size for size in (10, 5000, 0, 400, 400, 400, 3)] + [None]
    batches = list(
        rebatch_by_text_size(
            [pa.record_batch({"text": chunk}) for chunk in (texts[:4], texts[4:])], 1000
        )
    )
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:2],
        texts[2:6],
        texts[6:],
    ]


def test_empty_lists_reduce_to_zero():
    assert RaggedArray(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).reduce(
        np.add
    ).tolist() == [0, 3, 0, 3, 0]
