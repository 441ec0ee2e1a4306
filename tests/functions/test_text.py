import string
from urllib.parse import quote

from hypothesis import given
from hypothesis import strategies as st

from reelyard.functions.text import (
    article_url,
    escaped_article_url,
    normalize_alphanumeric,
    clean_text,
    trigrams,
    words,
)
from tests.support.frames import evaluate_column


def test_article_url_replaces_only_spaces(spark):
    urls = evaluate_column(
        spark, article_url("value", "https://site.example"), [" Who? Me\xa0é", None]
    )
    assert urls == ["https://site.example/wiki/_Who?_Me\xa0é", None]


@given(st.lists(st.text(), min_size=20))
def test_escaped_article_url_is_percent_encoded(spark, titles):
    titles = [*titles, string.printable, "%2C%7E"]
    expected = [
        "/wiki/" + quote(title.replace(" ", "_"), safe=":,()!/") for title in titles
    ]
    assert evaluate_column(spark, escaped_article_url("value", ""), titles) == expected


def test_normalization_keeps_letters_and_decimal_digits(spark):
    titles = ["L'Été: 2½ Straße!", "Тень_夜 🎬", "Cafe\u0301", "..."]
    assert evaluate_column(spark, normalize_alphanumeric("value"), titles) == [
        "lété2straße",
        "тень夜",
        "cafe",
        "",
    ]


def test_trigrams_are_built_from_code_points(spark):
    assert evaluate_column(spark, trigrams("value"), ["aaaab", "𝔸𝔹cd", "ab"]) == [
        ["aaa", "aab"],
        ["𝔸𝔹c", "𝔹cd"],
        [],
    ]


def test_tokenizes_into_lowercase_words(spark):
    assert evaluate_column(spark, words("value"), ["It's Été, 1999.", None]) == [
        ["it", "s", "été", "1999"],
        [],
    ]


def test_clean_text_strips_numeric_citations_and_normalizes_whitespace(spark):
    assert evaluate_column(
        spark, clean_text("value"), [" A [12]\xa0\nfilm.[a]\t", "[1] ", None]
    ) == ["A film.[a]", None, None]
