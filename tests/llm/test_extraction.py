"""Tests for main text extraction on synthetic pages and the sample dataset."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelyard.llm.extraction import (
    INITIAL_WEIGHTS,
    find_max_subarray,
    extract_main_text,
    fit_weights,
    sample_self_labelled_pages,
)
from reelyard.llm.page_tokens import tokenize_page
from reelyard.llm.queries import main_texts
from tests.llm.corpus import random_words, with_clashing_columns
from tests.support.frames import to_multiset

RNG = random.Random(5)


def words(count):
    return " ".join(random_words(RNG, count))


TITLE = words(5)
FIRST = words(70)
SECOND = words(50)
NOISE = words(14)
REMARK = words(150)
BODY = f"<h1>{TITLE}</h1>\n<p>{FIRST} <a href='/x?a>b'>li</a><b>nk</b></p><ul><li>one<li>two</ul><p>{SECOND}<p>End."
ARTICLE = f"{TITLE} {FIRST} link one two {SECOND} End."
MENU = "<ul>" + "<li><a href=/>Some page</a></li>" * 6 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{REMARK}</aside></main>",
    "named": f'<div id=cookieBar>{NOISE}</div><div class="post">{BODY}</div><div class="comments"><p>{REMARK}</div>',
    "nameless": f"<div>{MENU}</div><div>{NOISE}</div><div class=c7>{BODY}</div><div>{NOISE}</div>",
    "nameless comments": f"<div class=a1>{BODY}</div><div>{f'<div class=b2><p>{REMARK}</div>' * 3}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{NOISE}</table><center>{NOISE}</center>",
    "comment articles": f"<article>{BODY}<section id=comments><article><p>{REMARK}</article></section></article>",
    "teasers": f"<div>{BODY}</div><div><article><h2>More</h2><p>{NOISE}</article></div>",
    "wrapped in a form": f"<body class=has-sidebar><form><nav>{MENU}</nav><div>{BODY}</div><footer>{NOISE}</form>",
    "interrupted": BODY.replace(
        "<ul>", f"<div class=ad-slot>{NOISE}</div><form>{NOISE}</form>{MENU}<ul>"
    ),
    "own header": f"<ARTICLE><header>{BODY.replace('</h1>', '</h1></header>')}</ARTICLE>{NOISE}",
    "not text": f"<title>{NOISE}</title><script>'<p>{REMARK}'</script><!-- {NOISE} -->{BODY}<p hidden>{NOISE}<style>x",
}


def main_text(markup, weights=INITIAL_WEIGHTS):
    page = tokenize_page(markup)
    return page.text(*find_max_subarray(weights[page.features] * page.counts))


@pytest.fixture(scope="module")
def given_pages(spark, data_root):
    return spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet"))


@pytest.fixture(scope="module")
def learnt_weights(given_pages):
    return fit_weights(sample_self_labelled_pages(given_pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_fitted_weights_generalize_to_unseen_layouts(learnt_weights, layout):
    assert main_text(LAYOUTS[layout], learnt_weights) == ARTICLE


def test_extracts_full_article_from_sample_pages(spark, data_root, given_pages):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in given_pages.collect()
    ]
    assert to_multiset(main_texts(spark, str(data_root / "sf0.01"))) == to_multiset(
        expected
    )


def test_training_on_labelled_pages_corrects_initial_weights(spark):
    def make_labelled_page():
        text = words(RNG.randint(80, 200))
        return (
            f"<div><p>{text}</p></div><div><p>{words(RNG.randint(35, 45))}</p></div>",
            text,
        )

    invalid_rows = [(None, "x"), ("<p>x", None), ("<p>x", "not on the page"), ("", "")]
    labelled = spark.createDataFrame(
        [make_labelled_page() for _ in range(60)] + invalid_rows,
        "html string, main_text string",
    )
    weights = fit_weights(labelled)
    held_out = [make_labelled_page() for _ in range(20)]
    assert not any(main_text(markup) == text for markup, text in held_out)
    assert all(main_text(markup, weights) == text for markup, text in held_out)
    assert (np.sign(weights) == np.sign(INITIAL_WEIGHTS)).all()


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "bare\ttext 1 < 2": "bare text 1 < 2",
        f"<p>&amp;lt; &eacute;&#x1F3AC;&nbsp;&#{'9' * 5000}; a<br>b <i": "&lt; é🎬 \ufffd a b",
        "<div><p>tied one</div><div><p>tied two</div>": "tied one",
        "<div>" * 20_000 + "<p>x y</b>" * 20_000: " ".join(["x y"] * 20_000),
    }
    pages = spark.createDataFrame(
        list(enumerate(cases)) * 2, "page_id int, html string"
    )
    actual = extract_main_text(
        with_clashing_columns(pages, "text", "n_chars"), INITIAL_WEIGHTS
    )
    expected = [
        (page_id, "extra", text, len(text))
        for page_id, text in enumerate(cases.values())
    ]
    assert to_multiset(
        actual.select("page_id", "row", "text", "n_chars")
    ) == to_multiset(expected * 2)


def test_requires_only_html_column(spark):
    assert extract_main_text(
        spark.sql("SELECT '<p>é' AS html"), INITIAL_WEIGHTS
    ).collect() == [("é", 1)]


def test_empty_input_keeps_initial_weights_and_returns_no_rows(given_pages):
    weights = fit_weights(sample_self_labelled_pages(given_pages.limit(0)))
    assert (weights == INITIAL_WEIGHTS).all() and extract_main_text(
        given_pages.limit(0), weights
    ).count() == 0


@settings(max_examples=200)
@given(st.lists(st.integers(-5, 5), max_size=15))
def test_max_subarray_matches_brute_force(scores):
    start, end = find_max_subarray(np.array(scores))
    assert sum(scores[start:end]) == max(
        sum(scores[a:b]) for b in range(len(scores) + 1) for a in range(b + 1)
    )


@settings(max_examples=300)
@given(
    st.lists(
        st.sampled_from(re.findall("<[^>]*>", "".join(LAYOUTS.values())))
        | st.text('<"= ab'),
        max_size=40,
    )
)
def test_arbitrary_markup_yields_whitespace_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())
