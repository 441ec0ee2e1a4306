from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array

from reelyard.functions.markup import links, paragraphs
from tests.support.brute_force import read_page
from tests.support.frames import evaluate_column

# Synthetic malformed and edge-case HTML, mapped to the expected paragraphs.
PAGE_CASES = {
    "<p>One</p>between<p></p><P CLASS=x> Two\n": ["One", "", " Two\n"],
    "<p>a<br>b<b>c<div>outside<p>d</td>outside": ["abc", "d"],
    "<p title='a > b' id=\"<p>\">x <a title=it's>y</a>": ["x y"],
    '<div title="<p>hidden">x</div>': [],
    "<script>'<p>no</p>'</SCRIPT ><style>p > b {}</style><!-- <p>no --><p>a<!-- </p> -->b<script></p></script>c": [
        "abc"
    ],
    "<p>&amp;lt; &lt;b&gt; &#39;&#x27;&nbsp;&Aopf; &unknown; R&D": [
        "&lt; <b> ''\xa0𝔸 &unknown; R&D"
    ],
    "<p>1 < 2 <3 <pre>x</pre><param><picture>y": ["1 < 2 <3 "],
    "<p>a<!-->b<!-- never closed <p>c": ["ab"],
    "<p>cut <b": ["cut "],
    f"<p>&#{'9' * 5000}; &amp; &#{'0' * 5000}65;": ["\ufffd & A"],
    "<p>&amp;lt; &amp;amp; &quot;&#39;&#x27;&gt;&nbsp;& &;": [
        "&lt; &amp; \"''>\xa0& &;"
    ],
    "": [],
    None: [],
}
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<P class='x>y'>",
    "<div>",
    "</LI>",
    "<hr/>",
    "<b>",
    "</i>",
    "<br>",
    "<pre>",
    "<param>",
    " ",
    "\n",
    "text",
    "é🎬",
    "1 < 2",
    ">",
    '"',
    "&amp;",
    "&#65;",
    "<!-- <p><a href=no> -->",
    "<script>a<p>b</script>",
    "<!DOCTYPE x>",
    "<style></p></style>",
    '<a href="/a&amp;b#c">',
    "<A title='href=no >' HREF = '/d'>",
    "<a data-href=no href=/e/f>",
    "<a>",
]


def test_extracts_paragraphs_from_malformed_html(spark):
    assert (
        dict(zip(PAGE_CASES, evaluate_column(spark, paragraphs("value"), PAGE_CASES)))
        == PAGE_CASES
    )


@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=5, max_size=25).map("".join),
        min_size=30,
    )
)
def test_paragraphs_and_links_match_reference_parser(spark, pages):
    actual = evaluate_column(spark, array(paragraphs("value"), links("value")), pages)
    assert actual == [
        [parser.paragraphs, parser.links] for parser in map(read_page, pages)
    ]


def test_parses_very_long_page_without_truncation(spark):
    page = "<i>x</i>" * 100_000 + "<p>" + "<b a=1>y</b><!-- - -->" * 100_000 + "<p>last"
    assert evaluate_column(spark, paragraphs("value"), [page]) == [
        ["y" * 100_000, "last"]
    ]
