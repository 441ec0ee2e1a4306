"""Extract paragraphs and links from possibly malformed HTML.

Tags are matched in the JVM by single-pass regexes that never backtrack. Only pages with
uncommon entities fall back to a Python UDF, which has the full HTML entity table.
"""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, expr
from pyspark.sql.types import ArrayType, StringType

from reelyard.functions.literals import quoted
from reelyard.functions.python import apply_arrow_udf

# Elements whose start or end tag closes an open paragraph.
BLOCK_ELEMENTS = (
    "p",
    "div",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "ul",
    "ol",
    "li",
    "table",
    "tr",
    "td",
    "th",
    "section",
    "article",
    "header",
    "footer",
    "blockquote",
    "pre",
    "hr",
    "body",
)

_NAME_END = r"(?=[\s/>])"
_QUOTED_VALUE = r"""(?:"[^"]*"|'[^']*')"""
_ATTRIBUTES = rf"(?:[^>=]+|=\s*{_QUOTED_VALUE}?)*+"
_TAG_REST = rf"(?:>|{_ATTRIBUTES}>?)"

# Markup that can follow a "<". Unclosed markup extends to the end of the page.
_COMMENT = r"!--(?:-?>|(?:[^-]+|-(?!->))*+(?:-->)?)"
_RAW_TEXT_ELEMENT = "|".join(
    rf"{element}{_NAME_END}{_TAG_REST}(?:[^<]+|<(?!/{element}{_NAME_END}))*+(?:</{_TAG_REST})?"
    for element in ("script", "style")
)
_MARKUP = rf"(?>/[a-z]{_TAG_REST}|{_RAW_TEXT_ELEMENT}|[a-z]{_TAG_REST}|{_COMMENT}|[!?][^>]*>?)"


def _pattern_until_tags(tag_names: str) -> str:
    """Build a regex that consumes all text and markup up to the next tag matching ``tag_names``."""
    return rf"(?:[^<]+|<(?!{tag_names}{_NAME_END}){_MARKUP}?)*+"


_BLOCK_NAMES = f"/?+(?:{'|'.join(BLOCK_ELEMENTS)})"
_NEXT_PARAGRAPH = quoted(
    rf"(?i)\G{_pattern_until_tags('p')}<p{_ATTRIBUTES}>({_pattern_until_tags(_BLOCK_NAMES)})"
)
_NEXT_ANCHOR = quoted(rf"(?i)\G{_pattern_until_tags('a')}<a({_ATTRIBUTES})>")
_ANY_MARKUP = quoted(f"(?i)<{_MARKUP}")

_OTHER_ATTRIBUTE = (
    rf"(?!href(?![^\s/=]))[^\s/][^\s/=]*(?:\s*=\s*(?:{_QUOTED_VALUE}|\S*))?"
)
_HREF = quoted(
    rf"""(?i)^(?:[\s/]+|{_OTHER_ATTRIBUTE})*+href\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|\S*)"""
)

# Most pages use only these entities. The ampersand is decoded last to avoid double decoding.
_COMMON_ENTITIES = ("&lt;", "&gt;", "&quot;", "&#39;", "&#x27;", "&nbsp;", "&amp;")
_UNCOMMON_ENTITY = quoted(
    f"&(?!{'|'.join(entity[1:] for entity in _COMMON_ENTITIES)})[#A-Za-z]"
)

# Truncate to eight digits: that is already outside the Unicode range, and thousands exceed Python's int parsing limit.
_NUMERIC_ENTITY = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def unescape(text: str) -> str:
    """Decode the HTML character references in ``text`` exactly once."""
    return html.unescape(_NUMERIC_ENTITY.sub(r"&#\1", text) if "&#" in text else text)


def _decode_entities(lists: pa.Array) -> pa.Array:
    texts = lists.values
    has_ampersand = pc.match_substring(texts, "&")
    decoded = pa.array(
        map(unescape, texts.filter(has_ampersand).to_pylist()), texts.type
    )
    return pa.ListArray.from_arrays(
        lists.offsets,
        pc.replace_with_mask(texts, has_ampersand, decoded),
        mask=lists.is_null(),
    )


def _decode_entities_column(page: str, texts: str) -> Column:
    """Decode the HTML character references in ``texts``, an array of strings extracted from ``page``."""
    fallback_input = expr(f"CASE WHEN {page} RLIKE {_UNCOMMON_ENTITY} THEN {texts} END")
    decode_sql = "text"
    for entity in _COMMON_ENTITIES:
        decode_sql = (
            f"replace({decode_sql}, '{entity}', {quoted(html.unescape(entity))})"
        )
    jvm_decoded = expr(
        f"transform({texts}, text -> if(contains(text, '&'), {decode_sql}, text))"
    )
    return coalesce(
        apply_arrow_udf(_decode_entities, ArrayType(StringType()), fallback_input),
        jvm_decoded,
        array(),
    )


def paragraphs(page: str) -> Column:
    """Extract the untrimmed text of each paragraph in document order. A null page yields an empty array.

    A paragraph extends from a ``p`` start tag to the next block tag or the end of the page.
    Content inside comments, scripts and styles is ignored.
    """
    text = f"if(contains(content, '<'), regexp_replace(content, {_ANY_MARKUP}, ''), content)"
    return _decode_entities_column(
        page,
        f"transform(regexp_extract_all({page}, {_NEXT_PARAGRAPH}), content -> {text})",
    )


def links(page: str) -> Column:
    """Extract the ``href`` of each ``a`` element outside comments, scripts and styles, or ``''`` if it has none."""
    return _decode_entities_column(
        page,
        f"transform(regexp_extract_all({page}, {_NEXT_ANCHOR}), a -> regexp_extract(a, {_HREF}))",
    )
