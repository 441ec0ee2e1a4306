"""Column functions for titles and free text: URL building, normalization and tokenization."""

from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelyard.functions.literals import quoted

# The encyclopedia's base URL and article path, and the prefix of each title in its dump.
SITE = "https://encyclopedia.example"
ARTICLE_PATH = "/wiki/"
DUMP_TITLE_PREFIX = "Encyclopedia: "

# Punctuation that the site leaves unescaped although form encoding escapes it.
_UNESCAPED_PUNCTUATION = "~:,()!/"


def article_url(name: str, site: str = SITE) -> Column:
    """Build the article URL for ``name``, replacing spaces with ``_`` and escaping nothing."""
    return expr(f"{quoted(site + ARTICLE_PATH)} || replace({name}, ' ', '_')")


def needs_escaping(name: str) -> Column:
    """Return whether the unescaped and percent-encoded URLs for ``name`` differ."""
    return expr(f"{name} RLIKE '[^ A-Za-z0-9_.{_UNESCAPED_PUNCTUATION}-]'")


def escaped_article_url(name: str, site: str = SITE) -> Column:
    """Like :func:`article_url`, but percent-encode everything except ASCII letters, digits and ``_-.~:,()!/``."""
    path = f"replace(url_encode(replace({name}, ' ', '_')), '*', '{quote('*')}')"
    for char in _UNESCAPED_PUNCTUATION:
        path = f"replace({path}, '%{ord(char):02X}', '{char}')"
    return expr(f"{quoted(site + ARTICLE_PATH)} || {path}")


def strip_prefix(text: str, prefix: str) -> Column:
    """Remove one leading ``prefix`` from the text, if present."""
    return expr(
        f"if(startswith({text}, {quoted(prefix)}), substr({text}, {len(prefix) + 1}), {text})"
    )


def normalize_alphanumeric(text: str) -> Column:
    """Lowercase the text and keep only letters and decimal digits."""
    return expr(rf"regexp_replace(lower({text}), r'[^\p{{L}}\p{{Nd}}]+', '')")


def trigrams(text: str) -> Column:
    """Return the distinct character trigrams, measured in code points."""
    return expr(f"array_distinct(regexp_extract_all({text}, '(?s)(?=(...)).'))")


def words(text: str) -> Column:
    """Split the text into lowercase alphanumeric tokens, in order. Null yields an empty array."""
    return expr(
        rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{M}}\p{{Nd}}]+', 0)"
    )


def clean_text(text: str) -> Column:
    """Remove footnote markers such as ``[1]``, collapse whitespace and trim. An empty result becomes null."""
    return expr(
        rf"nullif(trim(regexp_replace(regexp_replace({text}, r'\[\d+\]', ''), r'[ \t\r\n\xa0]+', ' ')), '')"
    )
