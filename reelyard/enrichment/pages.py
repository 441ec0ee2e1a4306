"""Extract abstracts from the page fetch log.

Only the latest fetch of each URL is used. A movie's abstract is the first paragraph of that
page that contains its title. Pages are parsed to text on the map side, so raw HTML is
never shuffled by key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.literals import quoted
from reelyard.functions.markup import paragraphs
from reelyard.functions.text import ARTICLE_PATH, SITE, article_url
from reelyard.operators.joins import lookup_join, prefilter_by_keys
from reelyard.operators.ranking import latest
from reelyard.operators.sizing import ensure_parallelism

# The phrase that marks a disambiguation page.
DISAMBIGUATION_MARKER = quoted("may refer to:")

FETCH_ORDER = ("fetched_at", "fetch_id")

# Ignore the body of error responses.
BODY_EXPR = "CASE WHEN status < 400 THEN html END"

# A URL is valid if the fetch succeeded and the abstract, if any, is not a disambiguation notice.
_URL_VALID_EXPR = f"(status < 400) IS TRUE AND contains(abstract, {DISAMBIGUATION_MARKER}) IS NOT TRUE"


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL."""
    return latest(fetches, ["url"], FETCH_ORDER)


def get_latest_pages(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each URL, with its HTML parsed into ``paragraphs``."""
    return get_latest_fetches(_parse_paragraphs(fetches))


def explode_paragraphs(fetches: DataFrame) -> DataFrame:
    """Deduplicate successful fetches and return one row per paragraph, numbered in document order."""
    pages = (
        ensure_parallelism(fetches.where("status < 400"))
        .select("fetch_id", paragraphs("html").alias("texts"))
        .distinct()
    )
    exploded = pages.selectExpr(
        "fetch_id", "posexplode(texts) AS (position, paragraph_text)"
    )
    return exploded.selectExpr(
        "fetch_id", "position + 1 AS paragraph_no", "paragraph_text"
    )


def enrich_from_pages(
    movies: DataFrame, fetches: DataFrame, site: str = SITE
) -> DataFrame:
    """Enrich the materialized ``movies`` with their plain URL, its validity flag and their abstract."""
    with_url = movies.select(
        "movie_id", "title", article_url("title", site).alias("url")
    )
    joined = lookup_join(
        with_url,
        _get_title_mentions(prefilter_by_keys(fetches, with_url, ["url"]), site),
        ["url"],
    )
    return _add_abstract_and_validity(joined).select(
        "movie_id", "title", "url", "url_valid", "abstract"
    )


def enrich_titles(
    titles: DataFrame, fetches: DataFrame, site: str = SITE, how: str = "left"
) -> DataFrame:
    """Add the plain ``url``, its latest fetch, ``abstract`` and ``url_valid`` to each ``title``.

    Expects one row per title. With ``how="inner"``, titles that were never fetched are dropped.
    """
    with_url = titles.withColumn("url", article_url("title", site))
    return _add_abstract_and_validity(
        with_url.join(_get_title_mentions(fetches, site), "url", how)
    )


def look_up_pages(candidate_urls: DataFrame, fetches: DataFrame) -> DataFrame:
    """Like :func:`enrich_titles`, for each distinct ``title`` and arbitrary ``url`` in a materialized DataFrame."""
    pairs = candidate_urls.select("title", "url").where("url IS NOT NULL").distinct()
    joined = pairs.join(
        get_latest_pages(prefilter_by_keys(fetches, candidate_urls, ["url"])),
        "url",
        "left",
    )
    with_abstract = joined.withColumn(
        "abstract", expr(_first_mention_sql("paragraphs", "title"))
    ).drop("paragraphs")
    return with_abstract.withColumn("url_valid", expr(_URL_VALID_EXPR))


def _parse_paragraphs(fetches: DataFrame) -> DataFrame:
    return ensure_parallelism(fetches).select(
        "url", *FETCH_ORDER, "status", paragraphs(BODY_EXPR).alias("paragraphs")
    )


def _first_mention_sql(texts: str, title: str) -> str:
    return f"get(filter({texts}, text -> contains(text, {title})), 0)"


def _get_title_mentions(fetches: DataFrame, site: str) -> DataFrame:
    """Return the latest fetch for each URL, keeping only paragraphs that could be the abstract for that plain URL.

    The title can be inferred from the URL, except that each underscore may be a space or a literal underscore.
    ``abstract`` covers the common case where all are spaces. Any other title can only match a paragraph in
    ``underscored``.
    """
    inferred_title_sql = (
        f"replace(substr(url, {len(site + ARTICLE_PATH) + 1}), '_', ' ')"
    )
    mentions = _parse_paragraphs(fetches).selectExpr(
        "* EXCEPT (paragraphs)",
        f"{_first_mention_sql('paragraphs', inferred_title_sql)} AS abstract",
        "filter(paragraphs, text -> contains(text, '_')) AS underscored",
    )
    return get_latest_fetches(mentions)


def _add_abstract_and_validity(titles_with_mentions: DataFrame) -> DataFrame:
    abstract = expr(
        f"if(contains(title, '_'), {_first_mention_sql('underscored', 'title')}, abstract)"
    )
    with_abstract = titles_with_mentions.withColumn("abstract", abstract).drop(
        "underscored"
    )
    return with_abstract.withColumn("url_valid", expr(_URL_VALID_EXPR))
