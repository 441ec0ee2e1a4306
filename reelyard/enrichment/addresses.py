"""Fallback URLs for titles whose plain URL fails or points to another subject with the same name."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    contains,
    exists,
    explode,
    expr,
    struct,
    when,
)

from reelyard.enrichment.pages import (
    BODY_EXPR,
    DISAMBIGUATION_MARKER,
    FETCH_ORDER,
    get_latest_fetches,
    look_up_pages,
)
from reelyard.functions.literals import quoted
from reelyard.functions.markup import links, paragraphs
from reelyard.functions.text import (
    ARTICLE_PATH,
    SITE,
    article_url,
    escaped_article_url,
    needs_escaping,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import earliest
from reelyard.operators.sizing import ensure_parallelism
from reelyard.scratch import materialize, materialize_if_large


def recover_with_escaped_urls(
    movies: DataFrame, fetches: DataFrame, site: str = SITE
) -> DataFrame:
    """Fall back to the escaped URL for ``movies`` whose plain URL is invalid and differs from the escaped one."""
    plain_url = article_url("title", site)
    escaped_url = escaped_article_url("title", site)
    affected_movies = materialize(
        movies.where(needs_escaping("title")).select("movie_id", "title")
    )
    candidate_urls = affected_movies.select(
        "title", explode(array(plain_url, escaped_url)).alias("url")
    )
    # Both URLs contain a character that needs escaping (at least the percent sign), so skip parsing all other pages.
    lookup_results = look_up_pages(candidate_urls, fetches.where(needs_escaping("url")))
    by_title = (
        lookup_results.withColumn("is_plain", col("url") == plain_url)
        .groupBy("title")
        .agg(
            expr("bool_or(is_plain AND url_valid) AS plain_valid"),
            expr("min_by(struct(url, url_valid, abstract), is_plain) AS escaped"),
        )
    )
    return lookup_join(
        affected_movies, by_title.where("NOT plain_valid"), ["title"], "inner"
    ).selectExpr(
        "movie_id",
        "title",
        "escaped.url AS escaped_url",
        "escaped.url_valid AS recovered",
        "CASE WHEN escaped.url_valid THEN escaped.abstract END AS abstract",
    )


def resolve_namesakes(
    movies: DataFrame, fetches: DataFrame, site: str = SITE
) -> DataFrame:
    """Match each of the materialized ``movies`` to its first valid page and record the match type in ``matched_by``.

    The priority order is ``Title (1994 film)``, ``Title (film)``, then ``Title``. Each page is searched for the
    unqualified title.
    """
    year_url = article_url("title || ' (' || year || ' film)'", site)
    film_url = article_url("title || ' (film)'", site)
    plain_url = article_url("title", site)
    with_year_url = movies.select("movie_id", "title", "year", year_url.alias("url"))
    candidate_urls = with_year_url.select(
        "title", explode(array("url", film_url, plain_url)).alias("url")
    )

    matched_by = (
        when(col("url") == film_url, "film")
        .when(col("url") == plain_url, "plain")
        .otherwise("year")
    )
    page = struct(matched_by.alias("matched_by"), "url", "abstract").alias("page")
    valid_pages = materialize(
        look_up_pages(candidate_urls, fetches)
        .where("url_valid")
        .select("title", "url", page)
    )
    year_pages = valid_pages.where("page.matched_by = 'year'").withColumnRenamed(
        "page", "year_page"
    )
    fallback_pages = earliest(
        valid_pages.where("page.matched_by <> 'year'").drop("url"),
        ["title"],
        ["page.matched_by = 'plain'"],
    )

    matched = lookup_join(
        lookup_join(with_year_url, year_pages, ["title", "url"]),
        fallback_pages,
        ["title"],
        keys_from=with_year_url,
    )
    return matched.withColumn("best", coalesce("year_page", "page")).selectExpr(
        "movie_id",
        "title",
        "year",
        "coalesce(best.matched_by, 'none') AS matched_by",
        "best.url",
        "best.abstract",
    )


def extract_film_links(fetches: DataFrame, site: str = SITE) -> DataFrame:
    """Extract film article links from current disambiguation pages, flagging targets that were ever ``fetched``."""
    is_disambiguation = exists(
        paragraphs(BODY_EXPR), lambda text: contains(text, expr(DISAMBIGUATION_MARKER))
    )
    pages = ensure_parallelism(fetches).select(
        "url", *FETCH_ORDER, when(is_disambiguation, col("html")).alias("html")
    )
    hrefs = (
        get_latest_fetches(pages)
        .where("html IS NOT NULL")
        .select("url", explode(links("html")).alias("href"))
    )
    paths = hrefs.selectExpr("url", "substring_index(href, '#', 1) AS path")
    film_paths = paths.where(
        f"startswith(path, {quoted(ARTICLE_PATH)}) AND endswith(path, 'film)')"
    )
    targets = materialize_if_large(
        film_paths.selectExpr("url", f"{quoted(site)} || path AS target_url").distinct()
    )
    fetched_urls = fetches.selectExpr("url AS target_url", "true AS fetched").distinct()
    return lookup_join(targets, fetched_urls, ["target_url"]).selectExpr(
        "url", "target_url", "fetched IS NOT NULL AS fetched"
    )
