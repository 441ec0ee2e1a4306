"""Coverage metrics and data quality audits for enrichment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reelyard.enrichment.dump import IS_ARTICLE
from reelyard.enrichment.pages import FETCH_ORDER, enrich_titles
from reelyard.functions.digests import hash_columns
from reelyard.functions.markup import paragraphs
from reelyard.functions.text import SITE, article_url, clean_text
from reelyard.operators.joins import lookup_join
from reelyard.operators.ordering import OrderedRows
from reelyard.operators.sizing import ensure_parallelism


def compute_coverage(
    movies: DataFrame, fetches: DataFrame, site: str = SITE
) -> DataFrame:
    """Count ``movies`` by enrichment outcome, separately for plain and punctuated titles."""
    title_counts = movies.groupBy("title").agg(expr("count(*) AS movies"))
    outcomes = enrich_titles(title_counts, fetches, site).selectExpr(
        r"if(title RLIKE r'\p{Punct}', 'punctuated', 'plain') AS title_kind",
        """CASE WHEN title IS NULL THEN 'no_title'
                WHEN fetch_id IS NULL THEN 'not_fetched'
                WHEN status IS NULL THEN 'no_answer'
                WHEN status >= 400 THEN 'http_error'
                WHEN NOT url_valid THEN 'disambiguation'
                WHEN abstract IS NULL THEN 'no_paragraph'
                ELSE 'enriched' END AS outcome""",
        "movies",
    )
    outcome_counts = outcomes.groupBy("title_kind", "outcome").agg(
        expr("sum(movies) AS movies")
    )
    return outcome_counts.withColumn(
        "share", col("movies") / F.sum("movies").over(Window.partitionBy("title_kind"))
    )


def find_url_collisions(movies: DataFrame, site: str = SITE) -> DataFrame:
    """Find URLs shared by multiple movie ids, which would all get the same abstract."""
    with_url = movies.where("title IS NOT NULL").withColumn(
        "url", article_url("title", site)
    )
    return (
        with_url.groupBy("url")
        .agg(
            expr("count(DISTINCT movie_id) AS movie_ids"),
            expr("count(DISTINCT title) AS titles"),
            expr("min(movie_id) AS first_movie_id"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
        )
        .where("movie_ids > 1")
    )


def compare_sources(
    movies: DataFrame, fetches: DataFrame, dump_entries: DataFrame, site: str = SITE
) -> DataFrame:
    """Compare the cleaned page and dump abstracts for each of the materialized ``movies``."""
    page_abstracts = enrich_titles(
        movies.select("title").distinct(), fetches, site
    ).select("title", clean_text("CASE WHEN url_valid THEN abstract END").alias("page"))
    dump_abstracts = dump_entries.where(IS_ARTICLE).select(
        col("name").alias("title"), clean_text("abstract").alias("dump")
    )
    comparisons = page_abstracts.join(dump_abstracts, "title", "left").selectExpr(
        "title",
        """CASE WHEN page IS NULL AND dump IS NULL THEN 'neither'
                WHEN dump IS NULL THEN 'page_only'
                WHEN page IS NULL THEN 'dump_only'
                WHEN page = dump THEN 'same'
                WHEN startswith(page, dump) THEN 'dump_shorter'
                ELSE 'different' END AS verdict""",
        "length(page) AS page_length",
        "length(dump) AS dump_length",
    )
    return lookup_join(
        movies.select("movie_id", "title"), comparisons, ["title"]
    ).selectExpr(
        "movie_id",
        "title",
        "coalesce(verdict, 'neither') AS verdict",
        "page_length",
        "dump_length",
    )


def summarize_page_changes(fetches: DataFrame) -> DataFrame:
    """Return the paragraph change count and last change time for each URL with multiple successful fetches."""
    pages = ensure_parallelism(fetches.where("status < 400")).withColumn(
        "texts", paragraphs("html")
    )
    page_hashes = pages.select(
        "url", *FETCH_ORDER, hash_columns("texts").alias("digest")
    ).distinct()
    with_previous_hash = (
        OrderedRows.of(page_hashes, FETCH_ORDER, ["url"])
        .with_previous("digest_before", "digest")
        .to_frame()
    )
    return (
        with_previous_hash.groupBy("url")
        .agg(
            expr("count(*) AS visits"),
            expr("count_if(digest <> digest_before) AS changes"),
            expr("min(fetched_at) AS first_fetched_at"),
            expr("max(fetched_at) AS last_fetched_at"),
            expr(
                "max(fetched_at) FILTER (WHERE digest <> digest_before) AS last_changed_at"
            ),
        )
        .where("visits > 1")
    )
