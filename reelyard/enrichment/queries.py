"""Enrichment jobs that run on a data directory. Jobs that write tables create a ``warehouse`` if none is given."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.enrichment import addresses, audits, linking, pages
from reelyard.plans.movies import (
    distinct_movies,
    movies_with_valid_id,
    movies_with_plots,
)
from reelyard.schemas import COMPANIES, TOP_MOVIES_TABLE
from reelyard.scratch import materialize, materialize_if_large
from reelyard.session import run_concurrently
from reelyard.sinks.warehouse import Namespace, Warehouse, create_warehouse
from reelyard.sources.tables import read_table


def _read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_movies(read_table(spark, data_dir, "movie_records")).select(
        "movie_id", "title", "year"
    )


def _read_identified_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_with_valid_id(read_table(spark, data_dir, "movie_records"))


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_fetches")


def page_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text of every paragraph, in document order, from the successfully fetched pages."""
    return pages.explode_paragraphs(_read_fetches(spark, data_dir))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abstract coverage and failure reasons for titles with and without punctuation."""
    return audits.compute_coverage(
        _read_movies(spark, data_dir), _read_fetches(spark, data_dir)
    )


def shared_url_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find URLs shared by multiple movies, such as remakes."""
    return audits.find_url_collisions(_read_identified_movies(spark, data_dir))


def recover_escaped_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover abstracts from the escaped URL when punctuation in the title breaks the plain URL."""
    return addresses.recover_with_escaped_urls(
        _read_movies(spark, data_dir), _read_fetches(spark, data_dir)
    )


def resolve_ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disambiguate titles by preferring articles qualified with the movie's year or with ``film``."""
    return addresses.resolve_namesakes(
        materialize(_read_movies(spark, data_dir)), _read_fetches(spark, data_dir)
    )


def disambiguation_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract film article links from disambiguation pages as the next URLs to crawl."""
    return addresses.extract_film_links(_read_fetches(spark, data_dir))


def page_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often the text of each refetched page changed, to estimate how quickly pages go stale."""
    return audits.summarize_page_changes(_read_fetches(spark, data_dir))
