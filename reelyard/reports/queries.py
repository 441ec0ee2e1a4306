"""Job entry points that run the reports on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.movies import distinct_movies, movies_with_valid_id, with_member_ids
from reelyard.plans.staging import clean_records, distinct_members, extract_list_members
from reelyard.reports import catalog, companies, genres
from reelyard.schemas import COMPANIES, GENRES
from reelyard.sinks.warehouse import Warehouse, create_warehouse
from reelyard.sources.tables import read_table


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_records")


def _read_movies(spark: SparkSession, data_dir: str, *lists: str) -> DataFrame:
    return distinct_movies(_read_export(spark, data_dir), *lists)


def denormalized_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one denormalized row per movie, with its genre and company names."""
    members = distinct_members(extract_list_members(_read_export(spark, data_dir)))
    return catalog.with_member_names(
        _read_movies(spark, data_dir, GENRES, COMPANIES), members
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct movies, titles and companies per decade and overall, to size a load."""
    return catalog.estimate_distinct_counts(
        clean_records(ensure_parallelism(_read_export(spark, data_dir)))
    )


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movie counts, budgets and revenues by genre and decade, with subtotals that count each movie once."""
    return genres.totals_by_genre_and_decade(_read_movies(spark, data_dir, GENRES))


def top_ratio_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 movies with the highest budget-to-revenue ratio within each genre."""
    return genres.top_per_genre(_read_movies(spark, data_dir, GENRES))


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for genre pairs."""
    return genres.compute_pair_affinity(_read_movies(spark, data_dir, GENRES))


def approx_ratio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the budget-to-revenue ratio in each genre."""
    return genres.estimate_ratio_quantiles(_read_movies(spark, data_dir, GENRES))


def company_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each production company's movie count, active years, financials, loss-making movies and main genre."""
    return companies.summarize_portfolios(
        _read_movies(spark, data_dir, GENRES, COMPANIES),
        extract_list_members(_read_export(spark, data_dir)),
    )


def company_yearly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank companies by revenue in each release year, with their revenue share and prior-year revenue."""
    return companies.compute_yearly_shares(_read_movies(spark, data_dir, COMPANIES))


def company_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every pair of co-producing companies with their shared movie count, year range and total revenue."""
    return companies.summarize_collaborations(_read_movies(spark, data_dir, COMPANIES))


def company_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group production companies into connected components of the co-production graph."""
    return companies.find_networks(
        with_member_ids(
            movies_with_valid_id(ensure_parallelism(_read_export(spark, data_dir)))
        )
    )


def company_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each production company's centrality in the co-production graph using PageRank."""
    return companies.compute_influence(_read_movies(spark, data_dir, COMPANIES))
