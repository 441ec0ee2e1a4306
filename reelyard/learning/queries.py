"""Job entry points that run the models on a data directory."""

from pyspark.sql import DataFrame, SparkSession
from reelyard.learning import revenue, segments, topics
from reelyard.operators.joins import lookup_join
from reelyard.plans.movies import distinct_movies, movies_with_plots, with_member_ids
from reelyard.schemas import COMPANIES, GENRES
from reelyard.scratch import materialize
from reelyard.sources.tables import read_table


def _read_movie_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_records")


def predict_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue for movies with a budget, since many lack the revenue needed to compute the ratio."""
    return revenue.estimate_revenue(_read_movie_records(spark, data_dir))


def predict_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from the plot summary, for movies whose genre list is empty or malformed."""
    return topics.suggest_genres(_read_movie_records(spark, data_dir))


def company_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster production companies into eight segments by genre distribution."""
    return segments.segment_companies(
        distinct_movies(_read_movie_records(spark, data_dir), GENRES, COMPANIES)
    )
