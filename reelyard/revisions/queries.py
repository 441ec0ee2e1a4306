"""Job entry points that apply the revisions in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from reelyard.revisions import combinations, refresh, states
from reelyard.schemas import STAGED_COLUMNS, TOP_MOVIES_TABLE
from reelyard.scratch import materialize
from reelyard.sinks.warehouse import Warehouse, create_warehouse
from reelyard.sources.tables import read_table


def _read_export_and_revisions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "movie_records"), read_table(
        spark, data_dir, "movie_revisions"
    )


def upsert_movie_revisions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the revisions into the current movies table, initializing it from the export if it does not exist."""
    records, revisions = _read_export_and_revisions(spark, data_dir)
    movies_table = states.current_movies_table(warehouse or create_warehouse(spark))
    if not movies_table.exists():
        movies_table.merge(states.states_from_export(records))
    movies_table.merge(states.states_from_revisions(revisions))
    return movies_table.read().select(*STAGED_COLUMNS, "revision_id")


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the movies that the revisions insert or update, and which columns changed."""
    return states.find_changed_movies(*_read_export_and_revisions(spark, data_dir))


def movie_money_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each movie's budget, revenue and ratio, so past rankings can be reproduced."""
    return states.build_financial_history(*_read_export_and_revisions(spark, data_dir))


def monthly_top_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top 1000 movies by ratio as of each month end in the revisions' date range."""
    records, revisions = _read_export_and_revisions(spark, data_dir)
    return states.compute_month_end_rankings(
        materialize(states.build_financial_history(records, revisions)), revisions
    )


def extend_combination_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ids to new combinations without changing published ids, and report the ids a full rebuild would assign."""
    return combinations.extend_combinations(
        *_read_export_and_revisions(spark, data_dir)
    )
