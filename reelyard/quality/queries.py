"""Job entry points that run data quality checks and repairs on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.movies import distinct_movies, movies_with_valid_id
from reelyard.plans.staging import union_deliveries
from reelyard.quality import amounts, cells, duplicates, keys, members, records
from reelyard.sinks.warehouse import Warehouse, create_warehouse
from reelyard.sources.tables import read_table


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movie_records")


def _read_export_with_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_deliveries(
        _read_export(spark, data_dir), read_table(spark, data_dir, "movie_revisions")
    )


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report movie, genre and company ids that violate a primary key in the union of the export and its revisions."""
    return keys.find_primary_key_conflicts(_read_export_with_revisions(spark, data_dir))


def bridge_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lists in the export and its revisions that contain a duplicate or null member id."""
    return keys.find_bridge_key_conflicts(_read_export_with_revisions(spark, data_dir))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find list members in the revisions that are missing from the export's dimensions."""
    return keys.find_unknown_members(
        read_table(spark, data_dir, "movie_revisions"), _read_export(spark, data_dir)
    )


def quarantine_bad_cells(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """List every invalid cell with its failure reason, and quarantine the affected records."""
    return cells.quarantine_invalid_records(
        _read_export(spark, data_dir), warehouse or create_warehouse(spark)
    )


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the eight loaded columns for missing, unparseable and zero values, and for cardinality."""
    return cells.profile_columns(_read_export(spark, data_dir))


def forward_fill_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing release years in export order."""
    return records.forward_fill_years(_read_export(spark, data_dir))


def repair_split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover movies whose record was split across two rows with shifted columns."""
    return records.rejoin_split_records(_read_export(spark, data_dir))


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw record as loaded, dropped for a missing or invalid id, deduplicated, or conflicting."""
    return records.reconcile_records(_read_export(spark, data_dir))


def unused_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that no movie references, such as spurious genres from records with shifted columns."""
    return members.find_members_without_movies(_read_export(spark, data_dir))


def equivalent_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the combinations that differ only in order or spelling to one canonical combination."""
    return members.canonicalize_combinations(_read_export(spark, data_dir))


def yearly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize movies by release year as a sanity check on years and amounts."""
    return amounts.summarize_years(distinct_movies(_read_export(spark, data_dir)))


def ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the movies whose ratio suggests a unit error, such as revenue entered in millions."""
    return amounts.find_ratio_outliers(distinct_movies(_read_export(spark, data_dir)))


def duplicate_movie_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate movies entered under different ids, which key checks cannot detect."""
    return duplicates.find_duplicate_clusters(
        movies_with_valid_id(ensure_parallelism(_read_export(spark, data_dir)))
    )
