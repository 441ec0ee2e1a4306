"""Job entry points that run the streaming queries on a data directory.

Each job streams all available data from its source table and returns the stored result. Pass the
same ``warehouse`` again to process only newly added files; by default a new warehouse is created.
"""

from pyspark.sql import DataFrame, SparkSession

from reelyard.plans.movies import distinct_movies
from reelyard.scratch import materialize
from reelyard.sinks.warehouse import Warehouse, create_warehouse
from reelyard.sources.tables import read_table, stream_table
from reelyard.streaming import fetches, landing, ranking, revisions


def stream_movie_upserts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest record for each revised movie."""
    warehouse = warehouse or create_warehouse(spark)
    revisions.track_revised_movies(
        stream_table(spark, data_dir, "movie_revisions"), warehouse
    ).awaitTermination()
    return revisions.revised_movies_table(warehouse).read()


def stream_top_ratio(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the top 1000 movies by budget-to-revenue ratio from the revision stream."""
    top_table = ranking.TopRatioTable(warehouse or create_warehouse(spark))
    records = read_table(spark, data_dir, "movie_records")
    top_table.track(
        records, stream_table(spark, data_dir, "movie_revisions")
    ).awaitTermination()
    return top_table.read()


def stream_member_dimensions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain the genre and company dimensions, flagging ids with conflicting names."""
    warehouse = warehouse or create_warehouse(spark)
    records = read_table(spark, data_dir, "movie_records")
    revisions.track_members(
        records, stream_table(spark, data_dir, "movie_revisions"), warehouse
    ).awaitTermination()
    return revisions.read_current_members(warehouse)


def stream_page_enrichment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Enrich the movies as fetched pages arrive."""
    warehouse = warehouse or create_warehouse(spark)
    movies = materialize(
        distinct_movies(read_table(spark, data_dir, "movie_records")).select(
            "movie_id", "title"
        )
    )
    fetches.track_pages(
        movies, stream_table(spark, data_dir, "page_fetches"), warehouse
    ).awaitTermination()
    return fetches.read_current_wiki(movies, warehouse)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Monitor a running crawl by counting its requests per hour and outcome."""
    warehouse = warehouse or create_warehouse(spark)
    fetches.track_fetch_health(
        stream_table(spark, data_dir, "page_fetches"), warehouse
    ).awaitTermination()
    return fetches.fetch_health_table(warehouse).read()
