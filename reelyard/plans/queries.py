"""Jobs that run the catalog load, or its individual stages, on a data directory.

Jobs that write tables create a new ``warehouse`` unless one is provided. The last five simulate reruns,
rejected loads and crashes, and always start from an empty warehouse.
"""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from reelyard.operators.frames import union_with_label, union_all
from reelyard.plans.staging import (
    STAGING_TABLES,
    union_deliveries,
    extract_list_members,
    stage_records,
)
from reelyard.schemas import LIST_COLUMNS, TOP_MOVIES_TABLE
from reelyard.scratch import materialize
from reelyard.session import map_concurrently, run_concurrently
from reelyard.sinks.warehouse import Namespace, Warehouse, create_warehouse
from reelyard.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)


def _read_live_table(warehouse: Warehouse, table: str) -> DataFrame:
    """Read a live table after a load, or return an empty DataFrame if every load so far was rejected."""
    return (
        warehouse.live.read(table)
        if table in warehouse.live.tables()
        else warehouse.refused.read(table).limit(0)
    )


def _union_list_tables(
    namespace: Namespace, table_suffix: str, *columns: str
) -> DataFrame:
    tables = {
        name: namespace.read(name + table_suffix).toDF(*columns)
        for name in LIST_COLUMNS
    }
    return union_with_label("list_name", tables)


def parse_member_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct genre and company list in the export into one typed row per member."""
    return extract_list_members(read_table(spark, data_dir, "movie_records"))


def stage_movies(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean the export, write the five staging tables and return the staged movies."""
    warehouse = warehouse or create_warehouse(spark)
    stage_records(read_table(spark, data_dir, "movie_records"), warehouse)
    return warehouse.loading.read("movies")
