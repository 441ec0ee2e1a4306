"""Second stage of the load: typed staging tables from raw records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode

from reelyard.functions.cells import leading_year, number, present, whole_number
from reelyard.functions.lists import parse_members
from reelyard.operators.frames import union_all
from reelyard.operators.sizing import ensure_parallelism
from reelyard.schemas import (
    COMPANIES,
    GENRES,
    LIST_COLUMNS,
    MONEY_TYPE,
    RATING_TYPE,
    RECORD_COLUMNS,
    STAGED_COLUMNS,
)
from reelyard.scratch import materialize
from reelyard.sinks.warehouse import Warehouse

STAGING_TABLES = (
    "movies",
    *LIST_COLUMNS,
    *(f"{name}_combinations" for name in LIST_COLUMNS),
)

# Parser for each raw column. The order must match STAGED_COLUMNS.
CELL_PARSERS = {
    "id": whole_number,
    "title": present,
    "budget": partial(number, decimal_type=MONEY_TYPE),
    "revenue": partial(number, decimal_type=MONEY_TYPE),
    "release_date": leading_year,
    "vote_average": partial(number, decimal_type=RATING_TYPE),
    GENRES: present,
    COMPANIES: present,
}


def union_deliveries(*batches: DataFrame) -> DataFrame:
    """Union the raw records of several batches into one export, without deduplicating or upserting."""
    return union_all(batch.select(*RECORD_COLUMNS) for batch in batches)


def clean_records(records: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Parse raw records into typed columns, preceded by ``passthrough_cols``. Duplicates and null ids are retained."""
    parsed_cols = (
        parser(raw_col).alias(name)
        for name, (raw_col, parser) in zip(
            STAGED_COLUMNS, CELL_PARSERS.items(), strict=True
        )
    )
    return records.select(*passthrough_cols, *parsed_cols)


def unpivot_list_columns(records: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the two list columns into ``list_name`` and ``list_text`` rows, preceded by ``id_cols``."""
    return records.unpivot(list(id_cols), list(LIST_COLUMNS), "list_name", "list_text")


def explode_members(lists: DataFrame) -> DataFrame:
    """Explode ``list_text`` into one row per member, adding ``member_no``, ``member_id`` and ``member_name``."""
    exploded = lists.select(
        "*", posexplode(parse_members("list_text")).alias("position", "member")
    )
    return exploded.selectExpr(
        *lists.columns,
        "position + 1 AS member_no",
        "member.id AS member_id",
        "member.name AS member_name",
    )


def extract_list_members(records: DataFrame) -> DataFrame:
    """Extract list members, deduplicating first so that a list shared by many records is parsed once."""
    return explode_members(unpivot_list_columns(records).distinct())


def distinct_members(member_rows: DataFrame) -> DataFrame:
    """Return the distinct rows of both dimensions. Conflicts are not resolved: an id with two names yields two rows."""
    return member_rows.select("list_name", "member_id", "member_name").distinct()


def build_dimensions(member_rows: DataFrame) -> dict[str, DataFrame]:
    """Build a dimension of distinct member ids and names for each list column, keyed by table name."""
    dimension_rows = distinct_members(member_rows)
    return {
        name: dimension_rows.where(f"list_name = '{name}'").selectExpr(
            f"member_id AS {name}_id", f"member_name AS {name}_name"
        )
        for name in LIST_COLUMNS
    }


def build_text_bridges(member_rows: DataFrame) -> dict[str, DataFrame]:
    """Build the bridges from list text to member id, keyed by table name. A member listed twice yields two rows."""
    return {
        f"{name}_combinations": member_rows.where(f"list_name = '{name}'").selectExpr(
            f"list_text AS {name}", f"member_id AS {name}_id"
        )
        for name in LIST_COLUMNS
    }


def stage_records(records: DataFrame, warehouse: Warehouse) -> None:
    """Replace the five staging tables in one commit: movies, plus a dimension and a bridge per list column."""
    staging = warehouse.loading
    staging.create()
    warehouse.live.create()
    movies = staging.draft("movies", clean_records(ensure_parallelism(records)))
    member_rows = materialize(
        extract_list_members(warehouse.scan(movies)).drop("member_no")
    )
    staging.commit(
        {"movies": movies}
        | staging.draft_all(
            build_dimensions(member_rows) | build_text_bridges(member_rows)
        )
    )
