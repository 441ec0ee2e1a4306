"""Build combinations: the distinct non-empty list texts, each with a consecutive surrogate key.

A combinations table has the columns ``list_name``, ``list_text`` and ``combination_id``. Within each
list, ids run from 1 to n in UTF-8 byte order of the text.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.lists import has_members
from reelyard.operators.frames import union_with_label
from reelyard.operators.ordering import with_row_number
from reelyard.plans.staging import unpivot_list_columns
from reelyard.schemas import LIST_COLUMNS


def combinations_from_records(records: DataFrame, **extra_columns: Column) -> DataFrame:
    """Build materialized combinations from raw records, adding any ``extra_columns`` derived from ``list_text``."""

    def filter_non_empty_lists(texts: DataFrame) -> DataFrame:
        enriched = texts.withColumns(
            extra_columns | {"has_members": has_members("list_text")}
        )
        return enriched.where("has_members").drop("has_members")

    return _assign_combination_ids(
        unpivot_list_columns(records).distinct(), filter_non_empty_lists
    )


def combinations_from_staging(staging_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build materialized combinations, including their ``members``, from the staging tables.

    A staged bridge table has only one row per member of each list text, so there are no hot keys.
    """

    def collect_members(df: DataFrame) -> DataFrame:
        return df.groupBy("list_name", "list_text").agg(
            expr("collect_list(struct(id)) AS members")
        )

    bridge_tables = {
        name: staging_tables[f"{name}_combinations"].toDF("list_text", "id")
        for name in LIST_COLUMNS
    }
    return _assign_combination_ids(
        union_with_label("list_name", bridge_tables), collect_members
    )


def _assign_combination_ids(
    texts: DataFrame, refine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return with_row_number(
        texts, ["list_text"], "combination_id", per="list_name", refine=refine
    )


def combination_id_lookup(combinations: DataFrame, list_name: str) -> DataFrame:
    """Return the lookup table from list text to combination id for one list, using the model's column names."""
    list_combinations = combinations.where(f"list_name = '{list_name}'")
    return list_combinations.selectExpr(
        f"list_text AS {list_name}", f"combination_id AS {list_name}_combinations_id"
    )


def build_bridge_tables(combinations: DataFrame) -> dict[str, DataFrame]:
    """Build the model's two bridge tables, keyed by table name, from combinations with a ``members`` column."""
    return {
        f"{name}_combinations": combinations.where(f"list_name = '{name}'").selectExpr(
            f"combination_id AS {name}_combinations_id",
            f"explode(members.id) AS {name}_id",
        )
        for name in LIST_COLUMNS
    }
