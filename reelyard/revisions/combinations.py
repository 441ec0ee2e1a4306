"""Incremental assignment of combination ids that stay stable as new lists arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.functions.lists import has_members
from reelyard.operators.ordering import with_row_number
from reelyard.plans.staging import unpivot_list_columns


def extend_combinations(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Assign ids to new list texts in arrival order, alongside the ``rebuilt_id`` that a full rebuild would assign.

    List texts from the export have a null arrival time and sort first, which preserves their published ids.
    """
    lists = unpivot_list_columns(records).unionByName(
        unpivot_list_columns(revisions, "received_at"), allowMissingColumns=True
    )
    distinct_lists = lists.groupBy("list_name", "list_text").agg(
        expr(
            "CASE WHEN bool_and(received_at IS NOT NULL) THEN min(received_at) END AS arrived_at"
        )
    )
    extended = with_row_number(
        distinct_lists,
        ["arrived_at", "list_text"],
        "combination_id",
        per="list_name",
        refine=_filter_nonempty_lists,
    )
    return with_row_number(
        extended, ["list_text"], "rebuilt_id", per="list_name"
    ).selectExpr(
        "list_name",
        "list_text",
        "combination_id",
        "arrived_at IS NOT NULL AS is_new",
        "rebuilt_id",
    )


def _filter_nonempty_lists(texts: DataFrame) -> DataFrame:
    return texts.where(has_members("list_text"))
