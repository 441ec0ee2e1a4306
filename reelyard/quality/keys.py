"""Pre-load checks for primary and foreign key violations in a batch."""

from pyspark.sql import DataFrame

from reelyard.functions.lists import parse_members
from reelyard.operators.constraints import find_primary_key_violations, find_orphans
from reelyard.plans.combinations import combinations_from_records
from reelyard.plans.movies import distinct_movies
from reelyard.plans.staging import distinct_members, extract_list_members
from reelyard.scratch import materialize_if_large


def find_primary_key_conflicts(records: DataFrame) -> DataFrame:
    """Return null or duplicate primary keys in the movies and dimension tables."""
    movie_keys = distinct_movies(records).selectExpr(
        "'movies' AS table_name", "movie_id AS key_value"
    )
    member_keys = distinct_members(extract_list_members(records)).selectExpr(
        "list_name", "bigint(member_id)"
    )
    return find_primary_key_violations(
        movie_keys.union(member_keys), ["table_name", "key_value"]
    )


def find_bridge_key_conflicts(records: DataFrame) -> DataFrame:
    """Return combinations that contain a duplicate or null member id, with their list text.

    Each list can be validated independently, so only the invalid ones are exploded and counted.
    """
    combinations = combinations_from_records(
        records, ids=parse_members("list_text")["id"]
    )
    invalid_combinations = combinations.where(
        "size(array_distinct(array_compact(ids))) < size(ids)"
    )
    bridge = invalid_combinations.selectExpr(
        "list_name", "combination_id", "explode(ids) AS member_id", "list_text"
    )
    return find_primary_key_violations(bridge, bridge.columns)


def find_unknown_members(batch: DataFrame, records: DataFrame) -> DataFrame:
    """Return member ids in ``batch`` that are missing from the dimensions of ``records``, with their list."""
    batch_members = materialize_if_large(
        extract_list_members(batch).select("list_name", "list_text", "member_id")
    )
    return find_orphans(
        batch_members, extract_list_members(records), ["list_name", "member_id"]
    ).distinct()
