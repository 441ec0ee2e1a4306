"""Checks for unused dimension rows and redundant combinations, which key checks do not catch."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, expr

from reelyard.functions.cells import whole_number
from reelyard.functions.lists import distinct_member_ids, parse_members
from reelyard.operators.frames import with_pushdown_barrier
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.combinations import combinations_from_records
from reelyard.plans.movies import normalize_records
from reelyard.plans.staging import unpivot_list_columns
from reelyard.scratch import materialize


def find_members_without_movies(records: DataFrame) -> DataFrame:
    """Return dimension rows referenced only by records without a movie id, with record count and first record number."""
    lists = unpivot_list_columns(
        records.withColumn("has_id", whole_number("id").isNotNull()),
        "record_no",
        "has_id",
    )
    list_usage = lists.groupBy("list_name", "list_text").agg(
        expr("count(*) AS records"),
        expr("min(record_no) AS first_no"),
        expr("bool_or(has_id) AS used"),
    )
    parsed = with_pushdown_barrier(
        list_usage.withColumn("members", parse_members("list_text")).drop("list_text")
    )
    exploded = parsed.selectExpr("*", "posexplode(members) AS (index, member)")
    # If a list repeats an id, count its records only at the first occurrence to avoid double counting.
    member_rows = materialize(
        exploded.where("member.id IS NOT NULL").selectExpr(
            "list_name",
            "member.id AS member_id",
            "member.name AS member_name",
            "if(array_position(members.id, member.id) = index + 1, records, 0) AS records",
            "first_no",
            "used",
        )
    )
    member_usage = member_rows.groupBy("list_name", "member_id").agg(
        expr("sum(records) AS source_records"),
        expr("min(first_no) AS first_record_no"),
        expr("bool_or(used) AS used"),
    )
    unused = lookup_join(
        member_rows,
        member_usage.where("NOT used").drop("used"),
        ["list_name", "member_id"],
        "inner",
    )
    return unused.select(
        "list_name", "member_id", "member_name", "source_records", "first_record_no"
    ).distinct()


def canonicalize_combinations(records: DataFrame) -> DataFrame:
    """Map each combination to the lowest combination id with the same set of member ids, and count its movies."""
    combinations = combinations_from_records(
        records, member_ids=array_join(distinct_member_ids("list_text"), ",")
    )
    canonical_ids = combinations.groupBy("list_name", "member_ids").agg(
        expr("min(combination_id) AS canonical_id"), expr("count(*) AS variants")
    )
    movies = (
        normalize_records(ensure_parallelism(records))
        .where("id IS NOT NULL")
        .distinct()
    )
    movie_counts = (
        unpivot_list_columns(movies)
        .groupBy("list_name", "list_text")
        .agg(expr("count(*) AS movies"))
    )
    canonicalized = lookup_join(
        combinations, canonical_ids, ["list_name", "member_ids"], "inner"
    )
    return canonicalized.join(
        movie_counts, ["list_name", "list_text"], "left"
    ).selectExpr(
        "list_name",
        "combination_id",
        "member_ids",
        "canonical_id",
        "variants",
        "coalesce(movies, 0) AS movies",
    )
