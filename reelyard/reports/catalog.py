"""Catalog-wide reports: a denormalized view and approximate distinct counts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    posexplode_outer,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from reelyard.functions.cells import decade
from reelyard.functions.lists import extract_member_ids
from reelyard.operators.joins import lookup_join
from reelyard.schemas import COMPANIES, GENRES
from reelyard.scratch import materialize
from reelyard.session import run_concurrently

# The theta sketch is exact up to 2**15 distinct values and has a standard error of 0.6% above that.
_SKETCH_LG_NOM_ENTRIES = 15


def with_member_names(movies: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per movie with sorted genre and company names from the ``members`` dimension rows.

    Names are aggregated once per distinct set of ids, which avoids fanning out the movie rows.
    """
    movie_cols = ("movie_id", "title", "year", "budget_revenue_ratio")
    movies, members = run_concurrently(
        movies.sparkSession,
        lambda: materialize(movies.select(*movie_cols, "genre_ids", "company_ids")),
        lambda: materialize(members.where("member_name IS NOT NULL")),
    )
    enriched = movies
    for list_name, ids_col, names_col in (
        (GENRES, "genre_ids", "genre_names"),
        (COMPANIES, "company_ids", "company_names"),
    ):
        exploded = (
            movies.select(ids_col)
            .distinct()
            .selectExpr(ids_col, f"explode({ids_col}) AS member_id")
        )
        matched = lookup_join(
            exploded,
            members.where(f"list_name = '{list_name}'"),
            ["member_id"],
            "inner",
        )
        name_lookup = matched.groupBy(ids_col).agg(
            expr(f"sort_array(collect_set(member_name)) AS {names_col}")
        )
        enriched = lookup_join(enriched, name_lookup, [ids_col], keys_from=movies)
        enriched = enriched.withColumn(
            names_col, expr(f"coalesce({names_col}, array())")
        )
    return enriched.select(*movie_cols, "genre_names", "company_names")


def estimate_distinct_counts(staged: DataFrame) -> DataFrame:
    """Count records and estimate distinct movie ids, titles and companies per decade and overall (``all``).

    Builds theta sketches in a single pass. The estimates are unaffected by row order or duplicates.
    """
    period = coalesce(decade("year").cast("string"), lit("unknown")).alias("period")
    exploded = staged.select(
        period,
        "id",
        "title",
        posexplode_outer(extract_member_ids(COMPANIES)).alias("position", "company"),
    )
    sketch_cols = {"movie_ids": "id", "titles": "title", "companies": "company"}
    by_decade = exploded.groupBy("period").agg(
        expr("count_if(coalesce(position, 0) = 0) AS records"),
        *(
            theta_sketch_agg(column, _SKETCH_LG_NOM_ENTRIES).alias(name)
            for name, column in sketch_cols.items()
        ),
    )
    overall = by_decade.agg(
        expr("'all' AS period"),
        expr("coalesce(sum(records), 0) AS records"),
        *(
            theta_union_agg(name, _SKETCH_LG_NOM_ENTRIES).alias(name)
            for name in sketch_cols
        ),
    )
    return by_decade.unionByName(overall).select(
        "period",
        "records",
        *(theta_sketch_estimate(name).alias(name) for name in sketch_cols),
    )
