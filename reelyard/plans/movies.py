"""Build, deduplicate and rank the model's movie rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, expr, when

from reelyard.functions.cells import present
from reelyard.functions.digests import hash_columns
from reelyard.functions.lists import has_members, distinct_member_ids, member_summary
from reelyard.functions.money import safe_ratio
from reelyard.operators.frames import with_pushdown_barrier
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import filter_top_k_values, latest, top_k
from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.combinations import combination_id_lookup
from reelyard.plans.staging import clean_records
from reelyard.schemas import (
    ID_SET_COLUMNS,
    LIST_COLUMNS,
    MOVIE_COLUMNS,
    MOVIE_VALUE_COLUMNS,
)

TOP_MOVIE_COUNT = 1000


def select_movie_values(staged: DataFrame) -> DataFrame:
    """Rename staged columns to the model's names and add ``budget_revenue_ratio``."""
    renamed = staged.withColumnsRenamed({"id": "movie_id", "vote_average": "rating"})
    return renamed.withColumn("budget_revenue_ratio", safe_ratio("budget", "revenue"))


def build_movies_table(staged: DataFrame, combinations: DataFrame) -> DataFrame:
    """Build the model's movies table. Conflicting rows with the same id are kept for the primary key check to detect."""
    movies = staged.where("id IS NOT NULL")
    for name in LIST_COLUMNS:
        movies = lookup_join(
            movies, combination_id_lookup(combinations, name), [name], keys_from=staged
        ).drop(name)
    return select_movie_values(movies.distinct()).select(*MOVIE_COLUMNS)


def combination_text_columns() -> dict[str, Column]:
    """Return both list columns with empty lists set to null, so values are equal exactly when combination ids are."""
    return {name: when(has_members(name), col(name)) for name in LIST_COLUMNS}


def id_set_columns(*list_columns: str) -> dict[str, Column]:
    """Return ``genre_ids`` or ``company_ids`` for each list column, as sorted arrays of distinct non-null ids."""
    return {ID_SET_COLUMNS[name]: distinct_member_ids(name) for name in list_columns}


def movies_with_valid_id(records: DataFrame) -> DataFrame:
    """Return one movie per raw record with a non-null id, for jobs that are unaffected by duplicates."""
    return select_movie_values(clean_records(records).where("id IS NOT NULL"))


def normalize_records(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Normalize records so that rows are equal, ignoring ``extra_columns``, exactly when they yield the same movie row."""
    return clean_records(
        records.withColumns(combination_text_columns()), *extra_columns
    )


def distinct_movies(records: DataFrame, *list_columns: str) -> DataFrame:
    """Build deduplicated movies from raw records, with :func:`id_set_columns` instead of combination ids.

    Id sets are added for the given ``list_columns``. This needs only one shuffle of narrow rows and no join,
    so it is the starting point for every job that does not output combination ids.
    """
    summarized = ensure_parallelism(records).withColumns(
        {f"{name}_summary": member_summary(name) for name in list_columns}
    )
    list_texts = {
        name: expr(f"CASE WHEN {name}_summary.has_members THEN {name} END")
        for name in list_columns
    }
    id_sets = {
        ID_SET_COLUMNS[name]: col(f"{name}_summary.ids") for name in list_columns
    }
    staged = clean_records(
        summarized.withColumns(combination_text_columns() | list_texts | id_sets),
        *id_sets,
    )
    hashed = with_pushdown_barrier(
        staged.withColumn("lists", hash_columns(*LIST_COLUMNS)).drop(*LIST_COLUMNS)
    )
    return select_movie_values(hashed.where("id IS NOT NULL").distinct().drop("lists"))


def get_latest_records(records: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Return the latest record by ``record_no`` for each movie id, including any ``extra_columns``."""
    staged = clean_records(
        ensure_parallelism(records), "record_no", *extra_columns
    ).where("id IS NOT NULL")
    return select_movie_values(latest(staged, ["id"], ["record_no"]))


def movies_with_plots(records: DataFrame) -> DataFrame:
    """Return the result of :func:`get_latest_records` with each movie's overview as ``plot``."""
    return get_latest_records(records, present("overview").alias("plot"))


def with_member_ids(movies: DataFrame) -> DataFrame:
    """Add the :func:`id_set_columns` for both list columns."""
    return movies.withColumns(id_set_columns(*LIST_COLUMNS))


def ratio_sort_order(*tie_breakers: str) -> list[Column]:
    """Sort by budget-to-revenue ratio descending (least profitable first), then ``tie_breakers`` ascending, all nulls last."""
    tie_breaker_order = [
        asc_nulls_last(column)
        for column in tie_breakers
        if column != "budget_revenue_ratio"
    ]
    return [desc_nulls_last("budget_revenue_ratio"), *tie_breaker_order]


def get_top_movies(movies: DataFrame, count: int = TOP_MOVIE_COUNT) -> DataFrame:
    """Return the movies with the highest budget-to-revenue ratio, with null ``url`` and ``abstract`` for later enrichment."""
    top_movies = top_k(movies, ratio_sort_order(*movies.columns), count)
    return top_movies.selectExpr("*", "string(NULL) AS url", "string(NULL) AS abstract")


def top_movies_from_records(
    records: DataFrame, count: int = TOP_MOVIE_COUNT
) -> DataFrame:
    """Apply :func:`get_top_movies` to raw records, using list texts, which sort in the same order as combination ids.

    Records are prefiltered to the highest ratios before deduplication.
    """
    candidates = filter_top_k_values(
        movies_with_valid_id(records), "budget_revenue_ratio", count
    )
    movies = (
        candidates.withColumns(combination_text_columns())
        .select(*MOVIE_VALUE_COLUMNS, *LIST_COLUMNS)
        .distinct()
    )
    return get_top_movies(movies, count)
