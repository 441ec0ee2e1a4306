"""Movie state history: the initial export record, followed by its revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, last_day, struct

from reelyard.functions.money import safe_ratio
from reelyard.operators.joins import prefilter_by_keys
from reelyard.operators.ordering import OrderedRows
from reelyard.operators.ranking import latest, top_k_per_group
from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.movies import TOP_MOVIE_COUNT, ratio_sort_order
from reelyard.plans.staging import clean_records
from reelyard.schemas import STAGED_COLUMNS
from reelyard.sinks.keyed import KeyedTable
from reelyard.sinks.warehouse import Warehouse

# Export records have a null ``revised_at``, so they sort before every revision.
STATE_ORDER = ("revised_at", "revision_id", "record_no")


def states_from_export(records: DataFrame) -> DataFrame:
    """Convert export records that have an id to staged movies with the :data:`STATE_ORDER` columns."""
    with_order_columns = records.selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS revised_at", "bigint(NULL) AS revision_id"
    )
    return clean_records(ensure_parallelism(with_order_columns), *STATE_ORDER).where(
        "id IS NOT NULL"
    )


def states_from_revisions(revisions: DataFrame) -> DataFrame:
    """Convert a batch or stream of revisions to the schema of :func:`states_from_export`."""
    return clean_records(
        revisions.selectExpr("*", "bigint(NULL) AS record_no"), *STATE_ORDER
    ).where("id IS NOT NULL")


def current_movies_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of each movie's latest state. Upserts replace the full row, so nulls overwrite values too."""
    return KeyedTable(warehouse.live, "current_movies", ["id"], STATE_ORDER)


def find_changed_movies(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the movies that the revisions add or change, with the changed columns and the old and new ratios."""

    def get_latest_state(states: DataFrame, alias: str) -> DataFrame:
        return latest(states, ["id"], STATE_ORDER).select(
            "id", struct(*STAGED_COLUMNS).alias(alias)
        )

    revision_states = states_from_revisions(revisions)
    export_states = prefilter_by_keys(
        states_from_export(records), revision_states, ["id"]
    )
    joined = get_latest_state(revision_states, "new").join(
        get_latest_state(export_states, "old"), "id", "left"
    )
    diff_sql = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in STAGED_COLUMNS
    )
    return joined.where("NOT old <=> new").select(
        expr("id AS movie_id"),
        expr("if(old IS NULL, 'added', 'changed') AS change_kind"),
        expr(f"if(old IS NULL, NULL, concat_ws(',', {diff_sql})) AS changed_columns"),
        safe_ratio("old.budget", "old.revenue").alias("old_ratio"),
        safe_ratio("new.budget", "new.revenue").alias("new_ratio"),
    )


def build_financial_history(records: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each movie's budget and revenue, with a new version whenever either changes."""
    states = states_from_export(records).unionByName(states_from_revisions(revisions))
    amounts = states.selectExpr("id", *STATE_ORDER, "struct(budget, revenue) AS money")
    deduplicated = latest(amounts, ["id", "revised_at"], STATE_ORDER)
    versions = (
        OrderedRows.of(
            deduplicated.select("id", "revised_at", "money"), ["revised_at"], ["id"]
        )
        .with_previous("money_before", "money")
        .narrowed("NOT money <=> money_before")
        .with_total_before("versions_before", "1")
        .with_next("valid_to", "revised_at")
    )
    return versions.to_frame().select(
        expr("id AS movie_id"),
        expr("int(versions_before + 1) AS version_no"),
        "money.*",
        safe_ratio("money.budget", "money.revenue").alias("budget_revenue_ratio"),
        expr("revised_at AS valid_from"),
        "valid_to",
    )


def compute_month_end_rankings(
    versions: DataFrame, revisions: DataFrame, count: int = TOP_MOVIE_COUNT
) -> DataFrame:
    """Rank the top movies by ratio from materialized ``versions``, as of each month end that ``revisions`` span.

    Versions valid for the same range of months are ranked against each other in all of them, so only the top
    ``count`` of each range are exploded into one row per month.
    """
    month_ranges = versions.selectExpr(
        "movie_id",
        "budget_revenue_ratio",
        "last_day(date(valid_from)) AS first_end",
        "last_day(add_months(date(valid_to), -1)) AS last_end",
    )
    bounded_ranges = month_ranges.withColumns(
        {
            "first_end": coalesce(
                "first_end",
                revisions.selectExpr("last_day(date(min(revised_at)))").scalar(),
            ),
            "last_end": coalesce(
                "last_end",
                revisions.selectExpr("last_day(date(max(revised_at)))").scalar(),
            ),
        }
    ).where("first_end <= last_end")
    order = ratio_sort_order("movie_id")
    candidates = top_k_per_group(
        bounded_ranges, ["first_end", "last_end"], order, count
    )
    exploded = candidates.withColumn(
        "day", expr("explode(sequence(first_end, last_end, INTERVAL 1 MONTH))")
    )
    ranked = top_k_per_group(
        exploded.withColumn("month_end", last_day("day")), ["month_end"], order, count
    )
    return ranked.select("month_end", "place", "movie_id", "budget_revenue_ratio")
