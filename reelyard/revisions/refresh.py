"""Incrementally apply a batch of revisions to the published model, without rereading the export.

Two lookups that the model does not expose are stored as companion tables of its movies table: the list text
for each combination id, and the last revision applied to each movie. A full load resets both.
"""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, expr, lit, size, when

from reelyard.enrichment.wiki import stage_wiki_from_pages, wiki_tables
from reelyard.functions.cells import whole_number
from reelyard.functions.lists import parse_members
from reelyard.functions.text import SITE
from reelyard.operators.ordering import with_row_number
from reelyard.operators.ranking import latest
from reelyard.plans.combinations import build_bridge_tables, combinations_from_staging
from reelyard.plans.movies import build_movies_table, get_top_movies
from reelyard.plans.publishing import audit_drafts, publish
from reelyard.plans.staging import (
    STAGING_TABLES,
    clean_records,
    build_dimensions,
    unpivot_list_columns,
)
from reelyard.schemas import LIST_COLUMNS, STAGED_COLUMNS
from reelyard.scratch import materialize
from reelyard.session import run_concurrently
from reelyard.sinks.warehouse import Namespace, TableVersion, Warehouse

QUARANTINE_TABLE = "quarantined_revisions"

_TEXTS = "combination_texts"
_APPLIED = "applied_revisions"
_TEXT_COLUMNS = ("list_name", "list_text", "combination_id")
_REVISION_ORDER = ("revised_at", "revision_id")


def apply_delivery(
    revisions: DataFrame, warehouse: Warehouse, fetches: DataFrame, site: str = SITE
) -> Namespace:
    """Apply raw revisions to the live model, then re-rank and enrich its top 1000. All seven tables commit atomically.

    A revision without a valid id, or with a null or duplicate member id, goes to ``audit.quarantined_revisions``.
    The latest valid revision of each movie is applied, unless an earlier batch had a newer one. Published combination
    ids and member names are preserved. Returns the namespace that holds the result, ``live`` or ``refused``.
    """
    live = warehouse.live
    versions = warehouse.live.require(*STAGING_TABLES)
    tables = {name: warehouse.scan(version) for name, version in versions.items()}
    companions = versions["movies"].companions
    valid_revisions = materialize(
        clean_records(
            _quarantine_invalid_revisions(revisions, warehouse),
            "received_at",
            *_REVISION_ORDER,
        )
    )
    existing_combinations = _read_existing_combinations(warehouse, companions)
    new_combinations = _build_new_combinations(valid_revisions, existing_combinations)
    applied_revisions = (
        warehouse.scan(companions[_APPLIED])
        if _APPLIED in companions
        else valid_revisions.limit(0)
    )
    latest_revisions = materialize(
        _get_latest_revisions(valid_revisions, applied_revisions)
    )
    companions = live.draft_all(
        {
            _TEXTS: existing_combinations.unionByName(
                new_combinations.select(*_TEXT_COLUMNS)
            ),
            _APPLIED: latest_revisions.select("id", *_REVISION_ORDER),
        }
    )

    revised_movies = latest_revisions.where("is_delivered").select(*STAGED_COLUMNS)
    unchanged_movies = tables["movies"].join(
        revised_movies.selectExpr("id AS movie_id"), "movie_id", "left_anti"
    )
    inserts = build_bridge_tables(new_combinations) | _find_new_members(
        new_combinations, tables
    )
    drafts = live.draft_all(
        {
            "movies": unchanged_movies.unionByName(
                build_movies_table(revised_movies, warehouse.scan(companions[_TEXTS]))
            )
        }
        | {table: tables[table].unionByName(df) for table, df in inserts.items()}
    )

    def enrich_top_movies() -> dict[str, TableVersion]:
        top_movies = materialize(get_top_movies(warehouse.scan(drafts["movies"])))
        stage_wiki_from_pages(top_movies, fetches, warehouse, site)
        return live.draft_all(wiki_tables(warehouse.loading.read("wiki"), top_movies))

    wiki_drafts, findings = run_concurrently(
        warehouse.spark, enrich_top_movies, lambda: audit_drafts(warehouse, drafts)
    )
    movies_version = replace(drafts["movies"], companions=companions)
    return publish(
        warehouse, drafts | wiki_drafts | {"movies": movies_version}, findings
    )


def _quarantine_invalid_revisions(
    revisions: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine the revisions that would violate a key constraint, with a ``reason``, and return the valid ones."""
    member_ids = {f"{name}_ids": parse_members(name)["id"] for name in LIST_COLUMNS}
    reason = when(whole_number("id").isNull(), "no valid id")
    for name, ids_column in zip(LIST_COLUMNS, member_ids):
        reason = reason.when(
            expr(f"exists({ids_column}, id -> id IS NULL)"),
            f"a member of {name} has no id",
        )
        reason = reason.when(
            size(array_distinct(ids_column)) < size(ids_column),
            f"a member of {name} is repeated",
        )
    validated = materialize(
        revisions.withColumns(member_ids).select(
            *revisions.columns, reason.alias("reason")
        )
    )
    quarantined = validated.where("reason IS NOT NULL")
    if QUARANTINE_TABLE in warehouse.audit.tables():
        quarantined = quarantined.unionByName(warehouse.audit.read(QUARANTINE_TABLE))
    warehouse.audit.replace({QUARANTINE_TABLE: quarantined.distinct()})
    return validated.where("reason IS NULL")


def _read_existing_combinations(
    warehouse: Warehouse, companions: Mapping[str, TableVersion]
) -> DataFrame:
    if _TEXTS in companions:
        return warehouse.scan(companions[_TEXTS])
    bridges = {
        f"{name}_combinations": warehouse.scan(companions[name])
        for name in LIST_COLUMNS
    }
    return combinations_from_staging(bridges).select(*_TEXT_COLUMNS)


def _build_new_combinations(
    valid_revisions: DataFrame, existing_combinations: DataFrame
) -> DataFrame:
    """Assign ids to new list texts that have ``members``, in arrival order, continuing from each list's maximum id."""

    def with_members(df: DataFrame) -> DataFrame:
        return df.withColumn("members", parse_members("list_text")).where(
            "size(members) > 0"
        )

    keys = ["list_name", "list_text"]
    texts = (
        unpivot_list_columns(valid_revisions, "received_at")
        .groupBy(*keys)
        .agg(expr("min(received_at) AS received_at"))
    )
    new_texts = materialize(texts.join(existing_combinations, keys, "left_anti"))
    numbered = with_row_number(
        new_texts,
        ["received_at", "list_text"],
        "number",
        per="list_name",
        refine=with_members,
    )
    max_ids = existing_combinations.groupBy("list_name").agg(
        expr("max(combination_id) AS highest")
    )
    with_offsets = numbered.join(max_ids, "list_name", "left")
    return materialize(
        with_offsets.selectExpr(
            *keys, "coalesce(highest, 0) + number AS combination_id", "members"
        )
    )


def _get_latest_revisions(
    valid_revisions: DataFrame, applied_revisions: DataFrame
) -> DataFrame:
    """Return each revised movie's latest revision. Only rows from this batch (``is_delivered``) carry values."""
    previous = applied_revisions.select(
        "id", *_REVISION_ORDER, lit(False).alias("is_delivered")
    )
    combined = valid_revisions.withColumn("is_delivered", lit(True)).unionByName(
        previous, allowMissingColumns=True
    )
    return latest(combined, ["id"], _REVISION_ORDER)


def _find_new_members(
    new_combinations: DataFrame, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the members missing from each dimension, using the lexicographically smallest name for each id."""
    exploded = new_combinations.selectExpr(
        "list_name", "inline(members) AS (member_id, member_name)"
    )
    members = exploded.groupBy("list_name", "member_id").agg(
        expr("min(member_name) AS member_name")
    )
    return {
        name: df.join(tables[name], f"{name}_id", "left_anti")
        for name, df in build_dimensions(members).items()
    }
