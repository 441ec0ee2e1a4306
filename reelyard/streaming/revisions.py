"""Upsert movies and dimensions from a stream of revisions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import earliest
from reelyard.plans.staging import explode_members, unpivot_list_columns
from reelyard.revisions.states import states_from_revisions
from reelyard.schemas import STAGED_COLUMNS
from reelyard.sinks.keyed import KeyedTable
from reelyard.sinks.warehouse import Warehouse
from reelyard.streaming.runner import start_idempotent_updates

_MEMBER_KEY = ("list_name", "member_id", "member_name")


def revised_movies_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table holding the latest revision of each revised movie.

    A movie's ``revisions`` count only increases, so it serves as the ordering column for upserts.
    """
    return KeyedTable(warehouse.live, "revised_movies", ["id"], ["revisions"])


def track_revised_movies(
    revisions: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into :func:`revised_movies_table`. The state store holds every revision id seen and one row per movie."""
    record_fields = ", ".join([*STAGED_COLUMNS[1:], "revision_id", "revised_at"])
    latest_states = (
        states_from_revisions(revisions.dropDuplicates(["revision_id"]))
        .groupBy("id")
        .agg(
            expr(
                f"max_by(struct({record_fields}), struct(revised_at, revision_id)) AS newest"
            ),
            expr("count(*) AS revisions"),
        )
    )
    updates = latest_states.select("id", "newest.*", "revisions")
    table = revised_movies_table(warehouse).create(updates.schema)
    return start_idempotent_updates(
        updates, table.merge, warehouse, table.name, trigger_interval
    )


def _members_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(
        warehouse.live, "members", _MEMBER_KEY, ["first_revised_at"], pick=earliest
    )


def _first_seen_members(records: DataFrame) -> DataFrame:
    unpivoted = unpivot_list_columns(records, "revised_at")
    distinct_lists = unpivoted.groupBy("list_name", "list_text").agg(
        expr("min(revised_at) AS first_revised_at")
    )
    return (
        explode_members(distinct_lists)
        .where("member_id IS NOT NULL")
        .select(*_MEMBER_KEY, "first_revised_at")
    )


def track_members(
    records: DataFrame,
    revisions: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Bootstrap the dimensions from the export if they do not exist, then upsert members from the revision stream."""
    table = _members_table(warehouse)
    if not table.exists():
        table.merge(
            _first_seen_members(
                records.selectExpr("*", "cast(NULL AS timestamp_ntz) AS revised_at")
            )
        )
    return start_idempotent_updates(
        revisions,
        lambda batch: table.merge(_first_seen_members(batch)),
        warehouse,
        table.name,
        trigger_interval,
    )


def read_current_members(warehouse: Warehouse) -> DataFrame:
    """Return the current genre and company dimensions, with ``name_conflict`` set for ids with multiple names."""
    members = _members_table(warehouse).read()
    join_keys = ["list_name", "member_id"]
    conflicts = (
        members.groupBy(*join_keys).agg(expr("count(*) AS names")).where("names > 1")
    )
    return lookup_join(members, conflicts, join_keys).selectExpr(
        *members.columns, "names IS NOT NULL AS name_conflict"
    )
