"""Incrementally stage movie records from archives in the landing zone."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.staging import clean_records
from reelyard.schemas import STAGED_SCHEMA
from reelyard.sinks.warehouse import Namespace, TableVersion, Warehouse
from reelyard.sources.archives import NOTICE_COLUMNS, notices
from reelyard.sources.movie_csv import record_blocks, split_blocks
from reelyard.streaming.runner import start_foreach_batch

RECORDS_TABLE = "landed_movies"
NOTICES_TABLE = "landing_notices"

_SCHEMAS = {
    RECORDS_TABLE: f"file_path string, arrived_at timestamp_ntz, {STAGED_SCHEMA}",
    NOTICES_TABLE: ", ".join(f"{name} string" for name in NOTICE_COLUMNS),
}


def ingest_landing(
    files: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    compaction_factor: int = 32,
) -> StreamingQuery:
    """Append cleaned records from a stream of landing files to ``loading.landed_movies``, exactly once per file.

    Each batch's records and ``loading.landing_notices`` are committed together with the batch id, which is used to
    skip replayed batches. Every ``compaction_factor`` directories at one level are compacted into one at the next.
    """
    loading = warehouse.loading
    if RECORDS_TABLE not in loading.tables():
        schemas = {
            table: StructType.fromDDL(ddl).jsonValue()
            for table, ddl in _SCHEMAS.items()
        }
        loading.commit(
            {table: TableVersion([], schema, 0) for table, schema in schemas.items()}
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        versions = loading.require(*_SCHEMAS)
        run_id = f"batch-{batch_id}"
        if versions[RECORDS_TABLE].run_id == run_id:
            return
        blocks = record_blocks(batch)
        records = split_blocks(
            ensure_parallelism(blocks.where("notice IS NULL"), uneven_files=True)
        )
        new_rows = {
            RECORDS_TABLE: clean_records(records, "file_path", "arrived_at"),
            NOTICES_TABLE: notices(blocks),
        }
        for table, version in loading.draft_all(new_rows).items():
            compacted = _compact_batches(
                loading,
                table,
                versions[table].extended_by(version),
                batch_id + 1,
                compaction_factor,
            )
            versions[table] = replace(compacted, run_id=run_id)
        loading.commit(versions)

    return start_foreach_batch(
        files, append_batch, warehouse, RECORDS_TABLE, trigger_interval
    )


def _compact_batches(
    namespace: Namespace,
    table: str,
    version: TableVersion,
    batch_count: int,
    compaction_factor: int,
) -> TableVersion:
    """Apply tiered compaction to the newest directories, so their number grows logarithmically with the batch count."""
    while batch_count % compaction_factor == 0:
        older = version.folders[:-compaction_factor]
        newest = version.folders[-compaction_factor:]
        compacted = namespace.draft(
            table, namespace.warehouse.scan(replace(version, folders=newest))
        )
        version = replace(version, folders=older + compacted.folders)
        batch_count = batch_count // compaction_factor
    return version


def read_landed_movies(warehouse: Warehouse) -> DataFrame:
    """Return the records staged so far, each with its source file."""
    return warehouse.loading.read(RECORDS_TABLE)


def read_landing_notices(warehouse: Warehouse) -> DataFrame:
    """Return the files and archive members ingested so far that produced no records, with the reason."""
    return warehouse.loading.read(NOTICES_TABLE)
