"""Tests that streaming jobs produce the same tables regardless of batch boundaries, duplicates or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from reelyard.sinks.keyed import KeyedTable
from reelyard.sinks.warehouse import Namespace
from reelyard.sources.tables import read_table, stream_table
from reelyard.streaming import queries
from reelyard.streaming.fetches import track_fetch_health
from reelyard.streaming.ranking import TopRatioTable
from reelyard.streaming.runner import STATE_STORE_SETTING
from tests.support.awkward import generate_edge_case_tables
from tests.support.frames import (
    append_rows,
    to_multiset,
    run_reference_sql,
    write_tables,
)

STREAMED_TABLES = {
    "stream_movie_upserts": "movie_revisions",
    "stream_member_dimensions": "movie_revisions",
    "stream_page_enrichment": "page_fetches",
    "stream_fetch_health": "page_fetches",
}


@pytest.mark.parametrize(("name", "streamed"), STREAMED_TABLES.items())
def test_handles_late_duplicate_and_replayed_batches(
    spark, warehouse, tmp_path, monkeypatch, name, streamed
):
    job = getattr(queries, name)
    tables = generate_edge_case_tables()
    rows = tables[streamed]
    data_dir = write_tables(tmp_path / "data", **tables | {streamed: rows[:120]})
    job(spark, data_dir, warehouse)

    def merge_and_crash(table, batch, merge=KeyedTable.merge):
        merge(table, batch)
        raise OSError("stopped before the progress was saved")

    append_rows(data_dir, streamed, rows[100:-3])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "merge", merge_and_crash)
        job(spark, data_dir, warehouse)

    append_rows(data_dir, streamed, rows[-3:] + rows[:2])
    assert to_multiset(job(spark, data_dir, warehouse)) == to_multiset(
        run_reference_sql(data_dir, name)
    )


def test_top_n_is_refilled_when_ranked_movies_drop_out(spark, warehouse, tmp_path):
    records = [
        {"record_no": n, "id": str(n), "budget": str(n), "revenue": "1"}
        for n in range(1, 11)
    ]
    data_dir = write_tables(tmp_path / "data", movie_records=records)
    early, late = sorted(
        {
            revision["revised_at"]
            for revision in generate_edge_case_tables()["movie_revisions"]
        }
    )[:2]
    top_table = TopRatioTable(warehouse, length=2, reserve=2)

    def apply_revisions(revised_at, budgets):
        common_fields = {"revised_at": revised_at, "received_at": late, "revenue": "1"}
        revisions = [
            {"revision_id": 1, "id": str(n), "budget": budget} | common_fields
            for n, budget in budgets.items()
        ]
        append_rows(data_dir, "movie_revisions", revisions)
        export = read_table(spark, data_dir, "movie_records")
        stream = stream_table(spark, data_dir, "movie_revisions")
        top_table.track(export, stream).awaitTermination()
        return [row.movie_id for row in top_table.read().orderBy("place").collect()]

    assert apply_revisions(late, {10: "0.5"}) == [9, 8]
    assert apply_revisions(early, {10: "99", 9: None, 8: "1"}) == [7, 6]
    assert apply_revisions(late, {11: "7", 1: "7"}) == [1, 7]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, awkward_dir
):
    query = track_fetch_health(
        stream_table(spark, awkward_dir, "page_fetches"), warehouse
    )
    query.awaitTermination()
    assert (
        "rocksdb" in query.lastProgress.json
        and spark.conf.get(STATE_STORE_SETTING, None) is None
    )
