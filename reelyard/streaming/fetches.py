"""Streaming page enrichment and health metrics for a running crawl."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window
from pyspark.sql.streaming import StreamingQuery

from reelyard.enrichment.pages import FETCH_ORDER, enrich_titles
from reelyard.functions.text import SITE
from reelyard.operators.joins import lookup_join
from reelyard.scratch import materialize
from reelyard.sinks.keyed import KeyedTable
from reelyard.sinks.warehouse import Warehouse
from reelyard.streaming.runner import start_idempotent_updates

OUTCOME_CONDITIONS = {
    "succeeded": "status < 400",
    "throttled": "status = 429",
    "client_errors": "status BETWEEN 400 AND 499 AND status <> 429",
    "server_errors": "status >= 500",
    "no_answer": "status IS NULL",
}


def _wiki_by_title_table(warehouse: Warehouse) -> KeyedTable:
    return KeyedTable(warehouse.live, "wiki_by_title", ["title"], FETCH_ORDER)


def track_pages(
    movies: DataFrame,
    fetches: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    site: str = SITE,
) -> StreamingQuery:
    """Upsert page enrichment for the titles in the static ``movies`` DataFrame, keeping the latest fetch per title.

    The table is keyed by title, so a page shared by many movies takes only one row. No pages are held in state.
    """
    titles = materialize(movies.select("title").distinct())

    def enrich_batch(batch: DataFrame) -> DataFrame:
        return enrich_titles(titles, batch, site, how="inner")

    table = _wiki_by_title_table(warehouse).create(
        enrich_batch(warehouse.spark.createDataFrame([], fetches.schema)).schema
    )
    return start_idempotent_updates(
        fetches,
        lambda batch: table.merge(enrich_batch(batch)),
        warehouse,
        table.name,
        trigger_interval,
    )


def read_current_wiki(movies: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ``movies`` whose URL has been fetched so far, enriched from the latest fetch."""
    enriched = lookup_join(
        movies.select("movie_id", "title"),
        _wiki_by_title_table(warehouse).read(),
        ["title"],
        "inner",
    )
    return enriched.select(
        "movie_id", "title", "url", "fetch_id", "url_valid", "abstract"
    )


def fetch_health_table(warehouse: Warehouse) -> KeyedTable:
    """Return the table of hourly fetch counts by outcome.

    An hour's ``fetches`` count only increases, so it serves as the ordering column for upserts.
    """
    return KeyedTable(warehouse.audit, "fetch_health", ["hour_start"], ["fetches"])


def track_fetch_health(
    fetches: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert into :func:`fetch_health_table`. The state store holds every fetch id seen and one row per hour."""
    deduplicated = fetches.select("fetch_id", "fetched_at", "status").dropDuplicates(
        ["fetch_id"]
    )
    hourly = deduplicated.groupBy(window("fetched_at", "1 hour")).agg(
        expr("count(*) AS fetches"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in OUTCOME_CONDITIONS.items()
        ),
    )
    counts = hourly.selectExpr(
        "window.start AS hour_start", "fetches", *OUTCOME_CONDITIONS
    )
    table = fetch_health_table(warehouse).create(counts.schema)
    return start_idempotent_updates(
        counts, table.merge, warehouse, table.name, trigger_interval
    )
