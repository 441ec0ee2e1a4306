"""Incrementally maintain the top-k movies by ratio from a stream of revisions.

When a movie's ratio drops, a movie from outside the top k may have to replace it. To avoid a full
scan in every batch, a larger candidate set (the leaders table) is stored alongside the top k.
The candidates are always an exact prefix of the full ranking, and all movies are rescanned only
when too few candidates remain.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct
from pyspark.sql.streaming import StreamingQuery

from reelyard.operators.ranking import latest, top_k
from reelyard.plans.movies import TOP_MOVIE_COUNT, select_movie_values
from reelyard.revisions.states import (
    STATE_ORDER,
    current_movies_table,
    states_from_export,
    states_from_revisions,
)
from reelyard.sinks.warehouse import TableVersion, Warehouse
from reelyard.streaming.runner import start_idempotent_updates

TOP_RATIO_TABLE = "top_ratio"

_LEADERS_TABLE = "top_ratio_leaders"
_OUTPUT_COLUMNS = ("title", "budget", "revenue", "budget_revenue_ratio")


def _with_sort_key(states: DataFrame) -> DataFrame:
    """Return movies with an ascending sort key, ``standing``, that orders by ratio (descending, nulls last), then id."""
    sort_key = "struct(budget_revenue_ratio IS NULL AS unrated, -budget_revenue_ratio AS negated, movie_id)"
    return select_movie_values(states).selectExpr(
        f"{sort_key} AS standing", "movie_id", *_OUTPUT_COLUMNS
    )


@dataclass(frozen=True)
class TopRatioTable:
    """The ``live.top_ratio`` table of the top ``length`` movies, backed by up to ``reserve`` extra candidates."""

    warehouse: Warehouse
    length: int = TOP_MOVIE_COUNT
    reserve: int = 4 * TOP_MOVIE_COUNT

    def track(
        self,
        records: DataFrame,
        revisions: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Bootstrap the table from the export if it does not exist, then refresh it on every batch."""
        if TOP_RATIO_TABLE not in self.warehouse.live.tables():
            current_movies_table(self.warehouse).merge(states_from_export(records))
            self._publish(self._leaders_of_all())
        # The state store keeps each movie's latest revision, so batches contain only current rows.
        latest_states = latest(states_from_revisions(revisions), ["id"], STATE_ORDER)
        return start_idempotent_updates(
            latest_states,
            self._apply,
            self.warehouse,
            TOP_RATIO_TABLE,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        return self.warehouse.live.read(TOP_RATIO_TABLE)

    def _apply(self, batch: DataFrame) -> None:
        batch.persist()
        try:
            current_movies_table(self.warehouse).merge(batch)
            updates = _with_sort_key(batch)
            previous = self.warehouse.live.read(_LEADERS_TABLE)
            merged = previous.join(updates, "movie_id", "left_anti").unionByName(
                updates
            )
            # Drop rows past the previous cutoff: movies that were not scanned could outrank them.
            candidates = self._draft_leaders(
                merged.where(
                    col("standing") <= previous.selectExpr("max(standing)").scalar()
                )
            )
        finally:
            batch.unpersist()
        self._publish(
            candidates if candidates.rows >= self.length else self._leaders_of_all()
        )

    def _leaders_of_all(self) -> TableVersion:
        return self._draft_leaders(
            _with_sort_key(current_movies_table(self.warehouse).read())
        )

    def _draft_leaders(self, movies: DataFrame) -> TableVersion:
        return self.warehouse.live.draft(
            _LEADERS_TABLE, top_k(movies, [col("standing")], self.length + self.reserve)
        )

    def _publish(self, candidates: TableVersion) -> None:
        top_movies = top_k(
            self.warehouse.scan(candidates), [col("standing")], self.length
        )
        sorted_movies = sort_array(
            collect_list(struct("standing", "movie_id", *_OUTPUT_COLUMNS))
        )
        indexed = top_movies.select(posexplode(sorted_movies).alias("index", "movie"))
        ranked = indexed.selectExpr("index + 1 AS place", "movie.*").select(
            "movie_id", "place", *_OUTPUT_COLUMNS
        )
        self.warehouse.live.commit(
            {
                _LEADERS_TABLE: candidates,
                TOP_RATIO_TABLE: self.warehouse.live.draft(TOP_RATIO_TABLE, ranked),
            }
        )
