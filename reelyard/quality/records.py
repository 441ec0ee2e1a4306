"""Record-level checks and repairs on the export, ordered by ``record_no``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from reelyard.functions.cells import leading_year, whole_number
from reelyard.functions.digests import hash_columns
from reelyard.operators.joins import lookup_join
from reelyard.operators.ordering import OrderedRows
from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.movies import normalize_records
from reelyard.plans.staging import clean_records
from reelyard.schemas import STAGED_COLUMNS
from reelyard.scratch import materialize

# A record split inside its overview field produces a head row and a tail row whose values are shifted left.
_HEAD_POPULATED_COLUMNS = ("id", "budget", "genres")
_TAIL_EMPTY_COLUMNS = ("runtime", "title", "vote_average", "vote_count")
_HEAD_EMPTY_COLUMNS = (
    "production_companies",
    "release_date",
    "revenue",
    *_TAIL_EMPTY_COLUMNS,
)
_TAIL_COLUMN_MAPPING = {
    "production_companies": "genres",
    "release_date": "id",
    "revenue": "original_language",
    "title": "production_companies",
    "vote_average": "release_date",
}


def forward_fill_years(records: DataFrame) -> DataFrame:
    """Return each record's ``year`` and ``filled_year``, the last non-null year up to and including that record."""
    years = OrderedRows.of(
        records.select("record_no", leading_year("release_date").alias("year")),
        ["record_no"],
    )
    filled = years.with_previous("earlier_year", "year").to_frame()
    return filled.selectExpr(
        "record_no", "year", "coalesce(year, earlier_year) AS filled_year"
    )


def rejoin_split_records(records: DataFrame) -> DataFrame:
    """Merge the head row of each split record with the tail row directly after it, and return the staged movies."""

    def all_null(columns: tuple[str, ...]):
        return expr(f"coalesce({', '.join(columns)}) IS NULL")

    has_id = whole_number("id").isNotNull()
    realigned_cols = [
        col(source_col).alias(target_col)
        for target_col, source_col in _TAIL_COLUMN_MAPPING.items()
    ]
    # Intact records carry only their record_no, which keeps the sorted rows narrow.
    fragments = records.select(
        "record_no",
        when(
            all_null(_HEAD_EMPTY_COLUMNS) & has_id, struct(*_HEAD_POPULATED_COLUMNS)
        ).alias("head"),
        when(all_null(_TAIL_EMPTY_COLUMNS) & ~has_id, struct(*realigned_cols)).alias(
            "tail"
        ),
    )
    paired = (
        OrderedRows.of(fragments, ["record_no"])
        .with_next("next", "struct(record_no, tail)")
        .to_frame()
    )
    rejoined = paired.where("head IS NOT NULL AND next.tail IS NOT NULL").selectExpr(
        "record_no", "next.record_no AS tail_record_no", "head.*", "next.tail.*"
    )
    return clean_records(rejoined, "record_no", "tail_record_no")


def reconcile_records(records: DataFrame) -> DataFrame:
    """Return each record's load outcome in ``fate``: ``loaded``, ``no_id``, ``repeat`` or ``conflict``.

    Duplicates are detected by a hash of the staged columns to avoid shuffling text.
    """
    staged = normalize_records(ensure_parallelism(records), "record_no")
    hashed = materialize(
        staged.select(
            "record_no",
            expr("id AS movie_id"),
            hash_columns(*STAGED_COLUMNS).alias("movie"),
        )
    )
    records_with_id = hashed.where("movie_id IS NOT NULL")
    hash_groups = records_with_id.groupBy("movie").agg(
        expr("min(record_no) AS first_no"), expr("count(*) AS records")
    )
    version_counts = records_with_id.groupBy("movie_id").agg(
        expr("count(DISTINCT movie) AS versions")
    )
    enriched = lookup_join(hashed, hash_groups.where("records > 1"), ["movie"])
    enriched = lookup_join(
        enriched, version_counts.where("versions > 1"), ["movie_id"], keys_from=hashed
    )
    return enriched.selectExpr(
        "record_no",
        "movie_id",
        """CASE WHEN movie_id IS NULL THEN 'no_id'
                WHEN record_no > first_no THEN 'repeat'
                WHEN versions > 1 THEN 'conflict'
                ELSE 'loaded' END AS fate""",
        "CASE WHEN movie_id IS NOT NULL THEN coalesce(first_no, record_no) END AS kept_record_no",
    )
