"""Cell-level validation of raw values that the load would silently convert to null."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, sign, when

from reelyard.functions.cells import present
from reelyard.functions.lists import is_list
from reelyard.operators.frames import with_pushdown_barrier
from reelyard.operators.sizing import ensure_parallelism
from reelyard.plans.staging import CELL_PARSERS
from reelyard.schemas import LIST_COLUMNS, RECORD_COLUMNS
from reelyard.sinks.warehouse import Warehouse

QUARANTINE_TABLE = "quarantined_records"

_NUMERIC_COLUMNS = ("id", "budget", "revenue", "vote_average")
_NUMERIC_AND_DATE_COLUMNS = (*_NUMERIC_COLUMNS, "release_date")


def _validate_cells(cells: DataFrame) -> DataFrame:
    """Validate ``column_name`` and ``raw_value`` rows, adding ``is_missing``, ``is_zero`` and a failure ``reason``."""
    sign_exprs = (
        when(col("column_name") == name, sign(CELL_PARSERS[name]("raw_value")))
        for name in _NUMERIC_AND_DATE_COLUMNS
    )
    parsed = cells.withColumns(
        {
            "is_missing": present("raw_value").isNull(),
            "sign": coalesce(*sign_exprs),
            "is_list": is_list(f"if(column_name IN {LIST_COLUMNS}, raw_value, NULL)"),
        }
    )
    return with_pushdown_barrier(parsed).selectExpr(
        *cells.columns,
        "is_missing",
        f"column_name IN {_NUMERIC_COLUMNS} AND sign = 0 AS is_zero",
        f"""CASE WHEN is_missing THEN if(column_name = 'id', 'no_id', NULL)
                 WHEN column_name IN {_NUMERIC_COLUMNS} AND sign IS NULL THEN 'bad_number'
                 WHEN column_name = 'release_date' AND sign IS NULL THEN 'bad_year'
                 WHEN column_name IN {LIST_COLUMNS} AND NOT is_list THEN 'bad_list' END AS reason""",
    )


def quarantine_invalid_records(records: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write invalid records unmodified to ``audit.quarantined_records`` and return their invalid cells."""
    parse_failures = {
        name: CELL_PARSERS[name](name).isNull() for name in _NUMERIC_AND_DATE_COLUMNS
    }
    parse_failures |= {name: ~is_list(name) for name in LIST_COLUMNS}
    invalid_conditions = (
        parse_failed & present(name).isNotNull()
        for name, parse_failed in parse_failures.items()
    )
    warehouse.audit.replace(
        {
            QUARANTINE_TABLE: ensure_parallelism(records).where(
                reduce(or_, invalid_conditions, present("id").isNull())
            )
        }
    )
    quarantined = warehouse.audit.read(QUARANTINE_TABLE)
    cells = quarantined.unpivot(
        "record_no", list(RECORD_COLUMNS), "column_name", "raw_value"
    )
    return (
        _validate_cells(cells)
        .where("reason IS NOT NULL")
        .select(*cells.columns, "reason")
    )


def profile_columns(records: DataFrame) -> DataFrame:
    """Profile each loaded column: missing, invalid, valid and zero counts, cardinality and maximum length.

    Values are aggregated first, so each distinct value is validated only once per column.
    """
    # A zero-weight placeholder record ensures one output row per column, even for empty input.
    placeholder = records.sparkSession.sql("SELECT 0 AS weight")
    weighted = ensure_parallelism(records).selectExpr(*RECORD_COLUMNS, "1 AS weight")
    padded = weighted.unionByName(placeholder, allowMissingColumns=True)
    cells = padded.unpivot("weight", list(RECORD_COLUMNS), "column_name", "raw_value")
    value_counts = cells.groupBy("column_name", "raw_value").agg(
        expr("sum(weight) AS cells")
    )
    return (
        _validate_cells(value_counts)
        .groupBy("column_name")
        .agg(
            expr("sum(if(is_missing, cells, 0)) AS missing_cells"),
            expr(
                "sum(if(NOT is_missing AND reason IS NOT NULL, cells, 0)) AS bad_cells"
            ),
            expr("sum(if(NOT is_missing AND reason IS NULL, cells, 0)) AS good_cells"),
            expr("sum(if(is_zero, cells, 0)) AS zero_cells"),
            expr("count_if(NOT is_missing) AS distinct_texts"),
            expr("max(length(raw_value)) FILTER (WHERE NOT is_missing) AS max_length"),
        )
    )
