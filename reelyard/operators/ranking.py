"""Top-k selection, globally or per group, and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc_nulls_last, expr, when


def latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest ``order`` values. Nulls sort lowest.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    return _deduplicate_by_key(df, keys, order, "max_by")


def earliest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Like :func:`latest`, but keep the row with the smallest ``order`` values."""
    return _deduplicate_by_key(df, keys, order, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_name: str
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    selected_row = expr(
        f"{agg_name}(struct({', '.join(value_columns)}), struct({', '.join(order)})) AS _winner"
    )
    output_columns = [
        column if column in keys else f"_winner.{column}" for column in df.columns
    ]
    return df.groupBy(*keys).agg(selected_row).selectExpr(*output_columns)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``. Each task keeps its local top ``k``, avoiding a full sort."""
    return df.orderBy(*order).limit(k)


def filter_top_k_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """Keep rows with one of the ``k`` highest distinct values of ``column``, or all rows if it has fewer values.

    Only the column's distinct values are shuffled, making this a cheap prefilter for a more expensive top-k.
    """
    top_values = top_k(df.select(column).distinct(), [desc_nulls_last(column)], k)
    cutoff = top_values.select(when(count(column) == k, F.min(column))).scalar()
    return df.where(cutoff.isNull() | (col(column) >= cutoff))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based rank in the ``place`` column.

    Spark applies the limit in each task before the shuffle, so a hot group shuffles only ``k`` rows per task.
    For ``k`` above 1000, raise ``spark.sql.optimizer.windowGroupLimitThreshold`` to keep this optimization.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("place", row_number).where(f"place <= {k}")
