"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct, xxhash64

# ``version`` is a hash of the text, which distinguishes rows that have the same id but different text.
TEXT_KEY = ["doc_id", "version"]


def row_as_struct(df: DataFrame, exclude: Collection[str] = ()) -> Column:
    """Pack all columns except ``exclude`` into a ``row`` struct, so they cannot collide with intermediate columns."""
    columns = [name for name in df.columns if name.lower() not in exclude]
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in columns)).alias(
        "row"
    )


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``version``, ``text`` and any ``extra_cols``."""
    return documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("text").alias("version"),
        "text",
        *extra_cols,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals in the query plan. Unlike ``createDataFrame``, it needs no Python workers."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(
        inline(records.cast(f"array<struct<{schema}>>"))
    )
