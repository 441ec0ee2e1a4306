"""Helpers for composing DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union the DataFrames, prepending a ``label_col`` column with the mapping key of each row's source."""
    return union_all(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so that each column is computed once, however many downstream filters use it.

    The optimizer inlines a column's full expression into every filter it pushes down. For parsed columns
    this repeats the work and quickly makes the generated code too large for the JVM to compile.
    Filters cannot be pushed past a generator. It also blocks column pruning, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")
