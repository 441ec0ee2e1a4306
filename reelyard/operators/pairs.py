"""Pair generation for co-occurrence analysis."""

from pyspark.sql import DataFrame

from reelyard.operators.sizing import fixed_partition_count


def explode_pairs(df: DataFrame, array_column: str) -> DataFrame:
    """Explode a sorted array of distinct elements into one row per pair ``low < high``.

    Use this when the output needs explicit pairs. Aggregate identical arrays first so each is exploded only once.
    Rows are repartitioned by the lower element, so a large array does not create a straggler task.
    """
    other_columns = [column for column in df.columns if column != array_column]
    exploded = df.where(f"size({array_column}) > 1").selectExpr(
        "*", f"posexplode({array_column}) AS (_index, low)"
    )
    suffixes = exploded.selectExpr(
        *other_columns,
        "low",
        f"slice({array_column}, _index + 2, size({array_column})) AS _highs",
    )
    repartitioned = suffixes.where("size(_highs) > 0").repartition(
        fixed_partition_count(df), "low", "_highs"
    )
    return repartitioned.selectExpr(*other_columns, "low", "explode(_highs) AS high")
