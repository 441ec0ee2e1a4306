"""Skew-aware joins against keyed lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from reelyard.operators.sizing import (
    estimate_size_bytes,
    fits_broadcast,
    is_small,
    get_shuffle_partitions,
)

_SALT_COLUMN = "_salt"

# At most this many keys are salted. Milder skew is left to adaptive query execution.
MAX_HOT_KEYS = 1000

# Salted keys are hash-partitioned, so too few salts would be distributed unevenly.
MIN_SALTS = 256

# Prefiltering pays off when a table is this many times larger than the set of keys being looked up.
_SELECTIVE_LOOKUP_FACTOR = 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that has few rows per key.

    Uses a plain join if ``lookup_df`` fits the broadcast threshold, which avoids a shuffle, or if ``df``
    is too small for skew to matter. Otherwise, two passes over the join keys of ``df`` detect hot keys.
    Rows with a hot key are salted across all partitions, and only the matching lookup rows are
    replicated. If ``df`` is expensive to compute, pass a materialized table with the same key
    distribution as ``keys_from`` to use for hot key detection.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if any(
        df.schema[key].dataType.simpleString()
        != lookup_df.schema[key].dataType.simpleString()
        for key in keys
    ):
        raise TypeError(
            f"The join keys {list(keys)} differ in type between the two sides"
        )
    key_source = df if keys_from is None else keys_from
    if is_small(key_source) or fits_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), how)

    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_salts = max(num_partitions, MIN_SALTS)
    hot_key_fraction = max(0.5 / num_partitions, 1 / MAX_HOT_KEYS)
    is_hot = _hot_key_condition(key_source, keys, hot_key_fraction)
    if not is_hot:
        return df.join(lookup_df, list(keys), how)
    # The salt is independent of row order, so a retried task sends every row to the same partition.
    row_hash = f"xxhash64(spark_partition_id(), {', '.join(f'`{column}`' for column in df.columns)})"
    salted = df.withColumn(
        _SALT_COLUMN, expr(f"if({is_hot}, int(pmod({row_hash}, {num_salts})), 0)")
    )
    replicated = lookup_df.withColumn(
        _SALT_COLUMN, expr(f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _hot_key_condition(
    df: DataFrame, keys: Sequence[str], min_fraction: float
) -> str | None:
    """Return a SQL predicate matching keys found in more than ``min_fraction`` of the rows, or None if there are none."""
    key_hash = f"xxhash64({', '.join(keys)})"

    def build_in_predicate(hashes: Sequence[int]) -> str | None:
        return (
            f"{key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
            if hashes
            else None
        )

    # freqItems has no false negatives but can return false positives, so verify its candidates with exact counts.
    is_candidate = build_in_predicate(
        df.selectExpr(f"{key_hash} AS key").freqItems(["key"], min_fraction).first()[0]
    )
    if not is_candidate:
        return None
    counts = dict(
        df.groupBy(expr(f"if({is_candidate}, {key_hash}, NULL)"))
        .count()
        .coalesce(1)
        .collect()
    )
    threshold = max(min_fraction * sum(counts.values()), 1)
    return build_in_predicate(
        [
            value
            for value, count in counts.items()
            if value is not None and count > threshold
        ]
    )


def prefilter_by_keys(
    df: DataFrame, filter_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``filter_df`` before a shuffle, if a broadcast semi join can do so cheaply.

    Otherwise ``df`` is returned unchanged, so the caller must still join with ``filter_df``.
    """
    filter_keys = filter_df.select(*keys)
    if fits_broadcast(filter_keys) and _SELECTIVE_LOOKUP_FACTOR * estimate_size_bytes(
        filter_keys
    ) < estimate_size_bytes(df):
        return df.join(filter_keys, list(keys), "left_semi")
    return df


def update_from(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    flag_column: str = "updated",
) -> DataFrame:
    """Overwrite matching ``target`` rows with the column values in ``updates``, including nulls.

    ``updates`` must have one row per key. No rows are inserted or deleted, and ``flag_column`` marks the matched rows.
    """
    value_columns = [column for column in updates.columns if column not in keys]
    changes = updates.select(*keys, struct(*value_columns).alias("_new"))
    update_exprs = {
        column: expr(f"if(_new IS NULL, {column}, _new.{column})")
        for column in value_columns
    }
    output_columns = [column for column in target.columns if column != flag_column]
    return (
        lookup_join(target, changes, keys)
        .withColumns(update_exprs)
        .selectExpr(*output_columns, f"_new IS NOT NULL AS {flag_column}")
    )
