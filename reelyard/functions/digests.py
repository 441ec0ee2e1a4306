"""Compact hashes for wide values that are only compared for equality."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def hash_columns(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, to shuffle instead of the full values."""
    # Spark's hash skips nulls, so also hash a null indicator for each column.
    hash_args = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return expr(
        f"struct(xxhash64(0, {hash_args}) AS high, xxhash64(1, {hash_args}) AS low)"
    )
