"""Size-based heuristics for joins and partitioning. They affect performance only, never results."""

import re

from pyspark.sql import DataFrame, SparkSession

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_SPLIT_SIZE_SETTING = "spark.sql.files.maxPartitionBytes"
_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

_MIN_REPARTITION_BYTES = 1 << 20

# Estimates are based on compressed sizes, so the small-table cutoff is well below the broadcast threshold.
_SMALL_TABLE_FRACTION = 0.2


def get_setting_bytes(spark: SparkSession, name: str) -> int:
    """Return a Spark size setting in bytes, parsing any unit suffix, as in ``10MB``."""
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", spark.conf.get(name).strip().lower()
    ).groups()
    return int(amount) * 1024 ** _SIZE_UNITS.index(unit)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by ``df.explain("cost")``, which uses file sizes for a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the session's broadcast join threshold."""
    return estimate_size_bytes(df) <= get_setting_bytes(
        df.sparkSession, _BROADCAST_THRESHOLD_SETTING
    )


def is_small(df: DataFrame) -> bool:
    """Return whether processing ``df`` in a single task would be faster than running an extra job to detect skew."""
    return estimate_size_bytes(df) <= _SMALL_TABLE_FRACTION * get_setting_bytes(
        df.sparkSession, _BROADCAST_THRESHOLD_SETTING
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before any adaptive coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def fixed_partition_count(df: DataFrame) -> int:
    """Return a partition count for a shuffle that AQE must not coalesce: the session's, or fewer for small inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        get_shuffle_partitions(df.sparkSession),
        max(num_cores, estimate_size_bytes(df) // _MIN_REPARTITION_BYTES),
    )


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks for ``size_bytes`` of files: one per input split, and at least one per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        size_bytes // get_setting_bytes(spark, _SPLIT_SIZE_SETTING),
    )


def ensure_parallelism(df: DataFrame, uneven_files: bool = False) -> DataFrame:
    """Repartition an input whose scan would leave cores idle, ahead of expensive per-row work.

    The shuffle is skipped if the input has a full split per core. It is also skipped if the input has
    at least one file per core, unless ``uneven_files`` is set.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    full_parallelism_bytes = num_cores * get_setting_bytes(
        df.sparkSession, _SPLIT_SIZE_SETTING
    )
    if not _MIN_REPARTITION_BYTES < estimate_size_bytes(df) < full_parallelism_bytes:
        return df
    needs_repartition = len(df.inputFiles()) < num_cores or (
        uneven_files and not is_small(df)
    )
    return df.repartition(num_cores) if needs_repartition else df
