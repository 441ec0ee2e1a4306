"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from reelyard.filesystem import HadoopFolder
from reelyard.operators.sizing import is_small
from reelyard.session import is_local

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Small row groups let many tasks read back what a single task wrote.
ROW_GROUP_BYTES = 8 << 20

_active_temp_dir: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelyard-"))
    return sc.getCheckpointDir()


def new_output_location(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for use when the caller specifies no output path."""
    return f"{get_shared_dir(spark)}/reelyard-{label}-{uuid.uuid4().hex}"


@functools.cache
def _get_scratch_dir(spark: SparkSession, parent: str) -> str:
    return HadoopFolder(spark, parent).create_temporary_child("reelyard-scratch")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it.

    This truncates the lineage like a checkpoint, but still allows column pruning and gives the
    optimizer accurate size statistics. The table is kept until the application ends.
    """
    return _write_scratch_table(df, _active_temp_dir.get())


@contextmanager
def passing_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the table when the block exits. Intended for large tables.

    Any result derived from it must be written inside the block.
    """
    with _create_temp_dir(df.sparkSession) as folder:
        yield _write_scratch_table(df, folder)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete all scratch tables that this thread created within the block.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    materialize_in_outer_scope = functools.partial(
        _write_scratch_table, folder=_active_temp_dir.get()
    )
    with _create_temp_dir(spark) as folder:
        token = _active_temp_dir.set(folder)
        try:
            yield materialize_in_outer_scope
        finally:
            _active_temp_dir.reset(token)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, which Spark needs before it cleans up shuffle files of finished stages."""
    spark._jvm.java.lang.System.gc()


def _create_temp_dir(spark: SparkSession) -> AbstractContextManager[str]:
    return HadoopFolder(
        spark, _get_scratch_dir(spark, get_shared_dir(spark))
    ).passing_child()


def _write_scratch_table(df: DataFrame, folder: str | None) -> DataFrame:
    spark = df.sparkSession
    location = (
        f"{folder or _get_scratch_dir(spark, get_shared_dir(spark))}/{uuid.uuid4().hex}"
    )
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless it is small. Use before a single ``lookup_join``, which scans large inputs twice."""
    return df if is_small(df) else materialize(df)


def materialize_and_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows that match a SQL condition in the same pass."""
    observation = Observation()
    materialized = materialize(
        df.observe(observation, expr(f"count_if({condition}) AS matches"))
    )
    return materialized, observation.get["matches"]
