"""Start streaming queries that checkpoint to the warehouse they write to."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from reelyard.scratch import passing_tables
from reelyard.sinks.warehouse import Warehouse

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_START_LOCK = threading.Lock()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch's new or updated rows and its id. The last batch may be replayed.

    The query triggers every ``trigger_interval``, such as ``'1 minute'``. Without an interval, it processes all
    available data and stops.
    """

    def process_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with passing_tables(warehouse.spark):
            process_batch(batch, batch_id)

    writer = stream.writeStream.option(
        "checkpointLocation", f"{warehouse.root}/progress/{checkpoint_name}"
    )
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(stream.sparkSession):
        return (
            triggered_writer.outputMode("update")
            .foreachBatch(process_with_cleanup)
            .start()
        )


def start_idempotent_updates(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    checkpoint_name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, for an idempotent ``process_batch`` that does not need the batch id."""
    return start_foreach_batch(
        stream,
        lambda batch, _: process_batch(batch),
        warehouse,
        checkpoint_name,
        trigger_interval,
    )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Enable RocksDB while a query starts and copies the session config, unless a state store is already configured.

    The queries keep every id they have seen in state, which may outgrow the JVM heap.
    """
    with _START_LOCK:
        if spark.conf.get(STATE_STORE_SETTING, None):
            yield
            return
        spark.conf.set(STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            spark.conf.unset(STATE_STORE_SETTING)
