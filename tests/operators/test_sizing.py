"""Tests that size-based optimizations choose the expected plan and never change results."""

import pytest
from pyspark.sql.functions import spark_partition_id

from reelyard.operators.frames import with_pushdown_barrier
from reelyard.operators.joins import prefilter_by_keys
from reelyard.operators.sizing import get_setting_bytes, ensure_parallelism
from reelyard.scratch import materialize
from reelyard.sinks.keyed import KeyedTable
from tests.support.frames import to_multiset, get_physical_plan, session_settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    ("text", "size"),
    [("-1", -1), ("77", 77), ("5b", 5), ("3k", 3072), ("10MB", 10 << 20)],
)
def test_parses_size_settings_with_optional_units(spark, text, size):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: text}):
        assert get_setting_bytes(spark, BROADCAST_THRESHOLD_KEY) == size


def test_repartitions_large_file_but_not_small_file(spark):
    large_df, small_df = (
        materialize(spark.range(0, num_rows, 1, 1).selectExpr("xxhash64(id) AS id"))
        for num_rows in (200_000, 9)
    )
    num_partitions = (
        ensure_parallelism(large_df).select(spark_partition_id()).distinct().count()
    )
    assert (
        num_partitions == spark.sparkContext.defaultParallelism
        and ensure_parallelism(small_df) is small_df
    )


def test_prefilters_only_when_keys_can_be_broadcast(spark):
    df = spark.range(1000)
    keys_df = spark.range(3).union(spark.range(2))
    assert to_multiset(prefilter_by_keys(df, keys_df, ["id"])) == to_multiset(
        spark.range(3)
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}):
        assert prefilter_by_keys(df, keys_df, ["id"]) is df


def test_reads_small_delta_without_shuffling_base_table(spark, warehouse):
    table = KeyedTable(warehouse.live, "state", ["key"], ["version"])
    table.merge(spark.range(20_000).selectExpr("nullif(id, 0) AS key", "5 AS version"))
    table.merge(
        spark.createDataFrame(
            [(None, 6), (1, 4), (2, 7), (-1, 1)], "key bigint, version int"
        )
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "50k"}):
        df = table.read()
        assert "BroadcastHashJoin LeftAnti" in get_physical_plan(df)
        assert df.count() == 20_001 and to_multiset(
            df.where("version <> 5")
        ) == to_multiset([(None, 6), (2, 7), (-1, 1)])


def test_pushdown_barrier_prevents_inlining_column_into_filters(spark):
    hashed_df = spark.range(9).selectExpr("id", "crc32(string(id)) AS code")
    filtered_df = with_pushdown_barrier(hashed_df).where("code % 2 = 0")
    assert get_physical_plan(filtered_df).count("crc32") == 1 and to_multiset(
        filtered_df
    ) == to_multiset(hashed_df.where("code % 2 = 0"))
