import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from reelyard.operators.ordering import OrderedRows, with_row_number
from reelyard.operators.ranking import earliest, latest, top_k_per_group
from tests.support.frames import to_multiset

pytestmark = pytest.mark.usefixtures("cluster_like")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame with a hot key, a null key, and a run of null values longer than one slice."""
    return spark.range(600).selectExpr(
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN string(id) WHEN 2 THEN 'warm' ELSE 'hot' END AS team",
        "id * 7 % 601 AS turn",
        "CASE WHEN turn NOT BETWEEN 100 AND 400 AND id % 3 > 0 THEN id % 17 END AS value",
    )


@pytest.mark.parametrize("group", [[], ["team"]])
def test_sliced_results_match_native_window_functions(rows, group):
    ordered = (
        OrderedRows.of(rows, ["turn"], group)
        .with_previous("a", "value")
        .with_next("b", "value")
    )
    actual_df = (
        ordered.with_total_before("c", "value")
        .with_total_after("d", "value")
        .to_frame()
    )
    window = f"OVER ({'PARTITION BY team' if group else ''} ORDER BY turn ROWS BETWEEN"
    preceding = f"{window} UNBOUNDED PRECEDING AND 1 PRECEDING)"
    following = f"{window} 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    expected_df = rows.selectExpr(
        "*",
        f"last(value, true) {preceding}",
        f"first(value, true) {following}",
        f"coalesce(sum(value) {preceding}, 0)",
        f"coalesce(sum(value) {following}, 0)",
    )
    assert to_multiset(actual_df) == to_multiset(expected_df)


def test_splits_hot_key_into_slices(rows):
    slice_sizes = to_multiset(
        OrderedRows.of(rows, ["turn"], ["team"]).stored.select("_slice")
    )
    assert max(slice_sizes.values()) < 1.3 * 600 / 8


def test_distributes_slices_evenly_across_partitions(rows):
    filled_df = (
        OrderedRows.of(rows, ["turn"], ["team"])
        .with_previous("before", "value")
        .to_frame()
    )
    partition_sizes = to_multiset(
        row[:1] for row in filled_df.select(spark_partition_id(), "before").collect()
    )
    assert max(partition_sizes.values()) < 1.3 * 600 / 8


def test_row_numbers_are_consecutive_in_byte_order(spark):
    texts = [
        f"{letter}{i}" for letter in ("a", "B", "é", "\uff21", "🎬") for i in range(40)
    ]
    numbered_df = with_row_number(
        spark.createDataFrame(zip(texts), "text string"), ["text"], "number"
    )
    assert dict(numbered_df.collect()) == {
        text: row_number
        for row_number, text in enumerate(sorted(texts, key=str.encode), 1)
    }


def test_row_numbers_restart_per_group(rows):
    labelled_df = rows.selectExpr(
        "if(team = 'hot', 'hot', 'it\\'s not') AS label", "turn"
    )
    expected_df = labelled_df.selectExpr(
        "*", "row_number() OVER (PARTITION BY label ORDER BY turn)"
    )
    assert to_multiset(
        with_row_number(labelled_df, ["turn"], "number", per="label")
    ) == to_multiset(expected_df)


def test_row_number_handles_empty_input(rows):
    numbered_df = with_row_number(rows.where("false"), ["turn"], "number")
    assert numbered_df.collect() == [] and numbered_df.dtypes[-1] == (
        "number",
        "bigint",
    )


def test_top_k_per_group(rows):
    ranked_df = rows.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY value DESC, turn) AS place"
    )
    assert to_multiset(
        top_k_per_group(rows, ["team"], [desc("value"), col("turn")], 5)
    ) == to_multiset(ranked_df.where("place <= 5"))


def test_latest_and_earliest_return_entire_rows(spark):
    versions = [(1, None, "first"), (1, 5, "middle"), (1, 9, None), (1, 9, None)]
    df = spark.createDataFrame(versions, "k int, at int, v string")
    assert to_multiset(latest(df, ["k"], ["at"])) == to_multiset([(1, 9, None)])
    assert to_multiset(earliest(df, ["k"], ["at"])) == to_multiset([(1, None, "first")])
