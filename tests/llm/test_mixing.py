import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from reelyard.llm.mixing import (
    mix_sources,
    schedule_sources,
    compute_temperature_shares,
)
from reelyard.llm.queries import mixing_schedule
from reelyard.llm.rows import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support.frames import to_multiset, get_physical_plan


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return spark.createDataFrame(
        enumerate(sources), "doc_id bigint, source string"
    ).coalesce(2)


def make_shares(spark, shares):
    return create_literal_df(spark, shares, "source string, share int")


def earliest_deadline_first(shares, num_slots):
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    served = Counter()
    for slot in range(num_slots):
        released = [
            source
            for source in sorted(weights)
            if math.floor(served[source] / weights[source]) <= slot
        ]
        source = min(
            released,
            key=lambda source: math.ceil((served[source] + 1) / weights[source]),
        )
        served[source] += 1
        assert all(
            abs(served[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
        yield source


@pytest.mark.parametrize("block_size", [1, 4])
def test_schedule_is_earliest_deadline_first_with_lag_under_one_block(
    spark, cluster_like, block_size
):
    shares = {"a": 17, "b": 7, "c": 7, "d": 5, "e": 1}
    documents = make_corpus(spark, {"a": 3000, "b": 400, "c": 500, "d": 400, "e": 100})
    rows = schedule_sources(
        documents, make_shares(spark, list(shares.items())), block_size
    ).collect()
    assert (
        sorted(row.doc_id for row in rows) == list(range(4400))
        and len({row.position for row in rows}) == 4400
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mix = sorted((row for row in rows if row.selected), key=lambda row: row.position)
    assert [row.position for row in mix] == list(range(len(mix))) and sum(
        row.source == "b" for row in mix
    ) == 400
    assert [row.source for row in mix[::block_size]] == list(
        earliest_deadline_first(shares, len(mix) // block_size)
    )


def test_mix_order_is_independent_of_partitioning(spark):
    documents = with_clashing_columns(
        make_corpus(spark, {"a": 90, "b": 30}), "slot", "draw", "range", "share"
    )
    shares = make_shares(spark, [("a", 1), ("b", 1)])
    mixed = mix_sources(documents, shares)
    scheduled = (
        schedule_sources(documents.repartition(5), shares)
        .where("selected")
        .orderBy("position")
        .collect()
    )
    assert mixed.columns == documents.columns and [row.source for row in scheduled] == [
        "a",
        "b",
    ] * 30 + ["a"]
    assert [row.doc_id for row in mixed.collect()] == [row.doc_id for row in scheduled]


def test_handles_nulls_duplicates_and_zero_or_missing_shares(spark):
    rows = [
        (1, None),
        (1, None),
        (None, None),
        (2, "a"),
        (3, "a"),
        (4, "unlisted"),
        (5, "zero"),
    ]
    shares = make_shares(
        spark, [(None, 1), (None, 1), ("a", 1), ("zero", 0), ("a", None)]
    )
    actual = schedule_sources(
        create_literal_df(spark, rows, "doc_id bigint, source string"), shares
    )
    expected = [
        (None, 0, True),
        (None, 1, True),
        ("a", 2, True),
        (None, 3, True),
        ("a", 5, False),
    ]
    expected += [("unlisted", None, False), ("zero", None, False)]
    assert to_multiset(actual.select("source", "position", "selected")) == to_multiset(
        expected
    )


def test_temperature_downsamples_largest_source_and_tiny_source_does_not_truncate_mix(
    spark,
):
    documents = make_corpus(spark, {"hot": 6400, "a": 1600, "b": 1600, "tiny": 1})
    counts = Counter(
        row.source
        for row in mix_sources(
            documents, compute_temperature_shares(documents)
        ).collect()
    )
    assert (
        counts["tiny"] == 1
        and min(counts["a"], counts["b"]) >= 1599
        and counts["hot"] == pytest.approx(4770, rel=0.01)
    )


def test_single_document_sources_do_not_truncate_mix(spark):
    singleton_sizes = {f"typo {i}": 1 for i in range(20)}
    documents = make_corpus(spark, {"a": 10_000, "b": 10_000} | singleton_sizes)
    counts = Counter(
        row.source
        for row in mix_sources(
            documents, compute_temperature_shares(documents)
        ).collect()
    )
    assert min(counts["a"], counts["b"]) >= 9999 and all(
        counts[source] == 1 for source in singleton_sizes
    )


def test_long_tail_sources_are_interleaved_with_lag_under_one_block(
    spark, cluster_like
):
    sizes = {"hot": 20_000} | {
        f"site {rank}": 1 + 2000 // rank for rank in range(1, 20_000)
    }
    documents = make_corpus(spark, sizes)
    total = sum(sizes.values())
    rows = schedule_sources(
        documents, documents.groupBy("source").count().toDF("source", "share")
    ).collect()
    assert (
        len({row.position for row in rows})
        == len({(row.source, row.block) for row in rows})
        == total
    )
    for row in rows:
        assert row.block < sizes[row.source] and row.release <= row.slot < row.deadline
        assert (
            row.weight * row.slot - row.block < 1
            and row.block + 1 - row.weight * (row.slot + 1) < 1
        )
        assert 0.49 < row.weight * total / sizes[row.source] < 1.03
    assert sum(row.selected for row in rows) > 0.97 * total


def test_many_uneven_sources_meet_target_counts(spark):
    sizes = {f"small {i}": 50 for i in range(300)} | {
        f"large {i}": 55 for i in range(200)
    }
    documents = make_corpus(spark, sizes)
    scale_factor = sum(sizes.values()) / sum(map(math.sqrt, sizes.values()))
    targets = {
        source: min(size, round(math.sqrt(size) * scale_factor))
        for source, size in sizes.items()
    }
    counts = Counter(
        row.source
        for row in mix_sources(
            documents, compute_temperature_shares(documents)
        ).collect()
    )
    assert counts.total() >= sum(targets.values())
    assert all(0 <= counts[source] - target <= 1 for source, target in targets.items())


def test_fractional_shares_are_earliest_deadline_first_across_segments(spark):
    sizes = {"a": 3001, "b": 1103, "c": 701, "d": 97, "e": 13, "f": 7}
    shares = create_literal_df(
        spark,
        [(source, size / 7) for source, size in sizes.items()],
        "source string, share double",
    )
    mix = mix_sources(make_corpus(spark, sizes), shares).collect()
    assert [row.source for row in mix] == list(
        earliest_deadline_first(sizes, sum(sizes.values()))
    )


def test_pooled_sources_keep_proportional_weights(spark):
    sizes = {"hot": 40_000} | {f"site {i}": 1 + i % 37 for i in range(200)}
    documents = make_corpus(spark, sizes)
    rows = schedule_sources(
        documents, compute_temperature_shares(documents, exponent=1)
    ).collect()
    doc_weights = [row.weight / sizes[row.source] for row in rows]
    assert min(doc_weights) == pytest.approx(max(doc_weights)) and len(
        {row.slot for row in rows}
    ) == len(rows)
    assert all(row.selected and row.release <= row.slot < row.deadline for row in rows)


def test_empty_input_returns_no_rows(spark):
    empty_df = create_literal_df(spark, [], "doc_id bigint, source string")
    assert mix_sources(empty_df, compute_temperature_shares(empty_df)).count() == 0


def test_schedules_sample_documents_without_python_udfs_or_text_scan(spark, data_root):
    schedule = mixing_schedule(spark, str(data_root / "sf0.001"))
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|text", get_physical_plan(schedule)
    )
    assert len({row.position for row in schedule.collect()}) == 200


def test_scheduling_shuffles_text_once(spark, cluster_like, capsys):
    documents = spark.range(50).selectExpr(
        "id AS doc_id", "string(id % 2) AS source", "string(id) AS text"
    )
    schedule_sources(documents, compute_temperature_shares(documents)).explain(
        "formatted"
    )
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert sum(") Exchange\n" in node and "row#" in node for node in plan_nodes) == 1
