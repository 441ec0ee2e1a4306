"""Scalability tests: physical plan checks and correctness under task retries."""

import re

import pytest
from pyspark import TaskContext

from reelyard.jobs import get_jobs_by_name
from reelyard.operators.ordering import with_row_number
from reelyard.plans.staging import stage_records
from reelyard.sources.tables import read_table
from tests.support.frames import to_multiset, get_physical_plan, run_reference_sql

pytestmark = pytest.mark.usefixtures("cluster_like")

JOBS = get_jobs_by_name()


def failing_once(df):
    """Return the rows unchanged, but fail each task's first attempt after it has emitted all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor was lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize(
    "name",
    [
        "forward_fill_year",
        "repair_split_records",
        "ratio_outliers",
        "company_portfolio",
    ],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(spark, awkward_dir, name):
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoop",
        get_physical_plan(JOBS[name](spark, awkward_dir)),
    )


def test_top_n_per_genre_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"row_number\(\), 100, Partial",
        get_physical_plan(JOBS["top_ratio_per_genre"](spark, awkward_dir)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    conflicts_plan = get_physical_plan(JOBS["shared_url_conflicts"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<id:string,release_date:string,title:string>"
        in conflicts_plan
    )
    assert "LessThan(status,400)" in get_physical_plan(
        JOBS["page_paragraphs"](spark, awkward_dir)
    )


def test_row_numbers_are_contiguous_after_task_retries(spark):
    numbered = with_row_number(spark.range(1000), ["id"], "number", refine=failing_once)
    assert to_multiset(numbered) == to_multiset(
        (value, value + 1) for value in range(1000)
    )


def test_records_are_staged_and_counted_exactly_once_after_task_retries(
    spark, awkward_dir, warehouse
):
    stage_records(
        failing_once(read_table(spark, awkward_dir, "movie_records")), warehouse
    )
    expected = to_multiset(run_reference_sql(awkward_dir, "stage_movies"))
    assert to_multiset(warehouse.loading.read("movies")) == expected
    assert warehouse.loading.tables()["movies"].rows == expected.total()
