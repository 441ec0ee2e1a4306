"""Tests that approximate aggregations stay within their documented error bounds."""

import math
from collections import defaultdict
from decimal import Decimal

import pytest

from reelyard.definitions import prepend_dependency_ctes
from reelyard.reports.catalog import estimate_distinct_counts
from reelyard.reports.genres import QUANTILES, estimate_ratio_quantiles
from reelyard.reports.queries import approx_distinct_counts, approx_ratio_quantiles
from tests.support.frames import to_multiset, run_reference_sql

EXACT_COUNTS_SQL = """-- uses: staged_records, text_members
SELECT if(grouping(decade) = 1, 'all', coalesce(decade::VARCHAR, 'unknown')),
    count(DISTINCT record_no), count(DISTINCT id), count(DISTINCT title), count(DISTINCT member_id)
FROM (SELECT *, year // 10 * 10 AS decade FROM staged_records WHERE source = 'export')
LEFT JOIN text_members ON list_text = production_companies
GROUP BY ROLLUP (decade)
"""
GENRE_RATIOS_SQL = """-- uses: movie_genres
SELECT genres_id, budget_revenue_ratio FROM movie_genres WHERE budget_revenue_ratio IS NOT NULL
"""


def test_distinct_counts_are_exact_on_small_data(spark, dataset):
    expected = run_reference_sql(
        dataset, statement=prepend_dependency_ctes(EXACT_COUNTS_SQL)
    )
    assert to_multiset(approx_distinct_counts(spark, dataset)) == to_multiset(expected)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    columns = (
        "id",
        "string(id) AS title",
        "1999 AS year",
        "'[]' AS production_companies",
    )
    staged = spark.range(300_000).selectExpr(*columns)
    original, doubled = (
        estimate_distinct_counts(df).where("period = 'all'").first()
        for df in (staged, staged.union(staged))
    )
    assert (original.movie_ids, original.titles) == pytest.approx(
        (300_000, 300_000), rel=0.02
    )
    assert doubled == ("all", 600_000, original.movie_ids, original.titles, 0)


def test_quantiles_are_input_values_within_rank_error(spark, dataset):
    ratios = defaultdict(list)
    for genre, ratio in sorted(
        run_reference_sql(dataset, statement=prepend_dependency_ctes(GENRE_RATIOS_SQL))
    ):
        ratios[genre].append(ratio)
    actual = approx_ratio_quantiles(spark, dataset).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        (genre, len(values)) for genre, values in ratios.items()
    )
    for row in actual:
        for name, quantile in QUANTILES.items():
            min_rank = math.floor((quantile - 0.005) * row.movies)
            max_rank = math.ceil((quantile + 0.005) * row.movies)
            assert row[name] in ratios[row.genres_id][max(min_rank - 1, 0) : max_rank]


def test_quantiles_of_large_ratios_preserve_decimal_precision(spark):
    offset = Decimal("99999990000000.0001")
    movies = spark.range(500_000).selectExpr(
        "array(4) AS genre_ids", f"id + {offset} AS budget_revenue_ratio"
    )
    row = estimate_ratio_quantiles(movies).first()
    for name, quantile in QUANTILES.items():
        assert (row[name] - offset) % 1 == 0 and float(
            row[name] - offset
        ) == pytest.approx(quantile * 500_000, abs=500)
