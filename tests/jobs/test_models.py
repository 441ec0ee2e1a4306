"""Tests that the models beat simple baselines on held-out data and score every eligible row of any dataset."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np
import pytest

from reelyard.definitions import prepend_dependency_ctes
from reelyard.learning import examples, queries, topics
from reelyard.schemas import COMPANIES
from tests.support.frames import to_multiset, run_reference_sql, write_tables

BUDGETED_MOVIES_SQL = """-- uses: last_export_records
SELECT id, CASE WHEN coalesce(revenue, 0) <= 0 THEN 'unknown' WHEN year >= 2015 THEN 'test' ELSE 'train' END,
    budget, revenue
FROM last_export_records WHERE budget > 0
"""
DESCRIBED_MOVIES_SQL = """-- uses: last_export_records, text_members, missing_markers
SELECT id, CASE WHEN genre IS NULL THEN 'unknown' WHEN year >= 2015 THEN 'test' ELSE 'train' END, genre
FROM last_export_records
LEFT JOIN (SELECT list_text AS genres, arg_min(member_id, member_no) AS genre FROM text_members GROUP BY ALL)
    USING (genres)
WHERE record_no IN (SELECT record_no FROM movie_records WHERE overview NOT IN (FROM missing_markers))
"""
COMPANY_GENRES_SQL = """-- uses: movie_companies, movie_genres
SELECT company_id, count(DISTINCT position) AS movies, list(genres_id)
FROM movie_companies JOIN movie_genres USING (position) GROUP BY company_id HAVING movies >= 5
"""


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.01")


def test_revenue_model_beats_median_ratio_baseline(spark, sample):
    rows = queries.predict_revenue(spark, sample).collect()
    median_ratio = median(
        row.revenue / row.budget for row in rows if row.split == "train"
    )
    held_out = [row for row in rows if row.split == "test"]
    error = median(
        abs(math.log(row.predicted_revenue / float(row.revenue))) for row in held_out
    )
    assert error < 0.8 * median(
        abs(math.log(median_ratio * row.budget / row.revenue)) for row in held_out
    )


def test_genre_model_beats_majority_class_baseline(spark, sample):
    held_out = queries.predict_genre(spark, sample).where("split = 'test'").collect()
    baseline_accuracy = max(Counter(row.genres_id for row in held_out).values()) / len(
        held_out
    )
    assert (
        mean(row.genres_id == row.predicted_genres_id for row in held_out)
        > baseline_accuracy + 0.35
    )


def test_segments_have_lower_inertia_than_single_cluster(spark, sample):
    companies = run_reference_sql(
        sample, statement=prepend_dependency_ctes(COMPANY_GENRES_SQL)
    )
    genres = sorted({genre for _, _, genre_ids in companies for genre in genre_ids})
    segments = {
        row.company_id: row.segment
        for row in queries.company_segments(spark, sample).collect()
    }
    profiles = defaultdict(list)
    for company_id, movie_count, genre_ids in companies:
        profiles[segments[company_id]].append(
            [genre_ids.count(genre) / movie_count for genre in genres]
        )

    def compute_inertia(points):
        return len(points) * np.var(points, axis=0).sum()

    assert sum(map(compute_inertia, profiles.values())) < 0.75 * compute_inertia(
        np.concatenate(list(profiles.values()))
    )


def test_predicts_revenue_for_every_movie_with_budget(spark, dataset):
    rows = queries.predict_revenue(spark, dataset).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_reference_sql(
            dataset, statement=prepend_dependency_ctes(BUDGETED_MOVIES_SQL)
        )
    )
    assert all(0 < row.predicted_revenue < math.inf for row in rows)


def test_predicts_known_genre_for_every_movie_with_overview(spark, dataset):
    rows = queries.predict_genre(spark, dataset).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        run_reference_sql(
            dataset, statement=prepend_dependency_ctes(DESCRIBED_MOVIES_SQL)
        )
    )
    assert {row.predicted_genres_id for row in rows} <= {
        row.genres_id for row in rows if row.split == "train"
    }


def test_assigns_segment_to_every_company_with_enough_movies(spark, dataset):
    rows = queries.company_segments(spark, dataset).collect()
    expected = run_reference_sql(
        dataset, statement=prepend_dependency_ctes(COMPANY_GENRES_SQL)
    )
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        row[:2] for row in expected
    )
    assert {row.segment for row in rows} <= set(range(8))


def test_rare_word_affects_score_with_large_vocabulary(spark):
    filler = " ".join(f"w{i}" for i in range(150_000))
    articles = [
        ("Abcd (film)", "reel"),
        ("Abcd (novel)", "page"),
        ("Odds (film)", filler),
        ("Odd (novel)", filler),
    ]
    entries = spark.createDataFrame(
        [*articles, ("Ab (novel)", "page"), ("Open", "reel")],
        "name string, abstract string",
    )
    assert (
        topics.score_film_articles(entries.coalesce(1))
        .where("name = 'Open'")
        .first()
        .film_score
        > 0.6
    )


def test_low_frequency_companies_affect_predicted_revenue(spark, tmp_path):
    def make_record(record_no, revenue):
        company = f"[{{'id': {record_no % 300}}}]"
        return {
            "record_no": record_no,
            "id": str(record_no),
            "budget": "9",
            "revenue": revenue,
            COMPANIES: company,
        }

    records = [make_record(n, "90" if n % 2 else "9") for n in range(1200)] + [
        make_record(n, "0") for n in range(1200, 1500)
    ]
    predictions = queries.predict_revenue(
        spark, write_tables(tmp_path, movie_records=records)
    ).where("split = 'unknown'")
    assert all(
        (row.predicted_revenue > 30) == row.movie_id % 2
        for row in predictions.collect()
    )


def test_model_size_is_bounded_for_any_class_count():
    assert all(
        n * examples.choose_num_features(n) <= examples.MAX_WEIGHTS
        for n in (2, 100, examples.MAX_CLASSES)
    )


def test_too_many_classes_raises_instead_of_truncating(spark):
    assert examples.collect_classes(
        spark.range(9).selectExpr("-id % 3 AS label"), "label"
    ) == [-2, -1, 0]
    with pytest.raises(ValueError, match="too many"):
        examples.collect_classes(spark.range(examples.MAX_CLASSES + 1), "id")
