import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelyard.llm.covariance import chi_squared_quantile, fit_robust_covariance
from reelyard.llm.quality_rules import (
    drop_low_quality,
    evaluate_quality,
    compute_text_statistics,
)
from reelyard.llm.queries import quality_verdicts
from reelyard.scratch import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_junk,
    plain_words,
    random_prose,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support.frames import to_multiset, get_physical_plan

TEXT_FRAGMENTS = ["a ", "a ", "a\n", "A", "\r\n", "\x0b", "\xa0", "🎬#"]


def counted_plainly(text):
    words = plain_words(text)
    lines = [line for line in (text or "").split("\n") if plain_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def assert_counts_match_reference(spark, texts):
    stats_df = compute_text_statistics(
        spark.createDataFrame(enumerate(texts), "doc_id int, text string").coalesce(1),
        "doc_id",
    )
    assert [row[1:6] for row in sorted(stats_df.collect())] == list(
        map(counted_plainly, texts)
    )


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=12).map("".join), min_size=50
    )
)
def test_statistics_match_python_reference(spark, texts):
    assert_counts_match_reference(spark, texts)


def test_statistics_of_null_short_and_very_long_texts(spark):
    long_text = random_prose(random.Random(7), 100_000)
    short_texts = [None, "", "a " * 5, "a " * 6, "a b c d e x a b c d e"]
    assert_counts_match_reference(
        spark, [*short_texts, long_text + long_text[:999], "a " * 100_000]
    )


def test_detects_outliers_per_cohort(spark, cluster_like):
    rng = random.Random(7)
    clean_rows = [
        (n, random_prose(rng, rng.randint(12, 400)), "en", "web") for n in range(150)
    ]
    table_rows = [
        (n, random_junk(rng, 1, rng.randint(50, 200)), "en", "tables")
        for n in range(200, 280)
    ]
    edge_cases = [
        (300, random_prose(rng, 90), None, None),
        (None, random_prose(rng, 90), "en", "web"),
        clean_rows[0],
    ]
    rejected_rows = [(n, random_junk(rng, n), "en", "web") for n in range(400, 440)]
    rejected_rows += [(n, rejected_rows[0][1], "en", "web") for n in range(1000, 1400)]
    rejected_rows += [
        (500, random_junk(rng, 0), "xx", "rare"),
        (501, None, None, None),
        (502, "too short", "en", "web"),
    ]
    rejected_rows += [(1, random_junk(rng, 1), "en", "web"), (None, "", "en", "web")]
    documents_df = spark.createDataFrame(
        clean_rows + table_rows + edge_cases + rejected_rows, DOCUMENT_SCHEMA
    ).coalesce(2)
    clashing_df = with_clashing_columns(
        documents_df, "cohort", "kept", "words", "model"
    )
    filtered_df = drop_low_quality(clashing_df)
    assert filtered_df.columns == clashing_df.columns and to_multiset(
        row[:4] for row in filtered_df.collect()
    ) == to_multiset(clean_rows + table_rows + edge_cases)


def test_robust_covariance_tolerates_25_percent_outliers(spark):
    rng = np.random.default_rng(7)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, -0.3], [0, -0.3, 2]])
    inliers = rng.multivariate_normal([5, -2, 0], covariance, 6000)
    points = np.vstack([inliers, rng.normal([8, -6, 0], 0.2, (2000, 3))])
    rows = [("large", *point) for point in points.tolist()] + [("small", 1.0, 1.0, 1.0)]
    points_df = materialize(
        spark.createDataFrame(
            rows, "cohort string, x double, y double, z double"
        ).coalesce(1)
    )
    ((cohort, model),) = fit_robust_covariance(
        points_df, dict.fromkeys("xyz", 0.01), support=0.6, min_rows=2
    ).collect()
    fitted_covariance = np.linalg.inv(np.reshape(model.inverse, (3, 3)))
    assert cohort == "large" and model.centre == pytest.approx([5, -2, 0], abs=0.06)
    assert fitted_covariance == pytest.approx(covariance, abs=0.2)
    assert model.log_determinant == pytest.approx(
        np.linalg.slogdet(fitted_covariance)[1]
    )


@pytest.mark.parametrize("count", [0, 2])
def test_falls_back_to_base_rules_with_too_few_rows(spark, count):
    rows = [
        (0, random_prose(random.Random(0), 30), "en", "web"),
        (1, "short", "en", "web"),
    ][:count]
    verdicts_df = evaluate_quality(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(1)
    )
    assert to_multiset(verdicts_df.select("doc_id", "distance", "kept")) == to_multiset(
        [(0, None, True), (1, None, False)][:count]
    )


def test_verdicts_match_labels_on_sample_data(spark, data_root):
    data_dir = data_root / "sf0.01"
    verdicts_df = quality_verdicts(spark, str(data_dir))
    rows = verdicts_df.collect()
    documents_df = spark.read.parquet(str(data_dir / "documents.parquet"))
    assert to_multiset(row[:7] for row in rows) == to_multiset(
        run_reference_sql("base_text_statistics", documents=documents_df)
    )
    true_labels = dict(
        spark.read.parquet(str(data_dir / "labels.parquet"))
        .select("doc_id", "quality")
        .collect()
    )
    outcomes = Counter(
        row.kept == true_labels[row.doc_id]
        for row in rows
        if row.doc_id in true_labels and not row.base_failed
    )
    assert outcomes[True] > 0.99 * outcomes.total()
    assert not re.search(
        "Python|Arrow|Pandas",
        get_physical_plan(verdicts_df)
        + get_physical_plan(compute_text_statistics(documents_df, "doc_id")),
    )


def test_chi_squared_quantiles_match_reference_values():
    assert [
        chi_squared_quantile(0.975, 5),
        chi_squared_quantile(0.5, 2),
    ] == pytest.approx([12.8325, 1.3863], abs=1e-4)
