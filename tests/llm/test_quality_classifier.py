import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm.network import MultilayerPerceptron, fit_temperature, sigmoid
from reelyard.llm.quality_classifier import QualityClassifier
from reelyard.llm.queries import quality_scores
from reelyard.llm.sampling import sample_labelled_texts
from reelyard.llm.word_vectors import WordVectors
from tests.llm.corpus import random_junk, random_prose, with_clashing_columns
from tests.support.frames import to_multiset

TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, quality int"


def test_held_out_accuracy_and_edge_case_rows(spark):
    rng = random.Random(6)
    rows = [
        (n, random_prose(rng, rng.randint(40, 300)) if n % 3 else random_junk(rng, n))
        for n in range(600)
    ]
    edge_cases = [
        (600, None),
        (601, ""),
        (602, random_prose(rng, 40_000)),
        (None, rows[1][1]),
        rows[1],
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(400)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (9999, 0),
    ]
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows + edge_cases, TEXTS).coalesce(2), "score", "labels"
    )
    scored_rows = (
        QualityClassifier.fit(documents_df, spark.createDataFrame(labels, LABELS))
        .score(documents_df)
        .collect()
    )

    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_cases) and all(
        0 <= row.score <= 1 and row.labels == "extra" for row in scored_rows
    )
    assert sum(by_id[n].predicted == (n % 3 > 0) for n in range(400, 600)) >= 196
    assert (
        by_id[600].score == pytest.approx(by_id[601].score)
        and by_id[602].predicted == 1
    )
    assert by_id[None].score == pytest.approx(by_id[1].score)


def test_held_out_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels_df = spark.read.parquet(str(data_dir / "labels.parquet"))
    flipped_df = labels_df.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(data_dir / "documents.parquet")
    scores, flipped_scores = (
        sorted(quality_scores(spark, str(folder)).collect())
        for folder in (data_dir, tmp_path)
    )
    assert [row.score for row in scores] == pytest.approx(
        [row.score for row in flipped_scores], abs=1e-6
    )

    true_labels = dict(labels_df.select("doc_id", "quality").collect())
    outcomes = Counter(
        row.predicted == true_labels[row.doc_id]
        for row in scores
        if row.held_out and row.doc_id in true_labels
    )
    assert outcomes[True] > 0.95 * outcomes.total()


def test_handles_empty_training_set(spark):
    empty_df = spark.createDataFrame([], TEXTS).coalesce(1)
    classifier = QualityClassifier.fit(
        empty_df, spark.createDataFrame([], LABELS).coalesce(1)
    )
    assert classifier.score(empty_df).count() == 0
    assert classifier.score(spark.sql("SELECT 'any text' AS text")).first().score == 0.5


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we compile code",
        "they compile sums",
    ]
    vectors = WordVectors.learn(
        spark.createDataFrame(zip(texts), "text string").coalesce(2)
    )
    cat, dog, verb = vectors.pool(pa.array(["cat", "dog", "compile"]))[:, :32]
    assert cat @ dog == pytest.approx(1) and cat @ verb < 0.6


def test_sample_is_bounded_and_deduplicated(spark):
    documents_df = spark.range(50, numPartitions=1).selectExpr(
        "id AS doc_id", "string(id % 25) AS text", "1 AS quality"
    )
    sample = to_multiset(
        sample_labelled_texts(documents_df, documents_df, ["quality"], max_rows=20)
    )
    assert 10 <= len(sample) == sample.total() <= 20


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (inputs.prod(axis=1) > 0).astype(float)
    network = MultilayerPerceptron.fit(inputs[:1000], labels[:1000])
    assert ((network.probabilities(inputs[1000:]) > 0.5) == labels[1000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(20_000) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.05)
