"""Tests for the toxicity classifier chain. The abusive words used here are made-up placeholders."""

import random
import zlib

import numpy as np

from reelyard.llm.chains import fit_chain, predict_out_of_fold, predict_chain
from reelyard.llm.ragged import RaggedArray
from reelyard.llm.sampling import is_held_out
from reelyard.llm.toxicity import ToxicityChain
from tests.llm.corpus import random_prose, with_clashing_columns

TEXTS = "doc_id bigint, text string"
LABELS = "doc_id bigint, insult int, threat int, toxic int"
CATEGORIES = ["insult", "threat", "toxic"]
INSULTS = ["Zorkface!", "blorg", "ÖXBRAIN"]
THREATS = ["squash-you", "zapped"]


def test_held_out_categories_and_edge_case_rows(spark):
    rng, rows, labels = random.Random(10), [], []
    for doc_id in range(700):
        has_insult = rng.random() < 0.15
        has_threat = rng.random() < 0.1
        toxic_words = [rng.choice(INSULTS)] * has_insult + [
            rng.choice(THREATS)
        ] * has_threat
        rows.append(
            (
                doc_id,
                " ".join([random_prose(rng, 30), *toxic_words, random_prose(rng, 30)]),
            )
        )
        labels.append(
            (doc_id, int(has_insult), int(has_threat), int(has_insult or has_threat))
        )
    long_text = random_prose(rng, 50_000)
    edge_cases = [
        (700, None),
        (701, ""),
        (702, long_text),
        (703, f"{long_text} öxbrain."),
        (None, "blorg"),
        rows[0],
    ]
    train_labels = labels[:500] + [labels[0], (1, None, 0, 1), (None, 1, 1, 1)]
    documents_df = with_clashing_columns(
        spark.createDataFrame(rows + edge_cases, TEXTS).coalesce(2),
        "flagged",
        "chances",
    )
    scored_rows = (
        ToxicityChain.fit(
            documents_df, spark.createDataFrame(train_labels, LABELS), CATEGORIES
        )
        .score(documents_df)
        .collect()
    )

    by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == len(rows + edge_cases) and {
        row.chances for row in scored_rows
    } == {"extra"}
    assert [
        (n, *(round(by_id[n][f"p_{name}"]) for name in CATEGORIES))
        for n in range(500, 700)
    ] == labels[500:]
    assert [by_id[doc_id].flagged for doc_id in (700, 701, 702, 703, None)] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_handles_empty_training_set(spark):
    empty_df = spark.createDataFrame([], TEXTS).coalesce(1)
    chain = ToxicityChain.fit(
        empty_df, spark.createDataFrame([], LABELS).coalesce(1), CATEGORIES
    )
    assert (
        chain.score(empty_df).count() == 0
        and not chain.score(spark.sql("SELECT 'any' AS text")).first().flagged
    )


def test_held_out_accuracy_on_sample_data(spark, data_root):
    documents_df, labels_df = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    chain = ToxicityChain.fit(documents_df, labels_df.where(~is_held_out()), ["toxic"])
    flagged_ids = {
        row.doc_id
        for row in chain.score(documents_df).where("flagged").select("doc_id").collect()
    }
    held_out = [
        row
        for row in labels_df.collect()
        if zlib.crc32(str(row.doc_id).encode()) % 3 == 1
    ]
    true_positives, false_positives = (
        [row.doc_id in flagged_ids for row in held_out if row.toxic == label]
        for label in (1, 0)
    )
    assert np.mean(true_positives) > 0.85 and np.mean(false_positives) < 0.01


def test_out_of_fold_predictions_do_not_leak_labels():
    one_hot_features = RaggedArray(np.arange(100), np.arange(101))
    labels = (np.arange(100) < 30).astype(float)
    in_sample = predict_chain(
        fit_chain(one_hot_features, 100, labels[:, None], folds=5), one_hot_features
    )[:, 0]
    out_of_fold = predict_out_of_fold(
        one_hot_features, 100, np.empty((100, 0)), labels, folds=5
    )
    assert (
        in_sample[:30].min() > in_sample[30:].max() + 0.1 and np.ptp(out_of_fold) < 0.01
    )


def test_later_classifier_uses_earlier_predictions():
    has_feature = np.arange(200) < 80
    examples = RaggedArray(np.zeros(80, int), np.minimum(np.arange(201), 80))
    labels = np.column_stack([has_feature, ~has_feature]).astype(float)
    classifiers = fit_chain(examples, 1, labels, folds=5)
    assert (
        classifiers[1].earlier_weights[0] < 0
        and (predict_chain(classifiers, examples).round() == labels).all()
    )
