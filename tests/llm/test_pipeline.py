import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from reelyard.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    random_junk,
    random_prose,
    with_clashing_columns,
)

RNG = random.Random(11)
PASSAGE = random_prose(RNG, 80)
OWN_PART = random_prose(RNG, 200)
CLEAN_DOCS = {doc_id: random_prose(RNG, 150) for doc_id in range(120)} | {
    120: f"{random_prose(RNG, 300)}\n{PASSAGE}"
}
REJECTED_DOCS = {
    200: None,
    201: "",
    **{202 + kind: random_junk(RNG, kind) for kind in range(4)},
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[0], 301: f"{CLEAN_DOCS[1]} and more"}
SHARED_PASSAGE_DOCS = {400: f"{OWN_PART}\n{PASSAGE}", 401: PASSAGE}


def write_documents(spark, folder, rows):
    documents_df = (
        spark.createDataFrame(rows, DOCUMENT_SCHEMA)
        .selectExpr("*", "bigint(length(text)) AS n_chars")
        .coalesce(1)
    )
    clashing_df = with_clashing_columns(
        documents_df, "kept", "n_removed_words", "position", "start"
    )
    clashing_df.write.parquet(str(folder / "documents.parquet"))
    return spark.read.parquet(str(folder / "documents.parquet"))


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    folder = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | REJECTED_DOCS | DUPLICATE_DOCS | SHARED_PASSAGE_DOCS
    rows = [
        (doc_id, text, "en", "hot" if doc_id < 100 else None)
        for doc_id, text in texts.items()
    ]
    documents_df = write_documents(spark, folder, [*rows, rows[5]])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = documents_df.dtypes
        stage(spark, documents_df, str(folder)).write.parquet(str(folder / name))
        documents_df = spark.read.parquet(str(folder / name))
        assert documents_df.dtypes == input_dtypes or name == "packing"
        results[name] = documents_df.collect()
    return results


def ids(rows):
    return sorted(row.doc_id for row in rows)


def test_filters_low_quality_documents_then_deduplicates(stages):
    assert ids(stages["quality_rules"]) == sorted(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *SHARED_PASSAGE_DOCS, 5]
    )
    assert ids(stages["near_dedup"]) == [*CLEAN_DOCS, *SHARED_PASSAGE_DOCS]


def test_removes_repeated_passages_and_drops_empty_documents(stages):
    assert {row.doc_id: row.text for row in stages["substring_dedup"]} == CLEAN_DOCS | {
        400: OWN_PART
    }
    assert all(
        row.n_chars == len(row.text) and row.n_removed_words == "extra"
        for row in stages["substring_dedup"]
    )


def test_downsamples_only_overrepresented_source(stages):
    source_counts = Counter(row.source for row in stages["source_mixing"])
    assert source_counts[None] == 22 and 80 <= source_counts["hot"] <= 88
    assert set(stages["source_mixing"]) < set(stages["substring_dedup"])


def test_packed_token_ids_decode_to_mixed_documents(stages):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    tokens_by_doc = defaultdict(list)
    for chunk in sorted(stages["packing"], key=lambda chunk: chunk.start):
        tokens_by_doc[chunk.doc_id] += chunk.ids
    decoded = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded == {row.doc_id: row.text for row in stages["source_mixing"]}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_documents(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
