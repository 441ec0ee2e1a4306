"""Queries that run the corpus operators with production settings on the tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession

from reelyard.llm.collisions import MinHashConfig
from reelyard.llm.extraction import (
    extract_main_text,
    fit_weights,
    sample_self_labelled_pages,
)
from reelyard.llm.mixing import schedule_sources, compute_temperature_shares
from reelyard.llm.near_duplicates import find_near_duplicate_groups
from reelyard.llm.packing import pack_documents
from reelyard.llm.passages import remove_repeated_passages
from reelyard.llm.quality_classifier import QualityClassifier
from reelyard.llm.quality_rules import evaluate_quality
from reelyard.llm.rows import create_literal_df
from reelyard.llm.sampling import is_held_out
from reelyard.llm.search import VectorIndex, quantize
from reelyard.llm.urls import evaluate_urls
from reelyard.sources.tables import table_path

END_OF_DOCUMENT = 1

# (host, path, verdict)
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Spam, gambling, tracking and adult sites. Each is blocked under every domain in BLOCKED_DOMAINS.
BLOCKED_SITES = (
    "ads-track",
    "adult-x",
    "casino-win",
    "cheap-pills",
    "free-bets",
    "spam-farm",
)
BLOCKED_DOMAINS = ("example.com", "example.net", "example.org")


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def get_tokenizer_path() -> str:
    """Return the path of the production tokenizer file, under the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each piece."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        documents, get_tokenizer_path(), END_OF_DOCUMENT, with_ids=False
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an allow or block verdict for each page URL."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    blocked_hosts = [
        (f"{site}.{domain}",) for site in BLOCKED_SITES for domain in BLOCKED_DOMAINS
    ]
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    verdicts = evaluate_urls(
        pages, rules, create_literal_df(spark, blocked_hosts, "host string")
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "blocklisted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours by inner product for every 50th embedding."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=256)
    return VectorIndex.build(vectors).search(vectors.where("vec_id % 50 = 0"), k=5)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using weights trained on pages whose markup identifies the article."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_weights(sample_self_labelled_pages(pages)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained on the labels outside the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    classifier = QualityClassifier.fit(
        documents, read_corpus_table(spark, data_dir, "labels").where(~is_held_out())
    )
    return classifier.score(documents).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each document as kept or rejected based on its text statistics."""
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdicts = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *stat_cols, "base_failed", "kept", "distance")


def mixing_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in a temperature-weighted mix that downweights the largest sources."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    return schedule_sources(documents, compute_temperature_shares(documents))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose 4-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )
