"""Five-stage pipeline from raw documents to packed training sequences, materialized between stages.

Every stage processes full texts of any length and returns an empty DataFrame for empty input. All stages except
the last preserve the input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelyard.llm.mixing import mix_sources, compute_temperature_shares
from reelyard.llm.near_duplicates import drop_near_duplicates
from reelyard.llm.packing import pack_documents
from reelyard.llm.passages import remove_repeated_passages
from reelyard.llm.quality_rules import drop_low_quality
from reelyard.llm.queries import END_OF_DOCUMENT, read_corpus_table, get_tokenizer_path
from reelyard.llm.rows import row_as_struct
from reelyard.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or outliers within their language and source.

    A null language or source forms its own group. Duplicate rows get the same result, and the id is ignored.
    """
    return drop_low_quality(docs)


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Exact duplicate rows are reduced to one. Rows with no words or a null id are not clustered and are all kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, update ``n_chars``, and drop documents left empty.

    Rows with null or empty text or a null id pass through unchanged. Rows with the same id are not deduplicated
    against each other.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", row_as_struct(docs, ["text"]))
    )
    remaining = deduplicated.where("n_removed_words = 0 OR text <> ''")
    columns = {name: col("row")[name] for name in docs.columns if name != "text"} | {
        "text": col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_removed_words") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return remaining.select(*(columns[name].alias(name) for name in docs.columns))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave sources by their temperature-scaled weights, dropping excess documents from large sources.

    A null source forms its own group, and every row counts as one document. Scheduling ties go to the first source.
    """
    return mix_sources(docs, compute_temperature_shares(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document chunk with its token ids.

    Null or empty text is encoded as a single end-of-document token. All rows are packed, including duplicates.
    """
    return pack_documents(docs, get_tokenizer_path(), END_OF_DOCUMENT)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", keep_one_near_duplicate),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_target_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results to shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
