"""Deterministic, size-limited samples of labelled rows for training small models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, expr, struct, xxhash64

from reelyard.scratch import materialize


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of ``doc_id`` values reserved for model evaluation."""
    return expr("coalesce(crc32(string(doc_id)) % 3 = 1, false)")


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest hashes. Only hashes are sorted, not the wide rows."""
    hashed = df.select(xxhash64("*").alias("draw"), struct("*").alias("row"))
    smallest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_rows)
    return materialize(
        hashed.join(broadcast(smallest_hashes), "draw", "semi")
        .dropDuplicates(["draw"])
        .select("row.*")
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows of ``text`` and ``labels``, an array in ``label_cols`` order.

    Label rows with a null or with no matching document are ignored. Multiple label rows per document are averaged.
    """
    label_arrays = labels.select(
        col("doc_id"), array(*label_cols).cast("array<double>").alias("labels")
    )
    valid_labels = label_arrays.where(
        "doc_id IS NOT NULL AND forall(labels, label -> label IS NOT NULL)"
    )
    label_means = array(
        *(avg(col("labels")[index]) for index in range(len(label_cols)))
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(label_means.alias("labels"))
        .join(documents.select("doc_id"), "doc_id", "semi")
    )
    sampled_labels = matched_labels.orderBy(xxhash64("doc_id")).limit(max_rows)
    labelled_texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "labels")
    )
    return bounded_sample(materialize(labelled_texts), max_rows)
