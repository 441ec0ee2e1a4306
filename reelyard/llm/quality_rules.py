"""Rejecting documents whose text statistics are unlike those of their language and source, in SQL functions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, struct

from reelyard.functions.digests import hash_columns
from reelyard.llm.bloom import bloom_filter_join
from reelyard.llm.covariance import (
    chi_squared_quantile,
    fit_robust_covariance,
    squared_mahalanobis_sql,
)
from reelyard.llm.rows import row_as_struct
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import ensure_parallelism
from reelyard.scratch import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_WORD_CHARACTER = r"[^\\x20\\x09-\\x0D]"
_WINDOW = 5

# Each feature, transformed to steady its variance, and a difference in it that is unremarkable in any prose.
_FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.12),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.035),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.07),
    "dup_lines": ("sqrt(n_dup_lines / n_lines)", 0.15),
    "repeats": ("sqrt(n_repeat_words / n_words)", 0.15),
}
_GLOBAL_COHORT = "all"


@dataclass(frozen=True)
class QualityRules:
    """What makes a document fail.

    Its base rules fail it below ``min_words``, or with more than ``max_repeat_percent`` of its words repeated.
    It is an outlier at a distance that normally distributed features exceed with the chance ``false_rate``. The
    estimates rest on the ``support`` share of a cohort, which needs ``min_cohort`` distinct vectors to have its
    own. Ratios of short texts are noisy, so a text of ``noisy_words`` words counts at half its squared distance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_rate: float = 1e-6
    support: float = 0.6
    min_cohort: int = 50
    noisy_words: int = 15


def compute_text_statistics(documents: DataFrame, *carried: Column | str) -> DataFrame:
    """The ``carried`` columns, and counts over the whole ``text``, all of which are 0 for a null.

    Words are runs of anything but ASCII white space, and ``word_chars`` their code points. ``n_symbols`` counts
    ``#*$%&|<>``. Of the ``n_lines`` with a word, ``n_dup_lines`` equal an earlier one. ``n_repeat_words`` lie in
    a run of five words that the text has more than once, which is told by a 64-bit hash.
    """
    texts = documents.select(
        struct(*carried).alias("carried"), expr("coalesce(text, '') AS text")
    )
    split = texts.selectExpr(
        "*",
        f"regexp_extract_all(text, '{_WORD_CHARACTER}+', 0) AS words",
        f"filter(split(text, '\\n'), line -> line RLIKE '{_WORD_CHARACTER}') AS lines",
    )
    # Each array is used more than once, which keeps the optimizer from recomputing it inside a lambda.
    hashes = f"transform(sequence(1, size(words) - {_WINDOW - 1}), at -> xxhash64(slice(words, at, {_WINDOW})))"
    hashed = split.selectExpr(
        "*", f"if(size(words) > {_WINDOW}, {hashes}, array()) AS runs"
    )
    by_hash = (
        "sort_array(transform(runs, (run, at) -> named_struct('run', run, 'at', at)))"
    )
    ordered = hashed.selectExpr(
        "*",
        f"if(size(array_distinct(runs)) < size(runs), {by_hash}, array()) AS by_hash",
    )
    has_twin = (
        "(this, i) -> this.run IN (get(by_hash, i - 1).run, get(by_hash, i + 1).run)"
    )
    repeated = ordered.selectExpr(
        "*", f"sort_array(filter(by_hash, {has_twin}).at) AS starts"
    )
    newly_covered = (
        f"transform(starts, (start, i) -> least(start - get(starts, i - 1), {_WINDOW}))"
    )
    return repeated.selectExpr(
        "carried.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(regexp_count(text, '[#*$%&|<>]')) AS n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({newly_covered}, 0L, (total, more) -> total + more) AS n_repeat_words",
        "bigint(size(lines)) AS n_lines",
        r"bigint(regexp_count(text, '\\p{Lu}')) AS n_capitals",
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """For every row: ``doc_id``, its :func:`text_statistics`, ``base_failed``, ``distance`` and ``kept``.

    The documents that pass the base rules are described by five transformed ratios. Their Mahalanobis
    ``distance`` is taken from a minimum covariance determinant estimate for their ``lang`` and ``source``, or
    for the whole corpus if that cohort is too small. Equal vectors count once, so copies cannot become the norm.
    If the corpus itself is too small, the distance is null and the base rules alone decide.

    Null and empty texts fail the base rules. A null language or source is a value like any other. Repeated rows
    and rows without an id are each judged. Other columns are ignored, and an empty table gives no rows.
    """
    return _apply_rules(documents, col("doc_id"), rules).withColumnRenamed(
        "key", "doc_id"
    )


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that :func:`judge_documents` keeps, with all their columns. Few but the rejected are shuffled."""
    key = hash_columns("doc_id", "text", "lang", "source")
    rejected = materialize(
        _apply_rules(documents, key, rules).where("NOT kept").select("key").distinct()
    )
    cleared, others = bloom_filter_join(
        documents.select(key.alias("key"), row_as_struct(documents)),
        rejected,
        ["key"],
        "anti",
    )
    return cleared.unionByName(others).select("row.*")


def _apply_rules(documents: DataFrame, key: Column, rules: QualityRules) -> DataFrame:
    cohort = expr("to_json(array(string(lang), string(source))) AS cohort")
    counted = compute_text_statistics(
        ensure_parallelism(documents.select(key.alias("key"), cohort, "text")),
        "key",
        "cohort",
    )
    failed = f"n_words < {max(rules.min_words, 1)} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    features = [
        f"if(base_failed, NULL, {value}) AS {name}"
        for name, (value, _) in _FEATURES.items()
    ]
    described = materialize(counted).selectExpr(
        "*", f"{failed} AS base_failed", *features
    )

    cohorts = f"explode(array(cohort, '{_GLOBAL_COHORT}')) AS cohort"
    vectors = materialize(
        described.where("NOT base_failed").selectExpr(cohorts, *_FEATURES).distinct()
    )
    floors = {name: floor for name, (_, floor) in _FEATURES.items()}
    models = fit_robust_covariance(vectors, floors, rules.support, rules.min_cohort)

    fallback = models.where(col("cohort") == _GLOBAL_COHORT).select("model").scalar()
    modelled = lookup_join(described, models, ["cohort"]).withColumn(
        "model", coalesce("model", fallback)
    )
    limit = chi_squared_quantile(1 - rules.false_rate, len(_FEATURES)) ** 0.5
    trust = f"try_divide(n_words, n_words + {rules.noisy_words})"
    return modelled.selectExpr(
        "key",
        *STATISTICS,
        "base_failed",
        f"sqrt({trust} * ({squared_mahalanobis_sql(list(_FEATURES))})) AS distance",
        f"NOT base_failed AND coalesce(distance <= {limit}D, true) AS kept",
    )
