"""Multi-label toxicity classification, using a classifier chain over bag-of-words features."""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, explode, expr, xxhash64

from reelyard.functions.python import apply_arrow_udf
from reelyard.llm.chains import ChainClassifier, fit_chain, predict_chain
from reelyard.llm.ragged import RaggedArray, sizes_to_offsets
from reelyard.llm.rows import row_as_struct
from reelyard.llm.sampling import sample_labelled_texts
from reelyard.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    build_translation_table,
    slice_texts,
)
from reelyard.operators.sizing import ensure_parallelism

_LETTERS_AND_DIGITS = build_translation_table(WHITESPACE + string.punctuation.encode())
_STEM_BYTES = (4, 6)
_PREFILTER_BITS = 20

# Minimum likelihood ratio (G-test) statistic for a term to be selected, corresponding to p of about 0.001.
_MIN_ASSOCIATION = 9.5


@dataclass(frozen=True)
class ToxicityChain:
    """A chain with one classifier per category. ``terms`` holds the sorted hashes of the terms used as features."""

    categories: Sequence[str]
    terms: np.ndarray
    links: Sequence[ChainClassifier]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_examples: int = 20_000,
        num_folds: int = 5,
    ) -> Self:
        """Train on up to ``max_examples`` documents. ``labels`` has a ``doc_id`` and a 0/1 column per category.

        Later categories depend on earlier ones, so list the most general category last. Terms are lower-cased
        words and their stems, plus a separate term for each that occurs more than once in a text. All terms are
        counted, and those significantly overrepresented in any category are selected as features.

        Label rows with a null are ignored, multiple label rows per document are averaged, and duplicate texts
        count once. A category with no positive examples is never predicted.
        """
        sample = sample_labelled_texts(documents, labels, categories, max_examples)
        terms = _select_significant_terms(sample, len(categories))

        def featurize(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _extract_features(chunk, terms).to_arrow()
                    for chunk in slice_texts(texts)
                ]
            )

        features = apply_arrow_udf(featurize, "array<bigint>", "text").alias("features")
        training_table = (
            sample.select(xxhash64("text", "labels").alias("draw"), features, "labels")
            .toArrow()
            .sort_by("draw")
        )
        feature_lists = training_table["features"].combine_chunks()
        targets = training_table["labels"].combine_chunks().flatten().to_numpy()
        examples = RaggedArray(
            feature_lists.flatten().to_numpy(),
            sizes_to_offsets(feature_lists.value_lengths().to_numpy()),
        )
        return cls(
            categories,
            terms,
            fit_chain(
                examples, len(terms), targets.reshape(-1, len(categories)), num_folds
            ),
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``p_<category>`` probabilities for the full ``text``, and set ``flagged`` if any reaches ``threshold``.

        Null and empty texts are scored as texts with no known terms. Duplicate rows are preserved, existing
        columns with the output names are replaced, and empty input returns no rows.
        """
        terms, classifiers = self.terms, self.links

        def predict_proba(texts: pa.Array) -> pa.Array:
            probabilities = np.concatenate(
                [
                    predict_chain(classifiers, _extract_features(chunk, terms))
                    for chunk in slice_texts(texts)
                ]
            )
            return pa.ListArray.from_arrays(
                np.arange(len(probabilities) + 1) * len(classifiers),
                probabilities.ravel(),
            )

        output_names = [f"p_{category.lower()}" for category in self.categories]
        rows = ensure_parallelism(
            documents.select(row_as_struct(documents, [*output_names, "flagged"]))
        )
        scored = rows.withColumn(
            "chances", apply_arrow_udf(predict_proba, "array<double>", "row.text")
        )
        probability_cols = [
            col("chances")[index].alias(name) for index, name in enumerate(output_names)
        ]
        return scored.select(
            "row.*",
            *probability_cols,
            (array_max("chances") >= threshold).alias("flagged"),
        )


def _hash_words_and_stems(texts: pa.Array) -> RaggedArray:
    """Hash every word of each text, and every stem that is shorter than its word. The low bit is always cleared."""
    words = TokenizedTexts.of(pc.utf8_lower(texts), _LETTERS_AND_DIGITS)
    hashes = np.column_stack(
        [words.hashes(prefix_bytes).values for prefix_bytes in (None, *_STEM_BYTES)]
    )
    occurrences = RaggedArray(
        hashes.ravel().view(np.int64) & -2, hashes.shape[1] * words.starts.offsets
    )
    return occurrences.where(words.lengths[:, None] > np.array([0, *_STEM_BYTES]))


def _extract_terms(occurrences: RaggedArray) -> RaggedArray:
    """Return the distinct hashes of each text, plus ``hash + 1`` for each hash that occurs more than once."""
    sorted_hashes, is_duplicate = occurrences.sorted_with_repeats()
    return RaggedArray(
        sorted_hashes.values + is_duplicate, sorted_hashes.offsets
    ).where(~(is_duplicate & np.roll(is_duplicate, 1)))


def _extract_features(texts: pa.Array, vocabulary: np.ndarray) -> RaggedArray:
    """Return the ``vocabulary`` indices of the terms in each text."""
    # Prefiltering on the high bits of the hash rules out most words much faster than sorting and searching them.
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    shift = 64 - _PREFILTER_BITS
    prefilter[vocabulary >> shift] = True
    occurrences = _hash_words_and_stems(texts)
    terms = _extract_terms(occurrences.where(prefilter[occurrences.values >> shift]))
    indices = np.minimum(np.searchsorted(vocabulary, terms.values), len(vocabulary) - 1)
    return (
        RaggedArray(indices, terms.offsets)
        .where(vocabulary[indices] == terms.values)
        .distinct()
    )


def _select_significant_terms(sample: DataFrame, num_categories: int) -> np.ndarray:
    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _extract_terms(_hash_words_and_stems(chunk)).to_arrow()
                for chunk in slice_texts(texts)
            ]
        )

    agg_exprs = [
        expr("count(*) AS n"),
        *(
            expr(f"sum(labels[{index}]) AS ones_{index}")
            for index in range(num_categories)
        ),
    ]
    total, *positive_counts = sample.agg(*agg_exprs).first()
    g_tests = [
        _g_test_sql(f"ones_{index}", count / total)
        for index, count in enumerate(positive_counts)
        if count and count < total
    ]
    with_terms = sample.select(
        "labels",
        apply_arrow_udf(extract_distinct_terms, "array<bigint>", "text").alias("terms"),
    )
    term_counts = (
        with_terms.select("labels", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*agg_exprs)
    )
    return np.sort(
        term_counts.where(" OR ".join(g_tests) or "false")
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _g_test_sql(positives_col: str, base_rate: float) -> str:
    """Build a SQL predicate for a one-sided G-test of a term's positives out of ``n`` texts against ``base_rate``."""
    negatives_sql = f"coalesce((n - {positives_col}) * ln((n - {positives_col}) / (n * {1 - base_rate}D)), 0)"
    return f"{positives_col} > n * {base_rate}D AND 2 * ({positives_col} * ln({positives_col} / (n * {base_rate}D)) + {negatives_sql}) >= {_MIN_ASSOCIATION}"
