"""Extract the main text of web pages as the maximum-scoring token subsequence (Pasternack and Roth, 2009)."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reelyard.functions.python import apply_arrow_udf
from reelyard.llm.page_tokens import TokenKind, TokenizedPage, Zone, tokenize_page
from reelyard.llm.rows import row_as_struct
from reelyard.llm.sampling import bounded_sample
from reelyard.operators.sizing import ensure_parallelism

# Initial weights, relative to one word. Token kinds that are never mispredicted in training keep these weights.
_INITIAL_WEIGHTS_BY_KIND = {
    # One weight per zone: unmarked, inside the article, outside the article.
    TokenKind.WORD: (1, 1, 1e-6),
    TokenKind.LINK_WORD: (0.1, 1, 1e-6),
    TokenKind.TITLE_WORD: (4, 4, 1),
    TokenKind.WORD_APART_FROM_TITLE: (0.15, 1, 1e-6),
    TokenKind.INLINE_TAG: (-0.01, -0.01, -0.01),
    TokenKind.LINK_TAG: (-0.3, -0.01, -0.3),
    TokenKind.TEXT_BLOCK_TAG: (-0.1, -0.01, -0.1),
    TokenKind.BOX_TAG: (-5, -0.01, -5),
    TokenKind.TAG_BETWEEN_LIKE_BOXES: (-0.3, -0.01, -0.3),
    TokenKind.WRAPPER_TAG: (-15, -0.01, -15),
    TokenKind.FURNITURE: (-2, -0.01, -15),
}
INITIAL_WEIGHTS = np.array(
    [_INITIAL_WEIGHTS_BY_KIND[kind][zone] for zone in Zone for kind in TokenKind], float
)

# A training example: a page's token features, its token counts and the token range of its main text.
_Example = tuple[np.ndarray, np.ndarray, slice]
_EXAMPLE_SCHEMA = "features array<tinyint>, counts array<int>, start bigint, end bigint"
_LEARNING_RATE = 0.05
_MAX_WEIGHT_CHANGE = 3
_ANCHOR_CHARACTERS = 40


def find_max_subarray(scores: np.ndarray) -> tuple[int, int]:
    """Return the start and exclusive end of the maximum-sum subarray in linear time; empty if no score is positive."""
    prefix_sums = np.concatenate([[0], np.cumsum(scores)])
    end = int(np.argmax(prefix_sums - np.minimum.accumulate(prefix_sums)))
    return int(np.argmin(prefix_sums[: end + 1])), end


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace the ``html`` column with the page's main ``text`` and its length, ``n_chars``.

    The ``weights`` from :func:`fit_weights` give words positive scores and tags negative scores, and the
    highest-scoring contiguous span of the page is extracted. Scripts and styles are skipped, and an element marked
    up as a menu, advert, form, notice or comment counts as a single tag. Character references are decoded once, and
    words and blocks are joined by single spaces.

    Null or empty HTML, or a page without words, yields an empty string. Ties go to the first span. Duplicate rows
    are preserved, existing columns with the output names are overwritten, and empty input gives empty output.
    """

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        tokenized_pages = (tokenize_page(html.as_py() or "") for html in html_batch)
        return pa.array(
            [
                page.text(*find_max_subarray(weights[page.features] * page.counts))
                for page in tokenized_pages
            ],
            pa.string(),
        )

    rows = ensure_parallelism(
        pages.select(row_as_struct(pages, ["html", "text", "n_chars"]), "html")
    )
    extracted = rows.select(
        "row", apply_arrow_udf(extract_batch, "string", "html").alias("text")
    )
    return extracted.selectExpr("row.*", "text", "bigint(length(text)) AS n_chars")


def sample_self_labelled_pages(pages: DataFrame, max_pages: int = 1000) -> DataFrame:
    """Sample the ``html`` of up to ``max_pages`` pages with an article tag, using the article as the ``main_text`` label."""

    def extract_article_text(html_batch: pa.Array) -> pa.Array:
        texts = []
        for page in (tokenize_page(html.as_py()) for html in html_batch):
            article_indices = np.flatnonzero(
                page.features // len(TokenKind) == Zone.IN_ARTICLE
            )
            texts.append(
                page.text(article_indices[0], article_indices[-1] + 1)
                if len(article_indices)
                else None
            )
        return pa.array(texts, pa.string())

    sample = bounded_sample(
        pages.select("html").where(col("html").contains("<article")), max_pages
    )
    return sample.select(
        "html",
        apply_arrow_udf(extract_article_text, "string", "html").alias("main_text"),
    )


def fit_weights(
    labelled_pages: DataFrame,
    max_pages: int = 1000,
    max_tokens: int = 20_000,
    epochs: int = 5,
) -> np.ndarray:
    """Learn a weight for each token kind from pages with ``html`` and ground-truth ``main_text``.

    Trains on a sample of at most ``max_pages``, skipping pages with more than ``max_tokens``, a null value, or a label
    that is not found on the page. Each page is also tokenized without its markup hints, to learn the weights for pages
    that have none. When the predicted span is wrong, the weights of under- or over-represented token kinds are
    updated as in a structured perceptron; multiplicative updates keep words positive and tags negative. No weight
    changes by more than a factor of three, and the weights from the epoch with the best Jaccard score are returned.
    """
    sample = bounded_sample(
        labelled_pages.select("html", "main_text").dropna(), max_pages
    )
    example_table = sample.mapInArrow(
        partial(_build_examples, max_tokens), _EXAMPLE_SCHEMA
    ).toArrow()
    examples = [
        (
            features.values.to_numpy(),
            counts.values.to_numpy(),
            slice(start.as_py(), end.as_py()),
        )
        for features, counts, start, end in zip(*example_table.columns)
    ]
    examples.sort(key=lambda example: (example[1].tobytes(), example[0].tobytes()))
    return max(
        _train_epochs(examples, epochs), key=partial(_sum_jaccard_scores, examples)
    )


def _train_epochs(examples: list[_Example], epochs: int) -> Iterator[np.ndarray]:
    """Yield the initial weights, then the weights after each epoch."""
    weights, multipliers = INITIAL_WEIGHTS, np.ones(len(INITIAL_WEIGHTS))
    yield weights
    for epoch in range(epochs):
        for features, counts, true_span in examples:
            predicted_span = slice(*find_max_subarray(weights[features] * counts))
            true_counts, predicted_counts = (
                np.bincount(features[span], counts[span], len(weights))
                for span in (true_span, predicted_span)
            )
            if (true_counts != predicted_counts)[weights > 0].any():
                step = np.exp(
                    _LEARNING_RATE
                    / (1 + epoch)
                    * np.sign(weights * (true_counts - predicted_counts))
                )
                multipliers = (multipliers * step).clip(
                    1 / _MAX_WEIGHT_CHANGE, _MAX_WEIGHT_CHANGE
                )
                weights = INITIAL_WEIGHTS * multipliers
        yield weights


def _sum_jaccard_scores(examples: list[_Example], weights: np.ndarray) -> float:
    """Sum the word-level Jaccard similarity of the predicted and true spans over all examples."""
    total = 0.0
    for features, counts, true_span in examples:
        coverage = np.zeros(len(counts), int)
        word_counts = counts * (weights[features] > 0)
        coverage[true_span] += 1
        coverage[slice(*find_max_subarray(weights[features] * counts))] += 1
        total += word_counts[coverage == 2].sum() / max(
            word_counts[coverage > 0].sum(), 1
        )
    return total


def _build_examples(
    max_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        examples = []
        for html, main_text in zip(*batch.columns):
            for page in (
                tokenize_page(html.as_py(), use_hints) for use_hints in (True, False)
            ):
                if len(page.texts) <= max_tokens and (
                    span := _find_token_range(page, main_text.as_py())
                ):
                    examples.append(
                        (
                            page.features.astype(np.int8),
                            page.counts.astype(np.int32),
                            *span,
                        )
                    )
        if examples:
            yield pa.record_batch(
                list(map(pa.array, zip(*examples))),
                ["features", "counts", "start", "end"],
            )


def _find_token_range(page: TokenizedPage, main_text: str) -> tuple[int, int] | None:
    """Find the token range containing ``main_text``, falling back to its prefix and suffix. Whitespace is ignored."""
    token_texts = ["".join(text.split()) for text in page.texts]
    target = "".join(main_text.split())
    page_text = "".join(token_texts)
    if (start := page_text.find(target)) >= 0:
        last = start + len(target) - 1
    else:
        suffix = target[-_ANCHOR_CHARACTERS:]
        start = page_text.find(target[:_ANCHOR_CHARACTERS])
        last = page_text.rfind(suffix) + len(suffix) - 1 if suffix in page_text else -1
    if not 0 <= start <= last:
        return None
    first_token, last_token = np.searchsorted(
        np.cumsum(list(map(len, token_texts))), [start, last], side="right"
    ).tolist()
    return first_token, last_token + 1
