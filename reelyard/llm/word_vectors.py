"""Word vectors learned by random indexing (Kanerva et al., 2000) and pooled into document embeddings.

Each word has a fixed sparse index vector with two +1 and two -1 entries, derived from its hash. Its context
vector is the sum of its neighbours' index vectors across the corpus. Words are hashed into a fixed number of
rows (the hashing trick), so no word is out of vocabulary and the table does not grow with the corpus.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.llm.words import TokenizedTexts, rebatch_by_text_size, hash_multipliers
from reelyard.operators.sizing import ensure_parallelism

_SIGNS = (1, -1, 1, -1)
_MAX_SHAPE_LENGTH = 15
_WORDS_PER_CHUNK = 1 << 14

# A word's shape features are its first byte, last byte and length, with letters and digits mapped to character classes.
_BYTE_CLASSES = np.arange(256)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
_BYTE_CLASSES[[*string.ascii_uppercase.encode()]] = ord("A")
_BYTE_CLASSES[[*string.digits.encode()]] = ord("0")
_NUM_SHAPE_FEATURES = 2 * 256 + _MAX_SHAPE_LENGTH + 1


def _index_vector_entries(
    hashes: np.ndarray, dimensions: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the per-vector indices and the sign of each nonzero entry of the index vectors."""
    for entry, sign in enumerate(_SIGNS):
        yield (((hashes >> (32 + 8 * entry) & 0xFF) * dimensions) >> 8).view(
            np.int64
        ), sign


def _hash_to_rows(hashes: np.ndarray, rows: int) -> np.ndarray:
    return (((hashes & 0xFFFFFFFF) * rows) >> 32).view(np.int64)


@dataclass(frozen=True)
class WordVectors:
    """Word vectors that concatenate a row of ``contexts`` with the sum of three word shape vectors from ``forms``.

    The shape features provide signal for words that are rare in the corpus.
    """

    contexts: np.ndarray
    forms: np.ndarray

    @classmethod
    def learn(
        cls, documents: DataFrame, rows: int = 1 << 16, dimensions: int = 32
    ) -> Self:
        """Learn context vectors from the full ``text`` of each document. Each task emits at most ``rows`` partial sums."""
        names = [f"d{index}" for index in range(dimensions)]
        schema = ", ".join(f"{name} bigint" for name in ["row", *names])
        partial_sums = ensure_parallelism(documents.select("text")).mapInArrow(
            partial(_sum_context_vectors, rows, names), schema
        )
        totals = (
            partial_sums.groupBy("row")
            .agg(*(F.sum(name).alias(name) for name in names))
            .toArrow()
        )
        contexts = np.zeros((rows, dimensions), np.float32)
        contexts[totals["row"].to_numpy()] = np.column_stack(
            [totals[name].to_numpy() for name in names]
        )
        # Every word co-occurs with the most frequent words, so mean-center to remove that common component.
        contexts = _normalize_rows(contexts)
        contexts = _normalize_rows(contexts - contexts.mean(axis=0))

        shape_vectors = np.zeros((_NUM_SHAPE_FEATURES, dimensions), np.float32)
        for indices, sign in _index_vector_entries(
            hash_multipliers(_NUM_SHAPE_FEATURES), dimensions
        ):
            shape_vectors[np.arange(_NUM_SHAPE_FEATURES), indices] += sign
        return cls(contexts, shape_vectors)

    @property
    def pooled_size(self) -> int:
        return 3 * self.contexts.shape[1] + 1

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Embed each text as its mean word vector, mean product of adjacent context vectors and noise scale (1/sqrt(n))."""
        words = TokenizedTexts.of(texts)
        hashes = words.hashes()
        data = np.frombuffer(words.data, np.uint8)
        starts = words.starts.values
        rows = _hash_to_rows(hashes.values, len(self.contexts))
        text_ids = hashes.owners
        sums = np.zeros((len(texts), 2, self.contexts.shape[1]))
        for text_id, (start, end) in enumerate(
            zip(hashes.offsets[:-1], hashes.offsets[1:])
        ):
            for chunk_start in range(start, end, _WORDS_PER_CHUNK):
                vectors = self.contexts.take(
                    rows[chunk_start : min(chunk_start + _WORDS_PER_CHUNK + 1, end)],
                    axis=0,
                )
                sums[text_id, 0] += np.einsum("ij->j", vectors[:_WORDS_PER_CHUNK])
                sums[text_id, 1] += np.einsum("ij,ij->j", vectors[1:], vectors[:-1])

        first_bytes = _BYTE_CLASSES[data[starts]]
        last_bytes = _BYTE_CLASSES[data[starts + words.lengths - 1]]
        shape_features = np.stack(
            [
                first_bytes,
                256 + last_bytes,
                512 + np.minimum(words.lengths, _MAX_SHAPE_LENGTH),
            ]
        )
        shape_counts = np.bincount(
            (shape_features + _NUM_SHAPE_FEATURES * text_ids).ravel(),
            minlength=_NUM_SHAPE_FEATURES * len(texts),
        )
        shape_sums = (
            shape_counts.reshape(-1, _NUM_SHAPE_FEATURES).astype(np.float32)
            @ self.forms
        )
        word_counts = np.maximum(hashes.sizes, 1)[:, None]
        means = np.hstack([sums.reshape(len(texts), -1), shape_sums]) / word_counts
        return np.hstack([means, word_counts**-0.5]).astype(np.float32)


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _sum_context_vectors(
    rows: int, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((rows, len(names)), np.int64)
    for batch in rebatch_by_text_size(batches):
        hashes = TokenizedTexts.of(batch["text"]).hashes()
        text_ids = hashes.owners
        row_offsets = _hash_to_rows(hashes.values, rows) * len(names)
        in_same_text = (text_ids[1:] == text_ids[:-1]).astype(np.int64)
        for indices, sign in _index_vector_entries(hashes.values, len(names)):
            increments = sign * in_same_text
            np.add.at(sums.ravel(), row_offsets[1:] + indices[:-1], increments)
            np.add.at(sums.ravel(), row_offsets[:-1] + indices[1:], increments)
    nonzero_rows = np.flatnonzero(sums.any(axis=1))
    yield pa.record_batch(
        [nonzero_rows, *np.ascontiguousarray(sums[nonzero_rows].T)], ["row", *names]
    )
