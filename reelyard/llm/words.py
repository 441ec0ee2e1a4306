"""Vectorized tokenization and word and shingle hashing for batches of text, without per-word Python objects."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelyard.llm.ragged import (
    RaggedArray,
    sizes_to_offsets,
    concat_ranges,
    find_true_runs,
)

WHITESPACE = b" \t\n\v\f\r"

# Small enough that the arrays derived from one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 19

# Fixed per-row overhead, so that slices of empty texts are also bounded in size.
_ROW_BYTES = 64

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# SplitMix64 constants: the increment and the two multipliers of the output function.
_INCREMENT, _FIRST_FACTOR, _SECOND_FACTOR = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def build_translation_table(
    separators: bytes = WHITESPACE, fold_case: bool = False
) -> bytes:
    """Build a table for :meth:`TokenizedTexts.of` that maps separators to spaces and optionally lowercases ASCII."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


AS_WRITTEN = build_translation_table()
LOWER_CASED = build_translation_table(fold_case=True)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def hash_multipliers(count: int) -> np.ndarray:
    """Return deterministic odd multipliers, each of which defines a pseudorandom permutation of well-mixed hashes."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * _INCREMENT) | np.uint64(1)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by ``text`` size, ending each batch with the row that brings it to ``target_bytes``."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + _ROW_BYTES
        )
        start = 0
        while start < len(batch):
            end = min(
                np.searchsorted(offsets, offsets[start] + remaining_bytes), len(batch)
            )
            buffered.append(batch[start:end])
            remaining_bytes = remaining_bytes - (offsets[end] - offsets[start])
            start = end
            if remaining_bytes <= 0:
                full_batch = pa.concat_batches(buffered)
                buffered = []
                remaining_bytes = target_bytes
                yield full_batch
    if buffered:
        yield pa.concat_batches(buffered)


def slice_texts(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a text column into slices sized for efficient vectorized NumPy calls."""
    return (
        batch["text"]
        for batch in rebatch_by_text_size([pa.record_batch({"text": texts})])
    )


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Return the UTF-8 bytes of each text, treating nulls as empty strings."""
    texts = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words. ``origins`` and ``starts`` are the text and word byte offsets in ``data``."""

    data: bytes
    origins: np.ndarray
    starts: RaggedArray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = AS_WRITTEN) -> Self:
        text_bytes = to_utf8_bytes(texts)
        # Prefix each text with a space, and pad the end with eight more so every word can be read in 64-bit blocks.
        data = b" ".join([b"", *text_bytes, b" " * 8]).translate(table)
        text_offsets = text_bytes.offsets + np.arange(1, len(text_bytes) + 2)
        starts, ends = find_true_runs(np.frombuffer(data, np.uint8) != _SPACE).T.copy()
        return cls(
            data,
            text_offsets,
            RaggedArray(starts, np.searchsorted(starts, text_offsets)),
            ends - starts,
        )

    def hashes(self, prefix_bytes: int | None = None) -> RaggedArray:
        """Return a 64-bit hash of each word, or of only its first ``prefix_bytes`` bytes if given."""
        starts = self.starts.values
        lengths = (
            self.lengths
            if prefix_bytes is None
            else np.minimum(self.lengths, prefix_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        heads = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * _INCREMENT)

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, block_counts)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), block_counts)
        tails = (
            uint64_view[starts[word_ids] + block_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - block_offsets, 8)]
        )
        tails = mix64(tails + block_offsets.view(np.uint64) * _FIRST_FACTOR)
        hashes[long_words] = mix64(
            hashes[long_words]
            + RaggedArray(tails, sizes_to_offsets(block_counts)).reduce(np.add)
        )
        return RaggedArray(hashes, self.starts.offsets)


def hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return a 64-bit hash of each shingle of ``shingle_words`` words, in text order and ignoring ASCII case.

    A shorter text yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes = TokenizedTexts.of(texts, LOWER_CASED).hashes()
    # Zero-pad between texts so that shingles do not cross text boundaries.
    starts = word_hashes.offsets + shingle_words * np.arange(len(word_hashes) + 1)
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[concat_ranges(starts[:-1], word_hashes.sizes)] = word_hashes.values
    combined = sum(
        padded[offset : offset + starts[-1]] * multiplier
        for offset, multiplier in enumerate(hash_multipliers(shingle_words))
    )
    shingle_counts = np.maximum(
        word_hashes.sizes - shingle_words + 1, word_hashes.sizes > 0
    )
    return RaggedArray(
        mix64(combined[concat_ranges(starts[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )
