"""Encode batches of texts to token ids, using a Hugging Face ``tokenizers`` file."""

import json
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reelyard.llm.ragged import RaggedArray
from reelyard.llm.words import to_utf8_bytes

_ID_LIST_TYPE = pa.large_list(pa.int32())
_WORD_BATCH_SIZE = 1 << 14
_TEXT_BATCH_SIZE = 16
_LONG_WORD_THRESHOLD = 1 << 16

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

# Bytes that map to themselves in a byte-level vocabulary. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition. It is serialized with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` without truncation or padding.

    A plain byte-level BPE never merges across the space before a word. For such tokenizers, each distinct word
    in a batch is encoded only once, using the faster ``tiktoken`` implementation with the same vocabulary.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = (
            _merger(config["model"]["vocab"]) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Null texts produce an empty list."""
        if self._merger is None:
            ids = self._encode_whole(texts.fill_null("").to_pylist())
            return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy())
        words, word_offsets = _split_before_words(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        batches = [
            distinct_words[start : start + _WORD_BATCH_SIZE]
            for start in range(0, len(distinct_words) + 1, _WORD_BATCH_SIZE)
        ]
        ids = pa.concat_arrays(list(map(self._encode_words, batches))).take(
            dict_encoded.indices
        )
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[word_offsets])

    def _encode_whole(self, texts: list[str]) -> pa.Array:
        encode_batch = self._tokenizer.encode_batch_fast
        encoded_batches = (
            encode_batch(list(batch), add_special_tokens=False)
            for batch in batched(texts, _TEXT_BATCH_SIZE)
        )
        return pa.chunked_array(
            [[encoding.ids for encoding in batch] for batch in encoded_batches],
            _ID_LIST_TYPE,
        ).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.to_pylist()
        concatenated = "".join(words)
        if max(map(len, words), default=0) > _LONG_WORD_THRESHOLD or any(
            token in concatenated for token in self._added
        ):
            return self._encode_whole(words)
        return pa.array(list(map(self._merger.encode_ordinary, words)), _ID_LIST_TYPE)


def _split_before_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each space not followed by whitespace. Return the words and each text's offset into them."""
    utf8 = to_utf8_bytes(texts)
    is_boundary = np.zeros(len(utf8.values) + 1, bool)
    is_boundary[:-2] = (utf8.values[:-1] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        utf8.values[1:]
    ]
    is_boundary[utf8.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(utf8.values)
    )
    return words, np.searchsorted(boundaries, utf8.offsets)


def _is_plain_byte_level(config: dict) -> bool:
    """Check for a byte-level BPE with standard pre-tokenization, no normalization and token ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        <= pre_tokenizer.items()
        and model["type"] == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in config["added_tokens"]
        )
        and all(
            model["vocab"].get("".join(merge).replace(" ", "")) == rank
            for rank, merge in enumerate(model["merges"], start=256)
        )
    )


def _merger(vocabulary: dict[str, int]) -> tiktoken.Encoding:
    unprintable_bytes = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
    code_point_to_byte = dict(enumerate(unprintable_bytes, start=0x100))
    ranks = {
        token.translate(code_point_to_byte).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
