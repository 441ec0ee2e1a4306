import json
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelyard.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from reelyard.llm.queries import packed_pieces, get_tokenizer_path
from reelyard.llm.tokens import TextEncoder, read_tokenizer
from tests.llm.corpus import random_prose, with_clashing_columns
from tests.support.frames import get_physical_plan

TEXT_FRAGMENTS = [*"  \n\t\xa0 　\x85\x1c'aé夜🎬1.", "'s", "The"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module")
def encoder():
    return TextEncoder(read_tokenizer(get_tokenizer_path()))


def encode_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_matches_tokenizer(encoder, tokenizer, texts):
    actual = encoder.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in actual] == [
        encode_ids(tokenizer, text) for text in texts
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(encoder, tokenizer, texts):
    assert_matches_tokenizer(encoder, tokenizer, texts)


def test_encoder_matches_tokenizer_on_full_vocabulary_special_tokens_and_long_words(
    encoder, tokenizer
):
    assert_matches_tokenizer(
        encoder, tokenizer, [tokenizer.decode([token_id]) for token_id in range(50_256)]
    )
    assert_matches_tokenizer(encoder, tokenizer, ["a <|endoftext|> b<|endoftext|>c"])
    assert_matches_tokenizer(encoder, tokenizer, [" " * 70_000 + "x", "ab" * 40_000])


def test_encoder_falls_back_to_library_for_other_tokenizer_types():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert json.loads(read_tokenizer(path))["normalizer"]
    assert_matches_tokenizer(
        TextEncoder(read_tokenizer(path)),
        Tokenizer.from_file(path),
        ["Hello  World", None] * 20,
    )


@settings(max_examples=100)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(sizes):
    packer, levels = SumOfSquaresPacker(12), Counter()

    def simulate_placement(level, size):
        return (
            levels
            - Counter([level])
            + Counter([level + size] if level + size < 12 else [])
        )

    def sum_of_squares(counts):
        return sum(count**2 for count in counts.values())

    for size in sizes:
        min_cost = min(
            sum_of_squares(simulate_placement(level, size))
            for level in [0, *levels]
            if level + size <= 12
        )
        levels = simulate_placement(packer.best_level(size), size)
        packer.place(Piece(0, size, 0, np.zeros(size)))
        assert (
            sum_of_squares(levels) == min_cost and packer.open_windows == levels.total()
        )


@pytest.mark.parametrize("max_open", [3, 8192])
def test_packs_every_token_exactly_once_without_gaps(spark, tokenizer, max_open):
    rng = random.Random(1)
    rows = [(doc_id, random_prose(rng, rng.randrange(1, 90))) for doc_id in range(300)]
    rows += [
        (300, None),
        (301, ""),
        (302, random_prose(rng, 30_000)),
        (None, "no id"),
        (-1, "same"),
        (-2, "same"),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string"), "start", "ids"
    )
    packed = pack_documents(
        documents.coalesce(2),
        get_tokenizer_path(),
        1,
        capacity=256,
        max_padding=2,
        max_open=max_open,
    )
    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    pieces = packed.collect()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (
            piece.start == len(by_document[piece.doc_id])
            and piece.length == len(piece.ids) > 0
        )
        assert piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4").tobytes())
        by_document[piece.doc_id] += piece.ids
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(by_sequence[piece.sequence_id])
        assert piece.doc_tokens == len(by_document[piece.doc_id])
        by_sequence[piece.sequence_id] += piece.ids

    assert by_document == {
        doc_id: [*encode_ids(tokenizer, text), 1] for doc_id, text in rows
    }
    lengths = sorted(map(len, by_sequence.values()))
    assert lengths[2] >= 254 and lengths[-1] == 256
    assembled = assemble_sequences(packed, pad_id=0, capacity=256).collect()
    assert {
        row.sequence_id: row.input_ids[: row.n_tokens] for row in assembled
    } == by_sequence


def test_pads_sequences_unless_length_is_power_of_two(spark):
    schema = "sequence_id bigint, offset bigint, length bigint, ids array<int>"
    pieces = spark.createDataFrame([(0, 0, 4, [5] * 4), (1, 0, 3, [6] * 3)], schema)
    assert sorted(
        row.input_ids for row in assemble_sequences(pieces, 0, 8).collect()
    ) == [[5] * 4, [6] * 3 + [0] * 5]


def test_duplicate_rows_are_preserved_and_empty_input_returns_no_rows(spark):
    documents = spark.createDataFrame(
        [(7, "one two")] * 2, "doc_id bigint, text string"
    ).coalesce(1)
    assert [
        (row.doc_id, row.offset)
        for row in pack_documents(documents, get_tokenizer_path(), 1).collect()
    ] == [
        (7, 0),
        (7, 3),
    ]
    assert pack_documents(documents.limit(0), get_tokenizer_path(), 1).count() == 0


def test_packs_sample_documents_with_high_utilization_and_no_shuffle(spark, data_root):
    pieces = packed_pieces(spark, str(data_root / "sf0.001"))
    assert "Exchange" not in get_physical_plan(pieces)
    rows = pieces.collect()
    assert sum(row.length for row in rows) > 0.985 * 2048 * len(
        {row.sequence_id for row in rows}
    )
