"""Pack tokenized documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from reelyard.llm.ragged import sizes_to_offsets
from reelyard.llm.tokens import TextEncoder, read_tokenizer
from reelyard.llm.words import rebatch_by_text_size
from reelyard.operators.sizing import ensure_parallelism

PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

# Encode large batches, since they have a higher proportion of duplicate words.
_ENCODED_BYTES = 16 << 20
_TOKENS_PER_BATCH = 1 << 20
_SEQUENCES_PER_TASK = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of token ids, at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, size: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:size]), self._replace(
            start=self.start + size, ids=self.ids[size:]
        )


Window = list[Piece]


class SumOfSquaresPacker:
    """An online bin packer that minimizes the sum of squared counts of open windows (bins) per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.open_windows = 0
        self._counts = np.zeros(capacity + 1, np.int32)
        self._windows: dict[int, list[Window]] = defaultdict(list)

    def best_level(self, size: int) -> int:
        """Return the best fill level for a piece, or 0 to open a new window. Ties go to the highest level."""
        source_counts = self._counts[: self.capacity - size + 1]
        target_counts = self._counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows do not contribute to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(cost_delta.dtype).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def place(self, piece: Piece) -> Window | None:
        """Add a piece to the best window, and return that window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self._put(window, level)
        return None

    def close(self, max_padding: int) -> Iterator[Window]:
        """Flush the open windows, filling gaps larger than ``max_padding`` by splitting the least full windows.

        The last window stays open if there are not enough tokens left to fill it.
        """
        levels = np.repeat(np.arange(self.capacity + 1), self._counts).tolist()
        pending = deque(map(self._take, levels))
        while pending:
            window = pending.pop()
            gap = self.capacity - sum(len(piece.ids) for piece in window)
            while gap > max_padding and pending:
                head, remainder = pending[0].pop().cut(gap)
                window.append(head)
                gap -= len(head.ids)
                if len(remainder.ids):
                    pending[0].append(remainder)
                elif not pending[0]:
                    pending.popleft()
            if gap > max_padding:
                self._put(window, self.capacity - gap)
            else:
                yield window

    def _put(self, window: Window, level: int) -> None:
        self._counts[level] += 1
        self.open_windows += 1
        self._windows[level].append(window)

    def _take(self, level: int) -> Window:
        self._counts[level] -= 1
        self.open_windows -= 1
        return self._windows[level].pop()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    max_padding: int = 16,
    max_open: int = 8192,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, the ``start`` offset in the document, the document's ``doc_tokens``,
    the piece's ``length``, its ``sequence_id`` and ``offset`` in that sequence, its ``ids``, and ``ids_crc32``,
    the checksum of the ids as little-endian 32-bit integers. If ``with_ids`` is false, ``ids`` is omitted and
    the result is only a packing plan, for data loaders that do their own tokenization.

    Long documents are split into full windows plus a remainder, which is packed as one piece. When a task ends
    or reaches ``max_open`` open windows, it fills gaps larger than ``max_padding`` from its least full windows,
    which splits those documents further. Each partition is packed independently in row order, with no shuffle
    between partitions, so sequence ids are unique but not consecutive. The result is deterministic as long as
    the input order is, as with a stored table.

    A null or empty text is encoded as just ``end_id``. Duplicate rows and rows with a null id are packed like
    any other. Other columns are ignored, and empty input produces empty output.
    """
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _pack_windows(
            _tokenize_documents(batches, tokenizer_broadcast.value, end_id),
            capacity,
            max_padding,
            max_open,
        )
        indexed_windows = enumerate(
            windows, start=TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        )
        for sequences in batched(
            indexed_windows, max(_TOKENS_PER_BATCH // capacity, 1)
        ):
            yield _pieces_to_record_batch(sequences, with_ids)

    schema = ", ".join(f"{column} bigint" for column in PIECE_COLUMNS) + (
        ", ids array<int>" if with_ids else ""
    )
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    partitioned = ensure_parallelism(texts)
    ordered = (
        texts
        if partitioned is texts
        else partitioned.sortWithinPartitions(xxhash64("doc_id", "text"))
    )
    return ordered.mapInArrow(pack_partition, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``input_ids``, ``n_tokens`` and the ``offsets`` of its pieces.

    Each sequence is padded to ``capacity``, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, ids))) AS pieces"),
        expr("int(sum(length)) AS n_tokens"),
    )
    padding = (
        f"array_repeat({pad_id}, if(bit_count(n_tokens) = 1, 0, {capacity} - n_tokens))"
    )
    input_ids = f"concat(flatten(pieces.ids), {padding}) AS input_ids"
    return grouped.selectExpr(
        "sequence_id", input_ids, "n_tokens", "pieces.offset AS offsets"
    )


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer_definition: str, end_id: int
) -> Iterator[Piece]:
    """Yield one piece per document. The tokenizer is loaded lazily, so empty partitions skip it."""
    encoder = None
    end_token = np.array([end_id], np.int32)
    for batch in rebatch_by_text_size(batches, _ENCODED_BYTES):
        encoder = encoder or TextEncoder(tokenizer_definition)
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            yield Piece(doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token]))


def _pack_windows(
    documents: Iterable[Piece], capacity: int, max_padding: int, max_open: int
) -> Iterator[Window]:
    packer = SumOfSquaresPacker(capacity)
    for remainder in documents:
        while len(remainder.ids) > capacity:
            head, remainder = remainder.cut(capacity)
            yield [head]
        # Copy the slice so that an open window does not keep a long document's entire array in memory.
        if full_window := packer.place(remainder._replace(ids=remainder.ids.copy())):
            yield full_window
        if packer.open_windows >= max_open:
            yield from packer.close(max_padding)
    yield from packer.close(max_padding)
    yield from packer.close(max_padding=capacity)


def _pieces_to_record_batch(
    sequences: Iterable[tuple[int, Window]], with_ids: bool
) -> pa.RecordBatch:
    rows, id_arrays = [], []
    for sequence_id, window in sequences:
        offset = 0
        for doc_id, doc_tokens, start, ids in window:
            checksum = zlib.crc32(ids.astype("<i4", copy=False))
            rows.append(
                (doc_id, start, len(ids), checksum, doc_tokens, sequence_id, offset)
            )
            id_arrays.append(ids)
            offset += len(ids)
    columns = {
        name: pa.array(values, pa.int64())
        for name, values in zip(PIECE_COLUMNS, zip(*rows))
    }
    if with_ids:
        columns["ids"] = pa.ListArray.from_arrays(
            sizes_to_offsets(columns["length"].to_numpy()), np.concatenate(id_arrays)
        )
    return pa.record_batch(columns)
