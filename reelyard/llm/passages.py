"""Remove passages that are exact or near duplicates of a passage in an earlier document.

A segment is a run of ``min_words`` words, or ``PassageMatchConfig.stretch`` shingles.

1. Reduce each text to its compact windows, about two per segment length and hash function.
2. Assign each shared min-hash to the earliest document that has it, which avoids a pairwise self-join.
3. Interval-join across the hash functions to pick a first source for each segment with enough shared min-hashes.
4. Join the candidate passages to their source document and verify them against its text.
5. Identical segments get the same source. If it does not cover them, match them to each other on a hash of the
   whole segment, so that documents containing only part of an exact duplicate cannot cause it to be missed.
6. Check segments that still have unmatched words against their other sources, in :mod:`reelyard.llm.variants`.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from reelyard.functions.python import apply_arrow_udf
from reelyard.llm.bloom import BlockedBloomFilter, bloom_filter_join
from reelyard.llm.ragged import (
    RaggedArray,
    list_of_structs,
    sizes_to_offsets,
    find_true_runs,
)
from reelyard.llm.rows import TEXT_KEY, select_keyed_texts, row_as_struct
from reelyard.llm.variants import with_variant_spans
from reelyard.llm.windows import (
    PassageMatchConfig,
    SourceText,
    build_compact_windows,
    find_covered_ranges,
    join_intervals,
    rolling_sums,
)
from reelyard.llm.words import (
    WHITESPACE,
    TokenizedTexts,
    rebatch_by_text_size,
    hash_multipliers,
    mix64,
    hash_shingles,
)
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import ensure_parallelism
from reelyard.scratch import (
    materialize,
    passing_table,
    passing_tables,
    release_shuffles,
)

RESULT_COLUMNS = ("removed_spans", "n_removed_words")

_KEY_SCHEMA = "doc_id bigint, version bigint"
_WINDOWS_SCHEMA = f"{_KEY_SCHEMA}, windows array<struct<min_hash bigint, function int, first int, last int>>"
_RANGES_SCHEMA = "shared array<struct<start bigint, end bigint>>, borrowed array<struct<start bigint, end bigint>>"
_CANDIDATES_SCHEMA = f"{_KEY_SCHEMA}, suspects array<struct<source_id bigint, first bigint, last bigint>>, {_RANGES_SCHEMA}"
_PAYLOADS_SCHEMA = f"source_id bigint, parcel array<struct<{_KEY_SCHEMA}, first bigint, tokens binary>>"
_MATCHES_SCHEMA = (
    f"{_KEY_SCHEMA}, start bigint, end bigint, verified boolean, evidence array<bigint>"
)
_SPAN_ARROW_TYPE = pa.struct(dict.fromkeys(["start", "end", "source_id"], pa.int64()))
_SPANS_SQL_TYPE = "array<struct<start bigint, end bigint, source_id bigint>>"


def remove_repeated_passages(
    documents: DataFrame, passages: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove from each ``text`` the passages that also appear in a document with a smaller ``doc_id``.

    Keeps every row and adds ``n_removed_words`` and ``removed_spans``. Each span has a ``start`` and exclusive
    ``end``, as word offsets into the original text, and the ``source_id`` of a document containing its beginning.
    Exact duplicates of ``min_words`` words are always found, ignoring ASCII case and whitespace, and near
    duplicates are found with high probability. A span runs from the first shared word to the last, and is
    removed together with its trailing whitespace.

    Null, empty and short texts are unchanged, as are duplicates within one document. Rows with the same id are
    not matched against each other, and rows with a null id are excluded from matching. Existing columns with
    the output names are overwritten, and empty input produces empty output.
    """
    with passing_tables(documents.sparkSession) as materialize_result:
        spans = materialize_result(
            _find_repeated_spans(
                select_keyed_texts(documents).where("doc_id IS NOT NULL"), passages
            )
        )
    release_shuffles(documents.sparkSession)
    rows = select_keyed_texts(documents, row_as_struct(documents, RESULT_COLUMNS)).drop(
        "text"
    )
    joined, unmatched = bloom_filter_join(rows, spans, TEXT_KEY, "left")

    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        batches = rebatch_by_text_size(
            [pa.record_batch({"text": texts, "spans": span_lists})]
        )
        return pa.concat_arrays(
            [_remove_spans(batch, passages.min_words) for batch in batches]
        )

    with_removals = joined.withColumn(
        "cut",
        apply_arrow_udf(
            remove_spans_udf,
            f"text string, spans {_SPANS_SQL_TYPE}",
            "row.text",
            "spans",
        ),
    )
    updated = with_removals.select(
        col("row").withField("text", col("cut.text")).alias("row"), "cut.spans"
    )
    return updated.union(
        unmatched.selectExpr("row", f"cast(array() AS {_SPANS_SQL_TYPE})")
    ).selectExpr(
        "row.*",
        "spans AS removed_spans",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed_words",
    )


def _find_repeated_spans(texts: DataFrame, passages: PassageMatchConfig) -> DataFrame:
    """Return the sorted, possibly overlapping duplicate ``spans`` of each text that has any."""
    spark = texts.sparkSession
    with passing_tables(spark) as materialize_result:
        ranges = materialize_result(_find_candidates(texts, passages))
    release_shuffles(spark)
    with passing_tables(spark) as materialize_result:
        candidates = ranges.where("size(suspects) > 0").select(*TEXT_KEY, "suspects")
        first_matches = materialize_result(
            _match_first_sources(texts, candidates, passages)
        )
    release_shuffles(spark)
    spans = with_variant_spans(texts, ranges.drop("suspects"), first_matches, passages)
    return spans.groupBy(*TEXT_KEY).agg(
        expr("sort_array(collect_set(struct(start, end, source_id))) AS spans")
    )


def _match_first_sources(
    texts: DataFrame, candidates: DataFrame, passages: PassageMatchConfig
) -> DataFrame:
    """Return spans verified against their first source, plus unresolved segments with an earlier exact match."""
    results = materialize(_verify_candidates(texts, candidates, passages))
    release_shuffles(texts.sparkSession)
    exploded = results.where("NOT verified").selectExpr(
        "*", "posexplode(evidence) AS (step, hash)"
    )
    unresolved = exploded.selectExpr(
        *TEXT_KEY, "start + step AS start", "end + step AS end", "hash AS evidence"
    )
    earliest_sources = materialize(_find_earliest_sources(unresolved, "evidence"))
    prefiltered = BlockedBloomFilter.of(earliest_sources, "evidence").where(
        unresolved, "evidence"
    )
    exact_matches = lookup_join(prefiltered, earliest_sources, ["evidence"], "inner")
    span_columns = [*TEXT_KEY, "start", "end", "source_id"]
    verified = (
        results.where("verified")
        .withColumn("source_id", col("evidence")[0])
        .select(span_columns)
    )
    return verified.union(
        exact_matches.where("source_id < doc_id").select(span_columns)
    )


def _find_earliest_sources(df: DataFrame, key: str) -> DataFrame:
    """Return the smallest ``doc_id`` as ``source_id`` for each ``key`` value shared by multiple documents."""
    doc_id_bounds = df.groupBy(key).agg(
        expr("min(doc_id) AS source_id"), expr("max(doc_id) AS latest")
    )
    return doc_id_bounds.where("source_id < latest").drop("latest")


def _find_candidates(texts: DataFrame, passages: PassageMatchConfig) -> DataFrame:
    """Return each text's potentially shared ranges, and its candidates (``suspects``) with the source to try first."""
    with passing_table(
        ensure_parallelism(texts).mapInArrow(
            partial(_windows, passages), _WINDOWS_SCHEMA
        )
    ) as staged_windows:
        doc_hashes = staged_windows.selectExpr(
            "doc_id", "explode(windows.min_hash) AS min_hash"
        )
        sources = materialize(_find_earliest_sources(doc_hashes, "min_hash"))
        windows = staged_windows.selectExpr(*TEXT_KEY, "inline(windows)")
        prefiltered = materialize(
            BlockedBloomFilter.of(sources, "min_hash").where(windows, "min_hash")
        )
    release_shuffles(texts.sparkSession)
    grouped = lookup_join(prefiltered, sources, ["min_hash"], "inner").groupBy(
        *TEXT_KEY
    )
    shared_windows = grouped.agg(
        expr(
            "sort_array(collect_set(struct(function, first, last, source_id))) AS windows"
        )
    )
    eligible = shared_windows.where(f"size(windows) >= {passages.min_hashes}")
    return eligible.mapInArrow(
        partial(_merge_shared_intervals, passages), _CANDIDATES_SCHEMA
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, passages: PassageMatchConfig
) -> DataFrame:
    """Return ``verified`` spans, with their source id as ``evidence``, and runs of unresolved segments.

    A run has the bounds of its first segment, and the hash of each segment as ``evidence``.
    """
    candidate_texts, _ = bloom_filter_join(texts, candidates, TEXT_KEY, "inner")
    payloads = candidate_texts.dropDuplicates(TEXT_KEY).mapInArrow(
        partial(_build_payloads, passages), _PAYLOADS_SCHEMA
    )
    source_ids = candidates.selectExpr(
        "explode(array_distinct(suspects.source_id)) AS source_id"
    )
    prefiltered = (
        BlockedBloomFilter.of(source_ids, "xxhash64(source_id)")
        .where(texts, "xxhash64(doc_id)")
        .dropDuplicates(TEXT_KEY)
    )
    sources = prefiltered.selectExpr("doc_id AS source_id", "text")
    joined = lookup_join(
        payloads, sources, ["source_id"], "inner", keys_from=source_ids
    )
    return joined.mapInArrow(partial(_verify_payloads, passages), _MATCHES_SCHEMA)


def _windows(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        tokens = hash_shingles(batch["text"], passages.shingle_words)
        parts = []
        for hash_index, multiplier in enumerate(hash_multipliers(passages.hashes)):
            hashes = tokens.values * multiplier
            min_positions, first, last = build_compact_windows(
                RaggedArray(hashes, tokens.offsets), passages.stretch
            )
            parts.append(
                [
                    mix64(hashes[min_positions]).view(np.int64),
                    np.full_like(min_positions, hash_index),
                    first,
                    last,
                ]
            )
        min_hash, hash_index, first, last = np.concatenate(parts, axis=1)
        row_indices = np.searchsorted(tokens.offsets, first, side="right") - 1
        order = np.argsort(row_indices, kind="stable")
        row_offsets = tokens.offsets[row_indices]
        windows = list_of_structs(
            sizes_to_offsets(np.bincount(row_indices, minlength=len(batch))),
            min_hash=min_hash[order],
            function=hash_index[order].astype(np.int32),
            first=(first - row_offsets)[order].astype(np.int32),
            last=(last - row_offsets)[order].astype(np.int32),
        )
        yield batch.select(TEXT_KEY).append_column("windows", windows)


def _merge_shared_intervals(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shared_ranges = [
            find_covered_ranges(windows, passages)
            for windows in RaggedArray.of_records(batch["windows"])
        ]
        filtered_batch = batch.filter(
            pa.array([len(ranges) > 0 for ranges in shared_ranges], pa.bool_())
        )
        if texts := list(
            zip(
                RaggedArray.of_records(filtered_batch["windows"]),
                filtered_batch["doc_id"].to_pylist(),
            )
        ):
            candidates = [
                join_intervals(windows, doc_id, passages) for windows, doc_id in texts
            ]
            duplicate_ranges = [
                find_covered_ranges(windows[windows[:, 3] < doc_id], passages)
                for windows, doc_id in texts
            ]
            columns = {
                "suspects": _to_struct_lists(candidates, "source_id", "first", "last"),
                "shared": _to_struct_lists(
                    list(filter(len, shared_ranges)), "start", "end"
                ),
                "borrowed": _to_struct_lists(duplicate_ranges, "start", "end"),
            }
            yield pa.record_batch(
                {name: filtered_batch[name] for name in TEXT_KEY} | columns
            )


def _to_struct_lists(arrays: list[np.ndarray], *fields: str) -> pa.ListArray:
    return list_of_structs(
        sizes_to_offsets(list(map(len, arrays))),
        **dict(zip(fields, np.concatenate(arrays).T)),
    )


def _build_payloads(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group the tokens of candidate passages into one row per batch and source, so each source is read once per batch."""
    for batch in rebatch_by_text_size(batches):
        tokens, candidates = hash_shingles(
            batch["text"], passages.shingle_words
        ), RaggedArray.of_records(batch["suspects"])
        order = np.argsort(candidates.values[:, 0], kind="stable")
        (source_id, first, last), row_indices = (
            candidates.values[order].T,
            candidates.owners[order],
        )
        sources, sizes = np.unique(source_id, return_counts=True)
        payloads = list_of_structs(
            sizes_to_offsets(sizes),
            doc_id=batch["doc_id"].take(row_indices),
            version=batch["version"].take(row_indices),
            first=first,
            tokens=pa.array(
                [
                    tokens[row][start:end].tobytes()
                    for row, start, end in zip(
                        row_indices, first, last + passages.stretch
                    )
                ]
            ),
        )
        yield pa.record_batch({"source_id": sources, "parcel": payloads})


def _verify_payloads(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        rows = []
        source_tokens = hash_shingles(batch["text"], passages.shingle_words)
        for source_id, tokens, payload in zip(
            batch["source_id"].to_pylist(), source_tokens, batch["parcel"]
        ):
            source = SourceText(tokens, passages)
            for doc_id, version, first, token_bytes in map(
                dict.values, payload.as_py()
            ):
                passage = np.frombuffer(token_bytes, np.uint64)
                is_resolved, shared_ranges = source.verify(passage)
                for start, last in shared_ranges:
                    end = last + passages.shingle_words
                    rows.append(
                        (
                            doc_id,
                            version,
                            first + start,
                            first + end,
                            True,
                            np.array([source_id]),
                        )
                    )
                if not is_resolved.all():
                    hashes = rolling_sums(passage, passages.stretch).view(np.int64)
                    for run_start, run_end in find_true_runs(~is_resolved).tolist():
                        start = first + run_start
                        rows.append(
                            (
                                doc_id,
                                version,
                                start,
                                start + passages.min_words,
                                False,
                                hashes[run_start:run_end],
                            )
                        )
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            [*TEXT_KEY, "start", "end", "verified", "evidence"],
        )


def _merge_spans(spans: list[dict], min_words: int) -> list[dict]:
    """Merge sorted spans that overlap or are adjacent, then drop any shorter than ``min_words``."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return [span for span in merged if span["end"] - span["start"] >= min_words]


def _remove_spans(batch: pa.RecordBatch, min_words: int) -> pa.StructArray:
    words = TokenizedTexts.of(batch["text"])
    texts = batch["text"].cast(pa.binary()).to_pylist()
    removed_spans = [
        _merge_spans(spans or [], min_words) for spans in batch["spans"].to_pylist()
    ]
    for row, spans in enumerate(removed_spans):
        if spans:
            text = texts[row]
            byte_offsets = np.append(words.starts[row] - words.origins[row], len(text))
            bounds = [
                0,
                *(
                    byte_offsets[span[field]]
                    for span in spans
                    for field in ("start", "end")
                ),
                len(text),
            ]
            remaining_text = b"".join(
                text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
            )
            texts[row] = (
                remaining_text.rstrip(WHITESPACE)
                if bounds[-2] == len(text)
                else remaining_text
            )
    columns = [
        pa.array(texts, pa.binary()).view(pa.string()),
        pa.array(removed_spans, pa.list_(_SPAN_ARROW_TYPE)),
    ]
    return pa.StructArray.from_arrays(columns, ["text", "spans"])
