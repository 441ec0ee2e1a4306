"""Find near-duplicate passages that a token span's first candidate source misses by searching its other candidates.

Two token spans that agree on enough min-hashes both lie in the shared ranges of their texts. These ranges are split
into short excerpts and deduplicated, keeping the earliest. Most spans with uncovered (not yet removed) words have too
many tokens that appear in no earlier text, so one aggregation prunes them. Each remaining span selects probe tokens:
an excerpt must contain at least one to match the span and extend its coverage. The probes' posting lists are checked
in growing samples until coverage cannot be extended or the lists are exhausted. This avoids an all-pairs comparison
of the documents that contain a common passage.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, expr, struct, xxhash64

from reelyard.llm.bloom import BlockedBloomFilter, bloom_filter_join
from reelyard.llm.ragged import RaggedArray, sizes_to_offsets, find_true_runs
from reelyard.llm.rows import TEXT_KEY
from reelyard.llm.windows import (
    PassageMatchConfig,
    SourceText,
    may_extend_coverage,
    count_nearby_repeats,
    select_probe_positions,
    rolling_sums,
)
from reelyard.llm.words import rebatch_by_text_size, mix64, hash_shingles
from reelyard.operators.joins import lookup_join
from reelyard.operators.sizing import fixed_partition_count
from reelyard.scratch import (
    materialize,
    materialize_and_count,
    passing_tables,
    release_shuffles,
)

_SEGMENTS_PER_EXCERPT = 256
_ROW_BATCH_SIZE = 256

# Number of candidates sampled per probe in the first pass, and the growth factor for each later pass.
_WIDENING_FACTOR = 16

_POSITION_KEY = [*TEXT_KEY, "first"]
_SEGMENT_COLUMNS = [*_POSITION_KEY, "tokens", "uncut"]
_KEY_SCHEMA = "doc_id bigint, version bigint"
_SEGMENT_SCHEMA = (
    f"{_KEY_SCHEMA}, first bigint, tokens array<bigint>, uncut array<boolean>"
)
_EXCERPT_SCHEMA = f"{_SEGMENT_SCHEMA}, repeats array<bigint>, is_open boolean"
_PROBED_SCHEMA = f"{_SEGMENT_SCHEMA}, probes array<bigint>, most_holders bigint"
_MATCH_SCHEMA = f"{_KEY_SCHEMA}, start bigint, end bigint, source_id bigint"


def with_variant_spans(
    texts: DataFrame, ranges: DataFrame, spans: DataFrame, passages: PassageMatchConfig
) -> DataFrame:
    """Append matches from other earlier documents to the materialized (``start``, ``end``, ``source_id``) spans.

    ``ranges`` lists each text's token spans that have enough min-hashes in common with any other text (``shared``)
    and with earlier texts (``borrowed``).
    """
    spark = texts.sparkSession
    with passing_tables(spark) as materialize_temp:
        texts_with_ranges, _ = bloom_filter_join(texts, ranges, TEXT_KEY, "inner")
        texts_with_spans = _with_removed_spans(
            texts_with_ranges.dropDuplicates(TEXT_KEY), spans
        )
        excerpts, open_count = materialize_and_count(
            texts_with_spans.mapInArrow(
                partial(_extract_excerpts, passages), _EXCERPT_SCHEMA
            ),
            "is_open",
        )
        if not open_count:
            return spans
        release_shuffles(spark)
        by_excerpt_hash = excerpts.where("NOT is_open").groupBy(
            xxhash64("tokens").alias("excerpt")
        )
        agg_exprs = (
            "min(doc_id) AS source_id",
            "first(tokens) AS token",
            "first(repeats) AS repeats",
        )
        sources = materialize_temp(by_excerpt_hash.agg(*map(expr, agg_exprs)))
        segments = materialize_temp(excerpts.where("is_open").select(_SEGMENT_COLUMNS))
    release_shuffles(spark)
    with passing_tables(spark) as materialize_temp:
        candidates = materialize_temp(
            _filter_candidate_segments(segments, sources, passages)
        )
    release_shuffles(spark)
    return (
        spans
        if candidates.isEmpty()
        else _with_probed_spans(candidates, sources, spans, passages)
    )


def _with_removed_spans(df: DataFrame, spans: DataFrame) -> DataFrame:
    return df.join(
        spans.groupBy(*TEXT_KEY).agg(expr("collect_set(array(start, end)) AS cuts")),
        TEXT_KEY,
        "left",
    )


def _build_inverted_index(sources: DataFrame, query_tokens: DataFrame) -> DataFrame:
    """Return one row per excerpt and distinct token, pruned by a Bloom filter of ``query_tokens``."""
    tokens = sources.selectExpr(
        "excerpt", "source_id", "inline(arrays_zip(token, repeats))"
    )
    return BlockedBloomFilter.of(query_tokens, "token").where(
        tokens.fillna(0, "repeats").where("repeats >= 0"), "token"
    )


def _filter_candidate_segments(
    segments: DataFrame, sources: DataFrame, passages: PassageMatchConfig
) -> DataFrame:
    """Keep segments that share enough tokens with earlier texts.

    Each token is joined only to the earliest document that contains it, where it is marked as new.
    """
    postings_by_token = _build_inverted_index(
        sources, segments.selectExpr("explode(tokens) AS token")
    ).groupBy("token")
    token_stats = materialize(
        postings_by_token.agg(
            expr("min(source_id) AS doc_id"), expr("any(repeats > 0) AS near_repeat")
        )
    )
    release_shuffles(segments.sparkSession)
    new_tokens = token_stats.groupBy("doc_id").agg(expr("collect_list(token) AS new"))
    bloom_filter = BlockedBloomFilter.of(token_stats.where("near_repeat"), "token")
    flagged = bloom_filter.sift(
        segments.selectExpr("*", "tokens AS near_repeat"), "near_repeat"
    )
    segments_by_doc = flagged.groupBy("doc_id").agg(
        collect_list(struct(*_SEGMENT_COLUMNS, "near_repeat")).alias("pieces")
    )
    with_new_tokens = segments_by_doc.join(new_tokens, "doc_id", "left").selectExpr(
        "pieces", "coalesce(new, array()) AS new"
    )
    return with_new_tokens.mapInArrow(
        partial(_filter_extendable_segments, passages), _SEGMENT_SCHEMA
    )


def _with_probed_spans(
    segments: DataFrame,
    sources: DataFrame,
    spans: DataFrame,
    passages: PassageMatchConfig,
) -> DataFrame:
    spark = segments.sparkSession
    query_tokens = segments.selectExpr(
        *_POSITION_KEY, "posexplode(tokens) AS (place, token)"
    )
    agg_exprs = (
        "min(source_id) AS earliest",
        "count(*) AS holders",
        "max(repeats) AS repeats",
        "bit_xor(excerpt) AS crowd",
    )
    token_stats = materialize(
        _build_inverted_index(sources, query_tokens)
        .groupBy("token")
        .agg(*map(expr, agg_exprs))
    )
    seen_by_segment = (
        lookup_join(query_tokens, token_stats, ["token"], "inner")
        .where("earliest < doc_id")
        .groupBy(*_POSITION_KEY)
    )
    segment_stats = seen_by_segment.agg(
        expr("collect_list(struct(bigint(place), holders, repeats, crowd)) AS known")
    )
    pending = all_segments = materialize(
        segments.drop("uncut").join(segment_stats, _POSITION_KEY)
    )

    sample_size = _WIDENING_FACTOR
    while True:
        with passing_tables(spark) as materialize_temp:
            repartitioned = _with_removed_spans(pending, spans).repartition(
                fixed_partition_count(all_segments)
            )
            with_probes = repartitioned.mapInArrow(
                partial(_select_probes, passages), _PROBED_SCHEMA
            )
            probed, unfinished_count = materialize_and_count(
                with_probes, f"most_holders > {sample_size}"
            )
            pairs = materialize(
                _build_candidate_pairs(probed, sources, token_stats, sample_size)
            )
            pairs_with_segments = lookup_join(
                pairs, probed.select(_SEGMENT_COLUMNS), _POSITION_KEY, "inner"
            )
            candidate_sources = BlockedBloomFilter.of(pairs, "excerpt").where(
                sources.drop("repeats"), "excerpt"
            )
            pairs_with_sources = lookup_join(
                pairs_with_segments,
                candidate_sources.withColumnRenamed("token", "source_tokens"),
                ["excerpt"],
                "inner",
                pairs,
            )
            spans = spans.union(
                materialize_temp(
                    pairs_with_sources.mapInArrow(
                        partial(_find_matching_spans, passages), _MATCH_SCHEMA
                    )
                )
            )
            if not unfinished_count:
                return spans
            pending = materialize_temp(
                pending.join(
                    probed.where(f"most_holders > {sample_size}"),
                    _POSITION_KEY,
                    "left_semi",
                )
            )
        release_shuffles(spark)
        sample_size *= _WIDENING_FACTOR


def _build_candidate_pairs(
    probed: DataFrame, sources: DataFrame, token_stats: DataFrame, sample_size: int
) -> DataFrame:
    """Pair each segment with the earliest source and about ``sample_size`` other excerpts for each of its probes.

    Posting lists no longer than ``sample_size`` are used in full.
    """
    probes = probed.selectExpr(*_POSITION_KEY, "explode(probes) AS token")
    probe_stats = materialize(
        token_stats.select("token", "earliest", "holders").join(
            probes, "token", "left_semi"
        )
    )
    postings = lookup_join(
        materialize(_build_inverted_index(sources, probe_stats)),
        probe_stats,
        ["token"],
        "inner",
    )
    sampled = postings.where(
        f"source_id = earliest OR pmod(excerpt, holders) < {sample_size}"
    )
    pairs = lookup_join(
        probes, sampled.select("token", "excerpt", "source_id"), ["token"], "inner"
    )
    return (
        pairs.where("source_id < doc_id").select(*_POSITION_KEY, "excerpt").distinct()
    )


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROW_BATCH_SIZE)
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )


def _isin_per_row(tokens: RaggedArray, others: RaggedArray) -> np.ndarray:
    """Return whether each token occurs in the corresponding row of ``others``."""
    salts = mix64(np.arange(len(tokens), dtype=np.uint64)).view(np.int64)
    salted_tokens, salted_others = (
        pa.array(lists.values + np.repeat(salts, lists.sizes))
        for lists in (tokens, others)
    )
    return pc.is_in(salted_tokens, salted_others).to_numpy(zero_copy_only=False)


def _uncovered_mask(
    removed_spans: pa.ListScalar, offset: int, num_words: int
) -> np.ndarray:
    """Return a mask over ``num_words`` words starting at ``offset`` that is true outside the removed spans."""
    uncovered = np.ones(num_words, bool)
    for start, end in removed_spans.as_py() or []:
        uncovered[max(start - offset, 0) : max(end - offset, 0)] = False
    return uncovered


def _tokens(token_list: pa.ListScalar) -> np.ndarray:
    return token_list.values.to_numpy().view(np.uint64)


def _places(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
    return zip(*(batch[name].to_pylist() for name in _POSITION_KEY))


def _to_record_batches(rows: list[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))),
            [field.split()[0] for field in schema.split(",")],
        )


def _extract_excerpts(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield source excerpts of the ``shared`` ranges and ``is_open`` segments of ``borrowed`` spans with uncovered words."""
    for batch in rebatch_by_text_size(batches):
        rows = []
        texts = hash_shingles(batch["text"], passages.shingle_words)
        shared, borrowed = RaggedArray.of_records(
            batch["shared"]
        ), RaggedArray.of_records(batch["borrowed"])
        for row, key in enumerate(zip(*(batch[name].to_pylist() for name in TEXT_KEY))):
            tokens = texts[row].view(np.int64)
            uncovered = _uncovered_mask(
                batch["cuts"][row], 0, len(tokens) + passages.shingle_words - 1
            )
            has_uncovered = rolling_sums(uncovered, passages.min_words) > 0
            open_ranges = [
                (*run, True)
                for start, end in borrowed[row]
                for run in start + find_true_runs(has_uncovered[start:end])
            ]
            for start, end, is_open in [
                *open_ranges,
                *((*run, False) for run in shared[row]),
            ]:
                for offset in range(start, end, _SEGMENTS_PER_EXCERPT):
                    excerpt = tokens[
                        offset : min(offset + _SEGMENTS_PER_EXCERPT, end)
                        + passages.stretch
                        - 1
                    ]
                    if is_open:
                        word_mask = uncovered[
                            offset : offset + len(excerpt) + passages.shingle_words - 1
                        ]
                        rows.append(
                            (*key, offset, excerpt, word_mask, excerpt[:0], True)
                        )
                    else:
                        rows.append(
                            (
                                *key,
                                offset,
                                excerpt,
                                uncovered[:0],
                                count_nearby_repeats(excerpt, passages.stretch),
                                False,
                            )
                        )
        yield from _to_record_batches(rows, _EXCERPT_SCHEMA)


def _filter_extendable_segments(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _slice_batches(batches):
        segments = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
        tokens, near_repeat, uncovered = (
            RaggedArray.of_lists(segments[name])
            for name in ("tokens", "near_repeat", "uncut")
        )
        tokens_by_doc = RaggedArray(
            tokens.values,
            tokens.offsets[
                sizes_to_offsets(batch["pieces"].value_lengths().to_numpy())
            ],
        )
        is_seen = RaggedArray(
            ~_isin_per_row(tokens_by_doc, RaggedArray.of_lists(batch["new"])),
            tokens.offsets,
        )
        yield segments.select(_SEGMENT_COLUMNS).filter(
            may_extend_coverage(
                is_seen, _isin_per_row(tokens, near_repeat), uncovered, passages
            )
        )


def _select_probes(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select each segment's probe tokens, deduplicated by posting list fingerprint (``crowd``)."""
    for batch in _slice_batches(batches):
        rows = []
        segment_stats = RaggedArray.of_records(batch["known"])
        for row, (doc_id, version, offset) in enumerate(_places(batch)):
            tokens = _tokens(batch["tokens"][row]).view(np.int64)
            posting_counts, repeats, fingerprints = token_stats = np.zeros(
                (3, len(tokens)), np.int64
            )
            token_stats[:, segment_stats[row][:, 0]] = segment_stats[row][:, 1:].T
            uncovered = _uncovered_mask(
                batch["cuts"][row], offset, len(tokens) + passages.shingle_words - 1
            )
            if len(
                positions := select_probe_positions(
                    tokens, posting_counts, repeats, uncovered, passages
                )
            ):
                positions = positions[
                    np.unique(fingerprints[positions], return_index=True)[1]
                ]
                rows.append(
                    (
                        doc_id,
                        version,
                        offset,
                        tokens,
                        uncovered,
                        tokens[positions],
                        int(posting_counts[positions].max()),
                    )
                )
        yield from _to_record_batches(rows, _PROBED_SCHEMA)


def _find_matching_spans(
    passages: PassageMatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in _slice_batches(batches):
        tokens, source_tokens, uncovered = (
            RaggedArray.of_lists(pairs[name])
            for name in ("tokens", "source_tokens", "uncut")
        )
        is_shared = _isin_per_row(tokens, source_tokens)
        batch = pairs.filter(
            may_extend_coverage(
                RaggedArray(is_shared, tokens.offsets), is_shared, uncovered, passages
            )
        )
        rows = []
        source_ids = batch["source_id"].to_pylist()
        for row, (doc_id, version, offset) in enumerate(_places(batch)):
            _, matched_ranges = SourceText(
                _tokens(batch["source_tokens"][row]), passages
            ).verify(_tokens(batch["tokens"][row]))
            for start, last in matched_ranges:
                end = last + passages.shingle_words
                if batch["uncut"][row].values[start:end].true_count:
                    rows.append(
                        (doc_id, version, offset + start, offset + end, source_ids[row])
                    )
        yield from _to_record_batches(rows, _MATCH_SCHEMA)
