"""Text similarity join using MinHash locality-sensitive hashing (LSH) instead of a cross join.

Two texts become a candidate pair only if they match on a band of their MinHash signatures (Broder, 1997).
Two further filters prune candidates without adding false negatives. Prefix filtering requires texts in a
hot bucket to share one of their rarest tokens within that bucket (Chaudhuri, Ganti and Kaushik, 2006),
and is repeated for sub-buckets that are still hot. Bitmap filtering limits the Hamming distance between
the texts' 64-bit token bitmaps (Sandes, Teodoro and Melo, 2020).
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    explode,
    expr,
    size,
    transform,
    xxhash64,
)
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from reelyard.functions.python import apply_arrow_udf
from reelyard.operators.frames import with_pushdown_barrier, union_with_label, union_all
from reelyard.operators.joins import lookup_join
from reelyard.scratch import materialize, materialize_and_count

Tokenizer = Callable[[str], Column]

HASHES_PER_BAND = 6
MAX_FALSE_NEGATIVE_RATE = 0.01

_SIGNATURE_SCHEMA = (
    StructType()
    .add("size", IntegerType())
    .add("bitmap", LongType())
    .add("buckets", ArrayType(LongType()))
)
_HOT_BUCKET_SAMPLE_HITS = 20
_ENTRY_COLUMNS = ("side", "text", "size", "bitmap")


def similarity_join(
    left: DataFrame,
    right: DataFrame,
    tokenizer: Tokenizer,
    threshold: float,
    crowded_above: int = 1000,
) -> DataFrame:
    """Return ``left_text`` and ``right_text`` pairs whose token Jaccard ``similarity`` is at least ``threshold``.

    Both inputs need a ``text`` column, and ``tokenizer`` must return its distinct tokens. Every pair is verified
    exactly. Identical token sets are always found; recall is 99% for pairs exactly at the threshold.
    """
    texts = union_with_label(
        "side", {"left": left.select("text"), "right": right.select("text")}
    )
    signatures = materialize(
        _with_signatures(
            texts.where("text IS NOT NULL").distinct(), tokenizer, threshold
        )
    )
    entries = signatures.selectExpr("* EXCEPT (buckets)", "explode(buckets) AS bucket")

    hot_buckets, hot_bucket_count = materialize_and_count(
        _estimate_hot_buckets(signatures, crowded_above)
    )
    regular_entries = (
        lookup_join(entries, hot_buckets, ["bucket"], "left_anti")
        if hot_bucket_count
        else entries
    )
    candidates = _select_side(regular_entries, "left").join(
        _select_side(regular_entries, "right"), "bucket"
    )
    if hot_bucket_count:
        rebucketed = split_hot_buckets(
            lookup_join(entries, hot_buckets, ["bucket"], "left_semi"),
            tokenizer,
            threshold,
            crowded_above,
        )
        candidates = candidates.unionByName(
            lookup_join(
                _select_side(rebucketed, "left"),
                _select_side(rebucketed, "right"),
                ["bucket"],
                "inner",
            )
        )
    return _verify_candidates(candidates, tokenizer, threshold)


def _with_signatures(
    texts: DataFrame, tokenizer: Tokenizer, threshold: float
) -> DataFrame:
    """Add each text's signature, using enough bands to stay within :data:`MAX_FALSE_NEGATIVE_RATE`."""
    num_bands = math.ceil(
        math.log(
            MAX_FALSE_NEGATIVE_RATE,
            max(1 - threshold**HASHES_PER_BAND, MAX_FALSE_NEGATIVE_RATE),
        )
    )
    token_hashes = transform(tokenizer("text"), lambda token: xxhash64(token))
    signature = apply_arrow_udf(
        lambda batch: _compute_signatures(batch, num_bands),
        _SIGNATURE_SCHEMA,
        token_hashes,
    )
    return texts.withColumn("signature", signature).select(
        *texts.columns, "signature.*"
    )


def _estimate_hot_buckets(signatures: DataFrame, max_bucket_size: int) -> DataFrame:
    """Estimate by sampling which buckets exceed ``max_bucket_size`` texts. This affects performance only, not results."""
    sample_threshold = min(_HOT_BUCKET_SAMPLE_HITS, max_bucket_size)
    sampled = signatures.sample(sample_threshold / max_bucket_size, seed=0).selectExpr(
        "explode(buckets) AS bucket"
    )
    return (
        sampled.groupBy("bucket")
        .count()
        .where(f"count > {sample_threshold}")
        .select("bucket")
    )


def _select_side(entries: DataFrame, side: str) -> DataFrame:
    side_entries = entries.where(f"side = '{side}'")
    return side_entries.selectExpr(
        "bucket",
        *(f"{column} AS {side}_{column}" for column in ("text", "size", "bitmap")),
    )


def split_hot_buckets(
    entries: DataFrame, tokenizer: Tokenizer, threshold: float, crowded_above: int
) -> DataFrame:
    """Split buckets by prefix token, so that similar texts that shared a ``bucket`` still share a sub-bucket.

    Sub-buckets with more than ``crowded_above`` texts are split again. A split is applied only if it at least
    halves the candidate pairs, so the number of iterations is logarithmic in the largest bucket size. As a
    result, a bucket whose rarest tokens are still common is left unsplit.
    """
    hot_entries, finished_dfs = materialize(entries), []
    while True:
        prefix_entries = materialize(
            _explode_prefix_tokens(hot_entries, tokenizer, threshold)
        )
        sub_buckets = materialize(
            _compute_bucket_stats(prefix_entries, "bucket", "part").where(
                "meetings > 0"
            )
        )
        pairs_after_split = sub_buckets.groupBy("bucket").agg(
            expr("sum(meetings) AS after")
        )
        split_stats = _compute_bucket_stats(hot_entries, "bucket").join(
            pairs_after_split, "bucket"
        )
        dense_buckets = materialize(
            split_stats.where("2 * after > meetings").select("bucket")
        )
        accepted_splits = lookup_join(
            sub_buckets, dense_buckets, ["bucket"], "left_anti"
        )
        rebucketed = lookup_join(
            prefix_entries, accepted_splits, ["bucket", "part"], "inner"
        ).selectExpr(
            *_ENTRY_COLUMNS, "part AS bucket", f"texts > {crowded_above} AS crowded"
        )
        rebucketed, hot_entry_count = materialize_and_count(rebucketed, "crowded")
        finished_dfs += [
            lookup_join(hot_entries, dense_buckets, ["bucket"], "left_semi"),
            rebucketed.where("NOT crowded"),
        ]
        if not hot_entry_count:
            return materialize(
                union_all(df.select(*_ENTRY_COLUMNS, "bucket") for df in finished_dfs)
            )
        hot_entries = rebucketed.where("crowded")


def _compute_bucket_stats(entries: DataFrame, *keys: str) -> DataFrame:
    pair_count = expr(
        "double(count_if(side = 'left')) * count_if(side = 'right') AS meetings"
    )
    return entries.groupBy(*keys).agg(expr("count(*) AS texts"), pair_count)


def _explode_prefix_tokens(
    entries: DataFrame, tokenizer: Tokenizer, threshold: float
) -> DataFrame:
    """Explode each entry into one row per prefix token, with the sub-bucket id in ``part``.

    The prefix holds every token that could be the rarest one shared with a similar text. Frequencies are
    counted per bucket, so the tokens that caused the bucket collision sort last.
    """
    postings = entries.select(
        *_ENTRY_COLUMNS, "bucket", explode(tokenizer("text")).alias("token")
    )
    frequencies = materialize(
        postings.groupBy("bucket", "token").agg(expr("count(*) AS frequency"))
    )
    by_entry = lookup_join(postings, frequencies, ["bucket", "token"], "inner").groupBy(
        *_ENTRY_COLUMNS, "bucket"
    )
    sorted_tokens = by_entry.agg(
        expr("sort_array(collect_list(struct(frequency, token))).token AS by_rarity")
    )
    prefix_sql = f"slice(by_rarity, 1, int(size - ceil({threshold} * size) + 1))"
    sub_bucket_sql = (
        f"explode(transform({prefix_sql}, token -> xxhash64(bucket, token))) AS part"
    )
    return sorted_tokens.selectExpr(*_ENTRY_COLUMNS, "bucket", sub_bucket_sql)


def _verify_candidates(
    candidates: DataFrame, tokenizer: Tokenizer, threshold: float
) -> DataFrame:
    """Keep candidate pairs whose exact Jaccard similarity is at least ``threshold``.

    Pairs are first pruned using bitmaps and set sizes, which give a lower bound on the symmetric difference.
    """
    min_difference = (
        "greatest(bit_count(left_bitmap ^ right_bitmap), abs(left_size - right_size))"
    )
    pruned = candidates.where(
        f"(1 + {threshold}) * {min_difference} <= (1 - {threshold}) * (left_size + right_size)"
    )
    pairs = pruned.select(
        "left_text", "right_text", "left_size", "right_size"
    ).distinct()
    overlap = size(array_intersect(tokenizer("left_text"), tokenizer("right_text")))
    with_overlap = with_pushdown_barrier(pairs.withColumn("shared", overlap))
    return with_overlap.where(
        f"shared >= {threshold} * (left_size + right_size - shared)"
    ).selectExpr(
        "left_text",
        "right_text",
        "shared / (left_size + right_size - shared) AS similarity",
    )


def _compute_signatures(token_hashes: pa.Array, num_bands: int) -> pa.Array:
    """Compute the size, bitmap and one LSH bucket per band for each list of token hashes. Empty lists get no buckets."""
    lengths = token_hashes.value_lengths().to_numpy()
    non_empty = lengths > 0
    offsets = (np.cumsum(lengths) - lengths)[non_empty]
    values = token_hashes.flatten().to_numpy().view(np.uint64)
    bitmaps = np.zeros(len(lengths), np.uint64)
    bitmaps[non_empty] = np.bitwise_or.reduceat(1 << (values % 64), offsets)
    # Multiplying by an odd number permutes the 64-bit integers. The fixed seed gives every task the same permutations.
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(num_bands, HASHES_PER_BAND), dtype=np.uint64
        )
        | 1
    )
    band_keys = np.stack(
        [
            sum(
                np.minimum.reduceat(values * multiplier, offsets) for multiplier in band
            )
            for band in multipliers
        ],
        axis=1,
    )
    buckets = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(non_empty) * num_bands), band_keys.ravel().view(np.int64)
    )
    return pa.StructArray.from_arrays(
        [lengths, bitmaps.view(np.int64), buckets], _SIGNATURE_SCHEMA.fieldNames()
    )
