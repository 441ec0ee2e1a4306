"""Bloom filters and Bloom filter cascades, built and probed using only SQL functions.

The bit array is materialized as a single row and sent to tasks through a scalar subquery. SQL lambdas cannot
contain subqueries, so it is added as a column. That column is referenced exactly once, so the optimizer
inlines it and the bit array is never copied into each row.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import with_pushdown_barrier
from reelyard.scratch import materialize, materialize_and_count

# Maximum filter size in 64-bit words (16 MB).
MAX_WORDS = 1 << 21

_FALSE_POSITIVE_RATE = 0.01
_MAX_PROBES = 24
_KEYS_PER_BLOCK = 3


def bits_per_key(false_positive_rate: float) -> float:
    return -math.log(false_positive_rate) / math.log(2) ** 2


def first_level_false_positive_rate(num_members: int, universe_size: int) -> float:
    """Return a false positive rate that keeps the second level smaller than the first for any universe size."""
    return min(max(num_members, 1) / (2 * max(universe_size, 1)), _FALSE_POSITIVE_RATE)


def _bit_index_sql(key: str, level: str, probe: str, num_words: str) -> str:
    return f"pmod(xxhash64({key}, {level}, {probe}), 64L * {num_words})"


def _pack_bit_array(
    word_masks: DataFrame, num_words: int, *metadata_exprs: str
) -> DataFrame:
    """Combine rows of ``word`` index and ``bits`` mask into one materialized row with the full ``words`` array."""
    zero_words = word_masks.sparkSession.range(num_words, numPartitions=1).selectExpr(
        "id AS word", "0L AS bits"
    )
    merged = (
        word_masks.union(zero_words)
        .groupBy("word")
        .agg(expr("bit_or(bits) AS bits"))
        .coalesce(1)
    )
    return materialize(
        merged.selectExpr(
            *metadata_exprs,
            "sort_array(collect_list(struct(word, bits))).bits AS words",
        )
    )


def _build_level(
    keys: DataFrame, num_keys: int, level: int, false_positive_rate: float
) -> DataFrame:
    """Build one cascade level as a materialized row: a Bloom filter over ``num_keys`` values of the ``key`` column."""
    num_keys = max(num_keys, 1)
    num_words = min(
        math.ceil(num_keys * bits_per_key(false_positive_rate) / 64), MAX_WORDS
    )
    num_probes = min(math.ceil(64 * num_words / num_keys * math.log(2)), _MAX_PROBES)
    bit_indices = keys.selectExpr(
        f"explode(array({', '.join(_bit_index_sql('key', level, probe, num_words) for probe in range(1, num_probes + 1))})) AS bit"
    )
    word_masks = bit_indices.selectExpr(
        "bit div 64 AS word", "shiftleft(1L, int(bit % 64)) AS bits"
    )
    return _pack_bit_array(
        word_masks,
        num_words,
        f"{level} AS number",
        f"sequence(1, {num_probes}) AS probes",
    )


def _membership_sql(key: str) -> str:
    bit_index = _bit_index_sql(key, "level.number", "probe", "size(level.words)")
    might_contain = f"forall(level.probes, probe -> getbit(level.words[int({bit_index} div 64)], int({bit_index} % 64)) = 1)"
    return f"aggregate(_levels, 0, (depth, level) -> depth + int(depth = level.number AND {might_contain})) % 2 = 1"


@dataclass(frozen=True)
class BloomCascade:
    """An exact key set stored as ``levels`` of Bloom filters, one row per level (Larisch et al., "CRLite", 2017).

    Level 0 contains the members. Each later level contains the keys that the previous levels misclassify, alternating
    between non-members and members. A key is a member if it passes an odd number of levels before its first miss.
    """

    levels: DataFrame

    @classmethod
    def exact(cls, members: DataFrame, universe: DataFrame, universe_size: int) -> Self:
        """Build a cascade that correctly classifies every ``key`` in ``members`` or ``universe``.

        The universe is scanned once, and only the keys that pass the first level are shuffled.
        """
        level_keys, num_keys = materialize_and_count(members.select("key").distinct())
        cascade = cls(
            _build_level(
                level_keys,
                num_keys,
                0,
                first_level_false_positive_rate(num_keys, universe_size),
            )
        )
        passing = cascade.where(universe, "key").selectExpr("key", "false AS listed")
        labelled_keys = passing.union(level_keys.selectExpr("key", "true AS listed"))
        candidates, num_keys = materialize_and_count(
            labelled_keys.groupBy("key").agg(expr("any(listed) AS listed")),
            "NOT listed",
        )
        level_keys = candidates.where("NOT listed")
        depth = 1
        while num_keys:
            cascade = cls(
                cascade.levels.union(
                    _build_level(level_keys, num_keys, depth, _FALSE_POSITIVE_RATE)
                )
            )
            level_keys, num_keys = materialize_and_count(
                cascade.where(candidates, "key", member="NOT listed")
            )
            depth += 1
        return cascade

    def where(self, df: DataFrame, key: str, member: str = "true") -> DataFrame:
        """Keep the rows where the membership test for ``key`` equals ``member``. Both are SQL expressions."""
        return (
            self._with_levels(df)
            .where(f"({_membership_sql(key)}) = ({member})")
            .drop("_levels")
        )

    def with_members(self, df: DataFrame, output_col: str, keys: str) -> DataFrame:
        """Add ``output_col`` with the elements of the ``keys`` array that are members."""
        members = expr(f"filter({keys}, _key -> {_membership_sql('_key')})")
        # The barrier stops the subquery from merging with a non-inlinable upstream projection, which would block inlining.
        return (
            self._with_levels(with_pushdown_barrier(df))
            .withColumn(output_col, members)
            .drop("_levels")
        )

    def _with_levels(self, df: DataFrame) -> DataFrame:
        sorted_levels = self.levels.coalesce(1).selectExpr(
            "sort_array(collect_list(struct(*)))"
        )
        return df.withColumn("_levels", sorted_levels.scalar())


def _block_and_mask_sql(hash_sql: str, num_words: int) -> tuple[str, str]:
    """Return SQL expressions for the word index and three-bit mask of a 64-bit hash."""
    mask = " | ".join(
        f"shiftleft(1L, int({hash_sql} >> {shift}))" for shift in (58, 52, 46)
    )
    return f"pmod({hash_sql}, {num_words}L)", f"({mask})"


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A fast Bloom filter over 64-bit hashes that stores all bits of a key in one of its ``size`` words.

    It has no false negatives and a false positive rate of about 1%. Above six million keys the size is
    capped and the false positive rate increases.
    """

    words: DataFrame
    size: int

    @classmethod
    def of(cls, table: DataFrame, hash_sql: str) -> Self:
        """Build a filter from a materialized table and a SQL expression that hashes its key."""
        size = min(table.count() // _KEYS_PER_BLOCK + 1, MAX_WORDS)
        return cls(
            _pack_bit_array(
                table.selectExpr(*_block_and_mask_sql(hash_sql, size)).toDF(
                    "word", "bits"
                ),
                size,
            ),
            size,
        )

    def where(self, df: DataFrame, hash_sql: str, passing: bool = True) -> DataFrame:
        """Keep the rows whose hash passes the filter, or the remaining rows if ``passing`` is false."""
        condition = f"({self._passes(hash_sql)}) = {passing}"
        return (
            df.withColumn("_words", self.words.scalar()).where(condition).drop("_words")
        )

    def sift(self, df: DataFrame, hashes_col: str) -> DataFrame:
        """Keep only the hashes that pass the filter in an array column of a materialized table."""
        passing = expr(f"filter({hashes_col}, _hash -> {self._passes('_hash')})")
        return (
            df.withColumn("_words", self.words.scalar())
            .withColumn(hashes_col, passing)
            .drop("_words")
        )

    def _passes(self, hash_sql: str) -> str:
        word_index, mask = _block_and_mask_sql(hash_sql, self.size)
        return f"~_words[int({word_index})] & {mask} = 0"


def bloom_filter_join(
    df: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> tuple[DataFrame, DataFrame]:
    """Join a wide ``df`` to a materialized ``table`` that matches few of its rows, prefiltering to minimize the shuffle.

    Returns the join result for rows whose first join key passes the Bloom filter, and the remaining rows unjoined.
    """
    hash_sql = f"xxhash64({join_keys[0]})"
    bloom_filter = BlockedBloomFilter.of(table, hash_sql)
    return bloom_filter.where(df, hash_sql).join(
        table, list(join_keys), how
    ), bloom_filter.where(df, hash_sql, passing=False)
