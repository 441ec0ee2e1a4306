"""Distributed window calculations for ordered data that is too large for one task.

A Spark window sends each group, or the whole table if there are no groups, to a single task. This
module instead range-partitions the rows into slices. Each slice is processed independently, and one
summary row per slice carries the result across slice boundaries. The slices are materialized first,
because range boundaries are sampled and every later step must see the same ones.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    last,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from reelyard.functions.literals import quoted
from reelyard.operators.sizing import fixed_partition_count
from reelyard.scratch import materialize

_SLICE_COLUMN = "_slice"
_GLOBAL_GROUP = "_whole_table"


def with_row_number(
    df: DataFrame,
    order: Sequence[str],
    name: str,
    per: str | None = None,
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a bigint column of consecutive row numbers, starting at 1, in ascending ``order``.

    The rows are shuffled once and materialized; only per-slice counts are collected to the driver.

    ``per`` names a non-null, low-cardinality string column; numbering restarts at 1 for each of its values.
    ``refine`` is applied between the shuffle and the numbering, so it runs only once per row. It may add
    columns, filter rows, or group by ``per`` and ``order``, but must not trigger another shuffle.
    """
    sort_keys, group_sql = ([per, *order], per) if per else (order, "''")
    partitioned = df.repartitionByRange(*sort_keys)
    sorted_df = (refine(partitioned) if refine else partitioned).sortWithinPartitions(
        *sort_keys
    )
    sliced = materialize(
        sorted_df.withColumns(
            {_SLICE_COLUMN: spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    return sliced.selectExpr(
        *sorted_df.columns, f"_row + {_slice_offset_sql(sliced, group_sql)} AS {name}"
    )


def _slice_offset_sql(sliced: DataFrame, group_sql: str) -> str:
    """Build SQL for the offset from row id to row number. Ids are consecutive, so there is one per group and slice."""
    slice_stats = (
        sliced.groupBy(expr(group_sql), _SLICE_COLUMN)
        .agg(count("*"), F.min("_row"))
        .collect()
    )
    offsets = defaultdict(list)
    next_number = defaultdict(lambda: 1)
    for group, slice_id, row_count, first_row_id in sorted(slice_stats):
        null_padding = ["NULL"] * (slice_id - len(offsets[group]))
        offsets[group] += [*null_padding, f"{next_number[group] - first_row_id}L"]
        next_number[group] += row_count
    cases = " ".join(
        f"WHEN {quoted(group)} THEN array({', '.join(values)})"
        for group, values in offsets.items()
    )
    return f"(CASE {group_sql} {cases} END)[{_SLICE_COLUMN}]" if slice_stats else "0"


@dataclass(frozen=True)
class OrderedRows:
    """Builder for adding lag/lead values and running totals to rows in ascending order within their groups.

    For example: ``OrderedRows.of(readings, ["taken_at"]).with_previous("last_known", "level").to_frame()``.
    ``value_sql`` is evaluated on the materialized columns, so it can reference an added column only after
    :meth:`narrowed`.
    """

    stored: DataFrame
    rows: DataFrame
    order: Sequence[str]
    group: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, order: Sequence[str], group: Sequence[str] = ()) -> Self:
        """Range-partition ``df`` into slices. The ``order`` columns must uniquely identify rows within a group."""
        sliced = df.repartitionByRange(*group, *order).withColumn(
            _SLICE_COLUMN, spark_partition_id()
        )
        if not group:
            sliced = sliced.withColumn(_GLOBAL_GROUP, lit(True))
            group = [_GLOBAL_GROUP]
        return cls._storing(sliced, order, group)

    @classmethod
    def _storing(
        cls, sliced: DataFrame, order: Sequence[str], group: Sequence[str]
    ) -> Self:
        materialized = materialize(sliced)
        # Partition by slice id: a window's default hash partitioning would give some tasks several slices and others none.
        return cls(
            materialized,
            materialized.repartitionById(
                fixed_partition_count(materialized), _SLICE_COLUMN
            ),
            order,
            group,
        )

    def with_previous(self, name: str, value_sql: str) -> Self:
        """Add the nearest preceding non-null value of ``value_sql``."""
        return self._with_nearest(name, value_sql, asc, "max_by")

    def with_next(self, name: str, value_sql: str) -> Self:
        """Add the nearest following non-null value of ``value_sql``."""
        return self._with_nearest(name, value_sql, desc, "min_by")

    def with_total_before(self, name: str, value_sql: str) -> Self:
        """Add the sum of ``value_sql`` over all preceding rows (0 for the first row)."""
        return self._with_total(name, value_sql, asc)

    def with_total_after(self, name: str, value_sql: str) -> Self:
        """Add the sum of ``value_sql`` over all following rows (0 for the last row)."""
        return self._with_total(name, value_sql, desc)

    def narrowed(self, condition: str) -> Self:
        """Filter the rows by ``condition`` and materialize them, keeping their current slices."""
        return self._storing(self.rows.where(condition), self.order, self.group)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(_SLICE_COLUMN, _GLOBAL_GROUP)

    def _with_total(
        self, name: str, value_sql: str, direction: Callable[[str], Column]
    ) -> Self:
        partials = self._running(F.sum, value_sql, f"sum({value_sql})", direction)
        return self._adding(
            partials, f"coalesce(_within, 0) + coalesce(_carried, 0) AS {name}"
        )

    def _with_nearest(
        self,
        name: str,
        value_sql: str,
        direction: Callable[[str], Column],
        agg_name: str,
    ) -> Self:
        summary_sql = f"{agg_name}({value_sql}, struct({', '.join(self.order)})) FILTER (WHERE ({value_sql}) IS NOT NULL)"
        partials = self._running(
            partial(last, ignorenulls=True), value_sql, summary_sql, direction
        )
        return self._adding(partials, f"coalesce(_within, _carried) AS {name}")

    def _running(
        self,
        aggregate: Callable[[Column], Column],
        value_sql: str,
        summary_sql: str,
        direction: Callable[[str], Column],
    ) -> DataFrame:
        """Add running aggregates over preceding rows in the same slice (``_within``) and preceding slices (``_carried``)."""

        def preceding_window(
            partition_by: Sequence[str], order: Sequence[str]
        ) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
            return window.rowsBetween(Window.unboundedPreceding, -1)

        partition_keys = [_SLICE_COLUMN, *self.group]
        summaries = (
            self._at_the_cuts()
            .groupBy(*partition_keys)
            .agg(expr(f"{summary_sql} AS _summary"))
        )
        carryover = summaries.select(
            struct(*partition_keys).alias("_part"),
            aggregate(col("_summary"))
            .over(preceding_window(self.group, [_SLICE_COLUMN]))
            .alias("_carried"),
        ).where("_carried IS NOT NULL")
        windowed = self.rows.withColumn(
            "_within",
            aggregate(expr(value_sql)).over(
                preceding_window(partition_keys, self.order)
            ),
        )
        # Only a group that spans a slice boundary has a carry-over, so at most one row per slice is broadcast.
        return windowed.join(
            broadcast(carryover), struct(*partition_keys) == col("_part"), "left"
        )

    def _at_the_cuts(self) -> DataFrame:
        """Return the materialized rows of each slice's first and last group, the only groups that can span slices."""
        if _GLOBAL_GROUP in self.group:
            return self.stored
        partition_key = struct(_SLICE_COLUMN, *self.group)
        bounds = self.stored.groupBy(_SLICE_COLUMN).agg(
            array(F.min(partition_key), F.max(partition_key)).alias("_parts")
        )
        boundary_groups = broadcast(
            bounds.select(explode("_parts").alias("_outermost"))
        )
        return self.stored.join(
            boundary_groups, partition_key == col("_outermost"), "left_semi"
        )

    def _adding(self, partials: DataFrame, expression: str) -> Self:
        return replace(self, rows=partials.selectExpr(*self.rows.columns, expression))
