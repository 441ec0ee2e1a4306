"""Interleaving sources at target weights by proportionate-fair scheduling (Baruah et al., 1996), in SQL functions.

The sum of all shares is the period, and no share is rounded. Block ``k`` of a source with the weight
``w = share / period`` is released at slot ``floor(k / w)`` and due before ``ceil((k + 1) / w)``. Each slot
goes to the released block that is due first. That meets every deadline, so after any number of slots each
source is less than one block away from its weight.

The slots are worked out in independent segments. A block's slot depends on how many more urgent blocks wait, not on
which. So a segment starts one longest window early, from any state with the right number of blocks served, and
agrees with the schedule from slot 0 by the time its own slots begin.

The slots of a source are its lane. Sources with less than one share pool a lane and take turns in it, each from
its own seat and at its own rate. A block's window in the lane lies within its own window, so the guarantee holds
for these sources too, and the lanes stay few and their windows short however many there are.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    least,
    lit,
    row_number,
    shiftright,
    xxhash64,
)

from reelyard.llm.rows import row_as_struct
from reelyard.operators.ordering import OrderedRows
from reelyard.operators.sizing import fixed_partition_count, get_shuffle_partitions
from reelyard.scratch import materialize

RESULT_COLUMNS = (
    "weight",
    "block",
    "release",
    "deadline",
    "slot",
    "position",
    "selected",
)

# Shares that add up to less or more are scaled to these sums.
MIN_SHARES = 1000
MAX_SHARES = 10_000

_MIN_SEGMENT_SLOTS = 1024

# A quotient this close to a whole number, relatively, misses it only through floating-point error.
_FLOAT_TOLERANCE = 1e-14

# The shares in a pool differ by less than a tenth.
_POOLS_PER_OCTAVE = 8

# As a struct, a null source is a key like any other.
_ORIGIN_EXPR = "struct(string(source) AS source) AS origin"

# Unlike a sum of doubles, this does not depend on the order of the rows.
_PERIOD_EXPR = "double(sum(cast(share AS decimal(28, 20))))"


def compute_temperature_shares(
    documents: DataFrame, exponent: float = 0.5, resolution: int = 1000
) -> DataFrame:
    """A ``share`` for each ``source``, out of ``resolution``, that holds back the large sources.

    A source is allowed a part of the corpus in proportion to its count to the power ``exponent``, or all
    that it has if that is less. Shares are not rounded, so a very small source gets a fraction of one.
    """
    counts = documents.groupBy("source").agg(expr("count(*) AS n"))
    allowance = counts.selectExpr(f"sum(n) / sum(pow(n, {exponent}))").scalar()
    targets = counts.select(
        "source", least("n", F.round(F.pow("n", exponent) * allowance)).alias("target")
    )
    share = resolution * col("target") / targets.select(F.sum("target")).scalar()
    return targets.select("source", share.alias("share"))


def schedule_sources(
    documents: DataFrame,
    shares: DataFrame,
    block_size: int = 1,
    seed: int = 0,
    shortfall: float = 0.01,
) -> DataFrame:
    """Give every document its place in a mix in which each ``source`` has its ``share`` of the documents.

    A source's documents are shuffled by ``seed`` and ``doc_id`` and cut into blocks of ``block_size``. Added are
    the source's ``weight``, the ``block``, its ``release``, ``deadline`` and ``slot``, and the document's
    ``position``. A source that has run dry leaves its slots empty. The mix ends when such sources hold more
    than ``shortfall`` of the weight; ``selected`` tells the documents before that point from the surplus.

    ``weight`` is a source's part of all slots, and the weights are in the exact proportions of the shares. A pool
    has some spare slots, which stay empty and lower all weights by the same factor.

    Documents are ranked within narrow ranges of their hash, so no task sees a whole source. Each slot costs at most
    two looks at every lane, and the segments are shared out among the tasks.

    Null is a source like any other. Repeated shares of a source add up. Documents of a source without a positive,
    finite share get nulls and are not selected. Repeated rows and rows without an id each get their own position.
    Columns named like the added ones are replaced, and an empty table stays empty.
    """
    scheduled = _build_schedule(
        documents, RESULT_COLUMNS, shares, block_size, seed, shortfall
    )
    return scheduled.select("row.*", *RESULT_COLUMNS)


def mix_sources(
    documents: DataFrame,
    shares: DataFrame,
    block_size: int = 1,
    seed: int = 0,
    shortfall: float = 0.01,
) -> DataFrame:
    """The documents that :func:`schedule_sources` selects, unchanged, partitioned and sorted in the mix's order."""
    selected = _build_schedule(
        documents, (), shares, block_size, seed, shortfall
    ).where("selected")
    partitions = fixed_partition_count(documents)
    stretch = expr(f"int(slot / end_slot * {partitions})")
    return (
        selected.repartitionById(partitions, stretch)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _build_schedule(
    documents: DataFrame,
    replaced: tuple[str, ...],
    shares: DataFrame,
    block_size: int,
    seed: int,
    shortfall: float,
) -> DataFrame:
    range_bits = (4 * get_shuffle_partitions(documents.sparkSession)).bit_length()
    draw = xxhash64(lit(seed), "doc_id").alias("draw")
    drawn = documents.select(
        row_as_struct(documents, replaced), expr(_ORIGIN_EXPR), draw
    )
    drawn = drawn.withColumn("range", shiftright("draw", 64 - range_bits))

    earlier = (
        Window.partitionBy("origin")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sizes = drawn.groupBy("origin", "range").agg(expr("count(*) AS n"))
    sizes = materialize(sizes.withColumn("before", F.sum("n").over(earlier) - col("n")))
    seated = materialize(_assign_lanes(shares))
    lanes = seated.select("lane", "share").distinct()
    period, smallest = lanes.selectExpr(
        f"coalesce({_PERIOD_EXPR}, 1)", "coalesce(min(share), 1)"
    ).first()
    seated = seated.withColumn("period", lit(period))
    slots = materialize(
        _assign_slots(
            lanes,
            _assign_turns(sizes, seated, block_size),
            period,
            int(period / smallest) + 3,
        )
    )
    end_slot = _find_end_slot(sizes, seated, slots, block_size, shortfall)

    in_range = row_number().over(Window.partitionBy("origin", "range").orderBy("draw"))
    ranges = sizes.join(seated, "origin", "left")
    # The slots come to the documents range by range, so that the documents move only once.
    ranges = ranges.join(
        _slots_by_range(ranges, slots, block_size), ["origin", "range"], "left"
    )
    ranked = drawn.withColumn("in_range", in_range).join(ranges, ["origin", "range"])
    blocks = ranked.selectExpr(
        "*", "before + in_range - 1 AS rank", f"rank div {block_size} AS block"
    )
    return blocks.withColumn(
        "slot", expr(f"slots[int(block - before div {block_size})]")
    ).selectExpr(
        "row",
        "wanted / period AS weight",
        "if(share IS NULL, NULL, block) AS block",
        f"{_release_sql('block', 'wanted')} AS release",
        f"{_deadline_sql('block', 'wanted')} AS deadline",
        "slot",
        f"slot * {block_size} + rank % {block_size} AS position",
        f"{end_slot}L AS end_slot",
        "coalesce(slot < end_slot, false) AS selected",
    )


def _slots_by_range(ranges: DataFrame, slots: DataFrame, block_size: int) -> DataFrame:
    """For each range of a source with a lane, the ``slots`` of the blocks that it reaches, in their order."""
    reached = f"explode(sequence(before div {block_size}, (before + n - 1) div {block_size})) AS block"
    turns = (
        ranges.where("share IS NOT NULL")
        .selectExpr("*", reached)
        .withColumn("turn", expr(_block_turn_sql("block")))
    )
    taken = turns.join(slots, ["lane", "turn"], "left").groupBy("origin", "range")
    return taken.agg(
        expr("sort_array(collect_list(struct(block, slot))).slot AS slots")
    )


def _release_sql(number: str, share: str) -> str:
    return f"floor({number} * period / {share} * {1 + _FLOAT_TOLERANCE}D)"


def _deadline_sql(number: str, share: str) -> str:
    return f"ceil(({number} + 1) * period / {share} * {1 - _FLOAT_TOLERANCE}D)"


def _block_turn_sql(block: str) -> str:
    """The first turn of a source's seat that lies within the block's window. In a lane of its own, the block."""
    earliest = f"ceil({block} * (share / wanted) * {1 - _FLOAT_TOLERANCE}D)"
    return f"{earliest} + pmod(seat - {earliest}, seats)"


def _assign_lanes(shares: DataFrame) -> DataFrame:
    """For each ``origin`` with a ``wanted`` share: its ``lane`` and ``seat``, the lane's ``share`` and ``seats``."""
    positive = shares.selectExpr(_ORIGIN_EXPR, "double(share) AS share").where(
        "share > 0 AND share < double('inf')"
    )
    summed = materialize(positive.groupBy("origin").agg(expr("sum(share) AS wanted")))
    total, smallest = summed.selectExpr(
        "coalesce(sum(wanted), 1)", "coalesce(min(wanted), 1)"
    ).first()
    # The last digits of the total depend on the order of the rows, and a common factor need not be precise.
    scale = float(f"{min(max(total, MIN_SHARES), MAX_SHARES) / total:.9g}")
    scaled = summed.withColumn("wanted", col("wanted") * scale)
    own_lane = "struct(bigint(NULL) AS pool, origin.source AS source) AS lane"
    alone = scaled.where("wanted >= 1").selectExpr(
        "origin", "wanted", own_lane, "wanted AS share", "1L AS seats", "0L AS seat"
    )
    return (
        alone
        if smallest * scale >= 1
        else alone.union(_pool_small_sources(scaled.where("wanted < 1")))
    )


def _pool_small_sources(small: DataFrame) -> DataFrame:
    """Seat the sources that want about the same part of a share in one lane, with a turn in each of their windows."""
    banded = small.selectExpr(
        "*",
        f"floor(-{_POOLS_PER_OCTAVE} * log2(wanted)) AS pool",
        "xxhash64(origin) AS draw",
    )
    sums = ("count(*) AS seats", "min(wanted) AS smallest", "max(wanted) AS largest")
    # Unless the windows keep in step with the turns, one of the turns that a window spans is lost at its edges.
    share = "if(smallest = largest AND seats * largest >= 1, seats * largest, greatest((seats + 1) * largest, 1))"
    pools = (
        banded.groupBy("pool")
        .agg(*map(expr, sums))
        .selectExpr("pool", f"{share} AS share", "seats")
    )
    numbered = (
        OrderedRows.of(banded, ["draw", "origin"], ["pool"])
        .with_total_before("seat", "1")
        .to_frame()
    )
    # The range of a double bounds the number of pools.
    return numbered.join(broadcast(pools), "pool").selectExpr(
        "origin",
        "wanted",
        "struct(pool, string(NULL) AS source) AS lane",
        "share",
        "seats",
        "seat",
    )


def _assign_turns(sizes: DataFrame, seated: DataFrame, block_size: int) -> DataFrame:
    """The ``turn`` of each block of every source, and of the first block that it lacks."""
    blocks = f"sequence(before div {block_size}, (before + n + {block_size - 1}) div {block_size})"
    listed = seated.join(sizes, "origin", "left").selectExpr(
        "*", f"explode(coalesce({blocks}, array(0L))) AS block"
    )
    return listed.selectExpr("share", "period", f"{_block_turn_sql('block')} AS turn")


def _assign_slots(
    lanes: DataFrame, turns: DataFrame, period: float, longest_window: int
) -> DataFrame:
    """The ``lane`` and ``turn`` of each ``slot``, in the segments that ``turns`` reach. The first lane wins a tie."""
    length = max(longest_window, _MIN_SEGMENT_SLOTS)
    reached = f"sequence({_release_sql('turn', 'share')} div {length}, ({_deadline_sql('turn', 'share')} - 1) div {length})"
    segments = turns.selectExpr(f"explode({reached}) AS segment").distinct()
    # One row, with an entry for each lane, which the longest period bounds.
    together = broadcast(
        lanes.selectExpr("sort_array(collect_list(struct(lane, share))) AS lanes")
    )
    started = segments.crossJoin(together).selectExpr(
        "lanes.lane AS lanes",
        "lanes.share AS shares",
        f"{period}D AS period",
        f"segment * {length} AS start",
        f"greatest(start - {longest_window}, 0) AS lead_in",
        "transform(shares, share -> floor(lead_in * share / period)) AS served",
    )
    earliest_deadline_first = f"""
        aggregate(
            sequence(aggregate(served, 0L, (total, turn) -> total + turn), start + {length - 1}),
            named_struct('next', served, 'taken', cast(array() AS array<struct<due bigint, at int, turn bigint>>)),
            (state, slot) -> transform(
                array(array_min(transform(state.next, (turn, at) -> if(
                    {_release_sql("turn", "shares[at]")} <= greatest(slot, lead_in),
                    named_struct('due', {_deadline_sql("turn", "shares[at]")}, 'at', at, 'turn', turn),
                    NULL
                )))),
                pick -> named_struct(
                    'next', transform(state.next, (turn, at) -> if(at = pick.at, turn + 1, turn)),
                    'taken', if(slot < start, state.taken, array_append(state.taken, pick))
                )
            )[0]
        ).taken"""
    shared_out = started.repartition(
        get_shuffle_partitions(lanes.sparkSession), "start"
    )
    picks = shared_out.selectExpr(
        "lanes", "start", f"posexplode({earliest_deadline_first}) AS (place, pick)"
    )
    return picks.selectExpr(
        "lanes[pick.at] AS lane", "pick.turn", "start + place AS slot"
    )


def _find_end_slot(
    sizes: DataFrame,
    seated: DataFrame,
    slots: DataFrame,
    block_size: int,
    shortfall: float,
) -> int:
    """The first empty slot at which sources with more than ``shortfall`` of the weight, or all, have run dry."""
    supply = sizes.groupBy("origin").agg(
        expr(f"(sum(n) + {block_size - 1}) div {block_size} AS blocks")
    )
    supplied = seated.join(supply, "origin", "left")
    dry = supplied.withColumn(
        "turn", expr(_block_turn_sql("coalesce(blocks, 0)"))
    ).join(slots, ["lane", "turn"])
    # Pooled sources that run dry within a thousandth of each other count as one, which bounds the window's rows.
    moments = dry.groupBy(
        "period", expr("if(seats = 1, slot, NULL)"), expr("floor(1000 * log1p(slot))")
    )
    losses = moments.agg(expr("max(slot) AS slot"), expr("sum(share / seats) AS lost"))
    whole = Window.partitionBy("period")
    too_much = F.sum("lost").over(whole.orderBy("slot")) > shortfall * F.sum(
        "lost"
    ).over(whole)
    ends = losses.select("slot", too_much.alias("too_much"))
    return ends.selectExpr(
        "coalesce(min(slot) FILTER (WHERE too_much), max(slot), 0)"
    ).first()[0]
