"""Graph algorithms on DataFrames. Intermediate results are materialized, so executor loss costs a few iterations at most."""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from reelyard.operators.frames import union_all
from reelyard.operators.joins import lookup_join
from reelyard.operators.pairs import explode_pairs
from reelyard.operators.sizing import fixed_partition_count
from reelyard.scratch import materialize, materialize_and_count

_ITERATIONS_PER_PLAN = 5


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each chain of ``node -> next`` links (at most one per node) to its terminal node.

    Returns ``node``, ``last`` and ``hops``; the last two are null if the chain leads into a cycle. Uses
    pointer jumping, so the number of iterations is logarithmic in the length of the longest chain.
    """
    pending = links.selectExpr("node", "next AS last", "1L AS hops", "false AS ended")
    resolved_dfs, previous_pending_count = [], None
    while True:
        successors = union_all([pending, *resolved_dfs]).selectExpr(
            "node AS last", "struct(last, hops, ended) AS ahead"
        )
        advanced = lookup_join(pending, successors, ["last"]).selectExpr(
            "node",
            "coalesce(ahead.last, last) AS last",
            "hops + coalesce(ahead.hops, 0) AS hops",
            "coalesce(ahead.ended, true) AS ended",
        )
        advanced, pending_count = materialize_and_count(advanced, "NOT ended")
        pending = advanced.where("NOT ended")
        resolved_dfs.append(advanced.where("ended"))
        # Each iteration resolves at least one node of every pending acyclic chain, so no progress means only cycles remain.
        if pending_count in (0, previous_pending_count):
            return (
                union_all(resolved_dfs)
                .drop("ended")
                .unionByName(pending.select("node"), allowMissingColumns=True)
            )
        previous_pending_count = pending_count


def connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``, given integer edges ``a`` and ``b``.

    Each task first reduces its local edges to star graphs. Every node is then linked to its smallest star
    centre, the resulting trees are contracted to single nodes, and the algorithm recurses on the much
    smaller contracted graph.
    """
    distinct_edges, edge_count = materialize_and_count(
        edges.selectExpr("bigint(a) AS a", "bigint(b) AS b").distinct()
    )
    coalesced = distinct_edges.coalesce(max(ceil(edge_count / edges_per_task), 1))
    stars = materialize(
        coalesced.mapInArrow(
            partial(_find_local_components, edges_per_task),
            "node bigint, centre bigint",
        )
    )
    if edge_count <= edges_per_task:
        return stars.toDF("node", "component")

    centres = stars.groupBy("node").agg(
        expr("min(centre) AS next"), expr("max(centre) AS highest")
    )
    parents, shared_node_count = materialize_and_count(centres, "next < highest")
    if not shared_node_count:
        return parents.selectExpr("node", "next AS component")

    non_roots = resolve_chains(parents.where("next < node")).selectExpr(
        "node", "last AS tree"
    )
    trees = materialize(
        non_roots.unionByName(
            parents.where("next = node").selectExpr("node", "node AS tree")
        )
    )
    tree_edges = lookup_join(stars, trees.toDF("node", "a"), ["node"])
    contracted_edges = lookup_join(
        tree_edges, trees.toDF("centre", "b"), ["centre"], keys_from=stars
    ).where("a <> b")
    tree_components = connected_components(
        contracted_edges, edges_per_task
    ).withColumnRenamed("node", "tree")
    labelled = lookup_join(trees, tree_components, ["tree"])
    return materialize(
        labelled.selectExpr("node", "coalesce(component, tree) AS component")
    )


def with_component_size(components: DataFrame) -> DataFrame:
    """Add the number of nodes in each node's component as ``size``."""
    sizes = components.groupBy("component").agg(expr("count(*) AS size"))
    return lookup_join(components, sizes, ["component"], "inner")


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine record batches into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _find_local_components(
    edges_held: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Map each node to the smallest node in its local component, in chunks of about ``edges_held`` edges."""
    for edges in _chunk_batches(batches, edges_held):
        nodes, endpoints = np.unique(
            np.concatenate([edges["a"], edges["b"]]), return_inverse=True
        )
        src, dst = np.split(endpoints, 2)
        parent = np.arange(len(nodes))
        while (parent[src] != parent[dst]).any():
            # Union-find: link the larger root of each edge to the smaller one, then compress the paths.
            np.minimum.at(
                parent,
                np.maximum(parent[src], parent[dst]),
                np.minimum(parent[src], parent[dst]),
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "centre": nodes[parent]})


def page_rank(
    teams: DataFrame,
    iterations: int,
    damping: float = 0.85,
    teams_per_shard: int = 100_000,
) -> DataFrame:
    """Compute each ``node``'s neighbour count (``partners``) and weighted PageRank ``score`` from uniform initial scores.

    A team is a hyperedge that connects all of its sorted, distinct ``members`` with a positive ``weight``, so an
    ordinary edge is a team of two. Isolated nodes distribute their score evenly across all nodes.

    Scores are aggregated per team, so an iteration costs one row per member rather than one per pair. Memberships
    are partitioned once and reused. To limit skew, a hub node's teams are sharded and its score is replicated to
    each shard.
    """
    teams = materialize(
        teams.select("members", "weight", monotonically_increasing_id().alias("team"))
    )
    memberships = teams.selectExpr(
        "team", "weight", "size(members) - 1 AS others", "explode(members) AS node"
    )
    num_shards = expr(f"int(ceil(count_if(others > 0) / {teams_per_shard})) AS shards")
    nodes = materialize(
        memberships.groupBy("node").agg(
            expr("sum(weight * others) AS strength"), num_shards
        )
    )
    node_count, isolated_count, hub_count = nodes.selectExpr(
        "count(*)", "count_if(shards = 0)", "count_if(shards > 1)"
    ).first()
    transitions = _build_transitions(
        memberships.where("others > 0"), nodes, sharded=hub_count > 0
    ).persist()

    # Every node receives the same base score; isolated nodes receive nothing else.
    base_score = uniform_score = 1 / max(node_count, 1)
    scores = nodes.where("shards > 0").select(
        "node", "shards", lit(uniform_score).alias("score")
    )
    try:
        # Populate the cache first: the planner only knows a cached table's partitioning once it is materialized.
        transitions.count()
        for iteration in range(1, iterations + 1):
            base_score = uniform_score * (
                1 - damping + damping * isolated_count * base_score
            )
            scores = _propagate_scores(scores, transitions, base_score, damping)
            if iteration % _ITERATIONS_PER_PLAN == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        transitions.unpersist()
    ranked = nodes.join(scores.select("node", "score"), "node", "left").join(
        _count_neighbors(teams), "node", "left"
    )
    return ranked.select("node", "partners", "score").fillna(
        {"partners": 0, "score": base_score}
    )


def _count_neighbors(teams: DataFrame) -> DataFrame:
    """Count each ``node``'s distinct neighbours as ``partners``. Only this step explodes teams into pairs."""
    pairs = explode_pairs(teams.select("members"), "members").distinct()
    return (
        pairs.selectExpr("stack(2, low, high) AS node")
        .groupBy("node")
        .agg(expr("count(*) AS partners"))
    )


def _build_transitions(
    memberships: DataFrame, nodes: DataFrame, sharded: bool
) -> DataFrame:
    """Return memberships partitioned by node, with the ``share`` of the node's score sent to each other member."""
    num_partitions = fixed_partition_count(memberships)
    transitions = lookup_join(memberships, nodes, ["node"], "inner").selectExpr(
        "node",
        "shards",
        "pmod(hash(team), shards) AS shard",
        "team",
        "weight / strength AS share",
    )
    if sharded:
        return transitions.repartition(num_partitions, "node", "shard")
    return transitions.drop("shard").repartition(num_partitions, "node")


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, base_score: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration, in which each node sums the contributions of the other members of its teams."""
    join_keys = ["node"]
    if "shard" in transitions.columns:
        scores = scores.withColumn("shard", expr("explode(sequence(0, shards - 1))"))
        join_keys = ["node", "shard"]
    contributions = transitions.join(
        scores.drop("shards").hint("shuffle_hash"), join_keys
    )
    team_totals = contributions.groupBy("team").agg(
        expr("sum(score * share) AS pool"),
        expr("collect_list(struct(node, shards, score * share AS own)) AS seats"),
    )
    by_node = team_totals.selectExpr("pool", "inline(seats)").groupBy("node")
    score = expr(f"{base_score!r}D + {damping!r}D * sum(pool - own) AS score")
    return by_node.agg(expr("max(shards) AS shards"), score)
