"""Exact top-k inner product search, using one KD-tree per shard of vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from reelyard.llm.kd_tree import LOWEST, KdTree
from reelyard.operators.ranking import top_k_per_group
from reelyard.scratch import materialize, materialize_and_count

_TREE_SCHEMA = "shard int, ids array<bigint>, points array<bigint>, boxes array<bigint>"
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# Below this many vectors per core, the overhead of extra shards outweighs the added parallelism.
_MIN_SHARD_SIZE = 1 << 10


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` with ``floor(scale * x)`` for each component of ``embedding``.

    Embeddings that are null or have a null or non-finite component are dropped.
    """
    finite_embeddings = embeddings.where(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    return finite_embeddings.selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


@dataclass(frozen=True)
class VectorIndex:
    """A sharded vector index, materialized as a table with one KD-tree row per shard."""

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, vectors: DataFrame, shard_size: int = 1 << 15, leaf_size: int = 128
    ) -> Self:
        """Index each integer ``vector`` by ``vec_id``, in shards of up to roughly ``shard_size`` rows.

        Rows are partitioned round-robin, so duplicate vectors or ids cannot cause skew. Rows with a null id,
        vector or component are dropped. Shorter vectors are zero-padded.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        num_vectors = valid_vectors.count()
        num_cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_shards = max(
            math.ceil(num_vectors / shard_size),
            min(num_cores, num_vectors // _MIN_SHARD_SIZE),
            1,
        )
        sharded = valid_vectors.repartition(num_shards).withColumn(
            "shard", spark_partition_id()
        )
        return cls(
            materialize(
                sharded.mapInArrow(partial(_build_tree, leaf_size), _TREE_SCHEMA)
            ),
            num_shards,
        )

    def search(
        self, queries: DataFrame, k: int, block_size: int = 1 << 14
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` has the same columns as the indexed vectors. Each query searches one shard first, then uses its
        k-th score as a lower bound to prune the other shards. Each task searches one tree with about
        ``block_size`` queries.

        Ties are broken by the smaller id. A query never matches a row with its own id, and returns fewer than
        ``k`` rows if there are too few candidates. Duplicate vectors are all returned, and queries that share an
        id are ranked together. Scores that overflow a bigint are clamped. Other columns are ignored, and empty
        input returns no rows.
        """
        valid_queries, num_queries = materialize_and_count(
            _filter_valid_vectors(queries).withColumnRenamed("vec_id", "query_id")
        )
        search_shards = partial(
            self._visit, k=k, blocks=max(math.ceil(num_queries / block_size), 1)
        )
        select_top_k = partial(
            top_k_per_group,
            group=["query_id"],
            order=[desc("score"), asc("vec_id")],
            k=k,
        )
        initial_shard = pmod(F.hash("query_id"), lit(self.shards))
        initial_hits = materialize(
            select_top_k(
                search_shards(
                    valid_queries.withColumns(
                        {"shard": initial_shard, "floor": lit(int(LOWEST))}
                    )
                )
            )
        )

        lower_bounds = initial_hits.where(col("place") == k).selectExpr(
            "query_id", "score AS floor"
        )
        bounded_queries = valid_queries.join(
            lower_bounds, "query_id", "left"
        ).withColumn("floor", coalesce("floor", lit(int(LOWEST))))
        replicated_queries = bounded_queries.withColumn(
            "shard", explode(sequence(lit(0), lit(self.shards - 1)))
        )
        hits = search_shards(
            replicated_queries.where(col("shard") != initial_shard)
        ).unionByName(initial_hits.drop("place"))
        return select_top_k(hits).selectExpr(
            "query_id", "place AS rank", "vec_id", "score"
        )

    def _visit(self, queries: DataFrame, k: int, blocks: int) -> DataFrame:
        """Run each query against the shard in its ``shard`` column and return the hits."""

        def search_block(trees: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_tree(trees, query_block, k)

        trees = self.trees.withColumn(
            "block", explode(sequence(lit(0), lit(blocks - 1)))
        )
        query_blocks = queries.withColumn(
            "block", pmod(xxhash64("query_id", "vector"), lit(blocks)).cast("int")
        )
        return (
            trees.groupBy("shard", "block")
            .cogroup(query_blocks.groupBy("shard", "block"))
            .applyInArrow(search_block, _HITS_SCHEMA)
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(vector AS array<bigint>) AS vector"
    )


def _to_padded_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded to the same length."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten()
    return matrix


def _build_tree(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        table = pa.Table.from_batches(batches)
        tree = KdTree.build(
            table["vec_id"].to_numpy(), _to_padded_matrix(table["vector"]), leaf_size
        )
        tree_columns = {
            name: pa.ListArray.from_arrays([0, array.size], array.ravel())
            for name, array in vars(tree).items()
        }
        yield pa.record_batch({"shard": batches[0]["shard"][:1], **tree_columns})


def _search_tree(trees: pa.Table, query_block: pa.Table, k: int) -> pa.Table:
    if not len(trees) or not len(query_block):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    ids, points, boxes = (
        trees[name][0].values.to_numpy() for name in ("ids", "points", "boxes")
    )
    num_dims = len(points) // len(ids)
    query_ids = query_block["query_id"].to_numpy()
    tree = KdTree(ids, points.reshape(-1, num_dims), boxes.reshape(-1, 2 * num_dims))
    scores, hit_ids, _ = tree.search(
        query_ids,
        _to_padded_matrix(query_block["vector"], num_dims)[:, :num_dims],
        query_block["floor"].to_numpy(),
        k,
    )
    rows, cols = np.nonzero(scores > LOWEST)
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": hit_ids[rows, cols],
            "score": scores[rows, cols],
        }
    )
