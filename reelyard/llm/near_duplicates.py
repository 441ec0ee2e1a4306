"""Find groups of near-duplicate documents with an inverted-index join on their MinHash signatures.

1. Index each document by every (coordinate, value) pair of its signature and count the posting lists. Drop
   documents with too few shared lists to reach the match threshold, and deduplicate identical shingle sets.
2. Apply prefix filtering: two documents that reach the threshold share one of their rarest posting lists. Each such
   list selects its most typical document as its pivot, and the lists with the same pivot form a neighbourhood.
3. Count MinHash collisions within each neighbourhood and verify candidate pairs on their full shingle sets. Each
   task returns one label per document rather than the pairs.
4. Split neighbourhoods too large for one task into partitions that each contain the pivot, which connects its
   matches across partitions. Only documents not connected to the pivot need a second pass against other partitions.
5. Prune the second pass. A shingle unique to one text in these neighbourhoods cannot contribute to a match, so
   texts with too many unique shingles, such as those that share only a template, are skipped.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, size

from reelyard.functions.python import apply_arrow_udf
from reelyard.llm.bloom import BlockedBloomFilter, bloom_filter_join
from reelyard.llm.collisions import (
    MinHashConfig,
    merge_components,
    compute_minhash_signatures,
)
from reelyard.llm.rows import TEXT_KEY, select_keyed_texts, row_as_struct
from reelyard.llm.words import rebatch_by_text_size, mix64, hash_shingles, slice_texts
from reelyard.operators.frames import with_pushdown_barrier, union_all
from reelyard.operators.graph import connected_components
from reelyard.operators.joins import lookup_join
from reelyard.operators.ranking import earliest
from reelyard.operators.sizing import ensure_parallelism
from reelyard.scratch import (
    materialize,
    materialize_and_count,
    passing_table,
    passing_tables,
)

SHINGLES_PER_TASK = 1 << 19

# Each document counts as at least this many shingles, which also bounds the number of documents per task.
_MIN_TASK_LOAD = 1 << 10

_SKETCH_SCHEMA = "doc_id bigint, version bigint, n_shingles bigint, set_high bigint, set_low bigint, lists array<bigint>"
_SET_KEY = ["set_high", "set_low"]


def find_near_duplicate_groups(
    documents: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for every input row.

    ``component_id`` is the smallest id in the connected component of matches, and the document with that id is kept.
    Words are split on ASCII whitespace, with A-Z lower-cased; shingles are compared by their 64-bit hashes.

    A text shorter than the shingle length has one shingle. A null or blank text has none and matches nothing.
    Rows with the same id are one document, which can match through any of its texts. A row with a null id matches
    nothing, has a null component and is kept. Other columns are ignored, and empty input gives empty output.
    """
    shingle_counts, components = _compute_sizes_and_components(
        documents, resemblance, shingles_per_task
    )
    return shingle_counts.join(components, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicate_groups`, with all their columns.

    If several rows have a group's id, only one is kept. Only group members and Bloom filter false positives are shuffled.
    """
    _, components = _compute_sizes_and_components(
        documents, resemblance, SHINGLES_PER_TASK
    )
    rows = select_keyed_texts(documents, row_as_struct(documents)).drop("text")
    joined, unmatched = bloom_filter_join(rows, components, ["doc_id"], "left")
    retained = materialize(joined.where("component IS NULL OR component = doc_id"))
    representatives = earliest(
        retained.where("component IS NOT NULL"), ["doc_id"], ["version"]
    )
    output_dfs = (representatives, retained.where("component IS NULL"), unmatched)
    return union_all(df.select("row") for df in output_dfs).select("row.*")


def _compute_sizes_and_components(
    documents: DataFrame, resemblance: MinHashConfig, load: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_shingles`` for every row, and the ``component`` of each ``doc_id`` that has a match."""
    texts = select_keyed_texts(documents)
    with passing_tables(documents.sparkSession) as materialize_result:
        with passing_table(
            ensure_parallelism(texts).mapInArrow(
                partial(_compute_sketches, resemblance), _SKETCH_SCHEMA
            )
        ) as sketches:
            shingle_counts = materialize_result(sketches.select("doc_id", "n_shingles"))
            candidates, shared_lists = _find_shared_posting_lists(
                sketches, resemblance.min_collisions()
            )
        labels = materialize_result(
            _compute_component_labels(
                candidates, shared_lists, texts, resemblance, load
            )
        )
    return shingle_counts, connected_components(labels.toDF("a", "b")).toDF(
        "doc_id", "component"
    )


def _find_shared_posting_lists(
    sketches: DataFrame, min_collisions: int
) -> tuple[DataFrame, DataFrame]:
    """Return sketches that may share ``min_collisions`` lists, pruned to those lists, and each shared ``list``'s ``length``."""
    valid_sketches = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    list_lengths = (
        valid_sketches.select(explode("lists").alias("list"))
        .groupBy("list")
        .agg(expr("count(*) AS length"))
    )
    shared_lists = materialize(list_lengths.where("length > 1"))
    filtered = BlockedBloomFilter.of(shared_lists, "list").sift(valid_sketches, "lists")
    return (
        materialize(
            with_pushdown_barrier(filtered).where(size("lists") >= min_collisions)
        ),
        shared_lists,
    )


def _compute_component_labels(
    candidates: DataFrame,
    shared: DataFrame,
    texts: DataFrame,
    resemblance: MinHashConfig,
    load: int,
) -> DataFrame:
    """Return (``doc_id``, ``label``) edges with the same connected components as the full set of matching pairs."""
    first_doc = expr(
        "min_by(struct(doc_id, version, n_shingles, lists), struct(doc_id, version)) AS first"
    )
    distinct_sets = materialize(
        candidates.groupBy(*_SET_KEY).agg(first_doc, expr("count(*) AS copies"))
    )
    representatives = distinct_sets.where("copies > 1").selectExpr(
        *_SET_KEY, "first.doc_id AS label"
    )
    duplicates = lookup_join(
        candidates.select(*_SET_KEY, "doc_id"), representatives, _SET_KEY, "inner"
    )

    members = _build_neighbourhoods(
        distinct_sets.select("first.*"),
        shared,
        resemblance.coordinates,
        resemblance.min_collisions(),
    )
    return _label_neighbourhoods(materialize(members), texts, resemblance, load).union(
        duplicates.select("doc_id", "label")
    )


def _compute_sketches(
    resemblance: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's shingle count, 128-bit shingle set hash and one posting list key per signature coordinate."""
    for batch in rebatch_by_text_size(batches):
        shingle_sets = hash_shingles(
            batch["text"], resemblance.shingle_words
        ).distinct()
        signatures = compute_minhash_signatures(shingle_sets, resemblance.coordinates)
        posting_keys = mix64(signatures) + np.arange(
            resemblance.coordinates, dtype=np.uint64
        )
        offsets = np.arange(len(batch) + 1) * resemblance.coordinates
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "version": batch["version"],
                "n_shingles": shingle_sets.sizes,
                "set_high": shingle_sets.reduce(np.add).view(np.int64),
                "set_low": shingle_sets.reduce(np.add, mix64(shingle_sets.values)).view(
                    np.int64
                ),
                "lists": pa.ListArray.from_arrays(
                    offsets, posting_keys.ravel().view(np.int64)
                ),
            }
        )


def _build_neighbourhoods(
    sketches: DataFrame, shared: DataFrame, num_coordinates: int, min_collisions: int
) -> DataFrame:
    """Return each text with its ``load`` and the ``pivot`` of every prefix posting list it shares with another text."""
    postings = sketches.selectExpr(
        *TEXT_KEY,
        f"greatest(n_shingles, {_MIN_TASK_LOAD}) AS load",
        "explode(lists) AS list",
    )
    postings_by_text = lookup_join(postings, shared, ["list"], "inner").groupBy(
        *TEXT_KEY, "load"
    )
    rarest_first = postings_by_text.agg(
        expr("sort_array(collect_list(struct(length, list))) AS lists")
    )
    # Posting lists unique to a document come first in its prefix and do not need to be indexed.
    prefixes = rarest_first.where(size("lists") >= min_collisions).selectExpr(
        *TEXT_KEY,
        "load",
        f"aggregate(lists, double({num_coordinates} - size(lists)), (sum, each) -> sum + 1 / each.length) AS rarity",
        f"explode(slice(lists.list, 1, size(lists) - {min_collisions - 1})) AS list",
    )
    prefixes = materialize(prefixes)
    pivot = expr(
        "min_by(struct(doc_id, version), struct(rarity, doc_id, version)) AS pivot"
    )
    pivots = (
        prefixes.groupBy("list")
        .agg(pivot, expr("count(*) AS length"))
        .where("length > 1")
    )
    return (
        lookup_join(prefixes, pivots, ["list"], "inner")
        .select("pivot", *TEXT_KEY, "load")
        .distinct()
    )


def _label_neighbourhoods(
    members: DataFrame, texts: DataFrame, resemblance: MinHashConfig, load: int
) -> DataFrame:
    """Return (``doc_id``, ``label``) edges that connect the matching documents within each neighbourhood."""
    matched_texts, _ = bloom_filter_join(texts, members, TEXT_KEY, "semi")
    member_texts = materialize(matched_texts.dropDuplicates(TEXT_KEY))
    merge_labels = partial(
        _merge_labels_per_task, texts=member_texts, resemblance=resemblance
    )

    partition_counts = members.groupBy("pivot").agg(
        expr(f"int(ceil(sum(load) / {load})) AS parts")
    )
    task_ids_sql = "if(pivot = struct(doc_id, version), sequence(0, parts - 1), array(pmod(hash(doc_id, version), parts)))"
    assignments = lookup_join(members, partition_counts, ["pivot"], "inner").selectExpr(
        "*", "doc_id AS label", f"explode({task_ids_sql}) AS task"
    )
    labelled, num_unconnected = materialize_and_count(
        merge_labels(assignments), "parts > 1 AND NOT with_pivot"
    )
    if num_unconnected:
        # The pivot is in every partition, so it has already been compared with all other members.
        split_members = labelled.where("parts > 1 AND pivot <> struct(doc_id, version)")
        unresolved_pivots = materialize(
            split_members.where("NOT with_pivot").select("pivot").distinct()
        )
        split_members = materialize(
            lookup_join(split_members, unresolved_pivots, ["pivot"], "left_semi")
        )
        candidates = materialize(
            _prune_candidates(split_members, member_texts, resemblance)
        )
        labelled = labelled.union(merge_labels(_second_meetings(candidates, load)))
    return labelled.where("label <> doc_id").select("doc_id", "label")


def _prune_candidates(
    members: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Keep the members with enough shared shingles to possibly match a text in their neighbourhood."""
    singleton_counts = _count_singleton_shingles(
        texts.join(members, TEXT_KEY, "semi"), resemblance.shingle_words
    )
    with_counts = members.join(singleton_counts, TEXT_KEY, "left").withColumn(
        "common", expr("size - coalesce(lone, 0)")
    )
    with_counts = materialize(with_counts)
    # Collect one entry per set size, so the array is bounded by text length rather than by the number of texts.
    by_size = with_counts.groupBy("pivot", "size").agg(expr("max(common) AS common"))
    size_stats = materialize(
        by_size.groupBy("pivot").agg(
            expr("collect_list(struct(size, common)) AS partners")
        )
    )
    max_overlap = "least(common, partner.common)"
    can_match = f"100 * {max_overlap} >= {resemblance.percent} * (size + partner.size - {max_overlap})"
    joined = lookup_join(with_counts, size_stats, ["pivot"], "inner")
    return joined.where(f"exists(partners, partner -> {can_match})").select(
        *members.columns
    )


def _count_singleton_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each text's shingles that occur in no other text, as ``lone``. Texts with none are omitted."""

    def compute_shingle_sets(batch: pa.Array) -> pa.Array:
        shingle_sets = pa.concat_arrays(
            [
                hash_shingles(chunk, shingle_words).distinct().to_arrow()
                for chunk in slice_texts(batch)
            ]
        )
        return shingle_sets.view(pa.list_(pa.int64()))

    hashed = texts.select(
        *TEXT_KEY,
        apply_arrow_udf(compute_shingle_sets, "array<bigint>", "text").alias(
            "shingles"
        ),
    )
    postings = hashed.selectExpr(*TEXT_KEY, "explode(shingles) AS shingle").groupBy(
        "shingle"
    )
    doc_frequencies = postings.agg(
        expr("count(*) AS holders"), *(F.min(key).alias(key) for key in TEXT_KEY)
    )
    return (
        doc_frequencies.where("holders = 1")
        .groupBy(*TEXT_KEY)
        .agg(expr("count(*) AS lone"))
    )


def _second_meetings(labelled: DataFrame, load: int) -> DataFrame:
    """Regroup split neighbourhoods by connection to the pivot, and pair each unconnected partition with every other."""
    members = labelled.withColumn("label", expr("if(with_pivot, pivot.doc_id, label)"))
    # A partition is only compared when paired with another, so keep at least one connected partition, even if empty.
    partition_counts = members.groupBy("pivot").agg(
        expr(f"ceil(sum(load) FILTER (WHERE NOT with_pivot) / {load}) AS stray"),
        expr(
            f"greatest(ceil(sum(load) FILTER (WHERE with_pivot) / {load}), 1) AS settled"
        ),
    )
    with_counts = lookup_join(
        members,
        partition_counts.where("stray > 0"),
        ["pivot"],
        "inner",
        keys_from=labelled,
    )
    paired = with_counts.selectExpr(
        "*",
        "if(with_pivot, stray + pmod(hash(doc_id, version), settled), pmod(hash(doc_id, version), stray)) AS own",
        "explode(sequence(0L, stray - 1 + if(with_pivot, 0, settled))) AS other",
    )
    task_id = expr("least(own, other) * (stray + settled) + greatest(own, other)")
    return paired.where("own <> other").withColumn("task", task_id)


def _merge_labels_per_task(
    placed: DataFrame, texts: DataFrame, resemblance: MinHashConfig
) -> DataFrame:
    """Merge labels per ``pivot`` and ``task``, adding the shingle set ``size`` and ``with_pivot`` (connected to the pivot)."""
    passthrough_columns = ["pivot", *TEXT_KEY, "load", "parts"]
    min_collisions = resemblance.min_collisions()

    def merge_labels(group: pa.Table) -> pa.Table:
        shingle_sets = hash_shingles(
            group["text"].combine_chunks(), resemblance.shingle_words
        ).distinct()
        labels = merge_components(
            shingle_sets, group["label"].to_numpy(), resemblance, min_collisions
        )
        with_pivot = np.isin(labels, labels[group["is_pivot"].to_numpy()])
        result_columns = {
            "label": labels,
            "with_pivot": with_pivot,
            "size": shingle_sets.sizes,
        }
        return pa.table(
            {name: group[name] for name in passthrough_columns} | result_columns
        )

    flagged = placed.selectExpr(
        *passthrough_columns,
        "task",
        "label",
        "pivot = struct(doc_id, version) AS is_pivot",
    )
    schema = flagged.selectExpr(
        *passthrough_columns, "label", "is_pivot AS with_pivot", "bigint(NULL) AS size"
    ).schema
    return (
        flagged.join(texts, TEXT_KEY)
        .groupBy("pivot", "task")
        .applyInArrow(merge_labels, schema)
    )
