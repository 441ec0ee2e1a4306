"""Allow or block URLs by looking up rules and blocklists in a Bloom filter cascade."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat

from reelyard.llm.bloom import (
    MAX_WORDS,
    BloomCascade,
    bits_per_key,
    first_level_false_positive_rate,
)
from reelyard.llm.rows import row_as_struct
from reelyard.operators.frames import with_pushdown_barrier
from reelyard.scratch import materialize, materialize_and_count

RESULT_COLUMNS = ("host", "path", "rule", "blocklisted", "verdict")

# A lookup key is one of these type prefixes followed by the host and path.
_ALLOW, _BLOCK, _BLOCKLIST = "A", "B", "L"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"


def evaluate_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_pass: int = 64 * MAX_WORDS,
) -> DataFrame:
    """Evaluate the ``url`` of each row and add ``host``, ``path``, ``rule``, ``blocklisted`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all subdomains
    when its path is a prefix of the URL's path. The longest matching rule is returned and sets the verdict, with
    block winning ties. If no rule matches, a URL is blocked when its host or a parent domain appears in the
    ``host`` column of ``blocklist``.

    The cascade is built over the universe of all candidate keys for ``pages``, so lookups are exact for these
    pages. They are read twice but never joined or shuffled. If the first level would exceed ``bits_per_pass``,
    the entries are hash-partitioned and processed in one pass per partition.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Only ASCII letters in hosts
    are lower-cased. Entries with no host, an unknown verdict or a path without a leading slash are ignored; a
    null path is treated as empty. Duplicate rows are preserved, and existing columns with the output names are
    replaced.
    """
    entries, num_entries = materialize_and_count(
        _build_lookup_entries(rules, blocklist)
    )
    # Safe to collect: the number of (label count, path length) pairs is bounded by entry length, not entry count.
    key_shapes = sorted(
        entries.select("mark", "labels", "path_length").distinct().coalesce(1).collect()
    )
    with_matches = _parse_urls(pages).withColumn(
        "found", F.expr("cast(array() AS array<string>)")
    )
    candidates_sql = _candidate_keys_sql(key_shapes)
    universe = with_matches.selectExpr(f"explode({candidates_sql}) AS key")
    universe_size = pages.count() * len(key_shapes)

    num_passes = math.ceil(
        num_entries
        * bits_per_key(first_level_false_positive_rate(num_entries, universe_size))
        / bits_per_pass
    )
    for partition in range(num_passes):
        partition_filter = f"pmod(xxhash64(key), {num_passes}) = {partition}"
        cascade = BloomCascade.exact(
            entries.where(partition_filter),
            universe.where(partition_filter),
            universe_size // num_passes,
        )
        partition_keys_sql = f"filter({candidates_sql}, key -> {partition_filter})"
        probed = cascade.with_members(
            materialize(with_matches) if partition else with_matches,
            "members",
            partition_keys_sql,
        )
        with_matches = probed.withColumn("found", concat("found", "members")).drop(
            "members"
        )

    ranked_rules_sql = f"transform(filter(found, key -> left(key, 1) <> '{_BLOCKLIST}'), key -> struct(length(key), key AS key))"
    with_best_rule = with_matches.selectExpr(
        "*",
        f"array_max({ranked_rules_sql}).key AS best",
        f"exists(found, key -> left(key, 1) = '{_BLOCKLIST}') AS blocklisted",
    )
    return with_pushdown_barrier(with_best_rule).selectExpr(
        "row.*",
        "host",
        "path",
        "substr(best, 2) AS rule",
        "blocklisted",
        f"if(coalesce(left(best, 1) = '{_BLOCK}', blocklisted), 'block', 'allow') AS verdict",
    )


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    host_sql, path_sql = (
        f"regexp_extract(coalesce(url, ''), '{_HOST_AND_PATH}', {group})"
        for group in (1, 2)
    )
    url_cols = F.expr(f"{_ascii_lower_sql(host_sql)} AS host"), F.expr(
        f"{path_sql} AS path"
    )
    return pages.select(row_as_struct(pages, RESULT_COLUMNS), *url_cols)


def _build_lookup_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Return the ``key`` and shape (type prefix, label count, path length) of each valid rule and blocked host."""
    prefix_sql = f"CASE verdict WHEN 'allow' THEN '{_ALLOW}' WHEN 'block' THEN '{_BLOCK}' END AS mark"
    entries = rules.selectExpr(prefix_sql, "host", "coalesce(path, '') AS path")
    if blocklist is not None:
        entries = entries.union(blocklist.selectExpr(f"'{_BLOCKLIST}'", "host", "''"))
    valid_entries = entries.where(
        "mark IS NOT NULL AND host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/')"
    )
    return valid_entries.selectExpr(
        f"concat(mark, {_ascii_lower_sql('host')}, path) AS key",
        "mark",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
    )


def _candidate_keys_sql(key_shapes: list[tuple[str, int, int]]) -> str:
    """Build SQL for a URL's candidate lookup keys: its host suffix and path prefix, truncated to each key shape."""
    shapes_sql = ", ".join(
        f"struct('{prefix}', {num_labels}, {path_length})"
        for prefix, num_labels, path_length in key_shapes
    )
    key_sql = "concat(shape.mark, substring_index(host, '.', -shape.labels), left(path, shape.length))"
    return f"transform(cast(array({shapes_sql}) AS array<struct<mark string, labels int, length int>>), shape -> {key_sql})"
