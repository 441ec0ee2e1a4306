"""Primary and foreign key checks, implemented as queries that return the violations."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from reelyard.operators.frames import union_all
from reelyard.operators.joins import lookup_join


@dataclass(frozen=True)
class KeyConstraint:
    """A table's primary key or, if ``parent`` is set, a foreign key referencing the same columns in that table."""

    table: str
    columns: Sequence[str]
    parent: str | None = None


def find_primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key values that are duplicated or contain a null, with their ``row_count``."""
    counts = df.groupBy(*keys).agg(expr("count(*) AS row_count"))
    return counts.where(
        " OR ".join(["row_count > 1", *(f"{key} IS NULL" for key in keys)])
    )


def find_orphans(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the child rows with no matching parent row. Rows with a null in any key column are not violations."""
    non_null_df = child_df.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return lookup_join(
        non_null_df, parent_df.select(*keys).distinct(), keys, "left_anti"
    ).select(*child_df.columns)


def find_key_violations(
    tables: Mapping[str, DataFrame], constraints: Sequence[KeyConstraint]
) -> DataFrame:
    """Return all constraint violations as ``table_name``, ``rule``, ``key_value`` (an array) and ``row_count``.

    Applies the same rules as :func:`find_primary_key_violations` and :func:`find_orphans`. All constraints are
    checked in a single aggregation with no join: parent rows are unioned with the child rows with a count of zero.
    """
    key_aliases = [
        f"part_{index}"
        for index in range(max(len(constraint.columns) for constraint in constraints))
    ]
    key_dfs, when_clauses = [], []
    for constraint_id, constraint in enumerate(constraints):
        columns = [
            f"{column} AS {alias}"
            for column, alias in zip_longest(
                constraint.columns, key_aliases, fillvalue="NULL"
            )
        ]
        key_dfs.append(
            tables[constraint.table].selectExpr(
                f"{constraint_id} AS key_no", *columns, "1 AS rows"
            )
        )
        if constraint.parent:
            key_dfs.append(
                tables[constraint.parent].selectExpr(
                    f"{constraint_id} AS key_no", *columns, "0 AS rows"
                )
            )
        when_clauses.append(
            _violation_case_sql(
                constraint_id, constraint, key_aliases[: len(constraint.columns)]
            )
        )

    grouped = union_all(key_dfs).groupBy("key_no", *key_aliases)
    counts = grouped.agg(
        expr("sum(rows) AS row_count"), expr("min(rows) = 0 AS has_parent")
    )
    violations = counts.selectExpr(
        f"CASE {' '.join(when_clauses)} END AS finding", "row_count"
    )
    return violations.where("finding IS NOT NULL").select("finding.*", "row_count")


def _violation_case_sql(
    constraint_id: int, constraint: KeyConstraint, key_aliases: Sequence[str]
) -> str:
    """Build the SQL WHEN clause that returns a violation struct if an aggregated key violates this constraint."""
    has_null = " OR ".join(f"{alias} IS NULL" for alias in key_aliases)
    if constraint.parent:
        rule = "foreign_key"
        is_violation = f"NOT (has_parent OR {has_null})"
    else:
        rule = "primary_key"
        is_violation = f"(row_count > 1 OR {has_null})"
    violation_struct = f"struct('{constraint.table}' AS table_name, '{rule}' AS rule, array({', '.join(key_aliases)}) AS key_value)"
    return f"WHEN key_no = {constraint_id} AND {is_violation} THEN {violation_struct}"
