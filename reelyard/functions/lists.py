"""Reading list cells such as ``[{'id': 4, 'name': 'Drama'}]``, which are Python literals, not JSON.

Nearly every cell is written in a plain form that Spark's JSON reader understands. Only the
other cells are handed to Python, which parses them as literals. No cell is ever executed.
"""

import ast
import json
import warnings

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    expr,
    from_json,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.types import StringType

from reelyard.functions.literals import quoted
from reelyard.functions.python import apply_arrow_udf

# Fast-path format: dicts with only an id and a name, in either order, using only quote and two-digit hex escapes.
_ESCAPE = r"""\\(?:['"]|x\p{XDigit}{2})"""
_ID = r"'id': ?(?:0|[1-9]\d{0,8})"
# Fast-path names cannot contain a colon, so the id regex never matches inside a name.
_NAME = rf"""'name': ?(?:'(?:[^':\\\x00-\x1f]+|{_ESCAPE})*+'|"(?:[^":\\\x00-\x1f]+|{_ESCAPE})*+")"""
_MEMBER = rf"\{{(?:{_ID}, ?{_NAME}|{_NAME}, ?{_ID})\}}"
_PLAIN_LIST = quoted(rf"^\[(?:{_MEMBER}(?:, ?{_MEMBER})*+)?\]\z")
_JSON_ID = quoted(r"""id['"]: ?(-?\d+)""")

_NO_LIST = ""
_NON_EMPTY_LIST_PREFIX = "[{"


def _parse_list_literal(text: str) -> list | None:
    text = text.strip()
    if not (text.startswith("[") and text.endswith("]")):
        return None
    try:
        # Wrapping in parentheses rejects a trailing comment, which would comment out the closing parenthesis.
        node = ast.parse(f"({text})", mode="eval").body
        has_call_or_binop = any(
            isinstance(child, (ast.Call, ast.BinOp)) for child in ast.walk(node)
        )
        return (
            ast.literal_eval(node)
            if isinstance(node, ast.List) and not has_call_or_binop
            else None
        )
    except (SyntaxError, ValueError, TypeError, MemoryError, RecursionError):
        return None


def _normalize_member(element: dict) -> dict:
    member_id = element.get("id")
    name = element.get("name")
    return {
        "id": (
            member_id
            if type(member_id) is int and -(2**31) <= member_id < 2**31
            else None
        ),
        "name": name if isinstance(name, str) else None,
    }


def _literal_to_json(text: str) -> str:
    elements = _parse_list_literal(text)
    if elements is None:
        return _NO_LIST
    members = [
        _normalize_member(element) for element in elements if isinstance(element, dict)
    ]
    # Escape single quotes as well as double quotes so the id regex never matches inside a name.
    return json.dumps(members).replace("'", "\\u0027")


def _literals_to_json(cells: pa.Array) -> pa.Array:
    encoded = cells.dictionary_encode()
    with warnings.catch_warnings(action="ignore"):
        return pa.array(
            map(_literal_to_json, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)


def _cell_to_json(cell: str) -> Column:
    """Convert the cell to single- or double-quoted JSON, or to an empty string if it is not a single list literal."""
    fallback_input = expr(f"CASE WHEN {cell} NOT RLIKE {_PLAIN_LIST} THEN {cell} END")
    fallback_json = apply_arrow_udf(_literals_to_json, StringType(), fallback_input)
    return coalesce(
        fallback_json, expr(rf"replace({cell}, '\\x', '\\u00')"), lit(_NO_LIST)
    )


def is_list(cell: str) -> Column:
    """Return whether the entire cell is a single list literal, possibly empty."""
    return _cell_to_json(cell) != _NO_LIST


def has_members(cell: str) -> Column:
    """Return whether the cell is a list with at least one member."""
    return _cell_to_json(cell).startswith(_NON_EMPTY_LIST_PREFIX)


def parse_members(cell: str) -> Column:
    """Parse the list's dict elements into ``array<struct<id, name>>``, or null if the cell is not a list.

    Ids that are not 32-bit integers and names that are not strings become null.
    """
    return from_json(_cell_to_json(cell), "array<struct<id: int, name: string>>")


def extract_member_ids(cell: str) -> Column:
    """Return the non-null member ids in list order, or an empty array if there are none."""
    return regexp_extract_all(_cell_to_json(cell), expr(_JSON_ID)).cast("array<int>")


def distinct_member_ids(cell: str) -> Column:
    """Return the distinct member ids in ascending order, or an empty array if there are none."""
    return _sorted_distinct(extract_member_ids(cell))


def member_summary(cell: str) -> Column:
    """Return a struct of :func:`has_members` and :func:`distinct_member_ids`, parsing the cell only once."""

    def summarize(text: Column) -> Column:
        ids = regexp_extract_all(text, expr(_JSON_ID)).cast("array<int>")
        return struct(
            text.startswith(_NON_EMPTY_LIST_PREFIX).alias("has_members"),
            _sorted_distinct(ids).alias("ids"),
        )

    return transform(array(_cell_to_json(cell)), summarize)[0]


def _sorted_distinct(ids: Column) -> Column:
    return sort_array(array_distinct(ids))
