"""Parsers for dirty string values. Unparseable input becomes null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from reelyard.functions.literals import quoted

# Missing-value markers used by the source, matched case-sensitively against the entire cell.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "null",
    "NULL",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MANTISSA = r"(?:\d++\.?\d*+|\.\d++)"
_INTEGER = quoted(r"^ *[+-]?\d++ *\z")
# Casting a value with an exponent in the millions takes seconds, so exclude long exponents before the cast.
_CASTABLE = quoted(rf"^ *[+-]?{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})? *\z")
_ZERO_PATTERN = r"(?:0++\.?0*+|\.0++)(?:[eE][+-]?\d++)?"
_ZERO = quoted(rf"^ *[+-]?{_ZERO_PATTERN} *\z")
_ZERO_OR_UNDERFLOW = quoted(
    rf"^ *[+-]?(?:{_ZERO_PATTERN}|{_MANTISSA}[eE]-0*+\d{{5,}}) *\z"
)


def present(cell: str) -> Column:
    """Return the cell unchanged, or null if it is a missing-value marker."""
    return expr(
        f"CASE WHEN {cell} NOT IN ({', '.join(map(quoted, MISSING_MARKERS))}) THEN {cell} END"
    )


def number(cell: str, decimal_type: str) -> Column:
    """Parse the cell as a decimal, rounding half away from zero. Return null if it is non-numeric or overflows.

    Accepts ASCII digits with an optional sign, decimal point, exponent and surrounding spaces.
    """
    return expr(
        f"""coalesce(
        CASE WHEN {cell} RLIKE {_CASTABLE} THEN try_cast({cell} AS {decimal_type}) END,
        CASE WHEN {cell} RLIKE {_ZERO_OR_UNDERFLOW} THEN cast(0 AS {decimal_type}) END)"""
    )


def whole_number(cell: str) -> Column:
    """Parse the cell as a bigint if it is an integer in any notation: ``12.0`` and ``1e3``, but not ``12.5``.

    The check uses the raw digits because a cast would round away a very small fractional part.
    """
    mantissa = f"regexp_extract({cell}, '[0-9.]+', 0)"
    decimal_places = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.'))) - length(substring_index({mantissa}, '.', 1))"
    exponent = (
        f"coalesce(try_cast(regexp_substr({cell}, '(?<=[eE])[+-]?[0-9]+') AS int), 0)"
    )
    return expr(f"""CASE
        WHEN {cell} RLIKE {_INTEGER} THEN try_cast({cell} AS bigint)
        WHEN {cell} RLIKE {_ZERO} THEN 0L
        WHEN {cell} RLIKE {_CASTABLE} AND {decimal_places} <= {exponent}
        THEN try_cast(try_cast({cell} AS decimal(19,0)) AS bigint) END""")


def leading_year(cell: str) -> Column:
    """Parse the digits before the first ``-`` as an int. The rest of the date is not validated."""
    pattern = quoted(r"^ *(\d++) *(?:-|\z)")
    return expr(
        f"CASE WHEN {cell} RLIKE {pattern} THEN try_cast(regexp_extract({cell}, {pattern}) AS int) END"
    )


def decade(year: str) -> Column:
    """Round the year down to a multiple of ten."""
    return expr(f"{year} - pmod({year}, 10)")
