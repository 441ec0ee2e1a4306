import re
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from reelyard.functions.cells import (
    MISSING_MARKERS,
    leading_year,
    number,
    present,
    whole_number,
)
from reelyard.functions.money import safe_ratio
from tests.support.frames import evaluate_column, session_settings

NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})? *"
number_texts = st.lists(
    st.from_regex(NUMBER_PATTERN, fullmatch=True) | st.text("01.+- ", max_size=5),
    min_size=40,
)
amounts = st.integers(-(10**20) + 1, 10**20 - 1) | st.integers(-300, 300)


def round_to_decimal(value, scale, precision):
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return (
        Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)
        if unscaled < 10**precision
        else None
    )


def assert_evaluates_to(spark, column, expected):
    assert dict(zip(expected, evaluate_column(spark, column, expected))) == expected


def test_missing_markers_require_exact_case_sensitive_match(spark):
    assert_evaluates_to(
        spark,
        present("value"),
        dict.fromkeys(MISSING_MARKERS)
        | {text: text for text in ("na", " NA", "None", " ")},
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_decimals(spark, ansi):
    valid = {
        ".5": "0.5",
        "5.": "5",
        " +1.005 ": "1.01",
        "-1.005": "-1.01",
        "1.5e+06": "1500000",
        "1e17": "1e17",
    }
    valid |= {
        "0e50": "0",
        "1e-400": "0",
        "1e-999999999": "0",
        "0" * 60 + "12": "12",
        "1." + "4" * 60: "1.44",
    }
    invalid = ["1e18", "999999999999999999.995", "1e2147483647"]
    invalid += ["inf", "1d", "0x1", "1_0", "\t1", "1\n", "١", ".", None]
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = {
            text: Decimal(value) for text, value in valid.items()
        } | dict.fromkeys(invalid)
        assert_evaluates_to(spark, number("value", "decimal(20,2)"), expected)


def test_parses_integers(spark):
    valid = {
        "12.0": 12,
        "1e3": 1000,
        " 12 ": 12,
        "1.25e2": 125,
        "1200e-2": 12,
        "-0": 0,
        "0e-7": 0,
        "+7.": 7,
    }
    boundaries = {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.0": -(2**63),
        str(2**63): None,
        f"{2**63}.0": None,
    }
    invalid = [
        "12.5",
        "12." + "0" * 40 + "1",
        "125e-1",
        "1e-99999",
        "1e30",
        "m12",
        "1997-08-20",
        "",
        None,
    ]
    assert_evaluates_to(
        spark, whole_number("value"), valid | boundaries | dict.fromkeys(invalid)
    )


def test_parses_leading_year(spark):
    valid = {
        "1995-10-30": 1995,
        "2010-13-45": 2010,
        " 2001 ": 2001,
        "0001-01-01": 1,
        "1999 -x": 1999,
        "0": 0,
    }
    invalid = ["-5", "+5", "6.1", "12/03/1999", "2001\n", "2" * 11, "", None]
    assert_evaluates_to(spark, leading_year("value"), valid | dict.fromkeys(invalid))


@given(number_texts)
def test_parsed_numbers_match_exact_arithmetic(spark, texts):
    values = [
        Fraction(Decimal(text)) if re.fullmatch(NUMBER_PATTERN, text) else None
        for text in texts
    ]
    expected_decimals = [value and round_to_decimal(value, 4, 10) for value in values]
    assert (
        evaluate_column(spark, number("value", "decimal(10,4)"), texts)
        == expected_decimals
    )
    expected_integers = [
        (
            value
            if value is not None and value.is_integer() and abs(value) < 2**63
            else None
        )
        for value in values
    ]
    assert evaluate_column(spark, whole_number("value"), texts) == expected_integers


@given(st.lists(st.tuples(amounts, amounts), min_size=40))
def test_ratio_avoids_double_rounding(spark, cents):
    just_below_half = (10**15 - 1, 2 * 10**19 - 19_999)
    nearest_to_half = [
        (10**digits - 1, 20_000 * (10**digits - 1) + 1) for digits in range(6, 16)
    ]
    cents = [
        *cents,
        (29, 20_000),
        (-29, 20_000),
        (1496, 10**7),
        just_below_half,
        *nearest_to_half,
    ]
    cents += [(5, 0), (10**14, 1), (10**19 - 1, 10**5)]
    pairs = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    expected = [
        round_to_decimal(Fraction(a, b), 4, 18) if b else None for a, b in cents
    ]
    assert (
        evaluate_column(
            spark, safe_ratio("a", "b"), pairs, "a decimal(20,2), b decimal(20,2)"
        )
        == expected
    )
