import pytest

from reelyard.operators.constraints import (
    KeyConstraint,
    find_primary_key_violations,
    find_orphans,
    find_key_violations,
)
from tests.support.frames import to_multiset


@pytest.fixture
def tables(spark):
    return {
        "dimension": spark.createDataFrame(
            [(1,), (2,), (2,), (None,), (5,)], "member int"
        ),
        "bridge": spark.createDataFrame(
            [(1, 1), (1, 1), (1, 2), (2, None), (2, 9), (3, 9)],
            "list bigint, member int",
        ),
    }


def test_duplicate_and_null_keys_violate_primary_key(tables):
    assert to_multiset(
        find_primary_key_violations(tables["bridge"], ["list", "member"])
    ) == to_multiset([(1, 1, 2), (2, None, 1)])


def test_finds_orphans_when_parent_has_null_key(tables):
    assert to_multiset(
        find_orphans(tables["bridge"], tables["dimension"], ["member"])
    ) == to_multiset([(2, 9), (3, 9)])


def test_reports_violations_for_all_constraints(tables):
    constraints = [
        KeyConstraint("dimension", ["member"]),
        KeyConstraint("bridge", ["list", "member"]),
        KeyConstraint("bridge", ["member"], "dimension"),
    ]
    assert to_multiset(find_key_violations(tables, constraints)) == to_multiset(
        [
            ("dimension", "primary_key", [2], 2),
            ("dimension", "primary_key", [None], 1),
            ("bridge", "primary_key", [1, 1], 2),
            ("bridge", "primary_key", [2, None], 1),
            ("bridge", "foreign_key", [9], 2),
        ]
    )
