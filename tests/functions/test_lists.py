from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import size, struct

from reelyard.functions.lists import (
    has_members,
    is_list,
    extract_member_ids,
    distinct_member_ids,
    parse_members,
)
from tests.support.frames import evaluate_column

# Synthetic malformed and edge-case cells, mapped to their expected members.
CELL_CASES = {
    "[]": [],
    " [ None, 1, 'a', [{'id': 1}] ]\n": [],
    "[{'id': 4, 'name': 'Drama'}, {'id': 4, 'name': 'Drama'}]": [
        (4, "Drama"),
        (4, "Drama"),
    ],
    """[{'name':"O'Neil",'id':5},]""": [(5, "O'Neil")],
    r"[{'name': 'Studio\xa0Five \'B\'', 'id': 5}]": [(5, "Studio\xa0Five 'B'")],
    r"[{'id': 1, 'name': 'a\\xa0\u00e9\n\U0001f3ac\d'}]": [(1, "a\\xa0é\n🎬\\d")],
    """[{'id': 1, 'name': "'id': 2"}, {'id': 3, 'name': '"id": 4'}]""": [
        (1, "'id': 2"),
        (3, '"id": 4'),
    ],
    "[{'id': True, 'name': 7}, {'id': '4'}, {'id': 4.0}, {'id': 2147483648}, {}]": [
        (None, None)
    ]
    * 5,
    "[None, {'id': -2147483648, 'name': ' ', 'parent': {'id': 9}}]": [(-(2**31), " ")],
    "[{'id': 007, 'name': 'a'}]": None,
    "[{'id': 4, 'name': 'Drama'}] * 2": None,
    "[{'id': 4, 'name': 'Drama'}] + []": None,
    "[{'id': 4, 'name': 'Drama'}][0]": None,
    "[{'id': 1}] # ]": None,
    "[{'id': 1}]), ([]": None,
    "[{'id': 4, 'name': null}]": None,
    "[{'id': 4, 'name': 'a', 'x': set()}]": None,
    "[{'id': 4, 'name': 'Dra": None,
    "{'id': 4, 'name': 'Drama'}": None,
    "[" * 500 + "]" * 500: None,
    "[{[]: 1}]": None,
    "['\0']": None,
    "False": None,
    "": None,
    None: None,
}


def parse_with_all_methods(spark, cells):
    parser_outputs = struct(
        parse_members("value"),
        is_list("value"),
        has_members("value"),
        extract_member_ids("value"),
        distinct_member_ids("value"),
    )
    return [tuple(result) for result in evaluate_column(spark, parser_outputs, cells)]


def expected_ways(found):
    ids = [member_id for member_id, _ in found or [] if member_id is not None]
    return found, found is not None, bool(found), ids, sorted(set(ids))


def test_parses_malformed_and_edge_case_cells(spark):
    expected = {cell: expected_ways(members) for cell, members in CELL_CASES.items()}
    assert dict(zip(CELL_CASES, parse_with_all_methods(spark, CELL_CASES))) == expected


names = st.text("ab'\"\\x:{},\xa0") | st.text()


@given(
    st.lists(
        st.lists(st.tuples(st.integers(-5, 2**31 - 1), names), max_size=3), min_size=30
    )
)
def test_python_repr_round_trips(spark, member_lists):
    cells = [
        repr([{"id": member_id, "name": name} for member_id, name in members])
        for members in member_lists
    ]
    assert parse_with_all_methods(spark, cells) == list(
        map(expected_ways, member_lists)
    )


def test_parses_very_long_list(spark):
    cell = repr(
        [{"id": member_id, "name": "Studio\xa0" * 20} for member_id in range(20_000)]
    )
    assert evaluate_column(spark, size(parse_members("value")), [cell]) == [20_000]


def test_parsing_does_not_execute_code(spark, tmp_path):
    marker_file = tmp_path / "executed"
    assert evaluate_column(
        spark, parse_members("value"), [f"[open({str(marker_file)!r}, 'w')]"]
    ) == [None]
    assert not marker_file.exists()
