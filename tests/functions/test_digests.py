from reelyard.functions.digests import hash_columns
from tests.support.frames import evaluate_column


def test_hashes_match_only_for_equal_values_in_same_columns(spark):
    pairs = [
        ("a", None),
        (None, "a"),
        (None, None),
        ("", None),
        ("", ""),
        ("ab", "c"),
        ("a", "bc"),
        ("c", "ab"),
    ]
    digests = evaluate_column(
        spark, hash_columns("a", "b"), pairs * 2, "a string, b string"
    )
    assert (
        len(set(digests)) == len(pairs)
        and digests[: len(pairs)] == digests[len(pairs) :]
    )
