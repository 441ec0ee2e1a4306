import random
import re

import pytest

from reelyard.llm.bloom import BloomCascade, BlockedBloomFilter
from reelyard.llm.queries import url_verdicts
from reelyard.llm.rows import create_literal_df
from reelyard.llm.urls import evaluate_urls
from tests.llm.corpus import run_reference_sql, with_clashing_columns
from tests.support.frames import to_multiset, get_physical_plan

RULES_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.com/en/a?x=/es/": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://awww.example.com/en/#top": (
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
    "x://net/fr/\n://com/": ("net", "/fr/\n://com/", "net/fr/", "block"),
    "://É.net/es": ("É.net", "/es", None, "allow"),
    "http://m.free-bets.example.org": ("m.free-bets.example.org", "", None, "block"),
    "http://free-bets.example.com/de/": (
        "free-bets.example.com",
        "/de/",
        "com/",
        "allow",
    ),
    f"http://{'a.' * 50_000}net/es/": (
        f"{'a.' * 50_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_verdicts_match_known_cases_and_reference_sql(spark, data_root, tmp_path):
    sample_df = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")).select(
        "page_id", "url"
    )
    pages_df = sample_df.union(
        spark.createDataFrame(
            [(-i, url) for i, url in enumerate(CASES, 1)], sample_df.schema
        )
    )
    pages_df.coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    verdicts_df = url_verdicts(spark, str(tmp_path))
    rows = verdicts_df.collect()
    assert [row[1:5] for row in sorted(rows, reverse=True) if row.page_id < 0] == list(
        CASES.values()
    )
    assert to_multiset(rows) == to_multiset(
        run_reference_sql("url_verdicts", pages=pages_df)
    )
    assert not re.search(
        "Join|Exchange|Python|Arrow|_levels#", get_physical_plan(verdicts_df)
    )


def test_multi_pass_rule_evaluation_matches_brute_force(spark):
    rng = random.Random(3)

    def random_host_and_path():
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy", k=rng.randrange(4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(80)
    ]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", "maybe"),
        ("a", ".b/", "block"),
    ]
    urls = [random_host_and_path() for _ in range(1500)]

    def get_expected_row(host, path):
        matching_rules = [
            (h + p, v)
            for h, p, v in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (
            host,
            path,
            *max(
                matching_rules,
                key=lambda rule: (len(rule[0]), rule[1], rule[0]),
                default=(None, "allow"),
            ),
        )

    pages_df = spark.createDataFrame(
        [(f"http://{host}{path}",) for host, path in urls], "url string"
    ).coalesce(2)
    clashing_df = with_clashing_columns(pages_df, "host", "Verdict", "found", "_levels")
    verdicts_df = evaluate_urls(
        clashing_df,
        create_literal_df(spark, rules + invalid_rules, RULES_SCHEMA),
        bits_per_pass=700,
    )
    assert to_multiset(
        verdicts_df.select("host", "path", "rule", "verdict")
    ) == to_multiset(get_expected_row(*url) for url in urls)
    assert {"found", "_levels", "odd.name"} < set(verdicts_df.columns)


@pytest.mark.parametrize(
    ("rules", "urls"), [([], ["http://a/"]), ([("a", None, "block")], [])]
)
def test_handles_empty_rules_or_pages(spark, rules, urls):
    verdicts_df = evaluate_urls(
        create_literal_df(spark, list(zip(urls)), "url string"),
        create_literal_df(spark, rules, RULES_SCHEMA),
    )
    assert [row.verdict for row in verdicts_df.collect()] == ["allow"] * len(urls)


def test_bloom_cascade_eliminates_false_positives(spark):
    universe_df = spark.range(200_000).toDF("key")
    members_df = universe_df.where("key % 10 = 0")
    cascade = BloomCascade.exact(members_df, universe_df, 200_000)
    assert cascade.levels.count() >= 3
    assert to_multiset(cascade.where(universe_df, "key")) == to_multiset(members_df)


def test_bloom_filter_matches_all_keys_with_few_false_positives_and_no_bitset_column(
    spark,
):
    universe_df = spark.range(200_000).selectExpr("id", "xxhash64(id) AS key")
    bloom_filter = BlockedBloomFilter.of(universe_df.where("id % 10 = 0"), "key")
    filtered_df = bloom_filter.where(universe_df, "key")
    filtered_arrays_df = bloom_filter.sift(
        universe_df.selectExpr("array(key) AS keys"), "keys"
    )
    assert filtered_df.where("id % 10 = 0").count() == 20_000
    assert (
        filtered_df.count()
        == filtered_arrays_df.where("size(keys) = 1").count()
        < 22_000
    )
    assert "_words#" not in get_physical_plan(filtered_df) + get_physical_plan(
        filtered_arrays_df
    )
