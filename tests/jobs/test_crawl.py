from functools import partial

import pytest

from reelyard import cli
from reelyard.sources.tables import read_table
from reelyard.sources.web import HttpFetcher, Response
from tests.support.frames import append_rows, to_multiset

# Status codes the mock site returns for the first, second and third request to each URL.
SCRIPTED_RESPONSES = {
    "good": [200],
    "gone": [404],
    "slow": [None, 200],
    "busy": [429, 503, 200],
    "down": [500, 500, None],
}


def test_cli_crawl_skips_urls_already_in_fetch_log(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        cli,
        "HttpFetcher",
        partial(HttpFetcher, get=lambda url, timeout: Response(200, url)),
    )
    for record_no, title in enumerate(["Tin Tale", "Half Up"]):
        append_rows(
            tmp_path,
            "movie_records",
            [{"record_no": record_no, "id": str(record_no), "title": title}],
        )
        assert (
            cli.main(
                ["crawl", str(tmp_path), warehouse.root, "--rate", "1000", "--site", ""]
            )
            == 0
        )
    fetch_log = read_table(spark, str(tmp_path), "page_fetches")
    assert to_multiset(fetch_log.select("html", "status")) == to_multiset(
        [("/wiki/Tin_Tale", 200), ("/wiki/Half_Up", 200)]
    )
    assert fetch_log.select("fetch_id").distinct().count() == 2
