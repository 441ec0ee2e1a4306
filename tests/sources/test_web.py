"""Tests for the HTTP fetcher, using mock sites that need no network access."""

import email
import io
import time
import urllib.request
import urllib.response

from pyspark import TaskContext

from reelyard.sources.web import HttpFetcher, Response, http_get

BASE_URL = "https://site.example"
RESPONSES = {
    "/page": Response(200, "hello"),
    "/moved": Response(301, location="/moved-again"),
    "/moved-again": Response(302, location=f"{BASE_URL}/page"),
    "/circle": Response(302, location="circle"),
    "/away": Response(302, location="https://elsewhere.example/page"),
    "/file": Response(302, location="file:///page"),
    "/lost": Response(301, "no target"),
    "/to-www": Response(308, "moved", "//www.site.example/page#top"),
    "https://www.site.example/page": Response(200, "hello there", location="/ignored"),
    "/swamped": Response(503, retry_after=600),
    "/busy": Response(429, retry_after=0.5),
}


def collect_fetch_log(spark, fetcher, paths):
    requests_df = spark.createDataFrame(
        [(BASE_URL + path, 1) for path in paths], "url string, attempt int"
    )
    return fetcher(requests_df.coalesce(1)).collect()


def fetch_outcomes_by_path(spark, fetcher, paths):
    return {
        row.url.removeprefix(BASE_URL): row
        for row in collect_fetch_log(spark, fetcher, paths)
        if row.is_outcome
    }


def make_mock_get():
    def get(url, timeout):
        path = url.removeprefix(BASE_URL)
        if path.startswith("/deeper"):
            return Response(307, location=path + "r")
        if path not in RESPONSES:
            raise TimeoutError("no answer")
        return RESPONSES[path]

    return get


def test_follows_same_site_redirects_and_logs_failures(spark):
    fetcher = HttpFetcher(
        requests_per_second=1000, max_redirects=2, get=make_mock_get()
    )
    expected = {
        "/moved": (200, "hello", None),
        "/to-www": (200, "hello there", None),
        "/circle": (None, None, "The redirects form a loop"),
        "/away": (None, None, "The redirect leaves the site"),
        "/file": (None, None, "The redirect leaves the site"),
        "/lost": (None, None, "The redirect names no target"),
        "/deeper": (None, None, "There are more than 2 redirects"),
        "/silent": (None, None, "TimeoutError('no answer')"),
    }
    outcomes = fetch_outcomes_by_path(spark, fetcher, expected)
    assert {
        path: (row.status, row.html, row.error) for path, row in outcomes.items()
    } == expected


def test_logs_one_row_per_request(spark):
    rows = collect_fetch_log(
        spark,
        HttpFetcher(1000, connections=1, get=make_mock_get()),
        ["/moved", "/circle"],
    )
    assert [
        (row.hop, row.requested_url, row.status, row.is_outcome) for row in rows
    ] == [
        (0, f"{BASE_URL}/moved", 301, False),
        (1, f"{BASE_URL}/moved-again", 302, False),
        (2, f"{BASE_URL}/page", 200, True),
        (0, f"{BASE_URL}/circle", 302, False),
        (1, None, None, True),
    ]
    assert [row.fetched_at for row in rows] == sorted({row.fetched_at for row in rows})


def test_rate_limit_applies_across_all_tasks(spark):
    def respond_with_timestamp(url, timeout):
        return Response(200, str(time.time()))

    fetcher = HttpFetcher(
        requests_per_second=40, connections=4, get=respond_with_timestamp
    )
    timestamps = sorted(
        float(row.html)
        for row in fetch_outcomes_by_path(
            spark, fetcher, [f"/{n}" for n in range(80)]
        ).values()
    )
    assert all(
        later - earlier > 0.99 for earlier, later in zip(timestamps, timestamps[40:])
    )


def test_honors_retry_after(spark):
    outcomes = fetch_outcomes_by_path(
        spark, HttpFetcher(1000, connections=1, get=make_mock_get()), ["/busy", "/page"]
    )
    assert (
        outcomes["/page"].fetched_at - outcomes["/busy"].fetched_at
    ).total_seconds() > 0.49


def test_retry_after_pauses_all_connections(spark, tmp_path):
    def throttle_once_after_both_tasks_start(url, timeout):
        partition_id = TaskContext.get().partitionId()
        (tmp_path / str(partition_id)).touch()
        if partition_id == 0 and not (tmp_path / "asked").exists():
            deadline = time.monotonic() + 20
            while not (tmp_path / "1").exists() and time.monotonic() < deadline:
                time.sleep(0.01)
            (tmp_path / "asked").touch()
            return Response(429, retry_after=3)
        return Response(200)

    rows = collect_fetch_log(
        spark,
        HttpFetcher(20, 2, get=throttle_once_after_both_tasks_start),
        [f"/{n}" for n in range(50)],
    )
    (throttled_at,) = (row.fetched_at for row in rows if row.status == 429)
    assert len(rows) == 50 and not any(
        1 < (row.fetched_at - throttled_at).total_seconds() < 2.5 for row in rows
    )


def test_honors_long_retry_after_in_full_even_after_last_request(spark, tmp_path):
    fetcher = HttpFetcher(
        1000,
        1,
        get=make_mock_get(),
        sleep=lambda seconds: (tmp_path / f"{seconds:.0f}").touch(),
    )
    fetch_outcomes_by_path(spark, fetcher, ["/swamped"])
    assert (tmp_path / "600").exists()


def test_http_get_does_not_follow_redirects(monkeypatch):
    sent_requests = []

    def mock_https_open(handler, request):
        sent_requests.append((request.full_url, request.timeout))
        headers = email.message_from_string(
            "Location: /next\nRetry-After: 3\nContent-Type: text/html; charset=latin-1"
        )
        response = urllib.response.addinfourl(
            io.BytesIO("é".encode("latin-1")), headers, request.full_url, 301
        )
        response.msg = "Moved"
        return response

    monkeypatch.setattr(urllib.request.HTTPSHandler, "https_open", mock_https_open)
    assert http_get(f"{BASE_URL}/wiki/Été_100%", 5) == Response(301, "é", "/next", 3)
    assert sent_requests == [(f"{BASE_URL}/wiki/%C3%89t%C3%A9_100%", 5)]


def test_request_columns_are_forwarded_to_every_redirect_hop(spark):
    def get(url, timeout, language):
        return (
            Response(200, language)
            if url.endswith("/page")
            else Response(301, language, "/page")
        )

    rows = [(f"{BASE_URL}/{language}", 1, language) for language in ("de", "fr")]
    requests_df = spark.createDataFrame(
        rows, "url string, attempt int, language string"
    ).coalesce(1)
    fetch_log = HttpFetcher(requests_per_second=1000, get=get, passed_on=("language",))(
        requests_df
    ).collect()
    expected = [(url, hop, language) for url, _, language in rows for hop in (0, 1)]
    assert sorted((row.url, row.hop, row.html) for row in fetch_log) == expected
