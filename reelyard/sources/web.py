"""Fetch pages on executors under a cluster-wide rate limit."""

import http.client
import string
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from itertools import batched
from typing import NamedTuple
from urllib.parse import quote, urldefrag, urljoin, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reelyard.filesystem import HadoopFolder, resolve_task_filesystem
from reelyard.scratch import get_shared_dir

USER_AGENT = "reelyard-crawler"

_PAUSE_POLL_SECONDS = 0.25
_RESPONSES_PER_BATCH = 256
_RESPONSE_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int32(),
        "hop": pa.int32(),
        "requested_url": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "location": pa.string(),
        "retry_after": pa.float64(),
        "html": pa.string(),
        "error": pa.string(),
        "is_outcome": pa.bool_(),
    }
)


class Response(NamedTuple):
    status: int
    body: str | None = None
    location: str | None = None
    retry_after: float = 0


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    def redirect_request(self, *_) -> None:
        return None


def http_get(url: str, timeout: float) -> Response:
    """Send one GET request. Redirects are returned, not followed, so each hop counts against the rate limit."""
    request = urllib.request.Request(
        quote(url, safe=string.punctuation), headers={"User-Agent": USER_AGENT}
    )
    try:
        response = urllib.request.build_opener(_NoRedirectHandler).open(
            request, timeout=timeout
        )
    except urllib.error.HTTPError as error:
        response = error
    with response:
        body = response.read().decode(
            response.headers.get_content_charset("utf-8"), errors="replace"
        )
        return Response(
            response.status,
            body,
            response.headers.get("Location"),
            _parse_retry_after(response.headers.get("Retry-After", "")),
        )


def resolve_redirect(url: str, location: str) -> str:
    """Resolve a ``Location`` header against the request ``url`` and drop the fragment."""
    return urldefrag(urljoin(url, location)).url


def _parse_retry_after(retry_after: str) -> float:
    """Parse a ``Retry-After`` header, given as a number or an HTTP date, into a delay in seconds."""
    if retry_after.isdecimal():
        return float(retry_after)
    return (
        max(mktime_tz(date) - time.time(), 0)
        if (date := parsedate_tz(retry_after))
        else 0
    )


class _SharedBackoff:
    """Coordinates backoff across tasks through a shared directory.

    Each task keeps at most one empty marker file there, named after the time its backoff ends.
    """

    def __init__(self, uri: str):
        self._files, self._folder = resolve_task_filesystem(uri)
        self._own_note = None
        self._known_end = 0.0
        self._next_look = 0.0

    def announce(self, seconds: float) -> None:
        if (end_time := time.time() + seconds) > self._known_end:
            marker_path = f"{self._folder}/{end_time!r}_{uuid.uuid4().hex}"
            self._files.open_output_stream(marker_path).close()
            if self._own_note:
                self._files.delete_file(self._own_note)
            self._own_note, self._known_end = marker_path, end_time

    def new_pause(self) -> float:
        """Return the seconds remaining in a backoff this task has not seen before, or 0 if there is none."""
        if time.monotonic() < self._next_look:
            return 0
        self._next_look = time.monotonic() + _PAUSE_POLL_SECONDS
        markers = self._files.get_file_info(FileSelector(self._folder))
        end_time = max(
            (float(marker.base_name.partition("_")[0]) for marker in markers), default=0
        )
        if end_time <= self._known_end:
            return 0
        self._known_end = end_time
        return max(end_time - time.time(), 0)


class _RateLimiter:
    """Spaces one task's requests at least ``interval`` seconds apart and waits out any ``shared_backoff``."""

    def __init__(
        self,
        interval: float,
        sleep: Callable[[float], None],
        shared_backoff: _SharedBackoff | None,
    ):
        self._interval = interval
        self._sleep = sleep
        self._board = shared_backoff
        self._free_at = time.monotonic() + interval

    def wait(self) -> None:
        if (delay := self._free_at - time.monotonic()) > 0:
            self._sleep(delay)
        while self._board and (delay := self._board.new_pause()):
            self._sleep(delay)
        self._free_at = time.monotonic() + self._interval

    def hold(self, seconds: float) -> None:
        self._free_at = max(self._free_at, time.monotonic() + seconds)
        if self._board and seconds:
            self._board.announce(seconds)


@dataclass(frozen=True)
class HttpFetcher:
    """Fetches pages (``url``, ``attempt``) into a request log, using ``connections`` tasks that share the rate limit.

    Each request produces one row, numbered by ``hop``, and a page's last row has ``is_outcome`` set. If there was no
    response, ``status`` is null and ``error`` gives the reason. The same applies when redirects loop, leave the site,
    have no target or exceed ``max_redirects``: that outcome is a separate row with no ``requested_url``.

    Each connection waits out every ``Retry-After`` in full, even after its last request, so a later pass cannot start
    too early. With ``share_pauses``, the other connections detect the backoff within 0.25 seconds and also wait. They
    coordinate through the shared directory, which must then be accessible to PyArrow.

    The input columns listed in ``passed_on`` are forwarded to ``get`` as keyword arguments on every hop.
    """

    requests_per_second: float = 10
    connections: int = 8
    timeout: float = 30
    max_redirects: int = 30
    get: Callable[..., Response] = http_get
    sleep: Callable[[float], None] = time.sleep
    share_pauses: bool = True
    passed_on: tuple[str, ...] = ()

    def __call__(self, requests: DataFrame) -> DataFrame:
        spark, backoff_uri = requests.sparkSession, None
        if self.share_pauses and self.connections > 1:
            backoff_uri = HadoopFolder(
                spark, get_shared_dir(spark)
            ).create_temporary_child("reelyard-pauses")
        partitioned = requests.select("url", "attempt", *self.passed_on).repartition(
            self.connections, "url"
        )
        schema = from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True)
        return partitioned.mapInArrow(partial(self._answer_all, backoff_uri), schema)

    def _answer_all(
        self, backoff_uri: str | None, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        limiter = _RateLimiter(
            self.connections / self.requests_per_second,
            self.sleep,
            _SharedBackoff(backoff_uri) if backoff_uri else None,
        )
        rows = (
            request
            | row
            | {"hop": hop, "fetched_at": datetime.now(UTC).replace(tzinfo=None)}
            for batch in batches
            for request in batch.to_pylist()
            for hop, row in enumerate(self._follow(request, limiter))
        )
        for chunk in batched(rows, _RESPONSES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk), _RESPONSE_SCHEMA)
        limiter.wait()

    def _follow(self, request: dict, limiter: _RateLimiter) -> Iterator[dict]:
        visited = [request["url"]]
        request_kwargs = {name: request[name] for name in self.passed_on}
        while (response := self._request(visited[-1], request_kwargs, limiter)).get(
            "status"
        ) in range(300, 400):
            yield response | {"is_outcome": False}
            try:
                visited.append(self._next_address(visited, response["location"]))
            except ValueError as error:
                response = {"error": str(error)}
                break
        yield response | {"is_outcome": True}

    def _request(self, url: str, request_kwargs: dict, limiter: _RateLimiter) -> dict:
        limiter.wait()
        try:
            status, html, location, retry_after = self.get(
                url, self.timeout, **request_kwargs
            )
        except (OSError, http.client.HTTPException, ValueError, LookupError) as error:
            return {"requested_url": url, "error": ascii(error)}
        limiter.hold(retry_after)
        return {
            "requested_url": url,
            "status": status,
            "location": location,
            "retry_after": retry_after,
            "html": html,
        }

    def _next_address(self, visited: list[str], location: str | None) -> str:
        if not location:
            raise ValueError("The redirect names no target")
        target = resolve_redirect(visited[-1], location)
        domain = (urlsplit(visited[0]).hostname or "").removeprefix("www.")
        target_parts = urlsplit(target)
        if target_parts.scheme not in (
            "http",
            "https",
        ) or not f".{target_parts.hostname}".endswith(f".{domain}"):
            raise ValueError("The redirect leaves the site")
        if target in visited:
            raise ValueError("The redirects form a loop")
        if len(visited) > self.max_redirects:
            raise ValueError(f"There are more than {self.max_redirects} redirects")
        return target
