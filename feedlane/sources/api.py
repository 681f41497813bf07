"""The recent-changes API as a Spark data source, batch and streaming.

Requests are spread over input partitions, so executors fetch in parallel
and the rows land with the saved-responses schema (``request_id, fetched_at,
query_string, http_status, body``).  Downstream jobs treat them exactly like
saved responses.  Register once per session::

    spark.dataSource.register(RecentChangesSource)
    spark.read.format("recentchanges").option("requests", "100").load()

Options:
  url          API endpoint.
  rclimit      records asked per request.
  requests     number of requests of a batch read.
  pages        JSON list of extra parameters, one object per request (for
               example time ranges); overrides ``requests``.  A request with an
               ``rcend`` is followed page by page until its range is complete.
  partitions   input partitions (parallel fetches) of a batch read.
  max_requests end of a bounded stream.
  start_epoch, poll_seconds
               for an open-ended stream: one time range of poll_seconds (whole
               seconds) after another since start_epoch (seconds since 1970),
               each read in full once it has passed.  A range that still fails
               after all attempts comes as a row without a good body;
               ``feedlane.streaming.mirror`` asks for it again later.
  timeout      seconds per request; retries: attempts after a failure.
  longest_wait most seconds to wait before an attempt, also when the server asks
               for more with ``Retry-After`` (default 300).
  fetcher      ``module:function`` taking (url, params, timeout) and returning
               (status, body) or (status, body, Retry-After); the default uses urllib.  The module must be
               importable on executors.
"""

from __future__ import annotations

import importlib
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

DEFAULT_URL = "https://en.wikipedia.org/w/api.php"
# Request parameters of the recent-changes listing: the properties asked for.
BASE_PARAMS = {
    "format": "json",
    "rcprop": "title|ids|sizes|flags|user|timestamp|loginfo",
    "list": "recentchanges",
    "action": "query",
}
SCHEMA = "request_id bigint, fetched_at timestamp, query_string string, http_status int, body string"


def http_fetch(url: str, params: dict, timeout: float) -> tuple:
    """GET one request; status, body and Retry-After, or Nones when it timed out or failed."""
    query = urllib.parse.urlencode(params)
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace"), resp.headers.get("Retry-After")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace"), err.headers.get("Retry-After")
    except (urllib.error.URLError, TimeoutError, OSError):
        return None, None, None


def wait_seconds(retry_after: str | None, attempt: int) -> float:
    """How long the server asks to wait, in seconds or until a date; else twice as long after each attempt."""
    try:
        return max(0.0, float(retry_after))
    except (TypeError, ValueError):
        pass
    try:
        return max(0.0, parsedate_to_datetime(retry_after).timestamp() - time.time())
    except (TypeError, ValueError):
        return min(2 ** attempt, 30)


def _fetcher(spec: str | None):
    if not spec:
        return http_fetch
    module, _, name = spec.partition(":")
    return getattr(importlib.import_module(module), name)


class RequestRange(InputPartition):
    """A run of request numbers fetched by one task."""
    def __init__(self, start: int, end: int):
        self.start, self.end = start, end


def row_id(request: int, page: int) -> int:
    """A number of its own for every page of every request."""
    return (request + page) * (request + page + 1) // 2 + page


def next_page(body: str | None) -> dict | None:
    """The parameters that ask for the next older page, if the response names any."""
    try:
        found = json.loads(body or "")
    except ValueError:
        return None
    more = found.get("continue") if isinstance(found, dict) else None
    return more if isinstance(more, dict) and more.get("rccontinue") else None


def utc_text(epoch: int) -> str:
    """Seconds since 1970 as the API writes times."""
    return datetime.fromtimestamp(epoch, timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")


class _Fetching:
    def __init__(self, options: dict):
        self.url = options.get("url", DEFAULT_URL)
        self.rclimit = options.get("rclimit", "500")
        self.timeout = float(options.get("timeout", "30"))
        self.retries = int(options.get("retries", "2"))
        self.longest_wait = float(options.get("longest_wait", "300"))
        self.fetcher_spec = options.get("fetcher")
        pages = options.get("pages")
        self.pages = json.loads(pages) if pages else None
        self.start_epoch = int(options["start_epoch"]) if "start_epoch" in options else None
        self.poll_seconds = int(options.get("poll_seconds", "10"))

    def params(self, request_id: int) -> dict:
        p = dict(BASE_PARAMS, rclimit=self.rclimit)
        if self.pages is not None:
            p.update(self.pages[request_id])
        elif self.start_epoch is not None:  # newest first; both ends belong to the range
            start = self.start_epoch + request_id * self.poll_seconds
            p.update(rcstart=utc_text(start + self.poll_seconds - 1), rcend=utc_text(start))
        return p

    def fetch(self, params: dict) -> tuple[int | None, str | None]:
        """Status and body of one request, tried again after a failure."""
        fetch = _fetcher(self.fetcher_spec)
        for attempt in range(self.retries + 1):
            status, body, *more = fetch(self.url, params, self.timeout)
            if status is not None and status < 500 and status != 429:
                break
            if attempt < self.retries:
                time.sleep(min(wait_seconds(more[0] if more else None, attempt), self.longest_wait))
        return status, body

    def fetch_range(self, start: int, end: int):
        """The rows of some requests; a request for a time range gives one for each page."""
        for request in range(start, end):
            params, page = self.params(request), 0
            while params:
                status, body = self.fetch(params)
                yield (row_id(request, page), datetime.now(timezone.utc), urllib.parse.urlencode(params), status, body)
                more = next_page(body) if "rcend" in params else None
                params, page = dict(params, **more) if more else None, page + 1


class _BatchReader(DataSourceReader, _Fetching):
    def __init__(self, options: dict):
        _Fetching.__init__(self, options)
        self.total = len(self.pages) if self.pages is not None else int(options.get("requests", "1"))
        self.parts = max(1, min(int(options.get("partitions", "8")), self.total))

    def partitions(self):
        step = -(-self.total // self.parts)
        return [RequestRange(s, min(s + step, self.total)) for s in range(0, self.total, step)]

    def read(self, partition: RequestRange):
        yield from self.fetch_range(partition.start, partition.end)


class _StreamReader(DataSourceStreamReader, _Fetching):
    """Offsets count requests; the checkpoint holds how many were made.

    The available end is ``max_requests`` (or the number of ``pages``) for a
    bounded stream, else the requests due since ``start_epoch`` at one per
    ``poll_seconds``.  A restart resumes after the last committed request.
    """

    def __init__(self, options: dict):
        _Fetching.__init__(self, options)
        limit = options.get("max_requests")
        self.max_requests = int(limit) if limit else (len(self.pages) if self.pages is not None else None)
        if self.max_requests is None and self.start_epoch is None:
            raise ValueError("a recent-changes stream needs max_requests, pages or start_epoch")

    def initialOffset(self):
        return {"request": 0}

    def latestOffset(self):
        due = self.max_requests
        if self.start_epoch is not None:
            clock = max(0, int((time.time() - self.start_epoch) // self.poll_seconds))
            due = clock if due is None else min(due, clock)
        return {"request": due}

    def partitions(self, start: dict, end: dict):
        return [RequestRange(i, i + 1) for i in range(start["request"], end["request"])]

    def read(self, partition: RequestRange):
        yield from self.fetch_range(partition.start, partition.end)

    def commit(self, end: dict):
        pass


class RecentChangesSource(DataSource):
    """Spark data source ``recentchanges`` for the recent-changes API."""

    @classmethod
    def name(cls):
        return "recentchanges"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _BatchReader(self.options)

    def streamReader(self, schema):
        return _StreamReader(self.options)
