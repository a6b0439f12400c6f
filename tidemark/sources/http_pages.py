"""Fetch pages of profiles from an HTTP API in parallel and land them raw.

``ApiPagesDataSource`` is a Python data source: each input partition fetches
a slice of the page URLs on an executor, retrying throttled (429) and server
errors (5xx) with back-off. A page that still fails is landed with its status
and a null body (``on_error="land"``, the default) or fails the read
(``on_error="fail"``). Rows have the landed-page shape, so the ingest reads
them like any landed table.

Options: ``urls`` (JSON list) or ``url_template`` with ``{page}`` plus
``pages``; ``run_id``; ``first_page_id``; ``retries`` (default 3);
``backoff_s`` (default 1.0); ``timeout_s`` (default 30); ``partitions``
(number of parallel fetch tasks, default one per 16 pages).
"""

from __future__ import annotations

import datetime as dt
import http.client
import json
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tidemark.functions.shipping import ship_by_value

SOURCE_NAME = "profile_api_pages"
SCHEMA = "page_id bigint, run_id bigint, requested_at timestamp, url string, http_status int, body string"
#: Lands as the status of a page whose server refused the connection, broke it off or did not answer in time.
NO_ANSWER = 0
RETRYABLE = {NO_ANSWER, 429, 500, 502, 503, 504}


class PageSlice(InputPartition):
    """A slice of (page_id, url) pairs fetched by one task."""

    def __init__(self, pages: list[tuple[int, str]]) -> None:
        self.pages = pages


def fetch_once(url: str, timeout_s: float) -> tuple[int, str | None]:
    """(status, body) of one GET; local file URLs count as 200, a missing file as 404."""
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            status = resp.getcode() or 200
            return status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body
    except urllib.error.URLError as err:
        if isinstance(err.reason, FileNotFoundError) or "No such file" in str(err.reason):
            return 404, None
        return NO_ANSWER, None
    except (OSError, http.client.HTTPException):
        return NO_ANSWER, None


def fetch_with_retries(url: str, retries: int, backoff_s: float, timeout_s: float) -> tuple[int, str | None]:
    """Fetch, retrying retryable statuses up to ``retries`` times with exponential back-off."""
    status, body = fetch_once(url, timeout_s)
    attempt = 0
    while status in RETRYABLE and attempt < retries:
        time.sleep(backoff_s * (2 ** attempt))
        attempt += 1
        status, body = fetch_once(url, timeout_s)
    return status, body


class ApiPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.options = options

    def _pages(self) -> list[tuple[int, str]]:
        o = self.options
        first = int(o.get("first_page_id", "1"))
        if "urls" in o:
            urls = json.loads(o["urls"])
        else:
            urls = [o["url_template"].format(page=p) for p in range(1, int(o["pages"]) + 1)]
        return [(first + i, u) for i, u in enumerate(urls)]

    def partitions(self) -> list[InputPartition]:
        pages = self._pages()
        n = int(self.options.get("partitions", "0")) or max(1, (len(pages) + 15) // 16)
        return [PageSlice(pages[i::n]) for i in range(n) if pages[i::n]]

    def read(self, partition: PageSlice) -> Iterator[tuple]:
        o = self.options
        run_id = int(o.get("run_id", "0"))
        retries = int(o.get("retries", "3"))
        backoff = float(o.get("backoff_s", "1.0"))
        timeout = float(o.get("timeout_s", "30"))
        fail = o.get("on_error", "land") == "fail"
        for page_id, url in partition.pages:
            requested_at = dt.datetime.now(dt.timezone.utc)
            status, body = fetch_with_retries(url, retries, backoff, timeout)
            if status != 200 and fail:
                raise RuntimeError(f"page {page_id} failed with HTTP {status}: {url}")
            yield page_id, run_id, requested_at, url, status, body


class ApiPagesDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return ApiPagesReader(self.options)


def fetch_pages(spark: SparkSession, urls: list[str], run_id: int, *, first_page_id: int = 1,
                retries: int = 3, backoff_s: float = 1.0, partitions: int = 0, on_error: str = "land") -> DataFrame:
    """Fetch ``urls`` in parallel as landed page rows."""
    ship_by_value(sys.modules[__name__])
    spark.dataSource.register(ApiPagesDataSource)
    return (
        spark.read.format(SOURCE_NAME)
        .option("urls", json.dumps(urls)).option("run_id", str(run_id)).option("first_page_id", str(first_page_id))
        .option("retries", str(retries)).option("backoff_s", str(backoff_s)).option("partitions", str(partitions))
        .option("on_error", on_error)
        .load()
    )
