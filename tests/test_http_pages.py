"""Retry behaviour of the page fetcher, with simulated responses (made up for the test, no network)."""

import urllib.error

from tidemark.sources import http_pages


def test_retries_throttling_and_server_errors_then_lands_the_page(monkeypatch):
    answers = iter([(429, None), (503, None), (200, '{"results": []}')])
    monkeypatch.setattr(http_pages, "fetch_once", lambda url, timeout_s: next(answers))
    monkeypatch.setattr(http_pages.time, "sleep", lambda s: None)
    assert http_pages.fetch_with_retries("http://api/?page=1", retries=3, backoff_s=0.1, timeout_s=1) == (
        200, '{"results": []}')


def test_gives_up_after_the_retry_budget_and_keeps_client_errors(monkeypatch):
    calls = []

    def always_failing(url, timeout_s):
        calls.append(url)
        return 500, None

    monkeypatch.setattr(http_pages, "fetch_once", always_failing)
    monkeypatch.setattr(http_pages.time, "sleep", lambda s: None)
    assert http_pages.fetch_with_retries("u", retries=2, backoff_s=0.1, timeout_s=1) == (500, None)
    assert len(calls) == 3
    monkeypatch.setattr(http_pages, "fetch_once", lambda url, timeout_s: (404, None))
    assert http_pages.fetch_with_retries("u", retries=5, backoff_s=0.1, timeout_s=1) == (404, None)


def test_pages_are_spread_over_partitions():
    reader = http_pages.ApiPagesReader({"url_template": "http://api/?page={page}", "pages": "40", "partitions": "3"})
    parts = reader.partitions()
    assert len(parts) == 3
    assert sorted(p for part in parts for p, _ in part.pages) == list(range(1, 41))


def test_refused_connections_and_timeouts_are_retried_and_land(monkeypatch):
    answers = [ConnectionRefusedError(), TimeoutError(), urllib.error.URLError(ConnectionResetError())]
    calls = []

    def fail(url, timeout):
        calls.append(url)
        raise answers[len(calls) % 3]

    monkeypatch.setattr(http_pages.urllib.request, "urlopen", fail)
    assert http_pages.fetch_with_retries("http://example.invalid", retries=2, backoff_s=0, timeout_s=1) == (http_pages.NO_ANSWER, None)
    assert len(calls) == 3
