"""Fetching through transports, without any network."""

from __future__ import annotations

import http.client
import urllib.error
import urllib.parse
import urllib.request

import pytest
from wxstar.sources.http import HttpsTransport, fetch


def test_https_transport_keeps_the_key_out_of_errors():
    # made-up key for the test
    key = "made-up-key-123"
    status, body, error = HttpsTransport(key).get("not a url at all")
    assert status is None and body is None
    assert error and key not in error


def test_transport_failures_are_rows_without_the_key(monkeypatch):
    # made-up key whose characters change when it is encoded
    key = "ab+c/d="
    for failure in (urllib.error.URLError(f"no route to ?key={urllib.parse.quote_plus(key)}"), http.client.IncompleteRead(b"{"), TimeoutError()):

        def fail(url, timeout, failure=failure):
            raise failure

        monkeypatch.setattr(urllib.request, "urlopen", fail)
        status, body, error = HttpsTransport(key).get("https://weather.invalid/v1?q=Oslo")
        assert (status, body, error) == (None, None, type(failure).__name__)


class Echo:
    """A transport that answers with the URL that it was given."""

    def get(self, url):
        return 200, url, None


def test_requests_are_sent_from_the_tasks(spark):
    requests = spark.createDataFrame([(i, "Oslo", "forecast", f"https://weather.invalid/{i}") for i in range(9)],
                                     "config_id bigint, location string, request_type string, url string")
    replies = fetch(requests, Echo(), partitions=3).collect()
    assert sorted(r.config_id for r in replies) == list(range(9))
    assert all((r.http_status, r.body, r.error_text) == (200, r.url, None) and r.requested_at for r in replies)
