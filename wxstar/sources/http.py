"""Fetching API replies for a table of requests.

``fetch`` runs on the executors with ``mapInPandas``: each task sends the
requests of its partition through a transport and returns one row per
request with the status, body and error. The number of partitions bounds
how many requests run at once against the API.

Transports are small picklable objects with ``get(url) -> (status, body,
error)``. ``HttpsTransport`` adds the API key to the query string only when
it sends, so the key never enters a table, a URL column or an error text.
``RecordedReplies`` answers from a table, for runs without network access.
"""

from __future__ import annotations

import datetime as dt
import http.client
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.session import ship_by_value

TIMEOUT_SECONDS = 10

FETCHED_SCHEMA = T.StructType([
    T.StructField("config_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("error_text", T.StringType()),
])


class HttpsTransport:
    """GET over HTTPS with a timeout; the key is appended at send time."""

    def __init__(self, api_key: str, timeout: float = TIMEOUT_SECONDS, key_param: str = "key"):
        self._key = api_key
        self.timeout = timeout
        self.key_param = key_param

    def __repr__(self) -> str:
        return f"HttpsTransport(timeout={self.timeout})"

    def get(self, url: str) -> tuple[int | None, str | None, str | None]:
        sep = "&" if "?" in url else "?"
        full = url + sep + urllib.parse.urlencode({self.key_param: self._key})
        # Errors are named by their type: their text can hold the URL, and so the key.
        try:
            try:
                with urllib.request.urlopen(full, timeout=self.timeout) as resp:
                    return resp.status, resp.read().decode("utf-8", "replace"), None
            except urllib.error.HTTPError as e:
                body = e.read().decode("utf-8", "replace") if e.fp else None
                return e.code, body, f"{e.code} {type(e).__name__}"
        except (OSError, http.client.HTTPException, ValueError) as e:
            return None, None, type(e).__name__


class RecordedReplies:
    """Answers from a table of recorded replies with ``url`` and ``body``. A
    request that has none there is a transport error."""

    def __init__(self, replies: DataFrame):
        self.replies = replies.select("url", "body")

    def answer(self, requests: DataFrame) -> DataFrame:
        """All replies at once, by a join."""
        found = F.col("body").isNotNull()
        return requests.join(self.replies, "url", "left").select(
            "config_id", "location", "request_type", "url", F.current_timestamp().alias("requested_at"),
            F.when(found, F.lit(200)).cast("bigint").alias("http_status"), "body",
            F.when(~found, "no recorded reply").alias("error_text"))


def fetch(requests: DataFrame, transport, partitions: int | None = None) -> DataFrame:
    """One reply row per request row (config_id, location, request_type, url).

    ``requested_at`` is read just before each call. Spark may run a task
    again after a failure, so the result should be written once and read
    back before anything parses it.
    """
    reqs = requests.select("config_id", "location", "request_type", "url")
    if isinstance(transport, RecordedReplies):
        return transport.answer(reqs)
    ship_by_value(sys.modules["wxstar"])
    ship_by_value(sys.modules[type(transport).__module__.split(".")[0]])
    if partitions:
        reqs = reqs.repartition(partitions, "config_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                at = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
                status, body, error = transport.get(row.url)
                out.append((row.config_id, row.location, row.request_type, row.url, at, status, body, error))
            frame = pd.DataFrame(out, columns=FETCHED_SCHEMA.fieldNames())
            frame["http_status"] = frame["http_status"].astype("Int64")
            yield frame

    return reqs.mapInPandas(run, FETCHED_SCHEMA)
