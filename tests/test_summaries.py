"""Summaries and audits against SQL and plain Python readings of the tables."""

from __future__ import annotations

import math
from collections import defaultdict
from urllib.parse import unquote_plus

import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wxstar import jobs
from wxstar.plans import audits, summaries_sql

SQL_CASES = [
    (jobs.landing_unit_overlap, summaries_sql.LANDING_UNIT_OVERLAP_SQL),
    (jobs.location_daily_summary, summaries_sql.LOCATION_DAILY_SUMMARY_SQL),
    (jobs.rain_spells, summaries_sql.RAIN_SPELLS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,query", SQL_CASES, ids=[job.__name__ for job, _ in SQL_CASES])
def test_job_matches_expected_sql(spark, scale, job, query):
    assert_same_rows(job(spark, data_dir(scale)), data_dir(scale), query)


def expected_issues(attempts, responses):
    asked = {r.response_id: r for r in responses.itertuples(index=False)}
    good = defaultdict(lambda: math.inf)
    for a in attempts.itertuples(index=False):
        if a.http_status == 200:
            good[a.response_id] = min(good[a.response_id], a.attempt_no)
    for a in attempts.itertuples(index=False):
        address, _, query = a.url.partition("?")
        params = [(n, v) for n, _, v in (p.partition("=") for p in query.split("&"))]
        places = [unquote_plus(v) for n, v in params if n == "q"]
        response = asked.get(a.response_id)
        if any(n.lower() == "key" for n, _ in params):
            yield a.attempt_id, a.response_id, "key_logged"
        if not a.url.lower().startswith("https://"):
            yield a.attempt_id, a.response_id, "not_https"
        if response and places != [response.location]:
            yield a.attempt_id, a.response_id, "wrong_location"
        if response and not address.endswith(f"/{response.request_type}.json"):
            yield a.attempt_id, a.response_id, "wrong_type"
        if good[a.response_id] < a.attempt_no:
            yield a.attempt_id, a.response_id, "sent_after_success"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sent_requests(spark, scale):
    attempts, responses = (pd.read_parquet(f"{data_dir(scale)}/{t}.parquet") for t in ("fetch_attempts", "api_responses"))
    got = sorted(tuple(r) for r in jobs.sent_request_audit(spark, data_dir(scale)).collect())
    assert got == sorted(expected_issues(attempts, responses)) and got


def test_odd_urls(spark):
    # made-up requests and a made-up key
    urls = ["HTTPS://a/forecast.json?q=50%+x&KEY=abc", "https://a/forecast.json", "https://a/forecast.json?q=50%25%20x?&q=1", "https://a/forecast.json?days=1&q=50%25%20x"]
    attempts = pd.DataFrame({"attempt_id": range(4), "response_id": [1, 1, 1, 2], "attempt_no": [1, 2, 3, 1], "url": urls, "http_status": [503.0, 200.0, 200.0, 200.0]})
    responses = pd.DataFrame({"response_id": [1], "location": ["50% x"], "request_type": ["forecast"]})
    got = audits.sent_request_audit(spark.createDataFrame(attempts), spark.createDataFrame(responses))
    assert sorted(map(tuple, got.collect())) == sorted(expected_issues(attempts, responses))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_accuracy(spark, scale):
    raw = pd.read_parquet(f"{data_dir(scale)}/raw_hourly.parquet").drop_duplicates("sys_col_row_guid")
    observed = {}
    for r in sorted(jobs.current_conditions(spark, data_dir(scale)).collect(), key=lambda r: r.response_id):
        if r.last_updated_epoch is not None and r.temp_c is not None:
            observed[r.location.strip("  ").lower(), r.last_updated_epoch] = r.temp_c
    at_place = defaultdict(list)
    for (place, at), value in observed.items():
        at_place[place].append((at, value))
    pairs = defaultdict(list)
    for r in raw.itertuples(index=False):
        made = r.sys_col_ingestion_datetime.timestamp()
        if r.temp_c == r.temp_c and r.temp_c is not None and made <= r.time_epoch:
            for at, value in at_place[r.location.strip("  ").lower()]:
                if r.time_epoch <= at < r.time_epoch + 3600:
                    pairs[int((r.time_epoch - made) // 3600)].append((r.temp_c, value))
    got = {r.lead_hours: r for r in jobs.forecast_accuracy_by_lead(spark, data_dir(scale)).collect()}
    assert {k: r.pairs for k, r in got.items()} == {k: len(v) for k, v in pairs.items()}
    for lead, both in pairs.items():
        errors = [a - b for a, b in both]
        assert got[lead].mae_c == pytest.approx(sum(map(abs, errors)) / len(errors))
        assert got[lead].rmse_c == pytest.approx(math.sqrt(sum(e * e for e in errors) / len(errors)))
        assert got[lead].mean_observed_c == pytest.approx(sum(b for _, b in both) / len(both))
