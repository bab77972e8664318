"""Landing, quarantine, reply blocks, compaction and estimates against
brute-force Python readings of the same tables."""

from __future__ import annotations

import json
import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxstar import jobs

SCALES = ["sf0.01", "odd"]


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array" if isinstance(v, list) else "other"


def walk(doc, steps):
    """Brute-force path walk: (value, reason)."""
    cur = doc
    for s in steps:
        if isinstance(cur, list) and not cur:
            return None, "empty_array"
        if isinstance(s, str) and isinstance(cur, dict) and s in cur:
            cur = cur[s]
        elif isinstance(s, int) and not isinstance(s, bool) and isinstance(cur, list) and -len(cur) <= s < len(cur):
            cur = cur[s]
        else:
            return None, "path_not_found"
    if isinstance(cur, list) and not cur:
        return None, "empty_array"
    return cur, None


def expected_outcomes(scale):
    resp = pd.read_parquet(f"{data_dir(scale)}/api_responses.parquet")
    cfg = pd.read_parquet(f"{data_dir(scale)}/fetch_configs.parquet").set_index("config_id")
    reasons, rows = {}, Counter()
    for r in resp.itertuples(index=False):
        if pd.isna(r.http_status):
            reasons[r.response_id] = "transport_error"
            continue
        if r.http_status != 200:
            reasons[r.response_id] = "http_error"
            continue
        try:
            doc = json.loads(r.body)
        except (TypeError, ValueError):
            reasons[r.response_id] = "invalid_json"
            continue
        if r.config_id not in cfg.index or cfg.loc[r.config_id, "record_path"] is None:
            reasons[r.response_id] = "no_record_path"
            continue
        value, why = walk(doc, json.loads(cfg.loc[r.config_id, "record_path"]))
        if why:
            reasons[r.response_id] = why
            continue
        if not isinstance(value, list) or not all(
                isinstance(e, dict) and _kind(e.get("time_epoch")) == "integer" for e in value):
            reasons[r.response_id] = "not_hour_records"
            continue
        for e in value:
            t = e.get("temp_c")
            rows[(r.location, e["time_epoch"], t if _kind(t) in ("integer", "number") else None)] += 1
    return reasons, rows


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_matches_brute_force(spark, scale):
    reasons, _ = expected_outcomes(scale)
    got = {r.response_id: r.reason for r in jobs.quarantine_rejected_responses(spark, data_dir(scale)).collect()}
    assert got == reasons


@pytest.mark.parametrize("scale", SCALES)
def test_ingest_matches_brute_force(spark, scale):
    _, rows = expected_outcomes(scale)
    landed = jobs.ingest_raw_hourly(spark, data_dir(scale))
    got = Counter((r.location, r.time_epoch, r.temp_c) for r in landed.collect())
    assert got == rows
    assert landed.select("sys_col_row_guid").distinct().count() == landed.count()


def test_stream_landing_equals_batch(spark):
    tables = data_dir("sf0.01")
    key = ["location", "time_epoch", "temp_c", "sys_col_batch_guid"]
    batch = Counter(tuple(r) for r in jobs.ingest_raw_hourly(spark, tables).select(*key).collect())
    stream = Counter(tuple(r) for r in jobs.ingest_raw_hourly_stream(spark, tables).select(*key).collect())
    assert batch == stream


def _docs(scale):
    resp = pd.read_parquet(f"{data_dir(scale)}/api_responses.parquet")
    for r in resp.itertuples(index=False):
        if r.http_status == 200 and r.body is not None:
            try:
                yield r, json.loads(r.body)
            except ValueError:
                continue


def _num(v):
    return float(v) if _kind(v) in ("integer", "number") else None


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_day_records(spark, scale):
    want = {}
    for r, doc in _docs(scale):
        days = doc.get("forecast", {}).get("forecastday") if isinstance(doc.get("forecast"), dict) else None
        if not isinstance(days, list):
            continue
        for i, d in enumerate(days):
            day = d.get("day") if isinstance(d, dict) else None
            astro = d.get("astro") if isinstance(d, dict) else None
            want[(r.response_id, i)] = (
                _num(day.get("maxtemp_c")) if isinstance(day, dict) else None,
                astro.get("sunrise") if isinstance(astro, dict) and _kind(astro.get("sunrise")) == "string" else None,
            )
    got = {(r.response_id, r.day_index): (r.maxtemp_c, r.sunrise)
           for r in jobs.forecast_day_records(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_current_and_locations(spark, scale):
    cur, loc = {}, {}
    for r, doc in _docs(scale):
        if isinstance(doc, dict) and isinstance(doc.get("current"), dict):
            c = doc["current"]
            cur[r.response_id] = (_num(c.get("temp_c")), c.get("wind_dir") if _kind(c.get("wind_dir")) == "string" else None)
        if isinstance(doc, dict) and isinstance(doc.get("location"), dict):
            lo = doc["location"]
            loc[r.response_id] = (lo.get("name") if _kind(lo.get("name")) == "string" else None, _num(lo.get("lat")))
    got_cur = {r.response_id: (r.temp_c, r.wind_dir) for r in jobs.current_conditions(spark, data_dir(scale)).collect()}
    got_loc = {r.response_id: (r.name, r.lat) for r in jobs.response_locations(spark, data_dir(scale)).collect()}
    assert got_cur == cur
    assert got_loc == loc


def test_compaction_keeps_every_row(spark):
    tables = data_dir("odd")
    from wxstar.sources.raw_zone import raw_hourly

    before = raw_hourly(spark, tables)
    after = jobs.compact_raw_zone(spark, tables)
    assert after.columns == before.columns
    assert after.count() == before.count()
    assert after.exceptAll(before).count() == 0 and before.exceptAll(after).count() == 0


def test_estimates_stay_in_bounds(spark):
    tables = data_dir("sf0.01")
    raw = pd.read_parquet(f"{tables}/raw_hourly.parquet")
    exact = raw.groupby("location")["time_epoch"].nunique().to_dict()
    for r in jobs.approx_fact_keys_per_location(spark, tables).collect():
        assert abs(r.approx_hours - exact[r.location]) <= 0.05 * exact[r.location]
        assert r.row_count == int((raw["location"] == r.location).sum())
    fact = jobs.fact_weather(spark, tables).select("location_id", "hour", "temp_c").toPandas()
    dims = jobs.dim_location(spark, tables).toPandas().rename(columns={"id": "location_id"})
    joined = fact.merge(dims, on="location_id")
    for r in jobs.approx_hourly_temp_median(spark, tables).collect():
        vals = sorted(joined[(joined.location == r.location) & (joined.hour == r.hour)]["temp_c"].dropna())
        assert r.n == len(vals)
        if not vals:
            assert r.temp_median is None
            continue
        target = math.ceil(len(vals) / 2)
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.temp_median]
        assert ranks and min(abs(k - target) for k in ranks) <= int(0.01 * len(vals))


def test_stream_lands_a_table_of_several_files_like_one(spark, tmp_path):
    source = data_dir("sf0.001")
    spark.read.parquet(f"{source}/api_responses.parquet").repartition(3).write.parquet(f"{tmp_path}/api_responses.parquet")
    spark.read.parquet(f"{source}/fetch_configs.parquet").coalesce(1).write.parquet(f"{tmp_path}/fetch_configs.parquet")
    columns = ["location", "time_epoch", "temp_c"]
    streamed = jobs.ingest_raw_hourly_stream(spark, str(tmp_path)).select(*columns)
    assert streamed.count() > 0
    assert streamed.exceptAll(jobs.ingest_raw_hourly(spark, source).select(*columns)).isEmpty()
    assert jobs.ingest_raw_hourly(spark, source).select(*columns).exceptAll(streamed).isEmpty()


def test_corrected_configs_land_the_replies_again(spark, tmp_path):
    source = data_dir("sf0.001")
    configs = spark.read.parquet(f"{source}/fetch_configs.parquet")
    spark.read.parquet(f"{source}/api_responses.parquet").coalesce(1).write.parquet(f"{tmp_path}/api_responses.parquet")
    without_path = configs.withColumn("record_path", F.lit(None).cast(configs.schema["record_path"].dataType))
    without_path.coalesce(1).write.parquet(f"{tmp_path}/fetch_configs.parquet")
    land = [jobs.ingest_raw_hourly, jobs.ingest_raw_hourly_stream]
    assert [job(spark, str(tmp_path)).count() for job in land] == [0, 0]
    configs.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/fetch_configs.parquet")
    rows = jobs.ingest_raw_hourly(spark, source).count()
    assert rows > 0 and [job(spark, str(tmp_path)).count() for job in land] == [rows, rows]


def _breaks_off(doc, steps):
    """Brute-force reading of where a strict run ends."""
    for step in steps:
        if isinstance(doc, dict):
            if not isinstance(step, str) or step not in doc:
                return False
            doc = doc[step]
        elif isinstance(doc, list):
            if not isinstance(step, int) or not -len(doc) <= step < len(doc):
                return True
            doc = doc[step]
        else:
            return doc is not None
    return doc is not None and not isinstance(doc, (dict, list))


@pytest.mark.parametrize("scale", SCALES)
def test_strict_runs_match_brute_force(spark, scale):
    tables = data_dir(scale)
    replies = pd.read_parquet(f"{tables}/api_responses.parquet").sort_values(["requested_at", "response_id"])
    paths = pd.read_parquet(f"{tables}/fetch_configs.parquet").set_index("config_id")["record_path"].to_dict()
    reasons, _ = expected_outcomes(scale)
    ended, want = set(), Counter()
    for r in replies.itertuples(index=False):
        reason = reasons.get(r.response_id)
        if r.batch_guid in ended:
            outcome = "not_reached"
        elif reason is None:
            outcome = "landed"
        elif reason in ("transport_error", "http_error", "invalid_json", "no_record_path") or _breaks_off(
                json.loads(r.body), json.loads(paths[r.config_id])):
            outcome = "failed"
            ended.add(r.batch_guid)
        else:
            outcome = "empty"
        want[r.response_id, r.batch_guid, outcome, outcome == "landed"] += 1
    report = jobs.strict_ingestion_runs(spark, tables)
    assert Counter((r.response_id, r.batch_guid, r.outcome, r.landed_rows > 0) for r in report.collect()) == want
    again = jobs.strict_ingestion_runs(spark, tables)
    assert sorted(again.collect(), key=str) == sorted(report.collect(), key=str)


@pytest.mark.parametrize("scale", SCALES)
def test_replies_to_warehouse_match_brute_force(spark, scale):
    tables = data_dir(scale)
    replies = pd.read_parquet(f"{tables}/api_responses.parquet")
    paths = pd.read_parquet(f"{tables}/fetch_configs.parquet").set_index("config_id")["record_path"].to_dict()
    reasons, _ = expected_outcomes(scale)
    best = {}
    for r in replies.itertuples(index=False):
        if r.response_id in reasons:
            continue
        value, _ = walk(json.loads(r.body), json.loads(paths[r.config_id]))
        for i, e in enumerate(value):
            rank = (-r.requested_at.toordinal(), r.requested_at, r.response_id, i)
            key = (e["time_epoch"], r.location)
            if key not in best or rank > best[key][0]:
                best[key] = (rank, e)
    groups = {}
    for (_, location), (_, e) in best.items():
        stamp = pd.to_datetime(e.get("time"), format="%Y-%m-%d %H:%M", errors="coerce")
        place = None if location is None else location.strip().lower()
        groups.setdefault((None if pd.isna(stamp) else stamp.hour, place), []).append(e)

    def mean(rows, name, kinds):
        values = [e[name] for e in rows if _kind(e.get(name)) in kinds]
        return pytest.approx(sum(values) / len(values)) if values else None

    want = {k: (len(v), mean(v, "temp_c", ("integer", "number")), mean(v, "humidity", ("integer",))) for k, v in groups.items()}
    rows = jobs.responses_to_warehouse(spark, tables).collect()
    assert len(rows) == len(want)
    assert {(r.hour, r.location): (r.facts, r.temp_c, r.humidity) for r in rows} == want
    assert sorted(jobs.responses_to_warehouse(spark, tables).collect(), key=str) == sorted(rows, key=str)
