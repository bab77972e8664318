"""API-reply jobs against brute-force Python readings of the same bodies."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from tests.conftest import data_dir
from wxstar import jobs
from wxstar.schemas import HOUR_FIELDS

SCALES = ["sf0.01", "odd"]


def _docs(scale):
    df = pd.read_parquet(f"{data_dir(scale)}/api_responses.parquet")
    out = []
    for r in df.itertuples(index=False):
        if r.http_status != 200 or r.body is None:
            continue
        try:
            doc = json.loads(r.body)
        except ValueError:
            continue
        out.append((r, doc))
    return out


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
    if isinstance(v, dict):
        return "object"
    if isinstance(v, list):
        return "array"
    return "other"


def _hours(doc):
    fc = doc.get("forecast") if isinstance(doc, dict) else None
    days = fc.get("forecastday") if isinstance(fc, dict) else None
    if not isinstance(days, list):
        return
    for di, d in enumerate(days):
        hs = d.get("hour") if isinstance(d, dict) else None
        if isinstance(hs, list):
            for h in hs:
                yield di, h


DECLARED = {}
for name, t in HOUR_FIELDS:
    DECLARED[name] = {"LongType": "integer", "DoubleType": "number", "StringType": "string"}.get(
        type(t).__name__, "object")
COND = {"text": "string", "icon": "string", "code": "integer"}


def _fits(kind, want):
    return kind == "null" or kind == want or (want == "number" and kind == "integer")


@pytest.mark.parametrize("scale", SCALES)
def test_hour_field_drift(spark, scale):
    want = Counter()
    for r, doc in _docs(scale):
        for _, h in _hours(doc):
            if not isinstance(h, dict):
                continue
            for name, kind in DECLARED.items():
                if name not in h:
                    want[(r.response_id, name, "missing")] += 1
                elif not _fits(_kind(h[name]), kind):
                    want[(r.response_id, name, "wrong_type")] += 1
            for k in h:
                if k not in DECLARED:
                    want[(r.response_id, k, "unknown")] += 1
            c = h.get("condition")
            if isinstance(c, dict):
                for name, kind in COND.items():
                    if name not in c:
                        want[(r.response_id, "condition." + name, "missing")] += 1
                    elif not _fits(_kind(c[name]), kind):
                        want[(r.response_id, "condition." + name, "wrong_type")] += 1
                for k in c:
                    if k not in COND:
                        want[(r.response_id, "condition." + k, "unknown")] += 1
    got = {(r.response_id, r.field, r.issue): r.elements
           for r in jobs.hour_field_drift(spark, data_dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_records_at_path_default(spark, scale):
    want = {}
    for r, doc in _docs(scale):
        try:
            hours = doc["forecast"]["forecastday"][0]["hour"]
        except (KeyError, IndexError, TypeError):
            continue
        if isinstance(hours, list):
            for i, h in enumerate(hours):
                want[(r.response_id, i)] = h
        elif isinstance(hours, dict) or not isinstance(hours, list):
            want[(r.response_id, 0)] = hours
    got = {(r.response_id, r.record_index): json.loads(r.record)
           for r in jobs.records_at_path(spark, data_dir(scale)).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert _same(got[k], want[k]), k


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(a, b)
    if isinstance(a, dict):
        return isinstance(b, dict) and a.keys() == b.keys() and all(_same(a[k], b[k]) for k in a)
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("scale", SCALES)
def test_infer_hour_schema(spark, scale):
    kinds = defaultdict(set)
    present = Counter()
    for _, doc in _docs(scale):
        for _, h in _hours(doc):
            if not isinstance(h, dict):
                continue
            for k, v in h.items():
                present[k] += 1
                if v is not None:
                    kinds[k].add(_kind(v))
                if isinstance(v, dict):
                    for s, sv in v.items():
                        present[f"{k}.{s}"] += 1
                        if sv is not None:
                            kinds[f"{k}.{s}"].add(_kind(sv))
    want = {}
    for f, n in present.items():
        ks = kinds[f]
        if not ks:
            t = "null"
        elif ks == {"integer"}:
            t = "bigint"
        elif ks <= {"integer", "number"}:
            t = "double"
        elif len(ks) == 1:
            t = {"string": "string", "boolean": "boolean", "object": "struct", "array": "array"}[next(iter(ks))]
        else:
            t = "string"
        want[f] = (t, n)
    got = {r.field: (r.type, r.present) for r in jobs.infer_hour_schema(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_hours_all_days(spark, scale):
    want = Counter()
    for r, doc in _docs(scale):
        for di, h in _hours(doc):
            if isinstance(h, dict) and _kind(h.get("time_epoch")) == "integer":
                t = h.get("temp_c")
                want[(r.response_id, di, h["time_epoch"],
                      t if _kind(t) in ("integer", "number") else None)] += 1
    got = Counter((r.response_id, r.day_index, r.time_epoch, r.temp_c)
                  for r in jobs.forecast_hours_all_days(spark, data_dir(scale)).collect())
    assert got == want


def test_quarantine_reasons(spark):
    rows = jobs.quarantine_rejected_responses(spark, data_dir("odd")).collect()
    reasons = {r.reason for r in rows}
    assert reasons <= {"transport_error", "http_error", "invalid_json", "no_record_path", "empty_array",
                       "path_not_found", "not_hour_records"}
    statuses = {r.response_id: r.http_status for r in rows}
    for r in rows:
        if r.reason == "transport_error":
            assert statuses[r.response_id] is None
