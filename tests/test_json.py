"""JSON texts that are nearly valid, odd keys and whole numbers with a decimal
point. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt

from wxstar import jobs
from wxstar.plans import responses

TEXTS = ['{"a": 1}', ' [1, 2] ', '{"a": 1} trailing', '{"a": 1},{"b": 2}', "{}],[{}", "", " ", None, '{"a": 1, "a": 2}', "null", '{"a":', '{"a": 1},5', '1] "b"', '"a"', '1,"end"] x']


def reply(response_id, body):
    return response_id, 1, "Oslo", "forecast", "b", dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc), 200, body


REPLY = "response_id bigint, config_id bigint, location string, request_type string, batch_guid string, requested_at timestamp, http_status bigint, body string"


def test_any_key_can_be_a_step(spark):
    body = """{"it's": {"say \\\\"it's\\\\"": {"": [{"x": 1}]}}}""".replace("\\\\", "\\")
    replies = spark.createDataFrame([reply(1, body)], REPLY)
    found = responses.records_at_path(replies, ["it's", 'say "it\'s"', ""]).collect()
    assert [(r.record_index, r.record) for r in found] == [(0, '{"x":1}')]


def test_a_decimal_point_makes_a_fraction(spark):
    hours = '{"forecast": {"forecastday": [{"hour": [{"time_epoch": 1, "uv": 1.0, "cloud": 3, "big": 12345678901234567890}]}]}}'
    replies = spark.createDataFrame([reply(1, hours)], REPLY)
    kinds = {r.field: r.type for r in responses.infer_hour_schema(replies).collect()}
    assert kinds == {"time_epoch": "bigint", "uv": "double", "cloud": "bigint", "big": "bigint"}


def test_a_local_time_that_cannot_be_read_is_null(spark, tmp_path):
    hours = '{"hour": [{"time_epoch": 3600, "time": "soon", "temp_c": 1}, {"time_epoch": 7200, "time": "1970-01-01 02:00", "temp_c": 2}]}'
    spark.createDataFrame([reply(1, hours)], REPLY).write.parquet(f"{tmp_path}/api_responses.parquet")
    configs = spark.createDataFrame([(1, '["hour"]', "data/raw/")], "config_id bigint, record_path string, save_dir string")
    configs.write.parquet(f"{tmp_path}/fetch_configs.parquet")
    found = jobs.responses_to_warehouse(spark, str(tmp_path)).collect()
    assert sorted((r.hour, r.location, r.facts, r.temp_c) for r in found if r.hour is not None) == [(2, "oslo", 1, 2.0)]
    assert [(r.facts, r.temp_c) for r in found if r.hour is None] == [(1, 1.0)]
