"""The warehouse models against their expected-result SQL, at sf0.01 and on the
odd tables (nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wxstar import jobs
from wxstar.plans import warehouse_sql as sql

CASES = [
    ("raw_to_bronze", jobs.raw_to_bronze, sql.RAW_TO_BRONZE_SQL),
    ("bronze", jobs.bronze, sql.BRONZE_SQL),
    ("dim_location", jobs.dim_location, sql.DIM_LOCATION_SQL),
    ("dim_wind_dir", jobs.dim_wind_dir, sql.DIM_WIND_DIR_SQL),
    ("dim_condition", jobs.dim_condition, sql.DIM_CONDITION_SQL),
    ("fact_weather", jobs.fact_weather, sql.FACT_WEATHER_SQL),
    ("location_hourly_averages", jobs.location_hourly_averages, sql.LOCATION_HOURLY_AVERAGES_SQL),
    ("location_monthly_averages", jobs.location_monthly_averages, sql.LOCATION_MONTHLY_AVERAGES_SQL),
    ("hourly_averages_incremental", jobs.hourly_averages_incremental, sql.LOCATION_HOURLY_AVERAGES_SQL),
    ("warehouse_build", jobs.warehouse_build, sql.WAREHOUSE_ROW_COUNTS_SQL),
    ("warehouse_full_refresh", jobs.warehouse_full_refresh, sql.WAREHOUSE_FULL_REFRESH_SQL),
    ("raw_to_bronze_full_refresh", jobs.raw_to_bronze_full_refresh, sql.RAW_TO_BRONZE_FULL_REFRESH_SQL),
    ("raw_to_bronze_revisions", jobs.raw_to_bronze_revisions, sql.RAW_TO_BRONZE_REVISIONS_SQL),
    ("raw_to_bronze_stream", jobs.raw_to_bronze_stream, sql.RAW_TO_BRONZE_SQL),
    ("fact_weather_stream", jobs.fact_weather_stream, sql.FACT_WEATHER_SQL),
    ("warehouse_stream_build", jobs.warehouse_stream_build, sql.WAREHOUSE_ROW_COUNTS_SQL),
    ("fact_weather_wide", jobs.fact_weather_wide, sql.FACT_WEATHER_WIDE_SQL),
    ("hwm_skipped_rows", jobs.hwm_skipped_rows, sql.HWM_SKIPPED_ROWS_SQL),
    ("fact_hours_missing", jobs.fact_hours_missing, sql.MISSING_FACT_HOURS_SQL),
    ("stale_bronze_versions", jobs.stale_bronze_versions, sql.STALE_BRONZE_VERSIONS_SQL),
    ("version_ranking", jobs.version_ranking, sql.VERSION_RANKING_SQL),
    ("revision_spread", jobs.revision_spread, sql.REVISION_SPREAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_model_matches_expected_sql(spark, scale, name, job, query):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), tables, query)


@pytest.mark.parametrize("job,by", [(jobs.location_hourly_averages, "hour"), (jobs.location_monthly_averages, "month")], ids=["hourly", "monthly"])
def test_averages_are_sorted_and_published(spark, job, by):
    spark.catalog.dropTempView(f"location_{'hourly' if by == 'hour' else 'monthly'}_averages")
    found = [(r["location"], r[by]) for r in job(spark, data_dir("odd")).collect()]
    assert found == sorted(found, key=lambda x: (x[0] is None, x[0] or "", x[1] is None, x[1] or 0)) and len(found) > 50
    view = spark.table(f"location_{'hourly' if by == 'hour' else 'monthly'}_averages")
    assert sorted(((r["location"], r[by]) for r in view.collect()), key=str) == sorted(found, key=str)
