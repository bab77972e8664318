"""Run-by-run behaviour of the warehouse on small rows built here.

The rows cover revisions within and across runs, reruns, a late file
(older stamp in a newer partition), ties, spelling variants of one place,
a NULL key part and padded text. All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from wxstar import jobs
from wxstar.plans import warehouse_sql as sql
from wxstar.plans.warehouse import TABLES, RevisionLoad, Warehouse
from wxstar.schemas import RAW_ZONE_SCHEMA

UTC = dt.timezone.utc


def raw_row(location, epoch, stamp, landed, guid, temp=10.0, wind_dir="N", cond=("Sunny ", "day.png", 1000),
            time_text=None):
    base = {f.name: None for f in RAW_ZONE_SCHEMA.fields}
    base.update(
        time_epoch=epoch,
        time=time_text or dt.datetime.fromtimestamp(epoch, UTC).strftime("%Y-%m-%d %H:%M"),
        temp_c=temp, wind_dir=wind_dir, is_day=1, humidity=50, chance_of_rain=10, wind_kph=5.0,
        condition=None if cond is None else {"text": cond[0], "icon": cond[1], "code": cond[2]},
        location=location, sys_col_row_guid=guid, sys_col_batch_guid="b-" + guid[:4],
        sys_col_ingestion_datetime=stamp, source_file=f"file:///zone/{guid}.parquet", landed_date=landed,
    )
    return tuple(base[f.name] for f in RAW_ZONE_SCHEMA.fields)


DAY1, DAY2, DAY3 = dt.date(2025, 5, 1), dt.date(2025, 5, 2), dt.date(2025, 5, 3)
T1 = dt.datetime(2025, 5, 1, 6, tzinfo=UTC)
T2 = dt.datetime(2025, 5, 1, 9, tzinfo=UTC)
T3 = dt.datetime(2025, 5, 2, 6, tzinfo=UTC)
T4 = dt.datetime(2025, 5, 3, 6, tzinfo=UTC)
H = 1746057600  # 2025-05-01 00:00 UTC


@pytest.fixture(scope="module")
def raw_rows():
    return [
        # revision within run 1: the later stamp wins
        raw_row("Oslo", H, T1, DAY1, "a-1", temp=1.0),
        raw_row("Oslo", H, T2, DAY1, "a-2", temp=2.0),
        # same hour, other spelling: another fact, same dimension row
        raw_row("oslo ", H, T2, DAY1, "a-3", temp=3.0, wind_dir=" n "),
        # tie on the stamp: the greater row id wins
        raw_row("Oslo", H + 3600, T2, DAY1, "b-1", temp=4.0),
        raw_row("Oslo", H + 3600, T2, DAY1, "b-2", temp=5.0),
        # a copy landed twice
        raw_row("Bergen", H, T2, DAY1, "c-1", temp=6.0, wind_dir=None, cond=None),
        raw_row("Bergen", H, T2, DAY1, "c-1", temp=6.0, wind_dir=None, cond=None),
        # revision in run 2: ignored by insert-only loads, kept by upserts
        raw_row("Oslo", H, T3, DAY2, "d-1", temp=7.0, cond=("Clear ", "night.png", 1000)),
        raw_row("Oslo", H + 7200, T3, DAY2, "d-2", temp=8.0, cond=(" Light  Rain", "day.png", 1063)),
        # late file: an older stamp arriving in run 3 reaches bronze, not the fact
        raw_row("Bergen", H + 7200, T1, DAY3, "e-1", temp=9.0, wind_dir="\tNE"),
        raw_row("Bergen", H + 10800, T4, DAY3, "e-2", temp=10.0),
    ]


@pytest.fixture(scope="module")
def raw(spark, raw_rows):
    return spark.createDataFrame(raw_rows, RAW_ZONE_SCHEMA)


def fresh_root(spark):
    return f"{spark.sparkContext.getCheckpointDir()}/tests/{uuid.uuid4().hex}"


def duck_rows(raw_rows, query):
    import pandas as pd

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    frame = pd.DataFrame(raw_rows, columns=RAW_ZONE_SCHEMA.fieldNames())
    con.register("raw_frame", frame)
    con.execute(
        "CREATE VIEW raw_hourly AS SELECT * REPLACE ("
        "CAST(sys_col_ingestion_datetime AS TIMESTAMPTZ) AS sys_col_ingestion_datetime, "
        "CAST(landed_date AS DATE) AS landed_date, "
        "CAST(condition AS STRUCT(text VARCHAR, icon VARCHAR, code BIGINT)) AS condition) FROM raw_frame")
    return con.execute(query).fetchdf()


def snapshot(wh):
    return {n: sorted(map(tuple, wh.table(n).collect()), key=repr) for n in TABLES}


def test_one_commit_equals_a_commit_per_run(spark, raw):
    per_run = Warehouse(spark, fresh_root(spark))
    per_run.build(raw, runs_per_commit=1)
    at_once = Warehouse(spark, fresh_root(spark))
    at_once.build(raw)
    assert snapshot(per_run) == snapshot(at_once)
    assert per_run.applied_runs() == [DAY1, DAY2, DAY3]


def test_rerun_changes_nothing(spark, raw):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw)
    before = snapshot(wh)
    assert wh.build(raw) == []
    wh.apply_runs(raw, [DAY1, DAY2, DAY3])
    assert snapshot(wh) == before


def test_restart_after_a_stop_between_tables(spark, raw):
    """A commit that wrote some tables but not the run log is invisible and
    is replaced by the retry."""
    done = Warehouse(spark, fresh_root(spark))
    done.build(raw)
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw.where("landed_date = DATE'2025-05-01'"))
    original = wh._write
    calls = []

    def stop_after_two(name, df, key):
        calls.append(name)
        if len(calls) > 2:
            raise RuntimeError("stopped")
        original(name, df, key)

    wh._write = stop_after_two
    with pytest.raises(RuntimeError):
        wh.build(raw)
    wh._write = original
    assert wh.applied_runs() == [DAY1]
    wh.build(raw)
    assert snapshot(wh) == snapshot(done)


@pytest.mark.parametrize("name,query", [
    ("raw_to_bronze", sql.RAW_TO_BRONZE_SQL),
    ("bronze", sql.BRONZE_SQL),
    ("dim_location", sql.DIM_LOCATION_SQL),
    ("dim_wind_dir", sql.DIM_WIND_DIR_SQL),
    ("dim_condition", sql.DIM_CONDITION_SQL),
    ("fact_weather", sql.FACT_WEATHER_SQL),
])
def test_tables_match_expected_sql(spark, raw, raw_rows, name, query):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw, runs_per_commit=1)
    got = rows_of(wh.table(name).toPandas())
    want = rows_of(duck_rows(raw_rows, query))
    assert got == want


def test_semantics_by_hand(spark, raw):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw)
    r2b = {(r.location, r.time_epoch): r for r in wh.table("raw_to_bronze").collect()}
    assert r2b[("Oslo", H)].temp_c == 2.0            # newest in its run, revision of run 2 ignored
    assert r2b[("Oslo", H + 3600)].temp_c == 5.0     # tie broken by the greater row id
    assert r2b[("oslo ", H)].temp_c == 3.0           # spelling variants are separate facts
    bronze = {r.fact_id: r for r in wh.table("bronze").collect()}
    assert {r.location for r in bronze.values()} == {"oslo", "bergen"}
    assert any(r.wind_dir == "n" for r in bronze.values())       # no-break space trimmed
    assert any(r.wind_dir == "\tne" for r in bronze.values())    # tab kept
    assert any(r.cond_text == "light  rain" for r in bronze.values())
    assert wh.table("dim_location").count() == 2
    winds = {r.wind_dir: r.id for r in wh.table("dim_wind_dir").collect()}
    assert winds[None] == -1
    conds = {r.id for r in wh.table("dim_condition").collect()}
    assert -1 in conds
    facts = {r.fact_id for r in wh.table("fact_weather").collect()}
    late = [k for k, r in bronze.items() if r.sys_col_row_guid == "e-1"]
    assert late and late[0] not in facts
    assert len(facts) == len(bronze) - 1


def test_revisions_take_the_latest_run(spark, raw):
    load = RevisionLoad(spark, fresh_root(spark))
    load.build(raw, runs_per_commit=1)
    rows = {(r.location, r.time_epoch): r for r in load.table().collect()}
    assert rows[("Oslo", H)].temp_c == 7.0
    once = RevisionLoad(spark, fresh_root(spark))
    once.build(raw)
    assert sorted(map(tuple, once.table().collect()), key=repr) == sorted(
        map(tuple, load.table().collect()), key=repr)


def test_hourly_state_equals_rebuild(spark, raw):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw, runs_per_commit=1)
    full = Warehouse(spark, fresh_root(spark))
    full.build(raw)
    a = sorted(map(tuple, wh.hourly_averages_from_state().collect()), key=repr)
    b = sorted(map(tuple, full.hourly_averages_from_state().collect()), key=repr)
    assert a == b


def test_session_zone_does_not_matter(spark, raw):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        wh = Warehouse(spark, fresh_root(spark))
        wh.build(raw)
        ny = snapshot(wh)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw)
    assert snapshot(wh) == ny


def test_a_stream_applies_one_landed_date_at_a_time(spark, raw, tmp_path):
    zone = f"{tmp_path}/raw_hourly.parquet"
    for day in (DAY2, DAY1):  # the later date is written first, each in several files
        raw.where(F.col("landed_date") == day).repartition(3).write.mode("append").partitionBy("landed_date").parquet(zone)
    first = jobs.stream_warehouse(spark, str(tmp_path), dates_per_batch=1)
    raw.where(F.col("landed_date") == DAY3).write.mode("append").partitionBy("landed_date").parquet(zone)
    second = jobs.stream_warehouse(spark, str(tmp_path), dates_per_batch=1)
    log = second.run_log().orderBy("commit_order").collect()
    assert second.root == first.root and [(r.run_date, r.stream_epoch) for r in log] == [(DAY1, 0), (DAY2, 1), (DAY3, 2)]
    at_once = Warehouse(spark, fresh_root(spark))
    at_once.build(raw)
    assert snapshot(second) == snapshot(at_once)
    # a replayed micro-batch, and a call without new dates, change nothing
    second.apply_runs(raw, [DAY3], epoch=2)
    assert jobs.stream_warehouse(spark, str(tmp_path)).run_log().count() == 3
    # a corrected date leads to a new build
    raw.where(F.col("landed_date") == DAY1).where("sys_col_row_guid != 'a-2'").write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("landed_date").parquet(zone)
    rebuilt = Warehouse(spark, fresh_root(spark))
    rebuilt.build(raw.where("sys_col_row_guid != 'a-2' or landed_date != DATE'2025-05-01'"))
    assert snapshot(jobs.stream_warehouse(spark, str(tmp_path))) == snapshot(rebuilt)


def test_only_new_or_changed_dates_are_read(spark, raw, tmp_path, monkeypatch):
    from wxstar.plans import warehouse

    zone = f"{tmp_path}/raw_hourly.parquet"
    read = []
    plain = warehouse.day_states

    def noted(frame):
        found = plain(frame)
        read.append(sorted(found))
        return found

    monkeypatch.setattr(warehouse, "day_states", noted)
    raw.where(F.col("landed_date") < DAY3).write.partitionBy("landed_date").parquet(zone)
    jobs.incremental_warehouse(spark, str(tmp_path))
    revised = {r.fact_id for r in jobs.raw_to_bronze_revisions(spark, str(tmp_path)).collect()}
    raw.where(F.col("landed_date") == DAY3).write.mode("append").partitionBy("landed_date").parquet(zone)
    grown = jobs.incremental_warehouse(spark, str(tmp_path))
    table = jobs.raw_to_bronze_revisions(spark, str(tmp_path))
    assert read == [[DAY1, DAY2], [DAY1, DAY2], [DAY3], [DAY3]]
    at_once, load = Warehouse(spark, fresh_root(spark)), RevisionLoad(spark, fresh_root(spark))
    at_once.build(raw)
    load.build(raw)
    assert snapshot(grown) == snapshot(at_once)

    def without_file(frame):
        return sorted(map(tuple, frame.drop("sys_col_filename").collect()), key=repr)

    assert without_file(table) == without_file(load.table()) and revised


def test_orphan_fact_keys(spark):
    from wxstar.plans.checks import orphan_fact_keys

    fact = spark.createDataFrame([(1, 10, 20, 30), (2, 10, 21, 30), (3, 11, 21, None)],
                                 "fact_id bigint, location_id bigint, condition_id bigint, wind_dir_id bigint")
    dims = {
        "dim_location": spark.createDataFrame([(10,)], "id bigint"),
        "dim_condition": spark.createDataFrame([(20,), (21,)], "id bigint"),
        "dim_wind_dir": spark.createDataFrame([(31,)], "id bigint"),
    }
    got = sorted(tuple(r) for r in orphan_fact_keys(fact, dims).collect())
    assert got == [("location_id", 11, 1), ("wind_dir_id", 30, 2)]


def test_new_days_are_added_and_a_replaced_zone_is_built_again(spark, raw, tmp_path):
    zone = f"{tmp_path}/raw_hourly.parquet"
    raw.where("landed_date < DATE'2025-05-03'").coalesce(1).write.parquet(zone)
    first = jobs.incremental_warehouse(spark, str(tmp_path))
    assert first.applied_runs() == [DAY1, DAY2]
    files = set(first.table("bronze").inputFiles())

    raw.where("landed_date = DATE'2025-05-03'").coalesce(1).write.mode("append").parquet(zone)
    second = jobs.incremental_warehouse(spark, str(tmp_path))
    assert second.root == first.root and second.applied_runs() == [DAY1, DAY2, DAY3]
    assert files < set(second.table("bronze").inputFiles())
    assert len({r["commit_key"] for r in second.run_log().collect()}) == 2
    at_once = Warehouse(spark, fresh_root(spark))
    at_once.build(raw)
    assert snapshot(second) == snapshot(at_once)
    added = {(r.table_name, r.row_key): r.landed_date for r in jobs.warehouse_catch_up(spark, str(tmp_path)).collect()}
    assert added == {(r.table_name, r.row_key): r.landed_date for r in at_once.stored_keys().collect()}
    assert set(added.values()) == {DAY1, DAY2, DAY3}

    raw.where("sys_col_row_guid != 'a-2'").coalesce(1).write.mode("overwrite").parquet(zone)
    third = jobs.incremental_warehouse(spark, str(tmp_path))
    assert third.root == first.root
    rebuilt = Warehouse(spark, fresh_root(spark))
    rebuilt.build(raw.where("sys_col_row_guid != 'a-2'"))
    assert snapshot(third) == snapshot(rebuilt)


def test_a_value_corrected_under_its_old_row_id_is_taken_up(spark, raw, tmp_path):
    zone = f"{tmp_path}/raw_hourly.parquet"
    raw.coalesce(1).write.parquet(zone)
    jobs.incremental_warehouse(spark, str(tmp_path))
    one = F.col("sys_col_row_guid") == "a-2"
    corrected = raw.withColumn("temp_c", F.when(one, F.lit(-40.5)).otherwise(F.col("temp_c")))
    corrected.coalesce(1).write.mode("overwrite").parquet(zone)
    rebuilt = Warehouse(spark, fresh_root(spark))
    rebuilt.build(corrected)
    assert snapshot(jobs.incremental_warehouse(spark, str(tmp_path))) == snapshot(rebuilt)


def test_hourly_state_has_one_row_per_hour_and_location(spark, raw):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw, runs_per_commit=1)
    state = wh.hourly_state()
    assert state.count() == state.select("hour", "location_id").distinct().count() > 0


def test_full_refresh_that_stops_leaves_the_tables(spark, raw):
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw)
    before, frame = snapshot(wh), wh.table("raw_to_bronze")
    original = wh._write

    def stop_at_the_fact(name, df, key):
        if name == "fact_weather":
            raise RuntimeError("stopped")
        original(name, df, key)

    wh._write = stop_at_the_fact
    with pytest.raises(RuntimeError):
        wh.full_refresh(raw)
    assert snapshot(Warehouse(spark, wh.root)) == before
    wh._write = original
    wh.full_refresh(raw)
    assert {r.temp_c for r in wh.table("raw_to_bronze").where(f"location = 'Oslo' and time_epoch = {H}").collect()} == {7.0}
    assert frame.count() == len(before["raw_to_bronze"])


def test_a_commit_reads_only_stored_keys_of_its_own_days(spark):
    days = [dt.date(2025, 5, 1) + dt.timedelta(days=i) for i in range(6)]
    rows = [raw_row("Oslo", H + i * 86400 + h * 3600, dt.datetime(2025, 5, 1 + i, 6, tzinfo=UTC), day, f"k-{i}-{h}")
            for i, day in enumerate(days) for h in range(3)]
    # the last run brings an hour of the first day again, a new one, and a row without a place twice
    late = dt.date(2025, 5, 9)
    rows += [raw_row(place, H + h * 3600, T4, late, f"l-{place}-{h}") for place, h in (("Oslo", 0), ("Oslo", 5), (None, 0), (None, 90))]
    raw = spark.createDataFrame(rows, RAW_ZONE_SCHEMA)
    wh = Warehouse(spark, fresh_root(spark))
    wh.build(raw.where(F.col("landed_date") < late))  # a backlog in one commit
    first = H // 86400
    stored = wh.keys_of([first])
    assert stored.count() == 3
    scan = next(line for line in stored._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "forecast_day#" in scan.split("PartitionFilters:")[1].split("PushedFilters:")[0]
    wh.build(raw)
    found = wh.table("raw_to_bronze", keep_run=True).where(F.col("run_date") == late)
    assert sorted(r.sys_col_row_guid[:6] for r in found.collect()) == ["l-None", "l-Oslo"]
    assert wh.table("raw_to_bronze").count() == wh.table("raw_to_bronze").select("fact_id").distinct().count() == 20
    refreshed = Warehouse(spark, fresh_root(spark))
    refreshed.full_refresh(raw)
    assert refreshed.keys_of([first]).count() == 4


def test_revisions_keep_the_table_when_a_commit_stops(spark, raw):
    load = RevisionLoad(spark, fresh_root(spark))
    load.apply_runs(raw, [DAY1])
    before = sorted(map(tuple, load.table().collect()), key=repr)
    log = load._log()
    load.apply_runs(raw, [DAY2])
    assert sorted(map(tuple, load.table().collect()), key=repr) != before
    load._log = lambda: log  # as if the second commit had not reached the log
    assert sorted(map(tuple, load.table().collect()), key=repr) == before
