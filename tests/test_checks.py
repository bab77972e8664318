"""Check and audit jobs against their expected-result SQL, plus check semantics
on small rows built here."""

from __future__ import annotations

import math

import duckdb
import pandas as pd
import pytest

from tests.conftest import data_dir
from tests.oracle import assert_same_rows
from wxstar import jobs
from wxstar.operators import quality as Q
from wxstar.plans import checks_sql, responses_sql, warehouse_sql

CASES = [
    ("raw_zone_checks", jobs.raw_zone_checks, checks_sql.RAW_ZONE_CHECKS_SQL),
    ("check_offender_rows", jobs.check_offender_rows, checks_sql.CHECK_OFFENDER_ROWS_SQL),
    ("unaccepted_values", jobs.unaccepted_values, checks_sql.UNACCEPTED_VALUES_SQL),
    ("repeated_row_guids", jobs.repeated_row_guids, checks_sql.REPEATED_ROW_GUIDS_SQL),
    ("late_landed_files", jobs.late_landed_files, checks_sql.LATE_LANDED_FILES_SQL),
    ("location_spelling_variants", jobs.location_spelling_variants, checks_sql.LOCATION_SPELLING_VARIANTS_SQL),
    ("condition_code_conflicts", jobs.condition_code_conflicts, checks_sql.CONDITION_CODE_CONFLICTS_SQL),
    ("build_request_urls", jobs.build_request_urls, responses_sql.BUILD_REQUEST_URLS_SQL),
    ("landing_paths", jobs.landing_paths, responses_sql.LANDING_PATHS_SQL),
    ("landing_path_collisions", jobs.landing_path_collisions, responses_sql.LANDING_PATH_COLLISIONS_SQL),
    ("fetch_error_summary", jobs.fetch_error_summary, responses_sql.FETCH_ERROR_SUMMARY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, scale, name, job, query):
    tables = data_dir(scale)
    assert_same_rows(job(spark, tables), tables, query)


def test_range_edges_and_nan(spark):
    rule = Q.Rule(rule_id=1, column_name="temp_c", rule_kind="accepted_range", min_value=-20.0,
                  max_value=60.0, inclusive=True)
    df = spark.createDataFrame([(-20.0,), (60.0,), (60.1,), (None,), (math.nan,), (-20.5,)], "temp_c double")
    bad = sorted((r.temp_c for r in Q.row_offenders(df, [rule]).collect()), key=repr)
    assert len(bad) == 3 and 60.1 in bad and -20.5 in bad and any(b != b for b in bad)


def test_exclusive_range_and_numeric_values(spark):
    rng = Q.Rule(rule_id=1, column_name="x", rule_kind="accepted_range", min_value=0.0, max_value=1.0,
                 inclusive=False)
    vals = Q.Rule(rule_id=2, column_name="x", rule_kind="accepted_values", accepted_values=("0", "1"),
                  quote=False)
    df = spark.createDataFrame([(0,), (1,), (2,), (None,)], "x bigint")
    got = sorted((r.rule_id, r.x) for r in Q.row_offenders(df, [rng, vals]).collect())
    assert got == [(1, 0), (1, 1), (1, 2), (2, 2)]


def test_unique_and_relationships(spark):
    child = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99), (4, 98)], "id bigint, fk bigint")
    parent = spark.createDataFrame([(10,), (98,)], "pk bigint")
    uniq = Q.Rule(rule_id=1, column_name="id", rule_kind="unique")
    rel = Q.Rule(rule_id=2, column_name="fk", rule_kind="relationships", to_table="p", to_field="pk")
    got = sorted((r.rule_id, r.id, r.fk) for r in Q.offenders(child, [uniq, rel], {"p": parent}).collect())
    assert got == [(1, 4, 98), (1, 4, 99), (2, 4, 99)]


def test_text_values_are_case_sensitive(spark):
    rule = Q.Rule(rule_id=5, column_name="location", rule_kind="accepted_values",
                  accepted_values=("Marrowby", "marrowby"), quote=True)
    df = spark.createDataFrame([("Marrowby",), ("marrowby ",), ("MARROWBY",), (None,)], "location string")
    got = sorted(r.location for r in Q.row_offenders(df, [rule]).collect())
    assert got == ["MARROWBY", "marrowby "]


def test_data_check_suite_reports_every_bound_rule(spark):
    tables = data_dir("sf0.01")
    report = jobs.data_check_suite(spark, tables).collect()
    bindings = jobs.check_rule_bindings(spark, tables).collect()
    want = {(b.table_name, b.rule_id) for b in bindings if b.table_name != "raw_hourly"}
    assert {(r.table_name, r.rule_id) for r in report} == want
    for r in report:
        assert r.passed == (r.failures == 0)
    by = {(r.table_name, r.rule_id): r for r in report}
    # fact keys are unique and every fact key has its dimension rows
    assert by[("fact_weather", 1)].failures == 0
    assert all(r.failures == 0 for r in report if r.rule_kind == "relationships")


def plain_failures(tables: str, con: duckdb.DuckDBPyConnection) -> dict[tuple[str, int], int]:
    """Offending rows per table and rule, counted in DuckDB on its own build of the warehouse."""
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW raw_hourly AS SELECT * FROM read_parquet('{tables}/raw_hourly.parquet')")
    names = ["raw_to_bronze", "bronze", "dim_location", "dim_wind_dir", "dim_condition", "fact_weather",
             "location_hourly_averages", "location_monthly_averages"]
    for name in names:
        con.execute(f"CREATE TABLE t_{name} AS {getattr(warehouse_sql, f'{name.upper()}_SQL')}")
    failures = {}
    for rule in pd.read_parquet(f"{tables}/check_rules.parquet").astype(object).itertuples():
        c = f'"{rule.column_name}"'
        for name in names:
            if rule.column_name not in [d[0] for d in con.execute(f"SELECT * FROM t_{name} LIMIT 0").description]:
                continue
            if rule.rule_kind == "not_null":
                bad = f"{c} IS NULL"
            elif rule.rule_kind == "unique":
                bad = f"{c} IN (SELECT {c} FROM t_{name} GROUP BY {c} HAVING count(*) > 1)"
            elif rule.rule_kind == "relationships":
                bad = f'{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM t_{rule.to_table} p WHERE p."{rule.to_field}" = t_{name}.{c})'
            elif rule.rule_kind == "accepted_values":
                bad = f"CAST({c} AS VARCHAR) NOT IN ({', '.join(repr(str(v)) for v in rule.accepted_values)})"
            else:
                bounds = [f"{c} {sign} {value}" for sign, value in (("<", rule.min_value), (">", rule.max_value)) if not pd.isna(value)]
                bad = " OR ".join(bounds)
            failures[name, rule.rule_id] = con.execute(f"SELECT count(*) FROM t_{name} WHERE {bad}").fetchone()[0]
    return failures


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_failures_of_every_table_equal_a_plain_count(spark, scale):
    tables = data_dir(scale)
    report = {(r.table_name, r.rule_id): r.failures for r in jobs.data_check_suite(spark, tables).collect()}
    expected = plain_failures(tables, duckdb.connect())
    assert report == expected
    assert len({name for name, _ in report}) == 8 and sum(report.values()) > 0
