"""Compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["raw_hourly", "api_responses", "fetch_configs", "check_rules", "landing_log"]


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = Path(tables_dir) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return Approx(v)
    if hasattr(v, "tolist"):
        v = v.tolist()
        if not isinstance(v, (list, tuple)):
            return _norm(v)
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


class Approx(float):
    """A float that sorts by a coarse rounding and equals within 1e-9."""

    def __eq__(self, other):
        return isinstance(other, (int, float)) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return hash(round(self, 3))

    def __repr__(self):
        return f"{self:.3f}"


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """Same columns (by name, in order) and the same multiset of rows."""
    got = spark_df.toPandas()
    want = duck(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = rows_of(got), rows_of(want)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)
