"""Generic operators on small rows built here."""

from __future__ import annotations

import sys
import unicodedata

from wxstar.functions import columns as C
from wxstar.operators import loads
from wxstar.operators.star import dimension_rows, standardise_text_columns
from wxstar.operators.versions import latest_per_key, rank_versions
from pyspark.sql import functions as F


def test_new_keys_only_is_null_safe(spark):
    target = spark.createDataFrame([(1, "a"), (None, "b")], "k bigint, v string")
    source = spark.createDataFrame([(1, "x"), (None, "y"), (2, "z")], "k bigint, v string")
    got = sorted(r.k for r in loads.new_keys_only(target, source, ["k"]).collect())
    assert got == [2]


def test_upsert_replaces_and_keeps(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string")
    source = spark.createDataFrame([(2, "B"), (3, "C")], "k bigint, v string")
    got = sorted(map(tuple, loads.upsert(target, source, ["k"]).collect()))
    assert got == [(1, "a"), (2, "B"), (3, "C")]


def test_high_water_mark(spark):
    target = spark.createDataFrame([(5,)], "t bigint")
    empty = spark.createDataFrame([], "t bigint")
    source = spark.createDataFrame([(4,), (5,), (6,)], "t bigint")
    assert [r.t for r in loads.above_high_water_mark(source, target, "t").collect()] == [6]
    assert loads.above_high_water_mark(source, empty, "t").count() == 3


def test_latest_per_key_and_ranking(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 20, "b"), (1, 20, "c"), (2, 5, "d")], "k int, ts int, g string")
    order = [F.desc("ts"), F.desc("g")]
    assert sorted(r.g for r in latest_per_key(df, ["k"], order).collect()) == ["c", "d"]
    ranked = {r.g: r.version for r in rank_versions(df, ["k"], order).collect()}
    assert ranked == {"c": 1, "b": 2, "a": 3, "d": 1}


def test_rows_are_dealt_by_key_before_they_are_sorted(spark):
    df = spark.range(100).selectExpr("id % 10 as k", "id as ts")
    plan = latest_per_key(df, ["k"], [F.desc("ts")])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]  # later lines are earlier steps


def test_every_space_separator_is_trimmed_at_the_ends_only(spark):
    spaces = [chr(i) for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) == "Zs"]
    others = ["\t", "\n", "\u180e", "\u200b", "\ufeff"]
    texts = [(c, f"{c}{c}A{c}b{c}") for c in spaces + others] + [("", " \u3000"), ("", None)]
    got = [r.t for r in spark.createDataFrame(texts, "c string, s string").select(C.clean_text("s").alias("t")).collect()]
    assert got == [f"a{c}b" for c in spaces] + [f"{c}{c}a{c}b{c}" for c in others] + ["", None]
    plan = spark.createDataFrame(texts, "c string, s string").select(C.clean_text("s"))._jdf.queryExecution().toString()
    assert "regexp" not in plan  # tried at every character, a pattern took most of the time of loading bronze


def test_text_cleaning_keeps_system_columns(spark):
    # made-up values: a no-break space, a tab and inner spaces
    df = spark.createDataFrame([(" Light  Rain ", "\tNE", " Keep ", "Å")], "a string, b string, sys_col_x string, c string")
    row = standardise_text_columns(df).first()
    assert row.a == "light  rain" and row.b == "\tne" and row.sys_col_x == " Keep " and row.c == "å"


def test_hash_key_and_slug(spark):
    df = spark.createDataFrame([("São Paulo",), (" St. Ives ",), ("a__b",), (None,)], "s string")
    out = df.select(C.slug("s").alias("slug"), C.hash_key("s").alias("k")).collect()
    assert [r.slug for r in out] == ["s_o_paulo", "_st_ives_", "a_b", None]
    assert out[3].k == -1 and all(0 <= r.k < 2 ** 60 for r in out[:3])
    import hashlib

    assert out[0].k == int(hashlib.md5("São Paulo".encode()).hexdigest()[:15], 16)


def test_percent_encode(spark):
    df = spark.createDataFrame([("Bårn a,b~*+",)], "s string")
    assert df.select(C.percent_encode("s")).first()[0] == "B%C3%A5rn%20a%2Cb~%2A%2B"


def test_dimension_with_null_parts(spark):
    df = spark.createDataFrame([("x", "i", 1), ("x", "i", 1), (None, "i", 2), ("y", None, 3)],
                               "t string, i string, c bigint")
    rows = dimension_rows(df, ["t", "i", "c"]).collect()
    assert len(rows) == 2
    assert sum(1 for r in rows if r.id == -1) == 1
