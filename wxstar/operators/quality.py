"""Declarative data checks bound to tables by column name.

A rule names a column and a check kind: ``unique``, ``not_null``,
``accepted_values``, ``accepted_range`` or ``relationships``. It applies to
every table with a top-level column of that name. Checks only report: each
finds the offending rows, and passes when there are none. NULLs pass every
kind but ``not_null``; NaN fails a range.

Row-level kinds (not_null, accepted_values, accepted_range) of one table
are evaluated together in a single scan: each row gets the array of rule
ids it offends, which is exploded once. ``unique`` needs a shuffle on its
column and ``relationships`` an anti-join with the parent; both work on
non-null values only and keep no group on the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.session import fresh_dir

ROW_KINDS = ("not_null", "accepted_values", "accepted_range")
REPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rule_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rule_kind", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


@dataclass(frozen=True)
class Rule:
    rule_id: int
    column_name: str
    rule_kind: str
    min_value: float | None = None
    max_value: float | None = None
    inclusive: bool | None = None
    accepted_values: tuple[str, ...] | None = None
    quote: bool | None = None
    to_table: str | None = None
    to_field: str | None = None


def load_rules(catalogue: DataFrame) -> list[Rule]:
    """The check catalogue as rules. A catalogue is configuration (tens of
    rows), so it is read onto the driver to build the check expressions."""
    out = []
    for r in catalogue.orderBy("rule_id").collect():
        d = r.asDict()
        vals = d.get("accepted_values")
        out.append(Rule(
            rule_id=int(d["rule_id"]), column_name=d["column_name"], rule_kind=d["rule_kind"],
            min_value=_num(d.get("min_value")), max_value=_num(d.get("max_value")),
            inclusive=d.get("inclusive"), accepted_values=tuple(vals) if vals is not None else None,
            quote=d.get("quote"), to_table=d.get("to_table"), to_field=d.get("to_field"),
        ))
    return out


def _num(v):
    if v is None:
        return None
    f = float(v)
    return None if f != f else f


def bind(rules: Sequence[Rule], columns: Sequence[str]) -> list[Rule]:
    """Rules that apply to a table with these top-level ``columns``
    (exact, case-sensitive names)."""
    have = set(columns)
    return [r for r in rules if r.column_name in have]


def offends(rule: Rule, df: DataFrame) -> Column:
    """Row predicate of a row-level rule: true when the row offends it."""
    c = F.col(rule.column_name)
    dtype = df.schema[rule.column_name].dataType
    if rule.rule_kind == "not_null":
        return c.isNull()
    if rule.rule_kind == "accepted_values":
        values = list(rule.accepted_values or ())
        if rule.quote is False:
            nums = [float(v) for v in values]
            member = c.cast("double").isin(nums) if nums else F.lit(False)
        else:
            member = c.cast("string").isin(values) if values else F.lit(False)
        return c.isNotNull() & ~member
    if rule.rule_kind == "accepted_range":
        x = c.cast("double")
        bad = F.isnan(x) if isinstance(dtype, (T.DoubleType, T.FloatType)) else F.lit(False)
        incl = rule.inclusive is not False
        if rule.min_value is not None:
            bad = bad | ((x < rule.min_value) if incl else (x <= rule.min_value))
        if rule.max_value is not None:
            bad = bad | ((x > rule.max_value) if incl else (x >= rule.max_value))
        return c.isNotNull() & bad
    raise ValueError(f"{rule.rule_kind} is not a row-level check")


def row_offenders(df: DataFrame, rules: Sequence[Rule], keep: Sequence[str] | None = None) -> DataFrame:
    """One row per (row-level rule, offending row) in a single scan:
    ``rule_id`` plus the ``keep`` columns (all columns when None)."""
    row_rules = [r for r in rules if r.rule_kind in ROW_KINDS]
    cols = list(keep) if keep is not None else df.columns
    if not row_rules:
        return df.select(F.lit(None).cast("bigint").alias("rule_id"), *cols).where(F.lit(False))
    hits = F.filter(F.array(*[F.when(offends(r, df), F.lit(r.rule_id).cast("bigint")) for r in row_rules]),
                    lambda x: x.isNotNull())
    return df.select(F.explode(hits).alias("rule_id"), *cols)


def _rows_with(df: DataFrame, rule: Rule, bad: DataFrame, keep: Sequence[str] | None) -> DataFrame:
    """Rows of ``df`` whose value of the rule's column is in ``bad``.

    The bad values are stored first. Spark then knows how many there are before
    it plans the join: the usual few are sent to where the rows are, which
    aren't shuffled, and many are joined by a shuffle.
    """
    folder = fresh_dir(df.sparkSession, "bad-values")
    bad.write.parquet(folder)
    stored = df.sparkSession.read.schema(bad.schema).parquet(folder)
    hits = df.join(stored, rule.column_name, "left_semi")
    return hits.select(F.lit(rule.rule_id).cast("bigint").alias("rule_id"), *(keep if keep is not None else df.columns))


def unique_offenders(df: DataFrame, rule: Rule, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-null value of the rule's column occurs more than once.

    Counts are reduced per task before the shuffle, so a hot value costs one
    row per task.
    """
    c = rule.column_name
    return _rows_with(df, rule, df.where(F.col(c).isNotNull()).groupBy(c).count().where(F.col("count") > 1).select(c), keep)


def relationship_offenders(df: DataFrame, rule: Rule, parent: DataFrame,
                           keep: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-null key is absent from the parent's ``to_field``. Only
    distinct keys are compared with the parent."""
    c = rule.column_name
    keys = parent.select(F.col(rule.to_field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    children = df.select(c).where(F.col(c).isNotNull()).distinct()
    return _rows_with(df, rule, children.join(keys, F.col(c) == F.col("__parent_key"), "left_anti"), keep)


def offenders(df: DataFrame, rules: Sequence[Rule], parents: Mapping[str, DataFrame] | None = None,
              keep: Sequence[str] | None = None) -> DataFrame:
    """All offending rows of ``rules`` on ``df`` with their ``rule_id``."""
    parents = parents or {}
    out = row_offenders(df, rules, keep)
    for r in rules:
        if r.rule_kind == "unique":
            out = out.unionByName(unique_offenders(df, r, keep))
        elif r.rule_kind == "relationships":
            parent = parents.get(r.to_table)
            if parent is None:
                raise KeyError(f"rule {r.rule_id} needs table {r.to_table}")
            out = out.unionByName(relationship_offenders(df, r, parent, keep))
    return out


def report(table_name: str, rules: Sequence[Rule], failure_counts: DataFrame) -> DataFrame:
    """Report rows for ``rules`` from per-rule counts (rule_id, failures);
    rules without offenders get 0. The rule list is a small literal table."""
    spark = failure_counts.sparkSession
    meta = spark.createDataFrame(
        [(table_name, r.rule_id, r.column_name, r.rule_kind) for r in rules],
        "table_name string, rule_id bigint, column_name string, rule_kind string")
    joined = meta.join(failure_counts, "rule_id", "left")
    failures = F.coalesce(F.col("failures"), F.lit(0)).cast("bigint")
    return joined.select("table_name", "rule_id", "column_name", "rule_kind", failures.alias("failures"),
                         (failures == 0).alias("passed"))
