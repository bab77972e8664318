"""Check suites over the raw zone and the warehouse, and raw-zone audits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.functions.columns import clean_text, utc_date
from wxstar.operators import quality as Q
from wxstar.plans import models

# Raw-zone columns kept with each offending raw row in the audit tables.
RAW_AUDIT_COLUMNS = ["sys_col_row_guid", "location", "time_epoch", "source_file", "landed_date"]


def run_suite(spark: SparkSession, tables: Mapping[str, DataFrame], rules: Sequence[Q.Rule], audit_dir: str,
              keep: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Run every bound rule on every table, store the offending rows under
    ``audit_dir/{table}/rule_id={id}`` and report failures per table and rule.

    ``audit_dir`` is a new folder. Each table's row-level rules share one scan; the offenders are written
    once and counted from what was written. Source tables are only read.
    ``keep`` limits the stored columns of a table (all columns by default).
    """
    keep = keep or {}
    reports = []
    for name, df in tables.items():
        bound = Q.bind(rules, df.columns)
        if not bound:
            continue
        offs = Q.offenders(df, bound, parents=tables, keep=keep.get(name))
        path = f"{audit_dir}/{name}"
        offs.write.partitionBy("rule_id").parquet(path)
        schema = T.StructType([f for f in offs.schema.fields if f.name != "rule_id"]
                              + [T.StructField("rule_id", T.LongType())])
        stored = spark.read.schema(schema).parquet(path)
        counts = stored.groupBy("rule_id").agg(F.count(F.lit(1)).alias("failures"))
        reports.append(Q.report(name, bound, counts))
    if not reports:
        return spark.createDataFrame([], Q.REPORT_SCHEMA)
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def read_audit(spark: SparkSession, audit_dir: str, table: str) -> DataFrame:
    """Stored offending rows of one table, with ``rule_id``."""
    return spark.read.parquet(f"{audit_dir}/{table}")


def rule_bindings(catalogue: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and rule of the catalogue whose column is a
    top-level column of the table."""
    # one row per column: bounded by the tables' schemas
    columns = catalogue.sparkSession.createDataFrame(
        [(name, column) for name, df in tables.items() for column in df.columns], "table_name string, column_name string")
    return catalogue.join(F.broadcast(columns), "column_name").select(
        "table_name", "column_name", F.col("rule_id").cast("bigint").alias("rule_id"), "rule_kind")


def unaccepted_values(raw: DataFrame, rules: Sequence[Q.Rule]) -> DataFrame:
    """Each value outside an accepted-values rule with its row count.

    One scan tags each row with the (rule, value) pairs it fails; the counts
    are reduced per task before the shuffle on (rule, value).
    """
    bound = [r for r in Q.bind(rules, raw.columns) if r.rule_kind == "accepted_values"]
    if not bound:
        return raw.sparkSession.createDataFrame(
            [], "rule_id bigint, column_name string, value string, occurrences bigint")
    pairs = F.filter(F.array(*[
        F.when(Q.offends(r, raw), F.struct(F.lit(r.rule_id).cast("bigint").alias("rule_id"),
                                           F.lit(r.column_name).alias("column_name"),
                                           _as_text(raw, r.column_name).alias("value")))
        for r in bound]), lambda x: x.isNotNull())
    tagged = raw.select(F.explode(pairs).alias("p")).select("p.*")
    return tagged.groupBy("rule_id", "column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"))


def _as_text(df: DataFrame, name: str):
    """A value as text; integers come out in plain decimal."""
    return F.col(name).cast("string")


def repeated_row_guids(raw: DataFrame) -> DataFrame:
    """Row ids stamped on more than one raw row (files landed twice).

    Rows sharing an id are copies, so one file and date per id is reported.
    """
    g = raw.groupBy("sys_col_row_guid").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrences"),
        F.min("source_file").alias("source_file"),
        F.min("landed_date").alias("landed_date"))
    return g.where(F.col("sys_col_row_guid").isNotNull() & (F.col("occurrences") > 1))


def late_landed_files(raw: DataFrame) -> DataFrame:
    """Files written to a partition after the UTC date of their stamp."""
    g = raw.groupBy("source_file", "landed_date").agg(
        F.min("sys_col_ingestion_datetime").alias("ingested_at"),
        F.count(F.lit(1)).cast("bigint").alias("row_count"))
    late = F.datediff(F.col("landed_date"), utc_date("ingested_at")).cast("bigint")
    out = g.select("source_file", "landed_date", "ingested_at", late.alias("days_late"), "row_count")
    return out.where(F.col("days_late") > 0)


def location_spelling_variants(raw: DataFrame) -> DataFrame:
    """Raw location spellings that clean to the same text as another one.

    Per spelling: distinct (time_epoch) hours and rows; reduced per task
    before the shuffle, so a hot spelling is one partial row per task. The
    grouping of spellings then runs over one row per spelling.
    """
    hours = raw.select("location", "time_epoch").distinct().groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("fact_keys"))
    rows = raw.groupBy("location").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    per = rows.join(hours, "location", "left").withColumn("clean_location", clean_text("location"))
    from pyspark.sql import Window

    spellings = F.count(F.lit(1)).over(Window.partitionBy("clean_location"))
    shared = per.withColumn("n", spellings).where(F.col("n") > 1)
    return shared.select("clean_location", "location", F.coalesce("fact_keys", F.lit(0)).alias("fact_keys"),
                         "row_count")


def condition_code_conflicts(raw: DataFrame) -> DataFrame:
    """Condition codes seen with more than one cleaned text.

    Distinct (code, text) pairs are reduced per task first, so the per-code
    text set holds only distinct texts (bounded by the vocabulary).
    """
    withcode = raw.where(F.col("condition").isNotNull() & F.col("condition.code").isNotNull()).select(
        F.col("condition.code").alias("cond_code"), clean_text(F.col("condition.text")).alias("text"))
    counts = withcode.groupBy("cond_code").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    texts = withcode.where(F.col("text").isNotNull()).select("cond_code", "text").distinct().groupBy(
        "cond_code").agg(F.sort_array(F.collect_list("text")).alias("texts"))
    both = texts.where(F.size("texts") >= 2).join(counts, "cond_code", "inner")
    return both.select("cond_code", "texts", "row_count")


def approx_fact_keys_per_location(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per raw spelling: exact rows and an estimate of distinct hours.

    HyperLogLog++ sketches merge per task and after the shuffle, so memory
    per group is fixed whatever the group's size. ``rsd`` 0.01 keeps the
    estimate well inside 5% of the exact count.
    """
    return raw.groupBy("location").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct("time_epoch", rsd).cast("bigint").alias("approx_hours"))


def approx_hourly_temp_median(fact: DataFrame, dim_location: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median temperature per (location, hour) with bounded rank
    error (1/accuracy of n), from a mergeable quantile sketch per group."""
    sketched = fact.groupBy("location_id", "hour").agg(
        F.count("temp_c").cast("bigint").alias("n"),
        F.percentile_approx("temp_c", 0.5, accuracy).alias("temp_median"))
    named = sketched.join(dim_location.select(F.col("id").alias("location_id"), "location"), "location_id",
                          "inner")
    return named.select("location", "hour", "n", "temp_median")


def orphan_fact_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """Fact foreign-key values with no dimension row, per key column."""
    out = None
    for name, (fk, _) in models.DIMENSIONS.items():
        keys = fact.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
            F.count(F.lit(1)).cast("bigint").alias("facts"))
        dim_ids = dims[name].select(F.col("id").alias("key_value"))
        missing = keys.join(dim_ids, "key_value", "left_anti").select(
            F.lit(fk).alias("fk_column"), "key_value", "facts")
        out = missing if out is None else out.unionByName(missing)
    return out
