"""The stored weather warehouse and its incremental build.

Layout under ``root`` (any Hadoop file system; on a cluster it lives in the
shared checkpoint folder):

- ``raw_to_bronze``, ``bronze``, ``dim_location``, ``dim_wind_dir``,
  ``dim_condition``, ``fact_weather``: Parquet with a ``run_date`` column,
  the landed_date of the raw partition whose run inserted the row, and
  partitioned by ``commit_key``, the attempt at a commit that wrote it;
- ``loaded_keys``: the keys in raw_to_bronze, also partitioned by the day of
  their forecast hour, so that a commit reads only the keys of its own days;
- ``hourly_average_state``: per (hour, location_id), exact running sums and
  counts of the 15 measures; each commit writes it anew from the last one;
- ``_runs``: the run log, one row per applied run, written last.

A run is one landed_date partition of the raw zone. A commit applies one or
more pending runs in ascending order. The six loads of a run only ever add
rows: raw_to_bronze is insert-only, so bronze's keyed upsert and the fact's
high-water-mark upsert only meet new keys, and the dimensions are
insert-only. A commit therefore adds, for each table, a partition with its
rows, then appends the runs to the log. Readers see only commits in the log,
so a commit that stopped half way is invisible for good, and applying its
runs again writes new partitions: a restart converges to the state of an
uninterrupted build. No stored file is ever changed or removed.

A rebuild from nothing works the same way: it has a higher ``build`` number
in the log, and only the commits of the highest one count. Its log entry is
written last, so the tables of the earlier build stay readable until then.

Applying several runs in one commit gives exactly the rows of applying
them one at a time, because each run's semantics are computed with the run
as a column: for insert-only loads the earliest run holding a key wins,
and the fact's high-water mark for a run is the running maximum of the
ingestion stamps loaded by all earlier runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.functions.columns import hash_key
from wxstar.operators.aggregate import fold_mean_state, mean_state, means_from_state
from wxstar.plans import models
from wxstar.plans.models import RUN
from wxstar.schemas import AVERAGED_MEASURES, RAW_ZONE_SCHEMA
from wxstar.session import path_exists

TABLES = ["raw_to_bronze", "bronze", "dim_location", "dim_wind_dir", "dim_condition", "fact_weather"]
VIEWS = ["location_hourly_averages", "location_monthly_averages"]
STATE = "hourly_average_state"
KEYS = "loaded_keys"
KEY_DAY = "forecast_day"
RUN_LOG = "_runs"
COMMIT = "commit_key"

RUN_LOG_SCHEMA = T.StructType([
    T.StructField(RUN, T.DateType()),
    T.StructField(COMMIT, T.StringType()),
    T.StructField("commit_order", T.LongType()),
    T.StructField("fact_mark", T.TimestampNTZType()),
    T.StructField("committed_at", T.TimestampType()),
    T.StructField("stream_epoch", T.LongType()),
    T.StructField("build", T.LongType()),
    T.StructField("day_state", T.StringType()),
    T.StructField("input_state", T.StringType()),
    T.StructField("day_files", T.StringType()),
])


def _key_day() -> Column:
    """Day of the forecast hour, as days since 1970. A key determines it: rows
    with a null key part share one key, and so one day, whatever their hour.
    Told from the key's parts, so that days are found without hashing keys."""
    day = F.floor(F.col("time_epoch") / 86400).cast("int")
    return F.when(F.col("time_epoch").isNull() | F.col("location").isNull(), F.lit(0)).otherwise(day)


def _commit_key(first_run: dt.date) -> str:
    """Names one attempt at a commit, so what a stopped attempt left is never read."""
    return f"{first_run:%Y%m%d}-{uuid.uuid4().hex[:12]}"


_SCHEMAS: dict[str, T.StructType] = {}


def _schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Stored schemas (with ``run_date`` and ``commit_key``), derived once
    per process from the model functions so they cannot drift from them."""
    if not _SCHEMAS:
        _SCHEMAS.update(_derive_schemas(spark))
    return _SCHEMAS


def _derive_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    raw = spark.createDataFrame([], RAW_ZONE_SCHEMA)
    staged = models.stage_raw(raw)
    r2b = models.bronze_columns(staged)
    bronze = models.bronze_rows(r2b)
    out = {"raw_to_bronze": r2b.schema, "bronze": bronze.schema}
    for name, (_, attrs) in models.DIMENSIONS.items():
        out[name] = T.StructType(
            [T.StructField("id", T.LongType())]
            + [bronze.schema[a] for a in attrs]
            + [T.StructField(RUN, T.DateType())]
        )
    fact = models.fact_rows(bronze)
    out["fact_weather"] = fact.schema
    out[STATE] = mean_state(fact, ["hour", "location_id"], AVERAGED_MEASURES).schema
    out[KEYS] = r2b.select("fact_id", _key_day().alias(KEY_DAY)).schema
    commit = T.StructField(COMMIT, T.StringType(), True)
    return {k: T.StructType([T.StructField(f.name, f.dataType, True) for f in v.fields] + [commit])
            for k, v in out.items()}


def _new_landed_dates(raw: DataFrame, applied: Sequence[dt.date]) -> list[dt.date]:
    """landed_date values of ``raw`` not in ``applied``, ascending. Applied
    dates are filtered out first, so on a zone partitioned by landed_date
    only the new partitions are read."""
    pending = raw.where(~F.col("landed_date").isin(list(applied))) if applied else raw
    found = [r[0] for r in pending.select("landed_date").distinct().collect() if r[0] is not None]
    return sorted(found)


def day_states(raw: DataFrame) -> dict[dt.date, str]:
    """Per landed_date of ``raw``, a short text that changes with its rows.

    Every column counts, since a row can be corrected under the id it had.
    Hashes pass over nulls, so where those are is hashed too. One text per
    landed day reaches the driver."""
    content = F.xxhash64(*raw.columns, *(F.col(c).isNull() for c in raw.columns))
    hashed = raw.where(F.col("landed_date").isNotNull()).select("landed_date", content.alias("content"))
    high, low = F.shiftrightunsigned("content", 32), F.col("content").bitwiseAND(F.lit(0xFFFFFFFF))
    days = hashed.groupBy("landed_date").agg(F.count(F.lit(1)), F.sum(high), F.sum(low))
    return {day: ":".join(map(str, state)) for day, *state in days.collect()}


class Review(NamedTuple):
    """How a raw zone compares with what was applied of it."""

    pending: list[dt.date]  # days to apply, ascending
    again: bool  # whether an applied day changed, so that all days are to be applied again
    states: dict[dt.date, str]
    files: dict[dt.date, str]
    input_state: str

    def entry(self, day: dt.date, left: bool) -> tuple:
        """What the run log keeps of ``day``; the input's state only once no day is ``left``."""
        return self.states.get(day), None if left else self.input_state, self.files.get(day)


def review_days(raw: DataFrame, log: Sequence, input_state: str, files: dict[dt.date, str] | None = None) -> Review:
    """Compare the days of ``raw``, a zone that may have grown or been replaced,
    with those in a run ``log``.

    While ``input_state`` is that of the last commit, nothing is read. Else
    only days are read whose ``files`` aren't those that were applied; without
    ``files``, all are.
    """
    if log and log[-1]["input_state"] == input_state:
        return Review([], False, {}, {}, input_state)
    files, applied = files or {}, {r[RUN]: r for r in log}
    same = {d: applied[d]["day_state"] for d, f in files.items() if d in applied and applied[d]["day_files"] == f}
    states = same | day_states(raw.where(~F.col("landed_date").isin(list(same))) if same else raw)
    again = any(r["day_state"] != states.get(day) for day, r in applied.items())
    return Review(sorted(d for d in states if again or d not in applied), again, states, files, input_state)


class Warehouse:
    """A warehouse stored under ``root``, built run by run from a raw zone."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schemas = _schemas(spark)
        self._log_cache: list | None = None
        self._build = 0

    # ----------------------------------------------------------------- reading
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def run_log(self) -> DataFrame:
        p = self.path(RUN_LOG)
        if not path_exists(self.spark, p):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return self.spark.read.schema(RUN_LOG_SCHEMA).parquet(p)

    def _log_rows(self) -> list:
        """The current build's run log on the driver: one small row per applied
        landed day. Read once per instance and refreshed after each commit."""
        if self._log_cache is None:
            rows = self.run_log().orderBy("commit_order").collect()
            self._build = max((r["build"] for r in rows), default=0)
            self._log_cache = [r for r in rows if r["build"] == self._build]
        return self._log_cache

    def applied_runs(self) -> list[dt.date]:
        """Applied runs in the order they were applied."""
        return [r[RUN] for r in self._log_rows()]

    def _commits(self) -> list[str]:
        return sorted({r[COMMIT] for r in self._log_rows()})

    def _stored(self, name: str, commits: Sequence[str]) -> DataFrame:
        """Rows of ``name`` written by ``commits`` (partition pruned)."""
        p = self.path(name)
        schema = self.schemas[name]
        if not commits or not path_exists(self.spark, p):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(p).where(F.col(COMMIT).isin(list(commits)))

    def table(self, name: str, keep_run: bool = False) -> DataFrame:
        """A stored table as of the last complete commit, in its published columns."""
        df = self._stored(name, self._commits()).drop(COMMIT)
        return df if keep_run or RUN not in df.columns else df.drop(RUN)

    def tables(self) -> dict[str, DataFrame]:
        commits = self._commits()
        return {n: self._stored(n, commits).drop(COMMIT, RUN) for n in TABLES}

    def views(self) -> dict[str, DataFrame]:
        """The two average views over the stored tables."""
        t = self.tables()
        return {
            "location_hourly_averages": models.hourly_averages(t["fact_weather"], t["dim_location"]),
            "location_monthly_averages": models.monthly_averages(t["fact_weather"], t["dim_location"]),
        }

    def publish_views(self) -> dict[str, DataFrame]:
        """Register the two views in the session catalog and return them."""
        views = self.views()
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return views

    def hourly_averages_from_state(self) -> DataFrame:
        """Hourly averages read from the stored running state."""
        state = self.hourly_state()
        dim = self.table("dim_location").select(F.col("id").alias("location_id"), "location")
        means = means_from_state(state.join(dim, "location_id", "inner"), ["hour", "location"],
                                 AVERAGED_MEASURES)
        return means.orderBy(F.asc_nulls_last("location"), F.asc_nulls_last("hour"))

    def hourly_state(self) -> DataFrame:
        """The running state of the hourly averages: one row per hour and location."""
        return self._stored(STATE, [r[COMMIT] for r in self._log_rows()[-1:]]).drop(COMMIT)

    def stored_keys(self) -> DataFrame:
        """Every stored row's table, key and the landed_date whose run added it."""
        commits = self._commits()
        keys = None
        for name in TABLES:
            key = "id" if name in models.DIMENSIONS else "fact_id"
            one = self._stored(name, commits).select(
                F.lit(name).alias("table_name"), F.col(key).alias("row_key"), F.col(RUN).alias("landed_date"))
            keys = one if keys is None else keys.unionByName(one)
        return keys

    def keys_of(self, days: Sequence[int]) -> DataFrame:
        """Keys in raw_to_bronze whose forecast hour lies on one of ``days`` (since 1970)."""
        return self._stored(KEYS, self._commits()).where(F.col(KEY_DAY).isin(list(days))).select("fact_id")

    def row_counts(self) -> DataFrame:
        """One row per table and view with its number of rows."""
        frames = dict(self.tables())
        frames.update(self.views())
        counted = None
        for name in TABLES + VIEWS:
            one = frames[name].agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.col("row_count").cast("bigint"))
            counted = one if counted is None else counted.unionByName(one)
        return counted

    # ----------------------------------------------------------------- building
    def pending_runs(self, raw: DataFrame) -> list[dt.date]:
        """landed_date values of ``raw`` not applied yet, ascending.

        One value per landed day reaches the driver, never rows."""
        applied = self.applied_runs()
        return _new_landed_dates(raw, applied)

    def build(self, raw: DataFrame, runs_per_commit: int | None = None) -> list[dt.date]:
        """Apply every pending run of ``raw``, ``runs_per_commit`` per commit
        (all in one commit when None; 1 writes the tables after each run).
        The stored result does not depend on ``runs_per_commit``."""
        pending = self.pending_runs(raw)
        step = runs_per_commit or max(len(pending), 1)
        for i in range(0, len(pending), step):
            self.apply_runs(raw, pending[i:i + step])
        return pending

    def review(self, raw: DataFrame, input_state: str, files: dict[dt.date, str] | None = None) -> Review:
        """What is to be applied of ``raw``. If an applied day changed or is
        gone, the tables are built again from nothing by the next commits."""
        found = review_days(raw, self._log_rows(), input_state, files)
        if found.again:
            self._build += 1
            self._log_cache = []
        return found

    def follow(self, raw: DataFrame, input_state: str, files: dict[dt.date, str] | None = None,
               runs_per_commit: int | None = None) -> list[dt.date]:
        """Bring the tables up to date with ``raw``; returns the runs applied.
        New days are added, and a changed one leads to a new build."""
        found = self.review(raw, input_state, files)
        step = runs_per_commit or max(len(found.pending), 1)
        for i in range(0, len(found.pending), step):
            self.apply_runs(raw, found.pending[i:i + step], review=found)
        return found.pending

    @property
    def build_number(self) -> int:
        """How often the tables were built again from nothing."""
        self._log_rows()
        return self._build

    def apply_runs(self, raw: DataFrame, runs: Iterable[dt.date], epoch: int | None = None,
                   review: Review | None = None) -> None:
        """One commit: apply ``runs`` (landed_date values) in ascending order.
        Applied ones are passed over. What ``review`` found is logged for the next one."""
        log = self._log_rows()
        done = {r[RUN] for r in log}
        commits = sorted({r[COMMIT] for r in log})
        runs = sorted(r for r in set(runs) if r not in done)
        if not runs:
            return
        key = _commit_key(runs[0])
        staged = models.stage_raw(raw.where(F.col("landed_date").isin(runs)))

        # raw_to_bronze: insert-only. Only stored keys of the same forecast days
        # can be met again, so no others are read.
        new_r2b = models.first_loaded_versions(staged)
        if commits:
            # one value per forecast day: bounded by the calendar
            days = [r[0] for r in staged.select(_key_day()).distinct().collect()]
            new_r2b = new_r2b.join(self.keys_of(days), "fact_id", "left_anti")
        self._write("raw_to_bronze", models.bronze_columns(new_r2b), key)
        r2b_delta = self._stored("raw_to_bronze", [key]).drop(COMMIT)
        self._write_keys(key)

        # bronze: keyed upsert of cleaned rows; every key is new to bronze.
        self._write("bronze", models.bronze_rows(r2b_delta), key)
        bronze_delta = self._stored("bronze", [key]).drop(COMMIT)

        # dimensions: insert-only, earliest run of the commit wins per id.
        for name, (_, attrs) in models.DIMENSIONS.items():
            per_run = bronze_delta.select(*attrs, RUN).distinct()
            keyed = per_run.select(hash_key(*attrs).alias("id"), *attrs, RUN)
            first = keyed.groupBy("id").agg(F.min(F.struct(RUN, *attrs)).alias("t"))
            rows = first.select("id", *[F.col("t." + a).alias(a) for a in attrs],
                                F.col("t." + RUN).alias(RUN))
            if commits:
                rows = rows.join(self._stored(name, commits).select("id"), "id", "left_anti")
            self._write(name, rows, key)

        # fact_weather: the high-water mark of a run is the running max of the
        # stamps loaded before it. One value per run reaches the driver.
        prior = max((r["fact_mark"] for r in log if r["fact_mark"] is not None), default=None)
        top_of = dict(bronze_delta.groupBy(RUN).agg(F.max("sys_col_ingestion_datetime")).collect())
        marks, after, mark = [], {}, prior
        for r in runs:
            marks.append((r, mark))
            top = top_of.get(r)
            if top is not None and (mark is None or top > mark):
                mark = top
            after[r] = mark
        # one row per run of this commit: bounded by the number of landed days
        mark_df = self.spark.createDataFrame(marks, T.StructType([
            T.StructField(RUN, T.DateType()), T.StructField("__mark", T.TimestampNTZType())]))
        entering = bronze_delta.join(F.broadcast(mark_df), RUN, "inner").where(
            F.col("__mark").isNull() | (F.col("sys_col_ingestion_datetime") > F.col("__mark"))
        ).drop("__mark")
        self._write("fact_weather", models.fact_rows(entering), key)

        # running state of the hourly averages: the last one plus this commit's facts
        by = ["hour", "location_id"]
        state = mean_state(self._stored("fact_weather", [key]), by, AVERAGED_MEASURES)
        if commits:
            state = fold_mean_state(self.hourly_state().unionByName(state), by, AVERAGED_MEASURES)
        self._write(STATE, state, key)

        # commit: the runs become visible
        now = dt.datetime.now(dt.timezone.utc)
        left = bool(review and set(review.pending) - done - set(runs))
        rows = [(r, key, len(log) + i, after[r], now, epoch, self._build, *(review.entry(r, left) if review else (None,) * 3))
                for i, r in enumerate(runs)]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path(RUN_LOG))
        self._log_cache = None

    def _write(self, name: str, df: DataFrame, key: str) -> None:
        """Add ``df`` as commit ``key``'s partition of ``name``; keys are also split by day."""
        schema = self.schemas[name]
        out = df.withColumn(COMMIT, F.lit(key)).select(
            *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        out.write.mode("append").partitionBy(COMMIT, *[KEY_DAY] * (name == KEYS)).parquet(self.path(name))

    def _write_keys(self, key: str) -> None:
        """Store the keys that commit ``key`` added to raw_to_bronze, about one file a day."""
        keys = self._stored("raw_to_bronze", [key]).select("fact_id", _key_day().alias(KEY_DAY))
        self._write(KEYS, keys.repartitionByRange(KEY_DAY, "fact_id"), key)

    def full_refresh(self, raw: DataFrame) -> None:
        """Rebuild every table from all of ``raw`` in one run, discarding state.

        raw_to_bronze keeps the newest version of every key, the dimensions
        every distinct value, and the fact every bronze row (no mark). The
        new tables take over when the log is written, after all of them;
        every landed_date is logged as applied, so later incremental runs
        continue from here.
        """
        runs = sorted(r[0] for r in raw.select("landed_date").distinct().collect() if r[0] is not None)
        if not runs:
            return
        self._log_rows()
        last, key = runs[-1], _commit_key(runs[-1])
        staged = models.stage_raw(raw)
        self._write("raw_to_bronze", models.bronze_columns(models.newest_versions(staged)), key)
        self._write_keys(key)
        self._write("bronze", models.bronze_rows(self._stored("raw_to_bronze", [key]).drop(COMMIT)), key)
        bronze = self._stored("bronze", [key]).drop(COMMIT)
        for name in models.DIMENSIONS:
            self._write(name, models.dimension(bronze, name).withColumn(RUN, F.lit(last)), key)
        self._write("fact_weather", models.fact_rows(bronze), key)
        fact = self._stored("fact_weather", [key])
        self._write(STATE, mean_state(fact, ["hour", "location_id"], AVERAGED_MEASURES), key)
        top = fact.agg(F.max("sys_col_ingestion_datetime")).first()[0]
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(r, key, i, top, now, None, self._build + 1, None, None, None) for i, r in enumerate(runs)]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.path(RUN_LOG))
        self._log_cache = None


class RevisionLoad:
    """raw_to_bronze loaded with keyed upserts: the newest run's version of
    each fact key replaces the stored one.

    Stored under ``root`` by ``fact_day`` (UTC date of the forecast hour,
    which a key determines) and commit. A commit writes a new version of each
    day its rows touch: the day's stored rows whose key is not in the commit,
    plus the commit's winners. ``_days`` lists which days a commit wrote, and
    the run log is written last; readers take each day's version of the last
    logged commit. Nothing stored is changed or removed, so a stop at any
    point leaves the table as it was, and the runs can be applied again.
    """

    DAY = "fact_day"
    DAYS_SCHEMA = T.StructType([T.StructField("fact_day", T.DateType()), T.StructField(COMMIT, T.StringType())])

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        base = _schemas(spark)["raw_to_bronze"]
        self.schema = T.StructType([f for f in base.fields if f.name != COMMIT] + self.DAYS_SCHEMA.fields)
        self._build = 0

    def _log(self) -> list:
        """The run log of the current build, in the order of the commits."""
        p = f"{self.root}/{RUN_LOG}"
        if not path_exists(self.spark, p):
            return []
        rows = self.spark.read.schema(RUN_LOG_SCHEMA).parquet(p).orderBy("commit_order").collect()
        self._build = max(self._build, *(r["build"] for r in rows))
        return [r for r in rows if r["build"] == self._build]

    def stored(self) -> DataFrame:
        """The stored rows: each day as the last logged commit that wrote it left it."""
        order = {r[COMMIT]: r["commit_order"] for r in self._log()}
        if not order:
            return self.spark.createDataFrame([], self.schema)
        # one row per forecast day and commit: bounded by the calendar
        written = self.spark.read.schema(self.DAYS_SCHEMA).parquet(f"{self.root}/_days").collect()
        latest: dict[dt.date, str] = {}
        for day, commit in written:
            if commit in order and order[commit] >= order.get(latest.get(day), -1):
                latest[day] = commit
        current = self.spark.createDataFrame(list(latest.items()), self.DAYS_SCHEMA)
        rows = self.spark.read.schema(self.schema).parquet(f"{self.root}/table")
        return rows.join(F.broadcast(current), [self.DAY, COMMIT], "left_semi").select(*self.schema.fieldNames())

    def table(self) -> DataFrame:
        return self.stored().drop(self.DAY, COMMIT, RUN)

    def build(self, raw: DataFrame, runs_per_commit: int | None = None) -> None:
        pending = _new_landed_dates(raw, [r[RUN] for r in self._log()])
        step = runs_per_commit or max(len(pending), 1)
        for i in range(0, len(pending), step):
            self.apply_runs(raw, pending[i:i + step])

    def follow(self, raw: DataFrame, input_state: str, files: dict[dt.date, str] | None = None) -> list[dt.date]:
        """Bring the table up to date with ``raw``, a zone that may have grown;
        returns the runs applied. A new run rewrites only the forecast days
        that it holds rows of. If an applied run changed, all are applied again."""
        found = review_days(raw, self._log(), input_state, files)
        self._build += found.again
        self.apply_runs(raw, found.pending, found)
        return found.pending

    def apply_runs(self, raw: DataFrame, runs: Sequence[dt.date], review: Review | None = None) -> None:
        log = self._log()
        done = {r[RUN] for r in log}
        runs = sorted(r for r in set(runs) if r not in done)
        if not runs:
            return
        key = _commit_key(runs[0])
        staged = models.stage_raw(raw.where(F.col("landed_date").isin(runs)))
        # rows without a forecast hour share the first day of the epoch
        day = F.to_date(F.timestamp_seconds(F.coalesce("time_epoch", F.lit(0))))
        content = models.bronze_columns(models.last_loaded_versions(staged)).withColumn(self.DAY, day)
        # one value per forecast day touched: bounded by the calendar
        touched = [r[0] for r in content.select(self.DAY).distinct().collect()]
        if log:
            kept = self.stored().where(F.col(self.DAY).isin(touched)).drop(COMMIT)
            content = kept.join(content.select("fact_id"), "fact_id", "left_anti").unionByName(content)
        # range on (day, key): about one file per day, and a hot day spreads over tasks
        parts = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        laid_out = content.withColumn(COMMIT, F.lit(key)).repartitionByRange(parts, self.DAY, "fact_id")
        laid_out.write.mode("append").partitionBy(self.DAY, COMMIT).parquet(f"{self.root}/table")
        days = self.spark.createDataFrame([(d, key) for d in touched], self.DAYS_SCHEMA)
        days.coalesce(1).write.mode("append").parquet(f"{self.root}/_days")
        now = dt.datetime.now(dt.timezone.utc)
        rows = [(r, key, len(log) + i, None, now, None, self._build, *(review.entry(r, False) if review else (None,) * 3))
                for i, r in enumerate(runs)]
        self.spark.createDataFrame(rows, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/{RUN_LOG}")
