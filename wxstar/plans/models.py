"""The weather models as DataFrame functions.

Each function maps input DataFrames to a model's rows. They hold no state:
``wxstar.plans.warehouse`` decides which rows a run sees and stores the
results. Runs are carried as a column (``run_date``, the landed_date of
the raw partition a row came from), so a set of runs can be computed in
one pass with the same result as applying them one after another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.functions.columns import hash_key, local_timestamp, utc_wall_clock
from wxstar.operators.aggregate import grouped_means
from wxstar.operators.star import dimension_rows, standardise_text_columns, with_dimension_keys
from wxstar.operators.versions import latest_per_key, rank_versions
from wxstar.schemas import AVERAGED_MEASURES, BRONZE_COLUMNS, FACT_COLUMNS, HOUR_COLUMNS

RUN = "run_date"

# Dimension name -> (foreign key in the fact, attribute columns).
DIMENSIONS: dict[str, tuple[str, list[str]]] = {
    "dim_location": ("location_id", ["location"]),
    "dim_wind_dir": ("wind_dir_id", ["wind_dir"]),
    "dim_condition": ("condition_id", ["cond_text", "cond_icon", "cond_code"]),
}


def fact_key(time_epoch: Column | str = "time_epoch", location: Column | str = "location") -> Column:
    """Key of one forecast hour at one location spelling (uncleaned)."""
    return hash_key(time_epoch, location)


def stage_raw(raw: DataFrame) -> DataFrame:
    """Raw rows in raw_to_bronze shape, plus ``run_date`` (the landed_date).

    Adds the fact key, flattens ``condition`` into ``cond_*``, turns the
    ingestion instant into its UTC wall clock and renames ``source_file``.
    """
    payload = [c for c in HOUR_COLUMNS if c != "condition"]
    return raw.select(
        fact_key().alias("fact_id"),
        *payload,
        "location",
        "sys_col_row_guid",
        "sys_col_batch_guid",
        F.col("condition.text").alias("cond_text"),
        F.col("condition.icon").alias("cond_icon"),
        F.col("condition.code").alias("cond_code"),
        utc_wall_clock("sys_col_ingestion_datetime").alias("sys_col_ingestion_datetime"),
        F.col("source_file").alias("sys_col_filename"),
        F.lit(1).cast("bigint").alias("_rn"),
        F.col("landed_date").alias(RUN),
    )


def _newest() -> list[Column]:
    """Newest version first: latest ingestion stamp, then greatest row id."""
    return [F.desc("sys_col_ingestion_datetime"), F.desc("sys_col_row_guid")]


def first_loaded_versions(staged: DataFrame) -> DataFrame:
    """Insert-only winners of a set of runs: per fact key, the newest version
    of the earliest run holding the key (later runs never replace it)."""
    return latest_per_key(staged, ["fact_id"], [F.asc(RUN)] + _newest())


def last_loaded_versions(staged: DataFrame) -> DataFrame:
    """Upsert winners of a set of runs: per fact key, the newest version of
    the latest run holding the key."""
    return latest_per_key(staged, ["fact_id"], [F.desc(RUN)] + _newest())


def newest_versions(staged: DataFrame) -> DataFrame:
    """Full-refresh winners: per fact key, the newest version of all runs."""
    return latest_per_key(staged, ["fact_id"], _newest())


def version_ranking(raw: DataFrame) -> DataFrame:
    """Number every raw version of each fact key, newest first."""
    keyed = raw.select(
        fact_key().alias("fact_id"), "sys_col_row_guid", "sys_col_ingestion_datetime"
    )
    ranked = rank_versions(keyed, ["fact_id"], _newest())
    versions = F.count(F.lit(1)).over(_by_fact()).cast("bigint")
    return ranked.select("fact_id", "version", versions.alias("versions"),
                         "sys_col_row_guid", "sys_col_ingestion_datetime")


def _by_fact():
    from pyspark.sql import Window

    return Window.partitionBy("fact_id")


def bronze_rows(raw_to_bronze: DataFrame) -> DataFrame:
    """Bronze: raw_to_bronze with every non-system text column cleaned."""
    return standardise_text_columns(raw_to_bronze)


def dimension(bronze: DataFrame, name: str) -> DataFrame:
    """One of the three dimensions from bronze rows (already cleaned)."""
    _, attrs = DIMENSIONS[name]
    return dimension_rows(bronze, attrs)


def fact_rows(bronze: DataFrame) -> DataFrame:
    """Fact columns from bronze rows: local timestamp, hour, month and the
    three hashed dimension keys; the dimension attributes are dropped."""
    ts = local_timestamp("time")
    with_time = bronze.withColumns({
        "timestamp": ts,
        "hour": F.hour(ts).cast("bigint"),
        "month": F.month(ts).cast("bigint"),
    })
    keyed = with_dimension_keys(with_time, {fk: attrs for fk, attrs in DIMENSIONS.values()})
    extra = [RUN] if RUN in bronze.columns else []
    return keyed.select(*FACT_COLUMNS, *extra)


def bronze_columns(df: DataFrame) -> DataFrame:
    extra = [RUN] if RUN in df.columns else []
    return df.select(*BRONZE_COLUMNS, *extra)


def hourly_averages(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Daily cycle: mean of the 15 measures by local hour and location.

    Means are taken per location id, then joined to the location dimension
    (inner, so facts without a dimension row drop out); the join meets one
    row per group and Spark broadcasts the dimension only under its size
    threshold. Days are pooled; ``wind_degree`` is averaged as a plain number.
    """
    return _calendar_averages(fact, dim_location, "hour")


def hourly_cycle(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """The hourly averages with the number of facts behind each row."""
    counts = fact.groupBy("hour", "location_id").agg(
        F.count(F.lit(1)).alias("facts"), *[F.avg(m).alias(m) for m in AVERAGED_MEASURES])
    named = counts.join(dim_location.select(F.col("id").alias("location_id"), "location"), "location_id", "inner")
    return named.select("hour", "location", "facts", *AVERAGED_MEASURES)


def monthly_averages(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Seasonal cycle: mean of the 15 measures by local month and location.

    Months of different years are pooled.
    """
    return _calendar_averages(fact, dim_location, "month")


def _calendar_averages(fact: DataFrame, dim_location: DataFrame, part: str) -> DataFrame:
    # Aggregate on the key first: a location id stands for exactly one
    # cleaned text, so the join then meets one row per group, not per fact.
    means = grouped_means(fact, [part, "location_id"], AVERAGED_MEASURES)
    named = means.join(dim_location.select(F.col("id").alias("location_id"), "location"), "location_id", "inner")
    return named.select(part, "location", *AVERAGED_MEASURES).orderBy(
        F.asc_nulls_last("location"), F.asc_nulls_last(part)
    )


def wide_facts(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Each fact joined to its three dimensions (inner joins)."""
    out = fact.select("fact_id", "timestamp", "hour", "month", "location_id", "wind_dir_id",
                      "condition_id", "temp_c", "precip_mm", "chance_of_rain", "wind_kph",
                      "sys_col_ingestion_datetime")
    for name, (fk, attrs) in DIMENSIONS.items():
        d = dims[name].select(F.col("id").alias(fk), *attrs)
        out = out.join(d, fk, "inner")
    return out.select("fact_id", "timestamp", "hour", "month", "location", "wind_dir", "cond_text",
                      "cond_icon", "cond_code", "temp_c", "precip_mm", "chance_of_rain", "wind_kph",
                      "sys_col_ingestion_datetime")


def revision_spread(raw: DataFrame) -> DataFrame:
    """How much forecasts of one hour were revised: per fact key holding more
    than one distinct row id, the number of versions and the lowest, highest
    and spread of forecast temperature across them.

    One hash aggregation on the fact key; repeated copies of a row count
    once (distinct row ids), NULL temperatures are skipped.
    """
    keyed = raw.select(fact_key().alias("fact_id"), "location", "time_epoch", "sys_col_row_guid", "temp_c")
    g = keyed.groupBy("fact_id").agg(
        F.first("location").alias("location"),
        F.first("time_epoch").alias("time_epoch"),
        F.count_distinct("sys_col_row_guid").cast("bigint").alias("versions"),
        F.min("temp_c").alias("min_temp_c"),
        F.max("temp_c").alias("max_temp_c"),
    )
    return g.where(F.col("versions") > 1).select(
        "fact_id", "location", "time_epoch", "versions", "min_temp_c", "max_temp_c",
        (F.col("max_temp_c") - F.col("min_temp_c")).alias("temp_spread"))


def missing_fact_hours(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Per location and local day with facts, the local hours 0-23 that have
    none: gaps left by failed fetches or by late files kept out of the fact.

    The set of hours per (location id, day) holds at most 24 values, so it is
    collected per group after a partial aggregation; the location text is
    joined on after aggregating. On a day the clocks skip an hour that hour
    is reported missing, since it has no wall-clock time.
    """
    per_day = fact.groupBy("location_id", F.to_date("timestamp").alias("local_date")).agg(
        F.collect_set("hour").alias("hours"))
    all_hours = F.sequence(F.lit(0).cast("bigint"), F.lit(23).cast("bigint"))
    gaps = per_day.select("location_id", "local_date", F.size("hours").cast("bigint").alias("hours_present"),
                          F.array_sort(F.array_except(all_hours, F.col("hours"))).alias("missing_hours"))
    named = gaps.where(F.size("missing_hours") > 0).join(
        dim_location.select(F.col("id").alias("location_id"), "location"), "location_id", "inner")
    return named.select("location", "local_date", "hours_present", "missing_hours")
