"""Ready-to-run jobs over a folder of input tables.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the inputs as
``{name}.parquet`` (``raw_hourly``, ``api_responses``, ``fetch_configs``,
``check_rules``). Jobs that keep state (the warehouse, stream progress,
audit tables) keep it under the session's checkpoint folder, in a place
derived from the input path, so a second job over the same inputs reuses
the warehouse the first one built and applies only pending runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.operators import quality
from wxstar.plans import audits, checks, compaction, ingest, models, responses, summaries
from wxstar.plans.warehouse import RevisionLoad, Warehouse
from wxstar.schemas import LANDED_SCHEMA
from wxstar.session import day_files, fresh_dir, input_state, is_folder, stored_dir, table_path, work_dir
from wxstar.sources.raw_zone import raw_hourly, spread
from wxstar.streaming import runners


# ------------------------------------------------------------------ warehouse
def incremental_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse built run by run from ``raw_hourly``, brought up to date."""
    raw_path = table_path(tables_dir, "raw_hourly")
    wh = Warehouse(spark, stored_dir(spark, "warehouse", raw_path))
    wh.follow(raw_hourly(spark, tables_dir), input_state(spark, raw_path), day_files(spark, raw_path))
    return wh


def full_refresh_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The warehouse rebuilt from the whole raw zone in one run."""
    raw_path = table_path(tables_dir, "raw_hourly")
    wh = Warehouse(spark, stored_dir(spark, "warehouse-full", raw_path))
    wh.full_refresh(raw_hourly(spark, tables_dir))
    wh.publish_views()
    return wh


def raw_to_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only raw-to-bronze table: one row per fact key, the newest
    version within the run that first loaded it."""
    return incremental_warehouse(spark, tables_dir).table("raw_to_bronze")


def bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze: raw_to_bronze with its text columns standardised."""
    return incremental_warehouse(spark, tables_dir).table("bronze")


def dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location dimension: one row per distinct cleaned location, keyed by its hash."""
    return incremental_warehouse(spark, tables_dir).table("dim_location")


def dim_wind_dir(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind-direction dimension: one row per cleaned compass label (NULL gets key -1)."""
    return incremental_warehouse(spark, tables_dir).table("dim_wind_dir")


def dim_condition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition dimension: one row per cleaned (text, icon, code); a code alone is not a key."""
    return incremental_warehouse(spark, tables_dir).table("dim_condition")


def fact_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table loaded by ingestion-time high-water mark."""
    return incremental_warehouse(spark, tables_dir).table("fact_weather")


def location_hourly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily-cycle view: 15 measure means by location and local hour."""
    return incremental_warehouse(spark, tables_dir).publish_views()["location_hourly_averages"]


def location_monthly_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal view: 15 measure means by location and local month."""
    return incremental_warehouse(spark, tables_dir).publish_views()["location_monthly_averages"]


def hourly_averages_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly averages folded from per-run state instead of rescanning facts."""
    return incremental_warehouse(spark, tables_dir).hourly_averages_from_state()


def warehouse_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table and view after the incremental build, which also publishes the views."""
    warehouse = incremental_warehouse(spark, tables_dir)
    warehouse.publish_views()
    return warehouse.row_counts()


def warehouse_catch_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the landed dates that are new since the last call, and list which
    run added each stored row."""
    return incremental_warehouse(spark, tables_dir).stored_keys()


def warehouse_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table and view after a full rebuild."""
    return full_refresh_warehouse(spark, tables_dir).row_counts()


def raw_to_bronze_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_to_bronze rebuilt at once: the newest version of every key wins."""
    return full_refresh_warehouse(spark, tables_dir).table("raw_to_bronze")


def raw_to_bronze_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_to_bronze loaded run by run with upserts: the latest run holding
    a key decides its row. The table lasts: a later call applies new runs only."""
    raw_path = table_path(tables_dir, "raw_hourly")
    load = RevisionLoad(spark, stored_dir(spark, "revisions", raw_path))
    load.follow(raw_hourly(spark, tables_dir), input_state(spark, raw_path), day_files(spark, raw_path))
    return load.table()


def fact_weather_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact joined to its three dimensions."""
    wh = incremental_warehouse(spark, tables_dir)
    t = wh.tables()
    return models.wide_facts(t["fact_weather"], t)


def fact_hours_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and local day with facts, the local hours without one."""
    t = incremental_warehouse(spark, tables_dir).tables()
    return models.missing_fact_hours(t["fact_weather"], t["dim_location"])


def hwm_skipped_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows the fact's high-water mark kept out (late files)."""
    t = incremental_warehouse(spark, tables_dir).tables()
    skipped = t["bronze"].join(t["fact_weather"].select("fact_id"), "fact_id", "left_anti")
    return skipped.select("fact_id", "location", "time_epoch", "sys_col_ingestion_datetime",
                          "sys_col_filename")


def stale_bronze_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys whose stored bronze row is not the newest raw version."""
    t = incremental_warehouse(spark, tables_dir).tables()
    newest = models.newest_versions(models.stage_raw(raw_hourly(spark, tables_dir))).select(
        "fact_id", F.col("sys_col_row_guid").alias("newest_guid"),
        F.col("sys_col_ingestion_datetime").alias("newest_ingestion"))
    stored = t["bronze"].select("fact_id", F.col("sys_col_row_guid").alias("stored_guid"),
                                F.col("sys_col_ingestion_datetime").alias("stored_ingestion"))
    joined = stored.join(newest, "fact_id", "inner")
    return joined.where(~F.col("stored_guid").eqNullSafe(F.col("newest_guid"))).select(
        "fact_id", "stored_guid", "newest_guid", "stored_ingestion", "newest_ingestion")


def revision_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per forecast hour with several raw versions, the spread of its
    forecast temperature across the versions."""
    return models.revision_spread(raw_hourly(spark, tables_dir))


def version_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw version of each fact key numbered newest first."""
    return models.version_ranking(raw_hourly(spark, tables_dir))


def location_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's forecast per local calendar day."""
    t = incremental_warehouse(spark, tables_dir).tables()
    return summaries.location_daily_summary(t["fact_weather"], t["dim_location"])


def rain_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's unbroken spells of forecast rain."""
    t = incremental_warehouse(spark, tables_dir).tables()
    return summaries.rain_spells(t["fact_weather"], t["dim_location"])


def forecast_accuracy_by_lead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far temperature forecasts were from later observations, by lead time."""
    return summaries.forecast_accuracy_by_lead(raw_hourly(spark, tables_dir), current_conditions(spark, tables_dir))


def landing_unit_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses that more than one landing unit landed."""
    return audits.landing_unit_overlap(spark.read.parquet(table_path(tables_dir, "landing_log")))


def sent_request_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sent requests that differ from what was to be fetched, or hold an access key."""
    attempts = spark.read.parquet(table_path(tables_dir, "fetch_attempts"))
    return audits.sent_request_audit(attempts, spark.read.parquet(table_path(tables_dir, "api_responses")))


# ------------------------------------------------------------------ API replies
def _stored_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "api_responses"))


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API replies, spread over the cores: parsing bodies is the heavy part."""
    return spread(_stored_responses(spark, tables_dir), "response_id")


def _configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "fetch_configs"))


def records_at_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records at the default hourly path of every successful response."""
    return responses.records_at_path(_responses(spark, tables_dir))


def forecast_day_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per forecast day of every successful reply: daily summary and astronomy."""
    return responses.forecast_day_records(_responses(spark, tables_dir))


def current_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current-conditions block of every successful reply."""
    return responses.current_conditions(_responses(spark, tables_dir))


def response_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which place each location query resolved to, from the reply's location block."""
    return responses.response_locations(_responses(spark, tables_dir))


def infer_hour_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The JSON type of every hourly field across all replies, integers widened where needed."""
    return responses.infer_hour_schema(_responses(spark, tables_dir))


def forecast_hours_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly records of every forecast day, not only the first, under the declared record."""
    return responses.forecast_hours_all_days(_responses(spark, tables_dir))


def hour_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply, hourly fields missing, unknown or of the wrong type against the declared record."""
    return responses.hour_field_drift(_responses(spark, tables_dir))


def build_request_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fetch URL per enabled config, location percent-encoded, no key in it."""
    return ingest.request_urls(_configs(spark, tables_dir))


def quarantine_rejected_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reply that lands no hourly rows, with the first reason it fails."""
    return ingest.quarantine(_stored_responses(spark, tables_dir), _configs(spark, tables_dir))


def landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-fetch raw-zone file name of every reply."""
    return ingest.landing_paths(_stored_responses(spark, tables_dir), _configs(spark, tables_dir))


def landing_path_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing paths that two or more replies would write (one would overwrite the other)."""
    return ingest.landing_path_collisions(_stored_responses(spark, tables_dir), _configs(spark, tables_dir))


def fetch_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per config and status, with the latest error."""
    return ingest.fetch_error_summary(spark.read.parquet(table_path(tables_dir, "api_responses")))


def landing_zone(spark: SparkSession, tables_dir: str) -> str:
    """The lasting raw zone of the API replies in ``tables_dir``."""
    return stored_dir(spark, "landing", table_path(tables_dir, "api_responses"))


def ingest_raw_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the hourly records of every successful response and return the
    stored rows (row ids as stored). The zone lasts: a later call lands only
    new replies, and those that a corrected config gives other rows."""
    landed = ingest.catch_up(spark, _stored_responses(spark, tables_dir), _configs(spark, tables_dir), landing_zone(spark, tables_dir))
    recorded = spark.read.parquet(table_path(tables_dir, "api_responses")).select("response_id")
    return landed.join(recorded, "response_id", "left_semi").select(*LANDED_SCHEMA.fieldNames())


def strict_ingestion_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of every response if the first failure ends its scheduler run."""
    zone = work_dir(spark, "landing-strict", table_path(tables_dir, "api_responses"), table_path(tables_dir, "fetch_configs"))
    return ingest.strict_runs(spark, _stored_responses(spark, tables_dir), _configs(spark, tables_dir), zone)


def responses_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the API replies, load a warehouse from what was landed, and read
    the daily cycle per location with the number of facts behind it."""
    inputs = [table_path(tables_dir, name) for name in ("api_responses", "fetch_configs")]
    root = work_dir(spark, "replies-to-warehouse", *inputs)
    landed = ingest.land(spark, _stored_responses(spark, tables_dir), _configs(spark, tables_dir), f"{root}/zone", "batch", ingest.DATE_FOLDERS)
    wh = Warehouse(spark, f"{root}/warehouse")
    wh.build(ingest.as_raw_zone(landed))
    wh.publish_views()
    return models.hourly_cycle(wh.table("fact_weather"), wh.table("dim_location"))


# ------------------------------------------------------------------ checks
def _rules(spark: SparkSession, tables_dir: str) -> list:
    return quality.load_rules(spark.read.parquet(table_path(tables_dir, "check_rules")))


def raw_zone_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check catalogue run on the raw zone as stored; offenders kept."""
    audit = fresh_dir(spark, "audit-raw")
    return checks.run_suite(spark, {"raw_hourly": raw_hourly(spark, tables_dir)}, _rules(spark, tables_dir),
                            audit, keep={"raw_hourly": checks.RAW_AUDIT_COLUMNS})


def check_offender_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Offending raw rows of every failing check, one row per (rule, row),
    read back from the stored audit tables."""
    audit = fresh_dir(spark, "audit-raw")
    rules = _rules(spark, tables_dir)
    checks.run_suite(spark, {"raw_hourly": raw_hourly(spark, tables_dir)}, rules, audit,
                     keep={"raw_hourly": checks.RAW_AUDIT_COLUMNS})
    stored = checks.read_audit(spark, audit, "raw_hourly")
    names = spark.createDataFrame([(r.rule_id, r.column_name) for r in rules],
                                  "rule_id bigint, column_name string")
    return stored.join(F.broadcast(names), "rule_id", "inner").select(
        F.col("rule_id").cast("bigint"), "column_name", "sys_col_row_guid", "location", "time_epoch")


def data_check_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The check catalogue run on every warehouse table and view."""
    wh = incremental_warehouse(spark, tables_dir)
    targets = dict(wh.tables())
    targets.update(wh.views())
    return checks.run_suite(spark, targets, _rules(spark, tables_dir), fresh_dir(spark, "audit-warehouse"))


def repeated_row_guids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw row ids stamped more than once: files landed twice."""
    return checks.repeated_row_guids(raw_hourly(spark, tables_dir))


def unaccepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw value outside an accepted-values rule, with its row count."""
    return checks.unaccepted_values(raw_hourly(spark, tables_dir), _rules(spark, tables_dir))


def orphan_fact_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact foreign-key values without a dimension row, per key column."""
    t = incremental_warehouse(spark, tables_dir).tables()
    return checks.orphan_fact_keys(t["fact_weather"], t)


def check_rule_bindings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which catalogue rule applies to which column of the raw zone and of
    every warehouse table and view (by exact top-level column name)."""
    wh = Warehouse(spark, stored_dir(spark, "warehouse", table_path(tables_dir, "raw_hourly")))
    stored = spark.read.parquet(table_path(tables_dir, "raw_hourly"))
    catalogue = spark.read.parquet(table_path(tables_dir, "check_rules"))
    return checks.rule_bindings(catalogue, {"raw_hourly": stored, **wh.tables(), **wh.views()})


def late_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw files written to a partition later than the UTC date of their stamp."""
    return checks.late_landed_files(raw_hourly(spark, tables_dir))


def location_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw location spellings that clean to the same text, with their keys and rows."""
    return checks.location_spelling_variants(raw_hourly(spark, tables_dir))


def condition_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Condition codes seen with more than one cleaned text."""
    return checks.condition_code_conflicts(raw_hourly(spark, tables_dir))


def approx_fact_keys_per_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per raw spelling: exact rows and a sketch estimate of distinct forecast hours."""
    return checks.approx_fact_keys_per_location(raw_hourly(spark, tables_dir))


def approx_hourly_temp_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median temperature per location and local hour, bounded rank error."""
    t = incremental_warehouse(spark, tables_dir).tables()
    return checks.approx_hourly_temp_median(t["fact_weather"], t["dim_location"])


# ------------------------------------------------------------------ raw zone upkeep and streams
def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw zone rewritten as landed_date partitions of bounded files;
    returns the rows of the new version (identical to the input)."""
    raw_path = table_path(tables_dir, "raw_hourly")
    version = compaction.compact(spark, raw_hourly(spark, tables_dir), work_dir(spark, "compacted", raw_path))
    return compaction.read_compacted(spark, version)


#: Landed dates that a micro-batch applies while the stream catches up.
DATES_PER_BATCH = 128


def stream_warehouse(spark: SparkSession, tables_dir: str, dates_per_batch: int = DATES_PER_BATCH) -> Warehouse:
    """The warehouse kept current from the landed dates of the raw zone, read
    as a stream. A later call goes on with the new dates in the same tables."""
    raw_path, raw = table_path(tables_dir, "raw_hourly"), raw_hourly(spark, tables_dir)
    root = stored_dir(spark, "warehouse-stream", raw_path)
    wh = Warehouse(spark, root)
    files = day_files(spark, raw_path)
    found = wh.review(raw, input_state(spark, raw_path), files)
    if found.pending:
        if files is None and len(found.pending) > dates_per_batch:
            raw = runners.by_date(spark, raw, found.pending, fresh_dir(spark, "raw-by-date"))
        runners.announce_dates(spark, f"{root}/_dates", found.pending, wh.build_number)
        runners.build_from_stream(spark, wh, raw, f"{root}/_dates", f"{root}/_stream", found, dates_per_batch)
    return wh


def raw_to_bronze_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """raw_to_bronze kept current from the raw zone read as a stream."""
    return stream_warehouse(spark, tables_dir).table("raw_to_bronze")


def fact_weather_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fact_weather kept current from the raw zone read as a stream."""
    return stream_warehouse(spark, tables_dir).table("fact_weather")


def warehouse_stream_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of every table and view of the stream-built warehouse."""
    return stream_warehouse(spark, tables_dir).row_counts()


def ingest_raw_hourly_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rows landed from the API replies read as a file stream."""
    path = table_path(tables_dir, "api_responses")
    zone = work_dir(spark, "landing-stream", path, table_path(tables_dir, "fetch_configs"))
    schema = spark.read.parquet(path).schema
    # A file stream reads folders: the table's own, or the one its single file is in.
    folder, glob = (path, None) if is_folder(spark, path) else (tables_dir, "api_responses.parquet")
    runners.land_from_stream(spark, folder, schema, _configs(spark, tables_dir), zone, f"{zone}/_stream", file_glob=glob)
    return ingest.read_landed(spark, zone).select(*LANDED_SCHEMA.fieldNames())
