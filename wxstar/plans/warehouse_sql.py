"""Expected-result SQL (DuckDB dialect) for the warehouse models.

Each constant states, over a view named ``raw_hourly``, what one model
returns after the run-by-run build, written the plain way: one window per
rule, no storage. Tests run them in DuckDB and compare with the Spark jobs.
Runs are landed_date partitions applied in ascending order.
"""

from __future__ import annotations

# Key of a text: first 15 hex digits of its MD5 as an integer, -1 if null.
_K = "coalesce(('0x' || substr(md5({0}), 1, 15))::BIGINT, -1)"
# Trim Unicode space separators at both ends, then lower-case.
_N = "lower(regexp_replace({0}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g'))"

_PAYLOAD = (
    "time_epoch, time, temp_c, temp_f, is_day, wind_mph, wind_kph, wind_degree, wind_dir, "
    "pressure_mb, pressure_in, precip_mm, precip_in, snow_cm, humidity, cloud, feelslike_c, "
    "feelslike_f, windchill_c, windchill_f, heatindex_c, heatindex_f, dewpoint_c, dewpoint_f, "
    "will_it_rain, chance_of_rain, will_it_snow, chance_of_snow, vis_km, vis_miles, gust_mph, "
    "gust_kph, uv"
)

STAGED_CTE = f"""staged AS (
  SELECT {_K.format("CAST(time_epoch AS VARCHAR) || '_' || location")} AS fact_id,
         {_PAYLOAD}, location, sys_col_row_guid, sys_col_batch_guid,
         condition.text AS cond_text, condition.icon AS cond_icon, condition.code AS cond_code,
         timezone('UTC', sys_col_ingestion_datetime) AS sys_col_ingestion_datetime,
         source_file AS sys_col_filename, CAST(1 AS BIGINT) AS _rn, landed_date AS run
  FROM raw_hourly
)"""

_BRONZE_COLS = (
    f"fact_id, {_PAYLOAD}, location, sys_col_row_guid, sys_col_batch_guid, cond_text, cond_icon, "
    "cond_code, sys_col_ingestion_datetime, sys_col_filename, _rn"
)

# Insert-only across runs: the earliest run holding a key wins; within it
# the newest stamp, then the greatest row id.
RAW_TO_BRONZE_CTE = STAGED_CTE + """,
r2b_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fact_id
      ORDER BY run, sys_col_ingestion_datetime DESC, sys_col_row_guid DESC) AS pick
  FROM staged
),
raw_to_bronze AS (SELECT * EXCLUDE (pick) FROM r2b_ranked WHERE pick = 1)"""

_CLEANED = ", ".join(
    _N.format(c) + f" AS {c}" if c in ("time", "wind_dir", "location", "cond_text", "cond_icon") else c
    for c in [c.strip() for c in _BRONZE_COLS.split(",")]
)

BRONZE_CTE = RAW_TO_BRONZE_CTE + f""",
bronze AS (SELECT {_CLEANED}, run FROM raw_to_bronze)"""

DIMS_CTE = BRONZE_CTE + f""",
dim_location AS (
  SELECT DISTINCT {_K.format("location")} AS id, location FROM bronze
),
dim_wind_dir AS (
  SELECT DISTINCT {_K.format("wind_dir")} AS id, wind_dir FROM bronze
),
dim_condition AS (
  SELECT id, cond_text, cond_icon, cond_code FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_run, cond_text NULLS FIRST,
        cond_icon NULLS FIRST, cond_code NULLS FIRST) AS pick
    FROM (SELECT {_K.format("cond_text || '_' || cond_icon || '_' || CAST(cond_code AS VARCHAR)")} AS id,
                 cond_text, cond_icon, cond_code, min(run) AS first_run
          FROM bronze GROUP BY ALL))
  WHERE pick = 1
)"""

# The mark of a run is the latest stamp loaded by any earlier run; a row
# enters the fact when there is no mark yet or its stamp is above it.
FACT_CTE = DIMS_CTE + f""",
run_top AS (SELECT run, max(sys_col_ingestion_datetime) AS top FROM bronze GROUP BY run),
run_mark AS (
  SELECT run, max(top) OVER (ORDER BY run ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
  FROM run_top
),
fact_weather AS (
  SELECT b.* EXCLUDE (location, wind_dir, cond_text, cond_icon, cond_code, run),
         strptime(b.time, '%Y-%m-%d %H:%M') AS timestamp,
         CAST(hour(strptime(b.time, '%Y-%m-%d %H:%M')) AS BIGINT) AS hour,
         CAST(month(strptime(b.time, '%Y-%m-%d %H:%M')) AS BIGINT) AS month,
         {_K.format("b.location")} AS location_id,
         {_K.format("b.cond_text || '_' || b.cond_icon || '_' || CAST(b.cond_code AS VARCHAR)")} AS condition_id,
         {_K.format("b.wind_dir")} AS wind_dir_id
  FROM bronze b JOIN run_mark m ON b.run = m.run
  WHERE m.mark IS NULL OR b.sys_col_ingestion_datetime > m.mark
)"""

_MEASURES = ("temp_c, wind_kph, gust_kph, wind_degree, precip_mm, chance_of_rain, snow_cm, "
             "chance_of_snow, humidity, cloud, feelslike_c, windchill_c, heatindex_c, dewpoint_c, vis_km")
_MEANS = ", ".join(f"CAST(avg({m.strip()}) AS DOUBLE) AS {m.strip()}" for m in _MEASURES.split(","))

VIEWS_CTE = FACT_CTE + f""",
location_hourly_averages AS (
  SELECT f.hour, d.location, {_MEANS}
  FROM fact_weather f JOIN dim_location d ON f.location_id = d.id
  GROUP BY f.hour, d.location
),
location_monthly_averages AS (
  SELECT f.month, d.location, {_MEANS}
  FROM fact_weather f JOIN dim_location d ON f.location_id = d.id
  GROUP BY f.month, d.location
)"""

RAW_TO_BRONZE_SQL = f"WITH {RAW_TO_BRONZE_CTE} SELECT {_BRONZE_COLS} FROM raw_to_bronze"
BRONZE_SQL = f"WITH {BRONZE_CTE} SELECT * EXCLUDE (run) FROM bronze"
DIM_LOCATION_SQL = f"WITH {DIMS_CTE} SELECT * FROM dim_location"
DIM_WIND_DIR_SQL = f"WITH {DIMS_CTE} SELECT * FROM dim_wind_dir"
DIM_CONDITION_SQL = f"WITH {DIMS_CTE} SELECT * FROM dim_condition"
FACT_WEATHER_SQL = f"WITH {FACT_CTE} SELECT * FROM fact_weather"
LOCATION_HOURLY_AVERAGES_SQL = (
    f"WITH {VIEWS_CTE} SELECT * FROM location_hourly_averages ORDER BY location, hour")
LOCATION_MONTHLY_AVERAGES_SQL = (
    f"WITH {VIEWS_CTE} SELECT * FROM location_monthly_averages ORDER BY location, month")

WAREHOUSE_ROW_COUNTS_SQL = f"""WITH {VIEWS_CTE}
SELECT 'raw_to_bronze' AS table_name, count(*)::BIGINT AS row_count FROM raw_to_bronze
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_wind_dir', count(*) FROM dim_wind_dir
UNION ALL SELECT 'dim_condition', count(*) FROM dim_condition
UNION ALL SELECT 'fact_weather', count(*) FROM fact_weather
UNION ALL SELECT 'location_hourly_averages', count(*) FROM location_hourly_averages
UNION ALL SELECT 'location_monthly_averages', count(*) FROM location_monthly_averages"""

# Full refresh: the newest version of every key over all runs; every bronze
# row reaches the fact.
_FULL_R2B_CTE = STAGED_CTE + """,
r2b_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY fact_id
      ORDER BY sys_col_ingestion_datetime DESC, sys_col_row_guid DESC) AS pick
  FROM staged
),
raw_to_bronze AS (SELECT * EXCLUDE (pick) FROM r2b_ranked WHERE pick = 1)"""

RAW_TO_BRONZE_FULL_REFRESH_SQL = f"WITH {_FULL_R2B_CTE} SELECT {_BRONZE_COLS} FROM raw_to_bronze"

WAREHOUSE_FULL_REFRESH_SQL = (
    WAREHOUSE_ROW_COUNTS_SQL.replace(RAW_TO_BRONZE_CTE, _FULL_R2B_CTE)
    .replace("WHERE m.mark IS NULL OR b.sys_col_ingestion_datetime > m.mark", "")
)

# Upserts across runs: the latest run holding a key wins.
RAW_TO_BRONZE_REVISIONS_SQL = RAW_TO_BRONZE_SQL.replace(
    "ORDER BY run, sys_col_ingestion_datetime DESC", "ORDER BY run DESC, sys_col_ingestion_datetime DESC")

FACT_WEATHER_WIDE_SQL = f"""WITH {FACT_CTE}
SELECT f.fact_id, f.timestamp, f.hour, f.month, l.location, w.wind_dir, c.cond_text, c.cond_icon,
       c.cond_code, f.temp_c, f.precip_mm, f.chance_of_rain, f.wind_kph, f.sys_col_ingestion_datetime
FROM fact_weather f
JOIN dim_location l ON f.location_id = l.id
JOIN dim_wind_dir w ON f.wind_dir_id = w.id
JOIN dim_condition c ON f.condition_id = c.id"""

HWM_SKIPPED_ROWS_SQL = f"""WITH {FACT_CTE}
SELECT b.fact_id, b.location, b.time_epoch, b.sys_col_ingestion_datetime, b.sys_col_filename
FROM bronze b ANTI JOIN fact_weather f ON b.fact_id = f.fact_id"""

STALE_BRONZE_VERSIONS_SQL = f"""WITH {BRONZE_CTE},
newest AS (
  SELECT fact_id, sys_col_row_guid, sys_col_ingestion_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY fact_id
        ORDER BY sys_col_ingestion_datetime DESC, sys_col_row_guid DESC) AS pick FROM staged)
  WHERE pick = 1
)
SELECT b.fact_id, b.sys_col_row_guid AS stored_guid, n.sys_col_row_guid AS newest_guid,
       b.sys_col_ingestion_datetime AS stored_ingestion, n.sys_col_ingestion_datetime AS newest_ingestion
FROM bronze b JOIN newest n ON b.fact_id = n.fact_id
WHERE b.sys_col_row_guid IS DISTINCT FROM n.sys_col_row_guid"""

VERSION_RANKING_SQL = f"""SELECT fact_id,
  CAST(row_number() OVER (PARTITION BY fact_id
      ORDER BY sys_col_ingestion_datetime DESC, sys_col_row_guid DESC) AS BIGINT) AS version,
  CAST(count(*) OVER (PARTITION BY fact_id) AS BIGINT) AS versions,
  sys_col_row_guid, sys_col_ingestion_datetime
FROM (SELECT {_K.format("CAST(time_epoch AS VARCHAR) || '_' || location")} AS fact_id,
             sys_col_row_guid, sys_col_ingestion_datetime FROM raw_hourly)"""

REVISION_SPREAD_SQL = f"""SELECT fact_id, min(location) AS location, min(time_epoch) AS time_epoch,
  CAST(count(DISTINCT sys_col_row_guid) AS BIGINT) AS versions, min(temp_c) AS min_temp_c,
  max(temp_c) AS max_temp_c, max(temp_c) - min(temp_c) AS temp_spread
FROM (SELECT {_K.format("CAST(time_epoch AS VARCHAR) || '_' || location")} AS fact_id, * FROM raw_hourly)
GROUP BY fact_id HAVING count(DISTINCT sys_col_row_guid) > 1"""

MISSING_FACT_HOURS_SQL = f"""WITH {FACT_CTE},
per_day AS (
  SELECT location_id, CAST(timestamp AS DATE) AS local_date, list(DISTINCT hour) AS hours
  FROM fact_weather GROUP BY location_id, CAST(timestamp AS DATE)
)
SELECT d.location, p.local_date, CAST(len(p.hours) AS BIGINT) AS hours_present,
       list_sort(list_filter(range(24), lambda h: NOT list_contains(p.hours, h))) AS missing_hours
FROM per_day p JOIN dim_location d ON p.location_id = d.id
WHERE len(p.hours) < 24"""
