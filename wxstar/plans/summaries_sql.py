"""Expected-result SQL (DuckDB dialect) for the summaries and audits."""

from __future__ import annotations

from wxstar.plans.warehouse_sql import FACT_CTE

LANDING_UNIT_OVERLAP_SQL = """
SELECT response_id, list_sort(list(DISTINCT unit_id)) AS unit_ids,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landing_log WHERE state = 'committed' AND row_count > 0
GROUP BY response_id HAVING count(DISTINCT unit_id) > 1
"""

_PLACE_HOURS = f"""WITH {FACT_CTE},
place_hours AS (
  SELECT f.*, d.location FROM fact_weather f JOIN dim_location d ON f.location_id = d.id
  QUALIFY row_number() OVER (PARTITION BY d.location, f.time_epoch
      ORDER BY f.sys_col_ingestion_datetime DESC, f.sys_col_row_guid DESC) = 1
)"""

LOCATION_DAILY_SUMMARY_SQL = _PLACE_HOURS + """
SELECT location, CAST("timestamp" AS DATE) AS date, count(*) AS hours, max(temp_c) AS maxtemp_c,
       min(temp_c) AS mintemp_c, avg(temp_c) AS avgtemp_c, max(wind_kph) AS maxwind_kph,
       sum(precip_mm) AS totalprecip_mm, sum(snow_cm) AS totalsnow_cm, avg(humidity) AS avghumidity,
       max(chance_of_rain) AS daily_chance_of_rain, max(chance_of_snow) AS daily_chance_of_snow, max(uv) AS uv
FROM place_hours GROUP BY ALL
"""

# A wet hour without a wet hour 3600 seconds before it begins a spell.
RAIN_SPELLS_SQL = _PLACE_HOURS + """,
wet AS (SELECT * FROM place_hours WHERE precip_mm > 0 AND NOT isnan(precip_mm)),
starts AS (
  SELECT location, time_epoch, "timestamp" FROM wet w
  WHERE NOT EXISTS (SELECT 1 FROM wet p WHERE p.location = w.location AND p.time_epoch = w.time_epoch - 3600)
)
SELECT s.location, s.time_epoch AS start_epoch, max(w.time_epoch) AS end_epoch, s."timestamp" AS start_time,
       count(*) AS hours, sum(w.precip_mm) AS total_precip_mm, max(w.precip_mm) AS max_precip_mm
FROM wet w ASOF JOIN starts s ON w.location = s.location AND w.time_epoch >= s.time_epoch
GROUP BY s.location, s.time_epoch, s."timestamp"
"""
