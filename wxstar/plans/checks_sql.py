"""Expected-result SQL (DuckDB dialect) for the raw-zone checks and audits.

The check catalogue is data, so the checks are stated over a long form of
the raw zone: one row per (raw row, column) with the value as text and as a
number, joined to the rules by column name.
"""

from __future__ import annotations

from wxstar.schemas import RAW_ZONE_SCHEMA

# Trim Unicode space separators at both ends, then lower-case.
_N = "lower(regexp_replace({0}, '^\\p{{Zs}}+|\\p{{Zs}}+$', '', 'g'))"

_NUMERIC = {"LongType", "DoubleType"}


def _long_form() -> str:
    parts = []
    for f in RAW_ZONE_SCHEMA.fields:
        if f.name == "condition":
            continue
        kind = type(f.dataType).__name__
        num = f"CAST({f.name} AS DOUBLE)" if kind in _NUMERIC else "CAST(NULL AS DOUBLE)"
        parts.append(
            f"SELECT rid, '{f.name}' AS column_name, CAST({f.name} AS VARCHAR) AS txt, {num} AS num, "
            f"{f.name} IS NULL AS is_null, sys_col_row_guid, location, time_epoch FROM numbered")
    return "\nUNION ALL ".join(parts)


RAW_LONG_CTE = f"""numbered AS (SELECT row_number() OVER () AS rid, * FROM raw_hourly),
long_form AS ({_long_form()}),
bound AS (SELECT r.*, v.* EXCLUDE (column_name) FROM check_rules r JOIN long_form v USING (column_name)),
repeated AS (
  SELECT column_name, txt FROM bound WHERE rule_kind = 'unique' AND NOT is_null
  GROUP BY column_name, txt HAVING count(*) > 1
),
offending AS (
  SELECT b.rule_id, b.column_name, b.rid, b.sys_col_row_guid, b.location, b.time_epoch FROM bound b
  WHERE (b.rule_kind = 'not_null' AND b.is_null)
     OR (b.rule_kind = 'accepted_values' AND NOT b.is_null AND (
           (b.quote AND NOT list_contains(b.accepted_values, b.txt))
        OR (NOT b.quote AND NOT list_contains(list_transform(b.accepted_values, lambda x: CAST(x AS DOUBLE)), b.num))))
     OR (b.rule_kind = 'accepted_range' AND NOT b.is_null AND (
           isnan(b.num)
        OR (b.min_value IS NOT NULL AND (CASE WHEN b.inclusive THEN b.num < b.min_value ELSE b.num <= b.min_value END))
        OR (b.max_value IS NOT NULL AND (CASE WHEN b.inclusive THEN b.num > b.max_value ELSE b.num >= b.max_value END))))
     OR (b.rule_kind = 'unique' AND EXISTS (
           SELECT 1 FROM repeated p WHERE p.column_name = b.column_name AND p.txt = b.txt))
)"""

RAW_ZONE_CHECKS_SQL = f"""WITH {RAW_LONG_CTE},
applicable AS (SELECT DISTINCT rule_id, column_name, rule_kind FROM bound)
SELECT 'raw_hourly' AS table_name, a.rule_id, a.column_name, a.rule_kind,
       CAST(count(o.rid) AS BIGINT) AS failures, count(o.rid) = 0 AS passed
FROM applicable a LEFT JOIN offending o ON a.rule_id = o.rule_id
GROUP BY a.rule_id, a.column_name, a.rule_kind"""

CHECK_OFFENDER_ROWS_SQL = f"""WITH {RAW_LONG_CTE}
SELECT CAST(rule_id AS BIGINT) AS rule_id, column_name, sys_col_row_guid, location, time_epoch FROM offending"""

UNACCEPTED_VALUES_SQL = f"""WITH {RAW_LONG_CTE}
SELECT CAST(o.rule_id AS BIGINT) AS rule_id, o.column_name, v.txt AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM offending o JOIN check_rules r ON o.rule_id = r.rule_id
JOIN long_form v ON v.rid = o.rid AND v.column_name = o.column_name
WHERE r.rule_kind = 'accepted_values'
GROUP BY o.rule_id, o.column_name, v.txt"""

REPEATED_ROW_GUIDS_SQL = """SELECT sys_col_row_guid, CAST(count(*) AS BIGINT) AS occurrences,
       min(source_file) AS source_file, min(landed_date) AS landed_date
FROM raw_hourly WHERE sys_col_row_guid IS NOT NULL
GROUP BY sys_col_row_guid HAVING count(*) > 1"""

LATE_LANDED_FILES_SQL = """SELECT source_file, landed_date, ingested_at,
       CAST(landed_date - CAST(timezone('UTC', ingested_at) AS DATE) AS BIGINT) AS days_late, row_count
FROM (SELECT source_file, landed_date, min(sys_col_ingestion_datetime) AS ingested_at,
             CAST(count(*) AS BIGINT) AS row_count
      FROM raw_hourly GROUP BY source_file, landed_date)
WHERE landed_date > CAST(timezone('UTC', ingested_at) AS DATE)"""

LOCATION_SPELLING_VARIANTS_SQL = f"""WITH per AS (
  SELECT {_N.format("location")} AS clean_location, location,
         CAST(count(DISTINCT time_epoch) AS BIGINT) AS fact_keys, CAST(count(*) AS BIGINT) AS row_count
  FROM raw_hourly GROUP BY location
)
SELECT clean_location, location, fact_keys, row_count FROM per
WHERE clean_location IN (SELECT clean_location FROM per GROUP BY clean_location HAVING count(*) > 1)"""

CONDITION_CODE_CONFLICTS_SQL = f"""WITH c AS (
  SELECT condition.code AS cond_code, {_N.format("condition.text")} AS text
  FROM raw_hourly WHERE condition IS NOT NULL AND condition.code IS NOT NULL
)
SELECT cond_code, list_sort(list(DISTINCT text) FILTER (WHERE text IS NOT NULL)) AS texts,
       CAST(count(*) AS BIGINT) AS row_count
FROM c GROUP BY cond_code
HAVING count(DISTINCT text) >= 2"""
