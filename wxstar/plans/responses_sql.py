"""Expected-result SQL (DuckDB dialect) for request URLs and landing paths."""

from __future__ import annotations

# Slug: runs of characters outside ASCII letters and digits become '_'.
_SLUG = "lower(regexp_replace({0}, '[^A-Za-z0-9]+', '_', 'g'))"

BUILD_REQUEST_URLS_SQL = """SELECT config_id, location, request_type,
  'https://api.weather.example/v1/' || request_type || '.json?q=' || url_encode(location) || '&aqi=no' AS url
FROM fetch_configs WHERE enabled"""

LANDING_PATHS_SQL = f"""WITH p AS (
  SELECT r.response_id, {_SLUG.format("r.location")} AS location_slug,
         strftime(timezone('UTC', r.requested_at), '%Y%m%d_%H%M%S') || '_' || r.request_type || '_'
           || {_SLUG.format("r.location")} || '.parquet' AS file_name,
         regexp_replace(c.save_dir, '/+$', '') AS save_dir
  FROM api_responses r LEFT JOIN fetch_configs c ON r.config_id = c.config_id
)
SELECT response_id, location_slug, file_name, save_dir || '/' || location_slug || '/' || file_name AS landing_path
FROM p"""

LANDING_PATH_COLLISIONS_SQL = f"""WITH p AS ({LANDING_PATHS_SQL})
SELECT landing_path, CAST(count(*) AS BIGINT) AS responses, list_sort(list(response_id)) AS response_ids
FROM p WHERE landing_path IS NOT NULL
GROUP BY landing_path HAVING count(*) >= 2"""

FETCH_ERROR_SUMMARY_SQL = """SELECT config_id, http_status, CAST(count(*) AS BIGINT) AS failures,
       min(requested_at) AS first_failed_at, max(requested_at) AS last_failed_at,
       arg_max(error_text, (requested_at, response_id)) AS last_error
FROM api_responses WHERE http_status IS NULL OR http_status <> 200
GROUP BY config_id, http_status"""
