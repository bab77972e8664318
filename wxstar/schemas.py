"""Declared schemas of the forecast feed and of the warehouse tables.

The raw zone is always read and written under these schemas: inferring a
schema per file would let one all-integer batch of a float field (``uv``)
make the zone unreadable.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The hourly forecast record as the API sends it, in the API's field order.
CONDITION_TYPE = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("icon", T.StringType()),
    T.StructField("code", T.LongType()),
])

HOUR_FIELDS: list[tuple[str, T.DataType]] = [
    ("time_epoch", T.LongType()),
    ("time", T.StringType()),
    ("temp_c", T.DoubleType()),
    ("temp_f", T.DoubleType()),
    ("is_day", T.LongType()),
    ("condition", CONDITION_TYPE),
    ("wind_mph", T.DoubleType()),
    ("wind_kph", T.DoubleType()),
    ("wind_degree", T.LongType()),
    ("wind_dir", T.StringType()),
    ("pressure_mb", T.DoubleType()),
    ("pressure_in", T.DoubleType()),
    ("precip_mm", T.DoubleType()),
    ("precip_in", T.DoubleType()),
    ("snow_cm", T.DoubleType()),
    ("humidity", T.LongType()),
    ("cloud", T.LongType()),
    ("feelslike_c", T.DoubleType()),
    ("feelslike_f", T.DoubleType()),
    ("windchill_c", T.DoubleType()),
    ("windchill_f", T.DoubleType()),
    ("heatindex_c", T.DoubleType()),
    ("heatindex_f", T.DoubleType()),
    ("dewpoint_c", T.DoubleType()),
    ("dewpoint_f", T.DoubleType()),
    ("will_it_rain", T.LongType()),
    ("chance_of_rain", T.LongType()),
    ("will_it_snow", T.LongType()),
    ("chance_of_snow", T.LongType()),
    ("vis_km", T.DoubleType()),
    ("vis_miles", T.DoubleType()),
    ("gust_mph", T.DoubleType()),
    ("gust_kph", T.DoubleType()),
    ("uv", T.DoubleType()),
]
HOUR_COLUMNS = [n for n, _ in HOUR_FIELDS]
HOUR_SCHEMA = T.StructType([T.StructField(n, t) for n, t in HOUR_FIELDS])

# Lineage stamped on every landed row.
LINEAGE_FIELDS: list[tuple[str, T.DataType]] = [
    ("location", T.StringType()),
    ("sys_col_row_guid", T.StringType()),
    ("sys_col_batch_guid", T.StringType()),
    ("sys_col_ingestion_datetime", T.TimestampType()),
]
LANDED_SCHEMA = T.StructType(HOUR_SCHEMA.fields + [T.StructField(n, t) for n, t in LINEAGE_FIELDS])

# The raw zone adds where each row was landed.
RAW_ZONE_SCHEMA = T.StructType(LANDED_SCHEMA.fields + [
    T.StructField("source_file", T.StringType()),
    T.StructField("landed_date", T.DateType()),
])

# The fifteen measures averaged by the hour-of-day and month-of-year views.
AVERAGED_MEASURES = [
    "temp_c", "wind_kph", "gust_kph", "wind_degree", "precip_mm", "chance_of_rain", "snow_cm",
    "chance_of_snow", "humidity", "cloud", "feelslike_c", "windchill_c", "heatindex_c",
    "dewpoint_c", "vis_km",
]

# Columns of raw_to_bronze and bronze, in table order.
BRONZE_COLUMNS = (
    ["fact_id"]
    + [c for c in HOUR_COLUMNS if c != "condition"]
    + ["location", "sys_col_row_guid", "sys_col_batch_guid", "cond_text", "cond_icon", "cond_code",
       "sys_col_ingestion_datetime", "sys_col_filename", "_rn"]
)

# Columns of fact_weather, in table order.
FACT_COLUMNS = (
    [c for c in BRONZE_COLUMNS if c not in ("location", "wind_dir", "cond_text", "cond_icon", "cond_code")]
    + ["timestamp", "hour", "month", "location_id", "condition_id", "wind_dir_id"]
)
