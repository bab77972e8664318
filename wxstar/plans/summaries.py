"""What the stored forecasts say: daily summaries, spells of rain, and how
close forecasts came to what was observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.functions.columns import clean_text
from wxstar.operators.versions import latest_per_key

HOUR = 3600


def place_hours(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Facts with their location's name, one per place and hour.

    Spellings of one place are separate facts; the latest ingested one stays.
    Location ids stand for cleaned names, so the rows are reduced on the id,
    before the names are joined on.
    """
    order = [F.desc("sys_col_ingestion_datetime"), F.desc("sys_col_row_guid")]
    hours = latest_per_key(fact, ["location_id", "time_epoch"], order)
    return hours.join(dim_location.select(F.col("id").alias("location_id"), "location"), "location_id")


def location_daily_summary(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each place's forecast per local calendar day."""
    return place_hours(fact, dim_location).groupBy("location", F.to_date("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.max("temp_c").alias("maxtemp_c"),
        F.min("temp_c").alias("mintemp_c"),
        F.avg("temp_c").alias("avgtemp_c"),
        F.max("wind_kph").alias("maxwind_kph"),
        F.sum("precip_mm").alias("totalprecip_mm"),
        F.sum("snow_cm").alias("totalsnow_cm"),
        F.avg("humidity").alias("avghumidity"),
        F.max("chance_of_rain").alias("daily_chance_of_rain"),
        F.max("chance_of_snow").alias("daily_chance_of_snow"),
        F.max("uv").alias("uv"),
    )


def rain_spells(fact: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Each place's unbroken chains of hours with rain.

    Within a chain the hour and its number in the sorted wet hours grow
    together, so their difference names the chain. A window holds one place's
    wet hours, which the calendar bounds.
    """
    wet = place_hours(fact, dim_location).where((F.col("precip_mm") > 0) & ~F.isnan("precip_mm"))
    offset = F.pmod("time_epoch", F.lit(HOUR))
    number = F.row_number().over(Window.partitionBy("location", offset).orderBy("time_epoch"))
    chains = wet.withColumn("chain", F.col("time_epoch") - HOUR * number)
    return chains.groupBy("location", "chain").agg(
        F.min("time_epoch").alias("start_epoch"),
        F.max("time_epoch").alias("end_epoch"),
        F.min_by("timestamp", "time_epoch").alias("start_time"),
        F.count(F.lit(1)).alias("hours"),
        F.sum("precip_mm").alias("total_precip_mm"),
        F.max("precip_mm").alias("max_precip_mm"),
    ).drop("chain")


def forecast_accuracy_by_lead(raw: DataFrame, conditions: DataFrame) -> DataFrame:
    """Errors of temperature forecasts by how many hours ahead they were made.

    An observation belongs to forecasts whose hour it falls into. Both sides
    are joined on the place and the clock hour, an observation also on the
    hour before, so a busy place spreads over its hours.
    """
    seen = conditions.where(F.col("last_updated_epoch").isNotNull() & F.col("temp_c").isNotNull())
    observed = seen.groupBy(clean_text("location").alias("place"), "last_updated_epoch").agg(
        F.max_by("temp_c", "response_id").alias("observed_c"))
    clock_hour = F.floor(F.col("last_updated_epoch") / HOUR)
    observed = observed.withColumn("slot", F.explode(F.array(clock_hour, clock_hour - 1)))
    ahead = F.col("time_epoch") * 1_000_000 - F.unix_micros("sys_col_ingestion_datetime")
    forecasts = raw.where(F.col("temp_c").isNotNull() & ~F.isnan("temp_c") & (ahead >= 0)).select(
        clean_text("location").alias("place"), F.floor(F.col("time_epoch") / HOUR).alias("slot"), "time_epoch",
        "sys_col_row_guid", "temp_c", F.floor(ahead / (HOUR * 1_000_000)).alias("lead_hours"))
    since = F.col("last_updated_epoch") - F.col("time_epoch")
    pairs = forecasts.join(observed, ["place", "slot"]).where((since >= 0) & (since < HOUR))
    pairs = pairs.dropDuplicates(["place", "slot", "sys_col_row_guid", "last_updated_epoch"])
    error = F.col("temp_c") - F.col("observed_c")
    return pairs.groupBy("lead_hours").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("temp_c").alias("mean_forecast_c"),
        F.avg("observed_c").alias("mean_observed_c"),
        F.avg(F.abs(error)).alias("mae_c"),
        F.sqrt(F.avg(error * error)).alias("rmse_c"),
    )
