"""Readers of the landed raw zone and the API tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wxstar.schemas import RAW_ZONE_SCHEMA
from wxstar.session import table_path


def read_raw_zone(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw zone under its declared schema.

    ``path`` is a Parquet file or a folder of files, partitioned by
    ``landed_date`` or not. Filters on ``landed_date`` reach the scan as
    partition or row-group filters.
    """
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(path)


def raw_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_raw_zone(spark, table_path(sf_dir, "raw_hourly"))


def spread(df: DataFrame, *key: str) -> DataFrame:
    """Deal rows to tasks by ``key`` before CPU-heavy work on each of them.

    A scan gives each row group to one task, however large it is, and the other
    splits of its file are empty. So the number of splits doesn't tell how many
    tasks have rows. Spark bounds the size of the parts dealt here.
    """
    return df.repartition(*key)
