"""Rewrite a raw zone into fewer, larger files per landed_date partition."""

from __future__ import annotations

import datetime as dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.schemas import RAW_ZONE_SCHEMA
from wxstar.session import path_exists

DEFAULT_TARGET_BYTES = 128 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Size of what ``df`` reads, from the plan's statistics: the file index
    already knows its files' sizes, so no extra file-system calls."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


VERSIONS_SCHEMA = "version string, made_at string"


def compact(spark: SparkSession, raw: DataFrame, target: str, target_bytes: int = DEFAULT_TARGET_BYTES) -> str:
    """Write ``raw`` under a new version folder of ``target``, partitioned by
    landed_date, in files of about ``target_bytes``; return that folder.

    Rows are range-partitioned on (landed_date, row id) into about
    size / ``target_bytes`` tasks (size from the scan's statistics, no extra
    pass), so every task, and so every file it writes, holds about
    ``target_bytes`` or less, and a landed_date holding a third of the zone
    spreads over many tasks instead of one. No row is changed, dropped or
    deduplicated. The new version
    becomes current (``_VERSIONS`` lists it last) only after all its files are
    written, so readers never see a half-written zone; earlier versions are
    left in place for their readers.
    """
    size = max(input_bytes(raw), 1)
    parts = max(int(math.ceil(size / target_bytes)), 1)
    version = f"{target.rstrip('/')}/v-{uuid.uuid4().hex}"
    laid_out = raw.select(*RAW_ZONE_SCHEMA.fieldNames()).repartitionByRange(
        parts, "landed_date", "sys_col_row_guid")
    laid_out.write.partitionBy("landed_date").parquet(version)
    made_at = dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")
    spark.createDataFrame([(version, made_at)], VERSIONS_SCHEMA).coalesce(1).write.mode("append").json(
        f"{target.rstrip('/')}/_VERSIONS")
    return version


def current_version(spark: SparkSession, target: str) -> str | None:
    """The folder of the current compacted version, if any."""
    p = f"{target.rstrip('/')}/_VERSIONS"
    if not path_exists(spark, p):
        return None
    return spark.read.schema(VERSIONS_SCHEMA).json(p).agg(F.max_by("version", "made_at")).first()[0]


def read_compacted(spark: SparkSession, version: str) -> DataFrame:
    """A compacted zone in raw-zone column order."""
    return spark.read.schema(RAW_ZONE_SCHEMA).parquet(version).select(*RAW_ZONE_SCHEMA.fieldNames())
