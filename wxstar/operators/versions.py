"""Version ranking and latest-row-per-key selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_versions(df: DataFrame, key: Sequence[str], order: Sequence[Column], name: str = "version") -> DataFrame:
    """Number the rows of each key 1, 2, ... in ``order`` (first = 1).

    Identical rows take consecutive numbers (``row_number``, not ``rank``).
    The window shuffles once on ``key``; a key holds the versions of one
    entity, so no key is a hot spot unless the key itself is degenerate.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the whole first row of each key in ``order``.

    Rows are dealt by key before anything sorts them. A task then sorts one
    shuffle partition, whose size Spark bounds, and not a whole split of
    compressed input, which can be many times larger in memory and spill.
    Unlike ``dropDuplicates`` the kept row is determined by ``order``.
    """
    ranked = rank_versions(df.repartition(*key), key, order, "__version")
    return ranked.where(F.col("__version") == 1).drop("__version")
