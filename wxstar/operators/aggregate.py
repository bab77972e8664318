"""Grouped averages of many measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Scale used when a mean is kept as an exact running sum.
EXACT_SCALE = 9


def grouped_means(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Mean of each measure per group, as double, skipping nulls.

    Each output keeps its measure's name. One hash aggregate: partial sums
    and counts per task, then a final merge after the shuffle on ``keys``.
    """
    return df.groupBy(*keys).agg(*[F.avg(m).cast("double").alias(m) for m in measures])


def mean_state(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Exact additive state of the means: per group, a decimal sum and a
    count of non-null values for every measure.

    Decimal sums are associative, so states folded in any order, or rebuilt
    from scratch, give the same bits.
    """
    aggs = []
    for m in measures:
        aggs.append(F.sum(F.col(m).cast(f"decimal(38,{EXACT_SCALE})")).alias(f"{m}__sum"))
        aggs.append(F.count(m).alias(f"{m}__n"))
    return df.groupBy(*keys).agg(*aggs)


def fold_mean_state(state: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Merge partial states of the same group into one."""
    aggs = []
    for m in measures:
        aggs.append(F.sum(f"{m}__sum").cast(f"decimal(38,{EXACT_SCALE})").alias(f"{m}__sum"))
        aggs.append(F.sum(f"{m}__n").cast("bigint").alias(f"{m}__n"))
    return state.groupBy(*keys).agg(*aggs)


def means_from_state(state: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Turn a folded state into means (null where a measure has no values)."""
    cols = [F.col(k) for k in keys]
    for m in measures:
        n = F.col(f"{m}__n")
        cols.append(F.when(n > 0, F.col(f"{m}__sum").cast("double") / n).alias(m))
    return state.select(*cols)
