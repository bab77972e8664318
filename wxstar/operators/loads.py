"""Load policies as pure functions of (target, source) DataFrames.

Each returns the rows to store; writing is the caller's business (see
``wxstar.plans.warehouse`` for partitioned, restartable storage). Keys are
compared null-safely, so a NULL key part matches a stored NULL instead of
being inserted again on every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_safe_match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def new_keys_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only: source rows whose key is not stored yet (left anti-join,
    shuffled on the key when the target is large)."""
    stored = target.select(*keys).distinct()
    return source.join(stored, _null_safe_match(source, stored, keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert: source rows replace stored rows with the same key; other
    stored rows stay; nothing is deleted otherwise."""
    src_keys = source.select(*keys).distinct()
    kept = target.join(src_keys, _null_safe_match(target, src_keys, keys), "left_anti")
    return kept.unionByName(source)


def above_high_water_mark(source: DataFrame, target: DataFrame, column: str) -> DataFrame:
    """Source rows strictly above the target's maximum of ``column``; all
    rows when the target is empty (no mark)."""
    mark = target.agg(F.max(column)).first()[0]
    return source if mark is None else source.where(F.col(column) > F.lit(mark))
