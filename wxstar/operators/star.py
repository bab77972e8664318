"""Star-schema building blocks: text standardisation, dimensions, fact keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.functions.columns import clean_text, hash_key


def standardise_text_columns(df: DataFrame, keep_prefix: str = "sys_col_") -> DataFrame:
    """Clean every top-level string column whose name lacks ``keep_prefix``.

    Cleaning trims Unicode space separators at both ends and lower-cases
    (``clean_text``). Column order, other types and nulls are unchanged.
    The column list comes from the schema, so one ``select`` does it all.
    """
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType) and not f.name.startswith(keep_prefix):
            cols.append(clean_text(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def dimension_rows(df: DataFrame, attributes: Sequence[str], key: str = "id") -> DataFrame:
    """Distinct attribute tuples of ``df`` keyed by the hash of their text.

    The key is ``hash_key`` of the ``_``-joined attributes, so a tuple with
    a null part gets the shared null key; for each key the smallest tuple
    is kept, giving one row per key. Distinct values are reduced map-side
    before the shuffle, so even a hot value costs one row per task.
    """
    distinct = df.select(*attributes).distinct()
    keyed = distinct.select(hash_key(*attributes).alias(key), *attributes)
    if len(attributes) == 1:
        return keyed
    tup = F.min(F.struct(*attributes)).alias("__t")
    return keyed.groupBy(key).agg(tup).select(key, *[F.col("__t." + a).alias(a) for a in attributes])


def with_dimension_keys(df: DataFrame, keys: dict[str, Sequence[str]]) -> DataFrame:
    """Add one hashed foreign key per dimension, computed from the row itself.

    The same hash as ``dimension_rows``, so no lookup join is needed.
    """
    return df.withColumns({k: hash_key(*cols) for k, cols in keys.items()})
