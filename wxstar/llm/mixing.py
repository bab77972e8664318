"""Mix sources to target weights by capped water-filling.

Sources share a total by weight, but none is repeated more often than a
limit; what a source at its limit can't take goes to the others by weight.
The documents of a source are then taken whole, as many times as its target
allows, and a seeded part of them once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, find_words
from wxstar.session import checkpoint_dir

#: Documents of a source are dealt into so many groups by a hash of their key.
GROUPS = 1024


def with_sizes(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``size``, its number of words; null has none."""
    kept = [c for c in docs.columns if c not in (text, "size")]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("size")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(len(kept)), 4 << 20):
                part = batch.slice(start, stop - start)
                sizes = pa.array(find_words(part.column(len(kept))).counts)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], sizes], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def fill(sources: DataFrame, share: float, most_epochs: float) -> DataFrame:
    """Add each source's ``target`` to its ``source_size`` and ``weight``.

    The targets sum to ``share`` times all sizes, or to all limits if these
    are lower. A source whose weight is null or not positive gets nothing,
    unless all others are full.
    """
    limit = F.col("source_size") * float(most_epochs)
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double")).otherwise(0.0)
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level, full = 0.0, -1
    while True:
        # Weight of the sources below their limit, and what those at it take.
        at_limit = limit <= weight * level if full >= 0 else F.lit(False)
        row = sources.agg(
            F.count_if(at_limit), F.sum(F.when(at_limit, limit).otherwise(0.0)), F.sum(F.when(at_limit, 0.0).otherwise(weight))
        ).first()
        if row[0] == full or not row[2]:
            if not row[2] and (row[1] or 0) < total:
                level = float("inf")
            break
        full, level = row[0], (total - row[1]) / row[2]
    target = F.when(weight == 0, 0.0).otherwise(limit) if level == float("inf") else F.least(limit, weight * level)
    return sources.withColumn("target", target)


def plan_mix(sized: DataFrame, weights: DataFrame, share: float, most_epochs: float, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """One row per source: its size, target, whole repetitions and extra groups.

    ``sized`` has ``key``, ``source`` and ``size``; ``weights`` has one row per
    source with its ``weight``. A null source is a source. The groups in
    ``extra`` are taken once more: in a seeded order, each that still fits
    into what whole repetitions leave of the target.
    """
    groups = sized.groupBy("source", _group(seed, key).alias("group")).agg(F.sum("size").alias("size"))
    spark = sized.sparkSession
    checkpoint_dir(spark)
    by_source = groups.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sort_array(F.collect_list(F.struct("group", "size"))).alias("groups")
    )
    weights = weights.select(F.col("source").alias("weighted"), "weight")
    by_source = by_source.join(weights, F.col("source").eqNullSafe(F.col("weighted")), "left").drop("weighted").checkpoint()
    filled = fill(by_source, share, most_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    left = F.col("target") - whole * F.col("source_size")
    start = F.struct(left.alias("left"), F.array().cast("array<int>").alias("taken"))

    def take(state, group):
        fits = (group["size"] <= state["left"]) & (group["size"] > 0)
        return F.struct(
            F.when(fits, state["left"] - group["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.array_append(state["taken"], group["group"])).otherwise(state["taken"]).alias("taken"),
        )

    return filled.select(
        "source", "source_size", "target", whole.alias("whole"), F.aggregate("groups", start, take)["taken"].alias("extra")
    )


def _group(seed: int, key: str):
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(GROUPS)).cast("int")


def with_copies(docs: DataFrame, plan: DataFrame, seed: int = 0, key: str = "doc_id") -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes each row.

    Rows with the same key and source are taken equally often. The plan has a
    row per source, which Spark broadcasts if it is small.
    """
    docs = docs.drop("source_size", "target", "copies")
    name = "plan" + "_" * max(map(len, docs.columns))  # longer than any other column's name
    extra = F.array_contains(f"{name}.extra", _group(seed, key)).cast("int")
    return (
        docs.join(plan.select(F.struct("*").alias(name)), F.col("source").eqNullSafe(F.col(f"{name}.source")), "left")
        .withColumn("source_size", F.col(f"{name}.source_size"))
        .withColumn("target", F.col(f"{name}.target"))
        .withColumn("copies", F.coalesce(F.col(f"{name}.whole") + extra, F.lit(0)))
        .drop(name)
    )
