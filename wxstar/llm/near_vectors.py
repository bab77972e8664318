"""Group near-duplicate vectors by the angle between them.

Vectors are compared within their label only. Each gets a binary code: it is
turned by rotations that were fitted so that every bit splits the vectors in
half and loses little (iterative quantisation), and a bit tells the side that
it lies on. Codes are cut into chunks, each the key of a table of its own. Two
codes that differ in fewer bits than there are tables share a chunk for sure,
and most near pairs that differ in more still do. Vectors that meet under a
key are compared by the cosine of the original numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.components import connect
from wxstar.session import fresh_dir

#: Tables, and bits of a table's keys. Of pairs with a cosine of exactly 0.98
#: these find 99.9 %. Vectors of one label should number below about
#: 1,000 * 2**KEY_BITS; for more, raise both.
TABLES, KEY_BITS = 24, 20
#: Vectors that the rotations are fitted on, at most, drawn by a hash of their ids.
SAMPLE = 8192
#: Vectors of a block in which all are compared at once, and rows that a task gets.
BLOCK, TASK_ROWS = 1024, 8192
# Whole numbers of this size times another sum up exactly in double precision,
# so that a vector's code is the same wherever it is worked out.
_UNIT = 2.0**20


def unit_rows(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of length 1; what a short one lacks is zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    place = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    rows = np.zeros((len(lengths), width))
    rows[np.repeat(np.arange(len(lengths)), lengths), place] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, initial=0, keepdims=True)  # squares of huge numbers would overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_rotations(sample: np.ndarray, bits: int, rounds: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Directions whose signs make up the code, and the value that parts each one's two sides."""
    draw = np.random.default_rng(0)
    centre = sample.mean(0)
    spread = sample - centre
    width = sample.shape[1]
    found = []
    for _ in range(-(-bits // width)):
        rotation = np.linalg.qr(draw.standard_normal((width, width)))[0]
        for _ in range(rounds):  # the rotation that brings vectors closest to the corners they now belong to
            left, _, right = np.linalg.svd(spread.T @ np.where(spread @ rotation >= 0, 1.0, -1.0))
            rotation = left @ right
        found.append(rotation)
    directions = np.round(np.concatenate(found, 1)[:, :bits] * _UNIT)
    return directions, centre @ directions * _UNIT


def table_keys(units: np.ndarray, model: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Each row's key in every table."""
    directions, middle = model
    sides = np.round(units * _UNIT) @ directions >= middle
    return sides.reshape(len(units), TABLES, KEY_BITS) @ (1 << np.arange(KEY_BITS))


def _local_roots(near: np.ndarray) -> np.ndarray:
    """The first row that links lead to from each row, in a table of links."""
    root = np.arange(len(near))
    while True:
        least = np.minimum(root, np.where(near, root, len(near)).min(1, initial=len(near)))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _keyed(distinct: DataFrame, model: tuple, width: int) -> DataFrame:
    """One row for each vector and table: bucket (what shares label, table and key), table and id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = table_keys(unit_rows(batch.column(2), width), model)
            offsets = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * TABLES)
            lists = pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["id", "kind", "keys"])

    listed = distinct.select("id", "kind", "vector").mapInArrow(run, "id long, kind long, keys array<long>")
    exploded = listed.select("id", "kind", F.posexplode("keys").alias("table", "key"))
    return exploded.select(F.xxhash64("kind", "table", "key").alias("bucket"), "table", "id")


def _compare(met: DataFrame, distinct: DataFrame, model: tuple, width: int, least_cosine: float, tasks: int) -> DataFrame:
    """For each vector of each unit of work: how many others it is linked with
    that it did not meet in an earlier table, and the smallest id reached."""

    def run(rows: pa.Table) -> pa.Table:
        order = rows.sort_by([("unit", "ascending"), ("id", "ascending")])
        unit, ids, own, table, copies = (order[c].to_numpy() for c in ("unit", "id", "own", "table", "copies"))
        units = unit_rows(order["vector"], width)
        keys = table_keys(units, model)
        links, roots = np.zeros(len(ids), np.int64), ids.copy()
        edges = np.append(np.flatnonzero(np.append(True, unit[1:] != unit[:-1])), len(unit))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            part = slice(start, stop)
            near = np.triu(units[part] @ units[part].T >= least_cosine, 1)
            if own[start] >= 0:  # two blocks: each is compared within itself elsewhere
                near &= own[part, None] != own[part]
            if not near.any():
                continue
            near |= near.T
            roots[part] = ids[start + _local_roots(near)]
            for earlier in range(table[start]):
                near &= keys[part, None, earlier] != keys[part, earlier]
            links[part] = near @ copies[part].astype(float)
        return pa.table({"id": ids, "links": links, "root": roots})

    rows = met.join(distinct.select("id", "vector", "copies"), "id")
    task = F.pmod(F.xxhash64("unit"), F.lit(tasks)).alias("task")
    return rows.select(task, "unit", "own", "table", "id", "vector", "copies").groupBy("task").applyInArrow(run, "id long, links long, root long")


def group_near_vectors(vectors: DataFrame, least_cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """One row per vector: ``key``, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label at a cosine of
    ``least_cosine`` or more; ``component_id`` is the smallest key that links
    lead to, and ``kept`` whether it is the vector's own. A vector without key
    or label, or one that is null, zero or has a null or non-finite component,
    is linked with nothing and kept. What a shorter vector lacks counts as
    zero. Rows that repeat a key are vectors of their own.
    """
    spark = vectors.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, f"near-vectors/{name}")
        frame.write.parquet(folder)
        return spark.read.schema(frame.schema).parquet(folder)

    given = F.col(vector)
    finite = F.forall(given, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(given, lambda x: x != 0)
    usable = F.coalesce(F.col(key).isNotNull() & F.col(label).isNotNull() & finite, F.lit(False))
    same = ["kind", "digest", "digest2"]
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), given.alias("vector"), usable.alias("usable"),
        F.xxhash64(label).alias("kind"), F.xxhash64(given).alias("digest"), F.xxhash64(F.lit(1), given).alias("digest2"),
    )
    # Equal vectors are one: the smallest key stands for them.
    sets = rows.where("usable").groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector"))
    distinct = stored(sets, "distinct")
    width = distinct.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = distinct.orderBy(F.xxhash64("id"), "kind").limit(SAMPLE).select("vector").toArrow()["vector"]
    model = fit_rotations(unit_rows(sample, width) if len(sample) else np.zeros((1, width)), TABLES * KEY_BITS)

    keyed = _keyed(distinct, model, width)
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    # A large bucket is cut into blocks, and each two of them are a unit of work.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    dealt = keyed.join(shared, "bucket").select("bucket", "table", "id", own.alias("own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
    met = stored(
        dealt.select(
            F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("unit"),
            F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("own"), "table", "id"),
        "met",
    )
    compared = stored(_compare(met, distinct, model, width, least_cosine, 1 + met.count() // TASK_ROWS), "compared")
    links = compared.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connect(compared.where("id != root").select("id", "root"))

    of_set = distinct.select(*same, "id", "copies").join(links, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    of_set = of_set.select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    unlinked = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    found = rows.where("usable").select("id", *same).join(of_set, same).select("id", "n_links", "component_id").union(unlinked)
    return found.select(F.col("id").alias(key), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))
