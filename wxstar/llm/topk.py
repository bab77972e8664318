"""Exact top-k search by inner product with block-at-a-time pruning.

Vectors lie in blocks of neighbouring ids. A block knows the largest and the
smallest value of each component, which bound the score of everything in it.
For each query, blocks are scored by falling bound until no bound reaches the
k-th best score found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.session import fresh_dir

#: Vectors in a block, and in a range of blocks that one task searches.
BLOCK, RANGE = 128, 8192


def quantise(vectors: pa.Array, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows with only finite components, and floor(scale * x) of these; short vectors end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    owner = np.repeat(np.arange(len(lengths)), lengths)
    good = np.asarray(vectors.is_valid()) & (np.bincount(owner, ~np.isfinite(values), len(lengths)) == 0)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    matrix = np.zeros((len(lengths), max(lengths.max(initial=0), 1)), np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        whole = np.floor(scale * np.where(np.isfinite(values), values, 0))
    matrix[owner, place] = np.clip(whole, -(2.0**62), 2.0**62).astype(np.int64)
    return good, matrix[good]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its index and the ids and scores of its ``k`` best vectors, but for its own id."""
    order = np.argsort(ids, kind="stable")
    vectors, ids = vectors[order], ids[order]
    width = min(queries.shape[1], vectors.shape[1])  # what one side lacks is zero
    queries, vectors = queries[:, :width], vectors[:, :width]
    most = float(np.abs(queries.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0)) * width
    kind = np.float64 if most < 2**53 else object  # whole numbers stay exact
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    edges = np.arange(0, len(ids), BLOCK)
    high, low = np.maximum.reduceat(vectors, edges), np.minimum.reduceat(vectors, edges)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    for i, (query, own) in enumerate(zip(queries, query_ids, strict=True)):
        best_scores, best_ids = np.zeros(0, kind), np.zeros(0, np.int64)
        blocks = np.argsort(-bounds[i], kind="stable")
        step = 2
        while len(blocks):
            if len(best_ids) == k:
                blocks = blocks[bounds[i][blocks] >= best_scores[-1]]  # an equal score may have a smaller id
            now, blocks, step = blocks[:step], blocks[step:], 2 * step
            rows = (edges[now, None] + np.arange(BLOCK)).reshape(-1)
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != own]
            scores, found = np.append(best_scores, vectors[rows] @ query), np.append(best_ids, ids[rows])
            if len(scores) > 8 * k and kind is not object:
                near = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                scores, found = scores[near], found[near]
            top = np.lexsort((found, -scores))[:k]
            best_scores, best_ids = scores[top], found[top]
        yield i, best_ids, best_scores


def top_k(vectors: DataFrame, is_query, k: int, scale: float, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` best partners of every row for which ``is_query`` holds: query_id, rank, ``key``, score.

    The score is the inner product of floor(``scale`` * component). Ties go
    to the smaller key. A vector that is null or has a null or non-finite
    component takes no part; neither does one without a key. Rows that repeat
    a key are partners one by one, but never of that key. Queries and vectors
    meet range by range, and each range's best are then ranked together.
    """
    spark = vectors.sparkSession
    names = ["part", "query", "ids", "width", "vectors"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, RANGE):
                part, flags, ids, values = batch.slice(start, RANGE).columns
                good, matrix = quantise(values, scale)
                ids, flags = ids.to_numpy()[good], np.asarray(flags)[good]
                for query, rows in ((False, np.ones(len(ids), bool)), (True, flags)):
                    if rows.any():
                        row = [part[0].as_py(), query, ids[rows].tobytes(), matrix.shape[1], matrix[rows].tobytes()]
                        yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names=names)

    types = [pa.int32(), pa.bool_(), pa.binary(), pa.int32(), pa.binary()]
    keyed = vectors.where(F.col(key).isNotNull()).select(F.coalesce(is_query, F.lit(False)).alias("query"), F.col(key).cast("long").alias("id"), vector)
    parts = max(1, -(-keyed.count() // RANGE))
    ranges = keyed.repartitionByRange(parts, "id").select(F.spark_partition_id().alias("part"), "query", "id", vector)
    folder = fresh_dir(spark, "vector-ranges")
    ranges.mapInArrow(pack, "part int, query boolean, ids binary, width int, vectors binary").write.parquet(folder)
    packed = spark.read.parquet(folder)
    last = packed.agg(F.max("part")).first()[0] or 0
    every = F.explode(F.sequence(F.lit(0), F.lit(last)))
    asked = packed.where("query").select("part", every.alias("other"), F.col("ids").alias("query_ids"), F.col("width").alias("query_width"), F.col("vectors").alias("queries"))
    held = packed.where("not query").select(every.alias("part"), F.col("part").alias("other"), "ids", "width", "vectors")
    pairs = asked.join(held, ["part", "other"]).drop("part", "other")  # each range of queries with each range of vectors

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                query_ids, query_width, queries, ids, width, held = (c[row].as_py() for c in batch.columns)
                query_ids = np.frombuffer(query_ids, np.int64)
                queries = np.frombuffer(queries, np.int64).reshape(-1, query_width)
                found = list(search(queries, query_ids, np.frombuffer(held, np.int64).reshape(-1, width), np.frombuffer(ids, np.int64), k))
                counts = [len(f[1]) for f in found]
                scores = np.concatenate([f[2] for f in found])
                limit = 2**63 - 1
                scores = np.array([min(max(int(s), -limit), limit) for s in scores], np.int64) if scores.dtype == object else scores.astype(np.int64)
                columns = [np.repeat(query_ids, counts), np.concatenate([f[1] for f in found]), scores]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", key, "score"])

    best = pairs.mapInArrow(find, f"query_id long, {key} long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), key))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", key, "score")
