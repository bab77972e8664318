"""Group near-duplicate documents by the words they share.

A document is the set of its word shingles; two are linked if their sets'
Jaccard similarity reaches a threshold. A signature holds, for each of a
number of hash functions, some bits of the least hash in the set. Signatures
are split into chunks. If two differ in few places, some chunk differs in at
most one (pigeonhole), so each chunk is indexed with each of its places left
out. Documents that meet under such a key are compared on their full sets.

Documents with equal sets are one from the start. The others under a key are
first compared with the smallest among them. Only what that leaves apart is
then compared with each other, if it has enough in common with any at all. So
every link is found or already implied, and a large group of near copies takes
about as many comparisons as it has members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.components import connect
from wxstar.llm.words import chunks, find_words, hash_windows, hash_words, mix
from wxstar.session import fresh_dir

#: Chunks of a signature, places in each, and bits kept of a place. Any two
#: signatures that differ in fewer than 2 * CHUNKS places meet; with these
#: numbers, two documents of similarity 0.8 fail to meet once in 600,000 times.
CHUNKS, PLACES, BITS = 10, 5, 16
#: Documents of a block in which all pairs are compared at once.
BLOCK = 256
_FACTORS = mix(np.arange(1, CHUNKS * PLACES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after the other, and their bounds.

    A-Z count as a-z. A text of fewer words than ``size`` is one shingle.
    """
    words = find_words(column)
    hashes, text, counts = hash_words(words, lower=True), words.text, words.counts
    windows = hash_windows(hashes, size)
    inside = np.flatnonzero(text[: len(windows)] == text[size - 1 :]) if len(windows) else np.zeros(0, np.int64)
    found, owner = [windows[inside]], [text[inside]]
    for n in range(1, size):  # short texts
        rows = np.flatnonzero(counts == n)
        if len(rows):
            found.append(mix(hash_windows(hashes, n)[words.first[rows]] + np.uint64(n)))
            owner.append(rows)
    found, owner = np.concatenate(found), np.concatenate(owner)
    order = np.argsort(owner.astype(np.uint64) << np.uint64(40) | found >> np.uint64(24))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(counts) + 1))


def signature_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Index keys of each set that isn't empty: one for each chunk and place left out."""
    starts = bounds[:-1][np.diff(bounds) > 0]
    places = np.empty((len(_FACTORS), len(starts)), np.uint64)
    for i, factor in enumerate(_FACTORS):
        least = np.minimum.reduceat((shingles ^ (factor >> np.uint64(7))) * factor, starts) if len(starts) else starts
        places[i] = mix(least) & np.uint64((1 << BITS) - 1)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(PLACES):
            key = np.full(len(starts), chunk * PLACES + left_out + 1, np.uint64)
            for place in range(PLACES):
                if place != left_out:
                    key = mix(key) + places[chunk * PLACES + place]
            keys.append(mix(key))
    return np.stack(keys, 1).view(np.int64)


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """Each document's number of shingles, a digest of its set, and its keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                part = batch.slice(start, stop - start)
                shingles, bounds = shingle_sets(part.column(1), size)
                counts = np.diff(bounds)
                total = np.cumsum(np.append(np.uint64(0), mix(shingles)))
                other = np.cumsum(np.append(np.uint64(0), mix(shingles ^ np.uint64(0x9E3779B97F4A7C15))))
                digests = [(x[bounds[1:]] - x[bounds[:-1]]).view(np.int64) for x in (total, other)]
                keys = signature_keys(shingles, bounds)
                offsets = np.append(0, np.cumsum((counts > 0) * keys.shape[1])).astype(np.int32)
                columns = [part.column(0), pa.array(counts), *map(pa.array, digests), pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1)))]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n_shingles", "digest", "digest2", "keys"])

    return docs.mapInArrow(run, "id long, n_shingles long, digest long, digest2 long, keys array<long>")


def _salted_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shingles of all texts, changed by the row so that only equal rows share some, their rows, and the sets' sizes."""
    shingles, bounds = shingle_sets(column, size)
    row = np.repeat(np.arange(len(column)), np.diff(bounds))
    return mix(shingles + mix(row.astype(np.uint64))), row, np.diff(bounds)


def linked(left: pa.Array, right: pa.Array, size: int, percent: int) -> np.ndarray:
    """Whether the sets of each pair of texts are at least ``percent`` similar."""
    (one, row, count), (other, _, other_count) = (_salted_sets(column, size) for column in (left, right))
    common = np.bincount(row[np.isin(one, other)], minlength=len(left))
    return (100 * common >= percent * (count + other_count - common)) & (common > 0)


def common_counts(left: pa.Array, right: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Shared shingles of every left with every right text, and the sizes of the sets."""
    sides = [shingle_sets(column, size) for column in (left, right)]
    shared = np.intersect1d(*(np.unique(shingles) for shingles, _ in sides), assume_unique=True)
    tables = []
    for shingles, bounds in sides:
        row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        there = np.isin(shingles, shared)
        column = np.searchsorted(shared, shingles[there])
        order = np.argsort(column, kind="stable")
        tables.append((column[order], row[there][order], len(bounds) - 1))
    found = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, len(shared), 4096):  # bounded memory, however long the texts
        slabs = []
        for column, row, rows in tables:
            low, high = np.searchsorted(column, (start, start + 4096))
            slab = np.zeros((rows, 4096), np.float32)
            slab[row[low:high], column[low:high] - start] = 1
            slabs.append(slab)
        found += slabs[0] @ slabs[1].T
    return found.astype(np.int64), np.diff(sides[0][1]), np.diff(sides[1][1])


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(2)):
                part = batch.slice(start, stop - start)
                near = pa.array(linked(part.column(2), part.column(3), size, percent))
                yield part.select(["a", "b"]).filter(near)

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("left")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _link_rest(met: DataFrame, texts: DataFrame, roots: DataFrame, size: int, percent: int, stored: Callable) -> DataFrame:
    """Links between documents that share a key but not yet a component."""
    placed = met.join(roots.withColumnRenamed("node", "id"), "id", "left").select("key", "id", "n_shingles", F.coalesce("root", "id").alias("root"))
    apart = placed.groupBy("key").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least < most").select("key")
    placed = stored(placed.join(apart, "key", "left_semi"), "apart")

    # A link needs most of a document's shingles to be in others of these, which
    # rules out those that only have a passage in common.
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(1)):
                shingles, bounds = shingle_sets(batch.column(1)[start:stop], size)
                ids = np.repeat(batch.column(0)[start:stop].to_numpy(), np.diff(bounds))
                yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(shingles.view(np.int64))], names=["id", "shingle"])

    documents = placed.select("id", "n_shingles", "root").distinct()
    spelled = texts.join(documents, "id", "left_semi").select("id", "text").mapInArrow(spell, "id long, shingle long")
    shared = spelled.groupBy("shingle").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("shingle")
    counts = spelled.join(shared, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("shared"))
    possible = stored(documents.join(counts, "id").where(F.col("shared") * 100 >= F.col("n_shingles") * percent).select("id", "root"), "possible")

    # Documents that keys still connect form a cluster. In each, those outside
    # the largest component are compared with all, block by block.
    keyed = placed.select("key", "id").join(possible.select("id"), "id", "left_semi")
    least = keyed.groupBy("key").agg(F.min("id").alias("least"))
    clusters = connect(keyed.join(least, "key").select("id", "least").distinct()).select(F.col("node").alias("id"), F.col("root").alias("cluster"))
    members = possible.join(clusters, "id", "left").withColumn("cluster", F.coalesce("cluster", "id"))
    sizes = members.groupBy("cluster", "root").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("cluster").agg(F.max_by("root", F.struct("n", "root")).alias("home"), F.sum("n").alias("n"), F.max("n").alias("inside"))
    members = members.join(sizes.where("n > inside"), "cluster").join(texts.select("id", "text"), "id")
    blocks, outer_blocks = (F.ceil(x / BLOCK).cast("int") for x in (F.col("n"), F.col("n") - F.col("inside")))

    def dealt(rows: DataFrame, own: str, own_blocks, other: str, other_blocks) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), other_blocks - 1)).alias(other)
        kept = [F.col(c).alias(c) for c in ("cluster", "id", "root", "text")]  # columns of its own, as both sides are cut from the same rows
        return rows.select(*kept, F.pmod(F.xxhash64("id"), own_blocks).cast("int").alias(own), every).groupBy("cluster", "i", "j")

    def compare(outside: pa.Table, everything: pa.Table) -> pa.Table:
        found = np.zeros((0, 2), np.int64)
        if len(outside) and len(everything):
            common, count, other_count = common_counts(outside["text"], everything["text"], size)
            near = 100 * common >= percent * (count[:, None] + other_count - common)
            a, b = np.nonzero(near & (outside["root"].to_numpy()[:, None] != everything["root"].to_numpy()))
            # One link from a document to a component is enough.
            _, first = np.unique(np.stack([a, everything["root"].to_numpy()[b]]), axis=1, return_index=True)
            found = np.stack([outside["id"].to_numpy()[a[first]], everything["id"].to_numpy()[b[first]]], 1)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    outside = dealt(members.where("root != home"), "i", outer_blocks, "j", blocks)
    return outside.cogroup(dealt(members, "j", blocks, "i", outer_blocks)).applyInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that links lead to, ``kept`` whether
    it is the document's own. ``key`` is a whole number; rows that repeat one
    should be equal. A document without a word, or without a key, is linked
    with nothing and kept.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, f"near-duplicates/{name}")
        frame.write.parquet(folder)
        return spark.read.parquet(folder)

    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    described = stored(_describe(docs, size), "described")
    same = ["n_shingles", "digest", "digest2"]
    # Equal sets are one: the smallest key stands for them.
    sets = described.where("n_shingles > 0 and id is not null").groupBy(*same).agg(F.min("id").alias("first"))
    sets = stored(sets, "sets")
    keyed = described.join(sets.select(F.col("first").alias("id")), "id", "left_semi").select("id", "n_shingles", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    met = stored(keyed.join(shared.drop("most"), "key").distinct(), "met")
    texts = stored(docs.join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "texts")

    pairs = met.where("id != least").select(F.col("id").alias("a"), F.col("least").alias("b")).distinct()
    links = stored(_confirm(pairs, texts, size, percent), "links")
    roots = connect(links)

    links = links.union(_link_rest(met, texts, roots, size, percent, stored))
    roots = connect(links)

    of_set = sets.join(roots.withColumnRenamed("node", "first"), "first", "left").select(*same, F.coalesce("root", "first").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return described.drop("keys").join(of_set, same, "left").select(
        F.col("id").alias(key),
        "n_shingles",
        F.when(F.col("id").isNotNull(), component).alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
