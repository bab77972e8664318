"""Remove passages that an earlier document holds too.

A passage is a window of consecutive words. Comparing every window of every
document would move as many hashes as there are words. Instead, shorter
anchor windows are hashed only where their place modulo a period falls on a
difference cover: a set of residues whose differences give every residue. So
any two places where the same passage stands share an anchor at the same
distance from its start. Only passages around a shared anchor are then
compared in full.

Documents are dealt into groups of bounded size. A group sends each hash once,
however often it holds it, so a passage that many documents share is no
heavier than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.words import Words, find_words, hash_windows, hash_words

#: Residues modulo PERIOD whose pairwise differences give every residue.
PERIOD, COVER = 7, (0, 1, 3)
#: Bytes of text in a group of documents.
GROUP_BYTES = 3 << 20
_LAST = np.iinfo(np.int64).max


def window_hashes(words: Words, size: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of all windows of ``size`` words within one text."""
    hashes = hash_windows(hash_words(words) if hashes is None else hashes, size)
    text = words.text
    inside = np.flatnonzero(text[: len(hashes)] == text[size - 1 :]) if len(hashes) else np.zeros(0, np.int64)
    return inside, hashes[inside].view(np.int64)


def _anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the anchors for windows of ``size`` words."""
    starts, hashes = window_hashes(words, size - PERIOD + 1)
    chosen = np.isin((starts - words.first[words.text[starts]]) % PERIOD, COVER)
    return starts[chosen], hashes[chosen]


def _each_hash(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest and the largest id that they stand with."""
    if not len(hashes):
        return hashes, ids, ids
    order = np.argsort(hashes, kind="stable")
    hashes, ids = hashes[order], ids[order]
    edges = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
    return hashes[edges], np.minimum.reduceat(ids, edges), np.maximum.reduceat(ids, edges)


def _whole_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of sorted rows, cut so that rows of equal first column stay together, and where each such run starts."""
    held: list[np.ndarray] | None = None
    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        held = new if held is None else [np.concatenate(pair) for pair in zip(held, new, strict=True)]
        if len(held[0]):
            cut = np.searchsorted(held[0], held[0][-1])
            if cut:
                done, held = [c[:cut] for c in held], [c[cut:] for c in held]
                yield done, np.flatnonzero(np.append(True, done[0][1:] != done[0][:-1]))
    if held is not None and len(held[0]):
        yield held, np.zeros(1, np.int64)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchors that more than one document holds, for every group that holds them.

    A group's number is negative (counted from -1) if several of its documents hold the anchor.
    """
    for (hashes, part), edges in _whole_runs(batches):
        sizes = np.diff(np.append(edges, len(hashes)))
        rows = np.repeat((sizes > 1) | (np.minimum.reduceat(part, edges) < 0), sizes)
        part = np.where(part < 0, -1 - part, part)
        yield pa.RecordBatch.from_arrays([pa.array(part[rows]), pa.array(hashes[rows])], names=["part", "hash"])


def _earlier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every group with a window that an earlier document holds: the document behind which it goes.

    That is the first holder if it is in the same group, else the least number.
    """
    for (hashes, ids, part), edges in _whole_runs(batches):
        sizes = np.diff(np.append(edges, len(hashes)))
        first, home = np.repeat(ids[edges], sizes), np.repeat(part[edges], sizes)  # rows are sorted by id
        rows = first < ids
        after = np.where(part == home, first, np.iinfo(np.int64).min)
        yield pa.RecordBatch.from_arrays([pa.array(x[rows]) for x in (part, hashes, after)], names=["part", "hash", "first"])


def _lookup(sorted_keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among sorted ones, and whether it is there."""
    if not len(sorted_keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
    return at, sorted_keys[at] == wanted


def _numbers(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)


def _join_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    sizes = (words.ends - words.starts + 1)[keep]
    out = np.cumsum(sizes)
    at = np.arange(out[-1] if len(out) else 0) + np.repeat(words.starts[keep] - (out - sizes), sizes)
    data = np.append(words.data, np.uint8(32))[at]
    data[out - 1] = 32
    ends = np.append(0, out)[np.append(0, np.cumsum(keep))[words.first]]
    text = data.tobytes()
    bounds = ends.tolist()
    return pa.array([text[a : max(a, b - 1)] for a, b in zip(bounds, bounds[1:])], pa.binary()).cast(pa.string())


def drop_repeats(docs: DataFrame, size: int = 13, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove each word in a window of ``size`` words that a document with a smaller ``key`` holds too.

    Returns ``key``, ``text`` (the kept words joined by one space), ``n_words``
    and ``n_removed``. All windows are judged on the input. ``size`` is at
    least PERIOD; ``key`` is a whole number. Rows with equal keys don't count
    as repeats of each other, a row without a key comes after all others, and
    a null text has no words. Windows are compared by 64-bit hashes.
    """
    if size < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    part = F.pmod(F.xxhash64(key, F.octet_length(text)), F.lit(total // GROUP_BYTES + 1)).cast("int")
    texts = docs.select(part.alias("part"), F.col(key).cast("long").alias("id"), F.col(text).alias("text")).repartition("part")
    groups = texts.groupBy("part")  # each use below reads the same shuffled texts

    # Anchors only point at what may match, so they need no more bits than
    # keep chance matches rare among all of them.
    drop = np.uint64(max(0, 64 - 6 - int(total + 1).bit_length()))

    def anchor_hashes(words: Words) -> tuple[np.ndarray, np.ndarray]:
        at, hashes = _anchors(words, size)
        return at, (hashes.view(np.uint64) >> drop).view(np.int64)

    def anchors(table: pa.Table) -> pa.Table:
        words = find_words(table.column("text"))
        at, hashes = anchor_hashes(words)
        hashes, low, high = _each_hash(hashes, words.text[at])
        part = table.column("part")[0].as_py()
        return pa.table({"hash": hashes, "part": np.where(low < high, -1 - part, part).astype(np.int32)})

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        words, known = find_words(table.column("text")), np.sort(_numbers(shared, "hash"))
        at, hashes = anchor_hashes(words)
        marks = np.zeros(len(words.starts) + PERIOD + 1, np.int32)
        marks[at[_lookup(known, hashes)[1]] + 1] = 1
        marks = np.cumsum(marks)
        starts, hashes = window_hashes(words, size)
        near = marks[starts + PERIOD] > marks[starts]
        hashes, low, high = _each_hash(hashes[near], _numbers(table, "id")[words.text[starts[near]]])
        more = low < high  # the last holder stands for all but the first
        hashes, ids = np.append(hashes, hashes[more]), np.append(low, high[more])
        return pa.table({"hash": hashes, "id": ids, "part": np.full(len(ids), table.column("part")[0].as_py(), np.int32)})

    def cut(table: pa.Table, earlier: pa.Table) -> pa.Table:
        words, ids = find_words(table.column("text")), _numbers(table, "id")
        hashes, first = _numbers(earlier, "hash"), _numbers(earlier, "first")
        order = np.argsort(hashes)
        hashes, first = hashes[order], first[order]
        covered = np.zeros(len(words.starts) + 1, np.int32)
        if len(hashes):
            starts, wanted = window_hashes(words, size)
            at, there = _lookup(hashes, wanted)
            starts = starts[there & (first[at] < ids[words.text[starts]])]
            covered[starts] += 1
            covered[starts + size] -= 1
        keep = np.cumsum(covered)[:-1] == 0
        removed = words.counts - np.diff(np.append(0, np.cumsum(keep))[words.first])
        columns = [table.column("id"), _join_words(words, keep), pa.array(words.counts), pa.array(removed)]
        return pa.table(dict(zip((key, text, "n_words", "n_removed"), columns, strict=True)))

    shared = groups.applyInArrow(anchors, "hash long, part int")
    shared = shared.repartition("hash").sortWithinPartitions("hash").mapInArrow(_shared, "part int, hash long")
    near = groups.cogroup(shared.groupBy("part")).applyInArrow(windows, "hash long, id long, part int")
    earlier = near.repartition("hash").sortWithinPartitions("hash", "id").mapInArrow(_earlier, "part int, hash long, first long")
    return groups.cogroup(earlier.groupBy("part")).applyInArrow(cut, f"{key} long, {text} string, n_words long, n_removed long")
