"""A class-based bigram model of text, and the probability it gives to documents.

Words are assigned to classes by exchange clustering: each of the most frequent
words goes to the class that makes the corpus most likely, until none moves.
Every other word then goes to the class that fits best between the frequent
words around it, by its counts over the whole corpus. The probability of a word
is that of its class behind the previous word's class, times that of the word
within its class. A word that training didn't see is of the class that is most
likely to bring a new word just there. Every text ends in an
end token, which is also what its first word stands behind.

Counts cover every training text, and every training word has its own class.
Tasks hold a table of the most frequent words; the others meet their classes in
a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, find_words, hash_words
from wxstar.session import fresh_dir

#: Classes, words that exchange clustering moves, and size of the word table that every task holds.
CLASSES, FREQUENT, TABLE = 64, 2048, 1 << 18
#: Added to each word's count, and to each class transition in proportion to the class.
WORD_EXTRA, CLASS_EXTRA = 0.5, 8.0
_END = np.int64(0)  # stands for the end token among word hashes
_BEYOND, _UNSEEN = 255, 254  # stand for the class of a word beyond the table, and of one that training didn't see


class Table(NamedTuple):
    """Some words, by hash in ascending order."""

    words: np.ndarray
    classes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of every hash in the table, and whether it is there."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return at, self.words[at] == hashes


class Model(NamedTuple):
    """A trained model."""

    folder: str  # every training word's hash, class and count
    tokens: int  # training tokens
    distinct: int  # distinct training tokens
    table: Table  # the most frequent words
    unseen: np.ndarray  # class of an unseen word behind each class, and behind another unseen word
    follows: np.ndarray  # [class, next class]: log10 probability
    spread: np.ndarray  # log10 of what a word's count in its class is divided by


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every token, each text's last being the end token, and tokens per text."""
    words = find_words(column)
    return np.insert(hash_words(words, lower=True).view(np.int64), words.first[1:], _END), words.counts + 1


def _previous(items: np.ndarray, counts: np.ndarray, end: int) -> np.ndarray:
    """What each token stands behind."""
    before = np.empty_like(items)
    before[1:] = items[:-1]
    before[np.cumsum(counts) - counts] = end
    return before


def _count_words(docs: DataFrame, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0), 8 << 20):
                words, counts = np.unique(_tokens(batch.column(0)[start:stop])[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(counts)], names=["word", "count"])

    return docs.select(text).mapInArrow(run, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def _add_cells(cells: np.ndarray, numbers: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count ``new`` cells on top of those counted before."""
    new, times = np.unique(new, return_counts=True)
    cells, place = np.unique(np.concatenate([cells, new]), return_inverse=True)
    return cells, np.bincount(place, np.concatenate([numbers, times]), len(cells)).astype(np.int64)


def _matrix(cells: DataFrame, size: int) -> np.ndarray:
    """Sum the counts of each cell of a square matrix of a fixed size."""
    found = cells.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros(size * size)
    matrix[found["cell"].to_numpy()] = found["count"].to_numpy()
    return matrix.reshape(size, size)


def _count_pairs(docs: DataFrame, text: str, frequent: np.ndarray) -> np.ndarray:
    """How often each frequent word stands right behind each other one."""
    size = len(frequent)
    order = np.argsort(frequent)
    table, end = Table(frequent[order], order, order), int(np.flatnonzero(frequent == _END)[0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, numbers = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for start, stop in chunks(batch.column(0), 8 << 20):
                hashes, counts = _tokens(batch.column(0)[start:stop])
                at, there = table.find(hashes)
                items = np.where(there, table.classes[at], -1)
                before = _previous(items, counts, end)
                both = (items >= 0) & (before >= 0)
                cells, numbers = _add_cells(cells, numbers, before[both] * size + items[both])
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(numbers)], names=["cell", "count"])

    return _matrix(docs.select(text).mapInArrow(run, "cell int, count long"), size)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange(pairs: np.ndarray, classes: int) -> np.ndarray:
    """Class of each item: move items, the most frequent first, until no move makes ``pairs`` more likely.

    ``pairs[i, j]`` counts how often j stands behind i. Items that never occur are in class 0.
    """
    times = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-times, kind="stable")
    order = order[times[order] > 0]
    owner = np.zeros(len(pairs), np.int64)
    owner[order] = np.arange(len(order)) % classes
    member = np.eye(classes)[owner] * (times > 0)[:, None]
    behind, ahead = pairs @ member, pairs.T @ member  # [item, class]: classes behind it, ahead of it
    between = member.T @ behind
    least = 1e-6 + 1e-12 * float(_entropy(pairs.sum()))  # more than rounding can feign
    moved = True
    while moved:
        moved = False
        for item in order.tolist():
            old, own = owner[item], pairs[item, item]
            after, before = behind[item].copy(), ahead[item].copy()
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            # Wherever the item goes, its neighbours' classes keep what stands next to it.
            rows, columns = between.sum(1) + before, between.sum(0) + after
            next_to, behind_of = after.nonzero()[0], before.nonzero()[0]
            right, below = between[:, next_to], between[behind_of]
            gain = (_entropy(right + after[next_to]) - _entropy(right)).sum(1)
            gain += (_entropy(below + before[behind_of, None]) - _entropy(below)).sum(0)
            inner, both = np.diag(between), after + before + own  # where row and column of a class meet
            gain += _entropy(inner + both) + _entropy(inner) - _entropy(inner + after) - _entropy(inner + before)
            gain -= _entropy(rows + after.sum() + own) - _entropy(rows) + _entropy(columns + before.sum() + own) - _entropy(columns)
            new = int(gain.argmax())
            if gain[new] <= gain[old] + least:
                new = int(old)
            between[new] += after
            between[:, new] += before
            between[new, new] += own
            if new != old:
                moved = True
                owner[item] = new
                for table, counts in ((behind, pairs[:, item]), (ahead, pairs[item])):
                    table[:, old] -= counts
                    table[:, new] += counts
    return owner


def _follow_probabilities(between: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """[class, next class]: how likely the next class is; rare transitions lean on the class's size."""
    share = (tokens + WORD_EXTRA) / (tokens.sum() + WORD_EXTRA * CLASSES)
    return (between + CLASS_EXTRA * share) / (between.sum(1, keepdims=True) + CLASS_EXTRA)


def _place_others(docs: DataFrame, text: str, frequent: Table, between: np.ndarray) -> DataFrame:
    """Class and count of every word that isn't frequent: the class that fits best between its frequent neighbours.

    A neighbour that isn't frequent itself says nothing. A tie goes to the first class.
    """
    end = int(frequent.classes[frequent.words == _END][0])
    tokens = between.sum(0)
    share = (tokens + WORD_EXTRA) / (tokens.sum() + WORD_EXTRA * CLASSES)
    fit = np.log(_follow_probabilities(between, tokens) / share)
    none = np.zeros((1, CLASSES))
    fits = np.concatenate([fit, none, fit.T, none])  # [class before, or none; class behind, or none]
    side = CLASSES + 1

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0), 8 << 20):
                hashes, counts = _tokens(batch.column(0)[start:stop])
                at, there = frequent.find(hashes)
                classes = np.where(there, frequent.classes[at], CLASSES)
                other = np.flatnonzero(~there)  # never a text's last token, which is the end
                words, cells = hashes[other], _previous(classes, counts, end)[other] * side + classes[other + 1]
                if not len(words):
                    continue
                order = np.lexsort((cells, words))
                words, cells = words[order], cells[order]
                first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (cells[1:] != cells[:-1])))
                columns = [words[first], cells[first].astype(np.int16), np.diff(np.append(first, len(words)))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "cell", "count"])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lists = batch.columns
            found = lists.flatten()
            cells, numbers = (found.field(i).to_numpy().astype(np.int64) for i in (0, 1))
            owner = np.repeat(np.arange(len(words)), lists.value_lengths().to_numpy())
            width = 2 * side
            places = np.concatenate([owner * width + cells // side, owner * width + side + cells % side])
            around = np.bincount(places, np.tile(numbers, 2), len(words) * width).reshape(-1, width)
            classes = (around @ fits).argmax(1).astype(np.int32)
            totals = np.bincount(owner, numbers, len(words)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([words, pa.array(classes), pa.array(totals)], names=["word", "class", "count"])

    found = docs.select(text).mapInArrow(contexts, "word long, cell short, count long")
    found = found.groupBy("word", "cell").agg(F.sum("count").alias("count"))
    # A word has at most one entry for each pair of classes around it.
    return found.groupBy("word").agg(F.collect_list(F.struct("cell", "count")).alias("cells")).mapInArrow(choose, "word long, class int, count long")


def _classify(docs: DataFrame, text: str, folder: str, table: Table) -> DataFrame:
    """Replace ``text`` by the classes of its tokens and what its words' own counts say.

    Adds _tokens, _known, _logs (sum of log10 of the words' counts), _classes
    (a byte for each token) and _others: classes of the words beyond the
    table, which take the places that ``_classes`` leaves open.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c != text]
    types = {"_tokens": "long", "_known": "long", "_logs": "double", "_classes": "binary", "_beyond": "array<long>"}
    schema = docs.select(F.lit(0).cast("long").alias("_row"), *kept, *(F.lit(None).cast(t).alias(n) for n, t in types.items())).schema
    logs = np.log10(table.counts + WORD_EXTRA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.num_columns - 1)
            for start, stop in chunks(column, 4 << 20):
                hashes, counts = _tokens(column[start:stop])
                at, there = table.find(hashes)
                classes = np.where(there, table.classes[at], _BEYOND).astype(np.uint8)
                edges = np.cumsum(counts) - counts
                bounds = np.append(edges, len(hashes)).astype(np.int32)
                beyond = np.append(0, np.cumsum(np.add.reduceat(~there, edges, dtype=np.int64))).astype(np.int32)
                columns = [
                    pa.array(counts),
                    pa.array(np.add.reduceat(there & (table.counts[at] > 0), edges, dtype=np.int64)),
                    pa.array(np.add.reduceat(np.where(there, logs[at], 0), edges)),
                    pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(bounds), pa.py_buffer(classes)]),
                    pa.ListArray.from_arrays(pa.array(beyond), pa.array(hashes[~there])),
                ]
                yield pa.RecordBatch.from_arrays([*batch.slice(start, stop - start).columns[:-1], *columns], names=schema.names)

    stored = fresh_dir(spark, "text-classes")
    docs.select(F.monotonically_increasing_id().alias("_row"), *kept, text).mapInArrow(run, schema).write.parquet(stored)
    texts = spark.read.schema(schema).parquet(stored)
    words = spark.read.schema("word long, class int, count long").parquet(folder)
    found = texts.select("_row", F.posexplode("_beyond").alias("place", "word")).join(words, "word", "left")
    found = found.groupBy("_row").agg(
        F.count("count").alias("_more_known"),
        F.sum(F.log10(F.coalesce("count", F.lit(0)) + WORD_EXTRA)).alias("_more_logs"),
        F.sort_array(F.collect_list(F.struct("place", F.coalesce("class", F.lit(_UNSEEN)).alias("class")))).alias("_found"),
    )
    return texts.join(found, "_row", "left").select(
        *kept,
        "_tokens",
        (F.col("_known") + F.coalesce("_more_known", F.lit(0))).alias("_known"),
        (F.col("_logs") + F.coalesce("_more_logs", F.lit(0.0))).alias("_logs"),
        "_classes",
        F.coalesce(F.col("_found.class"), F.array().cast("array<int>")).alias("_others"),
    )


def _read_classes(classes: pa.Array, others: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Class of every token of some texts, and tokens per text."""
    counts = np.array([len(c.as_buffer()) for c in classes], np.int64)
    flat = np.frombuffer(b"".join(c.as_buffer() for c in classes), np.uint8).astype(np.int64)
    flat[flat == _BEYOND] = others.flatten().to_numpy()
    return flat, counts


def _count_transitions(classified: DataFrame, end: int) -> np.ndarray:
    """How often each class stands behind each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                classes, counts = _read_classes(*batch.slice(row, 256).columns)
                total += np.bincount(_previous(classes, counts, end) * CLASSES + classes, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["cell", "count"])

    return _matrix(classified.select("_classes", "_others").mapInArrow(run, "cell int, count long"), CLASSES)


def _most_frequent(words: DataFrame) -> Table:
    """The most frequent words that fit the table, by steps of a sixteenth of a power of two, and the end token."""
    step = F.floor(F.log2("count") * 16).cast("int")
    least, held = 0, 0
    for level, number in sorted(words.groupBy(step).count().collect(), reverse=True):
        held += number
        if held > TABLE:
            least = level + 1
            break
    found = words.where((step >= least) | (F.col("word") == int(_END))).toArrow()
    columns = [found[c].to_numpy() for c in ("word", "class", "count")]
    order = np.argsort(columns[0])
    return Table(*(c[order] for c in columns))


def train(docs: DataFrame, text: str = "text") -> Model:
    """Train on all rows; a null text is an empty one, which is an end token."""
    spark = docs.sparkSession
    counted, folder = fresh_dir(spark, "word-counts"), fresh_dir(spark, "word-classes")
    _count_words(docs, text).write.parquet(counted)
    counts = spark.read.schema("word long, count long").parquet(counted)
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.col("word") != int(_END), F.desc("count"), "word").limit(FREQUENT).collect()
    frequent = np.array([r["word"] for r in top] or [_END], np.int64)
    pairs = _count_pairs(docs, text, frequent)
    classes = exchange(pairs, CLASSES)
    member = np.eye(CLASSES)[classes]
    order = np.argsort(frequent)
    numbers = np.array([r["count"] for r in top] or [0], np.int64)
    known = Table(frequent[order], classes[order], numbers[order])
    rows = spark.createDataFrame([tuple(map(int, r)) for r in zip(*known, strict=True)], "word long, class int, count long")
    _place_others(docs, text, known, member.T @ pairs @ member).unionByName(rows).write.parquet(folder)
    words = spark.read.schema("word long, class int, count long").parquet(folder)
    sizes = np.zeros((2, CLASSES))  # tokens and words of each class
    for place, *found in words.groupBy("class").agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).collect():
        sizes[:, place] = found
    table = _most_frequent(words)
    end = int(table.classes[table.words == _END][0])
    between = _count_transitions(_classify(docs.select(text), text, folder, table), end)
    follows = np.log10(_follow_probabilities(between, sizes[0]))
    spread = np.log10(sizes[0] + WORD_EXTRA * (sizes[1] + 1))  # the one more stands for unseen words
    unseen = np.append((follows - spread).argmax(1), (np.diag(follows) - spread).argmax())
    return Model(folder, tokens, distinct, table, unseen, follows, spread)


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Replace ``text`` by what the model says of it.

    Adds n_tokens, n_known (tokens seen in training), base_score (log10
    probability by word counts alone) and score (by the model). A null text
    is an empty one. Existing columns of these names are replaced; all others
    stay, whatever their names.
    """
    others = [c for c in docs.columns if c not in (text, "n_tokens", "n_known", "base_score", "score")]
    kept = [f"kept_{i}" for i in range(len(others))]  # free of clashes with the columns made here
    classified = _classify(docs.select(*others, text).toDF(*kept, "text"), "text", model.folder, model.table)
    names = [*kept, "n_tokens", "n_known", "_logs", "_parts"]
    schema = classified.select(*kept, "_tokens", "_known", "_logs", F.lit(0.0).alias("_parts")).toDF(*names).schema
    end = int(model.table.classes[model.table.words == _END][0])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                *columns, classes, others = batch.slice(row, 256).columns
                flat, counts = _read_classes(classes, others)
                before = np.minimum(_previous(flat, counts, end), CLASSES)
                flat = np.where(flat == _UNSEEN, model.unseen[before], flat)
                parts = model.follows[_previous(flat, counts, end), flat] - model.spread[flat]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.add.reduceat(parts, np.cumsum(counts) - counts))], names=names)

    scale = float(np.log10(model.tokens + WORD_EXTRA * (model.distinct + 1)))
    return classified.mapInArrow(run, schema).select(
        *(F.col(k).alias(c) for k, c in zip(kept, others, strict=True)),
        "n_tokens",
        "n_known",
        (F.col("_logs") - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("_logs") + F.col("_parts")).alias("score"),
    )
