"""Group the spelling variants of words that differ by one letter.

If two words differ by one inserted, deleted or replaced letter, either their
first or their last halves are equal. So each word is looked up twice: its
first half exactly and then the rest with one error, and the same from the
other end. The words lie in an index of suffixes sorted from either end, with
a mark between words. Words that continue what was matched so far are an
interval of ranks there, and one more letter narrows the interval at the cost
of two lookups, however many words the index holds.

An equal half is three letters at least. Words are dealt by their first, and
again by their last three, so every index holds a bounded part of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, find_words, spell_words
from wxstar.session import fresh_dir

#: Letters that two words that are near share at one end; words have twice as many.
END = 3
#: Words of an index, about.
BLOCK = 8192
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), 0xC3]] = True


def latin_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to A-Z, a-z or U+00C0 to U+00FF; the latter are 0xC3 and one more."""
    inside = _LETTERS[data]
    inside[1:] |= data[:-1] == 0xC3
    return inside


class Index(NamedTuple):
    """Words with marks (0) between them, and the ranks of all suffixes."""

    letters: np.ndarray  # the letters that occur, in order; a letter's place is its code
    before: np.ndarray  # code of the letter before the suffix of each rank
    steps: np.ndarray  # code * number of suffixes + rank, sorted: gives the rank after one more letter
    word: np.ndarray  # word that ends before the suffix of each rank, if that starts with a mark

    def narrow(self, letter: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Where ``rank`` moves to when ``letter`` is put in front of what was matched."""
        return np.searchsorted(self.steps, letter * len(self.before) + rank)


def build_index(words: list[str]) -> Index:
    """An index in which words can be spelled from their first letter on."""
    text = np.frombuffer("".join(f"\n{word[::-1]}" for word in [*words, ""]).encode("utf-32-le"), np.uint32)
    letters, codes = np.unique(text, return_inverse=True)  # the mark sorts before all letters
    rank, reach = codes.astype(np.int64), 1
    while True:  # sort suffixes by twice as many letters each time
        behind = np.zeros_like(rank)
        behind[:-reach] = rank[reach:] + 1
        both = rank * (len(text) + 1) + behind
        order = np.argsort(both, kind="stable")
        rank[order] = np.cumsum(np.append(0, np.diff(both[order]) > 0))
        if rank[order[-1]] == len(text) - 1:
            break
        reach *= 2
    before = codes[order - 1].astype(np.int64)
    return Index(letters, before, np.sort(before * len(text) + np.arange(len(text))), np.cumsum(codes == 0)[order] - 1)


def _continuations(index: Index, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each interval's number with each letter that goes on from it."""
    size = len(index.letters)
    counts = np.minimum(high - low, size)  # a wide interval is tried with every letter
    owner = np.repeat(np.arange(len(low)), counts)
    place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    narrow = (high - low <= size)[owner]
    letter = np.where(narrow, index.before[np.where(narrow, low[owner] + place, 0)], place)
    return np.divmod(np.unique((owner * size + letter)[letter > 0]), size)


def find_near(index: Index, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a word's place in ``words`` and that of an indexed word one letter away.

    The first ``exact`` letters of each word must be the same in both.
    """
    text = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    known = np.minimum(np.searchsorted(index.letters, text), len(index.letters) - 1)
    known = np.where(index.letters[known] == text, known, len(index.letters))  # a letter that no indexed word has
    length = np.array([len(word) for word in words])
    start = np.cumsum(length) - length
    spelled = np.append(known, 0)

    every = np.arange(len(words))
    low, high = np.zeros(len(words), np.int64), np.full(len(words), np.count_nonzero(index.before == 0))
    pending = np.zeros((4, 0), np.int64)  # word, next letter, low and high of what was matched with one error
    found = []
    place = 0
    while len(every) or pending.shape[1]:
        # With the error behind it, a word must go on as it is spelled, up to a mark.
        word, at, one, other = pending
        ends = at == length[word]
        letter = np.where(ends, 0, spelled[start[word] + at])
        one, other = index.narrow(letter, one), index.narrow(letter, other)
        there = one < other
        found.append(np.stack([word, index.word[np.minimum(one, len(index.word) - 1)]])[:, there & ends])
        pending = np.stack([word, at + 1, one, other])[:, there & ~ends]

        free = place >= exact[every]
        word, one, other = every[free], low[free], high[free]
        state, letter = _continuations(index, one, other)
        reached = index.narrow(letter, one[state]), index.narrow(letter, other[state])
        inserted = np.stack([word[state], np.full(len(state), place), *reached])
        more = place < length[word]
        replaced = inserted[:, more[state] & (letter != spelled[start[word[state]] + place])] + np.array([[0], [1], [0], [0]])
        dropped = np.stack([word, np.full(len(word), place + 1), one, other])[:, more]
        pending = np.concatenate([pending, inserted, replaced, dropped], 1)

        going = place < length[every]
        every, low, high = every[going], low[going], high[going]
        letter = spelled[start[every] + place]
        low, high = index.narrow(letter, low), index.narrow(letter, high)
        alive = low < high
        every, low, high, place = every[alive], low[alive], high[alive], place + 1
    return tuple(np.unique(np.concatenate(found, 1), axis=1))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and ``n``: runs of Latin letters in all texts, A-Z taken as a-z, and how often each occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(0)):
                spelled = spell_words(find_words(batch.column(0)[start:stop], latin_letters))
                counts = np.bincount(spelled.indices.to_numpy(), minlength=len(spelled.dictionary))
                yield pa.RecordBatch.from_arrays([spelled.dictionary, pa.array(counts.astype(np.int64))], names=["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _find_pairs(vocabulary: DataFrame) -> DataFrame:
    """``word`` with each word one letter away (``near``) and that one's number of occurrences (``near_n``)."""
    ends = F.explode(F.array(*(
        F.struct(F.lit(side).alias("side"), F.substring(letters, 1, END).alias("end"))
        for side, letters in enumerate((F.col("word"), F.reverse("word"))))))
    dealt = vocabulary.select("word", "n", ends.alias("at")).select("word", "n", "at.side", F.xxhash64("at.side", "at.end").alias("end"))
    groups = F.lit(1 + 2 * vocabulary.count() // BLOCK)
    dealt = dealt.withColumn("bucket", F.pmod("end", groups))
    # Many words can share an end. Those of a large bucket are cut into blocks, each looked up in each.
    sizes = dealt.groupBy("bucket", "side").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = dealt.join(sizes, ["bucket", "side"])

    def blocks(own: str, other: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(other)
        kept = [F.col(c).alias(c) for c in ("bucket", "side", "word", "n")]  # columns of its own, as both sides are the same rows
        return dealt.select(*kept, F.pmod(F.xxhash64("word"), "blocks").cast("int").alias(own), every).groupBy("bucket", "side", "i", "j")

    def look_up(asked: pa.Table, indexed: pa.Table) -> pa.Table:
        words, targets = asked["word"].to_pylist(), indexed["word"].to_pylist()
        one, other = np.zeros((2, 0), np.int64)
        if words and targets:
            backwards = asked["side"][0].as_py() == 1
            turned = [[word[::-1] for word in side] if backwards else side for side in (words, targets)]
            half = np.array([len(word) // 2 for word in words])
            exact = np.array([len(word) for word in words]) - half if backwards else half
            one, other = find_near(build_index(turned[1]), turned[0], exact)
            if backwards:  # pairs with an equal first half are found from the front
                new = [words[a][: half[a]] != targets[b][: half[a]] for a, b in zip(one, other, strict=True)]
                one, other = one[np.array(new, bool)], other[np.array(new, bool)]
        return pa.table({"word": asked["word"].take(one), "near": indexed["word"].take(other), "near_n": indexed["n"].take(other)})

    return blocks("i", "j").cogroup(blocks("j", "i")).applyInArrow(look_up, "word string, near string, near_n long")


def group_variants(counted: DataFrame, least: int = 5, times: int = 5) -> DataFrame:
    """Which word each is likely a variant of: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``counted`` has one row for each ``word`` with its number of occurrences
    ``n``. Words of fewer than ``2 * END`` letters or ``least`` occurrences are
    left out. ``n_near`` counts the words that differ by one letter. Of these
    the most frequent one is the ``form``, if it occurs at least ``times`` as
    often as the word itself; ties go to the first by code points. ``root`` is
    where forms lead to in the end, or the word itself.
    """
    spark = counted.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, f"spelling/{name}")
        frame.write.parquet(folder)
        return spark.read.schema(frame.schema).parquet(folder)

    vocabulary = stored(counted.select("word", "n").where((F.length("word") >= 2 * END) & (F.col("n") >= least)), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = _find_pairs(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    variants = stored(
        vocabulary.join(near, "word", "left").select(
            "word", F.when(is_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, -F.col("best.less")).alias("form_n")),
        "variants",
    )
    # Each round doubles how far a word's root lies ahead. Forms grow by ``times`` a step, so chains are short.
    roots, moved = stored(variants.where("form is not null").select("word", F.col("form").alias("root")), "roots"), 1
    while moved:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        moved = roots.where("moved").count()
        roots = roots.drop("moved")
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
