"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by their counts. For each sample,
gamma-distributed numbers that depend on the word alone pick one of all its
words at one weight level. Two texts pick the same with a probability equal to
their generalised Jaccard similarity: the sum of the smaller over the sum of
the larger weights. All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstar.session import checkpoint_dir

#: Samples of a fingerprint.
DRAWS = 64
#: Samples that share a hash of the word.
TOGETHER = 16
#: The least of a text's ranks, as a power of e, is more than this over the text's number of words once in e^40 samples.
MOST = 40.0
_LOW, _SAMPLE = 0xFFFFFFFF, 0x7FFFFFFF


def _uniforms(word: Column, seed: Column) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 that depend on the word and the seed alone."""
    bits = F.xxhash64(word, seed)
    high = F.shiftrightunsigned(bits, 32)
    return (high + 0.5) / 2.0**32, (bits.bitwiseAND(F.lit(_LOW)) + 0.5) / 2.0**32


def _sample(word: Column, weight: Column, draw: Column, one: Column, two: Column) -> Column:
    """Rank of a word in its text (high bits; the least is picked) and what picking it means (low bits).

    ``one`` and ``two`` are products of two uniform numbers each.
    """
    shift, _ = _uniforms(word, 3 * draw + 3)
    scale = -F.log(one)  # gamma with shape 2
    level = F.floor(F.log(weight) / scale + shift)
    rank = F.log(-F.log(two)) - scale * (level - shift) - scale
    place = ((rank + 128) * 2.0**23).cast("long")  # ranks lie between -120 and 5
    return F.shiftleft(place, 32).bitwiseOR(F.xxhash64(word, level).bitwiseAND(F.lit(_LOW)))


def fingerprint(docs: DataFrame, texts: dict[str, str], key: str = "doc_id") -> DataFrame:
    """One row per ``key`` with the fingerprints of its text columns.

    ``texts`` maps text columns to the columns that hold their fingerprints:
    arrays of DRAWS whole numbers, one for each sample. A null text or one
    without words has an empty array. Rows of equal key count as one
    text. If the rows are partitioned by key already, nothing is shuffled.
    """
    found = (F.array_remove(F.split(c, r"[\x20\x09-\x0D]+"), "") for c in texts)
    kinds = F.array(*(F.struct(F.lit(i).alias("kind"), words.alias("words")) for i, words in enumerate(found)))
    words = (
        docs.select(key, F.explode(kinds).alias("one"))
        .select(key, F.col("one.kind").alias("kind"), F.size("one.words").alias("size"), F.explode_outer("one.words").alias("word"))
        .select(key, "kind", "size", F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("word"))
    )
    # A word is counted once for all texts of a row, and drawn once for those that hold it equally often.
    ours = [F.when(F.col("kind") == i, F.col("word")) for i in range(len(texts))]
    counts = words.groupBy(key, "word").agg(F.array(*map(F.count, ours)).alias("weights"), F.min("size").alias("size"))
    # Without words there is one row, whose weight is null.
    drawn = counts.select(key, "word", "weights", "size", F.explode_outer(F.array_remove(F.array_distinct("weights"), 0)).alias("weight"))
    holders = [(F.col("weights")[i] == F.col("weight")).alias(f"in{i}") for i in range(len(texts))]
    held = [f"in{i}" for i in range(len(texts))]
    most = (MOST * F.col("weight") / F.col("size")).alias("most")
    passes = drawn.select(key, "word", "weight", most, *holders, F.explode(F.array(*map(F.lit, range(0, DRAWS, TOGETHER)))).alias("first"))
    draws = passes.select(key, "first", F.xxhash64("word", "first").alias("word"), "weight", "most", *held, F.explode(F.array(*map(F.lit, range(TOGETHER)))).alias("draw"))
    (a, b), (c, d) = (_uniforms(F.col("word"), 3 * F.col("draw") + seed) for seed in (1, 2))
    # e^rank is at least -log(two) * one / weight. Most words rank too high to be picked, which this tells without a logarithm.
    one, two = F.col("one"), F.col("two")
    near = draws.select("*", (a * b).alias("one"), (c * d).alias("two")).where(F.col("weight").isNull() | (2 * one * (1 - two) <= F.col("most") * (1 + two)))
    sampled = near.select(key, (F.col("first") + F.col("draw")).alias("place"), *held, _sample(*map(F.col, ("word", "weight", "draw", "one", "two"))).alias("sample"))
    picks = sampled.groupBy(key, "place").agg(*(F.min(F.when(F.col(x), F.col("sample"))).alias(f"pick{x}") for x in held))

    def of(held: str) -> Column:
        pick = F.col(f"pick{held}")
        samples = F.sort_array(F.collect_list(F.when(pick.isNotNull(), F.struct("place", pick.bitwiseAND(F.lit(_SAMPLE)).cast("int").alias("pick")))))
        return samples["pick"]

    return picks.groupBy(key).agg(*(of(x).alias(name) for x, name in zip(held, texts.values(), strict=True)))


def likeness(left: Column, right: Column) -> Column:
    """Estimated generalised Jaccard similarity of two fingerprints; 1 for two empty ones."""
    used = F.greatest(F.size(left), F.size(right))
    same = F.size(F.filter(F.zip_with(left, right, lambda one, other: one == other), lambda equal: equal))
    return F.when(used > 0, same / used).otherwise(1.0)


def as_text(value: Column) -> Column:
    """A fingerprint as hexadecimal digits, eight for each sample."""
    return F.array_join(F.transform(value, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def link_next(keys: DataFrame, key: str = "doc_id") -> DataFrame:
    """Add ``next``, the next larger ``key``; the largest one gets the smallest.

    Keys must be unique and not null. They are sorted in ranges, and each
    range's last key gets the first one of the range behind it.
    """
    checkpoint_dir(keys.sparkSession)
    ordered = keys.repartitionByRange(key).withColumn("part", F.spark_partition_id()).checkpoint()
    firsts = ordered.groupBy("part").agg(F.min(key).alias("first"))
    by_part = Window.orderBy("part")  # one row for each range
    everything = by_part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    behind = firsts.select("part", F.coalesce(F.lead("first").over(by_part), F.min("first").over(everything)).alias("behind"))
    within = F.lead(key).over(Window.partitionBy("part").orderBy(key))
    return ordered.withColumn("next", within).join(behind, "part").withColumn("next", F.coalesce("next", "behind")).drop("part", "behind")
