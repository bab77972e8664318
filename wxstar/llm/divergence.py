"""Which sources of a language use other words than their peers.

Each source of a language, and the language as a whole, gives every frequent
term a share of its words, smoothed so that none is zero. The distance of two
sources is the sum over all terms of how far their shares lie apart.

Most sources lack most terms, so the distances are worked out like the product
of two sparse tables, row by row: a source looks up each of its terms in an
index by term, and adds to an array with a place for every peer what changes
as both have the term. What a pair's distance would be without a shared term
follows from each source's own shares, and is added once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, find_words, spell_words
from wxstar.session import fresh_dir

#: What a share of 1 is written as.
WHOLE = 10**9
#: Index entries that one task works on, about.
BLOCK = 500_000
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and texts that hold it, by language and source in each piece of a batch."""
    for batch in batches:
        for start, stop in chunks(batch.column(2)):
            lang, source, text = (column[start:stop] for column in batch.columns)
            words = find_words(text, lambda data: _LETTERS[data])
            terms = spell_words(words)
            size = max(len(terms.dictionary), 1)
            in_text, times = np.unique(words.text * size + terms.indices.to_numpy(), return_counts=True)
            names = [x.dictionary_encode() for x in (lang, source)]
            group = names[0].indices.to_numpy().astype(np.int64) * len(names[1].dictionary) + names[1].indices.to_numpy()
            found, place, texts = np.unique(group[in_text // size] * size + in_text % size, return_inverse=True, return_counts=True)
            which, term = np.divmod(found, size)
            columns = [
                names[0].dictionary.take(pa.array(which // len(names[1].dictionary))),
                names[1].dictionary.take(pa.array(which % len(names[1].dictionary))),
                terms.dictionary.take(pa.array(term)),
                pa.array(np.bincount(place, times, len(found)).astype(np.int64)),
                pa.array(texts),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "texts"])


def _share(n: Column, total: Column, smoothing: int) -> Column:
    """One more than the whole part of WHOLE * (n + smoothing) / total."""
    scaled = (n + smoothing).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)")
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def distances(places: np.ndarray, terms: np.ndarray, shares: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Distance of each two sources over some terms.

    ``places``, ``terms`` and ``shares`` list which source gives which term
    which share; ``rest`` has each source's share of any term that it lacks.
    """
    order = np.argsort(terms, kind="stable")
    places, shares = places[order], shares[order]
    _, first, entry, height = np.unique(terms[order], return_index=True, return_inverse=True, return_counts=True)
    rows = np.split(np.argsort(places, kind="stable"), np.cumsum(np.bincount(places, minlength=len(rest)))[:-1])
    gap = np.abs(rest[:, None] - rest)
    alone, shared = np.zeros_like(gap), np.zeros_like(gap)
    for place, own in enumerate(rows):
        # As if no peer had any of the terms: sums of |share - rest| from sorted shares.
        ranked = np.sort(shares[own])
        below = np.append(0, np.cumsum(ranked))
        split = np.searchsorted(ranked, rest)
        alone[place] = rest * (2 * split - len(own)) + below[-1] - 2 * below[split] - len(own) * gap[place]
        # Where a peer has the term too, put that right.
        peers = height[entry[own]]
        spots = np.arange(peers.sum()) + np.repeat(first[entry[own]] - np.cumsum(peers) + peers, peers)
        who, mine, theirs = places[spots], np.repeat(shares[own], peers), shares[spots]
        change = np.abs(mine - theirs) - np.abs(mine - rest[who]) - np.abs(rest[place] - theirs) + gap[place][who]
        shared[place] = np.bincount(who, change, len(rest)).astype(np.int64)  # exact below 2**53
    return shared + alone + alone.T + len(first) * gap


def audit_sources(docs: DataFrame, least_texts: int = 30, smoothing: int = 5, top_terms: int = 50) -> DataFrame:
    """How far each source lies from every other of its language, and by which terms it stands out.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    In part `pair` the items are the other sources and the values their
    distances, in units of 1 / WHOLE. In part `term` they are the
    ``top_terms`` terms that the source uses more than its language does, and
    by how much. Ties go to the item that comes first by its UTF-8 bytes.

    A term is a run of letters, or of any characters beyond ASCII; A-Z count
    as a-z. It counts in a language if at least ``least_texts`` rows hold it.
    A null text, language or source is an empty one. A source without terms
    takes part. A task holds a table of all pairs of one language's sources,
    which suits some thousands of these.
    """
    spark = docs.sparkSession

    def stored(frame: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, f"divergence/{name}")
        frame.write.parquet(folder)
        return spark.read.schema(frame.schema).parquet(folder)

    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.mapInArrow(_count_terms, "lang string, source string, term string, n long, texts long")
    by_source = counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
    index = by_source.groupBy("lang", "term").agg(
        F.sum("texts").alias("texts"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("entries"))
    index = stored(index.where(F.col("texts") >= least_texts).drop("texts"), "index")

    entries = index.select("lang", "term", F.col("n").alias("lang_n"), F.inline("entries"))
    langs = index.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("lang_total"), F.sum(F.size("entries")).alias("size"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    smoothed = smoothing * F.col("terms")
    groups = groups.select(
        "lang", "source", (F.col("total") + smoothed).alias("total"), (F.col("lang_total") + smoothed).alias("lang_total"),
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).alias("place"),  # sources only
        F.ceil(F.greatest("size", F.lit(1)) / BLOCK).cast("int").alias("blocks"),
    )
    groups = stored(groups, "groups")

    shares = entries.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "place", F.pmod(F.xxhash64("term"), "blocks").cast("int").alias("block"),
        _share(F.col("n"), F.col("total"), smoothing).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total"), smoothing).alias("lang_share"),
    )
    rest = F.when(F.col("total") > 0, _share(F.lit(0), F.col("total"), smoothing)).otherwise(0)
    own = [F.col(c).alias(c) for c in ("lang", "place")]  # columns apart from those of shares, which come from groups too
    peers = groups.select(*own, rest.alias("rest"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def compare(held: pa.Table, peers: pa.Table) -> pa.Table:
        peers = peers.sort_by("place")
        terms = held["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        value = distances(held["place"].to_numpy(), terms, held["share"].to_numpy(), peers["rest"].to_numpy())
        one, other = np.nonzero(~np.eye(len(value), dtype=bool))
        lang = pa.repeat(peers["lang"][0], len(one))
        return pa.table({"lang": lang, "place": one, "other": other, "value": value[one, other]})

    compared = shares.select("lang", "block", "term", "place", "share").groupBy("lang", "block").cogroup(peers.groupBy("lang", "block"))
    apart = compared.applyInArrow(compare, "lang string, place long, other long, value long").groupBy("lang", "place", "other").agg(F.sum("value").alias("value"))
    names = groups.select("lang", "place", "source")
    pairs = apart.join(names, ["lang", "place"]).join(names.select("lang", F.col("place").alias("other"), F.col("source").alias("item")), ["lang", "other"])
    above = shares.where("share > lang_share").select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("lang_share")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank).select(columns)
    return ranked.union(above.withColumn("part", F.lit("term")).withColumn("rank", rank).where(F.col("rank") <= top_terms).select(columns))
