"""Language identification by cross-parsing.

Each language has a suffix automaton of sampled text. A text is cut greedily
into phrases, each the longest one that the sample also holds; the language
whose sample needs the fewest phrases, after normalisation, wins. The phrase
count times the logarithm of the sample's length, over the text's length,
estimates the cross entropy between text and language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, raw_bytes

#: Bounds of the fit: whole documents sampled per language, and the bytes of
#: their text that a language's automaton holds at most.
SAMPLE_DOCUMENTS, SAMPLE_BYTES = 64, 24_000
#: A phrase ends at the latest after so many bytes, so that long texts are
#: parsed in parallel pieces.
PIECE_BYTES = 1024
UNKNOWN = "und"

# Letters count in lower case; ASCII bytes that are no letters are all alike.
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] = np.arange(97, 123)
_FOLD[:65] = _FOLD[91:97] = _FOLD[123:128] = 32
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123)]] = True
_NEW_PHRASE = 1 << 30


class Parser(NamedTuple):
    """Automata of all languages over one alphabet."""

    languages: list[str]
    symbols: np.ndarray  # symbol of every byte; 0 for bytes that no sample holds
    width: int  # number of symbols
    tables: list[np.ndarray]  # [state + symbol]: next state, and whether a phrase starts
    bits: list[float]  # cost of a phrase


def fold(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Folded bytes of all texts without repeated blanks, and each text's bounds."""
    data, bounds = raw_bytes(column)
    data = _FOLD[data]
    keep = np.ones(len(data) + 1, bool)
    np.logical_or(data[1:] != 32, data[:-1] != 32, out=keep[1:-1])
    place = np.concatenate([[0], np.cumsum(keep[:-1])])
    return data[keep[:-1]], place[bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text:
        new, p = len(step), last
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step


def make_parser(samples: dict[str, list[str]]) -> Parser:
    """Automata of the sampled texts of each language.

    A line that several different texts hold, such as a licence, says nothing
    about their language and is left out.
    """
    texts = {language: dict.fromkeys(samples[language]) for language in sorted(samples)}
    seen = Counter(line for found in texts.values() for text in found for line in {*text.split("\n")})
    folded = {}
    for language, found in texts.items():
        own = "\n".join(line for text in found for line in text.split("\n") if seen[line] == 1)
        text = fold(pa.array([own], pa.string()))[0].tobytes()[:SAMPLE_BYTES]
        if text.strip():
            folded[language] = text
    used = sorted(set(b"".join(folded.values())))
    symbols = np.zeros(256, np.int32)
    symbols[used] = np.arange(1, len(used) + 1)
    width = len(used) + 1
    tables = []
    for text in folded.values():
        step = suffix_automaton(text)
        order = [0]
        seen = {0}
        for state in order:  # near the start first: what is used often lies together
            for target in step[state].values():
                if target not in seen:
                    seen.add(target)
                    order.append(target)
        number = {state: i * width for i, state in enumerate(order)}
        table = np.zeros((len(order), width), np.int32)
        for c, target in step[0].items():
            table[:, symbols[c]] = number[target]
        table |= _NEW_PHRASE
        for i, state in enumerate(order[1:], 1):
            for c, target in step[state].items():
                table[i, symbols[c]] = number[target]
        tables.append(table.reshape(-1))
    return Parser(list(folded), symbols, width, tables, [float(np.log2(len(t) + 1)) for t in folded.values()])


def count_phrases(parser: Parser, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Phrases of each text by language: one row per language."""
    pieces = -(-np.diff(bounds) // PIECE_BYTES)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = bounds[owner] + nth * PIECE_BYTES
    lengths = np.minimum(bounds[owner + 1] - starts, PIECE_BYTES)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, owner = starts[order], lengths[order], owner[order]
    found = np.zeros((len(parser.tables), len(pieces)))
    if not len(order):
        return found
    live = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # pieces longer than each place
    symbols = parser.symbols[data]
    state = np.zeros((len(parser.tables), len(order)), np.int32)
    count = np.zeros_like(state)
    for place, n in enumerate(live.tolist()):
        symbol = symbols[starts[:n] + place]
        for table, at, total in zip(parser.tables, state, count, strict=True):
            step = table[at[:n] + symbol]
            total[:n] += step >> 30
            np.bitwise_and(step, _NEW_PHRASE - 1, out=at[:n])
    for i, total in enumerate(count):
        found[i] = np.bincount(owner, total, len(pieces))
    return found


def predict(parser: Parser, column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Language and score of each text."""
    raw, bounds = raw_bytes(column)
    letters = np.concatenate([[0], np.cumsum(_LETTERS[raw])])
    lettered = np.diff(letters[bounds]) > 0
    for i in np.flatnonzero(~lettered & (np.diff(bounds) > 0)).tolist():  # letters beyond ASCII
        lettered[i] = any(c.isalpha() for c in column[i].as_py())
    if not parser.languages:
        return pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column)))
    cost = count_phrases(parser, *fold(column)) * np.array(parser.bits)[:, None]
    best = cost.argmin(0)
    low = cost.min(0)
    cost[best, np.arange(cost.shape[1])] = np.inf
    other = cost.min(0) if len(cost) > 1 else np.full(len(low), np.inf)
    with np.errstate(invalid="ignore"):
        score = np.where(lettered, 1 - low / np.maximum(low + other, 1), 0.0)
    names = np.array(parser.languages, object)[best]
    names[~lettered] = UNKNOWN
    return pa.array(names, pa.string()), pa.array(score)


def sample_labelled(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id") -> dict[str, list[str]]:
    """Texts of at most SAMPLE_DOCUMENTS documents of each language, chosen by a hash of their key.

    Only labelled documents with a text count.
    """
    labelled = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    rates = labelled.groupBy(lang).count().collect()  # a row for each language
    share = F.lit(0.0)
    for name, count in rates:
        share = F.when(F.col(lang) == name, 4 * SAMPLE_DOCUMENTS / count).otherwise(share)
    draw = F.xxhash64(F.lit(11), key)
    few = labelled.where(F.pmod(draw, F.lit(1 << 30)) <= share * (1 << 30)).select(
        F.col(lang).alias("lang"), F.substring(text, 1, SAMPLE_BYTES).alias("text"), draw.alias("draw")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    samples: dict[str, list[str]] = {}
    for row in few.withColumn("rank", rank).where(F.col("rank") <= SAMPLE_DOCUMENTS).orderBy("lang", "rank").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return samples


def identify(docs: DataFrame, samples: dict[str, list[str]], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row; existing columns of these names are replaced.

    ``samples`` holds labelled texts by language. The whole text counts. A
    text that is null or has no letter, and every text if there is no sample,
    gives ``und`` with score 0. A tie goes to the first name. The score is the
    runner-up's share of the two lowest costs: 0.5 is a tie.
    """
    parser = make_parser(samples)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    place = kept.index(text)
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(place), 4 << 20):
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*part.columns, *predict(parser, part.column(place))], names=schema.names)

    return docs.select(*kept).mapInArrow(run, schema)
