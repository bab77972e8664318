"""Byte-level byte-pair encoding of whole texts, and decoding.

Texts are cut into pieces without a regular expression. Every code point has
a class, every class a function from the state before it to the state behind
it, and an associative scan that composes these functions gives the state at
every place at once; a table on neighbouring states says where pieces start.
The cut is that of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Each distinct piece of a batch is merged once, all pieces side by side, and
its ids are then looked up for every place where it stands.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxstar.llm.words import chunks, raw_bytes

# States behind a code point: what it belongs to. QUOTE is an apostrophe that
# starts a piece; AFTER_RV and AFTER_L are letters behind it that may still
# complete a contraction, and SUFFIX is the letter that completes one.
START, LETTER, NUMBER, OTHER, SPACE, WHITE, QUOTE, AFTER_RV, AFTER_L, SUFFIX = range(10)
_STATES = 10
# Classes of code points.
_LETTER, _NUMBER, _OTHER, _SPACE, _WHITE, _QUOTE, _STMD, _E, _RV, _L = range(10)
# White space by the Unicode property of that name, besides the space itself.
_WHITE_POINTS = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)
# Letters and numbers that Unicode 16 added; Python's own tables may be older.
_NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
_NEW_NUMBERS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)
#: Pieces of more bytes than this are merged one by one with a heap.
LONG_PIECE = 48
_NONE = np.int32(2**31 - 1)


def _step(state: int, kind: int) -> int:
    """The state behind a code point of class ``kind``."""
    if kind in (_NUMBER, _OTHER, _SPACE, _WHITE):
        return {_NUMBER: NUMBER, _OTHER: OTHER, _SPACE: SPACE, _WHITE: WHITE}[kind]
    if kind == _QUOTE:
        return OTHER if state in (OTHER, QUOTE, SPACE) else QUOTE
    if state == QUOTE:
        return {_STMD: SUFFIX, _RV: AFTER_RV, _L: AFTER_L}.get(kind, LETTER)
    if (state, kind) in ((AFTER_RV, _E), (AFTER_L, _L)):
        return SUFFIX
    return LETTER


def _starts_piece(before: int, after: int, following: int) -> bool:
    """Whether the code point between states ``before`` and ``after`` starts a piece.

    ``following`` is the state behind the next code point, START at the end.
    """
    if after in (SPACE, WHITE):
        return before not in (SPACE, WHITE) or following not in (SPACE, WHITE, START)
    if before == SPACE:
        return False
    if after == NUMBER:
        return before != NUMBER
    if after in (OTHER, QUOTE):
        return after == QUOTE or before not in (OTHER, QUOTE)
    if after == SUFFIX:
        return False
    if after in (AFTER_RV, AFTER_L):
        return following != SUFFIX
    return before not in (LETTER, AFTER_RV, AFTER_L)


class Splitter(NamedTuple):
    """Tables that cut texts into pieces."""

    kinds: np.ndarray  # class of every code point
    composed: np.ndarray  # [f, g]: the function that does f, then g
    constant: np.ndarray  # the state that a function always ends in, or 255
    begins: np.ndarray  # whether a piece starts, by the three states around it


def make_splitter() -> Splitter:
    """Build the tables from the state machine above."""
    import unicodedata

    category = {"L": _LETTER, "N": _NUMBER}
    kinds = np.fromiter((category.get(unicodedata.category(chr(p))[0], _OTHER) for p in range(0x110000)), np.uint8)
    for kind, ranges in ((_LETTER, _NEW_LETTERS), (_NUMBER, _NEW_NUMBERS)):
        for first, last in ranges:
            kinds[first : last + 1] = kind
    kinds[list(_WHITE_POINTS)] = _WHITE
    for kind, letters in ((_SPACE, " "), (_QUOTE, "'"), (_STMD, "stmd"), (_E, "e"), (_RV, "rv"), (_L, "l")):
        kinds[[ord(c) for c in letters]] = kind

    functions = [tuple(_step(s, kind) for s in range(_STATES)) for kind in range(10)]
    index = {f: i for i, f in enumerate(dict.fromkeys(functions))}
    functions = list(index)
    assert len(functions) == 10  # a class and its function share a number
    pairs: dict[tuple[int, int], int] = {}
    done = 0
    while done < len(functions):  # close the set under composition
        done = len(functions)
        for i in range(done):
            for j in range(done):
                if (i, j) not in pairs:
                    both = tuple(functions[j][s] for s in functions[i])
                    if both not in index:
                        index[both] = len(functions)
                        functions.append(both)
                    pairs[i, j] = index[both]
    assert len(functions) < 256
    composed = np.zeros((256, 256), np.uint8)
    for (i, j), k in pairs.items():
        composed[i, j] = k
    constant = np.full(256, 255, np.uint8)
    for i, f in enumerate(functions):
        if len(set(f)) == 1:
            constant[i] = f[0]
    begins = np.zeros((16, 16, 16), bool)
    for a in range(_STATES):
        for b in range(_STATES):
            for c in range(_STATES):
                begins[a, b, c] = _starts_piece(a, b, c)
    return Splitter(kinds, composed.reshape(-1), constant, begins.reshape(-1))


def _function_from_start(splitter: Splitter, kinds: np.ndarray) -> np.ndarray:
    """Constant functions to the states that ``kinds`` lead to from the start of a text."""
    ends = np.array([_step(START, kind) for kind in range(10)], np.uint8)
    by_state = np.zeros(_STATES, np.uint8)
    for i, state in enumerate(splitter.constant.tolist()):
        if state != 255:
            by_state[state] = i
    return by_state[ends[kinds]]


def piece_starts(splitter: Splitter, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Indexes of the code points that start a piece.

    ``firsts`` are the indexes at which a text begins; pieces never span texts.
    """
    if not len(points):
        return np.zeros(0, np.int64)
    run = splitter.kinds[points]
    run[firsts] = _function_from_start(splitter, run[firsts])
    reach = 1
    while reach < len(run) and (splitter.constant[run] == 255).any():
        # Each place now composes the functions of ``reach`` places; join two such runs.
        joined = run.copy()
        joined[reach:] = splitter.composed[run[:-reach].astype(np.uint16) * np.uint16(256) + run[reach:]]
        run, reach = joined, 2 * reach
    state = splitter.constant[run]
    before = np.empty(len(state), np.uint16)
    before[0], before[1:] = START, state[:-1]
    before[firsts] = START
    following = np.empty(len(state), np.uint16)
    following[-1], following[:-1] = START, state[1:]
    following[firsts[firsts > 0] - 1] = START
    return np.flatnonzero(splitter.begins[before * np.uint16(256) + state * np.uint16(16) + following])


class Vocabulary(NamedTuple):
    """Ranks of a byte-level vocabulary; a token's rank is its id."""

    tokens: pa.Array  # bytes by id
    single: np.ndarray  # id of every single byte
    pairs: np.ndarray  # left id * 2**32 + right id, sorted
    merged: np.ndarray  # id that each pair merges into


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: on each line a base64 token and its rank."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
    merges = []
    for token, rank in ranks.items():
        tokens[rank] = token
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                merges.append((left << 32 | right, rank))
    table = np.array(sorted(merges), np.int64).reshape(-1, 2)
    single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
    return Vocabulary(pa.array(tokens, pa.binary()), single, table[:, 0].copy(), table[:, 1].astype(np.int32))


def _merge_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The id that each pair of ids merges into, or the largest number."""
    key = left.astype(np.int64) << 32 | right
    at = np.minimum(np.searchsorted(vocabulary.pairs, key), len(vocabulary.pairs) - 1)
    return np.where((vocabulary.pairs[at] == key) & (left >= 0) & (right >= 0), vocabulary.merged[at], _NONE)


def _merge_side_by_side(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Merge rows of byte ids, padded with -1: in each step the best pair of every row."""
    rows = np.arange(len(ids))
    out = ids
    live = ids
    ranks = _merge_ranks(vocabulary, live[:, :-1].reshape(-1), live[:, 1:].reshape(-1)).reshape(len(live), -1)
    columns = np.arange(ids.shape[1])
    while len(rows):
        at = ranks.argmin(1)
        best = ranks[np.arange(len(at)), at]
        going = best < _NONE
        if not going.all():
            out[rows[~going]] = live[~going]
            rows, live, ranks, at, best = rows[going], live[going], ranks[going], at[going], best[going]
            if not len(rows):
                break
        here = np.arange(len(rows))
        take = np.minimum(columns + (columns > at[:, None]), ids.shape[1] - 1)
        live = np.take_along_axis(live, take, 1)
        live[:, -1] = -1
        live[here, at] = best
        ranks = np.take_along_axis(ranks, take[:, :-1].clip(max=ranks.shape[1] - 1), 1)
        ranks[:, -1] = _NONE
        following = np.minimum(at + 1, ids.shape[1] - 1)
        right = np.where(at + 1 < ids.shape[1], live[here, following], -1)
        inner = at < ranks.shape[1]
        ranks[here[inner], at[inner]] = _merge_ranks(vocabulary, best[inner], right[inner])
        inner = at > 0
        ranks[here[inner], at[inner] - 1] = _merge_ranks(vocabulary, live[here[inner], at[inner] - 1], best[inner])
    return out


def _merge_long(vocabulary: Vocabulary, ids: list[int]) -> list[int]:
    """Merge one long piece: pairs wait in a heap by rank, then place."""
    pairs, merged = vocabulary.pairs, vocabulary.merged

    def rank(left: int, right: int) -> int | None:
        key = left << 32 | right
        at = int(np.searchsorted(pairs, key))
        return int(merged[at]) if at < len(pairs) and pairs[at] == key else None

    after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
    first = _merge_ranks(vocabulary, np.array(ids[:-1], np.int64), np.array(ids[1:], np.int64)).tolist()
    heap = [(r, i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < _NONE]
    heapify(heap)
    while heap:
        best, i, left, right = heappop(heap)
        j = after[i]
        if ids[i] != left or j < 0 or ids[j] != right:
            continue  # one of the two has been merged since
        ids[i], ids[j] = best, -1
        after[i] = after[j]
        if after[j] >= 0:
            before[after[j]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and (r := rank(ids[a], ids[b])) is not None:
                heappush(heap, (r, a, ids[a], ids[b]))
    return [i for i in ids if i >= 0]


def encode_pieces(vocabulary: Vocabulary, pieces: pa.Array) -> pa.ListArray:
    """Ids of each piece of a binary column."""
    import pyarrow.compute as pc

    data, bounds = raw_bytes(pieces)
    ids, sizes = vocabulary.single[data], np.diff(bounds)
    whole = pc.index_in(pieces, value_set=vocabulary.tokens).fill_null(-1).to_numpy(zero_copy_only=False)
    parts, owner = [whole[whole >= 0]], [np.flatnonzero(whole >= 0)]
    places = [np.zeros(len(parts[0]), np.int64)]
    shortest = 1
    for longest in (6, 8, 11, 16, 24, LONG_PIECE):
        rows = np.flatnonzero((whole < 0) & (sizes > shortest) & (sizes <= longest))
        shortest = longest
        if len(rows):
            columns = np.arange(longest)
            at = np.minimum(bounds[rows, None] + columns, len(ids) - 1)
            merged = _merge_side_by_side(vocabulary, np.where(columns < sizes[rows, None], ids[at], -1))
            row, place = np.nonzero(merged >= 0)
            parts.append(merged[row, place])
            owner.append(rows[row])
            places.append(place)
    for row in np.flatnonzero((whole < 0) & (sizes > LONG_PIECE)).tolist():
        merged = _merge_long(vocabulary, ids[bounds[row] : bounds[row + 1]].tolist())
        parts.append(np.array(merged, np.int32))
        owner.append(np.full(len(merged), row))
        places.append(np.arange(len(merged)))
    flat, owner = np.concatenate(parts), np.concatenate(owner)
    order = np.lexsort((np.concatenate(places), owner))
    counts = np.bincount(owner, minlength=len(pieces))
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[order].astype(np.int32)))


def encode_texts(splitter: Splitter, vocabulary: Vocabulary, column: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Ids of every text, and the byte at which each id begins in it."""
    data, bounds = raw_bytes(column)
    try:
        text = data.tobytes().decode()
    except UnicodeDecodeError:  # a binary value cast to text: bad bytes become U+FFFD
        column = pa.array([str(x.as_py() or b"", "utf-8", "replace") for x in column.cast(pa.binary())], pa.string())
        data, bounds = raw_bytes(column)
        text = data.tobytes().decode()
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)  # byte of each code point
    firsts = np.searchsorted(at, np.unique(bounds[:-1][np.diff(bounds) > 0]))
    starts = at[piece_starts(splitter, points, firsts)]
    offsets = np.append(starts, len(data)).astype(np.int32)
    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    distinct = pieces.dictionary_encode()
    by_piece = encode_pieces(vocabulary, distinct.dictionary)
    ids = by_piece.take(distinct.indices).flatten()
    counts = np.diff(by_piece.offsets.to_numpy())[distinct.indices.to_numpy()]
    of_text = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, bounds)].astype(np.int32)
    length = np.diff(vocabulary_bounds(vocabulary))[ids.to_numpy()]
    begins = np.cumsum(length) - length - np.repeat(bounds[:-1], np.diff(of_text))
    of_text = pa.array(of_text)
    return pa.ListArray.from_arrays(of_text, ids), pa.ListArray.from_arrays(of_text, pa.array(begins.astype(np.int32)))


def vocabulary_bounds(vocabulary: Vocabulary) -> np.ndarray:
    """Bounds of the tokens in the bytes of all tokens."""
    return raw_bytes(vocabulary.tokens.fill_null(b""))[1]


def decode_ids(vocabulary: Vocabulary, column: pa.ListArray) -> pa.Array:
    """The bytes that the ids of every row stand for; null is empty."""
    if column.null_count:
        column = pa.array([x or [] for x in column.to_pylist()], column.type)
    counts = column.value_lengths().to_numpy(zero_copy_only=False)
    data, ends = raw_bytes(vocabulary.tokens.take(column.flatten()))
    bounds = ends[np.concatenate([[0], np.cumsum(counts)])].astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(bounds), pa.py_buffer(data.tobytes())])


def encode(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``ids`` and ``starts``: each id and its first byte in the text.

    ``ranks_path`` is a rank file the driver reads. A null or empty text has
    no ids; a text of any length is one row. Other columns stay as they are,
    but for columns named ``ids`` or ``starts``, which are replaced.
    """
    vocabulary, splitter = read_vocabulary(ranks_path), make_splitter()
    kept = [c for c in docs.columns if c not in (text, "ids", "starts")]
    schema = docs.select(*kept, F.lit(None).cast("array<int>").alias("ids"), F.lit(None).cast("array<int>").alias("starts")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in chunks(batch.column(len(kept)), 4 << 20):
                part = batch.slice(start, stop - start)
                new = encode_texts(splitter, vocabulary, part.column(len(kept)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give no bytes."""
    vocabulary = read_vocabulary(ranks_path)
    kept = [c for c in encoded.columns if c not in ("ids", "decoded")]
    schema = encoded.select(*kept, "ids", F.lit(None).cast("binary").alias("decoded")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                decoded = decode_ids(vocabulary, part.column(len(kept)))
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return encoded.select(*kept, "ids").mapInArrow(run, schema)
