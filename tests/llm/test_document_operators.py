"""Each operator against a plain version on small invented rows, odd ones included."""

from __future__ import annotations

import base64
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wxstar.llm import bpe, classes, components, fingerprints, language, mixing, near, repeats, secrets, sharding, topk
from wxstar.llm.words import find_words, hash_words
from wxstar.session import fresh_dir

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, source string, score string"
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def invented(count=60, seed=3):
    """Rows of made-up words, with near copies, shared passages, nulls, an empty and a long text."""
    draw = random.Random(seed)
    vocabulary = ["".join(draw.choice("abcdeé'") for _ in range(draw.randint(1, 6))) for _ in range(300)]
    passage = " ".join(draw.choices(vocabulary, k=20))
    rows = []
    for i in range(count):
        words = draw.choices(vocabulary, k=draw.choice([0, 1, 3, 40, 60]))
        if i % 5 == 1 and rows[-1][1]:
            words = rows[-1][1].split(" ")
            words[len(words) // 2] = "changed"
        text = " ".join(words) + (f"\n{passage}" if i % 7 == 0 else "")
        rows.append((i * 3, text, draw.choice(["x", "y", None]), draw.choice(["a", "b", None]), "kept"))
    return [*rows, (1, None, "x", "a", None), (2, "", None, None, None), (4, "Long " * 5000, "x", "a", None), (5, " \t ", "x", "a", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.mark.skipif(not os.path.exists(RANKS), reason="needs the rank file in TOKENIZER_DIR")
def test_encoding_equals_the_public_library_and_decodes(docs, empty):
    tiktoken = pytest.importorskip("tiktoken")
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    plain = tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    letters = "'''' \n\t  serevmlldt1٣!éß中\u0085😀\x1c"
    odd = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)] + ["ab!" * 900, " " * 300, None]
    splitter, vocabulary = bpe.make_splitter(), bpe.read_vocabulary(RANKS)
    ids, _ = bpe.encode_texts(splitter, vocabulary, pa.array(odd))
    assert ids.to_pylist() == [plain.encode_ordinary(x or "") for x in odd]
    decoded = bpe.decode(bpe.encode(docs, RANKS), RANKS)
    assert decoded.columns == ["doc_id", "lang", "source", "score", "starts", "ids", "decoded"]
    assert {r.doc_id: bytes(r.decoded).decode() for r in decoded.collect()} == texts(docs)
    assert bpe.encode(empty, RANKS).count() == 0


def test_language_is_found_on_held_out_texts(spark, empty):
    draw = random.Random(2)
    syllables = {"north": ["ka", "ri", "sto", "un"], "south": ["mo", "le", "via", "pa"]}
    rows = [
        (i, " ".join("".join(draw.choices(syllables[name], k=3)) for _ in range(30)), name, None, None)
        for i, name in enumerate(["north", "south"] * 40)
    ]
    table = spark.createDataFrame(rows, SCHEMA)
    samples = language.sample_labelled(table.where("doc_id < 40"))
    odd = spark.createDataFrame([(100, None, None, None, None), (101, "12 !", None, None, None), (102, "", None, None, None)], SCHEMA)
    found = {r.doc_id: r for r in language.identify(table.where("doc_id >= 40").union(odd), samples).collect()}
    assert all(found[i].lang_pred == name and 0.5 <= found[i].score <= 1 for i, _, name, _, _ in rows[40:])
    assert [found[i].lang_pred for i in (100, 101, 102)] == ["und"] * 3
    assert language.sample_labelled(empty) == {}
    assert {r.lang_pred for r in language.identify(table, {}).collect()} == {"und"}


def test_phrases_are_the_longest_matches():
    parser = language.make_parser({"one": ["abcab cab"], "two": ["xyz"]})
    text, sample = "cabcabxab", "abcab cab"
    phrases, at = 0, 0
    while at < len(text):
        size = 1
        while at + size < len(text) and text[at : at + size + 1] in sample:
            size += 1
        phrases, at = phrases + 1, at + size
    assert language.count_phrases(parser, *language.fold(pa.array([text])))[0].tolist() == [phrases]


def test_mix_reaches_capped_targets(docs, empty):
    docs = docs.where("doc_id != 4")  # without the long text, as documents are taken whole
    sized = mixing.with_sizes(docs)
    sizes = {r.doc_id: r["size"] for r in sized.collect()}
    assert sizes == {k: len(WORD.findall(t)) for k, t in texts(docs).items()}
    spark = docs.sparkSession
    weights = spark.createDataFrame([("a", 8.0), ("b", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.with_copies(sized, mixing.plan_mix(sized, weights, 1.5, 2)).collect()
    assert len(mixed) == len(sizes)
    total = sum(sizes.values())
    by_source = {}
    for row in mixed:
        taken, _, _ = by_source.get(row.source, (0, 0, 0))
        by_source[row.source] = (taken + row.copies * row["size"], row.target, row.source_size)
        assert 0 <= row.copies <= 2
    assert math.isclose(sum(t for _, t, _ in by_source.values()), 1.5 * total)
    for taken, target, size in by_source.values():
        assert target <= 2 * size + 1e-6 and abs(taken - target) <= 60
    named = sized.withColumns({name: F.lit(7) for name in ("planned", "whole", "extra", "plan", "group")})
    again = mixing.with_copies(named, mixing.plan_mix(named, weights, 1.5, 2))
    assert {r.doc_id: r.copies for r in again.where("planned + whole + extra + plan + group = 35").collect()} == {r.doc_id: r.copies for r in mixed}
    nothing = mixing.with_sizes(empty)
    assert mixing.with_copies(nothing, mixing.plan_mix(nothing, weights, 1.5, 2)).count() == 0


def test_shards_share_evenly_and_few_keys_move(docs):
    names = [f"s{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != 9) < 0.25 * 1009
    assert sharding.assign_shards(docs, names).where("shard is null").count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(names, 1000)


def test_secrets_are_scanned_once_per_rule_version(spark, empty):
    # invented credentials
    rows = [(1, "é password: abcdef12 token: token: abcdefgh"), (2, None), (3, "AKIA" + "Q" * 16 + " " + "0a" * 15), (4, "clean text")]
    versions = spark.createDataFrame([*rows, (5, rows[2][1])], "doc_id long, text string")
    ledger = fresh_dir(spark, "ledger-test")
    found = {r.doc_id: r for r in secrets.find_secrets(versions, ledger).collect()}
    spans = {i: [(s.kind, s.start, s.end) for s in r.spans] for i, r in found.items()}
    assert spans == {1: [("assign", 2, 20)], 2: [], 3: [("access", 0, 20), ("hex", 21, 51)], 4: [], 5: [("access", 0, 20), ("hex", 21, 51)]}
    assert spark.read.parquet(ledger).count() == 4
    secrets.find_secrets(versions, ledger)
    assert spark.read.parquet(ledger).count() == 4  # nothing new
    raised = [rule._replace(version=2) if rule.kind == "hex" else rule for rule in secrets.RULES]
    again = secrets.find_secrets(versions, ledger, raised)
    assert {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in again.collect()} == spans
    assert [r.scanned for r in spark.read.parquet(ledger).where(F.size("scanned") == 1).collect()] == [["hex:2"]] * 4
    clean = secrets.find_secrets(versions, ledger).select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("text"))
    assert texts(clean)[1] == "é [secret] token: token: abcdefgh" and texts(clean)[3] == "[secret] [secret]"
    assert secrets.find_secrets(empty, fresh_dir(spark, "ledger-test")).count() == 0
    bare = fresh_dir(spark, "ledger-test")
    os.makedirs(bare)
    assert secrets.find_secrets(versions, bare).count() == versions.count()


def test_no_key_body_is_left_after_redaction(spark):
    # made-up keys
    draw = random.Random(6)
    lines = ["".join(draw.choices("ABCxyz019+/", k=64)) for _ in range(3)] + ["Qz7+ab=="]
    body = "\n".join(lines)
    keys = {
        1: f"-----BEGIN RSA PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{body}\n-----END RSA PRIVATE KEY-----",
        2: f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1 - test\n\n{body}\n=aB3d\n-----END PGP PRIVATE KEY BLOCK-----",
        3: "-----BEGIN PRIVATE KEY-----\\n" + body.replace("\n", "\\n") + "\\n-----END PRIVATE KEY-----",
        4: f"-----BEGIN EC PRIVATE KEY-----\nProc-Type: 4,ENCRYPTED\n\n{body}",
        5: "-----BEGIN PRIVATE KEY-----",
    }
    rows = [(i, f"before {key}\nand more - text") for i, key in keys.items()]
    rows += [(6, f"before {keys[4]}\n{keys[1]}\nand more - text"), (7, "-----BEGIN PRIVATE KEY-----\n" + "a-b " * 50000)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), fresh_dir(spark, "ledger-test"))
    clean = texts(found.select("doc_id", secrets.redact(F.col("text"), F.col("spans")).alias("text")))
    assert {clean[i] for i in keys} == {"before [secret]\nand more - text"}
    assert clean[6] == "before [secret]\n[secret]\nand more - text"
    assert clean[7] == "[secret]\n" + "a-b " * 50000


def test_fingerprints_estimate_weighted_similarity(spark, empty):
    draw = random.Random(4)
    rows = []
    for i in range(200):
        words = draw.choices("abcdefghijklmnopqrstuvwxyz", k=60) + [str(draw.random()) for _ in range(60)]
        rows.append((i, " ".join(words), " ".join(words[:80] + [str(draw.random()) for _ in range(40)])))
    rows += [(200, "", None), (201, "same text", "same text")]
    prints = fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "x", "b": "y"})
    found = {r.doc_id: r.near for r in prints.select("doc_id", fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect()}
    true = {}
    for i, a, b in rows[:200]:
        a, b = Counter(a.split()), Counter(b.split())
        true[i] = (a & b).total() / (a | b).total()
    assert found[200] == found[201] == 1
    assert abs(np.mean([found[i] - true[i] for i in true])) < 0.04
    assert fingerprints.fingerprint(empty, {"text": "x"}).count() == 0
    keys = spark.createDataFrame([(k,) for k in (5, 1, 9, 30)], "doc_id long")
    assert sorted((r.doc_id, r.next) for r in fingerprints.link_next(keys).collect()) == [(1, 5), (5, 9), (9, 30), (30, 1)]


def test_fingerprints_hold_where_one_word_has_most_of_the_weight(spark):
    rows = []
    for i in range(40):
        a, b = (" ".join(["common"] * 1000 + [f"{side}{i}x{j}" for j in range(100)]) for side in "ab")
        rows.append((i, a, b))
    prints = fingerprints.fingerprint(spark.createDataFrame(rows, "doc_id long, a string, b string"), {"a": "x", "b": "y"})
    near = [r.near for r in prints.select(fingerprints.likeness(F.col("x"), F.col("y")).alias("near")).collect()]
    assert len(near) == 40 and abs(np.mean(near) - 1000 / 1200) < 0.04


def test_fingerprints_pass_over_no_word_that_would_be_picked(spark, monkeypatch):
    draw = random.Random(6)
    texts = [" ".join(draw.choices("abcdefghij", k=n) + [str(draw.random()) for _ in range(n)]) for n in (1, 2, 5, 40, 400) * 4]
    rows = [(i, text, other) for i, (text, other) in enumerate(zip(texts, texts[1:] + [None], strict=True))] + [(99, None, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, a string, b string")
    few = sorted(fingerprints.fingerprint(docs, {"a": "x", "b": "y"}).collect())
    monkeypatch.setattr(fingerprints, "MOST", float("inf"))
    assert few == sorted(fingerprints.fingerprint(docs, {"a": "x", "b": "y"}).collect())
    assert few[-1] == (99, [], []) and all(len(r.x) == fingerprints.DRAWS for r in few[:-1])


def test_top_k_equals_a_full_search(spark):
    draw = np.random.default_rng(5)
    rows = [(int(i), draw.normal(size=8).round(1).tolist()) for i in range(500)]
    rows += [(1000, None), (1020, [1.0, None] * 4), (1040, [float("nan")] * 8), (1060, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted(map(tuple, topk.top_k(table, F.col("vec_id") % 20 == 0, 7, 64).collect()))
    good = {i: np.floor(64 * np.array(x + [0] * (8 - len(x)))) for i, x in rows[:500] + rows[-1:]}
    expected = []
    for i in (i for i in good if i % 20 == 0):
        best = sorted((-int(good[i] @ x), j) for j, x in good.items() if j != i)[:7]
        expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert found == sorted(expected)
    assert topk.top_k(table.limit(0), F.col("vec_id") % 20 == 0, 7, 64).count() == 0


@pytest.mark.parametrize("frequent,table", [(2048, 1 << 18), (70, 90)])
def test_model_gives_counts_probabilities_and_sums_to_one(spark, docs, empty, monkeypatch, frequent, table):
    monkeypatch.setattr(classes, "FREQUENT", frequent)
    monkeypatch.setattr(classes, "TABLE", table)  # most words are beyond a small one
    model = classes.train(docs.where("doc_id % 2 = 0"))
    scored = {r.doc_id: r for r in classes.score(docs, model).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*WORD.findall(t.translate(lower)), None] for i, t in texts(docs).items()}
    counts = Counter(w for i, found in tokens.items() if i % 2 == 0 for w in found)
    scale = counts.total() + 0.5 * (len(counts) + 1)
    assert model.tokens == counts.total()
    for i, found in tokens.items():
        assert (scored[i].n_tokens, scored[i].n_known) == (len(found), sum(w in counts for w in found))
        assert math.isclose(scored[i].base_score, sum(math.log10((counts[w] + 0.5) / scale) for w in found), rel_tol=1e-9)
    assert np.allclose((10**model.follows).sum(1), 1)
    words = sorted(w for w in counts if w)
    hashes = hash_words(find_words(pa.array([" ".join(words)])), lower=True).view(np.int64).tolist()
    name = dict(zip(hashes, words, strict=True)) | {0: None}
    stored = [(name[r["word"]], r["class"], r["count"]) for r in spark.read.parquet(model.folder).collect()]
    assert {w: n for w, _, n in stored} == counts and len(stored) == len(counts)
    of = {w: c for w, c, _ in stored}
    tokens_in, words_in = Counter(), Counter(of.values())
    for w, n in counts.items():
        tokens_in[of[w]] += n
    for i, found in tokens.items():
        total, last, known = 0.0, of[None], True
        for w in found:
            now = of[w] if w in of else int(model.unseen[last if known else -1])
            total += model.follows[last, now] + math.log10((counts[w] + 0.5) / (tokens_in[now] + 0.5 * (words_in[now] + 1)))
            last, known = now, w in of
        assert math.isclose(scored[i].score, total, rel_tol=1e-9)
    named = docs.select("doc_id", "text", F.col("doc_id").alias("_row"), F.lit(1).alias("word"), F.lit("a").alias("kept_0"))
    other = classes.score(named, model)
    assert other.columns == ["doc_id", "_row", "word", "kept_0", "n_tokens", "n_known", "base_score", "score"]
    assert {r.doc_id: r.score for r in other.where("_row = doc_id and word = 1 and kept_0 = 'a'").collect()} == {i: r.score for i, r in scored.items()}
    assert classes.score(empty, model).count() == 0
    assert classes.score(docs, classes.train(empty)).where("score <= 0").count() == docs.count()


def test_exchange_ends_where_no_move_helps():
    draw = np.random.default_rng(6)
    hidden = draw.integers(0, 3, 30)
    pairs = draw.poisson(np.where((hidden[:, None] + 1) % 3 == hidden, 9.0, 0.5))

    def likelihood(owner):
        member = np.eye(3)[owner]
        between = member.T @ pairs @ member
        return sum(sign * (x * np.log(np.maximum(x, 1e-9))).sum() for sign, x in ((1, between), (-1, between.sum(0)), (-1, between.sum(1))))

    found = classes.exchange(pairs.astype(float), 3)
    for item in range(30):
        for other in range(3):
            moved = found.copy()
            moved[item] = other
            assert likelihood(moved) <= likelihood(found) + 1e-6
    assert likelihood(found) >= likelihood(hidden) - 1e-6


def test_repeated_passages_go_from_later_documents(docs, empty):
    words = {i: WORD.findall(t) for i, t in texts(docs).items()}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at : at + 13]), i)
    expected = {}
    for i, found in words.items():
        gone = {at + k for at in range(len(found) - 12) if first[tuple(found[at : at + 13])] < i for k in range(13)}
        expected[i] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    assert {r.doc_id: (r.text, r.n_words, r.n_removed) for r in repeats.drop_repeats(docs).collect()} == expected
    assert sum(x[2] for x in expected.values()) > 0
    assert repeats.drop_repeats(empty).count() == 0


def test_near_duplicates_equal_all_pairs(spark, docs, empty):
    rows = invented()
    base = [f"w{i}" for i in range(100)]
    for i in range(40):  # a group of near copies, not all of which are linked
        changed = list(base)
        for k in random.Random(i).sample(range(100), i % 5):
            changed[k] = f"n{i}-{k}"
        rows.append((1000 + i, " ".join(changed), None, None, None))
    table = spark.createDataFrame(rows, SCHEMA)
    sets = {}
    for i, text in texts(table).items():
        words = WORD.findall(text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    for _ in sets:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.group_near_duplicates(table).collect()}
    assert found == {i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert len(links) > 50
    assert near.group_near_duplicates(empty).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100 + i, 100) for i in range(1, 9)] + [(7, 7)]
    found = {r.node: r.root for r in components.connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(2, 41)} | {100 + i: 100 for i in range(1, 9)}


def test_rare_words_join_the_words_they_stand_like(spark):
    # made-up sentences: a colour, then a thing; each rare word occurs three times in one of the two places
    draw = random.Random(2)
    colours, things = [f"c{i}" for i in range(30)], [f"t{i}" for i in range(30)]
    pairs = [(draw.choice(colours), draw.choice(things)) for _ in range(6000)]
    pairs += [(f"rare{i}", draw.choice(things)) for i in range(20) for _ in range(3)]
    pairs += [(draw.choice(colours), f"odd{i}") for i in range(20) for _ in range(3)]
    draw.shuffle(pairs)
    rows = [(i, " ".join(w for pair in pairs[i::50] for w in pair)) for i in range(50)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    frequent = [*colours, *things]
    hashes = hash_words(find_words(pa.array([" ".join([*frequent, *(f"{k}{i}" for i in range(20) for k in ("rare", "odd"))])])), lower=True).view(np.int64)
    known = np.append(hashes[:60], 0)
    owner = np.array([0] * 30 + [1] * 30 + [2])
    order = np.argsort(known)
    between = np.zeros((classes.CLASSES, classes.CLASSES))
    between[0, 1], between[1, 0], between[2, 0], between[1, 2] = 6000, 5950, 50, 50
    table = classes.Table(known[order], owner[order], np.ones(61, np.int64))
    found = {r["word"]: (r["class"], r["count"]) for r in classes._place_others(texts, "text", table, between).collect()}
    assert [found[h] for h in hashes[60:].tolist()] == [(0, 3), (1, 3)] * 20
