"""Vector groups, spelling variants and the source audit against plain versions on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from wxstar.llm import divergence, near_vectors, spelling

LOWER = {i: i + 32 for i in range(65, 91)}


def reach(ids, links):
    """The smallest id that each one's links lead to."""
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_near_vectors_are_grouped_within_their_label(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 8)  # so that large buckets are cut
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 16))
    rows = []
    for i in range(150):
        vector = centres[i % 6] + draw.standard_normal(16) * (0.06 if i % 5 else 2)
        rows.append((i * 3, vector.tolist(), i % 2, "kept out"))
    rows += [(1, rows[0][1], 0, ""), (2, [2 * x for x in rows[0][1]], 0, ""), (4, rows[0][1], None, "")]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(1000 + i, vector, 0, "") for i, vector in enumerate(odd)] + [(None, rows[0][1], 0, ""), (2000, [1e300, 1e300], 0, ""), (2001, [1.0, 1.0], 0, "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, root string").repartition(3)

    usable = [(i, np.pad(v, (0, 16 - len(v))), label) for i, v, label, _ in rows if i is not None and label is not None and v not in odd and not (v and None in v) and np.isfinite(v).all()]
    units = [(i, v / np.abs(v).max() / np.linalg.norm(v / np.abs(v).max()), label) for i, v, label in usable]
    links = [(a, b) for a, x, s in units for b, y, t in units if a < b and s == t and x @ y >= 0.98]
    counts = Counter(i for pair in links for i in pair)
    ids = [r[0] for r in rows if r[0] is not None]
    roots = reach(ids, links)
    assert len(links) > 300

    found = near_vectors.group_near_vectors(frame)
    assert found.columns == ["vec_id", "n_links", "component_id", "kept"]
    want = [(i, counts[i], roots[i], roots[i] == i) for i in ids] + [(None, 0, None, True)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    assert near_vectors.group_near_vectors(frame.limit(0)).count() == 0
    assert near_vectors.group_near_vectors(frame.where("label is null")).select("n_links").first()[0] == 0


def plain_variants(counts, least, times):
    words = {w: n for w, n in counts.items() if w is not None and len(w) >= 6 and n >= least}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))

    close = {w: [v for v in words if near(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in close.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= times * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(close[w]), words[form[w]] if w in form else None) for w, n in words.items()}


def test_spelling_variants_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 40)  # several indexes, and ends that more words share than one holds
    draw = random.Random(4)
    counts = {"aaaaaa": 9000, "aaaaaaa": 1500, "aaaaaaaa": 300, "aaabaaaa": 60, "éaaaaa": 5, "short": 99, "a" * 3000: 7, "a" * 2999: 50, "abcdefÿ": 5, "abcdef": 5}
    for _ in range(150):
        word = "".join(draw.choices("abé", k=draw.randint(6, 7)))
        counts[draw.choice(["", "aaa"]) + word] = draw.choice([3, 5, 5, 40, 1000])
    frame = spark.createDataFrame([*counts.items(), (None, 50)], "word string, n long")
    found = spelling.group_variants(frame)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    want = plain_variants(counts, 5, 5)
    assert len({r[2] for r in want}) < len(want) - 20
    assert set(map(tuple, found.collect())) == want
    assert spelling.group_variants(frame.limit(0)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Ärger ÄRGER a1bĀc×÷", "éa", None, "", "中x" * 3000, "É"]
    found = spelling.count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, word int"))
    runs = Counter(w.translate(LOWER) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert dict(map(tuple, found.collect())) == runs


def plain_audit(rows, least, top):
    texts, counts, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source, terms = lang or "", source or "", re.findall("[A-Za-z\u0080-\U0010ffff]+", (text or "").translate(LOWER))
        texts[lang].update(set(terms))
        counts[lang, source].update(terms)
        counts[lang].update(terms)
        sources[lang].add(source)
    found = set()
    for lang, names in sources.items():
        kept = [t for t, n in texts[lang].items() if n >= least]

        def shares(group):
            total = sum(counts[group][t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[group][t] + 5) // total for t in kept}

        share, whole = {s: shares((lang, s)) for s in names}, shares(lang)
        for s in names:
            apart = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in names if o != s]
            above = [(whole[t] - share[s][t], t.encode()) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]]
            for part, items in (("pair", sorted(apart)), ("term", sorted(above)[:top])):
                found |= {(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(items)}
    return found


@pytest.mark.parametrize("block", [divergence.BLOCK, 7])
def test_source_audit_equals_a_plain_version(spark, monkeypatch, block):
    monkeypatch.setattr(divergence, "BLOCK", block)
    draw = random.Random(5)
    vocabulary = ["Up", "up", "été", "中文", "x y", *("".join(draw.choices("abc", k=3)) for _ in range(25))]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["a", "b", "é", None, ""]), " 1".join(draw.choices(vocabulary[draw.randint(0, 9) :], k=draw.randint(0, 20))))
        for _ in range(200)
    ]
    rows += [("fr", "only", "few words"), ("it", "a", None), ("it", "b", ""), ("en", "silent", None), ("en", "a", "up " * 20000)]
    frame = spark.createDataFrame([(*r, "kept out") for r in rows], "lang string, source string, text string, term string").repartition(4)
    found = divergence.audit_sources(frame, least_texts=8, top_terms=5)
    assert set(map(tuple, found.collect())) == plain_audit(rows, 8, 5)
    assert divergence.audit_sources(frame.limit(0)).count() == 0


def test_distances_are_exact_for_huge_shares():
    places, terms, shares = np.array([0, 1, 2, 0]), np.array([0, 0, 1, 1]), np.array([10**9, 7, 5, 3])
    rest = np.array([1, 2, 10**8])
    full = np.repeat(rest[:, None], 2, 1)
    full[places, terms] = shares
    assert (divergence.distances(places, terms, shares, rest) == np.abs(full[:, None] - full).sum(2)).all()
