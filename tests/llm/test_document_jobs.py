"""The ready-to-run jobs over whole tables with nulls, against plain Python."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from wxstar.llm import jobs, secrets
from wxstar.session import stored_dir, table_path

WORD = re.compile("[^\x20\x09-\x0d]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TABLES = data_dir("odd")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def remainder(doc_id, divisor):
    return zlib.crc32(str(doc_id).encode()) % divisor


@pytest.fixture(scope="module")
def documents(spark):
    rows = spark.read.parquet(table_path(TABLES, "documents")).collect()
    return {r.doc_id: r for r in sorted(rows, key=lambda r: r.doc_id)}


@pytest.fixture(scope="module")
def texts(documents):
    return {i: r.text or "" for i, r in documents.items()}


def test_scores_learn_from_the_training_part_only(spark, texts):
    tokens = {i: [*WORD.findall(t.translate(LOWER)), None] for i, t in texts.items()}
    counts = Counter(w for i, found in tokens.items() if remainder(i, 5) != 1 for w in found)
    total = sum(counts.values())
    scale = total + 0.5 * (len(counts) + 1)
    found = {r.doc_id: r for r in jobs.document_scores(spark, TABLES).collect()}
    assert found.keys() == texts.keys()
    for i, r in found.items():
        known = sum(w in counts for w in tokens[i])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (remainder(i, 5) == 1, len(tokens[i]), known, total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / scale) for w in tokens[i]), rel_tol=1e-9)
    held_out = [r for r in found.values() if r.held_out]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_secrets_and_a_second_call_that_scans_nothing(spark, texts):
    rules = {
        "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }

    def plain(text):
        spans = [(m.start(), k, m.end(), kind) for k, (kind, (p, g, least)) in enumerate(rules.items()) for m in re.finditer(p, text) if len(m[g]) >= least]
        counts = Counter(s[3] for s in spans)
        return *(counts[kind] for kind in rules), digest(",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)))

    def call():
        rows = jobs.document_secrets(spark, TABLES).collect()
        return {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.base_sha256) for r in rows}

    def scans():
        ledger = spark.read.parquet(stored_dir(spark, "secret-ledger", table_path(TABLES, "documents")))
        return ledger.agg(F.sum(F.size("scanned"))).first()[0]

    expected = {i: plain(t) for i, t in texts.items()}
    assert call() == expected and sum(sum(x[:3]) for x in expected.values()) > 0
    assert scans() == len(set(texts.values())) * len(secrets.RULES)
    assert call() == expected and scans() == len(set(texts.values())) * len(secrets.RULES)


def test_passages_go_where_an_earlier_document_holds_them(spark, texts):
    words = {i: WORD.findall(t) for i, t in texts.items()}
    first = {}
    for i, found in words.items():
        for at in range(len(found) - 12):
            first.setdefault(tuple(found[at : at + 13]), i)
    expected = {}
    for i, found in words.items():
        gone = {at + k for at in range(len(found) - 12) if first[tuple(found[at : at + 13])] < i for k in range(13)}
        expected[i] = (len(found), len(gone), digest(" ".join(w for k, w in enumerate(found) if k not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in jobs.document_passages(spark, TABLES).collect()} == expected


def test_mix_reaches_its_targets(spark, documents, texts):
    sizes = {i: len(WORD.findall(t)) for i, t in texts.items()}
    sources = defaultdict(int)
    for i, r in documents.items():
        sources[r.source] += sizes[i]
    names = sorted(sources, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    targets, left, total = {}, set(names), 1.5 * sum(sizes.values())
    while True:  # sources beyond their limit stay there; the others share what is left
        rest = total - sum(targets.values())
        share = {s: rest * weights[s] / sum(weights[x] for x in left) for s in left}
        above = {s for s in left if share[s] > 2 * sources[s]}
        if not above:
            break
        targets |= {s: 2.0 * sources[s] for s in above}
        left -= above
    targets |= share
    rows = jobs.mixed_documents(spark, TABLES).collect()
    taken = defaultdict(int)
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        source = documents[r.doc_id].source
        taken[source] += r.taken
        assert (r.size, r.source_size) == (sizes[r.doc_id], sources[source]) and 0 <= r.taken <= 2 * r.size
        assert math.isclose(r.target, targets[source], rel_tol=1e-9)
    assert all(abs(taken[s] - targets[s]) <= max(sizes[i] for i, r in documents.items() if r.source == s) for s in names)


def test_fingerprints_of_texts_and_edited_texts(spark, texts):
    ids = list(texts)
    rows = {r.doc_id: r for r in jobs.document_fingerprints(spark, TABLES).collect()}
    assert rows.keys() == texts.keys()
    by_text, errors = defaultdict(set), []
    for i, after in zip(ids, ids[1:] + ids[:1], strict=True):
        text, half, row = texts[i], len(texts[i]) // 2, rows[i]
        edited = text[: len(text) - half] + texts[after][:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), digest(edited))
        by_text[text].add(row.fingerprint)
        by_text[edited].add(row.edited_fingerprint)
        for other, likeness in ((edited, row.near_edited), (texts[after], row.near_next)):
            a, b = Counter(WORD.findall(text)), Counter(WORD.findall(other))
            if a and b:
                errors.append(likeness - (a & b).total() / (a | b).total())
    assert all(len(prints) == 1 for prints in by_text.values())
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.07  # 64 samples: at most 0.0625


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, texts):
    shingles = {}
    for i, text in texts.items():
        words = WORD.findall(text.translate(LOWER))
        shingles[i] = {tuple(words[k : k + 4]) for k in range(max(len(words) - 3, 1))} if words else set()
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    order = sorted((i for i in texts if shingles[i]), key=lambda i: len(shingles[i]))
    for k, i in enumerate(order):
        for j in order[k + 1 :]:
            if 100 * len(shingles[i]) < 80 * len(shingles[j]):
                break
            both = len(shingles[i] & shingles[j])
            if 100 * both >= 80 * (len(shingles[i]) + len(shingles[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    expected = {i: (len(shingles[i]), find(i), find(i) == i) for i in texts}
    found = jobs.near_duplicate_documents(spark, TABLES).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected


def test_languages_are_right_on_held_out_labels(spark, documents):
    rows = jobs.document_languages(spark, TABLES).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: remainder(i, 4) == 2 for i in documents}
    judged = [r.lang_pred == documents[r.doc_id].lang for r in rows if r.held_out and documents[r.doc_id].lang and documents[r.doc_id].text]
    assert sum(judged) >= 0.9 * len(judged) > 0
    assert all(r.lang_pred == "und" for r in rows if documents[r.doc_id].text is None)


def test_nearest_vectors_equal_a_full_search(spark):
    rows = spark.read.parquet(table_path(TABLES, "embeddings")).collect()
    rows = [r for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    ids = np.array([r.vec_id for r in rows])
    vectors = np.floor(64 * np.array([r.embedding for r in rows], np.float64)).astype(np.int64)
    expected = set()
    for i in np.flatnonzero(ids % 20 == 0):
        scores = vectors @ vectors[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:20]
        expected |= {(int(ids[i]), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    found = jobs.nearest_vectors(spark, TABLES).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_every_document_has_one_of_the_shards(spark, texts):
    rows = jobs.document_shards(spark, TABLES).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    sizes = Counter(r.shard for r in rows)
    assert len(sizes) == 64 and max(sizes.values()) < 4 * len(texts) / 64
