"""The pipeline's language stage on small made-up documents."""

from __future__ import annotations

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_documents_stay_if_none_has_a_label(spark):
    rows = [(1, "the cat sat", None, "a", 11), (2, None, None, None, None), (3, "le chat dort", None, "b", 12)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == rows


def test_unlabelled_documents_are_labelled_and_those_without_letters_go(spark):
    rows = [(1, "the cat sat on the mat", "en", "a", 22), (2, "le chat dort sur le lit", "fr", "a", 23),
            (3, "the cat sat there", None, "b", 17), (4, None, None, "b", None), (5, "12 34", "en", "b", 5)]
    kept = corpus_pipeline.identify_language(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id: r.lang for r in kept.collect()} == {1: "en", 2: "fr", 3: "en"}
