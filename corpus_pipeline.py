"""Turn a folder's ``documents`` into token ids for training a language model.

Each stage takes the session, the documents that the stage before kept, and
the folder of tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxstar.llm import bpe, jobs, language, mixing, near, secrets
from wxstar.session import fresh_dir, table_path

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label each document with the language of its text; documents without one go.

    Learns from a bounded sample of the labels that the documents come with.
    If none has a label, no language can be told, and every document stays.
    """
    samples = language.sample_labelled(docs)
    if not samples:
        return docs.select(*COLUMNS)
    identified = language.identify(docs.select(*COLUMNS), samples)
    known = identified.where(F.col("lang_pred") != language.UNKNOWN)
    return known.withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    dropped = near.group_near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.select(*COLUMNS).join(dropped, "doc_id", "left_anti").select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays."""
    found = secrets.find_secrets(docs.select(*COLUMNS), fresh_dir(spark, "secret-ledger"))
    clean = found.withColumn("text", secrets.redact(F.col("text"), F.col("spans")))
    length = F.when(F.size("spans") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return clean.withColumn("n_chars", length).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights.

    A document taken twice is there as two equal rows.
    """
    docs = docs.select(*COLUMNS)
    sized = mixing.with_sizes(docs.select("doc_id", "source", "text"))
    plan = mixing.plan_mix(sized, jobs.rotating_weights(docs), share=1.5, most_epochs=2)
    copies = mixing.with_copies(docs, plan).where("copies > 0")
    return copies.select(*COLUMNS, F.explode(F.sequence(F.lit(1), "copies"))).select(*COLUMNS)


def encode_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text by its token ids and the byte at which each begins."""
    encoded = bpe.encode(docs.select("doc_id", "lang", "source", "text"), os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANKS))
    return encoded.withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("identify language", identify_language),
    ("drop near duplicates", drop_near_duplicates),
    ("redact secrets", redact_secrets),
    ("mix sources", mix_sources),
    ("encode text", encode_text),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_dir(spark, f"pipeline/{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
