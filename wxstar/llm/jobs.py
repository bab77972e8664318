"""Ready-to-run jobs over the tables ``documents`` and ``embeddings``.

Each takes a session and the folder that holds ``{table}.parquet``.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wxstar.llm import bpe, classes, divergence, fingerprints, language, mixing, near, near_vectors, repeats, secrets, sharding, topk
from wxstar.session import fresh_dir, stored_dir, table_path

#: Rank file in the folder of tokenizers that TOKENIZER_DIR names.
RANKS = "byte_bpe_50k.tiktoken"


def _read(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def _key_remainder(divisor: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard, of 64, that every document belongs to."""
    shards = [f"shard-{i:03d}" for i in range(64)]
    return sharding.assign_shards(_read(spark, sf_dir).select("doc_id"), shards)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document to byte-pair ids, decode them, and give digests of both."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    vocabulary = bpe.read_vocabulary(path)
    encoded = bpe.encode(_read(spark, sf_dir).select("doc_id", "text"), path)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                doc_id, ids = batch.slice(start, 1000).columns
                decoded = bpe.decode_ids(vocabulary, ids)
                hashed = [
                    [hashlib.sha256(x).hexdigest() for x in column]
                    for column in ((i.values.to_numpy().astype("<u4").tobytes() for i in ids), (d.as_buffer() for d in decoded))
                ]
                yield pa.RecordBatch.from_arrays([doc_id, ids.value_lengths().cast(pa.int64()), *map(pa.array, hashed)], names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    return encoded.select("doc_id", "ids").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs sources 5, 2, 1 in turn."""
    sized = mixing.with_sizes(_read(spark, sf_dir).select("doc_id", "source", "text"))
    plan = mixing.plan_mix(sized, rotating_weights(sized), share=1.5, most_epochs=2)
    mixed = mixing.with_copies(sized, plan)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 5, 2, 1, 5, ... of the sources by name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1  # sources only
    return docs.select("source").distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, (5, 2, 1))), place % 3 + 1))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three quarters of the labels."""
    docs = _read(spark, sf_dir)
    held_out = _key_remainder(4) == 2
    samples = language.sample_labelled(docs.where(~held_out))
    predicted = language.identify(docs.select("doc_id", "text"), samples)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are.

    The table's ledger lasts, so a later call scans only texts that are new,
    and old ones only for rules that are new or changed.
    """
    docs = _read(spark, sf_dir).select("doc_id", "text")
    found = secrets.find_secrets(docs, stored_dir(spark, "secret-ledger", table_path(sf_dir, "documents")))
    base = ("assign", "access", "hex")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(joined(of(*base)).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy ends in the start of the next document instead of its own
    second half.
    """
    docs = _read(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    links = fingerprints.link_next(docs.select("doc_id", F.length("text").alias("n_chars")))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    followed = links.select(F.col("doc_id").alias("before"), F.col("next").alias("doc_id"), half.alias("half"))
    heads = docs.join(followed, "doc_id").select(F.col("before").alias("doc_id"), F.substring("text", F.lit(1), F.col("half")).alias("head"))
    length = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), length - F.floor(length / 2).cast("int")), "head")
    both = docs.join(heads, "doc_id").select("doc_id", "text", edited.alias("edited"))
    prints = fingerprints.fingerprint(both, {"text": "own", "edited": "changed"})
    folder = fresh_dir(spark, "fingerprints")
    prints.join(both.select("doc_id", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256")), "doc_id").write.parquet(folder)
    prints = spark.read.parquet(folder)
    following = prints.select(F.col("doc_id").alias("next"), F.col("own").alias("following"))
    return (
        links.join(prints, "doc_id")
        .join(following, "next")
        .select(
            "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256",
            fingerprints.as_text(F.col("own")).alias("fingerprint"),
            fingerprints.as_text(F.col("changed")).alias("edited_fingerprint"),
            fingerprints.likeness(F.col("own"), F.col("changed")).alias("near_edited"),
            fingerprints.likeness(F.col("own"), F.col("following")).alias("near_next"),
        )
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = _read(spark, sf_dir, "embeddings")
    return topk.top_k(vectors, F.col("vec_id") % 20 == 0, k=20, scale=64)


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log10 probability of every document by a class-based model trained on four fifths of them."""
    docs = _read(spark, sf_dir)
    held_out = _key_remainder(5) == 1
    model = classes.train(docs.where(~held_out))
    scored = classes.score(docs.select("doc_id", "text"), model)
    tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", tokens, "base_score", "score")


def document_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop from every document the passages of 13 words that an earlier one holds."""
    kept = repeats.drop_repeats(_read(spark, sf_dir), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents that share four fifths of their shingles of four words."""
    return near.group_near_duplicates(_read(spark, sf_dir), size=4, percent=80)


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group the vectors of a label that lie within a cosine of 0.98."""
    return near_vectors.group_near_vectors(_read(spark, sf_dir, "embeddings"), least_cosine=0.98)


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source's words lie from those of the others in its language, and which terms it overuses."""
    return divergence.audit_sources(_read(spark, sf_dir), least_texts=30, smoothing=5, top_terms=50)
