"""Find secrets in every version of every text, scanning each text once per rule.

Texts are addressed by their content. A ledger records which rule versions
have seen which content and what they found, so a later run scans only new
content, and old content only with new or changed rules. Findings are joined
back to every place that holds the content. All of it is DataFrame work.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxstar.session import path_exists


class Rule(NamedTuple):
    """A regular expression; raise ``version`` whenever the rule changes.

    A match counts if its ``group`` has at least ``least`` characters.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


#: What stands between the pieces of a key, also in source code and quoted mail.
_GAP = r"""(?:\\[nrt]|[\s"'+,>#*|\\])"""
#: A private key from its first line through its last one. Without a last line, it goes
#: on through its headers and lines of base64, of which the last two can be short.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:(?:{_GAP}++[A-Za-z][A-Za-z0-9-]*+:\x20[^\r\n\\]*+)*+(?:{_GAP}++[A-Za-z0-9+/=]{{16,}}+)++)?+"
    rf"(?:{_GAP}++[A-Za-z0-9+/=]{{1,15}}+(?=[\r\n\\\"']|\z)){{0,2}}+)"
)
#: Assignments to names such as password, cloud access keys, long hex strings, private keys.
RULES = [
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 2, _PRIVATE_KEY),
]
_SPANS = "array<struct<start:int,rule:int,end:int,kind:string,version:int>>"
_LEDGER = f"blob string, scanned array<string>, spans {_SPANS}"


def _spans(text: Column, found: Column, rule: Rule, place: int) -> Column:
    """Spans of a rule's matches, from the lengths of the matches and of what lies between them."""
    counted = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else found
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), found.alias("match"), counted.alias("counted"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["0"])
        end = start + F.length(part["1"])
        span = F.struct(
            start.alias("start"), F.lit(place).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version")
        )
        kept = F.length(part["2"]) >= rule.least  # null behind the last match
        return F.struct(end.alias("at"), F.when(kept, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    parts = F.transform(parts, lambda x: F.struct(x["gap"].alias("0"), x["match"].alias("1"), x["counted"].alias("2")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(parts, start, add)["spans"]).otherwise(F.array().cast(_SPANS))


def update_ledger(docs: DataFrame, ledger: str, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it to the ledger, and return the ledger.

    ``ledger`` is a folder that all executors share; it may be empty or absent. A row
    holds a content address ``blob``, the rule versions that ``scanned`` it,
    and the ``spans`` they found, in code points. A null text is an empty one.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    blobs = docs.select(F.sha2(body.cast("binary"), 256).alias("blob"), body.alias("body"))
    blobs = blobs.groupBy("blob").agg(F.first("body").alias("body"))
    known = path_exists(spark, ledger)
    if known:
        seen = spark.read.schema(_LEDGER).parquet(ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("scanned"))).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    names = F.array(*(F.lit(f"{rule.kind}:{rule.version}") for rule in rules))
    pending = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
    blobs = blobs.withColumn("scanned", pending).where(F.size("scanned") > 0)
    found = {}
    for i, rule in enumerate(rules):
        unseen = F.array_contains("scanned", f"{rule.kind}:{rule.version}")
        found[f"found_{i}"] = F.when(unseen, F.regexp_extract_all("body", F.lit(rule.pattern), F.lit(0))).otherwise(F.array().cast("array<string>"))
    spans = F.concat(*(_spans(F.col("body"), F.col(f"found_{i}"), rule, i) for i, rule in enumerate(rules)))
    blobs.withColumns(found).select("blob", "scanned", spans.alias("spans")).write.mode("append").parquet(ledger)
    return spark.read.schema(_LEDGER).parquet(ledger)


def find_secrets(docs: DataFrame, ledger: str, rules: list[Rule] = RULES, text: str = "text") -> DataFrame:
    """Add ``spans`` to every row: what the rules find in its text, by start, then rule.

    Equal texts share their findings, and every row gets them. Rows without
    a finding get an empty array. A column named ``spans`` is replaced.
    """
    current = F.array(*(F.lit(f"{rule.kind}:{rule.version}") for rule in rules))
    findings = (
        update_ledger(docs, ledger, rules, text)
        .where(F.size("spans") > 0)
        .groupBy(F.col("blob").alias("_blob"))
        .agg(F.array_distinct(F.flatten(F.collect_list("spans"))).alias("spans"))
        .withColumn("spans", F.sort_array(F.filter("spans", lambda x: F.array_contains(current, F.concat_ws(":", x["kind"], x["version"])))))
    )
    blob = F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)
    joined = docs.drop("spans").withColumn("_blob", blob).join(findings, "_blob", "left").drop("_blob")
    return joined.withColumn("spans", F.coalesce("spans", F.array().cast(_SPANS)))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
