"""Audits of what was requested and what was landed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def landing_unit_overlap(log: DataFrame) -> DataFrame:
    """Responses whose rows two or more landing units wrote and kept.

    Units that were rolled back or wrote no rows don't count, nor do repeated
    entries of one unit. One hash aggregation on the response id.
    """
    kept = log.where((F.col("state") == "committed") & (F.col("row_count") > 0))
    per_response = kept.groupBy("response_id").agg(
        F.sort_array(F.collect_set("unit_id")).alias("unit_ids"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return per_response.where(F.size("unit_ids") > 1)


def _after_first(text: Column, mark: str) -> Column:
    """What follows the first ``mark`` in ``text``; empty without one."""
    at = F.instr(text, mark)
    return F.when(at > 0, text.substr(at + 1, F.length(text))).otherwise("")


def _decoded(value: Column) -> Column:
    """Undo the encoding of a query value; a percent sign that begins no byte stays."""
    return F.url_decode(F.regexp_replace(value, "%(?![0-9A-Fa-f]{2})", "%25"))


def sent_request_audit(attempts: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per sent request and issue: a logged access key, no HTTPS, a
    location or request type other than the response's own, or a request sent
    after an earlier one had succeeded.

    The join and the look at earlier attempts both need the rows by response
    id, so the attempts are shuffled once; reply bodies aren't read.
    """
    asked = responses.select("response_id", "location", "request_type", F.lit(True).alias("known"))
    address = F.substring_index("url", "?", 1)
    params = F.split(_after_first(F.col("url"), "?"), "&")
    queried = F.transform(F.filter(params, lambda p: F.substring_index(p, "=", 1) == "q"), lambda p: _decoded(_after_first(p, "=")))
    good = F.min(F.when(F.col("http_status") == 200, F.col("attempt_no"))).over(Window.partitionBy("response_id"))
    rows = attempts.withColumn("good", good).join(asked, "response_id", "left").withColumn("queried", queried)
    right_place = (F.size("queried") == 1) & F.get("queried", F.lit(0)).eqNullSafe(F.col("location"))
    issues = {
        "key_logged": F.exists(params, lambda p: F.lower(F.substring_index(p, "=", 1)) == "key"),
        "not_https": ~F.lower("url").startswith("https://"),
        "wrong_location": F.col("known") & ~right_place,
        "wrong_type": F.col("known") & ~address.endswith(F.concat(F.lit("/"), "request_type", F.lit(".json"))),
        "sent_after_success": F.col("good") < F.col("attempt_no"),
    }
    found = F.array_compact(F.array(*(F.when(holds, name) for name, holds in issues.items())))
    return rows.select("attempt_id", "response_id", F.explode(found).alias("issue"))
