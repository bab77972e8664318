"""Reading API replies: the blocks of the forecast document and the records
found at a configured path.

Every function takes the ``api_responses`` rows (response_id, config_id,
location, request_type, batch_guid, requested_at, http_status, body, ...)
and works per response, so the work spreads with the responses' partitions;
the only shuffles are the joins to the (small) fetch configs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxstar.functions import json as J
from wxstar.schemas import CONDITION_TYPE, HOUR_SCHEMA

DEFAULT_RECORD_PATH = ["forecast", "forecastday", 0, "hour"]


def parsed_successes(responses: DataFrame) -> DataFrame:
    """Responses with status 200 whose body is one valid JSON value, with
    the parsed document in ``doc``."""
    ok = responses.where(F.col("http_status") == 200)
    # exploded from a list of one: Spark would push a filter on a plain column below it, and parse twice
    return ok.select("*", F.explode_outer(F.array(J.parse("body"))).alias("doc")).where(F.col("doc").isNotNull())


def records_at_path(responses: DataFrame, path: Sequence[str | int] = DEFAULT_RECORD_PATH) -> DataFrame:
    """One row per record at ``path`` in each successful response.

    A failed walk gives no rows; an array end gives one row per element
    (``record_index`` in array order), any other end one row with index 0.
    ``record`` is the element as compact JSON text.
    """
    docs = parsed_successes(responses).select("response_id", "doc")
    value, reason = J.walk(F.col("doc"), list(path))
    walked = docs.select("response_id", value.alias("walk_value"), reason.alias("walk_reason"))
    found = walked.where(F.col("walk_reason").isNull())
    exploded = found.select("response_id", F.posexplode_outer(J.records(F.col("walk_value"))).alias("pos", "rec")
                            ).where(F.col("pos").isNotNull())
    return exploded.select(
        "response_id",
        F.col("pos").cast("bigint").alias("record_index"),
        F.to_json(F.col("rec")).alias("record"),
    )


DAY_FIELDS = T.StructType([
    T.StructField("maxtemp_c", T.DoubleType()),
    T.StructField("mintemp_c", T.DoubleType()),
    T.StructField("avgtemp_c", T.DoubleType()),
    T.StructField("maxwind_kph", T.DoubleType()),
    T.StructField("totalprecip_mm", T.DoubleType()),
    T.StructField("totalsnow_cm", T.DoubleType()),
    T.StructField("avghumidity", T.LongType()),
    T.StructField("daily_will_it_rain", T.LongType()),
    T.StructField("daily_chance_of_rain", T.LongType()),
    T.StructField("daily_will_it_snow", T.LongType()),
    T.StructField("daily_chance_of_snow", T.LongType()),
    T.StructField("uv", T.DoubleType()),
])
ASTRO_FIELDS = T.StructType([
    T.StructField("sunrise", T.StringType()),
    T.StructField("sunset", T.StringType()),
    T.StructField("moonrise", T.StringType()),
    T.StructField("moonset", T.StringType()),
    T.StructField("moon_phase", T.StringType()),
    T.StructField("moon_illumination", T.LongType()),
])


def _forecast_days(responses: DataFrame) -> DataFrame:
    docs = parsed_successes(responses)
    days = J.elements(F.variant_get(F.col("doc"), "$.forecast.forecastday", "variant"))
    # posexplode_outer then drop nulls, so no inferred filter repeats the parse
    return docs.select("response_id", "location", "batch_guid", "requested_at",
                       F.posexplode_outer(days).alias("day_index", "d")).where(F.col("day_index").isNotNull())


def forecast_day_records(responses: DataFrame) -> DataFrame:
    """One row per forecast day: daily summary, day condition and astronomy."""
    days = _forecast_days(responses)
    d = F.col("d")
    day = J.field(d, "day")
    astro = J.field(d, "astro")
    cond = J.field(day, "condition")
    return days.select(
        "response_id",
        F.col("day_index").cast("bigint").alias("day_index"),
        "location",
        J.typed(J.field(d, "date"), T.StringType()).alias("date"),
        J.typed(J.field(d, "date_epoch"), T.LongType()).alias("date_epoch"),
        *J.typed_fields(day, DAY_FIELDS),
        J.typed(J.field(cond, "text"), T.StringType()).alias("day_cond_text"),
        J.typed(J.field(cond, "icon"), T.StringType()).alias("day_cond_icon"),
        J.typed(J.field(cond, "code"), T.LongType()).alias("day_cond_code"),
        *J.typed_fields(astro, ASTRO_FIELDS),
    )


CURRENT_FIELDS = T.StructType([
    T.StructField("last_updated_epoch", T.LongType()),
    T.StructField("last_updated", T.StringType()),
    T.StructField("temp_c", T.DoubleType()),
    T.StructField("temp_f", T.DoubleType()),
    T.StructField("is_day", T.LongType()),
])
CURRENT_REST = T.StructType([
    T.StructField("wind_kph", T.DoubleType()),
    T.StructField("wind_degree", T.LongType()),
    T.StructField("wind_dir", T.StringType()),
    T.StructField("pressure_mb", T.DoubleType()),
    T.StructField("precip_mm", T.DoubleType()),
    T.StructField("humidity", T.LongType()),
    T.StructField("cloud", T.LongType()),
    T.StructField("feelslike_c", T.DoubleType()),
    T.StructField("vis_km", T.DoubleType()),
    T.StructField("uv", T.DoubleType()),
    T.StructField("gust_kph", T.DoubleType()),
])


def _is_object(v) -> F.Column:
    return F.try_variant_get(v, "$", "map<string,variant>").isNotNull()


def current_conditions(responses: DataFrame) -> DataFrame:
    """The ``current`` block of every successful response, one row each."""
    docs = parsed_successes(responses)
    cur = J.field(F.col("doc"), "current")
    cond = J.field(cur, "condition")
    return docs.where(_is_object(cur)).select(
        "response_id",
        "location",
        *J.typed_fields(cur, CURRENT_FIELDS),
        J.typed(J.field(cond, "text"), T.StringType()).alias("cond_text"),
        J.typed(J.field(cond, "icon"), T.StringType()).alias("cond_icon"),
        J.typed(J.field(cond, "code"), T.LongType()).alias("cond_code"),
        *J.typed_fields(cur, CURRENT_REST),
    )


LOCATION_FIELDS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("tz_id", T.StringType()),
    T.StructField("localtime", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("localtime_epoch", T.LongType()),
])


def response_locations(responses: DataFrame) -> DataFrame:
    """The place each location query resolved to, from the ``location`` block."""
    docs = parsed_successes(responses)
    loc = J.field(F.col("doc"), "location")
    return docs.where(_is_object(loc)).select(
        "response_id", "config_id", F.col("location").alias("query"), *J.typed_fields(loc, LOCATION_FIELDS))


def _hour_elements(responses: DataFrame) -> DataFrame:
    """Every element of forecast.forecastday[*].hour[*] of successful responses."""
    days = _forecast_days(responses)
    hours = J.elements(J.field(F.col("d"), "hour"))
    return days.select("response_id", "location", "batch_guid", "requested_at", "day_index",
                       F.explode_outer(hours).alias("h")).where(F.col("h").isNotNull())


def forecast_hours_all_days(responses: DataFrame) -> DataFrame:
    """Hourly records of every forecast day under the declared record.

    Elements that are not objects with an integer ``time_epoch`` are skipped.
    """
    days = _forecast_days(responses)
    hours = J.elements(J.field(F.col("d"), "hour"))
    elems = days.select("response_id", "location", "batch_guid", "requested_at",
                        F.col("day_index").cast("bigint").alias("day_index"),
                        F.explode_outer(hours).alias("h")).where(F.col("h").isNotNull())
    rows = elems.select(
        "response_id", "day_index", *J.typed_fields(F.col("h"), HOUR_SCHEMA), "location",
        F.col("batch_guid").alias("sys_col_batch_guid"),
        F.col("requested_at").alias("sys_col_ingestion_datetime"),
    )
    return rows.where(F.col("time_epoch").isNotNull())


def infer_hour_schema(responses: DataFrame) -> DataFrame:
    """The JSON type of every hourly field across all forecast responses.

    ``bigint`` when every non-null value is an integer, ``double`` when all
    are numbers and some is fractional, ``string``/``boolean``/``struct``/
    ``array`` when all share that type, ``string`` for other mixes and
    ``null`` when no non-null value exists. ``present`` counts elements
    having the field. Nested object fields are listed as ``name.sub``.
    An element's fields and their kinds become one list, so replies are read
    once; partial aggregation per task keeps one small row per field and kind.
    """
    def kinds_of(v, prefix=None):
        """The fields of an object and their JSON types; null if it is none."""
        def entry(e):
            name = e["key"] if prefix is None else F.concat(prefix, F.lit("."), e["key"])
            return F.struct(name.alias("field"), J.leaf_type(e["value"]).alias("kind"))
        return F.transform(F.map_entries(F.try_variant_get(v, "$", "map<string,variant>")), entry)

    h = F.col("h")
    members = F.map_entries(F.try_variant_get(h, "$", "map<string,variant>"))
    none = F.array().cast("array<struct<field:string,kind:string>>")
    nested = F.flatten(F.transform(members, lambda e: F.coalesce(kinds_of(e["value"], e["key"]), none)))
    listed = _hour_elements(responses).select(F.explode_outer(F.concat(kinds_of(h), nested)).alias("one"))
    kinds_seen = listed.where(F.col("one").isNotNull()).select("one.field", "one.kind")
    per_field = kinds_seen.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.collect_set(F.when(F.col("kind") != "null", F.col("kind"))).alias("kinds"),
    )
    kinds = F.col("kinds")

    def only(k: str):
        return (F.size(kinds) == 1) & F.array_contains(kinds, k)

    numeric = F.forall(kinds, lambda k: k.isin("integer", "number"))
    type_ = (
        F.when(F.size(kinds) == 0, "null")
        .when(only("integer"), "bigint")
        .when(numeric, "double")
        .when(only("string"), "string")
        .when(only("boolean"), "boolean")
        .when(only("object"), "struct")
        .when(only("array"), "array")
        .otherwise("string")
    )
    return per_field.select("field", type_.alias("type"), F.col("present").cast("bigint"))


def _declared_kinds(schema: T.StructType) -> dict[str, str]:
    kinds = {T.LongType: "integer", T.DoubleType: "number", T.StringType: "string"}
    return {f.name: ("object" if isinstance(f.dataType, T.StructType) else kinds[type(f.dataType)])
            for f in schema.fields}


def hour_field_drift(responses: DataFrame) -> DataFrame:
    """Per response, hourly fields that are missing, unknown or of the wrong
    JSON type against the declared record, with the number of elements
    showing each issue. Condition's own fields are checked when it is an
    object and named ``condition.text`` and so on.

    Each element's issues become one list, so replies are read once: missing
    and unknown fields from its key set, wrong types from its entries, looked
    up in the declared kinds. The issues are then counted per response.
    """
    top_kinds = _declared_kinds(HOUR_SCHEMA)
    cond_kinds = _declared_kinds(CONDITION_TYPE)
    declared = {**top_kinds, **{f"condition.{k}": v for k, v in cond_kinds.items()}}
    want_of = F.create_map(*[F.lit(x) for kv in declared.items() for x in kv])

    h = F.col("h")
    hmap = F.try_variant_get(h, "$", "map<string,variant>")
    cmap = F.try_variant_get(J.field(h, "condition"), "$", "map<string,variant>")
    elems = _hour_elements(responses).where(hmap.isNotNull()).select(
        "response_id", hmap.alias("hmap"), cmap.alias("cmap"))

    def named(arr, prefix: str, issue: str):
        return F.transform(arr, lambda x: F.struct(F.concat(F.lit(prefix), x).alias("field"),
                                                   F.lit(issue).alias("issue")))

    def misfits(e, prefix: str):
        kind, want = J.leaf_type(e["value"]), want_of[F.concat(F.lit(prefix), e["key"])]
        return want.isNotNull() & (kind != "null") & (kind != want) & ~((want == "number") & (kind == "integer"))

    def issues_of(m, names: list[str], prefix: str):
        keys = F.map_keys(m)
        wanted = F.array(*[F.lit(n) for n in names])
        wrong = F.transform(F.filter(F.map_entries(m), lambda e: misfits(e, prefix)), lambda e: e["key"])
        return F.concat(named(F.array_except(wanted, keys), prefix, "missing"),
                        named(F.array_except(keys, wanted), prefix, "unknown"),
                        named(wrong, prefix, "wrong_type"))

    empty = F.array().cast("array<struct<field:string,issue:string>>")
    issues = elems.select("response_id", F.explode(F.concat(
        issues_of(F.col("hmap"), list(top_kinds), ""),
        F.when(F.col("cmap").isNotNull(), issues_of(F.col("cmap"), list(cond_kinds), "condition."))
        .otherwise(empty),
    )).alias("i")).select("response_id", "i.field", "i.issue")
    return issues.groupBy("response_id", "field", "issue").agg(
        F.count(F.lit(1)).cast("bigint").alias("elements"))
