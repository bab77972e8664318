"""Scalar column functions shared by every job.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of a row whose key text has a null part: all such rows share it.
NULL_KEY = -1

# The characters of Unicode category Zs.
SPACE_SEPARATORS = "".join(map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000]))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(*parts: Column | str, separator: str = "_") -> Column:
    """Surrogate key of the ``separator``-joined text of ``parts``.

    The key is the first 15 hex digits (60 bits) of the MD5 digest of the
    UTF-8 text, read as a signed 64-bit integer, so it is never negative.
    A null part makes the whole text null, and every such row gets
    ``NULL_KEY`` (-1): they collapse into one key instead of vanishing.
    Non-string parts are cast to their decimal text first.
    """
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(separator))
        pieces.append(_col(p).cast("string"))
    text = pieces[0] if len(pieces) == 1 else F.concat(*pieces)
    digest = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")
    return F.coalesce(digest, F.lit(NULL_KEY).cast("bigint"))


def clean_text(c: Column | str) -> Column:
    """Trim leading and trailing Unicode space separators and lower-case.

    Strips every character of category Zs (space, no-break space, ...) at
    both ends; tabs and inner spaces stay. Null stays null. Lower-casing
    covers all Unicode letters. A trim looks at the ends only, where a
    pattern would be tried at every character.
    """
    return F.lower(F.trim(_col(c), F.lit(SPACE_SEPARATORS)))


def slug(c: Column | str) -> Column:
    """File-name slug: each run of characters outside ASCII letters and
    digits becomes one ``_``, then lower-case. Edge underscores stay."""
    return F.lower(F.regexp_replace(_col(c), "[^A-Za-z0-9]+", "_"))


def percent_encode(c: Column | str) -> Column:
    """Percent-encode UTF-8 text, keeping only A-Z a-z 0-9 - . _ ~.

    ``url_encode`` follows HTML form encoding (space as ``+``, ``*`` kept,
    ``~`` encoded); three replacements turn it into the strict form. A
    literal ``+`` in the input is already ``%2B`` at that point.
    """
    form = F.url_encode(_col(c))
    strict = F.replace(form, F.lit("+"), F.lit("%20"))
    strict = F.replace(strict, F.lit("*"), F.lit("%2A"))
    return F.replace(strict, F.lit("%7E"), F.lit("~"))


def utc_wall_clock(c: Column | str) -> Column:
    """An instant (TIMESTAMP) as its UTC wall clock (TIMESTAMP_NTZ).

    Independent of the session time zone, unlike a plain cast.
    """
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)


def local_timestamp(c: Column | str) -> Column:
    """Local wall-clock text ``yyyy-MM-dd HH:mm`` as TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(_col(c), F.lit("yyyy-MM-dd HH:mm"))


def stamp_text(c: Column | str) -> Column:
    """An instant as its UTC wall clock in the form ``yyyyMMdd_HHmmss``."""
    return F.date_format(utc_wall_clock(c), "yyyyMMdd_HHmmss")


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.to_date(utc_wall_clock(c))
