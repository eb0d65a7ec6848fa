"""String functions with Java's semantics, as JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_split(line, sep: str = " ") -> Column:
    """Split on a single-character separator the way ``String.split`` does.

    Leading and inner empty tokens are kept, trailing empty tokens are
    dropped. The empty string gives ``[""]``; a string made only of the
    separator gives ``[]``. Any other character (tabs included) stays inside
    the tokens.
    """
    line = _col(line)
    if sep == " ":
        stripped = F.rtrim(line)
    else:
        stripped = F.regexp_replace(line, "(?:" + _quote(sep) + ")+\\z", "")
    return (F.when(line == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quote(sep), -1)))


def _quote(sep: str) -> str:
    return "\\Q" + sep + "\\E"


def utf16_length(s) -> Column:
    """Length in UTF-16 code units, as Java's ``String.length()`` counts it."""
    return (F.octet_length(F.encode(_col(s), "UTF-16BE")) / 2).cast("int")


# Java's String.hashCode over UTF-16 units: h = 31 * h + unit (mod 2^32),
# reinterpreted as a signed 32-bit integer. The units are read from the hex
# of the UTF-16BE bytes, four hex digits per unit.
_HASH_BODY = (
    "aggregate("
    " sequence(0, octet_length(encode({s}, 'UTF-16BE')) div 2 - 1),"
    " CAST(0 AS BIGINT),"
    " (h, i) -> pmod(h * 31 + CAST(conv(substring(hex(encode({s}, 'UTF-16BE')),"
    " i * 4 + 1, 4), 16, 10) AS BIGINT), 4294967296),"
    " h -> CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS INT))"
)


def java_string_hash_sql(arg: str) -> str:
    """SQL text of the hash for a string argument named ``arg``."""
    return ("CASE WHEN {s} IS NULL THEN NULL WHEN {s} = '' THEN 0 ELSE "
            + _HASH_BODY + " END").format(s=arg)


def java_string_hash(s) -> Column:
    """Java ``String.hashCode()`` of a string column (null stays null)."""
    if isinstance(s, str):
        return F.expr(java_string_hash_sql(f"`{s}`"))
    raise TypeError("pass the column name")
