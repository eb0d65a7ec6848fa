"""Strict parsing of comma-separated sensor lines.

A field is an integer only when it is an optional sign followed by ASCII
digits and nothing else: no spaces, no carriage return, no decimal point, no
exponent. Values must fit the target type; there is no silent wrap-around.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideline.functions.text import java_split

INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def comma_fields(line) -> Column:
    """Fields of a line split on ',' with Java's trailing-empty rule."""
    return java_split(line, ",")


def strict_long(field: Column) -> Column:
    """The field as bigint, or null when it is not a plain integer that fits."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast("bigint"))


def strict_int(field: Column) -> Column:
    """The field as int, or null when it is not a plain integer that fits."""
    return F.when(field.rlike(INTEGER_TEXT), field.try_cast("int"))
