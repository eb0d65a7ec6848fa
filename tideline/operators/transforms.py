"""One-pass row transforms: projection, filters, flat maps, routing, unions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.text import java_split, utf16_length


def project(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """One row out per row in: named, typed output columns."""
    return df.select(*[c.alias(name) for name, c in columns.items()])


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (pushed to the scan)."""
    return df.where(F.col(column) == F.lit(value))


def flat_map(df: DataFrame, cases: list[tuple[Column, list[Column]]],
             keep: list[str]) -> DataFrame:
    """Zero or more rows per input row.

    ``cases`` is a first-match list of (condition, values); a row matching a
    condition emits one row per value with its position ``pos`` from 0, and a
    row matching none emits nothing.
    """
    emitted = None
    for cond, values in cases:
        arr = F.array(*[v.cast("string") for v in values])
        emitted = F.when(cond, arr) if emitted is None else emitted.when(cond, arr)
    return df.select(*keep, F.posexplode(emitted).alias("pos", "value"))


def tokenize(df: DataFrame, line: str, line_id: str, keep: list[str] | None = None) -> DataFrame:
    """One row per word of each line, split on U+0020 with Java's rule.

    Leading and inner empty tokens are words; trailing ones are dropped.
    Adds ``pos`` (from 0) and ``word``.
    """
    keep = keep or []
    return df.select(line_id, *keep,
                     F.posexplode(java_split(F.col(line))).alias("pos", "word"))


def word_rows(df: DataFrame, line: str, keep: list[str], outer: bool = False) -> DataFrame:
    """Join each line to its ``(pos, word, length)`` rows, as a lateral join.

    ``length`` counts UTF-16 code units. With ``outer`` a line with no words
    keeps one row with nulls (the left lateral form); without it such a line
    gives nothing. One narrow generate step: no shuffle, no join.
    """
    explode = F.posexplode_outer if outer else F.posexplode
    return (df.select(*keep, explode(java_split(F.col(line))).alias("pos", "word"))
            .withColumn("length", utf16_length(F.col("word"))))


def split_by_predicates(df: DataFrame, outputs: dict[str, Column]) -> dict[str, DataFrame]:
    """One DataFrame per named output, each with its own predicate.

    A row may reach several outputs or none.
    """
    return {name: df.where(pred) for name, pred in outputs.items()}


def route(df: DataFrame, rules: list[tuple[str, Column]], default: str = "main",
          column: str = "route") -> DataFrame:
    """Tag each row with the first matching route name, else ``default``."""
    tag = None
    for name, cond in rules:
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return df.withColumn(column, tag.otherwise(F.lit(default)) if tag is not None else F.lit(default))


def with_alerts(df: DataFrame, condition: Column, alert_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """The input unchanged as main output, plus an alert per matching row."""
    return df, df.where(condition).select(*alert_cols)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Multiset union by column name; every input must have the same schema."""
    first = frames[0]
    for other in frames[1:]:
        if [(f.name, f.dataType) for f in other.schema] != [(f.name, f.dataType) for f in first.schema]:
            raise ValueError(f"schemas differ: {first.schema.simpleString()} vs "
                             f"{other.schema.simpleString()}")
    out = first
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def connect_map(sides: list[tuple[DataFrame, str, dict[str, Column]]]) -> DataFrame:
    """Map differently typed inputs, each its own way, into one tagged output.

    Each side is ``(frame, side_name, columns)``; all sides must produce the
    same column names and types.
    """
    mapped = [df.select(F.lit(name).alias("side"), *[c.alias(k) for k, c in cols.items()])
              for df, name, cols in sides]
    return union_all(mapped)
