"""Ingest of comma-separated sensor lines: typed rows plus a quarantine.

A line is accepted when it has at least three fields (after Java's
trailing-empty rule), the second is a plain signed 64-bit integer and the
third a plain signed 32-bit integer. Nothing is trimmed; fields after the
third are ignored. Every line is either accepted or quarantined with a
reason, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.parsing import comma_fields, strict_int, strict_long

ACCEPTED = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
])


def parse_columns(line: Column) -> dict[str, Column]:
    """Parsed fields and the rejection reason (null when accepted)."""
    f = comma_fields(line)
    ts = strict_long(F.get(f, 1))
    vc = strict_int(F.get(f, 2))
    reason = (F.when(F.size(f) < 3, F.lit("too_few_fields"))
              .when(ts.isNull(), F.lit("bad_ts"))
              .when(vc.isNull(), F.lit("bad_vc")))
    return {"id": F.get(f, 0), "ts": ts, "vc": vc, "reason": reason}


def parse_lines(df: DataFrame, line: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Add ``id``, ``ts``, ``vc`` and ``reason`` to every line row."""
    cols = parse_columns(F.col(line))
    return df.select(*(keep or df.columns), *[c.alias(n) for n, c in cols.items()])


def split_accepted(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted typed rows, quarantined rows with their reason)."""
    ok = parsed.where(F.col("reason").isNull())
    bad = parsed.where(F.col("reason").isNotNull())
    return ok, bad


def write_ingest(parsed: DataFrame, path: str, id_col: str = "line_id",
                 extra_bad: list[str] | None = None) -> None:
    """Write accepted and quarantined rows in one pass over the input.

    Output goes to ``path/status=accepted`` (typed readings) and
    ``path/status=rejected`` (position, source and reason).
    """
    extra_bad = extra_bad or ["file", "line"]
    status = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))
    out = parsed.select(
        id_col, F.when(F.col("reason").isNull(), F.col("id")).alias("id"),
        F.when(F.col("reason").isNull(), F.col("ts")).alias("ts"),
        F.when(F.col("reason").isNull(), F.col("vc")).alias("vc"),
        *[F.when(F.col("reason").isNotNull(), F.col(c)).alias(c) for c in extra_bad],
        "reason", status.alias("status"))
    out.write.mode("errorifexists").partitionBy("status").parquet(path)


def read_accepted(spark, path: str, schema: T.StructType = ACCEPTED) -> DataFrame:
    """The typed readings written by :func:`write_ingest`."""
    return spark.read.schema(schema).parquet(f"{path}/status=accepted")


def read_quarantine(spark, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{path}/status=rejected")


def quality_report(parsed: DataFrame, group: str = "file") -> DataFrame:
    """Per source file: lines, accepted, rejected, distinct accepted ids."""
    ok = F.col("reason").isNull()
    return (parsed.groupBy(group)
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(ok, 1)).alias("accepted"),
                 F.count_distinct(F.when(ok, F.col("id"))).alias("sensors"))
            .select(group, "lines", "accepted",
                    (F.col("lines") - F.col("accepted")).alias("rejected"), "sensors"))
