"""Running aggregates: one output row per input row, in a per-key order.

Every operator here is a chunked prefix scan (see ``scan``), so the result
is the same as a sequential fold per key while the work spreads over
(key, chunk) partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import scan


def running_sum(df: DataFrame, keys: list[str], order: list[Column], value: str,
                out: str = "sum_vc", chunk: Column | None = None) -> DataFrame:
    """Sum of non-null ``value`` up to each row; null while all are null."""
    return scan.running(df, keys, order,
                        [scan.Agg(out, "sum", F.col(value).cast("bigint"))], chunk)


def running_min_max(df: DataFrame, keys: list[str], order: list[Column], value: str,
                    first: dict[str, str], chunk: Column | None = None) -> DataFrame:
    """Running ``min_<value>`` / ``max_<value>``; ``first`` maps output names to
    columns whose value is kept from the key's first row."""
    aggs = [scan.Agg(name, "first", F.col(src)) for name, src in first.items()]
    aggs += [scan.Agg(f"min_{value}", "min", F.col(value)),
             scan.Agg(f"max_{value}", "max", F.col(value))]
    return scan.running(df, keys, order, aggs, chunk)


def running_extreme_rows(df: DataFrame, keys: list[str], order: list[str], value: str,
                         fields: list[str], chunk: Column | None = None) -> DataFrame:
    """For each row, the whole rows holding the running maximum and minimum.

    Ties go to the earliest row: the maximum compares
    ``(value, -order...)``, the minimum ``(value, order...)``, as structs.
    Adds ``max_<field>`` and ``min_<field>`` for each of ``fields``.
    """
    ordc = [F.col(o) for o in order]
    num = [F.unix_micros(c) if isinstance(df.schema[o].dataType, T.TimestampType) else c
           for o, c in zip(order, ordc)]
    present = F.col(value).isNotNull()
    hi = F.when(present, F.struct(F.col(value).alias("v"),
                                  *[(-n).alias(f"o{i}") for i, n in enumerate(num)],
                                  *[F.col(f).alias(f) for f in fields]))
    lo = F.when(present, F.struct(F.col(value).alias("v"),
                                  *[n.alias(f"o{i}") for i, n in enumerate(num)],
                                  *[F.col(f).alias(f) for f in fields]))
    out = scan.running(df, keys, ordc, [scan.Agg("_hi", "max", hi), scan.Agg("_lo", "min", lo)],
                       chunk)
    return out.select(*scan.data_columns(df),
                      *[F.col("_hi")[f].alias(f"max_{f}") for f in fields],
                      *[F.col("_lo")[f].alias(f"min_{f}") for f in fields])


def running_avg(df: DataFrame, keys: list[str], order: list[Column], value: str,
                out: str = "avg_vc", chunk: Column | None = None) -> DataFrame:
    """Mean of non-null ``value`` up to each row, as a double."""
    v = F.col(value).cast("bigint")
    r = scan.running(df, keys, order, [scan.Agg("_s", "sum", v), scan.Agg("_n", "count", v)],
                     chunk)
    return r.select(*scan.data_columns(df),
                    F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias(out))


def running_count(df: DataFrame, keys: list[str], order: list[Column], out: str = "n",
                  chunk: Column | None = None) -> DataFrame:
    """Position of each row within its key, from 1."""
    return scan.running(df, keys, order, [scan.Agg(out, "count", F.lit(1))], chunk)


def running_value_counts(df: DataFrame, keys: list[str], order: list[Column], value: str,
                         out: str, chunk: Column | None = None) -> DataFrame:
    """For each non-null value, its count so far within the key.

    This is the delta form of a running histogram: a key's full map after
    any row is the latest count of each value up to that row. Partitioning
    by (key, value, chunk) keeps even a busy key's frequent value spread.
    """
    rows = df.where(F.col(value).isNotNull())
    return scan.running(rows, list(keys) + [value], order,
                        [scan.Agg(out, "count", F.lit(1))], chunk)


def changelog(df: DataFrame, keys: list[str], order: list[Column], value: str,
              out: str = "total", chunk: Column | None = None) -> DataFrame:
    """A running total as a change stream.

    A key's first row gives ``+I`` with its total; a later row whose total
    differs from the previous total gives ``-U`` (previous) and ``+U`` (new),
    with ``seq`` 0 and 1. Rows that leave the total unchanged give nothing.
    """
    v = F.col(value).cast("bigint")
    r = scan.running(df, keys, order, [
        scan.Agg(out, "sum", v),
        scan.Agg("_prev", "sum", v, exclusive=True),
        scan.Agg("_before", "count", F.lit(1), exclusive=True)], chunk)
    first = F.col("_before") == 0
    changed = ~F.col(out).eqNullSafe(F.col("_prev"))
    change = (F.when(first, F.array(F.struct(F.lit(0).alias("seq"), F.lit("+I").alias("op"),
                                              F.col(out).alias("v"))))
              .when(changed, F.array(
                  F.struct(F.lit(0).alias("seq"), F.lit("-U").alias("op"), F.col("_prev").alias("v")),
                  F.struct(F.lit(1).alias("seq"), F.lit("+U").alias("op"), F.col(out).alias("v")))))
    return (r.where(first | changed)
            .select(*scan.data_columns(df), F.inline(change))
            .withColumnRenamed("v", out))
