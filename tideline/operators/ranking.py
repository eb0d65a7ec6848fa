"""Top-N per window, running top-k and per-group top rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.operators import scan
from tideline.operators.windows import sliding_partials


def window_top_n(df: DataFrame, ts: str, value: str, size_s: int = 10,
                 slide_s: int = 5, n: int = 2) -> DataFrame:
    """The ``n`` most frequent values per sliding event-time window.

    Counts are pre-aggregated per (slice, value) before the fan-out to
    windows, then summed per (window, value) and ranked by count descending,
    value ascending. The rank filter is planned as a window group limit, so
    each window keeps ``n`` rows before the final sort. The input may be
    partitioned by slice (with redelivered copies dropped there); then only
    the slice counts are shuffled again, once, by window.
    """
    parts = sliding_partials(df.where(F.col(value).isNotNull()), [value], ts,
                             size_s, slide_s, [F.count(F.lit(1)).alias("_n")])
    # One exchange by window serves both the per-(window, value) sum and
    # the per-window ranking.
    counts = parts.repartition("_win").groupBy("_win", value).agg(F.sum("_n").alias("cnt"))
    w = Window.partitionBy("_win").orderBy(F.col("cnt").desc(), F.col(value).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select(F.timestamp_seconds("_win").alias("window_start"),
                    F.timestamp_seconds(F.col("_win") + size_s).alias("window_end"),
                    "rank", F.col(value).alias("vc"), "cnt"))


def rank_counts(counts: DataFrame, window_cols: list[str], value: str,
                n: int = 2) -> DataFrame:
    """Rank per-window value counts (``cnt``) and keep the top ``n``."""
    w = Window.partitionBy(*window_cols).orderBy(F.col("cnt").desc(), F.col(value).asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n))


def top_k_rows(df: DataFrame, keys: list[str], value: str, k: int = 2) -> DataFrame:
    """The ``k`` largest non-null values per group with their rank.

    Equal values take consecutive ranks. The limit is applied per map
    partition before the shuffle, so a busy group sends ``k`` rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(value).desc())
    return (df.where(F.col(value).isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select(*keys, "rank", value))


def _stacked_maxima(df: DataFrame, part: list[str], order: list[Column],
                    v: Column, k: int, prefix: str) -> DataFrame:
    """Running top-``k`` (duplicates kept) as ``k`` stacked running maxima.

    ``m1`` is the running maximum; ``m(i+1)`` is the running maximum of
    ``least(v, previous row's m(i))``, which equals the ``(i+1)``-th largest
    value so far. Each level is one more window over the same partitioning
    and order, so no extra shuffle or sort.
    """
    run = Window.partitionBy(*part).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ordw = Window.partitionBy(*part).orderBy(*order)
    out = df.withColumn(f"{prefix}1", F.max(v).over(run))
    for i in range(2, k + 1):
        prev = F.lag(F.col(f"{prefix}{i - 1}")).over(ordw)
        out = out.withColumn(f"_prev{i}", prev)
        cand = F.when(v.isNotNull() & F.col(f"_prev{i}").isNotNull(),
                      F.least(v, F.col(f"_prev{i}")))
        out = out.withColumn(f"{prefix}{i}", F.max(cand).over(run)).drop(f"_prev{i}")
    return out


def running_top_k(df: DataFrame, keys: list[str], order: list[Column], value: str,
                  k: int = 3, chunk: Column | None = None) -> DataFrame:
    """Each row gets ``top``: its key's ``k`` greatest values so far, descending.

    Chunked like the other running operators: in-chunk stacked maxima, the
    chunks' own top-k merged into a carry over earlier chunks, and the carry
    merged with the in-chunk prefix (at most ``2k`` values per row).
    """
    if chunk is None:
        chunk = scan.chunks(df, order)
    base = df.withColumn(scan.CHUNK, chunk)
    part = list(keys) + [scan.CHUNK]
    v = F.col(value)
    inner = _stacked_maxima(base, part, order, v, k, "_m")
    ms = [F.col(f"_m{i}") for i in range(1, k + 1)]

    # Top-k of each chunk: the stacked maxima at its last row.
    chunk_top = (inner.groupBy(*part)
                 .agg(F.max_by(F.array(*ms), F.struct(*order)).alias("_ct")))
    # Carry: top-k over all earlier chunks, by stacked maxima over the
    # chunks' own top values (at most k rows per chunk).
    exploded = chunk_top.select(*part, F.posexplode("_ct").alias("_i", "_cv"))
    stacked = _stacked_maxima(exploded, list(keys), [F.col(scan.CHUNK), F.col("_i")],
                              F.col("_cv"), k, "_c")
    upto = (stacked.groupBy(*part)
            .agg(F.max_by(F.array(*[F.col(f"_c{i}") for i in range(1, k + 1)]),
                          F.col("_i")).alias("_upto")))
    carry = upto.select(*part, F.lag("_upto").over(
        Window.partitionBy(*keys).orderBy(scan.CHUNK)).alias("_carry"))

    joined = inner.join(carry, part, "left")
    merged = F.concat(F.coalesce(F.col("_carry"), F.array().cast("array<int>")), F.array(*ms))
    top = F.slice(F.sort_array(F.filter(merged, lambda x: x.isNotNull()), asc=False), 1, k)
    return joined.select(*scan.data_columns(df), top.alias("top"))
