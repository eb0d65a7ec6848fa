"""Time and count windows.

Time windows are ``[start, start + size)``, aligned to the epoch, with the
start rounded down also for negative times. Event time is a bigint column of
epoch seconds; processing time is a timestamp column (microseconds kept).
Aggregates are pre-aggregated per key and window, so a shuffle carries one
partial row per (key, window) and map task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.timecols import micros_floor, seconds_floor
from tideline.operators import scan


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _grouping(df: DataFrame, keys: list[str]) -> list[str]:
    """Grouping keys, plus the chunk column when the input was partitioned by
    (keys, chunk) with the chunk equal to the window: grouping on it as well
    lets the aggregate reuse that partitioning instead of shuffling again."""
    return list(keys) + ([scan.CHUNK] if scan.CHUNK in df.columns else [])


def with_tumbling_window(df: DataFrame, ts: str, size_s: int) -> DataFrame:
    """Add ``window_start`` / ``window_end`` (timestamps) for epoch-second ``ts``."""
    start = seconds_floor(ts, size_s)
    return (df.withColumn("_ws", start)
            .withColumn("window_start", F.timestamp_seconds("_ws"))
            .withColumn("window_end", F.timestamp_seconds(F.col("_ws") + size_s))
            .drop("_ws"))


def with_arrival_window(df: DataFrame, clock: str, size_s: int) -> DataFrame:
    """Add ``window_start`` / ``window_end`` on a timestamp clock column."""
    step = size_s * 1_000_000
    start = micros_floor(clock, step)
    return (df.withColumn("_ws", start)
            .withColumn("window_start", F.timestamp_micros("_ws"))
            .withColumn("window_end", F.timestamp_micros(F.col("_ws") + step))
            .drop("_ws"))


def tumbling_counts(df: DataFrame, keys: list[str], ts: str, value: str,
                    size_s: int = 10) -> DataFrame:
    """Row count and sum of ``value`` per key and tumbling event-time window."""
    w = with_tumbling_window(df, ts, size_s)
    return (w.groupBy(*_grouping(df, keys), "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum(value).cast("bigint").alias("sum_vc"))
            .select(*keys, "window_start", "window_end", "cnt", "sum_vc"))


def arrival_counts(df: DataFrame, keys: list[str], clock: str, value: str,
                   size_s: int = 10) -> DataFrame:
    """Row count and sum per key and tumbling processing-time window."""
    w = with_arrival_window(df, clock, size_s)
    return (w.groupBy(*_grouping(df, keys), "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.sum(value).cast("bigint").alias("sum_vc"))
            .select(*keys, "window_start", "window_end", "cnt", "sum_vc"))


def sliding_partials(df: DataFrame, keys: list[str], ts: str, size_s: int,
                     slide_s: int, aggs: list[Column]) -> DataFrame:
    """Pre-aggregate per slice, then fan each slice out to its windows.

    Windows start every ``slide_s`` and last ``size_s``. Rows are first
    aggregated per (key, slice of gcd(size, slide) seconds); only these
    partial rows are duplicated into the ``size/slide`` windows that contain
    them. ``aggs`` must be mergeable by ``sum`` (counts, sums). Returns
    ``keys, _win`` (window start in seconds) and the partial columns.
    """
    piece = math.gcd(size_s, slide_s)
    sliced = (df.withColumn("_slice", seconds_floor(ts, piece))
              .groupBy(*_grouping(df, keys), "_slice").agg(*aggs))
    if scan.CHUNK in sliced.columns:
        sliced = sliced.drop(scan.CHUNK)
    # A slice [p, p + piece) lies in every window start s (multiple of slide)
    # with s <= p and p + piece <= s + size.
    first = seconds_floor(F.col("_slice") + piece - size_s + slide_s - 1, slide_s)
    starts = F.sequence(first, seconds_floor("_slice", slide_s), F.lit(slide_s).cast("bigint"))
    return sliced.withColumn("_win", F.explode(starts)).drop("_slice")


def sliding_counts(df: DataFrame, keys: list[str], ts: str, value: str,
                   size_s: int = 10, slide_s: int = 5, rows: int | None = None) -> DataFrame:
    """Row count and sum per key and sliding event-time window. ``rows`` is the
    size of ``df``, if known, so that large inputs spread over more tasks."""
    parts = sliding_partials(df, keys, ts, size_s, slide_s, [
        F.count(F.lit(1)).alias("_n"), F.sum(value).cast("bigint").alias("_s")])
    fanned = scan.spread(parts, [*keys, "_win"], rows and rows * math.ceil(size_s / slide_s))
    return (fanned.groupBy(*keys, "_win")
            .agg(F.sum("_n").alias("cnt"), F.sum("_s").alias("sum_vc"))
            .select(*keys,
                    F.timestamp_seconds("_win").alias("window_start"),
                    F.timestamp_seconds(F.col("_win") + size_s).alias("window_end"),
                    "cnt", "sum_vc"))


def window_all_counts(df: DataFrame, key: str, ts: str, value: str,
                      size_s: int = 10) -> DataFrame:
    """Count, distinct keys and sum over all keys per tumbling window.

    Two aggregation levels instead of a distinct aggregate: first per
    (window, key), then per window, so no Expand doubles the input.
    """
    w = df.withColumn("_ws", seconds_floor(ts, size_s))
    extra = _grouping(df, [])
    per_key = w.groupBy(*extra, "_ws", key).agg(F.count(F.lit(1)).alias("_n"),
                                                F.sum(value).cast("bigint").alias("_s"))
    return (per_key.groupBy(*extra, "_ws")
            .agg(F.sum("_n").alias("cnt"), F.count(F.lit(1)).alias("sensors"),
                 F.sum("_s").alias("sum_vc"))
            .select(F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
                    "cnt", "sensors", "sum_vc"))


def window_fold(df: DataFrame, keys: list[str], clock: str, order: list[str],
                ts: str, value: str, size_s: int = 10) -> DataFrame:
    """Fold rows per key and arrival window: last ``ts`` in order, summed value."""
    w = with_arrival_window(df, clock, size_s)
    return (w.groupBy(*_grouping(df, keys), "window_start")
            .agg(F.max_by(ts, F.struct(*order)).alias("ts"),
                 F.sum(value).cast("bigint").alias("vc_sum"))
            .select(*keys, "window_start", "ts", "vc_sum"))


def window_sum_text(df: DataFrame, keys: list[str], clock: str, value: str,
                    size_s: int = 10) -> DataFrame:
    """Incremental sum per key and arrival window, finished as decimal text."""
    w = with_arrival_window(df, clock, size_s)
    return (w.groupBy(*_grouping(df, keys), "window_start")
            .agg(F.coalesce(F.sum(value).cast("bigint"), F.lit(0)).alias("_acc"))
            .select(*keys, "window_start", F.col("_acc").cast("string").alias("result")))


def window_rows(df: DataFrame, keys: list[str], clock: str, order: list[str],
                fields: list[str], size_s: int = 10) -> DataFrame:
    """Per key and arrival window: bounds, count, and the rows in order.

    A window holds the rows of one key for ``size_s`` seconds, so the list
    is bounded by the key's rate, not by the table.
    """
    w = with_arrival_window(df, clock, size_s)
    ordered = F.array_sort(F.collect_list(F.struct(
        *[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *fields)))
    keep = ", ".join(f"x.{f} AS {f}" for f in fields)
    return (w.groupBy(*_grouping(df, keys), "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), ordered.alias("_rows"))
            .select(*keys, "window_start", "window_end", "cnt",
                    F.expr(f"transform(_rows, x -> struct({keep}))").alias("rows")))


def window_labeled_sum(df: DataFrame, keys: list[str], clock: str, value: str,
                       size_s: int = 10) -> DataFrame:
    """Sum per key and arrival window, labelled with formatted bounds and count."""
    w = with_arrival_window(df, clock, size_s)
    fmt = "yyyy-MM-dd HH:mm:ss.SSS"
    return (w.groupBy(*_grouping(df, keys), "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("cnt"), F.sum(value).cast("bigint").alias("sum_vc"))
            .select(*keys,
                    F.date_format("window_start", fmt).alias("start_text"),
                    F.date_format("window_end", fmt).alias("end_text"),
                    "cnt", "sum_vc"))


def sessions(df: DataFrame, keys: list[str], t: str, gap: Column,
             tiebreak: str, chunk: Column | None = None, size: int | None = None) -> DataFrame:
    """Gap sessions per key: a row covers ``[t, t + gap)``.

    A row starts a new session when ``t`` is greater than the greatest end
    of the key's earlier rows in ``t`` order; rows exactly one gap apart
    merge. Rows with a null or non-positive gap are dropped. Returns one row
    per session: keys, ``session_start``, ``session_end`` (epoch seconds as
    timestamps) and ``cnt``. Both passes are chunked prefix scans, and only a
    row per session and chunk is shuffled after them, so one busy key does not
    become one task. ``size`` is the number of rows, if known, so that large
    inputs spread over more tasks.
    """
    rows = (df.withColumn("_gap", gap.cast("bigint"))
            .where(F.col("_gap") > 0)
            .withColumn("_end", F.col(t) + F.col("_gap")))
    order = [F.col(t), F.col(tiebreak)]
    ends = scan.running(rows, keys, order,
                        [scan.Agg("_prev_end", "max", F.col("_end"), exclusive=True)],
                        chunk=chunk, keep_chunk=True)
    flagged = ends.withColumn(
        "_opens", F.when(F.col("_prev_end").isNull() | (F.col(t) > F.col("_prev_end")),
                         F.col(t)))
    starts = scan.running(flagged, keys, order,
                          [scan.Agg("_session", "max", F.col("_opens"))],
                          chunk=F.col(scan.CHUNK), keep_chunk=True)
    parts = (starts.groupBy(*keys, scan.CHUNK, "_session")
             .agg(F.max("_end").alias("_last"), F.count(F.lit(1)).alias("cnt")))
    return (scan.spread(parts, [*keys, "_session"], size).groupBy(*keys, "_session")
            .agg(F.max("_last").alias("_last"), F.sum("cnt").alias("cnt"))
            .select(*keys,
                    F.timestamp_seconds("_session").alias("session_start"),
                    F.timestamp_seconds("_last").alias("session_end"),
                    "cnt"))


def count_windows(numbered: DataFrame, keys: list[str], k: str, size: int,
                  fields: dict[str, str], value: str, rows: int | None = None) -> DataFrame:
    """Tumbling count windows over rows numbered ``k`` = 1, 2, ... per key.

    Rows ``size*(w-1)+1 .. size*w`` form window ``w``; incomplete tails are
    not emitted. Each group has at most ``size`` rows. ``rows`` is the size of
    ``numbered``, if known, so that large inputs spread over more tasks.
    """
    g = numbered.withColumn("window_no", F.floor((F.col(k) - 1) / size).cast("bigint") + 1)
    firsts = [F.min_by(src, k).alias(name) for name, src in fields.items() if name.startswith("first")]
    lasts = [F.max_by(src, k).alias(name) for name, src in fields.items() if name.startswith("last")]
    return (scan.spread(g, [*keys, "window_no"], rows).groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("_n"), *firsts, *lasts,
                 F.sum(value).cast("bigint").alias("sum_vc"),
                 F.array_sort(F.collect_list(F.struct(F.col(k).alias("k"), F.col(value).alias("v")))).alias("_lv"))
            .where(F.col("_n") == size)
            .select(*keys, "window_no", *fields.keys(), "sum_vc",
                    F.expr("transform(_lv, x -> x.v)").alias("levels")))


def sliding_count_windows(numbered: DataFrame, keys: list[str], k: str, size: int,
                          slide: int, emit_id: str, value: str, rows: int | None = None) -> DataFrame:
    """Every ``slide``-th row of a key emits its last ``size`` rows or fewer.

    Each row is copied to the (at most ``ceil(size/slide)``) emitting rows
    whose window holds it, then grouped by emitting row: groups are bounded
    by ``size``, whatever the key's volume. ``rows`` is the size of
    ``numbered``, if known, so that large inputs spread over more tasks.
    """
    j = F.col(k)
    first_emit = F.ceil(j / slide).cast("bigint") * slide
    last_emit = F.floor((j + size - 1) / slide).cast("bigint") * slide
    fanned = numbered.withColumn(
        "_emit", F.explode(F.sequence(first_emit, F.greatest(first_emit, last_emit),
                                      F.lit(slide).cast("bigint"))))
    fanned = fanned.where(F.col("_emit") <= j + size - 1)
    fanned = scan.spread(fanned, [*keys, "_emit"], rows and rows * math.ceil(size / slide))
    return (fanned.groupBy(*keys, "_emit")
            .agg(F.max_by(emit_id, k).alias(emit_id), F.max(k).alias("_top"),
                 F.count(F.lit(1)).cast("int").alias("cnt"),
                 F.sum(value).cast("bigint").alias("sum_vc"),
                 F.array_sort(F.collect_list(F.struct(F.col(k).alias("k"), F.col(value).alias("v")))).alias("_lv"))
            .where(F.col("_top") == F.col("_emit"))
            .select(*keys, emit_id, "cnt", "sum_vc",
                    F.expr("transform(_lv, x -> x.v)").alias("levels")))
