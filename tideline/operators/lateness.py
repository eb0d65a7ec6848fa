"""Watermarks and late data, computed per row in arrival order.

The watermark before a row is the greatest event time among strictly
earlier rows (in arrival order, all keys together) minus the tolerated
delay minus 1 ms; it is null before the first row. It is a global running
maximum, computed as a chunked prefix scan over arrival time, so no single
task sees the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.operators import scan


def with_watermark_before(df: DataFrame, order: list[Column], event_ms: Column,
                          delay_ms: int = 3000, chunk: Column | None = None,
                          keys: list[str] | None = None, out: str = "wm_ms") -> DataFrame:
    """Add ``out``: the watermark (epoch ms) in force before each row."""
    r = scan.running(df, keys or [], order,
                     [scan.Agg("_maxev", "max", event_ms, exclusive=True)], chunk)
    return r.withColumn(out, F.col("_maxev") - delay_ms - 1).drop("_maxev")


def with_watermark_after(df: DataFrame, order: list[Column], event_ms: Column,
                         delay_ms: int = 3000, chunk: Column | None = None,
                         out: str = "wm_ms") -> DataFrame:
    """Add ``out``: the watermark (epoch ms) after each row, never decreasing."""
    r = scan.running(df, [], order, [scan.Agg("_maxev", "max", event_ms)], chunk)
    return r.withColumn(out, F.col("_maxev") - delay_ms - 1).drop("_maxev")


def audit(with_wm: DataFrame, event_ms: Column, wm: str = "wm_ms") -> DataFrame:
    """Add ``late`` (event before the watermark) and ``late_ms`` (how much)."""
    late = F.col(wm).isNotNull() & (event_ms < F.col(wm))
    return (with_wm.withColumn("late", late)
            .withColumn("late_ms", F.when(late, F.col(wm) - event_ms).otherwise(F.lit(0)).cast("bigint")))


def window_status(with_wm: DataFrame, end_ms: Column, lateness_ms: int,
                  wm: str = "wm_ms") -> Column:
    """``on_time`` while the watermark is before ``end - 1 ms``, ``refire``
    within the allowed lateness after that, else ``late``."""
    w = F.col(wm)
    return (F.when(w.isNull() | (w < end_ms - 1), F.lit("on_time"))
            .when(w < end_ms - 1 + lateness_ms, F.lit("refire"))
            .otherwise(F.lit("late")))


def firings(classified: DataFrame, keys: list[str], order: list[Column], value: str,
            status: str = "status") -> DataFrame:
    """Window results with allowed lateness: one row per firing.

    Firing 0 covers the window's on-time rows (only when it has some). The
    k-th refire row (in arrival order) gives firing k over all on-time rows
    and the first k refire rows: the watermark never decreases, so no on-time
    row arrives after a refire row of the same window. Late rows are ignored.
    Groups are (key, window), and refire rows per window are few.
    """
    v = F.col(value).cast("bigint")
    on_time = (classified.where(F.col(status) == "on_time").groupBy(*keys)
               .agg(F.count(F.lit(1)).alias("_n0"), F.sum(v).alias("_s0")))
    fire0 = on_time.select(*keys, F.lit(0).alias("firing"), F.col("_n0").alias("cnt"),
                           F.col("_s0").alias("sum_vc"))
    from pyspark.sql import Window
    w = Window.partitionBy(*keys).orderBy(*order)
    refires = (classified.where(F.col(status) == "refire")
               .withColumn("firing", F.row_number().over(w))
               .withColumn("_rs", F.sum(v).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    later = (refires.join(on_time, keys, "left")
             .select(*keys, "firing",
                     (F.coalesce(F.col("_n0"), F.lit(0)) + F.col("firing")).alias("cnt"),
                     F.when(F.col("_s0").isNull() & F.col("_rs").isNull(), F.lit(None))
                     .otherwise(F.coalesce(F.col("_s0"), F.lit(0)) + F.coalesce(F.col("_rs"), F.lit(0)))
                     .alias("sum_vc")))
    return fire0.unionByName(later).withColumn("firing", F.col("firing").cast("int"))


def interval_join_with_late(left: DataFrame, right: DataFrame, keys: list[str],
                            left_id: str, right_id: str, ts: str, clock: str,
                            lower_s: int, upper_s: int, delay_ms: int = 3000) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Interval join where rows older than the joint watermark are set aside.

    Both inputs (same ``keys``, ``ts`` in seconds and ``clock`` columns) are
    merged in one order: clock, left before right, record id. Each side's
    watermark before a row is its own greatest earlier event time minus
    ``delay_ms`` minus 1 ms. A row is late when both watermarks exist and its
    event time is before the smaller one. Returns ``(pairs, late_left,
    late_right)``; pairs have ``left_id, right_id, keys, left_ts, right_ts``.
    The two running maxima are one chunked scan with no key.
    """
    from tideline.operators import joins

    cols = list(keys) + [ts, clock]
    merged = (left.select(F.lit(0).alias("_side"), F.col(left_id).alias("_rid"), *cols)
              .unionByName(right.select(F.lit(1).alias("_side"), F.col(right_id).alias("_rid"), *cols)))
    event_ms = F.col(ts) * 1000
    order = [F.col(clock), F.col("_side"), F.col("_rid")]
    ran = scan.running(merged, [], order, [
        scan.Agg("_ml", "max", F.when(F.col("_side") == 0, event_ms), exclusive=True),
        scan.Agg("_mr", "max", F.when(F.col("_side") == 1, event_ms), exclusive=True)])
    wl, wr = F.col("_ml") - delay_ms - 1, F.col("_mr") - delay_ms - 1
    tagged = ran.withColumn("_late", wl.isNotNull() & wr.isNotNull() & (event_ms < F.least(wl, wr)))
    ok = tagged.where(~F.col("_late"))
    lt, rt = f"left_{ts}", f"right_{ts}"
    lrows = ok.where(F.col("_side") == 0).select(F.col("_rid").alias(left_id), *keys, F.col(ts).alias(lt))
    rrows = ok.where(F.col("_side") == 1).select(F.col("_rid").alias(right_id), *keys, F.col(ts).alias(rt))
    pairs = joins.interval_join(lrows, rrows, keys, lt, rt, lower_s, upper_s)
    late_l = tagged.where(F.col("_late") & (F.col("_side") == 0)).select(
        F.col("_rid").alias(left_id), *keys, ts, clock)
    late_r = tagged.where(F.col("_late") & (F.col("_side") == 1)).select(
        F.col("_rid").alias(right_id), *keys, ts, clock)
    return pairs.select(left_id, right_id, *keys, lt, rt), late_l, late_r
