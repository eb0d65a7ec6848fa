"""Per-key state and timers, expressed as scans and set operations.

Each operator states the sequential rule it follows; the implementation
derives the same result from running aggregates over the key's order, so no
task holds a whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import scan


def jump_alerts(df: DataFrame, keys: list[str], order: list[str], value: str,
                threshold: int = 10, chunk: Column | None = None) -> DataFrame:
    """Rows whose value differs from the key's previous value by more than
    ``threshold``. Null values are skipped and leave the previous value as it
    is; the first value compares with 0. Adds ``prev``."""
    ordc = [F.col(o) for o in order]
    num = [F.unix_micros(c) if isinstance(df.schema[o].dataType, T.TimestampType) else c
           for o, c in zip(order, ordc)]
    last = F.when(F.col(value).isNotNull(), F.struct(*[n.alias(f"o{i}") for i, n in enumerate(num)],
                                                     F.col(value).alias("v")))
    r = scan.running(df, keys, ordc, [scan.Agg("_last", "max", last, exclusive=True)], chunk)
    prev = F.coalesce(F.col("_last")["v"], F.lit(0))
    return (r.where(F.col(value).isNotNull())
            .withColumn("prev", prev.cast(df.schema[value].dataType))
            .where(F.abs(F.col(value).cast("bigint") - F.col("prev").cast("bigint")) > threshold)
            .select(*scan.data_columns(df), "prev"))


def last_value_ttl(df: DataFrame, keys: list[str], order: list[str], clock: str,
                   value: str, ttl_s: float = 5.0, store_above: int = 10,
                   chunk: Column | None = None) -> DataFrame:
    """Emit the key's stored value, then store the row's value if above a bound.

    Per key, state is a value and its touch time. At each row: if a value
    exists and ``clock - touch < ttl``, emit it and touch it now; otherwise
    emit null and the value is gone. Then a value above ``store_above`` is
    stored, touched now. Adds ``stored``.

    Every row touches a live value, so a value written at row ``w`` is alive
    at row ``i`` exactly when no gap between consecutive rows in ``(w, i]``
    reaches the ttl. Two scans compute the previous row's clock, then the
    latest write before each row and the latest such gap up to it.
    """
    ttl_us = int(round(ttl_s * 1_000_000))
    ordc = [F.col(o) for o in order]
    num = [F.unix_micros(c) if isinstance(df.schema[o].dataType, T.TimestampType) else c
           for o, c in zip(order, ordc)]
    pos = F.struct(*[n.alias(f"o{i}") for i, n in enumerate(num)])
    clock_us = F.unix_micros(F.col(clock))
    step = scan.running(df, keys, ordc, [scan.Agg("_prev_clock", "max", clock_us, exclusive=True)],
                        chunk, keep_chunk=True)
    brk = F.when(F.col("_prev_clock").isNotNull()
                 & (clock_us - F.col("_prev_clock") >= ttl_us), pos)
    write = F.when(F.col(value) > store_above, F.struct(pos.alias("p"), F.col(value).alias("v")))
    r = scan.running(step, keys, ordc, [scan.Agg("_brk", "max", brk),
                                        scan.Agg("_w", "max", write, exclusive=True)],
                     F.col(scan.CHUNK))
    alive = F.col("_w").isNotNull() & (F.col("_brk").isNull() | (F.col("_w")["p"] >= F.col("_brk")))
    return r.select(*scan.data_columns(df), F.when(alive, F.col("_w")["v"]).alias("stored"))


def event_time_timers(df: DataFrame, keys: list[str], ts: str, after_s: int = 5,
                      delay_ms: int = 3000) -> DataFrame:
    """Timers at ``ts + after_s`` per key, fired by the final watermark.

    Equal timers of a key are one timer. The watermark after the last row is
    ``max(ts) * 1000 - delay_ms - 1`` ms; a timer fires when it has reached
    the timer's time. The maximum is a scalar subquery (one partial max per
    task), so the filter runs before the de-duplicating shuffle.
    """
    final = df.agg((F.max(ts) * 1000 - delay_ms - 1).alias("_wm")).scalar()
    timers = df.select(*keys, (F.col(ts) + after_s).alias("_t")).distinct()
    return (timers.where(F.col("_t") * 1000 <= final)
            .select(*keys, F.timestamp_seconds("_t").alias("fire_time")))


def processing_time_timers(df: DataFrame, keys: list[str], clock: str,
                           after_s: int = 5) -> DataFrame:
    """Timers at the row's clock (to the millisecond) plus ``after_s``,
    fired when at or before the greatest clock in the input."""
    due = F.timestamp_millis(F.unix_millis(F.col(clock)) + after_s * 1000)
    now = df.agg(F.max(clock).alias("_now")).scalar()
    timers = df.select(*keys, due.alias("fire_time")).distinct()
    return timers.where(F.col("fire_time") <= now).select(*keys, "fire_time")
