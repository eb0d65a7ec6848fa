"""Stream-style joins on tables: equi, same-window, interval and as-of."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.functions.timecols import seconds_floor
from tideline.operators import scan


def equi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner many-to-many join; each matching pair appears once.

    The strategy is left to the planner: a side whose runtime size is under
    the broadcast threshold is broadcast by adaptive execution, and skewed
    keys are split by the skew-join rule.
    """
    return left.join(right, keys, "inner")


def window_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                right_ts: str, size_s: int = 10, dedupe: bool = False) -> DataFrame:
    """Pairs with equal keys whose event times fall in the same tumbling window.

    The window start is part of the join key, so a busy key is spread over
    its windows. Adds ``window_start_s`` (seconds). With ``dedupe``, exact
    copies in either input are dropped inside the join's partitioning, so
    each side is shuffled once.
    """
    l = _keyed(left, keys, seconds_floor(left_ts, size_s), dedupe)
    r = _keyed(right, keys, seconds_floor(right_ts, size_s), dedupe)
    return l.join(r, keys + [scan.CHUNK], "inner").withColumnRenamed(scan.CHUNK, "window_start_s")


def _keyed(df: DataFrame, keys: list[str], part: Column, dedupe: bool) -> DataFrame:
    """``df`` with the join's extra key as the chunk column, optionally
    partitioned by (keys, chunk) with exact copies dropped there."""
    if dedupe:
        return scan.prepare(df, keys, part, distinct=True)
    return df.withColumn(scan.CHUNK, part)


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str,
                  right_ts: str, lower_s: int, upper_s: int, dedupe: bool = False) -> DataFrame:
    """Pairs with equal keys and ``left_ts + lower <= right_ts <= left_ts + upper``.

    Bounds are inclusive. Time is cut into bins as wide as the interval; each
    right row sits in one bin and each left row is copied to the (at most
    two) bins its interval touches, so the join is an equi-join on
    (keys, bin) and every pair is found exactly once. A busy key is spread
    over its bins. With ``dedupe``, exact copies in either input are dropped
    inside the join's (keys, bin) partitioning, so each side is shuffled once.
    """
    width = max(1, upper_s - lower_s)
    lt, rt = F.col(left_ts), F.col(right_ts)
    first_bin = F.floor((lt + lower_s) / width).cast("bigint")
    last_bin = F.floor((lt + upper_s) / width).cast("bigint")
    l = _keyed(left.withColumn("_bin", F.explode(F.sequence(first_bin, last_bin))),
               keys, F.col("_bin"), dedupe).drop("_bin")
    r = _keyed(right, keys, F.floor(rt / width).cast("bigint"), dedupe)
    return (l.join(r, keys + [scan.CHUNK], "inner")
            .where((rt >= lt + lower_s) & (rt <= lt + upper_s))
            .drop(scan.CHUNK))


def asof_latest(left: DataFrame, right: DataFrame, keys: list[str],
                left_time: Column, right_time: Column, left_tiebreak: Column,
                right_tiebreak: Column, payload: dict[str, Column],
                distinct: bool = False) -> DataFrame:
    """Attach to each left row the latest right row at or before its time.

    "Latest" is the greatest (time, right_tiebreak). Both inputs are merged
    into one stream per key ordered by (time, right before left, tiebreak),
    and a running maximum of the right rows' (time, tiebreak, payload) over
    that order is read at every left row: a chunked prefix scan, so neither
    a busy key nor a large right side lands in one task, and nothing is
    broadcast. ``payload`` maps output names to right-side columns; they are
    null when no right row qualifies. With ``distinct``, exact duplicate rows
    (redelivered copies) are dropped inside the scan's partitioning, so the
    inputs need no de-duplication shuffle of their own.
    """
    lcols = left.columns
    l = left.select(*[F.col(k) for k in keys],
                    left_time.alias("_t"), F.lit(1).alias("_side"),
                    left_tiebreak.cast("bigint").alias("_tb"),
                    F.struct(*[F.col(c) for c in lcols]).alias("_left"))
    pay = F.struct(right_time.alias("t"), right_tiebreak.cast("bigint").alias("tb"),
                   *[c.alias(name) for name, c in payload.items()])
    r = right.select(*[F.col(k) for k in keys],
                     right_time.alias("_t"), F.lit(0).alias("_side"),
                     right_tiebreak.cast("bigint").alias("_tb"),
                     pay.alias("_right"))
    l = l.withColumn("_right", F.lit(None).cast(r.schema["_right"].dataType))
    r = r.withColumn("_left", F.lit(None).cast(l.schema["_left"].dataType))
    merged = l.unionByName(r)
    order = [F.col("_t"), F.col("_side"), F.col("_tb")]
    chunk = scan.chunks(merged, order)
    if distinct:
        merged = scan.prepare(merged, keys, chunk, distinct=True, rows=merged.count())
        chunk = F.col(scan.CHUNK)
    ran = scan.running(merged, keys, order, [scan.Agg("_latest", "max", F.col("_right"))], chunk)
    out = ran.where(F.col("_side") == 1)
    return out.select(*[F.col("_left")[c].alias(c) for c in lcols],
                      *[F.col("_latest")[name].alias(name) for name in payload])
