"""Watermarks, lateness audits, late outputs and allowed lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timecols import seconds_floor
from tideline.operators import joins, lateness, scan
from tideline.operators.ranking import rank_counts
from tideline.plans.common import (PULSES_ONCE_SQL, READINGS_ONCE_SQL,
                                   arrival_order, pulses_once, readings,
                                   readings_by_chunk, readings_once)
from tideline.session import work_path
from tideline.sinks import files

DELAY_MS = 3000
def _event_ms():
    return F.col("ts") * 1000


def readings_with_watermark(spark: SparkSession, data_dir: str,
                            cols: tuple[str, ...] = ("rec_id", "id", "ts", "vc", "arrival")) -> DataFrame:
    """Readings (once each) with ``wm_ms``, the watermark before each row."""
    r = readings_by_chunk(spark, data_dir, list(cols), [])
    return lateness.with_watermark_before(r, arrival_order(), _event_ms(), DELAY_MS,
                                          chunk=F.col(scan.CHUNK)).drop(scan.CHUNK)


def event_time(spark: SparkSession, data_dir: str, delay_s: int = 3) -> DataFrame:
    """Event time of each reading and the watermark after it."""
    r = readings_by_chunk(spark, data_dir, ["rec_id", "ts", "arrival"], [])
    w = lateness.with_watermark_after(r, arrival_order(), _event_ms(), delay_s * 1000,
                                      chunk=F.col(scan.CHUNK))
    return w.select("rec_id", F.timestamp_seconds("ts").alias("event_time"),
                    F.timestamp_millis("wm_ms").alias("watermark"))


_WM_BEFORE = ("max(ts) OVER (ORDER BY arrival, rec_id ROWS BETWEEN UNBOUNDED PRECEDING "
              "AND 1 PRECEDING) * 1000 - 3001")

EVENT_TIME_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL})
SELECT rec_id, make_timestamp(ts * 1000000) AS event_time,
       make_timestamp((max(ts) OVER (ORDER BY arrival, rec_id ROWS UNBOUNDED PRECEDING) * 1000 - 3001) * 1000)
         AS watermark
FROM r
"""


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading with the watermark before it and how late it was."""
    w = lateness.audit(readings_with_watermark(spark, data_dir), _event_ms())
    return w.select("rec_id", "id", F.timestamp_seconds("ts").alias("event_time"),
                    F.timestamp_millis("wm_ms").alias("watermark"), "late", "late_ms")


LATENESS_AUDIT_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), w AS (SELECT *, {_WM_BEFORE} AS wm FROM r)
SELECT rec_id, id, make_timestamp(ts * 1000000) AS event_time, make_timestamp(wm * 1000) AS watermark,
       coalesce(ts * 1000 < wm, false) AS late,
       CAST(CASE WHEN ts * 1000 < wm THEN wm - ts * 1000 ELSE 0 END AS BIGINT) AS late_ms
FROM w
"""


def lateness_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late readings per arrival hour: counts, worst lateness, sensors."""
    w = lateness.audit(readings_with_watermark(spark, data_dir), _event_ms())
    return (w.groupBy(F.date_trunc("hour", "arrival").alias("hour"))
            .agg(F.count(F.lit(1)).alias("cnt"),
                 F.count(F.when(F.col("late"), 1)).alias("late_cnt"),
                 F.max("late_ms").alias("max_late_ms"),
                 F.count_distinct(F.when(F.col("late"), F.col("id"))).alias("sensors")))


LATENESS_HOURLY_REPORT_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), w AS (SELECT *, {_WM_BEFORE} AS wm FROM r),
a AS (SELECT *, coalesce(ts * 1000 < wm, false) AS late,
             CASE WHEN ts * 1000 < wm THEN wm - ts * 1000 ELSE 0 END AS late_ms FROM w)
SELECT date_trunc('hour', arrival) AS hour, count(*) AS cnt, count(*) FILTER (WHERE late) AS late_cnt,
       CAST(max(late_ms) AS BIGINT) AS max_late_ms, count(DISTINCT id) FILTER (WHERE late) AS sensors
FROM a GROUP BY 1
"""


def _classified(spark: SparkSession, data_dir: str, size_s: int = 10, lateness_ms: int = 2000):
    w = readings_with_watermark(spark, data_dir).withColumn("_ws", seconds_floor("ts", size_s))
    end_ms = (F.col("_ws") + size_s) * 1000
    return w.withColumn("status", lateness.window_status(w, end_ms, lateness_ms))


def late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings arriving after their window closed, allowed lateness included."""
    c = _classified(spark, data_dir)
    return (c.where(F.col("status") == "late")
            .select("rec_id", "id", "ts", F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_millis("wm_ms").alias("watermark")))


_CLASSIFIED_SQL = f"""
r AS ({READINGS_ONCE_SQL}),
w AS (SELECT *, {_WM_BEFORE} AS wm, ts - (((ts % 10) + 10) % 10) AS s FROM r),
c AS (SELECT *, CASE WHEN wm IS NULL OR wm < (s + 10) * 1000 - 1 THEN 'on_time'
                     WHEN wm < (s + 10) * 1000 - 1 + 2000 THEN 'refire' ELSE 'late' END AS st FROM w)
"""

LATE_ROWS_SQL = f"""
WITH {_CLASSIFIED_SQL}
SELECT rec_id, id, ts, make_timestamp(s * 1000000) AS window_start, make_timestamp(wm * 1000) AS watermark
FROM c WHERE st = 'late'
"""


def allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor 10 s windows: the on-time firing and one more per late row."""
    c = _classified(spark, data_dir)
    f = lateness.firings(c, ["id", "_ws"], arrival_order(), "vc")
    return f.select("id", F.timestamp_seconds("_ws").alias("window_start"), "firing", "cnt", "sum_vc")


ALLOWED_LATENESS_SQL = f"""
WITH {_CLASSIFIED_SQL},
o AS (SELECT id, s, count(*) AS n0, sum(vc) AS s0 FROM c WHERE st = 'on_time' GROUP BY id, s),
f AS (SELECT id, s, row_number() OVER (PARTITION BY id, s ORDER BY arrival, rec_id) AS k,
             sum(vc) OVER (PARTITION BY id, s ORDER BY arrival, rec_id ROWS UNBOUNDED PRECEDING) AS rs
      FROM c WHERE st = 'refire')
SELECT id, make_timestamp(s * 1000000) AS window_start, 0 AS firing, n0 AS cnt, CAST(s0 AS BIGINT) AS sum_vc FROM o
UNION ALL
SELECT f.id, make_timestamp(f.s * 1000000), CAST(f.k AS INTEGER), coalesce(o.n0, 0) + f.k,
       CASE WHEN o.s0 IS NULL AND f.rs IS NULL THEN NULL ELSE CAST(coalesce(o.s0, 0) + coalesce(f.rs, 0) AS BIGINT) END
FROM f LEFT JOIN o ON f.id = o.id AND f.s = o.s
"""


def closed_window_counts(with_wm: DataFrame, final_wm_ms, size_s: int = 10) -> DataFrame:
    """Per-sensor tumbling counts of rows that arrived before their window
    closed, for the windows the final watermark has closed."""
    w = with_wm.withColumn("_ws", seconds_floor("ts", size_s))
    end_ms = (F.col("_ws") + size_s) * 1000
    counted = w.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < end_ms - 1))
    agg = (counted.groupBy("id", "_ws")
           .agg(F.count(F.lit(1)).alias("cnt"), F.sum("vc").cast("bigint").alias("sum_vc")))
    return (agg.where(F.lit(final_wm_ms) >= (F.col("_ws") + size_s) * 1000 - 1)
            .select("id", F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"), "cnt", "sum_vc"))


def closed_window_top_n(with_wm: DataFrame, final_wm_ms, size_s: int = 10, slide_s: int = 5,
                        n: int = 2) -> DataFrame:
    """Top-``n`` levels per closed sliding window, counting only rows that
    arrived before the window closed."""
    rows = with_wm.where(F.col("vc").isNotNull())
    first = seconds_floor(F.col("ts") - size_s + slide_s, slide_s)
    fanned = rows.withColumn("_ws", F.explode(F.sequence(first, seconds_floor("ts", slide_s),
                                                         F.lit(slide_s).cast("bigint"))))
    end_ms = (F.col("_ws") + size_s) * 1000
    counted = fanned.where((F.col("wm_ms").isNull() | (F.col("wm_ms") < end_ms - 1))
                           & (F.lit(final_wm_ms) >= end_ms - 1))
    counts = counted.groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("cnt"))
    return (rank_counts(counts, ["_ws"], "vc", n)
            .select(F.timestamp_seconds("_ws").alias("window_start"),
                    F.timestamp_seconds(F.col("_ws") + size_s).alias("window_end"),
                    "rank", "vc", "cnt"))


def interval_join_late_outputs(spark: SparkSession, data_dir: str, bound_s: int = 2):
    """Interval join where rows older than the joint watermark go to late outputs.

    Returns ``(pairs, late_readings, late_pulses)``. Both inputs are merged
    in one order (arrival, readings first, record id); each side's watermark
    is the running maximum of its own event times before the row.
    """
    r = readings_once(spark, data_dir, ["rec_id", "id", "ts", "arrival"])
    p = pulses_once(spark, data_dir, ["pulse_id", "id", "ts", "arrival"])
    pairs, late_r, late_p = lateness.interval_join_with_late(
        r, p, ["id"], "rec_id", "pulse_id", "ts", "arrival", -bound_s, bound_s, DELAY_MS)
    pairs = pairs.select("rec_id", "pulse_id", "id", F.col("left_ts").alias("reading_ts"),
                         F.col("right_ts").alias("pulse_ts"))
    return pairs, late_r, late_p


def interval_join_late(spark: SparkSession, data_dir: str, late_dir: str | None = None) -> DataFrame:
    """The joined pairs of non-late readings and pulses.

    Late rows are written in one pass to ``late_dir`` (by default a fresh work
    folder): readings to ``output=readings``, pulses to ``output=pulses``.
    """
    pairs, late_r, late_p = interval_join_late_outputs(spark, data_dir)
    late = late_r.withColumn("output", F.lit("readings")).unionByName(
        late_p.withColumn("output", F.lit("pulses")), allowMissingColumns=True)
    files.write_partitioned(late, late_dir or work_path(spark, "late"), "output")
    return pairs


INTERVAL_JOIN_LATE_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), p AS ({PULSES_ONCE_SQL}),
m AS (SELECT 0 AS side, rec_id AS rid, id, ts, arrival FROM r
      UNION ALL SELECT 1, pulse_id, id, ts, arrival FROM p),
w AS (SELECT *, max(CASE WHEN side = 0 THEN ts END) OVER o * 1000 - 3001 AS wr,
                max(CASE WHEN side = 1 THEN ts END) OVER o * 1000 - 3001 AS wp
      FROM m WINDOW o AS (ORDER BY arrival, side, rid ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
ok AS (SELECT * FROM w WHERE NOT (wr IS NOT NULL AND wp IS NOT NULL AND ts * 1000 < least(wr, wp)))
SELECT a.rid AS rec_id, b.rid AS pulse_id, a.id, a.ts AS reading_ts, b.ts AS pulse_ts
FROM ok a JOIN ok b ON a.side = 0 AND b.side = 1 AND a.id = b.id AND b.ts BETWEEN a.ts - 2 AND a.ts + 2
"""
