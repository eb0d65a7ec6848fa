"""Joins of readings with pulses, calibrations and the threshold stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import tables
from tideline.operators import joins
from tideline.plans.common import (PULSES_ONCE_SQL, READINGS_ONCE_SQL,
                                   pulses_once, readings, readings_once)


def history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (pulse, calibration) pair of the same sensor."""
    p = pulses_once(spark, data_dir, ["id", "pulse_id", "n"]).select("id", "pulse_id", F.col("n").alias("pulse_n"))
    c = tables.load(spark, data_dir, "calibrations").select("id", "cal_id", "offset_mm")
    return joins.equi_join(p, c, ["id"]).select("id", "pulse_id", "cal_id", "pulse_n", "offset_mm")


HISTORY_JOIN_SQL = f"""
WITH p AS ({PULSES_ONCE_SQL})
SELECT p.id, p.pulse_id, c.cal_id, p.n AS pulse_n, c.offset_mm
FROM p JOIN calibrations c ON p.id = c.id
"""


def window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and pulses of a sensor in the same 10 s event-time window."""
    r = readings(spark, data_dir).select("id", "rec_id", F.col("ts").alias("reading_ts"))
    p = tables.load(spark, data_dir, "pulses").select("id", "pulse_id", F.col("ts").alias("pulse_ts"))
    j = joins.window_join(r, p, ["id"], "reading_ts", "pulse_ts", size_s=10, dedupe=True)
    return j.select("id", F.timestamp_seconds("window_start_s").alias("window_start"),
                    "rec_id", "pulse_id", "reading_ts", "pulse_ts")


WINDOW_JOIN_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), p AS ({PULSES_ONCE_SQL})
SELECT r.id, make_timestamp((r.ts - (((r.ts % 10) + 10) % 10)) * 1000000) AS window_start,
       r.rec_id, p.pulse_id, r.ts AS reading_ts, p.ts AS pulse_ts
FROM r JOIN p ON r.id = p.id
 AND r.ts - (((r.ts % 10) + 10) % 10) = p.ts - (((p.ts % 10) + 10) % 10)
"""


def interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings paired with pulses of the sensor within 2 s either side."""
    r = readings(spark, data_dir).select("id", "rec_id", F.col("ts").alias("reading_ts"))
    p = tables.load(spark, data_dir, "pulses").select("id", "pulse_id", F.col("ts").alias("pulse_ts"))
    j = joins.interval_join(r, p, ["id"], "reading_ts", "pulse_ts", -2, 2, dedupe=True)
    return j.select("rec_id", "pulse_id", "id", "reading_ts", "pulse_ts")


INTERVAL_JOIN_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), p AS ({PULSES_ONCE_SQL})
SELECT r.rec_id, p.pulse_id, r.id, r.ts AS reading_ts, p.ts AS pulse_ts
FROM r JOIN p ON r.id = p.id AND p.ts BETWEEN r.ts - 2 AND r.ts + 2
"""


def calibrated_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the sensor's latest calibration at or before it."""
    r = readings(spark, data_dir).select("rec_id", "id", "ts", "vc")
    c = tables.load(spark, data_dir, "calibrations")
    j = joins.asof_latest(r, c, ["id"], F.col("ts"), F.col("ts"), F.col("rec_id"),
                          F.col("cal_id"), {"cal_id": F.col("cal_id"),
                                            "offset_mm": F.col("offset_mm")}, distinct=True)
    corrected = F.when(F.col("vc").isNotNull(),
                       F.col("vc").cast("bigint") + F.coalesce(F.col("offset_mm"), F.lit(0)))
    return j.select("rec_id", "id", "cal_id", "offset_mm", corrected.alias("corrected_vc"))


CALIBRATED_LEVELS_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}),
c AS (SELECT id, ts, max(cal_id) AS cal_id FROM calibrations GROUP BY id, ts),
m AS (SELECT r.rec_id, r.id, r.vc, c.cal_id FROM r ASOF LEFT JOIN c ON r.id = c.id AND r.ts >= c.ts)
SELECT m.rec_id, m.id, m.cal_id, k.offset_mm,
       CASE WHEN m.vc IS NULL THEN NULL ELSE CAST(m.vc AS BIGINT) + coalesce(k.offset_mm, 0) END AS corrected_vc
FROM m LEFT JOIN calibrations k ON k.cal_id = m.cal_id
"""


def threshold_in_force(spark: SparkSession, data_dir: str,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    """Readings (once each) with the threshold in force at their arrival."""
    r = readings(spark, data_dir).select("rec_id", "id", "vc", "arrival", *extra)
    th = tables.load(spark, data_dir, "thresholds")
    j = joins.asof_latest(r, th, [], F.unix_micros("arrival"), F.unix_micros("arrival"),
                          F.col("rec_id"), F.col("update_id"),
                          {"threshold": F.col("threshold")}, distinct=True)
    return j.withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0)))


def dynamic_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level exceeds the latest threshold received before them."""
    j = threshold_in_force(spark, data_dir)
    return j.where(F.col("vc") > F.col("threshold")).select("rec_id", "id", "vc", "threshold")


DYNAMIC_THRESHOLD_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}),
t AS (SELECT arrival, arg_max(threshold, update_id) AS threshold FROM thresholds GROUP BY arrival),
m AS (SELECT r.rec_id, r.id, r.vc, coalesce(t.threshold, 0) AS threshold
      FROM r ASOF LEFT JOIN t ON r.arrival >= t.arrival)
SELECT rec_id, id, vc, threshold FROM m WHERE vc > threshold
"""
