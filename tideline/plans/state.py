"""Keyed state, timers and the daily sensor report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import scan, stateful
from tideline.plans.common import READINGS_ONCE_SQL, readings_by_chunk, readings_once
from tideline.plans.joins import DYNAMIC_THRESHOLD_SQL, threshold_in_force

ORDER = ["arrival", "rec_id"]


def jump_alert_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"], ["id"])
    return stateful.jump_alerts(r, ["id"], ORDER, "vc", threshold=10, chunk=F.col(scan.CHUNK))


def jump_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose level jumps more than 10 from the sensor's previous level."""
    return jump_alert_rows(spark, data_dir).select("rec_id", "id", "vc", "prev")


JUMP_ALERTS_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}),
n AS (SELECT *, lag(vc) OVER (PARTITION BY id ORDER BY arrival, rec_id) AS p FROM r WHERE vc IS NOT NULL)
SELECT rec_id, id, vc, CAST(coalesce(p, 0) AS INTEGER) AS prev FROM n
WHERE abs(CAST(vc AS BIGINT) - coalesce(p, 0)) > 10
"""


def last_value_ttl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with the sensor's stored level (expiring 5 s after last use)."""
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"])
    out = stateful.last_value_ttl(r, ["id"], ORDER, "arrival", "vc", ttl_s=5.0,
                                  store_above=10, chunk=F.col(scan.CHUNK))
    return out.select("rec_id", "id", "stored")


def event_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor timers 5 s after each reading, fired by the final watermark."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "ts"])
    return stateful.event_time_timers(r, ["id"], "ts", after_s=5, delay_ms=3000)


EVENT_TIME_TIMERS_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), f AS (SELECT max(ts) * 1000 - 3001 AS fw FROM r)
SELECT DISTINCT id, make_timestamp((ts + 5) * 1000000) AS fire_time FROM r, f
WHERE (ts + 5) * 1000 <= fw
"""


def processing_time_timers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor timers 5 s of arrival clock after each reading."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "arrival"])
    return stateful.processing_time_timers(r, ["id"], "arrival", after_s=5)


PROCESSING_TIME_TIMERS_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}), f AS (SELECT max(arrival) AS now FROM r)
SELECT DISTINCT id, make_timestamp((epoch_us(arrival) // 1000 + 5000) * 1000) AS fire_time FROM r, f
WHERE (epoch_us(arrival) // 1000 + 5000) * 1000 <= epoch_us(now)
"""


def daily_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC day: counts, level statistics, jump and threshold alerts."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "ts", "vc"])
    day = F.to_date(F.timestamp_seconds("ts"))
    stats = (r.groupBy("id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("cnt"), F.min("vc").alias("min_vc"),
                  F.max("vc").alias("max_vc"), F.avg("vc").alias("avg_vc")))
    jumps = (jump_alert_rows(spark, data_dir).groupBy("id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("jumps")))
    over = threshold_in_force(spark, data_dir, extra=("ts",))
    over = (over.where(F.col("vc") > F.col("threshold")).groupBy("id", day.alias("day"))
            .agg(F.count(F.lit(1)).alias("over_threshold")))
    return (stats.join(jumps, ["id", "day"], "left").join(over, ["id", "day"], "left")
            .select("id", "day", "cnt", "min_vc", "max_vc", "avg_vc",
                    F.coalesce("jumps", F.lit(0)).alias("jumps"),
                    F.coalesce("over_threshold", F.lit(0)).alias("over_threshold")))


DAILY_SENSOR_SUMMARY_SQL = f"""
WITH r AS ({READINGS_ONCE_SQL}),
s AS (SELECT id, CAST(make_timestamp(ts * 1000000) AS DATE) AS day, count(*) AS cnt,
             min(vc) AS min_vc, max(vc) AS max_vc, CAST(avg(vc) AS DOUBLE) AS avg_vc
      FROM r GROUP BY 1, 2),
j AS (SELECT r.id, CAST(make_timestamp(r.ts * 1000000) AS DATE) AS day, count(*) AS n
      FROM ({JUMP_ALERTS_SQL}) a JOIN r USING (rec_id) GROUP BY 1, 2),
t AS (SELECT r.id, CAST(make_timestamp(r.ts * 1000000) AS DATE) AS day, count(*) AS n
      FROM ({DYNAMIC_THRESHOLD_SQL}) a JOIN r USING (rec_id) GROUP BY 1, 2)
SELECT s.id, s.day, s.cnt, s.min_vc, s.max_vc, s.avg_vc,
       coalesce(j.n, 0) AS jumps, coalesce(t.n, 0) AS over_threshold
FROM s LEFT JOIN j ON s.id = j.id AND s.day = j.day LEFT JOIN t ON s.id = t.id AND s.day = t.day
"""
