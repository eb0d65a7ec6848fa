"""Window jobs over readings: tumbling, sliding, session, count and
arrival-time windows, and the windowed top-N report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import ranking, scan, windows
from tideline.plans.common import (arrival_order, readings, readings_by_chunk, readings_by_window,
                                   readings_once)


def window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two most frequent levels per 10 s window sliding every 5 s."""
    r = readings_once(spark, data_dir, ["rec_id", "ts", "vc"])
    return ranking.window_top_n(r, "ts", "vc", size_s=10, slide_s=5, n=2)


WINDOW_TOP_N_SQL = """
WITH r AS (SELECT DISTINCT rec_id, ts, vc FROM readings WHERE vc IS NOT NULL),
s AS (SELECT ts - (((ts % 5) + 5) % 5) AS s0, vc FROM r),
w AS (SELECT s0 AS s, vc FROM s UNION ALL SELECT s0 - 5 AS s, vc FROM s),
c AS (SELECT s, vc, count(*) AS cnt FROM w GROUP BY s, vc),
k AS (SELECT s, vc, cnt, row_number() OVER (PARTITION BY s ORDER BY cnt DESC, vc ASC) AS rk FROM c)
SELECT make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 10) * 1000000) AS window_end,
       CAST(rk AS INTEGER) AS rank, vc, cnt
FROM k WHERE rk <= 2
"""


def tumbling_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and level total per sensor and 10 s event-time window."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "ts", "vc"], ["id"], 10)
    return windows.tumbling_counts(r, ["id"], "ts", "vc", size_s=10)


TUMBLING_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, vc FROM readings),
w AS (SELECT id, vc, ts - (((ts % 10) + 10) % 10) AS s FROM r)
SELECT id, make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 10) * 1000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w GROUP BY id, s
"""


def processing_time_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and level total per sensor and 10 s window of arrival time."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"], 10, "arrival")
    return windows.arrival_counts(r, ["id"], "arrival", "vc", size_s=10)


PROCESSING_TIME_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, epoch_us(arrival) AS a FROM readings),
w AS (SELECT id, vc, a - (((a % 10000000) + 10000000) % 10000000) AS s FROM r)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w GROUP BY id, s
"""


def sliding_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and level total per sensor, 10 s windows starting every 5 s."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "ts", "vc"], ["id"], 5)
    return windows.sliding_counts(r, ["id"], "ts", "vc", size_s=10, slide_s=5,
                                  rows=readings(spark, data_dir).count())


SLIDING_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, vc FROM readings),
s AS (SELECT id, vc, ts - (((ts % 5) + 5) % 5) AS s0 FROM r),
w AS (SELECT id, vc, s0 AS s FROM s UNION ALL SELECT id, vc, s0 - 5 AS s FROM s)
SELECT id, make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 10) * 1000000) AS window_end,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w GROUP BY id, s
"""


def window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct sensors and level total per 10 s window, all sensors."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "ts", "vc"])
    return windows.window_all_counts(r, "id", "ts", "vc", size_s=10)


WINDOW_ALL_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, vc FROM readings),
w AS (SELECT id, vc, ts - (((ts % 10) + 10) % 10) AS s FROM r)
SELECT make_timestamp(s * 1000000) AS window_start,
       make_timestamp((s + 10) * 1000000) AS window_end,
       count(*) AS cnt, count(DISTINCT id) AS sensors, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w GROUP BY s
"""


def window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: last ts and summed level."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"], ["id"], 10, "arrival")
    return windows.window_fold(r, ["id"], "arrival", ["arrival", "rec_id"], "ts", "vc")


WINDOW_REDUCE_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, vc, epoch_us(arrival) AS a FROM readings),
w AS (SELECT *, a - (((a % 10000000) + 10000000) % 10000000) AS s FROM r)
SELECT id, make_timestamp(s) AS window_start, arg_max(ts, (a, rec_id)) AS ts,
       CAST(sum(vc) AS BIGINT) AS vc_sum
FROM w GROUP BY id, s
"""


def window_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: the level sum as text."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"], 10, "arrival")
    return windows.window_sum_text(r, ["id"], "arrival", "vc")


WINDOW_AGGREGATE_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, epoch_us(arrival) AS a FROM readings),
w AS (SELECT *, a - (((a % 10000000) + 10000000) % 10000000) AS s FROM r)
SELECT id, make_timestamp(s) AS window_start,
       CAST(coalesce(sum(vc), 0) AS BIGINT)::VARCHAR AS result
FROM w GROUP BY id, s
"""


def window_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and 10 s arrival window: bounds, count and ordered rows."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"], ["id"], 10, "arrival")
    return windows.window_rows(r, ["id"], "arrival", ["arrival", "rec_id"],
                               ["rec_id", "ts", "vc"])


WINDOW_PROCESS_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, vc, epoch_us(arrival) AS a FROM readings),
w AS (SELECT *, a - (((a % 10000000) + 10000000) % 10000000) AS s FROM r)
SELECT id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       count(*) AS cnt,
       list({'rec_id': rec_id, 'ts': ts, 'vc': vc} ORDER BY a, rec_id) AS rows
FROM w GROUP BY id, s
"""


def window_aggregate_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Level sum per sensor and arrival window with formatted bounds and count."""
    r = readings_by_window(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"], 10, "arrival")
    return windows.window_labeled_sum(r, ["id"], "arrival", "vc")


WINDOW_AGGREGATE_LABELED_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, epoch_us(arrival) AS a FROM readings),
w AS (SELECT *, a - (((a % 10000000) + 10000000) % 10000000) AS s FROM r)
SELECT id, strftime(make_timestamp(s), '%Y-%m-%d %H:%M:%S.%g') AS start_text,
       strftime(make_timestamp(s + 10000000), '%Y-%m-%d %H:%M:%S.%g') AS end_text,
       count(*) AS cnt, CAST(sum(vc) AS BIGINT) AS sum_vc
FROM w GROUP BY id, s
"""


def session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor sessions closed by 5 s without a reading."""
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "ts"], ["id"], chunk_on="ts")
    return windows.sessions(r, ["id"], "ts", F.lit(5), "rec_id", chunk=F.col(scan.CHUNK),
                            size=readings(spark, data_dir).count())


SESSION_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts FROM readings),
e AS (SELECT *, max(ts + 5) OVER (PARTITION BY id ORDER BY ts, rec_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
f AS (SELECT *, sum(CASE WHEN pe IS NULL OR ts > pe THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, rec_id ROWS UNBOUNDED PRECEDING) AS sn FROM e)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts + 5) * 1000000) AS session_end, count(*) AS cnt
FROM f GROUP BY id, sn
"""


def dynamic_session_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor sessions where each reading's level is its gap in seconds."""
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "ts", "vc"], ["id"], chunk_on="ts")
    return windows.sessions(r, ["id"], "ts", F.col("vc"), "rec_id", chunk=F.col(scan.CHUNK),
                            size=readings(spark, data_dir).count())


DYNAMIC_SESSION_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, ts, CAST(vc AS BIGINT) AS g FROM readings WHERE vc > 0),
e AS (SELECT *, max(ts + g) OVER (PARTITION BY id ORDER BY ts, rec_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pe FROM r),
f AS (SELECT *, sum(CASE WHEN pe IS NULL OR ts > pe THEN 1 ELSE 0 END)
        OVER (PARTITION BY id ORDER BY ts, rec_id ROWS UNBOUNDED PRECEDING) AS sn FROM e)
SELECT id, make_timestamp(min(ts) * 1000000) AS session_start,
       make_timestamp(max(ts + g) * 1000000) AS session_end, count(*) AS cnt
FROM f GROUP BY id, sn
"""


def _numbered(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"])
    return scan.running(r, ["id"], arrival_order(),
                        [scan.Agg("k", "count", F.lit(1))], chunk=F.col(scan.CHUNK))


def count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """A summary for every 5 consecutive readings of a sensor."""
    return windows.count_windows(
        _numbered(spark, data_dir), ["id"], "k", 5,
        {"first_rec_id": "rec_id", "last_rec_id": "rec_id"}, "vc",
        rows=readings(spark, data_dir).count())


COUNT_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, arrival FROM readings),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival, rec_id) AS k FROM r),
g AS (SELECT *, (k - 1) // 5 + 1 AS window_no FROM n)
SELECT id, CAST(window_no AS BIGINT) AS window_no,
       arg_min(rec_id, k) AS first_rec_id, arg_max(rec_id, k) AS last_rec_id,
       CAST(sum(vc) AS BIGINT) AS sum_vc, list(vc ORDER BY k) AS levels
FROM g GROUP BY id, window_no HAVING count(*) = 5
"""


def sliding_count_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every second reading of a sensor summarises its last five readings."""
    return windows.sliding_count_windows(_numbered(spark, data_dir), ["id"], "k",
                                         size=5, slide=2, emit_id="rec_id", value="vc",
                                         rows=readings(spark, data_dir).count())


SLIDING_COUNT_WINDOW_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, arrival FROM readings),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrival, rec_id) AS k FROM r),
w AS (SELECT *,
        count(*) OVER f AS cnt, sum(vc) OVER f AS s, list(vc) OVER f AS levels
      FROM n WINDOW f AS (PARTITION BY id ORDER BY arrival, rec_id
                          ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT id, rec_id, CAST(cnt AS INTEGER) AS cnt, CAST(s AS BIGINT) AS sum_vc, levels
FROM w WHERE k % 2 = 0
"""


def top_k_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sensor's two largest levels with their rank."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "vc"])
    return ranking.top_k_rows(r, ["id"], "vc", k=2)


TOP_K_ROWS_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc FROM readings WHERE vc IS NOT NULL),
k AS (SELECT id, vc, row_number() OVER (PARTITION BY id ORDER BY vc DESC) AS rk FROM r)
SELECT id, CAST(rk AS INTEGER) AS rank, vc FROM k WHERE rk <= 2
"""


def running_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading with its sensor's three highest levels so far."""
    r = readings_by_chunk(spark, data_dir, ["rec_id", "id", "vc", "arrival"], ["id"])
    out = ranking.running_top_k(r, ["id"], arrival_order(), "vc", k=3, chunk=F.col(scan.CHUNK))
    return out.select("rec_id", "id", "top")


RUNNING_TOP_K_SQL = """
WITH r AS (SELECT DISTINCT rec_id, id, vc, arrival FROM readings),
w AS (SELECT rec_id, id,
        list(vc) FILTER (WHERE vc IS NOT NULL) OVER (PARTITION BY id ORDER BY arrival, rec_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM r)
SELECT rec_id, id, coalesce(list_slice(list_reverse_sort(seen), 1, 3), []::INTEGER[]) AS top FROM w
"""
