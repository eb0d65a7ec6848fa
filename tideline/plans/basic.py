"""Row transforms, routing, partitioning, unions, word counts and SQL
functions over the sensor tables."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import tables
from tideline.operators import partitioning, tasks, transforms, udfs
from tideline.plans.common import readings, readings_once
from tideline.plans.running import WORDS_SQL
from tideline.session import work_path
from tideline.sinks import files


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings renamed and typed: sensor id, event time, level."""
    return transforms.project(readings(spark, data_dir), {
        "rec_id": F.col("rec_id"), "sensor_id": F.col("id"),
        "event_time": F.timestamp_seconds("ts"), "level": F.col("vc")})


PROJECT_SQL = """
SELECT rec_id, id AS sensor_id, make_timestamp(ts * 1000000) AS event_time, vc AS level
FROM readings
"""


def filter(spark: SparkSession, data_dir: str, sensor: str = "s1") -> DataFrame:
    """Readings of one sensor, all columns."""
    return transforms.filter_equals(readings(spark, data_dir), "id", sensor)


FILTER_SQL = "SELECT rec_id, shard, id, ts, vc, arrival FROM readings WHERE id = 's1'"


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """s1 readings give their level, s2 readings their time then level."""
    r = readings(spark, data_dir)
    return transforms.flat_map(r, [
        (F.col("id") == "s1", [F.col("vc")]),
        (F.col("id") == "s2", [F.col("ts"), F.col("vc")]),
    ], keep=["rec_id"]).select("rec_id", F.col("pos").cast("int").alias("pos"), "value")


FLAT_MAP_SQL = """
SELECT rec_id, 0 AS pos, CAST(vc AS VARCHAR) AS value FROM readings WHERE id = 's1'
UNION ALL SELECT rec_id, 0, CAST(ts AS VARCHAR) FROM readings WHERE id = 's2'
UNION ALL SELECT rec_id, 1, CAST(vc AS VARCHAR) FROM readings WHERE id = 's2'
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per word of each text line, with its position."""
    lines = tables.load(spark, data_dir, "text_lines")
    return transforms.tokenize(lines, "line", "line_id").select(
        "line_id", F.col("pos").cast("int").alias("pos"), "word")


TOKENIZE_SQL = f"WITH w AS ({WORDS_SQL}) SELECT line_id, pos, word FROM w"


def split_outputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The even and odd outputs, each its own DataFrame."""
    r = readings(spark, data_dir)
    return transforms.split_by_predicates(r, {
        "even": F.col("vc") % 2 == 0, "odd": F.col("vc") % 2 == 1})


def split_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per output reached, tagged with the output name."""
    outs = split_outputs(spark, data_dir)
    return transforms.union_all([df.select(F.lit(name).alias("output"), "rec_id", "vc")
                                 for name, df in outs.items()])


SPLIT_BY_FILTER_SQL = """
SELECT 'even' AS output, rec_id, vc FROM readings WHERE vc % 2 = 0
UNION ALL SELECT 'odd', rec_id, vc FROM readings WHERE vc % 2 = 1
"""


def route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route readings to s1, s2 or main in one pass; each route is written to
    its own directory and read back."""
    tagged = transforms.route(readings(spark, data_dir), [
        ("s1", F.col("id") == "s1"), ("s2", F.col("id") == "s2")])
    out = work_path(spark, "routes")
    files.write_partitioned(tagged, out, "route")
    schema = T.StructType(list(tables.READINGS.fields) + [T.StructField("route", T.StringType())])
    return (spark.read.schema(schema).parquet(out)
            .select("rec_id", "shard", "id", "ts", "vc", "arrival", "route"))


ROUTE_SQL = """
SELECT rec_id, shard, id, ts, vc, arrival,
       CASE WHEN id = 's1' THEN 's1' WHEN id = 's2' THEN 's2' ELSE 'main' END AS route
FROM readings
"""


def threshold_alert_outputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Main output (all readings) and the alert output (level above 10)."""
    return transforms.with_alerts(readings(spark, data_dir), F.col("vc") > 10,
                                  ["rec_id", "id", "ts", "vc"])


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert output: readings whose level exceeds 10."""
    return threshold_alert_outputs(spark, data_dir)[1]


THRESHOLD_ALERTS_SQL = "SELECT rec_id, id, ts, vc FROM readings WHERE vc > 10"


def repartition_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings hash-partitioned by sensor, with their partition index."""
    return partitioning.by_key(readings(spark, data_dir), ["id"])


def rebalance(spark: SparkSession, data_dir: str, n: int = 8,
              mode: str = "round_robin") -> DataFrame:
    """Readings dealt evenly over ``n`` partitions (round robin or random)."""
    r = readings(spark, data_dir)
    if mode == "round_robin":
        return partitioning.round_robin(r, n)
    return partitioning.random_spread(r, n)


def repartition_custom(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Readings in partition ``shard mod n``."""
    return partitioning.custom(readings(spark, data_dir), "shard", n)


REPARTITION_CUSTOM_SQL = """
SELECT rec_id, shard, id, ts, vc, arrival, CAST(((shard % 2) + 2) % 2 AS INTEGER) AS part
FROM readings
"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor-time pairs of readings, pulses and calibrations, duplicates kept."""
    return transforms.union_all([tables.load(spark, data_dir, t).select("id", "ts")
                                 for t in ("readings", "pulses", "calibrations")])


UNION_ALL_SQL = """
SELECT id, ts FROM readings UNION ALL SELECT id, ts FROM pulses
UNION ALL SELECT id, ts FROM calibrations
"""


def connect_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and pulses mapped each their own way into tagged text rows."""
    return transforms.connect_map([
        (readings(spark, data_dir), "level",
         {"id": F.col("id"), "value": F.col("vc").cast("string")}),
        (tables.load(spark, data_dir, "pulses"), "pulse",
         {"id": F.col("id"), "value": F.col("n").cast("string")}),
    ])


CONNECT_MAP_SQL = """
SELECT 'level' AS side, id, CAST(vc AS VARCHAR) AS value FROM readings
UNION ALL SELECT 'pulse', id, CAST(n AS VARCHAR) FROM pulses
"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all text lines."""
    lines = tables.load(spark, data_dir, "text_lines")
    return transforms.tokenize(lines, "line", "line_id").groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = f"WITH w AS ({WORDS_SQL}) SELECT word, count(*) AS count FROM w GROUP BY word"


def grouped_sum(spark: SparkSession, data_dir: str, floor: int = 5) -> DataFrame:
    """Level total per sensor over readings above ``floor``."""
    r = readings_once(spark, data_dir, ["rec_id", "id", "vc"])
    return (r.where(F.col("vc") > floor).groupBy("id")
            .agg(F.sum("vc").cast("bigint").alias("total")))


GROUPED_SUM_SQL = """
SELECT id, CAST(sum(vc) AS BIGINT) AS total
FROM (SELECT DISTINCT rec_id, id, vc FROM readings) WHERE vc > 5 GROUP BY id
"""


def weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted mean score per inspector name."""
    scores = tables.load(spark, data_dir, "scores")
    return udfs.weighted_avg(scores, ["name"], "score", "weight")


WEIGHTED_AVG_SQL = """
SELECT name,
  CASE WHEN sum(CAST(weight AS HUGEINT)) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) = 0
       THEN NULL
       ELSE CAST(sum(CAST(score AS HUGEINT) * weight) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) AS DOUBLE)
          / CAST(sum(CAST(weight AS HUGEINT)) FILTER (WHERE score IS NOT NULL AND weight IS NOT NULL) AS DOUBLE)
  END AS wavg
FROM scores GROUP BY name
"""


def scalar_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct sensor id with its Java string hash, via a SQL function."""
    fn = udfs.register_string_hash(spark)
    ids = readings(spark, data_dir).select("id").distinct()
    return ids.select("id", F.call_function(fn, F.col("id")).alias("id_hash"))


def table_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, length) rows from each text line, via a SQL table function."""
    fn = udfs.register_word_rows(spark)
    view = "text_lines_for_words"
    tables.load(spark, data_dir, "text_lines").createOrReplaceTempView(view)
    return spark.sql(f"SELECT t.line_id, w.pos, w.word, w.length FROM {view} t, "
                     f"LATERAL {fn}(t.line) w")


# UTF-16 length: code points plus one more for each one outside the BMP.
_U16 = "CAST(length(word) + len(regexp_extract_all(word, '[\\x{10000}-\\x{10FFFF}]')) AS INTEGER)"

TABLE_UDF_SQL = f"WITH w AS ({WORDS_SQL}) SELECT line_id, pos, word, {_U16} AS length FROM w"


def lateral_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each text line joined to its (word, length) rows; lines with none kept.

    Planned as an outer generate over the scan, so it needs no shuffle; the
    same rows come from ``LEFT JOIN LATERAL word_rows(line) ON true``, which
    Spark would decorrelate into a de-duplication and a join.
    """
    lines = tables.load(spark, data_dir, "text_lines")
    out = transforms.word_rows(lines, "line", ["line_id"], outer=True)
    return out.select("line_id", F.col("pos").cast("int").alias("pos"), "word", "length")


LATERAL_JOIN_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT line_id, pos, word, {_U16} AS length FROM w
UNION ALL
SELECT line_id, NULL, NULL, NULL FROM text_lines WHERE line <> '' AND rtrim(line, ' ') = ''
"""


def sql_over_stream(spark: SparkSession, data_dir: str, cutoff: int = 1773014400) -> DataFrame:
    """Readings registered as a view and filtered by SQL; a view on the view."""
    base = udfs.query_view(readings(spark, data_dir), "readings_view",
                           "SELECT rec_id, id, ts, vc FROM readings_view")
    return udfs.query_view(base, "readings_recent",
                           f"SELECT rec_id, id, ts, vc FROM readings_recent WHERE ts > {int(cutoff)}")


SQL_OVER_STREAM_SQL = "SELECT rec_id, id, ts, vc FROM readings WHERE ts > 1773014400"


def dedupe_redelivered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct record id, written as a readings table and read back."""
    out = work_path(spark, "readings-once")
    readings_once(spark, data_dir).write.parquet(out)
    return spark.read.schema(tables.READINGS).parquet(out)


DEDUPE_REDELIVERED_READINGS_SQL = "SELECT DISTINCT rec_id, shard, id, ts, vc, arrival FROM readings"


def _plus_one(batch: pd.DataFrame, task: int, resource) -> pd.DataFrame:
    return pd.DataFrame({"rec_id": batch["rec_id"],
                         "value": (batch["vc"].astype("Int64") + 1).astype("Int32"),
                         "task": pd.Series([task] * len(batch), dtype="int32")})


def partition_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each level plus one, with the index of the task that mapped it."""
    r = readings(spark, data_dir).select("rec_id", "vc")
    return tasks.map_partitions(r, _plus_one, "rec_id long, value int, task int",
                                setup=lambda task: {"task": task}, teardown=lambda res: None)
