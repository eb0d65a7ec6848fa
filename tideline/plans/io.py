"""Ingest, generated inputs and sinks over the sensor tables.

Jobs that write use a fresh folder under the session's shared checkpoint
folder and return what they wrote, read back from storage.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline import tables
from tideline.plans.common import READINGS_ONCE_SQL, readings, readings_once
from tideline.session import work_path
from tideline.sinks import custom as custom_sink_mod
from tideline.sinks import files, jdbc
from tideline.sinks import tables as table_sink
from tideline.sinks import topics as topic_sink
from tideline.sources import generators, lines, topics

QUARANTINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def sensor_line_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings from raw logger lines; rejects go to a quarantine table."""
    parsed = lines.parse_lines(tables.load(spark, data_dir, "sensor_lines"))
    out = work_path(spark, "line-ingest")
    lines.write_ingest(parsed, out)
    return lines.read_accepted(spark, out)


# Java's split(',') with trailing empty fields dropped, then strict integers.
_FIELDS_SQL = """
SELECT *, CASE WHEN line = '' THEN [''] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
FROM sensor_lines
"""

_PARSED_SQL = f"""
SELECT line_id, file, f[1] AS id,
  CASE WHEN regexp_full_match(coalesce(f[2], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS BIGINT) END AS ts,
  CASE WHEN regexp_full_match(coalesce(f[3], ''), '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS vc,
  len(f) AS nf
FROM ({_FIELDS_SQL})
"""

SENSOR_LINE_INGEST_SQL = f"""
SELECT line_id, id, ts, vc FROM ({_PARSED_SQL}) WHERE nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL
"""


def ingest_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: lines accepted and rejected by the ingest."""
    parsed = lines.parse_lines(tables.load(spark, data_dir, "sensor_lines"))
    return lines.quality_report(parsed, "file")


INGEST_QUALITY_REPORT_SQL = f"""
WITH p AS ({_PARSED_SQL}),
a AS (SELECT *, nf >= 3 AND ts IS NOT NULL AND vc IS NOT NULL AS ok FROM p)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE ok) AS accepted,
       count(*) FILTER (WHERE NOT ok) AS rejected, count(DISTINCT id) FILTER (WHERE ok) AS sensors
FROM a GROUP BY file
"""


def feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic records as a bounded read of the feed table."""
    return tables.load(spark, data_dir, "feed")


def feed_ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounded form of the feed ingest: distinct accepted records."""
    ok, _ = topics.ingest(feed_records(spark, data_dir))
    return ok


def sequence_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered rows 0..n-1, n being the number of distinct readings."""
    n = readings(spark, data_dir).select("rec_id").distinct().count()
    return generators.sequence(spark, n)


SEQUENCE_SOURCE_SQL = """
SELECT CAST(i AS BIGINT) AS idx, 'Number:' || CAST(i AS VARCHAR) AS value
FROM range((SELECT count(DISTINCT rec_id) FROM readings)) t(i)
"""


def generated_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A generated stand-in with as many rows as readings."""
    n = readings(spark, data_dir).count()
    return generators.generated_readings(spark, n, seed)


def generated_table_insert(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Filter the generated table to id > 5, sum vc per id, insert into a
    declared sink table and return the table's content."""
    source = generated_table(spark, data_dir, seed)
    source.createOrReplaceTempView("generated_source")
    location = work_path(spark, "generated-sink")
    name = f"generated_totals_{uuid4().hex}"
    table_sink.declare(spark, name, "id INT, total BIGINT", location)
    spark.sql(f"INSERT INTO {name} "
              "SELECT id, CAST(sum(vc) AS BIGINT) AS total FROM generated_source "
              "WHERE id > 5 GROUP BY id")
    return spark.read.schema("id int, total bigint").parquet(location)


def insert_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor level totals written into a declared table."""
    totals = (readings_once(spark, data_dir, ["rec_id", "id", "vc"]).groupBy("id")
              .agg(F.sum("vc").cast("bigint").alias("total")))
    location = work_path(spark, "sensor-totals")
    name = f"sensor_totals_{uuid4().hex}"
    table_sink.declare(spark, name, "id STRING, total BIGINT", location)
    table_sink.insert(totals, name)
    return spark.read.schema("id string, total bigint").parquet(location)


INSERT_INTO_TABLE_SQL = f"""
SELECT id, CAST(sum(vc) AS BIGINT) AS total FROM ({READINGS_ONCE_SQL}) GROUP BY id
"""


def latest_reading_upsert(spark: SparkSession, data_dir: str, slices: int = 3) -> DataFrame:
    """Keep each sensor's latest reading, upserting successive arrival slices,
    the last one applied twice as after a restart."""
    r = readings_once(spark, data_dir, ["id", "rec_id", "ts", "vc", "arrival"]).select("id", "rec_id", "ts", "vc", "arrival")
    bounds = r.agg(F.min("arrival").alias("lo"), F.max("arrival").alias("hi")).first()
    root = work_path(spark, "latest-readings")
    if bounds["lo"] is None:
        return r.limit(0)
    lo, hi = bounds["lo"], bounds["hi"]
    step = (hi - lo) / slices
    cuts = [lo + step * i for i in range(1, slices)]
    edges = [None] + cuts + [None]
    for version in range(slices):
        part = r
        if edges[version] is not None:
            part = part.where(F.col("arrival") >= F.lit(edges[version]))
        if edges[version + 1] is not None:
            part = part.where(F.col("arrival") < F.lit(edges[version + 1]))
        table_sink.upsert_latest(part, root, ["id"], ["arrival", "rec_id"], version)
    table_sink.upsert_latest(part, root, ["id"], ["arrival", "rec_id"], slices - 1)
    return table_sink.read_latest(spark, root, r.schema)


LATEST_READING_UPSERT_SQL = f"""
SELECT id, arg_max(rec_id, (arrival, rec_id)) AS rec_id, arg_max(ts, (arrival, rec_id)) AS ts,
       arg_max(vc, (arrival, rec_id)) AS vc, max(arrival) AS arrival
FROM ({READINGS_ONCE_SQL}) GROUP BY id
"""


def _csv_line() -> F.Column:
    return F.concat_ws(",", F.col("id"), F.col("ts").cast("string"),
                       F.coalesce(F.col("vc").cast("string"), F.lit("")))


def hourly_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as 'id,ts,vc' lines in hourly arrival directories, read back."""
    out = work_path(spark, "hourly-text")
    files.write_hourly_text(readings(spark, data_dir), out, "arrival", _csv_line())
    return files.read_hourly_text(spark, out)


HOURLY_TEXT_EXPORT_SQL = """
SELECT strftime(arrival, '%Y-%m-%d %H') AS bucket,
       id || ',' || CAST(ts AS VARCHAR) || ',' || coalesce(CAST(vc AS VARCHAR), '') AS line
FROM readings
"""


def parquet_hourly_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as Parquet in hourly arrival directories, read back."""
    out = work_path(spark, "hourly-parquet")
    files.write_hourly_parquet(readings(spark, data_dir), out, "arrival")
    schema = T.StructType(list(tables.READINGS.fields) + [T.StructField("bucket", T.StringType())])
    return (spark.read.schema(schema).option("basePath", out).parquet(out)
            .select("rec_id", "shard", "id", "ts", "vc", "arrival", "bucket"))


PARQUET_HOURLY_EXPORT_SQL = """
SELECT rec_id, shard, id, ts, vc, arrival, strftime(arrival, '%Y-%m-%d %H') AS bucket FROM readings
"""


def _published(records: DataFrame, brokers: str | None) -> DataFrame:
    """The records, sent to the topic too if broker addresses are given."""
    if brokers:
        topic_sink.write_records(records, brokers)
    return records


def kafka_value_sink(spark: SparkSession, data_dir: str, topic: str = "sensor-lines",
                     brokers: str | None = None) -> DataFrame:
    """Publish each raw logger line as an unkeyed record."""
    return _published(topic_sink.value_records(tables.load(spark, data_dir, "sensor_lines"), "line", topic), brokers)


KAFKA_VALUE_SINK_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(line) AS value, 'sensor-lines' AS topic FROM sensor_lines
"""


def kafka_keyed_sink(spark: SparkSession, data_dir: str, topic: str = "sensor-lines",
                     brokers: str | None = None) -> DataFrame:
    """Publish each raw logger line, keyed by its first comma field."""
    return _published(topic_sink.keyed_records(tables.load(spark, data_dir, "sensor_lines"), "line", topic), brokers)


KAFKA_KEYED_SINK_SQL = """
SELECT encode(split_part(line, ',', 1)) AS key, encode(line) AS value, 'sensor-lines' AS topic
FROM sensor_lines
"""


def jdbc_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows handed to the JDBC writer: (id, ts, vc) per reading."""
    return readings(spark, data_dir).select("id", "ts", "vc")


def jdbc_append_sink(spark: SparkSession, data_dir: str, connect: Callable[[], object] | None = None,
                     table: str = "ws") -> DataFrame:
    """Append readings to a relational table when ``connect`` opens it;
    returns the rows handed to the writer."""
    rows = jdbc_rows(spark, data_dir)
    if connect:
        jdbc.append_batches(rows, connect, table)
    return rows


JDBC_APPEND_SINK_SQL = "SELECT id, ts, vc FROM readings"


class ChecksumWriter(custom_sink_mod.RowWriter):
    """Example writer: keeps a running count and record-id total per task."""

    def open(self, task: int) -> bool:
        self.task, self.rows, self.total = task, 0, 0
        return True

    def write(self, row: dict) -> None:
        self.rows += 1
        self.total += int(row["rec_id"])

    def close(self, error) -> None:
        self.closed = True


def custom_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reading handed to a per-task writer once; one receipt per task."""
    path = work_path(spark, "receipts")
    custom_sink_mod.write_each(readings(spark, data_dir), ChecksumWriter).write.parquet(path)
    return spark.read.schema(custom_sink_mod.RECEIPT).parquet(path)
