"""The nightly table of levels per sensor and day, from files and topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import tables
from tideline.operators import joins
from tideline.session import work_path
from tideline.sources import lines, topics

TABLE = "id string, cnt long, min_level long, max_level long, avg_level double, day date"
# Seconds of the years 1 to 9999, which dates can show.
FIRST_TS, LAST_TS = -62_135_596_800, 253_402_300_799


def received_readings(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Readings from logger files and topic records, typed. What cannot be
    read is kept under ``out`` with its origin, position and the reason."""
    files = lines.parse_lines(tables.load(spark, data_dir, "sensor_lines"), keep=["line_id", "file"]).select(
        F.col("line_id").alias("position"), F.col("file").alias("origin"), "id", "ts", "vc", "reason")
    records = topics.parse_records(topics.distinct_records(tables.load(spark, data_dir, "feed"))).select(
        F.col("offset").alias("position"), F.concat_ws("/", "topic", F.col("partition").cast("string")).alias("origin"),
        "id", "ts", "vc", "reason")
    undated = F.when(~F.col("ts").between(FIRST_TS, LAST_TS), F.lit("bad_ts"))
    both = files.unionByName(records).withColumn("reason", F.coalesce("reason", undated))
    lines.write_ingest(both, out, "position", ["origin"])
    return lines.read_accepted(spark, out, "position long, id string, ts long, vc int")


def daily_level_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number, least, greatest and mean level of every sensor and day.

    Readings that came twice, also by both ways, count once. Levels are
    corrected by the sensor's latest calibration at or before the reading. The
    table at ``path`` has a folder per day; a run replaces the days it has
    readings of and leaves all others.
    """
    path = path or work_path(spark, "daily-levels")
    rows = received_readings(spark, data_dir, work_path(spark, "daily-ingest")).select("id", "ts", "vc")
    visits = tables.load(spark, data_dir, "calibrations")
    # The join drops copies of a reading inside its own partitioning.
    dated = joins.asof_latest(rows, visits, ["id"], F.col("ts"), F.col("ts"), F.col("vc"), F.col("cal_id"),
                              {"offset_mm": F.col("offset_mm")}, distinct=True)
    level = F.col("vc").cast("long") + F.coalesce("offset_mm", F.lit(0))
    days = (dated.select("id", F.to_date(F.timestamp_seconds("ts")).alias("day"), level.alias("level"))
            .groupBy("id", "day").agg(F.count(F.lit(1)).alias("cnt"), F.min("level").alias("min_level"),
                                      F.max("level").alias("max_level"), F.avg("level").alias("avg_level")))
    (days.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))
    return spark.read.schema(TABLE).parquet(path).select("id", "day", "cnt", "min_level", "max_level", "avg_level")
