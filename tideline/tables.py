"""Schemas and loaders for the sensor tables.

Schemas are declared, never inferred: a reader built from these schemas fails
fast when a file drifts instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tideline.session import ensure_utc

READINGS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("shard", T.IntegerType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("arrival", T.TimestampType()),
])

PULSES = T.StructType([
    T.StructField("pulse_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("arrival", T.TimestampType()),
])

CALIBRATIONS = T.StructType([
    T.StructField("cal_id", T.LongType()),
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("technician", T.StringType()),
    T.StructField("offset_mm", T.IntegerType()),
])

THRESHOLDS = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("arrival", T.TimestampType()),
    T.StructField("threshold", T.IntegerType()),
])

SENSOR_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

FEED = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line", T.StringType()),
])

SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
])

SCHEMAS = {
    "readings": READINGS,
    "pulses": PULSES,
    "calibrations": CALIBRATIONS,
    "thresholds": THRESHOLDS,
    "sensor_lines": SENSOR_LINES,
    "feed": FEED,
    "text_lines": TEXT_LINES,
    "scores": SCORES,
}

# Columns that identify one delivered record; equal values are redeliveries.
RECORD_KEYS = {
    "readings": ["rec_id"],
    "pulses": ["pulse_id"],
    "feed": ["topic", "partition", "offset"],
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    ensure_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_once(spark: SparkSession, data_dir: str, name: str,
              cols: list[str] | None = None) -> DataFrame:
    """Read a table keeping one row per delivered record.

    Redelivered copies are exact repeats, so distinct rows over any columns
    that include the record key are one row per record. ``cols`` picks the
    columns first, so only they are read and shuffled; the de-duplication is
    a hash aggregate with partial de-duplication before the shuffle.
    """
    df = load(spark, data_dir, name)
    keys = RECORD_KEYS.get(name)
    if cols:
        missing = [k for k in keys or [] if k not in cols]
        df = df.select(*cols, *missing)
    return df.distinct() if keys else df
