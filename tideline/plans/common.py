"""Shared inputs of the jobs: de-duplicated tables, orders and chunkings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import tables
from tideline.operators import scan

# Redelivered copies are exact repeats, so SQL can keep one per record with
# DISTINCT over the record's columns.
READINGS_ONCE_SQL = "SELECT DISTINCT rec_id, shard, id, ts, vc, arrival FROM readings"
PULSES_ONCE_SQL = "SELECT DISTINCT pulse_id, id, ts, n, arrival FROM pulses"


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.load(spark, data_dir, "readings")


def readings_once(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return tables.load_once(spark, data_dir, "readings", cols)


def pulses_once(spark: SparkSession, data_dir: str, cols: list[str] | None = None) -> DataFrame:
    return tables.load_once(spark, data_dir, "pulses", cols)


def readings_by_window(spark: SparkSession, data_dir: str, cols: list[str], keys: list[str],
                       size_s: int, clock: str = "ts") -> DataFrame:
    """Distinct readings (``cols``) partitioned once by (keys, window).

    The chunk is the window of ``clock`` (event seconds, or an arrival
    timestamp): copies share it, so they are dropped inside the partitioning,
    and aggregates per (key, window) need no further shuffle.
    """
    raw = readings(spark, data_dir)
    if clock == "ts":
        window = F.col("ts") - F.pmod(F.col("ts"), F.lit(size_s).cast("bigint"))
    else:
        m = F.unix_micros(F.col(clock))
        step = F.lit(size_s * 1_000_000).cast("bigint")
        window = m - F.pmod(m, step)
    return scan.prepare(raw.select(*cols), keys, window, distinct=True, rows=raw.count())


def readings_by_chunk(spark: SparkSession, data_dir: str, cols: list[str],
                      keys: list[str], chunk_on: str = "arrival") -> DataFrame:
    """Distinct readings (``cols``) partitioned once by (keys, chunk).

    The raw rows are chunked along (``chunk_on``, record id), shuffled by
    (keys, chunk) and de-duplicated in place; the scans that follow reuse that
    partitioning.
    """
    raw = readings(spark, data_dir)
    chunk = scan.chunks(raw, [F.col(chunk_on), F.col("rec_id")])
    return scan.prepare(raw.select(*cols), keys, chunk, distinct=True, rows=raw.count())


def arrival_order() -> list[Column]:
    """Arrival order of readings: arrival time, then record id."""
    return [F.col("arrival"), F.col("rec_id")]
