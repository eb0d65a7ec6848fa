"""Generated inputs: numbered sequences and rule-based stand-in tables.

Values depend only on (seed, row index, column), drawn with a 64-bit hash,
so any task can compute any row and retries give identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence(spark: SparkSession, n: int, partitions: int | None = None) -> DataFrame:
    """Rows ``idx`` 0..n-1 with ``value`` ``'Number:' || idx``, split across tasks."""
    return spark.range(0, n, 1, partitions).select(
        F.col("id").alias("idx"), F.concat(F.lit("Number:"), F.col("id").cast("string")).alias("value"))


def sequence_stream(spark: SparkSession, n: int, rows_per_second: int) -> DataFrame:
    """The same rows as a rate-limited stream (the rate changes timing only)."""
    rate = (spark.readStream.format("rate").option("rowsPerSecond", rows_per_second).load())
    return rate.where(F.col("value") < n).select(
        F.col("value").alias("idx"), F.concat(F.lit("Number:"), F.col("value").cast("string")).alias("value"))


def uniform_int(seed: int, index: Column, column: str, low: int, high: int) -> Column:
    """Integer in ``[low, high]`` drawn from (seed, index, column)."""
    h = F.xxhash64(F.lit(seed), index, F.lit(column))
    return (F.pmod(h, F.lit(high - low + 1)) + low).cast("int")


def generated_readings(spark: SparkSession, n: int, seed: int = 42) -> DataFrame:
    """``n`` rows, ``ts`` 1..n, ``id`` uniform 1-10 and ``vc`` uniform 1-100."""
    ts = F.col("id") + 1
    return spark.range(0, n).select(
        uniform_int(seed, ts, "id", 1, 10).alias("id"),
        ts.cast("bigint").alias("ts"),
        uniform_int(seed, ts, "vc", 1, 100).alias("vc"))
