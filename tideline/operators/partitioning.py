"""Explicit placement of rows in partitions.

Each function returns the rows with ``part``, the index of the partition
that holds them after the exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_key(df: DataFrame, keys: list[str], n: int | None = None) -> DataFrame:
    """Hash-partition on ``keys``: all rows of a key share one partition."""
    out = df.repartition(n, *keys) if n else df.repartition(*keys)
    return out.withColumn("part", F.spark_partition_id())


def by_id(df: DataFrame, part: Column, n: int) -> DataFrame:
    """Place each row in the partition given by ``part`` (0..n-1)."""
    return (df.withColumn("_target", part.cast("int"))
            .repartitionById(n, F.col("_target"))
            .withColumn("part", F.spark_partition_id())
            .drop("_target"))


def custom(df: DataFrame, key: str, n: int = 2) -> DataFrame:
    """Partition ``key mod n``, taken as the non-negative remainder."""
    return by_id(df, F.pmod(F.col(key), F.lit(n)), n)


def dense_index(df: DataFrame) -> DataFrame:
    """Add ``_idx``, a dense 0-based row index, without a single-task sort.

    Per input partition: its row count (one row per partition, so the offset
    table is bounded by the partition count and broadcast), an exclusive
    prefix of those counts, and the row's position inside its partition.
    """
    mid = F.monotonically_increasing_id()
    tagged = (df.withColumn("_mid", mid)
              .withColumn("_pid", F.shiftright("_mid", 33))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn("_idx", F.col("_off") + F.col("_local"))
            .drop("_mid", "_pid", "_local", "_off"))


def round_robin(df: DataFrame, n: int) -> DataFrame:
    """Deal rows to ``n`` partitions in turn: sizes differ by at most one."""
    indexed = dense_index(df)
    return by_id(indexed, F.pmod(F.col("_idx"), F.lit(n)), n).drop("_idx")


def random_spread(df: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """Place each row in a uniformly random partition (seeded)."""
    return by_id(df, F.floor(F.rand(seed) * n), n)
