"""A published table of window results that late readings are added to.

The table has a folder per day of window starts. Beside its result, each
window keeps what it had when it was published (``old_cnt``, ``old_sum``). A
repair always starts from that, so repeating it adds no reading twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions.timecols import seconds_floor
from tideline.session import work_path

TABLE = "id string, window_start timestamp, old_cnt long, old_sum long, cnt long, sum_vc long, day date"


def _day(start: str | Column = "window_start") -> Column:
    return F.to_date(start).alias("day")


def _write(rows: DataFrame, path: str, mode: str = "error") -> None:
    """One folder per day; a busy day's rows are written by several tasks."""
    (rows.hint("rebalance", "day").write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def publish(results: DataFrame, path: str) -> None:
    """Write window results (``id``, ``window_start``, ``cnt``, ``sum_vc``) as
    a new table."""
    _write(results.select("id", "window_start", F.col("cnt").alias("old_cnt"), F.col("sum_vc").alias("old_sum"), "cnt",
                          "sum_vc", _day()), path)


def read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TABLE).parquet(path)


def repair(late: DataFrame, path: str, size_s: int = 10) -> DataFrame:
    """Add late readings to the results of their windows and return these.

    ``late`` holds all readings set aside since the table was published, one
    row each. Windows without a result get one. Only the days that late
    readings fall in are read and written; all other files stay as they are.
    The new days are complete before the first one is replaced, so a repair
    that was interrupted can be run again.
    """
    spark = late.sparkSession
    start = F.timestamp_seconds(seconds_floor("ts", size_s)).alias("window_start")
    extra = late.groupBy("id", start).agg(F.count(F.lit(1)).alias("n"), F.sum("vc").alias("total"))
    days = [r[0] for r in late.select(_day(start)).distinct().collect()]
    none = F.lit(0).cast("long")
    old = read(spark, path).where(F.col("day").isin(days)).select("id", "window_start", "old_cnt", "old_sum")
    new = old.join(extra, ["id", "window_start"], "full").select(
        "id", "window_start", F.coalesce("old_cnt", none).alias("old_cnt"), "old_sum",
        (F.coalesce("old_cnt", none) + F.coalesce("n", none)).alias("cnt"),
        F.coalesce(F.col("old_sum") + F.col("total"), "old_sum", "total").alias("sum_vc"), _day())
    ready = work_path(spark, "repair")
    _write(new, ready)
    new = read(spark, ready)
    _write(new, path, "overwrite")
    return new.where("cnt > old_cnt").select("id", "window_start", "old_cnt", "cnt", "sum_vc")
