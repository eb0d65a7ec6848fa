"""File sinks: hourly bucket directories for text and columnar exports, and
one directory per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOUR_BUCKET = "yyyy-MM-dd HH"
ROLL_BYTES = 1 << 20


def hour_bucket(clock: Column) -> Column:
    """Directory name of a UTC timestamp's hour, ``yyyy-MM-dd HH``."""
    return F.date_format(clock, HOUR_BUCKET)


def write_partitioned(df: DataFrame, path: str, column: str, fmt: str = "parquet",
                      mode: str = "errorifexists", max_records_per_file: int | None = None) -> None:
    """Write ``df`` in one pass with one directory per value of ``column``.

    Rows are rebalanced by ``column`` first: adaptive execution gives each
    value's rows to one task, splitting a value that is too large and
    merging small ones, so the output has a few well-sized files per
    directory instead of one file per (input task, value). Files become
    visible only when the job commits (the commit protocol stages them).
    """
    writer = df.hint("rebalance", column).write.mode(mode).format(fmt).partitionBy(column)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.save(path)


def rename_partition_dirs(spark: SparkSession, path: str, column: str) -> None:
    """Rename ``column=value`` directories written by this job to ``value``.

    Uses the Hadoop file system of ``path``, so it works on any store Spark
    writes to. Only directories under ``path`` (written by the caller's job)
    are touched.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(conf)
    prefix = column + "="
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            target = jvm.org.apache.hadoop.fs.Path(root, _unescape(name[len(prefix):]))
            fs.rename(status.getPath(), target)


def _unescape(name: str) -> str:
    """Undo the escaping Spark applies to partition values in paths."""
    out = []
    i = 0
    while i < len(name):
        if name[i] == "%" and i + 2 < len(name):
            out.append(chr(int(name[i + 1:i + 3], 16)))
            i += 3
        else:
            out.append(name[i])
            i += 1
    return "".join(out)


def write_hourly_text(df: DataFrame, path: str, clock: str, line: Column,
                      roll_bytes: int = ROLL_BYTES) -> None:
    """Write UTF-8 lines into one directory per UTC hour of ``clock``.

    Directories are named ``yyyy-MM-dd HH``. Files roll at about
    ``roll_bytes``: after as many lines as that holds of the mean length,
    which is measured first. Time-based rolling is the trigger interval of the
    streaming form. Readers see files only after the job commits.
    """
    rows = df.select(hour_bucket(F.col(clock)).alias("_bucket"), line.alias("value"))
    mean = rows.agg(F.avg(F.octet_length("value") + 1)).first()[0] or 1
    write_partitioned(rows, path, "_bucket", fmt="text", max_records_per_file=max(1, int(roll_bytes / mean)))
    rename_partition_dirs(df.sparkSession, path, "_bucket")


def read_hourly_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``(bucket, line)`` from an hourly text export."""
    files = (spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
             .text(path).select(F.col("value").alias("line"),
                                F.col("_metadata.file_path").alias("_f")))
    bucket = F.url_decode(F.replace(F.regexp_extract("_f", r"/([^/]+)/[^/]+$", 1), F.lit("+"), F.lit("%2B")))
    return files.select(bucket.alias("bucket"), "line")


def write_hourly_parquet(df: DataFrame, path: str, clock: str) -> None:
    """Write all columns as Parquet under ``bucket=yyyy-MM-dd HH`` directories."""
    write_partitioned(df.withColumn("bucket", hour_bucket(F.col(clock))), path, "bucket")


def hourly_text_stream(stream: DataFrame, path: str, checkpoint: str, clock: str, line: Column,
                       roll_seconds: int = 60, roll_bytes: int = ROLL_BYTES,
                       max_line_bytes: int = 64):
    """Streaming form of the hourly text export.

    Each trigger (every ``roll_seconds``) closes its files, and files also
    roll by record count; the file sink lists a file in its commit log only
    once its batch has committed, so readers through the sink's log never
    see unfinished files. Directories are ``_bucket=yyyy-MM-dd HH``.
    """
    rows = stream.select(hour_bucket(F.col(clock)).alias("_bucket"), line.alias("value"))
    return (rows.writeStream.format("text").partitionBy("_bucket")
            .option("path", path).option("checkpointLocation", checkpoint)
            .option("maxRecordsPerFile", max(1, roll_bytes // max_line_bytes))
            .trigger(processingTime=f"{roll_seconds} seconds").start())
