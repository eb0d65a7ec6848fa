"""Helpers for micro-batch jobs whose outputs and state are kept by batch id.

A ``foreachBatch`` handler writes everything for batch ``n`` into folders
named ``batch=n`` (overwriting), and reads state from the newest committed
batch before ``n``. A batch that is re-run after a restart therefore
rewrites the same folders with the same content: delivery is exactly once
as long as readers only take committed batch folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids under ``root`` whose folder holds a ``_SUCCESS`` marker."""
    jvm, p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[len("batch="):]))
    return sorted(out)


def latest_before(spark: SparkSession, root: str, batch_id: int, schema) -> DataFrame | None:
    """State written by the newest committed batch before ``batch_id``."""
    earlier = [b for b in committed_batches(spark, root) if b < batch_id]
    if not earlier:
        return None
    return spark.read.schema(schema).parquet(f"{root}/batch={earlier[-1]}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def read_all(spark: SparkSession, root: str, schema, only: int | None = None) -> DataFrame:
    """Union of every committed batch folder under ``root``, or one of them."""
    batches = [b for b in committed_batches(spark, root) if only in (None, b)]
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/batch={b}" for b in batches])


def forget(spark: SparkSession, root: str, batch_ids: list[int]) -> None:
    """Delete the folders of batches that no later batch reads. Callers name
    only batches that they wrote themselves."""
    for batch_id in batch_ids:
        _, path, fs = _fs(spark, f"{root}/batch={batch_id}")
        fs.delete(path, True)


def each_once(handler: Callable[[DataFrame, int], None], root: str, key: list[str]) -> Callable[[DataFrame, int], None]:
    """Let ``handler`` see each record once, however often it is delivered.

    The keys of all batches stand in a table under ``root``. Each batch is
    joined with those in its own range of the first key column, so what tasks
    hold in memory does not grow with the stream.
    """
    def deliver(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.dropDuplicates(key)
        earlier = [f"{root}/batch={b}" for b in committed_batches(spark, root) if b < batch_id]
        if earlier:
            low, high = batch.agg(F.min(key[0]), F.max(key[0])).first()
            seen = spark.read.schema(batch.select(*key).schema).parquet(*earlier)
            seen = seen.where(F.col(key[0]).between(F.lit(low), F.lit(high)) | F.col(key[0]).isNull())
            seen = seen.select(*[F.col(c).alias(f"seen_{c}") for c in key])
            same = [F.col(c).eqNullSafe(F.col(f"seen_{c}")) for c in key]
            rows = rows.join(seen, same, "left_anti")
        rows = rows.persist()
        try:
            write_batch(rows.select(*key), root, batch_id)
            handler(rows, batch_id)
        finally:
            rows.unpersist()
    return deliver
