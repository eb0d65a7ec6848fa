"""Declared tables: creation by schema, inserts, and keyed upserts.

Tables live under a caller-given location (on a cluster, the shared
checkpoint folder), never in a machine-local warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def declare(spark: SparkSession, name: str, schema_ddl: str, location: str,
            fmt: str = "parquet") -> None:
    """Create a table with a declared schema at ``location``; fails if the
    name is taken."""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt} LOCATION '{location}'")


def insert(df: DataFrame, name: str, overwrite: bool = False) -> None:
    """Insert ``df`` into a declared table, matching columns by position."""
    df.write.insertInto(name, overwrite=overwrite)


def _versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and \
                fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_latest(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The newest committed version of a keyed table, or None."""
    versions = _versions(spark, root)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{root}/v={versions[-1]}")


def upsert_latest(batch: DataFrame, root: str, keys: list[str], order: list[str],
                  version: int) -> None:
    """Merge ``batch`` into the keyed table at ``root`` as version ``version``.

    Each key keeps its row with the greatest ``order``; applying the same
    batch again (for example after a restart) writes the same version with
    the same content, so the merge is idempotent. Only versions before
    ``version`` are read, and the result is written as a new version folder,
    so readers always see a complete table. The table holds one row per
    key, so rewriting it costs the number of keys, not the history.
    """
    spark = batch.sparkSession
    earlier = [v for v in _versions(spark, root) if v < version]
    rows = batch
    if earlier:
        current = spark.read.schema(batch.schema).parquet(f"{root}/v={earlier[-1]}")
        rows = current.unionByName(batch)
    # An aggregate, not a window: partial maxima per task before the shuffle,
    # so a key with many rows in the batch is not one task's work.
    cols = batch.columns
    latest = (rows.groupBy(*keys)
              .agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_row"))
              .select(*[F.col("_row")[c].alias(c) for c in cols]))
    latest.write.mode("overwrite").parquet(f"{root}/v={version}")
