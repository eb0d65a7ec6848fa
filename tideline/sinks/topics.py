"""Records for a message topic, and the writer that publishes them.

A record is ``key`` (binary or null), ``value`` (binary) and ``topic``.
Delivery through the topic writer is at least once; exactly-once output is
built on top with record ids (see ``streaming.relay``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_records(df: DataFrame, text: str, topic: str) -> DataFrame:
    """Unkeyed records: value is the text as UTF-8."""
    return df.select(F.lit(None).cast("binary").alias("key"),
                     F.encode(F.col(text), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def first_field_key(text: Column, sep: str = ",") -> Column:
    """Text before the first separator (the whole text if there is none)."""
    return F.substring_index(text, sep, 1)


def keyed_records(df: DataFrame, text: str, topic: str) -> DataFrame:
    """Records keyed by the first comma field, so one sensor's lines share
    a topic partition; the value is the whole line."""
    return df.select(F.encode(first_field_key(F.col(text)), "UTF-8").alias("key"),
                     F.encode(F.col(text), "UTF-8").alias("value"),
                     F.lit(topic).alias("topic"))


def write_records(records: DataFrame, bootstrap: str, checkpoint: str | None = None):
    """Publish records with the topic writer (batch or stream)."""
    opts = {"kafka.bootstrap.servers": bootstrap}
    if records.isStreaming:
        return (records.writeStream.format("kafka").options(**opts)
                .option("checkpointLocation", checkpoint).start())
    records.write.format("kafka").options(**opts).save()
    return None
