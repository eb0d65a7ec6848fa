"""Message-topic input: reader options, decoding and replay de-duplication.

Records have the shape a topic reader returns: ``key``, ``value`` (binary),
``topic``, ``partition``, ``offset`` and broker ``timestamp``. A record is
identified by (topic, partition, offset); redelivered copies repeat it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.sources.lines import parse_columns

RECORD_KEY = ["topic", "partition", "offset"]


def kafka_options(bootstrap: str, topics: list[str], starting: str = "earliest",
                  group_prefix: str | None = None, committed_only: bool = True) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` (or ``read``)."""
    opts = {"kafka.bootstrap.servers": bootstrap, "subscribe": ",".join(topics),
            "startingOffsets": starting, "failOnDataLoss": "true"}
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if committed_only:
        opts["kafka.isolation.level"] = "read_committed"
    return opts


def read_topics(spark: SparkSession, bootstrap: str, topics: list[str], stream: bool = True,
                **kw) -> DataFrame:
    """Open the topics as a stream (or a bounded table) of records."""
    reader = spark.readStream if stream else spark.read
    return reader.format("kafka").options(**kafka_options(bootstrap, topics, **kw)).load()


def decode_utf8(value) -> F.Column:
    """Binary as UTF-8 text; invalid sequences become U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def distinct_records(records: DataFrame, replay_horizon: str | None = None) -> DataFrame:
    """Keep one copy of each (topic, partition, offset).

    On a stream with ``replay_horizon`` (for example ``"1 day"``), copies are
    matched only within that horizon of broker time, which bounds the state;
    without it every record id is remembered.
    """
    if records.isStreaming and replay_horizon:
        return (records.withWatermark("timestamp", replay_horizon)
                .dropDuplicatesWithinWatermark(RECORD_KEY))
    return records.dropDuplicates(RECORD_KEY)


def parse_records(records: DataFrame) -> DataFrame:
    """Decode and parse each record's value as a sensor line.

    Adds ``id``, ``ts``, ``vc`` and ``reason`` (null when accepted) next to
    the record position and ``broker_time``.
    """
    cols = parse_columns(decode_utf8("value"))
    return records.select(*RECORD_KEY, F.col("timestamp").alias("broker_time"),
                          *[c.alias(n) for n, c in cols.items()])


def ingest(records: DataFrame, replay_horizon: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted readings with positions, quarantined positions with reasons)."""
    parsed = parse_records(distinct_records(records, replay_horizon))
    ok = parsed.where(F.col("reason").isNull()).select(
        *RECORD_KEY, "id", "ts", "vc", "broker_time")
    bad = parsed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "broker_time", "reason")
    return ok, bad
