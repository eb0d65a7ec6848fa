"""User logic per key with state and timers, on a stream.

``run_keyed`` wires a ``StatefulProcessor`` into
``groupBy(keys).transformWithStateInPandas``: Spark shuffles rows by key,
keeps each key's state in the checkpointed state store (RocksDB) and calls
the processor with the key's rows of each micro-batch as Arrow batches, so
no key is held in memory beyond one micro-batch.

``LevelTimers`` is an example processor: per sensor it counts readings in
(arrival, record id) order and keeps an inactivity timer 5 s after the
arrival of the sensor's latest reading; a timer emits a row when the watermark
passes it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

KEYED_OUTPUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("rec_id", T.LongType()), T.StructField("ts", T.LongType()),
    T.StructField("n", T.LongType()), T.StructField("fire_time", T.TimestampType())])


class LevelTimers(StatefulProcessor):
    """Count readings per sensor and keep an inactivity timer per sensor.

    Each reading row carries the sensor's count so far, in (arrival, record
    id) order. The sensor's timer stands 5 s after the arrival of its latest
    reading; it is moved (one delete and one register) only when that
    deadline advances, and emits a ``timer`` row once the watermark passes
    it. Rows of a micro-batch are handled as one pandas frame per sensor.
    """

    after_ms = 5000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("state", T.StructType([
            T.StructField("n", T.LongType()), T.StructField("due", T.LongType())]))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        n, due = self.state.get() if self.state.exists() else (0, None)
        batch = pd.concat(list(rows), ignore_index=True).sort_values(["arrival", "rec_id"])
        counts = n + pd.RangeIndex(1, len(batch) + 1)
        latest_due = int(batch["arrival_ms"].max()) + self.after_ms
        if due is None or latest_due > due:
            if due is not None:
                self.handle.deleteTimer(due)
            self.handle.registerTimer(latest_due)
            due = latest_due
        self.state.update((int(n + len(batch)), due))
        yield pd.DataFrame({
            "id": key[0], "kind": "reading", "rec_id": batch["rec_id"].to_numpy(),
            "ts": batch["ts"].to_numpy(), "n": counts.to_numpy(), "fire_time": pd.NaT})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        fired = expiredTimerInfo.getExpiryTimeInMs()
        n = self.state.get()[0] if self.state.exists() else 0
        self.state.update((n, None))
        yield pd.DataFrame({"id": [key[0]], "kind": ["timer"], "rec_id": [None], "ts": [None],
                            "n": [n], "fire_time": [pd.Timestamp(fired, unit="ms")]})

    def close(self) -> None:
        pass


def run_keyed(readings: DataFrame, root: str, processor: StatefulProcessor | None = None,
              delay: str = "3 seconds", timeout_s: int | None = None,
              record_key: list[str] | None = None) -> None:
    """Run a keyed processor over a readings stream until its input is used up.

    Redelivered copies (equal ``record_key``, default ``rec_id``) are dropped
    before the processor sees them, so each record is counted once. Time is
    that of ``arrival``, in which a feed delivers its rows: a reading with an
    old device time is not late. Rows that arrive over ``delay`` out of order
    are.
    """
    from tideline.streaming.jobs import run_available

    spark = readings.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    distinct = readings.dropDuplicates(record_key or ["rec_id"])
    timed = distinct.withColumn("arrival_ms", F.unix_millis("arrival")).withWatermark("arrival", delay)
    out = timed.groupBy("id").transformWithStateInPandas(
        statefulProcessor=processor or LevelTimers(), outputStructType=KEYED_OUTPUT,
        outputMode="Append", timeMode="EventTime")
    run_available(out.writeStream.format("parquet").option("path", f"{root}/output")
                  .option("checkpointLocation", f"{root}/checkpoint"), timeout_s)


def keyed_result(spark, root: str) -> DataFrame:
    return spark.read.schema(KEYED_OUTPUT).parquet(f"{root}/output")
