"""Pairs of readings and pulses from two live streams.

Both streams run in one query. Each batch joins its new rows with each other
and with the earlier rows that may still find a partner, which stand in a table
by batch id; rows that no future row can match are forgotten. The watermark is
that of the slower stream, so one stream can run far ahead of the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import joins
from tideline.streaming import batches as B
from tideline.streaming.jobs import run_available

PAIRS = "rec_id long, pulse_id long, id string, reading_ts long, pulse_ts long"
OPEN = "stream string, record long, id string, ts long"
CLOCKS = "reading long, pulse long"


class PairedRows:
    """``foreachBatch`` handler for rows of the two streams, in the columns of
    ``OPEN``. A batch that is run again replaces all that it wrote."""

    def __init__(self, root: str, within_s: int, delay: str):
        self.root, self.within_s, self.delay = root.rstrip("/"), within_s, delay
        self.written: list[int] = []

    def _ahead(self, ts: Column, latest: Sequence[int | None]) -> Column:
        """Whether ``ts`` is after the watermark, given the latest event time
        of both streams; there is none until both have rows."""
        if None in latest:
            return F.lit(True)
        return F.timestamp_seconds(ts) > F.timestamp_seconds(F.lit(min(latest))) - F.expr(f"INTERVAL {self.delay}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clocks = B.latest_before(spark, f"{self.root}/clocks", batch_id, CLOCKS)
        before = (None, None) if clocks is None else clocks.first()
        newest = batch.agg(*[F.max(F.when(F.col("stream") == s, F.col("ts"))) for s in ("reading", "pulse")]).first()
        after = [max((t for t in both if t is not None), default=None) for both in zip(before, newest, strict=True)]

        # A copy is either behind the watermark or meets its record here.
        rows = batch.where(self._ahead(F.col("ts"), before)).withColumn("new", F.lit(True))
        old = B.latest_before(spark, f"{self.root}/open", batch_id, OPEN)
        if old is not None:
            rows = rows.unionByName(old.withColumn("new", F.lit(False)))
        rows = rows.groupBy("stream", "record", "id", "ts").agg(F.min("new").alias("new"))

        sides = [rows.where(F.col("stream") == s).select(
            F.col("record").alias(key), "id", F.col("ts").alias(f"{s}_ts"), F.col("new").alias(f"{s}_new"))
            for s, key in (("reading", "rec_id"), ("pulse", "pulse_id"))]
        pairs = joins.interval_join(*sides, ["id"], "reading_ts", "pulse_ts", -self.within_s, self.within_s)
        B.write_batch(pairs.where("reading_new OR pulse_new").select("rec_id", "pulse_id", "id", "reading_ts", "pulse_ts"),
                      f"{self.root}/output", batch_id)
        B.write_batch(rows.where(self._ahead(F.col("ts") + self.within_s, after)).drop("new"), f"{self.root}/open", batch_id)
        B.write_batch(spark.createDataFrame([tuple(after)], CLOCKS), f"{self.root}/clocks", batch_id)
        # Only the latest batch can be run again, and it reads the one before.
        for name in ("open", "clocks"):
            B.forget(spark, f"{self.root}/{name}", self.written[:-1])
        self.written = [*self.written[-1:], batch_id]


def reading_pulse_pairs(readings: DataFrame, pulses: DataFrame, root: str, within_s: int = 2,
                        delay: str = "3001 milliseconds") -> None:
    """Append every pair of one sensor whose event times are at most
    ``within_s`` apart; rows over ``delay`` behind their stream may be missed.

    Calling it again goes on from the checkpoint.
    """
    both = [rows.select(F.lit(s).alias("stream"), F.col(key).alias("record"), "id", "ts")
            for rows, s, key in ((readings, "reading", "rec_id"), (pulses, "pulse", "pulse_id"))]
    run_available(both[0].unionByName(both[1]).writeStream.foreachBatch(PairedRows(root, within_s, delay))
                  .option("checkpointLocation", f"{root}/checkpoint"))


def pairs_result(spark: SparkSession, root: str) -> DataFrame:
    return B.read_all(spark, f"{root}/output", PAIRS)
