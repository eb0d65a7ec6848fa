"""Running aggregates on a stream, one output row per input row.

Per key, the aggregate over all earlier micro-batches is carried as a small
state table kept by batch id (one row per key). Inside a batch, rows are
ordered by the given order and each running value is a chunked prefix scan
combined with the carry, so a restarted batch recomputes exactly the same
rows. Batches must arrive in order (each after the previous one), as an
ordered feed delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.operators import scan
from tideline.streaming import batches as B

_MERGE = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}


class RunningJob:
    """``foreachBatch`` handler for running aggregates per key.

    ``aggs`` are inclusive ``scan.Agg`` of kind sum, count, min or max;
    ``keep`` are the input columns written next to the running values.
    """

    def __init__(self, root: str, keys: list[str], order: list[str], aggs: list[scan.Agg],
                 keep: list[str]):
        for a in aggs:
            if a.kind not in _MERGE or a.exclusive:
                raise ValueError(f"unsupported running aggregate on a stream: {a}")
        self.root, self.keys, self.order, self.aggs, self.keep = root.rstrip("/"), keys, order, aggs, keep
        self._state_schema = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        totals = batch.groupBy(*self.keys).agg(
            *[scan.agg_fn(a.kind, a.expr).alias("_c_" + a.name) for a in self.aggs])
        carry = B.latest_before(spark, f"{self.root}/state", batch_id, totals.schema)
        ran = scan.running(batch, self.keys, [F.col(c) for c in self.order], self.aggs)
        if carry is None:
            carry = totals.limit(0)
        # One row per key: adaptive execution broadcasts it only when small.
        joined = ran.join(carry, self.keys, "left")
        rows = joined.select(*self.keep, *[
            scan.combine(a.kind, F.col("_c_" + a.name), F.col(a.name)).alias(a.name)
            for a in self.aggs])
        B.write_batch(rows, f"{self.root}/output", batch_id)
        state = carry.unionByName(totals).groupBy(*self.keys).agg(
            *[_MERGE[a.kind](F.col("_c_" + a.name)).alias("_c_" + a.name) for a in self.aggs])
        B.write_batch(state, f"{self.root}/state", batch_id)

    def read_output(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return B.read_all(spark, f"{self.root}/output", schema)


class RunningCountJob(RunningJob):
    """Per-key position of each row (``out``), counted across batches."""

    def __init__(self, root: str, keys: list[str], order: list[str], keep: list[str],
                 out: str = "n"):
        super().__init__(root, keys, order, [scan.Agg(out, "count", F.lit(1))], keep)


def run(source: DataFrame, job: RunningJob, record_key: list[str], timeout_s: int | None = None) -> None:
    """Drop redelivered records (checkpointed state), then run ``job``."""
    from tideline.streaming.jobs import run_available

    distinct = source.dropDuplicates(record_key)
    run_available(distinct.writeStream.foreachBatch(job)
                  .option("checkpointLocation", f"{job.root}/checkpoint"), timeout_s)
