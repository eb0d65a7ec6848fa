"""Closed-window results on a stream, with a per-row watermark.

Spark's own watermark advances between micro-batches, so rows of one batch
all see the same (older) watermark. These jobs instead give every row the
watermark produced by all rows before it in arrival order, exactly as the
table forms do: inside ``foreachBatch`` the batch is ordered by
(arrival, record id), seeded with the greatest event time of earlier
batches. Counts of windows that are still open are kept as state by batch
id; windows the watermark has closed are appended to the output once.

Input batches must arrive in arrival order (each batch after the previous
one), as a topic or a time-sliced file feed delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.timecols import seconds_floor
from tideline.operators import scan
from tideline.operators.ranking import rank_counts
from tideline.streaming import batches as B

MAX_SCHEMA = T.StructType([T.StructField("max_ms", T.LongType())])
COUNT_STATE = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("_ws", T.LongType()),
    T.StructField("cnt", T.LongType()), T.StructField("sum_vc", T.LongType())])
TOPN_STATE = T.StructType([
    T.StructField("_ws", T.LongType()), T.StructField("vc", T.IntegerType()),
    T.StructField("cnt", T.LongType())])
COUNTS_OUT = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("cnt", T.LongType()),
    T.StructField("sum_vc", T.LongType())])
TOPN_OUT = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()), T.StructField("vc", T.IntegerType()),
    T.StructField("cnt", T.LongType())])


def _with_row_watermark(batch: DataFrame, prev_max_ms, delay_ms: int) -> DataFrame:
    event_ms = F.col("ts") * 1000
    ran = scan.running(batch, [], [F.col("arrival"), F.col("rec_id")],
                       [scan.Agg("_maxev", "max", event_ms, exclusive=True)])
    seed = F.lit(prev_max_ms).cast("bigint")
    return ran.withColumn("wm_ms", F.greatest(F.col("_maxev"), seed) - delay_ms - 1).drop("_maxev")


class ClosedWindowJob:
    """``foreachBatch`` handler emitting closed windows exactly once.

    ``kind`` is ``"counts"`` (per-sensor tumbling count and sum) or
    ``"top_n"`` (most frequent levels per sliding window, all sensors).
    """

    def __init__(self, root: str, kind: str, delay_ms: int = 3000, size_s: int = 10,
                 slide_s: int = 5, n: int = 2):
        self.root, self.kind = root.rstrip("/"), kind
        self.delay_ms, self.size_s, self.slide_s, self.n = delay_ms, size_s, slide_s, n

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = B.latest_before(spark, f"{self.root}/max", batch_id, MAX_SCHEMA)
        prev_max = prev.first()["max_ms"] if prev is not None else None
        batch_max = batch.agg(F.max(F.col("ts") * 1000).alias("m")).first()["m"]
        new_max = max(v for v in (prev_max, batch_max) if v is not None) \
            if (prev_max is not None or batch_max is not None) else None
        final_wm = new_max - self.delay_ms - 1 if new_max is not None else None
        rows = _with_row_watermark(batch, prev_max, self.delay_ms)
        if self.kind == "counts":
            closed, still_open, merged = self._counts(spark, rows, batch_id, final_wm)
        else:
            closed, still_open, merged = self._top_n(spark, rows, batch_id, final_wm)
        try:
            B.write_batch(closed, self.output, batch_id)
            B.write_batch(still_open, f"{self.root}/open", batch_id)
        finally:
            merged.unpersist()
        B.write_batch(spark.createDataFrame([(new_max,)], MAX_SCHEMA), f"{self.root}/max", batch_id)

    def _merge(self, spark, fresh: DataFrame, schema, batch_id: int, keys: list[str], sums: list[str]):
        old = B.latest_before(spark, f"{self.root}/open", batch_id, schema)
        merged = fresh if old is None else old.unionByName(fresh)
        return merged.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums])

    def _counts(self, spark, rows: DataFrame, batch_id: int, final_wm):
        w = rows.withColumn("_ws", seconds_floor("ts", self.size_s))
        end_ms = (F.col("_ws") + self.size_s) * 1000
        fresh = (w.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < end_ms - 1))
                 .groupBy("id", "_ws").agg(F.count(F.lit(1)).alias("cnt"),
                                           F.sum("vc").cast("bigint").alias("sum_vc")))
        # Both outputs (closed windows, open state) come from these partials:
        # keep them for the batch instead of recomputing the scan twice.
        merged = self._merge(spark, fresh, COUNT_STATE, batch_id, ["id", "_ws"],
                             ["cnt", "sum_vc"]).persist()
        is_closed = F.lit(final_wm).cast("bigint") >= (F.col("_ws") + self.size_s) * 1000 - 1
        closed = merged.where(is_closed).select(
            "id", F.timestamp_seconds("_ws").alias("window_start"),
            F.timestamp_seconds(F.col("_ws") + self.size_s).alias("window_end"), "cnt", "sum_vc")
        return closed, merged.where(~is_closed | F.lit(final_wm).isNull()), merged

    def _top_n(self, spark, rows: DataFrame, batch_id: int, final_wm):
        counted = rows.where(F.col("vc").isNotNull())
        first = seconds_floor(F.col("ts") - self.size_s + self.slide_s, self.slide_s)
        fanned = counted.withColumn("_ws", F.explode(F.sequence(
            first, seconds_floor("ts", self.slide_s), F.lit(self.slide_s).cast("bigint"))))
        end_ms = (F.col("_ws") + self.size_s) * 1000
        fresh = (fanned.where(F.col("wm_ms").isNull() | (F.col("wm_ms") < end_ms - 1))
                 .groupBy("_ws", "vc").agg(F.count(F.lit(1)).alias("cnt")))
        merged = self._merge(spark, fresh, TOPN_STATE, batch_id, ["_ws", "vc"], ["cnt"]).persist()
        is_closed = F.lit(final_wm).cast("bigint") >= (F.col("_ws") + self.size_s) * 1000 - 1
        ranked = rank_counts(merged.where(is_closed), ["_ws"], "vc", self.n)
        closed = ranked.select(F.timestamp_seconds("_ws").alias("window_start"),
                               F.timestamp_seconds(F.col("_ws") + self.size_s).alias("window_end"),
                               "rank", "vc", "cnt")
        return closed, merged.where(~is_closed | F.lit(final_wm).isNull()), merged

    def read_output(self, spark: SparkSession) -> DataFrame:
        return B.read_all(spark, self.output, COUNTS_OUT if self.kind == "counts" else TOPN_OUT)


def run(spark: SparkSession, source: DataFrame, job: ClosedWindowJob,
        record_key: list[str], timeout_s: int | None = None, replay_horizon: str | None = None) -> None:
    """Run ``job`` over everything currently in ``source`` and stop.

    Redelivered records are dropped first: by a table of all record keys or,
    with ``replay_horizon``, by Spark's stateful de-duplication within that
    much arrival time.
    The checkpoint makes a later call resume where this one stopped.
    """
    if replay_horizon:
        source = source.withWatermark("arrival", replay_horizon).dropDuplicatesWithinWatermark(record_key)
        handler = job
    else:
        handler = B.each_once(job, f"{job.root}/seen", record_key)
    query = (source.writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{job.root}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception():
        raise query.exception()
