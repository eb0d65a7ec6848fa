"""Live window results that late rows still correct for a while.

Every row has its own watermark, from all rows before it, so results do not
depend on where the stream is cut into batches. A window gives a first result
when the watermark passes its end, another one at each correction after that,
and rows that come later still go to an output of their own. What a batch
writes stands in folders by its id: if it fails between two writes, running it
again replaces all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideline.functions.timecols import seconds_floor
from tideline.operators import lateness, scan
from tideline.sources import topics
from tideline.streaming import batches as B
from tideline.streaming.jobs import run_available
from tideline.streaming.ordered import distinct_readings

CLOCK = "latest_ms long"
OPEN = "id string, start long, n long, total long, fixes long, fixed long"
CHANGES = "id string, window_start timestamp, result long, cnt long, sum_vc long"


def _plus(a: Column, b: Column) -> Column:
    """The sum of two totals of which either may be null."""
    return F.coalesce(a + b, a, b)


class CorrectedWindows:
    """``foreachBatch`` handler for windows of ``size_s`` per sensor.

    ``order`` names the columns that order the rows of the stream, a timestamp
    first; ``keep`` those written for late rows. Rows are on time until the
    watermark (``delay_ms`` behind the greatest event time so far) reaches the
    window's end, and corrections for ``lateness_ms`` after that.
    """

    def __init__(self, root: str, order: list[str], keep: list[str], size_s: int = 10, delay_ms: int = 3000,
                 lateness_ms: int = 2000):
        self.root, self.order, self.keep = root.rstrip("/"), order, keep
        self.size_s, self.delay_ms, self.lateness_ms = size_s, delay_ms, lateness_ms
        self.written: list[int] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._process(batch, batch_id)
        finally:
            batch.unpersist()
        # Only the latest batch can be run again, and it reads the one before.
        for name in ("open", "clock"):
            B.forget(batch.sparkSession, f"{self.root}/{name}", self.written[:-1])
        self.written = [*self.written[-1:], batch_id]

    def _end(self, start: str = "start") -> Column:
        return (F.col(start) + self.size_s) * 1000 - 1

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = B.latest_before(spark, f"{self.root}/clock", batch_id, CLOCK)
        before = clock.first()[0] if clock is not None else None
        newest = batch.agg(F.max(F.col("ts") * 1000)).first()[0]
        after = max((t for t in (before, newest) if t is not None), default=None)
        passed = lambda latest: F.coalesce(self._end() <= F.lit(latest).cast("long") - self.delay_ms - 1, F.lit(False))

        order = [F.col(c) for c in self.order]
        rows = scan.running(batch, [], order, [scan.Agg("seen", "max", F.col("ts") * 1000, exclusive=True)])
        rows = (rows.withColumn("watermark", F.greatest("seen", F.lit(before).cast("long")) - self.delay_ms - 1)
                .withColumn("start", seconds_floor("ts", self.size_s)))
        rows = rows.withColumn("status", lateness.window_status(
            rows, self._end() + 1, self.lateness_ms, "watermark")).persist()
        late = F.col("status") == "late"
        on_time = F.col("status") == "on_time"
        fresh = rows.where(~late).groupBy("id", "start").agg(
            F.count_if(on_time).alias("n"), F.sum(F.when(on_time, F.col("vc"))).alias("total"),
            F.count_if(~on_time).alias("fixes"), F.sum(F.when(~on_time, F.col("vc"))).alias("fixed"))
        old = B.latest_before(spark, f"{self.root}/open", batch_id, OPEN)
        old = spark.createDataFrame([], OPEN) if old is None else old
        windows = old.unionByName(fresh).groupBy("id", "start").agg(
            *[F.sum(c).alias(c) for c in ("n", "total", "fixes", "fixed")]).persist()

        first = windows.where(passed(after) & ~passed(before) & (F.col("n") > 0)).select(
            "id", "start", F.lit(0).cast("long").alias("result"), F.col("n").alias("cnt"), F.col("total").alias("sum_vc"))
        so_far = Window.partitionBy("id", "start").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        fixes = rows.where(F.col("status") == "refire").select(
            "id", "start", F.count(F.lit(1)).over(so_far).alias("nth"), F.sum("vc").over(so_far).alias("more"))
        earlier = windows.select("id", "start", "n", "total").join(
            old.select("id", "start", "fixes", "fixed"), ["id", "start"], "left")
        nth = F.coalesce("fixes", F.lit(0)) + F.col("nth")
        again = fixes.join(earlier, ["id", "start"]).select(
            "id", "start", nth.alias("result"), (F.col("n") + nth).alias("cnt"),
            _plus(F.col("total"), _plus(F.col("fixed"), F.col("more"))).alias("sum_vc"))
        try:
            changes = first.unionByName(again).withColumn("window_start", F.timestamp_seconds("start"))
            self.write("changes", changes.select("id", "window_start", "result", "cnt", "sum_vc"), batch_id)
            self.write("late", rows.where(late).select(*self.keep), batch_id)
            over = self._end() + self.lateness_ms <= F.lit(after).cast("long") - self.delay_ms - 1
            self.write("open", windows.where(~F.coalesce(over, F.lit(False))), batch_id)
            self.write("clock", spark.range(1).select(F.lit(after).cast("long").alias("latest_ms")), batch_id)
        finally:
            windows.unpersist()
            rows.unpersist()

    def write(self, name: str, rows: DataFrame, batch_id: int) -> None:
        B.write_batch(rows, f"{self.root}/{name}", batch_id)

    def late(self, spark: SparkSession, schema: str) -> DataFrame:
        """Rows that came too late for their window, with the columns ``keep``."""
        return B.read_all(spark, f"{self.root}/late", schema)

    def table(self, spark: SparkSession) -> DataFrame:
        """The results as they stand: the last one of every closed window, and
        how many there were."""
        return (B.read_all(spark, f"{self.root}/changes", CHANGES).groupBy("id", "window_start")
                .agg(F.count(F.lit(1)).alias("results"), F.max("cnt").alias("cnt"),
                     F.max_by("sum_vc", "cnt").alias("sum_vc")))


READING = "rec_id long, id string, ts long, vc int, arrival timestamp"


def reading_windows(root: str) -> CorrectedWindows:
    return CorrectedWindows(root, ["arrival", "rec_id"], ["rec_id", "id", "ts", "vc", "arrival"])


def correct_windows(readings: DataFrame, root: str, replay_horizon: str | None = None) -> None:
    """Window results of all readings the source holds now; calling it again
    goes on from the checkpoint."""
    job = reading_windows(root)
    if replay_horizon:
        readings = distinct_readings(readings, replay_horizon)
    else:
        job = B.each_once(job, f"{root}/seen", ["rec_id"])
    run_available(readings.writeStream.foreachBatch(job)
                  .option("checkpointLocation", f"{root}/checkpoint"))


def corrected_table(spark: SparkSession, root: str) -> DataFrame:
    """The live table with the number of late readings of every window."""
    job = reading_windows(root)
    start = F.timestamp_seconds(seconds_floor("ts", job.size_s))
    late = (job.late(spark, READING).groupBy("id", start.alias("window_start"))
            .agg(F.count(F.lit(1)).alias("late_cnt")))
    none = F.lit(0).cast("long")
    return job.table(spark).join(late, ["id", "window_start"], "full").select(
        "id", "window_start", F.coalesce("results", none).alias("results"), F.coalesce("cnt", none).alias("cnt"),
        "sum_vc", F.coalesce("late_cnt", none).alias("late_cnt"))


FEED_ORDER = ["broker_time", "topic", "partition", "offset"]
LATE_RECORD = ("topic string, partition int, offset long, broker_time timestamp, id string, ts long, vc int")
REJECTED = "topic string, partition int, offset long, broker_time timestamp, reason string"
# Seconds of the years 1 to 9999, which timestamps can show.
FIRST_TS, LAST_TS = -62_135_596_800, 253_402_300_799


class FeedWindows(CorrectedWindows):
    """Windows over topic records; those that cannot be read are set aside
    with their position and the reason."""

    def __init__(self, root: str):
        super().__init__(root, FEED_ORDER, [*FEED_ORDER[1:], FEED_ORDER[0], "id", "ts", "vc"], lateness_ms=0)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        rejected = batch.where("reason IS NOT NULL").select("topic", "partition", "offset", "broker_time", "reason")
        self.write("rejected", rejected, batch_id)
        super()._process(batch.where("reason IS NULL"), batch_id)


def feed_windows(records: DataFrame, root: str, replay_horizon: str | None = None) -> None:
    """From topic records to closed windows per sensor, late records and
    rejected ones, all written by the same batch."""
    job = FeedWindows(root)
    if replay_horizon:
        records = topics.distinct_records(records, replay_horizon)
    else:
        job = B.each_once(job, f"{root}/seen", ["offset", "partition", "topic"])
    parsed = topics.parse_records(records)
    dated = F.when(~F.col("ts").between(FIRST_TS, LAST_TS), F.lit("time out of range"))
    parsed = parsed.withColumn("reason", F.coalesce("reason", dated))
    run_available(parsed.writeStream.foreachBatch(job)
                  .option("checkpointLocation", f"{root}/checkpoint"))
