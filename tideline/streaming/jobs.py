"""Checkpointed stream jobs: word count, relay, ingest, alerts, sessions.

Every job takes a streaming DataFrame (from a topic, or a file feed with
the same columns) and a ``root`` folder under the shared checkpoint folder
holding its checkpoint and outputs. ``run_available`` processes what the
source holds now and stops; calling it again with the same root resumes
from the checkpoint without losing or repeating input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideline.functions.text import java_split
from tideline.operators import joins
from tideline.sinks.topics import write_records
from tideline.sources import topics
from tideline.streaming import batches as B


def run_available(writer, timeout_s: int | None = None) -> None:
    """Start a configured ``writeStream`` with an available-now trigger and
    wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not finish in time")
    if query.exception():
        raise query.exception()


# Running word count -------------------------------------------------------

WORD_COUNTS = T.StructType([T.StructField("word", T.StringType()),
                            T.StructField("count", T.LongType())])


def word_count(lines: DataFrame, root: str, line: str = "line") -> None:
    """Count words over a text stream; each batch's updated counts are kept
    by batch id, and the counts themselves live in the checkpointed state."""
    words = lines.select(F.explode(java_split(F.col(line))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        B.write_batch(batch, f"{root}/updates", batch_id)

    run_available(counts.writeStream.outputMode("update").foreachBatch(deliver)
                  .option("checkpointLocation", f"{root}/checkpoint"))


def word_count_result(spark: SparkSession, root: str) -> DataFrame:
    """Final counts: the newest update of each word (counts only grow)."""
    return (B.read_all(spark, f"{root}/updates", WORD_COUNTS)
            .groupBy("word").agg(F.max("count").alias("count")))


# Exactly-once relay -------------------------------------------------------

def relay(records: DataFrame, root: str, topic: str, replay_horizon: str | None = None) -> None:
    """Copy one topic's records to files exactly once.

    Redelivered copies are dropped by record id in checkpointed state, and
    the file sink commits each batch's files in its log together with the
    source offsets, so a restart neither loses nor repeats a record.
    """
    picked = records.where(F.col("topic") == topic)
    distinct = topics.distinct_records(picked, replay_horizon)
    out = distinct.select("partition", "offset", "value")
    run_available(out.writeStream.format("parquet").option("path", f"{root}/output")
                  .option("checkpointLocation", f"{root}/checkpoint"))


def relay_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("partition int, offset bigint, value binary").parquet(f"{root}/output")


# Topic ingest -------------------------------------------------------------

INGESTED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()), T.StructField("vc", T.IntegerType()),
    T.StructField("broker_time", T.TimestampType())])
QUARANTINED = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("broker_time", T.TimestampType()),
    T.StructField("reason", T.StringType())])


def ingest_topics(records: DataFrame, root: str, replay_horizon: str | None = None) -> None:
    """Decode, parse and de-duplicate topic records; accepted readings and
    quarantined positions are written per batch id."""
    parsed = topics.parse_records(topics.distinct_records(records, replay_horizon))

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            ok = batch.where(F.col("reason").isNull()).select(*[f.name for f in INGESTED])
            bad = batch.where(F.col("reason").isNotNull()).select(*[f.name for f in QUARANTINED])
            B.write_batch(ok, f"{root}/accepted", batch_id)
            B.write_batch(bad, f"{root}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_available(parsed.writeStream.foreachBatch(deliver)
                  .option("checkpointLocation", f"{root}/checkpoint"))


def ingest_result(spark: SparkSession, root: str) -> DataFrame:
    return B.read_all(spark, f"{root}/accepted", INGESTED)


# Threshold alerts -----------------------------------------------------------

ALERTS = T.StructType([
    T.StructField("key", T.BinaryType()), T.StructField("rec_id", T.LongType()),
    T.StructField("id", T.StringType()), T.StructField("vc", T.IntegerType()),
    T.StructField("threshold", T.IntegerType())])
RULES = "update_id bigint, arrival timestamp, threshold int"
HELD = "rec_id bigint, id string, vc int, arrival timestamp"


def _alerts(rows: DataFrame, rules: DataFrame) -> DataFrame:
    j = joins.asof_latest(rows, rules, [], F.unix_micros("arrival"), F.unix_micros("arrival"),
                          F.col("rec_id"), F.col("update_id"), {"threshold": F.col("threshold")})
    return (j.withColumn("threshold", F.coalesce("threshold", F.lit(0)))
            .where(F.col("vc") > F.col("threshold"))
            .select(F.encode("id", "UTF-8").alias("key"), "rec_id", "id", "vc", "threshold"))


def _rules(spark: SparkSession, root: str) -> DataFrame:
    return B.read_all(spark, f"{root}/rules", RULES).dropDuplicates(["update_id"])


def _publish(spark: SparkSession, root: str, batch_id: int, brokers: str | None, topic: str) -> None:
    """Send a batch's alerts to the topic. They carry the record id, by which
    consumers can drop what a restart sends again."""
    if brokers:
        alerts = B.read_all(spark, f"{root}/alerts", ALERTS, only=batch_id)
        value = F.encode(F.to_json(F.struct("rec_id", "id", "vc", "threshold")), "UTF-8")
        write_records(alerts.select("key", value.alias("value"), F.lit(topic).alias("topic")), brokers)


def threshold_alerts(readings: DataFrame, rules: DataFrame, root: str, replay_horizon: str | None = None,
                     brokers: str | None = None, topic: str = "alerts") -> None:
    """Alert on readings above the threshold in force at their arrival.

    Control updates and readings are one stream with one checkpoint. The
    threshold of a reading is that of the latest update at or before its
    arrival, 0 before any. Updates come in order of arrival, so a reading is
    held until one with a later arrival is there; ``close_alerts`` delivers
    what is held when no more updates come. Updates, held readings and alerts
    are kept by batch id, so a restarted batch rewrites the same alerts and no
    alert repeats there. With ``brokers`` each batch's alerts also go to
    ``topic``, with the sensor id as key.
    """
    if replay_horizon:
        distinct = readings.withWatermark("arrival", replay_horizon).dropDuplicatesWithinWatermark(["rec_id"])
    else:
        distinct = readings.dropDuplicates(["rec_id"])
    spark = readings.sparkSession
    both = distinct.select("rec_id", "id", "vc", "arrival").unionByName(
        rules.select("update_id", "arrival", "threshold"), allowMissingColumns=True)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            B.write_batch(batch.where("update_id IS NOT NULL").select("update_id", "arrival", "threshold"),
                          f"{root}/rules", batch_id)
            rows = batch.where("update_id IS NULL").select("rec_id", "id", "vc", "arrival")
            held = B.latest_before(spark, f"{root}/held", batch_id, HELD)
            rows = rows if held is None else rows.unionByName(held)
            known = _rules(spark, root)
            passed = F.coalesce(F.col("arrival") < F.lit(known.agg(F.max("arrival")).first()[0]), F.lit(False))
            B.write_batch(_alerts(rows.where(passed), known), f"{root}/alerts", batch_id)
            B.write_batch(rows.where(~passed), f"{root}/held", batch_id)
            _publish(spark, root, batch_id, brokers, topic)
        finally:
            batch.unpersist()

    run_available(both.writeStream.foreachBatch(deliver)
                  .option("checkpointLocation", f"{root}/checkpoint"))


def close_alerts(spark: SparkSession, root: str, brokers: str | None = None, topic: str = "alerts") -> None:
    """Deliver the alerts of held readings once the updates have ended.

    They take the place of the next batch: if the job is resumed after all,
    that batch decides on the held readings anew and replaces them.
    """
    done = B.committed_batches(spark, f"{root}/held")
    if done:
        held = B.latest_before(spark, f"{root}/held", done[-1] + 1, HELD)
        B.write_batch(_alerts(held, _rules(spark, root)), f"{root}/alerts", done[-1] + 1)
        _publish(spark, root, done[-1] + 1, brokers, topic)


def alerts_result(spark: SparkSession, root: str) -> DataFrame:
    return B.read_all(spark, f"{root}/alerts", ALERTS)


# Event-time sessions --------------------------------------------------------

SESSIONS = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("session_end", T.TimestampType()), T.StructField("cnt", T.LongType())])


def session_counts(readings: DataFrame, root: str, gap: str = "5 seconds",
                   delay: str = "3 seconds") -> None:
    """Per-sensor session counts with Spark's event-time watermark.

    Rows behind the watermark are dropped, copies of a record are dropped
    while the watermark still covers them, and a session is appended once
    the watermark passes its end.
    """
    timed = readings.withColumn("event_time", F.timestamp_seconds("ts"))
    marked = timed.withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["rec_id"])
    sessions = (marked.groupBy("id", F.session_window("event_time", gap).alias("s"))
                .agg(F.count(F.lit(1)).alias("cnt"))
                .select("id", F.col("s.start").alias("session_start"),
                        F.col("s.end").alias("session_end"), "cnt"))
    run_available(sessions.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{root}/output").option("checkpointLocation", f"{root}/checkpoint"))


def session_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SESSIONS).parquet(f"{root}/output")


# Updating totals into a keyed table ---------------------------------------

TOTALS = T.StructType([T.StructField("id", T.StringType()), T.StructField("total", T.LongType())])


def totals_to_table(readings: DataFrame, root: str) -> None:
    """Per-sensor level totals as a changelog applied to a keyed table.

    The running totals live in the aggregation state; each micro-batch's
    changed rows are merged into the table under ``root/table`` as a new
    version (a re-run batch writes the same version again), so the table's
    final state is the totals over all input.
    """
    from tideline.sinks import tables as table_sink

    distinct = readings.dropDuplicates(["rec_id"])
    totals = distinct.groupBy("id").agg(F.sum("vc").cast("bigint").alias("total"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = batch.withColumn("_batch", F.lit(batch_id).cast("bigint"))
        table_sink.upsert_latest(changes, f"{root}/table", ["id"], ["_batch"], batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(apply)
                  .option("checkpointLocation", f"{root}/checkpoint"))


def totals_result(spark: SparkSession, root: str) -> DataFrame:
    from tideline.sinks import tables as table_sink

    schema = T.StructType(list(TOTALS.fields) + [T.StructField("_batch", T.LongType())])
    latest = table_sink.read_latest(spark, f"{root}/table", schema)
    if latest is None:
        return spark.createDataFrame([], TOTALS)
    return latest.select("id", "total")


# Top-N per window with Spark's own watermark ---------------------------------

NATIVE_TOP_N = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("rank", T.IntegerType()), T.StructField("vc", T.IntegerType()),
    T.StructField("cnt", T.LongType())])


def native_window_top_n(readings: DataFrame, root: str, n: int = 2, size: str = "10 seconds",
                        slide: str = "5 seconds", delay: str = "3 seconds") -> None:
    """Most frequent levels per sliding window as two chained stream
    aggregations in append mode: counts per (window, level), then the top
    ``n`` per window, each emitted once the watermark closes the window.

    This uses Spark's watermark, which moves between micro-batches: within a
    batch every row counts, and a row arriving after its window closed is
    dropped. It keeps only counts per open window as state; the exact
    per-row rule is ``streaming.windows.ClosedWindowJob``.
    """
    timed = (readings.withColumn("event_time", F.timestamp_seconds("ts"))
             .withWatermark("event_time", delay)
             .dropDuplicatesWithinWatermark(["rec_id"]))
    counts = (timed.where(F.col("vc").isNotNull())
              .groupBy(F.window("event_time", size, slide).alias("w"), "vc")
              .agg(F.count(F.lit(1)).alias("cnt")))
    ranked = counts.groupBy("w").agg(F.slice(F.sort_array(F.collect_list(
        F.struct((-F.col("cnt")).alias("neg"), F.col("vc").alias("vc")))), 1, n).alias("top"))
    rows = ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.posexplode("top").alias("pos", "e")).select(
        "window_start", "window_end", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("e.vc").alias("vc"), (-F.col("e.neg")).alias("cnt"))
    run_available(rows.writeStream.outputMode("append").format("parquet")
                  .option("path", f"{root}/output").option("checkpointLocation", f"{root}/checkpoint"))


def native_top_n_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(NATIVE_TOP_N).parquet(f"{root}/output")
