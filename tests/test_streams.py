"""Stream jobs resume from their checkpoints without loss or repeats, and
give the same result as the table form however the input is cut."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tideline import tables
from tideline.plans import lateness as lateness_plans
from tideline.plans.common import readings_once
from tideline.session import work_path
from tideline.sinks import tables as table_sink
from tideline.streaming import jobs, windows


def write_slices(df, position, folder, bounds, which):
    edges = [None] + bounds + [None]
    for i in which:
        part = df
        if edges[i] is not None:
            part = part.where(position >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.where(position < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/slice-{i:03d}")
        time.sleep(0.05)


def cut_points(df, position, k):
    b = df.agg(F.min(position).alias("lo"), F.max(position).alias("hi")).first()
    step = (b["hi"] - b["lo"]) / k
    return [b["lo"] + step * i for i in range(1, k)]


def multiset(df):
    return sorted(tuple(r) for r in df.collect())


def test_relay_is_exactly_once_across_restart(spark, small_dir):
    root = work_path(spark, "test-relay")
    feed = tables.load(spark, small_dir, "feed")
    # the second run redelivers every record of the first run again
    cuts = cut_points(feed, F.col("timestamp"), 2)
    write_slices(feed, F.col("timestamp"), f"{root}/source", cuts, [0])

    def run():
        stream = spark.readStream.schema(tables.FEED).parquet(f"{root}/source/*/*.parquet")
        jobs.relay(stream, root, "sensor-levels")

    run()
    write_slices(feed, F.col("timestamp"), f"{root}/source", cuts, [1])
    feed.where(F.col("timestamp") < F.lit(cuts[0])).coalesce(1).write.parquet(f"{root}/source/again")
    run()
    got = jobs.relay_result(spark, root)
    want = feed.where("topic = 'sensor-levels'").select("partition", "offset", "value").distinct()
    assert got.count() == want.count()
    assert multiset(got) == multiset(want)


@pytest.mark.parametrize("kind", ["counts", "top_n"])
def test_closed_windows_stream_equals_table(spark, small_dir, kind):
    root = work_path(spark, f"test-windows-{kind}")
    raw = tables.load(spark, small_dir, "readings")
    cuts = cut_points(raw, F.col("arrival"), 3)
    job = windows.ClosedWindowJob(root, kind)

    def run():
        stream = spark.readStream.schema(tables.READINGS).option("maxFilesPerTrigger", 1) \
            .parquet(f"{root}/source/*/*.parquet")
        windows.run(spark, stream, job, ["rec_id"])

    write_slices(raw, F.col("arrival"), f"{root}/source", cuts, [0])
    run()
    write_slices(raw, F.col("arrival"), f"{root}/source", cuts, [1, 2])
    run()
    with_wm = lateness_plans.readings_with_watermark(spark, small_dir)
    final_wm = readings_once(spark, small_dir, ["rec_id", "ts"]).agg(F.max("ts")).first()[0] * 1000 - 3001
    if kind == "counts":
        table = lateness_plans.closed_window_counts(with_wm, final_wm)
    else:
        table = lateness_plans.closed_window_top_n(with_wm, final_wm)
    assert multiset(job.read_output(spark)) == multiset(table)


def test_word_count_resumes(spark, small_dir):
    root = work_path(spark, "test-words")
    lines = tables.load(spark, small_dir, "text_lines").select("line_id", "line")
    cuts = cut_points(lines, F.col("line_id"), 2)

    def run():
        stream = spark.readStream.schema("line_id bigint, line string").parquet(f"{root}/source/*/*.parquet")
        jobs.word_count(stream, root)

    write_slices(lines, F.col("line_id"), f"{root}/source", cuts, [0])
    run()
    write_slices(lines, F.col("line_id"), f"{root}/source", cuts, [1])
    run()
    from tideline.plans.basic import word_count
    assert multiset(jobs.word_count_result(spark, root)) == multiset(word_count(spark, small_dir))


def test_upsert_is_idempotent(spark, small_dir):
    root = work_path(spark, "test-upsert")
    r = readings_once(spark, small_dir, ["id", "rec_id", "ts", "vc", "arrival"])
    cuts = cut_points(r, F.col("arrival"), 2)
    first = r.where(F.col("arrival") < F.lit(cuts[0]))
    second = r.where(F.col("arrival") >= F.lit(cuts[0]))
    table_sink.upsert_latest(first, root, ["id"], ["arrival", "rec_id"], 0)
    table_sink.upsert_latest(second, root, ["id"], ["arrival", "rec_id"], 1)
    once = multiset(table_sink.read_latest(spark, root, r.schema))
    table_sink.upsert_latest(second, root, ["id"], ["arrival", "rec_id"], 1)
    assert multiset(table_sink.read_latest(spark, root, r.schema)) == once
    assert len(once) == r.select("id").distinct().count()


def test_generated_table_laws(spark, small_dir):
    from tideline.sources.generators import generated_readings
    n = 20000
    a = generated_readings(spark, n, seed=1)
    assert multiset(a) == multiset(generated_readings(spark, n, seed=1))
    assert multiset(a) != multiset(generated_readings(spark, n, seed=2))
    shares = {r["id"]: r["count"] / n for r in a.groupBy("id").count().collect()}
    assert sorted(shares) == list(range(1, 11))
    assert all(0.08 <= s <= 0.12 for s in shares.values())
    assert a.select("vc").distinct().count() == 100
    assert a.agg(F.min("ts"), F.max("ts"), F.count_distinct("ts")).first() == (1, n, n)
    assert os.path.basename(small_dir)


def test_running_aggregates_stream_equals_table(spark, small_dir):
    from tideline.operators import scan
    from tideline.plans.running import running_min_max, running_sum
    from tideline.streaming import running as stream_running

    root = work_path(spark, "test-running")
    raw = tables.load(spark, small_dir, "readings")
    cuts = cut_points(raw, F.col("arrival"), 3)
    job = stream_running.RunningJob(root, ["id"], ["arrival", "rec_id"], [
        scan.Agg("sum_vc", "sum", F.col("vc").cast("bigint")),
        scan.Agg("min_vc", "min", F.col("vc")), scan.Agg("max_vc", "max", F.col("vc"))],
        ["rec_id", "id"])

    def run():
        stream = spark.readStream.schema(tables.READINGS).option("maxFilesPerTrigger", 1) \
            .parquet(f"{root}/source/*/*.parquet")
        stream_running.run(stream, job, ["rec_id"])

    write_slices(raw, F.col("arrival"), f"{root}/source", cuts, [0])
    run()
    write_slices(raw, F.col("arrival"), f"{root}/source", cuts, [1, 2])
    run()
    schema = "rec_id bigint, id string, sum_vc bigint, min_vc int, max_vc int"
    got = job.read_output(spark, spark.createDataFrame([], schema).schema)
    sums = running_sum(spark, small_dir)
    mm = running_min_max(spark, small_dir).select("rec_id", "min_vc", "max_vc")
    want = sums.join(mm, "rec_id").select("rec_id", "id", "sum_vc", "min_vc", "max_vc")
    assert multiset(got) == multiset(want)


def test_native_top_n_matches_table_for_emitted_windows(spark, small_dir):
    from tideline.plans.windows import window_top_n

    root = work_path(spark, "test-native-topn")
    raw = tables.load(spark, small_dir, "readings")
    raw.coalesce(1).write.parquet(f"{root}/source/slice-000")
    stream = spark.readStream.schema(tables.READINGS).parquet(f"{root}/source/*/*.parquet")
    jobs.native_window_top_n(stream, root)
    got = jobs.native_top_n_result(spark, root)
    assert got.count() > 0
    emitted = got.select("window_start").distinct()
    want = window_top_n(spark, small_dir).join(emitted, "window_start")
    assert multiset(got) == multiset(want.select(*got.columns))


def test_sequence_stream_rate_changes_only_timing(spark):
    from tideline.sources.generators import sequence, sequence_stream

    stream = sequence_stream(spark, 40, rows_per_second=20)
    query = (stream.writeStream.format("memory").queryName("sequence_for_test")
             .trigger(processingTime="1 second").start())
    time.sleep(8)
    query.stop()
    got = multiset(spark.sql("SELECT idx, value FROM sequence_for_test"))
    assert got == multiset(sequence(spark, 40))


def test_connection_options_come_from_the_caller():
    from tideline.sinks import jdbc
    from tideline.sources import topics

    opts = topics.kafka_options("broker-1:9092", ["sensor-levels", "sensor-levels-backfill"])
    assert opts["subscribe"] == "sensor-levels,sensor-levels-backfill"
    assert opts["startingOffsets"] == "earliest"
    assert opts["kafka.isolation.level"] == "read_committed"
    # made-up connection details for the test
    j = jdbc.jdbc_options("jdbc:example://db/test", "ws", user="u", password="p")
    assert j["batchsize"] == "100" and j["dbtable"] == "ws" and j["user"] == "u"


def test_alerts_wait_for_rules_that_come_after_the_readings(spark):
    root = work_path(spark, "test-alerts")
    at = "timestamp_seconds({})".format

    def run(name, readings, rules):
        for kind, rows, names in (("readings", readings, "rec_id long, id string, vc int, s long"),
                                  ("rules", rules, "update_id long, threshold int, s long")):
            (spark.createDataFrame(rows, names).withColumn("arrival", F.expr(at("s"))).drop("s")
             .coalesce(1).write.parquet(f"{root}/{kind}-source/{name}"))
        jobs.threshold_alerts(
            spark.readStream.schema(jobs.HELD).parquet(f"{root}/readings-source/*/*.parquet"),
            spark.readStream.schema(jobs.RULES).parquet(f"{root}/rules-source/*/*.parquet"), root)
        return {(r.rec_id, r.threshold) for r in jobs.alerts_result(spark, root).collect()}

    readings = [(1, "a", 5, 10), (2, "a", 5, 20), (3, "b", 50, 30), (4, "b", 50, 40)]
    assert run("a", readings, []) == set()
    assert run("b", readings[:1], [(1, 9, 15), (2, 20, 25)]) == {(1, 0)}
    jobs.close_alerts(spark, root)
    assert {r.rec_id for r in jobs.alerts_result(spark, root).collect()} == {1, 3, 4}
    assert run("c", [], [(3, 60, 35), (4, 0, 50)]) == {(1, 0), (3, 20)}
    jobs.close_alerts(spark, root)
    assert jobs.alerts_result(spark, root).count() == 2
