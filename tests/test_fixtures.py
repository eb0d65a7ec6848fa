"""Small hand-made inputs with known answers, one operator at a time."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.functions.text import java_split, java_string_hash, utf16_length
from tideline.operators import (joins, lateness, partitioning, ranking, running,
                                scan, stateful, transforms, windows)
from tideline.sources import lines


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def readings(spark, data, cols="id string, ts long, vc int"):
    df = spark.createDataFrame(data, cols)
    return df.withColumn("seq", F.monotonically_increasing_id())


def test_java_split(spark):
    df = spark.createDataFrame([("a  b ",), ("",), ("  ",), ("x\ty",)], "l string")
    got = [r[0] for r in df.select(java_split(F.col("l"))).collect()]
    assert got == [["a", "", "b"], [""], [], ["x\ty"]]


def test_string_hash_and_utf16_length(spark):
    df = spark.createDataFrame([("s1",), ("s2",), ("s3",), ("",), ("Ab\U0001F600",)], "id string")
    out = df.select("id", java_string_hash("id").alias("h"), utf16_length("id").alias("n")).collect()

    def java_hash(s):
        units = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
        return h - (1 << 32) if h >= (1 << 31) else h

    for r in out:
        assert r["h"] == java_hash(r["id"])
        assert r["n"] == len(r["id"].encode("utf-16-be")) // 2
    assert [r["h"] for r in out[:3]] == [3614, 3615, 3616]


def test_running_reduce_and_sum(spark):
    df = readings(spark, [("s1", 1, 1), ("s1", 11, 11), ("s1", 21, 21), ("s2", 2, 2), ("s3", 3, 3)])
    out = running.running_sum(df, ["id"], [F.col("seq")], "vc", out="vc_sum")
    assert rows(out, "id", "ts", "vc_sum") == [("s1", 1, 1), ("s1", 11, 12), ("s1", 21, 33),
                                               ("s2", 2, 2), ("s3", 3, 3)]


def test_running_extremes(spark):
    df = readings(spark, [("s1", 1, 1), ("s1", 11, 11), ("s2", 2, 2), ("s3", 3, 3)])
    mm = running.running_min_max(df, ["id"], [F.col("seq")], "vc", {"first_ts": "ts"})
    assert ("s1", 11, 1, 1, 11) in rows(mm, "id", "ts", "first_ts", "min_vc", "max_vc")
    ties = readings(spark, [("s1", 1, 5), ("s1", 2, 5)])
    by = running.running_extreme_rows(ties, ["id"], ["seq"], "vc", ["ts"])
    assert rows(by, "ts", "max_ts", "min_ts") == [(1, 1, 1), (2, 1, 1)]


def test_running_top_k(spark):
    df = readings(spark, [("s1", i, v) for i, v in enumerate([5, 5, 1, 9])])
    out = ranking.running_top_k(df, ["id"], [F.col("seq")], "vc", k=3)
    assert [r["top"] for r in out.orderBy("seq").collect()] == [[5], [5, 5], [5, 5, 1], [9, 5, 5]]


def test_running_histogram(spark):
    df = readings(spark, [("s1", i, v) for i, v in enumerate([1, 2, 1])])
    out = running.running_value_counts(df, ["id"], [F.col("seq")], "vc", "n")
    assert [(r["vc"], r["n"]) for r in out.orderBy("seq").collect()] == [(1, 1), (2, 1), (1, 2)]


def test_changelog(spark):
    df = readings(spark, [("s1", 1, 1), ("s1", 2, 2), ("s2", 2, 2), ("s3", 3, 3), ("s3", 4, 4)])
    out = running.changelog(df, ["id"], [F.col("seq")], "vc")
    got = [(r["op"], r["id"], r["total"]) for r in out.orderBy("seq", "seq").collect()]
    assert sorted(got) == sorted([("+I", "s1", 1), ("-U", "s1", 1), ("+U", "s1", 3), ("+I", "s2", 2),
                                  ("+I", "s3", 3), ("-U", "s3", 3), ("+U", "s3", 7)])


def test_jump_alerts(spark):
    df = readings(spark, [("s1", i, v) for i, v in enumerate([11, 21, 32, 5])])
    out = stateful.jump_alerts(df, ["id"], ["seq"], "vc")
    assert sorted(r["vc"] for r in out.collect()) == [5, 11, 32]


@pytest.mark.parametrize("read_refresh", [True])
def test_last_value_ttl(spark, read_refresh):
    base = dt.datetime(2026, 3, 2)
    data = [("s1", base + dt.timedelta(seconds=a), v) for a, v in [(0, 20), (4, 1), (8, 1), (14, 1)]]
    df = spark.createDataFrame(data, "id string, arrival timestamp, vc int").withColumn(
        "seq", F.monotonically_increasing_id())
    out = stateful.last_value_ttl(df, ["id"], ["arrival", "seq"], "arrival", "vc", ttl_s=5)
    assert [r["stored"] for r in out.orderBy("arrival").collect()] == [None, 20, 20, None]


def test_count_windows(spark):
    df = readings(spark, [("s1", i, i) for i in range(1, 8)])
    n = running.running_count(df, ["id"], [F.col("seq")], "k")
    tumbling = windows.count_windows(n, ["id"], "k", 5, {"first_ts": "ts"}, "vc")
    assert [r["levels"] for r in tumbling.collect()] == [[1, 2, 3, 4, 5]]
    sliding = windows.sliding_count_windows(n, ["id"], "k", 5, 2, "ts", "vc")
    assert sorted(r["levels"] for r in sliding.collect()) == [[1, 2], [1, 2, 3, 4], [2, 3, 4, 5, 6]]


def test_sessions(spark):
    fixed = readings(spark, [("s1", t, 1) for t in (0, 5, 11)])
    s = windows.sessions(fixed, ["id"], "ts", F.lit(5), "seq")
    assert rows(s, "cnt") == [(1,), (2,)]
    dyn = readings(spark, [("s1", 0, 10), ("s1", 2, 1), ("s1", 8, 1), ("s1", 20, 0), ("s1", 30, 2)])
    d = windows.sessions(dyn, ["id"], "ts", F.col("vc"), "seq")
    got = sorted((r["session_start"].timestamp(), r["session_end"].timestamp(), r["cnt"]) for r in d.collect())
    assert got == [(0, 10, 3), (30, 32, 1)]


def test_tumbling_negative_time(spark):
    df = readings(spark, [("s1", -3, 1), ("s1", 10, 1)])
    out = windows.tumbling_counts(df, ["id"], "ts", "vc", 10)
    assert sorted(r["window_start"].replace(tzinfo=dt.timezone.utc).timestamp()
                  for r in out.collect()) in ([-10, 10], [-10.0, 10.0])


def test_window_top_n_small(spark):
    df = readings(spark, [("a", 1, 1), ("b", 2, 1), ("c", 6, 2)])
    out = ranking.window_top_n(df, "ts", "vc", 10, 5, 2)
    got = sorted((r["window_end"].replace(tzinfo=dt.timezone.utc).timestamp(), r["vc"], r["cnt"])
                 for r in out.collect())
    assert got == [(5, 1, 2), (10, 1, 2), (10, 2, 1), (15, 2, 1)]


def test_top_k_rows(spark):
    df = readings(spark, [("t", i, v) for i, v in enumerate([3, 6, 12, 5, 8, 9, 4])])
    out = ranking.top_k_rows(df, ["id"], "vc", 2)
    assert rows(out, "rank", "vc") == [(1, 12), (2, 9)]


def test_window_and_interval_joins(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("c", 4)], "id string, lt long")
    right = spark.createDataFrame([("a", 1), ("a", 11), ("b", 2), ("b", 12), ("c", 14), ("d", 15)],
                                  "id string, rt long")
    expected = [("a", 1, 1), ("a", 2, 1), ("b", 3, 2)]
    assert rows(joins.window_join(left, right, ["id"], "lt", "rt", 10), "id", "lt", "rt") == expected
    assert rows(joins.interval_join(left, right, ["id"], "lt", "rt", -2, 2), "id", "lt", "rt") == expected
    l2 = spark.createDataFrame([("a", 9), ("b", 1)], "id string, lt long")
    r2 = spark.createDataFrame([("a", 11), ("b", 9)], "id string, rt long")
    assert rows(joins.window_join(l2, r2, ["id"], "lt", "rt", 10), "id") == [("b",)]
    assert rows(joins.interval_join(l2, r2, ["id"], "lt", "rt", -2, 2), "id") == [("a",)]


def test_asof_threshold(spark):
    r = spark.createDataFrame([(1, 1, 5), (3, 3, 10), (4, 4, 11)], "rec_id long, t long, vc int")
    th = spark.createDataFrame([(1, 2, 10)], "update_id long, t long, threshold int")
    j = joins.asof_latest(r, th, [], F.col("t"), F.col("t"), F.col("rec_id"), F.col("update_id"),
                          {"threshold": F.col("threshold")})
    alerts = j.withColumn("threshold", F.coalesce("threshold", F.lit(0))).where("vc > threshold")
    assert rows(alerts, "vc", "threshold") == [(5, 0), (11, 10)]


def test_allowed_lateness_fixture(spark):
    ts = [1, 2, 10, 12, 13, 6, 14, 3, 15, 4, 11]
    df = spark.createDataFrame([(i, "k", t, 1) for i, t in enumerate(ts)],
                               "seq long, id string, ts long, vc int")
    w = lateness.with_watermark_before(df, [F.col("seq")], F.col("ts") * 1000, 3000)
    w = w.withColumn("_ws", F.col("ts") - F.pmod("ts", F.lit(10)))
    c = w.withColumn("status", lateness.window_status(w, (F.col("_ws") + 10) * 1000, 2000))
    assert rows(c.where("status = 'late'"), "ts") == [(4,)]
    f = lateness.firings(c, ["id", "_ws"], [F.col("seq")], "vc")
    first = sorted((r["firing"], r["cnt"]) for r in f.where("_ws = 0").collect())
    assert first == [(0, 2), (1, 3), (2, 4)]
    assert max(r["cnt"] for r in f.where("_ws = 10").collect()) == 6


def test_event_time_timers(spark):
    # The timer of ts=1 is due at 6 s; the watermark is max(ts) s - 3001 ms.
    one = spark.createDataFrame([("k", 1), ("k", 8), ("k", 9)], "id string, ts long")
    assert stateful.event_time_timers(one, ["id"], "ts").count() == 0
    two = spark.createDataFrame([("k", 1), ("k", 8), ("k", 10)], "id string, ts long")
    assert stateful.event_time_timers(two, ["id"], "ts").count() == 1


def test_line_parsing(spark):
    # made-up logger lines, including malformed ones
    df = spark.createDataFrame([(1, "s1,1,1,x"), (2, "s1,1"), (3, "s1,a,1"), (4, "s1,+5,-7,,"),
                                (5, "s1, 5,1"), (6, "s1,5,1\r"), (7, "s1,5,99999999999")],
                               "line_id long, line string")
    parsed = lines.parse_lines(df)
    assert rows(parsed.where("reason IS NULL"), "line_id", "ts", "vc") == [(1, 1, 1), (4, 5, -7)]


def test_split_route_union(spark):
    df = spark.createDataFrame([(2,), (3,), (-3,)], "vc int")
    outs = transforms.split_by_predicates(df, {"even": F.col("vc") % 2 == 0, "odd": F.col("vc") % 2 == 1})
    assert rows(outs["even"], "vc") == [(2,)] and rows(outs["odd"], "vc") == [(3,)]
    a = spark.createDataFrame([(1,), (2,), (3,)], "n int")
    assert transforms.union_all([a, a, a]).count() == 9
    with pytest.raises(ValueError):
        transforms.union_all([a, spark.createDataFrame([("x",)], "n string")])


def test_partitioning_laws(spark):
    df = spark.range(1000).withColumn("k", (F.col("id") % 7).cast("int"))
    rr = partitioning.round_robin(df.repartition(3), 8)
    sizes = [r["count"] for r in rr.groupBy("part").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    custom = partitioning.custom(df.withColumn("k", F.col("k") - 3), "k", 2)
    assert custom.where(F.col("part") != F.pmod("k", F.lit(2))).count() == 0
    keyed = partitioning.by_key(df, ["k"])
    assert keyed.groupBy("k").agg(F.count_distinct("part").alias("n")).where("n > 1").count() == 0


def test_scan_many_chunks_matches_single(spark):
    data = [("s1" if i % 3 else "s2", i, (i * 37) % 11 - 3) for i in range(200)]
    df = readings(spark, data)
    chunk = F.floor(F.col("ts") / 7).cast("bigint")
    aggs = [scan.Agg("s", "sum", F.col("vc").cast("bigint")), scan.Agg("m", "max", F.col("vc")),
            scan.Agg("p", "min", F.col("vc"), exclusive=True), scan.Agg("f", "first", F.col("ts"))]
    a = scan.running(df, ["id"], [F.col("ts")], aggs, chunk)
    b = scan.running(df, ["id"], [F.col("ts")], aggs)
    assert rows(a, "ts", "s", "m", "p", "f") == rows(b, "ts", "s", "m", "p", "f")


def test_interval_join_with_late(spark):
    base = dt.datetime(2026, 3, 2)
    # merged arrival order: L(a,10), L(a,1), R(a,10), R(a,2)
    left = spark.createDataFrame([(1, "a", 10, base), (2, "a", 1, base + dt.timedelta(seconds=1))],
                                 "lid long, id string, ts long, clock timestamp")
    right = spark.createDataFrame([(1, "a", 10, base + dt.timedelta(seconds=2)),
                                   (2, "a", 2, base + dt.timedelta(seconds=3))],
                                  "rid long, id string, ts long, clock timestamp")
    pairs, late_l, late_r = lateness.interval_join_with_late(
        left, right, ["id"], "lid", "rid", "ts", "clock", -2, 2)
    assert rows(pairs, "lid", "rid") == [(1, 1)]
    assert late_l.count() == 0
    assert rows(late_r, "rid") == [(2,)]
