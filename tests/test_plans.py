"""Plan shape: built-in operators stay in the JVM, filters reach the scan,
scans shuffle the raw rows once, and a hot key is spread over chunks."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tideline.operators import scan
from tideline.plans import basic, joins, lateness, running, state, windows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

BUILT_IN = [windows.window_top_n, windows.sliding_window, windows.session_window,
            windows.running_top_k, running.running_sum, running.changelog,
            running.running_word_count, basic.word_count, basic.table_udf, basic.lateral_join,
            basic.scalar_udf, joins.interval_join, joins.calibrated_levels,
            lateness.lateness_audit, lateness.allowed_lateness, state.last_value_ttl,
            state.daily_sensor_summary]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", BUILT_IN, ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_filter_reaches_scan(spark, small_dir):
    text = plan_text(basic.filter(spark, small_dir))
    assert "PushedFilters: [IsNotNull(id), EqualTo(id,s1)]" in text


def test_projection_prunes_columns(spark, small_dir):
    text = plan_text(windows.window_top_n(spark, small_dir))
    assert "ReadSchema: struct<rec_id:bigint,ts:bigint,vc:int>" in text


@pytest.mark.parametrize("fn", [windows.window_top_n, windows.window_all], ids=lambda f: f.__name__)
def test_windows_over_all_sensors_shuffle_partial_counts(spark, small_dir, fn):
    """Only the removal of copies moves readings, by record; no window's rows
    have to meet in one task."""
    plan = plan_text(fn(spark, small_dir)).splitlines()
    shuffles = [i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line]
    assert "rec_id" in plan[shuffles[-1]]
    for i in shuffles[:-1]:
        assert "rec_id" not in plan[i]
    assert any("partial_" in line for line in plan[shuffles[0]:shuffles[-1]])


def test_scan_shuffles_raw_rows_once(spark, small_dir):
    df = running.running_sum(spark, small_dir)
    df.collect()
    final = plan_text(df).split("== Initial Plan ==")[0]
    shuffles = [line for line in final.splitlines()
                if "REPARTITION_BY_COL" in line and "ReusedExchange" not in line]
    assert len(shuffles) == 1
    assert "ReusedExchange" in final


def chunk_sizes(df, order):
    chunked = df.withColumn(scan.CHUNK, scan.chunks(df, [F.col(c) for c in order], target_rows=250, min_chunks=4))
    assert "Nested" not in plan_text(chunked)
    last = None
    for r in chunked.orderBy(*order).select(scan.CHUNK).collect():
        assert last is None or r[0] >= last
        last = r[0]
    return [r["count"] for r in chunked.groupBy(scan.CHUNK).count().collect()]


BASE = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("clock", [
    lambda i: BASE + dt.timedelta(seconds=i),
    lambda i: dt.datetime(1970, 1, 1) if i == 7 else dt.datetime(9000, 1, 1) if i == 8 else BASE + dt.timedelta(seconds=i),
    lambda i: BASE if i % 10 else BASE + dt.timedelta(days=i),
    lambda i: None if i % 2 else BASE,
], ids=["even", "stray clocks", "burst", "nulls"])
def test_chunks_hold_equal_numbers_of_rows(spark, clock):
    rows = [(clock(i), i, f"n{i:05d}") for i in range(3000)]
    df = spark.createDataFrame(rows, "arrival timestamp, rec_id long, name string")
    for order in (["arrival", "rec_id"], ["arrival", "name"], ["name"]):
        sizes = chunk_sizes(df, order)
        assert len(sizes) >= 10
        assert max(sizes) <= 500


@pytest.mark.parametrize("n", [0, 1, 15, 64, 700])
def test_bounds_are_counted_whatever_their_number(spark, n):
    bounds = [[i // 3, i % 3] for i in range(n)]
    df = spark.range(0, 750).select(F.floor(F.col("id") / 3).alias("a"), (F.col("id") % 3).alias("b"), "id")
    passed = scan._bounds_passed([(F.col("a"), "long"), (F.col("b"), "long")], bounds)
    assert df.where(passed != F.least(F.col("id") + 1, F.lit(n))).count() == 0


def test_chunks_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, 2)], "a long, b long")
    assert chunk_sizes(df, ["a", "b"]) == [1]
    assert chunk_sizes(df.where("false"), ["a"]) == []


def test_hot_key_spreads_over_chunks(spark):
    rows = [("hot" if i % 3 == 0 else f"s{i % 50}", BASE + dt.timedelta(seconds=i), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "id string, arrival timestamp, rec_id long")
    prepared = scan.prepare(df, ["id"], scan.chunks(df, [F.col("arrival")], target_rows=250))
    hot = [g["count"] for g in prepared.groupBy("id", scan.CHUNK).count().collect() if g["id"] == "hot"]
    assert len(hot) >= 8
    assert max(hot) <= 1000 / len(hot) * 2


@pytest.mark.parametrize("fn", [state.event_time_timers, state.processing_time_timers],
                         ids=lambda f: f.__name__)
def test_timers_use_a_scalar_subquery_not_a_join(spark, small_dir, fn):
    text = plan_text(fn(spark, small_dir))
    assert "Subquery" in text
    assert not any(node in text for node in ("BroadcastNestedLoopJoin", "CartesianProduct"))


MANY_ROWS = [
    windows.session_window,
    windows.dynamic_session_window,
    state.last_value_ttl,
    lateness.event_time,
    windows.sliding_window,
    running.running_histogram,
    running.changelog,
    windows.count_window,
    running.running_avg,
    running.running_sum,
    windows.running_top_k,
    windows.sliding_count_window,
    running.running_min_max_by,
    windows.tumbling_window,
    state.jump_alerts,
    running.running_min_max,
    running.running_reduce,
]
REGROUPED = [windows.session_window, windows.dynamic_session_window, windows.sliding_window, windows.count_window,
             windows.sliding_count_window]


@pytest.mark.parametrize("fn", MANY_ROWS, ids=lambda f: f.__name__)
def test_partitions_grow_in_number_not_in_size(spark, small_dir, monkeypatch, fn):
    monkeypatch.setattr(scan, "TASK_ROWS", 100)
    shuffles = [line for line in plan_text(fn(spark, small_dir)).splitlines() if "REPARTITION_BY" in line]
    assert shuffles
    assert all("REPARTITION_BY_NUM" in line for line in shuffles)


@pytest.mark.parametrize("fn", REGROUPED, ids=lambda f: f.__name__)
def test_more_partitions_give_the_same_windows(spark, small_dir, monkeypatch, fn):
    want = sorted(map(str, fn(spark, small_dir).collect()))
    monkeypatch.setattr(scan, "TASK_ROWS", 500)
    assert sorted(map(str, fn(spark, small_dir).collect())) == want
