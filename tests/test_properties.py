"""Chunked scans agree with short sequential Python models on random input."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tideline.operators import ranking, stateful, windows

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 40),
                            st.one_of(st.none(), st.integers(-5, 30))), min_size=1, max_size=40)


def _frame(spark, data):
    base = dt.datetime(2026, 3, 2)
    rows = [(i, k, t, v, base + dt.timedelta(seconds=t)) for i, (k, t, v) in enumerate(data)]
    return spark.createDataFrame(rows, "seq long, id string, ts long, vc int, arrival timestamp")


@SETTINGS
@given(events)
def test_running_top3(spark, data):
    df = _frame(spark, data)
    out = ranking.running_top_k(df, ["id"], [F.col("seq")], "vc", 3,
                                chunk=F.floor(F.col("seq") / 3).cast("bigint"))
    got = {r["seq"]: r["top"] for r in out.collect()}
    seen = {}
    for i, (k, _, v) in enumerate(data):
        if v is not None:
            seen.setdefault(k, []).append(v)
        assert got[i] == sorted(seen.get(k, []), reverse=True)[:3]


@SETTINGS
@given(events)
def test_last_value_ttl(spark, data):
    data = sorted(data, key=lambda e: e[1])
    df = _frame(spark, data)
    out = stateful.last_value_ttl(df, ["id"], ["arrival", "seq"], "arrival", "vc", ttl_s=5,
                                  chunk=F.floor(F.col("ts") / 6).cast("bigint"))
    got = {r["seq"]: r["stored"] for r in out.collect()}
    state = {}
    for i, (k, t, v) in enumerate(data):
        value, touch = state.get(k, (None, None))
        if value is not None and t - touch < 5:
            emitted = value
            state[k] = (value, t)
        else:
            emitted = None
            state[k] = (None, None)
        if v is not None and v > 10:
            state[k] = (v, t)
        assert got[i] == emitted


@SETTINGS
@given(events)
def test_dynamic_sessions(spark, data):
    df = _frame(spark, data)
    out = windows.sessions(df, ["id"], "ts", F.col("vc"), "seq",
                           chunk=F.floor(F.col("ts") / 4).cast("bigint"))
    got = sorted((r["id"], int(r["session_start"].timestamp()), int(r["session_end"].timestamp()),
                  r["cnt"]) for r in out.collect())
    want = []
    for key in ("a", "b"):
        pts = sorted((t, v) for k, t, v in data if k == key and v is not None and v > 0)
        cur = None
        for t, g in pts:
            if cur is None or t > cur[1]:
                if cur:
                    want.append((key, cur[0], cur[1], cur[2]))
                cur = [t, t + g, 1]
            else:
                cur[1] = max(cur[1], t + g)
                cur[2] += 1
        if cur:
            want.append((key, cur[0], cur[1], cur[2]))
    assert got == sorted(want)


ordered = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 60),
                             st.one_of(st.none(), st.integers(-5, 30))), min_size=1, max_size=50)


def _watermarks(data, delay_ms=3000):
    out, best = [], None
    for _, t, _ in data:
        out.append(None if best is None else best - delay_ms - 1)
        best = t * 1000 if best is None else max(best, t * 1000)
    return out


@SETTINGS
@given(ordered)
def test_watermark_and_audit(spark, data):
    from tideline.operators import lateness
    df = _frame(spark, data)
    w = lateness.with_watermark_before(df, [F.col("seq")], F.col("ts") * 1000, 3000,
                                       chunk=F.floor(F.col("seq") / 4).cast("bigint"))
    a = lateness.audit(w, F.col("ts") * 1000)
    got = {r["seq"]: (r["wm_ms"], r["late"], r["late_ms"]) for r in a.collect()}
    for i, wm in enumerate(_watermarks(data)):
        t = data[i][1] * 1000
        late = wm is not None and t < wm
        assert got[i] == (wm, late, wm - t if late else 0)


@SETTINGS
@given(ordered)
def test_allowed_lateness_firings(spark, data):
    from tideline.operators import lateness
    df = _frame(spark, data)
    w = lateness.with_watermark_before(df, [F.col("seq")], F.col("ts") * 1000, 3000)
    w = w.withColumn("_ws", F.col("ts") - F.pmod("ts", F.lit(10)))
    c = w.withColumn("status", lateness.window_status(w, (F.col("_ws") + 10) * 1000, 2000))
    f = lateness.firings(c, ["id", "_ws"], [F.col("seq")], "vc")
    got = sorted((r["id"], r["_ws"], r["firing"], r["cnt"], r["sum_vc"]) for r in f.collect())
    wms = _watermarks(data)
    state = {}
    want = []
    for i, (k, t, v) in enumerate(data):
        s = t - t % 10
        end = (s + 10) * 1000
        wm = wms[i]
        st_ = "on_time" if wm is None or wm < end - 1 else ("refire" if wm < end - 1 + 2000 else "late")
        rows = state.setdefault((k, s), {"on": [], "re": []})
        if st_ == "on_time":
            rows["on"].append(v)
        elif st_ == "refire":
            rows["re"].append(v)
    for (k, s), rows in state.items():
        def total(vals):
            vals = [x for x in vals if x is not None]
            return sum(vals) if vals else None
        if rows["on"]:
            want.append((k, s, 0, len(rows["on"]), total(rows["on"])))
        for j in range(1, len(rows["re"]) + 1):
            vals = rows["on"] + rows["re"][:j]
            want.append((k, s, j, len(vals), total(vals)))
    assert got == sorted(want)


@SETTINGS
@given(ordered)
def test_sliding_count_windows(spark, data):
    from tideline.operators import running
    df = _frame(spark, data)
    n = running.running_count(df, ["id"], [F.col("seq")], "k",
                              chunk=F.floor(F.col("seq") / 5).cast("bigint"))
    out = windows.sliding_count_windows(n, ["id"], "k", 5, 2, "seq", "vc")
    got = sorted((r["seq"], r["cnt"], r["sum_vc"], tuple(r["levels"])) for r in out.collect())
    want, seen = [], {}
    for i, (k, _, v) in enumerate(data):
        seen.setdefault(k, []).append(v)
        if len(seen[k]) % 2 == 0:
            last = seen[k][-5:]
            vals = [x for x in last if x is not None]
            want.append((i, len(last), sum(vals) if vals else None, tuple(last)))
    assert got == sorted(want)


sides = st.lists(st.tuples(st.sampled_from(["L", "R"]), st.sampled_from(["a", "b"]), st.integers(0, 30)),
                 min_size=1, max_size=30)


@SETTINGS
@given(sides)
def test_interval_join_with_late(spark, data):
    from tideline.operators import lateness
    base = dt.datetime(2026, 3, 2)
    rows = [(i, side, k, t, base + dt.timedelta(seconds=i)) for i, (side, k, t) in enumerate(data)]
    frame = spark.createDataFrame(rows, "rid long, side string, id string, ts long, clock timestamp")
    left = frame.where("side = 'L'").drop("side")
    right = frame.where("side = 'R'").drop("side")
    pairs, late_l, late_r = lateness.interval_join_with_late(
        left, right.withColumnRenamed("rid", "rid2"), ["id"], "rid", "rid2", "ts", "clock", -2, 2)
    best = {"L": None, "R": None}
    ok, late = [], set()
    for i, (side, k, t) in enumerate(data):
        wl = None if best["L"] is None else best["L"] - 3001
        wr = None if best["R"] is None else best["R"] - 3001
        if wl is not None and wr is not None and t * 1000 < min(wl, wr):
            late.add(i)
        else:
            ok.append((i, side, k, t))
        best[side] = t * 1000 if best[side] is None else max(best[side], t * 1000)
    want = sorted((a[0], b[0]) for a in ok for b in ok
                  if a[1] == "L" and b[1] == "R" and a[2] == b[2] and a[3] - 2 <= b[3] <= a[3] + 2)
    got = sorted((r["rid"], r["rid2"]) for r in pairs.collect())
    assert got == want
    got_late = {r["rid"] for r in late_l.collect()} | {r["rid2"] for r in late_r.collect()}
    assert got_late == late
