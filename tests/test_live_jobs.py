"""Live jobs on made-up readings: cuts into batches, restarts and failures
must not change what they give."""

import datetime as dt
import glob
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tideline import tables
from tideline.plans import daily
from tideline.sinks import repair
from tideline.streaming import batches, corrections, pairs
from tideline.streaming import windows as closed

START = dt.datetime(2026, 3, 2, 10, tzinfo=dt.timezone.utc)


def made_up(n, seed, sensors=("a", "A", "b ")):
    """Readings in order of arrival: bursts, pauses, old rows and null levels."""
    rng, clock, out = random.Random(seed), 0.0, []
    for i in range(n):
        clock += rng.choice([0, 0.4, 1, 4.9, 5, 20])
        ts = int(START.timestamp() + clock) - rng.choice([0, 0, 0, 1, 3, 4, 12, 14, 60])
        vc = rng.choice([None, 0, 5, 10, 11, 12, 30, 30, 31, -40, 2_000_000])
        out.append((i, 0, rng.choice(sensors), ts, vc, START + dt.timedelta(seconds=clock)))
    return out


def columns(rows):
    return {"rec_id": np.array([r[0] for r in rows]), "ts": np.array([r[3] for r in rows]),
            "vc": np.array([np.nan if r[4] is None else r[4] for r in rows], dtype=float),
            "arrival": np.array([int(r[5].timestamp() * 1e6) for r in rows])}


def run_cut(step, rows, cuts):
    """The step's output over rows that come in several batches."""
    memory, out = None, []
    for a, b in zip([0, *cuts], [*cuts, len(rows)], strict=True):
        if a < b:
            got, memory = step.run(columns(rows[a:b]), memory)
            lists = [v.tolist() if hasattr(v, "tolist") else list(v) for v in got.values()]
            out += [tuple(None if x is not x or str(x) == "<NA>" else x for x in r) for r in zip(*lists, strict=True)]
    return out


def plain_jumps(rows):
    prev, stored, seen, out = 0, None, None, []
    for rec_id, _, _, _, vc, at in rows:
        if stored is not None and (at - seen).total_seconds() >= 5:
            stored = None
        if vc is not None and abs(vc - prev) > 10:
            out.append((rec_id, vc, prev, stored))
        if vc is not None and vc > 10:
            stored = vc
        seen, prev = at, prev if vc is None else vc
    return out


def plain_records(rows):
    seen, entry, out = [], None, []
    for rec_id, _, _, ts, vc, _ in rows:
        if vc is None:
            continue
        seen.append((-vc, len(seen), rec_id, ts))
        best = sorted(seen)
        new = ([-b[0] for b in best[:3]], best[0][2], best[0][3])
        if entry is None:
            out.append((rec_id, 0, "+I", *new))
        elif new[0] != entry[0]:
            out += [(rec_id, 0, "-U", *entry), (rec_id, 1, "+U", *new)]
        entry = new
    return out


def plain_smoothed(rows):
    out = []
    for k in range(2, len(rows) + 1, 2):
        last = [r[4] for r in rows[max(0, k - 5):k]]
        known = [v for v in last if v is not None]
        out.append((rows[k - 1][0], len(last), sum(known) / len(known) if known else None))
    return out


def plain_sum(rows):
    known, out = [], []
    for r in rows:
        known += [r[4]] if r[4] is not None else []
        out.append((r[0], sum(known) if known else None))
    return out


def write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).repartition(2).write.parquet(path)


def stream(spark, schema, path):
    return spark.readStream.schema(schema).parquet(f"{path}/*")


def test_pairs_with_one_stream_far_ahead(spark, tmp_path):
    readings = made_up(400, 3)
    pulses = [(r[0], r[2], r[3], 1, r[5]) for r in made_up(500, 4)]
    root = f"{tmp_path}/job"
    for n, (a, b) in enumerate(((readings[:50], pulses[:400]), (readings[50:90], pulses[400:] + pulses[390:400]),
                                (readings[80:], pulses[:1]))):
        write(spark, a, tables.READINGS, f"{tmp_path}/readings/{n}")
        write(spark, b, tables.PULSES, f"{tmp_path}/pulses/{n}")
        pairs.reading_pulse_pairs(stream(spark, tables.READINGS, f"{tmp_path}/readings"),
                                  stream(spark, tables.PULSES, f"{tmp_path}/pulses"), root)

    def on_time(rows, ts):
        seen, out = None, set()
        for r in rows:
            if seen is None or r[ts] * 1000 >= seen * 1000 - 3001:
                out.add(r[0])
            seen = max(r[ts], seen or r[ts])
        return out

    matching = {(r[0], p[0], r[2], r[3], p[2]) for r in readings for p in pulses if r[2] == p[1] and abs(r[3] - p[2]) <= 2}
    good = on_time(readings, 3), on_time(pulses, 2)
    got = [tuple(r) for r in pairs.pairs_result(spark, root).collect()]
    assert len(got) == len(set(got))
    assert {m for m in matching if m[0] in good[0] and m[1] in good[1]} <= set(got) <= matching


def test_pairs_forget_rows_without_future_partners(spark, tmp_path):
    def batch(*rows):
        return spark.createDataFrame([(s, n, "a", ts) for s, n, ts in rows], pairs.OPEN)

    job = pairs.PairedRows(str(tmp_path), 2, "3001 milliseconds")
    job(batch(("reading", 1, 100), ("reading", 2, 200), ("pulse", 1, 101), ("pulse", 2, 205), ("pulse", 3, 300)), 0)
    for _ in range(2):
        job(batch(("reading", 2, 200), ("reading", 1, 100), ("reading", 3, 203), ("reading", 4, 301)), 1)
    got = sorted((r["rec_id"], r["pulse_id"]) for r in pairs.pairs_result(spark, str(tmp_path)).collect())
    assert got == [(1, 1), (3, 2), (4, 3)]
    still = spark.read.schema(pairs.OPEN).parquet(f"{tmp_path}/open/batch=1").collect()
    assert sorted((r["stream"], r["record"]) for r in still) == [("pulse", 3), ("reading", 4)]


def test_each_record_reaches_the_handler_once(spark, tmp_path):
    got = {}

    def handler(rows, batch_id):
        got[batch_id] = sorted((r["a"], r["b"] or "") for r in rows.collect())

    deliver = batches.each_once(handler, str(tmp_path), ["a", "b"])
    deliver(spark.createDataFrame([(1, "x"), (1, "x"), (1, None), (9, "y")], "a long, b string"), 0)
    for _ in range(2):
        deliver(spark.createDataFrame([(1, "x"), (1, None), (1, "z"), (2, "x")], "a long, b string"), 1)
    deliver(spark.createDataFrame([(9, "y"), (2, "x"), (3, None)], "a long, b string"), 2)
    assert got == {0: [(1, ""), (1, "x"), (9, "y")], 1: [(1, "z"), (2, "x")], 2: [(3, "")]}


@pytest.mark.parametrize("job", ["corrected", "top_n"])
def test_known_records_are_no_stream_state(spark, tmp_path, job):
    """State of streams stays in executor memory, which a long one would fill."""
    rows, root = made_up(60, 3), f"{tmp_path}/job"
    for n, part in enumerate((rows[:40], rows[30:])):
        write(spark, part, tables.READINGS, f"{tmp_path}/in/{n}")
        source = stream(spark, tables.READINGS, f"{tmp_path}/in")
        if job == "corrected":
            corrections.correct_windows(source, root)
        else:
            closed.run(spark, source, closed.ClosedWindowJob(root, "top_n"), ["rec_id"])
    assert spark.read.parquet(f"{root}/seen/batch=*").count() == len(rows)
    assert not os.path.exists(f"{root}/checkpoint/state")


def windows(rows, lateness_ms):
    """Results by window: number, count and sum, and the late rows."""
    latest, found, late = None, {}, []
    for key, sensor, ts, vc in rows:
        start = ts // 10 * 10
        end = (start + 10) * 1000 - 1
        mark = None if latest is None else latest * 1000 - 3001
        latest = ts if latest is None else max(latest, ts)
        if mark is None or mark < end + lateness_ms:
            on_time, fixes, levels = found.get((sensor, start), (False, 0, []))
            first = mark is None or mark < end
            found[sensor, start] = (on_time or first, fixes + (not first), [*levels, vc])
        else:
            late.append(key)
    mark = latest * 1000 - 3001
    closed = {}
    for (sensor, start), (on_time, fixes, levels) in found.items():
        if (start + 10) * 1000 - 1 <= mark:
            known = [v for v in levels if v is not None]
            closed[sensor, start] = (on_time + fixes, len(levels), sum(known) if known else None)
    return closed, sorted(late)


def seconds(stamp):
    return int(stamp.replace(tzinfo=dt.timezone.utc).timestamp())


def test_corrected_windows_and_their_repair(spark, tmp_path):
    rows = made_up(900, 5)
    root = f"{tmp_path}/job"
    for n, (a, b) in enumerate(((0, 300), (300, 301), (301, 900))):
        write(spark, rows[a:b], tables.READINGS, f"{tmp_path}/in/{n}")
        corrections.correct_windows(stream(spark, tables.READINGS, f"{tmp_path}/in"), root)
    want, late = windows([(r[0], r[2], r[3], r[4]) for r in rows], 2000)
    assert any(w[0] > 1 for w in want.values()) and late
    utc = F.unix_seconds("window_start").alias("start")
    job = corrections.reading_windows(root)
    got = {(r["id"], r["start"]): (r["results"], r["cnt"], r["sum_vc"]) for r in job.table(spark).select("*", utc).collect()}
    assert got == want
    table = corrections.corrected_table(spark, root)
    assert table.agg(F.sum("late_cnt")).first()[0] == len(late)
    behind = job.late(spark, corrections.READING)
    assert sorted(r["rec_id"] for r in behind.collect()) == late

    # A day without late readings stands beside the others.
    path = f"{tmp_path}/published"
    quiet = spark.createDataFrame([("q", START - dt.timedelta(days=9), 1, 7)], "id string, window_start timestamp, cnt long, sum_vc long")
    repair.publish(job.table(spark).select(quiet.columns).unionByName(quiet), path)
    files = lambda: {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/day=2026-02*/*.parquet")}
    before = files()
    first = sorted(map(tuple, repair.repair(behind, path).collect()))
    whole = sorted(map(tuple, repair.read(spark, path).collect()))
    assert sorted(map(tuple, repair.repair(behind, path).collect())) == first
    assert sorted(map(tuple, repair.read(spark, path).collect())) == whole
    assert before and files() == before
    totals = {(r["id"], r["start"]): (r["cnt"], r["sum_vc"]) for r in repair.read(spark, path).select("*", utc).collect()}
    by_id = {r[0]: r for r in rows}
    for sensor, start in {(by_id[i][2], by_id[i][3] // 10 * 10) for i in late} | set(want):
        old = want.get((sensor, start), (0, 0, None))
        more = [by_id[i][4] for i in late if (by_id[i][2], by_id[i][3] // 10 * 10) == (sensor, start)]
        known = [v for v in [old[2], *more] if v is not None]
        assert totals[sensor, start] == (old[1] + len(more), sum(known) if known else None)


@pytest.mark.parametrize("broken", ["late", "changes", "open"])
def test_feed_windows_after_a_failure_between_writes(spark, tmp_path, monkeypatch, broken):
    """The lines are made up, some of them unreadable on purpose."""
    rng = random.Random(9)
    records = []
    for i, r in enumerate(made_up(400, 7, ("a", "b", "B"))):
        line = rng.choice(["no line", "a,x,1", f"a,{10**15},3"]) if i % 9 == 0 else f"{r[2]},{r[3]},{r[4] or 0}"
        records.append((None, line.encode(), "levels", i % 2, i, r[5]))
    root, plain = f"{tmp_path}/job", corrections.FeedWindows.write
    failed = []

    def write_or_fail(self, name, rows, batch_id):
        if name == broken and batch_id == 1 and not failed:
            failed.append(name)
            raise OSError("the folder is away")
        plain(self, name, rows, batch_id)

    monkeypatch.setattr(corrections.FeedWindows, "write", write_or_fail)
    for n, part in enumerate((records[:200], records[190:])):
        write(spark, part, tables.FEED, f"{tmp_path}/in/{n}")
        for _ in range(2):
            try:
                corrections.feed_windows(stream(spark, tables.FEED, f"{tmp_path}/in"), root)
                break
            except Exception as e:
                assert "the folder is away" in str(e)
    assert failed == [broken]
    read = [(r[4], *r[1].decode().split(",")) for r in sorted(records, key=lambda r: (r[5], r[3], r[4]))
            if r[1].count(b",") == 2 and b"x" not in r[1] and str(10**15).encode() not in r[1]]
    want, late = windows([(k, s, int(ts), int(vc)) for k, s, ts, vc in read], 0)
    job = corrections.FeedWindows(root)
    got = {(r["id"], r["start"]): (r["results"], r["cnt"], r["sum_vc"]) for r in
           job.table(spark).select("*", F.unix_seconds("window_start").alias("start")).collect()}
    assert got == want
    assert sorted(r["offset"] for r in job.late(spark, corrections.LATE_RECORD).collect()) == late
    rejected = spark.read.parquet(f"{root}/rejected/batch=*")
    assert rejected.count() == len(records) - len(read)


def test_daily_levels_replace_their_days(spark, tmp_path):
    """Lines, records and visits are made up, some of them unreadable."""
    rng = random.Random(4)
    rows = {(rng.choice("aA"), int(START.timestamp()) + rng.randrange(300_000), rng.randrange(50)) for _ in range(300)}
    text = [f"{i},{ts},{vc}" for i, ts, vc in sorted(rows)]
    lines = [(n, "f", line) for n, line in enumerate([*text[:200], *text[:9], "#", f"a,{10**13},1"])]
    records = [(None, line.encode(), "t", 0, n, START) for n, line in enumerate([*text[150:], "a,b,c"])]
    visits = [(n, rng.choice("aA"), int(START.timestamp()) + 30_000 * (n // 2), None, n - 9) for n in range(20)]
    for name, part in (("sensor_lines", lines), ("feed", records + records[:5]), ("calibrations", visits)):
        write(spark, part, tables.SCHEMAS[name], f"{tmp_path}/{name}.parquet")
    found = {}
    for i, ts, vc in rows:
        offsets = sorted((v[2], v[0], v[4]) for v in visits if v[1] == i and v[2] <= ts)
        found.setdefault((i, dt.datetime.fromtimestamp(ts, dt.timezone.utc).date()), []).append(
            vc + (offsets[-1][2] if offsets else 0))
    want = sorted((*k, len(v), min(v), max(v), sum(v) / len(v)) for k, v in found.items())
    for _ in range(2):
        got = daily.daily_level_table(spark, str(tmp_path), f"{tmp_path}/table")
        assert sorted(map(tuple, got.collect())) == want
