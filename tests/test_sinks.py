"""Writers see exact values, tables of the user stay, file names come back whole."""

import datetime as dt
import json

import pytest
from pyspark.errors import AnalysisException

from tideline.plans import io
from tideline.sinks.custom import RowWriter, write_each
from tideline.sinks.tables import declare
from tideline.sources.text import scan_text


class ExactRows(RowWriter):
    def write(self, row):
        assert row in ({"level": 5}, {"level": None}) and not isinstance(row["level"], float)


def test_writer_gets_integers_and_nulls(spark):
    rows = spark.createDataFrame([(5,), (None,), (5,)], "level int").coalesce(1)
    assert [tuple(r) for r in write_each(rows, ExactRows).collect()] == [(0, 3)]


def test_receipts_cover_every_reading(spark, small_dir):
    receipts = io.custom_sink(spark, small_dir)
    total = spark.read.parquet(f"{small_dir}/readings.parquet").count()
    assert receipts.agg({"rows": "sum"}).first()[0] == total


def test_declaring_a_taken_name_fails_and_keeps_the_table(spark, tmp_path):
    declare(spark, "kept_levels", "id INT", str(tmp_path / "first"))
    try:
        spark.sql("INSERT INTO kept_levels VALUES (1)")
        with pytest.raises(AnalysisException):
            declare(spark, "kept_levels", "id INT", str(tmp_path / "second"))
        assert spark.table("kept_levels").count() == 1
    finally:
        spark.sql("DROP TABLE kept_levels")


def test_file_names_with_plus_and_percent(spark, tmp_path):
    for name in ("a+b.txt", "50%.txt", "c d.txt"):
        (tmp_path / name).write_text("x\n")
    assert {r["file"] for r in scan_text(spark, str(tmp_path)).collect()} == {"a+b.txt", "50%.txt", "c d.txt"}


def test_late_rows_of_the_interval_join_are_written(spark, small_dir):
    from tideline.plans import lateness
    from tideline.plans.common import pulses_once, readings_once
    from tideline.session import work_path

    out = work_path(spark, "test-late")
    lateness.interval_join_late(spark, small_dir, out)
    rows = [(r.arrival, 0, r.rec_id, r.ts) for r in readings_once(spark, small_dir, ["rec_id", "ts", "arrival"]).collect()]
    rows += [(r.arrival, 1, r.pulse_id, r.ts) for r in pulses_once(spark, small_dir, ["pulse_id", "ts", "arrival"]).collect()]
    late, top = [[], []], [None, None]
    for _, side, rid, ts in sorted(rows):
        if None not in top and ts * 1000 < min(top) * 1000 - 3001:
            late[side].append(rid)
        top[side] = ts if top[side] is None else max(top[side], ts)
    assert late[0] and late[1]
    for name, column, want in (("readings", "rec_id", late[0]), ("pulses", "pulse_id", late[1])):
        got = spark.read.parquet(f"{out}/output={name}")
        assert sorted(r[0] for r in got.select(column).collect()) == sorted(want)


class Records:
    """Stands in for the topic writer."""

    def __init__(self):
        self.sent = []

    def __call__(self, records, brokers):
        self.sent += [(brokers, *(x if x is None or isinstance(x, str) else bytes(x) for x in r)) for r in records.collect()]


def test_lines_reach_the_topic_writer(spark, small_dir, monkeypatch):
    lines = [r[0] for r in spark.read.parquet(f"{small_dir}/sensor_lines.parquet").select("line").collect()]
    for job, key in ((io.kafka_value_sink, lambda line: None),
                     (io.kafka_keyed_sink, lambda line: line.split(",")[0].encode())):
        writer = Records()
        monkeypatch.setattr(io.topic_sink, "write_records", writer)
        job(spark, small_dir, "t", brokers="b:1")
        assert sorted(map(repr, writer.sent)) == sorted(repr(("b:1", key(x), x.encode(), "t")) for x in lines)


def test_alerts_reach_the_topic_writer(spark, tmp_path, monkeypatch):
    from tideline import tables
    from tideline.streaming import jobs

    writer, at = Records(), dt.datetime(2026, 3, 2)
    monkeypatch.setattr(jobs, "write_records", writer)
    rows = [(i, 0, "s1", i, vc, at + dt.timedelta(seconds=i)) for i, vc in enumerate([5, 20, 7, 30])]
    spark.createDataFrame(rows, tables.READINGS).write.parquet(f"{tmp_path}/readings/0")
    spark.createDataFrame([(1, at + dt.timedelta(seconds=2), 10)], tables.THRESHOLDS).write.parquet(f"{tmp_path}/rules/0")
    read = lambda name, schema: spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}/*")
    jobs.threshold_alerts(read("readings", tables.READINGS), read("rules", tables.THRESHOLDS), f"{tmp_path}/job", brokers="b:1")
    assert [json.loads(r[2])["rec_id"] for r in sorted(writer.sent)] == [0, 1]
    jobs.close_alerts(spark, f"{tmp_path}/job", brokers="b:1")
    assert sorted((json.loads(r[2])["rec_id"], r[1], r[3]) for r in writer.sent) == [(i, b"s1", "alerts") for i in (0, 1, 3)]


class Link:
    """Stands in for a database: files take the rows of every commit. The
    second batch of each task fails twice."""

    def __init__(self, folder):
        self.folder, self.rows = folder, []

    def cursor(self):
        return self

    def executemany(self, insert, rows):
        assert insert == "INSERT INTO levels (id, ts) VALUES (?, ?)" and len(rows) <= 100
        self.rows = rows

    def commit(self):
        first = self.rows[0][1]
        mine = self.folder / f"tried-{first}"
        tries = len(mine.read_text()) if mine.exists() else 0
        mine.write_text("x" * (tries + 1))
        if first % 1000 == 100 and tries < 2:
            raise ConnectionError("gone")
        with open(self.folder / f"rows-{first}", "a") as out:
            out.writelines(f"{a},{b}\n" for a, b in self.rows)

    def close(self):
        pass


def test_a_failed_batch_is_sent_again_alone(spark, tmp_path):
    from tideline.sinks.jdbc import append_batches

    rows = spark.range(0, 4000, 1, 4).selectExpr("'s1' AS id", "id AS ts")
    append_batches(rows, lambda: Link(tmp_path), "levels", backoff_s=0)
    stored = [line for f in tmp_path.glob("rows-*") for line in f.read_text().split()]
    assert sorted(stored) == sorted(f"s1,{i}" for i in range(4000))
    assert {f.name: len(f.read_text()) for f in tmp_path.glob("tried-*") if len(f.read_text()) > 1} == {
        f"tried-{i}100": 3 for i in ("", 1, 2, 3)}


def test_text_files_roll_at_their_size(spark, tmp_path):
    from pyspark.sql import functions as F

    from tideline.sinks.files import write_hourly_text
    rows = spark.range(0, 20_000, 1, 1).select(F.lit(dt.datetime(2026, 3, 2, 5)).alias("at"), F.lit("x" * 199).alias("line"))
    write_hourly_text(rows, f"{tmp_path}/out", "at", F.col("line"))
    sizes = [f.stat().st_size for f in tmp_path.glob("out/2026-03-02 05/*.txt")]
    assert sum(sizes) == 4_000_000
    assert max(sizes) <= 1 << 20 and len(sizes) <= 5
