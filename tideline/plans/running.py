"""Running aggregates over readings and text, one output per input row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline import tables
from tideline.operators import running as run
from tideline.operators import scan, transforms
from tideline.plans.common import arrival_order, readings_by_chunk


def _inputs(spark: SparkSession, data_dir: str, cols: list[str], keys: tuple[str, ...] = ("id",)):
    base = readings_by_chunk(spark, data_dir, cols, list(keys))
    return base, F.col(scan.CHUNK)


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level total per sensor in arrival order."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "vc", "arrival"])
    return run.running_sum(r, ["id"], arrival_order(), "vc", chunk=chunk).select(
        "rec_id", "id", "sum_vc")


_ORDERED = "SELECT DISTINCT rec_id, shard, id, ts, vc, arrival FROM readings"

RUNNING_SUM_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, id, CAST(sum(vc) OVER (PARTITION BY id ORDER BY arrival, rec_id
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS sum_vc FROM r
"""


def running_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running min and max level per sensor with the first reading's ts."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"])
    out = run.running_min_max(r, ["id"], arrival_order(), "vc", {"first_ts": "ts"}, chunk=chunk)
    return out.select("rec_id", "id", "first_ts", "min_vc", "max_vc")


RUNNING_MIN_MAX_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, id,
  first(ts) OVER w AS first_ts, min(vc) OVER w AS min_vc, max(vc) OVER w AS max_vc
FROM r WINDOW w AS (PARTITION BY id ORDER BY arrival, rec_id ROWS UNBOUNDED PRECEDING)
"""


def running_min_max_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, the readings holding the running max and min level."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"])
    out = run.running_extreme_rows(r, ["id"], ["arrival", "rec_id"], "vc",
                                   ["rec_id", "ts", "vc"], chunk=chunk)
    return out.select("rec_id", "id", "max_rec_id", "max_ts", "max_vc",
                      "min_rec_id", "min_ts", "min_vc")


RUNNING_MIN_MAX_BY_SQL = f"""
WITH r AS ({_ORDERED}),
m AS (SELECT rec_id, id,
  arg_max({{'rec_id': rec_id, 'ts': ts, 'vc': vc}},
          {{'v': vc, 'a': -epoch_us(arrival), 'r': -rec_id}}) FILTER (WHERE vc IS NOT NULL) OVER w AS hi,
  arg_min({{'rec_id': rec_id, 'ts': ts, 'vc': vc}},
          {{'v': vc, 'a': epoch_us(arrival), 'r': rec_id}}) FILTER (WHERE vc IS NOT NULL) OVER w AS lo
FROM r WINDOW w AS (PARTITION BY id ORDER BY arrival, rec_id ROWS UNBOUNDED PRECEDING))
SELECT rec_id, id, hi.rec_id AS max_rec_id, hi.ts AS max_ts, hi.vc AS max_vc,
       lo.rec_id AS min_rec_id, lo.ts AS min_ts, lo.vc AS min_vc FROM m
"""


def running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold per sensor: keep id, latest ts, summed level."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "ts", "vc", "arrival"])
    out = run.running_sum(r, ["id"], arrival_order(), "vc", out="vc_sum", chunk=chunk)
    return out.select("rec_id", "id", "ts", "vc_sum")


RUNNING_REDUCE_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, id, ts, CAST(sum(vc) OVER (PARTITION BY id ORDER BY arrival, rec_id
       ROWS UNBOUNDED PRECEDING) AS BIGINT) AS vc_sum FROM r
"""


def running_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running mean level per sensor."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "vc", "arrival"])
    return run.running_avg(r, ["id"], arrival_order(), "vc", chunk=chunk).select(
        "rec_id", "id", "avg_vc")


RUNNING_AVG_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, id, CAST(avg(vc) OVER (PARTITION BY id ORDER BY arrival, rec_id
       ROWS UNBOUNDED PRECEDING) AS DOUBLE) AS avg_vc FROM r
"""


def running_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading with a level, that level's count so far for its sensor."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "vc", "arrival"])
    out = run.running_value_counts(r, ["id"], arrival_order(), "vc", "vc_count", chunk=chunk)
    return out.select("rec_id", "id", "vc", "vc_count")


RUNNING_HISTOGRAM_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, id, vc, count(*) OVER (PARTITION BY id, vc ORDER BY arrival, rec_id
       ROWS UNBOUNDED PRECEDING) AS vc_count FROM r WHERE vc IS NOT NULL
"""


def running_shard_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records counted per source shard in arrival order."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "shard", "arrival"], keys=("shard",))
    return run.running_count(r, ["shard"], arrival_order(), "n", chunk=chunk).select(
        "rec_id", "shard", "n")


RUNNING_SHARD_COUNT_SQL = f"""
WITH r AS ({_ORDERED})
SELECT rec_id, shard, count(*) OVER (PARTITION BY shard ORDER BY arrival, rec_id
       ROWS UNBOUNDED PRECEDING) AS n FROM r
"""


def changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sensor level total as +I / -U / +U change rows."""
    r, chunk = _inputs(spark, data_dir, ["rec_id", "id", "vc", "arrival"])
    out = run.changelog(r, ["id"], arrival_order(), "vc", out="total", chunk=chunk)
    return out.select("rec_id", F.col("seq").cast("int").alias("seq"), "op", "id", "total")


CHANGELOG_SQL = f"""
WITH r AS ({_ORDERED}),
t AS (SELECT rec_id, id,
        CAST(sum(vc) OVER w AS BIGINT) AS total, row_number() OVER w AS k
      FROM r WINDOW w AS (PARTITION BY id ORDER BY arrival, rec_id ROWS UNBOUNDED PRECEDING)),
p AS (SELECT *, lag(total) OVER (PARTITION BY id ORDER BY k) AS prev FROM t)
SELECT rec_id, 0 AS seq, '+I' AS op, id, total FROM p WHERE k = 1
UNION ALL SELECT rec_id, 0, '-U', id, prev FROM p WHERE k > 1 AND total IS DISTINCT FROM prev
UNION ALL SELECT rec_id, 1, '+U', id, total FROM p WHERE k > 1 AND total IS DISTINCT FROM prev
"""


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word occurrence with the word's count so far in line order."""
    lines = tables.load(spark, data_dir, "text_lines")
    words = transforms.tokenize(lines, "line", "line_id")
    chunk = scan.chunks(lines, [F.col("line_id")])
    out = run.running_count(words, ["word"], [F.col("line_id"), F.col("pos")], "count",
                            chunk=chunk)
    return out.select("line_id", "pos", "word", "count")


# Words split on U+0020 with Java's rule: trailing empty tokens dropped,
# '' gives one empty word, a line of spaces gives none.
WORDS_SQL = """
SELECT line_id, file, unnest(toks) AS word, CAST(unnest(range(len(toks))) AS INTEGER) AS pos
FROM (SELECT line_id, file,
        CASE WHEN line = '' THEN ['']
             WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
             ELSE string_split(rtrim(line, ' '), ' ') END AS toks
      FROM text_lines)
"""

RUNNING_WORD_COUNT_SQL = f"""
WITH w AS ({WORDS_SQL})
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos
       ROWS UNBOUNDED PRECEDING) AS count FROM w
"""
