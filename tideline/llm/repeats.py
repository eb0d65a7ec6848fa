"""Removal of passages that an earlier document already holds.

Every run of ``WIDTH`` consecutive words is hashed by Rabin-Karp and counted
in Spark; runs that also start in a document with a smaller id are removed,
overlapping ones merged into maximal intervals.

Most runs occur once, and shuffling them all would move several times the
corpus. So each run first names an anchor, the smallest hash among the
shorter runs inside it: equal runs have equal anchors, and neighbouring runs
mostly share one. Only runs whose anchor occurs in two documents are counted.
"""

from __future__ import annotations

import hashlib
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, keyed, map_texts, table
from tideline.llm.wordhash import rolling, text_bytes, words

WIDTH = 50
ANCHOR = 10


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[:-step], x[step:]) if len(x) > step else x[:0]
        have += step
    return x


def _runs(batch: pa.RecordBatch, width: int):
    """Hash, anchor, row and start (within the text) of every run of words."""
    _, _, hashes, first = words(*text_bytes(column(batch, "text")))
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.arange(len(hashes))
    whole = np.flatnonzero(at + width <= first[row + 1])
    gram = min(ANCHOR, width)
    runs = rolling(hashes, width)[whole]
    anchors = sliding_min(rolling(hashes, gram), width - gram + 1)[whole]
    row = row[whole]
    return runs, anchors, row, (whole - first[row]).astype(np.int32)


def _anchors(width: int):
    def work(batch):
        _, anchors, row, _ = _runs(batch, width)
        change = np.ones(len(row), dtype=bool)
        change[1:] = (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
        anchors, row = anchors[change], pa.array(row[change])
        yield table(anchor=anchors, key=column(batch, "key").take(row), doc_id=column(batch, "doc_id").take(row))
    return work


def _candidates(width: int):
    def work(batch):
        runs, anchors, row, start = _runs(batch, width)
        shared = np.unique(column(batch, "anchors").flatten().to_numpy().view(np.uint64))
        hit = np.isin(anchors, shared)
        row = pa.array(row[hit])
        yield table(run=runs[hit], key=column(batch, "key").take(row), doc_id=column(batch, "doc_id").take(row),
                    start=start[hit])
    return work


def _cut(width: int):
    def work(batch):
        out = []
        for text, starts in zip(column(batch, "text").cast(pa.binary()), column(batch, "starts"), strict=True):
            parts = (text.as_py() or b"").split()
            if not starts.is_valid:
                out.append((len(parts), 0, [], b" ".join(parts)))
                continue
            starts = np.unique(starts.values.to_numpy())
            edge = np.zeros(len(parts) + 1, dtype=np.int32)
            edge[starts] += 1
            np.subtract.at(edge, starts + width, 1)
            keep = np.cumsum(edge)[:-1] == 0
            turn = np.flatnonzero(np.diff(np.concatenate([[True], keep, [True]]).astype(np.int8)))
            spans = [{"start": int(a), "end": int(b)} for a, b in turn.reshape(-1, 2)]
            out.append((len(parts), int(len(parts) - keep.sum()), spans, b" ".join(compress(parts, keep))))
        n, removed, spans, kept = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "removed", "text"])
    return work


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = WIDTH) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_removed``, the
    ``removed`` intervals (word positions, end exclusive) and the ``text``
    left, its words joined by single spaces.

    Words are runs of bytes other than ASCII white space. Null and empty
    texts have no words; texts shorter than ``width`` keep all. Rows with
    equal ids never remove from each other. A null id counts as larger than
    any other. An empty table gives an empty result.
    """
    docs = keyed(docs, id_col, text_col).withColumn(
        "doc_id", F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    shared = (map_texts(docs, _anchors(width), "anchor long, key long, doc_id long"))
    repeated = (shared.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                .where("low < high").select("anchor"))
    marked = (shared.select("anchor", "key").join(repeated, "anchor")
              .groupBy("key").agg(F.collect_set("anchor").alias("anchors")))
    runs = map_texts(docs.join(marked, "key").select("key", "doc_id", "text", "anchors"),
                     _candidates(width), "run long, key long, doc_id long, start int")
    first = (runs.groupBy("run").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
             .where("low < high").select("run", "low"))
    starts = (runs.join(first, "run").where("low < doc_id")
              .groupBy("key").agg(F.collect_set("start").alias("starts")))
    return map_texts(docs.join(starts, "key", "left").select("doc_id", "text", "starts"), _cut(width),
                     "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, "
                     "text string").withColumn("doc_id", F.expr(f"nullif(doc_id, {(1 << 63) - 1}L)"))
