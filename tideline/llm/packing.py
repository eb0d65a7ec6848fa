"""Packing of documents into training sequences of fixed length.

Patterns of two or three lengths that fill a sequence are enumerated on a
coarse grid; non-negative least squares fits how often each is repeated to the
histogram of lengths; the repeats are rounded down, and what is left is packed
best fit, longest first, into the gaps and then into new sequences. All of
this works on the histogram, whose size depends on the sequence length alone.
Documents then find their place by their length and their rank in it.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.frames import column, map_texts, stored
from tideline.llm.tokens import word_ids
from tideline.llm.wordhash import text_bytes

GRID = 128


@dataclass
class Slot:
    """Pieces of one length and of ranks from ``rank`` on: ``each`` of them go
    to sequence ``sequence``, the next ``each`` to the one after, and so on."""
    length: int
    rank: int
    count: int
    sequence: int
    each: int = 1


def nonnegative_fit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise ``|a x - b|`` over ``x >= 0`` by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    edge = 1e-9 * max(np.abs(b).max(initial=0), 1)
    for _ in range(3 * a.shape[0]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        if gain.max(initial=-np.inf) <= edge:
            break
        active[gain.argmax()] = True
        while True:
            own = np.flatnonzero(active)
            fit = np.linalg.lstsq(a[:, own], b, rcond=None)[0]
            if fit.min() > 0:
                x[:] = 0
                x[own] = fit
                break
            low = fit <= 0
            step = np.min(x[own][low] / np.maximum(x[own][low] - fit[low], 1e-300))
            x[own] += step * (fit - x[own])
            active[own[x[own] <= edge * 1e-3]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def patterns(cells: int) -> np.ndarray:
    """All ways to fill ``cells`` with two or three parts, as rows of three
    (zero: no third part)."""
    a, b = np.meshgrid(np.arange(cells), np.arange(1, cells), indexing="ij")
    c = cells - a - b
    fits = (a <= b) & (b <= c)
    return np.stack([a[fits], b[fits], c[fits]], axis=1)


class _Plan:
    """Hands out ranks of each length and keeps the gaps of open sequences."""

    def __init__(self, counts: np.ndarray, capacity: int):
        self.left, self.used = counts.copy(), np.zeros_like(counts)
        self.gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.slots: list[Slot] = []
        self.next, self.capacity = 0, capacity

    def take(self, length: int, count: int, sequence: int, each: int = 1):
        self.slots.append(Slot(length, int(self.used[length]), count, sequence, each))
        self.used[length] += count
        self.left[length] -= count

    def open(self, count: int) -> int:
        self.next += count
        return self.next - count

    def repeat(self, cells: list[np.ndarray], count: int):
        """``count`` sequences with one piece from every cell (a range of
        lengths), in stretches over which the exact lengths stay the same."""
        while count:
            picks, want = [], defaultdict(int)
            for cell in cells:
                have = [n for n in cell if self.left[n] > want.get(n, 0)]
                if not have:
                    return
                picks.append(have[-1])
                want[have[-1]] += 1
            run = min(count, *(int(self.left[n]) // k for n, k in want.items()))
            sequence = self.open(run)
            for n in picks:
                self.take(n, run, sequence)
            self.gaps[self.capacity - sum(picks)].append((sequence, run))
            count -= run

    def best_fit(self):
        """Pack what is left, longest first, each into the smallest gap."""
        for length in range(self.capacity, 0, -1):
            while self.left[length]:
                gap = min((g for g, runs in self.gaps.items() if g >= length and runs), default=None)
                if gap is None:
                    each = self.capacity // length
                    full, rest = divmod(int(self.left[length]), each)
                    for count, size in ((full, each), (1, rest)):
                        if count and size:
                            sequence = self.open(count)
                            self.take(length, count * size, sequence, size)
                            self.gaps[self.capacity - size * length].append((sequence, count))
                    continue
                sequence, count = self.gaps[gap].pop()
                run = min(count, int(self.left[length]))
                self.take(length, run, sequence)
                self.gaps[gap - length].append((sequence, run))
                if run < count:
                    self.gaps[gap].append((sequence + run, count - run))


def plan(counts: np.ndarray, capacity: int) -> list[Slot]:
    """Places for ``counts[n]`` pieces of every length ``n`` up to ``capacity``."""
    out = _Plan(np.asarray(counts, dtype=np.int64), capacity)
    width = max(1, -(-capacity // GRID))
    cells = capacity // width
    cell = lambda k: range((k - 1) * width + 1, k * width + 1)
    sums = np.array([0] + [out.left[list(cell(k))].sum() for k in range(1, cells)], dtype=float)
    if sums.any():
        ways = patterns(cells)
        use = np.all((ways == 0) | (sums[ways] > 0), axis=1)
        ways = ways[use]
        matrix = np.zeros((cells, len(ways)))
        for part in ways.T:
            np.add.at(matrix, (part, np.arange(len(ways))), part > 0)
        times = np.floor(nonnegative_fit(matrix, sums) + 1e-6).astype(np.int64) if len(ways) else []
        for i in np.flatnonzero(times):
            out.repeat([cell(int(k)) for k in ways[i] if k], int(times[i]))
    out.best_fit()
    return out.slots


def _cut(path: str, capacity: int, end_id: int):
    """Encode, close each document with ``end_id`` and cut the long ones."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def work(batch):
        counts, ids = word_ids(path)(*text_bytes(column(batch, "text")))
        data, out = memoryview(ids.astype("<u4", copy=False)).cast("B"), []
        last = np.cumsum(counts)
        for i, (count, stop) in enumerate(zip(counts.tolist(), last.tolist(), strict=True)):
            whole = bytes(data[4 * (stop - count):4 * stop]) + end
            total, start, piece = count + 1, 0, 0
            while start < total:
                length = (total - start) % capacity or capacity
                part = whole[4 * start:4 * (start + length)]
                out.append((i, piece, start, length, zlib.crc32(part), part))
                start, piece = start + length, piece + 1
        row, piece, start, length, crc, part = zip(*out, strict=True)
        yield pa.RecordBatch.from_arrays(
            [column(batch, "doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
             pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
            names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return work


def pack(docs: DataFrame, tokenizer: str | None = None, capacity: int = 2048, end_id: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``piece`` (from 0),
    ``start`` (the document's ids before it), ``length``, ``ids_crc32`` (of its
    ids as little-endian 32 bit numbers), ``sequence_id`` and ``offset``.

    Every document ends with ``end_id``. Only documents longer than
    ``capacity`` are cut, the first piece being the short one. Null and empty
    texts are a lone ``end_id``; repeated rows are packed as often as they
    occur; an empty table gives an empty result. ``tokenizer`` is a file that
    every executor can read, by default the byte vocabulary in
    ``$TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = stored(map_texts(texts, _cut(path, capacity, end_id),
                             "doc_id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in parts.groupBy("length").count().collect():  # a row per length at most
        counts[row[0]] = row[1]
    slots = spark.createDataFrame(
        [(int(s.length), s.rank, int(s.count), s.sequence, s.each) for s in plan(counts, capacity)],
        "length long, rank long, n long, sequence long, each long")

    # Ranks within a length: ranks within its buckets, plus the buckets before.
    dealt = parts.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(997)))
    before = (dealt.groupBy("length", "bucket").agg(F.count("*").alias("size"))
              .withColumn("before", F.sum("size").over(Window.partitionBy("length").orderBy("bucket")) - F.col("size")))
    own = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece", "start", "ids_crc32")
    ranked = (dealt.withColumn("place", F.row_number().over(own) - 1)
              .join(before, ["length", "bucket"]).withColumn("place", F.col("place") + F.col("before")))
    # The slots are bounded by lengths and patterns, whatever the corpus.
    placed = (ranked.join(F.broadcast(slots), "length")
              .where("place >= rank AND place < rank + n")
              .withColumn("sequence_id", F.expr("sequence + (place - rank) div each")))
    within = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "place")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                         (F.sum("length").over(within) - F.col("length")).alias("offset"))
