"""Whitening of embedding vectors.

Entries are first rounded down to a grid, so equal vectors are exactly equal
integers. Copies are grouped, and every later step sees each distinct vector
once, weighted by its number of copies: the sums, the covariance (a weighted
matrix product of the centred vectors) and the whitened values, which are then
joined back to the rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, stored

LARGEST = float(1 << 40)


@dataclass
class Space:
    """The fit of all vectors of one length; ``floor`` and ``rest`` give the
    sum of the vectors exactly, as ``n * floor + rest``."""

    n: int
    floor: np.ndarray
    rest: np.ndarray
    turn: np.ndarray | None = None
    explained: list[float] | None = None


def _matrices(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """The vectors of every batch as one matrix for each length."""
    for batch in batches:
        size = column(batch, "size").to_numpy()
        for n in np.unique(size).tolist():
            rows = batch.filter(pa.array(size == n))
            yield n, rows, column(rows, name).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _exact(x: np.ndarray, times: int) -> np.ndarray:
    """Integers that may be multiplied by ``times`` without overflow."""
    return x if int(np.abs(x).max(initial=0)) * times < 1 << 62 else x.astype(object)


def _sums(batches):
    n, total = defaultdict(int), {}
    for size, rows, x in _matrices(batches, "x"):
        weights = column(rows, "weight").to_numpy()
        own = int(weights.sum())
        n[size] += own
        part = (weights[:, None] * _exact(x, own)).sum(axis=0).astype(object)
        total[size] = total.get(size, 0) + part
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(n), pa.int32()), pa.array(list(n.values()), pa.int64()),
         pa.array([[Decimal(v) for v in total[s]] for s in n], pa.list_(pa.decimal128(38, 0)))],
        names=["size", "n", "total"])


def _deviations(x: np.ndarray, space: Space) -> np.ndarray:
    """``n`` times the distance of every entry from the mean, exactly."""
    return _exact(x - space.floor, 2 * space.n) * space.n - space.rest


def _products(name: str, spaces: dict[int, Space] | None):
    """Weighted sums of the products of all pairs of dimensions. Without
    ``spaces`` the vectors are centred already."""
    def run(batches):
        total = {}
        for size, rows, x in _matrices(batches, name):
            if spaces:
                x = _deviations(x, spaces[size]).astype(np.float64) / spaces[size].n
            x = np.nan_to_num(x)
            total[size] = total.get(size, 0) + (x * column(rows, "weight").to_numpy()[:, None]).T @ x
        for size, square in total.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(square), pa.int32()), pa.array(range(len(square)), pa.int32()),
                 pa.array(list(square), pa.list_(pa.float64()))], names=["size", "i", "total"])
    return run


def _covariance(vectors: DataFrame, name: str, sizes: dict[int, int], spaces=None) -> dict[int, np.ndarray]:
    """One matrix for every length; ``sizes`` has the number of vectors."""
    parts = vectors.mapInArrow(_products(name, spaces), "size int, i int, total array<double>")
    cells = (parts.select("size", "i", F.posexplode("total").alias("j", "part"))
             .groupBy("size", "i", "j").agg(F.sum("part").alias("part")).toPandas())
    out = {}
    for size, rows in cells.groupby("size"):
        square = np.zeros((rows["i"].max() + 1,) * 2)
        square[rows["i"], rows["j"]] = rows["part"]
        out[size] = (square + square.T) / 2 / sizes[size]
    return out


def _fit(vectors: DataFrame, components: int) -> dict[int, Space]:
    totals = (vectors.mapInArrow(_sums, "size int, n long, total array<decimal(38,0)>")
              .select("size", "n", F.posexplode("total").alias("i", "part"))
              .groupBy("size", "i").agg(F.sum("n").alias("n"), F.sum("part").alias("total"))
              .orderBy("size", "i").collect())
    sums = defaultdict(list)
    for r in totals:
        sums[r["size"], r["n"]].append(int(r["total"]))
    spaces = {size: Space(n, *np.array([divmod(s, n) for s in total]).T) for (size, n), total in sums.items()}
    for size, square in _covariance(vectors, "x", {s: v.n for s, v in spaces.items()}, spaces).items():
        spread, axes = np.linalg.eigh(square)
        spread, axes = spread[::-1][:components], axes[:, ::-1][:, :components]
        flat = spread <= spread[0] * len(square) * np.finfo(float).eps
        # A component may point either way; its largest entry is positive here.
        axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
        spaces[size].turn = axes / np.sqrt(np.where(flat, np.nan, spread))
        whole = np.trace(square)
        spaces[size].explained = [0.0 if f else float(e / whole) for e, f in zip(spread, flat, strict=True)]
    return spaces


def _whiten(spaces: dict[int, Space]):
    def run(batches):
        for size, rows, x in _matrices(batches, "x"):
            space = spaces[size]
            off = _deviations(x, space)
            wide = _exact(off, size * max(int(np.abs(off).max()), 1))
            square = [v if v < 1 << 63 else None for v in (wide * wide).sum(axis=1).tolist()]
            white = (off.astype(np.float64) / space.n) @ space.turn
            white = pa.array(white.ravel(), from_pandas=True)
            ends = pa.array(np.arange(len(rows) + 1) * space.turn.shape[1], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(column(rows, c) for c in ("a", "b", "size", "weight")), pa.array(square, pa.int64()),
                 pa.ListArray.from_arrays(ends, white)],
                names=["a", "b", "size", "weight", "deviation", "whitened"])
    return run


def _on_grid(vector: Column, scale: int, offset: int) -> Column:
    return F.transform(vector, lambda c: F.floor(c * scale) + F.lit(offset).cast("long"))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32,
           scale: int = 64, offset: int = 1_000_000, count_copies: bool = True) -> DataFrame:
    """One row per vector: ``vec_id``, ``n`` (vectors fitted on), ``deviation``,
    ``whitened`` and ``explained`` (arrays over the components, by falling
    variance) and ``identity_error``.

    Every entry ``c`` becomes the integer ``floor(scale * c) + offset``.
    ``deviation`` is the exact sum of ``(n * x - total)**2`` over the
    dimensions, null beyond a long. ``identity_error`` is the largest entry by
    which the covariance of all whitened vectors differs from the identity.
    With ``count_copies`` a vector weighs as much as it has copies, otherwise
    each distinct vector weighs one.

    Vectors that are null or empty, or hold null, non-finite or huge entries
    (from 2**40 on), are left out. Repeated rows, and rows without an id, each
    get their result. Vectors of different lengths are fitted apart. Along a
    component without variance, ``whitened`` is null. An empty table gives an
    empty result.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = (vectors.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
            .where(F.size("vector") > 0)
            .where(F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
            .select("vec_id", _on_grid(F.col("vector"), scale, offset).alias("x")))
    # 128 bits stand for a vector where only equality matters.
    same = [F.xxhash64("x").alias("a"), F.xxhash64(F.lit("x"), "x").alias("b")]
    weight = F.count("*") if count_copies else F.max(F.lit(1).cast("long"))
    distinct = stored(rows.groupBy("x").agg(weight.alias("weight"))
                      .select(*same, F.size("x").alias("size"), "weight", "x"), "vectors")
    spaces = _fit(distinct, components)
    white = stored(distinct.mapInArrow(
        _whiten(spaces), "a long, b long, size int, weight long, deviation long, whitened array<double>"), "whitened")
    # Whitened vectors have mean zero, so their products need no centre.
    errors = {}
    for size, square in _covariance(white, "whitened", {s: v.n for s, v in spaces.items()}).items():
        some = np.flatnonzero(np.array(spaces[size].explained) > 0)
        errors[size] = float(np.abs(square[np.ix_(some, some)] - np.eye(len(some))).max(initial=0))
    fits = vectors.sparkSession.createDataFrame(
        [(s, v.n, v.explained, errors[s]) for s, v in spaces.items()],
        "size int, n long, explained array<double>, identity_error double")
    return (rows.select("vec_id", *same).join(white, ["a", "b"]).join(F.broadcast(fits), "size")
            .select("vec_id", "n", "deviation", "whitened", "explained", "identity_error"))
