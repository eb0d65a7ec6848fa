"""Approximate nearest neighbours by cross-polytope hashing.

Three rounds of random signs and a fast Hadamard transform rotate a vector
pseudo-randomly; the signed axis nearest to it is its bucket. Each of several
tables uses other signs. A query looks into the buckets of its nearest axes in
every table, and the distances to all it finds there are computed exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.frames import column

ROWS, QUERIES = 20_000, 5_000


def rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation number ``table``; the dimension is filled up to
    a power of two with zeros."""
    n = 1 << max(x.shape[1] - 1, 0).bit_length()
    x = np.pad(x, ((0, 0), (0, n - x.shape[1])))
    signs = np.random.default_rng([table, n]).choice([-1.0, 1.0], (3, n))
    for row in signs:
        x, half = x * row, 1
        while half < n:
            x = x.reshape(len(x), -1, 2, half)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2).reshape(len(x), n)
            half *= 2
        x /= np.sqrt(n)
    return x


def _buckets(tables: int, probes: int):
    """A row per vector, table and bucket: the ``probes`` nearest signed axes."""
    def run(batches):
        for batch in batches:
            vectors = column(batch, "vector")
            size = pc.list_value_length(vectors).to_numpy()
            for n in np.unique(size):
                some = batch.filter(pa.array(size == n))
                x = column(some, "vector").flatten().to_numpy().reshape(-1, n).astype(np.float64)
                for table in range(tables):
                    turned = rotate(x, table)
                    near = np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")
                    for probe in range(min(probes, near.shape[1])):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array((int(n) * 1024 + table) * (1 << 20) + near[:, probe]), column(some, "vec_id"),
                             column(some, "vector")], names=["bucket", "vec_id", "vector"])
    return run


def _nearest(k: int):
    """Exact distances within a bucket; the ``k`` nearest of each query."""
    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(queries):
            x, q = (np.stack(t["vector"].to_numpy(zero_copy_only=False)).astype(np.float64) for t in (rows, queries))
            ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            squares = (x * x).sum(axis=1)
            for i in range(len(q)):
                rough = squares - 2 * (x @ q[i]) + q[i] @ q[i]
                rough[ids == own[i]] = np.inf
                edge = np.partition(rough, k - 1)[k - 1] if len(rough) > k else np.inf
                # Rounding may not push a true neighbour over the edge.
                slack = 1e-9 * (squares.max() + q[i] @ q[i])
                near = np.flatnonzero((rough <= edge + slack) & np.isfinite(rough))
                exact = np.sqrt(((x[near] - q[i]) ** 2).sum(axis=1))
                best = np.lexsort((ids[near], exact))[:k]
                out.append((np.full(len(best), own[i]), ids[near][best], exact[best]))
        parts = [np.concatenate(c) for c in zip(*out, strict=True)] or [np.empty(0, int), np.empty(0, int), np.empty(0)]
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})
    return run


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    kind = "bucket long, vec_id long, vector array<double>"
    index, asked = vectors.mapInArrow(_buckets(tables, 1), kind), queries.mapInArrow(_buckets(tables, probes), kind)
    # Full buckets are cut into blocks; every block of queries sees every
    # block of rows. There is one size per table and axis.
    blocks = (index.groupBy("bucket").agg(F.ceil(F.count("*") / ROWS).cast("int").alias("row_blocks"))
              .join(asked.groupBy("bucket").agg(F.ceil(F.count("*") / QUERIES).cast("int").alias("query_blocks")), "bucket"))
    draw = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = (index.join(blocks, "bucket").withColumn("row_block", draw("row_blocks"))
            .withColumn("query_block", every("query_blocks")))
    right = (asked.join(blocks, "bucket").withColumn("query_block", draw("query_blocks"))
             .withColumn("row_block", every("row_blocks")))
    cell = ["bucket", "row_block", "query_block"]
    keep = [*cell, "vec_id", "vector"]
    return (left.select(*keep).groupBy(*cell).cogroup(right.select(*keep).groupBy(*cell))
            .applyInArrow(_nearest(k), "query_id long, vec_id long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding", tables: int = 4, probes: int = 24) -> DataFrame:
    """The ``k`` nearest vectors found for every query by Euclidean distance:
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Ties go to the smaller id. A vector never finds rows with its own id.
    Vectors that are null, zero or hold null or non-finite components take no
    part, nor do rows without an id; only vectors of equal length meet. Meant
    for vectors of about equal norm. A query that finds fewer than ``k`` looks
    into every bucket.
    """
    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return (df.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
                .where("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity') "
                       "AND NOT isnan(x)) AND exists(vector, x -> x != 0)"))

    def best(found: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
                .withColumn("rank", rank).where(F.col("rank") <= k))

    vectors, queries = usable(vectors), usable(queries)
    found = best(_search(vectors, queries, k, tables, probes))
    full = found.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    rest = _search(vectors, queries.join(full, "vec_id", "left_anti"), k, 1, 1 << 20)
    return best(found.select("query_id", "vec_id", "score").union(rest)).select("query_id", "rank", "vec_id", "score")
