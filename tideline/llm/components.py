"""Connected components of a graph whose links are rows (union-find)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import stored, table


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links to their smallest node."""
    for batch in batches:
        ends = np.stack([batch.column(0).to_numpy(), batch.column(1).to_numpy()])
        nodes, at = np.unique(ends, return_inverse=True)
        parent = list(range(len(nodes)))
        for a, b in at.reshape(2, -1).T.tolist():
            while parent[a] != a:
                parent[a] = a = parent[parent[a]]
            while parent[b] != b:
                parent[b] = b = parent[parent[b]]
            parent[max(a, b)] = min(a, b)
        root = np.array(parent)
        while (root != root[root]).any():
            root = root[root]
        moved = root != np.arange(len(nodes))
        yield table(a=nodes[moved], b=nodes[root[moved]])


def _settled(edges: DataFrame) -> bool:
    """Whether every node has one link up, to a node that has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(edges.select("b", F.lit(0)))
    return (ends.groupBy("node").agg(F.sum("up").alias("links"), F.min("up").alias("leaf"))
            .where("links > 1 OR (links = 1 AND leaf = 0)").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that links reach from it, for
    every node with a link to another one.

    ``links`` has two columns of longs. Tasks first unite what they hold; then
    each round links the larger neighbours of every node to its smallest one
    (large star), and the smaller ones too (small star), until only such links
    are left, which takes a number of rounds logarithmic in the longest chain.
    No node's links need to fit into a task.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(a.alias("a"), b.alias("b")).where("a != b").mapInArrow(_union_find, "a long, b long")
    edges = stored(edges.distinct(), "links")
    while not _settled(edges):
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a"))
                                            .alias("a"), F.col("low").alias("b"))
        edges = stored(small.distinct(), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` of components after further links between their roots, or
    nodes that had no link. Only these links are united."""
    links = stored(links, "links")
    if links.isEmpty():
        return roots
    more = components(links)
    new = more.select(F.col("node").alias("root"), F.col("root").alias("new"))
    moved = roots.join(new, "root", "left").select("node", F.coalesce("new", "root").alias("root"))
    return stored(moved.union(more), "roots")
