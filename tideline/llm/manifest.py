"""Merkle tree over the documents of a dataset, with a proof for each of them.

A document's place in its group is the rank of its id there. Nothing is sorted
for that: the ids of a group go into compressed bitmaps of 65,536 ids each,
whose counts add up to a directory, and a rank is the directory's entry plus
the bits set before the id. Nodes then meet in arrays of neighbouring slots.
Each array is folded by several levels at once, and its one node takes a slot
of the next, much smaller round.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, stored
from tideline.operators import scan

LOW = 16
SPARSE = 1 << (LOW - 4)
SLOTS = 4096


def make_bitmap(low: np.ndarray) -> bytes:
    """A set of numbers of 16 bits, given in rising order: few as they are,
    many as one bit each."""
    if len(low) < SPARSE:
        return low.astype("<u2").tobytes()
    bits = np.zeros(1 << LOW, dtype=bool)
    bits[low] = True
    return np.packbits(bits, bitorder="little").tobytes()


def members(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < 2 * SPARSE:
        return np.frombuffer(bitmap, "<u2")
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))


def rank(bitmap: bytes, low: np.ndarray) -> np.ndarray:
    """How many members are smaller than each of ``low``."""
    if len(bitmap) < 2 * SPARSE:
        return np.searchsorted(np.frombuffer(bitmap, "<u2"), low)
    data = np.frombuffer(bitmap, np.uint8)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(data), dtype=np.int64)])
    return before[low >> 3] + np.bitwise_count(data[low >> 3] & ((1 << (low & 7)) - 1).astype(np.uint8))


def _bitmaps(batches):
    """The ids of every batch as a bitmap for each group and range of ids."""
    for batch in batches:
        groups = column(batch, "group").dictionary_encode()
        place = column(batch, "place").to_numpy()
        keys = np.unique(np.stack([groups.indices.to_numpy(), place >> LOW, place & ((1 << LOW) - 1)], axis=1), axis=0)
        cuts = np.flatnonzero(np.any(np.diff(keys[:, :2], axis=0), axis=1)) + 1
        parts = [p for p in np.split(keys, cuts) if len(p)]
        yield pa.RecordBatch.from_arrays(
            [groups.dictionary.take(pa.array([p[0, 0] for p in parts], pa.int64())),
             pa.array([p[0, 1] for p in parts], pa.int64()), pa.array([make_bitmap(p[:, 2]) for p in parts], pa.binary())],
            names=["group", "range", "bitmap"])


def _merge(parts: pa.Table) -> pa.Table:
    """One bitmap of all of a range."""
    bits = np.zeros(1 << LOW, dtype=bool)
    for bitmap in parts["bitmap"]:
        bits[members(bitmap.as_py())] = True
    return (parts.select(["group", "range"])[:1]
            .append_column("bitmap", pa.array([make_bitmap(np.flatnonzero(bits))], pa.binary()))
            .append_column("size", pa.array([int(bits.sum())], pa.int64())))


def _place(rows: pa.Table, index: pa.Table) -> pa.Table:
    """Slots instead of ids, for all rows of a range."""
    low = rows["place"].to_numpy() & ((1 << LOW) - 1)
    slot = rank(index["bitmap"][0].as_py(), low) + index["before"][0].as_py()
    return (rows.drop_columns(["range", "place"]).append_column("slot", pa.array(slot, pa.int64()))
            .append_column("n", pa.repeat(index["total"][0], len(rows))))


def place(rows: DataFrame) -> DataFrame:
    """``slot``, the rank of ``place`` among those of its ``group``, and ``n``,
    the number of slots there. Equal places share a slot."""
    ranges = stored(rows.select("group", "place").mapInArrow(_bitmaps, "group string, range long, bitmap binary")
                    .groupBy("group", "range")
                    .applyInArrow(_merge, "group string, range long, bitmap binary, size long"), "bitmaps")
    sizes = ranges.select("group", "range", "size")
    before = scan.running(sizes, ["group"], [F.col("range")], [scan.Agg("before", "sum", F.col("size"), exclusive=True)])
    index = (ranges.select("group", "range", "bitmap")
             .join(before.select("group", "range", F.coalesce("before", F.lit(0)).alias("before")), ["group", "range"])
             .join(sizes.groupBy("group").agg(F.sum("size").alias("total")), "group"))
    rest = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "place"]
    return (rows.withColumn("range", F.shiftright("place", LOW)).groupBy("group", "range")
            .cogroup(index.groupBy("group", "range"))
            .applyInArrow(_place, ", ".join([*rest, "slot long", "n long"])))


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


class Levels:
    """The nodes of one array of slots and all levels above them.

    ``nodes`` may hold several digests for a slot, from different rows with
    one id: these become one node first, in their order.
    """

    def __init__(self, slot: list[int], nodes: list[str], n: int, fan_out: int, span: int):
        self.fan_out, self.shared = fan_out, {}
        for s, node in sorted(set(zip(slot, nodes, strict=True))):
            self.shared.setdefault(s, []).append(node)
        self.first = min(self.shared)
        rows = [[v[0] if len(v) == 1 else digest(*v) for v in self.shared.values()]]
        reach = 1
        while reach < min(n, span):
            rows.append([digest(*rows[-1][i:i + fan_out]) for i in range(0, len(rows[-1]), fan_out)])
            reach *= fan_out
        self.rows = rows

    def path(self, slot: int, node: str) -> list[str]:
        """The siblings before and after a node at every level, in turn."""
        own = self.shared[slot]
        at = own.index(node)
        out = ["".join(own[:at]), "".join(own[at + 1:])] if len(own) > 1 else []
        at = slot - self.first
        for row in self.rows[:-1]:
            run = at - at % self.fan_out
            out += ["".join(row[run:at]), "".join(row[at + 1:run + self.fan_out])]
            at //= self.fan_out
        return out


def climb(node: str, path: list[str]) -> str:
    """The root that a node and its siblings lead to."""
    for i in range(0, len(path), 2):
        node = digest(path[i], node, path[i + 1])
    return node


def _arrays(table, fan_out: int, span: int) -> Levels:
    return Levels(table["slot"].to_pylist(), table["node"].to_pylist(), table["n"][0].as_py(), fan_out, span)


def _fold(fan_out: int, span: int):
    def run(nodes: pa.Table) -> pa.Table:
        n = nodes["n"][0].as_py()
        return pa.table({"group": nodes["group"][:1], "slot": nodes["array"][:1], "n": pa.array([-(-n // span)], pa.int64()),
                         "node": pa.array([_arrays(nodes, fan_out, span).rows[-1][0]])})
    return run


def _paths(fan_out: int, span: int):
    def run(nodes: pa.Table, above: pa.Table) -> pa.Table:
        levels, rest = _arrays(nodes, fan_out, span), above["path"][0].as_py()
        return pa.table({
            "group": nodes["group"], "slot": nodes["slot"], "root": pa.repeat(above["root"][0], len(nodes)),
            "path": pa.array([levels.path(s, d) + rest for s, d in zip(
                nodes["slot"].to_pylist(), nodes["node"].to_pylist(), strict=True)], pa.list_(pa.string()))})
    return run


def _proofs(fan_out: int, span: int):
    def run(rows: pa.Table, above: pa.Table) -> pa.Table:
        levels, rest = _arrays(rows, fan_out, span), above["path"][0].as_py()
        proofs, folded = [], []
        for slot, node, shown in zip(*(rows[c].to_pylist() for c in ("slot", "node", "shown")), strict=True):
            path = levels.path(slot, node) + rest
            proofs.append(digest(*path))
            folded.append(climb(shown, path))
        return pa.table({"doc_id": rows["doc_id"], "leaf": rows["node"],
                         "subroot": pa.repeat(above["subroot"][0], len(rows)),
                         "root": pa.repeat(above["root"][0], len(rows)), "proof_sha256": pa.array(proofs, pa.string()),
                         "folded_root": pa.array(folded, pa.string())})
    return run


def _array(span: int) -> Column:
    return F.floor(F.col("slot") / span).alias("array")


def _above(nodes: DataFrame, most: int, fan_out: int, span: int) -> DataFrame:
    """``root`` of the group and ``path`` to it for every array of ``nodes``,
    of which the largest group has ``most``."""
    arrays = stored(nodes.select("group", "slot", "n", "node", _array(span)).groupBy("group", "array")
                    .applyInArrow(_fold(fan_out, span), "group string, slot long, n long, node string"), "nodes")
    if most <= span:
        return arrays.select("group", F.col("slot").alias("array"), F.col("node").alias("root"),
                             F.array().cast("array<string>").alias("path"))
    above = _above(arrays, -(-most // span), fan_out, span)
    return (arrays.withColumn("array", _array(span)).groupBy("group", "array").cogroup(above.groupBy("group", "array"))
            .applyInArrow(_paths(fan_out, span), "group string, slot long, root string, path array<string>")
            .withColumnRenamed("slot", "array"))


def leaf(*columns: Column) -> Column:
    """SHA-256 of values, each with its length in bytes before it; nulls are
    a single dash."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def prove(docs: DataFrame, columns: list[str], shown: dict[str, Column] | None = None, id_col: str = "doc_id",
          group_col: str = "lang", fan_out: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, its ``leaf``, the ``subroot`` of its
    group, the ``root`` of all, ``proof_sha256`` over its siblings and
    ``folded_root``.

    A leaf is the digest of ``columns``. Leaves of a group stand in the order
    of their ids; every ``fan_out`` neighbours give a node until one is left.
    The groups' nodes, in the order of the groups (null first), give the root
    likewise. ``folded_root`` is what the siblings and the document as
    presented lead to: ``shown`` replaces columns by what is presented. It
    differs from ``root`` for a changed document.

    Documents without an id come last in their group, in the order of their
    digests. Different rows of one group and id become one node first, and
    repeated rows count once but all get their result. An empty table gives an
    empty result.
    """
    span = fan_out
    while span * fan_out <= SLOTS:
        span *= fan_out
    shown = shown or {}
    group = F.col(group_col).cast("string")
    own = leaf(*[F.col(c) for c in columns])
    other = leaf(*[shown.get(c, F.col(c)) for c in columns])
    late = F.lit(1 << 62) + F.conv(F.substring("node", 1, 15), 16, 10).cast("long")
    leaves = stored(docs.select(F.coalesce(F.concat(F.lit("="), group), F.lit("-")).alias("group"),
                                F.col(id_col).cast("long").alias("doc_id"), own.alias("node"), other.alias("shown"))
                    .withColumn("place", F.coalesce("doc_id", late)), "leaves")
    nodes = stored(place(leaves), "placed")
    most = nodes.agg(F.max("n")).first()[0] or 0
    above = _above(nodes, most, fan_out, span)

    # The groups' roots are the leaves of one more tree.
    roots = above.where("array = 0").select("group", F.col("root").alias("node"))
    order = scan.running(roots, [], [F.col("group")], [scan.Agg("slot", "count", F.lit(1), exclusive=True)])
    groups = roots.count()
    top = stored(order.select(F.lit("").alias("group"), F.col("group").alias("name"), "slot",
                              F.lit(groups).cast("long").alias("n"), "node", _array(span)), "groups")
    over = (top.drop("name").groupBy("group", "array")
            .cogroup(_above(top, groups, fan_out, span).groupBy("group", "array"))
            .applyInArrow(_paths(fan_out, span), "group string, slot long, root string, path array<string>"))
    over = top.select("slot", F.col("name").alias("group")).join(
        over.select("slot", F.col("root").alias("whole"), F.col("path").alias("rest")), "slot").drop("slot")
    above = above.join(over, "group").select("group", "array", F.col("root").alias("subroot"),
                                             F.col("whole").alias("root"), F.concat("path", "rest").alias("path"))
    return (nodes.withColumn("array", _array(span)).groupBy("group", "array").cogroup(above.groupBy("group", "array"))
            .applyInArrow(_proofs(fan_out, span), "doc_id long, leaf string, subroot string, root string, "
                                                  "proof_sha256 string, folded_root string"))
