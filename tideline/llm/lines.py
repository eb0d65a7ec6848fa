"""Fuzzy de-duplication of lines across documents.

Lines are compared by their character shingles. One pass hashes a line's
shingles into the bins of a MinHash signature; lines that agree on a band of
it become candidates, exact Jaccard similarity confirms them, and union-find
joins what is linked. A line is first compared with one other of each band.
Lines that this leaves apart, as those of one template, are then compared with
the rest of their bands; those of very full bands are joined by their whole
sets instead, which finds the same links without pairing all of them. Of each
component one line stays, where it occurs first.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.components import components, merged
from tideline.llm.frames import column, keyed, map_texts, stored, table
from tideline.llm.jaccard import SKETCH, WHOLE, parities, unite, whole_sets
from tideline.llm.wordhash import mix, rolling, span_hashes, text_bytes

SHINGLE = 8
BANDS = 12
ROWS = 4
# Lines up to which all of a band are compared with each other.
FULL = 64


def split_lines(raw: np.ndarray, bounds: np.ndarray):
    """Text, number in it, start and end of every line that is not blank."""
    edge = np.zeros(len(raw) + 1, dtype=bool)
    edge[1:] = raw == 10
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    start, end = cuts[:-1], cuts[1:]
    text = np.searchsorted(bounds, start, side="right") - 1
    number = np.arange(len(start)) - np.searchsorted(start, bounds)[text]
    end = end - (raw[end - 1] == 10)
    ink = np.concatenate([[0], np.cumsum(~np.isin(raw, np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)))])
    some = ink[end] > ink[start]
    return text[some], number[some], start[some], end[some]


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle and the number of its line. Lines shorter
    than a shingle are one."""
    sizes = np.array([len(line) for line in lines])
    points = np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = (points.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    line = np.repeat(np.arange(len(lines)), sizes)
    hashes = rolling(points, SHINGLE)
    whole = np.arange(len(hashes)) + SHINGLE <= starts[line[:len(hashes)] + 1]
    hashes, line = hashes[whole], line[:len(hashes)][whole]
    short = np.flatnonzero(sizes < SHINGLE)
    own = mix(np.add.reduceat(points * (np.arange(len(points), dtype=np.uint64) - np.repeat(
        starts[:-1], sizes).astype(np.uint64) + np.uint64(1)), starts[:-1])[short]) if len(short) else hashes[:0]
    return np.concatenate([hashes, own]), np.concatenate([line, short])


def signatures(lines: list[str], bins: int = BANDS * ROWS) -> np.ndarray:
    """One-permutation MinHash: a row of ``bins`` minima per line. Empty bins
    borrow from the next full one."""
    hashes, line = shingle_hashes(lines)
    none = np.uint64((1 << 64) - 1)
    out = np.full(len(lines) * bins, none, dtype=np.uint64)
    slot = ((hashes >> np.uint64(40)) * np.uint64(bins)) >> np.uint64(24)
    np.minimum.at(out, line * bins + slot.astype(np.int64), hashes * np.uint64(0x9E3779B97F4A7C15))
    out = out.reshape(-1, bins)
    twice = np.where(np.concatenate([out, out], axis=1) == none, 2 * bins, np.arange(2 * bins))
    donor = np.minimum.accumulate(twice[:, ::-1], axis=1)[:, ::-1][:, :bins]
    far = (donor - np.arange(bins)).astype(np.uint64)
    return np.take_along_axis(out, donor % bins, axis=1) + far * np.uint64(0xC2B2AE3D27D4EB4F)


def _bands(batch: pa.RecordBatch):
    """A row per band of each distinct line. Lines of one batch that share a
    band are paired here, so a band sends one row for all of them; the others
    go elsewhere, by their band and line together."""
    raw, bounds = text_bytes(column(batch, "text"))
    _, _, start, end = split_lines(raw, bounds)
    hashes, at = np.unique(span_hashes(raw, start, end), return_index=True)
    if not len(hashes):
        return
    data = raw.tobytes()
    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[at], end[at], strict=True)]
    rows = signatures(texts).reshape(len(texts), ROWS, BANDS)
    bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(texts), BANDS)).copy()
    for k in range(ROWS):
        bands = mix(bands * np.uint64(31) + rows[:, k])
    bands, line = bands.ravel(), np.repeat(hashes, BANDS)
    order = np.lexsort((line, bands))
    bands, line = bands[order], line[order]
    head = np.ones(len(bands), dtype=bool)
    head[1:] = bands[1:] != bands[:-1]
    lead = line[np.maximum.accumulate(np.where(head, np.arange(len(head)), 0))]
    yield table(band=np.where(head, bands, line ^ bands), line=line,
                other=pa.array(lead.view(np.int64), mask=head))


def _lines(batch: pa.RecordBatch):
    raw, bounds = text_bytes(column(batch, "text"))
    text, number, start, end = split_lines(raw, bounds)
    text = pa.array(text)
    yield table(line=span_hashes(raw, start, end), key=column(batch, "key").take(text),
                doc_id=column(batch, "doc_id").take(text), number=number.astype(np.int32))


def shingle_arrays(lines: list[str]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every line."""
    hashes, line = shingle_hashes(lines)
    order = np.lexsort((hashes, line))
    hashes, line = hashes[order], line[order]
    new = np.ones(len(line), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (line[1:] != line[:-1])
    hashes, line = hashes[new], line[new]
    return np.split(hashes, np.searchsorted(line, np.arange(1, len(lines))))


def _wanted(batch: pa.RecordBatch):
    """The lines that a document was asked for: text, number of shingles and a
    sketch of them."""
    raw, bounds = text_bytes(column(batch, "text"))
    _, _, start, end = split_lines(raw, bounds)
    hashes = span_hashes(raw, start, end)
    hit = np.flatnonzero(np.isin(hashes, column(batch, "lines").flatten().to_numpy().view(np.uint64)))
    if not len(hit):
        return
    hashes, at = np.unique(hashes[hit], return_index=True)
    data = raw.tobytes()
    texts = [data[a:b].decode("utf-8", "replace") for a, b in zip(start[hit[at]], end[hit[at]], strict=True)]
    sets = shingle_arrays(texts)
    yield table(line=hashes, text=pa.array(texts, pa.string()), n=np.array([len(s) for s in sets]),
                sketch=pa.array([parities(s) for s in sets], pa.list_(pa.int64())))


@lru_cache(maxsize=256)
def shingles(line: str, width: int = SHINGLE) -> frozenset[str]:
    return frozenset(line[i:i + width] for i in range(max(len(line) - width, 0) + 1))


def jaccard(a: str, b: str) -> float:
    """Similarity of two lines' sets of character shingles."""
    x, y = shingles(a), shingles(b)
    both = len(x & y)
    return both / (len(x) + len(y) - both)


def _confirm(least: float, ends: list[str]):
    def run(batches):
        for batch in batches:
            near = [jaccard(a, b) >= least for a, b in zip(
                column(batch, "text").to_pylist(), column(batch, "other_text").to_pylist(), strict=True)]
            yield batch.select(ends).filter(pa.array(near, pa.bool_()))
    return run


def _linked(pairs: DataFrame, texts: DataFrame, least: float, *ends: str) -> DataFrame:
    """The columns ``ends`` of the pairs of ``line`` and ``other`` that are
    similar. Sketches rule out most others before their texts are compared."""
    other = texts.select(*(F.col(c).alias(f"other_{c}") for c in texts.columns))
    unlike = " + ".join(f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH))
    return (pairs.join(texts, "line").join(other, F.col("other") == F.col("other_line"))
            .where(f"{1 + least}D * ({unlike}) <= {1 - least}D * (n + other_n) + 0.001D")
            .select(*ends, "text", "other_text")
            .mapInArrow(_confirm(least, list(ends)), ", ".join(f"{end} long" for end in ends)))


def _sets(batch: pa.RecordBatch):
    yield whole_sets(column(batch, "line"), shingle_arrays(column(batch, "text").to_pylist()))


def _apart(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """The lines, with their roots, of all bands that hold lines not connected
    and not compared: a band of two has compared them. ``size`` is the number
    of lines in the band."""
    members = pairs.select("band", "line").union(pairs.select("band", "other")).distinct()
    placed = members.join(roots, members["line"] == roots["node"], "left").select(
        "band", "line", F.coalesce("root", "line").alias("root"))
    bands = (placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"),
                                        F.count("*").alias("size"))
             .where("low < high AND size > 2").select("band", "size"))
    return placed.join(bands, "band")


def _drop(batch: pa.RecordBatch):
    out, n_lines, n_removed = [], [], []
    for text, drop in zip(column(batch, "text").to_pylist(), column(batch, "drop").to_pylist(), strict=True):
        parts = (text or "").split("\n") if text else []
        gone = set(drop or ())
        out.append(text if not gone else "\n".join(p for i, p in enumerate(parts) if i not in gone))
        n_lines.append(len(parts))
        n_removed.append(len(gone))
    yield pa.RecordBatch.from_arrays(
        [column(batch, "row"), pa.array(n_lines, pa.int64()), pa.array(n_removed, pa.int64()),
         pa.array(out, pa.string())], names=["row", "n_lines", "n_removed", "text"])


def dedupe_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                 carry: list[str] | None = None) -> DataFrame:
    """One row per document: the columns ``carry`` (by default the id) in
    ``row``, ``n_lines``, ``n_removed`` and the ``text`` left.

    Lines end at line feeds. Two lines are linked from a similarity of
    ``least`` on; of all lines linked to each other, exact repeats included,
    the first one stays (smallest document id, then place in the text). Blank
    lines always stay. Null texts stay null. Repeated rows keep the same
    lines.
    """
    rows = docs.select(F.xxhash64(id_col, text_col).alias("key"), F.struct(*(carry or [id_col])).alias("row"),
                       F.col(text_col).alias("text"))
    docs = keyed(docs, id_col, text_col)
    bands = map_texts(docs, _bands, "band long, line long, other long")
    first = F.min("line").over(Window.partitionBy("band"))
    band = F.when(F.col("other").isNull(), F.col("band")).otherwise(F.col("band").bitwiseXOR(F.col("line")))
    pairs = stored(bands.select(band.alias("band"), "line", F.coalesce("other", first).alias("other"))
                   .where("line != other"), "pairs")
    lines = stored(map_texts(docs, _lines, "line long, key long, doc_id long, number int"), "lines")

    asked = pairs.select("line").union(pairs.select("other")).distinct()
    holder = lines.join(asked, "line").groupBy("line").agg(F.min("key").alias("key"))
    texts = stored(map_texts(docs.join(
        holder.groupBy("key").agg(F.collect_list("line").alias("lines")), "key").select("text", "lines"),
        _wanted, "line long, text string, n long, sketch array<long>").dropDuplicates(["line"]), "texts")
    roots = components(_linked(pairs.select("line", "other").distinct(), texts, least, "line", "other"))
    apart = stored(_apart(pairs, roots), "apart")

    few = apart.where(F.col("size") <= FULL)
    rest = few.select("band", F.col("line").alias("other"), F.col("root").alias("other_root"))
    met = few.join(rest, "band").where("line < other AND root != other_root").drop("band", "size").distinct()
    roots = merged(roots, _linked(met, texts, least, "root", "other_root"))
    full = apart.where(F.col("size") > FULL).select("line").distinct()
    left = stored(map_texts(texts.join(full, "line").select("line", "text"), _sets, WHOLE), "whole")
    if not left.isEmpty():
        roots = unite(left, left, roots, round(100 * least, 6))

    placed = (lines.join(roots, lines["line"] == roots["node"], "left")
              .select("key", "doc_id", "number", F.coalesce("root", "line").alias("root")))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key", "number")
    kept = placed.groupBy("root").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    drop = (placed.join(kept, "root").where(place != F.col("kept"))
            .groupBy("key").agg(F.collect_set("number").alias("drop")))
    kind = rows.schema["row"].dataType.simpleString()
    return map_texts(rows.join(drop, "key", "left").select("row", "text", "drop"), _drop,
                     f"row {kind}, n_lines long, n_removed long, text string")
