"""Passages of test sets inside training documents, by Wu-Manber search.

All windows of a test set are searched at once. A table says for every pair of
neighbouring words how far the search may move on, because no window ends
sooner; most positions are never looked at. Where a window may end, the hash of
the last words selects the windows that do, and comparing the words themselves
confirms them. The searches of all texts in a batch move on together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, map_texts
from tideline.llm.wordhash import mix, rolling, text_bytes, words

WIDTH = 10
SHIFT_BITS = 18
STRETCH = 2048
COMPARED = 1 << 16
BLOCK_BYTES = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _split(raw: np.ndarray, bounds: np.ndarray):
    """Start, end and hash of all words and each text's first word. Words are
    runs of ASCII letters, digits and all that is not ASCII; case is ignored
    for ASCII letters."""
    return words(raw, bounds, lower=True, letters=True, digits=True)


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (mix(left * np.uint64(0x9E3779B97F4A7C15) + right) >> np.uint64(64 - SHIFT_BITS)).astype(np.int64)


@dataclass
class Patterns:
    """All windows of ``width`` words: how far each pair of words lets the
    search move on, and first word and item of every window, by its hash."""

    width: int
    shift: np.ndarray
    hashes: np.ndarray
    at: np.ndarray
    item: np.ndarray


@dataclass
class TestSet:
    """Windows by their length, and the words that they are made of."""

    raw: np.ndarray
    start: np.ndarray
    end: np.ndarray
    ids: pa.Array
    patterns: list[Patterns]


def compile_items(ids: pa.Array, texts: pa.Array, width: int = WIDTH) -> TestSet:
    """Search tables for all windows of ``width`` words. Shorter items are a
    window themselves, with a table for each length."""
    raw, bounds = text_bytes(texts)
    start, end, hashes, first = _split(raw, bounds)
    size = np.minimum(np.diff(first), width)
    patterns = []
    for n in np.unique(size[size > 0]).tolist():
        shift = np.full(1 << SHIFT_BITS, max(n - 1, 1), dtype=np.int64)
        at, item = [], np.flatnonzero(size == n)
        for a, b in zip(first[item], first[item + 1], strict=True):
            pairs = _pairs(hashes[a:b - 1], hashes[a + 1:b])
            for before in range(n - 1):
                # With ``before`` words of a window ahead of it, a pair stands so far from the window's end.
                left = n - 2 - before
                np.minimum.at(shift, pairs[before:len(pairs) - left], left)
            at.append(np.arange(a, b - n + 1))
        item = np.repeat(item, [len(x) for x in at])
        at = np.concatenate(at)
        keys = _window_hashes(hashes, at, n)
        order = np.argsort(keys, kind="stable")
        patterns.append(Patterns(n, shift, keys[order], at[order], item[order]))
    return TestSet(_LOWER[raw], start, end, ids, patterns)


def _window_hashes(hashes: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    return rolling(hashes[at[:, None] + np.arange(n)].ravel(), n)[::n]


def _ends(hashes: np.ndarray, first: np.ndarray, patterns: Patterns) -> np.ndarray:
    """Positions of words at which a window may end, found by moving on as far
    as the table allows. Long texts are searched in stretches."""
    n = patterns.width
    if n == 1:
        return np.flatnonzero(np.isin(mix(hashes), patterns.hashes))
    low, high = first[:-1] + n - 1, first[1:]
    parts = np.maximum(-(-(high - low) // STRETCH), 0)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    at = np.repeat(low, parts) + nth * STRETCH
    stop = np.minimum(at + STRETCH, np.repeat(high, parts))
    out = [at[:0]]
    while len(at):
        step = patterns.shift[_pairs(hashes[at - 1], hashes[at])]
        out.append(at[step == 0])
        at = at + np.maximum(step, 1)
        inside = at < stop
        at, stop = at[inside], stop[inside]
    return np.concatenate(out)


def _equal(raw, start, end, at, tests: TestSet, other, n: int) -> np.ndarray:
    """Whether the ``n`` words from ``at`` on are those of the test set from
    ``other`` on, byte for byte."""
    mine, theirs = (x[:, None] + np.arange(n) for x in (at, other))
    size = end[mine] - start[mine]
    same = (size == tests.end[theirs] - tests.start[theirs]).all(axis=1)
    size = size[same].ravel()
    within = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    a = _LOWER[raw[np.repeat(start[mine[same]].ravel(), size) + within]]
    b = tests.raw[np.repeat(tests.start[theirs[same]].ravel(), size) + within]
    window = np.repeat(np.repeat(np.arange(same.sum()), n), size)
    same[same] = np.bincount(window, a != b, same.sum()) == 0
    return same


def _hits(raw, start, end, hashes, first, tests: TestSet, patterns: Patterns) -> tuple[np.ndarray, np.ndarray]:
    """First word and item of every occurrence of a window."""
    n = patterns.width
    at = _ends(hashes, first, patterns) - n + 1
    keys = _window_hashes(hashes, at, n) if len(at) else hashes[:0]
    low, high = (np.searchsorted(patterns.hashes, keys, side=s) for s in ("left", "right"))
    found = [(at[:0], at[:0])]
    total = np.cumsum(high - low)
    for cut in range(0, int(total[-1]) if len(total) else 0, COMPARED):
        pair = np.arange(cut, min(cut + COMPARED, total[-1]))
        k = np.searchsorted(total, pair, side="right")
        entry = high[k] - (total[k] - pair)
        same = _equal(raw, start, end, at[k], tests, patterns.at[entry], n)
        found.append((at[k][same], patterns.item[entry[same]]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _lists(row: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """A list for every row from values in the order of rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _search(tests: TestSet):
    """Add what is found to the spans of words and the items of every document."""
    def work(batch):
        raw, bounds = text_bytes(column(batch, "text"))
        start, end, hashes, first = _split(raw, bounds)
        old, items = column(batch, "spans"), column(batch, "items")
        edge = np.zeros(len(hashes) + 1, dtype=np.int64)
        of = first[pc.list_parent_indices(old).to_numpy()]
        np.add.at(edge, of + old.flatten().field("start").to_numpy(), 1)
        np.add.at(edge, of + old.flatten().field("end").to_numpy(), -1)
        row, item = [pc.list_parent_indices(items).to_numpy()], [items.flatten().to_numpy()]
        for patterns in tests.patterns:
            at, found = _hits(raw, start, end, hashes, first, tests, patterns)
            np.add.at(edge, at, 1)
            np.add.at(edge, at + patterns.width, -1)
            named = tests.ids.take(pa.array(found))
            known = named.is_valid().to_numpy(zero_copy_only=False)
            row.append(np.searchsorted(first, at[known], side="right") - 1)
            item.append(named.drop_null().to_numpy())
        hit = np.cumsum(edge)[:-1] > 0
        of = np.repeat(np.arange(len(batch)), np.diff(first))
        new = np.ones(len(hit) + 1, dtype=bool)
        new[1:-1] = (hit[1:] != hit[:-1]) | (of[1:] != of[:-1])
        cuts = np.flatnonzero(new)
        a, b = cuts[:-1][hit[cuts[:-1]]], cuts[1:][hit[cuts[:-1]]]
        spans = pa.StructArray.from_arrays([pa.array(a - first[of[a]]), pa.array(b - first[of[a]])], ["start", "end"])
        both = np.unique(np.stack([np.concatenate(row), np.concatenate(item)]), axis=1)
        yield pa.RecordBatch.from_arrays(
            [column(batch, "row"), column(batch, "text"), pa.array(np.diff(first)), _lists(of[a], spans, len(batch)),
             _lists(both[0], pa.array(both[1]), len(batch))], names=["row", "text", "n_words", "spans", "items"])
    return work


def find_items(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", width: int = WIDTH,
               carry: list[str] | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: the columns ``carry`` (by default the id) in
    ``row``, ``n_words``, ``n_hit``, the ``spans`` of words that test items
    cover (positions, end exclusive) and the ``items`` found there.

    An item is found where ``width`` consecutive words of it stand in the
    document, or all its words if it has fewer. Null and empty texts have no
    words. Items without an id count as hits but are not listed; rows that
    repeat an item's id add to that item. Repeated documents each get their
    result. Without items nothing is hit; without documents the result is
    empty.

    The test set goes to the tasks in blocks of about ``block_bytes``, all of
    which see every document in one pass.
    """
    tests = tests.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text"))
    size = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    found = docs.select(F.struct(*(carry or [id_col])).alias("row"), F.col(text_col).alias("text"),
                        F.array().cast("array<struct<start:long,end:long>>").alias("spans"),
                        F.array().cast("array<long>").alias("items"))
    kind = (f"row {found.schema['row'].dataType.simpleString()}, text string, n_words long, "
            "spans array<struct<start:long,end:long>>, items array<long>")
    for block in range(blocks):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        items = part.toArrow().combine_chunks()
        tests_here = compile_items(*(pa.concat_arrays(items[c].chunks or [pa.array([], items[c].type)])
                                     for c in ("item", "text")), width)
        found = map_texts(found, _search(tests_here), kind)
    covered = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row", "n_words", covered.alias("n_hit"), "spans", "items")
