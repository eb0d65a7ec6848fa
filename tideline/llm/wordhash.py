"""Vectorised word hashing for whole text columns.

Texts stay in their Arrow buffer: words (runs of bytes other than white
space) are found and hashed with array operations, about a megabyte at a time,
so memory stays bounded whatever the number or the length of the texts.
Hashes are 64 bit polynomials modulo 2**64, mixed at the end; they are the
same in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64 bit word (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(","), ord(".")]] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True
_DIGIT = np.zeros(256, dtype=bool)
_DIGIT[48:58] = True
_WIDE = np.arange(256) >= 128
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_UP = powers(_BASE, BLOCK + 1)
_DOWN = powers(pow(_BASE, -1, 1 << 64), BLOCK + 1)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts back to back and the offsets between them;
    nulls count as empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds - bounds[0]


def words(raw: np.ndarray, bounds: np.ndarray, lower: bool = False, letters: bool = False, digits: bool = False) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word, and each text's first word.

    With ``letters``, ASCII digits and punctuation separate words too; with
    ``digits`` as well, only punctuation does.
    The last array has one entry more than there are texts, so the words of
    text ``i`` are ``first[i]:first[i + 1]``.
    """
    inside = (_LETTER | _WIDE | (_DIGIT & digits))[raw] if letters else ~_SPACE[raw]
    edge = np.empty(len(raw) + 1, dtype=bool)
    edge[0] = edge[-1] = True
    if len(raw):
        np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    kept = inside[cuts[:-1]] if len(raw) else np.zeros(0, dtype=bool)
    start, end = cuts[:-1][kept], cuts[1:][kept]
    first = np.searchsorted(start, bounds)
    return start, end, _hash_spans(raw, start, end, _LOWER if lower else _BYTES), first


def cuts_before_space(raw: np.ndarray, bounds: np.ndarray) \
        -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each run of white space, and between an ASCII letter
    and a comma or full stop: like ``words``, but the spans cover the texts."""
    space = _SPACE[raw]
    edge = np.zeros(len(raw) + 1, dtype=bool)
    if len(raw):
        edge[1:-1] = (space[1:] & ~space[:-1]) | (_STOP[raw[1:]] & _LETTER[raw[:-1]])
    edge[bounds] = True
    at = np.flatnonzero(edge)
    start, end = at[:-1], at[1:]
    return start, end, _hash_spans(raw, start, end, _BYTES), np.searchsorted(start, bounds)


def span_hashes(raw: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """Hash of the bytes of every span; spans rise and do not overlap."""
    return _hash_spans(raw, start, end, _LOWER if lower else _BYTES)


def _hash_spans(raw, start, end, table) -> np.ndarray:
    out = np.zeros(len(start), dtype=np.uint64)
    at = 0
    while at < len(start):
        low = start[at]
        to = int(np.searchsorted(end, low + BLOCK, side="right"))
        if to == at:
            out[at] = _hash_long(raw[low:end[at]], table)
            at += 1
            continue
        part = raw[low:end[to - 1]]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(table[part] * _UP[:len(part)], out=sums[1:])
        a, b = start[at:to] - low, end[at:to] - low
        out[at:to] = (sums[b] - sums[a]) * _DOWN[a]
        at = to
    return mix(out)


def _hash_long(part, table) -> np.uint64:
    """A word longer than a block, with the value it would have in one."""
    total, scale = 0, 1
    for at in range(0, len(part), BLOCK):
        piece = part[at:at + BLOCK]
        total += int(np.sum(table[piece] * _UP[:len(piece)], dtype=np.uint64)) * scale
        scale = scale * int(_UP[BLOCK]) % (1 << 64)
    return np.uint64(total % (1 << 64))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` consecutive words, in order.

    Runs are over the whole array; callers skip those that cross a text's
    end. Sums are kept per block, so no power grows beyond the table.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(n, dtype=np.uint64)
    step = max(BLOCK - width, 1)
    for at in range(0, n, step):
        part = hashes[at:min(at + step, n) + width - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _UP[:len(part)], out=sums[1:])
        m = len(part) - width + 1
        out[at:at + m] = (sums[width:] - sums[:m]) * _DOWN[:m]
    return mix(out)


def pieces(batch: pa.RecordBatch, text: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes of text."""
    column = batch.column(batch.schema.get_field_index(text))
    lengths = np.asarray(pc.binary_length(column).fill_null(0), dtype=np.int64)
    group = np.cumsum(lengths) // size
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(lengths)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield batch.slice(a, b - a)
