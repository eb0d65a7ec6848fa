"""Token counts of documents, exact for texts of any length.

Usual documents are encoded at once. Huge ones are encoded in overlapping
chunks with offsets: inside an overlap both encodings settle to the same
tokens, and the chunks are spliced at a common boundary next to white space,
which the tokenizer never crosses. Where an overlap holds no such boundary it
is widened.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, map_texts
from tideline.llm.tokens import load, word_ids
from tideline.llm.wordhash import text_bytes

CHUNK = 32_768
OVERLAP = 256
_WORD = re.compile(r"(?<=[ \t\n\r\f\v])[A-Za-z0-9]")


def _boundary(text: str, low: int, left, right, base: int) -> tuple[int, int] | None:
    """Tokens of ``left`` before, and of ``right`` from, a common boundary.

    The boundary is the start of a word after white space at which both
    encodings start a token, with the token before and after it in common:
    from there on neither depends on where its chunk began or ended.
    """
    a = {(s + low, e + low, t): i for i, ((s, e), t) in enumerate(zip(left.offsets, left.ids, strict=True))}
    b = [(s + base, e + base, t) for (s, e), t in zip(right.offsets, right.ids, strict=True)]
    for j in range(1, len(b)):
        i = a.get(b[j])
        if i and a.get(b[j - 1]) == i - 1 and i + 1 < len(a) and _WORD.match(text, b[j][0]):
            return i, j
    return None


def count_spliced(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of one text, encoding at most a few chunks at a time."""
    encode = lambda a, b: tokenizer.encode(text[a:b], add_special_tokens=False)
    total, skip, start, size, wide = 0, 0, 0, chunk, overlap
    left = encode(0, size + wide)
    while start + size + wide < len(text):
        middle = start + size
        right = encode(middle, middle + chunk + overlap)
        found = _boundary(text, start, left, right, middle)
        if found is None:
            wide *= 2
            left = encode(start, start + size + wide)
            continue
        total += found[0] - skip
        start, size, wide, left, skip = middle, chunk, overlap, right, found[1]
    return total + len(left) - skip


def _count(path: str, chunk: int):
    def work(batch):
        texts = column(batch, "text")
        raw, bounds = text_bytes(texts)
        size = np.diff(bounds)
        huge = np.flatnonzero(size > chunk)
        usual = size <= chunk
        short = np.concatenate([[0], np.cumsum(size * usual)])
        counts, _ = word_ids(path, want_ids=False)(raw[np.repeat(usual, size)], short)
        for i in huge.tolist():
            counts[i] = count_spliced(load(path), texts[i].as_py(), chunk)
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(size), pa.array(counts)],
                                         names=["doc_id", "n_bytes", "n_tokens"])
    return work


def _count_pieces(path: str):
    """Counts by the library for one sentencepiece model file."""
    def work(batch):
        from sentencepiece import SentencePieceProcessor
        texts = column(batch, "text").fill_null("")
        ids = SentencePieceProcessor(model_file=path).encode(texts.to_pylist(), num_threads=1)
        yield pa.RecordBatch.from_arrays(
            [column(batch, "doc_id"), pa.array(np.diff(text_bytes(texts)[1])),
             pa.array([len(x) for x in ids], pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])
    return work


def token_counts(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text", limit: int = 2048, chunk: int = CHUNK) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    ``tokenizer`` is a file that every executor can read, by default the word
    vocabulary in ``$TOKENIZER_DIR``; a ``.model`` file is read by
    sentencepiece. No tokens are added at a text's ends. Null and empty texts
    have no bytes and no tokens; an empty table gives an empty result.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    work = _count_pieces(path) if path.endswith(".model") else _count(path, chunk)
    counts = map_texts(docs, work, "doc_id long, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
