"""Token ids of many texts, each distinct word encoded once.

A tokenizer that splits at white space gives a word the same ids wherever it
stands, so texts are cut before every run of white space (and between a
letter and a comma or full stop), each distinct cut is encoded once per
worker process, and the rest is look-up. Texts with white space beyond ASCII,
where such a cut could change the split, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np

from tideline.llm.wordhash import cuts_before_space

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ODD_SPACE = re.compile(r"[^\S \t\n\r\f\v]|[᠎​⁠﻿]")
_ODD_LEAD = np.zeros(256, dtype=bool)
_ODD_LEAD[[0x1C, 0x1D, 0x1E, 0x1F, 0xC2, 0xE1, 0xE2, 0xE3, 0xEF]] = True
_LOADED: dict[tuple, object] = {}


def load(path: str):
    """The tokenizer of a file, read once per process; one thread, since a
    task has one core."""
    if path not in _LOADED:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        _LOADED[path] = Tokenizer.from_file(path)
    return _LOADED[path]


def encoder(path: str):
    """A function from texts to id lists, special strings read as tokens.

    Plain byte-level vocabularies, whose merges follow the order of ids, run
    on tiktoken, which gives the same ids several times faster.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    split, vocab = spec["pre_tokenizer"] or {}, spec["model"]["vocab"]
    if spec["normalizer"] or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
        tokenizer = load(path)
        return lambda texts: [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    import tiktoken
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    odd = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(odd)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in special}
    own = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    return lambda texts: [own.encode(t, allowed_special="all") for t in texts]


def word_ids(path: str, want_ids: bool = True) -> "WordIds":
    """The process's word memory for a tokenizer file, kept between tasks."""
    key = (path, want_ids)
    if key not in _LOADED:
        _LOADED[key] = WordIds(encoder(path), want_ids)
    return _LOADED[key]


class WordIds:
    """Counts and ids of texts by way of their distinct words.

    ``limit`` bounds the words that are remembered; beyond it the memory
    starts anew, which costs time and changes nothing else.
    """

    def __init__(self, encode, want_ids: bool = True, limit: int = 1_500_000):
        self.encode, self.want_ids, self.limit = encode, want_ids, limit
        self._forget()

    def _forget(self):
        self.known = np.empty(0, dtype=np.uint64)
        self.size = np.empty(0, dtype=np.int32)
        self.at = np.empty(0, dtype=np.int64)
        self.flat = np.empty(0, dtype=np.uint32)

    def _learn(self, hashes, spans, raw):
        """Encode new words; ``spans`` holds one place of each, ``hashes`` rise."""
        data, ids = raw.tobytes(), []
        for i in range(0, len(hashes), 4096):
            ids += self.encode([data[a:b].decode("utf-8", "replace") for a, b in spans[i:i + 4096].tolist()])
        size = np.fromiter(map(len, ids), dtype=np.int32, count=len(ids))
        to = np.searchsorted(self.known, hashes)
        if self.want_ids:
            self.at = np.insert(self.at, to, len(self.flat) + np.cumsum(size) - size)
            new = np.fromiter((t for x in ids for t in x), dtype=np.uint32, count=int(size.sum()))
            self.flat = np.concatenate([self.flat, new])
        self.known = np.insert(self.known, to, hashes)
        self.size = np.insert(self.size, to, size)

    def _find(self, hashes):
        place = np.minimum(np.searchsorted(self.known, hashes), max(len(self.known) - 1, 0))
        found = self.known[place] == hashes if len(self.known) else np.zeros(len(hashes), dtype=bool)
        return place, found

    def __call__(self, raw: np.ndarray, bounds: np.ndarray):
        """Token count of every text, and all ids back to back (or None)."""
        start, end, hashes, first = cuts_before_space(raw, bounds)
        distinct, sample, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        spans = np.stack([start, end], axis=1)[sample]
        if len(self.known) > self.limit:
            self._forget()
        place, found = self._find(distinct)
        if not found.all():
            self._learn(distinct[~found], spans[~found], raw)
            place, _ = self._find(distinct)
        size = self.size[place][inverse]
        total = np.concatenate([[0], np.cumsum(size, dtype=np.int64)])
        counts, ids = total[first[1:]] - total[first[:-1]], None
        if self.want_ids:
            ids = self.flat[np.repeat(self.at[place][inverse] - total[:-1], size) + np.arange(total[-1])]
        return self._whole(raw, bounds, counts, ids)

    def _whole(self, raw, bounds, counts, ids):
        """Put in the texts whose white space forbids cutting, encoded whole."""
        hits = np.searchsorted(bounds, np.flatnonzero(_ODD_LEAD[raw]), side="right") - 1
        redo = {}
        for i in np.unique(hits).tolist():
            text = raw[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace")
            if _ODD_SPACE.search(text):
                redo[i] = np.array(self.encode([text])[0], dtype=np.uint32)
        if redo:
            if ids is not None:
                parts = np.split(ids, np.cumsum(counts)[:-1])
                ids = np.concatenate([redo.get(i, part) for i, part in enumerate(parts)])
            counts = counts.copy()
            for i, own in redo.items():
                counts[i] = len(own)
        return counts, ids
