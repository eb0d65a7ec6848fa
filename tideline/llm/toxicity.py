"""Toxic spans by a linear-chain conditional random field.

Labels say which documents are toxic, not which words. Words that occur far
more often in toxic documents than in clean ones label the tokens; the field
is fitted to these tokens and then tags every text. Forward-backward marginals
give each word's chance of belonging to a toxic span, and these chances give
the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.frames import column, map_texts
from tideline.llm.sampling import sample_per_label
from tideline.llm.wordhash import mix, span_hashes, text_bytes, words

BLOCK = 128


PREFIXES = (4, 5, 6)


@dataclass
class ToxicityModel:
    """``weights`` of the traits with the (sorted) ``hashes``, the ``bias`` of
    every word, the transitions between clean and toxic, and the weights of a
    document's score."""
    hashes: np.ndarray
    weights: np.ndarray
    bias: float
    moves: np.ndarray
    score: np.ndarray

    def emissions(self, traits: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.hashes, traits), len(self.hashes) - 1)
        return self.bias + np.where(self.hashes[place] == traits, self.weights[place], 0.0).sum(axis=0)


def word_traits(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end and traits of every word, and each text's first word. The
    traits are hashes of the word and of its first few bytes, in lower case."""
    start, end, hashes, first = words(raw, bounds, lower=True, letters=True)
    heads = [mix(span_hashes(raw, start, np.minimum(end, start + n), lower=True) + np.uint64(n)) for n in PREFIXES]
    return start, end, np.stack([hashes, *heads]), first


def _blocks(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the words of each text into blocks: start, text and index in it."""
    blocks = -(-np.diff(first) // BLOCK)
    text = np.repeat(np.arange(len(blocks)), blocks)
    index = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return first[text] + index * BLOCK, text, index


def marginals(emissions: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Chance of the toxic state for every word, exact for texts of any length.

    ``emissions`` are the words' log odds, ``moves`` the transitions. Messages
    are kept as odds of toxic to clean. Each block of words is first reduced
    to one transfer matrix, all blocks at once; messages then travel from
    block to block and, again for all blocks at once, from word to word.
    """
    if not len(emissions):
        return np.empty(0)
    (stay, turn), (calm, go) = moves
    start, text, index = _blocks(first)
    at = start + np.arange(BLOCK)[:, None]
    inside = at < np.minimum(first[text + 1], start + BLOCK)
    odds = np.exp(np.clip(emissions, -15, 15))[np.minimum(at, len(emissions) - 1)]

    own = np.ones((2, 2, len(start))) * np.eye(2)[:, :, None]
    for t in range(BLOCK):
        clean = own[:, 0] * stay + own[:, 1] * calm
        toxic = (own[:, 0] * turn + own[:, 1] * go) * odds[t]
        own = np.where(inside[t], np.stack([clean, toxic], axis=1), own)
        if t % 16 == 15:
            own /= own.sum(axis=(0, 1))

    ahead, back = np.ones(len(start)), np.ones(len(start))
    order = np.argsort(index, kind="stable")
    levels = np.split(order, np.searchsorted(index[order], np.arange(1, index.max() + 1)))
    for level in levels[1:]:
        m, odd = own[:, :, level - 1], ahead[level - 1]
        ahead[level] = (m[0, 1] + odd * m[1, 1]) / (m[0, 0] + odd * m[1, 0])
    for level in reversed(levels[1:]):
        m, odd = own[:, :, level], back[level]
        back[level - 1] = (m[1, 0] + m[1, 1] * odd) / (m[0, 0] + m[0, 1] * odd)

    chance = np.empty((BLOCK, len(start)))
    for t in range(BLOCK):
        ahead = odds[t] * (turn + ahead * go) / (stay + ahead * calm)
        chance[t] = ahead
    for t in range(BLOCK - 1, -1, -1):
        chance[t] *= back
        seen = odds[t] * back
        back = np.where(inside[t], (calm + go * seen) / (stay + turn * seen), back)
    chance /= 1 + chance
    return chance.T[inside.T]


def _features(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: 1, its highest chance and the log of its expected toxic words."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    top = np.zeros(len(first) - 1)
    np.maximum.at(top, text, chance)
    return np.stack([np.ones_like(top), top, np.log1p(np.bincount(text, chance, len(top)))], axis=1)


def _fit_field(traits, marked, tags, first, rounds: int = 25) -> ToxicityModel:
    """Raise the field's likelihood by damped Newton steps on each weight.

    ``marked`` traits have a weight of their own; the rest share the bias.
    """
    place = np.minimum(np.searchsorted(marked, traits), len(marked) - 1)
    slot = np.where(marked[place] == traits, place, len(marked))
    # Transitions are the smoothed frequencies of neighbouring tags.
    inner = np.ones(len(tags), dtype=bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    pair = (2 * tags[:-1] + tags[1:])[inner[1:]].astype(int)
    moves = np.bincount(pair, minlength=4).reshape(2, 2) + 1.0
    moves /= moves.sum(axis=1, keepdims=True)
    total = lambda x: sum(np.bincount(row, x, len(marked) + 1)[:-1] for row in slot)
    model = ToxicityModel(marked, np.zeros(len(marked)), 0.0, moves, np.zeros(3))
    aim = total(tags)
    for _ in range(rounds):
        chance = marginals(model.emissions(traits), first, moves)
        sure = chance * (1 - chance)
        step = (aim - total(chance) - 0.1 * model.weights) / (total(sure) + 0.1)
        model.weights = model.weights + np.clip(step / len(traits), -1, 1)
        model.bias += float(np.clip((tags - chance).sum() / (sure.sum() + 1), -1, 1))
    return model


def _fit_score(x: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Logistic regression with a weak prior, by Newton steps; both labels
    weigh the same."""
    weight = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1)) * len(toxic)
    out = np.zeros(x.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        slope = x.T @ (x * (weight * chance * (1 - chance))[:, None]) + np.eye(len(out))
        out += np.clip(np.linalg.solve(slope, x.T @ (weight * (toxic - chance)) - out), -5, 5)
    return out


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", per_label: int = 1_000, most_bytes: int = 20_000) -> ToxicityModel:
    """Fit on a bounded sample of labelled documents: about ``per_label`` toxic
    and as many clean ones, none longer than ``most_bytes``, each text once.

    Rows without id or label are left out. Without any toxic document every
    text scores low.
    """
    labels = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).dropna().distinct()
    chosen = F.broadcast(sample_per_label(labels, "id", "toxic", per_label))  # bounded by per_label
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .where(F.octet_length("text") <= most_bytes).join(chosen, "id")
            .select("text", "toxic").distinct().orderBy(F.xxhash64("text"), "toxic").toPandas())
    toxic = rows["toxic"].to_numpy() == 1
    _, _, traits, first = word_traits(*text_bytes(pa.array(rows["text"], pa.string())))
    text = np.tile(np.repeat(np.arange(len(rows)), np.diff(first)), len(traits))
    distinct, trait = np.unique(traits, return_inverse=True)
    once = np.unique(trait.ravel() * len(rows) + text)
    held, by = np.divmod(once, max(len(rows), 1))
    bad = np.bincount(held[toxic[by]], minlength=len(distinct))
    good = np.bincount(held[~toxic[by]], minlength=len(distinct))
    # A trait marks a word as toxic if 3 % of the toxic documents have it and
    # it is 8 times as common there as in clean ones.
    marks = (bad >= max(5, 0.03 * toxic.sum())) & (
        (bad + 0.5) / (toxic.sum() + 1) > 8 * (good + 0.5) / ((~toxic).sum() + 1))
    tags = (marks[trait].reshape(traits.shape).any(axis=0) & toxic[text[:traits.shape[1]]]).astype(float)
    if not tags.any():
        return ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), -8.0, np.full((2, 2), 0.5), np.array([-3.0, 0, 0]))
    shown = marks | (bad + good >= 0.05 * len(rows))
    model = _fit_field(traits, distinct[shown], tags, first)
    chance = marginals(model.emissions(traits), first, model.moves)
    model.score = _fit_score(_features(chance, first), toxic)
    return model


def _tag(model: ToxicityModel, least: float):
    def work(batch):
        raw, bounds = text_bytes(column(batch, "text"))
        start, end, traits, first = word_traits(raw, bounds)
        chance = marginals(model.emissions(traits), first, model.moves)
        score = 1 / (1 + np.exp(-np.clip(_features(chance, first) @ model.score, -30, 30)))
        spans = [[] for _ in range(len(bounds) - 1)]
        letters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        hits = np.flatnonzero(chance >= least)
        for i, row in zip(hits.tolist(), (np.searchsorted(first, hits, side="right") - 1).tolist(), strict=True):
            a, b = (int(letters[at] - letters[bounds[row]]) for at in (start[i], end[i]))
            spans[row].append({"start": a, "end": b, "chance": float(chance[i])})
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("chance", pa.float64())]))
        yield pa.RecordBatch.from_arrays([column(batch, "doc_id"), pa.array(score), pa.array(spans, kind)],
                                         names=["doc_id", "score", "spans"])
    return work


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   least: float = 0.5) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` (0 to 1) and ``spans``, the
    character offsets of words whose chance is at least ``least``.

    Null and empty texts score as texts without an offending word. Letters
    are compared without regard to ASCII case.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return map_texts(docs, _tag(model, least),
                     "doc_id long, score double, spans array<struct<start:long,end:long,chance:double>>")
