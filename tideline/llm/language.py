"""Language identification by known words, then by ever shorter n-grams.

A known word scores by its log frequency in each language. An unseen word
backs off: the longest n-grams of it that the model knows score instead, down
to single characters. Scripts without spaces give long runs of letters: these are
learned in pieces of ``LONG`` letters and weigh as much as so many words.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.frames import column, map_texts
from tideline.llm.sampling import sample_per_label
from tideline.llm.wordhash import mix, rolling, text_bytes, words

LONGEST = 4
LONG = 100


@dataclass
class Table:
    """Sorted hashes and, for each, its log frequency in every language."""
    hashes: np.ndarray
    scores: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return place, self.hashes[place] == hashes


@dataclass
class LanguageModel:
    languages: list[str]
    words: Table
    grams: dict[int, Table]


def _table(hashes: np.ndarray, langs: np.ndarray, counts: np.ndarray, n_langs: int) -> Table:
    distinct, at = np.unique(hashes, return_inverse=True)
    seen = np.zeros((max(len(distinct), 1), n_langs))
    np.add.at(seen, (at, langs), counts)
    share = np.log((seen + 0.2) / (seen.sum(axis=0) + 0.2 * len(seen)))
    # What all languages share tells nothing apart; it is taken out.
    share -= share.mean(axis=1, keepdims=True)
    return Table(distinct if len(distinct) else np.zeros(1, np.uint64), share.astype(np.float32))


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of marked words, hashed, and where each word starts."""
    marked = [f"<{t}>" for t in texts]
    points = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(t) for t in marked], dtype=np.int64)])
    return mix(points.astype(np.uint64) + np.uint64(1)), starts


def _grams(points, starts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and word of every n-gram that lies within a word."""
    word = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    hashes = rolling(points, n)
    at = np.arange(len(hashes))
    whole = at + n <= starts[word[:len(hashes)] + 1]
    return hashes[whole], word[:len(hashes)][whole]


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          per_language: int = 2_000, most_words: int = 40_000) -> LanguageModel:
    """Fit on a bounded sample: about ``per_language`` documents of each
    language (rows without text or language are left out), of which the
    ``most_words`` commonest words of each language are kept. Both bounds hold
    whatever the size of the corpus."""
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sample = sample_per_label(rows.select(id_col, lang_col, text_col), id_col, lang_col, per_language)
    runs = sample.select(F.col(lang_col).alias("lang"),
                         F.explode(F.split(F.lower(text_col), r"[\x00-\x60\x7b-\x7f]+")).alias("run"))
    pieces = F.regexp_extract_all("run", F.lit("(?s).{1,%d}" % LONG), F.lit(0))
    counts = runs.select("lang", F.explode(pieces).alias("word")).groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    top = counts.withColumn("rank", rank).where(F.col("rank") <= most_words).toPandas()
    languages = sorted(top["lang"].unique())
    if not languages:
        return LanguageModel([], Table(np.empty(0, np.uint64), np.empty((0, 0))), {})
    lang = np.searchsorted(languages, top["lang"])
    count, texts = top["count"].to_numpy(), top["word"].tolist()
    hashes = words(*text_bytes(pa.array(texts, pa.string())))[2]
    known = count > 1
    grams, (points, starts) = {}, _letters(texts)
    for n in range(1, LONGEST + 1):
        gram, word = _grams(points, starts, n)
        grams[n] = _table(gram, lang[word], count[word], len(languages))
    return LanguageModel(languages, _table(hashes[known], lang[known], count[known], len(languages)), grams)


def _score_unseen(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Mean score of a word's longest known n-grams, word by word."""
    out = np.zeros((len(texts), len(model.languages)), dtype=np.float32)
    points, starts = _letters(texts)
    open_ = np.ones(len(texts), dtype=bool)
    for n in range(LONGEST, 0, -1):
        gram, word = _grams(points, starts, n)
        asked = open_[word]
        gram, word = gram[asked], word[asked]
        place, found = model.grams[n].find(gram)
        word, place = word[found], place[found]
        hits = np.bincount(word, minlength=len(texts))
        for k in range(len(model.languages)):
            out[:, k] += np.bincount(word, model.grams[n].scores[place, k], len(texts)) / np.maximum(hits, 1)
        open_ &= hits == 0
    return out * (1 + np.diff(starts) // (LONG + 3))[:, None].astype(np.float32)


def _has_letter(text: str | None) -> bool:
    return any(c.isalpha() for c in text or "")


def _predict(model: LanguageModel):
    def work(batch):
        texts = column(batch, "text")
        raw, bounds = text_bytes(pc.utf8_lower(texts))
        start, end, hashes, first = words(raw, bounds, letters=True)
        distinct, sample, at = np.unique(hashes, return_index=True, return_inverse=True)
        place, found = model.words.find(distinct)
        scores = model.words.scores[place]
        data, unseen = raw.tobytes(), np.flatnonzero(~found)
        for i in range(0, len(unseen), 50_000):
            part = unseen[i:i + 50_000]
            scores[part] = _score_unseen(model, [
                data[a:b].decode("utf-8", "replace")
                for a, b in zip(start[sample[part]], end[sample[part]], strict=True)])
        row = np.repeat(np.arange(len(first) - 1), np.diff(first))
        totals = np.stack([np.bincount(row, scores[at, k], len(first) - 1)
                           for k in range(len(model.languages))], axis=1)
        chance = np.exp(totals - totals.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        best = chance.argmax(axis=1)
        letter = np.array([_has_letter(t.as_py()) for t in texts], dtype=bool)
        lang = [model.languages[k] if ok else "und" for k, ok in zip(best, letter, strict=True)]
        score = np.where(letter, chance[np.arange(len(best)), best], 0.0)
        yield pa.RecordBatch.from_arrays([column(batch, "row"), pa.array(lang, pa.string()), pa.array(score)],
                                         names=["row", "lang_pred", "score"])
    return work


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """One row per document: the columns ``carry`` (by default ``doc_id``) in
    ``row``, ``lang_pred``, and ``score``, the chance of that language among
    the learned ones.

    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if no language was learned; equal chances go to the first
    language in alphabetical order.
    """
    docs = docs.select(F.struct(*(carry or ["doc_id"])).alias("row"), F.col(text_col).alias("text"))
    if not model.languages:
        return docs.select("row", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["row"].dataType.simpleString()
    return map_texts(docs, _predict(model), f"row {kind}, lang_pred string, score double")
