"""Learned operators: held-out accuracy, recall and exact inner steps."""

import itertools
import random

import numpy as np
import pytest

from tests.llm.corpus import SCHEMA, odd_rows, sentence
from tideline.llm import language, neighbours, toxicity
from tideline.llm.components import components


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, 30, lang), lang, None, None, None) for i in range(200) for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = language.train(docs.where("doc_id < 100"))
    got = language.identify(docs.where("doc_id >= 100"), model, carry=["doc_id", "lang"]).collect()
    assert np.mean([r["lang_pred"] == r["row"]["lang"] for r in got]) > 0.98
    odd = {r["row"]["text"]: r for r in language.identify(odd_rows(spark), model, carry=["text"]).collect()}
    for text in ("", None, "!!! 123", " \n\t "):
        assert (odd[text]["lang_pred"], odd[text]["score"]) == ("und", 0.0)
    assert all(0 <= r["score"] <= 1 for r in got)
    nothing = language.train(docs.where("false"))
    assert {r["lang_pred"] for r in language.identify(docs, nothing).collect()} == {"und"}
    assert language.identify(docs.where("false"), model).count() == 0


def test_language_of_texts_without_spaces(spark):
    """Made-up strings of letters of two unspaced scripts, beside spaced texts."""
    rng = random.Random(2)
    run = lambda first, n: "".join(chr(first + rng.randrange(60)) for _ in range(n))
    rows = []
    for i in range(120):
        rows += [(3 * i, run(0x4E00, rng.choice([30, 150, 900])), "zh"), (3 * i + 1, run(0x3041, 400), "ja"),
                 (3 * i + 2, sentence(rng, 30), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 180"))
    assert model.languages == ["en", "ja", "zh"]
    got = language.identify(docs.where("doc_id >= 180"), model, carry=["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == r["row"]["lang"] and r["score"] > 0.5 for r in got)


def test_marginals_equal_the_sum_over_all_paths():
    rng = np.random.default_rng(2)
    moves = np.array([[0.8, 0.2], [0.4, 0.6]])
    first = np.array([0, 6, 6, 9])
    odds = rng.normal(size=9)
    want = []
    for a, b in itertools.pairwise(first):
        total = np.zeros((b - a, 2))
        for path in itertools.product((0, 1), repeat=b - a):
            # The chain starts from either state alike.
            p = (moves[0, path[0]] + moves[1, path[0]]) if path else 0
            for t, state in enumerate(path):
                p *= np.exp(odds[a + t]) if state else 1
                p *= moves[path[t - 1], state] if t else 1
            for t, state in enumerate(path):
                total[t, state] += p
        want += (total[:, 1] / total.sum(axis=1)).tolist()
    assert np.allclose(toxicity.marginals(odds, first, moves), want)
    long = rng.normal(size=1000)
    whole = toxicity.marginals(long, np.array([0, 1000]), moves)
    size, toxicity.BLOCK = toxicity.BLOCK, 1000
    assert np.allclose(toxicity.marginals(long, np.array([0, 1000]), moves), whole)
    toxicity.BLOCK = size


def test_toxic_documents_of_unseen_ids(spark):
    """The insults are invented for the test."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(400):
        words = sentence(rng, 60).split()
        if i % 4 == 0:
            words[10:12] = rng.choices(["grobnik", "Flarnish", "ploopard"], k=2)
        docs.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    docs += [(1000, None), (1001, ""), (None, "x")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    labels = spark.createDataFrame([*labels, (1000, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id % 3 != 1"))
    got = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert len(got) == 403
    for i in range(1, 400, 3):
        assert (got[i]["score"] >= 0.7) == (i % 4 == 0)
    text = dict(docs.collect())[4]
    assert {text[s["start"]:s["end"]].lower() for s in got[4]["spans"]} <= {"grobnik", "flarnish", "ploopard"}
    assert got[1000]["score"] < 0.7
    clean = toxicity.train(docs, labels.where("false"))
    assert all(r["score"] < 0.5 for r in toxicity.score_toxicity(docs, clean).collect())


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 200)]
    links = chain + star + [(5000, 5000), (-3, 7000)]
    random.Random(1).shuffle(links)
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long").repartition(9)).collect()}
    assert got == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 200)} | {7000: -3}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    x = rng.normal(size=(3000, 32)) + 2 * rng.normal(size=(20, 32))[rng.integers(0, 20, 3000)]
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def test_neighbours_recall_and_odd_vectors(spark, vectors):
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    bad = [(100_000, None), (100_100, [0.0] * 32), (100_200, [float("nan")] * 32), (100_300, [None] * 32),
           (100_400, [float("inf")] * 32), (None, rows[0][1]), rows[5], (100_500, [1.0, 0.0])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.where("vec_id % 100 = 0")).collect()
    hits = 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(abs(far[v] - s) < 1e-12 for _, v, s in mine)
        hits += len({v for _, v, _ in mine} & set(np.argsort(far)[:10].tolist()))
    assert {r["query_id"] for r in got} == set(range(0, 3000, 100))
    assert hits >= 0.9 * 300


def test_few_vectors_are_all_found(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0, 0.0]) for i in range(6)], "vec_id long, embedding array<float>")
    got = neighbours.nearest(frame, frame.where("vec_id = 0")).orderBy("rank").collect()
    assert [r["vec_id"] for r in got] == [1, 2, 3, 4, 5]
    assert neighbours.nearest(frame.where("false"), frame.where("false")).count() == 0
