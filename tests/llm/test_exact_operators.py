"""Whitening, manifest and test set search against plain versions."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import odd_rows, sentence
from tideline.llm import contamination, manifest, whitening


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(300, 12)) @ rng.normal(size=(12, 12))).tolist()
    rows = [(i, v) for i, v in enumerate(x)] + [(1000 + i, x[0]) for i in range(200)] + [(3, x[3]), (None, x[5])]
    bad = [(2000, None), (2001, [None] + x[0][1:]), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12), (2004, [])]
    frame = spark.createDataFrame(rows + bad, "vec_id long, embedding array<double>").repartition(5)
    grid = np.floor(np.array([v for _, v in rows]) * 64).astype(int) + 1_000_000
    n, total = len(grid), grid.sum(axis=0)
    centred = (n * grid - total) / n
    spread, axes = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(frame, components=5).collect()
    assert len(got) == n
    want = {}
    for (i, _), off, y in zip(rows, n * grid - total, centred, strict=True):
        want.setdefault(i, (int((off * off).sum()), y @ axes[:, ::-1][:, :5] / np.sqrt(spread[::-1][:5])))
    for r in got:
        assert (r["n"], r["deviation"]) == (n, want[r["vec_id"]][0])
        assert np.allclose(np.abs(r["whitened"]), np.abs(want[r["vec_id"]][1]), atol=1e-9)
        assert np.allclose(r["explained"], spread[::-1][:5] / spread.sum(), rtol=1e-9)
        assert r["identity_error"] < 1e-9
    once = whitening.whiten(frame, count_copies=False).first()
    assert once["n"] == 300
    assert whitening.whiten(frame.where("false")).count() == 0


def test_vectors_without_variance_or_of_two_lengths(spark):
    rows = [(i, [1.0, float(i), 1e9 * i]) for i in range(4)] + [(10, [5.0]), (11, [5.0])]
    got = {r["vec_id"]: r for r in
           whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == 6
    assert (got[10]["n"], got[10]["deviation"], got[10]["whitened"], got[10]["explained"]) == (2, 0, [None], [0.0])
    assert got[0]["whitened"][0] is not None and got[0]["whitened"][2] is None
    assert got[0]["deviation"] is None or got[0]["deviation"] > 0


def H(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, k):
    """Root of a list of nodes, and the siblings before and after each."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(at):
            run = p // k * k
            paths[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + k])))
            at[i] = p // k
        nodes = [H(*nodes[i:i + k]) for i in range(0, len(nodes), k)]
    return nodes[0], paths


def plain_manifest(rows, k):
    def leaf(values):
        return H(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])
    groups = {}
    for r in rows:
        groups.setdefault(r[1], {})[r[0]] = r
    order = sorted(groups, key=lambda g: b"" if g is None else b"=" + g.encode())
    trees = {g: (sorted(groups[g]), *tree([leaf(groups[g][i]) for i in sorted(groups[g])], k)) for g in order}
    root, over = tree([trees[g][1] for g in order], k)
    out = {}
    for g, above in zip(order, over, strict=True):
        for i, path in zip(trees[g][0], trees[g][2], strict=True):
            r, path = groups[g][i], path + above
            node = leaf(r if i % 3 else (*r[:2], None if r[2] is None else r[2] + 1, r[3]))
            for a, b in path:
                node = H(a, node, b)
            out[i] = (leaf(r), trees[g][1], root, H(*[a + b for a, b in path]), node)
    return out


@pytest.mark.parametrize("fan_out", [2, 3])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, fan_out):
    monkeypatch.setattr(manifest, "SLOTS", 9)
    rng = random.Random(6)
    ids = [*range(0, 9000, 2), *rng.sample(range(10_000, 1 << 40), 300), -5, -70_000]
    rows = [(i, rng.choice(["en", "en", "en", "de", "é", None]) if i != -5 else "alone", rng.choice([None, i % 50]),
             rng.choice([None, "", "x" * (i % 7), "ü"])) for i in ids]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, n long, text string").repartition(6)
    shown = {"n": F.when(F.col("doc_id") % 3 == 0, F.col("n") + 1).otherwise(F.col("n"))}
    got = manifest.prove(frame, ["doc_id", "lang", "n", "text"], shown, fan_out=fan_out).collect()
    want = plain_manifest(rows, fan_out)
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == want[r["doc_id"]]
        changed = r["doc_id"] % 3 == 0 and next(x[2] for x in rows if x[0] == r["doc_id"]) is not None \
            if r["doc_id"] < 40 else None
        assert changed is None or (r["folded_root"] != r["root"]) == changed


def test_manifest_of_odd_rows(spark):
    docs = odd_rows(spark)
    got = manifest.prove(docs, docs.columns).collect()
    assert len(got) == docs.count()
    assert all(r["folded_root"] == r["root"] for r in got)
    assert manifest.prove(docs.where("false"), docs.columns).count() == 0


def test_bitmap_ranks():
    rng = np.random.default_rng(1)
    for n in (0, 1, 100, 5000, 65_536):
        low = np.sort(rng.choice(65_536, n, replace=False))
        bitmap = manifest.make_bitmap(low)
        assert (manifest.members(bitmap) == low).all()
        asked = rng.integers(0, 65_536, 500)
        assert (manifest.rank(bitmap, asked) == np.searchsorted(low, asked)).all()


def plain_hits(text, items, width):
    import re
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(65, 91)}
    mine, hit, found = word.findall((text or "").translate(lower)), set(), set()
    for item, body in items:
        theirs = word.findall((body or "").translate(lower))
        n = min(width, len(theirs))
        windows = {tuple(theirs[i:i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for i in range(len(mine) - n + 1) if n else ():
            if tuple(mine[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found |= {item} - {None}
    return len(mine), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [300, 1 << 20])
def test_test_set_passages(spark, block_bytes):
    rng = random.Random(8)
    vocabulary = sentence(rng, 40).split()
    say = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, say(rng.choice([1, 2, 3, 9, 10, 11, 30]) if i % 2 else 25)) for i in range(24)]
    items += [(3, say(12)), (None, say(12)), (30, None), (31, "... !"), (32, items[0][1].upper() + "?")]
    texts = [None, "", "?!", *(say(rng.randint(1, 60)) for _ in range(60))]
    for _, body in items:
        words = (body or "").split()
        texts += [f"{say(5)}-{' , '.join(words).upper()}\n{say(4)}", " ".join(words[:10]), " ".join(words[1:10]), body]
    texts.append(say(5000) + " " + items[0][1] + " " + say(4000))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    tests = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_items(docs, tests, block_bytes=block_bytes).collect()
    assert len(got) == len(texts)
    for r in got:
        assert (r["n_words"], r["n_hit"], r["items"]) == plain_hits(texts[r["row"]["doc_id"]], items, 10)
        assert r["n_hit"] == sum(s["end"] - s["start"] for s in r["spans"])
    assert contamination.find_items(docs, tests.where("false")).where("n_hit > 0").count() == 0
    assert contamination.find_items(docs.where("false"), tests).count() == 0
    assert contamination.find_items(odd_rows(spark), tests, carry=["key", "text"]).count() == odd_rows(spark).count()


def test_search_moves_on_where_no_window_can_end():
    body = " ".join(f"w{i}" for i in range(10))
    tests = contamination.compile_items(pa.array([1]), pa.array([body]))
    raw, bounds = contamination.text_bytes(pa.array([" ".join(f"x{i}" for i in range(5000))]))
    _, _, hashes, first = contamination._split(raw, bounds)
    seen = []
    shift = tests.patterns[0].shift
    tests.patterns[0].shift = type("Seen", (), {"__getitem__": lambda _, at: seen.append(len(at)) or shift[at]})()
    assert len(contamination._ends(hashes, first, tests.patterns[0])) == 0
    assert sum(seen) < 5000 / 8
