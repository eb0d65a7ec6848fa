"""Text operators against plain versions of the same rules."""

import os
import random
import tracemalloc
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import SCHEMA, WORD, ids_and_texts, odd_rows, sentence
from tideline.llm import jaccard, lines, mixing, packing, quality, repeats, tokencount
from tideline.llm.frames import stored
from tideline.llm.tokens import load
from tideline.llm.wordhash import pieces

LAST = 1 << 62
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def docs(spark):
    return odd_rows(spark).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(df, *cols):
    return sorted(map(repr, (tuple(r[c] for c in cols) for r in df.collect())))


def test_repeated_passages_leave_later_documents(docs, empty):
    first = {}
    texts = ids_and_texts(docs)
    for i, text in texts:
        words = WORD.findall(text)
        for j in range(len(words) - 49):
            run = tuple(words[j:j + 50])
            first[run] = min(first.get(run, LAST), LAST if i is None else i)
    want = []
    for i, text in texts:
        words = WORD.findall(text)
        keep = [True] * len(words)
        for j in range(len(words) - 49):
            if first[tuple(words[j:j + 50])] < (LAST if i is None else i):
                keep[j:j + 50] = [False] * 50
        want.append((i, len(words), len(words) - sum(keep), " ".join(w for w, k in zip(words, keep) if k)))
    assert any(w[2] not in (0, w[1]) for w in want)
    got = repeats.remove_repeats(docs)
    assert rows(got, "doc_id", "n_words", "n_removed", "text") == sorted(map(repr, want))
    assert repeats.remove_repeats(empty).count() == 0


def shingles(text):
    words = WORD.findall(text.translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[j:j + 5]) for j in range(max(len(words) - 4, min(len(words), 1)))}


def test_similarity_join_finds_every_link(docs, empty):
    texts = ids_and_texts(docs)
    sets = [shingles(t) for _, t in texts]
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = root[a], root[b]
                root = [new if r == old else r for r in root]
    least = {r: min((i for (i, _), q in zip(texts, root) if q == r and i is not None), default=None) for r in root}
    want = sorted(repr((i, len(s), least[r])) for (i, _), s, r in zip(texts, sets, root))
    assert rows(jaccard.join_similar(docs), "doc_id", "n_shingles", "component_id") == want
    assert jaccard.join_similar(empty).count() == 0


def test_similarity_join_follows_chains(spark):
    """Neighbours in a chain of edits are linked, its ends are not."""
    words = [f"w{i}" for i in range(120)]
    chain = []
    for i in range(12):
        chain.append((100 - i, " ".join(words)))
        words[10 * i] = f"new{i}"
    got = jaccard.join_similar(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {r["component_id"] for r in got} == {89}


def test_sets_that_share_much_are_compared_once(spark):
    rng = random.Random(2)
    held = {name: set(rng.sample(range(200), rng.choice([3, 80, 150]))) for name in range(40)}
    meets = spark.createDataFrame([(m, name, 100) for name, own in held.items() for m in own], "meet long, name long, n int")
    whole = spark.createDataFrame([(name, [0] * jaccard.SKETCH) for name in held], "name long, sketch array<long>")
    roots = spark.createDataFrame([(1, 0), (2, 0)], "node long, root long")
    got = [(r["name"], r["other"]) for r in jaccard._alike(jaccard._apart(meets, roots), whole, 80).collect()]
    want = {(a, b) for a in held for b in held if a < b and held[a] & held[b] and b > 2}
    assert set(got) == want
    assert len(got) < 2 * len(want)


def test_near_copies_first_meet_by_few_keys():
    rng = random.Random(4)
    common = rng.sample(range(1 << 60), 22)
    sets = [sorted({*rng.sample(common, 20), rng.randrange(1 << 60), rng.randrange(1 << 60)}) for _ in range(50)]
    batch = pa.RecordBatch.from_pydict({"name": list(range(50)), "n": [100] * 50, "elements": sets, "need": [10] * 50})
    keys = defaultdict(set)
    for part in jaccard._meeting(80, 128)([batch]):
        for row in part.to_pylist():
            if row["early"] and row["pairs"]:
                keys[row["name"]].add(row["meet"])
    assert {len(own) for own in keys.values()} == {jaccard.EARLY}
    assert all(any(keys[a] & keys[b] for b in keys if b != a) for a in range(50))


def test_steps_send_few_megabytes_at_once_to_python(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    found = stored(texts.mapInArrow(sizes, "size long"), "sizes").agg(F.sum("size"), F.max("size")).first()
    assert found[0] >= 30_000_000
    assert found[1] < 8_000_000


def test_quality_counts(docs, empty):
    want = []
    for i, text in ids_and_texts(docs):
        words = WORD.findall(text)
        seen = Counter(tuple(words[j:j + 8]) for j in range(len(words) - 7))
        repeated = set()
        for j in range(len(words) - 7):
            if seen[tuple(words[j:j + 8])] > 1:
                repeated |= set(range(j, j + 8))
        inked = [x for x in text.split("\n") if WORD.search(x)]
        want.append((i, len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"),
                     len(inked) - len(set(inked)), len(repeated),
                     len(words) < 20 or 100 * len(repeated) > 30 * len(words)))
    got = quality.quality(docs)
    assert rows(got, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                "base_failed") == sorted(map(repr, want))
    assert not got.where("base_failed AND kept").count()
    assert quality.quality(empty).count() == 0


def test_token_counts_equal_the_library(docs, empty):
    tokenizer = load(os.path.join(TOKENIZERS, "word_bpe_49k.json"))
    want = [(i, len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False))) for i, t in ids_and_texts(docs)]
    for chunk in (300, 32_768):
        got = tokencount.token_counts(docs, chunk=chunk)
        assert rows(got, "doc_id", "n_bytes", "n_tokens") == sorted(map(repr, want))
    assert tokencount.token_counts(empty).count() == 0


def test_pieces_fill_sequences_without_gaps(docs, empty):
    tokenizer = load(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    got = packing.pack(docs, capacity=256).collect()
    want = Counter((i, len(tokenizer.encode(t, add_special_tokens=False)) + 1) for i, t in ids_and_texts(docs))
    whole = Counter((r["doc_id"], r["start"] + r["length"]) for r in got)
    assert all(whole[k] >= n for k, n in want.items())
    assert sum(r["length"] for r in got) == sum(k[1] * n for k, n in want.items())
    sequences = defaultdict(list)
    for r in got:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        assert r["piece"] == 0 or r["length"] == 256
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r["length"] for r in got) / 256 + 1
    assert packing.pack(empty).count() == 0


def test_lines_keep_their_first_place(spark, docs, empty):
    long = "the quick brown fox jumps over the lazy dog and runs far away into the dark green forest at night"
    texts = [(3, f"{long}\nonly here"), (1, f"start\n{long}."), (2, f"{long}\n\nother words altogether\nstart"),
             (4, "something else"), (5, None)]
    got = {r["row"]["doc_id"]: r["text"] for r in
           lines.dedupe_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got == {1: f"start\n{long}.", 2: "\nother words altogether", 3: "only here", 4: "something else", 5: None}
    assert lines.dedupe_lines(docs).count() == docs.count()
    assert lines.dedupe_lines(empty).count() == 0


def test_banding_finds_nearly_all_similar_lines():
    """Of line pairs just above the threshold, at least 97 % share a band."""
    import random
    rng = random.Random(3)
    found = total = 0
    for size in (60, 120, 300):
        for _ in range(150):
            a = "".join(rng.choices("abcdefghij ", k=size))
            b = list(a)
            for _ in range(max(1, size // 80)):
                b[rng.randrange(size)] = "#"
            b = "".join(b)
            if lines.jaccard(a, b) < 0.8:
                continue
            x, y = lines.signatures([a, b]).reshape(2, lines.ROWS, lines.BANDS)
            total += 1
            found += bool((x == y).all(axis=0).any())
    assert total > 100
    assert found >= 0.97 * total


def test_similar_lines_are_found_among_many_of_one_template(spark):
    """Lines of a template are alike, but only a line and its near copy reach
    the threshold. The lines are made up."""
    import random
    rng = random.Random(5)
    frame = "".join(rng.choices("abcdefghij ", k=160))
    texts = []
    for i in range(120):
        one = frame[:80] + "".join(rng.choices("klmnopqrst", k=16)) + frame[80:]
        texts += [(i, one), (1000 + i, one[:-3] + "#" + one[-2:])]
    texts += [(2000, "-" * 9), (2001, "-" * 12)]
    first = {i: i for i, _ in texts}
    for i, a in texts:
        for j, b in texts:
            if i < j and first[i] != first[j] and lines.jaccard(a, b) >= 0.8:
                low, high = sorted((first[i], first[j]))
                first = {k: low if f == high else f for k, f in first.items()}
    want = {i for i, f in first.items() if f != i}
    assert {*range(1000, 1120), 2001} <= want
    assert len(set(first.values())) > 100
    got = lines.dedupe_lines(spark.createDataFrame(texts, "doc_id long, text string").repartition(6)).collect()
    assert {r["row"]["doc_id"] for r in got if r["n_removed"]} == want


def test_mixing_meets_its_limits(spark, docs, empty):
    sizes = {"big": 400, "mid": 100, "small": 20}
    data = [(i, "w " * 10, s) for s, n in sizes.items() for i in range(n)]
    frame = spark.createDataFrame(data, "doc_id long, text string, source string")
    got = mixing.mix_sources(frame, repeats=2.0).collect()
    seen = Counter((r["source"], r["row"]["doc_id"]) for r in got)
    assert len(seen) == len(data)
    spent = Counter(r["source"] for r in got)
    assert spent["big"] == 400
    assert 40 <= spent["small"] <= 44
    even = mixing.mix_sources(frame, entropy=1.0986, budget=3000)
    totals = {r[0]: r[1] for r in even.groupBy("source").sum("tokens").collect()}
    assert all(900 <= t <= 1250 for t in totals.values())
    assert mixing.mix_sources(docs).select("row.doc_id", "row.key").distinct().count() > 20
    assert mixing.mix_sources(empty).count() == 0


def test_lines_of_large_batches_take_little_memory():
    rng = random.Random(4)
    texts = ["\n".join(sentence(rng, 8) for _ in range(100)) for _ in range(1500)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    assert batch.nbytes > 6 << 20
    tracemalloc.start()
    for piece in pieces(batch, "text"):
        for _ in lines._bands(piece):
            pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
