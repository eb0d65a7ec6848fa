"""Small made-up corpora for the tests of the corpus operators."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, key string, row int"
SYLLABLES = {"en": ["the", "ing", "wh", "ly", "ou", "st"], "de": ["sch", "ver", "keit", "ü", "ein", "ung"]}


def sentence(rng: random.Random, n: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def odd_rows(spark):
    """Documents with nulls, blanks, repeated ids and rows, copies, near
    copies, shared passages and one long text, beside columns whose names the
    operators use themselves."""
    rng = random.Random(5)
    base = [sentence(rng, n, "en" if n % 2 else "de") for n in (3, 8, 60, 61, 120, 200, 201, 90, 400, 55)]
    passage = sentence(rng, 70)
    near = base[5].split()
    near[40] = "changed"
    texts = [*base, base[5], " ".join(near), f"{base[2]}\n{passage}\n{base[7]}", f"{passage}\t {base[6]} ",
             "", " \n\t ", None, "!!! 123", "A b C", "a B c", sentence(rng, 6000), "x" * 5000, "é ß\xa0x",
             "line one of this text\n\nline one of this text\nline one of this test\n..."]
    rows = [(i, t, None if t is None else "en" if i % 2 else "de", f"s{i % 3}" if i % 7 else None, "k", i)
            for i, t in enumerate(texts)]
    rows += [rows[4], rows[4], (4, "another text with the same id", "en", "s1", None, None),
             (None, base[5], None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ids_and_texts(df):
    return [(r["doc_id"], r["text"] or "") for r in df.collect()]
