"""Exact similarity join of documents on word shingles.

Two sets with a Jaccard similarity of at least ``t`` share all but a few of
their elements, so they also share elements among the first few in any common
order. A first pass takes each set's smallest hashes and drops every set too
few of whose elements occur elsewhere. What is left is joined by size:

* small sets are light: all subsets of two of their rarest shared elements
  are enumerated, and sets with a common subset meet;
* large sets are heavy: they scan the inverted lists of single elements.

The boundary between the two is where the total cost is lowest. Whatever
meets is confirmed on the whole sets. Sets that meet many unlike ones, by a
passage that they share for instance, meet again by all their elements.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.components import components, merged
from tideline.llm.frames import column, keyed, map_texts, stored, table
from tideline.llm.wordhash import mix, rolling, text_bytes, words

WIDTH = 5
SKETCH = 16
# Cost of comparing two sets, in rows shuffled.
COMPARE = 0.02
# Keys, the lowest of each set, by which sets are compared first. Similar sets
# have most keys in common, so also some of these.
EARLY = 16
# Times that unconnected sets are compared with a single one of each meeting.
LEADS = 2
# Meetings that a set remembers, to tell whether it met another one before.
KNOWN = 16
WHOLE = "name long, elements array<long>, sketch array<long>"


def shingle_sets(batch: pa.RecordBatch, width: int = WIDTH) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text: runs of ``width``
    lower-cased words, or the whole text if it has fewer."""
    _, _, hashes, first = words(*text_bytes(column(batch, "text")), lower=True)
    runs = rolling(hashes, width)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            out.append(rolling(hashes[a:b], b - a) if b > a else hashes[:0])
    return out


def set_name(elements: np.ndarray) -> int:
    """A 64 bit name that equal sets share."""
    name = mix(np.array([mix(elements.copy()).sum(dtype=np.uint64) + np.uint64(len(elements))], dtype=np.uint64))
    return int(name.view(np.int64)[0])


def _sets(batch: pa.RecordBatch):
    sets = shingle_sets(batch)
    yield pa.RecordBatch.from_arrays(
        [column(batch, "key"), column(batch, "doc_id"), pa.array([len(s) for s in sets], pa.int64()),
         pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())],
        names=["key", "doc_id", "n_shingles", "name"])


def missing(n: int, percent: int) -> int:
    """Elements of a set of ``n`` that a similar set may lack."""
    return n - -(-percent * n // 100)


def _first_elements(percent: int):
    """Each set's smallest hashes: those it may miss, and a tenth more."""
    def work(batch):
        seen, element, name, size = set(), [], [], []
        for s in shingle_sets(batch):
            if not len(s) or (own := set_name(s)) in seen:
                continue
            seen.add(own)
            part = s[:missing(len(s), percent) + 1 + len(s) // 10 + 1]
            element.append(part)
            name.append(np.full(len(part), own))
            size.append(np.full(len(part), len(s), dtype=np.int32))
        if element:
            yield table(element=np.concatenate(element), name=np.concatenate(name), n=np.concatenate(size))
    return work


def _lowest(keys: np.ndarray) -> np.ndarray:
    """Whether a key is one of the ``EARLY`` lowest."""
    return keys <= np.partition(keys, EARLY - 1)[EARLY - 1] if len(keys) > EARLY else np.ones(len(keys), dtype=bool)


def _meeting(percent: int, border: int):
    """Keys under which a set meets others: pairs of elements if it is light,
    single ones if it is heavy, may be similar to a heavy one or need share
    no more than one. ``early`` marks the lowest keys of either kind."""
    def run(batches):
        for batch in batches:
            keys, names, sizes, light = [], [], [], []
            for name, n, elements, need in zip(*(column(batch, c).to_pylist() for c in ("name", "n", "elements", "need")),
                                               strict=True):
                spare = len(elements) - need
                if n <= border:
                    own = np.array(list(combinations(elements[:spare + 2], 2)), dtype=np.int64).reshape(-1, 2)
                    own = own.view(np.uint64)
                    keys.append(mix(mix(own.min(axis=1)) + own.max(axis=1)))
                    light.append(np.ones(len(keys[-1]), dtype=bool))
                    names.append(np.full(len(keys[-1]), name))
                    sizes.append(np.full(len(keys[-1]), n, dtype=np.int32))
                if 100 * n >= percent * border or need < 2:
                    keys.append(np.array(elements[:spare + 1], dtype=np.int64).view(np.uint64))
                    light.append(np.zeros(len(keys[-1]), dtype=bool))
                    names.append(np.full(len(keys[-1]), name))
                    sizes.append(np.full(len(keys[-1]), n, dtype=np.int32))
            if keys:
                yield table(meet=np.concatenate(keys), name=np.concatenate(names), n=np.concatenate(sizes),
                            pairs=np.concatenate(light), early=np.concatenate([_lowest(k) for k in keys]))
    return run


def parities(elements: np.ndarray) -> np.ndarray:
    """Deal a set over ``64 * SKETCH`` bits and keep whether each got an odd
    number. Two sets differ in at least as many elements as in bits."""
    dealt = np.bincount((elements % np.uint64(64 * SKETCH)).astype(np.int64), minlength=64 * SKETCH)
    return np.packbits((dealt & 1).astype(np.uint8)).view(np.int64)


def whole_sets(name: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Rows of ``WHOLE``: sets with all their elements and a sketch of them."""
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_arrays(
        [name, pa.array([s.view(np.int64) for s in sets], longs), pa.array([parities(s) for s in sets], longs)],
        names=["name", "elements", "sketch"])


def _whole_sets(batch: pa.RecordBatch):
    yield whole_sets(column(batch, "name"), shingle_sets(batch))


def _similar(percent: int, ends: list[str]):
    def run(batches):
        for batch in batches:
            near = []
            for a, b in zip(column(batch, "elements"), column(batch, "other_elements"), strict=True):
                a, b = a.values.to_numpy(), b.values.to_numpy()
                both = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(ends).filter(pa.array(near, pa.bool_()))
    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int, *ends: str) -> DataFrame:
    """The columns ``ends`` of those pairs of sets that are similar."""
    sets = sets.select("name", "elements")
    other = sets.select(F.col("name").alias("other"), F.col("elements").alias("other_elements"))
    return pairs.join(sets, "name").join(other, "other").mapInArrow(
        _similar(percent, list(ends)), ", ".join(f"{end} long" for end in ends))


def _border(sets: DataFrame) -> int:
    """The size up to which enumerating pairs of elements costs less than
    scanning inverted lists, from one row per power of two."""
    spare = F.size("elements") - F.col("need")
    scan = F.aggregate(F.slice("seen", 1, spare + 1), F.lit(0.0), lambda a, x: a + 1 + COMPARE * x)
    rows = (sets.groupBy(F.ceil(F.log2("n")).alias("bin"))
            .agg(F.sum((spare + 2) * (spare + 1) / 2), F.sum(scan)).collect())
    costs = {b: sum(e if k <= b else s for k, e, s in rows) for b in range(1, 1 + max((r[0] for r in rows), default=1))}
    return 1 << min(costs, key=costs.get)


def _ranked(rows: DataFrame, need: str) -> DataFrame:
    """Sets with at least ``need`` shared elements, these from the rarest on."""
    ranked = F.array_sort(F.collect_set(F.struct("seen", "element")))
    return (rows.groupBy("name", "n").agg(ranked.alias("ranked"))
            .select("name", "n", F.col("ranked.element").alias("elements"), F.col("ranked.seen").alias("seen"),
                    F.expr(need).cast("int").alias("need")).where("size(elements) >= need"))


def _meetings(sets: DataFrame, percent: int) -> DataFrame:
    return stored(sets.drop("seen").mapInArrow(_meeting(percent, _border(sets)),
                                               "meet long, name long, n int, pairs boolean, early boolean"), "meets")


def _apart(meets: DataFrame, roots: DataFrame) -> DataFrame:
    """The meetings whose sets are not all connected, with their roots.
    ``main`` is the root that most sets of a meeting have."""
    placed = (meets.join(roots, meets["name"] == roots["node"], "left")
              .select("meet", "name", "n", F.coalesce("root", "name").alias("root")))
    apart = (placed.groupBy("meet", "root").agg(F.count("*").alias("sets")).groupBy("meet")
             .agg(F.max(F.struct("sets", "root")).alias("top"), F.count("*").alias("roots"))
             .where("roots > 1").select("meet", F.col("top.root").alias("main")))
    return placed.join(apart, "meet")


def _same_size(percent: float) -> str:
    return f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"


def _same_sketch(percent: float) -> str:
    unlike = " + ".join(f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(SKETCH))
    return f"{100 + percent} * ({unlike}) <= {100 - percent} * (n + other_n)"


def _renamed(sets: DataFrame, *kept: str) -> DataFrame:
    return sets.select(*(c if c in kept else F.col(c).alias(f"other_{c}") for c in sets.columns))


def _met(placed: DataFrame, other: DataFrame, *rules: str) -> DataFrame:
    """Pairs that meet unconnected and obey ``rules``. One set of such a pair
    is outside the meeting's main root, so only these sets look for others."""
    pairs = placed.where("root != main").join(other, "meet").where("root != other_root")
    for rule in rules:
        pairs = pairs.where(rule)
    ends = [F.struct(*(F.col(side + c).alias(c) for c in ("name", "root", "n"))) for side in ("", "other_")]
    return (pairs.select(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
            .select("low.*", F.col("high.name").alias("other"), F.col("high.root").alias("other_root"),
                    F.col("high.n").alias("other_n")))


def _alike_leads(placed: DataFrame, whole: DataFrame, percent: float, turn: int) -> DataFrame:
    """Pairs of a set and the lead of one of its meetings that may be alike.
    Each ``turn`` draws other leads."""
    other = _renamed(placed, "meet", "main")
    draw = F.struct(F.col("main") != F.col("other_root"), F.xxhash64(F.lit(turn), "other_name"),
                    *(c for c in other.columns if c not in ("meet", "main")))
    leads = other.groupBy("meet").agg(F.min(draw).alias("lead")).select("meet", "lead.*")
    sketches = whole.select("name", "sketch")
    return (_met(placed, leads, _same_size(percent)).distinct().join(sketches, "name")
            .join(sketches.toDF("other", "other_sketch"), "other").where(_same_sketch(percent)))


def _alike(placed: DataFrame, whole: DataFrame, percent: float) -> DataFrame:
    """All pairs of sets that meet unconnected and may be alike. Those that
    share hundreds of elements meet as often; a pair counts at the lowest of
    its meetings that both sets know, or wherever they know none."""
    known = placed.groupBy("name").agg(F.slice(F.array_sort(F.collect_set("meet")), 1, KNOWN).alias("known"))
    placed = stored(placed.join(known.join(whole.select("name", "sketch"), "name"), "name"), "known")
    return _met(placed, _renamed(placed.drop("main"), "meet"), _same_size(percent), _same_sketch(percent),
                "name < other_name OR other_root = main",
                "meet <= coalesce(array_min(array_intersect(known, other_known)), meet)")


def unite(left: DataFrame, whole: DataFrame, roots: DataFrame, percent: float) -> DataFrame:
    """The components ``roots`` after all links between the sets ``left`` too.
    These are rows of ``whole``; they meet by the rarest
    elements of their whole sets, so no link between components is missed."""
    rows = left.select("name", F.size("elements").alias("n"), F.explode("elements").alias("element"))
    shared = rows.groupBy("element").agg(F.count("*").alias("seen")).where("seen > 1")
    meets = _meetings(stored(_ranked(rows.join(shared, "element"), f"ceil({percent} * n / 100)"), "shared"), percent)

    # They are compared with one set of each meeting, a new one every time,
    # which unites large groups. The few that are left are compared one by one.
    for turn in range(LEADS + 1):
        placed = stored(_apart(meets, roots), "apart")
        pairs = _alike_leads(placed, whole, percent, turn) if turn < LEADS else _alike(placed, whole, percent).distinct()
        pairs = pairs.select("name", "root", "other", "other_root")
        roots = merged(roots, _confirmed(pairs, whole, percent, "root", "other_root"))
    return roots


def join_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """One row per document: ``key`` (hash of id and text), ``doc_id``,
    ``n_shingles``, ``group`` (null without words) and ``component_id``, the
    smallest id that links reach.

    Two documents are linked if their shingle sets share at least ``percent``
    per cent of their union. Null texts and texts without words are linked
    with nothing. Equal sets are joined by name before anything else, so
    copies cost one row each. No link between components is missed.
    """
    docs = keyed(docs, id_col, text_col)
    named = stored(map_texts(docs, _sets, "key long, doc_id long, n_shingles long, name long"), "sets")

    first = map_texts(docs, _first_elements(percent), "element long, name long, n int")
    shared = (first.groupBy("element").agg(F.min("name").alias("low"), F.max("name").alias("high"), F.count("*").alias("seen"))
              .where("low < high").select("element", "seen"))
    sets = stored(_ranked(first.join(shared, "element"), f"2 + (ceil({percent} * n / 100) div 10)"), "shared")
    holder = named.join(sets.select("name"), "name").groupBy("name").agg(F.min("key").alias("key"))
    whole = stored(map_texts(docs.join(holder, "key").select("name", "text").dropDuplicates(["name"]), _whole_sets,
                             WHOLE), "whole")
    meets = _meetings(sets, percent)

    # Every set is first compared with one or two others that it meets by low keys.
    early = meets.where("early").select("meet", "name")
    lead = (early.groupBy("meet").agg(F.min("name").alias("other"), F.max("name").alias("high"))
            .where("other < high").select("meet", "other"))
    pairs = (early.join(lead, "meet").where("name != other").groupBy("name")
             .agg(F.array_distinct(F.array(F.min("other"), F.max("other"))).alias("others"))
             .select("name", F.explode("others").alias("other")))
    roots = components(_confirmed(pairs, whole, percent, "name", "other"))

    # Those that still meet without being connected meet again.
    left = _apart(meets, roots).select("name").distinct()
    roots = unite(whole.join(left, "name"), whole, roots, percent)

    joined = (named.join(roots, named["name"] == roots["node"], "left")
              .select("key", "doc_id", "n_shingles", F.coalesce("root", "name").alias("root")))
    smallest = joined.where("root IS NOT NULL").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (joined.join(smallest, "root", "left")
            .select("key", "doc_id", "n_shingles", F.col("root").alias("group"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))
