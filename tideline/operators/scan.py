"""Distributed prefix scans: running aggregates per key in a given order.

A plain ``Window.partitionBy(key).orderBy(order)`` sends all rows of a key to
one task, so one busy key (or a scan with no key at all) becomes the whole
job's critical path. Here the ordered rows are cut into *chunks* of about equal
numbers of rows. The running aggregate is
computed inside each (key, chunk) with a window function, every chunk's total
is aggregated into a small summary table, an exclusive prefix over the chunks
of a key gives each chunk its *carry*, and carry and in-chunk value are
combined. All steps are built-in expressions, so they stay in generated code.

Supported aggregate kinds (all associative): ``sum``, ``count``, ``min``,
``max`` (also on structs, which compare field by field) and ``first`` (the
value at the key's first row; its input must not be null there).
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHUNK = "_chunk"
MOST_CHUNKS = 20_000
TASK_ROWS = 250_000
SAMPLED = 50
STEPS = 6


@dataclass(frozen=True)
class Agg:
    """One running aggregate: output name, kind and input expression.

    ``exclusive`` aggregates cover the strictly earlier rows only.
    """

    name: str
    kind: str
    expr: Column
    exclusive: bool = False


def agg_fn(kind: str, e: Column) -> Column:
    """The aggregate function of a kind (also usable as a window function)."""
    if kind == "sum":
        return F.sum(e)
    if kind == "count":
        return F.count(e)
    if kind == "min":
        return F.min(e)
    if kind == "max":
        return F.max(e)
    raise ValueError(kind)


def _merge_fn(kind: str, e: Column) -> Column:
    return {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max,
            "first": F.first}[kind](e)


def combine(kind: str, carry: Column, within: Column) -> Column:
    """Combine the carry from earlier chunks with an in-chunk running value;
    either may be null (no earlier chunk, or no input value yet)."""
    if kind == "sum":
        return F.when(carry.isNull() & within.isNull(), F.lit(None)).otherwise(
            F.coalesce(carry, F.lit(0)) + F.coalesce(within, F.lit(0)))
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + within
    if kind == "min":
        return F.least(carry, within)
    if kind == "max":
        return F.greatest(carry, within)
    if kind == "first":
        return F.coalesce(carry, within)
    raise ValueError(kind)


def _comparable(df: DataFrame, order: list[Column]) -> list[tuple[Column, str]]:
    """Order columns as numbers or texts without nulls, and their types. They
    never decrease along the order, which is all that chunks need."""
    out = []
    for c, field in zip(order, df.select(*order).schema, strict=True):
        kind = field.dataType
        if isinstance(kind, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(kind, T.DateType):
            c = F.unix_date(c)
        if isinstance(kind, T.StringType):
            out.append((F.coalesce(c, F.lit("")), "string"))
        elif isinstance(kind, (T.FractionalType, T.DecimalType)):
            out.append((F.coalesce(c.cast("double"), F.lit(float("-inf"))), "double"))
        else:
            out.append((F.coalesce(c.cast("long"), F.lit(-1 << 63)), "long"))
    return out


def _at_or_after(place: list[Column], bound: list[Column]) -> Column:
    out = place[-1] >= bound[-1]
    for p, b in zip(place[-2::-1], bound[-2::-1], strict=True):
        out = (p > b) | ((p == b) & out)
    return out


def _bounds_passed(place: list[tuple[Column, str]], bounds: list[list]) -> Column:
    """How many of the sorted ``bounds`` are at or before a row's place. The
    first steps of the binary search are compared in generated code, so a row
    costs one comparison for each; what is left of many bounds is searched in
    arrays."""
    columns = [c for c, _ in place]

    def search(low: int, high: int, steps: int) -> Column:
        if low == high:
            return F.lit(low)
        if not steps:
            return _searched(place, bounds[low:high]) + low
        middle = (low + high) // 2
        values = [F.lit(v).cast(kind) for v, (_, kind) in zip(bounds[middle], place, strict=True)]
        return F.when(_at_or_after(columns, values), search(middle + 1, high, steps - 1)).otherwise(
            search(low, middle, steps - 1))
    return search(0, len(bounds), STEPS)


def _searched(place: list[tuple[Column, str]], bounds: list[list]) -> Column:
    columns = [c for c, _ in place]
    lists = [F.from_json(F.lit(json.dumps(values)), f"array<{kind}>")
             for values, (_, kind) in zip(zip(*bounds, strict=True), place, strict=True)]
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda low, step: F.when(
        _at_or_after(columns, [F.get(v, low + step - 1) for v in lists]), low + step).otherwise(low))


def chunks(df: DataFrame, order: list[Column], target_rows: int = TASK_ROWS,
           min_chunks: int | None = None) -> Column:
    """The chunk of each row: consecutive stretches of ``order`` with about
    equal numbers of rows.

    Boundaries are quantiles of a sample of all order columns together, so
    neither a stray clock nor a burst of rows with one time fills a chunk of
    its own. There is a chunk per ``target_rows`` rows, at least ``min_chunks``
    (default: the default parallelism) so that a scan with no key spreads over
    the cluster, and at most ``MOST_CHUNKS``. The number never decreases along
    the order and is the same for copies of a row.
    """
    place = _comparable(df, order)
    n = df.count()
    wanted = min(max(min_chunks or df.sparkSession.sparkContext.defaultParallelism, math.ceil(n / target_rows)),
                 MOST_CHUNKS)
    places = df.select(F.struct(*[c.alias(f"o{i}") for i, (c, _) in enumerate(place)]).alias("place"))
    if n > SAMPLED * wanted:
        places = places.sample(SAMPLED * wanted / n, 0)
    ranked = places.agg(F.sort_array(F.collect_list("place")).alias("all")).where(F.size("all") > 0)
    quantile = lambda i: F.get("all", F.floor(i * F.size("all") / wanted).cast("int"))
    bounds = ranked.select(F.transform(F.sequence(F.lit(1), F.lit(max(wanted - 1, 1))), quantile)).first()
    return _bounds_passed(place, [list(b) for b in bounds[0]] if bounds and wanted > 1 else []).cast("bigint")


def data_columns(df: DataFrame) -> list[str]:
    """The columns of ``df`` without the chunk column."""
    return [c for c in df.columns if c != CHUNK]


def spread(df: DataFrame, by: list[str], rows: int | None) -> DataFrame:
    """Hash-partition many rows by ``by`` into a partition per ``TASK_ROWS`` of
    them, so that what a task holds does not grow with the table. Few rows, or
    an unknown number, stay as they are."""
    tasks = math.ceil((rows or 0) / TASK_ROWS)
    return df.repartition(tasks, *by) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def prepare(df: DataFrame, keys: list[str], chunk: Column, distinct: bool = False,
            rows: int | None = None) -> DataFrame:
    """Add the chunk column and hash-partition by (keys, chunk) once.

    Later scans, chunk summaries and joins on (keys, chunk) reuse this
    partitioning, so they add no shuffle. Rows with a null key are left
    out, as a key-less row has no running value. With ``distinct`` exact duplicate
    rows (redelivered copies) are dropped inside the same partitions: equal
    rows have equal keys and chunks, so the de-duplication needs no shuffle
    of its own either. Pass ``chunk=F.col(CHUNK)`` to the operators after.

    ``rows`` is the size of ``df``, see :func:`spread`.
    """
    base = df.withColumn(CHUNK, chunk)
    # Rows without a key or chunk have no place in a per-key order; stating
    # it here keeps both branches of a scan (rows and chunk summary) on
    # identical inputs, so Spark reuses one shuffle for both.
    for c in list(keys) + [CHUNK]:
        base = base.where(F.col(c).isNotNull())
    dealt = spread(base, [*keys, CHUNK], rows)
    base = base.repartition(*keys, CHUNK) if dealt is base else dealt
    return base.distinct() if distinct else base


def running(df: DataFrame, keys: list[str], order: list[Column],
            aggs: list[Agg], chunk: Column | None = None,
            keep_chunk: bool = False) -> DataFrame:
    """Add one column per ``Agg`` holding its running value at each row.

    ``order`` must be a total order within each key (add a unique tie-break),
    and ``chunk`` a column that never decreases along it, by default that of
    :func:`chunks`. ``keep_chunk`` keeps the chunk column, so a following scan
    over the same chunks reuses the partitioning.
    """
    if chunk is None:
        df = prepare(df, keys, chunks(df, order), rows=df.count())
        chunk = F.col(CHUNK)
    base = df.withColumn(CHUNK, chunk)
    part = list(keys) + [CHUNK]
    inclusive = (Window.partitionBy(*part).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exclusive = (Window.partitionBy(*part).orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))

    within_cols = []
    total_cols = []
    for a in aggs:
        frame = exclusive if a.exclusive else inclusive
        if a.kind == "first":
            within_cols.append(F.first(a.expr).over(frame).alias("_in_" + a.name))
            total_cols.append(F.min_by(a.expr, F.struct(*order)).alias("_tot_" + a.name))
        else:
            within_cols.append(agg_fn(a.kind, a.expr).over(frame).alias("_in_" + a.name))
            total_cols.append(agg_fn(a.kind, a.expr).alias("_tot_" + a.name))

    within = base.select("*", *within_cols)
    totals = base.groupBy(*part).agg(*total_cols)
    before = (Window.partitionBy(*keys).orderBy(CHUNK)
              .rowsBetween(Window.unboundedPreceding, -1))
    carry = totals.select(*part, *[
        _merge_fn(a.kind, F.col("_tot_" + a.name)).over(before).alias("_carry_" + a.name)
        for a in aggs])

    joined = within.join(carry, part, "inner")
    out = joined.select(
        *[F.col(c) for c in base.columns if keep_chunk or c != CHUNK],
        *[combine(a.kind, F.col("_carry_" + a.name), F.col("_in_" + a.name)).alias(a.name)
          for a in aggs])
    return out
