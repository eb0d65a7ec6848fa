"""Mixing of sources to target weights by temperature.

Source shares are raised to an exponent and normalised: 1 keeps the sources as
they are, 0 weighs all alike. The exponent is bisected to the smallest one that
repeats no source more often than allowed (or that reaches a target entropy).
The weights are then realised as a budget of tokens per source, spent on whole
blocks of documents in a new random order for every pass over the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideline.llm.frames import stored

BLANK = r"[^ \t\n\x0B\f\r]+"
STEPS = 16
ROUNDS = 5


def _entropy(power: Column) -> Column:
    """Entropy of the weights ``share ** power``, normalised."""
    z = F.sum(F.exp(power * F.col("log_share")))
    return F.log(z) - power * F.sum(F.exp(power * F.col("log_share")) * F.col("log_share")) / z


def _most_repeats(power: Column) -> Column:
    """Passes over the smallest source while the largest gets one."""
    return F.exp((1 - power) * (F.max("log_share") - F.min("log_share")))


def exponent(shares: DataFrame, entropy: float | None = None, repeats: float = 2.0) -> float:
    """The exponent between 0 and 1 at which the weights reach ``entropy`` (in
    nats) or, without one, at which no source is repeated over ``repeats``
    times.

    Both measures fall as the exponent grows. Each round tries ``STEPS``
    exponents in one pass over the sources and keeps the interval that holds
    the target, so no number of sources is too large.
    """
    measure, target = (_most_repeats, repeats) if entropy is None else (_entropy, entropy)
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tries = [low + (high - low) * i / STEPS for i in range(STEPS + 1)]
        found = shares.agg(*[measure(F.lit(t)).alias(f"t{i}") for i, t in enumerate(tries)]).first()
        if found[0] is None or found[0] <= target:
            return low
        above = max(i for i in range(STEPS + 1) if found[i] > target or i == 0)
        if above == STEPS:
            return high
        low, high = tries[above], tries[above + 1]
    return high


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                entropy: float | None = None, repeats: float = 2.0, budget: int | None = None,
                blocks: int = 64, seed: int = 1) -> DataFrame:
    """The documents to train on, all their columns in ``row``, with ``source``,
    ``weight`` (of the source), ``tokens`` (words), ``pass`` (from 0) and
    ``position``.

    Sorted by ``position``, the documents of every source are spread evenly.
    ``budget`` counts tokens; by default it is the smallest that uses every
    document at least once. A source's last pass takes blocks until its budget
    is spent, so it exceeds it by less than one of its ``blocks``. A null
    source is a source of its own; texts without words count one token;
    repeated rows count as often as they occur; an empty table stays empty.
    """
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(source_col).cast("string").alias("source"),
        F.greatest(F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(BLANK)), F.lit(1))
        .cast("long").alias("tokens"),
        F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(blocks)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), id_col).alias("ticket"))
    sizes = stored(rows.groupBy("source", "block").agg(F.sum("tokens").alias("size")), "sizes")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    whole = sources.agg(F.sum("total")).first()[0] or 1
    shares = sources.withColumn("log_share", F.log(F.col("total") / whole))
    power = exponent(shares, entropy, repeats)
    weights = shares.withColumn("weight", F.exp(power * F.col("log_share")))
    norm, need = weights.agg(F.sum("weight"), F.max(F.col("total") / F.col("weight"))).first()
    spend = budget if budget is not None else (need or 0) * (norm or 1)
    weights = (weights.withColumn("weight", F.col("weight") / (norm or 1.0))
               .withColumn("quota", F.round(F.col("weight") * spend).cast("long")))

    # One row per source, pass and block, in the random order of that pass.
    weights = weights.select(F.col("source").alias("of"), "total", "weight", "quota")
    drawn = (sizes.join(weights, F.col("source").eqNullSafe(F.col("of")))
             .select("of", F.col("block").alias("part"), "size", "total", "weight", "quota",
                     F.explode(F.expr("sequence(0L, quota div total)")).alias("pass")))
    order = Window.partitionBy("of", "pass").orderBy(F.xxhash64(F.lit(seed), "of", "pass", "part"), "part")
    drawn = (drawn.withColumn("before", F.sum("size").over(order) - F.col("size") + F.col("pass") * F.col("total"))
             .where("before < quota"))
    within = F.pmod(F.xxhash64("ticket", "pass"), F.lit(1 << 20)) / (1 << 20)
    return (rows.join(drawn, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("part")))
            .select("row", "source", "weight", "tokens", "pass",
                    ((F.col("before") + within * F.col("size")) / F.col("quota")).alias("position")))
