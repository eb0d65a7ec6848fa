"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the documents that the one
before kept and returns documents again, the last one the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import jaccard, language, lines, mixing, packing
from tideline.llm.frames import stored
from tideline.tables import load


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a clear language."""
    found = language.identify(docs, language.train(docs), carry=docs.columns)
    return found.where("lang_pred != 'und' AND score >= 0.5").select("row.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep each line once in the corpus, near copies included. Documents of
    which no line is left go."""
    found = lines.dedupe_lines(docs, carry=[c for c in docs.columns if c not in ("text", "n_chars")])
    left = found.where("n_removed = 0 OR text RLIKE '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    return (left.select("row.*", "text", F.length("text").cast("long").alias("n_chars")).select(*docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near
    copies, and one of repeated rows."""
    found = jaccard.join_similar(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "key")).alias("first")
    kept = found.groupBy(F.coalesce("group", "key").alias("group")).agg(first).select("first.key")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*docs.columns).alias("row"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of small sources, at most twice, to even out sources."""
    return mixing.mix_sources(docs).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all that is left into sequences of 2048 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", remove_repeated_lines),
    ("similar", keep_one_of_similar),
    ("mix", mix_to_weights),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each result stored."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
