"""The corpus jobs over the tables of a folder, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm import (contamination, jaccard, language, lines, manifest, mixing, neighbours, packing, quality,
                          repeats, tokencount, toxicity, whitening)
from tideline.tables import load


def _part(parts: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts, F.lit(-1))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, or nearly."""
    return lines.dedupe_lines(load(spark, data_dir, "documents")).select(
        "row.doc_id", "n_lines", "n_removed", "text")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = load(spark, data_dir, "documents")
    model = language.train(docs.where(~_part(4).isin(2, -1)))
    found = language.identify(docs, model).select("row.doc_id", "lang_pred", "score")
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packing.pack(load(spark, data_dir, "documents"))


def similarity_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their five-word shingles."""
    return jaccard.join_similar(load(spark, data_dir, "documents")).drop("key", "group")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return quality.quality(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document."""
    return tokencount.token_counts(load(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 100 = 0"))


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of every source, repeated at most twice, in mixed order."""
    return mixing.mix_sources(load(spark, data_dir, "documents")).select(
        "row.doc_id", "source", "weight", "tokens", "pass", "position")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 50 words that an earlier one has."""
    return repeats.remove_repeats(load(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    docs = load(spark, data_dir, "documents")
    model = toxicity.train(docs, load(spark, data_dir, "labels").where(~_part(3).isin(1, -1)))
    scores = toxicity.score_toxicity(docs, model)
    return scores.select("doc_id", (_part(3) == 1).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"), "spans")


def vector_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 32 main components, a row for each."""
    found = whitening.whiten(load(spark, data_dir, "embeddings"))
    one = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "at")
    return found.select("vec_id", "n", "deviation", "identity_error", one).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "at.whitened", "at.explained", "identity_error")


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle root of all documents and a proof for each. A seventh of
    them is presented with a wrong length, which the proof must show."""
    presented = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0, F.col("n_chars") + 1)
    found = manifest.prove(load(spark, data_dir, "documents"), ["doc_id", "source", "lang", "n_chars", "text"],
                           {"n_chars": F.coalesce(presented, "n_chars")})
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ten words that documents share with the benchmark items."""
    found = contamination.find_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
