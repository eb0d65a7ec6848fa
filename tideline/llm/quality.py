"""Quality rules: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[ \t\n\x0B\f\r]"
WINDOW = 8

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "with", "be", "have",
    "der", "die", "das", "und", "den", "zu", "ist", "von", "mit", "ein",
    "le", "la", "les", "de", "et", "un", "une", "que", "en", "est",
    "el", "los", "las", "y", "una", "por", "con", "se", "del", "al",
]

# Ratio, smallest and largest value of a kept document.
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("n_words", 20, 1_000_000),
    ("mean_word_chars", 2, 15),
    ("symbol_ratio", None, 0.1),
    ("stop_words", 2, None),
    ("dup_line_ratio", None, 0.5),
    ("bullet_line_ratio", None, 0.9),
    ("ellipsis_line_ratio", None, 0.3),
]

_HASHES = f"transform(sequence(1, size(word_hashes) - {WINDOW - 1}), i -> xxhash64(slice(word_hashes, i, {WINDOW})))"

# Positions of windows that occur twice or more: windows sorted by hash stand
# beside their equals. Each position then adds the words that the one before
# it does not cover.
_REPEATED = f"""
aggregate(
  sort_array(transform(
    filter(ranked, (w, j) -> w.h = get(ranked, j - 1).h OR w.h = get(ranked, j + 1).h), w -> w.i)),
  named_struct('n', 0L, 'last', -{WINDOW}),
  (a, i) -> named_struct('n', a.n + least({WINDOW}, i - a.last), 'last', i),
  a -> a.n)
"""


def _ratio(part: str, whole: str) -> Column:
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)


def _verdicts() -> dict[str, Column]:
    """One boolean per row of the threshold table: does the ratio pass?"""
    out = {}
    for name, low, high in THRESHOLDS:
        test = F.lit(True)
        if low is not None:
            test &= F.col(name) >= low
        if high is not None:
            test &= F.col(name) <= high
        out[f"ok_{name}"] = test
    return out


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts, ratios, ``base_failed`` and ``kept``.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words in 8-word windows that occur twice or
    more in the text. A document fails the base rule with fewer than 20 words
    or more than 30 % repeated ones; the rest are kept if every threshold
    holds. Null and empty texts count as no words and fail. Only built-in
    functions run; nothing is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    stops = F.array(*map(F.lit, STOP_WORDS))
    counted = (
        docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                    F.when(trimmed == "", F.array().cast("array<string>"))
                    .otherwise(F.split(trimmed, BLANK + "+")).alias("words"), lines.alias("lines"))
        .select(
            "doc_id", F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size(F.filter("lines", lambda x: x.rlike(r"^\s*[-*•]"))).alias("n_bullets"),
            F.size(F.filter("lines", lambda x: x.rlike(r"(\.\.\.|…)\s*$"))).alias("n_ellipses"),
            F.size(F.array_intersect("words", stops)).alias("stop_words"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"))
        .withColumn("windows", F.when(F.col("n_words") >= WINDOW, F.expr(_HASHES)))
        .withColumn("ranked", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.expr(
            "sort_array(transform(windows, (h, i) -> named_struct('h', h, 'i', i)))")))
        .withColumn("n_repeat_words", F.when(F.col("ranked").isNull(), F.lit(0).cast("long"))
                    .otherwise(F.expr(_REPEATED)))
        .drop("word_hashes", "windows", "ranked"))
    base = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = (
        counted
        .withColumns({"mean_word_chars": _ratio("word_chars", "n_words"),
                      "symbol_ratio": _ratio("n_symbols", "word_chars"),
                      "dup_line_ratio": _ratio("n_dup_lines", "n_lines"),
                      "bullet_line_ratio": _ratio("n_bullets", "n_lines"),
                      "ellipsis_line_ratio": _ratio("n_ellipses", "n_lines"),
                      "base_failed": base})
        .withColumns(_verdicts()))
    kept = ~F.col("base_failed")
    for name in _verdicts():
        kept &= F.col(name)
    return judged.withColumn("kept", kept).drop("n_bullets", "n_ellipses")
