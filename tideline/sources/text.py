"""Plain-text directory scans: one row per line with its file name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, root: str, stream: bool = False,
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every file under ``root`` (recursively) as ``(file, line)``.

    Only ``\\n`` ends a line, so carriage returns, tabs and trailing spaces
    stay in the text. ``file`` is the path relative to ``root``.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if stream:
        reader = reader.schema("value string")
    df = reader.text(root)
    base = root.rstrip("/")
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rel = F.regexp_replace(path, r"^.*?" + _regex_quote(_strip_scheme(base)) + "/", "")
    return df.select(rel.alias("file"), F.col("value").alias("line"))


def _strip_scheme(path: str) -> str:
    return path.split(":", 1)[1].lstrip("/") if "://" in path or path.startswith("file:") else path.lstrip("/")


def _regex_quote(s: str) -> str:
    return "\\Q" + s + "\\E"
