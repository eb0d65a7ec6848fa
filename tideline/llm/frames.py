"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideline.llm.wordhash import pieces
from tideline.session import work_path

# Set while a step is written: what was shuffled for it is deleted at once, and
# Python gets its rows a few megabytes at a time.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write to the folder that all executors share and read back.

    Later steps then start from files, so a lost executor costs them nothing,
    and what was shuffled to get there is deleted at once.
    """
    spark, path = df.sparkSession, work_path(df.sparkSession, label)
    before = {key: spark.conf.get(key, None) for key in WRITING}
    for key, value in WRITING.items():
        spark.conf.set(key, value)
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``doc_id`` and ``text`` of documents, other columns dropped.

    The key is a 64 bit hash of id and text: repeated rows share it, rows
    that repeat only the id do not, and it is there when the id is null.
    """
    return docs.select(F.xxhash64(id_col, text_col).alias("key"),
                       F.col(id_col).cast("long").alias("doc_id"),
                       F.col(text_col).alias("text"))


def map_texts(df: DataFrame, work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
              schema: str, text: str = "text") -> DataFrame:
    """Run ``work`` over batches of about a megabyte of text each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                yield from work(piece)
    return df.mapInArrow(run, schema)


def table(**columns) -> pa.RecordBatch:
    """A batch of named arrays; unsigned 64 bit hashes become signed."""
    return pa.RecordBatch.from_arrays(
        [pa.array(c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c)
         for c in columns.values()], names=list(columns))


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))
