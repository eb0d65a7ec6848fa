"""Append rows to a relational table in batches, each retried on its own."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, Row


def append_batches(df: DataFrame, connect: Callable[[], object], table: str, batch_rows: int = 100,
                   retries: int = 3, backoff_s: float = 1.0, mark: str = "?") -> None:
    """Insert all rows through a Python database driver, from every task.

    ``connect`` opens a connection; ``mark`` is the driver's placeholder. Every
    ``batch_rows`` rows are one transaction. If it fails, it is tried again up
    to ``retries`` times over a new connection, and no other batch is sent
    again for it. The table must allow repeated rows: a batch whose commit went
    unanswered, or a task that runs again, may leave them.
    """
    columns = ", ".join(df.columns)
    insert = f"INSERT INTO {table} ({columns}) VALUES ({', '.join([mark] * len(df.columns))})"

    def send(rows: Iterator[Row]) -> None:
        link = None
        while batch := [tuple(r) for r in islice(rows, batch_rows)]:
            for attempt in range(retries + 1):
                try:
                    link = link or connect()
                    link.cursor().executemany(insert, batch)
                    link.commit()
                    break
                except Exception:
                    link = None
                    if attempt == retries:
                        raise
                    time.sleep(backoff_s * (attempt + 1))
        if link:
            link.close()

    df.foreachPartition(send)


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, batch_rows: int = 100) -> dict[str, str]:
    """Connection details come from the caller; nothing is hard-coded."""
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_rows)}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    return opts


def append(df: DataFrame, options: dict[str, str], partitions: int | None = None) -> None:
    """Append ``df`` through Spark's own JDBC writer, a transaction per task.

    Spark runs a failed task again, and only that (``spark.task.maxFailures``).
    ``partitions`` caps concurrent connections.
    """
    out = df.coalesce(partitions) if partitions else df
    out.write.format("jdbc").options(**options).mode("append").save()


def append_stream(stream: DataFrame, options: dict[str, str], checkpoint: str,
                  interval: str = "3 seconds"):
    """The streaming form: each micro-batch (every ``interval``) is appended."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        append(batch, options)
    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint).trigger(processingTime=interval).start())
