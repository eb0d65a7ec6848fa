"""Hand rows to a user writer that opens once per task and closes at the end."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

RECEIPT = "task int, rows long"


class RowWriter:
    """A writer's life cycle per task: ``open``, ``write`` per row, ``close``.

    Subclass and override; ``open`` returns False to skip the task's rows.
    """

    def open(self, task: int) -> bool:
        return True

    def write(self, row: dict) -> None:
        pass

    def close(self, error: BaseException | None) -> None:
        pass


def write_each(df: DataFrame, make_writer: Callable[[], RowWriter]) -> DataFrame:
    """Lazily hand every row to a fresh writer per task.

    Returns one receipt per task (task index, rows written); running it (for
    example by storing them) performs the writes, once per action. On a stream,
    use ``writeStream.foreach`` with the same writer.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        writer = make_writer()
        written = 0
        error = None
        try:
            if writer.open(task):
                for batch in batches:
                    for row in batch.to_pylist():
                        writer.write(row)
                        written += 1
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pa.record_batch({"task": pa.array([task], pa.int32()), "rows": pa.array([written], pa.int64())})

    return df.mapInArrow(run, RECEIPT)
