"""Per-task user logic with setup and teardown, on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame


def map_partitions(df: DataFrame, fn: Callable[[pd.DataFrame, int, object], pd.DataFrame],
                   schema: str, setup: Callable[[int], object] | None = None,
                   teardown: Callable[[object], None] | None = None) -> DataFrame:
    """Run ``fn(batch, task_index, resource)`` over every Arrow batch of a task.

    ``setup(task_index)`` runs once per task before its first batch and its
    result is passed to every call; ``teardown(resource)`` runs once after
    the last batch, also when the task fails. On a stream both run once per
    task of every micro-batch.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get().partitionId()
        resource = setup(task) if setup else None
        try:
            for batch in batches:
                yield fn(batch, task, resource)
        finally:
            if teardown:
                teardown(resource)

    return df.mapInPandas(run, schema)
