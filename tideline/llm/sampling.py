"""Bounded samples of labelled documents to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, id_col: str, label: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of every label, all rows of rarer ones.

    A row is chosen by a hash of its id against its label's share, so the
    choice is the same in every run and copies nothing to the driver but one
    count per label.
    """
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    share = F.lit(0.0)
    for value, size in sizes.items():
        share = F.when(F.col(label) == F.lit(value), min(1.0, per_label / size)).otherwise(share)
    place = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    return rows.where(place < share)
