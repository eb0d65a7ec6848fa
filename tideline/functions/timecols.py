"""Event-time helpers: epoch-aligned window bounds on seconds or microseconds.

Bounds are computed with ``floor`` arithmetic, so a window start is rounded
down also before 1970 (``-3`` falls in ``[-10, 0)``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds_ts(seconds) -> Column:
    """Epoch seconds (bigint) as a UTC timestamp."""
    return F.timestamp_seconds(_col(seconds))


def seconds_floor(seconds, step: int) -> Column:
    """Greatest multiple of ``step`` at or below the given epoch seconds."""
    s = _col(seconds)
    return s - F.pmod(s, F.lit(step).cast("bigint"))


def micros_floor(ts, step_micros: int) -> Column:
    """Window start, in epoch microseconds, of a timestamp column."""
    m = F.unix_micros(_col(ts))
    return m - F.pmod(m, F.lit(step_micros).cast("bigint"))
