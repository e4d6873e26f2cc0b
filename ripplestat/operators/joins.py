"""Join helpers: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast on request.
BROADCAST_MAX_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged.

    Used for small lookup sides (one row per feed file) joined to data that
    may hold a hot key: broadcasting keeps a hot key's rows in the tasks that
    read them. Beyond the limit the join falls back to a shuffle, which
    adaptive execution can still split when skewed. Costs one count of ``df``.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
