"""Keep one whole row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] = ()) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, then by every other column.

    The kept row is always one whole input row. Ordering by all remaining
    columns (ascending, NULLs last) makes the choice deterministic, so a rerun
    keeps the same row. Rows with a NULL key form one group like any other key;
    filter them first where they should be dropped.

    ``row_number() = 1`` plans as a partial WindowGroupLimit before the
    shuffle, so every map task forwards at most one row per key and a hot key
    does not pile up in one task.
    """
    rest = [c for c in df.columns if c not in keys]
    if not rest and not order_by:
        return df.dropDuplicates(list(keys))
    order = list(order_by) + [F.col(c).asc_nulls_last() for c in rest]
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_row", F.row_number().over(window)).where(F.col("_row") == 1).drop("_row")
