"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.plans.scratch import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder that all executors share, and read it from there."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each vertex can reach: ``id``, ``component``.

    ``edges`` holds ``a`` and ``b`` (long), in any direction, repeated or not. Every round
    takes the smallest label among a vertex and its neighbours and then the label of that
    label, so the number of rounds grows with the logarithm of the longest path. Labels of
    each round are stored on shared storage.
    """
    known = edges.filter("a is not null and b is not null")
    both = stored(known.select("a", "b").union(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"),
                                               F.least("component", "near").alias("component"))
        beyond = labels.select(F.col("id").alias("component"), F.col("component").alias("beyond"))
        following = stored(lower.join(beyond, "component", "left")
                           .select("id", "old", F.least("component", "beyond").alias("component")), "labels")
        labels = following.select("id", "component")
        if following.filter("component < old").isEmpty():
            return labels
