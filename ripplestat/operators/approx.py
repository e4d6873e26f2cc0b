"""Approximate distinct counts for fast dashboards over large tables.

HyperLogLog++ sketches merge map-side, so each task ships one small sketch
per group whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.operators.marts import UNKNOWN_LOCATION

# Relative standard deviation of the sketches.
DEFAULT_RSD = 0.02


def approx_tag_reach(tags: DataFrame, posts: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per tag that pairs with a stored post: an estimate of its distinct posts.

    Only the existence of a matching post matters, so the pairing is a semi
    join on the stored post ids.
    """
    ids = posts.select("post_id").where(F.col("post_id").isNotNull())
    paired = tags.where(F.col("post_id").isNotNull()).join(ids, "post_id", "left_semi")
    return paired.groupBy("tag").agg(
        F.approx_count_distinct("post_id", rsd).cast("long").alias("approx_posts")
    )


def approx_location_active_users(posts: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Per location (NULL as 'Unknown'): exact post count and estimated distinct authors."""
    located = posts.withColumn("location", F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION)))
    return located.groupBy("location").agg(
        F.count("post_id").alias("total_posts"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("approx_active_users"),
    )
