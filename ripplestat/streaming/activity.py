"""Live activity per post location over the feed read as a stream.

Distinct posts and authors per location come from streaming deduplication:
each (kind, location, id) pair is emitted once, with the seen pairs kept in
the state store, and written to a Parquet sink whose log makes the output
exactly-once across restarts. Element counts are a streaming aggregation
whose complete result is published to the warehouse after every trigger.
The final figures are small aggregations over those two outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.operators.flatten import explode_posts
from ripplestat.operators.marts import UNKNOWN_LOCATION
from ripplestat.sources.warehouse import Warehouse

ELEMENT_COUNTS = "location_elements"


def _elements(stream: DataFrame) -> DataFrame:
    posts = explode_posts(stream).where(F.col("post.post_id").isNotNull())
    return posts.select(
        F.coalesce(F.col("post.location"), F.lit(UNKNOWN_LOCATION)).alias("location"),
    )


def _pairs(stream: DataFrame) -> DataFrame:
    """Each location with the posts and the author it has in a record, once per record.

    An account with very many posts then sends one row per location, not one per post, to the task that keeps it.
    """
    posts = F.filter("posts", lambda p: p["post_id"].isNotNull())

    def located(p, kind, key):
        return F.struct(F.coalesce(p["location"], F.lit(UNKNOWN_LOCATION)).alias("location"), F.lit(kind).alias("kind"), key.alias("id"))

    found = F.concat(*(F.array_distinct(F.transform(posts, one)) for one in (
        lambda p: located(p, "post", p["post_id"]), lambda p: located(p, "author", F.col("user_id")))))
    return stream.select(F.inline(found)).where(F.col("id").isNotNull())


class _PublishCounts:
    def __init__(self, root: str):
        self.root = root

    def __call__(self, counts: DataFrame, epoch_id: int) -> None:
        warehouse = Warehouse(counts.sparkSession, self.root)
        base = warehouse.snapshot()
        path = warehouse.write(counts, ELEMENT_COUNTS)
        warehouse.commit(base, replaced={ELEMENT_COUNTS: path}, notes={"epoch": epoch_id})


def run_location_activity(spark: SparkSession, stream: DataFrame, root: str) -> None:
    """Run both streaming queries over everything available now; resumable from ``root``."""
    if Warehouse(spark, root).latest_version() is None:
        Warehouse.create(spark, root, {})
    elements = _elements(stream)
    pairs = _pairs(stream)
    distinct_pairs = pairs.dropDuplicates(["kind", "location", "id"])
    q_pairs = (
        distinct_pairs.writeStream.format("parquet").outputMode("append")
        .option("path", f"{root}/pairs").option("checkpointLocation", f"{root}/_checkpoints/pairs")
        .trigger(availableNow=True).start()
    )
    counts = elements.groupBy("location").agg(F.count(F.lit(1)).alias("elements"))
    q_counts = (
        counts.writeStream.outputMode("complete").foreachBatch(_PublishCounts(root))
        .option("checkpointLocation", f"{root}/_checkpoints/elements")
        .trigger(availableNow=True).start()
    )
    q_pairs.awaitTermination()
    q_counts.awaitTermination()


def location_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per location: distinct posts, distinct authors and post elements seen so far."""
    pairs = spark.read.parquet(f"{root}/pairs").groupBy("location").agg(
        F.count(F.when(F.col("kind") == "post", F.lit(1))).alias("posts"),
        F.count(F.when(F.col("kind") == "author", F.lit(1))).alias("authors"),
    )
    counts = Warehouse(spark, root).table(ELEMENT_COUNTS)
    return pairs.join(counts, "location", "full_outer").select(
        "location",
        F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
        F.coalesce("authors", F.lit(0)).cast("long").alias("authors"),
        F.coalesce("elements", F.lit(0)).cast("long").alias("elements"),
    )


# Reference SQL (DuckDB) of the final figures over the whole feed.
STREAM_LOCATION_ACTIVITY_SQL = """
SELECT coalesce(p.location, 'Unknown') AS location, count(DISTINCT p.post_id) AS posts,
       count(DISTINCT user_id) AS authors, count(*) AS elements
FROM (SELECT user_id, unnest(posts) AS p FROM feed_records)
WHERE p.post_id IS NOT NULL
GROUP BY 1
"""
