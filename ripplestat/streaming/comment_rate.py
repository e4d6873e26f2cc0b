"""Live comments per post and hour over the feed read as a stream, with a limit for late data.

An hour takes comments until ``GRACE`` after its end, by the time their record was received.
Repeated comments are dropped by a streaming deduplication, whose state holds only the
comments of hours that may still change. The others go to a Parquet sink whose log makes the
output exactly-once across restarts; the rate is a small aggregation over it.

How far the stream has come is told by when records were received, while state expires by
when an hour closes. A second branch of the stream therefore carries only the time of receipt:
the watermark is the lesser of both branches' progress, so a comment dated far in the
future cannot close hours early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.operators.flatten import ORDER, comment_rows

HOUR = 3_600_000_000
#: Microseconds after an hour's end in which its comments still count.
GRACE = 24 * HOUR
#: How long after newer records an older one may be read, on top of ``GRACE``.
DISORDER = "2 days"

SCHEMA = "post_id long, comment_user_id long, timestamp timestamp, hour_start timestamp"


def _comments(records: DataFrame) -> DataFrame:
    """Comments that are not late, with their hour and the time at which it closes."""
    rows = comment_rows(records.withColumn("_received", F.unix_micros("received_at")), "_received").where("timestamp is not null")
    at = F.unix_micros("timestamp")
    hour = at - F.pmod(at, F.lit(HOUR))
    return rows.where(F.col(ORDER) <= hour + HOUR + GRACE).select(
        "post_id", "comment_user_id", "timestamp", F.timestamp_micros(hour).alias("hour_start"),
        F.timestamp_micros(hour + HOUR + GRACE).alias("closes_at"))


def run_comment_rate(stream: DataFrame, root: str) -> None:
    """Read everything available now; resumable from ``root``, which holds the output and the checkpoint."""
    comments = _comments(stream).withWatermark("closes_at", DISORDER)
    clock = stream.select(*[F.lit(None).cast(kind).alias(name) for name, kind in
                            (("post_id", "long"), ("comment_user_id", "long"), ("timestamp", "timestamp"), ("hour_start", "timestamp"))],
                          F.col("received_at").alias("closes_at")).withWatermark("closes_at", DISORDER)
    new = comments.unionByName(clock).dropDuplicates(["post_id", "comment_user_id", "timestamp", "closes_at"])
    query = (new.where("post_id is not null").select("post_id", "comment_user_id", "timestamp", "hour_start")
             .writeStream.format("parquet").outputMode("append")
             .option("path", f"{root}/comments").option("checkpointLocation", f"{root}/_checkpoints/comments")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def comment_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per post and hour: comments so far, and how many known users wrote them."""
    return spark.read.schema(SCHEMA).parquet(f"{root}/comments").groupBy("post_id", "hour_start").agg(
        F.count("*").alias("comments"), F.count_distinct("comment_user_id").alias("commenters"))
