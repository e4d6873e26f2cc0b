"""Validations of the raw feed: parse failures and rows lost for missing keys.

Both count inside each record with higher-order array functions instead of
exploding posts and comments, so the only shuffle is the final small
aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplestat.functions.parsing import parse_int_text, parse_time_text


def _count(array: Column, predicate) -> Column:
    """Number of elements of ``array`` meeting ``predicate``; 0 for a NULL array."""
    return F.coalesce(F.array_size(F.filter(array, predicate)), F.lit(0)).cast("long")


def _all_comments(posts: Column) -> Column:
    return F.flatten(F.transform(posts, lambda p: F.coalesce(p["comments"], F.array())))


PARSED_FIELDS = ["age", "date_created", "posts.timestamp", "posts.shares", "posts.comments.timestamp"]


def parse_failure_counts(raw: DataFrame) -> DataFrame:
    """Per parsed text field: values present and values that fail to parse.

    Every value counts, including those of records or posts later dropped for
    a NULL key; ages and shares are read as numbers, the times as times.
    """
    comments = _all_comments(F.col("posts"))
    per_record = raw.select(
        F.col("age").isNotNull().cast("long").alias("age_present"),
        (F.col("age").isNotNull() & parse_int_text(F.col("age")).isNull()).cast("long").alias("age_failed"),
        F.col("date_created").isNotNull().cast("long").alias("date_created_present"),
        (F.col("date_created").isNotNull() & parse_time_text(F.col("date_created")).isNull())
        .cast("long").alias("date_created_failed"),
        _count(F.col("posts"), lambda p: p["timestamp"].isNotNull()).alias("post_time_present"),
        _count(F.col("posts"), lambda p: p["timestamp"].isNotNull()
               & parse_time_text(p["timestamp"]).isNull()).alias("post_time_failed"),
        _count(F.col("posts"), lambda p: p["shares"].isNotNull()).alias("shares_present"),
        _count(F.col("posts"), lambda p: p["shares"].isNotNull()
               & parse_int_text(p["shares"]).isNull()).alias("shares_failed"),
        _count(comments, lambda c: c["timestamp"].isNotNull()).alias("comment_time_present"),
        _count(comments, lambda c: c["timestamp"].isNotNull()
               & parse_time_text(c["timestamp"]).isNull()).alias("comment_time_failed"),
    )
    names = [
        ("age", "age"), ("date_created", "date_created"), ("posts.timestamp", "post_time"),
        ("posts.shares", "shares"), ("posts.comments.timestamp", "comment_time"),
    ]
    totals = per_record.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in per_record.columns]
    )
    rows = F.array(*[
        F.struct(F.lit(field).alias("field"), F.col(f"{p}_present").alias("present"),
                 F.col(f"{p}_failed").alias("failed"))
        for field, p in names
    ])
    return totals.select(F.inline(rows))


def dropped_rows_by_file(raw: DataFrame) -> DataFrame:
    """Per feed file: records without a user, posts without an id, NULL tags and dropped comments.

    NULL tags count only in posts that load (non-NULL id); dropped comments are
    those of posts without an id. Repeated rows count each time.
    """
    posts = F.col("posts")
    kept = F.filter(posts, lambda p: p["post_id"].isNotNull())
    lost = F.filter(posts, lambda p: p["post_id"].isNull())
    null_tags = F.aggregate(
        F.coalesce(kept, F.array()), F.lit(0).cast("long"),
        lambda acc, p: acc + F.coalesce(F.array_size(F.filter(p["tags"], lambda t: t.isNull())),
                                        F.lit(0)).cast("long"),
    )
    dropped_comments = F.aggregate(
        F.coalesce(lost, F.array()), F.lit(0).cast("long"),
        lambda acc, p: acc + F.coalesce(F.array_size(p["comments"]), F.lit(0)).cast("long"),
    )
    per_record = raw.select(
        "feed_file",
        F.col("user_id").isNull().cast("long").alias("records_without_user"),
        _count(posts, lambda p: p["post_id"].isNull()).alias("posts_without_id"),
        null_tags.alias("null_tags"),
        dropped_comments.alias("comments_dropped"),
    )
    return per_record.groupBy("feed_file").agg(
        *[F.sum(c).alias(c) for c in
          ["records_without_user", "posts_without_id", "null_tags", "comments_dropped"]]
    )


def quarantine_by_file(parsed: DataFrame, file_column: str = "feed_file") -> DataFrame:
    """Per feed file of JSON Lines: lines read, lines loaded and lines quarantined by reason.

    ``parsed`` holds one row per line with its ``reason``, NULL for a line that loads.
    """
    from ripplestat.sources.feed import QUARANTINE_NOT_OBJECT, QUARANTINE_SCHEMA_MISMATCH

    reason = F.col("reason")
    return parsed.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("loaded"),
        F.count_if(reason == QUARANTINE_NOT_OBJECT).alias("not_json_object"),
        F.count_if(reason == QUARANTINE_SCHEMA_MISMATCH).alias("schema_mismatch"),
    )


# -- reference SQL (DuckDB) over the feed records --------------------------------

def _parse_failure_counts_sql() -> str:
    from ripplestat.functions.parsing import duckdb_parse_int_sql, duckdb_parse_time_sql

    def field(name: str, source: str, value: str, parsed: str) -> str:
        return (f"SELECT '{name}' AS field, count({value})::BIGINT AS present, "
                f"count(*) FILTER (WHERE {value} IS NOT NULL AND {parsed} IS NULL)::BIGINT AS failed "
                f"FROM {source}")

    posts = "(SELECT unnest(posts) AS p FROM feed_records)"
    comments = f"(SELECT unnest(p.comments) AS c FROM {posts})"
    return "\nUNION ALL\n".join([
        field("age", "feed_records", "age", duckdb_parse_int_sql("age")),
        field("date_created", "feed_records", "date_created", duckdb_parse_time_sql("date_created")),
        field("posts.timestamp", posts, "p.timestamp", duckdb_parse_time_sql("p.timestamp")),
        field("posts.shares", posts, "p.shares", duckdb_parse_int_sql("p.shares")),
        field("posts.comments.timestamp", comments, "c.timestamp", duckdb_parse_time_sql("c.timestamp")),
    ])


PARSE_FAILURE_COUNTS_SQL = _parse_failure_counts_sql()

DROPPED_ROWS_BY_FILE_SQL = """
WITH records AS (
    SELECT feed_file, count(*) FILTER (WHERE user_id IS NULL) AS records_without_user
    FROM feed_records GROUP BY feed_file
), elements AS (
    SELECT feed_file, unnest(posts) AS p FROM feed_records
), per_file AS (
    SELECT feed_file,
           count(*) FILTER (WHERE p.post_id IS NULL) AS posts_without_id,
           sum(CASE WHEN p.post_id IS NOT NULL
                    THEN len(list_filter(coalesce(p.tags, []), lambda t: t IS NULL)) ELSE 0 END) AS null_tags,
           sum(CASE WHEN p.post_id IS NULL THEN coalesce(len(p.comments), 0) ELSE 0 END)
               AS comments_dropped
    FROM elements GROUP BY feed_file
)
SELECT r.feed_file, r.records_without_user::BIGINT AS records_without_user,
       coalesce(e.posts_without_id, 0)::BIGINT AS posts_without_id,
       coalesce(e.null_tags, 0)::BIGINT AS null_tags,
       coalesce(e.comments_dropped, 0)::BIGINT AS comments_dropped
FROM records r LEFT JOIN per_file e USING (feed_file)
"""
