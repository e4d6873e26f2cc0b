"""Flatten nested user records into the rows of the four staging tables.

Posts come from every record, including records without a user id; tags and
comments come from every copy of a post, before posts are deduplicated.
Elements without a post id are dropped with their tags and comments.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplestat.functions.parsing import parse_int_text, parse_time_text
from ripplestat.operators.dedupe import dedupe_by_key
from ripplestat.sources.schemas import COMMENT_COLUMNS, POST_COLUMNS, TAG_COLUMNS, USER_COLUMNS

# Batch order column: higher values come from later files.
ORDER = "_batch_order"

# Reaction columns of a staging post and the raw field each one reads.
REACTION_COLUMNS = [
    ("love_reactions", "love"),
    ("wow_reactions", "wow"),
    ("angry_reactions", "angry"),
    ("sad_reactions", "sad"),
    ("like_reactions", "like"),
    ("haha_reactions", "haha"),
]


def _order(order_column: str | None) -> Column:
    return F.col(order_column).cast("long") if order_column else F.lit(0).cast("long")


@lru_cache(maxsize=16)
def _user_columns(order_column: str | None) -> tuple[Column, ...]:
    # Column expressions are unbound, so one built list serves every batch.
    return (
        F.col("user_id"),
        F.col("username"),
        F.col("email"),
        parse_int_text(F.col("age")).alias("age"),
        F.col("gender"),
        F.col("name"),
        parse_time_text(F.col("date_created")).alias("date_created"),
        _order(order_column).alias(ORDER),
    )


def user_rows(raw: DataFrame, order_column: str | None = None) -> DataFrame:
    """Cleaned user columns of every record with a user id, before deduplication."""
    return raw.where(F.col("user_id").isNotNull()).select(*_user_columns(order_column))


def extract_users(raw: DataFrame, order_column: str | None = None) -> DataFrame:
    """One cleaned row per non-NULL user id.

    With ``order_column`` (higher is later), the latest record of a user wins,
    as if the records had been loaded one batch after another.
    """
    rows = user_rows(raw, order_column)
    return dedupe_by_key(rows, ["user_id"], [F.col(ORDER).desc()]).select(*USER_COLUMNS)


def explode_posts(raw: DataFrame, *carry: str) -> DataFrame:
    """One row per post element: the record's user id, the element as ``post``, and ``carry`` columns.

    NULL and empty post lists give no rows.
    """
    return raw.select(F.col("user_id"), *[F.col(c) for c in carry], F.explode("posts").alias("post"))


def _reaction(field: str) -> Column:
    return F.coalesce(F.col(f"post.reactions.{field}"), F.lit(0).cast("long"))


@lru_cache(maxsize=16)
def _post_columns(order_column: str | None) -> tuple[Column, ...]:
    reactions = [_reaction(field).alias(name) for name, field in REACTION_COLUMNS]
    total = _reaction("love")
    for _, field in REACTION_COLUMNS[1:]:
        total = total + _reaction(field)
    return (
        F.col("post.post_id").alias("post_id"),
        F.col("user_id"),
        F.col("post.post_text").alias("post_text"),
        parse_time_text(F.col("post.timestamp")).alias("timestamp"),
        F.col("post.location").alias("location"),
        F.coalesce(parse_int_text(F.col("post.shares")), F.lit(0)).alias("shares"),
        *reactions,
        total.alias("total_reactions"),
        F.coalesce(F.array_size(F.col("post.comments")), F.lit(0)).alias("comments_count"),
        _order(order_column).alias(ORDER),
    )


def post_rows(raw: DataFrame, order_column: str | None = None) -> DataFrame:
    """Flattened post elements with a post id, before deduplication."""
    carry = [order_column] if order_column else []
    posts = explode_posts(raw, *carry).where(F.col("post.post_id").isNotNull())
    return posts.select(*_post_columns(order_column))


def extract_posts(raw: DataFrame, order_column: str | None = None, latest_column: str | None = None) -> DataFrame:
    """One row per non-NULL post id with zero-filled counters.

    With ``latest_column``, the row comes whole from the element whose record has the highest
    value there; of equal ones the most engaging counts (reactions, shares, comments), then
    the highest author and location.

    Without ``order_column`` the row comes whole from one element. With it, the
    result is what loading the batches one after another gives: the author and
    time come from the earliest batch holding the post (an update never
    changes them) and every other column from the latest. Both picks come
    from one aggregation, so a post id is shuffled once.
    """
    rest = [c for c in POST_COLUMNS if c != "post_id"]
    if latest_column:
        preferred = ["total_reactions", "shares", "comments_count", "user_id", "location"]
        posts = explode_posts(raw, latest_column).where(F.col("post.post_id").isNotNull())
        # NULL sorts lowest in a struct.
        best = F.max(F.struct("_latest", *preferred, *[c for c in rest if c not in preferred])).alias("best")
        return posts.select(*_post_columns(None), F.col(latest_column).alias("_latest")).groupBy("post_id").agg(best) \
            .select("post_id", *[F.col(f"best.{c}").alias(c) for c in rest])
    rows = post_rows(raw, order_column)
    first = F.min(F.struct(F.col(ORDER), *[F.col(c) for c in rest])).alias("first")
    last = F.min(F.struct((-F.col(ORDER)).alias(ORDER), *[F.col(c) for c in rest])).alias("last")
    picked = rows.groupBy("post_id").agg(first, last)
    from_first = {"user_id", "timestamp"}
    return picked.select(
        F.col("post_id"),
        *[F.col(f"{'first' if c in from_first else 'last'}.{c}").alias(c) for c in rest],
    )


def post_versions(raw: DataFrame, order_column: str) -> DataFrame:
    """The row that ``extract_posts`` gives for each post id in each batch, with its ORDER."""
    rest = [c for c in POST_COLUMNS if c != "post_id"]
    picked = post_rows(raw, order_column).groupBy("post_id", ORDER).agg(F.min(F.struct(*rest)).alias("row"))
    return picked.select("post_id", "row.*", ORDER)


def tag_rows(raw: DataFrame, order_column: str | None = None) -> DataFrame:
    """The (post id, tag) pair of every tag element, exactly as written; NULLs skipped."""
    posts = explode_posts(raw, *([order_column] if order_column else [])).where(F.col("post.post_id").isNotNull())
    pairs = posts.select(F.col("post.post_id").alias("post_id"), _order(order_column).alias(ORDER), F.explode("post.tags").alias("tag"))
    return pairs.where(F.col("tag").isNotNull()).select(*TAG_COLUMNS, ORDER)


def extract_post_tags(raw: DataFrame) -> DataFrame:
    """Distinct (post id, tag) pairs, tags exactly as written; NULLs skipped."""
    return tag_rows(raw).select(*TAG_COLUMNS).distinct()


def comment_rows(raw: DataFrame, order_column: str | None = None) -> DataFrame:
    """One row per comment element of a post with an id, with its parsed time."""
    carry = [order_column] if order_column else []
    posts = explode_posts(raw, *carry).where(F.col("post.post_id").isNotNull())
    comments = posts.select(
        F.col("post.post_id").alias("post_id"),
        _order(order_column).alias(ORDER),
        F.explode("post.comments").alias("comment"),
    )
    return comments.select(*_comment_columns())


@lru_cache(maxsize=1)
def _comment_columns() -> tuple[Column, ...]:
    return (
        F.col("post_id"),
        F.col("comment.user_id").alias("comment_user_id"),
        F.col("comment.comment").alias("comment_text"),
        parse_time_text(F.col("comment.timestamp")).alias("timestamp"),
        F.col(ORDER),
    )


def extract_comments(raw: DataFrame) -> DataFrame:
    """One row per comment, without deduplication: repeated posts repeat their comments."""
    return comment_rows(raw).select(*COMMENT_COLUMNS)


# -- reference SQL (DuckDB) over the feed records --------------------------------

EXTRACT_POST_TAGS_SQL = """
SELECT DISTINCT post_id, tag FROM (
    SELECT p.post_id AS post_id, unnest(p.tags) AS tag
    FROM (SELECT unnest(posts) AS p FROM feed_records)
) WHERE post_id IS NOT NULL AND tag IS NOT NULL
"""


def _extract_comments_sql() -> str:
    from ripplestat.functions.parsing import duckdb_parse_time_sql

    return f"""
SELECT post_id, c.user_id AS comment_user_id, c.comment AS comment_text,
       {duckdb_parse_time_sql('c.timestamp')} AS "timestamp"
FROM (
    SELECT p.post_id AS post_id, unnest(p.comments) AS c
    FROM (SELECT unnest(posts) AS p FROM feed_records)
) WHERE post_id IS NOT NULL
"""


EXTRACT_COMMENTS_SQL = _extract_comments_sql()
