"""The five engagement marts, computed from the staging tables.

Aggregations run below joins wherever the result allows it, so each join sees
one row per key instead of one row per post, and partial (map-side)
aggregation shrinks hot keys, such as a brand account or a popular tag,
before any shuffle.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the staging
tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripplestat.functions.clock import hour_of_day, weekday_name
from ripplestat.functions.scoring import (
    ACTIVITY_WEIGHTS,
    ENGAGEMENT_WEIGHTS,
    dominant_reaction,
    dominant_sentiment,
    engagement_score,
    length_category,
    round_ratio,
)

USER_GROUP = ["user_id", "username", "name", "age", "gender"]

# user_engagement sums: output column and the stg_posts column it adds up.
USER_SUMS = [
    ("total_shares", "shares"),
    ("total_like", "like_reactions"),
    ("total_love", "love_reactions"),
    ("total_haha", "haha_reactions"),
    ("total_wow", "wow_reactions"),
    ("total_sad", "sad_reactions"),
    ("total_angry", "angry_reactions"),
    ("total_reactions", "total_reactions"),
    ("total_comments", "comments_count"),
]

USER_ENGAGEMENT_COLUMNS = USER_GROUP + ["total_posts"] + [c for c, _ in USER_SUMS] + [
    "total_engagement_score", "avg_engagement_per_post", "dominant_reaction_type", "dominant_sentiment",
]


def _score(weights=ENGAGEMENT_WEIGHTS):
    return engagement_score(F.col("total_reactions"), F.col("shares"), F.col("comments_count"),
                            weights)


def author_sums(posts: DataFrame) -> DataFrame:
    """Per author, what their posts add up to, and ``post_rows``, how many rows did."""
    return posts.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count("post_id").alias("total_posts"),
        *[F.sum(F.col(src).cast("long")).alias(out) for out, src in USER_SUMS],
    )


def user_engagement(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Per user group (user id, username, name, age, gender), users without posts included."""
    return user_figures(users, author_sums(posts))


def user_figures(users: DataFrame, per_author: DataFrame) -> DataFrame:
    """``user_engagement`` from the sums per author.

    The user groups are counted, and a
    group of k identical user rows takes the sums k times, as the row-level
    join would. User rows are partitioned once by user id, which serves both
    their grouping and the join. User rows without an id pair with no post and
    skip the join, so they cannot pile up in the partition of the NULL key.
    """
    copies = F.count(F.lit(1)).alias("_copies")
    keyed = users.where(F.col("user_id").isNotNull()).repartition("user_id")
    groups = keyed.groupBy(*USER_GROUP).agg(copies)
    paired = groups.join(per_author, "user_id", "left")
    unpaired = users.where(F.col("user_id").isNull()).groupBy(*USER_GROUP).agg(copies)
    joined = paired.unionByName(unpaired, allowMissingColumns=True)
    measures = ["total_posts"] + [out for out, _ in USER_SUMS]
    scaled = joined.select(
        *USER_GROUP,
        *[F.coalesce(F.col(m) * F.col("_copies"), F.lit(0).cast("long")).alias(m) for m in measures],
    )
    score = engagement_score(F.col("total_reactions"), F.col("total_shares"), F.col("total_comments"))
    totals = {
        "Love": F.col("total_love"), "Like": F.col("total_like"), "Haha": F.col("total_haha"),
        "Wow": F.col("total_wow"), "Sad": F.col("total_sad"), "Angry": F.col("total_angry"),
    }
    return scaled.select(
        *USER_GROUP,
        "total_posts",
        *[out for out, _ in USER_SUMS],
        score.alias("total_engagement_score"),
        F.when(F.col("total_posts") > 0, round_ratio(score, F.col("total_posts")))
        .otherwise(F.lit(0.0)).alias("avg_engagement_per_post"),
        dominant_reaction(totals, F.col("total_reactions")).alias("dominant_reaction_type"),
        dominant_sentiment(totals, F.col("total_reactions")).alias("dominant_sentiment"),
    )


def content_performance(posts: DataFrame) -> DataFrame:
    """Per stored post row: counters, text length in characters, length category and score.

    A projection only: no shuffle.
    """
    length = F.length("post_text")
    return posts.select(
        "post_id", "user_id", F.col("timestamp").alias("post_timestamp"), "location", "shares",
        "love_reactions", "wow_reactions", "angry_reactions", "haha_reactions", "sad_reactions",
        "like_reactions", "total_reactions", "comments_count",
        length.alias("post_length_chars"),
        length_category(length).alias("post_length_category"),
        _score().alias("engagement_score"),
    )


def tag_analysis(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tag: distinct posts, summed counters and mean score over its (tag, post row) pairs."""
    return tag_figures(tag_sums(tags, posts))


def tag_sums(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tag: distinct posts and the sums over its ``post_rows`` (tag, post row) pairs.

    Posts are summed per id and tag rows counted per (tag, post id) before
    the join, so the join sees one row per pair. Tag rows are partitioned by
    post id, which serves both that count and the join, and spreads a hot tag
    over all tasks; the per-tag totals then aggregate partially before the
    last shuffle.
    """
    per_post = posts.where(F.col("post_id").isNotNull()).groupBy("post_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.col("shares").cast("long")).alias("_shares"),
        F.sum("total_reactions").alias("_reactions"),
        F.sum(F.col("comments_count").cast("long")).alias("_comments"),
        F.sum(_score()).alias("_score"),
    )
    keyed = tags.where(F.col("post_id").isNotNull()).repartition("post_id")
    pairs = keyed.groupBy("post_id", "tag").agg(F.count(F.lit(1)).alias("_tag_rows"))
    joined = pairs.join(per_post, "post_id", "inner")
    weight = F.col("_tag_rows")
    return joined.groupBy("tag").agg(
        F.sum(weight * F.col("_rows")).alias("post_rows"),
        F.count(F.lit(1)).alias("total_posts"),
        F.sum(weight * F.col("_shares")).alias("total_shares"),
        F.sum(weight * F.col("_reactions")).alias("total_reactions"),
        F.sum(weight * F.col("_comments")).alias("total_comments"),
        F.sum(weight * F.col("_score")).alias("total_score"),
    )


def tag_figures(sums: DataFrame) -> DataFrame:
    """``tag_analysis`` from the sums per tag."""
    return sums.select(
        "tag", "total_posts", "total_shares", "total_reactions", "total_comments",
        round_ratio(F.col("total_score"), F.col("post_rows")).alias("avg_engagement_per_post"),
    )


UNKNOWN_LOCATION = "Unknown"


def location_analysis(posts: DataFrame) -> DataFrame:
    """Per location, NULL merged into 'Unknown': authors, posts, sums and mean score."""
    return location_figures(location_author_sums(posts))


def location_author_sums(posts: DataFrame) -> DataFrame:
    """Per location and author: posts and sums.

    A brand account's posts collapse here map-side before the shuffle.
    """
    located = posts.select(
        F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION)).alias("location"),
        "user_id", "post_id", "shares", "total_reactions", "comments_count",
        _score().alias("_score"),
    )
    return located.groupBy("location", "user_id").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count("post_id").alias("total_posts"),
        F.sum(F.col("shares").cast("long")).alias("total_shares"),
        F.sum("total_reactions").alias("total_reactions"),
        F.sum(F.col("comments_count").cast("long")).alias("total_comments"),
        F.sum("_score").alias("total_score"),
    )


def location_figures(sums: DataFrame) -> DataFrame:
    """``location_analysis`` from the sums per location and author; each author has one row there."""
    totals = ["post_rows", "total_posts", "total_shares", "total_reactions", "total_comments", "total_score"]
    grouped = sums.groupBy("location").agg(F.count("user_id").alias("active_users"), *[F.sum(c).alias(c) for c in totals])
    return grouped.select(
        "location", "active_users", "total_posts", "total_shares", "total_reactions",
        "total_comments", round_ratio(F.col("total_score"), F.col("post_rows")).alias("avg_engagement_per_post"),
    )


def time_of_day_activity(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per posting hour and padded weekday: posts and mean of reactions plus twice the shares.

    Rows without a time form one group with both columns NULL.
    """
    return hour_figures(hour_sums(posts, tz))


def hour_sums(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per posting hour and padded weekday: rows, posts and summed activity."""
    activity = engagement_score(F.col("total_reactions"), F.col("shares"), F.col("comments_count"),
                                ACTIVITY_WEIGHTS)
    timed = posts.select(
        hour_of_day(F.col("timestamp"), tz).alias("posting_hour"),
        weekday_name(F.col("timestamp"), tz).alias("day_of_week"),
        "post_id",
        activity.alias("_activity"),
    )
    return timed.groupBy("posting_hour", "day_of_week").agg(
        F.count(F.lit(1)).alias("post_rows"),
        F.count("post_id").alias("total_posts"),
        F.sum("_activity").alias("total_activity"),
        F.count("_activity").alias("active_rows"),
    )


def hour_figures(sums: DataFrame) -> DataFrame:
    """``time_of_day_activity`` from the sums per hour and weekday."""
    return sums.select(
        "posting_hour", "day_of_week", "total_posts",
        round_ratio(F.col("total_activity"), F.col("active_rows")).alias("avg_engagement"),
    )


def user_engagement_keys(users: DataFrame) -> DataFrame:
    """The keys of user_engagement: one row per group of stored user rows, with no measures."""
    return users.select(*USER_GROUP).distinct()


def tag_analysis_keys(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """The keys of tag_analysis: tags paired with at least one stored post (a semi join)."""
    ids = posts.select("post_id").where(F.col("post_id").isNotNull())
    return tags.where(F.col("post_id").isNotNull()).join(ids, "post_id", "left_semi").select("tag").distinct()


def location_analysis_keys(posts: DataFrame) -> DataFrame:
    """The keys of location_analysis: locations with NULL merged into 'Unknown'."""
    return posts.select(F.coalesce(F.col("location"), F.lit(UNKNOWN_LOCATION)).alias("location")).distinct()


MART_NAMES = [
    "user_engagement", "content_performance", "tag_analysis", "location_analysis",
    "time_of_day_activity",
]


def build_all(users: DataFrame, posts: DataFrame, tags: DataFrame) -> dict[str, DataFrame]:
    """The five marts by name, from one staging state."""
    return {
        "user_engagement": user_engagement(users, posts),
        "content_performance": content_performance(posts),
        "tag_analysis": tag_analysis(tags, posts),
        "location_analysis": location_analysis(posts),
        "time_of_day_activity": time_of_day_activity(posts),
    }


# Mean of a score rounded to two places, halves away from zero, in exact integer arithmetic.
def _rounded_mean_sql(total: str, n: str) -> str:
    return (f"CASE WHEN {n} > 0 THEN (sign({total}) * ((200 * abs({total}) + {n}) // (2 * {n})))"
            f"::DOUBLE / 100 END")


TAG_ANALYSIS_SQL = f"""
WITH pairs AS (
    SELECT t.tag, p.post_id, p.shares, p.total_reactions, p.comments_count,
           2 * p.total_reactions + 3 * p.shares + p.comments_count AS score
    FROM stg_post_tags t JOIN stg_posts p ON t.post_id = p.post_id
), g AS (
    SELECT tag, count(DISTINCT post_id) AS total_posts, sum(shares)::BIGINT AS total_shares,
           sum(total_reactions)::BIGINT AS total_reactions,
           sum(comments_count)::BIGINT AS total_comments, sum(score) AS s, count(*) AS n
    FROM pairs GROUP BY tag
)
SELECT tag, total_posts, total_shares, total_reactions, total_comments,
       {_rounded_mean_sql('s', 'n')} AS avg_engagement_per_post
FROM g
"""

LOCATION_ANALYSIS_SQL = f"""
WITH g AS (
    SELECT coalesce(location, 'Unknown') AS location, count(DISTINCT user_id) AS active_users,
           count(post_id) AS total_posts, sum(shares)::BIGINT AS total_shares,
           sum(total_reactions)::BIGINT AS total_reactions,
           sum(comments_count)::BIGINT AS total_comments,
           sum(2 * total_reactions + 3 * shares + comments_count) AS s, count(*) AS n
    FROM stg_posts GROUP BY 1
)
SELECT location, active_users, total_posts, total_shares, total_reactions, total_comments,
       {_rounded_mean_sql('s', 'n')} AS avg_engagement_per_post
FROM g
"""

# Weekday names padded to nine characters, as in WEEKDAY_NAMES of the clock functions.
TIME_OF_DAY_ACTIVITY_SQL = f"""
WITH g AS (
    SELECT hour("timestamp" AT TIME ZONE 'UTC')::INTEGER AS posting_hour,
           rpad(strftime("timestamp" AT TIME ZONE 'UTC', '%A'), 9, ' ') AS day_of_week,
           count(post_id) AS total_posts, sum(total_reactions + 2 * shares) AS s,
           count(*) AS n
    FROM stg_posts GROUP BY 1, 2
)
SELECT posting_hour, day_of_week, total_posts, {_rounded_mean_sql('s', 'n')} AS avg_engagement
FROM g
"""
