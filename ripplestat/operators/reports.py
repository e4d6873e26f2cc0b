"""The dashboard's computations over the marts: cohort filter, KPIs and leaderboards.

Reports stay lazy until their small results are collected, so a cohort filter
reaches the mart scan. Ties in every ranking are broken by key, so results
are deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplestat.operators.ranking import rank_all, top_k
from ripplestat.functions.clock import hour_of_day
from ripplestat.functions.scoring import engagement_score, round_ratio

_ALL = None


def age_bounds(df: DataFrame) -> tuple[Column, Column]:
    """Scalar subqueries of the lowest and highest known age of ``df``.

    user_engagement has one row per group of stored user rows, so its bounds
    equal those of the users table; pass that table to scan one column
    instead of building the mart twice.
    """
    bounds = df.agg(F.struct(F.min("age").alias("lo"), F.max("age").alias("hi"))).scalar()
    return bounds["lo"], bounds["hi"]


def filter_domains(engagement: DataFrame) -> DataFrame:
    """Every gender value (NULL as its own row) with the lowest and highest known age.

    Needs only ``gender`` and ``age``: the users table gives the same domains as
    user_engagement. The age bounds are a scalar subquery, evaluated once and
    inlined, not joined.
    """
    lo, hi = age_bounds(engagement)
    return engagement.select("gender").distinct().select(
        "gender", lo.alias("min_age"), hi.alias("max_age")
    )


def filter_cohort(engagement: DataFrame, genders: Sequence[str | None] | None = _ALL,
                  min_age: int | Column | None = None, max_age: int | Column | None = None,
                  bounds_from: DataFrame | None = None) -> DataFrame:
    """Rows whose gender is in ``genders`` and whose age lies in [min_age, max_age].

    ``genders`` of None means every gender value, NULL included; a list
    matches by exact text and matches NULL when it holds None. Missing age
    bounds default to the lowest and highest known age of ``bounds_from``
    (default: ``engagement`` itself). A NULL age never lies in a range, so it
    always drops out.
    """
    if genders is _ALL:
        gender_ok = F.lit(True)
    else:
        named = [g for g in genders if g is not None]
        gender_ok = F.col("gender").isin(named) if named else F.lit(False)
        if any(g is None for g in genders):
            gender_ok = gender_ok | F.col("gender").isNull()
    if min_age is None and max_age is None and bounds_from is None:
        return engagement.where(gender_ok & F.col("age").isNotNull())  # every known age lies in its own range
    if min_age is None or max_age is None:
        lo, hi = age_bounds(bounds_from if bounds_from is not None else engagement)
        min_age = lo if min_age is None else min_age
        max_age = hi if max_age is None else max_age
    lo = min_age if isinstance(min_age, Column) else F.lit(min_age)
    hi = max_age if isinstance(max_age, Column) else F.lit(max_age)
    return engagement.where(gender_ok & F.col("age").between(lo, hi))


def cohort_kpis(cohort: DataFrame) -> DataFrame:
    """Users, posts, total score and mean posts per user (one decimal, halves to even)."""
    return cohort.agg(
        F.count(F.lit(1)).alias("total_users"),
        F.coalesce(F.sum("total_posts"), F.lit(0)).cast("long").alias("total_posts"),
        F.coalesce(F.sum("total_engagement_score"), F.lit(0)).cast("long")
        .alias("total_engagement_score"),
        (F.rint(F.avg("total_posts") * 10) / 10).alias("avg_posts_per_user"),
    )


def sentiment_distribution(cohort: DataFrame) -> DataFrame:
    """Users per dominant sentiment and their share of the cohort, largest first.

    The cohort size is summed over the grouped rows (one per sentiment label,
    at most seven), so the cohort is read once.
    """
    counts = cohort.groupBy("dominant_sentiment").agg(F.count(F.lit(1)).alias("user_count"))
    size = F.sum("user_count").over(Window.partitionBy())
    return (
        counts.select("dominant_sentiment", "user_count", (F.col("user_count") / size).alias("share"))
        .orderBy(F.col("user_count").desc(), F.col("dominant_sentiment").asc())
    )


def top_creators(cohort: DataFrame, k: int = 10) -> DataFrame:
    """The k users with the highest total score; ties by user id, username, age."""
    order = [
        F.col("total_engagement_score").desc(), F.col("user_id").asc_nulls_last(),
        F.col("username").asc_nulls_last(), F.col("age").asc_nulls_last(),
    ]
    ranked = top_k(cohort, order, k)
    return ranked.select("rank", "user_id", "username", "total_engagement_score", "total_posts")


def age_vs_engagement(cohort: DataFrame) -> DataFrame:
    """Age against score per post for cohort users who have posted."""
    return cohort.where(F.col("total_posts") > 0).select(
        "user_id", "age", "avg_engagement_per_post", "gender", "total_posts", "username", "name"
    )


def engagement_by_length(content: DataFrame) -> DataFrame:
    """Unrounded mean engagement score per post length category."""
    return content.groupBy("post_length_category").agg(
        F.avg("engagement_score").alias("avg_engagement_score")
    )


# Interaction columns of content_performance, in report order.
INTERACTION_COLUMNS = [
    "love_reactions", "wow_reactions", "angry_reactions", "haha_reactions", "sad_reactions",
    "like_reactions", "shares", "comments_count",
]


def interaction_totals(content: DataFrame) -> DataFrame:
    """Totals of the six reactions, shares and comments as eight labelled rows."""
    sums = content.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in INTERACTION_COLUMNS]
    )
    return sums.unpivot([], INTERACTION_COLUMNS, "interaction_type", "total_count")


def viral_posts(content: DataFrame, k: int = 10) -> DataFrame:
    """The k posts with the highest score; ties by post id, then post time."""
    order = [
        F.col("engagement_score").desc(), F.col("post_id").asc_nulls_last(),
        F.col("post_timestamp").asc_nulls_last(),
    ]
    return top_k(content, order, k)


def top_tags_by_volume(tags: DataFrame, k: int | None = 10) -> DataFrame:
    """The k tags carried by the most distinct posts; ties by tag in code-point order.

    ``k=None`` ranks every tag (the full list behind the chart).
    """
    order = [F.col("total_posts").desc(), F.col("tag").asc()]
    return rank_all(tags, order) if k is None else top_k(tags, order, k)


def top_tags_by_engagement(tags: DataFrame, k: int = 10) -> DataFrame:
    """The k tags with the highest rounded mean score, with no minimum post count."""
    return top_k(tags, [F.col("avg_engagement_per_post").desc(), F.col("tag").asc()], k)


def location_leaderboard(locations: DataFrame) -> DataFrame:
    """Every location ranked by post count, ties by location in code-point order."""
    return rank_all(locations, [F.col("total_posts").desc(), F.col("location").asc()])


def hourly_engagement(posts: DataFrame, tz: str = "UTC") -> DataFrame:
    """Per posting hour on the ``tz`` clock: posts, shares, reactions and mean score.

    Reads staging posts, not a mart. Rows without a time form the NULL hour,
    sorted last.
    """
    score = engagement_score(F.col("total_reactions"), F.col("shares"), F.col("comments_count"))
    hourly = posts.select(
        hour_of_day(F.col("timestamp"), tz).alias("posting_hour"),
        "post_id", "shares", "total_reactions", score.alias("_score"),
    ).groupBy("posting_hour").agg(
        F.count("post_id").alias("total_posts"),
        F.sum(F.col("shares").cast("long")).alias("total_shares"),
        F.sum("total_reactions").alias("total_reactions"),
        F.sum("_score").alias("_sum"),
        F.count("_score").alias("_n"),
    )
    return hourly.select(
        "posting_hour", "total_posts", "total_shares", "total_reactions",
        round_ratio(F.col("_sum"), F.col("_n")).alias("avg_engagement"),
    ).orderBy(F.col("posting_hour").asc_nulls_last())


# -- reference SQL (DuckDB) over the staging tables and the two wide marts ------

def _with_marts(body: str) -> str:
    from ripplestat.operators.marts import LOCATION_ANALYSIS_SQL, TAG_ANALYSIS_SQL

    return (f"WITH tag_analysis AS ({TAG_ANALYSIS_SQL}),\n"
            f"location_analysis AS ({LOCATION_ANALYSIS_SQL})\n"
            f"{body}")


def _with_cohort(body: str) -> str:
    return (f"WITH cohort AS (SELECT * FROM user_engagement WHERE age BETWEEN "
            f"(SELECT min(age) FROM user_engagement) AND (SELECT max(age) FROM user_engagement))\n"
            f"{body}")


FILTER_DOMAINS_SQL = """
SELECT DISTINCT gender, (SELECT min(age) FROM user_engagement) AS min_age,
       (SELECT max(age) FROM user_engagement) AS max_age
FROM user_engagement
"""

FILTER_COHORT_SQL = _with_cohort("SELECT * FROM cohort")

FILTER_COHORT_CUSTOM_SQL = """
SELECT * FROM user_engagement
WHERE (gender = 'female' OR gender IS NULL) AND age BETWEEN 25 AND 40
"""

COHORT_KPIS_SQL = _with_cohort("""
SELECT count(*) AS total_users, coalesce(sum(total_posts), 0)::BIGINT AS total_posts,
       coalesce(sum(total_engagement_score), 0)::BIGINT AS total_engagement_score,
       round_even(avg(total_posts) * 10, 0) / 10 AS avg_posts_per_user
FROM cohort
""")

SENTIMENT_DISTRIBUTION_SQL = _with_cohort("""
SELECT dominant_sentiment, count(*) AS user_count,
       count(*) / (SELECT count(*) FROM cohort) AS share
FROM cohort GROUP BY dominant_sentiment
""")

TOP_CREATORS_SQL = _with_cohort("""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_engagement_score DESC, user_id ASC NULLS LAST,
                              username ASC NULLS LAST, age ASC NULLS LAST) AS rank,
           user_id, username, total_engagement_score, total_posts
    FROM cohort) WHERE rank <= 10
""")

AGE_VS_ENGAGEMENT_SQL = _with_cohort("""
SELECT user_id, age, avg_engagement_per_post, gender, total_posts, username, name
FROM cohort WHERE total_posts > 0
""")

ENGAGEMENT_BY_LENGTH_SQL = """
SELECT post_length_category, avg(engagement_score) AS avg_engagement_score
FROM content_performance GROUP BY 1
"""

INTERACTION_TOTALS_SQL = """
SELECT name AS interaction_type, value::BIGINT AS total_count FROM (
    SELECT coalesce(sum(love_reactions), 0) AS love_reactions,
           coalesce(sum(wow_reactions), 0) AS wow_reactions,
           coalesce(sum(angry_reactions), 0) AS angry_reactions,
           coalesce(sum(haha_reactions), 0) AS haha_reactions,
           coalesce(sum(sad_reactions), 0) AS sad_reactions,
           coalesce(sum(like_reactions), 0) AS like_reactions,
           coalesce(sum(shares), 0) AS shares,
           coalesce(sum(comments_count), 0) AS comments_count
    FROM stg_posts
) UNPIVOT (value FOR name IN (love_reactions, wow_reactions, angry_reactions, haha_reactions,
                              sad_reactions, like_reactions, shares, comments_count))
"""

VIRAL_POSTS_SQL = """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY engagement_score DESC, post_id ASC NULLS LAST,
                              post_timestamp ASC NULLS LAST) AS rank, *
    FROM content_performance) WHERE rank <= 10
"""

TOP_TAGS_BY_VOLUME_SQL = _with_marts("""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY total_posts DESC, tag ASC) AS rank, * FROM tag_analysis)
WHERE rank <= 10
""")

TOP_TAGS_BY_ENGAGEMENT_SQL = _with_marts("""
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY avg_engagement_per_post DESC, tag ASC) AS rank, *
    FROM tag_analysis)
WHERE rank <= 10
""")

LOCATION_LEADERBOARD_SQL = _with_marts("""
SELECT row_number() OVER (ORDER BY total_posts DESC, location ASC) AS rank, *
FROM location_analysis
""")


def _hourly_sql(zone: str) -> str:
    return f"""
WITH g AS (
    SELECT hour("timestamp" AT TIME ZONE '{zone}')::INTEGER AS posting_hour,
           count(post_id) AS total_posts, sum(shares)::BIGINT AS total_shares,
           sum(total_reactions)::BIGINT AS total_reactions,
           sum(2 * total_reactions + 3 * shares + comments_count) AS s, count(*) AS n
    FROM stg_posts GROUP BY 1
)
SELECT posting_hour, total_posts, total_shares, total_reactions,
       (sign(s) * ((200 * abs(s) + n) // (2 * n)))::DOUBLE / 100 AS avg_engagement
FROM g ORDER BY posting_hour ASC NULLS LAST
"""


HOURLY_ENGAGEMENT_SQL = _hourly_sql("UTC")
HOURLY_ENGAGEMENT_CAIRO_SQL = _hourly_sql("Africa/Cairo")
