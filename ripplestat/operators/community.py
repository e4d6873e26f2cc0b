"""How users and tags behave over time: influence, retention, trends, related tags, profile history.

Rows are made distinct or counted per key before they are joined or ranked, so
popular tags and busy accounts shrink in the tasks that read them. Each ``*_SQL``
constant states the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ripplestat.functions.clock import day_of
from ripplestat.operators.flatten import user_rows

#: Share of a user's influence that comes from the users who comment on their posts.
DAMPING = 0.85
#: Scores are final once a few more steps change every one of them by less than this share.
SETTLED = 1e-5
STEPS_PER_WRITE = 4
PROFILE = ["username", "email", "age", "gender", "name", "date_created"]


def comment_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each commenter (``source``) and author (``target``) of a commented post, once per pair."""
    authors = posts.where("post_id is not null and user_id is not null").select("post_id", F.col("user_id").alias("target")).distinct()
    commenters = (comments.where("post_id is not null and comment_user_id is not null")
                  .select("post_id", F.col("comment_user_id").alias("source")).distinct())
    return commenters.join(authors, "post_id").where("source <> target").select("source", "target").distinct()


def influential_users(posts: DataFrame, comments: DataFrame, store: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every commenting or commented user's influence, and how many users comment on their posts.

    A user passes their influence on to the authors they comment on, in equal parts. Those
    who comment on nobody spread theirs over all users, which only scales all
    scores alike: it is left out of the steps, and the scores are scaled to a sum of 1.
    What all users together start with and what they do not pass on are equal once the
    scores are final. Scaling the scores to that balance now and then saves most of the steps.
    ``store`` writes an intermediate result to shared storage and reads it back.
    """
    links = comment_links(posts, comments)
    links = store(links.join(links.groupBy("source").agg((F.lit(DAMPING) / F.count("*")).alias("part")), "source"))
    commenting = links.select(F.col("source").alias("target"), F.lit(1 - DAMPING).alias("kept")).distinct()
    users = store(links.groupBy("target").agg(F.count("*").alias("commenters")).join(commenting, "target", "full").select(
        "target", F.coalesce("commenters", F.lit(0).cast("long")).alias("commenters"), F.coalesce("kept", F.lit(1.0)).alias("kept"), F.lit(1.0).alias("score")))
    # Users on whose posts nobody comments keep the score 1 that all start with.
    scores, silent = users.where("commenters > 0"), users.where("commenters = 0")
    given = users.agg(F.sum(F.when(F.col("commenters") > 0, 1.0).otherwise(DAMPING))).first()[0]
    while True:
        balance = F.lit(given) / scores.agg(F.sum(F.col("score") * F.col("kept"))).scalar()
        before = scores.withColumn("before", F.col("score") * balance).drop("score")
        after = before.select("target", F.col("before").alias("score"))
        for _ in range(STEPS_PER_WRITE):
            known = after.select(F.col("target").alias("source"), "score")
            after = links.join(known, "source", "left").groupBy("target").agg(
                (1 + F.sum(F.col("part") * F.coalesce("score", F.lit(1.0)))).alias("score"))
        after = store(after.join(before, "target"))
        scores = after.drop("before")
        if after.where(F.abs(F.col("score") - F.col("before")) > SETTLED * F.col("score")).isEmpty():
            break
    everyone = scores.unionByName(silent)
    total = everyone.agg(F.sum("score")).scalar()
    return everyone.select(F.col("target").alias("user_id"), (F.col("score") / total).alias("score"), "commenters")


def activity_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per month in which users were first active: how many of them are active in each later month."""
    seen = posts.select("user_id", "timestamp").union(comments.select("comment_user_id", "timestamp"))
    active = (seen.where("user_id is not null and timestamp is not null")
              .select("user_id", F.trunc(day_of(F.col("timestamp")), "month").alias("month")).distinct())
    first = F.min("month").over(Window.partitionBy("user_id"))
    months = [F.year(c) * 12 + F.month(c) for c in ("month", "cohort_month")]
    counts = (active.withColumn("cohort_month", first)
              .groupBy("cohort_month", (months[0] - months[1]).cast("int").alias("month_number"))
              .agg(F.count("*").alias("active_users")))
    # Everyone is active in the month that defines their cohort.
    size = F.max(F.when(F.col("month_number") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_month", "month_number", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def trending_tags(tags: DataFrame, posts: DataFrame, k: int = 10) -> DataFrame:
    """For each week, Monday to Sunday, the ``k`` tags whose number of posts grew most over the week before."""
    dated = (posts.where("post_id is not null and timestamp is not null")
             .select("post_id", F.trunc(day_of(F.col("timestamp")), "week").alias("week_start")).distinct())
    pairs = tags.where("post_id is not null").select("post_id", "tag").distinct()
    weekly = pairs.join(dated, "post_id").groupBy("tag", "week_start").agg(F.count("*").alias("posts"))
    by_tag = Window.partitionBy("tag").orderBy("week_start")
    follows = F.lag("week_start").over(by_tag) == F.date_sub("week_start", 7)
    grown = (weekly.withColumn("previous_posts", F.when(follows, F.lag("posts").over(by_tag)).otherwise(F.lit(0)).cast("long"))
             .withColumn("growth", F.col("posts") - F.col("previous_posts")))
    order = Window.partitionBy("week_start").orderBy(F.desc("growth"), "tag")
    return (grown.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("week_start", "rank", "tag", "posts", "previous_posts", "growth"))


def related_tags(tags: DataFrame) -> DataFrame:
    """Every two tags that posts carry together: common posts, posts of each, and their Jaccard similarity."""
    pairs = tags.where("post_id is not null and tag is not null").select("post_id", "tag").distinct()
    sizes = pairs.groupBy("tag").agg(F.count("*").alias("n"))
    together = (pairs.withColumnRenamed("tag", "tag_a").join(pairs.withColumnRenamed("tag", "tag_b"), "post_id")
                .where("tag_a < tag_b").groupBy("tag_a", "tag_b").agg(F.count("*").alias("common_posts")))
    return (together.join(sizes.toDF("tag_a", "posts_a"), "tag_a").join(sizes.toDF("tag_b", "posts_b"), "tag_b")
            .select("tag_a", "tag_b", "common_posts", "posts_a", "posts_b",
                    (F.col("common_posts") / (F.col("posts_a") + F.col("posts_b") - F.col("common_posts"))).alias("similarity")))


def user_profile_history(raw: DataFrame) -> DataFrame:
    """Each user's successive profiles in the feed, with the time from which and until which each was valid.

    Rows that repeat the profile before them start no new version. Of different
    profiles received at the same time, the least in column order counts.
    """
    profile = F.struct(*PROFILE)
    received = user_rows(raw.withColumn("_micros", F.unix_micros("received_at")), "_micros").withColumnRenamed("_batch_order", "_at")
    received = received.groupBy("user_id", "_at").agg(F.min(profile).alias("profile"))
    by_user = Window.partitionBy("user_id").orderBy("_at")
    changes = received.withColumn("_last", F.lag("profile").over(by_user)).where(~F.col("profile").eqNullSafe(F.col("_last")))
    return changes.select(
        "user_id", F.row_number().over(by_user).alias("version"), "profile.*",
        F.timestamp_micros("_at").alias("valid_from"), F.timestamp_micros(F.lead("_at").over(by_user)).alias("valid_to"))


ACTIVITY_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT id, date_trunc('month', seen AT TIME ZONE 'UTC')::DATE AS month
    FROM (SELECT user_id AS id, "timestamp" AS seen FROM stg_posts
          UNION ALL SELECT comment_user_id, "timestamp" FROM stg_comments)
    WHERE id IS NOT NULL AND seen IS NOT NULL
), started AS (SELECT id, min(month) AS cohort_month FROM active GROUP BY id),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM started GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS month_number, cohort_users,
       count(*) AS active_users, count(*) / cohort_users AS retention
FROM active JOIN started USING (id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month, cohort_users
"""

TRENDING_TAGS_SQL = """
WITH weekly AS (
    SELECT date_trunc('week', "timestamp" AT TIME ZONE 'UTC')::DATE AS week_start, tag, count(DISTINCT post_id) AS posts
    FROM stg_post_tags JOIN stg_posts USING (post_id) WHERE "timestamp" IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT w.week_start, w.tag, w.posts, coalesce(p.posts, 0) AS previous_posts, w.posts - coalesce(p.posts, 0) AS growth
    FROM weekly w LEFT JOIN weekly p ON p.tag = w.tag AND p.week_start + 7 = w.week_start
)
SELECT week_start, row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, tag) AS rank, tag, posts, previous_posts, growth
FROM grown QUALIFY rank <= 10
"""

RELATED_TAGS_SQL = """
WITH pairs AS (SELECT DISTINCT post_id, tag FROM stg_post_tags WHERE post_id IS NOT NULL),
sizes AS (SELECT tag, count(*) AS n FROM pairs GROUP BY tag)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS common_posts, x.n AS posts_a, y.n AS posts_b,
       count(*) / (x.n + y.n - count(*)) AS similarity
FROM pairs a JOIN pairs b ON a.post_id = b.post_id AND a.tag < b.tag
JOIN sizes x ON x.tag = a.tag JOIN sizes y ON y.tag = b.tag GROUP BY a.tag, b.tag, x.n, y.n
"""
