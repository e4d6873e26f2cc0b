"""How people take part in discussions: first responses, sessions of activity, close circles.

Busy accounts and viral posts are split by time or summed up before any row meets its
key's others, so no task gathers all of an account's or a post's activity. Each ``*_SQL``
constant states the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplestat.operators.community import comment_links

MINUTE = 60_000_000
HOUR = 60 * MINUTE
#: Pause after which a user's next activity starts a new session.
PAUSE = 30 * MINUTE


def first_hour_response(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: posts, how many got comments of others within an hour, how many such comments, and the share.

    Posts and comments meet by post and clock hour, so a viral post's comments are spread over
    its hours and only two of them can match. For a comment in one of these hours, the last
    copy of the post from the hour before and the first one from the same hour decide.
    """
    known = posts.where("post_id is not null and user_id is not null and timestamp is not null") \
        .select("post_id", "user_id", F.unix_micros("timestamp").alias("at"))
    hour = F.floor(F.col("at") / HOUR)
    slots = known.select("post_id", "user_id", "at", F.posexplode(F.array(hour, hour + 1)).alias("later", "hour")) \
        .groupBy("post_id", "user_id", "hour").agg(F.min(F.when(F.col("later") == 0, F.col("at"))).alias("first_at"),
                                                   F.max(F.when(F.col("later") == 1, F.col("at"))).alias("last_before"))
    written = comments.where("post_id is not null and timestamp is not null") \
        .groupBy("post_id", F.col("comment_user_id").alias("commenter"), F.unix_micros("timestamp").alias("written")).agg(F.count("*").alias("copies")) \
        .withColumn("hour", F.floor(F.col("written") / HOUR))
    early = slots.join(written, ["post_id", "hour"]).where(
        ((F.col("written") >= F.col("first_at")) | (F.col("written") <= F.col("last_before") + HOUR))
        & ~F.col("commenter").eqNullSafe(F.col("user_id")))
    answered = early.groupBy("user_id", "post_id").agg(F.sum("copies").alias("early")) \
        .groupBy("user_id").agg(F.count("*").alias("answered_posts"), F.sum("early").alias("early_comments"))
    counts = known.select("user_id", "post_id").distinct().groupBy("user_id").agg(F.count("*").alias("posts"))
    zero = F.lit(0).cast("long")
    return counts.join(answered, "user_id", "left").select(
        "user_id", "posts", F.coalesce("answered_posts", zero).alias("answered_posts"),
        F.coalesce("early_comments", zero).alias("early_comments"),
        (F.coalesce("answered_posts", zero) / F.col("posts")).alias("answered_share"))


def user_sessions(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Each user's sessions: activities that follow each other within less than 30 minutes.

    Activities of one half hour of the clock always belong together and are summed up first, so
    at most 48 rows of a user are left for each day, however active they are. One sort by user
    and time then serves all steps: only the first and last rows of sessions stay, next to
    each other, and running totals give what lies between them.
    """
    def activity(df: DataFrame, user: str, kind: str) -> DataFrame:
        ones = [F.lit(int(kind == k)).cast("long").alias(k) for k in ("posts", "comments")]
        return df.where(F.col(user).isNotNull() & F.col("timestamp").isNotNull()) \
            .select(F.col(user).alias("user_id"), F.unix_micros("timestamp").alias("at"), *ones)

    rows = activity(posts, "user_id", "posts").unionByName(activity(comments, "comment_user_id", "comments"))
    stretches = rows.groupBy("user_id", (F.col("at") - F.pmod("at", F.lit(PAUSE))).alias("slot")).agg(
        F.min("at").alias("began"), F.max("at").alias("ended"), F.sum("posts").alias("posts"), F.sum("comments").alias("comments")).drop("slot")
    order = Window.partitionBy("user_id").orderBy("began")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {f"{kind}_so_far": F.sum(kind).over(so_far) for kind in ("posts", "comments")}
    edges = stretches.withColumns({
        "first": F.coalesce(F.col("began") - F.lag("ended").over(order) >= PAUSE, F.lit(True)),
        "last": F.coalesce(F.lead("began").over(order) - F.col("ended") >= PAUSE, F.lit(True)), **totals}).where("first or last")

    def at_end(column: str) -> Column:
        return F.when(F.col("last"), F.col(column)).otherwise(F.lead(column).over(order))

    return edges.withColumns({"session_end": F.timestamp_micros(at_end("ended")),
                              **{f"{kind}_at_end": at_end(f"{kind}_so_far") for kind in ("posts", "comments")}}).where("first").select(
        "user_id", F.timestamp_micros("began").alias("session_start"), "session_end",
        *[(F.col(f"{kind}_at_end") - F.col(f"{kind}_so_far") + F.col(kind)).alias(kind) for kind in ("posts", "comments")])


def close_circles(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per user in contact with others: contacts, pairs of them in contact with each other, and their share.

    Two users are in contact if either commented on a post of the other. Each contact is
    directed to the user with more contacts. Nobody then has more than about the square
    root of twice all contacts going out, hubs the fewest, and each triangle is found once,
    from the user whose two contacts go out.
    """
    links = comment_links(posts, comments).where("source <> target")
    pairs = links.select(F.least("source", "target").alias("a"), F.greatest("source", "target").alias("b")).distinct()
    both = pairs.union(pairs.select("b", "a"))
    degrees = both.groupBy(F.col("a").alias("user_id")).agg(F.count("*").alias("contacts"))

    def degree(name: str) -> DataFrame:
        return degrees.select(F.col("user_id").alias(name), F.col("contacts").alias(f"{name}_contacts"))

    rank_a, rank_b = (F.struct(f"{x}_contacts", x) for x in ("a", "b"))
    known = pairs.join(degree("a"), "a").join(degree("b"), "b")
    out = known.select(F.when(rank_a < rank_b, F.col("a")).otherwise(F.col("b")).alias("low"),
                       F.when(rank_a < rank_b, F.col("b")).otherwise(F.col("a")).alias("high"))
    forks = out.join(out.withColumnRenamed("high", "other"), "low").where("high < other")
    found = forks.join(pairs, (F.col("high") == F.col("a")) & (F.col("other") == F.col("b")), "left_semi")
    triangles = found.select(F.explode(F.array("low", "high", "other")).alias("user_id")).groupBy("user_id").agg(F.count("*").alias("triangles"))
    n, closed = F.col("contacts"), F.coalesce("triangles", F.lit(0).cast("long"))
    return degrees.join(triangles, "user_id", "left").select(
        "user_id", "contacts", closed.alias("triangles"), F.when(n > 1, closed / (n * (n - 1) / 2)).alias("closeness"))


def _middle(values: Column, size: int) -> Column:
    """Mean of the two middle values of a list of even size."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit(size // 2 - 1)) + F.get(ordered, F.lit(size // 2))) / 2


def unusual_hours(posts: DataFrame, comments: DataFrame, days: int = 28, factor: int = 5) -> DataFrame:
    """Hours whose posts and comments differ much from the same time of day on the days before.

    ``usual`` is the median of those days and ``spread`` the median distance from it; an hour
    is unusual if it differs from ``usual`` by more than ``factor`` times the spread, or ``factor``
    where the spread is below 1. Hours without a full past are left out. All rows are counted per
    hour before anything else, so the rest works on one row per hour.
    """
    moments = reduce(DataFrame.union, [df.where("timestamp is not null").select(F.floor(F.unix_micros("timestamp") / HOUR).alias("hour"))
                                       for df in (posts, comments)])
    counted = moments.groupBy("hour").agg(F.count("*").alias("activity"))
    day = F.floor(F.col("hour") / 24)
    span = counted.agg(F.min("hour").alias("first"), F.max("hour").alias("last"), F.min(day).alias("from"), F.max(day).alias("to"))
    every = span.where("first is not null").select("first", "last", F.explode(F.sequence("from", "to")).alias("day")) \
        .select("first", "last", F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.col("day") * 24 + h)).alias("hour")) \
        .where("hour between first and last")
    order = Window.partitionBy(F.pmod(F.col("hour"), F.lit(24))).orderBy("hour").rowsBetween(-days, -1)
    past = every.join(counted, "hour", "left").select("hour", F.coalesce("activity", F.lit(0).cast("long")).alias("activity")) \
        .withColumn("past", F.collect_list("activity").over(order)).where(F.size("past") == days)
    measured = past.withColumn("usual", _middle(F.col("past"), days)) \
        .withColumn("spread", _middle(F.transform("past", lambda x: F.abs(x - F.col("usual"))), days))
    unusual = F.abs(F.col("activity") - F.col("usual")) > factor * F.greatest("spread", F.lit(1.0))
    return measured.where(unusual).select(F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"), "activity", "usual", "spread")


FIRST_HOUR_RESPONSE_SQL = """
WITH p AS (SELECT * FROM stg_posts WHERE post_id IS NOT NULL AND user_id IS NOT NULL AND "timestamp" IS NOT NULL),
c AS (SELECT *, row_number() OVER () AS r FROM stg_comments),
early AS (
    SELECT DISTINCT p.user_id, p.post_id, c.r FROM p JOIN c ON c.post_id = p.post_id
    AND c."timestamp" BETWEEN p."timestamp" AND p."timestamp" + INTERVAL 1 HOUR AND c.comment_user_id IS DISTINCT FROM p.user_id
), answered AS (SELECT user_id, count(DISTINCT post_id) AS answered_posts, count(DISTINCT r) AS early_comments FROM early GROUP BY 1)
SELECT user_id, count(DISTINCT post_id) AS posts, coalesce(any_value(answered_posts), 0) AS answered_posts,
       coalesce(any_value(early_comments), 0) AS early_comments, coalesce(any_value(answered_posts), 0) / count(DISTINCT post_id) AS answered_share
FROM p LEFT JOIN answered USING (user_id) GROUP BY user_id
"""

USER_SESSIONS_SQL = """
WITH a AS (
    SELECT user_id, "timestamp" AS t, 1 AS p, 0 AS c FROM stg_posts WHERE user_id IS NOT NULL AND "timestamp" IS NOT NULL
    UNION ALL SELECT comment_user_id, "timestamp", 0, 1 FROM stg_comments WHERE comment_user_id IS NOT NULL AND "timestamp" IS NOT NULL
), b AS (SELECT *, coalesce(t - lag(t) OVER (PARTITION BY user_id ORDER BY t) < INTERVAL 30 MINUTE, false) AS follows FROM a),
s AS (SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS n FROM b)
SELECT user_id, min(t) AS session_start, max(t) AS session_end, sum(p)::BIGINT AS posts, sum(c)::BIGINT AS comments FROM s GROUP BY user_id, n
"""

CLOSE_CIRCLES_SQL = """
WITH link AS (
    SELECT DISTINCT p.user_id AS a, c.comment_user_id AS b FROM stg_posts p JOIN stg_comments c USING (post_id) WHERE p.user_id <> c.comment_user_id
), e AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
size AS (SELECT a, count(*) AS contacts FROM e GROUP BY a),
closed AS (SELECT x.a, count(*) AS triangles FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT a AS user_id, contacts, coalesce(triangles, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(triangles, 0) / (contacts * (contacts - 1) / 2) END AS closeness
FROM size LEFT JOIN closed USING (a)
"""

UNUSUAL_HOURS_SQL = """
WITH a AS (SELECT date_trunc('hour', "timestamp") AS h FROM stg_posts UNION ALL SELECT date_trunc('hour', "timestamp") FROM stg_comments),
n AS (SELECT h, count(*) AS activity FROM a WHERE h IS NOT NULL GROUP BY h),
e AS (SELECT unnest(generate_series((SELECT min(h) FROM n), (SELECT max(h) FROM n), INTERVAL 1 HOUR)) AS h),
f AS (SELECT e.h, coalesce(activity, 0) AS activity FROM e LEFT JOIN n USING (h)),
pairs AS (SELECT f.h, f.activity, o.activity AS past FROM f JOIN f o ON o.h < f.h AND o.h >= f.h - INTERVAL 672 HOUR
          AND date_diff('hour', o.h, f.h) % 24 = 0 WHERE f.h >= (SELECT min(h) FROM f) + INTERVAL 672 HOUR),
m AS (SELECT h, median(past)::DOUBLE AS usual FROM pairs GROUP BY h)
SELECT h AS hour_start, activity, usual, median(abs(past - usual))::DOUBLE AS spread FROM pairs JOIN m USING (h) GROUP BY h, activity, usual
HAVING abs(activity - usual) > 5 * greatest(median(abs(past - usual)), 1)
"""
