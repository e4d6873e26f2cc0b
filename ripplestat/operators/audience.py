"""Who engages and what about: breakdowns with subtotals, typical scores, words of a place, tag spellings.

Each ``*_SQL`` constant states the same result in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplestat.functions.parsing import WHITE_SPACE
from ripplestat.functions.scoring import engagement_score, round_ratio
from ripplestat.operators.marts import UNKNOWN_LOCATION

UNKNOWN = "Unknown"
#: Relative rank error of percentile sketches is one in this many.
SKETCH_SIZE = 1_000
#: A name may be a typo from so many characters, of names with so many times its posts.
TYPO_LENGTH, TYPO_FACTOR = 5, 10


def _score() -> Column:
    return engagement_score(F.col("total_reactions"), F.col("shares"), F.col("comments_count"))


def audience_breakdown(users: DataFrame, posts: DataFrame) -> DataFrame:
    """Engagement by gender, age band and location, with all subtotals and the grand total.

    Columns that a row sums over are NULL. Posts are summed per author and location before
    they meet the users, so a busy account is one row for each place. Exact author counts
    need no second pass: the subtotals are taken over these rows.
    """
    sums = posts.groupBy("user_id", F.coalesce("location", F.lit(UNKNOWN)).alias("location")).agg(
        F.count("*").alias("rows"), F.count("post_id").alias("posts"), F.sum(_score()).alias("score"))
    age = F.col("age")
    decade = (F.floor(age / 10) * 10).cast("int")
    band = F.when(age >= 0, F.concat(decade.cast("string"), F.lit("-"), (decade + 9).cast("string")))
    people = users.where("user_id is not null").groupBy("user_id", "gender", band.alias("age_band")).agg(F.count("*").alias("copies"))
    paired = sums.where("user_id is not null").join(people, "user_id", "left")
    rows = paired.unionByName(sums.where("user_id is null"), allowMissingColumns=True)
    copies = F.coalesce("copies", F.lit(1))
    weighed = rows.select(F.coalesce("gender", F.lit(UNKNOWN)).alias("gender"), F.coalesce("age_band", F.lit(UNKNOWN)).alias("age_band"),
                          "location", "user_id", *[(F.col(c) * copies).alias(c) for c in ("rows", "posts", "score")])
    return weighed.cube("gender", "age_band", "location").agg(
        F.count_distinct("user_id").alias("authors"), F.sum("posts").alias("total_posts"), F.sum("score").alias("total_engagement_score"),
        round_ratio(F.sum("score"), F.sum("rows")).alias("avg_engagement_per_post"))


def typical_engagement(tags: DataFrame, posts: DataFrame) -> DataFrame:
    """Per tag and per location: number of scores, their median and 95th percentile.

    Percentiles come from sketches of bounded size, which tasks fill on their own and merge;
    their rank is off by at most a thousandth of the scores.
    """
    scores = posts.select("post_id", F.coalesce("location", F.lit(UNKNOWN_LOCATION)).alias("location"), _score().alias("score"))
    by_tag = tags.where("post_id is not null").select("post_id", "tag").join(scores.select("post_id", "score"), "post_id")
    rows = by_tag.select(F.lit("tag").alias("kind"), F.col("tag").alias("item"), "score") \
        .union(scores.select(F.lit("location"), "location", "score"))
    found = rows.groupBy("kind", "item").agg(
        F.count("*").alias("scores"), F.percentile_approx("score", [0.5, 0.95], SKETCH_SIZE).alias("at"))
    return found.select("kind", "item", "scores", F.col("at")[0].cast("double").alias("median_score"), F.col("at")[1].cast("double").alias("p95_score"))


def location_words(posts: DataFrame, k: int = 10) -> DataFrame:
    """For each location, the ``k`` words that its posts use most beyond the word's usual rate.

    A post counts once per word. Counts are taken per location and word, and words that
    are rare everywhere stay in the tasks that rank them: only ``k`` rows of each leave one.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("post_text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0)))
    texts = posts.where("post_text is not null").select(F.coalesce("location", F.lit(UNKNOWN_LOCATION)).alias("location"), words.alias("words"))
    used = texts.select("location", F.explode("words").alias("word")).groupBy("location", "word").agg(F.count("*").alias("posts"))
    places = texts.groupBy("location").agg(F.count("*").alias("here"))
    everywhere = used.groupBy("word").agg(F.sum("posts").alias("anywhere"))
    total = places.agg(F.sum("here")).scalar()
    counted = used.join(everywhere, "word").join(places, "location").withColumn("total", total)
    # Whole numbers rank exactly; products of two counts may pass 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("posts", "here", "anywhere", "total")}
    beyond = wide["posts"] * wide["total"] - wide["here"] * wide["anywhere"]
    order = Window.partitionBy("location").orderBy(F.desc("beyond"), "word")
    return counted.withColumn("beyond", beyond).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "location", "rank", "word", "posts", (F.col("here").cast("double") * F.col("anywhere") / F.col("total")).alias("expected"))


def _one_step(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, turns ``a`` into ``b``."""
    def swapped(i: Column) -> Column:
        return F.concat(F.substr(b, F.lit(1), i - 1), F.substr(b, i + 1, F.lit(1)), F.substr(b, i, F.lit(1)), F.substr(b, i + 2))

    places = F.sequence(F.lit(1), F.length(b) - 1)
    swap = (F.length(a) == F.length(b)) & (F.length(b) > 1) & F.exists(places, lambda i: swapped(i) == a)
    return (F.levenshtein(a, b) == 1) | swap


def merge_tag_spellings(tags: DataFrame) -> DataFrame:
    """Each tag as written with the common spelling it stands for, and the posts that each reaches.

    Spellings that differ in case, leading '#' or white space have one name. A rare name
    that is one typing error away from a far more common one gives way to it. Two such names
    share a text when a character is left out of each, or of the longer one; so they meet by
    these texts, and no name is compared with all others. Every step of a chain leads to
    ten times the posts, so five doublings reach the end of any chain.
    """
    edge = F.regexp_replace(F.lower("tag"), rf"^(?:{WHITE_SPACE}|#)+|{WHITE_SPACE}+$", "")
    rows = tags.where("post_id is not null").select("tag", edge.alias("name"), "post_id").distinct()
    names = rows.select("name", "post_id").distinct().groupBy("name").agg(F.count("*").alias("posts"))

    size = F.length("name")
    shorter = F.transform(F.sequence(F.lit(1), size), lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    texts = names.where(size >= TYPO_LENGTH - 1).select("name", "posts", F.explode(F.array_distinct(F.array_append(shorter, F.col("name")))).alias("text"))
    rare = texts.where(size >= TYPO_LENGTH)
    near = rare.join(texts.select(F.col("name").alias("other"), F.col("posts").alias("other_posts"), "text"), "text") \
        .where((F.col("other_posts") >= TYPO_FACTOR * F.col("posts")) & _one_step(F.col("name"), F.col("other")))
    best = F.min(F.struct((-F.col("other_posts")).alias("fewer"), "other")).alias("best")
    links = near.groupBy("name").agg(best).select("name", F.col("best.other").alias("common"))
    for _ in range(5):
        onward = links.select(F.col("name").alias("common"), F.col("common").alias("onward"))
        links = links.join(onward, "common", "left").select("name", F.coalesce("onward", "common").alias("common"))

    known = rows.join(links, "name", "left").select("tag", "post_id", F.coalesce("common", "name").alias("common_tag"))
    reach = known.select("common_tag", "post_id").distinct().groupBy("common_tag").agg(F.count("*").alias("common_posts"))
    return known.groupBy("tag", "common_tag").agg(F.count("*").alias("posts")).join(reach, "common_tag") \
        .select("tag", "common_tag", "posts", "common_posts")


AUDIENCE_BREAKDOWN_SQL = """
WITH r AS (
    SELECT coalesce(u.gender, 'Unknown') AS gender, coalesce(p.location, 'Unknown') AS location, p.user_id, p.post_id,
           CASE WHEN u.age >= 0 THEN (u.age // 10 * 10)::VARCHAR || '-' || (u.age // 10 * 10 + 9)::VARCHAR ELSE 'Unknown' END AS age_band,
           2 * p.total_reactions + 3 * p.shares + p.comments_count AS score
    FROM stg_posts p LEFT JOIN stg_users u ON p.user_id = u.user_id
)
SELECT gender, age_band, location, count(DISTINCT user_id) AS authors, count(post_id) AS total_posts,
       sum(score)::BIGINT AS total_engagement_score, ((200 * sum(score) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS avg_engagement_per_post
FROM r GROUP BY CUBE (gender, age_band, location)
"""

LOCATION_WORDS_SQL = r"""
WITH t AS (SELECT coalesce(location, 'Unknown') AS location, list_distinct(regexp_extract_all(lower(post_text), '[\p{L}\p{M}\p{N}]+')) AS words
           FROM stg_posts WHERE post_text IS NOT NULL),
u AS (SELECT location, word, count(*) AS posts FROM (SELECT location, unnest(words) AS word FROM t) GROUP BY ALL),
h AS (SELECT location, count(*) AS here FROM t GROUP BY 1), w AS (SELECT word, sum(posts) AS anywhere FROM u GROUP BY 1),
n AS (SELECT count(*) AS total FROM t)
SELECT location, row_number() OVER (PARTITION BY location ORDER BY posts * total - here * anywhere DESC, word) AS rank,
       word, posts, here * anywhere / total AS expected
FROM u JOIN h USING (location) JOIN w USING (word), n QUALIFY rank <= 10
"""
