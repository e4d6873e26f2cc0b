"""The raw feed schema and the column lists and keys of the staging tables.

The feed is read under a fixed schema instead of an inferred one: a field
missing from a whole file then still reads as NULL, and fields the load casts
or parses arrive as text so that one bad value cannot corrupt a record.
"""

from __future__ import annotations

from pyspark.sql import types as T

REACTION_FIELDS = ("like", "love", "haha", "wow", "sad", "angry")

REACTIONS_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in REACTION_FIELDS]
)

COMMENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("comment", T.StringType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

POST_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("post_text", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("shares", T.StringType()),
        T.StructField("reactions", REACTIONS_SCHEMA),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("comments", T.ArrayType(COMMENT_SCHEMA)),
    ]
)

RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("date_created", T.StringType()),
        T.StructField("posts", T.ArrayType(POST_SCHEMA)),
    ]
)

# Feed records as stored: the raw record plus the file it came in and its arrival time.
FEED_RECORDS_SCHEMA = T.StructType(
    RAW_FEED_SCHEMA.fields
    + [
        T.StructField("feed_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

USER_COLUMNS = ["user_id", "username", "email", "age", "gender", "name", "date_created"]
POST_COLUMNS = [
    "post_id", "user_id", "post_text", "timestamp", "location", "shares",
    "love_reactions", "wow_reactions", "angry_reactions", "sad_reactions",
    "like_reactions", "haha_reactions", "total_reactions", "comments_count",
]
TAG_COLUMNS = ["post_id", "tag"]
COMMENT_COLUMNS = ["post_id", "comment_user_id", "comment_text", "timestamp"]

# The four staging tables in load order, with their merge keys.
STAGING_KEYS = {
    "stg_users": ["user_id"],
    "stg_posts": ["post_id"],
    "stg_post_tags": ["post_id", "tag"],
    "stg_comments": ["post_id", "comment_user_id", "timestamp"],
}
STAGING_TABLES = list(STAGING_KEYS)

# Tables whose stored rows a load can change, with the key that finds them.
UPDATED_BY_KEY = {"stg_users": "user_id", "stg_posts": "post_id"}

# Columns an update of a stored post never changes.
POST_KEPT_ON_UPDATE = ["user_id", "timestamp"]

# Column types of the staging tables.
STAGING_SCHEMAS = {
    "stg_users": T.StructType([
        T.StructField("user_id", T.LongType()), T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()), T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("date_created", T.TimestampType()),
    ]),
    "stg_posts": T.StructType(
        [T.StructField("post_id", T.LongType()), T.StructField("user_id", T.LongType()),
         T.StructField("post_text", T.StringType()), T.StructField("timestamp", T.TimestampType()),
         T.StructField("location", T.StringType()), T.StructField("shares", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in POST_COLUMNS[6:13]]
        + [T.StructField("comments_count", T.IntegerType())]
    ),
    "stg_post_tags": T.StructType([T.StructField("post_id", T.LongType()),
                                   T.StructField("tag", T.StringType())]),
    "stg_comments": T.StructType([
        T.StructField("post_id", T.LongType()), T.StructField("comment_user_id", T.LongType()),
        T.StructField("comment_text", T.StringType()), T.StructField("timestamp", T.TimestampType()),
    ]),
}
