"""The two wide marts worked out row by row in plain Python, to compare with."""

from __future__ import annotations

import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pyarrow.parquet as pq

#: Reaction kinds in the order in which ties are settled, with their sentiment.
MOODS = {"love": "Positive", "like": "Positive", "haha": "Funny / Sarcasm", "wow": "Surprise / Shock",
         "sad": "Sad / Empathetic", "angry": "Negative"}


def _read(folder: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _score(reactions: int, shares: int, comments: int) -> int:
    return 2 * reactions + 3 * shares + comments


def user_engagement(folder: str) -> pa.Table:
    posts = defaultdict(list)
    for post in _read(folder, "stg_posts"):
        if post["user_id"] is not None:
            posts[post["user_id"]].append(post)
    groups = defaultdict(list)
    for user in _read(folder, "stg_users"):
        groups[tuple(user[c] for c in ("user_id", "username", "name", "age", "gender"))] += posts.get(user["user_id"], [])
    rows = []
    for key, own in groups.items():
        def total(column):
            return sum(p[column] or 0 for p in own)
        kinds = {kind: total(f"{kind}_reactions") for kind in MOODS}
        n, reactions = sum(p["post_id"] is not None for p in own), total("total_reactions")
        score = _score(reactions, total("shares"), total("comments_count"))
        mean = (Decimal(score) / n).quantize(Decimal("0.01"), ROUND_HALF_UP) if n else 0
        top = max(kinds, key=kinds.get) if reactions else None
        rows.append([*key, n, total("shares"), *(kinds[k] for k in ("like", "love", "haha", "wow", "sad", "angry")),
                     reactions, total("comments_count"), score, float(mean), top.capitalize() if top else "None",
                     MOODS[top] if top else "No Engagement"])
    names = ["user_id", "username", "name", "age", "gender", "total_posts", "total_shares", "total_like", "total_love",
             "total_haha", "total_wow", "total_sad", "total_angry", "total_reactions", "total_comments",
             "total_engagement_score", "avg_engagement_per_post", "dominant_reaction_type", "dominant_sentiment"]
    return pa.table(dict(zip(names, map(list, zip(*rows)))))


def content_performance(folder: str) -> pa.Table:
    copied = ["location", "shares", "love_reactions", "wow_reactions", "angry_reactions", "haha_reactions",
              "sad_reactions", "like_reactions", "total_reactions", "comments_count"]
    rows = []
    for post in _read(folder, "stg_posts"):
        length = None if post["post_text"] is None else len(post["post_text"])
        size = ("Long (> 150 chars)" if length is None or length > 150
                else "Short (< 50 chars)" if length < 50 else "Medium (50-150 chars)")
        rows.append({"post_id": post["post_id"], "user_id": post["user_id"], "post_timestamp": post["timestamp"],
                     **{c: post[c] for c in copied}, "post_length_chars": length, "post_length_category": size,
                     "engagement_score": _score(post["total_reactions"], post["shares"], post["comments_count"])})
    return pa.Table.from_pylist(rows)


def both(folder: str) -> dict[str, pa.Table]:
    return {"user_engagement": user_engagement(folder), "content_performance": content_performance(folder)}
