"""Typical scores within their stated error, and tag spellings against comparing all names."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators import audience, discussion
from ripplestat.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_typical_scores_lie_within_one_percent(spark, scale):
    con = frames.duck(frames.data_dir(scale))
    score = "2 * total_reactions + 3 * shares + comments_count"
    groups = defaultdict(list)
    for row in con.execute(f"""
            SELECT 'tag', tag, {score} FROM stg_post_tags JOIN stg_posts USING (post_id)
            UNION ALL SELECT 'location', coalesce(location, 'Unknown'), {score} FROM stg_posts""").fetchall():
        groups[row[:2]].append(row[2])
    found = {(r.kind, r.item): r for r in catalog.typical_engagement(spark, frames.data_dir(scale)).collect()}
    assert found.keys() == groups.keys()
    for key, scores in groups.items():
        assert found[key].scores == len(scores)
        for p, value in ((50, found[key].median_score), (95, found[key].p95_score)):
            assert 100 * sum(s <= value for s in scores) >= (p - 1) * len(scores)
            assert 100 * sum(s < value for s in scores) <= (p + 1) * len(scores)


def _one_step(a, b):
    texts = {a[:i] + a[i + 1:] for i in range(len(a))}
    if abs(len(a) - len(b)) == 1:
        return b in texts or a in {b[:i] + b[i + 1:] for i in range(len(b))}
    differ = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(differ) == 1 or (len(differ) == 2 and differ[1] == differ[0] + 1 and a[differ[0]] + a[differ[1]] == b[differ[1]] + b[differ[0]])


def _spellings(rows):
    """What merging promises, by comparing every name with all others."""
    white = " \t\n\r\f\x0b"
    tags, names = defaultdict(set), defaultdict(set)
    name_of = {}
    for post, tag in rows:
        if post is not None:
            name_of[tag] = tag.lower().lstrip(white + "#").rstrip(white)
            tags[tag].add(post)
            names[name_of[tag]].add(post)

    def onward(name):
        better = [(-len(p), other) for other, p in names.items()
                  if len(name) >= 5 and len(p) >= 10 * len(names[name]) and _one_step(name, other)]
        return onward(min(better)[1]) if better else name

    common = {name: onward(name) for name in names}
    reach = defaultdict(set)
    for name, posts in names.items():
        reach[common[name]] |= posts
    return sorted((tag, common[name_of[tag]], len(posts), len(reach[common[name_of[tag]]])) for tag, posts in tags.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_tag_spellings_equal_comparing_all_names(spark, scale):
    tags = catalog.table(spark, frames.data_dir(scale), "stg_post_tags")
    got = sorted(tuple(r) for r in catalog.merge_tag_spellings(spark, frames.data_dir(scale)).collect())
    assert got == _spellings((r.post_id, r.tag) for r in tags.collect())


def test_typos_lead_to_the_common_name(spark):
    # Made-up tags: each kind of typing error, a chain, short names and ties.
    uses = {"#Travel ": 1000, "travle": 30, "travvle": 2, "trvel": 100, "tavel": 9, "trevel": 1, "food": 500, "foood": 5, "fod": 1, "": 3, "#": 4,
            "musik": 40, "musix": 40, "musiz": 1, "Café": 90, "cafe": 1, "cafés": 2}
    rows = [(i, tag) for tag, n in uses.items() for i in range(n)] + [(None, "travel")]
    got = sorted(tuple(r) for r in audience.merge_tag_spellings(spark.createDataFrame(rows, "post_id long, tag string")).collect())
    assert got == _spellings(rows)
    common = {tag: name for tag, name, _, _ in got}
    assert common["travle"] == common["travvle"] == common["trvel"] == "travel" and common["foood"] == "food" and common["musiz"] == "musik"


def test_sessions_end_with_a_pause_of_half_an_hour(spark):
    # Made-up moments in seconds, before and after 1970: pauses just below, at and above half an hour, and repeats.
    moments = [-5400, -3601, -1801, -1, 0, 0, 1799, 3598, 5398, 5398, 86399, 86400, 88199, 90000, 10**6]
    at = F.timestamp_seconds("at").alias("timestamp")
    users = spark.createDataFrame([(user, t, n % 2) for user in (1, 2) for n, t in enumerate(moments[::user])], "user_id long, at long, kind int")
    posts = users.where("kind = 0").select("user_id", at)
    comments = users.where("kind = 1").select(F.col("user_id").alias("comment_user_id"), at)
    want = []
    for user in (1, 2):
        last = None
        for n, t in enumerate(moments[::user]):
            if last is None or t - last >= 1800:
                want.append([user, t, t, 0, 0])
            want[-1][2], last = t, t
            want[-1][3 + n % 2] += 1
    sessions = discussion.user_sessions(posts, comments)
    seconds = [F.unix_seconds(c).alias(c) for c in ("session_start", "session_end")]
    assert sorted(list(r) for r in sessions.select("user_id", *seconds, "posts", "comments").collect()) == want
    # All rows of a user are sorted once, and nothing is gathered in memory after that.
    plan = sessions._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Window") < plan.index("HashAggregate") and plan.count("HashAggregate") == 2


def test_nothing_gives_nothing(spark):
    posts, comments, users, tags = (catalog.table(spark, frames.data_dir("odd"), t).limit(0)
                                    for t in ("stg_posts", "stg_comments", "stg_users", "stg_post_tags"))
    for query in (discussion.first_hour_response, discussion.user_sessions, discussion.close_circles, discussion.unusual_hours):
        assert query(posts, comments).collect() == []
    assert audience.audience_breakdown(users, posts).collect() == []
    assert audience.typical_engagement(tags, posts).collect() == []
    assert audience.location_words(posts).collect() == []
    assert audience.merge_tag_spellings(tags).collect() == []
