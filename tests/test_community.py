"""Influence, profile history and the dashboard's panels against plain versions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators import community
from ripplestat.plans import catalog


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_influence_solves_its_equation(spark, scale):
    folder = frames.data_dir(scale)
    links = frames.duck(folder).execute(
        "SELECT DISTINCT comment_user_id, user_id FROM stg_comments JOIN stg_posts USING (post_id) WHERE comment_user_id <> user_id").fetchall()
    users = {u for link in links for u in link}
    out = {u: [t for s, t in links if s == u] for u in users}
    want = dict.fromkeys(users, 1 / len(users))
    for _ in range(150):
        idle = sum(want[u] for u in users if not out[u])
        after = dict.fromkeys(users, 0.15 / len(users) + 0.85 * idle / len(users))
        for u in users:
            for target in out[u]:
                after[target] += 0.85 * want[u] / len(out[u])
        want = after
    rows = catalog.influential_users(spark, folder).collect()
    assert {r.user_id for r in rows} == users and len(rows) == len(users)
    assert sum(r.score for r in rows) == pytest.approx(1)
    for r in rows:
        assert r.score == pytest.approx(want[r.user_id], rel=1e-3)
        assert r.commenters == sum(t == r.user_id for _, t in links)


def test_influence_settles_after_few_rounds(spark, scratch):
    folder, written = frames.data_dir("sf0.01"), []

    def store(df):
        written.append(f"{scratch}/{len(written)}")
        df.write.parquet(written[-1])
        return spark.read.parquet(written[-1])

    rows = community.influential_users(catalog.table(spark, folder, "stg_posts"), catalog.table(spark, folder, "stg_comments"), store)
    assert rows.agg(F.sum("score")).first()[0] == pytest.approx(1)
    assert len(written) <= 8


def test_profile_versions_follow_changes(spark):
    # Made-up users: one changes and changes back, with a repeated row and an unknown age.
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "ann", "20", day(1)), (1, "ann", "20", day(2)), (1, "bo", None, day(3)), (1, "bo", None, day(3)),
            (1, "bo", None, day(4)), (1, "ann", "20", day(5)), (2, None, None, day(1)), (None, "x", "1", day(1))]
    raw = spark.createDataFrame(rows, "user_id long, username string, age string, received_at timestamp")
    raw = raw.select("*", *(F.lit(None).cast("string").alias(c) for c in ("email", "gender", "name", "date_created")))
    got = [(r.user_id, r.version, r.username, r.age, r.valid_from, r.valid_to)
           for r in community.user_profile_history(raw).orderBy("user_id", "version").collect()]
    assert got == [(1, 1, "ann", 20, day(1), day(3)), (1, 2, "bo", None, day(3), day(5)), (1, 3, "ann", 20, day(5), None),
                   (2, 1, None, None, day(1), None)]


def test_panels_equal_the_reports_they_show(spark):
    folder = frames.data_dir("sf0.001")
    rows = catalog.dashboard_from_marts(spark, folder).collect()
    got = {(r.report, r["item"], r.measure): (r.label, r.value) for r in rows}
    assert len(got) == len(rows) and len({r.report for r in rows}) == 10
    for r in catalog.top_creators(spark, folder).collect():
        assert got["top_creators", str(r["rank"]), "total_posts"] == (r.username, r.total_posts)
    for r in catalog.hourly_engagement(spark, folder).collect():
        assert got["hourly_engagement", "" if r.posting_hour is None else str(r.posting_hour), "avg_engagement"] == (None, r.avg_engagement)
    assert ("viral_posts", "1", "user_id") not in got and ("viral_posts", "1", "engagement_score") in got
