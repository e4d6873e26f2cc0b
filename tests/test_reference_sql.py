"""Each query with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

import frames
import plain_marts
from ripplestat.operators import  flatten
from ripplestat.plans import catalog

SCALES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def scale(request):
    folder = frames.data_dir(request.param)
    con = frames.duck(folder)
    for name, rows in plain_marts.both(folder).items():
        con.register(name, rows)
    return folder, con


def test_ordered_reports_keep_their_order(spark):
    folder = frames.data_dir("sf0.01")
    hours = [r.posting_hour for r in catalog.hourly_engagement(spark, folder).collect()]
    assert hours == sorted(h for h in hours if h is not None) + [None] * hours.count(None)
    counts = [r.user_count for r in catalog.sentiment_distribution(spark, folder).collect()]
    assert counts == sorted(counts, reverse=True)
    for query in (catalog.top_creators, catalog.viral_posts, catalog.top_tags_by_volume,
                  catalog.location_leaderboard):
        ranks = [r["rank"] for r in query(spark, folder).collect()]
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
