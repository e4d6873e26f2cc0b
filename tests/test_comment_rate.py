"""The live comment rate equals a count over the whole feed, however the stream is split."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators.flatten import comment_rows
from ripplestat.plans import catalog
from ripplestat.streaming import comment_rate


def _counted(feed):
    """The rate in plain Python, from the feed's flattened comments."""
    counted = defaultdict(set)
    micros = dt.timedelta(microseconds=1)
    for r in comment_rows(feed.withColumn("received", F.unix_micros("received_at")), "received").collect():
        if r.timestamp is not None:
            hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
            received = dt.datetime.fromtimestamp(0) + r["_batch_order"] * micros
            if received <= hour + dt.timedelta(hours=25):
                counted[r.post_id, hour].add((r.comment_user_id, r.timestamp))
    return sorted((post, hour, len(c), len({user for user, _ in c} - {None})) for (post, hour), c in counted.items())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rate_equals_a_plain_count(spark, scale):
    folder = frames.data_dir(scale)
    got = sorted(tuple(r) for r in catalog.stream_comment_rate(spark, folder).collect())
    assert got == _counted(catalog.table(spark, folder, "feed_records")) and got
