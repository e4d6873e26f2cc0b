"""Properties: results do not depend on partitioning, counts add up, parsers agree with Python."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import frames
from ripplestat.functions import parse_int_text
from ripplestat.plans import catalog
from ripplestat.operators.validation import quarantine_by_file

SHUFFLING = [
    catalog.user_engagement, catalog.tag_analysis, catalog.location_analysis,
    catalog.time_of_day_activity, catalog.extract_posts, catalog.extract_users,
    catalog.upsert_posts, catalog.insert_new_comments, catalog.location_leaderboard,
    catalog.top_creators,
]


def test_results_do_not_depend_on_partitioning(spark):
    folder = frames.data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = [frames.spark_rows(q(spark, folder)) for q in SHUFFLING]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["1"] == results["13"]


def test_location_and_time_counts_add_up_to_posts(spark):
    folder = frames.data_dir("odd")
    posts = catalog.table(spark, folder, "stg_posts").where(F.col("post_id").isNotNull()).count()
    for query in (catalog.location_analysis, catalog.time_of_day_activity, catalog.hourly_engagement):
        assert query(spark, folder).agg(F.sum("total_posts")).first()[0] == posts


_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _python_int(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\x0b")
    if not _NUMBER.fullmatch(t):
        return None
    value = float(t)
    if math.isinf(value) or not (-2147483649 < value < 2147483648):
        return None
    return int(value)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.none(),
    st.from_regex(r"\s?[+-]?[0-9]{0,12}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,2})?\s?", fullmatch=True),
    st.text(max_size=6),
), min_size=1, max_size=30))
def test_parse_int_text_agrees_with_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.r for r in df.select(parse_int_text(F.col("v")).alias("r")).collect()]
    assert got == [_python_int(v) for v in values]


def test_mart_keys_count_the_mart_rows(spark):
    from ripplestat.operators import marts

    for scale in ("sf0.01", "odd"):
        folder = frames.data_dir(scale)
        users, posts, tags = (catalog.table(spark, folder, n) for n in ("stg_users", "stg_posts", "stg_post_tags"))
        assert marts.user_engagement_keys(users).count() == catalog.user_engagement(spark, folder).count()
        assert marts.tag_analysis_keys(tags, posts).count() == catalog.tag_analysis(spark, folder).count()
        assert marts.location_analysis_keys(posts).count() == catalog.location_analysis(spark, folder).count()


def test_full_tag_list_extends_the_top_ten(spark):
    from ripplestat.operators import reports

    folder = frames.data_dir("sf0.01")
    tags = catalog.tag_analysis(spark, folder)
    full = [tuple(r) for r in reports.top_tags_by_volume(tags, k=None).orderBy("rank").collect()]
    top = [tuple(r) for r in catalog.top_tags_by_volume(spark, folder).orderBy("rank").collect()]
    assert len(full) == tags.count() and full[:10] == top
