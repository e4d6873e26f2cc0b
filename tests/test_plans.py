"""Physical plans: built-in expressions only, pushdown and pruning, and no needless shuffles."""

from __future__ import annotations

import pytest

import frames
from ripplestat.plans import catalog

REPORTS = [
    catalog.user_engagement, catalog.content_performance, catalog.tag_analysis,
    catalog.location_analysis, catalog.time_of_day_activity, catalog.hourly_engagement_cairo,
    catalog.filter_cohort, catalog.cohort_kpis, catalog.top_creators, catalog.viral_posts,
    catalog.top_tags_by_volume, catalog.interaction_totals, catalog.extract_posts,
    catalog.extract_users, catalog.upsert_posts, catalog.insert_new_comments_null_safe,
    catalog.parse_failure_counts, catalog.dropped_rows_by_file, catalog.approx_tag_reach,
    catalog.quality_report,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=lambda q: q.__name__)
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, frames.data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_content_performance_has_no_shuffle(spark):
    plan = _plan(catalog.content_performance(spark, frames.data_dir("sf0.001")))
    assert "Exchange" not in plan


def test_top_k_avoids_a_global_sort(spark):
    for query in (catalog.top_creators, catalog.viral_posts, catalog.top_tags_by_engagement):
        plan = _plan(query(spark, frames.data_dir("sf0.001")))
        assert "TakeOrderedAndProject" in plan


def test_cohort_filter_reaches_the_user_scan(spark):
    df = catalog.filter_cohort_custom(spark, frames.data_dir("sf0.001"))
    plan = _plan(df)
    scan = next(line for line in plan.splitlines() if "stg_users" in line and "FileScan" in line)
    assert "gender" in scan.split("PushedFilters")[1].split("]")[0]


def test_scans_read_only_needed_columns(spark):
    plan = _plan(catalog.interaction_totals(spark, frames.data_dir("sf0.001")))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    read_schema = scan.split("ReadSchema: ")[1]
    assert "post_text" not in read_schema and "location" not in read_schema


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    plan = _plan(catalog.dedupe_posts_by_key(spark, frames.data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan
