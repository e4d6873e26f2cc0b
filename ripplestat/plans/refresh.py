"""The daily job: load the feed batch, rebuild and store the marts, then check the data.

Order matters: the marts are published before the checks run, so the
dashboard always reads fresh marts, and a failed check fails the run only
after every check has been reported.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ripplestat.operators import reports
from ripplestat.operators.marts import MART_NAMES, build_all
from ripplestat.operators.quality import DECLARED_CHECKS, enforce, quality_report
from ripplestat.plans.load import PUBLISHED_FILES, LoadResult, load_batch, published_parts, unpublished
from ripplestat.sources.warehouse import Snapshot, Warehouse

QUALITY_REPORT = "quality_report"
QUARANTINE = "quarantine"


def build_marts(warehouse: Warehouse) -> Snapshot:
    """Rebuild the five marts from the current staging state and publish them together.

    Each mart is written whole to a fresh folder; the former versions stay
    readable until the commit names the new ones.
    """
    base = warehouse.snapshot()
    marts = build_all(warehouse.table("stg_users", base), warehouse.table("stg_posts", base),
                      warehouse.table("stg_post_tags", base))
    written = warehouse.write_many({name: marts[name] for name in MART_NAMES})
    return warehouse.commit(base, replaced=written)


def mart_counts(warehouse: Warehouse, snapshot: Snapshot | None = None) -> DataFrame:
    """Rows stored in each mart of a state."""
    snap = snapshot or warehouse.snapshot()
    parts = [
        warehouse.table(name, snap).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("mart_name"), "row_count")
        for name in MART_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard(warehouse: Warehouse) -> DataFrame:
    """The summary panels from the stored marts, one row per report, report row and number.

    ``item`` is the row's key as text and ``label`` names what a ranked row is about.
    """
    snap = warehouse.snapshot()
    marts = {name: warehouse.table(name, snap) for name in MART_NAMES}
    cohort = reports.filter_cohort(marts["user_engagement"])
    content, tags = marts["content_performance"], marts["tag_analysis"]
    panels = [
        ("cohort_kpis", reports.cohort_kpis(cohort), None, None),
        ("sentiment_distribution", reports.sentiment_distribution(cohort), "dominant_sentiment", None),
        ("top_creators", reports.top_creators(cohort), "rank", "username"),
        ("engagement_by_length", reports.engagement_by_length(content), "post_length_category", None),
        ("interaction_totals", reports.interaction_totals(content), "interaction_type", None),
        ("viral_posts", reports.viral_posts(content), "rank", "post_id"),
        ("top_tags_by_volume", reports.top_tags_by_volume(tags), "rank", "tag"),
        ("top_tags_by_engagement", reports.top_tags_by_engagement(tags), "rank", "tag"),
        ("location_leaderboard", reports.location_leaderboard(marts["location_analysis"]), "rank", "location"),
        ("hourly_engagement", reports.hourly_engagement(warehouse.table("stg_posts", snap)), "posting_hour", None),
    ]
    parts = []
    for name, panel, key, label in panels:
        numbers = [f.name for f in panel.schema if isinstance(f.dataType, NumericType) and f.name not in (key, "user_id", "post_id")]
        item = F.coalesce(F.col(key).cast("string"), F.lit("")) if key else F.lit("")
        measures = F.array(*(F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers))
        parts.append(panel.select(F.lit(name).alias("report"), item.alias("item"),
                                  (F.col(label) if label else F.lit(None)).cast("string").alias("label"), F.inline(measures)))
    return reduce(DataFrame.unionByName, parts)


def report_checks(warehouse: Warehouse, checks=DECLARED_CHECKS) -> DataFrame:
    """Run the checks on the current staging state, publish the report and return it.

    Every check is stored before any failure is raised; call ``enforce`` on
    the result to end the run in failure.
    """
    base = warehouse.snapshot()
    tables = {t: warehouse.table(t, base) for t, _, _ in checks}
    path = warehouse.write(quality_report(tables, checks), QUALITY_REPORT)
    snap = warehouse.commit(base, replaced={QUALITY_REPORT: path})
    return warehouse.table(QUALITY_REPORT, snap)


def daily_refresh(warehouse: Warehouse, raw: DataFrame, quarantine: DataFrame | None = None,
                  order_column: str | None = None, published: DataFrame | None = None,
                  rebuild: Callable[[Warehouse], object] = build_marts, track_changes: bool = False) -> DataFrame:
    """Load ``raw`` as one batch, rebuild the marts, report the checks, then fail if any failed.

    Lines quarantined while parsing (``quarantine``) are stored with the load's
    commit and never fail the run by themselves; ``published`` lists the feed files to
    record as loaded with it, and when it is empty there is nothing to load and no staging
    table changes. The load's landing folders are deleted once it is committed. ``rebuild``
    brings the marts up to date; ``upkeep.update_marts`` does so by what changed, if
    ``track_changes`` records that. Raises DataQualityError after
    publishing the report when a check fails; the marts stay published.
    """
    if published is None or not published.isEmpty():
        extra = {name: df for name, df in ((QUARANTINE, quarantine), (PUBLISHED_FILES, published)) if df is not None}
        loaded = load_batch(warehouse, raw, order_column=order_column, extra_appends=extra, track_changes=track_changes)
        warehouse.discard(loaded.landing.values())
    rebuild(warehouse)
    report = report_checks(warehouse)
    enforce(report)
    return report


def refresh_new_files(warehouse: Warehouse, records: DataFrame,
                      rebuild: Callable[[Warehouse], object] = build_marts) -> DataFrame:
    """The daily job over those feed files of ``records`` that the warehouse has not merged yet.

    Merged files are recorded in the commit that merges them. A run that fails later, in its
    marts or checks, can be started again: it merges nothing twice and does the rest.
    """
    fresh = unpublished(warehouse, records)
    return daily_refresh(warehouse, fresh, published=published_parts(fresh), rebuild=rebuild)


def refresh_from_files(spark, feed_path: str | list[str], warehouse_root: str,
                       json_lines: bool = True) -> DataFrame:
    """The daily job over feed files: read, flatten, load, rebuild the marts, check.

    JSON Lines files are parsed line by line with a quarantine of bad lines;
    files holding one JSON array are read whole and fail fast when malformed.
    Loaded files are recorded with the load, so a run repeated after a failure, or a
    later ingest, does not load them again.
    """
    from ripplestat.sources.feed import read_feed_json, read_nested_json

    warehouse = Warehouse(spark, warehouse_root)
    if json_lines:
        lines = spark.read.text(feed_path).select(
            F.col("value").alias("body"), F.col("_metadata.file_path").alias("feed_file"))
        lines = unpublished(warehouse, lines)
        records, quarantine = read_feed_json(lines)
        return daily_refresh(warehouse, records, quarantine=quarantine, published=published_parts(lines))
    return refresh_new_files(warehouse, read_nested_json(spark, feed_path, multi_line=True))


__all__ = ["LoadResult", "build_marts", "daily_refresh", "dashboard", "mart_counts", "refresh_from_files",
           "refresh_new_files", "report_checks"]
