"""Every report, check and job, run over one folder of Parquet tables.

Each function takes a Spark session and a folder holding ``<table>.parquet``
for the feed (``feed_records``, ``feed_json``) and the staging tables
(``stg_users``, ``stg_posts``, ``stg_post_tags``, ``stg_comments``), and
returns its result as a DataFrame. Reports stay lazy. Jobs that write (loads,
mart builds, streams, exports) write into a fresh warehouse under the
session's ``spark.checkpoint.dir``, which starts from the folder's staging
tables read in place, and return what they stored.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplestat.operators import approx, audience, community, discussion, flatten, marts, merge, quality, reports, validation
from ripplestat.operators.dedupe import dedupe_by_key
from ripplestat.operators.flatten import ORDER
from ripplestat.operators.quality import DataQualityError
from ripplestat.operators.ranking import top_k
from ripplestat.plans import refresh, repair, upkeep
from ripplestat.plans.load import load_batch, load_counts, order_files
from ripplestat.plans.scratch import run_folder
from ripplestat.sources import feed, jdbc
from ripplestat.sources.schemas import POST_COLUMNS, STAGING_TABLES
from ripplestat.sources.warehouse import Warehouse
from ripplestat.streaming import activity, comment_rate, ingest

CAIRO = "Africa/Cairo"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _staging(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in STAGING_TABLES}


def _warehouse(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """A new warehouse whose first state is the folder's staging tables, read in place."""
    paths = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in STAGING_TABLES}
    return Warehouse.create(spark, run_folder(spark, label), paths)


def _engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.user_engagement(table(spark, data_dir, "stg_users"), table(spark, data_dir, "stg_posts"))


def _cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default cohort: every gender, and every known age."""
    return reports.filter_cohort(_engagement(spark, data_dir))


def _content(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.content_performance(table(spark, data_dir, "stg_posts"))


def _tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.tag_analysis(table(spark, data_dir, "stg_post_tags"), table(spark, data_dir, "stg_posts"))


def _locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.location_analysis(table(spark, data_dir, "stg_posts"))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "feed_records")


# -- marts -----------------------------------------------------------------------

def user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return _engagement(spark, data_dir)


def content_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _content(spark, data_dir)


def tag_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _tags(spark, data_dir)


def location_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _locations(spark, data_dir)


def time_of_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.time_of_day_activity(table(spark, data_dir, "stg_posts"))


# -- reports ---------------------------------------------------------------------

def filter_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender values and age bounds of user_engagement, read from the users it groups."""
    return reports.filter_domains(table(spark, data_dir, "stg_users"))


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir)


def filter_cohort_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Female or unstated gender, aged 25 to 40."""
    return reports.filter_cohort(_engagement(spark, data_dir), ["female", None], 25, 40)


def cohort_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_kpis(_cohort(spark, data_dir))


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.sentiment_distribution(_cohort(spark, data_dir))


def top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_creators(_cohort(spark, data_dir))


def age_vs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_vs_engagement(_cohort(spark, data_dir))


def engagement_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.engagement_by_length(_content(spark, data_dir))


def interaction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.interaction_totals(_content(spark, data_dir))


def viral_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.viral_posts(_content(spark, data_dir))


def top_tags_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tags_by_volume(_tags(spark, data_dir))


def top_tags_by_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_tags_by_engagement(_tags(spark, data_dir))


def location_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.location_leaderboard(_locations(spark, data_dir))


def hourly_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.hourly_engagement(table(spark, data_dir, "stg_posts"))


def hourly_engagement_cairo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly engagement by the Cairo wall clock, the zone of the warehouse profile."""
    return reports.hourly_engagement(table(spark, data_dir, "stg_posts"), tz=CAIRO)


def top_creators_from_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top creators computed from the raw feed alone, with dominant reaction and sentiment."""
    raw = _feed(spark, data_dir)
    engagement = marts.user_engagement(flatten.extract_users(raw), flatten.extract_posts(raw))
    order = [F.col("total_engagement_score").desc(), F.col("user_id").asc_nulls_last()]
    ranked = top_k(reports.filter_cohort(engagement), order, 10)
    return ranked.select("rank", "user_id", "username", "total_posts", "total_engagement_score",
                         "dominant_reaction_type", "dominant_sentiment")


# -- community -------------------------------------------------------------------

def influential_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose posts draw comments from influential users, scored over all discussions."""
    def store(df: DataFrame) -> DataFrame:
        path = run_folder(spark, "influential_users")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return community.influential_users(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"), store)


def activity_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.activity_retention(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"))


def trending_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.trending_tags(table(spark, data_dir, "stg_post_tags"), table(spark, data_dir, "stg_posts"))


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.related_tags(table(spark, data_dir, "stg_post_tags"))


def user_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return community.user_profile_history(_feed(spark, data_dir))


def first_hour_response(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussion.first_hour_response(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"))


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussion.user_sessions(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"))


def close_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussion.close_circles(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"))


def unusual_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return discussion.unusual_hours(table(spark, data_dir, "stg_posts"), table(spark, data_dir, "stg_comments"))


def audience_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.audience_breakdown(table(spark, data_dir, "stg_users"), table(spark, data_dir, "stg_posts"))


def typical_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.typical_engagement(table(spark, data_dir, "stg_post_tags"), table(spark, data_dir, "stg_posts"))


def location_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.location_words(table(spark, data_dir, "stg_posts"))


def merge_tag_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return audience.merge_tag_spellings(table(spark, data_dir, "stg_post_tags"))


# -- approximate -----------------------------------------------------------------

def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_tag_reach(table(spark, data_dir, "stg_post_tags"), table(spark, data_dir, "stg_posts"))


def approx_location_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_location_active_users(table(spark, data_dir, "stg_posts"))


# -- flattening and merges -------------------------------------------------------

def extract_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.extract_users(_feed(spark, data_dir))


def extract_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.extract_posts(_feed(spark, data_dir))


def extract_post_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.extract_post_tags(_feed(spark, data_dir))


def extract_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten.extract_comments(_feed(spark, data_dir))


def dedupe_posts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    posts = table(spark, data_dir, "stg_posts")
    return dedupe_by_key(posts.where(F.col("post_id").isNotNull()), ["post_id"]).select(*POST_COLUMNS)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.upsert_users(table(spark, data_dir, "stg_users"), flatten.extract_users(_feed(spark, data_dir)))


def upsert_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.upsert_posts(table(spark, data_dir, "stg_posts"), flatten.extract_posts(_feed(spark, data_dir)))


def insert_new_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.insert_new_tags(table(spark, data_dir, "stg_post_tags"),
                                 flatten.extract_post_tags(_feed(spark, data_dir)))


def insert_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.insert_new_comments(table(spark, data_dir, "stg_comments"),
                                     flatten.extract_comments(_feed(spark, data_dir)))


def insert_new_comments_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.insert_new_comments(table(spark, data_dir, "stg_comments"),
                                     flatten.extract_comments(_feed(spark, data_dir)),
                                     nulls_distinct=False)


# -- checks and validations ------------------------------------------------------

def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _staging(spark, data_dir)
    return quality.check_unique(tables, [("stg_users", "user_id"), ("stg_posts", "post_id")])


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null(table(spark, data_dir, "stg_posts"), "post_id")


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the tables the dashboard reads, flagged when empty.

    A mart has one row per key, so each mart is counted through its key set
    alone, without computing its measures; content_performance has one row
    per stored post.
    """
    users, posts, tags = (table(spark, data_dir, n) for n in ("stg_users", "stg_posts", "stg_post_tags"))
    return quality.check_not_empty([
        ("user_engagement", marts.user_engagement_keys(users)),
        ("content_performance", posts),
        ("tag_analysis", marts.tag_analysis_keys(tags, posts)),
        ("location_analysis", marts.location_analysis_keys(posts)),
        ("stg_posts", posts),
    ])


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the staging tables that name a user or post that is not stored."""
    return quality.orphan_references(_staging(spark, data_dir))


def _failing_report(warehouse: Warehouse, run) -> DataFrame:
    """Run a job that reports checks; a failed check ends it, and the stored report is returned."""
    try:
        return run()
    except DataQualityError:
        return warehouse.table(refresh.QUALITY_REPORT)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six declared checks; the run fails after reporting when any check fails."""
    warehouse = _warehouse(spark, data_dir, "quality_report")

    def run():
        report = refresh.report_checks(warehouse)
        quality.enforce(report)
        return report

    return _failing_report(warehouse, run)


def parse_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.parse_failure_counts(_feed(spark, data_dir))


def dropped_rows_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.dropped_rows_by_file(_feed(spark, data_dir))


def quarantine_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the JSON feed: per file, lines read, loaded and quarantined by reason."""
    return validation.quarantine_by_file(feed.parsed_lines(table(spark, data_dir, "feed_json")))


def read_feed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the JSON feed: its user, or why it is set aside.

    The quarantine and the records with their posts, ready for a load, are stored in a warehouse.
    """
    lines = table(spark, data_dir, "feed_json")
    records, quarantine = feed.read_feed_json(lines)
    warehouse = _warehouse(spark, data_dir, "read_feed_json")
    written = warehouse.write_many({"feed_records": records, refresh.QUARANTINE: quarantine})
    warehouse.commit(warehouse.snapshot(), replaced=written)
    return feed.feed_line_report(lines)


def repair_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside staging rows that fail the checks; rows before, removed by reason, and after."""
    warehouse = _warehouse(spark, data_dir, "repair_staging")
    before = warehouse.snapshot()
    after, _ = repair.repair_staging(warehouse)
    return repair.repair_counts(warehouse, before, after)


# -- jobs ------------------------------------------------------------------------

def load_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed records as one batch; batch and stored rows per staging table."""
    warehouse = _warehouse(spark, data_dir, "load_batch")
    result = load_batch(warehouse, _feed(spark, data_dir))
    return load_counts(warehouse, result)


def backfill_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every feed file in one pass, equal to loading them one by one in arrival order.

    Per staging table: rows the files contributed and rows stored afterwards.
    """
    warehouse = _warehouse(spark, data_dir, "backfill_feed_files")
    ordered = order_files(_feed(spark, data_dir))
    result = load_batch(warehouse, ordered, order_column=ORDER, file_column="feed_file")
    return load_counts(warehouse, result)


def build_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and store the five marts; rows stored per mart."""
    warehouse = _warehouse(spark, data_dir, "build_marts")
    return refresh.mart_counts(warehouse, refresh.build_marts(warehouse))


def update_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed and bring the stored marts up to date; the tag and location figures that changed.

    The marts start from the staging tables, and of copies of a post the latest received counts.
    """
    warehouse = _warehouse(spark, data_dir, "update_marts")
    before = upkeep.keep_marts(warehouse)
    result = load_batch(warehouse, _feed(spark, data_dir), latest_column="received_at", track_changes=True)
    warehouse.discard(result.landing.values())
    return upkeep.changed_figures(warehouse, before, upkeep.update_marts(warehouse))


def dashboard_from_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's summary panels, read from freshly stored marts."""
    warehouse = _warehouse(spark, data_dir, "dashboard_from_marts")
    refresh.build_marts(warehouse)
    return refresh.dashboard(warehouse)


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed, rebuild the marts, report the checks (failing after the report)."""
    warehouse = _warehouse(spark, data_dir, "daily_refresh")
    return _failing_report(warehouse, lambda: refresh.daily_refresh(warehouse, _feed(spark, data_dir)))


def daily_refresh_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rehearse a retry: the daily job fails in its marts after the merge and is started again, then once more.

    Rows of each staging table before the first start and after the third, which finds no new file.
    """
    warehouse = _warehouse(spark, data_dir, "daily_refresh_retry")
    before, records = warehouse.snapshot(), _feed(spark, data_dir)

    def fail(_: Warehouse) -> None:
        raise InterruptedError("stopped while rebuilding the marts")

    try:
        refresh.refresh_new_files(warehouse, records, rebuild=fail)
    except InterruptedError:
        pass
    for _ in range(2):
        _failing_report(warehouse, lambda: refresh.refresh_new_files(warehouse, records))
    after = warehouse.snapshot()
    counts = [warehouse.table(name, snap).select(F.lit(name).alias("table_name"), F.lit(i).alias("state"))
              for name in STAGING_TABLES for i, snap in enumerate((before, after))]
    return reduce(DataFrame.unionByName, counts).groupBy("table_name").agg(
        F.count_if(F.col("state") == 0).alias("rows_before"), F.count_if(F.col("state") == 1).alias("rows_after"))


def daily_refresh_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job from JSON Lines text: bad lines are quarantined, the rest loaded."""
    warehouse = _warehouse(spark, data_dir, "daily_refresh_from_json")
    records, quarantine = feed.read_feed_json(table(spark, data_dir, "feed_json"))
    return _failing_report(
        warehouse, lambda: refresh.daily_refresh(warehouse, records, quarantine=quarantine))


def infer_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    scratch = run_folder(spark, "infer_feed_schema")
    return feed.infer_feed_schema(spark, table(spark, data_dir, "feed_json"), scratch)


def write_jdbc_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staging tables to a database and count the rows read back.

    The database here is an embedded in-memory Derby inside this process; pass
    another JDBC URL to ``jdbc.write_jdbc`` for a real one.
    """
    url = f"jdbc:derby:memory:ripplestat_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = _staging(spark, data_dir)
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        for done in [pool.submit(jdbc.write_jdbc, df, url, name, props) for name, df in tables.items()]:
            done.result()
    counts = []
    for name in tables:
        back = jdbc.read_jdbc(spark, url, name, props)
        counts.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


# -- streams ---------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed file by file into the staging tables; the stored posts after the last file."""
    warehouse = _warehouse(spark, data_dir, "incremental_ingest")
    stream = ingest.read_parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_records.parquet")
    ingest.run_ingest(stream, ingest.FeedBatchLoader(warehouse.root),
                      f"{warehouse.root}/_checkpoints/ingest")
    return warehouse.table("stg_posts")


def incremental_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream JSON Lines files by name order, quarantining bad lines; the stored posts after the last."""
    warehouse = _warehouse(spark, data_dir, "incremental_ingest_json")
    stream = ingest.read_parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_json.parquet")
    loader = ingest.FeedBatchLoader(warehouse.root, time_column=None, json_body="body")
    ingest.run_ingest(stream, loader, f"{warehouse.root}/_checkpoints/ingest")
    return warehouse.table("stg_posts")


def stream_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each feed file's comments once, in arrival order, into the stored comments."""
    warehouse = _warehouse(spark, data_dir, "stream_new_comments")
    stream = ingest.read_parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_records.parquet")
    loader = ingest.FeedBatchLoader(warehouse.root, tables=["stg_comments"])
    ingest.run_ingest(stream, loader, f"{warehouse.root}/_checkpoints/ingest")
    return warehouse.table("stg_comments")


def stream_location_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts, distinct authors and post elements per location, from the feed as a stream."""
    root = run_folder(spark, "stream_location_activity")
    stream = ingest.read_parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_records.parquet")
    activity.run_location_activity(spark, stream, root)
    return activity.location_activity(spark, root)


def stream_comment_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments per post and hour, from the feed as a stream; comments that come too late never count."""
    root = run_folder(spark, "stream_comment_rate")
    comment_rate.run_comment_rate(ingest.read_parquet_stream(spark, f"{data_dir.rstrip('/')}/feed_records.parquet"), root)
    return comment_rate.comment_rate(spark, root)
