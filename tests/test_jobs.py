"""Jobs that write: atomic loads, mart builds, the daily refresh and the JDBC export."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators.flatten import extract_posts, extract_users
from ripplestat.operators.quality import DataQualityError
from ripplestat.plans import catalog, refresh
from ripplestat.plans.load import load_batch, load_counts, load_files_one_by_one
from ripplestat.sources.schemas import STAGING_TABLES, UPDATED_BY_KEY
from ripplestat.sources.warehouse import Warehouse


def _warehouse(spark, scratch, folder):
    paths = {name: os.path.join(folder, f"{name}.parquet") for name in STAGING_TABLES}
    return Warehouse.create(spark, os.path.join(scratch, "wh"), paths)


def _multiset(df):
    return frames.spark_rows(df)


def test_interrupted_load_keeps_previous_state_and_rerun_completes(spark, scratch, monkeypatch):
    folder = frames.data_dir("sf0.001")
    wh = _warehouse(spark, scratch, folder)
    before = wh.snapshot()
    raw = catalog.table(spark, folder, "feed_records")
    original = Warehouse.write
    calls = {"n": 0}

    def failing_write(self, df, name):
        calls["n"] += 1
        if calls["n"] == 6:
            raise RuntimeError("executor lost")
        return original(self, df, name)

    monkeypatch.setattr(Warehouse, "write", failing_write)
    with pytest.raises(RuntimeError):
        load_batch(wh, raw)
    monkeypatch.setattr(Warehouse, "write", original)
    assert wh.latest_version() == before.version
    for name in STAGING_TABLES:
        assert _multiset(wh.table(name)) == _multiset(catalog.table(spark, folder, name))
    result = load_batch(wh, raw)
    assert result.snapshot.version == before.version + 1
    counts = {r.table_name: r.stored_rows for r in load_counts(wh, result).collect()}
    assert counts["stg_posts"] == catalog.upsert_posts(spark, folder).count()


def test_reloading_a_batch_changes_nothing_but_null_key_comments(spark, scratch):
    folder = frames.data_dir("odd")
    wh = _warehouse(spark, scratch, folder)
    raw = catalog.table(spark, folder, "feed_records")
    load_batch(wh, raw)
    once = {name: _multiset(wh.table(name)) for name in STAGING_TABLES}
    load_batch(wh, raw)
    for name in ["stg_users", "stg_posts", "stg_post_tags"]:
        assert _multiset(wh.table(name)) == once[name]
    comments = wh.table("stg_comments")
    null_keys = catalog.extract_comments(spark, folder).where(
        F.col("post_id").isNull() | F.col("comment_user_id").isNull() | F.col("timestamp").isNull()).count()
    assert comments.count() == len(once["stg_comments"]) + null_keys


def test_load_counts_match_merges(spark, scratch):
    folder = frames.data_dir("sf0.01")
    rows = {r.table_name: (r.batch_rows, r.stored_rows) for r in catalog.load_batch_job(spark, folder).collect()}
    assert rows["stg_users"] == (catalog.extract_users(spark, folder).count(), catalog.upsert_users(spark, folder).count())
    assert rows["stg_posts"] == (catalog.extract_posts(spark, folder).count(), catalog.upsert_posts(spark, folder).count())
    assert rows["stg_post_tags"] == (catalog.extract_post_tags(spark, folder).count(),
                                     catalog.insert_new_tags(spark, folder).count())
    assert rows["stg_comments"] == (catalog.extract_comments(spark, folder).count(),
                                    catalog.insert_new_comments(spark, folder).count())


def test_build_marts_stores_each_mart_whole(spark, scratch):
    folder = frames.data_dir("sf0.001")
    wh = _warehouse(spark, scratch, folder)
    snap = refresh.build_marts(wh)
    counts = {r.mart_name: r.row_count for r in refresh.mart_counts(wh, snap).collect()}
    assert counts["user_engagement"] == catalog.user_engagement(spark, folder).count()
    assert counts["content_performance"] == catalog.table(spark, folder, "stg_posts").count()
    assert _multiset(wh.table("tag_analysis")) == _multiset(catalog.tag_analysis(spark, folder))


def test_daily_refresh_reports_every_check_then_fails(spark, scratch):
    folder = frames.data_dir("odd")
    wh = _warehouse(spark, scratch, folder)
    with pytest.raises(DataQualityError) as failure:
        refresh.daily_refresh(wh, catalog.table(spark, folder, "feed_records"))
    report = wh.table(refresh.QUALITY_REPORT)
    assert report.count() == 6
    assert len(failure.value.failed) == report.where(~F.col("passed")).count() > 0
    assert wh.has_table("user_engagement") and wh.has_table("time_of_day_activity")
    posts = wh.table("stg_posts")
    nulls = report.where("table_name = 'stg_posts' AND check_name = 'not_null'").first().failures
    assert nulls == posts.where(F.col("post_id").isNull()).count()


def test_daily_refresh_passes_on_clean_tables(spark, scratch):
    folder = frames.data_dir("sf0.001")
    paths = {}
    for name, key in [("stg_users", "user_id"), ("stg_posts", "post_id"),
                      ("stg_post_tags", "post_id"), ("stg_comments", "post_id")]:
        clean = catalog.table(spark, folder, name).where(F.col(key).isNotNull()).dropDuplicates([key])
        paths[name] = os.path.join(scratch, f"clean_{name}")
        clean.write.parquet(paths[name])
    wh = Warehouse.create(spark, os.path.join(scratch, "wh"), paths)
    raw = catalog.table(spark, folder, "feed_records")
    report = refresh.daily_refresh(wh, raw)
    assert report.where(~F.col("passed")).count() == 0


def test_refresh_from_json_lines_files(spark, scratch):
    folder = frames.data_dir("sf0.001")
    raw_dir = os.path.join(scratch, "feed")
    os.makedirs(raw_dir)
    rows = catalog.table(spark, folder, "feed_json").orderBy("feed_file", "line_no").collect()
    with open(os.path.join(raw_dir, "all.json"), "w", encoding="utf-8") as out:
        out.write("\n".join(r.body.replace("\n", " ") for r in rows) + "\n")
    wh = _warehouse(spark, scratch, folder)
    with pytest.raises(DataQualityError):
        refresh.refresh_from_files(spark, raw_dir, wh.root)
    want = frames.spark_rows(catalog.daily_refresh_from_json(spark, folder))
    assert frames.spark_rows(wh.table(refresh.QUALITY_REPORT)) == want


def test_compaction_keeps_rows_and_merges_folders(spark, scratch):
    folder = frames.data_dir("sf0.001")
    wh = _warehouse(spark, scratch, folder)
    raw = catalog.table(spark, folder, "feed_records")
    load_batch(wh, raw)
    load_batch(wh, raw)
    before = {name: _multiset(wh.table(name)) for name in STAGING_TABLES}
    assert len(wh.snapshot().tables["stg_comments"]) == 3
    snap = wh.compact()
    assert all(len(paths) == 1 for paths in snap.tables.values())
    for name in STAGING_TABLES:
        assert _multiset(wh.table(name)) == before[name]
    assert wh.compact() is None


def _user_record(spark, user, post, shares):
    """A made-up feed record of one user with one post."""
    schema = catalog.table(spark, frames.data_dir("sf0.001"), "feed_records").schema
    record = {"user_id": user, "username": f"new {user}", "feed_file": "late.json",
              "posts": [{"post_id": post, "shares": shares, "text": "again"}]}
    return spark.read.schema(schema).json(spark.sparkContext.parallelize([json.dumps(record)]))


def _ranged_warehouse(spark, scratch, folder):
    """A warehouse whose users and posts lie in six files each, parted by id, in two folders."""
    tables = {}
    for name in STAGING_TABLES:
        tables[name] = [os.path.join(folder, f"{name}.parquet")]
        if name in UPDATED_BY_KEY:
            key, df = UPDATED_BY_KEY[name], spark.read.parquet(tables[name][0])
            middle = df.approxQuantile(key, [0.5], 0.0)[0]
            halves = [df.where(F.col(key) <= middle), df.where((F.col(key) > middle) | F.col(key).isNull())]
            tables[name] = [f"{scratch}/given {name}/{i}" for i in range(2)]
            for half, path in zip(halves, tables[name]):
                half.repartitionByRange(3, key).write.parquet(path)
    return Warehouse.create(spark, f"{scratch}/wh", tables)


def test_rows_that_outlast_many_files_are_written_for_few_of_them(spark, scratch):
    # Made-up records: each of 21 files updates one stored post, and the first post in every file.
    wh = _warehouse(spark, scratch, frames.data_dir("sf0.001"))
    posts = [r[0] for r in wh.table("stg_posts").select("post_id").where("post_id is not null").distinct().orderBy("post_id").limit(22).collect()]
    schema = catalog.table(spark, frames.data_dir("sf0.001"), "feed_records").schema
    names = [f"{n:02d}.json" for n in range(1, 22)]
    records = [json.dumps({"user_id": 7, "feed_file": name, "posts": [{"post_id": post, "shares": 1000 + n}]})
               for n, name in enumerate(names, 1) for post in (posts[0], posts[n])]
    raw = spark.read.schema(schema).json(spark.sparkContext.parallelize(records))
    base = wh.snapshot()
    shares = lambda snap: sorted((r.post_id, r.shares) for r in wh.table("stg_posts", snap).where(F.col("post_id").isin(posts)).collect())
    stored = shares(base)
    load_files_one_by_one(wh, raw, names)
    for n in (1, 2, 7, 16, 20, 21):
        seen = {posts[0]: 1000 + n, **{posts[i]: 1000 + i for i in range(1, n + 1)}}
        assert shares(wh.snapshot(base.version + n)) == sorted((post, seen.get(post, old)) for post, old in stored)
    written = spark.read.option("recursiveFileLookup", True).parquet(f"{wh.root}/data/stg_posts").count()
    assert written <= 21 + 21 * 2 * 5


def test_a_load_of_new_keys_rewrites_nothing(spark, scratch):
    wh = _ranged_warehouse(spark, scratch, frames.data_dir("sf0.001"))
    base, before = wh.snapshot(), wh.table("stg_posts").count()
    snap = load_batch(wh, _user_record(spark, 2**60, 2**60, 1)).snapshot
    for name in UPDATED_BY_KEY:
        assert snap.tables[name][:2] == base.tables[name] and len(snap.tables[name]) == 3
    assert wh.table("stg_posts").count() == before + 1


def test_folders_with_files_in_use_are_not_discarded(spark, scratch):
    wh = _ranged_warehouse(spark, scratch, frames.data_dir("sf0.001"))
    folder = wh.write(spark.range(4).repartition(2), "numbers")
    one = spark.read.parquet(folder).inputFiles()[0].removeprefix("file://")
    wh.commit(wh.snapshot(), replaced={"numbers": [one]})
    wh.discard([folder])
    assert wh.table("numbers").count() > 0
