"""Marts kept up to date by changes equal marts built anew, also after failures and untracked loads."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators.marts import MART_NAMES, build_all
from ripplestat.operators.quality import DataQualityError
from ripplestat.plans import catalog, refresh, upkeep
from ripplestat.plans.load import load_batch
from ripplestat.sources.schemas import STAGING_TABLES
from ripplestat.sources.warehouse import Warehouse


def _warehouse(spark, scratch, folder):
    return Warehouse.create(spark, os.path.join(scratch, "wh"), {n: os.path.join(folder, f"{n}.parquet") for n in STAGING_TABLES})


def _assert_marts_are_current(warehouse):
    users, posts, tags = (warehouse.table(n) for n in ("stg_users", "stg_posts", "stg_post_tags"))
    for name, want in build_all(users, posts, tags).items():
        got, want = frames.spark_rows(warehouse.table(name).select(*want.columns)), frames.spark_rows(want)
        assert got == want, f"{name}: {frames.diff(got, want)}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_updated_marts_equal_rebuilt_ones(spark, scratch, scale):
    folder = frames.data_dir(scale)
    warehouse, feed = _warehouse(spark, scratch, folder), catalog.table(spark, folder, "feed_records")
    before = upkeep.keep_marts(warehouse)
    _assert_marts_are_current(warehouse)
    load_batch(warehouse, feed, track_changes=True, latest_column="received_at")
    after = upkeep.update_marts(warehouse)
    _assert_marts_are_current(warehouse)

    changes = {(r.mart_name, r.item): r for r in upkeep.changed_figures(warehouse, before, after).collect()}
    for mart, key in upkeep.REPORTED.items():
        old, new = ({r[key]: r.asDict() for r in warehouse.table(mart, s).collect()} for s in (before, after))
        want = {item: "added" if item not in old else "removed" if item not in new else "changed"
                for item in old.keys() | new.keys() if old.get(item) != new.get(item)}
        assert {item: r.change for (m, item), r in changes.items() if m == mart} == want and want
        assert all(changes[mart, item].total_posts == new.get(item, {}).get("total_posts") for item in want)

    load_batch(warehouse, feed, track_changes=True, latest_column="received_at")
    assert upkeep.changed_figures(warehouse, after, upkeep.update_marts(warehouse)).isEmpty()


def test_a_failed_update_is_made_up_for(spark, scratch, monkeypatch):
    folder = frames.data_dir("odd")
    warehouse, feed = _warehouse(spark, scratch, folder), catalog.table(spark, folder, "feed_records")
    upkeep.keep_marts(warehouse)
    marts = {name: frames.spark_rows(warehouse.table(name)) for name in MART_NAMES}
    half = F.pmod(F.xxhash64("user_id", "received_at"), F.lit(2))
    load_batch(warehouse, feed.where(half == 0), track_changes=True)
    write = Warehouse.write

    def lost(self, df, name):
        if name == "user_engagement":
            raise RuntimeError("executor lost")
        return write(self, df, name)

    monkeypatch.setattr(Warehouse, "write", lost)
    with pytest.raises(RuntimeError):
        upkeep.update_marts(warehouse)
    monkeypatch.setattr(Warehouse, "write", write)
    assert marts == {name: frames.spark_rows(warehouse.table(name)) for name in MART_NAMES}
    load_batch(warehouse, feed.where(half == 1), track_changes=True)
    upkeep.update_marts(warehouse)
    _assert_marts_are_current(warehouse)
    # A load that did not note its changes leaves nothing to go by: the marts are built anew.
    load_batch(warehouse, catalog.table(spark, frames.data_dir("sf0.001"), "feed_records"))
    upkeep.update_marts(warehouse)
    _assert_marts_are_current(warehouse)


def test_retried_refresh_equals_one_clean_run(spark, scratch):
    folder = frames.data_dir("sf0.001")
    got = {r.table_name: (r.rows_before, r.rows_after) for r in catalog.daily_refresh_retry(spark, folder).collect()}
    clean, feed = _warehouse(spark, scratch, folder), catalog.table(spark, folder, "feed_records")
    assert {name: before for name, (before, _) in got.items()} == {n: clean.table(n).count() for n in STAGING_TABLES}
    with pytest.raises(DataQualityError):
        refresh.refresh_new_files(clean, feed)
    assert {name: after for name, (_, after) in got.items()} == {n: clean.table(n).count() for n in STAGING_TABLES}

    again = Warehouse.create(spark, os.path.join(scratch, "again"), {n: os.path.join(folder, f"{n}.parquet") for n in STAGING_TABLES})

    def fail(_):
        raise InterruptedError("stopped")

    with pytest.raises(InterruptedError):
        refresh.refresh_new_files(again, feed, rebuild=fail)
    merged = again.snapshot()
    for _ in range(2):
        with pytest.raises(DataQualityError):
            refresh.refresh_new_files(again, feed)
        assert {n: again.snapshot().tables[n] for n in STAGING_TABLES} == {n: merged.tables[n] for n in STAGING_TABLES}
    for name in [*STAGING_TABLES, *MART_NAMES, refresh.QUALITY_REPORT]:
        assert frames.spark_rows(again.table(name)) == frames.spark_rows(clean.table(name)), name


def test_the_latest_copy_of_a_post_counts(spark):
    from ripplestat.operators.flatten import extract_posts, post_rows

    feed = catalog.table(spark, frames.data_dir("odd"), "feed_records")
    rows = post_rows(feed.withColumn("received", F.unix_micros("received_at")), "received").collect()
    order = ["_batch_order", "total_reactions", "shares", "comments_count", "user_id", "location"]

    def rank(row):
        return [(row[c] is not None, row[c] if row[c] is not None else 0) for c in order[:-1]] + [(row.location or "").encode()]

    best = {}
    for row in rows:
        best[row.post_id] = max(best.get(row.post_id, row), row, key=rank)
    got = {r.post_id: r for r in extract_posts(feed, latest_column="received_at").collect()}
    assert got.keys() == best.keys()
    assert all([r[c] for c in order[1:]] == [best[i][c] for c in order[1:]] for i, r in got.items())
