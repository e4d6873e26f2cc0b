"""Streams: file-by-file ingest equals loading the files in order, across restarts and replays."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.plans import catalog
from ripplestat.plans.load import load_batch
from ripplestat.sources.schemas import STAGING_TABLES
from ripplestat.sources.warehouse import Warehouse
from ripplestat.streaming import activity

FOLDER = "sf0.001"


def _warehouse(spark, root, folder):
    paths = {name: os.path.join(folder, f"{name}.parquet") for name in STAGING_TABLES}
    return Warehouse.create(spark, root, paths)


def _files_in_arrival_order(spark, raw):
    firsts = raw.groupBy("feed_file").agg(F.min("received_at").alias("t")).orderBy("t", "feed_file")
    return [r.feed_file for r in firsts.collect()]


def _sequential(spark, scratch, folder):
    """Brute force: one load per file, in arrival order."""
    wh = _warehouse(spark, os.path.join(scratch, "sequential"), folder)
    raw = catalog.table(spark, folder, "feed_records")
    for name in _files_in_arrival_order(spark, raw):
        load_batch(wh, raw.where(F.col("feed_file") == name))
    return wh


@pytest.fixture(scope="module")
def sequential(spark):
    """The staging tables after loading each feed file of the small scale in arrival order."""
    return _sequential(spark, tempfile.mkdtemp(prefix="ripplestat-seq-", dir="/tmp"),
                       frames.data_dir(FOLDER))


def _split_by_file(spark, folder, target):
    """Write each feed file's records as its own Parquet file, in arrival order."""
    table = pq.read_table(os.path.join(folder, "feed_records.parquet"))
    raw = catalog.table(spark, folder, "feed_records")
    os.makedirs(target)
    paths = []
    for i, name in enumerate(_files_in_arrival_order(spark, raw)):
        part = table.filter(pc.equal(table["feed_file"], name))
        path = os.path.join(target, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_stream_new_comments_equals_sequential(spark, sequential):
    folder = frames.data_dir(FOLDER)
    expected = sequential
    got = catalog.stream_new_comments(spark, folder)
    assert frames.spark_rows(got) == frames.spark_rows(expected.table("stg_comments"))


def test_backfill_equals_loading_files_in_order(spark, sequential):
    folder = frames.data_dir(FOLDER)
    counts = {r.table_name: r.stored_rows for r in catalog.backfill_feed_files(spark, folder).collect()}
    for name in STAGING_TABLES:
        assert counts[name] == sequential.table(name).count(), name


def test_location_activity_keeps_distinct_state_across_micro_batches(spark, scratch):
    folder = frames.data_dir(FOLDER)
    want = frames.duck_rows(frames.duck(folder), activity.STREAM_LOCATION_ACTIVITY_SQL)
    staged = _split_by_file(spark, folder, os.path.join(scratch, "parts"))
    incoming = os.path.join(scratch, "incoming")
    os.makedirs(incoming)
    schema = catalog.table(spark, folder, "feed_records").schema
    root = os.path.join(scratch, "activity")
    half = len(staged) // 2
    for batch in (staged[:half], staged[half:]):
        for path in batch:
            os.link(path, os.path.join(incoming, os.path.basename(path)))
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(incoming)
        activity.run_location_activity(spark, stream, root)
    assert frames.spark_rows(activity.location_activity(spark, root)) == want
