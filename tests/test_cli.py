"""The command line runs the daily job and reports over folders of tables."""

from __future__ import annotations

import os

import frames
from ripplestat.__main__ import main
from ripplestat.plans import catalog
from ripplestat.sources.warehouse import Warehouse, read_table


def test_cli_init_refresh_and_report(spark, scratch):
    folder = frames.data_dir("sf0.001")
    root = os.path.join(scratch, "wh")
    assert main(["init", "--warehouse", root, "--staging", folder]) == 0
    feed = os.path.join(scratch, "feed.json")
    rows = catalog.table(spark, folder, "feed_json").collect()
    with open(feed, "w", encoding="utf-8") as out:
        out.write("\n".join(r.body.replace("\n", " ") for r in rows) + "\n")
    assert main(["refresh", "--warehouse", root, "--feed", feed]) == 2
    assert Warehouse(spark, root).table("quality_report").count() == 6
    panels = os.path.join(scratch, "panels")
    assert main(["report", "dashboard", "--warehouse", root, "--out", panels]) == 0
    assert spark.read.parquet(panels).select("report").distinct().count() == 10
    assert main(["report", "no_such_table", "--warehouse", root]) == 1
    out = os.path.join(scratch, "top")
    assert main(["report", "top_creators", "--data", folder, "--out", out]) == 0
    assert frames.spark_rows(spark.read.parquet(out)) == frames.spark_rows(catalog.top_creators(spark, folder))
    assert main(["report", "quality_report", "--data", folder, "--out", os.path.join(scratch, "checks")]) == 2
    assert spark.read.parquet(os.path.join(scratch, "checks")).count() == 6
    assert main(["report", "quality_report", "--warehouse", root]) == 2
    assert main(["report", "no_such_report", "--data", folder]) == 1
