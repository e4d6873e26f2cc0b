"""Repaired staging tables pass the checks, keep one row per key and lose nothing."""

from __future__ import annotations

import json
import os
from collections import Counter

import frames
from ripplestat.plans import repair
from ripplestat.sources.schemas import STAGING_KEYS, STAGING_TABLES
from ripplestat.sources.warehouse import Warehouse


def test_repair_keeps_one_row_per_key_and_stores_the_rest(spark, scratch):
    folder = frames.data_dir("odd")
    warehouse = Warehouse.create(spark, os.path.join(scratch, "wh"), {n: os.path.join(folder, f"{n}.parquet") for n in STAGING_TABLES})
    before = warehouse.snapshot()
    after, report = repair.repair_staging(warehouse)
    assert all(r.passed for r in report.collect()) and report.count() == 6
    counts = {r.table_name: r for r in repair.repair_counts(warehouse, before, after).collect()}
    removed = warehouse.table(repair.REMOVED).collect()
    for name in STAGING_TABLES:
        keys, old, new = STAGING_KEYS[name], warehouse.table(name, before).collect(), warehouse.table(name, after).collect()
        with_id = [r for r in old if r[keys[0]] is not None]
        full = [tuple(r[k] for k in keys) for r in with_id]
        free = sum(None in k for k in full)
        assert len(new) == len({k for k in full if None not in k}) + free
        assert not Counter(map(tuple, new)) - Counter(map(tuple, old))
        row = counts[name]
        assert (row.rows_before, row.rows_without_id, row.surplus_rows, row.rows_after) == (
            len(old), len(old) - len(with_id), len(with_id) - len(new), len(new))
        gone = [json.loads(r.row) for r in removed if r.table_name == name]
        assert len(gone) == row.rows_without_id + row.surplus_rows and all(set(g) == set(old[0].asDict()) for g in gone)
    again, _ = repair.repair_staging(warehouse)
    assert all(r.rows_before == r.rows_after for r in repair.repair_counts(warehouse, after, again).collect())
