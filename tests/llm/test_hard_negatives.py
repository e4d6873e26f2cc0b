"""Hard negatives against scoring every pair, and how much the sorted lists spare."""

from __future__ import annotations

import numpy as np

from ripplestat.llm import hard_negatives


def every_pair(rows, anchors):
    """What the search promises, by scoring all rows for each anchor."""
    usable = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and None not in vector:
            usable[i] = min(usable.get(i, (label, vector)), (label, vector))
    out = []
    for a in sorted(set(anchors) & set(usable)):
        label, vector = usable[a]
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, l) for i, (l, v) in usable.items() if len(v) == len(vector))
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:5]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out += [(a, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(fits, 1)]
    return sorted(out)


def test_mined_rows_equal_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 60)
    rng = np.random.default_rng(1)
    # Small whole numbers give many equal scores.
    rows = [(i, int(rng.integers(4)), rng.integers(-3, 6, 5).tolist()) for i in range(300)]
    rows += [(300, None, [1] * 5), (301, 1, None), (302, 1, [1, None, 1, 1, 1]), (None, 1, [1] * 5), (303, 1, [5, 5]), (304, 2, [0] * 5),
             (305, 1, []), (10, 0, [9] * 5), rows[20]]
    anchors = [*range(0, 300, 10), 303, 304, 305, 999, None]
    table = spark.createDataFrame([(*r, 1.0) for r in rows], "vec_id long, label int, vector array<long>, rank double")
    ids = spark.createDataFrame([(a,) for a in [*anchors, 10]], "vec_id long")
    got = hard_negatives.mine(spark, table, ids)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in got.collect()) == every_pair(rows, anchors)
    assert hard_negatives.mine(spark, table.limit(0), ids).collect() == []


def test_reading_stops_before_all_candidates_are_scored():
    rng = np.random.default_rng(2)
    points = rng.integers(0, 50, (20_000, 3))
    points[:40] += 200
    lists = hard_negatives.SortedLists(points)
    (rows, scores), = lists.best(np.array([3, 1, 2]), [(-np.inf, np.inf)], 5, np.ones(len(points), bool))
    want = np.lexsort((np.arange(len(points)), -(points @ [3, 1, 2])))[:5]
    assert rows.tolist() == want.tolist() and scores.tolist() == (points[want] @ [3, 1, 2]).tolist()
    assert lists.scored < 1_000
