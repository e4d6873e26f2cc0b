"""Queries whose result leaves a choice open, checked against brute force in Python.

Where one key has several candidate rows, the output must be exactly one of
them, whole; everything else is compared exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import frames
from ripplestat.operators import flatten
from ripplestat.plans import catalog
from ripplestat.sources.schemas import COMMENT_COLUMNS, POST_COLUMNS, USER_COLUMNS

SCALES = ["sf0.01", "odd"]


def _tuples(df, cols):
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


@pytest.fixture(scope="module", params=SCALES)
def folder(request):
    return frames.data_dir(request.param)


def _check_one_whole_row_per_key(out, candidates, key_index=0):
    by_key = defaultdict(set)
    for row in candidates:
        by_key[row[key_index]].add(row)
    keys = [row[key_index] for row in out]
    assert len(keys) == len(set(keys))
    assert set(keys) == set(by_key)
    for row in out:
        assert row in by_key[row[key_index]]


def test_extract_users_keeps_one_whole_record_per_user(spark, folder):
    raw = catalog.table(spark, folder, "feed_records")
    out = _tuples(catalog.extract_users(spark, folder), USER_COLUMNS)
    _check_one_whole_row_per_key(out, _tuples(flatten.user_rows(raw), USER_COLUMNS))


def test_extract_posts_keeps_one_whole_element_per_post(spark, folder):
    raw = catalog.table(spark, folder, "feed_records")
    out = _tuples(catalog.extract_posts(spark, folder), POST_COLUMNS)
    _check_one_whole_row_per_key(out, _tuples(flatten.post_rows(raw), POST_COLUMNS))


def test_dedupe_posts_by_key(spark, folder):
    stored = catalog.table(spark, folder, "stg_posts")
    out = _tuples(catalog.dedupe_posts_by_key(spark, folder), POST_COLUMNS)
    _check_one_whole_row_per_key(out, _tuples(stored.where(F.col("post_id").isNotNull()), POST_COLUMNS))


def test_upserts_match_python_merge(spark, folder):
    raw = catalog.table(spark, folder, "feed_records")
    for target_name, columns, extract, query, keep in [
        ("stg_users", USER_COLUMNS, flatten.extract_users, catalog.upsert_users, None),
        ("stg_posts", POST_COLUMNS, flatten.extract_posts, catalog.upsert_posts, {"user_id", "timestamp"}),
    ]:
        target = _tuples(catalog.table(spark, folder, target_name), columns)
        batch = {row[0]: row for row in _tuples(extract(raw), columns)}
        stored_keys = {row[0] for row in target}
        want = []
        for row in target:
            if row[0] is None or row[0] not in batch:
                want.append(row)
            elif keep is None:
                continue
            else:
                new = batch[row[0]]
                want.append(tuple(old if c in keep else b for c, old, b in zip(columns, row, new)))
        if keep is None:
            want += [row for key, row in batch.items() if key in stored_keys]
        want += [row for key, row in batch.items() if key not in stored_keys]
        got = _tuples(query(spark, folder), columns)
        assert Counter(got) == Counter(want), target_name


@pytest.mark.parametrize("nulls_distinct", [True, False])
def test_insert_new_comments_match_python(spark, folder, nulls_distinct):
    target = _tuples(catalog.table(spark, folder, "stg_comments"), COMMENT_COLUMNS)
    batch = _tuples(catalog.extract_comments(spark, folder), COMMENT_COLUMNS)
    query = catalog.insert_new_comments if nulls_distinct else catalog.insert_new_comments_null_safe
    got = Counter(_tuples(query(spark, folder), COMMENT_COLUMNS))
    stored = {(r[0], r[1], r[3]) for r in target}
    added = Counter(got) - Counter(target)
    assert Counter(target) - got == Counter()
    texts = defaultdict(set)
    for r in batch:
        texts[(r[0], r[1], r[3])].add(r[2])
    want_null = Counter()
    for key, text in ((k, r[2]) for r in batch for k in [(r[0], r[1], r[3])]):
        if nulls_distinct and None in key:
            want_null[key + (text,)] += 1
    fresh_keys = {k for k in texts if k not in stored and not (nulls_distinct and None in k)}
    added_keys = Counter()
    for row, n in added.items():
        key = (row[0], row[1], row[3])
        if nulls_distinct and None in key:
            assert want_null[(row[0], row[1], row[3], row[2])] == n
        else:
            assert row[2] in texts[key] and n == 1
            added_keys[key] += 1
    assert set(added_keys) == fresh_keys
    assert sum(want_null.values()) + len(fresh_keys) == sum(added.values())


def test_approximate_counts_stay_within_bounds(spark, folder):
    exact = {r.tag: r.total_posts for r in catalog.tag_analysis(spark, folder).collect()}
    approx = {r.tag: r.approx_posts for r in catalog.approx_tag_reach(spark, folder).collect()}
    assert set(approx) == set(exact)
    for tag, n in exact.items():
        assert abs(approx[tag] - n) <= max(0.1 * n, 2), tag
    exact = {r.location: (r.total_posts, r.active_users) for r in catalog.location_analysis(spark, folder).collect()}
    approx = {r.location: (r.total_posts, r.approx_active_users)
              for r in catalog.approx_location_active_users(spark, folder).collect()}
    assert set(approx) == set(exact)
    for loc, (posts, users) in exact.items():
        assert approx[loc][0] == posts
        assert abs(approx[loc][1] - users) <= max(0.1 * users, 2), loc


def test_top_creators_from_feed_by_brute_force(spark, folder):
    raw = catalog.table(spark, folder, "feed_records")
    users = _tuples(flatten.extract_users(raw), USER_COLUMNS)
    posts = _tuples(flatten.extract_posts(raw), POST_COLUMNS)
    per_user = defaultdict(lambda: [0, 0])
    for p in posts:
        if p[1] is not None:
            score = 2 * p[12] + 3 * p[5] + p[13]
            per_user[p[1]][0] += 1
            per_user[p[1]][1] += score
    rows = [(u[0], u[1], *per_user[u[0]]) for u in users if u[3] is not None]
    rows.sort(key=lambda r: (-r[3], r[0]))
    want = [(i + 1, r[0], r[1], r[2], r[3]) for i, r in enumerate(rows[:10])]
    got = _tuples(catalog.top_creators_from_feed(spark, folder),
                  ["rank", "user_id", "username", "total_posts", "total_engagement_score"])
    assert got == want
