"""JSON Lines parsing with quarantine, and schema inference of the feed lines.

The lines below are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import json

import frames
import infer_brute
from ripplestat.plans import catalog

GOOD = '{"user_id": 5, "username": "caf\\u00e9", "age": 42, "posts": [{"post_id": 7, "shares": 3}]}'
LINES = [
    (1, "f1", 0, GOOD),
    (2, "f1", 1, "\ufeff" + GOOD),
    (3, "f1", 2, '  {"user_id": 6, "extra": {"deep": true}}  '),
    (4, "f1", 3, '{"user_id": 8, "username": "trunc'),
    (5, "f1", 4, ""),
    (6, "f1", 5, "   "),
    (7, "f1", 6, "null"),
    (8, "f1", 7, "[]"),
    (9, "f1", 8, "{not json}"),
    (10, "f1", 9, '{"user_id": 9, "posts": {"post_id": 1}}'),
    (11, "f2", 0, '{"user_id": 10} trailing'),
    (12, "f2", 1, '[{"user_id": 11}]'),
    (13, "f2", 2, '{"user_id": 1}] rubbish'),
    (14, "f2", 3, '{"user_id": 2}], [{}'),
    (15, "f2", 4, '{"user_id": 2}, "more": {}'),
    (16, "f2", 5, '{"user_id": 2}}'),
    (17, "f2", 6, '{"user_id": 2},'),
    (18, "f2", 7, '{"user_id": 12, "name": {"first": "A"}}'),
    (19, "f2", 8, '{"user_id": 12, "posts": [{"post_id": 1, "tags": ["a", ["b"]]}]}'),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "line_id long, feed_file string, line_no int, body string")


def _fits(value, kind) -> bool:
    """Whether a JSON value fits a part of the raw schema, stated in plain Python."""
    from pyspark.sql import types as T

    if value is None:
        return True
    if isinstance(kind, T.StructType):
        return isinstance(value, dict) and all(_fits(value.get(f.name), f.dataType) for f in kind.fields)
    if isinstance(kind, T.ArrayType):
        return isinstance(value, list) and all(_fits(v, kind.elementType) for v in value)
    if isinstance(kind, T.StringType):
        return not isinstance(value, (dict, list))
    return isinstance(value, int) and not isinstance(value, bool) and -2**63 <= value < 2**63


def test_line_report_equals_plain_parsing(spark):
    from ripplestat.sources.schemas import RAW_FEED_SCHEMA

    texts = [f.name for f in RAW_FEED_SCHEMA.fields if f.name not in ("user_id", "posts")]
    for scale in ("sf0.1", "odd"):
        folder = frames.data_dir(scale)
        rows = catalog.read_feed_json(spark, folder).collect()
        bodies = {r.line_id: r.body for r in catalog.table(spark, folder, "feed_json").collect()}
        assert sorted(r.line_id for r in rows) == sorted(bodies)
        for r in rows:
            text = bodies[r.line_id].strip(infer_brute.WHITE).removeprefix(infer_brute.BOM).strip(infer_brute.WHITE)
            record = infer_brute.one_object(text)
            want = "not_json_object" if record is None else None if _fits(record, RAW_FEED_SCHEMA) else "schema_mismatch"
            assert r.reason == want, (scale, r.line_id, text[:200])
            if want:
                assert r.body == bodies[r.line_id] and r.user_id is None and r.post_count is None
                continue
            # Numbers keep the letters they were sent with.
            sent = json.loads(text, parse_int=str, parse_float=str)
            posts = record.get("posts") or []
            assert r.body is None and r.user_id == record.get("user_id")
            assert [r[name] for name in texts] == [sent.get(name) for name in texts], r.line_id
            assert (r.post_count, r.tag_count, r.comment_count) == (
                len(posts), *(sum(len((p or {}).get(k) or []) for p in posts) for k in ("tags", "comments")))


def test_infer_feed_schema_on_feed(spark):
    got = {r.field_path: r.inferred_type for r in catalog.infer_feed_schema(spark, frames.data_dir("odd")).collect()}
    assert got["posts[].comments[].user_id"] == "bigint"
    assert got["posts[].tags[]"] == "string"
    assert got["posts[]"] == "struct" and got["posts"] == "array"


def test_infer_feed_schema_matches_brute_force(spark):
    for scale in ("sf0.001", "sf0.01", "sf0.1", "odd"):
        folder = frames.data_dir(scale)
        bodies = [r.body for r in catalog.table(spark, folder, "feed_json").select("body").collect()]
        got = {r.field_path: r.inferred_type for r in catalog.infer_feed_schema(spark, folder).collect()}
        assert got == infer_brute.infer(bodies), scale
