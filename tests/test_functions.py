"""Column functions: text parsing, exact rounding and wall clocks."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from ripplestat.functions import (
    hour_of_day,
    parse_int_text,
    parse_time_text,
    round_ratio,
    weekday_name,
)

UTC = dt.timezone.utc


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_parse_int_text(spark):
    cases = {
        " 42 ": 42, "25.7": 25, "1e2": 100, "-3.9": -3, "+7": 7, ".5": 0, "3.0": 3, "\t8\n": 8,
        "n/a": None, "": None, "unknown": None, "NaN": None, "Infinity": None, "0x10": None,
        "12d": None, "99999999999": None, "2147483647": 2147483647, "-2147483648": -2147483648,
        "2147483648": None, "1e10": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", parse_int_text(F.col("v")).alias("r")).collect()
    got = {r.v: r.r for r in rows}
    assert got == cases


def test_parse_time_text(spark):
    cases = {
        "2024-03-04T09:15:00": dt.datetime(2024, 3, 4, 9, 15, tzinfo=UTC),
        "2024-03-04 09:15:00": dt.datetime(2024, 3, 4, 9, 15, tzinfo=UTC),
        "2024-03-04T09:15:00Z": dt.datetime(2024, 3, 4, 9, 15, tzinfo=UTC),
        "2024-03-04T09:15:00+02:00": dt.datetime(2024, 3, 4, 7, 15, tzinfo=UTC),
        "2024-03-04T09:15:00.250-01:30": dt.datetime(2024, 3, 4, 10, 45, 0, 250000, tzinfo=UTC),
        " 2024-03-04 ": dt.datetime(2024, 3, 4, tzinfo=UTC),
        "2024-13-45T99:00:00": None, "yesterday": None, "NaN": None, "": None,
        "1733011200": None, "31/12/2024 10:00": None, "2024-03-04T09:15": None,
        "2024-03-04  09:15:00": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", F.unix_micros(parse_time_text(F.col("v"))).alias("r")).collect()
    got = {r.v: r.r for r in rows}
    want = {k: None if v is None else int(v.timestamp() * 1_000_000) for k, v in cases.items()}
    assert got == want


def test_parse_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = _one(spark, lambda c: F.unix_micros(parse_time_text(c)), "2024-03-04T09:15:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2024, 3, 4, 9, 15, tzinfo=UTC).timestamp() * 1_000_000)


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**6, 10**6), rng.randint(1, 2000)) for _ in range(3000)]
    pairs += [(1, 200), (201, 200), (-1, 200), (5, 1000), (1, 8), (0, 3), (-201, 200)]
    df = spark.createDataFrame(pairs, "t long, n long")
    got = [r.r for r in df.select(round_ratio(F.col("t"), F.col("n")).alias("r")).collect()]
    for (t, n), r in zip(pairs, got):
        q = (Decimal(abs(t)) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert r == float(q if t >= 0 else -q), (t, n, r)
    assert df.select(round_ratio(F.lit(3), F.lit(0)).alias("r")).first().r is None


def test_clock_matches_python(spark):
    rng = random.Random(3)
    stamps = [dt.datetime(2023, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=rng.randint(0, 3 * 365 * 86400))
              for _ in range(500)]
    stamps += [dt.datetime(1969, 12, 31, 23, 30, tzinfo=UTC), dt.datetime(2024, 4, 25, 21, 59, tzinfo=UTC),
               dt.datetime(2024, 4, 25, 22, 0, tzinfo=UTC), dt.datetime(2024, 10, 31, 20, 59, tzinfo=UTC),
               dt.datetime(2024, 10, 31, 21, 0, tzinfo=UTC)]
    df = spark.createDataFrame([(int(s.timestamp() * 1_000_000),) for s in stamps], "us long")
    ts = F.timestamp_micros("us")
    rows = df.select(hour_of_day(ts).alias("h"), weekday_name(ts).alias("d"),
                     hour_of_day(ts, "Africa/Cairo").alias("hc")).collect()
    for s, r in zip(stamps, rows):
        assert r.h == s.hour
        assert r.d == s.strftime("%A").ljust(9)
        # Cairo: UTC+3 from 2024-04-25 22:00 UTC to 2024-10-31 21:00 UTC, UTC+2 otherwise (2024 only).
        if s.year == 2024:
            summer = dt.datetime(2024, 4, 25, 22, tzinfo=UTC) <= s < dt.datetime(2024, 10, 31, 21, tzinfo=UTC)
            assert r.hc == (s + dt.timedelta(hours=3 if summer else 2)).hour
    nulls = spark.createDataFrame([(None,)], "t timestamp").select(
        hour_of_day(F.col("t")).alias("h"), weekday_name(F.col("t")).alias("d")).first()
    assert nulls.h is None and nulls.d is None


def test_hours_and_weekdays_are_exact_at_the_ends_of_time(spark):
    times = [("9999-12-31 23:59:59.999999", 23, "Friday"), ("1969-12-31 23:59:59.999999", 23, "Wednesday"),
             ("1969-12-31 00:00:00", 0, "Wednesday"), ("0001-01-01 00:00:00", 0, "Monday")]
    frame = spark.createDataFrame([(t,) for t, _, _ in times], "t string").select("t", F.expr("to_timestamp(t || '+00:00')").alias("ts"))
    got = {r.t: (r.h, r.d) for r in frame.select("t", hour_of_day(F.col("ts")).alias("h"), weekday_name(F.col("ts"), width=0).alias("d")).collect()}
    assert got == {t: (h, d) for t, h, d in times}
