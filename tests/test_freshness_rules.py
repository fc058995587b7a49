"""Truth tables of the freshness codes, the refresh action, replication lag and the cutoff."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import default_watermark, format_day, parse_day, parse_day_key, past_cutoff
from subscriber_mart.operators import freshness as fr


def d(day):
    return None if day is None else dt.date(2024, 1, day)


# source day, target day (January 2024), then expected newer, status, expected-style status,
# caught up and lag days, with as_of the 31st and a lag of one day.
CASES = [
    (30, 29, 1, 1, 1, False, 1),
    (30, 30, 0, 2, 2, True, 0),
    (28, 28, 0, 0, 0, True, 0),
    (29, 27, 1, 1, 0, False, 2),
    (31, 30, 1, 1, 2, False, 1),
    (29, 30, 0, 2, 2, True, 0),
    (30, 31, 0, 0, 1, True, 0),
    (30, None, 1, 1, 1, False, None),
    (None, 30, 0, 2, 2, True, 0),
    (None, None, 0, 0, 0, True, 0),
]


def test_freshness_truth_table(spark):
    rows = [(d(s), d(t), n, st, ex, cu, lag) for s, t, n, st, ex, cu, lag in CASES]
    df = spark.createDataFrame(rows, "s date, t date, n int, st int, ex int, cu boolean, lag int")
    expected = F.lit(dt.date(2024, 1, 30))
    caught_up, lag = fr.replication_lag(F.col("s"), F.col("t"))
    out = df.select(
        "*",
        fr.freshness_newer(F.col("s"), F.col("t")).alias("n2"),
        fr.freshness_status(F.col("s"), F.col("t"), expected).alias("st2"),
        fr.freshness_expected(F.col("s"), F.col("t"), expected).alias("ex2"),
        caught_up.alias("cu2"),
        lag.alias("lag2"),
    ).collect()
    for r in out:
        assert (r.n2, r.st2, r.ex2, r.cu2, r.lag2) == (r.n, r.st, r.ex, r.cu, r.lag), r


@pytest.mark.parametrize(
    "status,clock,action",
    [
        (1, "14:00", "full"), (1, "16:00", "full"),
        (0, "14:00", "wait"), (0, "16:00", "derived_only"),
        (2, "14:00", "derived_only"), (2, "16:00", "derived_only"),
        (None, "14:00", "error"), (None, "16:00", "derived_only"),
        (7, "14:00", "error"), (7, "16:00", "derived_only"),
    ],
)
def test_refresh_action(spark, status, clock, action):
    hh, mm = (int(x) for x in clock.split(":"))
    df = spark.createDataFrame([(status, dt.datetime(2024, 1, 31, hh, mm))], "status int, now timestamp_ntz")
    assert df.select(fr.refresh_action(F.col("status"), F.col("now"), "15:00")).first()[0] == action


def test_cutoff_is_strict_and_per_day(spark):
    ts = [
        (dt.datetime(2024, 1, 31, 15, 0, 0), False),
        (dt.datetime(2024, 1, 31, 15, 0, 0, 1), True),
        (dt.datetime(2024, 2, 1, 0, 0, 0), False),
        (dt.datetime(2024, 1, 31, 14, 59, 59, 999999), False),
    ]
    df = spark.createDataFrame(ts, "ts timestamp_ntz, want boolean")
    for r in df.select("want", past_cutoff("ts", "15:00").alias("got")).collect():
        assert r.got == r.want


def test_day_keys(spark):
    keys = [("20261031", dt.date(2026, 10, 31)), ("20260931", None), ("0", None), ("2026101", None), ("20240230", None),
            ("0000-00-00", None), ("20240229", dt.date(2024, 2, 29)), (None, None)]
    df = spark.createDataFrame(keys, "k string, want date")
    for r in df.select("want", parse_day_key("k").alias("got")).collect():
        assert r.got == r.want
    iso = spark.createDataFrame([("2024-01-05",), ("0000-00-00",), ("20240105",)], "k string")
    assert [r[0] for r in iso.select(parse_day("k")).collect()] == [dt.date(2024, 1, 5), None, dt.date(2024, 1, 5)]


def test_format_and_default(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (None,)], "d date")
    got = df.select(format_day("d", "iso"), format_day("d", "compact"), default_watermark("d", "0000-00-00")).collect()
    assert tuple(got[0]) == ("2024-01-05", "20240105", "2024-01-05")
    assert tuple(got[1]) == (None, None, "0000-00-00")


def test_segment_watermarks_keep_absent_segments(spark):
    df = spark.createDataFrame([("FIXED", dt.date(2024, 1, 3)), ("FIXED", dt.date(2024, 1, 5)), ("OTHER", dt.date(2024, 1, 9))], "segment string, day date")
    got = {r.segment: r.watermark for r in fr.segment_watermarks(df, "day", "segment").collect()}
    assert got == {"FIXED": dt.date(2024, 1, 5), "POSTPAID": None, "PREPAID": None}
