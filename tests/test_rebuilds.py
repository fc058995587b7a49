"""Running totals see no later facts, plan terms follow their dates, releases switch as a whole."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from subscriber_mart.operators import rate_plans
from subscriber_mart.operators.timeline import as_known
from subscriber_mart.sources import releases


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def test_rows_know_only_facts_up_to_their_day(spark):
    rows = spark.createDataFrame([(1, day(2), "a"), (1, day(5), "b"), (1, day(9), "c"), (2, day(5), "d"), (None, day(5), "e")], "subscriber_id long, data_dt date, name string")
    facts = spark.createDataFrame([(1, day(2), 3), (1, day(4), 4), (1, day(6), 5), (3, day(1), 7)], "subscriber_id long, data_dt date, _n int")
    totals = {"known": F.sum("_n"), "recent": (F.sum("_n"), 3)}
    got = {r.name: (r.known, r.recent) for r in as_known(rows, [facts], totals).collect()}
    assert got == {"a": (3, 3), "b": (7, 4), "c": (12, None), "d": (None, None), "e": (None, None)}
    early = as_known(rows, [facts.filter(F.col("data_dt") <= F.lit(day(5)))], totals).filter("name in ('a', 'b')").collect()
    assert {r.name: (r.known, r.recent) for r in early} == {"a": got["a"], "b": got["b"]}


def test_plan_terms_hold_from_their_date(spark):
    at = dt.datetime(2024, 1, 1)
    feed = spark.createDataFrame([(1, 1, day(1), at, 10), (1, 2, day(5), at, 20), (1, 2, day(5), at + dt.timedelta(1), 15), (1, 1, day(7), at, 99)],
                                 "plan_id long, version int, effective_from date, loaded_at timestamp_ntz, monthly_fee int")
    rows = spark.createDataFrame([(1, day(d)) for d in (4, 5, 8)] + [(2, day(5)), (None, day(5)), (1, dt.date(2023, 1, 1))], "plan_id long, data_dt date")
    got = sorted(((r.plan_id or 0, r.data_dt, r.plan_version, r.plan_fee) for r in rate_plans.with_plan_terms(rows, rate_plans.plan_terms(feed)).collect()), key=str)
    assert got == [(0, day(5), None, None), (1, dt.date(2023, 1, 1), None, None), (1, day(4), 1, 10), (1, day(5), 2, 15), (1, day(8), 2, 15), (2, day(5), None, None)]


def test_readers_keep_the_old_release_until_the_new_one_is_whole(spark):
    store = tempfile.mkdtemp(prefix="subscriber-mart-test-")
    assert releases.current_release(spark, store) == (0, None)
    releases.publish_release(spark, store, day(1), {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception):
        releases.publish_release(spark, store, day(2), {"a": spark.range(5), "b": spark.range(1).select(F.raise_error(F.lit("stopped")).alias("id"))})
    assert [releases.read_release(spark, store, t).count() for t in "ab"] == [1, 2]
    releases.publish_release(spark, store, day(2), {"a": spark.range(3), "b": spark.range(4)})
    assert [releases.read_release(spark, store, t).count() for t in "ab"] == [3, 4] and releases.current_release(spark, store) == (2, day(2))
