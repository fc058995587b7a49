"""Snapshot reports, replays and incremental loads on small built tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
from decimal import Decimal

import pytest

from subscriber_mart.plans import loads, profiles, snapshots
from subscriber_mart.plans.status_versions import merge_load
from subscriber_mart.streaming import events


def at(month: int, day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, minute)


SNAPSHOT = [
    (1, 20260901, "ACTIVE", "FIXED", 1, 5, at(9, 2, 3)),
    (1, 20260901, "ACTIVE", "FIXED", 1, 5, at(9, 2, 3)),  # an exact repeat
    (2, 20260901, "ACTIVE", " fixed ", 1, -1, at(9, 3)),  # late by the minute
    (3, 20260901, None, "PREPAID", 9, 0, at(9, 2, 3)),
    (1, 20260902, "ACTIVE", "OTHER", 1, 5, at(9, 2, 23)),  # corrected by the next row
    (1, 20260902, "ACTIVE", "FIXED", 2, 5, at(9, 3, 3)),
    (2, 20260904, "ACTIVE", "FIXED", None, 5, at(9, 5, 3)),  # no snapshot on the third
    (3, 20260904, "ACTIVE", "PREPAID", 8, 5, at(9, 8, 5, 30)),
]
PLANS = [(1, 1, 10, at(1, 1)), (1, 2, 12, at(1, 1)), (2, 1, 20, at(1, 1)), (8, 1, 5, at(1, 1))]
# (recharge, day key, landed): loads run at 06:00 from the 2nd to the 5th and replace two days each.
RECHARGES = [
    (1, 20260730, at(7, 31)), (1, 20260730, at(7, 31)),
    (2, 20260730, at(8, 2, 7)),  # after the only load that covers its day
    (3, 20260801, at(8, 2, 10)),
    (4, 20260801, at(8, 3, 7)),  # after the last load that covers its day
    (5, 20260804, at(8, 5, 5)),
    (6, 20260805, at(8, 5, 5)),  # its day is not over at the last load
    (7, 20260230, at(7, 31)),  # not a real day
]
EVENTS = [
    (1, at(7, 30), " Open ", at(7, 30)), (2, at(7, 1), "click", at(8, 2)), (2, at(7, 1), "click", at(8, 2)),
    (3, at(8, 3), "open", at(8, 3, 23, 59)), (4, at(8, 3), "open", at(8, 4)),
]


@pytest.fixture(scope="module")
def root(spark):
    top = tempfile.mkdtemp(prefix="subscriber-mart-history-")
    none = (None,) * 5

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(top, f"{name}.parquet"))

    write("base_snapshot", [(*r[:6], *none, r[6]) for r in SNAPSHOT],
          "subscriber_id long, snap_key int, status string, segment string, plan_id long, balance int, account_id long, "
          "msisdn string, activation_date date, customer_name string, email string, loaded_at timestamp_ntz")
    write("rate_plans", [(p, v, f"plan {p}", "FIXED", Decimal(fee), 1, dt.date(2026, 1, 1), None, t) for p, v, fee, t in PLANS],
          "plan_id long, version int, plan_name string, segment string, monthly_fee decimal(18,2), data_gb int, effective_from date, "
          "description string, loaded_at timestamp_ntz")
    write("recharge_events", [(i, 7, key, at(8, 1), Decimal(5), "APP", t) for i, key, t in RECHARGES],
          "recharge_id long, subscriber_id long, day_key int, recharge_ts timestamp_ntz, amount decimal(18,2), channel string, loaded_at timestamp_ntz")
    write("email_activity", [(i, 7, t, kind, "C1", got) for i, t, kind, got in EVENTS],
          "event_id long, subscriber_id long, event_ts timestamp_ntz, event_type string, campaign_code string, received_at timestamp_ntz")
    return top


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def day(n: int) -> dt.date:
    return dt.date(2026, 9, n)


def test_replay_counts_who_joined_and_left(spark, root):
    assert rows(snapshots.mart_backfill_replay(spark, root)) == [
        (day(1), "FIXED", 2, 2, 0), (day(1), "PREPAID", 1, 1, 0), (day(2), "FIXED", 1, 0, 1),
        (day(4), "FIXED", 1, 1, 1), (day(4), "PREPAID", 1, 0, 0)]


def test_quality_profile(spark, root):
    assert rows(snapshots.snapshot_quality_profile(spark, root)) == [
        (20260901, 4, 1, 3, 0, 0, 0, 1, 1), (20260902, 2, 0, 1, 1, 0, 1, 0, 0), (20260904, 2, 0, 2, 0, 0, 0, 0, 0)]


def test_late_rows_start_with_the_second_day(spark, root):
    assert rows(snapshots.late_snapshot_rows(spark, root)) == [(20260901, 1, 1, 48), (20260904, 1, 1, 101)]


def test_completeness_compares_with_the_last_day_that_arrived(spark, root):
    assert rows(snapshots.snapshot_day_completeness(spark, root)) == [
        (day(1), 3, False, None, None), (day(2), 1, False, 3, -2), (day(3), 0, True, 1, None), (day(4), 2, False, 1, 1)]


def test_plan_changes_take_fees_of_the_latest_version(spark, root):
    assert rows(profiles.rate_plan_changes(spark, root)) == [
        (1, day(2), 1, 2, Decimal("12.00"), Decimal("20.00"), Decimal("8.00")), (3, day(4), 9, 8, None, Decimal("5.00"), None)]


def test_reload_keeps_rows_visible_to_the_last_load_of_their_day(spark, root):
    out = loads.recharge_late_reload(spark, root, window=2, days=(dt.date(2026, 8, 2), dt.date(2026, 8, 5)))
    assert sorted(r.recharge_id for r in out.collect()) == [1, 3, 5]


def test_event_copy_takes_each_event_received_by_the_last_load(spark, root):
    out = loads.email_event_copy(spark, root, days=(dt.date(2026, 8, 1), dt.date(2026, 8, 3)))
    assert sorted((r.event_id, r.event_type) for r in out.collect()) == [(1, "open"), (2, "click"), (3, "open")]


def test_recharge_stream_counts_a_late_file_and_sets_late_rows_aside(spark):
    run = tempfile.mkdtemp(prefix="subscriber-mart-recharges-")
    inbox, counted, late, checkpoint = (os.path.join(run, k) for k in ("inbox", "counted", "late", "checkpoint"))
    schema = "recharge_id long, subscriber_id long, day_key int, recharge_ts timestamp_ntz, amount decimal(18,2), channel string, loaded_at timestamp_ntz"
    first = [(1, 7, 20260901, at(9, 1), Decimal(5), " app ", at(9, 1, 1)), (2, 7, 20260901, at(9, 1), Decimal(5), "APP", at(9, 3, 1)),
             (3, 7, 20260931, at(9, 1), Decimal(5), "APP", at(9, 1, 1))]
    # The second file repeats recharge 1 and brings recharge 4, landed in time, a batch late.
    second = [first[0], (4, 8, 20260901, at(9, 1), Decimal(3), None, at(9, 1, 1)), (5, 8, 20260901, at(9, 1), Decimal(2), "App", at(9, 1, 1))]
    for i, batch in enumerate((first, second)):
        df = spark.createDataFrame(batch, schema)
        df.coalesce(1).write.parquet(os.path.join(inbox, f"a={i}"))
        events.recharge_stream(spark, inbox, df.schema, counted, late, checkpoint).awaitTermination()
    assert rows(events.recharge_daily_totals(spark.read.parquet(counted))) == [
        (day(1), "APP", 2, Decimal("7.00"), 2), (day(1), "UNKNOWN", 1, Decimal("3.00"), 1)]
    assert [r.recharge_id for r in spark.read.parquet(late).collect()] == [2]


def test_a_load_merges_without_gathering_the_open_intervals(spark, tmp_path, capsys):
    day = lambda n: dt.date(2026, 10, n)
    schema = "subscriber_id long, snap_day date, status string, loaded_at timestamp"
    open_runs = spark.createDataFrame([(1, "A", day(1), day(2)), (2, "A", day(1), day(2)), (3, "B", day(1), day(1))], "subscriber_id long, status string, valid_from date, last_day date")
    before = spark.createDataFrame([(1, day(1), "A", at(10, 1)), (1, day(2), "A", at(10, 2)), (2, day(1), "A", at(10, 1)), (2, day(2), "A", at(10, 2)), (3, day(1), "B", at(10, 1))], schema)
    new = spark.createDataFrame([(1, day(3), "B", at(10, 3)), (2, day(2), "B", at(10, 3))], schema)  # a new day, and a correction
    open_runs.write.parquet(stored := str(tmp_path / "open"))
    merged = merge_load(spark.read.parquet(stored), new, before)
    merged.explain()
    assert not re.search("BroadcastHashJoin.*Outer", capsys.readouterr().out)
    assert {tuple(r) for r in merged.collect()} == {
        ("open", 1, "B", day(3), None, day(3)), ("held", 1, "B", day(3), None, None), ("gone", 1, "A", day(1), None, None), ("held", 1, "A", day(1), day(3), None),
        ("open", 2, "B", day(2), None, day(2)), ("held", 2, "B", day(2), None, day(2)), ("gone", 2, "A", day(1), None, None), ("held", 2, "A", day(1), day(2), day(2)),
        ("open", 3, "B", day(1), None, day(1))}
