"""The refresh flows on small built tables, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from subscriber_mart.operators import scores
from subscriber_mart.plans import prepaid, refresh
from subscriber_mart.plans.common import newest_staged_day

T0 = dt.datetime(2026, 10, 30, 6)
# (subscriber, day key, account, segment, status, plan, balance, load hour)
SNAPSHOT = [
    (1, 20261028, 10, "FIXED", "ACTIVE", 7, 5, 0),
    (1, 20261029, 10, " fixed", "active ", 7, 6, 0),
    (2, 20261029, 10, "POSTPAID", "ACTIVE", 7, 4, 0),
    (3, 20261029, 30, "PREPAID", "ACTIVE", 8, 2, 0),
    (3, 20261029, 30, None, "ACTIVE", 8, 2, 1),  # a later row without a segment
    (4, 20261030, 40, "FIXED", "ACTIVE", 7, 1, 0),
    (4, 20261030, 40, "POSTPAID", "ACTIVE", 7, 1, 1),  # corrected: the day has no staged FIXED row
]


@pytest.fixture(scope="module")
def root(spark, tiny):
    """The small tables with a built snapshot and built responses in place of their own."""
    top = tempfile.mkdtemp(prefix="subscriber-mart-flows-")
    for name in os.listdir(tiny):
        if name not in ("base_snapshot.parquet", "campaign_responses.parquet"):
            os.symlink(os.path.join(tiny, name), os.path.join(top, name))
    snap = spark.read.parquet(os.path.join(tiny, "base_snapshot.parquet"))
    rows = spark.createDataFrame(
        [(*r[:7], T0 + dt.timedelta(hours=r[7])) for r in SNAPSHOT],
        "subscriber_id long, snap_key int, account_id long, segment string, status string, plan_id long, balance int, loaded_at timestamp_ntz",
    )
    columns = [(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in snap.schema]
    rows.select(columns).write.parquet(os.path.join(top, "base_snapshot.parquet"))
    lines = spark.read.parquet(os.path.join(tiny, "campaign_responses.parquet"))
    # Responses made up for the test: two deliveries of response 1, one of response 2, one without an outcome.
    sent = spark.createDataFrame(
        [(i, "collections_postpaid", day, f"collections_postpaid_{day:%Y%m%d}.csv", 2, T0, outcome)
         for i, day, outcome in ((1, dt.date(2026, 10, 1), "Accepted "), (1, dt.date(2026, 10, 2), "Accepted "),
                                 (2, dt.date(2026, 10, 2), "declined"), (3, dt.date(2026, 10, 1), None))],
        "response_id long, feed string, delivery_dt date, file_name string, subscriber_id long, contact_ts timestamp_ntz, outcome string",
    )
    columns = [(F.col(f.name) if f.name in sent.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in lines.schema]
    sent.select(columns).write.parquet(os.path.join(top, "campaign_responses.parquet"))
    return top


def test_newest_day_steps_back_when_a_correction_moved_its_rows(spark, root):
    snap = spark.read.parquet(os.path.join(root, "base_snapshot.parquet"))
    day, rows = newest_staged_day(snap, "FIXED")
    assert day == dt.date(2026, 10, 29) and rows.count() == 3
    assert "EqualTo(snap_key,20261029)" in rows._jdf.queryExecution().toString()
    day, rows = newest_staged_day(snap, "FIXED", up_to=dt.date(2026, 10, 1))
    assert day is None and rows.count() == 0


def test_fixed_refresh_stands_in_for_a_missing_day(spark, root):
    out = refresh.fixed_line_refresh(spark, root, dt.date(2026, 11, 2)).collect()
    assert [(r.subscriber_id, r.data_dt, r.stale, r.postpaid_lines, r.responses) for r in out] == [(1, dt.date(2026, 10, 31), True, 1, 0)]
    out = refresh.fixed_line_refresh(spark, root, dt.date(2026, 10, 31)).collect()
    assert [(r.subscriber_id, r.data_dt, r.stale) for r in out] == [(1, dt.date(2026, 10, 29), False)]


def test_postpaid_campaign_refresh_counts_every_delivery_once(spark, root):
    out = refresh.postpaid_campaign_refresh(spark, root).collect()
    assert [(r.subscriber_id, r.data_dt, r.responses) for r in out] == [(4, dt.date(2026, 10, 30), 0)]
    history = refresh.feedback_daily_load(spark, root, "POSTPAID").collect()
    assert sorted((r.response_id, r.delivery_dt.day, r.outcome) for r in history) == [(1, 1, "ACCEPTED"), (2, 2, "DECLINED")]


def test_postpaid_plan_refresh_publishes_and_backs_up(spark, root):
    got = {r.output: r.rows for r in refresh.postpaid_plan_refresh(spark, root).collect()}
    assert got["published_postpaid"] == 1 and got["status_history"] == 2 and got["backup_base_snapshot"] == len(SNAPSHOT)


def test_prepaid_refresh_keeps_corrected_rows_and_reruns_unchanged(spark, root):
    store = tempfile.mkdtemp(prefix="subscriber-mart-flows-")
    first, again = ({r.output: (r.data_dt, r.row_count) for r in prepaid.refresh_prepaid(spark, root, store).collect()} for _ in range(2))
    assert first == again and first["landing"] == (dt.date(2026, 10, 29), 1) and first["status_history"][1] == 1


def test_scores_reject_text_after_the_object_and_loose_numbers(spark):
    # Payloads made up for the test.
    payloads = ['{"score":0.3}', '{"score":"0.3"}', '{"score":0.3} xyz', '{"score":"0.3d"}', '{"score":0.3', None]
    df = spark.createDataFrame([(i, 1, p, 200) for i, p in enumerate(payloads)], "payload_id long, subscriber_id long, payload string, http_status int")
    got = {r.payload_id: r.reason for r in scores.parse_payloads(df).collect()}
    assert got == {0: None, 1: None, 2: "bad_json", 3: "bad_score", 4: "bad_json", 5: "bad_json"}
