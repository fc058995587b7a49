"""Campaigns, offers, scores and the published mart held against built events, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from subscriber_mart.plans import evaluation


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 9, day, hour, minute)


def tables(spark, **found) -> str:
    top = tempfile.mkdtemp(prefix="subscriber-mart-evaluation-")
    for name, (rows, schema) in found.items():
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(top, f"{name}.parquet"))
    return top


def snapshot() -> tuple[list, str]:
    held = [(1, 1), (2, 1), (1, 10), (2, 10), (5, 10), (1, 20), (3, 20)]
    return ([(s, 20260900 + day, "PREPAID", "ACTIVE", 8, 0, 1, at(day, 3)) for s, day in held],
            "subscriber_id long, snap_key int, segment string, status string, plan_id long, balance int, account_id long, loaded_at timestamp_ntz")


def test_funnel_counts_steps_only_after_the_one_they_follow(spark):
    # E-mail events and answers made up for the test.
    mail = [("C1", 1, "open", at(1, 9)), ("C1", 1, "sent", at(1, 10)), ("C1", 1, "click", at(1, 11)), ("C1", 1, " Open", at(1, 12)),
            ("C1", 2, "sent", at(1, 10)), ("C1", 2, "open", at(1, 10)), ("C1", 2, "click", at(1, 10)), ("C1", 3, "open", at(1, 10)),
            (None, 1, "sent", at(1, 10))]
    answers = [("C1", 1, "accepted ", at(1, 10)), ("C1", 2, "ACCEPTED", at(1, 9)), ("C1", 2, "DECLINED", at(1, 11)), ("C1", 3, "ACCEPTED", at(1, 11))]
    root = tables(spark, email_activity=(mail, "campaign_code string, subscriber_id long, event_type string, event_ts timestamp_ntz"),
                  campaign_responses=(answers, "campaign_code string, subscriber_id long, outcome string, contact_ts timestamp_ntz"))
    assert [tuple(r) for r in evaluation.campaign_funnel(spark, root).collect()] == [("C1", 2, 2, 1, 2, 1)]


def test_offer_windows_hold_their_start_and_not_their_end(spark):
    drops = [("f", 7, 5, at(10, 13)), ("f", 7, 5, at(10, 12)), ("f", 8, 5, at(10, 12))]
    topups = [(1, 7, at(3, 12), 1), (1, 7, at(3, 12), 1), (2, 7, at(3, 11, 59), 8), (3, 7, at(10, 12), 2), (4, 7, at(11), -1), (5, 7, at(17, 12), 4)]
    root = tables(spark, offer_drops=(drops, "drop_file string, subscriber_id long, offer_id long, dropped_at timestamp_ntz"),
                  recharge_events=([(*r[:3], Decimal(r[3])) for r in topups], "recharge_id long, subscriber_id long, recharge_ts timestamp_ntz, amount decimal(18,2)"))
    assert [tuple(r) for r in evaluation.offer_topup_effect(spark, root).collect()] == [(5, 2, 1, Decimal("1.00"), Decimal("1.00"))]


def test_backtest_counts_scored_subscribers_of_the_base(spark):
    # Subscriber 3 is not in the base when scored; for the last score no snapshot is late enough.
    asked = [(1, 1, at(2), "1"), (2, 2, at(2), "0.95"), (3, 3, at(2), "0.95"), (4, 1, at(10), "0.1")]
    root = tables(spark, base_snapshot=snapshot(), model_scores=(
        [(i, s, "churn_v3", t, f'{{"score": {x}}}', 200) for i, s, t, x in asked],
        "payload_id long, subscriber_id long, model_name string, requested_at timestamp_ntz, payload string, http_status int"))
    assert [tuple(r) for r in evaluation.churn_score_backtest(spark, root).collect()] == [(9, 2, 1, 0.5)]


def test_reconciliation_names_what_differs(spark):
    mart = [(1, "PREPAID", "ACTIVE", 9), (4, "PREPAID", "ACTIVE", 8), (5, "PREPAID", " active", 8)]
    root = tables(spark, base_snapshot=snapshot(), mart_current=(
        [(*r, dt.date(2026, 9, 19)) for r in mart], "subscriber_id long, susc_mkt string, status string, plan_id long, data_dt date"))
    got = {r.subscriber_id: (r.finding, r.mart_plan_id, r.snapshot_plan_id) for r in evaluation.mart_reconciliation(spark, root).collect()}
    assert got == {1: ("changed", 9, 8), 2: ("missing", None, 8), 4: ("left_over", 8, None)}
