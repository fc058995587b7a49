"""Operators on small rows built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from subscriber_mart.operators import email, history, offers, rate_plans, recharges, responses, scores
from subscriber_mart.operators.enrichment import account_postpaid
from subscriber_mart.operators.mart import publish_mart, upsert_subscribers
from subscriber_mart.operators.staging import latest_delivery, stage_subscribers

SNAP = (
    "subscriber_id long, snap_key int, account_id long, msisdn string, segment string, status string, plan_id long, "
    "balance decimal(18,2), data_usage_mb decimal(18,2), activation_date date, customer_name string, email string, loaded_at timestamp_ntz"
)


def snap_row(sub, key, status="ACTIVE", seg="FIXED", plan=1, loaded=None, balance=None, account=None):
    loaded = loaded or dt.datetime(2024, 1, 1, 3, 0) + dt.timedelta(days=key % 100)
    return (sub, key, account, None, seg, status, plan, balance, None, None, None, None, loaded)


def test_staging_latest_load_wins_and_normalises(spark):
    rows = [
        snap_row(1, 20240101, " active ", " fixed", loaded=dt.datetime(2024, 1, 2)),
        snap_row(1, 20240101, "SUSPENDED", "FIXED", loaded=dt.datetime(2024, 1, 3)),  # a correction
        snap_row(2, 20240101, "ACTIVE"), snap_row(2, 20240101, "ACTIVE"),  # an exact repeat
        snap_row(3, 20240230, "ACTIVE"),  # not a real day
        snap_row(4, 20240101, "", None),
    ]
    out = {r.subscriber_id: r for r in stage_subscribers(spark.createDataFrame(rows, SNAP)).collect()}
    assert set(out) == {1, 2, 4}
    assert (out[1].status, out[1].segment) == ("SUSPENDED", "FIXED")
    assert out[4].status is None and out[4].segment is None
    again = stage_subscribers(stage_subscribers(spark.createDataFrame(rows, SNAP)).drop("snap_day"))
    assert again.count() == 3


def test_status_history_runs(spark):
    rows = [snap_row(1, 20240101, "A"), snap_row(1, 20240102, "B"), snap_row(1, 20240104, "A"), snap_row(1, 20240105, None),
            snap_row(1, 20240106, None), snap_row(2, 20240102, "A")]
    stg = stage_subscribers(spark.createDataFrame(rows, SNAP))
    got = {(r.subscriber_id, r.valid_from.day): (r.status, r.valid_to.day if r.valid_to else None) for r in history.status_history(stg).collect()}
    assert got == {(1, 1): ("A", 2), (1, 2): ("B", 4), (1, 4): ("A", 5), (1, 5): (None, None), (2, 2): ("A", None)}


def test_churn_and_reactivation(spark):
    # Subscriber 1 leaves after day 2, returns on day 4, leaves again; day 3 has no snapshot at all.
    rows = [snap_row(1, 20240101), snap_row(1, 20240102), snap_row(1, 20240105), snap_row(2, 20240101), snap_row(2, 20240102),
            snap_row(2, 20240104), snap_row(2, 20240105), snap_row(2, 20240106)]
    stg = stage_subscribers(spark.createDataFrame(rows, SNAP))
    churn = sorted((r.subscriber_id, r.last_seen_day.day, r.churn_day.day) for r in history.detect_churn(stg).collect())
    assert churn == [(1, 2, 4), (1, 5, 6)]
    back = [(r.subscriber_id, r.returned_day.day, r.absent_since.day, r.last_seen_day.day) for r in history.detect_reactivations(stg).collect()]
    assert back == [(1, 5, 4, 2)]


def test_gap_fill_marks_stale_days(spark):
    rows = [snap_row(1, 20240101), snap_row(1, 20240104), snap_row(2, 20240101)]
    out = history.contingency_snapshot(stage_subscribers(spark.createDataFrame(rows, SNAP)))
    got = sorted((r.subscriber_id, r.day.day, r.source_day.day, r.stale) for r in out.collect())
    assert got == [(1, 1, 1, False), (1, 2, 1, True), (1, 3, 1, True), (1, 4, 4, False), (2, 1, 1, False), (2, 2, 1, True), (2, 3, 1, True)]


def test_latest_delivery_keeps_repeats(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (2, 4)], "id long, day int")
    assert latest_delivery(df, "day").count() == 2
    assert latest_delivery(df.limit(0), "day").count() == 0


def test_account_enrichment_never_multiplies_rows(spark):
    fixed = spark.createDataFrame([(1, 10), (2, 10), (3, None)], "subscriber_id long, account_id long")
    post = spark.createDataFrame([(7, 10, 5.0), (8, 10, None), (8, 10, None), (9, None, 3.0)], "subscriber_id long, account_id long, balance double")
    post = post.withColumn("balance", F.col("balance").cast("decimal(18,2)"))
    out = {r.subscriber_id: (r.postpaid_lines, r.postpaid_balance) for r in account_postpaid(fixed, post).collect()}
    assert out[1] == (2, 5) and out[2] == (2, 5) and out[3] == (0, None)


def test_upsert_newest_wins_and_is_idempotent(spark):
    cur = spark.createDataFrame([(1, dt.date(2024, 1, 5), "A", dt.datetime(2024, 1, 6)), (2, dt.date(2024, 1, 5), "A", dt.datetime(2024, 1, 6))],
                                "subscriber_id long, day date, status string, published_at timestamp_ntz")
    upd = spark.createDataFrame([(1, dt.date(2024, 1, 5), "B"), (3, dt.date(2024, 1, 7), "C"), (3, dt.date(2024, 1, 7), "C")], "subscriber_id long, day date, status string")
    cur = cur.withColumn("plan_id", F.lit(None).cast("long")).withColumn("balance", F.lit(None).cast("decimal(18,2)"))
    upd = upd.withColumn("plan_id", F.lit(None).cast("long")).withColumn("balance", F.lit(None).cast("decimal(18,2)"))
    once = upsert_subscribers(cur, upd)
    got = {r.subscriber_id: (r.status, r.source) for r in once.collect()}
    assert got == {1: ("B", "update"), 2: ("A", "current"), 3: ("C", "update")}
    twice = upsert_subscribers(once.filter("source = 'current'").unionByName(once.filter("source = 'update'")).drop("source"), upd)
    assert {r.subscriber_id: r.status for r in twice.collect()} == {1: "B", 2: "A", 3: "C"}


def test_publish_replaces_only_its_segment(spark):
    mart = spark.createDataFrame([(1, "FIXED"), (2, " fixed"), (3, "PREPAID")], "subscriber_id long, susc_mkt string")
    empty = spark.createDataFrame([], "subscriber_id long")
    out = publish_mart(mart, empty, "FIXED", dt.date(2024, 1, 1))
    assert sorted(r.subscriber_id for r in out.collect()) == [3]


def test_recharge_features_with_reversals_and_repeats(spark):
    rows = [(1, 9, 20241030, "5.00"), (1, 9, 20241030, "5.00"), (2, 9, 20241001, "-2.00"), (3, 9, 0, "1.00"), (4, 8, 20240901, None)]
    df = spark.createDataFrame(rows, "recharge_id long, subscriber_id long, day_key int, amount string").withColumn("amount", F.col("amount").cast("decimal(18,2)"))
    got = {r.subscriber_id: (r.topups, float(r.topup_amount), r.days_since_last) for r in recharges.topup_features(df, dt.date(2024, 10, 31), 28).collect()}
    assert got == {9: (1, 5.0, 1), 8: (0, 0.0, 60)}
    subs = spark.createDataFrame([(9,), (8,), (7,)], "subscriber_id long")
    none = {r.subscriber_id: r.last_recharge_day for r in recharges.no_recharge(subs, df, dt.date(2024, 10, 31), 28).collect()}
    assert none == {8: dt.date(2024, 9, 1), 7: None}


def test_quantiles_close_to_exact(spark):
    vals = [float(i % 997) for i in range(20000)] + [-5.0] * 10
    df = spark.createDataFrame([(v, "APP") for v in vals], "amount double, channel string")
    r = recharges.amount_quantiles(df).first()
    s = sorted(vals)
    for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
        exact_rank = next(i for i, v in enumerate(s) if i + 1 >= q * len(s))
        got_rank = max(i for i, v in enumerate(s) if v <= got)
        assert abs(got_rank - exact_rank) <= 0.01 * len(s)


def test_distinct_estimates_within_five_percent(spark):
    df = spark.range(0, 50000).select((F.col("id") % 12345).alias("subscriber_id"))
    est = df.agg(F.approx_count_distinct("subscriber_id", 0.01)).first()[0]
    assert abs(est - 12345) <= 0.05 * 12345


def test_score_payload_reasons(spark):
    # Payloads made up for the test: valid numbers and numeric text, broken JSON, missing and bad scores.
    payloads = [
        (1, 10, 200, json.dumps({"score": 0.4, "band": "LOW"})), (2, 10, 200, json.dumps({"score": "0.9"})),
        (3, 10, 500, json.dumps({"score": 0.1})), (4, None, 200, json.dumps({"score": 0.1})),
        (5, 11, 200, '{"score": 0.3'), (6, 11, 200, json.dumps({"band": "X"})), (7, 11, 200, json.dumps({"score": "high"})),
        (8, 11, 200, json.dumps({"score": 1.5})), (9, 11, 200, "[1, 2]"), (10, 11, 200, json.dumps({"score": None})),
    ]
    df = spark.createDataFrame(payloads, "payload_id long, subscriber_id long, http_status int, payload string")
    got = {r.payload_id: r.reason for r in scores.parse_payloads(df).collect()}
    assert got == {1: None, 2: None, 3: "http_error", 4: "no_key", 5: "bad_json", 6: "no_score", 7: "bad_score", 8: "bad_score", 9: "bad_json", 10: "no_score"}


def test_offer_ranking_ties_by_offer(spark):
    rows = [(1, 5, 0.5), (1, 3, 0.5), (1, 3, 0.2), (1, 9, None), (2, 1, 0.1)]
    out = offers.stage_offers(spark.createDataFrame(rows, "subscriber_id long, offer_id long, score double"))
    got = sorted((r.subscriber_id, r.offer_id, r.offer_rank, r.offers) for r in out.collect())
    assert got == [(1, 3, 1, 2), (1, 5, 2, 1), (2, 1, 1, 1)]


def test_suppression_reasons(spark):
    rows = [(1, 1, "bounce", dt.datetime(2024, 1, 1)), (2, 1, " Bounce ", dt.datetime(2024, 1, 3)), (2, 1, "bounce", dt.datetime(2024, 1, 3)),
            (3, 2, "bounce", dt.datetime(2024, 1, 1)), (3, 2, "bounce", dt.datetime(2024, 1, 1)),
            (4, 3, "complaint", dt.datetime(2024, 1, 4)), (5, 3, "unsubscribe", dt.datetime(2024, 1, 9))]
    df = spark.createDataFrame(rows, "event_id long, subscriber_id long, event_type string, event_ts timestamp_ntz")
    got = {r.subscriber_id: (r.reason, r.since.day) for r in email.suppression_list(df).collect()}
    assert got == {1: ("bounce", 3), 3: ("unsubscribe", 9)}


def test_phone_match_ignores_formatting(spark):
    snaps = spark.createDataFrame([(1, "+999 600-1"), (2, "9996002"), (3, "9996002"), (1, "+9996001")], "subscriber_id long, msisdn string")
    resp = spark.createDataFrame([(10, None, "999-6001"), (11, None, "+999 6002"), (12, None, None), (13, 5, "x"), (14, None, "123")],
                                 "response_id long, subscriber_id long, msisdn string")
    got = {r.response_id: (r.matched_subscriber, r.method) for r in responses.match_subscribers(resp, snaps).collect()}
    assert got == {10: (1, "msisdn"), 11: (None, "ambiguous"), 12: (None, "none"), 13: (5, "id"), 14: (None, "none")}


def test_plan_dimension_restatement_wins(spark):
    rows = [(1, 1, " Plan ", "10.00", dt.datetime(2024, 1, 1)), (1, 2, "Plan", "12.00", dt.datetime(2024, 1, 1)),
            (1, 2, "Plan", "13.00", dt.datetime(2024, 2, 1)), (1, 2, "Plan", "13.00", dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, "plan_id long, version int, plan_name string, monthly_fee string, loaded_at timestamp_ntz")
    df = df.withColumn("monthly_fee", F.col("monthly_fee").cast("decimal(18,2)"))
    for c, t in (("segment", "string"), ("data_gb", "int"), ("effective_from", "date"), ("description", "string")):
        df = df.withColumn(c, F.lit(None).cast(t))
    r = rate_plans.plan_dimension(df).first()
    assert (r.version, float(r.monthly_fee), r.plan_name) == (2, 13.0, "Plan")
