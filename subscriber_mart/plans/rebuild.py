"""Rebuilding the dated history of the mart, each day as it was known on that day.

Every rebuild keeps its inputs, one copy of the segment's mart for each day (a rerun replaces it)
and publishes the newest day. Responses, top-ups, scores and e-mails of later days never change an
earlier copy.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.text import lower_code, upper_code
from subscriber_mart.operators import history, rate_plans, recharges, scores
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.operators.timeline import as_known
from subscriber_mart.plans.common import STAGED_CTE, sql_day_key, sql_lower, sql_upper, staged
from subscriber_mart.plans.profiles import PREPAID_CTE, land_mart, publish_segment
from subscriber_mart.plans.snapshots import with_snap_day
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table

WINDOW_DAYS = 28


def keep_dated(spark: SparkSession, root: str, run: str, rows: DataFrame, segment: str) -> DataFrame:
    """Keeps a copy of the segment's mart for each ``data_dt`` of ``rows``, publishes the newest one as
    the segment's part of the mart and returns all copies."""
    copies, mart = posixpath.join(run, "mart_history"), posixpath.join(run, "mart")
    storage.land_table(rows.hint("rebalance", "data_dt"), copies, "data_dt")
    kept = storage.read_parquet(spark, copies, rows.schema).select(rows.columns)
    land_mart(read_table(spark, root, "mart_current"), mart)
    newest = kept.agg(F.max("data_dt")).first()[0]
    publish_segment(spark, mart, kept.filter(F.col("data_dt") == F.lit(newest)), segment)
    return kept


def response_days(lines: DataFrame) -> DataFrame:
    """Responses as facts by subscriber and day: how many came in first on it, and were first accepted."""
    known = lines.filter("subscriber_id is not null").groupBy("subscriber_id", "response_id").agg(
        F.min("delivery_dt").alias("first"), F.min(F.when(upper_code("outcome") == "ACCEPTED", F.col("delivery_dt"))).alias("accepted"))
    days = known.select("subscriber_id", F.explode(F.array(
        F.struct(F.col("first").alias("data_dt"), F.lit(1).alias("new"), F.lit(0).alias("taken")),
        F.struct(F.col("accepted").alias("data_dt"), F.lit(0).alias("new"), F.lit(1).alias("taken")))).alias("x"))
    return days.select("subscriber_id", "x.*").filter("data_dt is not null").groupBy("subscriber_id", "data_dt").agg(
        F.sum("new").alias("_responses"), F.sum("taken").alias("_accepted"))


def so_far(column: str) -> F.Column:
    """Running total that is 0 before the first fact."""
    return F.sum(F.coalesce(F.col(column), F.lit(0)))


def postpaid_mart_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The POSTPAID mart of every snapshot day with the plan terms, campaign responses and opened
    e-mails known on it. Snapshot days, response history and e-mail events are kept beside it."""
    run = run_folder(spark, "postpaid_rebuild")
    at = {k: posixpath.join(run, k) for k in ("landing", "responses", "emails")}
    snapshot = read_table(spark, root, "base_snapshot")
    storage.land_table(with_snap_day(snapshot).filter("snap_day is not null").hint("rebalance", "snap_day"), at["landing"], "snap_day")

    lines = read_table(spark, root, "campaign_responses").filter(F.col("feed") == "collections_postpaid")
    first = F.min_by(F.struct("delivery_dt", "subscriber_id", "outcome"), "delivery_dt").alias("_first")
    storage.append_rows(lines.groupBy("response_id").agg(first).select("response_id", "_first.*"), at["responses"])
    events = read_table(spark, root, "email_activity").select("event_id", "subscriber_id", lower_code("event_type").alias("event_type"), "received_at")
    events.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(at["emails"])

    opened = spark.read.parquet(at["emails"]).filter("event_type = 'open'").groupBy(
        "subscriber_id", F.to_date("received_at").alias("data_dt")).agg(F.count("*").alias("_opened"))
    rows = staged(spark, root, ["account_id"]).filter("segment = 'POSTPAID'").select(
        "subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance")
    known = as_known(rows, [response_days(spark.read.parquet(at["responses"])), opened],
                     {"responses": so_far("_responses"), "accepted": so_far("_accepted"), "emails_opened": so_far("_opened")})
    mart = rate_plans.with_plan_terms(known, rate_plans.plan_terms(read_table(spark, root, "rate_plans")))
    return keep_dated(spark, root, run, mart.select(
        "subscriber_id", "data_dt", "status", "plan_id", "plan_version", "plan_fee", "balance", "responses", "accepted", "emails_opened"), "POSTPAID")


def prepaid_mart_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The PREPAID mart of every snapshot day with the plan fee and trailing top-ups of that day.

    Top-ups are summed up by subscriber and day first, so the busiest reseller line is no longer than
    the calendar; the trailing window then slides over these sums.
    """
    prepaid = read_table(spark, root, "base_snapshot").filter(upper_code("segment") == "PREPAID")
    rows = stage_subscribers(prepaid, columns=[]).select("subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance")
    topups = recharges.valid_recharges(read_table(spark, root, "recharge_events"), ["subscriber_id", "amount"]).groupBy(
        "subscriber_id", F.col("day").alias("data_dt")).agg(F.count("*").alias("_topups"), F.sum("amount").alias("_amount"), F.max("day").alias("_last"))
    known = as_known(rows, [topups], {"topups_28d": (so_far("_topups"), WINDOW_DAYS), "topup_amount_28d": (so_far("_amount"), WINDOW_DAYS), "_last": F.max("_last")})
    mart = rate_plans.with_plan_terms(known, rate_plans.plan_terms(read_table(spark, root, "rate_plans")))
    return keep_dated(spark, root, run_folder(spark, "prepaid_rebuild"), mart.select(
        "subscriber_id", "data_dt", "status", "plan_id", "plan_fee", "balance", "topups_28d",
        F.col("topup_amount_28d").cast("decimal(18,2)").alias("topup_amount_28d"), F.datediff("data_dt", "_last").alias("days_since_last")), "PREPAID")


def fixed_mart_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """The FIXED mart of every calendar day, from that day's snapshot or the latest before it, with the
    account's postpaid lines, churn score and campaign responses known on the day. Subscribers who
    left are kept beside it."""
    run = run_folder(spark, "fixed_rebuild")
    rows = staged(spark, root, ["account_id"])
    fixed = rows.filter("segment = 'FIXED'")
    history.detect_churn(fixed).write.mode("overwrite").parquet(posixpath.join(run, "churn"))
    lines = rows.filter("segment = 'POSTPAID' and account_id is not null").groupBy("account_id", F.col("snap_day").alias("source_day")).agg(
        F.count("*").alias("postpaid_lines"))
    days = history.contingency_snapshot(fixed).select(
        "subscriber_id", F.col("day").alias("data_dt"), "source_day", "account_id", "status", "plan_id", "balance")

    parsed = scores.parse_payloads(read_table(spark, root, "model_scores").filter("model_name = 'churn_v3'")).filter("reason is null")
    scored = parsed.groupBy("subscriber_id", F.to_date("requested_at").alias("data_dt")).agg(F.max(F.struct("requested_at", "payload_id", "score")).alias("_score"))
    answers = response_days(read_table(spark, root, "campaign_responses").filter(F.col("feed") != "collections_postpaid"))
    known = as_known(days, [scored, answers], {"_latest": F.max("_score"), "responses": so_far("_responses")})
    return keep_dated(spark, root, run, known.join(lines, ["account_id", "source_day"], "left").select(
        "subscriber_id", "data_dt", "source_day", "account_id", "status", "plan_id", "balance",
        F.coalesce("postpaid_lines", F.lit(0)).cast("long").alias("postpaid_lines"), F.col("_latest.score").alias("churn_score"), "responses"), "FIXED")


# SQL: the terms of a plan in effect on a row's day.
_TERMS = """LEFT JOIN LATERAL (SELECT version, monthly_fee FROM rate_plans p WHERE p.plan_id = b.plan_id AND p.effective_from <= b.data_dt
                   ORDER BY version DESC, p.loaded_at DESC, monthly_fee DESC LIMIT 1) t ON true"""

POSTPAID_MART_REBUILD_SQL = f"""
WITH {STAGED_CTE},
b AS (SELECT subscriber_id, snap_day AS data_dt, status, plan_id, balance FROM staged WHERE segment = 'POSTPAID'),
r AS (SELECT b.subscriber_id, b.data_dt, count(DISTINCT response_id) AS n, count(DISTINCT response_id) FILTER ({sql_upper('outcome')} = 'ACCEPTED') AS a
      FROM b JOIN campaign_responses c ON c.subscriber_id = b.subscriber_id AND delivery_dt <= data_dt AND feed = 'collections_postpaid' GROUP BY ALL),
e AS (SELECT b.subscriber_id, b.data_dt, count(DISTINCT event_id) AS n
      FROM b JOIN email_activity c ON c.subscriber_id = b.subscriber_id AND CAST(received_at AS DATE) <= data_dt AND {sql_lower('event_type')} = 'open' GROUP BY ALL)
SELECT b.subscriber_id, b.data_dt, status, plan_id, t.version AS plan_version, t.monthly_fee AS plan_fee, balance,
       coalesce(r.n, 0) AS responses, coalesce(r.a, 0) AS accepted, coalesce(e.n, 0) AS emails_opened
FROM b LEFT JOIN r USING (subscriber_id, data_dt) LEFT JOIN e USING (subscriber_id, data_dt) {_TERMS}"""

PREPAID_MART_REBUILD_SQL = f"""
WITH {PREPAID_CTE},
b AS (SELECT subscriber_id, snap_day AS data_dt, status, plan_id, balance FROM staged),
r AS (SELECT DISTINCT recharge_id, subscriber_id, {sql_day_key('day_key')} AS day, amount FROM recharge_events WHERE {sql_day_key('day_key')} IS NOT NULL),
u AS (SELECT b.subscriber_id, b.data_dt, count(*) FILTER (day > data_dt - 28) AS n, sum(amount) FILTER (day > data_dt - 28) AS amount, max(day) AS last
      FROM b JOIN r ON r.subscriber_id = b.subscriber_id AND day <= data_dt GROUP BY ALL)
SELECT b.subscriber_id, b.data_dt, status, plan_id, t.monthly_fee AS plan_fee, balance, coalesce(u.n, 0) AS topups_28d,
       CAST(coalesce(u.amount, 0) AS DECIMAL(18,2)) AS topup_amount_28d, CAST(data_dt - u.last AS INTEGER) AS days_since_last
FROM b LEFT JOIN u USING (subscriber_id, data_dt) {_TERMS}"""

FIXED_MART_REBUILD_SQL = f"""
WITH {STAGED_CTE},
f AS (SELECT * FROM staged WHERE segment = 'FIXED'),
d AS (SELECT CAST(unnest(generate_series(min(snap_day), max(snap_day), INTERVAL 1 DAY)) AS DATE) AS data_dt FROM f),
s AS (SELECT data_dt, max(snap_day) AS source_day FROM d JOIN f ON snap_day <= data_dt GROUP BY 1),
b AS (SELECT subscriber_id, data_dt, source_day, account_id, status, plan_id, balance FROM s JOIN f ON snap_day = source_day),
p AS (SELECT account_id, snap_day AS source_day, count(DISTINCT subscriber_id) AS n FROM staged WHERE segment = 'POSTPAID' GROUP BY ALL),
v AS (SELECT subscriber_id, requested_at, payload_id, TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) AS score
      FROM (SELECT * FROM model_scores WHERE model_name = 'churn_v3' AND http_status = 200 AND json_valid(payload) AND json_type(payload) = 'OBJECT')
      WHERE json_type(json_extract(payload, '$.score')) IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR')),
c AS (SELECT b.subscriber_id, b.data_dt, arg_max(score, (requested_at, payload_id)) AS score
      FROM b JOIN v ON v.subscriber_id = b.subscriber_id AND CAST(requested_at AS DATE) <= data_dt AND score BETWEEN 0 AND 1 GROUP BY ALL),
r AS (SELECT b.subscriber_id, b.data_dt, count(DISTINCT response_id) AS n
      FROM b JOIN campaign_responses c ON c.subscriber_id = b.subscriber_id AND delivery_dt <= data_dt AND feed <> 'collections_postpaid' GROUP BY ALL)
SELECT b.subscriber_id, b.data_dt, b.source_day, b.account_id, status, plan_id, balance, coalesce(p.n, 0) AS postpaid_lines,
       c.score AS churn_score, coalesce(r.n, 0) AS responses
FROM b LEFT JOIN p USING (account_id, source_day) LEFT JOIN c USING (subscriber_id, data_dt) LEFT JOIN r USING (subscriber_id, data_dt)"""
