"""Top-up and e-mail activity jobs."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.operators import email, recharges
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.plans.common import STAGED_CTE, sql_day_key, sql_lower, sql_upper
from subscriber_mart.sources.tables import read_table

# Run day of the top-up features and the trailing window in days.
TOPUP_AS_OF = _dt.date(2026, 10, 31)
TOPUP_DAYS = 28


def topup_features(spark: SparkSession, root: str, as_of: _dt.date = TOPUP_AS_OF, days: int = TOPUP_DAYS) -> DataFrame:
    """Per subscriber: top-ups, their total and days since the last top-up in a trailing window."""
    return recharges.topup_features(read_table(spark, root, "recharge_events"), as_of, days)


def no_recharge_28d(spark: SparkSession, root: str, as_of: _dt.date = TOPUP_AS_OF, days: int = TOPUP_DAYS) -> DataFrame:
    """Prepaid subscribers of the latest snapshot day (of any segment) with no top-up in the trailing window."""
    snap = read_table(spark, root, "base_snapshot")
    arrived = snap.filter(parse_day_key("snap_key").isNotNull() & (F.col("snap_key") <= F.lit(int(f"{as_of:%Y%m%d}"))))
    newest = arrived.agg(F.max("snap_key")).first()[0]
    base = stage_subscribers(snap.filter(F.col("snap_key") == F.lit(newest)), columns=[]).filter(F.col("segment") == "PREPAID")
    return recharges.no_recharge(base, read_table(spark, root, "recharge_events"), as_of, days)


def recharge_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily recharge count, amount and distinct subscribers per channel."""
    r = recharges.valid_recharges(read_table(spark, root, "recharge_events"), ["subscriber_id", "amount", "channel"])
    return recharges.daily_totals(r)


def recharge_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of recharge amounts per channel."""
    r = recharges.valid_recharges(read_table(spark, root, "recharge_events"), ["amount", "channel"])
    return recharges.amount_quantiles(r)


def day_key_parsing(spark: SparkSession, root: str) -> DataFrame:
    """Which recharge day keys are real dates, and how many rows carry each."""
    return recharges.day_key_report(read_table(spark, root, "recharge_events"))


def email_engagement(spark: SparkSession, root: str) -> DataFrame:
    """Distinct e-mail events per subscriber and type, with the latest event time."""
    return email.mail_engagement(read_table(spark, root, "email_activity"))


def email_suppression_list(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers who must not be mailed: unsubscribed, complained or bounced twice."""
    return email.suppression_list(read_table(spark, root, "email_activity"))


_VALID_RECHARGES = f"""
r AS (SELECT DISTINCT recharge_id, subscriber_id, {sql_day_key('day_key')} AS day, amount, channel
      FROM recharge_events WHERE {sql_day_key('day_key')} IS NOT NULL)"""

TOPUP_FEATURES_SQL = f"""
WITH {_VALID_RECHARGES}
SELECT subscriber_id,
       count(*) FILTER (WHERE day > DATE '2026-10-03') AS topups,
       CAST(coalesce(sum(amount) FILTER (WHERE day > DATE '2026-10-03'), 0) AS DECIMAL(18,2)) AS topup_amount,
       CAST(date_diff('day', max(day), DATE '2026-10-31') AS INTEGER) AS days_since_last
FROM r WHERE day <= DATE '2026-10-31' GROUP BY 1"""

NO_RECHARGE_28D_SQL = f"""
WITH {STAGED_CTE}, {_VALID_RECHARGES},
base AS (SELECT subscriber_id FROM staged WHERE segment = 'PREPAID'
         AND snap_day = (SELECT max(snap_day) FROM staged WHERE snap_day <= DATE '2026-10-31'))
SELECT b.subscriber_id, (SELECT max(day) FROM r WHERE r.subscriber_id = b.subscriber_id AND day <= DATE '2026-10-31') AS last_recharge_day
FROM base b
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.subscriber_id = b.subscriber_id AND day > DATE '2026-10-03' AND day <= DATE '2026-10-31')"""

RECHARGE_DAILY_TOTALS_SQL = f"""
WITH {_VALID_RECHARGES}
SELECT day, coalesce({sql_upper('channel')}, 'UNKNOWN') AS channel, count(DISTINCT recharge_id) AS recharges,
       CAST(sum(amount) AS DECIMAL(18,2)) AS amount, count(DISTINCT subscriber_id) AS subscribers
FROM r GROUP BY 1, 2"""

DAY_KEY_PARSING_SQL = f"""
SELECT day_key, {sql_day_key('day_key')} AS day, {sql_day_key('day_key')} IS NOT NULL AS valid, count(*) AS row_count
FROM recharge_events GROUP BY 1"""

EMAIL_ENGAGEMENT_SQL = f"""
SELECT subscriber_id, {sql_lower('event_type')} AS event_type, count(DISTINCT event_id) AS events, max(event_ts) AS last_event_ts
FROM email_activity GROUP BY 1, 2"""

EMAIL_SUPPRESSION_LIST_SQL = f"""
WITH e AS (SELECT DISTINCT event_id, subscriber_id, {sql_lower('event_type')} AS t, event_ts FROM email_activity),
b AS (SELECT subscriber_id, event_ts, row_number() OVER (PARTITION BY subscriber_id ORDER BY event_ts, event_id) AS n FROM e WHERE t = 'bounce'),
s AS (SELECT subscriber_id,
             min(event_ts) FILTER (WHERE t = 'unsubscribe') AS u,
             min(event_ts) FILTER (WHERE t = 'complaint') AS c,
             (SELECT event_ts FROM b WHERE b.subscriber_id = e.subscriber_id AND n = 2) AS bb
      FROM e GROUP BY subscriber_id)
SELECT subscriber_id, CASE WHEN u IS NOT NULL THEN 'unsubscribe' WHEN c IS NOT NULL THEN 'complaint' ELSE 'bounce' END AS reason,
       coalesce(u, c, bb) AS since
FROM s WHERE u IS NOT NULL OR c IS NOT NULL OR bb IS NOT NULL"""
