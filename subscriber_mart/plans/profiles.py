"""Profile and mart jobs: plans, enrichment, the subscriber dimension and segment publication."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators import rate_plans, recharges, scores
from subscriber_mart.operators.enrichment import account_postpaid, assemble_profile
from subscriber_mart.operators.mart import MART_COLUMNS, stamp_history, upsert_subscribers
from subscriber_mart.plans.common import STAGED_CTE, newest_segment_rows, newest_staged_day, sql_day_key, sql_upper, staged
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table


def rate_plan_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The latest version of each rate plan."""
    return rate_plans.plan_dimension(read_table(spark, root, "rate_plans"))


def rate_plan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's plan changes between snapshots with old and new fee and the difference."""
    fees = rate_plans.plan_fees(read_table(spark, root, "rate_plans"))
    return rate_plans.plan_changes(staged(spark, root), fees)


def fixed_postpaid_account_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Fixed-line subscribers of the latest fixed snapshot with their account's postpaid lines and balance."""
    _, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), "FIXED", ["account_id"])
    fixed = rows.filter(F.col("segment") == "FIXED").select("subscriber_id", "snap_day", "account_id")
    out = account_postpaid(fixed, rows.filter(F.col("segment") == "POSTPAID"))
    return out.select("subscriber_id", "snap_day", "account_id", "postpaid_lines", "postpaid_balance")


def churn_scores(payloads: DataFrame, model: str = "churn_v3") -> DataFrame:
    """``(subscriber_id, churn_score)`` from the latest valid payload of the churn model."""
    parsed = scores.parse_payloads(payloads.filter(F.col("model_name") == model))
    return scores.latest_scores(parsed).select("subscriber_id", F.col("score").alias("churn_score"))


def subscriber_profile_assembly(spark: SparkSession, root: str) -> DataFrame:
    """Postpaid profile of the latest postpaid snapshot: plan fee, churn score and response count,
    exactly one row per base row."""
    base = newest_segment_rows(spark, root, "POSTPAID").select(
        "subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id"
    )
    fees = rate_plans.plan_fees(read_table(spark, root, "rate_plans"))
    churn = churn_scores(read_table(spark, root, "model_scores"))
    resp = (
        read_table(spark, root, "campaign_responses")
        .filter(F.col("subscriber_id").isNotNull())
        .groupBy("subscriber_id")
        .agg(F.count_distinct("response_id").alias("responses"))
    )
    out = assemble_profile(base, [(fees, "plan_id", {}), (churn, "subscriber_id", {}), (resp, "subscriber_id", {"responses": 0})])
    return out.select("subscriber_id", "data_dt", "status", "plan_id", "plan_fee", "churn_score", "responses")


PREPAID_COLUMNS = (
    "subscriber_id", "data_dt", "status", "plan_id", "plan_fee", "balance", "topups_28d", "topup_amount_28d", "no_recharge_28d",
)


def prepaid_profile(
    snapshot: DataFrame, recharge_events: DataFrame, plan_feed: DataFrame, days: int = 28, up_to: _dt.date | None = None
) -> tuple[_dt.date | None, DataFrame]:
    """The latest prepaid snapshot day S (up to ``up_to``) and its PREPAID profile: plan fee in effect
    on S and top-ups in ``(S - days, S]``. Only PREPAID rows are staged, so a later row of the same
    day without that segment does not remove a subscriber."""
    s_day, base = newest_staged_day(snapshot.filter(upper_code("segment") == "PREPAID"), "PREPAID", up_to=up_to)
    if s_day is None:
        empty = base.select("subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance")
        for c, t in (("plan_fee", "decimal(18,2)"), ("topups_28d", "bigint"), ("topup_amount_28d", "decimal(18,2)"), ("no_recharge_28d", "boolean")):
            empty = empty.withColumn(c, F.lit(None).cast(t))
        return None, empty.select(*PREPAID_COLUMNS)
    fees = rate_plans.plan_fees(plan_feed, effective_on=s_day)
    r = recharges.valid_recharges(recharge_events, ["subscriber_id", "amount"], up_to=s_day, after=s_day - _dt.timedelta(days=days))
    tops = r.groupBy("subscriber_id").agg(
        F.count(F.lit(1)).alias("topups_28d"), F.sum("amount").cast("decimal(18,2)").alias("topup_amount_28d")
    )
    prof = assemble_profile(
        base.select("subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance"),
        [(fees, "plan_id", {}), (tops, "subscriber_id", {"topups_28d": 0, "topup_amount_28d": 0})],
    )
    return s_day, prof.withColumn("no_recharge_28d", F.col("topups_28d") == 0).select(*PREPAID_COLUMNS)


def publish_segment(spark: SparkSession, mart_root: str, profile: DataFrame, segment: str) -> DataFrame:
    """Replaces the ``segment`` partition of the mart at ``mart_root`` with ``profile`` and returns
    the published rows of that segment read back."""
    storage.reload_segment(profile.withColumn("susc_mkt", F.lit(segment)), mart_root, "mart_segment", segment)
    return spark.read.option("mergeSchema", "true").parquet(mart_root).filter(F.col("mart_segment") == F.lit(segment))


def land_mart(mart: DataFrame, mart_root: str) -> None:
    """Stores a mart partitioned by its normalised segment (rows keep their own ``susc_mkt``)."""
    mart.withColumn("mart_segment", F.coalesce(upper_code("susc_mkt"), F.lit("UNKNOWN"))).write.mode("overwrite").partitionBy(
        "mart_segment"
    ).parquet(mart_root)


def start_mart(spark: SparkSession, root: str, mart_root: str) -> None:
    """Fills a new store with the mart as last published; one that has rows already keeps them."""
    if not storage.is_written(spark, mart_root):
        land_mart(read_table(spark, root, "mart_current"), mart_root)


def prepaid_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Builds the PREPAID segment for the latest prepaid snapshot day and publishes it into the
    mart, replacing only that segment; returns the published PREPAID rows."""
    _, profile = prepaid_profile(read_table(spark, root, "base_snapshot"), read_table(spark, root, "recharge_events"), read_table(spark, root, "rate_plans"))
    mart_root = posixpath.join(run_folder(spark, "prepaid_mart_refresh"), "mart")
    land_mart(read_table(spark, root, "mart_current"), mart_root)
    return publish_segment(spark, mart_root, profile, "PREPAID").select(*PREPAID_COLUMNS)


def mart_segment_publish(spark: SparkSession, root: str, segment: str = "FIXED") -> DataFrame:
    """The mart after publishing the latest staged snapshot of ``segment``: that segment's rows
    replaced (older leftovers included), the others untouched."""
    profile = newest_segment_rows(spark, root, segment).select(
        "subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance"
    )
    mart_root = posixpath.join(run_folder(spark, "mart_segment_publish"), "mart")
    land_mart(read_table(spark, root, "mart_current"), mart_root)
    publish_segment(spark, mart_root, profile, segment)
    return spark.read.option("mergeSchema", "true").parquet(mart_root).select(*MART_COLUMNS)


def subscriber_dimension_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Merges all staged snapshot rows into the published mart, newest row per subscriber,
    and writes the result as a new version of the dimension."""
    current = read_table(spark, root, "mart_current").select(
        "subscriber_id", F.col("data_dt").alias("day"), upper_code("susc_mkt").alias("segment"), "status", "plan_id", "balance", "published_at"
    )
    updates = staged(spark, root).select(
        "subscriber_id", F.col("snap_day").alias("day"), "segment", "status", "plan_id", "balance"
    )
    dim_root = posixpath.join(run_folder(spark, "subscriber_dimension"), "dimension")
    merged = upsert_subscribers(current, updates).select("subscriber_id", "day", "segment", "status", "plan_id", "balance", "source")
    path = storage.write_version(merged, dim_root, 1)
    return spark.read.parquet(path)


# Days of the mart history copies: a first copy, the next day, then a rerun of that day.
HISTORY_DAYS = (_dt.date(2026, 10, 31), _dt.date(2026, 11, 1), _dt.date(2026, 11, 1))


def mart_history_append(spark: SparkSession, root: str, days=HISTORY_DAYS) -> DataFrame:
    """Dated copies of the published mart; a rerun of a day replaces that day's copy."""
    mart = read_table(spark, root, "mart_current").select(*MART_COLUMNS)
    hist_root = posixpath.join(run_folder(spark, "mart_history"), "history")
    for day in days:
        storage.land_table(stamp_history(mart, day), hist_root, "history_day")
    return spark.read.parquet(hist_root).select("history_day", *MART_COLUMNS)


_PLAN_LATEST = """
pl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY version DESC, loaded_at DESC, monthly_fee DESC,
        plan_name NULLS LAST, segment NULLS LAST, data_gb NULLS LAST, effective_from NULLS LAST, description NULLS LAST) AS rn
       FROM rate_plans) WHERE rn = 1)"""

RATE_PLAN_DIMENSION_SQL = f"""
WITH {_PLAN_LATEST}
SELECT plan_id, version, trim(plan_name) AS plan_name, segment, monthly_fee, data_gb, effective_from FROM pl"""

RATE_PLAN_CHANGES_SQL = f"""
WITH {STAGED_CTE}, {_PLAN_LATEST},
s AS (SELECT subscriber_id, snap_day, plan_id, lag(plan_id) OVER (PARTITION BY subscriber_id ORDER BY snap_day) AS old_plan_id
      FROM staged WHERE plan_id IS NOT NULL)
SELECT s.subscriber_id, s.snap_day AS change_day, s.old_plan_id, s.plan_id AS new_plan_id, o.monthly_fee AS old_fee, n.monthly_fee AS new_fee,
       CAST(n.monthly_fee - o.monthly_fee AS DECIMAL(18,2)) AS fee_diff
FROM s LEFT JOIN pl o ON o.plan_id = s.old_plan_id LEFT JOIN pl n ON n.plan_id = s.plan_id
WHERE s.old_plan_id IS NOT NULL AND s.old_plan_id <> s.plan_id"""

FIXED_POSTPAID_ACCOUNT_ENRICHMENT_SQL = f"""
WITH {STAGED_CTE},
d AS (SELECT max(snap_day) AS s FROM staged WHERE segment = 'FIXED'),
f AS (SELECT subscriber_id, snap_day, account_id FROM staged WHERE segment = 'FIXED' AND snap_day = (SELECT s FROM d)),
p AS (SELECT account_id, count(DISTINCT subscriber_id) AS n, CAST(sum(balance) AS DECIMAL(18,2)) AS bal FROM staged
      WHERE segment = 'POSTPAID' AND snap_day = (SELECT s FROM d) AND account_id IS NOT NULL GROUP BY 1)
SELECT f.subscriber_id, f.snap_day, f.account_id, coalesce(p.n, 0) AS postpaid_lines, p.bal AS postpaid_balance
FROM f LEFT JOIN p ON f.account_id = p.account_id"""

_CHURN = """
cs AS (SELECT DISTINCT payload_id, subscriber_id, requested_at, payload, http_status FROM model_scores WHERE model_name = 'churn_v3'),
cv AS (SELECT *, TRY_CAST(json_extract_string(payload, '$.score') AS DOUBLE) AS score,
              json_type(json_extract(payload, '$.score')) AS st
       FROM cs WHERE http_status = 200 AND subscriber_id IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'),
churn AS (SELECT subscriber_id, score AS churn_score FROM (
            SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY requested_at DESC, payload_id DESC) AS rn
            FROM cv WHERE st IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') AND score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1)
          WHERE rn = 1)"""

SUBSCRIBER_PROFILE_ASSEMBLY_SQL = f"""
WITH {STAGED_CTE}, {_PLAN_LATEST}, {_CHURN},
base AS (SELECT subscriber_id, snap_day AS data_dt, status, plan_id FROM staged
         WHERE segment = 'POSTPAID' AND snap_day = (SELECT max(snap_day) FROM staged WHERE segment = 'POSTPAID')),
resp AS (SELECT subscriber_id, count(DISTINCT response_id) AS n FROM campaign_responses WHERE subscriber_id IS NOT NULL GROUP BY 1)
SELECT b.subscriber_id, b.data_dt, b.status, b.plan_id, pl.monthly_fee AS plan_fee, churn.churn_score, coalesce(resp.n, 0) AS responses
FROM base b LEFT JOIN pl ON pl.plan_id = b.plan_id LEFT JOIN churn ON churn.subscriber_id = b.subscriber_id
LEFT JOIN resp ON resp.subscriber_id = b.subscriber_id"""

# SQL views: the PREPAID snapshot rows, and those rows staged.
PREPAID_CTE = f"""
prepaid_rows AS (SELECT * FROM base_snapshot WHERE {sql_upper('segment')} = 'PREPAID'),
{STAGED_CTE.replace("FROM base_snapshot", "FROM prepaid_rows")}"""

PREPAID_MART_REFRESH_SQL = f"""
WITH {PREPAID_CTE},
s AS (SELECT max(snap_day) AS s FROM staged WHERE segment = 'PREPAID'),
base AS (SELECT subscriber_id, snap_day AS data_dt, status, plan_id, balance FROM staged WHERE segment = 'PREPAID' AND snap_day = (SELECT s FROM s)),
pe AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY plan_id ORDER BY version DESC, loaded_at DESC, monthly_fee DESC,
        plan_name NULLS LAST, segment NULLS LAST, data_gb NULLS LAST, effective_from NULLS LAST, description NULLS LAST) AS rn
       FROM rate_plans WHERE effective_from <= (SELECT s FROM s)) WHERE rn = 1),
r AS (SELECT DISTINCT recharge_id, subscriber_id, {sql_day_key('day_key')} AS day, amount FROM recharge_events),
t AS (SELECT subscriber_id, count(*) AS n, CAST(sum(amount) AS DECIMAL(18,2)) AS amt FROM r
      WHERE day > (SELECT s FROM s) - INTERVAL 28 DAY AND day <= (SELECT s FROM s) GROUP BY 1)
SELECT b.subscriber_id, b.data_dt, b.status, b.plan_id, pe.monthly_fee AS plan_fee, b.balance,
       coalesce(t.n, 0) AS topups_28d, CAST(coalesce(t.amt, 0) AS DECIMAL(18,2)) AS topup_amount_28d, coalesce(t.n, 0) = 0 AS no_recharge_28d
FROM base b LEFT JOIN pe ON pe.plan_id = b.plan_id LEFT JOIN t ON t.subscriber_id = b.subscriber_id"""

MART_SEGMENT_PUBLISH_SQL = f"""
WITH {STAGED_CTE}
SELECT subscriber_id, data_dt, susc_mkt, status, plan_id, balance FROM mart_current
WHERE {sql_upper('susc_mkt')} IS DISTINCT FROM 'FIXED'
UNION ALL
SELECT subscriber_id, snap_day, 'FIXED', status, plan_id, balance FROM staged
WHERE segment = 'FIXED' AND snap_day = (SELECT max(snap_day) FROM staged WHERE segment = 'FIXED')"""

SUBSCRIBER_DIMENSION_UPSERT_SQL = f"""
WITH {STAGED_CTE},
u AS (SELECT subscriber_id, data_dt AS day, {sql_upper('susc_mkt')} AS segment, status, plan_id, balance, 'current' AS source, 1 AS prio, published_at FROM mart_current
      UNION ALL
      SELECT subscriber_id, snap_day, segment, status, plan_id, balance, 'update', 0, CAST(NULL AS TIMESTAMP) FROM staged)
SELECT subscriber_id, day, segment, status, plan_id, balance, source FROM (
  SELECT *, row_number() OVER (PARTITION BY subscriber_id ORDER BY day DESC NULLS LAST, prio, published_at DESC NULLS LAST,
                               status NULLS LAST, plan_id NULLS LAST, balance NULLS LAST) AS rn FROM u) WHERE rn = 1"""

MART_HISTORY_APPEND_SQL = """
SELECT d.history_day, subscriber_id, data_dt, susc_mkt, status, plan_id, balance
FROM mart_current CROSS JOIN (VALUES (DATE '2026-10-31'), (DATE '2026-11-01')) d(history_day)"""
