"""Snapshot jobs: staging, churn, returns, status history, gap filling and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart import SEGMENTS
from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators import history
from subscriber_mart.operators.staging import latest_delivery
from subscriber_mart.plans.common import STAGED_CTE, sql_day_key, sql_upper, staged
from subscriber_mart.sources.tables import read_table

# Columns of a snapshot row as landed, with the day key shown as a date.
SNAPSHOT_COLUMNS = (
    "subscriber_id", "snap_day", "account_id", "msisdn", "segment", "status", "plan_id", "balance",
    "data_usage_mb", "activation_date", "customer_name", "email", "loaded_at",
)


def with_snap_day(df: DataFrame) -> DataFrame:
    """Snapshot rows with ``snap_key`` replaced by ``snap_day`` in landed column order."""
    return df.withColumn("snap_day", parse_day_key("snap_key")).select(*SNAPSHOT_COLUMNS)


def subscriber_staging(spark: SparkSession, root: str) -> DataFrame:
    """One clean row per subscriber and snapshot day, with normalised segment and status."""
    return staged(spark, root, ["account_id", "msisdn", "data_usage_mb", "customer_name"]).select(
        "subscriber_id", "snap_day", "account_id", "msisdn", "segment", "status", "plan_id", "balance",
        "data_usage_mb", "customer_name", "loaded_at",
    )


def latest_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the newest snapshot delivery, repeats included."""
    return with_snap_day(latest_delivery(read_table(spark, root, "base_snapshot"), "snap_key"))


def churn_detection(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers present in one snapshot and absent from the next available snapshot."""
    return history.detect_churn(staged(spark, root))


def subscriber_reactivations(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers who come back after missing the previous snapshot day."""
    return history.detect_reactivations(staged(spark, root))


def subscriber_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs of equal status per subscriber with half-open validity intervals."""
    return history.status_history(staged(spark, root))


def snapshot_gap_fill(spark: SparkSession, root: str) -> DataFrame:
    """A snapshot for every calendar day, days without one filled from the latest earlier snapshot."""
    return history.contingency_snapshot(staged(spark, root)).select(
        "subscriber_id", "day", "source_day", "stale", "segment", "status", "plan_id"
    )


def mart_backfill_replay(spark: SparkSession, root: str) -> DataFrame:
    """Who joined and left each segment's published base on each replayed snapshot day."""
    return history.segment_publications(staged(spark, root))


def snapshot_day_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Per calendar day: did a snapshot arrive, how many subscribers, change from the previous one."""
    snap = read_table(spark, root, "base_snapshot").select(parse_day_key("snap_key").alias("day"), "subscriber_id")
    snap = snap.filter(F.col("day").isNotNull())
    counts = snap.groupBy("day").agg(F.count_distinct("subscriber_id").alias("subscribers"))
    cal = history.calendar(counts, "day")
    w = F.last("_present", ignorenulls=True).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1))
    days = cal.join(F.broadcast(counts), "day", "left").select(
        "day", F.coalesce("subscribers", F.lit(0).cast("bigint")).alias("subscribers"),
        F.col("subscribers").isNull().alias("missing"), F.col("subscribers").alias("_present"),
    )
    days = days.withColumn("prev_subscribers", w)
    return days.select(
        "day", "subscribers", "missing", "prev_subscribers",
        F.when(~F.col("missing"), F.col("subscribers") - F.col("prev_subscribers")).alias("change"),
    )


def snapshot_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per snapshot key: rows, exact repeats, subscribers, corrections, NULL and off-list values
    and negative balances.

    Rows are first reduced to distinct rows with their multiplicity, then to subscribers, then
    to days, so each shuffle is smaller than the one before.
    """
    snap = read_table(spark, root, "base_snapshot")
    seg, sts = upper_code("segment"), upper_code("status")
    distinct_rows = snap.groupBy(*snap.columns).agg(F.count(F.lit(1)).alias("_n"))
    flags = distinct_rows.select(
        "snap_key", "subscriber_id", "_n",
        seg.isNull().cast("long").alias("_null_seg"),
        (seg.isNotNull() & ~seg.isin(list(SEGMENTS))).cast("long").alias("_bad_seg"),
        sts.isNull().cast("long").alias("_null_sts"),
        (F.col("balance") < 0).cast("long").alias("_neg"),
    )
    per_sub = flags.groupBy("snap_key", "subscriber_id").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.col("_n") * F.col("_null_seg")).alias("_null_seg"),
        F.sum(F.col("_n") * F.col("_bad_seg")).alias("_bad_seg"),
        F.sum(F.col("_n") * F.col("_null_sts")).alias("_null_sts"),
        F.sum(F.col("_n") * F.coalesce(F.col("_neg"), F.lit(0))).alias("_neg"),
    )
    return per_sub.groupBy("snap_key").agg(
        F.sum("_rows").alias("row_count"),
        (F.sum("_rows") - F.sum("_distinct")).alias("exact_repeats"),
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("_distinct") > 1).alias("corrected"),
        F.sum("_null_seg").alias("null_segment"),
        F.sum("_bad_seg").alias("bad_segment"),
        F.sum("_null_sts").alias("null_status"),
        F.sum("_neg").alias("negative_balance"),
    )


def late_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows that landed on or after the second day after their snapshot day."""
    snap = read_table(spark, root, "base_snapshot").select(
        "snap_key", "subscriber_id", "loaded_at", parse_day_key("snap_key").cast("timestamp_ntz").alias("_start")
    )
    late = snap.filter(F.col("loaded_at") >= F.col("_start") + F.expr("INTERVAL 2 DAYS"))
    hours = F.floor((F.unix_micros(F.col("loaded_at").cast("timestamp")) - F.unix_micros(F.col("_start").cast("timestamp"))) / F.lit(3_600_000_000))
    return late.groupBy("snap_key").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("subscriber_id").alias("late_subscribers"),
        F.max(hours).cast("bigint").alias("max_delay_hours"),
    )


def snapshot_distinct_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct subscribers and phone numbers per snapshot key and segment (HyperLogLog)."""
    snap = read_table(spark, root, "base_snapshot")
    return snap.groupBy("snap_key", upper_code("segment").alias("segment")).agg(
        F.approx_count_distinct("subscriber_id", rsd).cast("double").alias("approx_subscribers"),
        F.approx_count_distinct("msisdn", rsd).cast("double").alias("approx_msisdns"),
    )


SUBSCRIBER_STAGING_SQL = f"""
WITH {STAGED_CTE}
SELECT subscriber_id, snap_day, account_id, msisdn, segment, status, plan_id, balance, data_usage_mb, customer_name, loaded_at
FROM staged"""

LATEST_SNAPSHOT_ROWS_SQL = f"""
SELECT subscriber_id, {sql_day_key('snap_key')} AS snap_day, account_id, msisdn, segment, status, plan_id, balance,
       data_usage_mb, activation_date, customer_name, email, loaded_at
FROM base_snapshot WHERE snap_key = (SELECT max(snap_key) FROM base_snapshot)"""

CHURN_DETECTION_SQL = f"""
WITH {STAGED_CTE},
days AS (SELECT DISTINCT snap_day FROM staged),
nxt AS (SELECT a.snap_day, min(b.snap_day) AS next_day FROM days a JOIN days b ON b.snap_day > a.snap_day GROUP BY 1)
SELECT s.subscriber_id, s.snap_day AS last_seen_day, n.next_day AS churn_day, s.segment, s.status
FROM staged s JOIN nxt n ON s.snap_day = n.snap_day
WHERE NOT EXISTS (SELECT 1 FROM staged t WHERE t.subscriber_id = s.subscriber_id AND t.snap_day = n.next_day)"""

SUBSCRIBER_REACTIVATIONS_SQL = f"""
WITH {STAGED_CTE},
days AS (SELECT DISTINCT snap_day FROM staged),
prv AS (SELECT a.snap_day, max(b.snap_day) AS prev_day FROM days a JOIN days b ON b.snap_day < a.snap_day GROUP BY 1),
nxt AS (SELECT a.snap_day, min(b.snap_day) AS next_day FROM days a JOIN days b ON b.snap_day > a.snap_day GROUP BY 1),
back AS (
  SELECT s.subscriber_id, s.snap_day AS returned_day,
         (SELECT max(t.snap_day) FROM staged t WHERE t.subscriber_id = s.subscriber_id AND t.snap_day < s.snap_day) AS last_seen_day
  FROM staged s JOIN prv p ON s.snap_day = p.snap_day
  WHERE NOT EXISTS (SELECT 1 FROM staged t WHERE t.subscriber_id = s.subscriber_id AND t.snap_day = p.prev_day))
SELECT b.subscriber_id, b.returned_day, n.next_day AS absent_since, b.last_seen_day
FROM back b JOIN nxt n ON n.snap_day = b.last_seen_day
WHERE b.last_seen_day IS NOT NULL"""

SUBSCRIBER_STATUS_HISTORY_SQL = f"""
WITH {STAGED_CTE},
marked AS (SELECT subscriber_id, status, snap_day,
                  lag(status) OVER (PARTITION BY subscriber_id ORDER BY snap_day) AS prev_status,
                  row_number() OVER (PARTITION BY subscriber_id ORDER BY snap_day) AS rn FROM staged),
starts AS (SELECT * FROM marked WHERE rn = 1 OR prev_status IS DISTINCT FROM status)
SELECT subscriber_id, status, snap_day AS valid_from,
       lead(snap_day) OVER (PARTITION BY subscriber_id ORDER BY snap_day) AS valid_to
FROM starts"""

SNAPSHOT_GAP_FILL_SQL = f"""
WITH {STAGED_CTE},
days AS (SELECT DISTINCT snap_day FROM staged),
cal AS (SELECT CAST(unnest(generate_series(min(snap_day), max(snap_day), INTERVAL 1 DAY)) AS DATE) AS day FROM staged),
fill AS (SELECT c.day, (SELECT max(d.snap_day) FROM days d WHERE d.snap_day <= c.day) AS source_day FROM cal c)
SELECT s.subscriber_id, f.day, f.source_day, f.day <> f.source_day AS stale, s.segment, s.status, s.plan_id
FROM fill f JOIN staged s ON s.snap_day = f.source_day"""

MART_BACKFILL_REPLAY_SQL = f"""
WITH {STAGED_CTE},
pub AS (SELECT DISTINCT segment, snap_day FROM staged WHERE segment IS NOT NULL),
seq AS (SELECT segment, snap_day, lag(snap_day) OVER (PARTITION BY segment ORDER BY snap_day) AS prev_day FROM pub),
cur AS (SELECT q.segment, q.snap_day, q.prev_day, s.subscriber_id FROM seq q JOIN staged s USING (segment, snap_day)),
prv AS (SELECT q.segment, q.snap_day, s.subscriber_id FROM seq q JOIN staged s ON s.segment = q.segment AND s.snap_day = q.prev_day)
SELECT q.snap_day AS day, q.segment,
       (SELECT count(*) FROM cur c WHERE c.segment = q.segment AND c.snap_day = q.snap_day) AS published,
       (SELECT count(*) FROM cur c WHERE c.segment = q.segment AND c.snap_day = q.snap_day
          AND NOT EXISTS (SELECT 1 FROM prv p WHERE p.segment = c.segment AND p.snap_day = c.snap_day AND p.subscriber_id = c.subscriber_id)) AS joined,
       (SELECT count(*) FROM prv p WHERE p.segment = q.segment AND p.snap_day = q.snap_day
          AND NOT EXISTS (SELECT 1 FROM cur c WHERE p.segment = c.segment AND p.snap_day = c.snap_day AND p.subscriber_id = c.subscriber_id)) AS departed
FROM seq q"""

SNAPSHOT_DAY_COMPLETENESS_SQL = f"""
WITH s AS (SELECT {sql_day_key('snap_key')} AS day, subscriber_id FROM base_snapshot),
c AS (SELECT day, count(DISTINCT subscriber_id) AS n FROM s WHERE day IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
j AS (SELECT cal.day, coalesce(c.n, 0) AS subscribers, c.n IS NULL AS missing,
             (SELECT c2.n FROM c c2 WHERE c2.day < cal.day ORDER BY c2.day DESC LIMIT 1) AS prev_subscribers
      FROM cal LEFT JOIN c USING (day))
SELECT day, subscribers, missing, prev_subscribers,
       CASE WHEN NOT missing THEN subscribers - prev_subscribers END AS change FROM j"""

SNAPSHOT_QUALITY_PROFILE_SQL = f"""
WITH per_sub AS (
  SELECT snap_key, subscriber_id, count(*) AS rows, count(DISTINCT base_snapshot) AS distinct_rows
  FROM base_snapshot GROUP BY 1, 2),
d AS (SELECT snap_key, sum(rows) AS row_count, sum(rows) - sum(distinct_rows) AS exact_repeats,
             count(*) AS subscribers, count(*) FILTER (WHERE distinct_rows > 1) AS corrected
      FROM per_sub GROUP BY 1),
f AS (SELECT snap_key,
             count(*) FILTER (WHERE {sql_upper('segment')} IS NULL) AS null_segment,
             count(*) FILTER (WHERE {sql_upper('segment')} IS NOT NULL AND {sql_upper('segment')} NOT IN ('FIXED', 'POSTPAID', 'PREPAID')) AS bad_segment,
             count(*) FILTER (WHERE {sql_upper('status')} IS NULL) AS null_status,
             count(*) FILTER (WHERE balance < 0) AS negative_balance
      FROM base_snapshot GROUP BY 1)
SELECT snap_key, row_count, exact_repeats, subscribers, corrected, null_segment, bad_segment, null_status, negative_balance
FROM d JOIN f USING (snap_key)"""

LATE_SNAPSHOT_ROWS_SQL = f"""
WITH s AS (SELECT snap_key, subscriber_id, loaded_at, CAST({sql_day_key('snap_key')} AS TIMESTAMP) AS start FROM base_snapshot)
SELECT snap_key, count(*) AS late_rows, count(DISTINCT subscriber_id) AS late_subscribers,
       max(CAST(floor(epoch_us(loaded_at - start) / 3600000000) AS BIGINT)) AS max_delay_hours
FROM s WHERE loaded_at >= start + INTERVAL 2 DAY GROUP BY 1"""
