"""End-to-end refresh flows: feedback load, fixed-line and postpaid refreshes.

Each flow composes the operators and writes its outputs below a fresh run folder of the
shared checkpoint root; the returned DataFrame is what the flow published, read back.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators import email, history, rate_plans, responses, scores
from subscriber_mart.operators.enrichment import account_postpaid, assemble_profile
from subscriber_mart.operators.mart import MART_COLUMNS, stamp_history, upsert_subscribers
from subscriber_mart.plans.common import AS_OF, STAGED_CTE, newest_staged_day, sql_upper, staged
from subscriber_mart.plans.profiles import churn_scores, start_mart
from subscriber_mart.plans.snapshots import with_snap_day
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table

HISTORY_COLUMNS = ("response_id", "feed", "delivery_dt", "subscriber_id", "msisdn", "campaign_code", "contact_ts", "outcome")

# Days a fixed-line snapshot takes to arrive, and the models whose scores its profile carries.
FIXED_LAG = 2
SCORE_MODELS = ("churn_v3", "upsell_v2", "collect_risk_v1")


def checked_lines(lines: DataFrame, segment: str, delivered: F.Column) -> tuple[DataFrame, DataFrame]:
    """A segment's feedback lines of the ``delivered`` days as ``(valid, rejected with a reason)``. Each
    feed's file is picked by its name and delivery day."""
    own_name = F.col("file_name") == F.concat(F.col("feed"), F.lit("_"), F.date_format("delivery_dt", "yyyyMMdd"), F.lit(".csv"))
    picked = lines.filter(delivered & F.col("feed").isin(list(responses.SEGMENT_FEEDS[segment])) & own_name)
    valid, rejected = responses.validate_responses(picked)
    return valid.select(*HISTORY_COLUMNS), rejected.select(*HISTORY_COLUMNS, "reason")


def append_feedback(spark: SparkSession, valid: DataFrame, segment: str, paths: dict[str, str]) -> None:
    """Stages a day's valid lines in place of the segment's last ones (an empty day clears them) and
    appends the response ids that the history has not seen; a rerun appends nothing.

    The history is looked up by the ids staged. Spark knows the size of the staged files and sends a
    usual day's ids to the history, so the history itself is not shuffled.
    """
    storage.reload_segment(valid, paths["staging"], "segment", segment)
    staged_lines = spark.read.schema(valid.schema).parquet(storage.partition_path(paths["staging"], "segment", segment))
    hist = storage.read_parquet(spark, paths["history"], valid.schema)
    seen = hist.select("response_id").join(staged_lines.select("response_id"), "response_id", "left_semi")
    storage.append_rows(responses.new_responses(staged_lines, seen).select(*HISTORY_COLUMNS), paths["history"])


def load_feedback_day(spark: SparkSession, lines: DataFrame, segment: str, day: _dt.date, paths: dict[str, str]) -> None:
    """The daily feedback load of one delivery day: its quarantine, staging and unseen responses."""
    valid, rejected = checked_lines(lines, segment, F.col("delivery_dt") == F.lit(day))
    storage.reload_segment(rejected, paths["quarantine"], "delivery_dt", day)
    append_feedback(spark, valid, segment, paths)


def backfill_feedback(lines: DataFrame, segment: str, before: _dt.date, paths: dict[str, str]) -> None:
    """Starts a segment's response history and quarantine from all deliveries before ``before`` in
    one pass: each valid response id once, from its earliest delivery."""
    valid, rejected = checked_lines(lines, segment, F.col("delivery_dt") < F.lit(before))
    storage.land_table(rejected, paths["quarantine"], "delivery_dt")
    w = Window.partitionBy("response_id").orderBy("delivery_dt")
    valid.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n").write.mode("overwrite").parquet(paths["history"])


def feedback_paths(run: str) -> dict[str, str]:
    return {k: posixpath.join(run, k) for k in ("quarantine", "delivered", "staging", "history")}


def feedback_daily_load(spark: SparkSession, root: str, segment: str = "FIXED") -> DataFrame:
    """Loads every delivery day in ascending order from an empty history, then the last day again
    (which adds nothing). Returns the response history: one row per valid response id, from its earliest
    delivery."""
    lines = read_table(spark, root, "campaign_responses").select(*HISTORY_COLUMNS, "file_name")
    paths = feedback_paths(run_folder(spark, f"feedback_{segment.lower()}"))
    # One pass checks all lines and lays them out by delivery day; each load then reads its own day.
    valid, rejected = checked_lines(lines, segment, F.col("delivery_dt").isNotNull())
    storage.land_table(rejected.hint("rebalance", "delivery_dt"), paths["quarantine"], "delivery_dt")
    storage.land_table(valid.hint("rebalance", "delivery_dt"), paths["delivered"], "delivery_dt")
    delivered = storage.read_parquet(spark, paths["delivered"], valid.schema).select(*HISTORY_COLUMNS)
    days = [r["delivery_dt"] for r in lines.select("delivery_dt").distinct().orderBy("delivery_dt").collect() if r["delivery_dt"] is not None]
    for day in days + days[-1:]:
        append_feedback(spark, delivered.filter(F.col("delivery_dt") == F.lit(day)), segment, paths)
    return storage.read_parquet(spark, paths["history"], valid.schema).select(*HISTORY_COLUMNS)


def publish(spark: SparkSession, mart_root: str, history_root: str, profile: DataFrame, segment: str, day: _dt.date) -> DataFrame:
    """Publishes ``profile`` as ``segment`` (static overwrite of that segment) and keeps a dated
    history copy of the published rows; returns them."""
    storage.reload_segment(profile.withColumn("susc_mkt", F.lit(segment)), mart_root, "mart_segment", segment)
    published = spark.read.option("mergeSchema", "true").parquet(mart_root).filter(F.col("mart_segment") == F.lit(segment))
    copy = stamp_history(published.select(*MART_COLUMNS), day).withColumn("mart_segment", F.lit(segment))
    storage.land_table(copy, history_root, "mart_segment", "history_day")
    return published.drop("mart_segment")


def run_paths(spark: SparkSession, job: str, root: str) -> dict[str, str]:
    run = run_folder(spark, job)
    paths = {k: posixpath.join(run, k) for k in ("landing", "mart", "mart_history", "side", "backups")}
    start_mart(spark, root, paths["mart"])
    return paths


def fixed_profile(spark: SparkSession, root: str, as_of: _dt.date, up_to: _dt.date | None = None) -> tuple[_dt.date | None, DataFrame]:
    """The day published and the FIXED profile for it: the newest snapshot, postpaid account data,
    latest score per model and campaign responses. Where the expected day has not arrived, the
    newest snapshot stands in for it, flagged stale."""
    source_day, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), "FIXED", ["account_id"], up_to)
    day = source_day and max(source_day, min(as_of - _dt.timedelta(days=FIXED_LAG), up_to or _dt.date.max))
    base = rows.filter(F.col("segment") == "FIXED").select(
        "subscriber_id", "account_id", "segment", "status", "plan_id", "balance",
        F.lit(day).cast("date").alias("data_dt"), F.lit(day != source_day).alias("stale"),
    )
    enriched = account_postpaid(base, rows.filter(F.col("segment") == "POSTPAID"))
    parsed = scores.parse_payloads(read_table(spark, root, "model_scores"))
    latest = scores.latest_scores(parsed).groupBy("subscriber_id").pivot("model_name", list(SCORE_MODELS)).agg(F.first("score"))
    summary = responses.response_summary(read_table(spark, root, "campaign_responses"), as_of)
    return day, assemble_profile(enriched, [(latest, "subscriber_id", {}), (summary, "subscriber_id", {"responses": 0})])


def contingency_expected_day(
    spark: SparkSession, root: str, as_of: _dt.date = _dt.date(2026, 11, 4), lag_days: int = FIXED_LAG
) -> DataFrame:
    """The fixed-line snapshot to use for the day expected by ``as_of``: that day's own, or the latest
    earlier one, flagged stale, when it has not arrived. Later snapshots play no part."""
    expected = as_of - _dt.timedelta(days=lag_days)
    source_day, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), "FIXED", ["account_id"], expected)
    return rows.filter(F.col("segment") == "FIXED").select(
        "subscriber_id", F.lit(expected).alias("expected_day"), F.col("snap_day").alias("source_day"),
        F.lit(source_day != expected).alias("stale"), "account_id", "status", "plan_id", "balance",
    )


def write_mail_engagement(spark: SparkSession, root: str, side: str) -> None:
    """Side output of the refreshes that feed e-mail campaigns."""
    email.mail_engagement(read_table(spark, root, "email_activity")).write.mode("overwrite").parquet(posixpath.join(side, "mail_engagement"))


def refresh_fixed(spark: SparkSession, root: str, paths: dict[str, str], as_of: _dt.date, up_to: _dt.date | None = None) -> tuple[_dt.date | None, DataFrame]:
    """Publishes the FIXED mart below ``paths`` and writes who left beside it; returns its day and rows."""
    day, profile = fixed_profile(spark, root, as_of, up_to)
    history.detect_churn(staged(spark, root).filter(F.col("segment") == "FIXED")).write.mode("overwrite").parquet(posixpath.join(paths["side"], "churn"))
    return day, publish(spark, paths["mart"], paths["mart_history"], profile, "FIXED", day or as_of)


def fixed_line_refresh(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Daily fixed-line refresh: staged snapshot with contingency, postpaid account data, scores
    and responses, published as the FIXED mart; churn and mail engagement written alongside."""
    paths = run_paths(spark, "fixed_refresh", root)
    write_mail_engagement(spark, root, paths["side"])
    return refresh_fixed(spark, root, paths, as_of)[1]


def postpaid_profile(
    spark: SparkSession, root: str, response_history: DataFrame, up_to: _dt.date | None = None
) -> tuple[_dt.date | None, DataFrame]:
    """The latest postpaid snapshot day and its POSTPAID profile: plan fee, churn score and the
    subscriber's responses in the history."""
    day, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), "POSTPAID", ["account_id"], up_to)
    base = rows.filter(F.col("segment") == "POSTPAID").select("subscriber_id", F.col("snap_day").alias("data_dt"), "account_id", "status", "plan_id", "balance")
    fees = rate_plans.plan_fees(read_table(spark, root, "rate_plans"))
    churn = churn_scores(read_table(spark, root, "model_scores"))
    resp = response_history.filter(F.col("subscriber_id").isNotNull()).groupBy("subscriber_id").agg(F.count_distinct("response_id").alias("responses"))
    return day, assemble_profile(base, [(fees, "plan_id", {}), (churn, "subscriber_id", {}), (resp, "subscriber_id", {"responses": 0})])


def land_snapshot_day(spark: SparkSession, root: str, target: str, segment: str, day: _dt.date | None) -> None:
    """Lands the raw rows of ``segment`` on ``day``, repeats kept; only that day is read and replaced."""
    snap = read_table(spark, root, "base_snapshot")
    rows = snap.filter((F.col("snap_key") == F.lit(int(f"{day:%Y%m%d}") if day else None)) & (upper_code("segment") == F.lit(segment)))
    storage.land_table(with_snap_day(rows).withColumn("landed_segment", F.lit(segment)), target, "landed_segment", "snap_day")


def refresh_postpaid(spark: SparkSession, root: str, paths: dict[str, str], up_to: _dt.date | None = None) -> tuple[_dt.date | None, DataFrame]:
    """Loads the newest postpaid feedback into the response history, then lands and publishes the
    POSTPAID mart with the valid responses of that history; returns its day and rows."""
    lines = read_table(spark, root, "campaign_responses").select(*HISTORY_COLUMNS, "file_name")
    fb = feedback_paths(posixpath.join(paths["side"], "feedback"))
    last = lines.filter(F.col("feed").isin(list(responses.SEGMENT_FEEDS["POSTPAID"]))).agg(F.max("delivery_dt")).first()[0]
    if last is not None:
        backfill_feedback(lines, "POSTPAID", last, fb)
        load_feedback_day(spark, lines, "POSTPAID", last, fb)
    schema = T.StructType([lines.schema[c] for c in HISTORY_COLUMNS])
    day, profile = postpaid_profile(spark, root, storage.read_parquet(spark, fb["history"], schema), up_to)
    land_snapshot_day(spark, root, paths["landing"], "POSTPAID", day)
    return day, publish(spark, paths["mart"], paths["mart_history"], profile, "POSTPAID", day or AS_OF)


def postpaid_campaign_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily postpaid refresh: load the newest feedback delivery into the accumulated response
    history, assemble profiles, land their snapshot day, publish the POSTPAID mart and keep its
    dated history copy; mail engagement written alongside."""
    paths = run_paths(spark, "postpaid_campaign", root)
    write_mail_engagement(spark, root, paths["side"])
    return refresh_postpaid(spark, root, paths)[1]


def postpaid_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables kept beside the POSTPAID mart: plan and subscriber dimensions, status and plan history."""
    stg = staged(spark, root, ["account_id"]).filter(F.col("segment") == "POSTPAID")
    feed = read_table(spark, root, "rate_plans")
    current = read_table(spark, root, "mart_current").filter(upper_code("susc_mkt") == "POSTPAID").select(
        "subscriber_id", F.col("data_dt").alias("day"), upper_code("susc_mkt").alias("segment"), "status", "plan_id", "balance", "published_at"
    )
    updates = stg.select("subscriber_id", F.col("snap_day").alias("day"), "segment", "status", "plan_id", "balance")
    return {
        "plan_dimension": rate_plans.plan_dimension(feed),
        "subscriber_dimension": upsert_subscribers(current, updates).drop("published_at"),
        "status_history": history.status_history(stg),
        "plan_changes": rate_plans.plan_changes(stg, rate_plans.plan_fees(feed)),
    }


def backed_up(spark: SparkSession, root: str, target: str, table: str, day: _dt.date) -> int:
    """Backs up a source table for ``day`` and returns the copy's rows; a differing copy is an error."""
    check = storage.backup_table(spark, read_table(spark, root, table), target, table, day).first()
    if not check["matches"]:
        raise RuntimeError(f"the backup of {table} differs from its source")
    return int(check["backup_rows"])


def postpaid_plan_refresh(spark: SparkSession, root: str, backup_day: _dt.date = AS_OF) -> DataFrame:
    """Postpaid refresh with rate plans: landed and staged snapshot, plan dimension, subscriber
    dimension upsert, status history and plan changes, publication with each line's plan, then
    backups. Returns one row per output with its row count."""
    paths = run_paths(spark, "postpaid_plans", root)
    outputs = postpaid_tables(spark, root)
    for name, df in outputs.items():
        df.write.parquet(posixpath.join(paths["side"], name))
    day, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), "POSTPAID")
    land_snapshot_day(spark, root, paths["landing"], "POSTPAID", day)
    base = rows.filter(F.col("segment") == "POSTPAID").select("subscriber_id", F.col("snap_day").alias("data_dt"), "status", "plan_id", "balance")
    plans = outputs["plan_dimension"].select("plan_id", "plan_name", F.col("monthly_fee").alias("plan_fee"), "data_gb")
    published = publish(spark, paths["mart"], paths["mart_history"], assemble_profile(base, [(plans, "plan_id", {})]), "POSTPAID", day or AS_OF)
    counts = [(name, spark.read.parquet(posixpath.join(paths["side"], name)).count()) for name in outputs]
    counts.append(("published_postpaid", published.count()))
    counts += [(f"backup_{t}", backed_up(spark, root, paths["backups"], t, backup_day)) for t in ("base_snapshot", "rate_plans")]
    return spark.createDataFrame(counts, "output string, rows long")


CONTINGENCY_EXPECTED_DAY_SQL = f"""
WITH {STAGED_CTE},
d AS (SELECT max(snap_day) AS day FROM staged WHERE segment = 'FIXED' AND snap_day <= DATE '2026-11-02')
SELECT subscriber_id, DATE '2026-11-02' AS expected_day, snap_day AS source_day, snap_day < DATE '2026-11-02' AS stale,
       account_id, status, plan_id, balance
FROM staged JOIN d ON snap_day = d.day WHERE segment = 'FIXED'"""

FEEDBACK_DAILY_LOAD_SQL = f"""
WITH v AS (SELECT response_id, feed, delivery_dt, subscriber_id, msisdn, campaign_code, contact_ts, {sql_upper('outcome')} AS outcome
           FROM campaign_responses
           WHERE feed IN ('callback_after', 'callback_before', 'collections', 'onboarding')
             AND file_name = feed || '_' || strftime(delivery_dt, '%Y%m%d') || '.csv'
             AND contact_ts IS NOT NULL
             AND {sql_upper('outcome')} IN ('ACCEPTED', 'DECLINED', 'NO_ANSWER', 'CALLBACK', 'PROMISE_TO_PAY')
             AND (subscriber_id IS NOT NULL OR msisdn IS NOT NULL))
SELECT DISTINCT ON (response_id) response_id, feed, delivery_dt, subscriber_id, msisdn, campaign_code, contact_ts, outcome
FROM v ORDER BY response_id, delivery_dt"""
