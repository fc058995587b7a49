"""The full prepaid refresh: the published mart with everything kept beside it."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.text import lower_code, upper_code
from subscriber_mart.operators import history
from subscriber_mart.operators.mart import upsert_subscribers
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.plans.common import AS_OF, sql_day_key, sql_upper
from subscriber_mart.plans.loads import EVENT_COLUMNS
from subscriber_mart.plans.profiles import PREPAID_CTE, prepaid_profile, publish_segment, start_mart
from subscriber_mart.plans.refresh import backed_up, land_snapshot_day
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table
from subscriber_mart.streaming.offers import rank_drop

BACKUP_TABLES = ("base_snapshot", "recharge_events", "rate_plans")


def refresh_prepaid(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Refreshes the PREPAID mart and its side tables below ``store`` for the latest prepaid snapshot
    day; every write replaces what an earlier run for that day wrote. Returns the run record: rows
    and distinct subscribers of each output (subscribers are NULL where a table has none)."""
    snap, mart = read_table(spark, root, "base_snapshot"), read_table(spark, root, "mart_current")
    at = {k: posixpath.join(store, k) for k in ("landing", "mart", "dimension", "status_history", "events", "offers", "backups")}
    day, profile = prepaid_profile(snap, read_table(spark, root, "recharge_events"), read_table(spark, root, "rate_plans"))
    land_snapshot_day(spark, root, at["landing"], "PREPAID", day)
    start_mart(spark, root, at["mart"])
    publish_segment(spark, at["mart"], profile, "PREPAID")

    columns = ("subscriber_id", "day", "segment", "status", "plan_id", "balance")
    current = mart.filter(upper_code("susc_mkt") == "PREPAID").withColumn("day", F.col("data_dt")).withColumn("segment", F.lit("PREPAID"))
    updates = profile.withColumn("day", F.col("data_dt")).withColumn("segment", F.lit("PREPAID")).select(*columns)
    upsert_subscribers(current.select(*columns, "published_at"), updates).write.mode("overwrite").parquet(at["dimension"])
    prepaid = stage_subscribers(snap.filter(upper_code("segment") == "PREPAID"), columns=[])
    history.status_history(prepaid).write.mode("overwrite").parquet(at["status_history"])

    events = read_table(spark, root, "email_activity").select(*EVENT_COLUMNS).withColumn("event_type", lower_code("event_type"))
    events.dropDuplicates(["event_id"]).write.mode("overwrite").parquet(at["events"])
    rank_drop(read_table(spark, root, "offer_drops")).write.mode("overwrite").parquet(at["offers"])

    record = None
    for name in ("landing", "mart", "dimension", "status_history", "events", "offers"):
        kept = storage.read_parquet(spark, at[name], snap.select("subscriber_id").schema)
        line = kept.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("subscriber_id").alias("subscribers")).withColumn("output", F.lit(name))
        record = line if record is None else record.unionByName(line)
    for table in BACKUP_TABLES:
        backed_up(spark, root, at["backups"], table, day or AS_OF)
        copy = spark.read.parquet(storage.partition_path(posixpath.join(at["backups"], table), "backup_day", day or AS_OF))
        who = F.count_distinct("subscriber_id") if "subscriber_id" in copy.columns else F.lit(None).cast("long")
        record = record.unionByName(copy.agg(F.count(F.lit(1)).alias("row_count"), who.alias("subscribers")).withColumn("output", F.lit(f"backup_{table}")))
    return record.select("output", F.lit(day).cast("date").alias("data_dt"), "row_count", "subscribers")


def prepaid_pipeline_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Runs the full prepaid refresh into a new run folder and returns its run record."""
    return refresh_prepaid(spark, root, run_folder(spark, "prepaid_pipeline"))


_COUNTS = "(SELECT s FROM s) AS data_dt, count(*) AS row_count, count(DISTINCT subscriber_id) AS subscribers"

PREPAID_PIPELINE_REFRESH_SQL = f"""
WITH {PREPAID_CTE},
s AS (SELECT max(snap_day) AS s FROM staged),
landing AS (SELECT subscriber_id FROM prepaid_rows WHERE {sql_day_key('snap_key')} = (SELECT s FROM s)),
published AS (SELECT subscriber_id FROM mart_current WHERE {sql_upper('susc_mkt')} IS DISTINCT FROM 'PREPAID'
              UNION ALL SELECT DISTINCT subscriber_id FROM landing),
dimension AS (SELECT subscriber_id FROM landing UNION SELECT subscriber_id FROM mart_current WHERE {sql_upper('susc_mkt')} = 'PREPAID'),
marked AS (SELECT subscriber_id, status, lag(status) OVER w AS old, row_number() OVER w AS n FROM staged
           WINDOW w AS (PARTITION BY subscriber_id ORDER BY snap_day)),
runs AS (SELECT subscriber_id FROM marked WHERE n = 1 OR old IS DISTINCT FROM status),
events AS (SELECT event_id, any_value(subscriber_id) AS subscriber_id FROM email_activity GROUP BY 1),
offers AS (SELECT DISTINCT drop_file, subscriber_id, offer_id FROM offer_drops WHERE score IS NOT NULL)
SELECT 'landing' AS output, {_COUNTS} FROM landing
UNION ALL SELECT 'mart', {_COUNTS} FROM published
UNION ALL SELECT 'dimension', {_COUNTS} FROM dimension
UNION ALL SELECT 'status_history', {_COUNTS} FROM runs
UNION ALL SELECT 'events', {_COUNTS} FROM events
UNION ALL SELECT 'offers', {_COUNTS} FROM offers
UNION ALL SELECT 'backup_base_snapshot', {_COUNTS} FROM base_snapshot
UNION ALL SELECT 'backup_recharge_events', {_COUNTS} FROM recharge_events
UNION ALL SELECT 'backup_rate_plans', (SELECT s FROM s), count(*), NULL FROM rate_plans"""
