"""The daily entry point: decide for each segment, then run its refresh."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.plans.common import AS_OF, CUTOFF, NOW
from subscriber_mart.plans.freshness import segment_refresh_decision
from subscriber_mart.plans.prepaid import refresh_prepaid
from subscriber_mart.plans.profiles import prepaid_profile
from subscriber_mart.plans.refresh import (
    land_snapshot_day, postpaid_tables, publish, refresh_fixed, refresh_postpaid, run_paths, write_mail_engagement,
)
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table


def refresh_segment(spark: SparkSession, root: str, paths: dict[str, str], segment: str, action: str, through: _dt.date | None, as_of: _dt.date) -> tuple[_dt.date | None, DataFrame]:
    """Runs a segment's ``full`` or ``derived_only`` refresh below ``paths``: its published day and rows.

    ``derived_only`` computes the derived features again for the day ``through`` which it is published.
    """
    up_to = None if action == "full" else through or as_of
    if segment == "FIXED":
        return refresh_fixed(spark, root, paths, as_of, up_to)
    if segment == "POSTPAID":
        if action == "full":
            for name, table in postpaid_tables(spark, root).items():
                table.write.mode("overwrite").parquet(posixpath.join(paths["side"], "postpaid", name))
        return refresh_postpaid(spark, root, paths, up_to)
    if action == "full":
        refresh_prepaid(spark, root, posixpath.join(paths["side"], "prepaid"))
    day, profile = prepaid_profile(*(read_table(spark, root, t) for t in ("base_snapshot", "recharge_events", "rate_plans")), up_to=up_to)
    return day, publish(spark, paths["mart"], paths["mart_history"], profile, "PREPAID", day or as_of)


def daily_refresh_entry(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW, cutoff: str = CUTOFF) -> DataFrame:
    """Decides per segment, runs the full, derived-only, wait or error path and publishes, writing one
    run record per segment.

    ``full`` lands the newest snapshot and runs the segment's whole refresh with all tables kept beside
    the mart: churn, feedback history, dimensions, status and plan history, offers and backups.
    ``derived_only`` publishes again for the day already published; ``wait`` and ``error`` do nothing.
    """
    decision = segment_refresh_decision(spark, root, as_of, now, cutoff).collect()
    paths = run_paths(spark, "daily_refresh", root)
    records = []
    for d in decision:
        published, data_dt = 0, None
        if d["action"] in ("full", "derived_only"):
            if d["action"] == "full":
                land_snapshot_day(spark, root, paths["landing"], d["segment"], d["source_through"])
            data_dt, rows = refresh_segment(spark, root, paths, d["segment"], d["action"], d["target_through"], as_of)
            published = rows.count()
        records.append((d["segment"], d["status"], d["action"], published, data_dt))
    if any(r[3] for r in records):
        write_mail_engagement(spark, root, paths["side"])
    schema = "segment string, status int, action string, published_rows long, data_dt date"
    log = spark.createDataFrame(records, schema).withColumn("run_day", F.lit(as_of))
    storage.land_table(log, posixpath.join(paths["side"], "run_log"), "run_day")
    return spark.read.parquet(posixpath.join(paths["side"], "run_log")).select("segment", "status", "action", "published_rows", "data_dt", "run_day")
