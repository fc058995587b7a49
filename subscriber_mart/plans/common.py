"""Pieces shared by the jobs: default parameters, staged snapshots and SQL fragments."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.sources.tables import read_table

# Default run day of the daily jobs and the clock time and cutoff of the refresh decision.
AS_OF = _dt.date(2026, 11, 1)
NOW = _dt.datetime(2026, 11, 1, 14, 0, 0)
CUTOFF = "15:00"


def staged(spark: SparkSession, root: str, columns=()) -> DataFrame:
    """The lake snapshot staged: one row per subscriber and snapshot day, with segment, status,
    plan and balance plus the named ``columns`` (all columns when ``columns`` is None)."""
    return stage_subscribers(read_table(spark, root, "base_snapshot"), columns=None if columns is None else list(columns))


def newest_staged_day(snapshot: DataFrame, segment: str, columns=(), up_to: _dt.date | None = None) -> tuple[_dt.date | None, DataFrame]:
    """The newest snapshot day (up to ``up_to``) with a staged row of ``segment``, and the staged rows
    of all segments on that day.

    Day keys that hold the segment are listed first (one value per day); the day is then a literal
    that reaches the scan, so no other day is staged. A later correction can move a day's last rows
    to another segment; then the day before it is tried. Without any such day: ``(None, no rows)``.
    """
    held = snapshot.filter((upper_code("segment") == F.lit(segment)) & parse_day_key("snap_key").isNotNull())
    if up_to is not None:
        held = held.filter(F.col("snap_key") <= F.lit(int(f"{up_to:%Y%m%d}")))
    for key in sorted((r["snap_key"] for r in held.select("snap_key").distinct().collect()), reverse=True):
        rows = stage_subscribers(snapshot.filter(F.col("snap_key") == F.lit(key)), columns=list(columns))
        if not rows.filter(F.col("segment") == F.lit(segment)).isEmpty():
            return _dt.datetime.strptime(str(key), "%Y%m%d").date(), rows
    return None, stage_subscribers(snapshot.filter(F.lit(False)), columns=list(columns))


def newest_segment_rows(spark: SparkSession, root: str, segment: str, columns=()) -> DataFrame:
    """Staged rows of ``segment`` on its newest snapshot day."""
    _, rows = newest_staged_day(read_table(spark, root, "base_snapshot"), segment, columns)
    return rows.filter(F.col("segment") == F.lit(segment))


def lake_marks(spark: SparkSession, root: str) -> DataFrame:
    """Raw snapshot rows reduced to ``(segment, day)`` with normalised segment and parsed day."""
    snap = read_table(spark, root, "base_snapshot")
    return snap.select(upper_code("segment").alias("segment"), parse_day_key("snap_key").alias("day"))


def mart_marks(spark: SparkSession, root: str) -> DataFrame:
    """Published mart rows reduced to ``(segment, day)`` with normalised segment."""
    mart = read_table(spark, root, "mart_current")
    return mart.select(upper_code("susc_mkt").alias("segment"), F.col("data_dt").alias("day"))


# SQL: the YYYYMMDD key of column {k} as a date, NULL unless it is a real calendar day.
def sql_day_key(k: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match(CAST({k} AS VARCHAR), '[0-9]{{8}}') "
        f"AND strftime(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d'), '%Y%m%d') = CAST({k} AS VARCHAR) "
        f"THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END)"
    )


# SQL: trimmed upper-cased text of column {c}, empty as NULL.
def sql_upper(c: str) -> str:
    return f"NULLIF(upper(trim({c})), '')"


def sql_lower(c: str) -> str:
    return f"NULLIF(lower(trim({c})), '')"


# SQL view of the staged snapshot: the latest load per subscriber and day.
STAGED_CTE = f"""
staged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT subscriber_id, {sql_day_key('snap_key')} AS snap_day, account_id, msisdn,
           {sql_upper('segment')} AS segment, {sql_upper('status')} AS status,
           plan_id, balance, data_usage_mb, activation_date, customer_name, email, loaded_at,
           row_number() OVER (
             PARTITION BY subscriber_id, {sql_day_key('snap_key')}
             ORDER BY loaded_at DESC NULLS LAST, {sql_upper('status')} ASC NULLS LAST,
                      plan_id ASC NULLS LAST, balance ASC NULLS LAST,
                      {sql_upper('segment')} ASC NULLS LAST, account_id ASC NULLS LAST,
                      msisdn ASC NULLS LAST, data_usage_mb ASC NULLS LAST,
                      activation_date ASC NULLS LAST, customer_name ASC NULLS LAST, email ASC NULLS LAST
           ) AS rn
    FROM base_snapshot
    WHERE {sql_day_key('snap_key')} IS NOT NULL
  ) WHERE rn = 1
)"""
