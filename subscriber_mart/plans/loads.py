"""Incremental load jobs: e-mail event copy, recharge sync and the recharge late reload."""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart.functions.text import lower_code
from subscriber_mart.operators import freshness as fr
from subscriber_mart.operators.recharges import recharge_days, valid_recharges
from subscriber_mart.plans.common import sql_day_key, sql_lower
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table
from subscriber_mart.streaming import increments

EVENT_COLUMNS = ("event_id", "subscriber_id", "event_ts", "event_type", "campaign_code", "received_at")

# Days of the daily e-mail event loads.
EVENT_LOAD_DAYS = (_dt.date(2026, 8, 1), _dt.date(2026, 11, 7))


def email_event_copy(spark: SparkSession, root: str, days=EVENT_LOAD_DAYS) -> DataFrame:
    """Copies e-mail events into the events history one daily increment at a time, each load
    taking the events that arrived after the target's watermark; the history is partitioned by
    event day. The result equals one full load."""
    events = read_table(spark, root, "email_activity").select(*EVENT_COLUMNS).withColumn("event_type", lower_code("event_type"))
    events = events.withColumn("event_day", F.to_date("event_ts"))
    run = run_folder(spark, "email_events")
    arrived = increments.stage_by_day(events.withColumn("_arrival", F.to_date("received_at")), posixpath.join(run, "arrivals"), "_arrival", "event_id")
    target = posixpath.join(run, "events")
    out = increments.daily_increments(spark, arrived, target, "received_at", "event_id", "event_day", days[0], days[1], events.schema, "_arrival", unique=True)
    return out.select(*EVENT_COLUMNS)


RECHARGE_COLUMNS = ("recharge_id", "subscriber_id", "day", "recharge_ts", "amount", "channel")
SYNC_CUTOFF_KEY = 20261015


def recharge_history_sync(spark: SparkSession, root: str, cutoff_key: int = SYNC_CUTOFF_KEY) -> DataFrame:
    """Checks how far the recharge landing copy lags the lake and appends the missing days.

    The landing copy starts as the lake through ``cutoff_key``. The lag check compares the two
    watermarks; when behind, every valid recharge after the landing watermark is appended,
    partitioned by day. A second sync finds the copy caught up and appends nothing. Returns
    the rows appended by the first sync.
    """
    events = read_table(spark, root, "recharge_events")
    # A max is the same with or without repeated lines, so the lag check skips the de-duplication.
    lake_days = recharge_days(events).select("day")
    target = posixpath.join(run_folder(spark, "recharge_sync"), "landing")
    landed = valid_recharges(events.filter(F.col("day_key") <= F.lit(cutoff_key))).select(*RECHARGE_COLUMNS)
    storage.land_table(landed.hint("rebalance", "day"), target, "day")
    schema = landed.schema
    before = storage.read_parquet(spark, target, schema).agg(F.max("day")).first()[0]
    for _ in range(2):
        landing = storage.read_parquet(spark, target, schema)
        marks = fr.max_watermark(lake_days, "day", "source_through").crossJoin(fr.max_watermark(landing, "day", "target_through"))
        caught_up, lag = fr.replication_lag(F.col("source_through"), F.col("target_through"))
        check = marks.select("source_through", "target_through", caught_up.alias("caught_up"), lag.alias("lag_days")).first()
        if check["caught_up"]:
            continue
        missing = valid_recharges(events, after=check["target_through"]).select(*RECHARGE_COLUMNS)
        storage.append_rows(missing.hint("rebalance", "day"), target, ["day"])
    landed = storage.read_parquet(spark, target, schema)
    appended = landed if before is None else landed.filter(F.col("day") > F.lit(before))
    return appended.select(*RECHARGE_COLUMNS)


# Daily loads of the recharge late reload, at 06:00, and the days each load replaces.
RELOAD_DAYS = (_dt.date(2026, 8, 2), _dt.date(2026, 11, 12))
RELOAD_TIME = _dt.time(6, 0)
RELOAD_WINDOW = 7


def recharge_late_reload(spark: SparkSession, root: str, window: int = RELOAD_WINDOW, days=RELOAD_DAYS) -> DataFrame:
    """Runs the daily recharge load with a look-back: each load replaces the last ``window``
    days with the rows visible by then, so rows landing late for loaded days are kept. The lake
    is first laid out by day once, so each load reads only the days it replaces."""
    src = recharge_days(read_table(spark, root, "recharge_events")).select("recharge_id", "day", "subscriber_id", "amount", "channel", "loaded_at")
    run = run_folder(spark, "recharge_reload")
    src = increments.stage_by_day(src, posixpath.join(run, "lake_by_day"), "day", "recharge_id")
    target = posixpath.join(run, "history")
    day = days[0]
    while day <= days[1]:
        increments.reload_recent_days(spark, src, target, "day", "recharge_id", _dt.datetime.combine(day, RELOAD_TIME), window, day == days[0], unique=True)
        day += _dt.timedelta(days=1)
    schema = T.StructType([src.schema[c] for c in ("recharge_id", "subscriber_id", "amount", "channel", "loaded_at", "day")])
    return storage.read_parquet(spark, target, schema).select("recharge_id", "subscriber_id", "day", "amount", "channel", "loaded_at")


EMAIL_EVENT_COPY_SQL = f"""
SELECT DISTINCT event_id, subscriber_id, event_ts, {sql_lower('event_type')} AS event_type, campaign_code, received_at
FROM email_activity WHERE received_at < TIMESTAMP '2026-11-08 00:00:00'"""

RECHARGE_HISTORY_SYNC_SQL = f"""
WITH r AS (SELECT DISTINCT recharge_id, subscriber_id, {sql_day_key('day_key')} AS day, recharge_ts, amount, channel, day_key
           FROM recharge_events WHERE {sql_day_key('day_key')} IS NOT NULL)
SELECT recharge_id, subscriber_id, day, recharge_ts, amount, channel FROM r
WHERE day > coalesce((SELECT max(day) FROM r WHERE day_key <= 20261015), DATE '0001-01-01')"""

RECHARGE_LATE_RELOAD_SQL = f"""
SELECT DISTINCT recharge_id, subscriber_id, {sql_day_key('day_key')} AS day, amount, channel, loaded_at
FROM recharge_events
WHERE {sql_day_key('day_key')} IS NOT NULL
  AND loaded_at <= CAST({sql_day_key('day_key')} AS TIMESTAMP) + INTERVAL 7 DAY + INTERVAL 6 HOUR
  AND {sql_day_key('day_key')} < DATE '2026-11-12'"""
