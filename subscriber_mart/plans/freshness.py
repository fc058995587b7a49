"""Freshness jobs: watermarks of the lake and the mart, and the daily refresh decision."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart import SEGMENTS
from subscriber_mart.functions.dates import parse_day_key, past_cutoff
from subscriber_mart.operators import freshness as fr
from subscriber_mart.operators.staging import filter_segment
from subscriber_mart.plans.common import AS_OF, CUTOFF, NOW, lake_marks, mart_marks, sql_day_key, sql_upper
from subscriber_mart.sources.tables import read_table


def segment_marks(spark: SparkSession, root: str) -> DataFrame:
    """``(segment, source_through, target_through)`` for the three segments, NULL when absent."""
    src = fr.segment_watermarks(lake_marks(spark, root), "day", "segment", alias="source_through")
    tgt = fr.segment_watermarks(mart_marks(spark, root), "day", "segment", alias="target_through")
    return src.join(tgt, "segment")


def segment_refresh_decision(
    spark: SparkSession, root: str, as_of: _dt.date = AS_OF, now: _dt.datetime = NOW, cutoff: str = CUTOFF
) -> DataFrame:
    """Which segments need a full refresh today, which only the derived steps, which must wait
    and which are in error, with the watermarks and lag behind the decision."""
    marks = fr.with_expected_day(segment_marks(spark, root), as_of)
    status = fr.freshness_status(F.col("source_through"), F.col("target_through"), F.col("expected_day"))
    return (
        marks.withColumn("status", status.cast("int"))
        .withColumn("action", fr.refresh_action(F.col("status"), F.lit(now), cutoff))
        .select("segment", "source_through", "target_through", "expected_day", F.col("lag_days").cast("int"), "status", "action")
    )


def freshness_newer(spark: SparkSession, root: str) -> DataFrame:
    """Per segment, whether the lake holds a newer snapshot than the mart."""
    m = segment_marks(spark, root)
    return m.select(
        "segment", "source_through", "target_through",
        fr.freshness_newer(F.col("source_through"), F.col("target_through")).cast("int").alias("newer"),
    )


def freshness_status(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Freshness code per segment: 1 new data, 2 current for the expected day, 0 no news."""
    m = fr.with_expected_day(segment_marks(spark, root), as_of)
    return m.select(
        "segment", "expected_day",
        fr.freshness_status(F.col("source_through"), F.col("target_through"), F.col("expected_day")).cast("int").alias("status"),
    )


def freshness_expected(spark: SparkSession, root: str, as_of: _dt.date = AS_OF) -> DataFrame:
    """Prepaid-style code: 2 mart holds the expected day, 1 lake holds exactly it, else 0."""
    lags = {s: 1 for s in SEGMENTS}
    m = fr.with_expected_day(segment_marks(spark, root), as_of, lags)
    return m.select(
        "segment", "expected_day",
        fr.freshness_expected(F.col("source_through"), F.col("target_through"), F.col("expected_day")).cast("int").alias("status"),
    )


# Clock times around the 15:00 cutoff at which the refresh action is shown.
GRID_CLOCKS = (
    _dt.datetime(2026, 11, 1, 14, 0, 0),
    _dt.datetime(2026, 11, 1, 15, 0, 0),
    _dt.datetime(2026, 11, 1, 15, 0, 0, 1),
    _dt.datetime(2026, 11, 2, 0, 0, 0),
)


def refresh_action_grid(spark: SparkSession, root: str, as_of: _dt.date = AS_OF, clocks=GRID_CLOCKS, cutoff: str = CUTOFF) -> DataFrame:
    """The refresh action of each segment at several clock times around the cutoff."""
    status = freshness_status(spark, root, as_of).select("segment", "status")
    clock_df = spark.createDataFrame([(c,) for c in clocks], T.StructType([T.StructField("clock_ts", T.TimestampNTZType(), False)]))
    grid = status.crossJoin(F.broadcast(clock_df))
    return grid.select(
        "segment", "clock_ts", "status",
        past_cutoff(F.col("clock_ts"), cutoff).alias("past_cutoff"),
        fr.refresh_action(F.col("status"), F.col("clock_ts"), cutoff).alias("action"),
    )


def segment_watermarks(spark: SparkSession, root: str) -> DataFrame:
    """Latest published data day and row count per segment of the mart, absent segments included."""
    return fr.segment_watermarks(
        mart_marks(spark, root), "day", "segment", alias="target_through", count_alias="row_count"
    ).select("segment", "target_through", "row_count")


def watermark_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Lake and mart watermarks side by side for every segment seen in either table."""
    src = lake_marks(spark, root).filter(F.col("segment").isNotNull()).groupBy("segment").agg(F.max("day").alias("source_through"))
    tgt = mart_marks(spark, root).filter(F.col("segment").isNotNull()).groupBy("segment").agg(F.max("day").alias("target_through"))
    return fr.compare_watermarks(src, tgt, ["segment"]).select("segment", "source_through", "target_through")


def table_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid data day, latest load time and row count of the recharge history, as one row."""
    rech = read_table(spark, root, "recharge_events")
    return rech.agg(
        F.max(parse_day_key("day_key")).alias("watermark"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count(F.lit(1)).alias("row_count"),
    )


# Target states of the recharge landing copy: empty, or the lake through a given day key.
LAG_TARGETS = (20261015, 20261030, 20261031)


def recharge_replication_lag(spark: SparkSession, root: str, targets=LAG_TARGETS) -> DataFrame:
    """How far the recharge landing copy lags the lake, for an empty copy and copies cut at
    several day keys. One pass over the lake computes every target's watermark."""
    rech = read_table(spark, root, "recharge_events").select(parse_day_key("day_key").alias("day"), "day_key").filter(F.col("day").isNotNull())
    aggs = [F.max("day").alias("source_through")]
    for k in targets:
        aggs.append(F.max(F.when(F.col("day_key") <= F.lit(k), F.col("day"))).alias(f"t{k}"))
    marks = rech.agg(*aggs)
    stack = ", ".join(["'empty', CAST(NULL AS DATE)"] + [f"'{k}', t{k}" for k in targets])
    rows = marks.selectExpr("source_through", f"stack({len(targets) + 1}, {stack}) AS (target, target_through)")
    caught_up, lag = fr.replication_lag(F.col("source_through"), F.col("target_through"))
    return rows.select("target", "source_through", "target_through", caught_up.alias("caught_up"), lag.alias("lag_days"))


def segment_filter(spark: SparkSession, root: str, segment: str = "PREPAID") -> DataFrame:
    """Published mart rows of one segment, as stored, older publications included."""
    return filter_segment(read_table(spark, root, "mart_current"), segment, "susc_mkt")


_SEG_MARKS_SQL = f"""
segs AS (SELECT * FROM (VALUES ('FIXED', 2), ('POSTPAID', 1), ('PREPAID', 1)) v(segment, lag_days)),
src AS (SELECT {sql_upper('segment')} AS segment, max({sql_day_key('snap_key')}) AS source_through
        FROM base_snapshot GROUP BY 1),
tgt AS (SELECT {sql_upper('susc_mkt')} AS segment, max(data_dt) AS target_through, count(*) AS n
        FROM mart_current GROUP BY 1),
marks AS (SELECT s.segment, s.lag_days, src.source_through, tgt.target_through,
                 coalesce(tgt.n, 0) AS row_count,
                 CAST(DATE '2026-11-01' - s.lag_days * INTERVAL 1 DAY AS DATE) AS expected_day
          FROM segs s LEFT JOIN src USING (segment) LEFT JOIN tgt USING (segment)),
status AS (SELECT *, CASE WHEN source_through IS NOT NULL AND (target_through IS NULL OR source_through > target_through) THEN 1
                          WHEN target_through = expected_day THEN 2 ELSE 0 END AS status FROM marks)"""

SEGMENT_REFRESH_DECISION_SQL = f"""
WITH {_SEG_MARKS_SQL}
SELECT segment, source_through, target_through, expected_day, CAST(lag_days AS INTEGER) AS lag_days, status,
       CASE WHEN status = 1 THEN 'full' WHEN status = 0 THEN 'wait' WHEN status = 2 THEN 'derived_only' ELSE 'error' END AS action
FROM status"""

FRESHNESS_NEWER_SQL = f"""
WITH {_SEG_MARKS_SQL}
SELECT segment, source_through, target_through,
       CASE WHEN source_through IS NOT NULL AND (target_through IS NULL OR source_through > target_through) THEN 1 ELSE 0 END AS newer
FROM marks"""

FRESHNESS_STATUS_SQL = f"""
WITH {_SEG_MARKS_SQL}
SELECT segment, expected_day, status FROM status"""

FRESHNESS_EXPECTED_SQL = f"""
WITH {_SEG_MARKS_SQL}
SELECT segment, DATE '2026-10-31' AS expected_day,
       CASE WHEN target_through = DATE '2026-10-31' THEN 2 WHEN source_through = DATE '2026-10-31' THEN 1 ELSE 0 END AS status
FROM marks"""

REFRESH_ACTION_GRID_SQL = f"""
WITH {_SEG_MARKS_SQL},
clocks AS (SELECT * FROM (VALUES (TIMESTAMP '2026-11-01 14:00:00', false), (TIMESTAMP '2026-11-01 15:00:00', false),
                                 (TIMESTAMP '2026-11-01 15:00:00.000001', true), (TIMESTAMP '2026-11-02 00:00:00', false)) c(clock_ts, past_cutoff))
SELECT segment, clock_ts, status, past_cutoff,
       CASE WHEN status = 1 THEN 'full' WHEN status = 0 AND NOT past_cutoff THEN 'wait'
            WHEN status = 2 OR past_cutoff THEN 'derived_only' ELSE 'error' END AS action
FROM status CROSS JOIN clocks"""

SEGMENT_WATERMARKS_SQL = f"""
WITH {_SEG_MARKS_SQL}
SELECT segment, target_through, row_count FROM marks"""

WATERMARK_COMPARISON_SQL = f"""
WITH src AS (SELECT {sql_upper('segment')} AS segment, max({sql_day_key('snap_key')}) AS source_through
             FROM base_snapshot WHERE {sql_upper('segment')} IS NOT NULL GROUP BY 1),
     tgt AS (SELECT {sql_upper('susc_mkt')} AS segment, max(data_dt) AS target_through
             FROM mart_current WHERE {sql_upper('susc_mkt')} IS NOT NULL GROUP BY 1)
SELECT coalesce(src.segment, tgt.segment) AS segment, source_through, target_through
FROM src FULL OUTER JOIN tgt ON src.segment = tgt.segment"""

TABLE_WATERMARK_SQL = f"""
SELECT max({sql_day_key('day_key')}) AS watermark, max(loaded_at) AS last_loaded_at, count(*) AS row_count
FROM recharge_events"""

RECHARGE_REPLICATION_LAG_SQL = f"""
WITH v AS (SELECT day_key, {sql_day_key('day_key')} AS day FROM recharge_events),
     v2 AS (SELECT * FROM v WHERE day IS NOT NULL),
     src AS (SELECT max(day) AS source_through FROM v2),
     t AS (SELECT 'empty' AS target, CAST(NULL AS DATE) AS target_through
           UNION ALL SELECT '20261015', (SELECT max(day) FROM v2 WHERE day_key <= 20261015)
           UNION ALL SELECT '20261030', (SELECT max(day) FROM v2 WHERE day_key <= 20261030)
           UNION ALL SELECT '20261031', (SELECT max(day) FROM v2 WHERE day_key <= 20261031))
SELECT target, source_through, target_through,
       (source_through IS NULL OR (target_through IS NOT NULL AND target_through >= source_through)) AS caught_up,
       CAST(CASE WHEN source_through IS NULL OR (target_through IS NOT NULL AND target_through >= source_through) THEN 0
                 WHEN target_through IS NULL THEN NULL
                 ELSE date_diff('day', target_through, source_through) END AS INTEGER) AS lag_days
FROM t CROSS JOIN src"""

SEGMENT_FILTER_SQL = "SELECT * FROM mart_current WHERE susc_mkt = 'PREPAID'"
