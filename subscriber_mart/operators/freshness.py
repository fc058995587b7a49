"""Watermarks and freshness decisions: is there new data, and what should today's run do?

A watermark is the greatest date of a table (or of each segment). The decision tables here
hold one row per dataset or segment; they are tiny, so joins between them are broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart import SEGMENTS
from subscriber_mart.functions.dates import expected_day, past_cutoff

# Freshness codes: no news, new data, already current for the expected day.
NO_NEWS, NEW_DATA, CURRENT = 0, 1, 2

# Expected data lag in days per segment: fixed line lags two days, the others one.
LAG_DAYS = {"FIXED": 2, "POSTPAID": 1, "PREPAID": 1}

# Actions of the daily refresh.
FULL, WAIT, DERIVED_ONLY, ERROR = "full", "wait", "derived_only", "error"


def max_watermark(df: DataFrame, day_col: str, alias: str = "watermark") -> DataFrame:
    """The latest date of a table as one row; a single NULL row when it is empty."""
    return df.agg(F.max(day_col).alias(alias))


def segment_list(spark: SparkSession, segments=SEGMENTS, name: str = "segment") -> DataFrame:
    """The list of segments as a small DataFrame."""
    return spark.createDataFrame([(s,) for s in segments], T.StructType([T.StructField(name, T.StringType(), False)]))


def segment_watermarks(
    df: DataFrame, day_col: str, seg_col: str, segments=SEGMENTS, alias: str = "watermark", count_alias: str | None = None
) -> DataFrame:
    """Latest ``day_col`` per segment in one scan; every listed segment gets a row, NULL when absent.

    ``seg_col`` is an expression already normalised by the caller. The grouped max is
    partially aggregated before its shuffle, so only one row per segment and task moves.
    """
    aggs = [F.max(day_col).alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    marks = df.filter(F.col(seg_col).isin(list(segments))).groupBy(F.col(seg_col).alias("segment")).agg(*aggs)
    spark = df.sparkSession
    out = segment_list(spark, segments).join(F.broadcast(marks), "segment", "left")
    if count_alias:
        out = out.withColumn(count_alias, F.coalesce(F.col(count_alias), F.lit(0).cast("bigint")))
    return out


def compare_watermarks(source: DataFrame, target: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Source and target watermarks side by side (``source_through``, ``target_through``).

    ``source`` and ``target`` already hold one row per ``by`` key (see ``segment_watermarks``);
    a full outer join keeps keys seen on either side. With no key the two one-row
    aggregates are simply put next to each other.
    """
    by = by or []
    if not by:
        return source.crossJoin(target)
    return source.join(target, by, "full")


def newer(source: Column, target: Column) -> Column:
    """Source strictly newer than target, where a NULL watermark is older than any date."""
    return source.isNotNull() & (target.isNull() | (source > target))


def freshness_newer(source: Column, target: Column) -> Column:
    """1 when the source holds a newer day than the target, else 0."""
    return F.when(newer(source, target), F.lit(NEW_DATA)).otherwise(F.lit(NO_NEWS))


def freshness_status(source: Column, target: Column, expected: Column) -> Column:
    """1 new data; else 2 when the target already holds the expected day; else 0."""
    return (
        F.when(newer(source, target), F.lit(NEW_DATA))
        .when(target == expected, F.lit(CURRENT))
        .otherwise(F.lit(NO_NEWS))
    )


def freshness_expected(source: Column, target: Column, expected: Column) -> Column:
    """2 when the target holds the expected day; else 1 when the source holds exactly it; else 0."""
    return (
        F.when(target == expected, F.lit(CURRENT))
        .when(source == expected, F.lit(NEW_DATA))
        .otherwise(F.lit(NO_NEWS))
    )


def refresh_action(status: Column, now: Column, cutoff: str) -> Column:
    """Refresh action, first match wins: 1 full; 0 before the cutoff wait; 2 or past the cutoff
    derived only; anything else (NULL or an unknown code) error."""
    late = past_cutoff(now, cutoff)
    return (
        F.when(status == NEW_DATA, F.lit(FULL))
        .when((status == NO_NEWS) & ~late, F.lit(WAIT))
        .when((status == CURRENT) | late, F.lit(DERIVED_ONLY))
        .otherwise(F.lit(ERROR))
    )


def lag_table(spark: SparkSession, lags: dict[str, int] = LAG_DAYS) -> DataFrame:
    """``(segment, lag_days)`` for the given segments."""
    schema = T.StructType([T.StructField("segment", T.StringType(), False), T.StructField("lag_days", T.IntegerType(), False)])
    return spark.createDataFrame(list(lags.items()), schema)


def with_expected_day(marks: DataFrame, as_of: _dt.date, lags: dict[str, int] = LAG_DAYS) -> DataFrame:
    """Adds ``lag_days`` and ``expected_day = as_of - lag_days`` per segment."""
    lt = lag_table(marks.sparkSession, lags)
    return marks.join(F.broadcast(lt), "segment", "left").withColumn(
        "expected_day", expected_day(F.lit(as_of), F.col("lag_days"))
    )


def replication_lag(source_through: Column, target_through: Column) -> tuple[Column, Column]:
    """``(caught_up, lag_days)`` of a copy against its source.

    An empty source is caught up; an empty target behind a non-empty source is behind with
    NULL lag; otherwise the lag is the days from the target's watermark to the source's.
    """
    caught_up = source_through.isNull() | (target_through.isNotNull() & (target_through >= source_through))
    lag = F.when(caught_up, F.lit(0)).when(target_through.isNotNull(), F.datediff(source_through, target_through))
    return caught_up, lag.cast("int")
