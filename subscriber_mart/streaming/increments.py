"""Incremental loads into day-partitioned history tables.

* ``daily_increments`` copies rows that arrived after the target's watermark.
* ``reload_recent_days`` replaces the last N days at each load, so rows that land late for
  days already loaded are kept.

Both write whole day partitions only, so a load that is rerun or interrupted leaves every
day either as it was or fully replaced.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.sources import storage


def stage_by_day(df: DataFrame, path: str, day_col: str, id_col: str) -> DataFrame:
    """Writes ``df`` once per ``id_col`` to ``path`` partitioned by ``day_col`` and reads it back.

    Repeated loads over a long history then read only the days they touch (partition
    pruning) instead of scanning and de-duplicating the whole source every time. Rebalancing
    by day before the write keeps a day in few files; large days still split.
    """
    df.dropDuplicates([id_col]).hint("rebalance", day_col).write.mode("errorifexists").partitionBy(day_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_max(spark: SparkSession, path: str, col: str, schema) -> object:
    """Greatest ``col`` of the table at ``path`` (NULL for a missing or empty table): one row to the driver."""
    row = storage.read_parquet(spark, path, schema).agg(F.max(col).alias("m")).first()
    return None if row is None else row["m"]


def daily_increments(
    spark: SparkSession, source: DataFrame, target: str, ts_col: str, id_col: str, partition_col: str,
    first: _dt.date, last: _dt.date, schema, arrival_col: str | None = None, unique: bool = False,
) -> DataFrame:
    """Runs one increment per day ``D`` from ``first`` to ``last``: a load at ``D`` sees rows that
    arrived before ``D + 1`` and copies those after the target's watermark.

    The watermark is read from the target once. The latest arrival of each day comes from one
    small aggregate (a row per arrival day), so every later watermark is known up front and
    each load is a single append of the rows between two watermarks; a day that brings
    nothing new writes nothing. With ``arrival_col`` (the arrival day of ``ts_col``, a partition
    column of ``source``) each load reads only the arrival days it copies; ``unique`` says the
    source already holds each id once, which saves a shuffle per load. Returns the target.
    """
    watermark = table_max(spark, target, ts_col, schema)
    arrivals = source.groupBy(F.to_date(ts_col).alias("_day")).agg(F.max(ts_col).alias("_last"))
    if watermark is not None:
        arrivals = arrivals.filter(F.col("_last") > F.lit(watermark))
    latest = sorted((r["_day"], r["_last"]) for r in arrivals.collect() if r["_day"] is not None)
    day, i, seen = first, 0, watermark
    while day <= last:
        while i < len(latest) and latest[i][0] <= day:
            seen = latest[i][1] if seen is None else max(seen, latest[i][1])
            i += 1
        if seen is not None and seen != watermark:
            inc = source.filter(F.col(ts_col) <= F.lit(seen))
            if arrival_col:
                inc = inc.filter(F.col(arrival_col) <= F.lit(seen.date()))
            if watermark is not None:
                inc = inc.filter(F.col(ts_col) > F.lit(watermark))
                if arrival_col:
                    inc = inc.filter(F.col(arrival_col) >= F.lit(watermark.date()))
            if arrival_col:
                inc = inc.drop(arrival_col)
            storage.append_rows(inc if unique else inc.dropDuplicates([id_col]), target, [partition_col])
            watermark = seen
        day += _dt.timedelta(days=1)
    return storage.read_parquet(spark, target, schema)


def reload_recent_days(
    spark: SparkSession, source: DataFrame, target: str, day_col: str, id_col: str, load_ts: _dt.datetime, days: int, first_load: bool,
    unique: bool = False,
) -> None:
    """One load at ``load_ts``: the rows visible by then (``loaded_at <= load_ts``) replace the
    target's days ``L - days`` to ``L - 1``; the first load also backfills every earlier day."""
    load_day = load_ts.date()
    visible = source.filter(F.col("loaded_at") <= F.lit(load_ts).cast("timestamp_ntz"))
    window = visible.filter(F.col(day_col) < F.lit(load_day))
    if not first_load:
        window = window.filter(F.col(day_col) >= F.lit(load_day - _dt.timedelta(days=days)))
    storage.land_table(window if unique else window.dropDuplicates([id_col]), target, day_col)
