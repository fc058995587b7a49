"""The published subscriber mart: segment publication, dimension upsert and dated history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.text import upper_code

# Columns of a published mart row.
MART_COLUMNS = ("subscriber_id", "data_dt", "susc_mkt", "status", "plan_id", "balance")


def publish_mart(mart: DataFrame, profile: DataFrame, segment: str, day: _dt.date | F.Column, seg_col: str = "susc_mkt") -> DataFrame:
    """The mart after publishing ``profile`` as ``segment``: rows of other segments unchanged,
    every earlier row of the segment (older publications too) replaced by the profile rows
    stamped ``data_dt = day``. An empty profile leaves the segment empty."""
    keep = mart.filter(upper_code(seg_col).isNull() | (upper_code(seg_col) != F.lit(segment)))
    day_c = F.lit(day) if isinstance(day, _dt.date) else day
    new = profile.withColumn("data_dt", day_c).withColumn(seg_col, F.lit(segment))
    return keep.unionByName(new, allowMissingColumns=True)


def upsert_subscribers(current: DataFrame, updates: DataFrame, key: str = "subscriber_id", day_col: str = "day") -> DataFrame:
    """Merges ``updates`` into ``current``: per key the row with the greatest day wins, an update
    beats a current row of the same day, current rows are ordered by ``published_at``. Keys
    only in ``current`` keep their values; merging the same updates again changes nothing."""
    cur = current.withColumn("source", F.lit("current")).withColumn("_prio", F.lit(1))
    upd = updates.withColumn("source", F.lit("update")).withColumn("_prio", F.lit(0))
    if "published_at" not in upd.columns:
        upd = upd.withColumn("published_at", F.lit(None).cast("timestamp_ntz"))
    w = Window.partitionBy(key).orderBy(
        F.col(day_col).desc_nulls_last(), F.col("_prio").asc(), F.col("published_at").desc_nulls_last(),
        F.col("status").asc_nulls_last(), F.col("plan_id").asc_nulls_last(), F.col("balance").asc_nulls_last(),
    )

    def newest(df: DataFrame) -> DataFrame:
        return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")

    # Updates clustered by key are reduced in place, so only one row per key joins the union's shuffle.
    return newest(cur.unionByName(newest(upd), allowMissingColumns=True)).drop("_prio")


def stamp_history(mart: DataFrame, day: _dt.date, day_col: str = "history_day") -> DataFrame:
    """The mart stamped with the day of its history copy."""
    return mart.withColumn(day_col, F.lit(day))
