"""Batch-inference offers: ranking and drop arrival."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart.functions.dates import cutoff_on
from subscriber_mart.functions.files import parse_drop_name

# Arrival labels of an expected delivery.
ON_TIME, LATE, MISSING = "on_time", "late", "missing"


def stage_offers(df: DataFrame, by: list[str] | None = None, key: str = "subscriber_id", offer: str = "offer_id", score: str = "score") -> DataFrame:
    """Best score per ``by`` group, subscriber and offer, ranked within the group and subscriber
    from 1 by score descending, ties by the lower offer id; ranks have no gaps.

    Lines with a NULL score are ignored. ``offers`` counts the lines behind each pair. The
    grouped max is combined before its shuffle; the ranking window then sees one row per
    offer, so a subscriber that appears in many lines stays a small group.
    """
    by = by or []
    best = df.filter(F.col(score).isNotNull()).groupBy(*by, key, offer).agg(
        F.max(score).alias("best_score"), F.count(F.lit(1)).alias("offers")
    )
    w = Window.partitionBy(*by, key).orderBy(F.col("best_score").desc(), F.col(offer).asc())
    return best.withColumn("offer_rank", F.row_number().over(w).cast("int"))


def drop_days(drops: DataFrame, file_col: str = "drop_file") -> DataFrame:
    """Per drop file: its day from the name and its first drop time."""
    _, day, _ = parse_drop_name(F.col(file_col))
    return drops.groupBy(file_col).agg(F.min("dropped_at").alias("_first")).withColumn("day", day)


def arrival_status(
    first_arrivals: DataFrame, start: _dt.date, end: _dt.date, cutoff: str, day_col: str = "day", ts_col: str = "first_drop", files_col: str = "files"
) -> DataFrame:
    """Each expected day from ``start`` to ``end``: ``on_time`` when its first arrival is not
    after the cutoff on the day's own date, ``late`` when it is, ``missing`` without one."""
    spark = first_arrivals.sparkSession
    cal = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias(day_col))
    j = cal.join(first_arrivals, day_col, "left")
    late = F.col(ts_col) > cutoff_on(F.col(day_col), cutoff)
    status = F.when(F.col(ts_col).isNull(), F.lit(MISSING)).when(late, F.lit(LATE)).otherwise(F.lit(ON_TIME))
    return j.select(day_col, ts_col, F.coalesce(F.col(files_col), F.lit(0).cast("bigint")).alias(files_col), status.alias("status"))


def offer_arrivals(drops: DataFrame, start: _dt.date, end: _dt.date, cutoff: str) -> DataFrame:
    """Expected daily offer drops marked ``on_time``, ``late`` or ``missing``."""
    per_file = drop_days(drops)
    per_day = per_file.filter(F.col("day").isNotNull()).groupBy("day").agg(
        F.min("_first").alias("first_drop"), F.count(F.lit(1)).alias("files")
    )
    return arrival_status(per_day, start, end, cutoff)


OFFER_SCHEMA = T.StructType(
    [
        T.StructField("drop_file", T.StringType()),
        T.StructField("dropped_at", T.TimestampNTZType()),
        T.StructField("subscriber_id", T.LongType()),
        T.StructField("offer_id", T.LongType()),
        T.StructField("offer_name", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("channel_hint", T.StringType()),
    ]
)
