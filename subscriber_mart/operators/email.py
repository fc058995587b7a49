"""E-mail campaign events: engagement per subscriber and the suppression list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.text import lower_code


def clean_events(events: DataFrame) -> DataFrame:
    """Events once per ``event_id`` with ``event_type`` trimmed and lower-cased."""
    return events.withColumn("event_type", lower_code("event_type")).dropDuplicates(["event_id"])


def mail_engagement(events: DataFrame, key: str = "subscriber_id") -> DataFrame:
    """Per subscriber and event type: distinct events and the latest event time."""
    ev = events.select(key, lower_code("event_type").alias("event_type"), "event_id", "event_ts")
    return ev.groupBy(key, "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.max("event_ts").alias("last_event_ts")
    )


def suppression_list(events: DataFrame, key: str = "subscriber_id", bounces: int = 2) -> DataFrame:
    """Subscribers not to be mailed: any unsubscribe, else any complaint, else at least
    ``bounces`` distinct bounces. ``since`` is the earliest qualifying event of the reason
    (for bounces, the event that reached the threshold)."""
    ev = clean_events(events.select(key, "event_id", "event_type", "event_ts"))
    flags = ev.filter(F.col("event_type").isin("unsubscribe", "complaint")).groupBy(key).agg(
        F.min(F.when(F.col("event_type") == "unsubscribe", F.col("event_ts"))).alias("_unsub"),
        F.min(F.when(F.col("event_type") == "complaint", F.col("event_ts"))).alias("_compl"),
    )
    w = Window.partitionBy(key).orderBy("event_ts", "event_id")
    nth_bounce = (
        ev.filter(F.col("event_type") == "bounce")
        .withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") == bounces)
        .select(key, F.col("event_ts").alias("_bounce"))
    )
    both = flags.join(nth_bounce, key, "full")
    return both.select(
        key,
        F.when(F.col("_unsub").isNotNull(), F.lit("unsubscribe")).when(F.col("_compl").isNotNull(), F.lit("complaint")).otherwise(F.lit("bounce")).alias("reason"),
        F.coalesce("_unsub", "_compl", "_bounce").alias("since"),
    )
