"""Streaming event counts: e-mail events per type and recharge totals per channel.

Arriving files are read as a stream. Each micro-batch is cleaned, and rows that arrived too
long after they happened are split off. The stream keeps no state, so a file that turns up
any number of batches late is still counted or set aside, never lost. Counted rows and late rows are written
per batch id with overwrite, so a batch replayed after a restart replaces its own output.
Daily totals are then an aggregate over the counted rows, which counts each id once
without holding every id of a day in streaming state.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import channel_code, lower_code


class SplitBatchWriter:
    """``foreachBatch`` handler writing counted and late rows under ``batch_id=<n>``."""

    def __init__(self, counted_root: str, late_root: str):
        self.counted_root = counted_root
        self.late_root = late_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.filter(~F.col("_late")).drop("_late").write.mode("overwrite").parquet(posixpath.join(self.counted_root, f"batch_id={batch_id}"))
            batch.filter(F.col("_late")).drop("_late").write.mode("overwrite").parquet(posixpath.join(self.late_root, f"batch_id={batch_id}"))
        finally:
            batch.unpersist()


def _start(stream: DataFrame, writer: SplitBatchWriter, checkpoint: str) -> StreamingQuery:
    return stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def email_event_stream(
    spark: SparkSession, inbox: str, schema: T.StructType, counted_root: str, late_root: str, checkpoint: str,
    late_after: str = "72 hours", files_per_batch: int = 1,
) -> StreamingQuery:
    """Streams e-mail events arriving in ``inbox`` (Parquet files in arrival order). An event is
    late when it arrives more than ``late_after`` after it happened; each event id counts once."""
    ev = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
        .withColumn("event_type", lower_code("event_type"))
        .withColumn("_late", F.col("received_at") > F.col("event_ts") + F.expr(f"INTERVAL {late_after}"))
    )
    return _start(ev, SplitBatchWriter(counted_root, late_root), checkpoint)


def email_daily_counts(counted: DataFrame) -> DataFrame:
    """Per event day and type: distinct counted events and distinct subscribers."""
    return counted.groupBy(F.to_date("event_ts").alias("event_day"), "event_type").agg(
        F.count_distinct("event_id").alias("events"), F.count_distinct("subscriber_id").alias("subscribers")
    )


def recharge_stream(
    spark: SparkSession, inbox: str, schema: T.StructType, counted_root: str, late_root: str, checkpoint: str,
    late_after: str = "48 hours", files_per_batch: int = 1,
) -> StreamingQuery:
    """Streams recharges as they land in ``inbox`` (Parquet files in load order). Only real day
    keys count, each recharge id once; a row landing more than ``late_after`` after its top-up
    is set aside as late."""
    r = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(inbox)
        .withColumn("day", parse_day_key("day_key"))
        .filter(F.col("day").isNotNull())
        .withColumn("channel", channel_code("channel"))
        .withColumn("_late", F.col("loaded_at") > F.col("recharge_ts") + F.expr(f"INTERVAL {late_after}"))
    )
    return _start(r, SplitBatchWriter(counted_root, late_root), checkpoint)


def recharge_daily_totals(counted: DataFrame) -> DataFrame:
    """Per day and channel: counted recharges, their amount and distinct subscribers; a recharge
    that reached the stream twice, however far apart, is still counted once."""
    return counted.dropDuplicates(["recharge_id"]).groupBy("day", "channel").agg(
        F.count_distinct("recharge_id").alias("recharges"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.count_distinct("subscriber_id").alias("subscribers"),
    )
