"""Prepaid top-ups: valid recharges, trailing-window features and daily totals.

The recharge history is the largest table and one reseller line can hold a large share of
its rows, so every per-subscriber result here is a grouped aggregate: Spark combines each
task's rows before the shuffle and the hot line never travels as one group of raw rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import channel_code


def recharge_days(df: DataFrame, up_to: _dt.date | None = None, after: _dt.date | None = None) -> DataFrame:
    """Recharge lines with a real ``day`` in ``(after, up_to]``, repeats kept. The range is set on the
    integer key, which sorts like its date, so it reaches the scan."""
    if up_to is not None:
        df = df.filter(F.col("day_key") <= F.lit(int(f"{up_to:%Y%m%d}")))
    if after is not None:
        df = df.filter(F.col("day_key") > F.lit(int(f"{after:%Y%m%d}")))
    return df.withColumn("day", parse_day_key("day_key")).filter(F.col("day").isNotNull())


def valid_recharges(df: DataFrame, columns: list[str] | None = None, up_to: _dt.date | None = None, after: _dt.date | None = None) -> DataFrame:
    """Recharges with a real ``day`` (from ``day_key``), once per ``recharge_id``.

    Only ``columns`` are kept (all when omitted) and only days in ``(after, up_to]``, both before
    the de-duplication, so its shuffle carries as little as possible. Repeated lines of a
    recharge id are identical, so any copy may be kept.
    """
    out = recharge_days(df, up_to, after)
    if columns is not None:
        keep = ["recharge_id", "day"] + [c for c in columns if c not in ("recharge_id", "day")]
        out = out.select(*keep)
    return out.dropDuplicates(["recharge_id"])


def in_window(day: F.Column, as_of: _dt.date, days: int) -> F.Column:
    """``day`` within the trailing window ``(as_of - days, as_of]``."""
    return (day > F.date_sub(F.lit(as_of), days)) & (day <= F.lit(as_of))


def topup_features(recharges: DataFrame, as_of: _dt.date, days: int = 28, key: str = "subscriber_id") -> DataFrame:
    """Per subscriber with a recharge up to ``as_of``: top-ups and their total in the trailing
    window (0 when none, reversals included) and days since the latest top-up."""
    r = valid_recharges(recharges, [key, "amount"], up_to=as_of)
    win = in_window(F.col("day"), as_of, days)
    return r.groupBy(key).agg(
        F.count_if(win).alias("topups"),
        F.coalesce(F.sum(F.when(win, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).cast("decimal(18,2)").alias("topup_amount"),
        F.datediff(F.lit(as_of), F.max("day")).cast("int").alias("days_since_last"),
    )


def no_recharge(subscribers: DataFrame, recharges: DataFrame, as_of: _dt.date, days: int = 28, key: str = "subscriber_id") -> DataFrame:
    """Subscribers of ``subscribers`` with no recharge in ``(as_of - days, as_of]``, with their
    latest recharge day up to ``as_of`` (NULL if none). Amount and sign do not matter, nor do
    repeated lines, since only the latest day counts."""
    latest = recharge_days(recharges, up_to=as_of).groupBy(key).agg(F.max("day").alias("last_recharge_day"))
    joined = subscribers.select(key).distinct().join(latest, key, "left")
    recent = F.coalesce(in_window(F.col("last_recharge_day"), as_of, days), F.lit(False))
    return joined.filter(~recent).select(key, "last_recharge_day")


def daily_totals(recharges: DataFrame, day_col: str = "day") -> DataFrame:
    """Per day and channel: distinct recharges, total amount (NULL when all amounts are NULL)
    and distinct subscribers. Expects recharges already once per id."""
    return recharges.groupBy(F.col(day_col).alias("day"), channel_code("channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("recharges"),
        F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.count_distinct("subscriber_id").alias("subscribers"),
    )


def amount_quantiles(recharges: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts per channel.

    ``percentile_approx`` keeps a bounded summary per channel and task, merged after the
    shuffle; its rank error is at most ``n / accuracy``.
    """
    r = recharges.filter(F.col("amount").isNotNull())
    q = F.percentile_approx(F.col("amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return r.groupBy(channel_code("channel").alias("channel")).agg(F.count(F.lit(1)).alias("amounts"), q.alias("_q")).select(
        "channel", "amounts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def day_key_report(recharges: DataFrame) -> DataFrame:
    """Per distinct day key: its date when it is a real YYYYMMDD day, validity and row count."""
    counts = recharges.groupBy("day_key").agg(F.count(F.lit(1)).alias("row_count"))
    day = parse_day_key("day_key")
    return counts.select("day_key", day.alias("day"), day.isNotNull().alias("valid"), "row_count")
