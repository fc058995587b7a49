"""Subscriber history over snapshot days: churn, returns, status runs and gap filling.

Every operator takes staged rows (one per subscriber and snapshot day, clustered by
subscriber) and works with windows partitioned by subscriber, so the staging shuffle is
reused. The calendar of snapshot days has one row per day; it is bounded by the length of
the history, not by the number of subscribers, and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshot_days(staged: DataFrame, day_col: str = "snap_day") -> DataFrame:
    """Distinct snapshot days with the previous and next snapshot day (``prev_day``, ``next_day``).

    Missing calendar days are skipped, never treated as empty snapshots.
    """
    days = staged.select(F.col(day_col).alias("day")).distinct()
    w = Window.orderBy("day")
    return days.select("day", F.lag("day").over(w).alias("prev_day"), F.lead("day").over(w).alias("next_day"))


def calendar(staged: DataFrame, day_col: str = "snap_day") -> DataFrame:
    """Every calendar day from the first to the last day of ``staged``."""
    bounds = staged.agg(F.min(day_col).alias("lo"), F.max(day_col).alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))


def detect_churn(staged: DataFrame, key: str = "subscriber_id", day_col: str = "snap_day") -> DataFrame:
    """Subscribers present on a snapshot day and absent from the next snapshot day.

    ``last_seen_day`` is the day present, ``churn_day`` the next snapshot day; a subscriber
    who leaves twice has two rows.
    """
    days = snapshot_days(staged, day_col)
    w = Window.partitionBy(key).orderBy(day_col)
    seen = staged.withColumn("_next_seen", F.lead(day_col).over(w))
    joined = seen.join(F.broadcast(days), seen[day_col] == days["day"])
    churned = joined.filter(F.col("next_day").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("next_day")))
    return churned.select(
        key, F.col(day_col).alias("last_seen_day"), F.col("next_day").alias("churn_day"), "segment", "status"
    )


def detect_reactivations(staged: DataFrame, key: str = "subscriber_id", day_col: str = "snap_day") -> DataFrame:
    """Subscribers back on a snapshot day after missing the previous snapshot day, having been
    present before; ``absent_since`` is the first missed snapshot day."""
    days = snapshot_days(staged, day_col)
    w = Window.partitionBy(key).orderBy(day_col)
    seen = staged.withColumn("_prev_seen", F.lag(day_col).over(w))
    here = days.select(F.col("day").alias("_d"), F.col("prev_day").alias("_snap_prev"))
    after = days.select(F.col("day").alias("_p"), F.col("next_day").alias("_absent_since"))
    back = (
        seen.filter(F.col("_prev_seen").isNotNull())
        .join(F.broadcast(here), F.col(day_col) == F.col("_d"))
        .filter(F.col("_prev_seen") != F.col("_snap_prev"))
        .join(F.broadcast(after), F.col("_prev_seen") == F.col("_p"))
    )
    return back.select(
        key, F.col(day_col).alias("returned_day"), F.col("_absent_since").alias("absent_since"),
        F.col("_prev_seen").alias("last_seen_day"),
    )


def status_history(staged: DataFrame, key: str = "subscriber_id", status: str = "status", day_col: str = "snap_day") -> DataFrame:
    """One row per run of equal status (NULL equals NULL) over the days a subscriber is present,
    valid over ``[valid_from, valid_to)``; the last run has a NULL ``valid_to``.

    Absence does not end a run, so a subscriber's intervals tile from its first to its last run.
    """
    w = Window.partitionBy(key).orderBy(day_col)
    prev = F.lag(status).over(w)
    first = F.row_number().over(w) == 1
    starts = staged.select(key, status, day_col, (first | ~prev.eqNullSafe(F.col(status))).alias("_start")).filter("_start")
    return starts.select(
        key, status, F.col(day_col).alias("valid_from"), F.lead(day_col).over(w).alias("valid_to")
    )


def contingency_snapshot(staged: DataFrame, day_col: str = "snap_day") -> DataFrame:
    """Gives every calendar day a snapshot: a day without one takes the latest earlier snapshot,
    flagged ``stale``. Snapshot days themselves are unchanged."""
    cal = calendar(staged, day_col)
    days = staged.select(F.col(day_col).alias("day")).distinct().withColumn("_has", F.lit(True))
    w = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    fill = (
        cal.join(days, "day", "left")
        .withColumn("source_day", F.last(F.when(F.col("_has"), F.col("day")), ignorenulls=True).over(w))
        .select("day", "source_day")
    )
    out = staged.join(F.broadcast(fill), staged[day_col] == fill["source_day"])
    return out.withColumn("stale", F.col("source_day") != F.col("day"))


def segment_publications(staged: DataFrame, key: str = "subscriber_id", day_col: str = "snap_day") -> DataFrame:
    """Replays the daily publication of each segment over the snapshot days, in order.

    On each day a segment has staged rows its published rows become exactly those rows. Per
    republished day and segment: ``published``, ``joined`` (not in the segment's previous
    publication) and ``departed`` (in the previous publication, not in the new one).
    """
    seg = staged.filter(F.col("segment").isNotNull()).select(key, "segment", day_col)
    sd = seg.select("segment", F.col(day_col).alias("day")).distinct()
    ws = Window.partitionBy("segment").orderBy("day")
    seg_days = sd.select("segment", "day", F.lag("day").over(ws).alias("prev_day"), F.lead("day").over(ws).alias("next_day"))
    w = Window.partitionBy(key, "segment").orderBy(day_col)
    rows = seg.select(
        key, "segment", F.col(day_col).alias("day"),
        F.lag(day_col).over(w).alias("_prev_seen"), F.lead(day_col).over(w).alias("_next_seen"),
    ).join(F.broadcast(seg_days), ["segment", "day"])
    arrivals = rows.groupBy("day", "segment").agg(
        F.count(F.lit(1)).alias("published"),
        F.count_if(F.col("prev_day").isNull() | ~F.col("_prev_seen").eqNullSafe(F.col("prev_day"))).alias("joined"),
    )
    departures = (
        rows.filter(F.col("next_day").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("next_day")))
        .groupBy(F.col("next_day").alias("day"), "segment")
        .agg(F.count(F.lit(1)).alias("departed"))
    )
    return arrivals.join(departures, ["day", "segment"], "left").select(
        "day", "segment", "published", "joined", F.coalesce("departed", F.lit(0).cast("bigint")).alias("departed")
    )
