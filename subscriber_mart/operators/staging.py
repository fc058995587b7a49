"""Conforming landed snapshots: one clean row per subscriber and snapshot day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code

# Order that picks the staged row of a subscriber-day: the latest load wins (a correction
# beats the first delivery), then status, plan and balance ascending with NULLs last. The
# remaining columns only make the choice deterministic when rows differ elsewhere.
_TIE_BREAK = ("status", "plan_id", "balance")
_DETERMINISM = ("segment", "account_id", "msisdn", "data_usage_mb", "activation_date", "customer_name", "email")


def normalise_snapshot(df: DataFrame, day_col: str = "snap_key") -> DataFrame:
    """Adds ``snap_day`` (the key read as YYYYMMDD) and trims and upper-cases segment and status."""
    return (
        df.withColumn("snap_day", parse_day_key(day_col))
        .withColumn("segment", upper_code("segment"))
        .withColumn("status", upper_code("status"))
    )


def stage_subscribers(df: DataFrame, key: str = "subscriber_id", day_col: str = "snap_key", columns=None) -> DataFrame:
    """One row per ``key`` and snapshot day, keeping the latest load of each.

    Rows whose day key is not a real date are dropped, exact repeats collapse and segment
    and status come out trimmed and upper-cased (empty is NULL). The rows are clustered by
    ``key``, so later windows and joins on the subscriber reuse this shuffle.

    ``columns`` names the extra columns a caller needs; only those (with the key, day, load
    time, segment, status, plan and balance) are read and shuffled, which matters when the
    snapshot carries long text such as names.
    """
    if columns is not None:
        base = [key, day_col, "loaded_at", "segment", *_TIE_BREAK]
        keep = list(dict.fromkeys(base + [c for c in columns if c != "snap_day"]))
        df = df.select(*[c for c in keep if c in df.columns])
    norm = normalise_snapshot(df, day_col).filter(F.col("snap_day").isNotNull())
    order = [F.col("loaded_at").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in _TIE_BREAK + _DETERMINISM if c in norm.columns]
    w = Window.partitionBy(key, "snap_day").orderBy(*order)
    return (
        norm.repartition(key)
        .withColumn("_pick", F.row_number().over(w))
        .filter(F.col("_pick") == 1)
        .drop("_pick")
    )


def filter_segment(df: DataFrame, segment: str, col: str = "susc_mkt") -> DataFrame:
    """Rows of one market segment, compared exactly as stored."""
    return df.filter(F.col(col) == F.lit(segment))


def latest_day_of(df: DataFrame, day_col: str, alias: str = "latest_day") -> DataFrame:
    """One row holding the greatest ``day_col``; NULL when ``df`` is empty."""
    return df.agg(F.max(day_col).alias(alias))


def latest_delivery(df: DataFrame, day_col: str, by: list[str] | None = None) -> DataFrame:
    """All rows of the newest delivery (overall, or per ``by`` group), repeats included.

    The newest day is a tiny aggregate (one row per group), joined back as a broadcast
    semi join so the large side is never shuffled.
    """
    by = by or []
    newest = df.groupBy(*by).agg(F.max(day_col).alias("_newest"))
    cond = [F.col(day_col) == F.col("_newest")] + [df[c].eqNullSafe(newest[c]) for c in by]
    if by:
        return df.join(newest, cond, "left_semi")
    return df.join(F.broadcast(newest), cond, "left_semi")
