"""The rate-plan dimension, plan fees and plan changes.

The plan feed is a catalogue (hundreds of plans) that does not grow with the subscriber base.
Joins against it are left to adaptive execution, which broadcasts it once its measured size
is below ``spark.sql.autoBroadcastJoinThreshold`` and falls back to a sort-merge join otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_COLUMNS = ("plan_id", "version", "plan_name", "segment", "monthly_fee", "data_gb", "effective_from")


def _latest(df: DataFrame, key: str = "plan_id") -> DataFrame:
    """Latest version of each plan: greatest version, then the latest load (a restatement beats
    the original), then the greater fee; the remaining columns make the pick deterministic."""
    order = [
        F.col("version").desc(), F.col("loaded_at").desc(), F.col("monthly_fee").desc(),
        F.col("plan_name").asc_nulls_last(), F.col("segment").asc_nulls_last(), F.col("data_gb").asc_nulls_last(),
        F.col("effective_from").asc_nulls_last(), F.col("description").asc_nulls_last(),
    ]
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def plan_dimension(feed: DataFrame) -> DataFrame:
    """One row per plan: its latest version, with the plan name trimmed (case kept)."""
    return _latest(feed).withColumn("plan_name", F.trim("plan_name")).select(*DIMENSION_COLUMNS)


def plan_fees(feed: DataFrame, effective_on: _dt.date | None = None) -> DataFrame:
    """``(plan_id, plan_fee)``: the fee of each plan's latest version, or of its latest version
    in effect on ``effective_on``."""
    f = feed if effective_on is None else feed.filter(F.col("effective_from") <= F.lit(effective_on))
    return _latest(f).select("plan_id", F.col("monthly_fee").alias("plan_fee"))


def plan_terms(feed: DataFrame) -> DataFrame:
    """Each plan's terms over time: ``plan_version`` and ``plan_fee`` from ``valid_from`` until before
    ``valid_to`` (NULL: until further notice).

    On any day the greatest version in effect holds, as last restated (then at the greater fee).
    """
    started = feed.groupBy("plan_id", "effective_from").agg(F.max(F.struct("version", "loaded_at", "monthly_fee")).alias("_best"))
    w = Window.partitionBy("plan_id").orderBy("effective_from")
    holds = F.max("_best").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return started.select("plan_id", F.col("effective_from").alias("valid_from"), F.lead("effective_from").over(w).alias("valid_to"),
                          holds["version"].alias("plan_version"), holds["monthly_fee"].alias("plan_fee"))


def with_plan_terms(rows: DataFrame, terms: DataFrame, day_col: str = "data_dt") -> DataFrame:
    """Adds the ``plan_version`` and ``plan_fee`` in effect on each row's day; NULL where there are none."""
    terms = terms.withColumnRenamed("plan_id", "_plan")
    day = rows[day_col]
    held = (rows["plan_id"] == terms["_plan"]) & (day >= terms["valid_from"]) & (terms["valid_to"].isNull() | (day < terms["valid_to"]))
    return rows.join(terms, held, "left").drop("_plan", "valid_from", "valid_to")


def plan_changes(staged: DataFrame, fees: DataFrame, key: str = "subscriber_id", day_col: str = "snap_day") -> DataFrame:
    """Each staged row whose plan differs from the subscriber's plan on its previous day with a
    plan; a first sighting is no change. Old and new fees come from ``fees``."""
    rows = staged.filter(F.col("plan_id").isNotNull()).select(key, day_col, "plan_id")
    w = Window.partitionBy(key).orderBy(day_col)
    changes = rows.withColumn("old_plan_id", F.lag("plan_id").over(w)).filter(
        F.col("old_plan_id").isNotNull() & (F.col("old_plan_id") != F.col("plan_id"))
    )
    old = fees.select(F.col("plan_id").alias("old_plan_id"), F.col("plan_fee").alias("old_fee"))
    new = fees.select(F.col("plan_id").alias("new_plan_id"), F.col("plan_fee").alias("new_fee"))
    out = changes.select(key, F.col(day_col).alias("change_day"), "old_plan_id", F.col("plan_id").alias("new_plan_id"))
    out = out.join(old, "old_plan_id", "left").join(new, "new_plan_id", "left")
    return out.select(
        key, "change_day", "old_plan_id", "new_plan_id", "old_fee", "new_fee",
        (F.col("new_fee") - F.col("old_fee")).cast("decimal(18,2)").alias("fee_diff"),
    )
