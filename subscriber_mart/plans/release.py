"""The postpaid refresh as one release: dimension, status history, plan changes and mart together."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators import history, rate_plans
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.sources.tables import read_table


def postpaid_days(spark: SparkSession, root: str, newest: int) -> list[_dt.date]:
    """The ``newest`` last snapshot days with a POSTPAID row, in order."""
    rows = read_table(spark, root, "base_snapshot").filter(upper_code("segment") == "POSTPAID").select(parse_day_key("snap_key").alias("day"))
    return sorted(r.day for r in rows.filter("day is not null").distinct().orderBy(F.desc("day")).limit(newest).collect())


def postpaid_release(spark: SparkSession, root: str, day: _dt.date) -> dict[str, DataFrame]:
    """The outputs of the postpaid refresh for ``day``, made from the POSTPAID rows up to that day."""
    known = (upper_code("segment") == "POSTPAID") & (F.col("snap_key") <= F.lit(int(f"{day:%Y%m%d}")))
    rows = stage_subscribers(read_table(spark, root, "base_snapshot").filter(known), columns=[])
    newest = Window.partitionBy("subscriber_id").orderBy(F.desc("snap_day"))
    fees = rate_plans.plan_fees(read_table(spark, root, "rate_plans"))
    columns = ("subscriber_id", "snap_day", "status", "plan_id", "balance")
    return {
        "dimension": rows.withColumn("_n", F.row_number().over(newest)).filter("_n = 1").select(*columns),
        "status_history": history.status_history(rows),
        "plan_changes": rate_plans.plan_changes(rows, fees),
        "mart": rows.filter(F.col("snap_day") == F.lit(day)).select(*columns),
    }
