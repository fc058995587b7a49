"""The stored status history, kept up to date load by load, with what it said after each load.

A load usually brings one new day per subscriber. It is merged into the subscriber's open interval,
the only one that a new day can change, so neither earlier days nor closed intervals are read. Late
rows, corrections and several days at once can change more: the intervals of just those subscribers
are built again from their stored rows, and the differences are recorded.

Each load writes one folder, from the one before it: the open intervals after the load, and the
intervals that came (``held``) or went (``gone``). Repeating a load replaces its folder by the same.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code
from subscriber_mart.plans.common import sql_day_key, sql_upper
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table

STATE = "kind string, subscriber_id long, status string, valid_from date, valid_to date, last_day date"
COLUMNS = ("subscriber_id", "status", "valid_from", "valid_to", "last_day")


def best_row() -> F.Column:
    """Orders the rows of a subscriber and day: the one loaded last is least, then by status, NULL last."""
    return F.struct((-F.unix_micros(F.col("loaded_at").cast("timestamp"))).alias("_age"), F.col("status").isNull().alias("_null"), "status")


def merge_load(open_runs: DataFrame, new: DataFrame, before: DataFrame) -> DataFrame:
    """The open intervals after a load and the intervals that it adds or ends, as rows of STATE.

    ``open_runs`` has the open interval and last day of every subscriber before the load, ``new`` the
    rows loaded (subscriber_id, snap_day, status, loaded_at) and ``before`` all rows of earlier loads.
    """
    brought = new.groupBy("subscriber_id").agg(
        F.min("snap_day").alias("_day"), (F.min("snap_day") == F.max("snap_day")).alias("_single"), F.min(best_row())["status"].alias("_status"))
    # Both sides grow with the subscribers: a merge join never gathers the open intervals on the driver to broadcast them.
    both = open_runs.hint("merge").join(brought, "subscriber_id", "full")
    plain = F.col("_day").isNull() | (F.col("_single") & (F.col("last_day").isNull() | (F.col("_day") > F.col("last_day"))))
    ends = F.col("_day").isNotNull() & F.col("last_day").isNotNull() & ~F.col("status").eqNullSafe(F.col("_status"))
    starts = F.col("_day").isNotNull() & (F.col("last_day").isNull() | ends)

    def row(kind: str, status, valid_from, valid_to, last_day) -> F.Column:
        date = lambda c: F.lit(None).cast("date") if c is None else c
        return F.struct(F.lit(kind).alias("kind"), status.alias("status"), valid_from.alias("valid_from"), date(valid_to).alias("valid_to"), date(last_day).alias("last_day"))

    old, day = (F.col("status"), F.col("valid_from")), F.col("_day")
    now = F.when(starts, row("open", F.col("_status"), day, None, day)).otherwise(row("open", *old, None, F.coalesce(day, "last_day")))
    changes = [now, F.when(starts, row("held", F.col("_status"), day, None, None)), F.when(ends, row("gone", *old, None, None)), F.when(ends, row("held", *old, day, None))]
    merged = both.filter(plain).select("subscriber_id", F.explode(F.array_compact(F.array(*changes))).alias("x")).select("subscriber_id", "x.*")

    # The other subscribers' days as they were and as they are now, each cut into intervals.
    rows = before.withColumn("_known", F.lit(True)).unionByName(new.withColumn("_known", F.lit(False)))
    days = rows.join(both.filter(~plain).select("subscriber_id"), "subscriber_id", "left_semi").groupBy("subscriber_id", "snap_day").agg(
        F.min(best_row())["status"].alias("_now"), F.min(F.when(F.col("_known"), best_row()))["status"].alias("_was"), F.bool_or("_known").alias("_known"))
    sides = F.array(F.struct(F.lit(1).alias("side"), F.col("_now").alias("status")), F.when(F.col("_known"), F.struct(F.lit(-1).alias("side"), F.col("_was").alias("status"))))
    order = Window.partitionBy("subscriber_id", "side").orderBy("snap_day")
    runs = days.select("subscriber_id", "snap_day", F.explode(F.array_compact(sides)).alias("x")).select("subscriber_id", "snap_day", "x.*").withColumns({
        "_start": (F.row_number().over(order) == 1) | ~F.lag("status").over(order).eqNullSafe(F.col("status")),
        "last_day": F.max("snap_day").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))}).filter("_start")
    runs = runs.withColumnRenamed("snap_day", "valid_from").withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("subscriber_id", "side").orderBy("valid_from")))
    differ = runs.groupBy("subscriber_id", "status", "valid_from", "valid_to").agg(
        F.sum("side").alias("_change"), F.max(F.when(F.col("side") == 1, F.col("last_day"))).alias("last_day"))
    kinds = F.array(F.when(F.col("_change") > 0, "held"), F.when(F.col("_change") < 0, "gone"), F.when(F.col("valid_to").isNull() & F.col("last_day").isNotNull(), "open"))
    rebuilt = differ.withColumn("kind", F.explode(F.array_compact(kinds)))
    return merged.select("kind", *COLUMNS).unionByName(rebuilt.select("kind", *COLUMNS))


def recorded(spark: SparkSession, store: str) -> DataFrame:
    """Every interval that the history below ``store`` ever held, with the loads after which it was held."""
    events = storage.read_parquet(spark, store, f"{STATE}, load date").filter("kind != 'open'")
    series = Window.partitionBy("subscriber_id", "status", "valid_from", "valid_to").orderBy("load")
    return events.withColumn("recorded_to", F.lead("load").over(series)).filter("kind = 'held'").select(
        "subscriber_id", "status", "valid_from", "valid_to", F.col("load").alias("recorded_from"), "recorded_to")


def status_history_versions(spark: SparkSession, root: str) -> DataFrame:
    """Merges every load of the snapshot into the stored status history, in order, and returns all
    intervals that it ever held."""
    run = run_folder(spark, "status_versions")
    source, store = posixpath.join(run, "loads"), posixpath.join(run, "history")
    rows = read_table(spark, root, "base_snapshot").withColumn("snap_day", parse_day_key("snap_key")).filter("snap_day is not null")
    rows = rows.select("subscriber_id", "snap_day", upper_code("status").alias("status"), "loaded_at", F.to_date("loaded_at").alias("load"))
    storage.land_table(rows.hint("rebalance", "load"), source, "load")
    loads = spark.read.schema(rows.schema).parquet(source)
    state = storage.read_parquet(spark, posixpath.join(run, "none"), STATE)
    for day in [r["load"] for r in loads.select("load").distinct().orderBy("load").collect()]:
        merged = merge_load(state.filter("kind = 'open'").drop("kind", "valid_to"), loads.filter(F.col("load") == F.lit(day)).drop("load"),
                            loads.filter(F.col("load") < F.lit(day)).drop("load"))
        folder = storage.partition_path(store, "load", day)
        merged.write.mode("overwrite").partitionBy("kind").parquet(folder)
        state = storage.read_parquet(spark, folder, STATE)
    return recorded(spark, store)


STATUS_HISTORY_VERSIONS_SQL = f"""
WITH r AS (SELECT subscriber_id, {sql_day_key('snap_key')} AS day, {sql_upper('status')} AS status, loaded_at, CAST(loaded_at AS DATE) AS load
           FROM base_snapshot WHERE {sql_day_key('snap_key')} IS NOT NULL),
l AS (SELECT load, row_number() OVER (ORDER BY load) AS n FROM (SELECT DISTINCT load FROM r)),
d AS (SELECT l.n, subscriber_id, day, status FROM l JOIN r ON r.load <= l.load
      QUALIFY row_number() OVER (PARTITION BY l.n, subscriber_id, day ORDER BY loaded_at DESC, status NULLS LAST) = 1),
s AS (SELECT n, subscriber_id, day, status FROM d
      WINDOW w AS (PARTITION BY n, subscriber_id ORDER BY day) QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w),
i AS (SELECT n, subscriber_id, status, day AS valid_from, lead(day) OVER (PARTITION BY n, subscriber_id ORDER BY day) AS valid_to FROM s),
g AS (SELECT *, n - row_number() OVER (PARTITION BY subscriber_id, status, valid_from, valid_to ORDER BY n) AS series FROM i),
h AS (SELECT subscriber_id, status, valid_from, valid_to, min(n) AS first, max(n) AS last FROM g GROUP BY subscriber_id, status, valid_from, valid_to, series)
SELECT subscriber_id, status, valid_from, valid_to, a.load AS recorded_from, b.load AS recorded_to
FROM h JOIN l a ON a.n = first LEFT JOIN l b ON b.n = last + 1"""
