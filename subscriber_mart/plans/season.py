"""The daily mart refresh replayed over a season, with each row known only from the moment it was loaded."""

from __future__ import annotations

import datetime as _dt
import posixpath
from bisect import bisect_right
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from subscriber_mart import SEGMENTS
from subscriber_mart.functions.dates import parse_day_key
from subscriber_mart.functions.text import upper_code
from subscriber_mart.operators.freshness import CURRENT, DERIVED_ONLY, FULL, LAG_DAYS, NEW_DATA, NO_NEWS
from subscriber_mart.operators.staging import stage_subscribers
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.tables import read_table

SEASON = (_dt.date(2026, 9, 21), _dt.date(2026, 11, 5))
LAST_TRY = _dt.time(15)
#: When each segment's refresh starts, and how long it waits before it looks again.
STARTS = {"FIXED": (_dt.time(3, 40), _dt.timedelta(seconds=600)), "POSTPAID": (_dt.time(13), _dt.timedelta(seconds=120)),
          "PREPAID": (_dt.time(13), _dt.timedelta(seconds=300))}
#: The segment whose refresh waits for exactly the expected day; the others take whatever is newer.
EXACT = {"PREPAID"}
RECORD = "run_day date, segment string, decided_at timestamp_ntz, action string, data_dt date, published long"


def freshness(segment: str, source: _dt.date | None, target: _dt.date | None, expected: _dt.date) -> int:
    """Freshness code of one segment at one moment: the daily decision's rules for single values."""
    newer = source == expected and target != expected if segment in EXACT else source is not None and (target is None or source > target)
    return NEW_DATA if newer else CURRENT if target == expected else NO_NEWS


def decide(segment: str, run_day: _dt.date, target: _dt.date | None, arrivals: list[tuple[_dt.datetime, _dt.date]]) -> tuple:
    """When the day's refresh of ``segment`` decides, and the snapshot day that it publishes (None: derived steps only).

    ``arrivals`` holds, in order of time, when the newest snapshot day became which.
    """
    start, pause = STARTS[segment]
    now, expected = _dt.datetime.combine(run_day, start), run_day - _dt.timedelta(days=LAG_DAYS[segment])
    while True:
        known = bisect_right(arrivals, now, key=lambda a: a[0])
        source = arrivals[known - 1][1] if known else None
        status = freshness(segment, source, target, expected)
        if status != NO_NEWS or now.time() > LAST_TRY:
            return now, source if status == NEW_DATA else None
        now += pause


def newest_arrivals(firsts: list[tuple[_dt.datetime, _dt.date]]) -> list[tuple[_dt.datetime, _dt.date]]:
    """The arrivals that brought a newer snapshot day than any before, in order of time."""
    found = []
    for at, day in sorted(firsts):
        if not found or day > found[-1][1]:
            found.append((at, day))
    return found


def replay_segment(spark: SparkSession, landed: DataFrame, segment: str, firsts: list, mart: str, season=SEASON) -> list[tuple]:
    """Runs the refresh of one segment on every day of the season and returns its run records.

    A publication reads one snapshot day of the segment, as far as it had landed, and replaces the segment's
    partition of ``mart``. Its subscribers are counted while they are written.
    """
    arrivals, target, records = newest_arrivals(firsts), None, []
    for n in range((season[1] - season[0]).days + 1):
        run_day = season[0] + _dt.timedelta(days=n)
        at, day = decide(segment, run_day, target, arrivals)
        published = 0
        if day is not None:
            target, seen = day, Observation()
            known = landed.filter((F.col("segment") == segment) & (F.col("snap_key") == int(f"{day:%Y%m%d}")) & (F.col("loaded_at") <= F.lit(at).cast("timestamp_ntz")))
            profile = stage_subscribers(known, columns=["account_id"]).select(
                "subscriber_id", F.col("snap_day").alias("data_dt"), "account_id", "status", "plan_id", "balance")
            storage.reload_segment(profile.observe(seen, F.count(F.lit(1)).alias("rows")), mart, "susc_mkt", segment)
            published = seen.get["rows"]
        records.append((run_day, segment, at, FULL if day else DERIVED_ONLY, target, published))
    return records


def replay_season(spark: SparkSession, snapshot: DataFrame, root: str, season=SEASON) -> DataFrame:
    """One run record per day and segment, with the subscribers published and those who landed too late.

    The mart is left below ``root/mart``. The driver holds one time per segment and snapshot day.
    """
    rows = snapshot.withColumn("segment", upper_code("segment")).filter(F.col("segment").isin(*SEGMENTS) & parse_day_key("snap_key").isNotNull())
    source = posixpath.join(root, "source")
    storage.land_table(rows.select("subscriber_id", "segment", "snap_key", "status", "plan_id", "balance", "account_id", "loaded_at").hint(
        "rebalance", "segment", "snap_key"), source, "segment", "snap_key")
    landed = spark.read.schema("subscriber_id long, status string, plan_id long, balance decimal(18,2), account_id long, loaded_at timestamp_ntz, "
                               "segment string, snap_key int").parquet(source)
    firsts: dict[str, list] = {s: [] for s in SEGMENTS}
    for r in landed.groupBy("segment", parse_day_key("snap_key").alias("day")).agg(F.min("loaded_at").alias("at")).collect():
        firsts[r.segment].append((r.at, r.day))
    mart = posixpath.join(root, "mart")
    with ThreadPoolExecutor(len(SEGMENTS)) as pool:
        done = pool.map(lambda s: replay_segment(spark, landed, s, firsts[s], mart, season), SEGMENTS)
        records = spark.createDataFrame([r for found in done for r in found], RECORD)
    people = landed.groupBy("segment", parse_day_key("snap_key").alias("data_dt"), "subscriber_id").agg(F.min("loaded_at").alias("first"))
    full = F.broadcast(records.filter(F.col("action") == FULL).select("run_day", "segment", "data_dt", "decided_at"))
    late = people.join(full, ["segment", "data_dt"]).filter(F.col("first") > F.col("decided_at")).groupBy("run_day", "segment").agg(F.count(F.lit(1)).alias("missed"))
    return records.join(late, ["run_day", "segment"], "left").select(*records.columns, F.coalesce("missed", F.lit(0).cast("long")).alias("missed"))


def refresh_season_replay(spark: SparkSession, root: str) -> DataFrame:
    """Replays the season's refreshes of all segments: when each was published, and how many subscribers landed too late."""
    return replay_season(spark, read_table(spark, root, "base_snapshot"), run_folder(spark, "refresh_season"))
