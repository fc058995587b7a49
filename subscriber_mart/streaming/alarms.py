"""Alarms for deliveries that miss their due time, raised when it is up, and again when they come late.

Time is the time of the arriving rows. A source that has nothing to deliver says so by a row without a
delivery, so its time runs on; what is due is judged once every source has got that far. Rows of one
source have to arrive in order of time. Each expected delivery has a timer and one small state, both kept in the
stream's checkpoint, and alarms are written exactly once, so neither restarts nor batches matter.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

WAITING, MISSING, LATE, DONE = "waiting", "missing", "late", "done"
ALARMS = "delivery string, day date, alarm string, raised_us long"
NOTICE = pa.schema([("delivery", pa.string()), ("day", pa.date32()), ("us", pa.int64()), ("due_us", pa.int64())])
Expected = dict[tuple[str, _dt.date], int]


def expected_deliveries(first: _dt.date, last: _dt.date, lags: dict[str, int], due: _dt.time) -> Expected:
    """When each delivery of each day is due, in microseconds of UTC: at ``due``, the given number of days later."""
    days = [first + _dt.timedelta(days=n) for n in range((last - first).days + 1)]
    at = lambda day: int(_dt.datetime.combine(day, due, _dt.timezone.utc).timestamp()) * 1_000_000
    return {(delivery, day): at(day + _dt.timedelta(days=lag)) for delivery, lag in lags.items() for day in days}


def arrivals(stream: DataFrame, delivery: Column, day: Column, at: str, expected: Expected) -> DataFrame:
    """A source's rows as notices of arrival.

    Each task reduces its rows to the first one of every delivery and the time reached, so that millions of rows of
    one delivery don't meet in one group. It also names what is expected, which starts the timers.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, reached = {}, None
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(["delivery", "day"]).aggregate([("us", "min"), ("us", "max")])
            for r in grouped.to_pylist():
                key = (r["delivery"], r["day"])
                found[key] = min(r["us_min"], found.get(key, r["us_min"]))
                reached = max(r["us_max"], reached or r["us_max"])
        if reached is not None:
            rows = [(*k, us, None) for k, us in found.items() if k in expected] + [(*k, reached, due) for k, due in expected.items()]
            rows.append((None, None, reached, None))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), NOTICE.types)], schema=NOTICE)

    rows = stream.select(delivery.alias("delivery"), day.alias("day"), F.unix_micros(F.col(at).cast("timestamp")).alias("us"))
    notices = rows.filter("us IS NOT NULL").mapInArrow(first, "delivery string, day date, us long, due_us long")
    return notices.withColumn("at", F.timestamp_micros("us")).withWatermark("at", "1 second")


def judge(key: tuple, notices: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Follows one delivery of one day: waiting until it is due, missing from then on, done with once it came."""
    due, stage = state.get if state.exists else (None, WAITING)
    alarms = []
    if state.hasTimedOut:
        alarms, stage = [(MISSING, due)], MISSING
    else:
        came = None
        for part in notices:
            named = part["due_us"].dropna()
            due = int(named.iloc[0]) if due is None and len(named) else due
            times = part["us"][part["due_us"].isna()]
            came = min([int(times.min())] + ([came] if came is not None else [])) if len(times) else came
        if due is None:
            return
        overdue = state.getCurrentWatermarkMs() * 1000 >= due
        if stage == WAITING and (overdue or (came is not None and came > due)):
            alarms, stage = [(MISSING, due)], MISSING
        if came is not None and stage != DONE:
            alarms, stage = alarms + ([(LATE, came)] if stage == MISSING else []), DONE
    state.update((due, stage))
    if stage == WAITING:
        state.setTimeoutTimestamp(due // 1000)
    if alarms:
        yield pd.DataFrame([(*key, *a) for a in alarms], columns=["delivery", "day", "alarm", "raised_us"])


def watch_deliveries(sources: list[DataFrame], target: str, checkpoint: str) -> StreamingQuery:
    """Starts the watch over ``sources`` (see ``arrivals``); alarms are added to ``target``. It stops once
    all that had arrived at the start is taken."""
    notices = sources[0]
    for other in sources[1:]:
        notices = notices.union(other)
    alarms = notices.groupBy("delivery", "day").applyInPandasWithState(judge, ALARMS, "due_us long, stage string", "append", GroupStateTimeout.EventTimeTimeout)
    return alarms.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target)


def raised_alarms(spark: SparkSession, target: str) -> DataFrame:
    """All alarms raised so far."""
    return spark.read.schema(ALARMS).parquet(target).select("delivery", "day", "alarm", F.timestamp_micros("raised_us").cast("timestamp_ntz").alias("raised_at"))
