"""The delivery watch on files that arrive one by one."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from subscriber_mart.streaming import alarms

ROWS = "delivery string, day date, at timestamp_ntz"


def test_missing_is_raised_when_due_and_late_when_it_comes(spark, tmp_path):
    day = dt.date(2026, 10, 1)
    expected = alarms.expected_deliveries(day, day + dt.timedelta(1), {"A": 0, "B": 0}, dt.time(15))
    at = lambda d, h, m=0, s=0: dt.datetime(2026, 10, d, h, m, s)

    def arrive(a: list, b: list) -> set:
        """Delivers one file for each source, runs the watch and stops it again; returns all alarms so far."""
        for name, rows in (("a", a), ("b", b)):
            spark.createDataFrame([(None if r[0] is None else name.upper(), *r) for r in rows], ROWS).coalesce(1).write.mode("append").parquet(str(tmp_path / name))
        read = [spark.readStream.schema(ROWS).parquet(str(tmp_path / n)) for n in ("a", "b")]
        sources = [alarms.arrivals(df, F.col("delivery"), F.col("day"), "at", expected) for df in read]
        alarms.watch_deliveries(sources, str(tmp_path / "alarms"), str(tmp_path / "checkpoint")).awaitTermination()
        done = os.path.exists(tmp_path / "alarms" / "_spark_metadata")
        return {(r.delivery, r.day.day, r.alarm, r.raised_at) for r in alarms.raised_alarms(spark, str(tmp_path / "alarms")).collect()} if done else set()

    # Exactly at the due time is in time. B's source has not got to the due time, so nothing is judged yet.
    assert arrive([(day, at(1, 15)), (None, at(1, 16))], [(None, at(1, 14))]) == set()
    # B says that it had nothing by 16:00: the alarm comes without waiting for B's next delivery.
    missing = ("B", 1, "missing", at(1, 15))
    assert arrive([(None, at(1, 17))], [(None, at(1, 16))]) == {missing}
    # It comes at last, twice, and once more in a later file; a delivery that nobody expects raises nothing.
    late = ("B", 1, "late", at(1, 18))
    assert arrive([(dt.date(2026, 9, 1), at(1, 18))], [(day, at(1, 18)), (day, at(1, 19))]) == {missing, late}
    # The next day's A comes a second late in the file that also ends the wait, B never comes.
    second = [("A", 2, "missing", at(2, 15)), ("A", 2, "late", at(2, 15, 0, 1)), ("B", 2, "missing", at(2, 15))]
    assert arrive([(day + dt.timedelta(1), at(2, 15, 0, 1)), (None, at(3, 0))], [(day, at(2, 9)), (None, at(3, 0))]) == {missing, late, *second}
