"""The season replay held against a plain walk through all rows, minute by minute."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from subscriber_mart.plans import season

ONE_DAY = dt.timedelta(days=1)


def walk(rows: list[tuple]) -> set[tuple]:
    """``rows`` are (subscriber, segment, snapshot day, load time); every try looks at all of them."""
    out = set()
    for segment, hour, minute, pause, lag in (("FIXED", 3, 40, 600, 2), ("POSTPAID", 13, 0, 120, 1), ("PREPAID", 13, 0, 300, 1)):
        mine = [r for r in rows if r[1] == segment]
        first = {}
        for _, _, d, t in mine:
            first[d] = min(t, first.get(d, t))
        target, day = None, dt.date(2026, 9, 21)
        while day <= dt.date(2026, 11, 5):
            now, expected = dt.datetime(day.year, day.month, day.day, hour, minute), day - lag * ONE_DAY
            while True:
                source = max((d for d, t in first.items() if t <= now), default=None)
                if segment == "PREPAID":
                    code = 2 if target == expected else 1 if source == expected else 0
                else:
                    code = 1 if source and (not target or source > target) else 2 if target == expected else 0
                if code or (now.hour, now.minute, now.second) > (15, 0, 0):
                    break
                now += dt.timedelta(seconds=pause)
            published = missed = 0
            if code == 1:
                target = source
                known = {s for s, _, d, t in mine if d == source and t <= now}
                published, missed = len(known), len({s for s, _, d, t in mine if d == source} - known)
            out.add((day, segment, now, "full" if code == 1 else "derived_only", target, published, missed))
            day += ONE_DAY
    return out


@pytest.mark.parametrize("name", ["tiny", "odd"])
def test_replay_equals_a_plain_walk(spark, request, name):
    root = request.getfixturevalue(name)
    rows = []
    for r in spark.read.parquet(os.path.join(root, "base_snapshot.parquet")).select("subscriber_id", "segment", "snap_key", "loaded_at").collect():
        try:
            rows.append((r[0], (r[1] or "").strip().upper(), dt.datetime.strptime(str(r[2]), "%Y%m%d").date(), r[3]))
        except ValueError:
            continue
    assert {tuple(r) for r in season.refresh_season_replay(spark, root).collect()} == walk(rows)


def test_a_publication_leaves_other_segments_alone(spark, tmp_path):
    # Subscriber 3 lands after the mart was published; PREPAID gets no further day.
    at = lambda d, h: dt.datetime(2026, 9, d, h)
    rows = [(1, "FIXED", 20260920, at(21, 1)), (2, "prepaid", 20260920, at(21, 12)), (3, "PREPAID ", 20260920, at(21, 14)), (1, "FIXED", 20260921, at(22, 1)), (4, None, 20260921, at(22, 1))]
    snapshot = spark.createDataFrame(rows, "subscriber_id long, segment string, snap_key int, loaded_at timestamp_ntz").selectExpr(
        "*", "'ACTIVE' status", "1L plan_id", "cast(0 as decimal(18,2)) balance", "1L account_id")
    days = (dt.date(2026, 9, 21), dt.date(2026, 9, 22))
    got = {(r.run_day.day, r.segment): (r.action, r.published, r.missed) for r in season.replay_season(spark, snapshot, str(tmp_path), days).collect()}
    nothing = ("derived_only", 0, 0)
    assert got == {(21, "FIXED"): ("full", 1, 0), (22, "FIXED"): ("full", 1, 0), (21, "PREPAID"): ("full", 1, 1), (22, "PREPAID"): nothing,
                   (21, "POSTPAID"): nothing, (22, "POSTPAID"): nothing}
    mart = spark.read.parquet(str(tmp_path / "mart"))
    assert {(r.subscriber_id, r.susc_mkt, r.data_dt.day) for r in mart.collect()} == {(1, "FIXED", 21), (2, "PREPAID", 20)}
