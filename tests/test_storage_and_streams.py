"""Writes are idempotent, CSV round-trips exactly, streams survive restarts, plans stay in the JVM."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subscriber_mart.functions.checksum import table_checksum
from subscriber_mart.plans import activity, campaigns, daily, snapshots
from subscriber_mart.session import checkpoint_root
from subscriber_mart.sources import storage
from subscriber_mart.streaming import events
from subscriber_mart.streaming.offers import DropBatchWriter, archived_files, consume_drops, staged_offers


def fresh() -> str:
    return tempfile.mkdtemp(prefix="subscriber-mart-test-")


TEXT = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("day", T.DateType())])


def test_day_landing_and_segment_reload_are_idempotent(spark):
    root = fresh()
    df = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 2))], TEXT)
    storage.land_table(df, root, "day")
    storage.land_table(df.filter("id = 2"), root, "day")
    storage.land_table(df.limit(0), root, "day")
    assert sorted(r.id for r in spark.read.parquet(root).collect()) == [1, 2]
    seg_root = fresh()
    storage.reload_segment(df, seg_root, "segment", "FIXED")
    storage.reload_segment(df, seg_root, "segment", "POSTPAID")
    storage.reload_segment(df.limit(0), seg_root, "segment", "FIXED")
    back = spark.read.schema("id long, note string, day date, segment string").parquet(seg_root)
    assert sorted((r.segment, r.id) for r in back.collect()) == [("POSTPAID", 1), ("POSTPAID", 2)]


def test_backup_checksum_matches_only_equal_copies(spark):
    df = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, None, dt.date(2024, 1, 1))], TEXT)
    r = storage.backup_table(spark, df, fresh(), "t", dt.date(2024, 1, 2)).first()
    assert r.matches and r.source_rows == 3
    from subscriber_mart.functions.checksum import table_checksum

    other = table_checksum(df.limit(2)).first()
    assert other.checksum != r.source_checksum


OFFERS = T.StructType([T.StructField("dropped_at", T.TimestampNTZType()), T.StructField("subscriber_id", T.LongType()),
                       T.StructField("offer_id", T.LongType()), T.StructField("offer_name", T.StringType()),
                       T.StructField("score", T.DoubleType()), T.StructField("channel_hint", T.StringType()),
                       T.StructField("drop_file", T.StringType())])


def _drop(inbox: str, name: str, lines: list[str]) -> None:
    folder = os.path.join(inbox, f"drop_file={name}")
    os.makedirs(folder)
    path = os.path.join(folder, "part-0.csv")
    with open(path, "w") as f:
        f.write("dropped_at,subscriber_id,offer_id,offer_name,score,channel_hint\n" + "".join(lines))
    n = len(os.listdir(inbox))
    os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))


class _Crash(DropBatchWriter):
    def __call__(self, batch, batch_id):
        self.stage(batch, batch_id)
        if batch.filter(F.col("drop_file").contains("0102")).count():
            raise RuntimeError("crash before archive")
        self.archive(batch, batch_id)


def test_offer_ingest_restart_loses_and_repeats_nothing(spark):
    run = fresh()
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    _drop(inbox, "prepaid_offers_20240101_1430.csv", ["2024-01-01 14:30:00.000000,1,5,Pack,0.5,SMS\n", "2024-01-01 14:30:00.000000,1,5,pack,0.7,\\N\n"])
    _drop(inbox, "prepaid_offers_20240102_1431.csv", ["2024-01-02 14:31:00.000000,1,5,Pack,0.2,SMS\n", "2024-01-02 14:31:00.000000,1,6,Pack,0.2,SMS\n"])
    _drop(inbox, "prepaid_offers_20240103_1432.csv", ["2024-01-03 14:32:00.000000,2,5,Pack,\\N,SMS\n"])
    p = {k: os.path.join(run, k) for k in ("staged", "archive", "checkpoint")}
    q = consume_drops(spark, inbox, OFFERS, p["staged"], p["archive"], p["checkpoint"], writer=_Crash(p["staged"], p["archive"]))
    with pytest.raises(Exception):
        q.awaitTermination()
    consume_drops(spark, inbox, OFFERS, p["staged"], p["archive"], p["checkpoint"]).awaitTermination()
    got = sorted((r.drop_file[15:23], r.subscriber_id, r.offer_id, r.score, r.offer_rank) for r in staged_offers(spark, p["staged"]).collect())
    assert got == [("20240101", 1, 5, 0.7, 1), ("20240102", 1, 5, 0.2, 1), ("20240102", 1, 6, 0.2, 2)]
    assert sorted(r.lines for r in archived_files(spark, p["archive"]).collect()) == [1, 2, 2]


EVENTS = T.StructType([T.StructField("event_id", T.LongType()), T.StructField("subscriber_id", T.LongType()),
                       T.StructField("event_ts", T.TimestampNTZType()), T.StructField("event_type", T.StringType()),
                       T.StructField("received_at", T.TimestampNTZType())])


def test_email_stream_counts_once_and_drops_late(spark):
    run = fresh()
    inbox = os.path.join(run, "inbox")
    t = dt.datetime(2024, 1, 1, 10)
    first = [(1, 7, t, "Open ", t), (1, 7, t, "Open ", t), (2, 8, t, "open", t), (3, 7, t, "click", t + dt.timedelta(hours=80))]
    # The second delivery arrives later; a stale copy of event 1 in it must not count again, and
    # event 5 was on time though its file comes a batch late, so it must count.
    second = [(4, 7, t + dt.timedelta(hours=78), "open", t + dt.timedelta(hours=81)), (1, 7, t, "Open ", t), (5, 9, t, "open", t)]
    spark.createDataFrame(first, EVENTS).coalesce(1).write.parquet(os.path.join(inbox, "a=1"))
    p = {k: os.path.join(run, k) for k in ("counted", "late", "checkpoint")}
    events.email_event_stream(spark, inbox, EVENTS, p["counted"], p["late"], p["checkpoint"]).awaitTermination()
    spark.createDataFrame(second, EVENTS).coalesce(1).write.parquet(os.path.join(inbox, "a=2"))
    events.email_event_stream(spark, inbox, EVENTS, p["counted"], p["late"], p["checkpoint"]).awaitTermination()
    got = sorted((r.event_day.day, r.event_type, r.events, r.subscribers) for r in events.email_daily_counts(spark.read.parquet(p["counted"])).collect())
    assert got == [(1, "open", 3, 3), (4, "open", 1, 1)]
    assert spark.read.parquet(p["late"]).count() == 1


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [snapshots.churn_detection, snapshots.subscriber_status_history, activity.topup_features,
                                 campaigns.score_api_load, campaigns.offer_ranking, activity.recharge_daily_totals])
def test_plans_hold_no_python_udf(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_staging_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(activity.recharge_daily_totals(spark, tiny))
    assert "loaded_at" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_day_keys_round_trip(spark, tiny):
    df = activity.day_key_parsing(spark, tiny)
    bad = df.filter(F.col("valid") & (F.date_format("day", "yyyyMMdd") != F.col("day_key").cast("string")))
    assert bad.count() == 0
    assert df.select(F.sum("row_count")).first()[0] == spark.read.parquet(os.path.join(tiny, "recharge_events.parquet")).count()


def test_checksum_sees_a_value_that_changes_columns(spark):
    left, right = (spark.createDataFrame([row], "a string, b string") for row in (("x", None), (None, "x")))
    assert table_checksum(left).first() != table_checksum(right).first()


def test_daily_refresh_keeps_every_segment(spark, tiny):
    done = {r.segment: r.published_rows for r in daily.daily_refresh_entry(spark, tiny).collect() if r.action in ("full", "derived_only")}
    runs = os.path.join(checkpoint_root(spark).removeprefix("file:"), "runs")
    newest = max((d for d in os.listdir(runs) if d.startswith("daily_refresh-")), key=lambda d: os.path.getmtime(os.path.join(runs, d)))
    kept = {r.mart_segment: r["count"] for r in spark.read.parquet(os.path.join(runs, newest, "mart_history")).groupBy("mart_segment").count().collect()}
    assert kept == {s: n for s, n in done.items() if n} and len(kept) > 1


def test_offer_files_retire_only_after_staging_and_archiving(spark):
    run = fresh()
    inbox = os.path.join(run, "inbox")
    os.makedirs(inbox)
    p = {k: os.path.join(run, k) for k in ("staged", "archive", "checkpoint", "retired")}
    for day in ("01", "02", "03"):
        _drop(inbox, f"prepaid_offers_202401{day}_1430.csv", [f"2024-01-{day} 14:30:00.000000,1,5,Pack,0.5,SMS\n"])
    consume_drops(spark, inbox, OFFERS, p["staged"], p["archive"], p["checkpoint"], retire_to=p["retired"]).awaitTermination()

    def files(top):
        return sorted(os.path.basename(d)[25:33] for d, _, names in os.walk(top) if any(n.endswith(".csv") for n in names))

    assert "20240101" in files(p["retired"]) and "20240101" not in files(inbox)
    assert sorted(files(p["retired"]) + files(inbox)) == ["20240101", "20240102", "20240103"]
    assert staged_offers(spark, p["staged"]).count() == 3
