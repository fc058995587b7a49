"""Backups by partition on small built tables: what is copied, what damage is found, and how it is mended."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest

from subscriber_mart.sources.backups import PartitionBackup

DAY = dt.date(2026, 10, 1)
SCHEMA = "id long, day_key int, note string, other string"


def rows(spark, found):
    return spark.createDataFrame(found, SCHEMA)


def content(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="subscriber-mart-backups-")


def test_only_changed_partitions_are_copied(spark, root):
    first = [(1, 20261001, "a", None), (1, 20261001, "a", None), (2, 0, None, None), (3, 20261002, "", "x")]
    backup = PartitionBackup(spark, root, "t", "day_key")
    assert backup.run(rows(spark, first), DAY) == [0, 20261001, 20261002]
    assert backup.run(rows(spark, first[::-1]), DAY) == []
    # A repeat less, a value in another column, and a new partition; the log is read from the store again.
    second = [first[0], first[2], (3, 20261002, "x", ""), (4, 20261003, "n", "n")]
    backup = PartitionBackup(spark, root, "t", "day_key")
    assert backup.run(rows(spark, second), DAY + dt.timedelta(1)) == [20261001, 20261002, 20261003]
    assert content(backup.copy(rows(spark, second).schema)) == content(rows(spark, second))
    assert {(r.partition_key, r.row_count, r.replaced) for r in backup.log().filter("run = 2").collect()} == {
        (20261001, 1, True), (20261002, 1, True), (20261003, 1, False)}


def test_damaged_copies_are_named_and_restored(spark, root):
    source = rows(spark, [(i, 20261001 + i % 4, f"n{i}", None) for i in range(40)])
    backup = PartitionBackup(spark, root, "t", "day_key")
    backup.run(source, DAY)
    assert backup.damaged(source.schema) == [] and backup.restore(source, DAY) == []
    # Damage made up for the test: one value changed, one file cut short, one partition's files gone.
    changed = source.filter("day_key = 20261001").replace("n4", "n5", "note").drop("day_key")
    changed.write.mode("overwrite").parquet(os.path.join(backup.copies, "day_key=20261001"))
    for path in glob.glob(os.path.join(backup.copies, "day_key=20261002", "*.parquet")):
        os.truncate(path, 20)
    source.filter("false").drop("day_key").write.mode("overwrite").parquet(os.path.join(backup.copies, "day_key=20261003"))
    damaged = [20261001, 20261002, 20261003]
    assert backup.damaged(source.schema) == damaged
    with pytest.raises(RuntimeError, match="20261002"):
        backup.restore(source.filter("day_key <> 20261002"), DAY)
    assert backup.restore(source, DAY) == damaged
    assert backup.damaged(source.schema) == [] and content(backup.copy(source.schema)) == content(source)


def test_a_run_that_stopped_before_its_log_is_made_up_for(spark, root):
    source = rows(spark, [(1, 20261001, "a", "b")])
    backup = PartitionBackup(spark, root, "t", "day_key")
    source.write.partitionBy("day_key").parquet(backup.copies)
    assert backup.run(source, DAY) == [20261001] and backup.log().count() == 1


def test_copies_take_less_room_than_a_plain_write(spark, root):
    # Rising ids, and times made up for the test that don't repeat.
    source = spark.range(100_000).selectExpr("id", "20261001 AS day_key", "timestamp_micros(1790000000000000 + pmod(xxhash64(id), 86400000000)) :: timestamp_ntz AS at").coalesce(1)
    backup = PartitionBackup(spark, root, "t", "day_key")
    backup.run(source, DAY)
    source.write.partitionBy("day_key").parquet(plain := os.path.join(root, "plain"))
    size = lambda folder: sum(os.path.getsize(f) for f in glob.glob(os.path.join(folder, "day_key=*", "*.parquet")))
    assert 0 < size(backup.copies) < 0.7 * size(plain)
    assert backup.damaged(source.schema) == []


def test_an_empty_table_copies_nothing(spark, root):
    backup = PartitionBackup(spark, root, "t", "day_key")
    assert backup.run(rows(spark, []), DAY) == [] and backup.log().count() == 0
