"""Backups by partition: only partitions that changed are copied, and each copy can be checked on its own.

A table's copy lies below ``<root>/<table>/copy``, one folder per partition. The log beside it holds
what each run copied, with the checksum of every copy. A partition is copied when its source's checksum isn't
the one logged last, so a run that stops before it logs is simply made up for by the next one.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.checksum import table_checksum
from subscriber_mart.sources import storage

LOG = "backup_day date, partition_key int, row_count long, checksum decimal(38,0), replaced boolean, run int"
Sums = dict[int, tuple[int, Decimal]]


def partition_sums(df: DataFrame, key: str) -> Sums:
    """Row count and checksum of every partition, one entry per value of ``key``."""
    return {r.part: (r.rows, r.checksum) for r in table_checksum(df, {"part": F.col(key)}).collect()}


class PartitionBackup:
    """The backup of one table that is divided by the integer column ``key``, such as a day key.

    The driver holds a row count and a checksum per partition, never rows.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, key: str):
        self.spark, self.name, self.key = spark, name, key
        self.copies, self.log_path = (posixpath.join(root, name, x) for x in ("copy", "log"))
        entries = self.log().orderBy("run").collect()
        self.held: Sums = {r.partition_key: (r.row_count, r.checksum) for r in entries}
        self.runs = max((r.run for r in entries), default=0)

    def log(self) -> DataFrame:
        """One row per partition copied, of all runs."""
        return storage.read_parquet(self.spark, self.log_path, LOG)

    def copy(self, schema, keys=None) -> DataFrame:
        """The copied rows with the columns of ``schema``; with ``keys`` only those partitions are looked at."""
        paths = [self.copies] if keys is None else [storage.partition_path(self.copies, self.key, k) for k in keys]
        read = self.spark.read.schema(schema).option("basePath", self.copies).option("ignoreCorruptFiles", True)
        return read.parquet(*paths).select(schema.names)

    def run(self, source: DataFrame, day: _dt.date, sums: Sums | None = None) -> list[int]:
        """Copies the partitions of ``source`` that have no equal copy, checks each copy, and logs them under ``day``.

        ``sums`` may give the source's checksums where they are known. Returns the partitions copied.
        """
        sums = partition_sums(source, self.key) if sums is None else sums
        changed = sorted(k for k, found in sums.items() if self.held.get(k) != found)
        if not changed:
            return []
        storage.land_table(source.filter(F.col(self.key).isin(changed)), self.copies, self.key, dense=True)
        copied = partition_sums(self.copy(source.schema, changed), self.key)
        wrong = [k for k in changed if copied.get(k) != sums[k]]
        if wrong:
            raise RuntimeError(f"copies of {self.name} differ from their source: {wrong}")
        entries = [(day, k, *copied[k], k in self.held, self.runs + 1) for k in changed]
        self.spark.createDataFrame(entries, LOG).coalesce(1).drop("run").write.mode("overwrite").parquet(
            storage.partition_path(self.log_path, "run", self.runs + 1))
        self.held |= copied
        self.runs += 1
        return changed

    def damaged(self, schema) -> list[int]:
        """Partitions whose copy no longer holds what was logged: rows lost, added or changed, or files that can't be read."""
        found = partition_sums(self.copy(schema), self.key) if self.held else {}
        return sorted(k for k, logged in self.held.items() if found.get(k) != logged)

    def restore(self, source: DataFrame, day: _dt.date) -> list[int]:
        """Copies damaged partitions again from ``source`` and returns them. One that the source no longer has is an error."""
        damaged = self.damaged(source.schema)
        part = source.filter(F.col(self.key).isin(damaged))
        sums = partition_sums(part, self.key) if damaged else {}
        if gone := [k for k in damaged if k not in sums]:
            raise RuntimeError(f"damaged copies of {self.name} have no source: {gone}")
        logged, self.held = self.held, {k: (-1, v[1]) if k in damaged else v for k, v in self.held.items()}
        try:
            return self.run(part, day, sums)
        except Exception:
            self.held = logged
            raise
