"""Releases: several tables that readers see change together.

A refresh writes its tables into the folder of the next release. Only when all are there does a small
pointer name that release, so a refresh that stops half way changes nothing for readers. Earlier
releases stay as they are, for readers who still use them.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.sources import storage


def current_release(spark: SparkSession, store: str) -> tuple[int, _dt.date | None]:
    """Number and data day of the newest complete release below ``store``; (0, None) if there is none."""
    newest = storage.read_parquet(spark, posixpath.join(store, "pointers"), "data_dt date, release int").agg(F.max(F.struct("release", "data_dt"))).first()[0]
    return (newest.release, newest.data_dt) if newest else (0, None)


def table_path(store: str, release: int, name: str) -> str:
    return posixpath.join(store, "releases", f"{release:06d}", name)


def read_release(spark: SparkSession, store: str, name: str) -> DataFrame:
    """Table ``name`` of the current release, with its day as ``data_dt``."""
    release, day = current_release(spark, store)
    return spark.read.parquet(table_path(store, release, name)).withColumn("data_dt", F.lit(day))


def publish_release(spark: SparkSession, store: str, day: _dt.date, tables: Mapping[str, DataFrame]) -> int:
    """Writes ``tables`` as the next release, made for ``day``, and switches readers to it.

    A second attempt has the same number as one that stopped, and replaces what that left.
    """
    release = current_release(spark, store)[0] + 1
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(table_path(store, release, name))
    pointer = spark.range(0, 1, 1, 1).select(F.lit(day).alias("data_dt"))
    pointer.write.mode("overwrite").parquet(storage.partition_path(posixpath.join(store, "pointers"), "release", release))
    return release
