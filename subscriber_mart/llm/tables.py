"""Reading source tables and keeping intermediate results in the cluster's shared folder."""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from subscriber_mart.session import run_folder

#: White space that separates words: space and the control characters tab to carriage return.
SPACE = "\\x20\\x09-\\x0D"
#: Rows that a Python task holds at a time.
BATCH_ROWS = 500


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(posixpath.join(root, f"{name}.parquet"))


def saved(df: DataFrame, job: str) -> DataFrame:
    """Writes ``df`` to a new folder of the shared checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only the tasks it was running, and non-deterministic columns (row ids) stay as written.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words (runs without white space) of ``text``; 0 for NULL."""
    trimmed = F.rtrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.length(F.regexp_replace(trimmed, f"[{SPACE}]*+[^{SPACE}]++", "x")).cast("long")


def small(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Marks a saved, narrow table for broadcast if it has at most ``rows`` rows; else joins shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def map_texts(df: DataFrame, task: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` in batches of at most BATCH_ROWS rows, as texts are much larger than usual columns."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df.mapInArrow(task, schema)


def schema_with(df: DataFrame, more: str) -> StructType:
    """The columns of ``df`` followed by those that ``more`` declares."""
    return StructType([*df.schema.fields, *StructType.fromDDL(more).fields])
