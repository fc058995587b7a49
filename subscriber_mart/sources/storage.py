"""Idempotent writes to Parquet tables: day landing, segment reloads, appends, versions and backups.

Plain Parquet has no MERGE or transactions, so every write here is shaped to be safe to
rerun: days and segments are replaced as whole partitions, appends are keyed so a replay
adds nothing, and a table that is read in the same job is written as a new version.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.checksum import table_checksum


# Writer settings for data that is copied often and read seldom: columns of numbers and times are kept as
# differences and packed harder, for a little more work.
DENSE = {"compression": "zstd", "parquet.writer.version": "v2"}


def land_table(df: DataFrame, target: str, *partition_cols: str, dense: bool = False) -> None:
    """Writes ``df`` into ``target`` partitioned by its day column, replacing only the days present.
    Where segments share the table, they come first, and only their own days are replaced.

    Dynamic partition overwrite: a rerun for a day replaces that day, other days stay, and a
    day without source rows writes nothing. ``dense`` files take less room.
    """
    (
        df.write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **(DENSE if dense else {}))
        .partitionBy(*partition_cols)
        .parquet(target)
    )


def partition_path(target: str, col: str, value) -> str:
    """Folder of one partition value of a table partitioned by ``col``."""
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return posixpath.join(target, f"{col}={value}")


def reload_segment(df: DataFrame, target: str, col: str, value) -> None:
    """Empties partition ``col=value`` of ``target`` and reloads it from ``df``.

    A static overwrite of the partition folder, so an empty ``df`` still clears the old rows;
    other partitions are not touched. ``df`` must not carry ``col`` itself.
    """
    df.drop(col).write.mode("overwrite").parquet(partition_path(target, col, value))


def append_rows(df: DataFrame, target: str, partition_cols: list[str] | None = None) -> None:
    """Appends ``df`` to ``target``; callers make sure only unseen rows are passed."""
    w = df.write.mode("append")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.parquet(target)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Reads a Parquet table written by this module; with ``schema`` a missing table reads as empty."""
    if schema is not None:
        try:
            return spark.read.schema(schema).parquet(path)
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
                raise
            return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished; parts of a stopped one don't count."""
    done = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(path, "_SUCCESS"))
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def write_version(df: DataFrame, table_root: str, version: int) -> str:
    """Writes ``df`` as version ``version`` of a table and returns its folder.

    Readers of the previous version are never disturbed, which is what makes it safe to
    derive a table's next state from its current one in the same job.
    """
    path = posixpath.join(table_root, f"version={version:06d}")
    df.write.mode("errorifexists").parquet(path)
    return path


def backup_table(spark: SparkSession, df: DataFrame, root: str, name: str, day: _dt.date) -> DataFrame:
    """Copies ``df`` whole to ``root/name/backup_day=<day>`` (a rerun replaces that day's copy),
    reads the copy back and returns one row comparing row counts and checksums of both."""
    path = partition_path(posixpath.join(root, name), "backup_day", day)
    df.write.mode("overwrite").parquet(path)
    copy = spark.read.schema(df.schema).parquet(path)
    src = table_checksum(df).select(F.col("rows").alias("source_rows"), F.col("checksum").alias("source_checksum"))
    dst = table_checksum(copy).select(F.col("rows").alias("backup_rows"), F.col("checksum").alias("backup_checksum"))
    return src.crossJoin(dst).select(
        F.lit(name).alias("table_name"), F.lit(day).alias("backup_day"), "source_rows", "backup_rows",
        "source_checksum", "backup_checksum",
        ((F.col("source_rows") == F.col("backup_rows")) & (F.col("source_checksum") == F.col("backup_checksum"))).alias("matches"),
    )


def record_watermark(spark: SparkSession, marks: DataFrame, store: str) -> DataFrame:
    """Records ``(dataset, watermark, recorded_on)`` rows in the watermark table at ``store``.

    The table is partitioned by dataset and each recorded dataset replaces its own partition,
    so the table holds exactly one row per dataset. Returns the table read back.
    """
    land_table(marks, store, "dataset")
    return spark.read.parquet(store)


def scan_jdbc(spark: SparkSession, url: str, query: str | None = None, table: str | None = None, options: dict | None = None) -> DataFrame:
    """Reads a warehouse query (``query``, for small probes such as a max date) or a whole table
    (``table``; pass ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` in
    ``options`` to read it in parallel slices)."""
    reader = spark.read.format("jdbc").option("url", url)
    if (query is None) == (table is None):
        raise ValueError("give exactly one of query or table")
    reader = reader.option("query", query) if query is not None else reader.option("dbtable", table)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()
