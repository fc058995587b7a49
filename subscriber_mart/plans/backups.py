"""Daily backups of the snapshot and the recharge history, partition by partition."""

from __future__ import annotations

import datetime as _dt
import posixpath
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.functions.checksum import table_checksum
from subscriber_mart.session import run_folder
from subscriber_mart.sources import storage
from subscriber_mart.sources.backups import PartitionBackup
from subscriber_mart.sources.tables import read_table

BACKED_UP = {"base_snapshot": "snap_key", "recharge_events": "day_key"}


def replay_backups(spark: SparkSession, rows: DataFrame, root: str, name: str, key: str) -> PartitionBackup:
    """Backs ``rows`` up at the end of each date on which some were loaded, as they were known then.

    The table is laid out by partition once, so a run reads only partitions that changed. Their checksums
    are sums over loads, found in one pass; the driver holds one per partition and load date.
    """
    source = posixpath.join(root, "source", name)
    storage.land_table(rows.hint("rebalance", key), source, key, dense=True)
    laid_out = spark.read.schema(rows.schema).parquet(source).select(rows.columns)
    loads: dict[_dt.date, list] = {}
    for r in table_checksum(laid_out, {"part": F.col(key), "load": F.to_date("loaded_at")}).collect():
        loads.setdefault(r.load, []).append(r)
    backup, sums = PartitionBackup(spark, posixpath.join(root, "backup"), name, key), {}
    for day in sorted(loads):
        for r in loads[day]:
            before = sums.get(r.part, (0, 0))
            sums[r.part] = (before[0] + r.rows, before[1] + r.checksum)
        known = laid_out.filter(F.col("loaded_at") < F.lit(_dt.datetime.combine(day, _dt.time()) + _dt.timedelta(days=1)).cast("timestamp_ntz"))
        backup.run(known, day, sums)
    if loads:
        backup.restore(laid_out, max(loads))
    return backup


def partition_backups(spark: SparkSession, root: str) -> DataFrame:
    """Backs up both tables day by day and returns the log: one row per partition copied, with its rows."""
    run = run_folder(spark, "partition_backups")
    with ThreadPoolExecutor(len(BACKED_UP)) as pool:
        done = list(pool.map(lambda t: replay_backups(spark, read_table(spark, root, t[0]), run, *t), BACKED_UP.items()))
    logs = [b.log().select("backup_day", F.lit(b.name).alias("table_name"), "partition_key", "row_count", "replaced") for b in done]
    return logs[0].unionByName(logs[1])


PARTITION_BACKUPS_SQL = """
WITH r AS (SELECT 'base_snapshot' AS table_name, snap_key AS partition_key, CAST(loaded_at AS DATE) AS day FROM base_snapshot
           UNION ALL SELECT 'recharge_events', day_key, CAST(loaded_at AS DATE) FROM recharge_events),
d AS (SELECT day, table_name, partition_key, count(*) AS n FROM r GROUP BY ALL)
SELECT day AS backup_day, table_name, partition_key, CAST(sum(n) OVER w AS BIGINT) AS row_count, row_number() OVER w > 1 AS replaced
FROM d WINDOW w AS (PARTITION BY table_name, partition_key ORDER BY day)"""
