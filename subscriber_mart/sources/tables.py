"""The source tables of the mart, read from a folder of Parquet tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

# Source tables: lake snapshot, top-ups, feedback feeds, e-mail events, score payloads,
# offer drops, the rate-plan feed and the mart as last published.
TABLES = (
    "base_snapshot",
    "recharge_events",
    "campaign_responses",
    "email_activity",
    "model_scores",
    "offer_drops",
    "rate_plans",
    "mart_current",
)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return posixpath.join(root, f"{name}.parquet")


def scan_snapshot(spark: SparkSession, root: str, name: str = "base_snapshot") -> DataFrame:
    """All rows and columns of a lake table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table by name."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    return scan_snapshot(spark, root, name)
