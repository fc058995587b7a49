"""Order-independent checksums of whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(df: DataFrame) -> Column:
    """64-bit hash over every column value of a row. The hash skips NULLs, so each column's
    nullness is hashed too: a value that moves to a neighbouring NULL column changes it."""
    cols = [F.col(f"`{c}`") for c in df.columns]
    return F.xxhash64(*cols, *[c.isNull() for c in cols])


def table_checksum(df: DataFrame, by: dict[str, Column] | None = None) -> DataFrame:
    """One row ``(rows, checksum)``: a row count and the sum of row hashes as DECIMAL(38,0);
    with ``by`` one such row per value of the named columns, whose sums add up to the table's.

    Equal multisets of rows give equal checksums whatever their order or partitioning; the
    sum is exact because it is carried out in decimals, never wrapping around.
    """
    return df.groupBy(*[c.alias(name) for name, c in (by or {}).items()]).agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(row_hash(df).cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)"))
        .cast("decimal(38,0)")
        .alias("checksum"),
    )
