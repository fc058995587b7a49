"""Enrichment of a subscriber base with side inputs.

Every side input is aggregated to one row per join key before it is joined, so a left join
can never multiply base rows: the result has exactly one row per base row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def account_postpaid(fixed: DataFrame, postpaid: DataFrame, account: str = "account_id", key: str = "subscriber_id") -> DataFrame:
    """Adds each fixed-line row's account-level postpaid line count and postpaid balance.

    ``postpaid_lines`` counts distinct postpaid subscribers of the same non-NULL account;
    ``postpaid_balance`` sums their non-NULL balances (NULL when there is none).
    """
    per_account = (
        postpaid.filter(F.col(account).isNotNull())
        .groupBy(account)
        .agg(F.count_distinct(key).alias("postpaid_lines"), F.sum("balance").cast("decimal(18,2)").alias("postpaid_balance"))
    )
    out = fixed.join(per_account, account, "left")
    return out.withColumn("postpaid_lines", F.coalesce("postpaid_lines", F.lit(0).cast("bigint")))


def assemble_profile(base: DataFrame, features: Sequence[tuple[DataFrame, str, dict]], key: str = "subscriber_id") -> DataFrame:
    """Left-joins side inputs onto ``base``: each entry is ``(frame, join key, defaults)``, the
    frame already holding at most one row per join key; ``defaults`` fill the columns of base
    rows without a match."""
    out = base
    for frame, on, defaults in features:
        out = out.join(frame, on, "left")
        for col, value in defaults.items():
            out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value).cast(out.schema[col].dataType)))
    return out
