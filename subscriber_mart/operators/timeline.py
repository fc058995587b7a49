"""What was known on each day: running totals over one timeline of rows and facts per subscriber.

A join of every row with all earlier facts would multiply both. Here the facts, summed up by
subscriber and day, are merged with the rows and read in order of days once, so each row sees the
facts up to its own day, and later facts change nothing before them.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_known(
    rows: DataFrame, facts: list[DataFrame], totals: Mapping[str, Column | tuple[Column, int]],
    key: str = "subscriber_id", day_col: str = "data_dt",
) -> DataFrame:
    """Adds to every row of ``rows`` what the ``facts`` said of its ``key`` by the end of its day.

    ``facts`` hold ``key``, ``day_col`` and columns of their own. Give them at most a few rows for each
    key and day: the busiest key is then as long as the calendar. ``totals`` maps each new column to an
    aggregate of fact columns, over all days up to the row's, or with ``(aggregate, days)`` over the
    trailing window that ends with it. Rows without facts get the aggregate of nothing.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), facts, rows.withColumn("_row", F.lit(True)))
    merged = merged.withColumn("_day", F.datediff(F.col(day_col), F.lit("1970-01-01").cast("date")))
    order = Window.partitionBy(key).orderBy("_day")
    seen = {}
    for name, total in totals.items():
        aggregate, days = total if isinstance(total, tuple) else (total, None)
        seen[name] = aggregate.over(order.rangeBetween(Window.unboundedPreceding if days is None else 1 - days, 0))
    return merged.select("_row", *rows.columns, *[c.alias(n) for n, c in seen.items()]).filter("_row").drop("_row")
