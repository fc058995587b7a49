"""Connected components of a link table that may be too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import saved


def connected(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node of ``links`` (a, b) can reach.

    Roots themselves and nodes without links are left out. Alternates two steps that hang a
    node's neighbours on the smallest of them, until every component is a star; the number of
    rounds grows with the logarithm of the longest path.
    """
    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m")).withColumn("m", F.least("u", "m"))
        upper = both.join(low, F.col("a") == F.col("u")).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = saved(upper.filter("a != b").distinct(), "links")
        low = large.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
        lower = large.join(low, F.col("a") == F.col("u")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = saved(lower.union(low.select("u", "m")).filter("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
