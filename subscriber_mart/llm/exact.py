"""Exact de-duplication by sorting the content itself.

Sampled splitters deal the texts out by range, each range is sorted (spilling to disk where it
must), equal texts end up next to each other and are compared in full. A text with very many
copies is cut into slices first, so that no task sorts them all; the slices' results are merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import saved, small, table

#: Copies of one text that a single slice may hold on average.
SLICE_ROWS = 1_000


def mark_duplicates(docs: DataFrame, text: Column | None = None, keep: str = "smallest", slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Adds to every row which of the documents with the same text stays.

    ``text`` is the normalised text to compare (default: the text as it is); NULL counts as
    empty. ``keep`` is ``smallest`` or ``largest``: the doc_id that stays. Adds keep_id,
    group_size, kept and text_sha256. All columns of ``docs`` stay. Of rows that repeat the kept
    doc_id one is kept; NULL ids only stay where a group has no other. An empty table gives an
    empty one. Columns of ``docs`` with the names of those added are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "text_sha256")
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    content = F.coalesce(F.col("text") if text is None else text, F.lit(""))
    rows = docs.withColumn("_hash", F.xxhash64(content)).withColumn("_head", F.substring(content, 1, 16))

    # Texts with more copies than a slice holds: at most one for every slice_rows rows.
    frequent = saved(docs.select(F.xxhash64(content).alias("_hash")).groupBy("_hash").count()
                     .filter(F.col("count") > slice_rows)
                     .select("_hash", F.ceil(F.col("count") / slice_rows).alias("_slices")), "frequent-texts")
    spread = F.when(F.col("_slices").isNotNull(), F.pmod(F.xxhash64("doc_id"), "_slices")).otherwise(F.lit(0))
    rows = rows.join(small(frequent), "_hash", "left").withColumn("_slice", spread)

    # Splitters are sampled from a short prefix and the hash, never from whole texts.
    dealt = rows.repartitionByRange("_head", "_hash", "_slice")
    best = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    equal = W.partitionBy("_head", "_hash", "_slice", content).orderBy(best)
    everyone = equal.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    compared = saved(
        dealt.withColumns({
            "_rank": F.row_number().over(equal), "keep_id": F.first("doc_id").over(everyone),
            "group_size": F.count(F.lit(1)).over(everyone), "text_sha256": F.sha2(content, 256),
        }).drop("_head", "_hash"), "content-sort")

    # Slices of one text are merged by its digest; only frequent texts take part.
    leader = F.struct(F.col("keep_id").isNull(), F.col("keep_id") if keep == "smallest" else -F.col("keep_id"), "_slice")
    merged = (compared.filter("_slices is not null and _rank = 1").groupBy(F.col("text_sha256").alias("_digest"))
              .agg(F.min_by(F.struct("keep_id", "_slice"), leader).alias("_best"), F.sum("group_size").alias("_size")))
    whole = compared.filter("_slices is null").withColumn("kept", F.col("_rank") == 1)
    sliced = (compared.filter("_slices is not null").join(merged, F.col("text_sha256") == F.col("_digest"))
              .withColumn("kept", (F.col("_rank") == 1) & (F.col("_best._slice") == F.col("_slice")))
              .withColumn("keep_id", F.col("_best.keep_id")).withColumn("group_size", F.col("_size")))
    result = [*docs.columns, "keep_id", "group_size", "kept", "text_sha256"]
    return whole.select(result).union(sliced.select(result))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document stays of every group of equal texts: the one with the largest id."""
    marked = mark_duplicates(table(spark, root, "documents").select("doc_id", "text"), keep="largest")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
