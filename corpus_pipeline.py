"""From raw documents to a training mix: one stage after another, each over all that the last one kept.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes each result to the
shared checkpoint folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm import contamination, exact, mixing, near, quality
from subscriber_mart.llm.tables import saved, small, table, word_count


def beside(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies ``stage`` with all columns but id and text packed away, so that none clashes with those it adds."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    kept = stage(docs.select("doc_id", "text", F.struct(*others).alias("_others")) if others else docs)
    return kept.select([F.col(f"_others.`{c}`") if c in others else F.col(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality classifier rejects; it learns from all labels."""
    weights = quality.train(quality.labelled(spark, sf_dir, F.lit(False)))
    return beside(docs, lambda own: quality.score(own, weights).filter(F.col("score") >= quality.GOOD))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return beside(docs, lambda own: exact.mark_duplicates(own, keep="largest").filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; one without an id only where no other has one.

    Ids may repeat or be missing, so rows go by a key of their id and text, which exact copies no longer share.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    linked = saved(near.near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text")).filter("doc_id != component_id")
                   .select(F.col("doc_id").alias("_key"), F.col("component_id").alias("_group")), "near-copies")
    members = linked.union(linked.select("_group", "_group").distinct())
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))["_key"]
    kept = keyed.select("_key", "doc_id").join(small(members), "_key").groupBy("_group").agg(first.alias("_key"))
    copies = saved(members.join(kept, "_key", "left_anti").select("_key"), "near-copies")
    return keyed.join(small(copies), "_key", "left_anti").select(docs.columns)


def drop_quotes(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that quote a benchmark item."""
    return beside(docs, lambda own: contamination.mark_quotes(own, table(spark, sf_dir, "benchmark")).filter(F.size("quotes") == 0))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes, with their words (size), how many the mix takes (taken) and copies.

    Columns of these names are replaced. Rows that share an id keep their own figures.
    """
    docs = docs.drop("size", "taken", "copies").withColumn("_row", F.xxhash64("doc_id", "text"))
    sizes = saved(docs.select("doc_id", "_row", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    taken = mixing.mix_sources(sizes).filter("taken > 0").groupBy("_row").agg(
        F.max("size").alias("size"), F.max("taken").alias("taken")).withColumn("copies", (F.col("taken") / F.col("size")).cast("int"))
    return docs.join(taken, "_row").drop("_row")


STAGES = [
    ("quality classifier", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark quotes", drop_quotes),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
