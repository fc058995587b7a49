"""Mixing sources to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order. A document's virtual time is the number
of its source's words served up to its middle, divided by the source's target. Serving all
queues by virtual time and stopping when the total budget is spent gives each source its target
to within half a document. A source whose target exceeds its size queues its documents again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import saved, table, word_count

#: Documents that one ordered slot of a queue holds on average; a slot is sorted by one task.
SLOT_ROWS = 10_000


def share_out(sizes: dict, weights: dict, budget: float, max_copies: int = 2) -> dict:
    """Splits ``budget`` words over sources by weight; none gets over ``max_copies`` times its size.

    What a full source leaves over is shared again by weight among the others.
    """
    targets, open_sources, left = {}, {s for s in sizes if sizes[s]}, float(budget)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if unit * weights[s] >= max_copies * sizes[s]}
        if not full:
            return {s: targets.get(s, unit * weights[s] if s in open_sources else 0.0) for s in sizes}
        for s in full:
            targets[s] = float(max_copies * sizes[s])
            left -= targets[s]
        open_sources -= full
    return {s: targets.get(s, 0.0) for s in sizes}


def running_total(df: DataFrame, group: list[str], slot: str, order: list, value: str, name: str) -> DataFrame:
    """Adds ``name``: the total of ``value`` in ``group`` up to and including each row.

    ``slot`` numbers consecutive ranges of the order. Slots are totalled first, so that no task
    sorts more than one slot, however large the group is.
    """
    before = W.partitionBy(*group).orderBy(slot).rowsBetween(W.unboundedPreceding, -1)
    starts = df.groupBy(*group, slot).agg(F.sum(value).alias("_sum")).select(
        *[F.col(g).alias(f"_{g}") for g in group], F.col(slot).alias("_slot"),
        F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    same = [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in group] + [F.col(slot) == F.col("_slot")]
    inside = W.partitionBy(*group, slot).orderBy(*order).rowsBetween(W.unboundedPreceding, W.currentRow)
    return (df.withColumn(name, F.sum(value).over(inside)).join(starts, same)
            .withColumn(name, F.col(name) + F.col("_start")).drop("_slot", "_start", *[f"_{g}" for g in group]))


def mix_sources(docs: DataFrame, weights: dict | None = None, budget_share: float = 1.5, max_copies: int = 2, seed: int = 7) -> DataFrame:
    """How many words of each document a mix of the sources takes.

    ``docs`` has doc_id, source and size (words). ``weights`` maps each source to its weight;
    left out, sources in code point order (NULL last) weigh 3, 1, 2, 3, 1, 2 and so on. The mix
    holds ``budget_share`` times all words. Returns the rows of ``docs`` with source_size, target
    (its source's) and taken: the document's size times the copies taken, 0 to ``max_copies``.

    Documents without words take nothing; NULL is a source of its own; an empty table gives an
    empty one. Rows that repeat an id queue one after the other. The driver holds one row per
    source. Columns of ``docs`` with the names of those added are replaced.
    """
    docs = docs.drop("source_size", "target", "taken")
    totals = docs.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows")).collect()
    sizes = {r.source: r["size"] for r in totals}
    if weights is None:
        weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    budget = budget_share * sum(sizes.values())
    targets = share_out(sizes, weights, budget, max_copies)
    slots = max(1, sum(r.rows for r in totals) // SLOT_ROWS)

    shares = docs.sparkSession.createDataFrame(
        [(s, sizes[s], targets[s]) for s in sizes], "_source string, source_size long, target double")
    queued = (docs.join(F.broadcast(shares), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("_key", F.xxhash64(F.lit(seed), "doc_id"))
              .withColumn("_slot_no", F.pmod("_key", F.lit(slots))))
    served = running_total(queued, ["source"], "_slot_no", ["_key", "doc_id"], "size", "_served")

    # With targets that add up to the budget, the queues reach it at a virtual time near 1.
    middle = [(F.lit(i) * F.col("source_size") + F.col("_served") - F.col("size") / 2) / F.col("target") for i in range(max_copies)]
    queue = (served.filter("size > 0 and target > 0").select("size", "doc_id", F.explode(F.array(*middle)).alias("time"))
             .withColumn("range", F.floor(F.col("time") * slots)))
    ranges = queue.groupBy("range").agg(F.sum("size").alias("words")).withColumn(
        "reached", F.sum("words").over(W.orderBy("range")))
    last = ranges.filter(F.col("reached") > budget).orderBy("range").first()
    if last is None:
        stop = float("inf")
    else:
        spent = last.reached - last.words
        inside = queue.filter(F.col("range") == last["range"]).withColumn("spent", F.sum("size").over(
            W.orderBy("time", "doc_id").rowsBetween(W.unboundedPreceding, W.currentRow)) + F.lit(spent))
        stop = inside.filter(F.col("spent") - F.col("size") / 2 <= budget).agg(F.max("time")).first()[0]
        stop = last["range"] / slots if stop is None else stop
    copies = sum(F.when(m <= F.lit(stop), 1).otherwise(0) for m in middle)
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.col("size") * copies).otherwise(0).cast("long")
    return served.withColumn("taken", taken).select(*docs.columns, "source_size", "target", "taken")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix of all documents at one and a half times their words, each used twice at most."""
    sizes = table(spark, root, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(saved(sizes, "mix-sizes")).select("doc_id", "size", "source_size", "target", "taken")
