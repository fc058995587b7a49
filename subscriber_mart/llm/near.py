"""Near-duplicate documents: an exact-threshold Jaccard join with PartEnum signatures.

Documents are sets of word shingles. Sets of similar size can only be similar if they differ in
few shingles. So the shingle domain is cut into parts, and two similar sets agree in some parts
whole. A signature is one part's content; only documents that share a signature are compared,
on their full shingle sets.

Equal sets are merged first. Signatures shared by many sets come from large groups of near
copies or from passages that many documents share. Sets that have enough other signatures
don't need those. The rest are gathered into clusters, cut into blocks of bounded size; a task
compares two blocks through an inverted index and returns a spanning forest of their links, so
no group's pairs are ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.components import connected
from subscriber_mart.llm.tables import map_texts, saved, small, table
from subscriber_mart.llm.words import blocks, hash_words, mix, runs

SHINGLE = 5
#: Two sets link when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: A set gives signatures of PARTS parts at most. Two linked sets agree in any one with a chance
#: over 0.36. Even with the share SPARE of them left out they agree in AGREE or more, but for
#: about one linked pair in 10**7.
PARTS, SPARE, AGREE = 64, 0.2, 2
#: Smaller sets have one part for each shingle; these agree in all that the sets share.
SINGLE = 64
#: Signatures shared by more sets than this are frequent.
FEW = 16
#: Characters of text in one block of a cluster.
BLOCK_CHARS = 4_000_000


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, sorted; a text of fewer words is one shingle."""
    words = hash_words(texts)
    grams = runs(words.hashes, SHINGLE)
    for lo, hi in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if hi - lo >= SHINGLE:
            yield np.unique(grams[lo:hi - SHINGLE + 1])
        else:
            yield mix(runs(words.hashes[lo:hi], hi - lo) + np.uint64(hi - lo)) if hi > lo else words.hashes[:0]


def signatures(shingles: np.ndarray, level: int, single_up_to: float = SINGLE) -> tuple[np.ndarray, int]:
    """Signatures of a set at one size level, and how many of them may be frequent at most.

    Level L holds the pairs whose larger set has up to (100 / PERCENT)**L shingles. The last bit
    of a signature is the level's parity, which tells a set's two levels apart.
    """
    largest = (100 / PERCENT) ** level
    differ = int(2 * largest * (100 - PERCENT) / (100 + PERCENT))
    single = largest < single_up_to
    parts = 1 << 20 if single else max(SINGLE // 2, differ + 1)
    part = (shingles >> np.uint64(20)) % np.uint64(parts)
    keep = np.arange(len(part)) if single else np.flatnonzero(part < PARTS)
    order = keep[np.argsort(part[keep], kind="stable")]
    part, content = part[order], mix(shingles[order] + np.uint64(level))
    starts = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
    found = mix(np.add.reduceat(content, starts) + part[starts]) if len(starts) else content
    spare = len(found) - differ - AGREE if single else int(SPARE * len(found))
    return (found & ~np.uint64(1)) | np.uint64(level & 1), spare


def describe(batches: Iterator[pa.RecordBatch], single_up_to: float = SINGLE) -> Iterator[pa.RecordBatch]:
    """One row per document: its set's size and 128-bit digest, and its signatures."""
    row = TaskContext.get().partitionId() << 40
    for batch in blocks(batches):
        out = {k: [] for k in ("n", "set_a", "set_b", "spare_0", "spare_1")}
        signed, ends = [np.empty(0, np.uint64)], [0]
        for s in shingle_sets(batch.column("text")):
            level = next(i for i in range(int(np.log(max(1, len(s))) / np.log(100 / PERCENT)), 200) if (100 / PERCENT) ** i >= len(s))
            spare = [0, 0]
            for at in (level, level + 1) if len(s) else ():
                sig, spare[at & 1] = signatures(s, at, single_up_to)
                signed.append(sig)
            out["n"].append(len(s))
            out["set_a"].append(int(mix(s).sum(dtype=np.uint64).astype(np.int64)))
            out["set_b"].append(int(mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64)))
            ends.append(ends[-1] + sum(len(x) for x in signed[len(signed) - 2 * bool(len(s)):]))
            out["spare_0"].append(spare[0])
            out["spare_1"].append(spare[1])
        rows = pa.array(np.arange(row, row + batch.num_rows))
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(signed).view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [rows, batch.column("doc_id"), batch.column("text_key"), lists, *[pa.array(v, pa.int64()) for v in out.values()]],
            names=["row", "doc_id", "text_key", "signatures", *out])
        row += batch.num_rows


def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs (a, b) whose texts' shingle sets are similar enough."""
    for batch in blocks(batches, "text_a"):
        linked = []
        for a, b in zip(shingle_sets(batch.column("text_a")), shingle_sets(batch.column("text_b"))):
            both = np.concatenate((a, b))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= PERCENT * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def forest(cluster: pa.Table) -> pa.Table:
    """Links (a, b) among the texts of a cluster's blocks, as many as connect what any links connect."""
    nodes = cluster.column("node").to_numpy()
    sets = [s for batch in blocks(cluster.combine_chunks().to_batches()) for s in shingle_sets(batch.column("text"))]
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    holders = owner[np.argsort(shingle, kind="stable")]  # by shingle
    first = np.concatenate(([0], np.cumsum(np.bincount(shingle))))
    group, found, end = np.arange(len(sets)), [], 0
    for i, n in enumerate(sizes.tolist()):
        own = shingle[end:end + n]
        end += n
        own = own[first[own + 1] - first[own] > 1]
        if not len(own):
            continue
        common = np.bincount(np.concatenate([holders[first[x]:first[x + 1]] for x in own.tolist()]), minlength=len(sets))
        near = np.flatnonzero(100 * common >= PERCENT * (n + sizes - common))
        _, one = np.unique(group[near], return_index=True)
        for j in near[one].tolist():
            if group[i] != group[j]:
                found.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return pa.table({"a": pa.array([x for x, _ in found], pa.int64()), "b": pa.array([x for _, x in found], pa.int64())})


def pair_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between sets that agree in signatures which few sets share."""
    few = members.filter(F.col("sets") <= FEW)
    pairs = (few.select("signature", F.col("node").alias("a")).join(few.select("signature", F.col("node").alias("b")), "signature").filter("a < b")
             .groupBy("a", "b").count().filter(F.col("count") >= AGREE))
    sides = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))
    return map_texts(sides, compare, "a long, b long")


def cluster_links(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between sets most of whose signatures are frequent."""
    many = members.filter(F.col("bound"))
    lowest = many.groupBy("signature").agg(F.min("node").alias("b"))
    clusters = connected(many.join(lowest, "signature").select(F.col("node").alias("a"), "b").distinct())
    clusters = clusters.union(clusters.select("root", "root").distinct())
    held = clusters.join(texts, "node")
    cut = held.groupBy("root").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), "blocks")
    held = held.join(cut, "root").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return held.groupBy("root", F.least("own", "other"), F.greatest("own", "other")).applyInArrow(forest, "a long, b long")


def near_duplicates(docs: DataFrame, exact: bool = False) -> DataFrame:
    """Groups of documents that links of near-equal shingle sets connect.

    ``docs`` has doc_id and text. Returns doc_id, n_shingles and component_id (the smallest
    doc_id reachable, itself included) for every row. Texts without words have no shingles and
    link with nothing, not even each other. Rows that repeat an id keep their own results, except
    that a NULL id is never a component's id unless there is no other. An empty table gives an
    empty one. Large sets sign a sample of their parts, which misses one link in 10**7; with ``exact``
    every shingle is a part of its own and signed, which misses none but takes many more signatures.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    rows = saved(map_texts(keyed, partial(describe, single_up_to=np.inf if exact else SINGLE), "row long, doc_id long, text_key long, signatures array<long>, "
                                  "n long, set_a long, set_b long, spare_0 long, spare_1 long"), "near-rows")
    classes = saved(rows.filter("n > 0").groupBy("set_a", "set_b").agg(
        F.min("row").alias("node"), F.min("doc_id").alias("low_id"), F.first("signatures").alias("signatures"),
        F.first("spare_0").alias("spare_0"), F.first("spare_1").alias("spare_1")), "near-classes")

    signed = classes.select("node", F.explode("signatures").alias("signature"))
    shared = signed.groupBy("signature").agg(F.count("*").alias("sets")).filter("sets > 1")
    members = saved(signed.join(shared, "signature"), "near-members")
    # Sets for which too many signatures are frequent; only they need those.
    spare = F.when(F.col("parity") == 1, F.col("spare_1")).otherwise(F.col("spare_0"))
    bound = (members.filter(F.col("sets") > FEW).groupBy("node", F.col("signature").bitwiseAND(1).alias("parity")).count()
             .join(classes, "node").filter(F.col("count") > spare).select("node", "parity"))
    members = saved(members.withColumn("parity", F.col("signature").bitwiseAND(1)).join(bound.withColumn("bound", F.lit(True)), ["node", "parity"], "left")
                    .filter((F.col("sets") <= FEW) | F.col("bound")).select("signature", "node", "sets", ((F.col("sets") > FEW) & F.col("bound")).alias("bound")), "near-members")

    found = saved(members.select("node").distinct().join(rows.select(F.col("row").alias("node"), "doc_id", "text_key"), "node"), "near-ids")
    same = F.col("own.doc_id").eqNullSafe(F.col("named.doc_id")) & (F.col("own.text_key") == F.col("named.text_key"))
    texts = saved(keyed.alias("own").join(small(found).alias("named"), same).select("node", "text"), "near-texts")

    roots = connected(pair_links(members, texts).union(cluster_links(members, texts)))

    # Every set's component, then its smallest id.
    placed = classes.select("set_a", "set_b", "node", "low_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lows = placed.join(roots.select("root").distinct(), "root", "left_semi").groupBy("root").agg(F.min("low_id").alias("component"))
    labels = placed.join(lows, "root", "left").select("set_a", "set_b", F.coalesce("component", "low_id").alias("component_id"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(table(spark, root, "documents"))
