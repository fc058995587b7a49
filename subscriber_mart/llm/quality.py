"""Quality classifier: logistic regression on hashed word n-grams.

Weights are learned with follow-the-regularised-leader updates on a bounded sample of labelled
documents, in shards whose weights are averaged. A document's score is the sparse dot product of
its n-gram shares with the weights, so scoring is one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, schema_with, small, table
from subscriber_mart.llm.words import blocks, hash_words, mix

BUCKETS = 1 << 18
#: Labelled documents to learn from at most, and how many of them one shard learns from.
SAMPLE_DOCS, SHARD_DOCS = 20_000, 2_500
PASSES = 5
#: Score from which a document counts as good.
GOOD = 0.3


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature buckets (words x 4) and each text's first word.

    Features are single words and pairs, and the same for the words' last two characters, which
    carry punctuation. A pair of equal words is one feature, whatever the word is.
    """
    words = hash_words(texts, fold=False)
    h, t = words.hashes, words.tails.astype(np.uint64)
    after, tail_after = np.roll(h, -1), np.roll(t, -1)
    ends = words.first[1:][np.diff(words.first) > 0] - 1
    after[ends], tail_after[ends] = 0, 0
    pair = np.where(h == after, np.uint64(1), mix(h * np.uint64(3) + after))
    tail_pair = mix((t << np.uint64(16)) + tail_after + np.uint64(1 << 40))
    found = np.stack([h, pair, mix(t + np.uint64(1 << 41)), tail_pair], axis=1) >> np.uint64(64 - 18)
    return found.astype(np.int32), words.first


def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weights after PASSES passes over a shard's texts and labels; the last one is the bias."""
    alpha, beta, l1, l2 = 1.0, 1.0, 1e-4, 1e-3
    z, n, examples = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1), []
    for batch in blocks(batches):
        found, first = ngrams(batch.column("text"))
        for i, label in enumerate(batch.column("label").to_pylist()):
            at, share = np.unique(found[first[i]:first[i + 1]], return_counts=True)
            at = np.append(at, np.int32(BUCKETS))
            examples.append((at, np.append(share / max(1, first[i + 1] - first[i]), 1.0).astype(np.float32), label))
    for at, x, label in examples * PASSES:
        w = np.where(np.abs(z[at]) > l1, -(z[at] - np.sign(z[at]) * l1) / ((beta + np.sqrt(n[at])) / alpha + l2), 0)
        g = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
        z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
        n[at] += g * g
    if examples:
        w = np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0)
        yield pa.RecordBatch.from_pydict({"docs": [len(examples)], "weights": [w.astype(np.float32).tobytes()]})


def train(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Weights learned from ``docs`` (doc_id, text, label 0 or 1); rows without a label are left out.

    Over ``sample_docs`` rows, a sample chosen by a hash of doc_id is used. Without any label all
    weights are 0 and every score is a half.
    """
    known = docs.filter("label is not null")
    rows = known.count()
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) < int(min(1, sample_docs / max(1, rows)) * (1 << 30)))
    shards = max(1, min(rows, sample_docs) // SHARD_DOCS)
    found = map_texts(chosen.select("text", F.col("label").cast("double").alias("label")).repartition(shards), learn, "docs long, weights binary").collect()
    if not found:
        return np.zeros(BUCKETS + 1, np.float32)
    return np.average([np.frombuffer(r.weights, np.float32) for r in found], axis=0, weights=[r.docs for r in found]).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds ``score`` (0 to 1) to every row of ``docs``, from its whole text; NULL counts as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found, first = ngrams(batch.column("text"))
            total = np.concatenate(([0], np.cumsum(weights[found].sum(axis=1, dtype=np.float64))))
            logit = weights[-1] + np.diff(total[first]) / np.maximum(1, np.diff(first))
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(logit, -30, 30)))))

    kept = docs.drop("score")
    return map_texts(kept, scored, schema_with(kept, "score double"))


def labelled(spark: SparkSession, root: str, kept_out: Column) -> DataFrame:
    """Documents with a quality label, without those that ``kept_out`` marks."""
    labels = table(spark, root, "labels").select("doc_id", F.col("quality").alias("label")).filter("label is not null")
    return table(spark, root, "documents").select("doc_id", "text").filter(~kept_out).join(small(labels), "doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, learned from four fifths of the labels."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    weights = train(labelled(spark, root, held_out))
    scored = score(table(spark, root, "documents").select("doc_id", "text"), weights)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
