"""Language-model scores from a hashed maximum-entropy model with a class-factored softmax.

The probability of a word is that of its class, given the words before it, times the word's share
of its class. A class holds the words whose last two bytes hash alike. The softmax over classes
sums the weights of hashed features: the last word, the words two and three back (skips), and the
classes of the last two words together.
Every shard of the corpus learns its own weights by gradient updates, and these are averaged. Shards hold
about as much text each and are dealt by the texts themselves, so the model does not depend on the
number of cores, and a lost task costs no more on a large corpus than on a small one.

Counts of frequent words travel with the tasks: at most FREQUENT words can each have over
1 / FREQUENT of all tokens. The others are joined to the documents by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, saved, table
from subscriber_mart.llm.words import blocks, hash_words, mix

CLASSES = 32
#: Feature rows for up to SMALL_VOCABULARY distinct words. For sixteen times the words there are twice the rows: every
#: shard sends its weights to be averaged, which has to stay small next to its text.
FEATURES = 1 << 14
SMALL_VOCABULARY = 1 << 18
#: Tokens that one gradient update covers.
STEP = 8192
RATE = 0.15
FREQUENT = 1 << 18
#: Tokens in a shard, on average.
SHARD_TOKENS = 6_000_000
#: Rows of the weights that are averaged together.
BAND = 512
END = np.uint64(1)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and classes of each text's words and its end, and each text's first token."""
    words = hash_words(texts)
    ends = words.first[1:]
    hashes = np.insert(words.hashes, ends, END)
    tails = words.tails | np.uint16(0x2020)  # letters in lower case
    classes = np.insert((mix(tails.astype(np.uint64)) % np.uint64(CLASSES - 1)).astype(np.uint8), ends, CLASSES - 1)
    return hashes, classes, words.first + np.arange(len(words.first))


def feature_rows(words: int) -> int:
    """Feature rows for a corpus of so many distinct words, a power of two."""
    times = -(-words // SMALL_VOCABULARY)
    return FEATURES << -(-max(0, times - 1).bit_length() // 4)


def features(hashes: np.ndarray, classes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Four feature rows for each token, from the three tokens before it in its text."""
    place = np.arange(len(hashes)) - np.repeat(first[:-1], np.diff(first))
    back = [np.where(place >= i, np.roll(hashes, i), np.uint64(0)) for i in (1, 2, 3)]
    pair = np.where(place >= 1, np.roll(classes, 1), 0) * np.uint64(CLASSES) + np.where(place >= 2, np.roll(classes, 2), 0)
    found = np.stack([mix(x + np.uint64(i << 32)) for i, x in enumerate([*back, pair + np.uint64(1)])], axis=1)
    return (found % np.uint64(size)).astype(np.uint16 if size <= 1 << 16 else np.uint32)


def class_odds(weights: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds of all classes for each token, with the likeliest class at 1, and their logarithms."""
    logits = sum(weights[found[:, i]] for i in range(found.shape[1]))
    logits -= logits.max(axis=1, keepdims=True)
    return np.exp(logits), logits


def own_odds(weights: np.ndarray, found: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log probability of each token's own class."""
    odds, logits = class_odds(weights, found)
    return logits[np.arange(len(own)), own] - np.log(odds.sum(axis=1))


def learn(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Weights after one pass of gradient updates, in bands, with how often each feature was seen."""
    weights = np.zeros((size, CLASSES), np.float32)
    squares = np.full((size, 1), 1e-3, np.float32)
    seen = np.zeros(size, np.float32)
    for batch in blocks(batches):
        hashes, classes, first = tokens(batch.column("text"))
        found = features(hashes, classes, first, size)
        for lo in range(0, len(hashes), STEP):
            rows, own = found[lo:lo + STEP], classes[lo:lo + STEP]
            slope, _ = class_odds(weights, rows)
            slope /= slope.sum(axis=1, keepdims=True)
            slope[np.arange(len(own)), own] -= 1
            flat = rows.T.ravel()
            order = np.argsort(flat, kind="stable")
            starts = np.flatnonzero(np.diff(flat[order], prepend=-1))
            at = flat[order[starts]]
            step = np.add.reduceat(slope[order % len(own)], starts, axis=0)
            squares[at] += (step * step).mean(axis=1, keepdims=True)
            weights[at] -= RATE * step / np.sqrt(squares[at])
            seen[at] += np.diff(np.append(starts, len(flat)))
    for lo in range(0, size, BAND):
        part = slice(lo, lo + BAND)
        if seen[part].any():
            yield pa.RecordBatch.from_pydict({"band": [lo], "weights": [weights[part].astype(np.float16).tobytes()], "seen": [seen[part].tobytes()]})


def average(band: pa.Table) -> pa.Table:
    """One band's weights over all tasks; each task counts by how often it saw the feature."""
    weights, total = np.zeros((BAND, CLASSES)), np.zeros((BAND, 1))
    for own, seen in zip(band.column("weights"), band.column("seen")):
        times = np.frombuffer(seen.as_buffer(), np.float32).astype(np.float64)[:, None]
        weights += times * np.frombuffer(own.as_buffer(), np.float16).reshape(BAND, CLASSES)
        total += times
    weights /= np.maximum(1, total)
    return pa.table({"band": band.column("band")[:1], "weights": pa.array([weights.astype(np.float32).tobytes()])})


def train(docs: DataFrame, total: int, size: int) -> np.ndarray:
    """Class weights of ``size`` features learned from every text of ``docs`` (doc_id, text), which have ``total`` tokens."""
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("_key"))
    shards = keyed.repartition(-(-total // SHARD_TOKENS) or 1, "_key").sortWithinPartitions("_key").select("text")
    bands = map_texts(shards, lambda batches: learn(batches, size), "band long, weights binary, seen binary")
    weights = np.zeros((size, CLASSES), np.float32)
    for r in bands.groupBy("band").applyInArrow(average, "band long, weights binary").collect():
        weights[r.band:r.band + BAND] = np.frombuffer(r.weights, np.float32).reshape(BAND, CLASSES)
    return weights


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, class, n) with a few million tokens counted at a time."""
    held, size = [], 0
    def counted() -> pa.RecordBatch:
        hashes, classes = (np.concatenate(x) for x in zip(*held))
        word, at, n = np.unique(hashes, return_index=True, return_counts=True)
        return pa.RecordBatch.from_pydict({"word": word.view(np.int64), "class": classes[at].astype(np.int32), "n": n})
    for batch in blocks(batches):
        hashes, classes, _ = tokens(batch.column("text"))
        held.append((hashes, classes))
        size += len(hashes)
        if size > 3_000_000:
            yield counted()
            held, size = [], 0
    if held:
        yield counted()


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores every text of ``docs`` (doc_id, text) by models of the texts that ``held_out`` leaves in.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (add-one word counts) and score, both log10 probabilities of the whole text and
    its end. NULL counts as empty, which is just an end. Words never seen share one unknown word
    of their class. Rows that repeat an id are scored one by one; an empty table gives an empty one.
    """
    marked = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = marked.filter("not held_out").select("doc_id", "text")
    counts = saved(map_texts(training, count_words, "word long, class int, n long")
                   .groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n")), "word-counts")
    sizes = {r["class"]: (r.n, r.words) for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect()}
    total = sum(n for n, _ in sizes.values())
    unit = np.log10(total + sum(v for _, v in sizes.values()) + 1)
    share = np.array([np.log10(sum(sizes.get(c, (0, 0))) + 1) for c in range(CLASSES)])
    frequent = counts.filter(F.col("n") > total / FREQUENT).select("word", "n").toPandas()
    known = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, known_n = known[order], np.log10(frequent["n"].to_numpy(np.float64)[order] + 1)
    all_known = len(known) == sum(v for _, v in sizes.values())
    weights = train(training, total, feature_rows(sum(v for _, v in sizes.values())))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in blocks(batches):
            hashes, classes, first = tokens(batch.column("text"))
            found = features(hashes, classes, first, len(weights))
            odds = np.concatenate([own_odds(weights, found[i:i + STEP], classes[i:i + STEP]) for i in range(0, len(hashes), STEP)])
            distinct, of = np.unique(hashes, return_inverse=True)
            at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
            hit = known[at] == distinct if len(known) else np.zeros(len(distinct), bool)
            count = np.where(hit, known_n[at], 0)[of] if len(known) else np.zeros(len(hashes))
            sums = lambda x: np.add.reduceat(x, first[:-1])
            rare = np.flatnonzero(~hit[of]) if not all_known else np.empty(0, np.int64)
            text = np.searchsorted(first, rare, "right") - 1
            _, one, times = np.unique(hashes[rare] ^ mix(text.astype(np.uint64)), return_index=True, return_counts=True)
            order = np.argsort(text[one], kind="stable")
            one, times = one[order], times[order]
            ends = pa.array(np.searchsorted(text[one], np.arange(batch.num_rows + 1)), pa.int32())
            yield pa.RecordBatch.from_pydict({
                "row": np.arange(row, row + batch.num_rows), "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "n_tokens": np.diff(first), "n_known": sums(hit[of].astype(np.int64)), "base_score": sums(count - unit),
                "score": sums(count - share[classes] + odds / np.log(10)),
                "rare": pa.ListArray.from_arrays(ends, pa.array(hashes[rare[one]].view(np.int64))),
                "times": pa.ListArray.from_arrays(ends, pa.array(times))})
            row += batch.num_rows

    rows = saved(map_texts(marked, scored, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
                                   "score double, rare array<long>, times array<long>"), "text-scores")
    others = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x")).select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
    found = others.join(counts.filter(F.col("n") <= total / FREQUENT), "word").groupBy(F.col("row").alias("_row")).agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("count"))
    more, count = F.coalesce("more", F.lit(0)), F.coalesce("count", F.lit(0.0))
    return rows.join(found, F.col("row") == F.col("_row"), "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + more).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + count).alias("base_score"), (F.col("score") + count).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents; one seventh of them is held out of training."""
    return score_texts(table(spark, root, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
