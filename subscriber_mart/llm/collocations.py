"""Phrases whose words keep company, mined level by level from relations of their occurrences.

Each level has a relation of the places where a frequent phrase of k words stands, in the order of
the text. Merging the relation with itself by piece and adjacent place gives the phrases of k + 1
words; they are counted in groups, and only places whose group is frequent enter the next relation.
A phrase is no more frequent than its parts, so no frequent phrase is lost on the way.

Places are thinned out by a bit map of the frequent phrases' hashes. It has a fixed size, however
many phrases there are: some rare phrases slip through, which costs work, but the counts that follow
are exact. Phrases are told apart by 64-bit hashes of their words.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, saved, table
from subscriber_mart.llm.words import BASE, blocks, hash_words, mix, text_bytes, text_of

#: Bytes that end a piece of text. Words are runs of all others but space and tab.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
#: Bits of the map of frequent phrases, and bits that one row holds while it is put together.
FILTER_BITS, BAND_BITS = 1 << 25, 1 << 15
#: Occurrences that a task counts at a time.
HELD = 1_500_000
PLACES = "ids array<long>, follows array<boolean>"

_folded = np.arange(256, dtype=np.uint8)
_folded[[ord(c) for c in PIECE_ENDS]] = ord("\n")
_folded[ord("A"):ord("Z") + 1] += 32


class Places(NamedTuple):
    """Phrases in the order of their texts; text i has those from ``first[i]`` to ``first[i + 1]``.

    ``follows`` tells whether the phrase before begins one word earlier in the same piece.
    """

    ids: np.ndarray
    follows: np.ndarray
    first: np.ndarray


def joined(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hashes of phrases made of two that overlap in all but their outer words."""
    return mix(first * np.uint64(BASE) + last)


def word_places(batch: pa.RecordBatch) -> tuple[Places, np.ndarray, np.ndarray, np.ndarray]:
    """Every word of a block of texts (lang, text), hashed with its language; the lower-cased bytes
    of the block; where each word starts and ends in them."""
    raw, at = text_bytes(batch.column("text"))
    raw = _folded[raw]
    words = hash_words(pa.Array.from_buffers(pa.large_string(), batch.num_rows, [None, pa.py_buffer(at), pa.py_buffer(raw)]), fold=False)
    solid = np.zeros(len(raw) + 2, bool)
    solid[1:-1] = (raw != 32) & (raw != 9) & (raw != 10)
    begins, ends = solid[1:-1] & ~solid[:-2], solid[1:-1] & ~solid[2:]
    borders = at[(at > 0) & (at < len(raw))]
    begins[borders], ends[borders - 1] = solid[borders + 1], solid[borders]
    starts = np.flatnonzero(begins)
    text, piece = text_of(words.first), np.cumsum(raw == 10)[starts]
    follows = np.zeros(len(starts), bool)
    follows[1:] = (text[1:] == text[:-1]) & (piece[1:] == piece[:-1])
    seeds = {x: int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in batch.column("lang").unique().to_pylist()}
    lang = np.array([seeds[x] for x in batch.column("lang").to_pylist()], np.uint64)
    return Places(joined(lang[text], words.hashes), follows, words.first), raw, starts, np.flatnonzero(ends) + 1


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, phrase, id, n) of single words, and one row without a phrase for all words of a language."""
    held: list[tuple] = []
    size = 0

    def counted() -> pa.RecordBatch:
        ids, langs, sizes = (np.concatenate(x) for x in list(zip(*held))[:3])
        found, at, n = np.unique(ids, return_index=True, return_counts=True)
        block, base = np.searchsorted(np.cumsum([len(h[0]) for h in held]), at, "right"), np.cumsum([0, *(len(h[0]) for h in held)])
        words = []
        for b, i in zip(block.tolist(), (at - base[block]).tolist()):
            words.append(held[b][3][held[b][4][i]:held[b][5][i]])
        names, totals = np.unique(langs, return_inverse=True)
        totals = np.bincount(totals, weights=sizes).astype(np.int64)
        text = np.searchsorted(np.cumsum(sizes), at, "right")
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([*langs[text], *names], pa.string()), "phrase": pa.array([*words, *[None] * len(names)], pa.binary()).cast(pa.string()),
            "id": np.append(found.view(np.int64), np.zeros(len(names), np.int64)), "n": np.append(n, totals)})

    for batch in blocks(batches):
        places, raw, starts, ends = word_places(batch)
        held.append((places.ids, np.array(batch.column("lang").to_pylist(), object), np.diff(places.first), raw.tobytes(), starts, ends))
        size += len(starts)
        if size > HELD:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def listed(places: Places, kept: np.ndarray) -> pa.RecordBatch:
    """The ``kept`` places as a relation: one row for every text that has any."""
    follows = places.follows.copy()
    follows[1:] &= kept[:-1]
    ends = np.append(0, np.cumsum(kept))[places.first]
    some = np.append(True, ends[1:] > ends[:-1])
    ends = pa.array(ends[some], pa.int32())
    return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, pa.array(places.ids[kept].view(np.int64))),
                                       pa.ListArray.from_arrays(ends, pa.array(follows[kept]))], ["ids", "follows"])


def read_places(batch: pa.RecordBatch) -> Places:
    ids, follows = batch.column("ids"), batch.column("follows")
    return Places(ids.flatten().to_numpy(zero_copy_only=False).view(np.uint64), follows.flatten().to_numpy(zero_copy_only=False),
                  np.append(0, np.cumsum(ids.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64))


def count_joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(first, last, n): how often two phrases of a relation begin at adjacent places of a piece."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        first, last = (np.concatenate(x) for x in zip(*held))
        _, at, n = np.unique(joined(first, last), return_index=True, return_counts=True)
        return pa.RecordBatch.from_pydict({"first": first[at].view(np.int64), "last": last[at].view(np.int64), "n": n})

    for batch in batches:
        places = read_places(batch)
        at = np.flatnonzero(places.follows)
        held.append((places.ids[at - 1], places.ids[at]))
        size += len(at)
        if size > HELD:
            yield counted()
            held, size = [], 0
    if size:
        yield counted()


def bit_map(frequent: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """A test whether hashes may be among the ids of ``frequent``; it never denies one that is."""
    slot = F.col("id").bitwiseAND(FILTER_BITS - 1)
    bands = frequent.groupBy(F.floor(slot / BAND_BITS).alias("band")).agg(F.bitmap_construct_agg(slot % BAND_BITS).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for r in bands.collect():
        bits[r.band * BAND_BITS // 8:(r.band + 1) * BAND_BITS // 8] = np.frombuffer(r.bits, np.uint8)

    def frequent_ids(ids: np.ndarray) -> np.ndarray:
        slots = ids & np.uint64(FILTER_BITS - 1)
        return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    return frequent_ids


def frequent_phrases(docs: DataFrame, least: int, longest: int) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with ``least`` occurrences or more, and each language's words.

    The first has lang, phrase, words and n; the second lang and n.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = map_texts(texts, count_words, "lang string, phrase string, id long, n long").groupBy("lang", "phrase").agg(
        F.min("id").alias("id"), F.sum("n").alias("n"))
    counts = saved(counts.filter((F.col("n") >= least) | F.col("phrase").isNull()), "phrases")
    level = counts.filter("phrase is not null")
    found, places = level.withColumn("words", F.lit(1)), None
    for words in range(2, longest + 1):
        keep = bit_map(level)

        def thin(batches: Iterator[pa.RecordBatch], keep=keep) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches):
                at = word_places(batch)[0]
                yield listed(at, keep(at.ids))

        def extend(batches: Iterator[pa.RecordBatch], keep=keep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = read_places(batch)
                if len(at.ids):
                    ids = np.append(joined(at.ids[:-1], at.ids[1:]), np.uint64(0))
                    yield listed(at._replace(ids=ids), np.append(at.follows[1:], False) & keep(ids))

        places = saved(map_texts(texts, thin, PLACES) if places is None else map_texts(places, extend, PLACES), "phrase-places")
        grown = map_texts(places, count_joined, "first long, last long, n long").groupBy("first", "last").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
        head = level.select(F.col("id").alias("first"), "lang", F.col("phrase").alias("_head"))
        tail = level.select(F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("_tail"))
        named = grown.join(head, "first").join(tail, "last").select("lang", F.concat_ws(" ", "_head", "_tail").alias("phrase"), "first", "last", "n")
        level = saved(map_texts(named, with_ids, "lang string, phrase string, id long, n long"), "phrases")
        found = found.unionByName(level.withColumn("words", F.lit(words)))
    return found.drop("id"), counts.filter("phrase is null").select("lang", "n")


def with_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the hashes of a phrase's two parts by its own."""
    for batch in batches:
        first, last = (batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("first", "last"))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), pa.array(joined(first, last).view(np.int64)), batch.column("n")],
                                         ["lang", "phrase", "id", "n"])


def mine_collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language whose words occur together more than apart.

    ``docs`` has text and lang (NULL is the language ``und``). A phrase has 2 to ``longest`` words of
    one piece of text, lower-cased, and at least ``least`` occurrences ``a``. Cut in two, with ``l``
    and ``r`` occurrences of the parts, it scores 2,000,000 * a / (l + r), rounded down; the cut that
    scores lowest counts, the first of equals. Phrases of which a longer one covers ``covered`` percent
    are left out. Returns lang, rank, phrase, a, l, r, n (the language's words) and score. Repeated rows
    count each; texts without words add nothing; an empty table gives an empty one.
    """
    phrases, totals = frequent_phrases(docs, least, longest)
    whole = phrases.filter("words > 1").withColumnRenamed("n", "a")
    wide = lambda c: F.col(c).cast("decimal(19,0)")

    # Each phrase with the parts that it can be cut into.
    cuts = whole.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumns({"_left": F.expr("substring_index(phrase, ' ', cut)"), "_right": F.expr("substring_index(phrase, ' ', cut - words)")})
    left = phrases.select("lang", F.col("phrase").alias("_left"), F.col("n").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("_right"), F.col("n").alias("r"))
    cuts = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"]).withColumns({"_a": 2_000_000 * wide("a"), "_parts": wide("l") + wide("r")})
    scored = cuts.withColumn("score", F.expr("_a div _parts")).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "cut", "l", "r", "a")).alias("_best"))

    # The phrases inside longer ones, with the most occurrences that any of these has.
    inside = F.expr("""explode(flatten(transform(sequence(2, words - 1), size ->
        transform(sequence(1, words - size + 1), at -> array_join(slice(split(phrase, ' '), at, size), ' ')))))""")
    longer = whole.filter("words > 2").select("lang", inside.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("_longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").select("lang", "phrase", "_best.*", "_longer").filter(
        F.col("_longer").isNull() | (100 * wide("_longer") < covered * wide("a")))

    order = W.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of all documents whose words keep company most, by language."""
    return mine_collocations(table(spark, root, "documents"))
