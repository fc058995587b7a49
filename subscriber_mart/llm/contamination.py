"""Benchmark decontamination: finds benchmark items that documents quote, a few words changed.

The CGK random walk turns a word sequence into a longer one, such that few edits between two
sequences become few differing places. Sampling places at random then is a locality-sensitive
hash: windows of an item's size that agree with it in one sample become candidates, and enough
repeated walks reach the target recall. Candidates are verified by their exact edit distance.

Only windows that share a run of words with an item are embedded. That loses nothing: an item
with so few edits keeps at least one such run whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, table
from subscriber_mart.llm.words import blocks, hash_words, mix, runs, text_of

#: Share of an item's words that may be changed, left out or added.
EDITS = 0.2
#: Words in a row that a quoted item keeps.
RUN = 3
#: Random walks, and places sampled from each over REACH times an item's length. At EDITS some sample agrees
#: in 95 of 100 windows or more, in unrelated windows hardly ever.
WALKS, PLACES, REACH = 32, 3, 1.6
#: Characters of benchmark items that tasks hold at a time; more items take further passes.
ITEM_CHARS = 50_000_000


def allowed_edits(words: int) -> int:
    """Edits at which ``words`` words still keep RUN of them in a row."""
    return max(0, min(int(EDITS * words), words // RUN - 1))


def embed(windows: np.ndarray, sizes: np.ndarray, ended: int) -> np.ndarray:
    """Hashes of the places sampled from each window's random walks (windows x WALKS).

    A walk writes the word it stands on and then steps ahead or stays, as the word and the step's
    number decide; rows of ``windows`` are padded with 0. A sample with a place behind a walk's end says
    nothing and is ``ended``; give items and windows different marks, so that they never agree there.
    """
    rows, seeds = np.arange(len(windows))[:, None], mix(np.arange(1, WALKS + 1).astype(np.uint64))
    at, out = np.zeros((len(windows), WALKS), np.int64), np.zeros((len(windows), WALKS), np.uint64)
    chance = np.random.default_rng(5).random((PLACES, WALKS))
    sampled = (chance[None] * REACH * sizes[:, None, None]).astype(np.int64)
    past = np.zeros(out.shape, bool)
    for step in range(int(REACH * sizes.max(initial=0)) + 1):
        inside = at < sizes[:, None]
        word = np.where(inside, windows[rows, np.minimum(at, windows.shape[1] - 1)], np.uint64(0))
        for place in range(PLACES):
            here = sampled[:, place] == step
            out = np.where(here, mix(out + word + np.uint64(place + 1)), out)
            past |= here & ~inside
        at += (mix(word ^ (seeds + np.uint64(step))) & np.uint64(1)).astype(np.int64)
    return np.where(past, np.uint64(ended), out)


def windows_at(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The words from each start, before its end, as rows of ``size`` padded with 0."""
    place = starts[:, None] + np.arange(size)
    return np.where(place < ends[:, None], words[np.minimum(place, len(words) - 1)], np.uint64(0))


def best_quote(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Fewest word edits between ``item`` and any part of ``text``, and where that part ends."""
    cost, along = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    for i, word in enumerate(item.tolist(), 1):
        step = np.minimum(cost + 1, np.concatenate(([i], cost[:-1] + (text != np.uint64(word)))))
        cost = np.minimum.accumulate(step - along) + along
    end = int(cost.argmin())
    return int(cost[end]), end


def mark_quotes(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Adds ``quotes`` to every row of ``docs``: the items (item_id, edits, first_word) that it quotes.

    Words are compared in lower case, over the whole text. A document without quotes has an
    empty array; NULL texts and items count as empty; items under RUN words are left out. Rows that
    repeat are searched one by one, an empty table gives an empty one, a column ``quotes`` is replaced.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = max(1, -(-size // ITEM_CHARS))
    marked = docs.drop("quotes").withColumn("quotes", F.array().cast("array<struct<item_id:long,edits:long,first_word:long>>"))
    for i in range(portions):
        part = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == i).select(F.col("item_id").cast("long"), "text").toArrow()
        marked = map_texts(marked, finder(part), marked.schema)
    return marked


def finder(items: pa.Table):
    """A function over Arrow batches that appends the quotes of ``items`` to the column quotes."""
    words = hash_words(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string()))
    sizes = np.diff(words.first)
    ids = items.column("item_id").to_pylist()
    grams, owner = runs(words.hashes, RUN), text_of(words.first)
    inside = np.flatnonzero(owner[:len(grams)] == owner[RUN - 1:]) if len(grams) else np.empty(0, np.int64)
    order = inside[np.argsort(grams[inside], kind="stable")]
    grams = grams[order]
    hint = np.zeros(1 << 16, bool)
    hint[grams >> np.uint64(48)] = True
    signed = np.zeros((len(sizes), WALKS), np.uint64)
    by_size = np.argsort(sizes, kind="stable")
    for part in np.split(by_size, np.searchsorted(sizes[by_size], 1 << np.arange(1, 31))):  # items of one part have similar lengths
        if len(part) and sizes[part].max():
            signed[part] = embed(windows_at(words.hashes, words.first[part], words.first[part + 1], int(sizes[part].max())), sizes[part], 0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            text = hash_words(batch.column("text"))
            own = runs(text.hashes, RUN)
            at = np.flatnonzero(hint[own >> np.uint64(48)])
            lo, hi = np.searchsorted(grams, own[at], "left"), np.searchsorted(grams, own[at], "right")
            at, lo, n = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
            seed = order[np.repeat(lo, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
            at, item = np.repeat(at, n), owner[seed]
            doc = np.searchsorted(text.first, at, "right") - 1
            start = np.maximum(text.first[doc], at - (seed - words.first[item]))
            _, one = np.unique(np.stack([item, start, doc]), axis=1, return_index=True)
            one = one[np.argsort(sizes[item[one]], kind="stable")]
            item, start, doc = item[one], start[one], doc[one]
            quotes = {}
            for k in range(0, len(item), 2000):
                i, s, d = item[k:k + 2000], start[k:k + 2000], doc[k:k + 2000]
                windows = windows_at(text.hashes, s, np.minimum(s + sizes[i], text.first[d + 1]), int(sizes[i].max()))
                near = (embed(windows, sizes[i], 1) == signed[i]).any(axis=1)
                for x, a, b in zip(i[near].tolist(), s[near].tolist(), d[near].tolist()):
                    most = allowed_edits(int(sizes[x]))
                    if quotes.get((b, x), (1,))[0] == 0:
                        continue
                    first = max(int(text.first[b]), a - most)
                    edits, end = best_quote(words.hashes[words.first[x]:words.first[x + 1]], text.hashes[first:min(int(text.first[b + 1]), a + int(sizes[x]) + most)])
                    if edits <= most and edits < quotes.get((b, x), (most + 1,))[0]:
                        quotes[b, x] = edits, max(0, first + end - int(sizes[x]) - int(text.first[b]))
            column = batch.column("quotes")
            if quotes:
                rows = column.to_pylist()
                for (b, x), (edits, first) in sorted(quotes.items()):
                    rows[b] = [*rows[b], {"item_id": ids[x], "edits": edits, "first_word": first}]
                column = pa.array(rows, column.type)
            yield batch.set_column(batch.schema.get_field_index("quotes"), batch.schema.field("quotes"), column)

    return find


def benchmark_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document quotes: (doc_id, item_id, edits, first_word)."""
    marked = mark_quotes(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return marked.select("doc_id", F.explode("quotes").alias("quote")).select("doc_id", "quote.*")
