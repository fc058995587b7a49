"""Secret scans over a trigram index.

Each rule's regular expression is turned into a Boolean query: the letter triples that any match
must hold. The index keeps, for every triple that some rule asks for, the documents that hold it.
Intersecting these postings leaves a few candidates, which the expression itself then verifies.
A rule without a mandatory triple scans every document.
"""

from __future__ import annotations

import re
from re import _constants as op
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import saved, small, table

BREAK = "\0"
#: Rules whose expression has more literal readings than this scan every document.
MAX_READINGS = 64
#: Matches of one text whose places are listed together.
RUN = 256


class Rule(NamedTuple):
    """A kind of secret: its expression, and the least length that ``group`` of a match must have."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
]


def readings(parsed) -> set[str]:
    """Every way to read the literal parts of a parsed expression; BREAK stands for anything else."""
    found = {""}
    for kind, value in parsed:
        if kind is op.LITERAL:
            more = {chr(value).lower() if value < 128 else BREAK}
        elif kind is op.SUBPATTERN:
            more = readings(value[-1])
        elif kind is op.BRANCH:
            more = set().union(*(readings(x) for x in value[1]))
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0] == 0:
            more = {"", *readings(value[2])} if value[1] == 1 else {BREAK}
        elif kind in (op.MAX_REPEAT, op.MIN_REPEAT):
            more = {BREAK + x + BREAK for x in readings(value[2])}
        else:
            more = {BREAK}
        found = {a + b for a in found for b in more}
        if len(found) > MAX_READINGS:
            return {BREAK}
    return found


def trigram_query(pattern: str) -> list[set[str]] | None:
    """Sets of lower-case triples of which a match holds at least one set whole; None: no such query."""
    sets = [{run[i:i + 3] for run in r.split(BREAK) for i in range(len(run) - 2)} for r in readings(_parser.parse(pattern))]
    return None if not all(sets) else [s for s in sets if not any(t < s for t in sets)]


def build_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given triples, sorted by triple within each file."""
    low = docs.select("doc_id", F.lower("text").alias("low"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("low"), t))
    return saved(low.select(F.explode(held).alias("trigram"), "doc_id").sortWithinPartitions("trigram"), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """(doc_id, kinds): the kinds of secret whose Boolean query a document's postings meet."""
    held = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    def meets(query: list[set[str]]) -> Column:
        found = F.lit(False)
        for s in query:
            found |= F.size(F.array_except(F.array(*map(F.lit, sorted(s))), "held")) == 0
        return found
    kinds = F.array_compact(F.array(*[F.when(meets(q), F.lit(k)) for k, q in queries.items()]))
    return held.select("doc_id", kinds.alias("kinds")).filter(F.size("kinds") > 0)


def spans(text: Column, rule: Rule, rank: int) -> Column:
    """All non-overlapping matches from the left as (start, rank, end), counted in code points.

    A match whose group is too short is dropped; the search goes on after it.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    state = lambda at, found: F.struct(at.alias("at"), found.alias("spans"))
    def step(held: Column, x: Column) -> Column:
        start = held["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"))
        return F.when(x["match"].isNull(), held).otherwise(state(end, F.when(
            F.length(x["part"]) >= rule.least, F.array_append(held["spans"], span)).otherwise(held["spans"])))
    # Appending copies the list, so spans are gathered in runs of RUN matches, and then the runs.
    runs = F.array().cast("array<array<struct<start:int,rank:int,end:int>>>")
    def gathered(steps: Column) -> Column:
        def run(held: Column, first: Column) -> Column:
            more = F.aggregate(F.slice(steps, first, RUN), state(held["at"], none), step)
            return F.aggregate(F.array(more), held, lambda h, m: state(m["at"], F.array_append(h["spans"], m["spans"])))
        return F.flatten(F.aggregate(F.sequence(F.lit(1), F.size(steps), F.lit(RUN)), state(F.lit(0), runs), run)["spans"])
    found = F.transform(F.array(steps), gathered)[0]  # the text is searched once, not for every run
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` with secrets: an array of (kind, start, end) by start, then rule order.

    Positions count code points and the end is exclusive. Every rule covers the whole text; NULL
    text counts as empty and holds nothing. Rows that share an id, or have none, share their
    candidates and are verified one by one. An empty table gives an empty one. A column ``secrets`` is
    replaced.
    """
    docs = docs.drop("secrets")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    text = F.coalesce("text", F.lit(""))
    found = docs
    if queries:
        index = build_index(docs, sorted({t for q in queries.values() for s in q for t in s}))
        asked = candidates(index, queries).withColumnRenamed("doc_id", "_id").withColumnRenamed("kinds", "_kinds")
        found = docs.join(small(saved(asked, "secret-candidates")), F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    per_rule = [F.when(F.array_contains("_kinds", r.kind), spans(text, r, i)).otherwise(none) if r.kind in queries else spans(text, r, i)
                for i, r in enumerate(rules)]
    names = F.array(*[F.lit(r.kind) for r in rules])
    ordered = F.transform(F.array_sort(F.concat(*per_rule)), lambda s: F.struct(F.get(names, s["rank"]).alias("kind"), s["start"], s["end"]))
    return found.select(*docs.columns, ordered.alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, access keys and long hex strings in all documents, by place."""
    found = find_secrets(table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_compact(F.transform(kinds, lambda x: F.when(x == F.lit(r.kind), x)))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
