"""Mined phrases against counting every phrase of every text; all texts are made up for the test."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from subscriber_mart.llm import collocations


def counted_phrases(rows, least, covered, top):
    """The same result from a plain count of all phrases."""
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", folded):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, 5):
                for i in range(len(words) - k + 1):
                    f[lang, tuple(words[i:i + k])] += 1
    frequent = {p: a for p, a in f.items() if len(p[1]) > 1 and a >= least}
    inside = {(lang, w[i:i + k]) for (lang, w), a in frequent.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
              if 100 * a >= covered * f[lang, w[i:i + k]]}
    ranked = {}
    for (lang, w), a in frequent.items():
        if (lang, w) not in inside:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            ranked.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, l, r, n[lang], -score) for lang, found in ranked.items()
                  for i, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    odd = ["one Two three four", "one two three. four", "a  b\ta b", "aa aa aa aa aa", "É é ü", "two\x0bthree, two three", None, "", " . ", "漢字 漢字 😀"]
    return [(("en", "de", None, "und")[i % 4 if i % 5 else 0], odd[i * i % len(odd)]) for i in range(200)] + [("en", "x y z " * 5000)]


@pytest.mark.parametrize("least, covered, top", [(30, 80, 2000), (2, 80, 2000), (2, 100, 3)])
def test_phrases_equal_a_plain_count(spark, rows, least, covered, top, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 50)
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.mine_collocations(docs, least, covered=covered, top=top)
    assert sorted(map(tuple, got.collect())) == counted_phrases(rows, least, covered, top)


def test_rare_phrases_that_slip_through_do_not_count(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "FILTER_BITS", 1 << 15)
    monkeypatch.setattr(collocations, "bit_map", lambda frequent: lambda ids: ids != 0)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.mine_collocations(docs).collect())) == counted_phrases(rows, 30, 80, 2000)


def test_empty_tables_have_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_the_tables_phrases_equal_a_plain_count(spark, odd):
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("lang", "text").collect()
    assert sorted(map(tuple, collocations.document_collocations(spark, odd).collect())) == counted_phrases(rows, 30, 80, 2000)
