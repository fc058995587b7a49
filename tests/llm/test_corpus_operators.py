"""Corpus operators on small built rows against brute force; every text is made up for the test."""

from __future__ import annotations

import re
import hashlib
import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from subscriber_mart.llm import archives, contamination, exact, language, mixing, near, personal, quality, secrets, token_counts
from subscriber_mart.session import run_folder

WORDS = [f"w{i}" for i in range(400)]
LONG = " ".join(WORDS[i % 400] + str(i) for i in range(5000))


def docs_of(spark, texts, first=1):
    rows = [(i, t, f"s{i % 3}" if i % 4 else None) for i, t in enumerate(texts, first)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


@pytest.fixture(scope="module")
def odd_texts():
    return ["a b c", None, "", "  ", "a b c", LONG, "é ü 漢字 😀", None, "a b c"]


def test_share_out_caps_sources_and_reshares():
    got = mixing.share_out({"a": 100, "b": 10, "c": 90, "d": 0}, {"a": 1, "b": 3, "c": 1, "d": 2}, 300)
    assert got == {"a": 140.0, "b": 20.0, "c": 140.0, "d": 0.0}


def test_mix_comes_near_its_targets_and_repeats(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}" if i % 7 else None, i % 40) for i in range(3000)], "doc_id long, source string, size long")
    first, again = (sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) for _ in range(2))
    assert first == again and len(first) == 3000
    taken, target = {}, {}
    for _, source, size, _, goal, took in first:
        assert took in (0, size, 2 * size)
        taken[source], target[source] = taken.get(source, 0) + took, goal
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


@pytest.mark.parametrize("keep, slice_rows", [("smallest", 1000), ("largest", 1000), ("largest", 2)])
def test_exact_duplicates(spark, odd_texts, keep, slice_rows):
    docs = docs_of(spark, odd_texts + ["a b c"] * 9)
    groups = {}
    for r in docs.collect():
        groups.setdefault(r.text or "", []).append(r.doc_id)
    rows = exact.mark_duplicates(docs, keep=keep, slice_rows=slice_rows).collect()
    assert len(rows) == docs.count()
    for r in rows:
        ids = groups[r.text or ""]
        best = min(ids) if keep == "smallest" else max(ids)
        assert (r.keep_id, r.group_size, r.kept) == (best, len(ids), r.doc_id == best)
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()
    assert exact.mark_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_link_at_exactly_four_fifths(spark, odd_texts):
    base = WORDS[:94]  # 90 shingles
    changed = base[:-10] + [f"x{i}" for i in range(10)]  # 80 shared of 100
    apart = base[:-11] + [f"y{i}" for i in range(11)]  # 79 shared of 101
    texts = odd_texts + [" ".join(base), " ".join(changed).upper(), " ".join(apart), "one two", "ONE  two"]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near.near_duplicates(docs_of(spark, texts)).collect()}
    assert got[10] == (90, 10) and got[11] == (90, 10) and got[12] == (90, 12)
    assert got[13] == got[14] == (1, 13) and got[1] == got[5] == got[9] == (1, 1)
    assert got[2] == (0, 2) and got[4] == (0, 4) and got[6][1] == 6


def test_near_duplicates_of_a_large_group(spark):
    texts = [" ".join(WORDS[:k] + [f"n{k}"] + WORDS[k + 1:200]) for k in range(60)]
    assert {r.component_id for r in near.near_duplicates(docs_of(spark, texts)).collect()} == {1}


def test_near_copies_go_by_row(spark):
    texts = [" ".join(WORDS[i:i + 100]) for i in (0, 150, 290)]
    near_by = [t + " end" for t in texts]
    rows = [(1, texts[0]), (2, near_by[0]), (2, texts[1]), (None, texts[2]), (None, near_by[2])]
    kept = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text in texts[:2]) for r in kept) == [(0, False), (1, True), (2, True)]


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [{"aki", "kia"}]
    assert secrets.trigram_query("[0-9a-f]{24,}") is None
    assert {"tok", "oke", "ken"} in secrets.trigram_query("(token|se?cret)[=:]")


def test_the_language_model_grows_with_the_distinct_words():
    small = language.SMALL_VOCABULARY
    assert [language.feature_rows(n) // language.FEATURES for n in (0, 1, small, small + 1, 16 * small, 16 * small + 1, 256 * small)] == [1, 1, 1, 2, 2, 4, 4]


def test_many_secrets_in_one_text_keep_their_places(spark):
    # Keys made up for the test, some of them too short to count.
    made_up = "é" + "".join(f" token={'k' * (i % 9)}{i} {'0f' * (8 + i % 7)}," for i in range(1100))
    want = [("assign", *m.span()) for m in re.finditer(r"token=([A-Za-z0-9+/_.=-]+)", made_up) if len(m[1]) >= 6]
    want += [("hex", *m.span()) for m in re.finditer("[0-9a-f]{24,}", made_up)]
    got = secrets.find_secrets(docs_of(spark, [made_up, "plain"])).orderBy("doc_id").first().secrets
    assert len(want) > 1000 and [tuple(s) for s in got] == sorted(want, key=lambda s: s[1])


def test_secrets_have_exact_places(spark):
    made_up = "é token=abc password: 'hunter2hunter2' AKIA" + "Z" * 16 + " secret=token: abcdefgh " + "0f" * 13
    got = secrets.find_secrets(docs_of(spark, [made_up, None, ""])).orderBy("doc_id").collect()
    assert [(s.kind, made_up[s.start:s.end]) for s in got[0].secrets] == [
        ("assign", "password: 'hunter2hunter2"), ("access", "AKIA" + "Z" * 16), ("hex", "0f" * 13)]
    assert got[1].secrets == got[2].secrets == []


def test_personal_data_plain_and_disguised(spark):
    made_up = "😀 a.b@example.com 10.0.0.256 10.0.0.25, 4111 1111 1111 1111 +1 (555) 010-9999 jo (at) example [dot] org, plus one five five five zero one zero nine nine"
    row = personal.find_personal(docs_of(spark, [made_up])).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 1, 1)
    found = [made_up[int(a):int(b)] for _, a, b in (x.split(":") for x in row.spans.split(","))]
    assert found == ["a.b@example.com", "jo (at) example [dot] org", "10.0.0.25", "4111 1111 1111 1111", "+1 (555) 010-9999",
                     "plus one five five five zero one zero nine nine"]


def personal_finds(spark, texts):
    rows = personal.find_personal(docs_of(spark, texts)).orderBy("doc_id").collect()
    return [[t[int(a):int(b)] for _, a, b in (x.split(":") for x in r.spans.split(",") if x)] for t, r in zip(texts, rows)]


def test_short_groups_of_spelled_digits(spark):
    made_up = ["one two seven dot zero dot zero dot one", "+1 202 five five five 0199", "plus 1 202 555 019 nine", "4111 1111 one one one one 1111", "10.0.0.one"]
    prose = ["one of two dogs", "for one two.smith@example.com", "see jo@example.one two times"]
    assert personal_finds(spark, made_up + prose) == [[t] for t in made_up] + [[], ["two.smith@example.com"], ["jo@example.one"]]


def test_disguised_finds_longer_than_plain_ones(spark):
    made_up = ["john (dot) smith@example.com", "+44 20 7946 zero nine five eight"]
    assert personal_finds(spark, made_up) == [[made_up[0], "smith@example.com"], ["+44 20 7946", made_up[1]]]


def test_digits_and_format_characters_of_all_scripts(spark):
    made_up = ["".join(chr(zero + int(c)) if c.isdigit() else c for c in "10.0.0.25") for zero in (0x9E6, 0xE50, 0x1D7CE)]
    made_up += [f"jo@exam{c}ple.com" for c in "\u200e\u200f\ufeff"] + ["+1 202\u200e 555 0199"]
    assert [x[0] for x in personal_finds(spark, made_up)] == made_up


def test_quality_separates_held_out_texts(spark):
    good = [(i, " ".join(WORDS[(i * 7 + k * k) % 400] for k in range(30)), 1) for i in range(300)]
    bad = [(i + 300, " ".join([WORDS[i]] * 30), 0) for i in range(100)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    weights = quality.train(docs.filter("doc_id % 5 != 0"))
    wrong = quality.score(docs.filter("doc_id % 5 = 0"), weights).filter("(score >= 0.3) != (label = 1)").count()
    assert wrong <= 2
    assert quality.score(docs_of(spark, [None, ""]), weights).filter("score between 0 and 1").count() == 2


def test_language_base_score_is_exact(spark, odd_texts, monkeypatch):
    monkeypatch.setattr(language, "FREQUENT", 100)
    docs = docs_of(spark, odd_texts)
    rows = {r.doc_id: r for r in language.score_texts(docs, docs.doc_id == 9).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in enumerate(odd_texts, 1)}
    train = [w for i, ws in tokens.items() if i != 9 for w in ws]
    total, distinct = len(train), len(set(train))
    for i, ws in tokens.items():
        want = sum(math.log10((train.count(w) + 1) / (total + distinct + 1)) for w in ws)
        assert rows[i].n_tokens == len(ws) and rows[i].train_tokens == total and rows[i].held_out == (i == 9)
        assert rows[i].base_score == pytest.approx(want) and rows[i].score < 0


def test_quotes_with_few_edits_are_found(spark):
    item = WORDS[:30]
    edited = item[:12] + ["changed"] + item[13:20] + item[21:]
    docs = docs_of(spark, [f"x y {' '.join(item)} z", f"{LONG} {' '.join(edited)}", " ".join(item[:10]), None, ""])
    items = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    got = {r.doc_id: [(q.item_id, q.edits) for q in r.quotes] for r in contamination.mark_quotes(docs, items).collect()}
    assert got == {1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: []}


def test_archives_round_trip(spark):
    page = "<p>ü" * 40
    pages = spark.createDataFrame([(3, "http://a/ b", page), (1, None, page), (2, "u", "short"), (4, "u", "short"), (5, "u", None)],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "archives")
    got = {r.page_id: r for r in archives.read_archives(archives.write_archives(pages, folder), folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("response", None)}
    assert got[3].payload_bytes == got[1].payload_bytes == len(page.encode()) and got[5].payload_bytes == 0
    assert got[3].payload_digest == hashlib.sha256(page.encode()).hexdigest()


def test_token_counts_match_the_library(spark, odd_texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as f:
        proto.ParseFromString(f.read())
    proto.trainer_spec.model_type = 1  # the same pieces as a unigram model
    for p in proto.pieces:
        p.score = max(p.score, -1e6)  # the library adds in single precision, which keeps no ranks next to -1e9
    model = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    spaced = ["in 2024 we sold 15 of 300", "def f():\n    return 1", "  a   b  ", " ", "x" + " " * 40 + "y 5", "▁ ▁a", "漢字 漢字 123 한국어"]
    texts = [*[t for t in odd_texts if t != LONG], "Hello  world\tagain\n", *spaced]
    got = token_counts.count_tokens(docs_of(spark, texts), token_counts.load_pieces(path)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in got] == [len(model.encode(t or "")) for t in texts]


def test_long_runs_take_linear_time():
    assert list(personal.emails("a" * 300_000 + "@")) == []
    assert personal.identifiers("1" * 300_000) == []
    assert len(contamination.hash_words(pa.array(["x" * 400_000 + " y"])).hashes) == 2


def test_more_disguises(spark):
    made_up = ["jo@exam­ple.com", "4111 1111 1111 1111", "4111‑1111–1111‑1111", "+1 202‑555‑0199", "10[.]0[.]0[.]1"]
    assert [x[-1:] for x in personal_finds(spark, made_up)] == [[t] for t in made_up]


def test_walks_find_edited_windows_and_tell_others_apart():
    pick = np.random.default_rng(1)
    for size in (10, 20, 40, 80):
        items = pick.integers(1, 1 << 62, size=(300, size)).astype(np.uint64)
        edited = np.zeros_like(items)
        for i, row in enumerate(items.tolist()):
            for _ in range(contamination.allowed_edits(size)):
                at, kind = pick.integers(len(row)), pick.integers(3)
                row[at:at + (kind != 1)] = [int(pick.integers(1 << 62))][:int(kind > 0)]
            edited[i, :len(row[:size])] = row[:size]
        sizes = np.full(300, size)
        signed = contamination.embed(items, sizes, 0)
        found = [(contamination.embed(x, sizes, 1) == signed).any(axis=1).mean() for x in (edited, np.roll(items, 1, axis=0))]
        assert found[0] >= 0.9 and found[1] <= 0.1


def test_exact_near_duplicates_sign_every_shingle(spark):
    base = WORDS[:300]
    texts = [" ".join(base), " ".join(base[:-20] + ["x"] * 20), " ".join(reversed(base))]
    assert [r.component_id for r in near.near_duplicates(docs_of(spark, texts), exact=True).orderBy("doc_id").collect()] == [1, 1, 3]


def test_columns_with_the_names_of_results_are_replaced(spark, odd_texts):
    names = ("keep_id", "group_size", "kept", "text_sha256", "secrets", "source_size", "target", "taken", "size", "score", "quotes", "copies")
    docs = docs_of(spark, odd_texts).withColumns({n: F.lit("mine") for n in names})
    assert {r.keep_id for r in exact.mark_duplicates(docs).collect()} == {1, 2, 4, 6, 7}
    assert all(r.secrets == [] for r in secrets.find_secrets(docs).collect())
    assert mixing.mix_sources(docs.withColumn("size", F.length("text"))).count() == len(odd_texts)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and {r.kept for r in kept.collect()} == {"mine"}


def test_mix_keeps_the_figures_of_rows_that_share_an_id(spark):
    docs = spark.createDataFrame([(1, "a " * 10, "s", "mine"), (1, "b " * 100, "s", "mine"), (2, None, "s", "mine")], "doc_id long, text string, source string, size string")
    mixed = {r.size: r.taken for r in corpus_pipeline.mix_sources(spark, docs, "").collect()}
    assert 100 in mixed and set(mixed) <= {10, 100} and all(taken in (size, 2 * size) for size, taken in mixed.items())
