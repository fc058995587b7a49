"""Formatted turns read back as they were; all chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

from subscriber_mart.llm import chat

TURN = f"conv_id long, turn long, role string, parts array<{chat.PART}>"


def part(kind, text=None, uri=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, uri, width, height, seconds, pages)


def test_escapes_read_back():
    pick = random.Random(4)
    bits = ["\\", "<turn ", "</turn>", "\n", "<image 1>", "<document", "user>", "<", "é", "### Assistant:", " "]
    for _ in range(3000):
        text = "".join(pick.choice(bits) for _ in range(pick.randrange(8)))
        assert chat.unescape(chat.escape(text)) == text
        turn = chat.Flattener("user")
        for piece in (text[:3], text[3:]):
            turn.visit(dict.fromkeys(("uri", "width", "height"), None) | {"kind": "text", "text": piece})
        turn.visit({"kind": "image", "uri": "a", "width": 10, "height": 10})
        turn.visit({"kind": "text", "text": text})
        written = turn.close()
        whole = [p for p in (text, 1, text) if p != ""]
        assert list(chat.read_turns(written * 2)) == [("user", whole)] * 2


def test_long_runs_of_backslashes_take_linear_time():
    text = "\\" * 1_000_000 + " " + "<" * 100_000
    assert chat.unescape(chat.escape(text)) == text


def test_parts_become_placeholders_with_their_tokens(spark):
    parts = [part("text", "Look: "), part("image", uri="a.png", width=57, height=28), part("audio", uri="b.wav", seconds=1.5),
             part("document", uri="c.pdf", pages=2), part("text", "done"), None]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", [part("text", "ok"), part("image"), part("text", "bye")]), (2, None, None, None), (2, 0, "a\nb\\n>", [])]
    got = chat.format_turns(spark.createDataFrame(rows, TURN)).orderBy("conv_id", "turn").collect()
    assert got[0].formatted == "<turn user>\nLook: \n<image 1>\n\n<audio 2>\n\n<document 3>\ndone\n</turn>\n"
    assert [(a.number, a.kind, a.uri, a.tokens, got[0].formatted[a.start:a.start + len(a.kind) + 1]) for a in got[0].attachments] == [
        (1, "image", "a.png", 3, "<image"), (2, "audio", "b.wav", 38, "<audio"), (3, "document", "c.pdf", 1200, "<document")]
    assert got[0].attachment_tokens == 1241 and got[0].loss == []
    assert [got[1].formatted[s.start:s.start + s.length] for s in got[1].loss] == ["ok", "bye"]
    assert [list(chat.read_turns(r.formatted)) for r in got[2:]] == [[("", [])], [("a\nb\\n>", [])]]


def test_digests_of_odd_conversations(spark):
    rows = [(1, 1, "assistant", "</turn> é😀"), (1, 0, "user", "hi"), (1, 1, "assistant", "again"), (1, None, None, None), (None, 0, "assistant", ""),
            (2, 0, "assistant", "x" * 200_000)]
    turns = chat.text_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_turns(turns)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    # Of rows that share a turn the order is that of the formatted text, where an escape comes first.
    first, second = sorted(["</turn> é😀", "again"], key=chat.escape)
    assert got[1].n_turns == 4 and got[1].turns_sha256 == sha(f"user\nhi\nassistant\n{first}\nassistant\n{second}\n\n\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(first + second), sha(first + second))
    assert (got[None].n_turns, got[None].loss_chars, got[2].loss_chars) == (1, 0, 200_000)
    assert chat.digest_conversations(chat.format_turns(turns.limit(0))).count() == 0
