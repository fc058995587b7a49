"""Chat turns of typed content parts as marked-up training text.

A visitor walks the parts of a turn in order. Texts are written out, each image, audio clip or
document leaves a numbered placeholder, an attachment record and the number of tokens that the
placeholder stands for. A turn looks like this::

    <turn user>
    What is this?
    <image 1>

    </turn>

Texts may hold anything, marks included: a backslash before a mark says that it is text. Reading
takes that backslash away again, so every turn comes back as it was.

Turns are formatted one by one, without a shuffle. A conversation is its turns' texts end to end.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, schema_with

#: A content part: its kind (text, image, audio or document) and what that kind needs of the rest.
PART = "struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"
#: Pixels along a side of the patch that one image token covers, and tokens of a second and of a page.
PATCH, SECOND_TOKENS, PAGE_TOKENS = 28, 25, 600

OPEN, CLOSE = "<turn ", "\n</turn>\n"
MARK = r"<(?:/?turn|image|audio|document)"
_mark = re.compile(rf"(?<!\\)(\\*+{MARK})")
_escaped = re.compile(rf"(?<!\\)\\(\\*+{MARK})")
_placeholder = re.compile(r"\n<(image|audio|document) (\d+)>\n")


def escape(text: str) -> str:
    """``text`` with one more backslash before everything that looks like a mark."""
    return _mark.sub(r"\\\1", text)


def unescape(text: str) -> str:
    return _escaped.sub(r"\1", text)


class Flattener:
    """Visits the parts of one turn and gathers its text, text spans, attachments and their tokens."""

    def __init__(self, role: str | None):
        header = (role or "").replace("\\", "\\\\").replace("\n", "\\n")
        self.written = [f"{OPEN}{header}>\n"]
        self.length = len(self.written[0])
        self.words: list[str] = []
        self.spans: list[dict] = []
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.written.append(text)
        self.length += len(text)

    def visit(self, part: dict) -> None:
        """Parts of an unknown kind count as documents without pages."""
        getattr(self, f"visit_{part['kind']}", self.visit_document)(part)

    def visit_text(self, part: dict) -> None:
        self.words.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        self.attach("image", part, math.ceil((part["width"] or 0) / PATCH) * math.ceil((part["height"] or 0) / PATCH))

    def visit_audio(self, part: dict) -> None:
        self.attach("audio", part, math.ceil((part["seconds"] or 0) * SECOND_TOKENS))

    def visit_document(self, part: dict) -> None:
        self.attach("document", part, (part["pages"] or 0) * PAGE_TOKENS)

    def end_text(self) -> None:
        """Texts in a row are escaped together, as a mark could begin in one and end in the next."""
        if text := escape("".join(self.words)):
            self.spans.append({"start": self.length, "length": len(text)})
            self.write(text)
        self.words = []

    def attach(self, kind: str, part: dict, tokens: int) -> None:
        self.end_text()
        number = len(self.attachments) + 1
        self.attachments.append({"number": number, "kind": kind, "uri": part["uri"], "start": self.length + 1, "tokens": tokens})
        self.write(f"\n<{kind} {number}>\n")

    def close(self) -> str:
        self.end_text()
        self.write(CLOSE)
        return "".join(self.written)


def format_turns(turns: DataFrame, trained_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """Adds to every row of ``turns`` (role and parts, an array of PART) its training text.

    New columns: ``formatted``; ``loss``, the spans (start, length in characters) of ``formatted``
    that a model learns from, which are the texts of ``trained_roles``; ``attachments`` in order
    (number, kind, uri, start and tokens) and ``attachment_tokens``, their sum. Columns of ``turns``
    with these names are replaced. NULL roles, parts and texts count as empty; repeated rows are
    formatted one by one; an empty table gives an empty one.
    """
    added = ("formatted", "loss", "attachments", "attachment_tokens")
    turns = turns.drop(*added)
    schema = schema_with(turns, "formatted string, loss array<struct<start:int,length:int>>, "
                                "attachments array<struct<number:int,kind:string,uri:string,start:int,tokens:long>>, attachment_tokens long")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for role, parts in zip(batch.column("role").to_pylist(), batch.column("parts").to_pylist()):
                turn = Flattener(role)
                for part in parts or []:
                    if part is not None:
                        turn.visit(part)
                rows.append((turn.close(), turn.spans if role in trained_roles else [], turn.attachments, sum(a["tokens"] for a in turn.attachments)))
            types = (pa.string(), pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])),
                     pa.list_(pa.struct([("number", pa.int32()), ("kind", pa.string()), ("uri", pa.string()), ("start", pa.int32()), ("tokens", pa.int64())])), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, *added])

    return map_texts(turns, formatted, schema)


def text_turns(rows: DataFrame) -> DataFrame:
    """Turns whose only part is the column ``text``."""
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return rows.withColumn("parts", F.array(F.struct(F.lit("text").alias("kind"), F.col("text").alias("text"), *rest))).drop("text")


def read_turns(formatted: str) -> Iterator[tuple[str, list[str | int]]]:
    """The role and parts of every turn in a formatted text: texts as they were, attachments by number."""
    at = 0
    while at < len(formatted):
        body = formatted.index("\n", at) + 1
        end = formatted.index(CLOSE, body)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(OPEN):body - 2])
        found = _placeholder.split(formatted[body:end])
        parts: list[str | int] = []
        for i in range(0, len(found), 3):
            if found[i]:
                parts.append(unescape(found[i]))
            if i + 2 < len(found):
                parts.append(int(found[i + 2]))
        yield role, parts
        at = end + len(CLOSE)


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Reads formatted turns back and sums up each conversation (conv_id), its rows by turn.

    Returns conv_id, n_turns, turns_sha256 (of each turn's role and text, a line end after either),
    loss_chars and loss_sha256 (of the texts under the loss, end to end) and formatted_chars. Rows
    that share a turn go by their text; those without a turn come last. A digest runs over a
    conversation in order, so one task reads all of it, but holds only a batch of turns at a time.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

        def done() -> tuple:
            return now[0], state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            finished = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss"))):
                if now != (conv,):
                    if now:
                        finished.append(done())
                    now, state = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, parts in read_turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{''.join(p for p in parts if isinstance(p, str))}\n".encode())
                for span in loss:
                    learned = unescape(text[span["start"]:span["start"] + span["length"]])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if finished:
                yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*finished)))), schema)
        if now:
            yield pa.RecordBatch.from_pydict({k: [v] for k, v in zip(names, done())}, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", "formatted", "loss").repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_last(), "formatted")
    return map_texts(ordered, digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
