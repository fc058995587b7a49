"""Personal data in texts, plain or disguised.

Identifiers are searched in the text as it is, and again in a normalised reading of it: look-alike
letters become Latin ones, spelled-out digits become digits, and "(at)" and "dot" become signs.
Every character of the reading remembers where it comes from, so each find is reported by its
place in the original text.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from subscriber_mart.llm.tables import map_texts, schema_with, table
from subscriber_mart.llm.words import blocks

KINDS = ("email", "ip", "card", "phone")
NAMES = [*[f"n_{k}" for k in KINDS], "base_sha256", "spans"]

#: Cyrillic and Greek letters that look like Latin ones, and the letters that they look like.
LOOKALIKES = dict(zip("аеорсухіјѕԁһАВЕКМНОРСТХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhABEKMHOPCTXIJSaopvikABEZHIKMNOPTYX"))
DIGITS = {w: str(i) for i, w in enumerate("zero one two three four five six seven eight nine".split())} | {"plus": "+"}

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")

SPELLED = "|".join(DIGITS)
AT = r"(?<!\s)\s*+[(\[{<]\s*+at\s*+[)\]}>]\s*+"
DOT = r"(?<!\s)\s*+[(\[{<]\s*+(?:dot|\.)\s*+[)\]}>]\s*+|(?<!\s)\s++dot\s++"
#: White space of any script, as the quick test has to name it.
GAP = r"[\s\x0B\x1C-\x1F\x{85}\pZ]"
#: Plain e-mail addresses stay as they are. Spelled digits count alone or in a row; "at" between words only where a "dot" follows.
DISGUISE = re.compile(rf"(?P<mail>(?<![\w.%+-])[\w.%+-]++@{DOMAIN.pattern})|(?P<at>{AT}|(?<!\s)\s++at\s++(?=[a-z0-9-]+(?:{DOT})))|(?P<dot>{DOT})|"
                      rf"(?P<digits>\b(?:{SPELLED})(?:[\s-]+(?:{SPELLED}))*\b(?:(?<=plus)\s+(?=[0-9]))?)(?![\w.%+-]{{0,64}}@)", re.I)
#: A quick test for texts that may hold a disguise: any character that may have a plain reading, or signs and
#: digits in words. Spelled digits count next to a figure or to each other.
HINT = (rf"\x{{AD}}|[0-9)][\x{{A0}}\x{{2010}}-\x{{2015}}][(0-9]|[^\x{{00}}-\x{{FF}}\x{{2010}}-\x{{2027}}]|(?i)[(\[{{<]{GAP}*(at|dot|\.){GAP}*[)\]}}>]|{GAP}dot{GAP}|"
        rf"\b({SPELLED})({GAP}|[().-])+({SPELLED}|[0-9])|[0-9+]({GAP}|[().-])*({SPELLED})\b")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    double = str.maketrans("0123456789", "0246813579")
    return sum(map(int, digits[::-2])) % 10 == -sum(map(int, digits[-2::-2].translate(double))) % 10


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from the left; each at sign is looked at once, so long runs take no longer."""
    after, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        after = domain.end() if domain else at + 1
        at = text.find("@", after)


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers that are written plainly, by kind and start."""
    found = [(0, *x) for x in emails(text)] if "@" in text else []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split(".")):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            if len(m[0]) >= 16 and 16 <= len(d := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(d):
                found.append((2, *m.span()))
        if "+" in text:
            for m in PHONE.finditer(text):
                if 8 <= sum(map(str.isdigit, m[0])) <= 15:
                    found.append((3, *m.span()))
    return found


def plain_letter(c: str) -> str:
    """The Latin letter, digit or sign that ``c`` looks like; nothing for characters without width."""
    if c < "Ā":
        return {"\xa0": " ", "\xad": ""}.get(c, c)
    if "‐" <= c <= "―":
        return "-"
    if c in LOOKALIKES:
        return LOOKALIKES[c]
    if "！" <= c <= "～":
        return chr(ord(c) - 0xFEE0)
    digit = unicodedata.digit(c, None)
    return str(digit) if digit is not None and c.isdecimal() else "" if unicodedata.category(c) == "Cf" else c


def normalise(text: str) -> tuple[str, list[int]]:
    """A plain reading of ``text`` and, for each of its characters, the place it comes from.

    One more place marks the end. What a replacement drops belongs to the character before it.
    """
    read, at = [], []
    for i, c in enumerate(text):
        for x in plain_letter(c):
            read.append(x)
            at.append(i)
    text, at = "".join(read), [*at, len(text)]
    read, places, end = [], [], 0
    for m in DISGUISE.finditer(text):
        if m["mail"]:
            continue
        read.append(text[end:m.start()])
        places += at[end:m.start()]
        if m["digits"]:
            for w in re.finditer(SPELLED, m[0], re.I):
                read.append(DIGITS[w[0].lower()])
                places.append(at[m.start() + w.start()])
        else:
            read.append("@" if m["at"] else ".")
            places.append(at[m.start()])
        end = m.end()
    return "".join([*read, text[end:]]), places + at[end:]


def disguised(text: str) -> list[tuple[int, int, int]]:
    """Identifiers of the normalised reading, by their places in ``text``."""
    read, at = normalise(text)
    def source_end(end: int) -> int:
        stop = at[end]
        while stop > 0 and (text[stop - 1].isspace() or unicodedata.category(text[stop - 1]) == "Cf"):
            stop -= 1
        return stop
    return [(k, at[a], source_end(b)) for k, a, b in identifiers(read)]


def find_personal(docs: DataFrame) -> DataFrame:
    """Adds to every row of ``docs`` the personal data of its whole text.

    n_email, n_ip, n_card and n_phone count what is written plainly, and base_sha256 is the digest
    of these finds. ``spans`` lists them and the disguised ones as kind:start:end, by kind and
    start; places count code points, the end is exclusive. NULL texts count as empty. Rows that repeat
    are searched one by one, an empty table gives an empty one, columns with these names are replaced.
    """
    def listed(found: list) -> str:
        return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            texts = batch.column("text").fill_null("")
            rows = []
            for text, hint in zip(texts.to_pylist(), pc.match_substring_regex(texts, HINT).to_pylist()):
                plain = identifiers(text)
                every = plain
                if hint:
                    new = [x for x in disguised(text) if not any(x[0] == k and a <= x[1] and x[2] <= b for k, a, b in plain)]
                    every = sorted({*plain, *new})
                rows.append((*[sum(x[0] == k for x in plain) for k in range(len(KINDS))], hashlib.sha256(listed(plain).encode()).hexdigest(), listed(every)))
            for name, column in zip(NAMES, zip(*rows)):
                batch = batch.append_column(name, pa.array(column, pa.string() if name in NAMES[-2:] else pa.int64()))
            yield batch

    kept = docs.drop(*NAMES)
    return map_texts(kept, search, schema_with(kept, ", ".join(f"{n} {'string' if n in NAMES[-2:] else 'long'}" for n in NAMES)))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in all documents."""
    return find_personal(table(spark, root, "documents").select("doc_id", "text")).drop("text")
