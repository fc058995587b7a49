"""Web archives in seekable Zstandard bundles.

Records are grouped into frames that decompress on their own. A table at the end of each bundle
lists the frames' sizes, and an index maps every record to its frame and its place in there, so
one record is read without the rest of the bundle.
"""

from __future__ import annotations

import datetime
import hashlib
import posixpath
import re
import struct
import uuid
from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subscriber_mart.llm.tables import map_texts, saved, small, table
from subscriber_mart.llm.words import blocks
from subscriber_mart.session import run_folder

#: Payloads of fewer bytes are always stored in full.
LEAST_BYTES = 100
FRAME_BYTES = 1 << 20
#: Frames that a task reads.
TASK_FRAMES = 8
#: Numbers that the seekable format fixes: the skippable frame's and the footer's magic number.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = "bundle string, frame int, pages array<long>, starts array<int>, sizes array<int>"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and inner path of a folder or file on any store that pyarrow reads."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+|^/+", "file:///", path))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit has the response's headers but not its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {quote(url or '', safe='%/:=&?~#+!$,;@()*[]')}", f"WARC-Payload-Digest: sha256:{digest}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of one record."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(x) if (x := fields.get(name, "")[len("<urn:page:"):-1]) else None
    kind = fields["WARC-Type"]
    digest = hashlib.sha256(payload).hexdigest() if kind == "response" else fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = len(payload) if kind == "response" else int(re.search(rb"Content-Length: (\d+)", http)[1])
    return number("WARC-Record-ID"), size, digest, kind, number("WARC-Refers-To")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) below ``folder``; returns the index.

    Of equal payloads of LEAST_BYTES or more, the one with the smallest page_id is a response and
    the others revisit it. NULL html is an empty payload. A task that runs again writes a new
    bundle, and the index names only bundles of tasks that ended well.
    """
    payload = F.coalesce("html", F.lit(""))
    own = pages.select(F.col("page_id").cast("long"), "url", payload.alias("text"), F.sha2(payload, 256).alias("digest"))
    large = own.filter(F.octet_length("text") >= LEAST_BYTES)
    repeated = saved(large.groupBy(F.col("digest").alias("_digest")).agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                     .filter("n > 1").drop("n"), "repeated-payloads")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    rows = own.join(small(repeated), F.col("digest") == F.col("_digest"), "left").select("page_id", "url", "text", "digest", refers.alias("refers_to"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        name, table_, out, pack = f"{uuid.uuid4().hex}.warc.zst", b"", None, zstandard.ZstdCompressor(level=3)
        for batch in blocks(batches, size=FRAME_BYTES):
            out = out or store.open_output_stream(posixpath.join(inner, name), compression=None)
            data = [record(*x, date) for x in zip(batch.column("page_id").to_pylist(), batch.column("url").to_pylist(),
                    (t.encode() for t in batch.column("text").to_pylist()), batch.column("digest").to_pylist(), batch.column("refers_to").to_pylist())]
            frame = pack.compress(b"".join(data))
            out.write(frame)
            sizes = [len(x) for x in data]
            starts = [0, *accumulate(sizes[:-1])]
            yield pa.RecordBatch.from_pydict({"bundle": [name], "frame": pa.array([len(table_) // 8], pa.int32()), "pages": [batch.column("page_id").to_pylist()],
                                              "starts": pa.array([starts], pa.list_(pa.int32())), "sizes": pa.array([sizes], pa.list_(pa.int32()))})
            table_ += struct.pack("<II", len(frame), sum(sizes))
        if out:
            footer = table_ + struct.pack("<IBI", len(table_) // 8, 0, SEEKABLE)
            out.write(struct.pack("<II", SKIPPABLE, len(footer)) + footer)
            out.close()

    return saved(map_texts(rows, write, INDEX), "archive-index")


def frame_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and size of every frame, from the table at the bundle's end."""
    end = file.size()
    frames, _, magic = struct.unpack("<IBI", file.read_at(9, end - 9))
    if magic != SEEKABLE:
        raise ValueError("no seek table at the end of the bundle")
    sizes = [x for x, _ in struct.iter_unpack("<II", file.read_at(8 * frames, end - 9 - 8 * frames))]
    starts = [0]
    for x in sizes:
        starts.append(starts[-1] + x)
    return list(zip(starts, sizes))


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Reads the records that ``index`` lists, frame by frame, and describes each as a row.

    A task reads about TASK_FRAMES frames that lie together; an empty index gives no rows.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = open_store(folder)
        held, file, places = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != held:
                    held, file = row["bundle"], store.open_input_file(posixpath.join(inner, row["bundle"]))
                    places = frame_places(file)
                start, size = places[row["frame"]]
                data = zstandard.ZstdDecompressor().decompress(file.read_at(size, start))
                found = [parse(data[a:a + n]) for a, n in zip(row["starts"], row["sizes"])]
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*found), kinds)],
                                                 names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    tasks = -(-index.count() // TASK_FRAMES) or 1  # a given number, as adaptive execution would merge these short rows
    near = index.repartition(tasks, "bundle", F.floor(F.col("frame") / TASK_FRAMES)).sortWithinPartitions("bundle", "frame")
    return near.mapInArrow(read, RECORD)


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages and describes the records as read back."""
    folder = run_folder(spark, "archives")
    return read_archives(write_archives(table(spark, root, "pages"), folder), folder)
