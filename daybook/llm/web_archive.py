"""Web archives: WARC records in seekable Zstandard bundles, with an index for single records.

A bundle groups records into independent Zstandard frames and ends in a seek table, so a
reader fetches one frame without the rest.  The index, a Parquet table beside the bundles,
maps each record to its frame and its place in that frame.  Of equal payloads one is stored,
as a response; the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daybook.llm.text import filled

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 512 << 20
#: Uncompressed bytes that a task reads back, about.
TASK_BYTES = 16 << 20
LEVEL = 3

#: Marks of the seekable Zstandard format: a frame that decoders skip, and the end of the seek table.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
ID_PREFIX, DIGEST_PREFIX = "urn:page:", "sha1:"
INDEX = "index"


class BundleWriter:
    """Writes records to one bundle and notes where each went."""

    def __init__(self, path: str):
        files, inner = pafs.FileSystem.from_uri(path)
        self.out, self.path = files.open_output_stream(inner, compression=None), path
        self.frames: list[tuple[int, int]] = []
        self.pending, self.size, self.written = [], 0, 0
        self.places: list[tuple[int, int, int]] = []  # frame, offset in it, length

    def add(self, record: bytes) -> None:
        self.places.append((len(self.frames), self.size, len(record)))
        self.pending.append(record)
        self.size += len(record)
        if self.size >= FRAME_BYTES:
            self.flush()

    def flush(self) -> None:
        if self.pending:
            frame = zstandard.ZstdCompressor(level=LEVEL).compress(b"".join(self.pending))
            self.out.write(frame)
            self.frames.append((len(frame), self.size))
            self.written += len(frame)
            self.pending, self.size = [], 0

    def close(self) -> None:
        self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SKIPPABLE_MAGIC, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, path: str):
        files, inner = pafs.FileSystem.from_uri(path)
        self.file = files.open_input_file(inner)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.frames, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.frames.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.frames[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def _line(name: str, value: str | None) -> str:
    """A header line; controls in a value are percent-encoded so that they cannot end the line."""
    return "" if value is None else f"{name}: {''.join(c if c >= ' ' and c != chr(127) else f'%{ord(c):02X}' for c in value)}\r\n"


def record(page: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record holding the page as an HTTP response; a revisit keeps the HTTP head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = (
        "WARC/1.1\r\n" + _line("WARC-Type", "response" if refers_to is None else "revisit")
        + _line("WARC-Record-ID", f"<{ID_PREFIX}{'' if page is None else page}>") + _line("WARC-Target-URI", url) + _line("WARC-Date", date)
        + _line("WARC-Payload-Digest", DIGEST_PREFIX + digest)
        + ("" if refers_to is None else _line("WARC-Refers-To", f"<{ID_PREFIX}{refers_to}>")
           + _line("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
        + _line("Content-Type", "application/http; msgtype=response") + _line("Content-Length", str(len(block)))
    )
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parsed(raw: bytes) -> dict:
    """page, type, digest, refers_to, payload_bytes and payload (null for a revisit) of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    name = lambda k: fields[k][1 + len(ID_PREFIX) : -1] or None if k in fields else None
    kept = fields["WARC-Type"] == "response"
    digest = fields["WARC-Payload-Digest"].removeprefix(DIGEST_PREFIX)
    if kept and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {"page": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload_digest": digest,
            "refers_to": name("WARC-Refers-To"), "payload_bytes": length, "payload": payload if kept else None}


def write_archive(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html",
                  least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for each row into a new ``folder``, which all executors must reach.

    Of equal payloads of at least ``least_bytes`` bytes the row with the largest id is the
    response.  Null html counts as empty; rows that repeat the largest id are all responses.
    A task that is run again writes bundles of its own, and only those named in the index count.
    """
    html = filled(pages[html_column])
    rows = pages.select(pages[id_column].alias("id"), pages[url_column].cast("string").alias("url"), html.cast("binary").alias("html"),
                        F.sha2(html, 256).alias("sha256"))
    firsts = rows.groupBy("sha256").agg(F.max("id").alias("response"))
    refers_to = F.when((F.octet_length("html") >= least_bytes) & (F.col("id") < F.col("response")), F.col("response"))
    planned = rows.join(firsts, "sha256").select(F.col("id").cast("string").alias("page"), "url", "html", refers_to.cast("string").alias("refers_to"))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle, names = None, []

        def closed() -> pa.RecordBatch:
            bundle.close()
            frame, at, length = zip(*bundle.places, strict=True)
            return pa.RecordBatch.from_pydict({"page": pa.array(names, pa.string()), "bundle": [bundle.path] * len(names), "frame": frame,
                                               "offset": at, "length": length})

        for batch in batches:
            for page, url, html, refers in zip(*(batch[c] for c in ("page", "url", "html", "refers_to")), strict=True):
                if bundle is None:
                    bundle, names = BundleWriter(f"{folder}/{uuid.uuid4().hex}.warc.zst"), []
                bundle.add(record(page.as_py(), url.as_py(), html.as_py(), refers.as_py(), date))
                names.append(page.as_py())
                if bundle.written >= BUNDLE_BYTES:
                    yield closed()
                    bundle = None
        if bundle is not None:
            yield closed()

    # The folder exists once the index is begun, so tasks only add files to it.
    files, inner = pafs.FileSystem.from_uri(folder)
    files.create_dir(inner, recursive=True)
    planned.mapInArrow(written, "page string, bundle string, frame long, offset long, length long").write.parquet(f"{folder}/{INDEX}")


def read_archive(spark: SparkSession, folder: str, pages: DataFrame | None = None) -> DataFrame:
    """Records of an archive: page, record_type, payload_digest, refers_to, payload_bytes and payload.

    With ``pages`` (a column ``page``) only their records, and only the frames that hold them, are read.
    The number of tasks follows the size of the records, not that of the index.
    """
    index = spark.read.parquet(f"{folder}/{INDEX}")
    if pages is not None:
        index = index.join(pages.select("page").distinct(), "page", "left_semi")
    places = index.groupBy("bundle", "frame").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("at"))
    tasks = index.agg(F.ceil(F.coalesce(F.sum("length"), F.lit(0)) / TASK_BYTES)).first()[0]
    schema = T.StructType().add("page", "string").add("record_type", "string").add("payload_digest", "string").add(
        "refers_to", "string").add("payload_bytes", "long").add("payload", "binary")
    arrow = pa.schema([("page", pa.string()), ("record_type", pa.string()), ("payload_digest", pa.string()), ("refers_to", pa.string()),
                       ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, reader = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["bundle"] != path:
                    path, reader = row["bundle"], BundleReader(row["bundle"])
                frame = reader.frame(row["frame"])
                yield pa.RecordBatch.from_pylist([parsed(frame[x["offset"] : x["offset"] + x["length"]]) for x in row["at"]], arrow)

    return places.repartition(max(1, tasks), "bundle", "frame").sortWithinPartitions("bundle", "frame").mapInArrow(read, schema)
