"""Write web pages to compressed WARC archives and read them back.

An archive begins with a skippable frame that holds a compression dictionary; each
record is a Zstandard frame of its own, made with that dictionary.  A reader can so
decode records one by one, and many small pages still compress well.  A page whose
payload is stored already becomes a revisit record without payload.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casement.llm.storage import joinable, saved
from casement.session import run_dir

SKIPPABLE_DICTIONARY = 0x184D2A5D
CHUNK = 1 << 20
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORD_FIELDS = (
    "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


class ArchiveError(ValueError):
    """An archive does not follow the format, or a record contradicts its headers."""


def train_dictionary(samples: list[bytes], size: int = 32_768) -> bytes:
    """A dictionary for pages like the samples; empty if they are too few or too short."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes() if len(samples) >= 8 else b""
    except zstandard.ZstdError:
        return b""


def _record_name(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC/1.1 record: a response with its payload, or a revisit of page ``refers_to``."""
    revisit = refers_to is not None
    block = _HTTP if revisit else _HTTP + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_name(page_id),
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "X-Payload-Length": len(payload),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        headers["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]|{}\"<>^` ", encoding="utf-8")
    if revisit:
        headers["WARC-Refers-To"] = _record_name(refers_to)
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def dictionary_frame(dictionary: bytes) -> bytes:
    return struct.pack("<II", SKIPPABLE_DICTIONARY, len(dictionary)) + dictionary


def read_frames(stream: BinaryIO) -> Iterator[bytes]:
    """The decoded frames of an archive in order; memory holds one record and one chunk."""
    magic = stream.read(8)
    if len(magic) < 8:
        raise ArchiveError("the archive has no dictionary frame")
    kind, size = struct.unpack("<II", magic)
    if kind != SKIPPABLE_DICTIONARY:
        raise ArchiveError(f"the archive begins with {kind:#x}, not with a dictionary frame")
    raw = stream.read(size)
    if len(raw) < size:
        raise ArchiveError("the dictionary frame is cut off")
    given = {"dict_data": zstandard.ZstdCompressionDict(raw)} if raw else {}
    reader = zstandard.ZstdDecompressor(**given)
    rest = stream.read(CHUNK)
    while rest:
        frame, parts = reader.decompressobj(), []
        while True:
            try:
                parts.append(frame.decompress(rest))
            except zstandard.ZstdError as error:
                raise ArchiveError(f"a record can't be decoded: {error}") from error
            if frame.eof:
                rest = frame.unused_data or stream.read(CHUNK)
                break
            rest = stream.read(CHUNK)
            if not rest:
                raise ArchiveError("the last record is cut off")
        yield b"".join(parts)


def parse_record(record: bytes) -> dict:
    """The fields of a record; its version, lengths, type and digest are checked."""
    head, mark, body = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not mark or version != "WARC/1.1":
        raise ArchiveError(f"a record begins with {version[:20]!r}")
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    missing = {"WARC-Type", "WARC-Record-ID", "WARC-Payload-Digest", "X-Payload-Length", "Content-Length"} - headers.keys()
    if missing or len(headers) < len(lines):
        raise ArchiveError(f"a record's headers lack {sorted(missing)} or have a broken line")
    name, kind = headers["WARC-Record-ID"], headers["WARC-Type"]
    if len(body) != int(headers["Content-Length"]) + 4 or not body.endswith(b"\r\n\r\n"):
        raise ArchiveError(f"the length of record {name} is not as its header says")
    _, _, payload = body[:-4].partition(b"\r\n\r\n")
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if kind == "response" and (len(payload) != int(headers["X-Payload-Length"]) or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError(f"the payload of record {name} is not as its headers say")
    if kind not in ("response", "revisit") or kind == "revisit" and "WARC-Refers-To" not in headers:
        raise ArchiveError(f"record {name} has type {kind} or refers to nothing")

    def number(text: str | None) -> int | None:
        text = (text or "none>")[len("<urn:page:") : -1] if text else "none"
        return None if text == "none" else int(text)

    return {
        "page_id": number(name), "url": headers.get("WARC-Target-URI"), "record_type": kind, "refers_to": number(headers.get("WARC-Refers-To")),
        "payload": payload if kind == "response" else None, "payload_bytes": int(headers["X-Payload-Length"]), "payload_digest": digest,
    }


def _writer(folder: str, dictionary: bytes, archive_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        given = {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}
        pack = zstandard.ZstdCompressor(level=3, write_content_size=True, **given)
        out, name, count, size = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([count], pa.int64())], ["archive", "records"])

        for batch in batches:
            for k in range(batch.num_rows):
                if out is None:  # a new name each time: what a lost task left behind is in no list
                    name, count, size = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{base}/{name}")
                    out.write(dictionary_frame(dictionary))
                page_id, url, html, refers_to = (batch.column(c)[k].as_py() for c in range(4))
                frame = pack.compress(record_bytes(page_id, url, (html or "").encode(), refers_to))
                out.write(frame)
                count, size = count + 1, size + len(frame)
                if size >= archive_bytes:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return write


def write_archives(pages: DataFrame, archive_bytes: int = 64_000_000, least_revisit_bytes: int = 1_000, sample_pages: int = 1_000) -> DataFrame:
    """Write one record for each row of ``pages(page_id, url, html)``; returns ``archive, records``.

    The payload is the HTML in UTF-8; a null page has an empty one.  Of rows with equal
    payloads of at least ``least_revisit_bytes``, those with the largest id are responses
    and the others revisit them; shorter ones are all responses.  A group without any id is
    all responses.  Archives go to a new folder under the shared folder and end at about
    ``archive_bytes``.  The dictionary is trained on the first 16 kB of about ``sample_pages``
    pages chosen by hash.  An empty table gives no archive.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"))
    digest = F.sha1(F.encode("html", "UTF-8"))
    long_enough = F.octet_length("html") >= least_revisit_bytes
    groups = rows.where(long_enough).groupBy(digest.alias("digest")).agg(F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    groups = joinable(saved(groups.where("n > 1").select("digest", "kept_id"), "payloads"), 64)

    draw = F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_000))
    share = min(1.0, sample_pages / max(rows.count(), 1))
    sample = rows.where(draw < int(share * 1_000_000)).select(F.left("html", F.lit(16_384)).alias("html")).limit(2 * sample_pages).collect()
    dictionary = train_dictionary([r["html"].encode() for r in sample if r["html"]])

    revisit = F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id"))
    marked = rows.withColumn("digest", F.when(long_enough, digest)).join(groups, "digest", "left")
    marked = marked.select("page_id", "url", "html", revisit.alias("refers_to"))
    folder = run_dir(pages.sparkSession, "llm", "archives")
    return saved(marked.mapInArrow(_writer(folder, dictionary, archive_bytes), "archive string, records long"), "archive_list")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"payload": pa.binary(), **dict.fromkeys(("page_id", "refers_to", "payload_bytes"), pa.int64())}
    columns = [c.split()[0] for c in RECORD_FIELDS.split(", ")]

    def batch_of(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[c] for r in records], kinds.get(c, pa.string())) for c in columns], columns)

    for batch in batches:
        for path, expected in zip(batch.column("archive").to_pylist(), batch.column("records").to_pylist()):
            store, name = fs.FileSystem.from_uri(path)
            count, size, records = 0, 0, []
            with store.open_input_stream(name) as stream:
                for frame in read_frames(stream):
                    records.append(parse_record(frame))
                    count, size = count + 1, size + len(frame)
                    if size >= 4 * CHUNK:
                        yield batch_of(records)
                        size, records = 0, []
            if records:
                yield batch_of(records)
            if count != expected:
                raise ArchiveError(f"{path} has {count} records, not {expected}")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the records of ``archives(archive, records)``, a list as ``write_archives`` returns it.

    Returns ``page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest``.  A revisit has no
    payload, but the length and digest of the one it refers to.  An archive that breaks the
    format, or a record whose length or digest is wrong, ends the job with ``ArchiveError``.
    """
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(_read, RECORD_FIELDS)
