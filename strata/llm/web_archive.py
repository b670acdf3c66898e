"""Web pages to and from WARC files, one gzip member per record.

Records with equal payloads are written once: the one with the smallest page
id is the response, the others are revisits that refer to it and hold only the
HTTP headers.  Tasks write files of their own to shared storage and report
them in a manifest; only listed files are read, so the file of a task that was
lost or ran twice is never taken for a result.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import packed, utf8
from strata.llm.staging import staged

READ_BYTES = 1 << 18
DATE = "2000-01-01T00:00:00Z"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def open_path(path: str, mode: str) -> pa.NativeFile:
    """A stream to or from any storage that pyarrow knows; Hadoop writes local paths as file:/x."""
    system, name = fs.FileSystem.from_uri("file:///" + path[6:].lstrip("/") if path.startswith("file:/") else path)
    if mode == "rb":
        return system.open_input_stream(name)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str = DATE) -> bytes:
    """One gzip member."""
    own = digest(payload)
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    headers = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
               f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{own}", "Content-Type: application/http; msgtype=response"]
    if url is not None:
        headers.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~' + chr(39))}")
    if refers_to is None:
        block += payload
    else:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    headers += [f"WARC-Block-Digest: sha1:{digest(block)}", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The unpacked gzip members of a stream, read in small steps."""
    unpacker, parts, waiting = zlib.decompressobj(31), [], b""
    while True:
        waiting = waiting or stream.read(READ_BYTES)
        if not waiting:
            if parts:
                raise ValueError("the archive ends inside a record")
            return
        parts.append(unpacker.decompress(waiting))
        waiting = unpacker.unused_data
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []


def _fields(head: bytes) -> dict[str, str]:
    return {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}


def parse(member: bytes) -> tuple[int, str, str | None, int, str, int | None, bytes | None]:
    """(page_id, record_type, url, payload_bytes, payload_digest, refers_to, payload) of a record.

    Raises ValueError if its length or a digest does not fit.
    """
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = _fields(head)
    size = int(fields["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"{fields['warc-record-id']}: the block does not have {size} bytes")
    if "sha1:" + digest(block) != fields["warc-block-digest"]:
        raise ValueError(f"{fields['warc-record-id']}: wrong block digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].strip("<>").rpartition(":")[2]) if name in fields else None
    response = fields["warc-type"] == "response"
    own = fields["warc-payload-digest"].removeprefix("sha1:")
    if response and digest(payload) != own:
        raise ValueError(f"{fields['warc-record-id']}: wrong payload digest")
    return (number("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), int(_fields(http)["content-length"]),
            own, number("warc-refers-to"), payload if response else None)


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each page; the manifest (path, n_records).

    A null html is an empty payload.  Payloads of fewer than
    ``min_revisit_bytes`` bytes are always written whole.
    """
    html = F.coalesce("html", F.lit(""))
    named = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha1(html).alias("sha1"))
    shared = (named.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    records = named.join(shared, "sha1", "left").select("page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist(), utf8(batch["html"]), batch["refers_to"].to_pylist()):
                out = out or open_path(path, "wb")
                out.write(record(*row))
                n += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": [n]})

    return staged(records.mapInArrow(write, "path string, n_records long"), "archive-manifest")


def read_archive(manifest: DataFrame) -> DataFrame:
    """All records of the listed files, checked; revisits have no payload of their own."""
    ddl = ("page_id long, record_type string, url string, payload_bytes long, payload_digest string, "
           "refers_to long, payload binary")
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for batch in batches:
                for path in batch["path"].to_pylist():
                    with open_path(path, "rb") as stream:
                        yield from map(parse, members(stream))
        yield from packed(rows(), schema, lambda r: len(r[-1] or b""))

    return manifest.select("path").repartition(max(1, manifest.count())).mapInArrow(read, ddl)
