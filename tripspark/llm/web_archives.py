"""Web archives (WARC 1.1): writing pages as records and reading archives back.

An archive is a sequence of gzip members, one per record. Pages with equal payloads are stored
once: the page with the smallest id is a ``response`` record with its payload, the others are
``revisit`` records that name it. The reader goes through an archive in one pass and holds one
record at a time; it frames blocks by their content length and verifies their digests.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripspark.session import materialize

# Payloads below this size are always stored whole: a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
# An archive that reaches this size is closed and the next one begun.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 18
# Pages carry no date of capture, so every record has the same one.
DATE = "1970-01-01T00:00:00Z"
GZIP = 31  # zlib's window argument for gzip members
LEVEL = 3
RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


class ArchiveError(ValueError):
    """An archive that is cut short, badly framed, or whose content does not match its digest."""


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit (``refers_to`` given) holds the HTTP header without the payload."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block += payload if refers_to is None else b""
    # White space and control characters in an address would break the header's lines.
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as an iterator of its decompressed parts; read them in order."""
    rest = stream.read(CHUNK)
    while rest:
        unzip = zlib.decompressobj(GZIP)

        def parts() -> Iterator[bytes]:
            nonlocal rest
            while not unzip.eof:
                if not rest and not (rest := stream.read(CHUNK)):
                    raise ArchiveError("the archive ends inside a record")
                out = unzip.decompress(rest, CHUNK)
                rest = unzip.unused_data if unzip.eof else unzip.unconsumed_tail
                if out:
                    yield out

        yield parts()
        rest = rest or stream.read(CHUNK)


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record, with the block's digest verified."""
    for parts in members(stream):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            part = next(parts, None)
            if part is None:
                raise ArchiveError("a record has no complete header")
            data += part
        version, *lines = bytes(data[:end]).decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ArchiveError(f"a record starts with {version[:20]!r}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        for part in parts:
            data += part
        length = int(fields["content-length"])
        block = bytes(data[end + 4 : end + 4 + length])
        if data[end + 4 + length :] != b"\r\n\r\n":
            raise ArchiveError(f"the content length of {fields.get('warc-record-id')} does not match its block")
        verify(block, fields.get("warc-block-digest"))
        yield fields, block


def verify(content: bytes, digest: str | None) -> None:
    if digest is not None and digest != f"sha256:{hashlib.sha256(content).hexdigest()}":
        raise ArchiveError(f"content does not match its digest {digest}")


def page_of(uri: str | None) -> int | None:
    number = (uri or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html) as archives below ``folder`` and returns their list ``(path, records)``.

    The list is stored once all archives are complete. An archive whose task failed or ran twice is
    not in it. ``folder`` must be shared by all executors and of a kind that pyarrow can write
    (local or mounted, HDFS, S3, GCS). A null html is an empty payload; a null id is kept as such.
    """
    html = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", "url", html.cast("binary").alias("payload"), F.sha2(html, 256).alias("digest"))
    # Only ids and digests are grouped; the groups of one, which are most, end here.
    shared = (
        hashed.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    told = hashed.join(shared, "digest", "left").select("page_id", "url", "payload", "digest", F.expr("if(page_id <=> first_id, null, first_id)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = arrow_fs.FileSystem.from_uri(folder)
        fs.create_dir(root, recursive=True)
        out, done = None, []
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                if out is None:
                    done.append([f"{root}/{uuid.uuid4().hex}.warc.gz", 0])
                    out = fs.open_output_stream(done[-1][0], compression=None)
                zipped = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                out.write(zipped.compress(record(*(x.as_py() for x in row))) + zipped.flush())
                done[-1][1] += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], ["path", "records"])

    return materialize(told.mapInArrow(write, "path string, records long"), f"{folder}/list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """The records of all listed archives, one row each: see ``RECORDS``; digests and sizes are of the full payload.

    A damaged archive fails the job with ``ArchiveError``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = arrow_fs.FileSystem.from_uri(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                with fs.open_input_stream(path, compression=None) as stream:
                    for fields, block in read_records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        size = int(re.search(rb"(?i)^content-length: *(\d+)", http, re.M)[1])
                        if fields["warc-type"] == "response":
                            verify(payload, fields["warc-payload-digest"])
                            if len(payload) != size:
                                raise ArchiveError(f"{fields['warc-record-id']} has {len(payload)} bytes of payload, not {size}")
                        rows.append((page_of(fields["warc-record-id"]), fields["warc-target-uri"] or None, size, fields["warc-payload-digest"].removeprefix("sha256:"), fields["warc-type"], page_of(fields.get("warc-refers-to"))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)
                            rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(read, RECORDS)
