"""Web pages as WARC archives: writing with revisits for repeated payloads, and reading record by record.

An archive is a row of gzip members, one for each record, so it can be read in
sequence in little memory.
"""

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.storage import run_folder
from .tables import stored

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
PAGE_URI = "urn:page:"


def digest_of(data: bytes) -> str:
    """Base32 of the SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One gzip member: a response with its payload, or a revisit with the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    uri = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{PAGE_URI}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {uri}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
        f"WARC-Block-Digest: sha1:{digest_of(block)}",
    ]
    if revisit:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <{PAGE_URI}{refers_to}>"]
    header.append(f"Content-Length: {len(block)}\r\n\r\n")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(header).encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream, chunk: int = 1 << 18) -> Iterator[bytes]:
    """The contents of the gzip members of ``stream``, decompressed as they are read."""
    unpacker, parts, data = zlib.decompressobj(31), [], stream.read(chunk)
    while data:
        parts.append(unpacker.decompress(data))
        data = unpacker.unused_data if unpacker.eof else b""
        if unpacker.eof:
            yield b"".join(parts)
            unpacker, parts = zlib.decompressobj(31), []
        data = data or stream.read(chunk)
    if parts:
        raise ValueError("an archive ends inside a record")


def fields_of(head: bytes) -> dict[str, str]:
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def parsed(record: bytes) -> tuple:
    """A record's fields in the order of RECORD; ValueError where framing or a digest is wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = fields_of(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"wrong length of record {fields['warc-record-id']}")
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
    if fields["warc-block-digest"] != f"sha1:{digest_of(block)}" or not revisit and digest_of(payload) != digest:
        raise ValueError(f"wrong digest of record {fields['warc-record-id']}")
    page_id, refers_to = (fields.get(name, "").strip("<>").removeprefix(PAGE_URI) for name in ("warc-record-id", "warc-refers-to"))
    numbers = (int(x) if x else None for x in (page_id, refers_to))
    page_id, refers_to = numbers
    return page_id, int(fields_of(http)["content-length"]), digest, fields["warc-type"], refers_to, None if revisit else payload


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, archive_bytes: int = 1 << 28) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) below ``folder``; return the archives' paths.

    Of pages with equal payloads of at least ``least_revisit_bytes``, that with
    the largest page_id is a response and the others revisit it.  Rows that
    share that page_id and payload are all responses.  A null html is an empty
    payload; a null page_id is kept and never referred to.  An archive is closed
    once it holds ``archive_bytes``.  A task that is repeated writes new files;
    only those of tasks that finished are listed.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("content"))
    repeated = rows.where(F.length("payload") >= least_revisit_bytes).groupBy("content").agg(F.max("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    linked = rows.join(repeated.where("n > 1").drop("n"), "content", "left").drop("content")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        names, out = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if out is None or out.tell() >= archive_bytes:
                    if out is not None:
                        out.close()
                    names.append(f"pages-{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{root}/{names[-1]}", compression=None)
                first = row["first_id"]
                out.write(record_bytes(row["page_id"], row["url"], row["payload"], first, first is not None and first != row["page_id"]))
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(names, pa.string())})

    return stored(linked.mapInArrow(write, "path string"), "warc_manifest").select(F.concat(F.lit(f"{folder}/"), "path").alias("path"))


def read_archives(paths: DataFrame, batch_bytes: int = 1 << 24) -> DataFrame:
    """The records of the archives that ``paths`` (path) lists; their lengths and digests are verified."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in RECORD.split(", ")]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for path in batch["path"].to_pylist():
                store, file = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(file, compression=None) as stream:
                    for record in members(stream):
                        rows.append(parsed(record))
                        size += len(record)
                        if size >= batch_bytes:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return paths.mapInArrow(read, RECORD)


def archive_round_trip(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and read them back, without the payloads."""
    paths = write_archives(pages, run_folder(pages.sparkSession, "warc"), least_revisit_bytes)
    return read_archives(paths.repartition(max(1, paths.count()))).drop("payload")
