"""Write web pages to WARC archives and read archives as chunk rows.

An archive holds one gzip member per record.  A payload that several pages share is
stored once, as a response; the other pages become revisit records that refer to it.
Archives are read as a stream: a record of any size becomes rows of its identifier and a
chunk number, each with the digest of the payload so far, and is never held whole.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import column, materialize, one_task_each, ship_package
from promolens.llm.storage import create, open_stream

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:x-page:"
_CHUNKS = {
    "record_id": "string", "chunk": "long", "body": "binary", "last": "boolean", "record_type": "string",
    "refers_to": "string", "url": "string", "payload_bytes": "long", "payload_digest": "string",
}


def mark_revisits(pages: DataFrame, key: str = "page_id", payload: str = "html", least_bytes: int = 1000) -> DataFrame:
    """`key`, `url`, `payload` and `refers_to`: the largest key among pages with an equal payload.

    `refers_to` is null for that page itself (for each of them, if its key is repeated), for
    payloads of fewer than `least_bytes` bytes and where no equal page has a key.
    """
    body = F.coalesce(column(pages, payload), F.lit(""))
    rows = pages.select(column(pages, key).alias("key"), column(pages, "url").alias("url"), body.alias("payload"))
    sized = rows.where(F.octet_length("payload") >= least_bytes)
    # Copies are counted by digest before any page travels.
    shared = sized.groupBy(F.sha2("payload", 256).alias("digest")).agg(F.max("key").alias("first"), F.count("*").alias("n"))
    shared = shared.where("n > 1 and first is not null").select("digest", "first")
    digest = F.when(F.octet_length("payload") >= least_bytes, F.sha2("payload", 256))
    marked = rows.withColumn("own", digest).join(shared, F.col("own") == F.col("digest"), "left")
    refers = F.when(F.col("key").eqNullSafe(F.col("first")), None).otherwise(F.col("first"))
    return marked.select("key", "url", "payload", refers.alias("refers_to"))


def write_archives(marked: DataFrame, folder: str, crawled: datetime | None = None) -> DataFrame:
    """Write a record for every row of `mark_revisits`; returns `path` and `records` of each finished archive."""
    ship_package(marked.sparkSession)
    date = (crawled or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = marked.select(F.col("key").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
    return materialize(rows.mapInArrow(lambda batches: _write(batches, folder, date), "path string, records long"))


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
    records, file = 0, None
    for batch in batches:
        for row in zip(*batch.columns):
            key, url, payload, refers_to = (x.as_py() for x in row)
            file = file or create(path)
            file.write(_member(_record(key, url, payload.encode(), refers_to, date)))
            records += 1
    if file is not None:
        file.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})


def _member(parts: list[bytes]) -> bytes:
    packer = zlib.compressobj(1, wbits=31)
    return b"".join([*map(packer.compress, parts), packer.flush()])


def _record(key: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> list[bytes]:
    """A record in pieces.  A missing key or address leaves its field empty."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{quote(key or '')}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}",
        "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <{_ID}{quote(refers_to)}>"]
        payload = b""
    head.append(f"Content-Length: {len(http) + len(payload)}")
    return ["\r\n".join(head).encode() + b"\r\n\r\n" + http, payload, b"\r\n\r\n"]


def read_archives(archives: DataFrame, chunk_bytes: int = 1 << 20) -> DataFrame:
    """Chunk rows of all records in the archives of column `path`.

    `payload_bytes` and `payload_digest` (SHA-1) cover the payload up to and with this chunk;
    in the row marked `last` they cover all of it.  A revisit is one row without a body,
    with the length and digest of the payload it stands for.
    """
    ship_package(archives.sparkSession)
    schema = ", ".join(f"{name} {kind}" for name, kind in _CHUNKS.items())
    return one_task_each(archives.select("path")).mapInArrow(lambda batches: _read(batches, chunk_bytes), schema)


def records_of(chunks: DataFrame) -> DataFrame:
    """One row per record, without bodies: its last chunk has the digest of the whole."""
    return chunks.where("last").drop("chunk", "body", "last")


def _read(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in _CHUNKS.items()])
    rows, held = [], 0
    for batch in batches:
        for path in batch.column(0).to_pylist():
            for row in read_records(path, chunk_bytes):
                rows.append(row)
                held += len(row["body"]) + 500
                if held > 8 * chunk_bytes:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)


class _Unzipped:
    """Sequential reads over the gzip members of a file."""

    def __init__(self, file: pa.NativeFile, step: int):
        self.file, self.step, self.ready, self.packer, self.packed = file, step, bytearray(), zlib.decompressobj(wbits=31), b""

    def _more(self) -> bool:
        if self.packer.eof:
            self.packed, self.packer = self.packer.unused_data, zlib.decompressobj(wbits=31)
        self.packed = self.packed or self.file.read(self.step)
        if not self.packed:
            return False
        self.ready += self.packer.decompress(self.packed, self.step)
        self.packed = self.packer.unconsumed_tail
        return True

    def head(self) -> bytes:
        """Everything up to the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self._more():
                return b""
        return self.read(end + 4)

    def read(self, n: int) -> bytes:
        while len(self.ready) < n and self._more():
            pass
        out = bytes(self.ready[:n])
        del self.ready[:n]
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines if line)}


def read_records(path: str, chunk_bytes: int) -> Iterator[dict]:
    """The chunk rows of one archive, in order."""
    with open_stream(path) as file:
        source = _Unzipped(file, min(chunk_bytes, 1 << 16))
        while head := source.head():
            fields = _fields(head)
            http = source.head()
            left = int(fields["content-length"]) - len(http)
            row = {
                "record_id": unquote(fields["warc-record-id"][1 + len(_ID) : -1]) or None,
                "record_type": fields["warc-type"],
                "url": fields["warc-target-uri"],
                "refers_to": unquote(fields["warc-refers-to"][1 + len(_ID) : -1]) if "warc-refers-to" in fields else None,
            }
            if row["record_type"] == "revisit":
                digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
                yield row | {"chunk": 0, "body": b"", "last": True, "payload_bytes": int(_fields(http)["content-length"]), "payload_digest": digest}
            else:
                sha, done, chunk = hashlib.sha1(), 0, 0
                while left or not chunk:
                    body = source.read(min(left, chunk_bytes))
                    if len(body) < min(left, chunk_bytes):
                        raise ValueError(f"{path} ends inside a record")
                    sha.update(body)
                    left, done = left - len(body), done + len(body)
                    yield row | {"chunk": chunk, "body": body, "last": not left, "payload_bytes": done, "payload_digest": sha.hexdigest()}
                    chunk += 1
            source.read(4)
