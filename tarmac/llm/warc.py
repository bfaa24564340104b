"""Web archives with a two-level capture index.

Pages are written as gzip-compressed WARC records, one archive per task.  The
index lists every capture under its reversed-host URL key, sorted, in
compressed blocks.  A sparse directory holds the first key of each block and a
short catalogue the first key of each index file, so a lookup is two binary
searches, one range read of a block and one range read of the record.

Files are opened through ``pyarrow.fs``, so the output folder may be on any
shared store that it supports.  A task that is run again writes files of its
own; only those of the attempt that succeeded are listed.
"""

from __future__ import annotations

import gzip
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Payloads shorter than this are stored even if another page has the same.
SHORTEST_REVISIT = 100
#: A table of repeated payloads up to this many rows is sent to every executor; a longer one is joined by shuffling.
BROADCAST_REPEATS = 200_000
#: Captures in a block of the index.
BLOCK_LINES = 1000
_FLUSH_BYTES = 16 << 20
#: Compressed records that a task looks up.
LOOKUP_BYTES = 4 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None, page_id: int | None) -> str:
    """Sort key of a capture: host labels reversed, then path and query, then the page."""
    text = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    try:
        parts = urlsplit(text)
        host = ",".join(reversed((parts.hostname or "").split(".")))
        text = f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"
    except ValueError:
        text = f"){text}"
    return f"{text} {'-' if page_id is None else page_id}"


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, original: int | None) -> bytes:
    """One compressed record; a page whose payload another one holds has its headers only."""
    body = b"" if original is not None else html
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(http) + len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if original is not None:
        head += [f"WARC-Refers-To: <urn:page:{original}>", f"WARC-Profile: {_PROFILE}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n", 6, mtime=0)


def _new_file(folder: str, name: str):
    """An output stream for this task attempt and the file's URI."""
    task = TaskContext.get()
    uri = f"{folder}/{name.format(f'{task.partitionId():05d}-{task.taskAttemptId()}')}"
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store.open_output_stream(path, compression=None), uri


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per page and return ``(key, file, offset, length)`` of each, checkpointed.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty).  Of pages
    with equal payloads of ``SHORTEST_REVISIT`` bytes or more, the one with the
    smallest id is stored and the others refer to it.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html")
                         ).withColumn("digest", F.sha2("html", 256))
    repeats = (
        pages.filter((F.octet_length("html") >= SHORTEST_REVISIT) & F.col("page_id").isNotNull())
        .groupBy("digest").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1").select("digest", "original").checkpoint()
    )
    if repeats.count() <= BROADCAST_REPEATS:
        repeats = F.broadcast(repeats)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            rows = []
            for row in zip(*(batch[c] for c in ("page_id", "url", "html", "digest", "original"))):
                if out is None:
                    out, uri = _new_file(folder, "pages-{}.warc.gz")
                page_id, url, html, digest, original = (v.as_py() for v in row)
                data = _record(page_id, url, html, digest, None if original == page_id else original)
                rows.append({"key": url_key(url, page_id), "file": uri, "offset": out.tell(), "length": len(data)})
                out.write(data)
            yield pa.RecordBatch.from_pylist(rows, _CAPTURE)
        if out is not None:
            out.close()

    return pages.join(repeats, "digest", "left").mapInArrow(
        write, "key string, file string, offset long, length long").checkpoint()


_CAPTURE = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_FILES = pa.schema([("first_key", pa.string()), ("index_file", pa.string()), ("directory_file", pa.string()), ("bytes", pa.int64())])


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, str, int]]:
    """Write the sorted index and return its catalogue: first key, index file, directory file and bytes of records of each part.

    The catalogue has one row per partition.  Keys sort by their UTF-8 bytes.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = directory = None
        lines: list[str] = []
        size = 0

        def end_block() -> None:
            data = gzip.compress("\n".join(lines).encode(), 6, mtime=0)
            directory.write(f"{lines[0].partition(chr(9))[0]}\t{index.tell()}\t{len(data)}\n".encode())
            index.write(data)
            lines.clear()

        for batch in batches:
            for row in batch.to_pylist():
                if index is None:
                    (index, uri), (directory, directory_uri) = (
                        _new_file(folder, f"index-{{}}.{kind}") for kind in ("cdx.gz", "directory"))
                    first = row["key"]
                lines.append("\t".join(map(str, row.values())))
                size += row["length"]
                if len(lines) == BLOCK_LINES:
                    end_block()
        if index is not None:
            if lines:
                end_block()
            index.close()
            directory.close()
            yield pa.RecordBatch.from_pylist(
                [{"first_key": first, "index_file": uri, "directory_file": directory_uri, "bytes": size}], _FILES)

    parts = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions(
        "key").mapInArrow(write, "first_key string, index_file string, directory_file string, bytes long").collect()
    return sorted((tuple(p) for p in parts), key=lambda p: p[0].encode())


class _Reader:
    """Looks up keys; remembers the directory, block and archives used last."""

    def __init__(self, catalogue: list[tuple[str, str, str, int]]):
        self._catalogue, self._firsts = catalogue, [c[0].encode() for c in catalogue]
        self._file = lru_cache(maxsize=32)(self._open)
        self._directory = lru_cache(maxsize=2)(self._read_directory)
        self._block = lru_cache(maxsize=2)(self._read_block)

    @staticmethod
    def _open(uri: str):
        store, path = fs.FileSystem.from_uri(uri)
        return store.open_input_file(path)

    def _read_directory(self, uri: str) -> tuple[list[bytes], list[tuple[int, int]]]:
        with self._open(uri) as file:
            rows = [line.split(b"\t") for line in file.read().splitlines()]
        return [r[0] for r in rows], [(int(r[1]), int(r[2])) for r in rows]

    def _read_block(self, uri: str, offset: int, length: int) -> dict[bytes, list[list[bytes]]]:
        found: dict[bytes, list[list[bytes]]] = {}
        for line in gzip.decompress(self._file(uri).read_at(length, offset)).split(b"\n"):
            key, *place = line.split(b"\t")
            found.setdefault(key, []).append(place)
        return found

    def records(self, key: str) -> Iterator[bytes]:
        """The decompressed records filed under a key."""
        wanted = key.encode()
        part = bisect_right(self._firsts, wanted) - 1
        if part < 0:
            return
        _, index, directory, _ = self._catalogue[part]
        firsts, places = self._directory(directory)
        for at in range(max(bisect_left(firsts, wanted) - 1, 0), bisect_right(firsts, wanted)):
            for file, offset, length in self._block(index, *places[at]).get(wanted, []):
                yield gzip.decompress(self._file(file.decode()).read_at(int(length), int(offset)))


def parse_record(record: bytes) -> dict:
    """Page, type, digest, payload length and payload (null for revisits) of a record."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": None if revisit else payload}


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def read_captures(wanted: DataFrame, catalogue: list[tuple[str, str, str, int]]) -> DataFrame:
    """The records of the captures named by ``url`` and ``page_id``, found through the index.

    Lookups are sorted by key, so a task reads neighbouring blocks once.  Keys
    are short, so the number of tasks follows from the records behind them.
    Repeated rows in ``wanted`` count once; each capture filed under a key is
    returned.
    """
    @F.arrow_udf("string")
    def keys(urls: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array([url_key(u, i) for u, i in zip(urls.to_pylist(), ids.to_pylist())], pa.string())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, rows, size = _Reader(catalogue), [], 0
        for batch in batches:
            for key in batch["key"].to_pylist():
                for record in reader.records(key):
                    rows.append(parse_record(record))
                    size += len(record)
                if size > _FLUSH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)

    return (
        wanted.select(keys("url", F.col("page_id").cast("long")).alias("key")).distinct()
        .repartitionByRange(max(1, sum(size for *_, size in catalogue) // LOOKUP_BYTES), "key").sortWithinPartitions("key")
        .mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_digest string, "
                          "payload_bytes long, payload binary")
    )
