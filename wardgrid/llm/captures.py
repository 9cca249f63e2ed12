"""WARC archives of web pages with a two-level index.

Captures are keyed by their URL with the host's labels reversed.  The sorted
keys lie in compressed blocks; each index file ends with a directory of its
blocks' first keys.  A lookup binary-searches the first keys of the files, then
a file's directory, then one block, and reads just the bytes of the record.
"""

from __future__ import annotations

import json
import zlib
from base64 import b32encode
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha1
from urllib.parse import quote, urlsplit
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import open_store, shared_path, staged
from .words import map_batches

BLOCK_LINES = 512
GZIP = 31  # zlib's window setting for gzip members
PRINTABLE = "!#$%&'()*+,/:;=?@[]~"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """``https://www.Example.org/a?b`` as ``org,example)/a?b``; a null or odd URL sorts by its own text."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return quote(url or "", PRINTABLE)
    tail = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + tail, PRINTABLE)


def record(capture: str, url: str | None, date: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member with a response, or with a revisit of the capture ``refers_to``."""
    fields = [("WARC-Type", "revisit" if refers_to is not None else "response"), ("WARC-Record-ID", f"<urn:capture:{capture}>"),
              ("WARC-Date", date), ("WARC-Target-URI", quote(url or "", PRINTABLE)), ("WARC-Payload-Digest", f"sha1:{digest}")]
    body = HTTP % len(payload)
    if refers_to is None:
        body += payload
    else:
        fields += [("WARC-Refers-To", f"<urn:capture:{refers_to}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(body)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(3, wbits=GZIP)
    return pack.compress(head.encode() + body + b"\r\n\r\n") + pack.flush()


def parse_record(data: bytes) -> dict:
    """Fields of a record and its payload; a revisit has the length but not the bytes of its payload."""
    head, _, rest = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(b": ", 1) for line in http.split(b"\r\n")[1:])[b"Content-Length"])
    name = lambda field: fields[field].removeprefix("<urn:capture:").removesuffix(">") if field in fields else None
    response = fields["WARC-Type"] == "response"
    if response and len(payload) != length:
        raise ValueError(f"record {fields['WARC-Record-ID']} is incomplete")
    return {"capture": name("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To"),
            "payload_bytes": length, "payload": payload if response else None,
            "payload_digest": payload_digest(payload) if response else fields["WARC-Payload-Digest"].removeprefix("sha1:")}


class ShardWriter:
    """A file in the shared folder with a name of its own, so that a repeated task never meets an earlier attempt's."""

    def __init__(self, folder: str, ending: str):
        self.path, self.size = f"{folder}/{uuid4().hex}{ending}", 0
        store, inner = open_store(folder)
        store.create_dir(inner, recursive=True)
        self.out = store.open_output_stream(open_store(self.path)[1], compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        start, self.size = self.size, self.size + len(data)
        self.out.write(data)
        return start, len(data)

    def close(self) -> None:
        self.out.close()


@lru_cache(maxsize=8)
def _opened(path: str):
    store, inner = open_store(path)
    return store.open_input_file(inner)


def read_range(path: str, start: int, length: int) -> bytes:
    return _opened(path).read_at(length, start)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns (key, file, start, length) of each.

    Of equal payloads of ``least_bytes`` or more, the one with the smallest
    page_id is a response and the others revisit it.  Files that a lost task
    leaves behind are in no index.
    """
    def pack(batch: pa.RecordBatch) -> dict:
        payloads = [(h.as_py() or "").encode() for h in batch.column("html")]
        return {"digest": pa.array(map(payload_digest, payloads), pa.string()), "size": pa.array(map(len, payloads), pa.int64()),
                "packed": pa.array((zlib.compress(p, 1) for p in payloads), pa.binary()),
                "url_key": pa.array(map(url_key, batch.column("url").to_pylist()), pa.string())}

    # Payloads travel compressed until a task writes them.
    numbered = staged(map_batches(pages.select("page_id", "url", "html"), pack, "digest string, size bigint, packed binary, url_key string")
                      .drop("html").withColumn("row", F.monotonically_increasing_id()), "pages")
    capture = F.concat_ws(":", F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.col("row").cast("string"))
    narrow = numbered.where(F.col("size") >= least_bytes).select("page_id", "row", "digest", capture.alias("capture"))
    first = F.min(F.struct(F.col("page_id").isNull(), "page_id", "row", "capture"))
    copied = narrow.groupBy("digest").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = narrow.join(copied, "digest").where(F.col("row") != F.col("first.row")).select("row", F.col("first.capture").alias("refers_to"))
    known = numbered.withColumn("capture", capture).join(revisits, "row", "left").drop("row", "page_id")

    def write(batches):
        out = None
        for batch in batches:
            out = out or ShardWriter(folder, ".warc.gz")
            rows = []
            for r in batch.to_pylist():
                data = record(r["capture"], r["url"], date, zlib.decompress(r["packed"]), r["digest"], r["refers_to"])
                rows.append((f"{r['url_key']} {r['capture']}", out.path, *out.add(data)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", "file", "start", "length"])
        if out:
            out.close()

    return staged(known.mapInArrow(write, "key string, file string, start bigint, length bigint"), "captures")


@dataclass
class CaptureIndex:
    """First keys, paths and directories of the index files, in key order: one entry a file."""

    keys: list[bytes]
    files: list[tuple[str, int, int]]

    @classmethod
    def write(cls, captures: DataFrame, folder: str, lines: int = BLOCK_LINES) -> CaptureIndex:
        """Range-sort ``captures`` into index files of compressed blocks of ``lines`` keys."""
        def write(batches):
            out, held, directory = None, [], []

            def flush(count: int) -> None:
                block = held[:count]
                del held[:count]
                directory.append([block[0][0], *out.add(zlib.compress("\n".join(map(json.dumps, block)).encode(), 3))])

            for batch in batches:
                out = out or ShardWriter(folder, ".idx")
                held += [list(r.values()) for r in batch.to_pylist()]
                while len(held) >= lines:
                    flush(lines)
            if out:
                if held:
                    flush(len(held))
                if directory:
                    start, length = out.add(zlib.compress(json.dumps(directory).encode()))
                    yield pa.RecordBatch.from_pylist([{"key": directory[0][0], "path": out.path, "start": start, "length": length}])
                out.close()

        parts = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        made = staged(captures.repartitionByRange(parts, "key", "file", "start").sortWithinPartitions("key", "file", "start")
                      .mapInArrow(write, "key string, path string, start bigint, length bigint"), "index-files")
        rows = made.orderBy("key").collect()  # at most one row for each shuffle partition
        return cls([r.key.encode() for r in rows], [(r.path, r.start, r.length) for r in rows])

    def find(self, key: str) -> list[tuple[str, int, int]]:
        """(file, start, length) of all records with this key."""
        wanted, found = key.encode(), []
        for number in range(max(0, bisect_left(self.keys, wanted) - 1), bisect_right(self.keys, wanted)):
            path = self.files[number][0]
            first_keys, ranges = _directory(*self.files[number])
            for block in range(max(0, bisect_left(first_keys, wanted) - 1), bisect_right(first_keys, wanted)):
                names, places = _block(path, *ranges[block])
                found += places[bisect_left(names, wanted):bisect_right(names, wanted)]
        return found


@lru_cache(maxsize=4)
def _directory(path: str, start: int, length: int) -> tuple[list[bytes], list[tuple[int, int]]]:
    entries = json.loads(zlib.decompress(read_range(path, start, length)))
    return [k.encode() for k, _, _ in entries], [(s, n) for _, s, n in entries]


@lru_cache(maxsize=8)
def _block(path: str, start: int, length: int) -> tuple[list[bytes], list[tuple[str, int, int]]]:
    entries = [json.loads(line) for line in zlib.decompress(read_range(path, start, length)).split(b"\n")]
    return [e[0].encode() for e in entries], [tuple(e[1:]) for e in entries]


def look_up(keys: DataFrame, index: CaptureIndex) -> DataFrame:
    """The records of each distinct ``key``, read from the archives by range.

    Keys are sorted first, so neighbouring lookups share directories and blocks.
    The places found are then sorted by archive and offset, so each archive is
    opened by few tasks and read from front to back.
    """
    def find(batches):
        for batch in batches:
            found = [place for key in batch.column("key").to_pylist() for place in index.find(key)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["file", "start", "length"])

    def read(batches):
        for batch in batches:
            found = [parse_record(read_range(*place.values())) for place in batch.to_pylist()]
            if found:
                yield pa.RecordBatch.from_pylist([{k: r[k] for k in columns} for r in found], schema=kind)

    columns = ("capture", "record_type", "refers_to", "payload_bytes", "payload_digest")
    kind = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.string()) for c in columns])
    parts = int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = staged(keys.select("key").distinct().repartitionByRange(parts, "key").sortWithinPartitions("key")
                    .mapInArrow(find, "file string, start bigint, length bigint"), "places")
    return (places.repartitionByRange(parts, "file", "start").sortWithinPartitions("file", "start")
            .mapInArrow(read, "capture string, record_type string, refers_to string, payload_bytes bigint, payload_digest string"))


def archive_report(pages: DataFrame, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, then read every record back through the index.

    Null html is an empty payload; repeated page ids give a record each.
    """
    spark = pages.sparkSession
    captures = write_archives(pages, shared_path(spark, "archives"), date)
    found = look_up(captures, CaptureIndex.write(captures, shared_path(spark, "capture-index")))
    page = lambda c: F.split_part(F.col(c), F.lit(":"), F.lit(1)).try_cast("bigint")
    return found.select(page("capture").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
