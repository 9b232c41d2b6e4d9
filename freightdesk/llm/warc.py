"""WARC archives with a two-level capture index.

Pages are sorted by URL key, the host's parts reversed as in
``com,example,www)/path``, and written in that order, each record gzipped on its
own. Beside an archive file lies its index: entries in key order, compressed in
blocks, then a sparse directory with the first key of each block. A manifest has
the first and last key of each file.

To look up a URL, a task finds the files by the manifest, the block by a binary
search in the file's directory and the capture by another one in the block, and
then reads only the bytes of that capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freightdesk.session import materialize

#: Index entries in a block.
BLOCK_ENTRIES = 500
#: Bytes of html for one archive file.
FILE_BYTES = 256 << 20

_MANIFEST = "file string, first_key string, last_key string, records long"
_CAPTURE = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def url_key(url: str) -> Column:
    """The host's parts from right to left, then ``)`` and the rest; '' for null and the text itself without a host."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][\w+.-]*://[^/?#]*", "")
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(host != "", key).otherwise(F.col(url)), F.lit(""))


def filesystem(folder: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds a folder, named as Spark names it, and its path there."""
    scheme, colon, rest = folder.partition(":")
    if not colon or scheme == "file":
        return pafs.LocalFileSystem(), "/" + (rest if colon else folder).lstrip("/")
    return pafs.FileSystem.from_uri(folder.replace("s3a:", "s3:", 1))


def write_archive(pages: DataFrame, folder: str, least_bytes: int = 0, when: datetime | None = None) -> DataFrame:
    """Archive every row of ``pages(page_id, url, html)`` under ``folder``, which all executors share.

    Returns the manifest (file, first_key, last_key, records). Of the pages
    whose payloads are equal and have ``least_bytes`` or more, that with the
    largest page_id is a response, and the others are revisit records that name
    it. A task that runs again writes new files, and the manifest lists only
    those of the run that counted.

    A null html is an empty payload, a null url is stored as an empty one.
    Rows that repeat the largest page_id are all responses. Other columns are
    ignored. An empty table gives an empty manifest.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"),
                        F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha1("html"))
    sizes = rows.select("page_id", digest.alias("digest"), F.octet_length("html").alias("size"))
    copies = materialize(sizes.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("page_id").alias("first_copy"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    total = rows.agg(F.sum(F.octet_length("html"))).first()[0] or 0
    marked = rows.withColumn("digest", digest).join(copies, "digest", "left").select(
        url_key("url").alias("key"), "page_id", "url", "html", "digest",
        F.when(F.octet_length("html") >= least_bytes, F.nullif("first_copy", "page_id")).alias("refers_to"))
    files = max(total // FILE_BYTES, pages.sparkSession.sparkContext.defaultParallelism)
    ordered = marked.repartitionByRange(int(files), "key", "page_id").sortWithinPartitions("key", "page_id")
    date = (when or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        store.create_dir(path)
        name, entries, at = f"{path}/{uuid.uuid4().hex}.warc.gz", [], 0
        out = None
        for batch in batches:
            for key, page, url, html, sha1, refers in zip(*batch.columns):
                out = out or store.open_output_stream(name, compression=None)
                packed = gzip.compress(record(page.as_py(), url.as_py(), html.as_py().encode(), sha1.as_py(),
                                              refers.as_py(), date), 6, mtime=0)
                out.write(packed)
                entries.append((key.as_py(), at, len(packed)))
                at += len(packed)
        if out:
            out.close()
            with store.open_output_stream(f"{name}.idx", compression=None) as index:
                index.write(index_file(entries))
            yield pa.record_batch([[name], [entries[0][0]], [entries[-1][0]], [len(entries)]],
                                  ["file", "first_key", "last_key", "records"])

    return materialize(ordered.mapInArrow(write, _MANIFEST))


def record(page: int | None, url: str, payload: bytes, sha1: bytes, refers: int | None, date: str) -> bytes:
    """A response record, or a revisit record without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers is None else b"")
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    head = [f"WARC-Type: {'response' if refers is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha1:{base64.b32encode(sha1).decode()}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if refers is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict[str, object]:
    """The fields of a capture; the payload of a response is checked against its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.split(b"\r\n") if line.startswith(b"Content-Length: "))
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()) != (size, digest):
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    page, refers = (None if (x := fields.get(k, "None>")[:-1].rpartition(":")[2]) == "None" else int(x)
                    for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return {"page_id": page, "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "refers_to": refers,
            "payload_bytes": size, "payload_digest": digest, "payload": None if revisit else payload}


def index_file(entries: list[tuple[str, int, int]]) -> bytes:
    """Compressed blocks of (key, offset, length), their directory, and the directory's length in the last 8 bytes."""
    blocks, directory, at = [], [], 0
    for first in range(0, len(entries), BLOCK_ENTRIES):
        part = entries[first:first + BLOCK_ENTRIES]
        blocks.append(zlib.compress(json.dumps(part).encode()))
        directory.append((part[0][0], at, len(blocks[-1])))
        at += len(blocks[-1])
    packed = zlib.compress(json.dumps(directory).encode())
    return b"".join([*blocks, packed, struct.pack("<Q", len(packed))])


class FileIndex:
    """The index of one archive file; it keeps the directory and the last block that it read."""

    def __init__(self, store: pafs.FileSystem, file: str) -> None:
        self.source = store.open_input_file(f"{file}.idx")
        size = self.source.size()
        length = struct.unpack("<Q", self.source.read_at(8, size - 8))[0]
        self.directory = json.loads(zlib.decompress(self.source.read_at(length, size - 8 - length)))
        self.keys = [d[0] for d in self.directory]
        self.block: tuple[int, list] = (-1, [])

    def find(self, key: str) -> Iterator[tuple[int, int]]:
        """(offset, length) of each capture of a key."""
        for number in range(max(bisect_left(self.keys, key) - 1, 0), bisect_right(self.keys, key)):
            if self.block[0] != number:
                _, at, length = self.directory[number]
                self.block = number, json.loads(zlib.decompress(self.source.read_at(length, at)))
            entries = self.block[1]
            for entry in range(bisect_left(entries, key, key=lambda e: e[0]), len(entries)):
                if entries[entry][0] != key:
                    break
                yield entries[entry][1], entries[entry][2]


def look_up(urls: DataFrame, manifest: DataFrame, folder: str) -> DataFrame:
    """Every capture of each distinct url in ``urls(url)``.

    Returns (page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload); a revisit has the size and digest of the payload
    that it refers to and no payload of its own. A null url finds the captures
    without one, and a url that isn't archived finds nothing.
    """
    files = sorted((tuple(r)[:3] for r in manifest.collect()), key=lambda f: (f[1], f[2]))

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts, firsts = [f[2] for f in files], [f[1] for f in files]
        for batch in batches:
            found = [(files[i][0], key) for key in batch.column(0).to_pylist()
                     for i in range(bisect_left(lasts, key), bisect_right(firsts, key))]
            yield pa.record_batch([pa.array([f[i] for f in found], pa.string()) for i in (0, 1)], ["file", "key"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = filesystem(folder)
        file, index, source, rows, size = None, None, None, [], 0
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary())])
        for batch in batches:
            for name, key in zip(*(c.to_pylist() for c in batch.columns)):
                if name != file:
                    file, index, source = name, FileIndex(store, name), store.open_input_file(name)
                for at, length in index.find(key):
                    rows.append(parse_record(gzip.decompress(source.read_at(length, at))))
                    size += len(rows[-1]["payload"] or b"")
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    keys = urls.select(url_key("url").alias("key")).distinct()
    routed = keys.mapInArrow(route, "file string, key string")
    # As many tasks as there are files, which have about equal sizes; a key with many captures lies in several.
    return routed.repartitionByRange(max(1, len(files)), "file", "key").sortWithinPartitions("file", "key").mapInArrow(read, _CAPTURE)
