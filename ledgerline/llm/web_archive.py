"""Web archives (WARC) with a two-level index of their captures."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import settle, ship_package
from ledgerline.sinks.tables import ensure_checkpoint_dir

# Payloads shorter than this are always stored, even when an equal one is.
LEAST_SHARED = 1000
# Index lines of one compressed block.
BLOCK_LINES = 1000
CAPTURE = "key string, page_id long, file string, offset long, length long"
FOUND = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that the pages of a site and its
    subdomains sort together: org,example,www)/a?b. Null gives an empty key."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port not in (None, 80, 443) else ""
    except ValueError:  # not a URL; it is its own key
        return (url or "").strip()
    query = f"?{parts.query}" if parts.query else ""
    return re.sub(r"\s", "%20", f"{host}{port}){parts.path or '/'}{query}") if url else ""


def _zipped(data: bytes) -> bytes:
    """One gzip member, which can be read without those before it."""
    packer = zlib.compressobj(2, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, when: str) -> bytes:
    name = lambda page: f"<urn:page:{page}>"
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {when}",
            "WARC-Target-URI: " + re.sub(r"[\r\n]", "", url or ""), f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and the payload (None for a revisit)."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda value: None if value is None or "None" in value else int(value[10:-1])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise OSError(f"damaged record {fields['WARC-Record-ID']}")
    return (page(fields["WARC-Record-ID"]), size, digest, fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
            payload.decode() if stored else None)


def _new_file(folder: str, ending: str):
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}.{ending}"
    return name, system.open_output_stream(f"{path}/{name}", compression=None)


class _Reader:
    """Range reads from the files of a folder; the last few stay open."""

    def __init__(self, folder: str):
        self.system, self.path = fs.FileSystem.from_uri(folder)
        self.open: dict = {}

    def read_all(self, name: str) -> bytes:
        with self.system.open_input_file(f"{self.path}/{name}") as f:
            return f.read()

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.system.open_input_file(f"{self.path}/{name}")
        return self.open[name].read_at(length, offset)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each row of `pages` (page_id, url, html) and return the
    captures: key, page_id, file, offset and length.

    Of equal payloads of at least 1000 bytes only that with the largest page_id
    is stored; the others are revisits that refer to it. Rows that repeat that
    page are stored too. A null html is an empty payload; a row without page_id
    is stored unless an equal payload has an id.

    Each task writes a file of its own under a new name. A task that runs again
    writes another file, and only what finished tasks report is in the index.
    """
    ship_package()
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.when(F.octet_length(html) >= LEAST_SHARED, F.sha1(html.cast("binary"))).alias("digest"))
    last = (rows.where("digest is not null").groupBy("digest").agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("n"))
            .where("n > 1").select("digest", "last"))
    rows = (rows.join(last, "digest", "left")
            .select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to")))
    when = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, at = None, None, 0
        whole = lambda x: None if pd.isna(x) else int(x)
        for frame in frames:
            if out is None:
                name, out = _new_file(folder, "warc.gz")
            found = []
            for page_id, url, text, refers_to in frame.itertuples(index=False):
                data = _zipped(_record(whole(page_id), url, text.encode(), whole(refers_to), when))
                out.write(data)
                found.append((url_key(url), whole(page_id), name, at, len(data)))
                at += len(data)
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})
        if out is not None:
            out.close()

    return settle(rows.mapInPandas(write, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort the captures by key and write them as compressed blocks of lines.

    Beside each index file lies its part of the sparse directory: the last key,
    offset and length of every block. Returns the first and last key of each
    file. Captures of one URL may span blocks and files.
    """
    ship_package()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, out, blocks, waiting, first = None, None, [], [], None

        def add(lines: list) -> None:
            data = _zipped("\n".join(map(json.dumps, lines)).encode())
            out.write(data)
            at = blocks[-1][1] + blocks[-1][2] if blocks else 0
            blocks.append((lines[-1][0], at, len(data)))

        for frame in frames:
            if out is None and len(frame):
                name, out = _new_file(folder, "cdx.gz")
                first = frame["key"].iloc[0]
            waiting += [(k, None if pd.isna(p) else int(p), f, int(o), int(n)) for k, p, f, o, n in frame.itertuples(index=False)]
            while len(waiting) >= BLOCK_LINES:
                add(waiting[:BLOCK_LINES])
                del waiting[:BLOCK_LINES]
        if out is None:
            return
        if waiting:
            add(waiting)
        out.close()
        system, path = fs.FileSystem.from_uri(folder)
        with system.open_output_stream(f"{path}/{name}.blocks", compression=None) as directory:
            directory.write(json.dumps(blocks).encode())
        yield pd.DataFrame({"first": [first], "last": [blocks[-1][0]], "file": [name]})

    order = ["key", "page_id", "file", "offset"]
    return settle(captures.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInPandas(write, "first string, last string, file string"), "index")


def look_up(keys: DataFrame, index: DataFrame, folder: str) -> DataFrame:
    """The captures of the URL keys in `keys` (key), found through the index.

    The first and last keys of the index files go to every task; there is one
    pair for each task that wrote them. A key is sent to the files that can hold
    it. There the directory is searched in halves, and only the blocks that can
    hold the key are read and unpacked.
    """
    ship_package()
    files = sorted((r["last"], r["first"], r["file"]) for r in index.collect())

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = []
            for key in frame["key"]:
                i = bisect_left(files, (key,))
                while i < len(files) and files[i][1] <= key:
                    found.append((files[i][2], key))
                    i += 1
            yield pd.DataFrame(found, columns=["index", "key"])

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader, at, blocks, held, lines = _Reader(folder), None, [], None, []
        for frame in frames:
            found = []
            for name, key in frame.itertuples(index=False):
                if name != at:
                    at, held, blocks = name, None, json.loads(reader.read_all(f"{name}.blocks"))
                i = bisect_left(blocks, [key])
                while i < len(blocks):
                    if held != i:
                        data = zlib.decompress(reader.read(name, *blocks[i][1:]), 31)
                        held, lines = i, [json.loads(line) for line in data.decode().split("\n")]
                    start = bisect_left(lines, [key], key=lambda line: line[:1])
                    end = bisect_right(lines, [key], key=lambda line: line[:1])
                    found += lines[start:end]
                    if end < len(lines):
                        break
                    i += 1
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"]).astype({"page_id": "Int64"})

    return (keys.where("key is not null").select("key").distinct().mapInPandas(send, "index string, key string")
            .repartition("index").sortWithinPartitions("index", "key").mapInPandas(find, CAPTURE))


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """The records that `captures` name, each by a read of its own range; stored
    payloads are checked against their digest."""
    ship_package()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = _Reader(folder)
        for frame in frames:
            spots = frame[["file", "offset", "length"]].itertuples(index=False)
            found = [parse_record(zlib.decompress(reader.read(*spot), 31)) for spot in spots]
            yield (pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"])
                   .astype({"page_id": "Int64", "refers_to": "Int64"}))

    return captures.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInPandas(read, FOUND)


def archive(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `pages` to archives with an index, then read every page back through it.

    `folder` is a URI that all executors can write to, by default a new one in
    the session's checkpoint folder. See `write_archives` for odd rows.
    """
    folder = folder or f"{ensure_checkpoint_dir(pages.sparkSession).rstrip('/')}/archives-{uuid.uuid4().hex}"
    captures = write_archives(pages, folder)
    return read_records(look_up(captures.select("key"), write_index(captures, folder), folder), folder)
