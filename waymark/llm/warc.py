"""WARC archives of web pages with a two-level capture index.

Pages are sorted by reversed host and path, so neighbours in the index are
neighbours in the archive. Every task writes one archive file and beside it an
index: compressed blocks of captures, then a sparse directory with the first key
of each block. A lookup finds the file and the block by binary search and reads
just the byte ranges it needs. Files are reached through their file system's own
client, so archives can lie in any store that all executors see.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import run_folder, spread, stored
from waymark.llm.urls import host_of

REVISIT_BYTES = 1000  # smaller payloads are stored again, since a revisit record would save nothing
BLOCK = 256  # captures in an index block


@dataclass(frozen=True)
class Archive:
    """A written archive: its folder and the files with the keys they span, one row per file."""

    folder: str
    files: DataFrame


def capture_key(url: Column) -> Column:
    """``org,example,www)/path?query``: sorts a host beside its subdomains. Null URLs have an empty key."""
    host = F.array_join(F.reverse(F.split(host_of(url), r"\.")), ",")
    return F.when(url.isNull(), "").otherwise(
        F.concat(host, F.lit(")"), F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")))


def _record(row: dict, captured: str) -> bytes:
    """One gzip member with a response record, or a revisit record that holds no payload."""
    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if row["record_type"] == "revisit" else http + payload
    names = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<urn:page:{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Date": captured, "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Target-URI": None if row["url"] is None else json.dumps(row["url"])[1:-1],  # escapes line ends
        "WARC-Refers-To": None if row["refers_to"] is None else f"<urn:page:{row['refers_to']}>",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if row["refers_to"] is not None else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items() if v is not None) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


def _typed(rows: Iterator[dict]) -> Iterator[dict]:
    """Records with their type; a note of what a record refers to comes right before it."""
    place, known = None, {}
    for row in rows:
        if (row["key"], row["page_id"]) != place:
            place, known = (row["key"], row["page_id"]), {}
        if row["is_record"]:
            refers_to = known.get(row["digest"])
            yield row | {"refers_to": refers_to, "record_type": "response" if refers_to is None else "revisit"}
        else:
            known[row["digest"]] = row["refers_to"]


def _parsed(member: bytes) -> dict:
    """A record's fields, checked against its payload digest."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    names = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(names["Content-Length"])].partition(b"\r\n\r\n")
    digest = names["WARC-Payload-Digest"].removeprefix("sha1:")
    if names["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {names['WARC-Record-ID']}")
    number = lambda name: int(i) if (i := names.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    return {
        "page_id": number("WARC-Record-ID"), "record_type": names["WARC-Type"], "payload_digest": digest,
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2]), "refers_to": number("WARC-Refers-To"),
        "payload": payload if names["WARC-Type"] == "response" else None,
    }


def write_archive(pages: DataFrame, folder: str | None = None, captured: str = "2026-01-01T00:00:00Z",
                  page_id: str = "page_id", url: str = "url", html: str = "html") -> Archive:
    """Write every row of ``pages`` as a WARC record below ``folder``, by default a new shared one.

    Of equal payloads of at least ``REVISIT_BYTES`` the largest page id is stored and the
    others refer to it. A null html is an empty payload. Files of tasks that were
    repeated or lost stay unlisted and are never read.
    """
    folder = folder or run_folder(pages.sparkSession, "warc")
    body = F.coalesce(F.col(html), F.lit(""))
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
                        F.sha1(body.cast("binary")).alias("digest"), (F.octet_length(body) >= REVISIT_BYTES).alias("large"),
                        capture_key(F.col(url)).alias("key"))
    first = (rows.filter("large").groupBy(F.col("digest").alias("_digest"))
             .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n")).filter("_n > 1"))
    # Payloads are shuffled once, into the archive's order. What the revisits refer to is
    # found without them and sorted in before their records.
    notes = (rows.filter("large").select("key", "page_id", "digest").join(first, F.col("digest") == F.col("_digest"))
             .filter("page_id != _first").select("key", "page_id", "digest", F.col("_first").alias("refers_to")).distinct())
    both = rows.drop("large").withColumn("is_record", F.lit(True)).unionByName(
        notes.withColumn("is_record", F.lit(False)), allowMissingColumns=True)
    ordered = both.repartitionByRange(spread(pages), "key", "page_id").sortWithinPartitions("key", "page_id", "is_record")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _typed(row for batch in batches for k in range(len(batch)) for row in batch.slice(k, 1).to_pylist())
        first = next(rows, None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        store.create_dir(base, recursive=True)
        name, offset, at, block, directory, last = uuid.uuid4().hex, 0, 0, [], [], first["key"]
        with store.open_output_stream(f"{base}/{name}.warc.gz", compression=None) as archive, \
                store.open_output_stream(f"{base}/{name}.index", compression=None) as index:
            def close_block() -> None:
                nonlocal at, block
                packed = zlib.compress(json.dumps(block).encode())
                index.write(packed)
                directory.append((block[0][0], at, len(packed)))
                at, block = at + len(packed), []

            for row in (r for part in ((first,), rows) for r in part):
                member = _record(row, captured)
                archive.write(member)
                block.append((row["key"], offset, len(member)))
                offset, last = offset + len(member), row["key"]
                if len(block) == BLOCK:
                    close_block()
            if block:
                close_block()
            packed = zlib.compress(json.dumps(directory).encode())
            index.write(packed)
        yield pa.RecordBatch.from_arrays(
            [pa.array([v]) for v in (name, first["key"], last, at, len(packed))],
            ["file", "first_key", "last_key", "directory_at", "directory_bytes"])

    files = ordered.mapInArrow(write, "file string, first_key string, last_key string, directory_at long, directory_bytes long")
    return Archive(folder, stored(files, "warc-files"))


def look_up(archive: Archive, urls: DataFrame, url: str = "url") -> DataFrame:
    """All captures of the given URLs: ``page_id, record_type, payload_digest, payload_bytes, refers_to, payload``.

    Each different URL is looked up once, null like any other; unknown ones give no
    rows. The list of files, one row per task that wrote, is what every task gets;
    the directories stay in the index files.
    """
    folder = archive.folder
    keys = urls.select(capture_key(F.col(url)).alias("key")).distinct()
    files = archive.files
    located = (keys.join(F.broadcast(files), (F.col("key") >= F.col("first_key")) & (F.col("key") <= F.col("last_key")))
               .select("file", "directory_at", "directory_bytes", "key")
               .repartitionByRange(spread(urls), "key", "file").sortWithinPartitions("file", "key"))
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
        wanted = (row for batch in batches for row in batch.to_pylist())
        for (name, at, size), group in groupby(wanted, lambda r: (r["file"], r["directory_at"], r["directory_bytes"])):
            with store.open_input_file(f"{base}/{name}.index") as index, \
                    store.open_input_file(f"{base}/{name}.warc.gz") as records:
                part = lambda source, start, length: source.read_at(length, start)
                directory = json.loads(zlib.decompress(part(index, at, size)))
                starts, found, waiting = [entry[0] for entry in directory], [], 0
                number, block, block_keys = -1, [], []
                for key in (row["key"] for row in group):
                    # a key can begin in the block before the first one that starts with it
                    for k in range(max(bisect_left(starts, key) - 1, 0), bisect_right(starts, key)):
                        if k != number:
                            number, block = k, json.loads(zlib.decompress(part(index, *directory[k][1:])))
                            block_keys = [capture[0] for capture in block]
                        for _, start, length in block[bisect_left(block_keys, key):bisect_right(block_keys, key)]:
                            found.append(_parsed(part(records, start, length)))
                            waiting += found[-1]["payload_bytes"] + 100
                            if waiting > 8_000_000:
                                yield pa.RecordBatch.from_pylist(found, schema)
                                found, waiting = [], 0
                if found:
                    yield pa.RecordBatch.from_pylist(found, schema)

    return located.mapInArrow(read, "page_id long, record_type string, payload_digest string, payload_bytes long, "
                                    "refers_to long, payload binary")
