"""Removal of long byte strings that occur more than once anywhere in a corpus.

Every window of ``LENGTH`` bytes has an anchor: the string of ``ANCHOR`` bytes in it
with the smallest hash. The anchor depends on the window's bytes alone, so equal
windows have equal anchors and only texts that share one need comparing. Windows in
a row mostly share theirs, and such a run is compared as a whole. Window by window
is needed only where a repeated passage begins or ends; there, neighbouring windows
travel as one block, since they share most of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.tables import stored

LENGTH = 400
ANCHOR = 64
BLOCK = 16  # neighbouring windows that are sent together
CHUNK = 1 << 20  # bytes hashed together; longer texts overlap from chunk to chunk

_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256).astype(np.uint64)


def _powers(base: int) -> np.ndarray:
    powers = np.full(CHUNK + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Hashes:
    """64-bit hashes of any substrings of up to ``CHUNK`` bytes, from one running sum."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * POWERS[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        x = (self.sums[ends] - self.sums[starts]) * INVERSES[starts]
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))

    def all(self, length: int) -> np.ndarray:
        starts = np.arange(len(self.sums) - length)
        return self(starts, starts + length)


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbouring values, from minima within blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(back[:n - width + 1], ahead[width - 1:n])


def anchored_runs(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same anchor: text number, first and last window, anchor and run hash.

    All ``texts`` together have at most ``CHUNK`` bytes and each at least ``LENGTH``.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    begins = np.cumsum(sizes) - sizes
    hashes = Hashes(data)
    low = np.uint64(CHUNK - 1)  # the place breaks ties, leftmost first
    marked = hashes.all(ANCHOR) & ~low | np.arange(len(data) - ANCHOR + 1, dtype=np.uint64)
    anchors = (smallest(marked, LENGTH - ANCHOR + 1) & low).astype(np.int64)
    windows = np.ones(len(anchors), bool)
    for end in (begins + sizes)[:-1]:
        windows[end - LENGTH + 1:end] = False  # these would reach into the next text
    windows = np.flatnonzero(windows)
    new = np.flatnonzero(np.r_[True, np.diff(anchors[windows]) != 0])
    first, last = windows[new], windows[np.r_[new[1:], len(windows)] - 1]
    at = anchors[first]
    run = hashes(first, last + LENGTH) + (at - first).astype(np.uint64) * np.uint64(_BASE)
    of = np.searchsorted(begins, first, side="right") - 1
    return of, first - begins[of], last - begins[of], hashes(at, at + ANCHOR), run


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def pieces() -> Iterator[tuple[int, int, int, bytes]]:
        for batch in batches:
            for key, check, text in zip(*(batch.column(c) for c in ("id", "check", "text"))):
                data = text.as_py().encode("utf-8", "surrogatepass")
                for start in range(0, len(data) - LENGTH + 1, CHUNK - LENGTH + 1):
                    yield key.as_py(), check.as_py(), start, data[start:start + CHUNK]

    def runs(group: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        of, first, last, anchor, run = anchored_runs([data for *_, data in group])
        ids, checks, starts = (np.array([piece[k] for piece in group], np.int64)[of] for k in range(3))
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (ids, checks, first + starts, last + starts, anchor.view(np.int64), run.view(np.int64))],
            ["id", "check", "first", "last", "anchor", "run"])

    group, size = [], 0
    for piece in pieces():
        if size + len(piece[-1]) > CHUNK:
            yield runs(group)
            group, size = [], 0
        group.append(piece)
        size += len(piece[-1])
    if group:
        yield runs(group)


def blocks(region: np.ndarray, windows: int, anchor: int) -> tuple[np.ndarray, ...]:
    """The windows of one run in blocks by their distance from the anchor.

    ``region`` holds the run's bytes and ``anchor`` is the hash of its anchor. Per block:
    its first window, that window's distance, the hash of the bytes that all windows of a
    full block share, and the bytes around these, from where the first window begins to
    where the last one ends.
    """
    hashes = Hashes(region)
    places = np.arange(windows - 1, LENGTH - ANCHOR + 1)
    at = places[np.argmax(hashes(places, places + ANCHOR) == np.uint64(anchor & 0xFFFFFFFFFFFFFFFF))]
    number = np.arange(at // BLOCK, (at - windows + 1) // BLOCK - 1, -1)
    first = np.maximum(at - number * BLOCK - BLOCK + 1, 0)
    last = np.minimum(at - number * BLOCK, windows - 1)
    inner, end = at - number * BLOCK, at - number * BLOCK + LENGTH - BLOCK + 1
    shared = hashes(inner, end) + number.astype(np.uint64) * np.uint64(_BASE)
    around = [region[f:i].tobytes() + region[e:n + LENGTH].tobytes() for f, i, e, n in zip(first, inner, end, last)]
    return first, at - first, shared.view(np.int64), around


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of the runs that are listed with each text."""
    for batch in batches:
        for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            data = np.frombuffer(row["text"].encode("utf-8", "surrogatepass"), np.uint8)
            found = [blocks(data[r["first"]:r["last"] + LENGTH], r["last"] - r["first"] + 1, r["anchor"]) for r in row["runs"]]
            sizes = [len(f[0]) for f in found]
            column = lambda name: np.repeat(np.array([r[name] for r in row["runs"]], np.int64), sizes)
            first, distance, shared = (np.concatenate([f[k] for f in found]) for k in range(3))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(first), row["id"], np.int64)), pa.array(np.full(len(first), row["check"], np.int64)),
                 pa.array(column("first") + first), pa.array(distance.astype(np.int32)), pa.array(shared),
                 pa.array([x for f in found for x in f[3]], pa.binary()), pa.array(column("copies") == 1)],
                ["id", "check", "first", "distance", "shared", "around", "single"])


def repeated_spans(texts: DataFrame) -> DataFrame:
    """``id, check, first, end``: byte ranges of ``texts (id, check, text)`` covered by repeated windows.

    Joining the result with all columns of ``texts`` by ``id`` and ``check`` shuffles the texts no second time.
    """
    keys = "id long, check long, first long, "
    long = texts.filter(F.octet_length("text") >= LENGTH)
    runs = stored(long.mapInArrow(_find_runs, keys + "last long, anchor long, run long"), "runs")
    different = runs.groupBy("anchor", "run").agg(F.count("*").alias("copies"),
                                                  F.min(F.struct("id", "check", "first", "last")).alias("one"))
    different = stored(different.withColumn("_runs", F.count("*").over(Window.partitionBy("anchor")))
                       .filter("copies > 1 or _runs > 1"), "runs-to-compare")

    whole = different.filter("copies > 1").select(F.col("anchor").alias("_anchor"), F.col("run").alias("_run"))
    equal = runs.join(whole, (F.col("anchor") == F.col("_anchor")) & (F.col("run") == F.col("_run")), "left_semi")

    # runs that share an anchor but differ somewhere: one of each kind, window by window
    listed = (different.filter("_runs > 1").groupBy(F.col("one.id").alias("_id"), F.col("one.check").alias("_check"))
              .agg(F.collect_list(F.struct("one.first", "one.last", "anchor", "copies")).alias("runs")))
    # every row and column takes part, so that Spark can use this shuffle of the texts again
    again = texts.join(listed, (F.col("id") == F.col("_id")) & (F.col("check") == F.col("_check"))).dropDuplicates(["id", "check"])
    parts = again.mapInArrow(_cut_blocks, keys + "distance int, shared long, around binary, single boolean")
    alike = parts.withColumn("_n", F.count("*").over(Window.partitionBy("shared"))).filter("_n > 1")
    # a window is its block's shared bytes, its distance and the other bytes that it covers
    windows = alike.select("id", "check", "first", "distance", "shared", "around", "single",
                           F.explode(F.expr(f"sequence(0, octet_length(around) - {BLOCK - 1})")).alias("k"))
    same = Window.partitionBy("shared", F.col("distance") - F.col("k"), F.expr(f"substring(around, k + 1, {BLOCK - 1})"))
    partly = (windows.withColumn("_n", F.count("*").over(same)).filter("_n > 1 and single")
              .select("id", "check", (F.col("first") + F.col("k")).alias("first")))
    return equal.select("id", "check", "first", (F.col("last") + LENGTH).alias("end")).unionAll(
        partly.select("id", "check", "first", (F.col("first") + LENGTH).alias("end")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                        ("kept_sha256", pa.string()), ("kept", pa.binary())])
    for batch in batches:
        rows, size = [], 0
        for row in (r for k in range(len(batch)) for r in batch.slice(k, 1).to_pylist()):
            data, parts, end, n = row["text"].encode("utf-8", "surrogatepass"), [], 0, 0
            for first, last in sorted((s["first"], s["end"]) for s in row["spans"] or []):
                if first > end or not n:
                    parts.append(data[end:first])
                    n += 1
                end = max(end, last)
            kept = b"".join([*parts, data[end:]])
            rows.append((row["doc_id"], len(data), len(data) - len(kept), n, hashlib.sha256(kept).hexdigest(), kept))
            size += len(kept)
            if size > 8_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``.

    A byte is removed if any string of ``LENGTH`` bytes that covers it also starts
    elsewhere, in the same text or another. ``kept`` has the remaining bytes. Null
    texts are empty, and shorter texts than ``LENGTH`` stay whole. Repeated rows are
    copies of each other.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(doc_id).cast("long"), F.lit(-1)).alias("id"),
                       F.xxhash64(body).alias("check"), body.alias("text"))
    spans = (repeated_spans(rows).groupBy(F.col("id").alias("_id"), F.col("check").alias("_check"))
             .agg(F.collect_list(F.struct("first", "end")).alias("spans")))
    return (rows.join(spans, (F.col("id") == F.col("_id")) & (F.col("check") == F.col("_check")), "left")
            .select("doc_id", "text", "spans")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
