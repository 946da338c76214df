"""Near-duplicate documents by MinHash, and their groups as connected components.

Each document's word shingles are reduced to many universal hash minima. Documents
that agree in a whole band of minima meet in a bucket, where each is compared with
the first one only. One bit of every minimum is a signature: pairs whose
signatures differ too much are left out, and the others are confirmed on the full
shingle sets, which are made again from the texts of these documents only. Confirmed
links are joined to components, first in blocks and then, if there are several, by
alternating large-star and small-star steps.

What these buckets miss is then found exactly. Documents that are somewhat alike form
families, and inside a family the full sets of all different components are compared.
Elsewhere, similar sets must share some of their rarest shingles, so documents that
share enough of them are confirmed too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import bitmap, discard, in_bitmap, spread, stored

# A pair of similarity 0.8 shares no band in 12 of 1,000 cases; one of 0.5 shares one in 9 of 100.
BANDS, ROWS = 24, 8
DIFFERENT_BITS = 40  # of 192: five standard deviations above what a similarity of 0.8 gives
FAMILY_BITS = 60  # of 192: two standard deviations above what a similarity of 0.5 gives
DIFFERENT_SIGNS = 22  # of the signature's first 64 bits; similar sets exceed it in 1 of 100 million cases

COUNTERS = 1 << 20  # shingles are counted by a part of their hash
BLOCK = 1_000_000  # shingles of a family that one task compares with as many others, about
BLOCKS = 30  # larger families aren't compared throughout but left to their rarest shingles
SPLIT = 5_000  # so many sets with one shingle are compared by one task
PAIRS = 2_000_000  # compared at a time
TOGETHER = 4_000_000  # shingles that one task compares, about
EDGES = 500_000  # links that one task joins to components

_RANDOM = np.random.default_rng(20240229)  # every worker draws the same hash functions
FACTORS = _RANDOM.integers(0, 1 << 31, BANDS * ROWS).astype(np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
SHIFTS = _RANDOM.integers(0, 1 << 32, BANDS * ROWS).astype(np.uint32)[:, None]
PLACES = _RANDOM.integers(0, 1 << 63, 64).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles, A-Z in lower case.

    A text with fewer words gives one shingle of all of them; without words, none.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes split at ASCII blanks only
    if not parts:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(parts, object), categorize=False)
    n = min(words, len(hashes))
    summed = np.full(len(hashes) - n + 1, n, np.uint64)
    for k in range(n):
        summed += hashes[k:len(hashes) - n + 1 + k] * PLACES[k]
    return np.unique(_mixed(summed))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash function over a set of 32-bit hashes."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(hashes), 512):  # blocks that stay in the processor's cache
        np.minimum(least, (hashes[None, start:start + 512] * FACTORS + SHIFTS).min(1), out=least)
    return least


def _last(n: np.ndarray, percent: int) -> np.ndarray:
    """How many of a set's ``n`` shingles, the most frequent ones, similar sets may have in common alone."""
    return -(-percent * n // 100) - 1


def _lists(values: np.ndarray, sizes: np.ndarray | list[int]) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes, dtype=np.int64)], pa.int32()), pa.array(values))


def _keyed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id, key, text``; rows with the same id and text have the same key."""
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")


def _frequencies(rows: DataFrame, words: int) -> np.ndarray:
    """How many documents have a shingle of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for value in batch.column("text"):
                places = (shingles(value.as_py(), words) >> np.uint64(32)).astype(np.int64) % COUNTERS
                np.add.at(table, places, 1)
        at = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(table[at])], ["at", "n"])

    counts = rows.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(COUNTERS, np.int64)
    table[counts["at"].to_numpy()] = counts["n"].to_numpy()
    return table


def sketches(rows: DataFrame, words: int, percent: int, frequencies: Broadcast) -> DataFrame:
    """Per row: ``doc_id, key, n_shingles, same_set, bands, signature, first_ones``.

    ``same_set`` is equal for equal shingle sets, ``bands`` has a key for each band of
    minima and ``signature`` a bit of each. ``first_ones`` are the set's rarest shingles,
    all but those that similar sets may have in common alone, with 32 bits of each.
    """
    number = np.arange(BANDS, dtype=np.uint64)[None, :]

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                digests, least, rare, sizes = [], [], [], []
                for value in batch.column("text"):
                    full = shingles(value.as_py(), words)
                    short = (full >> np.uint64(32)).astype(np.uint32)
                    digests.append(hashlib.blake2b(full.tobytes(), digest_size=16).digest() if len(full) else None)
                    least.append(minima(short))
                    order = np.lexsort((short, frequencies.value[short % np.uint32(COUNTERS)]))
                    rare.append(short[order[:len(short) - _last(len(short), percent)]] if len(short) else short)
                    sizes.append(len(full))
                table = np.stack(least).astype(np.uint64).reshape(-1, BANDS, ROWS)
                keys = _mixed((table * PLACES[:ROWS]).sum(2, dtype=np.uint64) + number * PLACES[ROWS])
                bits = np.packbits(np.stack(least) & np.uint32(1), axis=1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                    _lists(keys.view(np.int64).ravel(), [BANDS] * len(sizes)),
                    _lists(bits.view(np.int64).ravel(), [BANDS * ROWS // 64] * len(sizes)),
                    _lists(np.concatenate(rare).view(np.int32), [len(r) for r in rare]),
                ], ["doc_id", "key", "n_shingles", "same_set", "bands", "signature", "first_ones"])

    return rows.mapInArrow(sketch, "doc_id long, key long, n_shingles long, same_set binary, bands array<long>, "
                                   "signature array<long>, first_ones array<int>")


def alike(pairs: DataFrame, nodes: DataFrame, bits: int) -> DataFrame:
    """The pairs whose signatures differ in at most ``bits`` bits."""
    side = lambda name: nodes.select(F.col("node").alias(name), F.col("signature").alias(f"_{name}"))
    differ = sum(F.bit_count(F.col("_a")[k].bitwiseXOR(F.col("_b")[k])) for k in range(BANDS * ROWS // 64))
    return pairs.join(side("a"), "a").join(side("b"), "b").filter(differ <= bits).select("a", "b")


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Distinct pairs ``a < b`` of each node and the first one of every bucket that it is in, if they may be of one family."""
    rows = nodes.select("node", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("node").alias("_one"), F.count("*").alias("_n"))
    met = rows.join(shared.filter("_n > 1").select("band", "_one"), "band").filter("node != _one")
    return alike(met.select(F.col("_one").alias("a"), F.col("node").alias("b")).distinct(), nodes, FAMILY_BITS)


def full_sets(wanted: DataFrame, nodes: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """``node, shingles`` of the ``wanted`` nodes, made from their texts and stored."""
    ends = wanted.select(F.col("node").alias("_end")).distinct()
    wanted = stored(nodes.join(ends, F.col("node") == F.col("_end"), "left_semi").select(
        "node", F.col("doc_id").alias("_id"), F.col("key").alias("_key")), "ends")
    known = rows.sparkSession.sparkContext.broadcast(bitmap(wanted, "_key"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            there = np.flatnonzero(in_bitmap(known.value, whole.column("key").to_numpy()))
            for start in range(0, len(there), 500):
                batch = whole.take(pa.array(there[start:start + 500]))
                full = [shingles(value.as_py(), words) for value in batch.column("text")]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), _lists(
                    np.concatenate(full).view(np.int64), [len(s) for s in full])], ["doc_id", "key", "shingles"])

    made = rows.mapInArrow(sets, "doc_id long, key long, shingles array<long>")
    full = stored(made.join(wanted, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")))
                  .dropDuplicates(["node"]).select("node", "shingles"), "full-sets")
    discard(wanted)
    known.destroy()
    return full


def confirmed(pairs: DataFrame, nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full sets have a similarity of at least ``percent``, stored."""
    pairs = stored(pairs, "pairs")
    full = full_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")), nodes, rows, words)
    side = lambda name: full.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    shared = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - shared
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b").filter(100 * shared >= percent * union).select("a", "b"), "links")
    discard(pairs, full)
    return links


def smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links ``a, b`` that reach a smaller one, and the smallest that each of them reaches."""
    nodes, at = np.unique(np.r_[a, b], return_inverse=True)
    a, b, least = at[:len(a)], at[len(a):], np.arange(len(nodes))
    while len(apart := np.flatnonzero(least[a] != least[b])):
        a, b = a[apart], b[apart]
        np.minimum.at(least, np.maximum(least[a], least[b]), np.minimum(least[a], least[b]))
        while (least != least[least]).any():
            least = least[least]
    higher = np.flatnonzero(nodes[least] != nodes)
    return nodes[higher], nodes[least[higher]]


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges (a, b)``; a component is named by its smallest node.

    Blocks of ``EDGES`` links are joined by one task each. If there are several blocks,
    large-star links each node's larger neighbours to its smallest one and small-star the
    smaller ones, and blocks follow again until one star per component is left. Both stars
    work on minima that are combined before the shuffle, so a large star is no large group.
    """
    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), EDGES):
                part = batch.slice(start, EDGES)
                if size + len(part) > EDGES:
                    yield ends(block)
                    block, size = [], 0
                block.append(part)
                size += len(part)
        if block:
            yield ends(block)

    def ends(block: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b = (np.concatenate([part.column(name).to_numpy() for part in block]) for name in ("a", "b"))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in smallest_linked(a, b)], ["a", "b"])

    def star(edges: DataFrame, larger: bool) -> DataFrame:
        ends = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else \
            edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        linked = ends.join(least, "a")
        if larger:
            linked = linked.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            linked = linked.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
                least.select("a", F.col("least").alias("b")))
        return linked.filter("a != b").distinct()

    def unsettled(edges: DataFrame) -> int:
        """How many nodes have several links, one of them to a smaller node."""
        ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up")).unionAll(edges.select("b", F.lit(0)))
        return ends.groupBy("node").agg(F.max("up").alias("up"), F.count("*").alias("n")).filter("up = 1 and n > 1").count()

    edges = stored(edges.select("a", "b"), "edges")
    while True:
        n = edges.count()
        old, edges = edges, stored(edges.coalesce(n // EDGES + 1).mapInArrow(joined, "a long, b long"), "stars")
        discard(old)
        if n <= EDGES or not unsettled(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        old, edges = edges, stored(star(star(edges, True), False), "stars")
        discard(old)


def family_members(nodes: DataFrame, found: DataFrame, families: DataFrame) -> DataFrame:
    """``node, component, family, blocks`` for every node of ``families``, stored.

    ``blocks`` is the number of parts in which a family's sets are compared: 0 if all are in one
    component already, null if the family is too large.
    """
    side = lambda groups, name: groups.select(F.col("node").alias(f"_{name}"), F.col("component").alias(name))
    members = nodes.select("node", "n_shingles").join(side(families, "family"), F.col("node") == F.col("_family")).join(
        side(found, "component"), F.col("node") == F.col("_component"), "left").withColumn("component", F.coalesce("component", "node"))
    sizes = members.groupBy(F.col("family").alias("_of")).agg(
        F.ceil(F.sum("n_shingles") / BLOCK).cast("int").alias("_blocks"), (F.min("component") == F.max("component")).alias("_one"))
    return stored(members.join(sizes, F.col("family") == F.col("_of")).select(
        "node", "component", "family", F.when(F.col("_one"), 0).when(F.col("_blocks") <= BLOCKS, F.col("_blocks")).alias("blocks")), "members")


def family_links(members: DataFrame, nodes: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Similar sets ``a < b``, a pair for every two components of a family that have such sets, stored.

    All sets of different components are compared, those of two blocks of a family by one task.
    """
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("block", "ascending"), ("component", "ascending")]).combine_chunks()
        node, group, block = (table[name].to_numpy() for name in ("node", "component", "block"))
        lists = table["shingles"].combine_chunks()
        size = pc.list_value_length(lists).to_numpy().astype(np.int64)
        start = np.r_[0, np.cumsum(size)]
        values, place = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        mine, made = np.zeros(len(values), np.uint8), [np.zeros((4, 0), np.int64)]
        for k in range(len(node)):
            other = key[1].as_py() + key[2].as_py() - block[k]
            low, high = np.searchsorted(block, other), np.searchsorted(block, other, "right")
            low += np.searchsorted(group[low:high], group[k], "right")  # each pair once
            if low < high:
                mine[place[start[k]:start[k + 1]]] = 1
                shared = np.add.reduceat(mine[place[start[low]:start[high]]], start[low:high] - start[low], dtype=np.int64)
                mine[place[start[k]:start[k + 1]]] = 0
                linked = low + np.flatnonzero(100 * shared >= percent * (size[low:high] + size[k] - shared))
                linked = linked[np.unique(group[linked], return_index=True)[1]]
                made.append(np.stack([np.minimum(node[linked], node[k]), np.maximum(node[linked], node[k]),
                                      np.full(len(linked), group[k]), group[linked]]))
        pairs = np.concatenate(made, 1)
        a, b = pairs[:2, np.unique(pairs[2:], axis=1, return_index=True)[1]]
        return pa.table([a, b], ["a", "b"])

    apart = members.filter("blocks > 0")
    full = full_sets(apart, nodes, rows, words)
    dealt = apart.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn(
        "_other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "family", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right"), "block", "component",
        F.col("node").alias("_node"))
    links = stored(dealt.join(full, F.col("_node") == F.col("node")).select(
        "family", "left", "right", "block", "component", "node", "shingles").groupBy("family", "left", "right").applyInArrow(
        compare, "a long, b long"), "family-links")
    discard(full)
    return links


def _cross_pairs(shingle: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of rows with the same shingle and different groups; rows are sorted by both."""
    n = len(shingle)
    new = np.r_[True, shingle[1:] != shingle[:-1]]
    ends = lambda first: np.repeat(np.r_[np.flatnonzero(first)[1:], n], np.diff(np.r_[np.flatnonzero(first), n]))
    after = ends(new | np.r_[True, group[1:] != group[:-1]])
    others = ends(new) - after
    total = np.r_[0, np.cumsum(others)]
    start = 0
    while start < n:
        stop = max(start + 1, int(np.searchsorted(total, total[start] + PAIRS, "right")) - 1)
        count = others[start:stop]
        left = np.repeat(np.arange(start, stop), count)
        yield left, np.arange(len(left)) - np.repeat(total[start:stop] - total[start], count) + after[left]
        start = stop


def missing_pairs(nodes: DataFrame, found: DataFrame, percent: int, frequencies: Broadcast) -> DataFrame:
    """All pairs ``a < b`` of different groups in ``found`` that can have a similarity of ``percent``.

    Two similar sets share at least ``need`` of their first ones, which follows from their
    sizes. Only pairs that do, and whose signatures are alike, are returned. Shingles are dealt to as many tasks as keep
    each of them small, and sets with a frequent shingle are compared by several.
    """
    total = nodes.agg(F.sum(F.size("first_ones"))).first()[0] or 0
    slots = max(spread(nodes), total // TOGETHER)

    def tasks(shingle: np.ndarray) -> np.ndarray:
        return np.clip(frequencies.value[shingle % COUNTERS] // SPLIT + 1, 1, slots)

    def home(shingle: np.ndarray) -> np.ndarray:
        return (_mixed(shingle.astype(np.uint64) * PLACES[0]) % np.uint64(slots)).astype(np.int64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("first_ones")
            shingle = lists.flatten().to_numpy().view(np.uint32).astype(np.int64)
            owner = np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
            times = tasks(shingle)
            turn = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
            shingle, owner = np.repeat(shingle, times), np.repeat(owner, times)
            slot = (home(shingle) + turn) % slots
            order = np.lexsort((owner, slot))
            shingle, owner, slot = shingle[order], owner[order], slot[order]
            runs = np.flatnonzero(np.r_[True, (slot[1:] != slot[:-1]) | (owner[1:] != owner[:-1])][:len(slot)])
            parts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]][:len(slot)])
            lists = lambda values, ends: pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            ends = np.r_[np.searchsorted(runs, parts), len(runs)]
            of = lambda name: batch.column(name).to_numpy()[owner[runs]]
            yield pa.RecordBatch.from_arrays([
                pa.array(slot[parts], pa.int64()), lists(of("node"), ends), lists(of("component"), ends),
                lists(of("sign"), ends), lists(of("n_shingles").astype(np.int32), ends),
                lists(np.diff(np.r_[runs, len(slot)]).astype(np.int32), ends),
                lists(shingle.astype(np.uint32).view(np.int32), np.r_[parts, len(slot)]),
            ], ["slot", "nodes", "groups", "signs", "sizes", "runs", "firsts"])

    def compare(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in rows[name].chunks])
        node, group, sign, size, runs = (flat(name) for name in ("nodes", "groups", "signs", "sizes", "runs"))
        size, owner = size.astype(np.int64), np.repeat(np.arange(len(node)), runs)
        shingle = flat("firsts").view(np.uint32).astype(np.int64)
        order = np.lexsort((group[owner], shingle))
        shingle, owner = shingle[order], owner[order]
        times = tasks(shingle)
        turn = (key[0].as_py() - home(shingle)) % slots
        made = [(np.zeros(0, np.int64),) * 4]
        for left, right in _cross_pairs(shingle, group[owner]):
            alike = np.bitwise_count((sign[owner[left]] ^ sign[owner[right]]).view(np.uint64)) <= DIFFERENT_SIGNS
            left, right = left[alike], right[alike]
            x, y = node[owner[left]], node[owner[right]]
            n, m = size[owner[left]], size[owner[right]]
            mine = (100 * np.minimum(n, m) >= percent * np.maximum(n, m)) & ((x ^ y) % times[left] == turn[left])
            need = -(-percent * (n + m) // (100 + percent)) - _last(np.maximum(n, m), percent)
            pairs, counts = np.unique(np.stack([np.minimum(x, y)[mine], np.maximum(x, y)[mine], need[mine]]), axis=1, return_counts=True)
            made.append((*pairs, counts))
        return pa.table([np.concatenate(c) for c in zip(*made)], ["a", "b", "need", "shared"])

    grouped = nodes.join(found.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.col("signature")[0].alias("sign"), "n_shingles", "first_ones")
    dealt = grouped.mapInArrow(deal, "slot long, nodes array<long>, groups array<long>, signs array<long>, "
                                     "sizes array<int>, runs array<int>, firsts array<int>")
    pairs = dealt.groupBy("slot").applyInArrow(compare, "a long, b long, need long, shared long")
    return pairs.groupBy("a", "b", "need").agg(F.sum("shared").alias("shared")).filter("shared >= need").select("a", "b")


def _grouped(docs: DataFrame, words: int, percent: int, doc_id: str, text: str) -> DataFrame:
    """``doc_id, key, n_shingles, first_id, first_key`` for every row: the last two name the row that stays of its group."""
    rows = _keyed(docs, doc_id, text)
    frequencies = rows.sparkSession.sparkContext.broadcast(_frequencies(rows, words))
    sketched = stored(sketches(rows, words, percent, frequencies), "sketches")
    # equal sets count as one while linking; the row with the smallest id stands for them
    order = [F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"]
    same = sketched.filter("n_shingles > 0").groupBy("same_set").agg(
        F.min(F.struct(*order, "n_shingles", "bands", "signature", "first_ones")).alias("one"))
    nodes = stored(same.select(F.monotonically_increasing_id().alias("node"), "same_set", "one.*"), "nodes")

    close = stored(candidate_pairs(nodes), "close-pairs")
    links = confirmed(alike(close, nodes, DIFFERENT_BITS), nodes, rows, words, percent)
    first_found = stored(components(links), "groups")
    members = family_members(nodes, first_found, components(close))
    related = family_links(members, nodes, rows, words, percent)
    # sets of one family are compared by now, unless it is too large
    done = members.select("node", F.when(F.col("blocks").isNull(), F.col("component")).otherwise(F.col("family")).alias("component"))
    missed = confirmed(missing_pairs(nodes, done, percent, frequencies), nodes, rows, words, percent)
    found = components(links.unionAll(related).unionAll(missed))

    member = nodes.select("node", F.col("same_set").alias("_set"), F.struct(*order).alias("one"))
    member = member.join(found.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").withColumn(
        "component", F.coalesce("component", "node"))
    first = member.groupBy(F.col("component").alias("_component")).agg(F.min("one").alias("first"))
    sets = stored(member.join(first, F.col("component") == F.col("_component")).select("_set", "first"), "sets")
    slim = stored(sketched.select("doc_id", "key", "n_shingles", "same_set"), "rows")
    discard(sketched, nodes, close, links, first_found, members, related, missed)
    return slim.join(sets, F.col("same_set") == F.col("_set"), "left").select(
        "doc_id", "key", "n_shingles", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("first_id"),
        F.coalesce("first.key", "key").alias("first_key"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row.

    Documents are linked if their shingle sets' similarity is at least ``percent``;
    ``component_id`` is the smallest id that links reach and its document is kept.
    Texts that are null or have no words link to nothing and are kept. A row without an
    id is kept only if nothing with an id is linked to it. Of different linked texts with
    the same id one stays, and repeated rows stay or go together. Very long texts are
    read whole, one at a time. ``docs`` is read several times and must not change.
    """
    return _grouped(docs, words, percent, doc_id, text).select(
        "doc_id", "n_shingles", F.col("first_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("key") == F.col("first_key"))).alias("kept"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps, with all their columns."""
    gone = _grouped(docs, words, percent, doc_id, text).filter(
        ~F.col("doc_id").eqNullSafe(F.col("first_id")) | (F.col("key") != F.col("first_key"))).select("doc_id", "key").distinct()
    gone, rows = gone.alias("_gone"), docs.alias("_rows")
    same = F.col(f"_rows.{doc_id}").cast("long").eqNullSafe(F.col("_gone.doc_id"))
    key = F.xxhash64(F.col(f"_rows.{doc_id}").cast("long"), F.col(f"_rows.{text}"))
    return rows.join(gone, same & (key == F.col("_gone.key")), "left_anti")
