"""Which tokens of two vocabularies stand for each other, over whole texts and a whole corpus.

Two tokenizations of a text have some token ends in common. These are found by divide
and conquer: of an interval, the common end nearest to its middle is located by
bisection and both halves are searched alike. Intervals without one are groups: their
tokens cover the same bytes. All intervals of many texts are searched at once.

Tokens of a group are linked. How many documents hold a link between two ids is
counted in blocks of documents, so that each block sends a pair of ids only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm import tokens
from waymark.llm.tables import stored

BLOCK_CHARS = 3_000_000  # texts that are aligned together, about
LARGE = 10_000  # links in a group from which on its different ids are paired instead of its tokens


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the values of ``a`` that ``b`` has too. Both are sorted and end alike."""
    shared = np.zeros(len(a), bool)
    shared[-1:] = True
    low, high, tried = np.zeros(1, np.int64), np.full(1, len(a) - 1), np.zeros(1, np.int64)
    while True:
        middle = (low + high) // 2
        left = tried <= np.maximum(2 * (middle - low) - 1, 2 * (high - 1 - middle))
        low, high, tried, middle = low[left], high[left], tried[left], middle[left]
        if not len(low):
            return np.flatnonzero(shared)
        step, below = (tried + 1) // 2, tried % 2 == 1  # from the middle outwards, below and above in turn
        at = np.where(below, middle - step, middle + step)
        ends = a[np.clip(at, 0, len(a) - 1)]
        found = (at >= low) & (at < high) & (b[np.searchsorted(b, ends)] == ends)
        shared[at[found]] = True
        rest = ~found
        one, other = np.where(below, at, middle - step)[found], np.where(below, middle + step, at + 1)[found]
        low, high, tried = (np.concatenate(x) for x in (
            (low[rest], low[found], other), (high[rest], one, high[found]),
            (tried[rest] + 1, np.zeros(2 * len(one), np.int64))))


def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Every id's decimal digits from the left, and their number."""
    texts = np.array([str(i) for i in range(size)], "S")
    return np.pad(texts.view(np.uint8).reshape(size, -1), ((0, 0), (0, 1))), np.char.str_len(texts).astype(np.int64)


class Vocabulary:
    """A tokenizer with the bytes that each of its tokens stands for."""

    def __init__(self, path: str):
        self.encoder = tokens.encoder(path, plain=True)
        self.bytes = tokens.token_bytes(self.encoder)
        self.sizes = np.array([len(x) for x in self.bytes])
        self.digits, self.n_digits = _digits(len(self.bytes))

    def encode(self, parts: list[str]) -> list[np.ndarray | None]:
        """The parts' ids, or null where the tokens' bytes aren't a space and the part."""
        ids = self.encoder.batch(parts if self.encoder.pieces else [" " + part for part in parts])
        return [np.array(i, np.int64) if b"".join(map(self.bytes.__getitem__, i)) == b" " + part.encode() else None
                for i, part in zip(ids, parts)]


def _written(a: Vocabulary, b: Vocabulary, ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray
             ) -> tuple[bytes, np.ndarray]:
    """The groups as text ``a1,a2|b1;``, and where each group begins in it."""
    ends_a, ends_b = np.cumsum(n_a), np.cumsum(n_b)
    table = np.zeros((len(ids_a) + len(ids_b), max(a.digits.shape[1], b.digits.shape[1])), np.uint8)
    sizes = np.zeros(len(table), np.int64)
    for own, ids, n, before, last in ((a, ids_a, n_a, ends_b - n_b, b"|"), (b, ids_b, n_b, ends_a, b";")):
        place = np.arange(len(ids)) + np.repeat(before, n)
        table[place, :own.digits.shape[1]] = own.digits[ids]
        sizes[place] = own.n_digits[ids]
        mark = np.full(len(ids), ord(","), np.uint8)
        mark[np.cumsum(n) - 1] = ord(last)
        table[place, own.n_digits[ids]] = mark
    starts = np.r_[0, np.cumsum(sizes + 1)]
    return table[np.arange(table.shape[1]) <= sizes[:, None]].tobytes(), starts[np.r_[0, ends_a + ends_b]]


def _weighted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys with their summed times."""
    order = np.argsort(keys, kind="stable")
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


def linked_pairs(part: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray,
                 size_b: int) -> tuple[np.ndarray, np.ndarray]:
    """Different ``part * 2^36 + a * size_b + b`` of all linked tokens, and how often each occurs.

    ``part`` numbers each group's text. In a large group equal tokens are paired once.
    """
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE
    count = np.where(large, 0, n_a * n_b)
    within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    width = np.repeat(n_b, count)
    a, b = ids_a[np.repeat(first_a, count) + within // width], ids_b[np.repeat(first_b, count) + within % width]
    keys, times = np.unique((np.repeat(part, count) << 36) + a * size_b + b, return_counts=True)
    if large.any():
        keys, times = [keys], [times]
        for g in np.flatnonzero(large):
            (x, n), (y, m) = (np.unique(ids[f:f + k], return_counts=True) for ids, f, k in (
                (ids_a, first_a[g], n_a[g]), (ids_b, first_b[g], n_b[g])))
            keys.append(((part[g] << 36) + x[:, None] * size_b + y).ravel())
            times.append((n[:, None] * m).ravel())
        return _weighted(np.concatenate(keys), np.concatenate(times))
    return keys, times


class _Document:
    """What the parts of one document add up to."""

    def __init__(self, doc_id: int | None):
        self.id, self.sums, self.valid = doc_id, np.zeros(4, np.int64), True
        self.digest, self.texts, self.pairs, self.times, self.left = hashlib.sha256(), [], [], [], 0

    def row(self, block: int, texts: bool) -> tuple:
        if not self.valid or not self.sums[0]:
            return block, self.id, 0, 0, 0, 0, "", "" if texts else None, [], []
        pairs, times = self.pairs[0], self.times[0]
        if len(self.pairs) > 1:
            pairs, times = _weighted(np.concatenate(self.pairs), np.concatenate(self.times))
        return block, self.id, *self.sums.tolist(), self.digest.hexdigest(), b"".join(self.texts).decode() if texts else None, pairs, times


def align(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text", groups: bool = False) -> DataFrame:
    """``block, doc_id, n_a, n_b, n_groups, n_links, groups_sha256, groups, pairs, times`` for every row.

    ``first`` and ``second`` name tokenizer files. A text is read behind one space. Its
    groups are written as ``a1,a2|b1;a3|b2,b3`` in ids, and returned with ``groups``.
    ``pairs`` has the different linked ids as ``a * size_of_second + b`` and ``times`` how
    often each is linked. Texts that are null, empty or changed by a tokenizer have no
    tokens. Very long texts are aligned in slices, and a repeated row counts again.
    """
    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = Vocabulary(first), Vocabulary(second)
        schema = pa.schema([*[(n, pa.int64()) for n in ("block", "doc_id", "n_a", "n_b", "n_groups", "n_links")],
                            ("groups_sha256", pa.string()), ("groups", pa.string()),
                            ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])
        block = TaskContext.get().partitionId() << 32

        def finish(documents: list[_Document], owners: list[_Document], parts: list[str]) -> pa.RecordBatch:
            ids = []
            for owner, x, y in zip(owners, a.encode(parts), b.encode(parts)):
                owner.valid &= x is not None and y is not None
                ids.append((owner, x, y))
            if ids := [(owner, x, y) for owner, x, y in ids if owner.valid]:
                ids_a, ids_b = (np.concatenate([i[k] for i in ids]) for k in (1, 2))
                ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
                last_a = shared_ends(ends_a, ends_b)
                n_a, n_b = np.diff(last_a, prepend=-1), np.diff(np.searchsorted(ends_b, ends_a[last_a]), prepend=-1)
                part = np.searchsorted(np.cumsum([len(x) for _, x, _ in ids]), last_a, side="right")
                written, at = _written(a, b, ids_a, ids_b, n_a, n_b)
                pairs, times = linked_pairs(part, ids_a, ids_b, n_a, n_b, len(b.bytes))
                numbers = np.arange(len(ids) + 1)
                group, pair = np.searchsorted(part, numbers), np.searchsorted(pairs, numbers << 36)
                links = np.r_[0, np.cumsum(n_a * n_b)][group]
                for k, (owner, x, y) in enumerate(ids):
                    text = (b";" if owner.sums[0] else b"") + written[at[group[k]]:at[group[k + 1]] - 1]
                    owner.digest.update(text)
                    if groups:
                        owner.texts.append(text)
                    owner.sums += (len(x), len(y), group[k + 1] - group[k], links[k + 1] - links[k])
                    owner.pairs.append(pairs[pair[k]:pair[k + 1]] - (k << 36))
                    owner.times.append(times[pair[k]:pair[k + 1]])
            rows = [d.row(block, groups) for d in documents]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        documents, owners, parts, size = [], [], [], 0
        for batch in batches:
            for key, value in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                document = _Document(key)
                for k, part in enumerate(tokens.slices(value.as_py() or "", places=tokens.BEFORE_SPACE)):
                    if size > BLOCK_CHARS:
                        if documents:
                            yield finish(documents, owners, parts)
                        else:  # all of it belongs to a text that goes on
                            finish([document], owners, parts)
                        block, documents, owners, parts, size = block + 1, [], [], [], 0
                    if part:
                        owners.append(document)
                        parts.append(part[k > 0:])
                        size += len(part)
                documents.append(document)
        if documents:
            yield finish(documents, owners, parts)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(aligned, "block long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
                                    "groups string, pairs array<long>, times array<long>")


def alignment_counts(docs: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for every row of :func:`align`.

    A pair's count is the number of documents that link it. ``count_sum`` adds up the
    counts of a document's links, and ``n_best`` counts those whose pair is the most
    frequent one of its first id, or as frequent.
    """
    size = len(tokens.token_bytes(tokens.encoder(second)))
    aligned = stored(align(docs, first, second, doc_id, text).drop("groups"), "alignment")
    seen = stored(aligned.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(
        F.count("*").alias("docs")), "linked-pairs")
    counts = stored(seen.groupBy("pair").agg(F.sum("docs").alias("count")), "pair-counts")
    token = F.floor(F.col("pair") / size)
    most = counts.groupBy(token.alias("_token")).agg(F.max("count").alias("most"))  # at most the first vocabulary
    ranked = counts.join(F.broadcast(most), token == F.col("_token")).select(
        F.col("pair").alias("_pair"), "count", (F.col("count") == F.col("most")).alias("best"))
    known = seen.join(ranked, F.col("pair") == F.col("_pair")).select("block", "pair", "count", "best")

    def look_up(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
        sums = np.zeros((2, len(left)), np.int64)
        if len(right):
            order = np.argsort(right["pair"].to_numpy())
            pairs, count, best = (right[c].to_numpy()[order] for c in ("pair", "count", "best"))
            lists = left["pairs"].combine_chunks()
            at = np.searchsorted(pairs, lists.flatten().to_numpy())
            times = left["times"].combine_chunks().flatten().to_numpy()
            ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            for k, value in enumerate((times * best[at], times * count[at])):
                sums[k] = np.diff(np.r_[0, np.cumsum(value)][ends], prepend=0)
        return pa.table([*[left[n] for n in names], *[pa.array(s) for s in sums], left["groups_sha256"]],
                        [*names, "n_best", "count_sum", "groups_sha256"])

    return aligned.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        look_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
