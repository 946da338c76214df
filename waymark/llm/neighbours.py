"""Nearest vectors by inner product through learned binary codes in several indexes.

Rotations are learned on a bounded sample so that the signs of a rotated vector say
much about its direction. These 128 signs are cut into bytes, and every shard of rows
is indexed by each of them. Codes within a Hamming radius must come close in some
byte, so probing near byte values finds all of them. They are then ranked by the
original vectors. The radius follows from the true neighbours of sampled vectors.

Inner products also depend on length. Rows are therefore grouped by length, and a
coordinate is added that brings all vectors of a group to the same one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.tables import stored

BITS, PARTS = 128, 16
LEARNED = 20_000  # vectors that the rotations are learned from, at most
PROBED = 128  # vectors whose true neighbours set the radius
FOUND = 0.97  # share of these neighbours that the radius must cover
LEVELS = 16  # groups of lengths, each up to half as long as the one before
SHARD, BLOCK = 16_384, 8_192  # rows and queries that meet in one task, about

MASKS = np.array(sorted(range(256), key=lambda m: (m.bit_count(), m)), np.int64)
WITHIN = np.cumsum([math.comb(8, k) for k in range(9)])  # byte values within k bits


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def extended(vectors: np.ndarray, longest: np.ndarray | float) -> np.ndarray:
    """``vectors`` divided by ``longest``, with a coordinate that brings each to length one."""
    x = vectors / np.reshape(longest, (-1, 1))
    return np.hstack([x, np.sqrt(np.maximum(1 - (x * x).sum(1, keepdims=True), 0))])


def learn_rotations(x: np.ndarray, steps: int = 30) -> np.ndarray:
    """A matrix of ``BITS`` columns in orthogonal blocks, turned so that ``x`` lies close to its signs."""
    random, blocks, left = np.random.default_rng(20240320), [], BITS
    while left:
        turn = np.linalg.qr(random.normal(size=(x.shape[1], min(x.shape[1], left))))[0]
        for _ in range(steps):
            u, _, v = np.linalg.svd(x.T @ np.sign(x @ turn), full_matrices=False)
            turn = u @ v
        blocks.append(turn)
        left -= turn.shape[1]
    return np.hstack(blocks)


def codes(x: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """The signs of every rotated vector, as bytes."""
    return np.packbits(x @ rotations > 0, axis=1)


def distances(code: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.bitwise_count(code.view(np.uint64) ^ others.view(np.uint64)).sum(-1, dtype=np.int64)


class Indexes:
    """Codes indexed by each of their bytes."""

    def __init__(self, code: np.ndarray):
        self.code = np.ascontiguousarray(code)
        self.rows = np.concatenate([np.argsort(part, kind="stable") for part in self.code.T])
        counts = np.stack([np.bincount(part, minlength=256) for part in self.code.T])
        self.ends = np.cumsum(counts.ravel()).reshape(PARTS, 256)
        self.starts = self.ends - counts

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits.

        Bytes may differ by limits that sum to ``radius - PARTS + 1``: if all bytes
        exceeded theirs, the codes would be further apart. A limit of -1 skips a byte.
        """
        least, more = divmod(radius - PARTS + 1, PARTS)
        starts, ends = [], []
        for part in range(PARTS):
            if (limit := min(least + (part < more), 8)) >= 0:
                values = code[part] ^ MASKS[:WITHIN[limit]]
                starts.append(self.starts[part, values])
                ends.append(self.ends[part, values])
        if not starts:
            return np.zeros(0, np.int64)
        start = np.concatenate(starts)
        size = np.concatenate(ends) - start
        seen = np.zeros(len(self.code), bool)
        seen[self.rows[np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)]] = True
        rows = np.flatnonzero(seen)
        return rows[distances(code, self.code[rows]) <= radius]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, smaller ids first among equal ones."""
    rows = np.arange(len(ids))
    if len(ids) > k:
        rows = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    return rows[np.lexsort((ids[rows], -scores[rows]))][:k]


def _usable(vectors: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """``vec_id, vector, norm``, one row per id; the rest takes no part in the search."""
    x = F.col(vector)
    fits = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")))
    rows = vectors.filter(F.col(vec_id).isNotNull() & fits).groupBy(F.col(vec_id).cast("long").alias("vec_id")).agg(F.max(x).alias("vector"))
    return rows.withColumn("norm", norm).filter((F.col("norm") > 0) & (F.col("norm") < float("inf")))


def _radius(rows: DataFrame, sample: pa.Table, size: int, level, longest: float, rotations: np.ndarray, k: int) -> int:
    """The radius that covers ``FOUND`` of the true neighbours of the first sampled vectors."""
    ids = sample["vec_id"].to_numpy()[:PROBED]
    probes = _matrix(sample["vector"], size)[:PROBED]
    wanted = codes(extended(probes, 1.000001 * np.linalg.norm(probes, axis=1)), rotations)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, x = batch.column("vec_id").to_numpy(), _matrix(batch.column("vector"), size)
            own = codes(extended(x, longest / 2.0 ** batch.column("level").to_numpy()), rotations)
            for n, scores in enumerate(probes @ x.T):
                scores[found == ids[n]] = -np.inf
                top = best(found, scores, k)
                top = top[scores[top] > -np.inf]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), n)), pa.array(found[top]), pa.array(scores[top]),
                                                  pa.array(distances(wanted[n], own[top]))], ["probe", "vec_id", "score", "distance"])

    near = rows.withColumn("level", level).mapInArrow(compare, "probe long, vec_id long, score double, distance long")
    rank = F.row_number().over(Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id"))
    found = near.withColumn("_rank", rank).filter(F.col("_rank") <= k).select("distance").toArrow()["distance"].to_numpy()
    return int(np.quantile(found, FOUND, method="higher")) if len(found) else BITS


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``queries`` has the ids to search for in its first column; a vector never finds its
    own id. All are found if there are fewer than ``k``. Vectors that are null, zero,
    without components or with a null or non-finite one take no part, nor do those of
    another size than most. Of rows with the same id, the greatest vector counts. Equal
    scores go to the smaller id.
    """
    spark = vectors.sparkSession
    usable = stored(_usable(vectors, vec_id, vector), "vectors")
    sizes = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max("norm").alias("longest"))
    common = sizes.orderBy(F.desc("n"), "size").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, longest = common["size"], common["longest"]
    rows = usable.filter(F.size("vector") == size)
    level = F.least(F.floor(F.log2(F.lit(longest) / F.col("norm"))), F.lit(LEVELS - 1)).cast("int")

    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(LEARNED).withColumn("level", level).toArrow()
    x = _matrix(sample["vector"], size)
    rotations = learn_rotations(extended(x, longest / 2.0 ** sample["level"].to_numpy()))
    radius = _radius(rows, sample, size, level, longest, rotations, k)

    per_level = dict(rows.groupBy(level.alias("level")).count().collect())
    shards = [math.ceil(per_level.get(n, 0) / SHARD) for n in range(LEVELS)]
    first = F.array(*[F.lit(sum(shards[:n])) for n in range(LEVELS)])[level]
    of_level = F.array(*[F.lit(max(n, 1)) for n in shards])[level]
    named = queries.select(F.col(queries.columns[0]).cast("long").alias("_query")).distinct()
    asked = stored(rows.join(named, F.col("vec_id") == F.col("_query"), "left_semi").select("vec_id", "vector"), "queries")
    blocks = math.ceil(asked.count() / BLOCK)
    block = F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int")

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        made = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            ids, own = left["vec_id"].to_numpy(), _matrix(left["vector"], size)
            index = Indexes(codes(extended(own, longest / 2.0 ** left["level"][0].as_py()), rotations))
            columns = np.ascontiguousarray(own.T)  # sums then add up component by component, alike for equal vectors
            wanted = _matrix(right["vector"], size)
            signs = codes(extended(wanted, 1.000001 * np.linalg.norm(wanted, axis=1)), rotations)
            for query, q, code in zip(right["vec_id"].to_numpy(), wanted, signs):
                reach, there = radius, len(ids) - int((ids == query).sum())
                while True:
                    near = index.within(code, reach)
                    near = near[ids[near] != query]
                    if len(near) >= min(k, there):
                        break
                    reach += 8  # too few so close
                scores = (columns[:, near] * q[:, None]).sum(0)
                top = best(ids[near], scores, k)
                made.append((np.full(len(top), query), ids[near][top], scores[top]))
        return pa.table([np.concatenate(c) for c in zip(*made)], ["query_id", "vec_id", "score"])

    stock = rows.select("vec_id", "vector", level.alias("level"), F.explode(F.sequence(F.lit(0), F.lit(max(blocks, 1) - 1))).alias("block"),
                        (first + F.pmod(F.xxhash64("vec_id"), of_level)).cast("int").alias("shard"))
    searched = asked.select("vec_id", "vector", block.alias("block"),
                            F.explode(F.sequence(F.lit(0), F.lit(sum(shards) - 1))).alias("shard"))
    found = stock.groupBy("shard", "block").cogroup(searched.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
