"""Nearest vectors against all inner products."""

import numpy as np
import pytest

from waymark.llm import neighbours


def truth(ids, x, k):
    scores = np.stack([sum(x[:, d] * v[d] for d in range(x.shape[1])) for v in x])
    out = {}
    for n, i in enumerate(ids):
        others = np.flatnonzero(ids != i)
        out[int(i)] = [int(ids[m]) for m in others[np.lexsort((ids[others], -scores[n][others]))][:k]]
    return out


@pytest.mark.parametrize("lengths", [False, True])
def test_recall(spark, sf001, monkeypatch, lengths):
    monkeypatch.setattr(neighbours, "SHARD", 200)
    monkeypatch.setattr(neighbours, "BLOCK", 50)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    if lengths:  # made up: very different lengths
        rows = [(i, [float(np.float32(c * 3.0 ** (i % 7))) for c in v]) for i, v in rows]
    ids, x = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in neighbours.nearest(vectors, vectors.select("vec_id").filter("vec_id % 5 = 0"), 20).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len(got[r["query_id"]])
        assert r["score"] == pytest.approx(x[ids == r["query_id"]][0] @ x[ids == r["vec_id"]][0], rel=1e-9, abs=1e-12)
    want = truth(ids, x, 20)
    assert set(got) == {int(i) for i in ids if i % 5 == 0} and all(len(v) == 20 == len(set(v)) for v in got.values())
    assert np.mean([len(set(got[q]) & set(want[q])) / 20 for q in got]) >= 0.9


def test_odd_vectors(spark):
    # made up: equal vectors, and vectors that take no part
    rows = [(i, [1.0, 2.0]) for i in range(30)] + [(40, None), (41, []), (42, [0.0, 0.0]), (43, [None, 1.0]), (44, [float("nan"), 1.0]),
                                                   (45, [float("inf"), 1.0]), (46, [1.0, 2.0, 3.0]), (None, [1.0, 1.0]), (3, [1.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(vectors, vectors.select("vec_id"), 5).collect()
    assert len(got) == 150 and all(r["score"] == 5 for r in got)
    assert [r["vec_id"] for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])) if r["query_id"] == 2] == [0, 1, 3, 4, 5]
    few = spark.createDataFrame([(1, [1.0]), (2, [-2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in neighbours.nearest(few, few.select("vec_id")).orderBy("query_id").collect()] == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert neighbours.nearest(vectors.limit(0), vectors).count() == 0


def test_every_code_within_a_radius(monkeypatch):
    code = np.random.default_rng(3).integers(0, 256, (400, 16)).astype(np.uint8)
    code[100:] = code[0] ^ np.packbits(np.random.default_rng(4).random((300, 128)) < 0.15, axis=1)
    index, far = neighbours.Indexes(code), neighbours.distances(code[0], code)
    for radius in (0, 3, 14, 15, 16, 20, 40, 64, 128):
        assert set(index.within(code[0], radius)) == set(np.flatnonzero(far <= radius))
