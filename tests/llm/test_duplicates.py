"""Exact, near and partial duplicates against plain programs over whole small tables."""

import hashlib
import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import exact_dedup, near_dedup, repeats

PASSAGE = " ".join(f"word{i}" for i in range(90))  # made up, over 400 bytes


@pytest.fixture(scope="module")
def rows(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    # made up for these tests: nulls, blanks, repeated rows, shared passages and changed copies
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, "One "), (1005, PASSAGE), (1006, "before " + PASSAGE),
           (1007, PASSAGE + " after it"), (1008, PASSAGE.replace("word44", "other")), (1009, "ab" * 700), (1003, "one")]
    return [(r["doc_id"], r["text"]) for r in table.collect()] + odd


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_exact_groups(docs, rows):
    bare = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    size, best = Counter(bare(t) for _, t in rows), {}
    for i, t in rows:
        best[bare(t)] = min(best.get(bare(t), (1, 0)), (-len(t or ""), i))
    digest = {hashlib.sha256(k.encode()).hexdigest(): k for k in size}
    for share in (0.001, 0.2):  # all or none of the groups are frequent
        got = exact_dedup.mark_copies(docs, share=share).collect()
        assert len(got) == len(rows) and sum(r["kept"] for r in got) == len(size)
        for r in got:
            key = digest[r["text_sha256"]]
            assert (r["keep_id"], r["group_size"]) == (best[key][1], size[key])
            assert not r["kept"] or r["doc_id"] == r["keep_id"]
    assert exact_dedup.drop_copies(docs).count() == len(size)
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_near_groups(docs, rows):
    sets = {}
    for i, t in rows:
        w = (t or "").encode().lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            shared = len(sets[i] & sets[j])
            if i < j and shared and 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    for r in near_dedup.near_duplicates(docs, words=2).collect():
        i = r["doc_id"]
        assert (r["n_shingles"], r["component_id"], r["kept"]) == (len(sets[i]), group[i], group[i] == i)
    assert near_dedup.near_duplicates(docs.limit(0)).count() == 0


def template_texts():
    """Texts by number and their groups. Made up: texts from one template, a little too different from
    each other, and a near copy of every tenth."""
    random, texts = np.random.default_rng(5), []
    for i in range(600):
        own = {int(k): f"own{i}x{k}" for k in random.choice(200, 25, replace=False)}
        texts.append([own.get(k, f"t{k}") for k in range(200)])
        if i % 10 == 0:
            places = random.choice([k for k in range(200) if k not in own], 20, replace=False)
            texts.append([f"new{i}x{k}" if k in places else w for k, w in enumerate(texts[-1])])
    sets = [set(t) for t in texts]
    group = list(range(len(sets)))
    for i, j in itertools.combinations(range(len(sets)), 2):
        shared = len(sets[i] & sets[j])
        if 100 * shared >= 80 * (len(sets[i]) + len(sets[j]) - shared) and group[i] != group[j]:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    assert 50 < len(sets) - len(set(group)) < 100
    return [(i, " ".join(t)) for i, t in enumerate(texts)], dict(enumerate(group))


def test_links_that_no_bucket_finds(spark, monkeypatch):
    texts, group = template_texts()
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    monkeypatch.setattr(near_dedup, "candidate_pairs", lambda *_: spark.createDataFrame([], "a long, b long"))
    monkeypatch.setattr(near_dedup, "SPLIT", 200)  # several tasks for each shingle of the template
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, words=1).collect()}
    assert got == group


def test_families_are_compared_throughout(spark, monkeypatch):
    texts, group = template_texts()
    docs = spark.createDataFrame(texts, "doc_id long, text string")

    def star(nodes):
        return nodes.crossJoin(nodes.agg(F.min("node").alias("a"))).filter("a < node").select("a", F.col("node").alias("b"))

    def none_left(nodes, found, *_):
        assert found.select("component").distinct().count() == 1
        return spark.createDataFrame([], "a long, b long")

    monkeypatch.setattr(near_dedup, "candidate_pairs", star)
    monkeypatch.setattr(near_dedup, "missing_pairs", none_left)
    monkeypatch.setattr(near_dedup, "BLOCK", 50_000)  # several tasks for the family
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(docs, words=1).collect()}
    assert got == group


def test_shingles_of_all_documents_are_counted(spark):
    # made up: many documents, each with a common and an own word
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("common own"), "id").alias("text"))
    counts = near_dedup._frequencies(near_dedup._keyed(docs, "doc_id", "text"), 1)
    assert counts.sum() == 120_000 and counts.max() >= 60_000


def test_rows_without_or_with_the_same_id(spark):
    # made up: near copies of one text without an id or with one that another text has, and columns with inner names
    text = [f"w{k}" for k in range(60)]
    near = " ".join([*text[:-1], "last"])
    rows = [(7, " ".join(text)), (None, near), (7, near + " end"), (7, "another text of its own"), (None, "and one more without id"),
            (None, None), (None, None)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, node int, key int, _dropped int")
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert len(texts) == 5 and {rows[3][1], rows[4][1], None} < set(texts) and len({rows[0][1], rows[2][1]} & set(texts)) == 1


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    got = near_dedup.components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {(r["node"], r["component"]) for r in got} == {(i, 0) for i in range(1, 21)} | {(i, 100) for i in range(101, 130)}


def test_few_links_are_joined_without_a_shuffle(spark, monkeypatch):
    made, store = [], near_dedup.stored
    monkeypatch.setattr(near_dedup, "stored", lambda rows, job: made.append(rows) or store(rows, job))
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = near_dedup.components(chain).collect()
    assert {(r["node"], r["component"]) for r in got} == {(i, 0) for i in range(1, 301)} and len(got) == 300
    assert not any("Exchange" in rows._jdf.queryExecution().executedPlan().toString() for rows in made)


@pytest.mark.parametrize("edges", [7, 60])
def test_components_over_several_blocks(spark, monkeypatch, edges):
    monkeypatch.setattr(near_dedup, "EDGES", edges)
    random = np.random.default_rng(edges)
    pairs = [(int(a), int(b)) for a, b in random.integers(0, 400, (230, 2))] + [(500 + i, 501 + i) for i in range(40)]
    least = {n: n for pair in pairs for n in pair}
    for _ in least:  # as many passes as the longest path can need
        for a, b in pairs:
            least[a] = least[b] = min(least[a], least[b])
    got = near_dedup.components(spark.createDataFrame(pairs, "a long, b long").repartition(5)).collect()
    assert sorted((r["node"], r["component"]) for r in got) == sorted((n, c) for n, c in least.items() if n != c)


def test_repeated_strings(docs, rows):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[k:k + 400] for _, t in texts for k in range(len(t) - 399))
    want = Counter()
    for i, t in texts:
        cut, end = bytearray(len(t)), 0
        for k in range(len(t) - 399):
            if seen[t[k:k + 400]] > 1:
                cut[max(k, end):k + 400] = b"\1" * (k + 400 - max(k, end))
                end = k + 400
        kept = bytes(b for b, c in zip(t, cut) if not c)
        want[i, len(t), len(t) - len(kept), len(re.findall(b"\1+", bytes(cut))), kept] += 1
    got = repeats.remove_repeats(docs).collect()
    assert Counter((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got) == want
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once_to_remove_repeats(spark):
    # made up: two documents share a passage, and one has a repeated row
    passage = " ".join(str(k) for k in range(300))
    docs = spark.createDataFrame([(1, "first " + passage), (2, "second " + passage), (2, "second " + passage), (None, "short")],
                                 "doc_id long, text string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert any("ReusedExchange" in line and "text#" in line for line in plan.splitlines())
