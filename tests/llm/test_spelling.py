"""Spelling variants against a comparison of all pairs of words."""

import re
from collections import Counter

import pytest

from waymark.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1:] or len(a) == len(b) and a[k + 1:] == b[k + 1:])


def variants(texts: list, ratio: int = 2) -> set:
    runs = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: k for w, k in Counter(runs).items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    rows = set()
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n[w], len(near[w]), n.get(form[w])))
    return rows


def test_every_pair_of_near_words(spark, sf0001):
    texts = [r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("text").limit(60).collect()]
    # made up: misspellings in a chain, ties, accents, repeated letters, odd and very long words
    texts += [None, "", "1 + 2", "aaaaa " * 3 + "aaaaaa " * 6 + "aaaaaaa " * 12, "Station station STATION " * 9 + "staton " * 8 + "statn " * 3,
              "Étude étude " * 3 + "etude " * 9 + "étudë " * 4, "lines " * 6 + "lanes " * 6 + "lunes " * 3,
              ("x" * 3000 + " ") * 3 + ("x" * 1500 + "y" + "x" * 1500 + " ") * 7, "×÷×÷× " * 3]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "_word int, text string")
    got = [tuple(r) for r in spelling.spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) > 500 and len(got) == len(set(got)) and set(got) == variants(texts)
    assert {r[0]: r[2] for r in got}["statn"] == "station"


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b",)], "text string")
    assert spelling.spelling_variants(docs).count() == spelling.spelling_variants(docs.limit(0)).count() == 0


def test_slices_end_between_words(monkeypatch):
    text = "one twoé three " * 50
    parts = list(spelling.slices(text, 20))
    assert "".join(parts) == text and len(parts) > 20
    assert [w for p in parts for w in spelling.LETTERS.findall(p)] == spelling.LETTERS.findall(text)


def test_circular_forms_are_refused(spark):
    with pytest.raises(ValueError):
        spelling.spelling_variants(spark.createDataFrame([("a",)], "text string"), ratio=1)


def test_words_are_not_sent_through_the_driver(spark, capsys):
    # made up: few words, which a join would broadcast if it might
    docs = spark.createDataFrame([("where whera where where where where whera whera there there there",)], "text string")
    words = spelling.count_words(docs)
    for rows in (spelling.spelling_variants(docs), spelling.near_words(words)):
        assert rows.count()
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
