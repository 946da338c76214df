"""Quality rules, token counts, URL rules and language labels on small tables."""

import itertools
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from waymark.llm import language, quality, tokens, urls

# Made up for these tests: odd texts with blanks of every kind, repeats, symbols and other scripts.
TEXTS = [None, "", " \n\t", "one", "the a b c d\x0be the a b c d e the", "x y\n\nx y\nx y", "# $5 | <b>", "é中 𐐀 <|endoftext|> a  b",
         "word " * 3000, "\x85 not\x1ca blank"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(TEXTS)] + [(None, "no id", None)],
                                 "doc_id long, text string, measures string")


def test_measures_equal_a_plain_count(spark, docs):
    rows = quality.measures(docs.drop("measures")).select("text", "measures.*").collect()
    for r in rows:
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 5)) if seen[w] > 1 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert r["n_dup_lines"] == len(lines) - len(set(lines))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))


def test_filter_keeps_columns_of_any_name(spark, docs):
    good = "The river runs past the old mill and on to the sea, where boats lie in a row."
    more = docs.unionAll(spark.createDataFrame([(99, good, "x")], docs.schema))
    kept = quality.keep_good_documents(more)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [99]
    assert quality.keep_good_documents(docs.limit(0)).count() == 0


def test_stop_words_count_by_their_share(spark):
    # made up for this test
    russian = "Река течёт мимо старой мельницы к морю, где лодки стоят в ряд у берега и ждут утра. "
    hindi = "नदी पुरानी चक्की के पास से होकर समुद्र तक जाती है जहाँ नावें किनारे पर खड़ी रहती हैं। "
    texts = {" ".join(f"item{i}" for i in range(99)) + " a": False, "Fresh bread, warm soup, cold milk, ripe pears, green beans, sweet corn": True,
             " ".join(f"word{i} word{i}x (on), word{i}y" for i in range(20)): True,
             russian + "Вечером рыбаки возвращаются домой, разводят огонь, варят уху и рассказывают детям старые истории про большую рыбу.": True,
             hindi + "बच्चे सुबह स्कूल जाते हैं और शाम को घर लौटकर अपनी दादी से कहानियाँ सुनते हैं।": True}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.keep_good_documents(docs).collect()}
    assert kept == {i for i, keep in enumerate(texts.values()) if keep}


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = tokens.default_vocabulary()
    library = Tokenizer.from_file(path)
    for r in tokens.count_tokens(docs, path).collect():
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_long_texts_may_be_cut_between_words(name):
    model = tokens.encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    text = "Some words, 12 numbers\n and  more of the same kind " * 40
    parts = list(tokens.slices(text, 100))
    assert "".join(parts) == text and len(parts) > 5
    cut = [i for k, part in enumerate(parts) for i in model.ids(part[1:] if k and name.endswith(".model") else part)]
    assert cut == model.ids(text)


def test_url_rules_and_mined_combinations(spark):
    rules = [("allow", "org/"), ("block", "example.org/bad/"), ("block", "com/de/")]
    known = [("https://A.Example.org/bad/1?x", "example.org/bad/", "block"), ("http://b.org/bad/", "org/", "allow"),
             ("http://org?/", None, "allow"), ("no scheme", None, "allow"), (None, None, "allow"),
             ("http://x.com/de/3", "com/de/", "block"), ("http://x.net/de/3", None, "block"), ("http://y.net/fr/9", None, "allow")]
    more = [("http://c.com/de/7", "com/de/", "block")] * 20 + [("http://c.org/fr/7", "org/", "allow")] * 20
    pages = spark.createDataFrame([(i, u) for i, (u, _, _) in enumerate(known + more)], "page_id long, url string")
    got = {r["page_id"]: r for r in urls.judge_urls(pages, rules).select("page.page_id", "judged.*").collect()}
    assert [(got[i]["rule"], got[i]["verdict"]) for i in range(len(known))] == [k[1:] for k in known]
    assert (got[0]["host"], got[0]["path"]) == ("a.example.org", "/bad/1")
    assert urls.judge_urls(pages.limit(0), rules).count() == 0


def test_best_labels_equal_trying_all_sequences():
    random = np.random.default_rng(0)
    for _ in range(30):
        per_text = random.integers(0, 6, 5)
        scores, at = random.normal(size=(per_text.sum(), 3)) * 3, 0
        labels = language.best_labels(scores, per_text, 2.0)
        for n in per_text:
            value = lambda path: sum(scores[at + i, x] for i, x in enumerate(path)) - 2 * sum(a != b for a, b in zip(path, path[1:]))
            if n:
                assert value(labels[at:at + n]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=n))))
            at += n


def test_held_out_documents_and_mixed_texts(spark, sf001, docs):
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    table = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.learn(table.filter(~held_out))
    pairs = language.identify(table.filter(held_out), model).withColumnRenamed("lang", "found").join(table, "doc_id")
    assert pairs.filter("found = lang").count() >= 0.97 * pairs.count()
    longest = {r["lang"]: r["text"] for r in table.filter("n_chars > 2000 and lang in ('en', 'de')").collect()}
    both = spark.createDataFrame([(1, longest["en"] + "\n" + longest["de"])], "doc_id long, text string")
    assert {"en", "de"} <= {s["lang"] for s in language.identify(both, model).first()["spans"]}
    odd = {r["doc_id"]: r for r in language.identify(docs, model).collect()}
    assert odd[0]["lang"] == odd[1]["lang"] == odd[2]["lang"] == "und" and odd[0]["score"] == 0
