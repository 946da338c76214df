"""Groups of words that differ by one letter: misspellings with the word they stand for.

Letters are hashed to a few symbols. Two words that are one edit apart are at most one
edit apart in symbols too, so each word's whole one-edit neighbourhood in symbols is
looked up among the vocabulary's reduced words. Few symbols keep that neighbourhood
small. What meets there is compared letter by letter.

The vocabulary grows with the texts, so tables of words are merged by the executors and
never sent as a whole to all of them, which would take them through the driver's memory.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import bitmap, discard, in_bitmap, stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SLICE_CHARS = 1_000_000  # characters split at a time
HELD_WORDS = 200_000  # different words counted in memory at a time
HELD_VARIANTS = 500_000  # neighbours made at a time

SYMBOLS = 12

_BASE = 0x9E3779B97F4A7C15
BASE, INVERSE = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 1 << 64))
CODES = np.random.default_rng(20240311).integers(1, 1 << 63, SYMBOLS).astype(np.uint64)


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """Parts of about ``size`` characters that end between words."""
    other, start = re.compile("[^A-Za-zÀ-ÿ]"), 0
    while len(text) - start > size and (cut := other.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def count_words(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3) -> DataFrame:
    """``word, n``: words of at least ``letters`` letters that occur at least ``times`` times in all texts.

    A word is a run of Latin letters, A-Z in lower case. Null and empty texts have none.
    """
    small = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summary() -> pa.RecordBatch:
            long = [w for w in seen if len(w) >= letters]
            return pa.RecordBatch.from_arrays([pa.array([w.translate(small) for w in long], pa.string()),
                                               pa.array([seen[w] for w in long], pa.int64())], ["word", "n"])

        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                for part in slices(value.as_py() or ""):
                    seen.update(LETTERS.findall(part))
                    if len(seen) > HELD_WORDS:
                        yield summary()
                        seen.clear()
        yield summary()

    counts = docs.select(F.col(text).alias("text")).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= times)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and their letters' symbols as one matrix for each length."""
    sizes = np.array([len(w) for w in words])
    for size in np.unique(sizes):
        of = np.flatnonzero(sizes == size)
        points = np.frombuffer("".join(words[k] for k in of).encode("utf-32-le"), np.uint32).astype(np.uint64)
        yield of, ((points * BASE >> np.uint64(40)) % np.uint64(SYMBOLS)).astype(np.int64).reshape(-1, size)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _powers(size: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, BASE)])


def reduced(words: list[str]) -> np.ndarray:
    """A hash of every word's symbols."""
    out = np.zeros(len(words), np.uint64)
    for of, symbols in _by_length(words):
        out[of] = (CODES[symbols] * _powers(symbols.shape[1])[:-1]).sum(1, dtype=np.uint64)
    return _mixed(out)


def neighbourhoods(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers and hashes of each different symbol string within one edit of a word's own.

    A string that several edits give comes once: the first symbol of a run is deleted,
    and a symbol is inserted only behind its own run.
    """
    for of, symbols in _by_length(words):
        codes, powers = CODES[symbols], _powers(symbols.shape[1] + 1)
        terms = codes * powers[:symbols.shape[1]]
        whole = terms.sum(1, dtype=np.uint64)
        yield of, _mixed(whole)
        before = np.zeros(len(of), np.uint64)
        for k in range(symbols.shape[1] + 1):
            after = whole - before
            for s in range(SYMBOLS):
                new = CODES[s:s + 1] * powers[k]
                other = symbols[:, k] != s if k < symbols.shape[1] else np.ones(len(of), bool)
                yield of[other], _mixed(before + new + after * BASE)[other]
                if k < symbols.shape[1]:
                    yield of[other], _mixed(whole - terms[:, k] + new)[other]
            if k < symbols.shape[1]:
                first = symbols[:, k] != symbols[:, k - 1] if k else np.ones(len(of), bool)
                yield of[first], _mixed(before + (after - terms[:, k]) * INVERSE)[first]
                before = before + terms[:, k]


def near_words(words: DataFrame) -> DataFrame:
    """``word, near, near_n`` for all words of ``words (word, n)`` that differ by one letter
    inserted, deleted or replaced. Each pair comes in both directions."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = reduced(batch.column("word").to_pylist()).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), *batch.columns], ["reduced", "near", "near_n"])

    vocabulary = stored(words.select("word", "n").mapInArrow(reduce, "reduced long, near string, near_n long"), "reduced-words")
    known = words.sparkSession.sparkContext.broadcast(bitmap(vocabulary, "reduced"))

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("near")
            owners, keys, held = [], [], 0

            def found() -> pa.RecordBatch:
                owner = np.concatenate([np.zeros(0, np.int64), *owners])
                return pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64)),
                                                   names.take(pa.array(owner))], ["key", "word"])

            for owner, key in neighbourhoods(names.to_pylist()):
                there = in_bitmap(known.value, key)
                owners.append(owner[there])
                keys.append(key[there])
                held += len(owners[-1])
                if held > HELD_VARIANTS:
                    yield found()
                    owners, keys, held = [], [], 0
            yield found()

    variants = vocabulary.select("near").mapInArrow(look_around, "key long, word string")
    return (variants.join(vocabulary.hint("merge"), F.col("key") == F.col("reduced"))
            .filter(F.levenshtein("word", "near", 1) == 1).select("word", "near", "near_n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms (word, form)``: where following forms ends.

    Each step joins the paths found so far end to end, so their length doubles. Forms
    must not lead in a circle.
    """
    paths = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "forms")
    while paths.filter("open").limit(1).count():
        further = paths.select(F.col("word").alias("_from"), F.col("root").alias("_to"))
        longer = paths.join(further.hint("merge"), F.col("root") == F.col("_from"), "left").select(
            "word", F.coalesce("_to", "root").alias("root"), F.col("_to").isNotNull().alias("open"))
        old, paths = paths, stored(longer, "forms")
        discard(old)
    return paths.select("word", "root")


def spelling_variants(docs: DataFrame, text: str = "text", letters: int = 5, times: int = 3, ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of all texts.

    A word's form is the most frequent word one letter away (ties: first in code-point
    order), if it occurs ``ratio`` times as often or more; else null. ``root`` follows
    forms to the last one. Texts that are null, empty or without words add nothing, a
    repeated row counts again, and very long texts are read in slices.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    words = stored(count_words(docs, text, letters, times), "words")
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    joined = words.join(near.withColumnRenamed("word", "_word").hint("merge"), F.col("word") == F.col("_word"), "left")
    most = -F.col("best.less")
    chosen = most >= ratio * F.col("n")
    all_words = stored(joined.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                     F.when(chosen, F.col("best.form")).alias("form"), F.when(chosen, most).alias("form_n")), "near-words")
    discard(words)
    roots = last_forms(all_words.filter("form is not null")).withColumnRenamed("word", "_word")
    return all_words.join(roots.hint("merge"), F.col("word") == F.col("_word"), "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
