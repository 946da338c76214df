"""Language identification with spans for mixed-language texts.

Words are scored by the trigrams of their letters under each language. A word's
script narrows the languages that it can belong to. A Viterbi pass then finds the
best sequence of labels, in which every change of language costs a penalty, so
that single odd words don't break up a passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16  # hashed trigrams; with the languages they bound the model's size
SWITCH = 12.0  # log-likelihood that a change of language must gain
BATCH_CHARS = 1_000_000  # characters scored together
UNKNOWN = "und"

# First code points of blocks of letters, and the script that starts there.
SCRIPTS = (
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "indic"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x2C60, "latin"), (0x2C80, "other"), (0x3040, "kana"), (0x3100, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other"), (0x20000, "han"), (0x323B0, "other"),
)
SCRIPT_STARTS = np.array([start for start, _ in SCRIPTS])
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})
SCRIPT_NUMBERS = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])


class Words:
    """The words (runs of letters) of several texts, as arrays over all their characters."""

    def __init__(self, texts: list[str]):
        joined = "\n" + "\n".join(texts) + "\n"
        codes = np.frombuffer(joined.lower().encode("utf-32-le", "surrogatepass"), "<u4")
        if len(codes) != len(joined):  # a few letters have no lower case of one character
            codes = np.frombuffer("".join(c.lower()[0] for c in joined).encode("utf-32-le", "surrogatepass"), "<u4")
        letter = LETTERS[np.minimum(codes, len(LETTERS) - 1)]
        self.starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
        lengths = np.flatnonzero(letter[:-1] & ~letter[1:]) + 1 - self.starts
        signs = np.where(letter, codes, 0).astype(np.uint64)
        mixed = signs[:-2] * np.uint64(0x9E3779B1) + signs[1:-1] * np.uint64(0x85EBCA77) + signs[2:] * np.uint64(0xC2B2AE3D)
        inside = letter[1:-1]
        self.trigrams = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)[inside]
        self.offsets = np.cumsum(lengths) - lengths  # each letter is the middle of one trigram
        self.scripts = SCRIPT_NUMBERS[np.searchsorted(SCRIPT_STARTS, codes[self.starts], side="right") - 1]
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.per_text = np.diff(np.searchsorted(self.starts, ends, side="right"), prepend=0)


LETTERS = np.array([chr(i).isalpha() if not 0xD800 <= i < 0xE000 else False for i in range(0x32400)] + [False])


def grouped(batch: pa.RecordBatch, size: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of a batch with about ``size`` characters, and the number of the first."""
    first, texts, chars = 0, [], 0
    for k, value in enumerate(batch.column("text")):
        texts.append(value.as_py() or "")
        chars += len(texts[-1])
        if chars >= size:
            yield first, texts
            first, texts, chars = k + 1, [], 0
    if texts:
        yield first, texts


def learn(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict:
    """Trigram and script frequencies of every language in ``docs``, over all its whole texts.

    Rows with a null text or language teach nothing. The model has a row of
    ``BUCKETS`` numbers for each language, whatever the number of documents.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigrams: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for first, texts in grouped(batch):
                words = Words(texts)
                of = np.repeat(langs[first:first + len(texts)], words.per_text)
                letters = np.diff(np.append(words.offsets, len(words.trigrams)))
                of_letter = np.repeat(of, letters)
                for name in set(of):
                    total = trigrams.setdefault(name, np.zeros(BUCKETS + len(SCRIPT_NAMES), np.int64))
                    total[:BUCKETS] += np.bincount(words.trigrams[of_letter == name], minlength=BUCKETS)
                    total[BUCKETS:] += np.bincount(words.scripts[of == name], minlength=len(SCRIPT_NAMES))
        for name, total in trigrams.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen)), pa.array(seen), pa.array(total[seen])],
                                             ["lang", "feature", "n"])

    rows = docs.filter(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"),
                                                                                 F.col(lang).alias("lang"))
    counts = rows.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counts.toPandas()
    names = sorted(table["lang"].unique())
    totals = np.zeros((BUCKETS + len(SCRIPT_NAMES), len(names)))
    totals[table["feature"], [names.index(x) for x in table["lang"]]] = table["n"]
    trigrams, scripts = totals[:BUCKETS] + 0.5, totals[BUCKETS:]
    return {
        "languages": names,
        "trigrams": np.log(trigrams / trigrams.sum(0)).astype(np.float32) if names else trigrams,
        # a language is a candidate in scripts that at least a hundredth of its words use
        "scripts": np.where(scripts >= 0.01 * np.maximum(scripts.sum(0), 1), 0, -1e4).astype(np.float32),
    }


def best_labels(scores: np.ndarray, per_text: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best language number of every word, text by text, with a penalty for each change.

    All texts move one word on at a time, longest first, so the arrays of a step
    hold just the texts that still have words.
    """
    order = np.argsort(-per_text, kind="stable")
    starts, lengths = (np.cumsum(per_text) - per_text)[order], per_text[order]
    labels = np.zeros(len(scores), np.int16)
    if not len(scores):
        return labels
    active = np.searchsorted(-lengths, -np.arange(lengths[0]), side="left")  # texts longer than each step
    # the label before, for every word and label; a change always comes from the best one
    came_from, n_labels = np.zeros(scores.shape, np.int16), np.arange(scores.shape[1], dtype=np.int16)
    total = scores[starts[:active[0]]].copy()
    last = total.argmax(1)
    for step in range(1, lengths[0]):
        n = active[step]
        total = total[:n]
        best = total.argmax(1)
        changed = total[np.arange(n), best][:, None] - switch
        stay = total >= changed
        at = starts[:n] + step
        came_from[at] = np.where(stay, n_labels, best[:, None])
        total = np.maximum(total, changed) + scores[at]
        last[:n] = total.argmax(1)
    label = last
    for step in range(lengths[0] - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        labels[at] = label[:n]
        label[:n] = came_from[at, label[:n]]
    return labels


def identify(docs: DataFrame, model: dict, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang, score, spans`` for every row.

    ``lang`` is the language of most words and ``score`` their share. ``spans`` lists
    the passages as ``lang, first_word, words``, counted in runs of letters. A null
    text or one without letters is ``und`` with score 0 and no spans.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("words", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model["languages"], UNKNOWN], object)
        for batch in batches:
            for first, texts in grouped(batch):
                words, n = Words(texts), len(texts)
                spans = np.zeros((0, 3), np.int64)
                shares = np.zeros((n, len(names)))
                shares[:, -1] = words.per_text == 0
                if len(words.starts) and len(names) > 1:
                    scores = np.add.reduceat(model["trigrams"][words.trigrams], words.offsets)
                    labels = best_labels(scores + model["scripts"][words.scripts], words.per_text)
                    text_of = np.repeat(np.arange(n), words.per_text)
                    np.add.at(shares, (text_of, labels), 1)
                    new = np.flatnonzero(np.r_[True, (np.diff(labels) != 0) | (np.diff(text_of) != 0)])
                    spans = np.stack([text_of[new], labels[new], new], 1)
                best = shares.argmax(1)
                score = np.where(best == len(names) - 1, 0, shares[np.arange(n), best] / np.maximum(words.per_text, 1))
                begins = np.cumsum(words.per_text) - words.per_text
                sizes = np.diff(np.append(spans[:, 2], len(words.starts))) if len(spans) else np.zeros(0, np.int64)
                values = pa.StructArray.from_arrays(
                    [pa.array(names[spans[:, 1]], pa.string()), pa.array((spans[:, 2] - begins[spans[:, 0]]), pa.int32()),
                     pa.array(sizes, pa.int32())], fields=list(kind.value_type))
                ends = np.searchsorted(spans[:, 0], np.arange(n + 1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, n), pa.array(names[best], pa.string()), pa.array(score),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["doc_id", "lang", "score", "spans"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(label, "doc_id long, lang string, score double, "
                                  "spans array<struct<lang:string,first_word:int,words:int>>")
