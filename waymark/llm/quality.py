"""Rule-based quality filter: a threshold table compiled into one projection.

Every measure is a built-in expression over the text, so the filter runs as a
single pass without a shuffle and without user functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import BLANKS, WORD

WINDOW = 5  # words in a window whose repetition counts
# Every window of words in a text whose words are parted by single spaces: one
# match for each word, looking ahead to the words after it.
WINDOWS = r"(?=([^ ]++(?: [^ ]++){%d}))[^ ]++" % (WINDOW - 1)

# Frequent function words of English, French, German and Spanish. A fifth or more
# of the words in running text are such; in lists and tables few are.
STOP_WORDS = (
    "the", "and", "of", "to", "a", "in", "is", "that", "for", "it", "with", "was", "on", "by",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "en",
    "der", "die", "das", "und", "ein", "eine", "zu", "mit", "den", "von", "auf", "ist",
    "el", "los", "las", "y", "por", "con", "para", "una", "se", "del",
)
# A stop word between blanks, with or without punctuation around it.
STOP_WORD = (r"(?:^| )[^\p{L}\p{N} ]*+(?:" + "|".join(w for s in STOP_WORDS for w in (s, s.capitalize()))
             + r")(?=[^\p{L}\p{N} ]*+(?: |$))")
STOP_WORDS_FROM = 30  # shorter texts may have few stop words by chance


@dataclass(frozen=True)
class Rule:
    """Texts pass if ``low <= measure <= high``; a missing bound is open."""

    measure: str
    low: float | None = None
    high: float | None = None


RULES = (
    Rule("mean_word_chars", 2.0, 15.0),
    Rule("symbols_per_word", high=0.1),
    Rule("upper_share", high=0.4),
    Rule("stop_word_share", low=0.05),
    Rule("duplicate_line_share", high=0.5),
)


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated a single time."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur more than once, from the list of windows.

    Sorting brings equal windows together; the positions of those with an equal
    neighbour are put back in order, and each adds the words that the window
    before it did not cover.
    """
    def repeated(ordered: Column) -> Column:
        # get() gives null past either end, which counts as different
        return F.filter(ordered, lambda w, i: F.coalesce(F.get(ordered, i - 1)["h"] == w["h"], F.lit(False))
                        | F.coalesce(F.get(ordered, i + 1)["h"] == w["h"], F.lit(False)))

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    positions = F.sort_array(F.transform(_once(ordered, repeated), lambda w: w["i"]))
    start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(positions, start, lambda acc, p: F.struct(
        p.alias("last"), (acc["words"] + F.least(F.lit(WINDOW), p - acc["last"])).alias("words")))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered["words"]).otherwise(0)


def measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures`` of counts and ratios over the whole text.

    A null text counts as empty.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    parts = docs.withColumn("_words", F.trim(F.regexp_replace(whole, BLANKS, " "))).withColumn(
        "_lines", F.filter(F.split(whole, "\n"), lambda line: line.rlike(WORD)))
    parts = parts.withColumn("_windows", F.regexp_extract_all("_words", F.lit(WINDOWS), 1))
    # a text with windows has one for each word but the last few
    n_words = F.when(F.size("_windows") > 0, F.size("_windows") + WINDOW - 1).otherwise(
        F.regexp_count("_words", F.lit("[^ ]+")))
    count = lambda pattern: F.length(whole) - F.length(F.regexp_replace(whole, pattern, ""))
    counts = F.struct(
        n_words.cast("long").alias("n_words"),
        (F.length("_words") - F.greatest(n_words - 1, F.lit(0))).cast("long").alias("word_chars"),
        count(r"[#*$%&|<>]+").cast("long").alias("n_symbols"),
        count(r"\p{Lu}+").cast("long").alias("n_upper"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_windows")).cast("long").alias("n_repeat_words"),
        F.regexp_count("_words", F.lit(STOP_WORD)).cast("long").alias("n_stop_words"),
        count(r"[\p{L}\p{M}&&[^\p{IsLatin}]]+").cast("long").alias("n_other_letters"),
    )
    counted = parts.withColumn("measures", counts).drop("_words", "_lines", "_windows")
    m = F.col("measures")
    ratio = lambda a, b: F.coalesce(F.try_divide(m[a], m[b]), F.lit(0.0))
    # the stop words say nothing about short texts and those mostly in other scripts
    unjudged = (m["n_words"] < STOP_WORDS_FROM) | (2 * m["n_other_letters"] > m["word_chars"])
    return counted.withColumn("measures", m.withField("mean_word_chars", ratio("word_chars", "n_words"))
                              .withField("symbols_per_word", ratio("n_symbols", "n_words"))
                              .withField("upper_share", ratio("n_upper", "word_chars"))
                              .withField("stop_word_share", F.when(unjudged, 1.0).otherwise(ratio("n_stop_words", "n_words")))
                              .withField("duplicate_line_share", ratio("n_dup_lines", "n_lines")))


def base_failed(m: Column) -> Column:
    """Too short (under 10 words) or over a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def passes(m: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The rule table as one boolean expression over the measures."""
    verdict = ~base_failed(m)
    for rule in rules:
        if rule.low is not None:
            verdict = verdict & (m[rule.measure] >= rule.low)
        if rule.high is not None:
            verdict = verdict & (m[rule.measure] <= rule.high)
    return verdict


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """The rows of ``docs`` that pass all rules, with their columns unchanged.

    Null, empty and very short texts fail. Each row is judged alone, so repeated
    rows share their verdict; an empty table gives an empty table.
    """
    judged = measures(docs.select(F.struct("*").alias("_doc"), F.col(text).alias("_text")), "_text")
    return judged.filter(passes(F.col("measures"), rules)).select("_doc.*")
