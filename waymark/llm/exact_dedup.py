"""Exact deduplication that keeps frequent texts out of the shuffle.

A Misra-Gries pass over the digests finds every text that makes up more than a
set share of the rows. Their winners are verified by an exact aggregation and
broadcast, and all other copies are resolved where they are read. What is left
(rare texts and the winners) is grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.tables import BLANKS, stored

# Share of all rows above which a text counts as frequent. At most 1/share
# candidates exist at any corpus size, which bounds the broadcast.
FREQUENT = 0.001


def digest(text: Column) -> Column:
    """SHA-256 of the text without its white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, ""), 256)


def _rank(doc_id: Column, n_chars: Column) -> Column:
    """Orders a group's rows: most characters first, then the smallest id, null ids last."""
    return F.struct((-n_chars).alias("shorter"), doc_id.isNull().alias("no_id"), doc_id.alias("doc_id"))


def _frequent_winners(marks: DataFrame, share: float) -> DataFrame:
    found = marks.select("digest").freqItems(["digest"], share)
    candidates = found.select(F.explode("digest_freqItems").alias("digest"))
    return (marks.join(F.broadcast(candidates), "digest", "left_semi").groupBy("digest")
            .agg(F.min("rank").alias("_best"), F.count("*").alias("_copies"))
            .select(F.col("digest").alias("_digest"), "_best", "_copies"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = FREQUENT) -> DataFrame:
    """One row per input row: its id, the id that stays for its text, the group's size.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal if
    they differ in white space only; null equals empty. The row with the most
    characters stays, then the smallest id. Of fully repeated rows exactly one is
    kept. Rows with a null id take part and lose ties.
    """
    marks = stored(docs.select(digest(F.col(text)).alias("digest"),
                               _rank(F.col(doc_id), F.length(F.coalesce(F.col(text), F.lit("")))).alias("rank")),
                   "copies")
    known = marks.join(F.broadcast(_frequent_winners(marks, share)), F.col("digest") == F.col("_digest"), "left")
    beaten = F.coalesce(F.col("rank") != F.col("_best"), F.lit(False))
    group = Window.partitionBy("digest")
    rest = (known.filter(~beaten)
            .withColumn("_place", F.row_number().over(group.orderBy("rank")))
            .withColumn("_best", F.first("rank").over(group.orderBy("rank")))
            .withColumn("_copies", F.coalesce("_copies", F.count("*").over(group))))
    both = known.filter(beaten).withColumn("_place", F.lit(0)).unionByName(rest)
    return both.select(F.col("rank.doc_id").alias("doc_id"), F.col("_best.doc_id").alias("keep_id"),
                       F.col("_copies").alias("group_size"), (F.col("_place") == 1).alias("kept"),
                       F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = FREQUENT) -> DataFrame:
    """The rows of ``docs`` that stay, one for each different text, columns unchanged.

    Frequent copies are dropped while reading, so only rare texts and winners are
    shuffled with their contents. Ties and nulls are treated as in ``mark_copies``.
    """
    rows = docs.select(F.struct("*").alias("_doc"), digest(F.col(text)).alias("digest"),
                       _rank(F.col(doc_id), F.length(F.coalesce(F.col(text), F.lit("")))).alias("rank"))
    marks = stored(rows.select("digest", "rank"), "copies")
    known = rows.join(F.broadcast(_frequent_winners(marks, share)), F.col("digest") == F.col("_digest"), "left")
    left = known.filter(F.coalesce(F.col("rank") == F.col("_best"), F.lit(True)))
    place = F.row_number().over(Window.partitionBy("digest").orderBy("rank"))
    return left.withColumn("_place", place).filter("_place = 1").select("_doc.*")
