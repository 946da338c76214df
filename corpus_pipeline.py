"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, tables_dir)`` and
works on all that the step before it kept. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.llm import exact_dedup, mixing, near_dedup, packing, quality, tokens
from waymark.llm.tables import read_table, stored


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good_documents(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each different text."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' weights, in training order."""
    return mixing.mix(docs, mixing.rotating_schedule(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' token ids in training sequences, in the order in which the documents are stored."""
    placed = packing.with_place(docs, "doc_id", "text")
    return packing.pack_documents(placed, tokens.default_vocabulary(), place="place", with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result but the last is stored and read again."""
    rows = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        rows = stored(stage(spark, rows, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, rows, tables_dir)
