"""Reports that apply the corpus operators to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.llm import alignment, exact_dedup, language, mixing, near_dedup, neighbours, packing, quality, repeats, tokens, urls, warc
from waymark.llm.tables import read_table

URL_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"),
)
TOKEN_LIMIT = 1024  # documents with more tokens don't fit into one sequence


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measures and whether the rules keep it."""
    docs = quality.measures(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    m = F.col("measures")
    return docs.select("doc_id", *[m[name].alias(name) for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                       quality.base_failed(m).alias("base_failed"), quality.passes(m).alias("kept"))


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's bytes and tokens, and whether it exceeds one training sequence."""
    counts = tokens.count_tokens(read_table(spark, tables_dir, "documents"), tokens.default_vocabulary())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host and path with the filter's verdict."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return urls.judge_urls(pages, URL_RULES).select("page.page_id", "judged.*")


def copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_dedup.mark_copies(read_table(spark, tables_dir, "documents"))


def sequence_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces and their places in training sequences."""
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokens.default_vocabulary())


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, its source's target and the words that the mix takes from it, in training order."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs, mixing.rotating_schedule(docs)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "positions").orderBy(
        F.get("positions", F.lit(0)).asc_nulls_last())


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as read back from a new WARC archive through its index."""
    pages = read_table(spark, tables_dir, "pages")
    return warc.look_up(warc.write_archive(pages), pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's predicted language; a fifth of the documents is held out from learning."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"))
    model = language.learn(docs.filter("not held_out"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return language.identify(docs, model).select("doc_id", held_out.alias("held_out"), F.col("lang").alias("lang_pred"),
                                                 "score", "spans")


def near_copy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies by word pairs, and the one that stays."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), words=2, percent=80)


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return repeats.remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors, vectors.select("vec_id").filter("vec_id % 20 = 0"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece vocabulary match in every document."""
    pieces = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.alignment_counts(read_table(spark, tables_dir, "documents"), tokens.default_vocabulary(), pieces)
