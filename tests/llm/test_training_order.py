"""Packing, mixing and archives as exact round trips, and the whole pipeline."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from waymark.llm import mixing, packing, tokens, warc
from waymark.llm.tables import stored


def test_packing_places_every_token_once(spark, sf0001):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").unionAll(
        spark.createDataFrame([(-1, None), (-2, "")], "doc_id long, text string"))
    library = Tokenizer.from_file(tokens.default_vocabulary())
    got = packing.pack_documents(docs, tokens.default_vocabulary(), with_ids=True).toPandas()
    whole = {r["doc_id"]: library.encode(r["text"] or "", add_special_tokens=False).ids + [2] for r in docs.collect()}
    for doc_id, pieces in got.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(pieces["ids"].to_list()).tolist() == whole[doc_id]
        assert (pieces["length"].iloc[1:] == 1024).all()
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence["offset"] == sequence["length"].cumsum() - sequence["length"]).all()
        assert sequence["length"].sum() <= 1024
    assert got["sequence_id"].nunique() <= 1.05 * got["length"].sum() / 1024 + 1
    assert packing.pack_documents(docs.limit(0), tokens.default_vocabulary()).count() == 0


def test_sequences_follow_the_stored_order(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    again = docs.withColumn("turn", F.lit(0)).unionAll(docs.withColumn("turn", F.lit(1)))  # every document twice
    rows = stored(again.repartitionByRange(4, "turn", F.xxhash64("doc_id")).sortWithinPartitions("turn", F.xxhash64("doc_id")), "order")
    got = corpus_pipeline.pack_sequences(spark, rows, sf0001).toPandas()
    assert "place" not in got and sorted(got["sequence_id"].unique()) == list(range(got["sequence_id"].nunique()))
    full = got[got["length"] == 1024].sort_values("sequence_id")
    turn = full.groupby(["doc_id", "piece"]).cumcount()  # a full piece's first copy comes before all second ones
    assert len(full) > 10 and turn.is_monotonic_increasing and turn.mean() == 0.5


def test_fullest_combination():
    assert packing.fullest({5: 1, 4: 2, 3: 1}, 8) == {4: 2}  # full with the two longest lengths
    assert packing.fullest({7: 3}, 6) == {}


def test_mix_meets_targets(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn(
        "source", F.when(F.col("doc_id") % 7 != 0, F.col("source")))
    plan = mixing.plan_mix(docs, mixing.rotating_schedule(docs))
    sums = plan.groupBy("doc.source").agg(F.first("target").alias("target"), F.first("source_size").alias("size"),
                                          F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most"))
    rows = sums.collect()
    assert sum(r["target"] for r in rows) == sum(r["size"] for r in rows) or abs(
        sum(r["target"] for r in rows) - sum(r["size"] for r in rows)) < 1e-3
    assert all(abs(r["taken"] - r["target"]) < 0.05 * r["target"] and r["most"] <= 3 for r in rows)
    # made up: a source of texts without words
    empty = spark.createDataFrame([(k, " ", "a") for k in range(9)] + [(9, "one two", "b")], "doc_id long, text string, source string")
    assert mixing.plan_mix(empty, mixing.rotating_schedule(empty)).agg(F.max("copies")).first()[0] <= 3
    assert mixing.mix(docs.limit(0), mixing.rotating_schedule(docs)).count() == 0


def test_archive_round_trip(spark):
    large, other = "<p>" + "x" * 2000, "y" * 999
    # made up for this test
    rows = [(1, "http://a.b/1", large), (2, "http://a.b/1", large), (3, None, large), (4, "http://b/2", other),
            (5, "http://b/2", other), (6, "no scheme\r\n", None), (7, "http://ü/é?q", "é\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archive = warc.write_archive(pages)
    got = {r["page_id"]: r for r in warc.look_up(archive, pages).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        data, revisit = (html or "").encode(), i in (1, 2)
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert got[i]["payload"] is None if revisit else bytes(got[i]["payload"]) == data
    one = warc.look_up(archive, pages.filter("page_id = 4"))
    assert sorted(r["page_id"] for r in one.collect()) == [4, 5]


def test_pipeline_runs_from_documents_to_sequences(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:2]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns
    ids = {r["doc_id"]: len(r["ids"]) == r["length"] for r in corpus_pipeline.pack_sequences(
        spark, stored(docs.withColumns({"place": F.lit("x"), "ids": F.lit("y")}), "clashing-names"), sf0001).collect()}
    assert len(ids) == docs.count() and all(ids.values())
    placed = corpus_pipeline.run(spark, sf0001)
    assert placed.count() > 0 and placed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 1024").count() == 0
