"""Ingestion jobs: unpacking upload bodies into raw events, and decoding the
record stream's contents into GPS fixes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.session import new_run_folder
from waymark.sources import stream_records as SR
from waymark.sources import uploads as U
from waymark.sources.tables import read_table

log = logging.getLogger(__name__)


def run_ingest_uploads(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Unpack every received body: events are written to ``<out>/raw_events``
    (partitioned by arrival date), bodies that do not parse to
    ``<out>/quarantine`` with their arrival time and the error."""
    events, quarantine = U.unpack_uploads(read_table(spark, tables_dir, "upload_batches"))
    ev_obs, q_obs = Observation("uploads_events"), Observation("uploads_quarantine")
    (events.observe(ev_obs, F.count(F.lit(1)).alias("n"))
           .withColumn("arrival_date", F.to_date("received_at"))
           .write.mode("overwrite").partitionBy("arrival_date").parquet(f"{out_dir}/raw_events"))
    (quarantine.observe(q_obs, F.count(F.lit(1)).alias("n"))
               .write.mode("overwrite").parquet(f"{out_dir}/quarantine"))
    report = {"events": int(ev_obs.get["n"]), "quarantined": int(q_obs.get["n"])}
    log.info("upload ingestion: %s", report)
    return report


def ingest_upload_batches(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_folder(spark, "uploads")
    run_ingest_uploads(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/raw_events").drop("arrival_date")


def run_decode_fixes(spark: SparkSession, tables_dir: str, out_dir: str) -> dict:
    """Decode stored stream records: valid fixes to ``<out>/fixes``, rejected
    records to ``<out>/quarantine``; returns valid, skipped and rejected counts."""
    classified = SR.classify_records(read_table(spark, tables_dir, "stream_records"))
    obs = Observation("decode_counts")
    counted = classified.observe(
        obs, *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ("valid", "skipped", "rejected")])
    counted.write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/_classified")
    stored = spark.read.parquet(f"{out_dir}/_classified")
    stored.where(F.col("status") == "valid").select(*SR.FIX_COLUMNS).write.mode("overwrite") \
        .parquet(f"{out_dir}/fixes")
    stored.where(F.col("status") == "rejected").select("seq_no", "data", "reason").write.mode("overwrite") \
        .parquet(f"{out_dir}/quarantine")
    report = {k: int(v) for k, v in obs.get.items()}
    log.info("record decoding: %s", report)
    return report


def decode_fixes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_folder(spark, "decode")
    run_decode_fixes(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/fixes")


def upload_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received bodies that are not JSON objects, with arrival time and the reason."""
    return U.unpack_uploads(read_table(spark, tables_dir, "upload_batches"))[1]


def record_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream records rejected by decoding: seq_no, data and the reason."""
    return SR.rejected_records(read_table(spark, tables_dir, "stream_records"))


def decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of valid, skipped and rejected stream records, with rejections by reason."""
    classified = SR.classify_records(read_table(spark, tables_dir, "stream_records"))
    return (classified.groupBy("status", "reason").agg(F.count(F.lit(1)).alias("records"))
            .orderBy("status", F.asc_nulls_first("reason")))

