"""Upload unpacking and stream record decoding on hand-built bodies and
records, including broken ones."""

import json
import os

from pyspark.sql import functions as F
from waymark.plans import ingest
from waymark.sources import uploads as U

UPLOAD = "batch_id string, received_at timestamp, app_version string, body string"

# Envelopes below are made up for the test.
ENV = {"event_type": "user_action", "timestamp": 5, "user_id": "u1", "session_id": "s",
       "metadata": {"action_type": "x", "n": 3, "f": 1.5, "b": True, "o": {"z": 1, "a": [1, 2]}, "nil": None}}


def test_unpack_batches_and_urgent_events(spark):
    batch = json.dumps({"events": [ENV, 7, dict(ENV, timestamp=6)], "batch_id": "b1", "app_version": "1"})
    rows = [("b1", None, "1", batch), (None, None, "1", json.dumps(dict(ENV, timestamp=9))),
            (None, None, "1", '{"events": [{"event_type"'), (None, None, "1", "[1, 2]")]
    events, quarantine = U.unpack_uploads(spark.createDataFrame(rows, UPLOAD))
    got = sorted(((r["batch_id"] or ""), r["position"], r["timestamp"]) for r in events.collect())
    assert got == [("", 0, 9), ("b1", 0, 5), ("b1", 2, 6)]
    meta = events.where("timestamp = 5").first()["metadata"]
    assert meta["n"] == "3" and meta["f"] == "1.5" and meta["b"] == "true"
    assert meta["o"] == '{"z":1,"a":[1,2]}' and meta["nil"] is None
    assert sorted(r["error"] for r in quarantine.collect()) == ["invalid_json", "not_a_json_object"]


def test_odd_upload_bodies_are_not_lost_or_invented(spark):
    event = json.dumps(ENV)
    rows = [("b1", None, "1", event + " trailing"),                                    # more than one JSON value
            ("b2", None, "1", json.dumps({"events": [event, ENV]})),                   # a string that holds an object
            ("b3", None, "1", json.dumps(dict(ENV, events="[1]", timestamp=7))),       # text in place of an array
            ("b4", None, "1", event + "] [1"), ("b5", None, "1", None), ("b6", None, "1", '{"events": []}')]
    events, quarantine = U.unpack_uploads(spark.createDataFrame(rows, UPLOAD))
    assert sorted((r["batch_id"] or "", r["position"], r["timestamp"]) for r in events.collect()) == [("", 0, 7), ("b2", 1, 5)]
    assert sorted((r["batch_id"], r["error"]) for r in quarantine.collect()) == [
        ("b1", "invalid_json"), ("b4", "invalid_json"), ("b5", "invalid_json")]


def test_ingest_job_counts(spark, sf001, scratch):
    report = ingest.run_ingest_uploads(spark, sf001, os.path.join(scratch, "up"))
    assert report["events"] > 0
    raw = spark.read.parquet(os.path.join(scratch, "up", "raw_events"))
    assert raw.count() == report["events"]


RECORD = "seq_no long, shard_id string, partition_key string, arrived_at timestamp, data string"


def _fix(**over):
    # A made-up stream record envelope.
    env = {"event_type": "location_exploration", "timestamp": 1000, "user_id": "u", "session_id": "s",
           "device_info": {"device_id": "d", "platform": "ios"},
           "location": {"latitude": 1.0, "longitude": 2.0, "accuracy": 5.0, "speed": 1.5}}
    env.update(over)
    return json.dumps(env)


def test_decode_job_counts(spark, sf001, scratch):
    report = ingest.run_decode_fixes(spark, sf001, os.path.join(scratch, "dec"))
    total = spark.read.parquet(f"{sf001}/stream_records.parquet").count()
    assert sum(report.values()) == total and report["valid"] > 0 and report["rejected"] > 0
    q = spark.read.parquet(os.path.join(scratch, "dec", "quarantine"))
    assert q.count() == report["rejected"] and q.where(F.col("reason").isNull()).count() == 0


def test_reports_add_up(spark, sf001):
    total = spark.read.parquet(f"{sf001}/stream_records.parquet").count()
    report = ingest.decode_report(spark, sf001).collect()
    assert sum(r["records"] for r in report) == total
    rejected = sum(r["records"] for r in report if r["status"] == "rejected")
    assert ingest.record_quarantine(spark, sf001).count() == rejected
    bodies = spark.read.parquet(f"{sf001}/upload_batches.parquet").count()
    assert 0 < ingest.upload_quarantine(spark, sf001).count() < bodies
