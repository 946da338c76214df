"""Churn scores against what players did in the following week, which the job may not see."""

import os

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.conftest import data_root
from waymark.operators import churn as C
from waymark.plans.churn import predict_churn
from waymark.sources.tables import read_table

AT, DAY = 1_774_224_000_000, 86_400_000


def test_scores_foretell_the_next_week(spark, scratch):
    tables = f"{data_root()}/sf0.1"
    events = read_table(spark, tables, "game_events")
    rows = predict_churn(spark, tables, out_dir=scratch).collect()
    seen, back = {}, set()
    for r in events.select("user_id", "timestamp", F.unix_millis("received_at").alias("arrived")).collect():
        if r["user_id"] in (None, "anonymous") or r["timestamp"] is None:
            continue
        if AT - 14 * DAY <= r["timestamp"] < AT and r["arrived"] < AT:
            seen[r["user_id"]] = max(seen.get(r["user_id"], 0), r["timestamp"])
        if AT <= r["timestamp"] < AT + 7 * DAY:
            back.add(r["user_id"])
    assert {r["user_id"]: r["last_seen"] for r in rows} == seen and len(rows) == len(seen) >= 500
    stayed = [r["churn_probability"] for r in rows if r["user_id"] not in back]
    returned = [r["churn_probability"] for r in rows if r["user_id"] in back]
    ranked = sum((s > r) + (s == r) / 2 for s in stayed for r in returned) / (len(stayed) * len(returned))
    mean = sum(r["churn_probability"] for r in rows) / len(rows)
    assert ranked >= 0.6 and abs(mean - len(stayed) / len(rows)) <= 0.1, (ranked, mean, len(stayed) / len(rows))
    assert PipelineModel.load(os.path.join(scratch, "model"))
    assert spark.read.parquet(os.path.join(scratch, "quality")).first()["ranked_right"] > 0.5


def test_scores_in_a_session_with_observed_queries(spark, sf0001):
    observed = Observation()
    spark.range(3).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get == {"n": 3}
    assert predict_churn(spark, sf0001).collect()


def test_little_history_still_gives_chances(spark, sf0001):
    for at in ("2026-03-03T00:00:00Z", "2000-01-01T00:00:00Z"):
        rows = predict_churn(spark, sf0001, at).collect()
        assert all(0 <= r["churn_probability"] <= 1 for r in rows)
        assert bool(rows) == at.startswith("2026")


def test_quality_counts_pairs(spark):
    # made-up scores: two who stayed away, three who returned
    rows = spark.createDataFrame([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.2, 0.0), (0.95, 0.0)], "churn_probability double, stayed_away double")
    got = C.quality(rows).first()
    assert got["ranked_right"] == pytest.approx((2 + 1.5) / 6) and got["players"] == 5 and got["stayed_away"] == 0.4
