"""Every job runs on the small tables holding nulls, repeated rows and
repeated keys, and keeps the row-count invariants it promises there."""

import inspect

import pytest
from pyspark.sql import functions as F

from waymark.plans import etl, exploration, fraud


def test_curated_tables_keep_every_row(spark, odd):
    raw = spark.read.parquet(f"{odd}/game_events.parquet")
    for kind, fn in [("location_exploration", etl.location_events), ("user_action", etl.user_actions),
                     ("suspicious_activity", etl.suspicious_activities)]:
        assert fn(spark, odd).count() == raw.where(F.col("event_type") == kind).count()


def test_rules_keep_one_row_per_fix(spark, odd):
    fixes = spark.read.parquet(f"{odd}/gps_fixes.parquet").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    n = fixes.count()
    assert fraud.movement_legs(spark, odd).count() == n
    assert exploration.location_verdicts(spark, odd).count() == n
    assert exploration.classify_tile_visits(spark, odd).count() == n
