"""Physical plans keep the shape the jobs are designed for: one shuffle for
all server rules, partition pruning for interval filters on partitioned
tables, column pruning at the scan, and no Python outside the cooldown and
stream operators."""

import os

from waymark.operators import dashboard as D
from waymark.operators import server_rules as R
from waymark.operators.history import NO_SPLIT
from waymark.plans import dashboard, etl, exploration, fraud


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_server_rules_shuffle_once(spark, sf001):
    gps = spark.read.parquet(f"{sf001}/gps_fixes.parquet")
    plan = _plan(R.detect_fraud(gps, split=NO_SPLIT))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ReadSchema: struct<seq:bigint,user_id:string,timestamp:bigint,latitude:double,longitude:double,accuracy:double>" in plan


def test_device_rules_shuffle_once(spark, sf001):
    plan = _plan(exploration.location_verdicts(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_interval_filter_prunes_partitions(spark, sf001, scratch):
    path = os.path.join(scratch, "sus")
    etl.suspicious_activities(spark, sf001).write.partitionBy("year", "month", "day", "hour").parquet(path)
    table = spark.read.parquet(path)
    iv = D.Interval.between("2026-03-23T00:00:00Z", "2026-03-30T00:00:00Z")
    plan = _plan(D.filter_events(table, iv, [D.Selector("suspicious_type", "location_spoofing")]))
    assert "PartitionFilters: [" in plan and "make_date" in plan.split("PartitionFilters: [")[1].split("]")[0]
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(timestamp," in pushed


def test_no_python_in_column_jobs(spark, sf001):
    for df in [fraud.detect_fraud(spark, sf001), exploration.location_verdicts(spark, sf001),
               etl.daily_user_metrics(spark, sf001), dashboard.user_activity(spark, sf001)]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_curated_scan_prunes_columns(spark, sf001):
    plan = _plan(dashboard.heatmap_grid(spark, sf001))
    assert "ReadSchema: struct<event_type:string,timestamp:bigint,location:struct<latitude:double,longitude:double>>" in plan
