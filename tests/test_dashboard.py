"""Dashboard reports against SQL statements of the same results, and the sketch error bound."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from waymark.operators import curated as C
from waymark.operators import dashboard as D
from waymark.plans import dashboard as Q

CASES = [
    ("overview", Q.overview, Q.OVERVIEW_SQL),
    ("platform_distribution", Q.platform_distribution, Q.PLATFORM_DISTRIBUTION_SQL),
    ("user_activity", Q.user_activity, Q.USER_ACTIVITY_SQL),
    ("feature_usage", Q.feature_usage, Q.FEATURE_USAGE_SQL),
    ("fraud_timeline", Q.fraud_timeline, Q.FRAUD_TIMELINE_SQL),
    ("top_suspicious_types", Q.top_suspicious_types, Q.TOP_SUSPICIOUS_TYPES_SQL),
    ("high_risk_users", Q.high_risk_users, Q.HIGH_RISK_USERS_SQL),
    ("ab_test_results", Q.ab_test_results, Q.AB_TEST_RESULTS_SQL),
    ("heatmap_grid", Q.heatmap_grid, Q.HEATMAP_GRID_SQL),
    ("heatmap_points", Q.heatmap_points, Q.HEATMAP_POINTS_SQL),
    ("filter_events", Q.filter_events, Q.FILTER_EVENTS_SQL),
    ("event_timeseries", Q.event_timeseries, Q.EVENT_TIMESERIES_SQL),
    ("top_n_values", Q.top_n_values, Q.TOP_N_VALUES_SQL),
]

JSON_COLS = ("fraud_details",)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql, JSON_COLS)


def test_sketch_estimates_within_bound(spark, sf001):
    loc = C.location_events(spark.read.parquet(f"{sf001}/game_events.parquet"))
    est = {r["bucket_start"]: r["unique_users_estimate"] for r in D.approx_unique_users(loc).collect()}
    exact = {r["b"]: r["n"] for r in loc.where(F.col("timestamp").isNotNull()).groupBy(
        D.bucket_start("hour").alias("b")).agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n + 1e-9
    sketches = D.hourly_user_sketches(loc).withColumn("day", F.to_date("bucket_start"))
    merged = {r["day"]: r["unique_users_estimate"] for r in D.merge_user_sketches(sketches, "day").collect()}
    per_day = {r["d"]: r["n"] for r in loc.where(F.col("timestamp").isNotNull()).groupBy(
        F.to_date(F.timestamp_millis("timestamp")).alias("d")).agg(F.count_distinct("user_id").alias("n")).collect()}
    for d, n in per_day.items():
        assert abs(merged[d] - n) <= 0.05 * n + 1e-9


def test_filter_events_strict_bound_and_partition_predicate(spark, sf001):
    sus = C.suspicious_activities(spark.read.parquet(f"{sf001}/game_events.parquet"))
    iv = D.Interval.between("2026-03-23T00:00:00Z", "2026-03-30T00:00:00Z")
    ge = D.filter_events(sus, iv, bounds=[D.Bound("risk_score", 70.0)]).count()
    gt = D.filter_events(sus, iv, bounds=[D.Bound("risk_score", 70.0, strict=True)]).count()
    eq = D.filter_events(sus, iv).where(F.col("risk_score") == 70.0).count()
    assert ge - gt == eq


def test_user_activity_hot_key_split_is_exact(spark, sf001):
    from waymark.operators.history import NO_SPLIT, HotKeySplit

    loc = C.location_events(spark.read.parquet(f"{sf001}/game_events.parquet"))
    iv = D.Interval.lookback("2026-03-30T00:00:00Z", 24 * 28)
    tiny = HotKeySplit(min_hot_rows=30, max_hot_keys=10, rows_per_chunk=25, min_input_bytes=0)
    plain = {r["bucket_start"]: r["distance_covered"] for r in D.user_activity(loc, iv, split=NO_SPLIT).collect()}
    split = {r["bucket_start"]: r["distance_covered"] for r in D.user_activity(loc, iv, split=tiny).collect()}
    assert plain.keys() == split.keys()
    for k, v in plain.items():
        assert split[k] == pytest.approx(v, rel=1e-12, abs=1e-12)
