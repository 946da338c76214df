"""Experiment assignment against SQL statements of the same results, the hash vectors, targeting
semantics and the stickiness of the assignment job."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from waymark.functions.hashing import (concat_hash_col, hash_scale_col, signed_abs, string_hash_unsigned,
                                       string_hash_unsigned_col)
from waymark.operators import experiments as XO
from waymark.plans import experiments as X

CASES = [
    ("user_attributes", X.user_attributes, X.USER_ATTRIBUTES_SQL),
    ("active_experiments", X.active_experiments, X.ACTIVE_EXPERIMENTS_SQL),
    ("in_variant", X.in_variant, X.IN_VARIANT_SQL),
    ("resolve_config", X.resolve_config, X.RESOLVE_CONFIG_SQL),
    ("variant_conversion_summary", X.variant_conversion_summary, X.VARIANT_CONVERSION_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


def test_attribute_conversions(spark, sf001, duck001, scratch):
    df = X.attribute_conversions(spark, sf001, out_dir=os.path.join(scratch, "conv"))
    assert_same_rows(df, duck001, X.ATTRIBUTE_CONVERSIONS_SQL)
    events = spark.read.parquet(os.path.join(scratch, "conv", "events"))
    assert events.count() == df.count()
    assert events.where(F.col("metadata")["action_type"] != "ab_test_conversion").count() == 0


VECTORS = [("user_12345_checkout", 1994726086), ("anonymous_checkout", 1593029848),
           ("u\U0001F600_t", 1811810957), ("polygenelubricants", 2147483648)]


def test_hash_vectors(spark):
    for s, expected in VECTORS:
        assert signed_abs(string_hash_unsigned(s)) == expected
    df = spark.createDataFrame([(s[: s.rindex("_")], s[s.rindex("_"):], e) for s, e in VECTORS if "_" in s],
                               "prefix string, suffix string, expected long")
    head, tail = string_hash_unsigned_col(F.col("prefix")), string_hash_unsigned_col(F.col("suffix"))
    for r in df.select(concat_hash_col(head, tail, hash_scale_col(F.col("suffix"))).alias("h"), "expected").collect():
        assert r["h"] == r["expected"]
    whole = spark.createDataFrame([("polygenelubricants",)], "s string").select(
        string_hash_unsigned_col(F.col("s")).alias("h")).first()["h"]
    assert signed_abs(whole) == 2147483648


CONFIGS = ("test_name string, test_id string, status string, fetched_at timestamp, start_date string, end_date string, "
           "traffic_allocation double, variants array<struct<variant_id string, variant_name string, traffic_weight double, "
           "config map<string, string>>>, targeting_rules array<struct<attribute string, operator string, "
           "value struct<str string, num double, bool boolean>>>")


def configs(spark, tests):
    """Made-up experiments for the tests, from ``{name: (variants, rules)}``."""
    at = dt.datetime(2026, 3, 1)
    return XO.current_tests(spark.createDataFrame(
        [(name, "id", "active", at, "2026-03-01", "2026-04-01", 1.0, variants, rules) for name, (variants, rules) in tests.items()],
        CONFIGS))


def test_targeting_semantics(spark):
    # made-up players for the test
    attrs = spark.createDataFrame([("u1", "d1", 5, "ios", None), ("u2", "d2", 20, None, "Pixel 8")],
                                  "user_id string, device_id string, level int, platform string, device_model string")
    cases = {
        "eq_str": ([("platform", "equals", ("ios", None, None))], [True, False]),
        "neq_missing": ([("platform", "not_equals", ("ios", None, None))], [False, True]),
        "eq_num": ([("level", "equals", (None, 5.0, None))], [True, False]),
        "eq_num_vs_str": ([("level", "equals", ("5", None, None))], [False, False]),
        "eq_str_vs_num": ([("platform", "equals", (None, 5.0, None))], [False, False]),
        "eq_bool": ([("platform", "equals", (None, None, True))], [False, False]),
        "neq_bool": ([("platform", "not_equals", (None, None, True))], [True, True]),
        "gt": ([("level", "greater_than", (None, 10.0, None))], [False, True]),
        "lt": ([("level", "less_than", (None, 20.0, None))], [True, False]),
        "gt_text": ([("platform", "greater_than", (None, 1.0, None))], [False, False]),
        "contains": ([("device_model", "contains", ("Pix", None, None))], [False, True]),
        "contains_number": ([("level", "contains", ("5", None, None))], [False, False]),
        "unknown_op": ([("level", "starts_with", ("1", None, None))], [False, False]),
        "no_attribute": ([(None, "equals", ("1", None, None)), ("height", "not_equals", ("1", None, None))], [False, False]),
        "no_value": ([("platform", "equals", None)], [False, False]),
        "both": ([("level", "less_than", (None, 50.0, None)), ("platform", "equals", ("ios", None, None))], [True, False]),
        "no_rules": ([], [True, True]),
        "null_rules": (None, [True, True]),
    }
    tests = configs(spark, {name: ([], rules) for name, (rules, _) in cases.items()})
    got = {(r["test_name"], r["user_id"]): r["matched"] for r in XO.match_targeting(attrs, tests).collect()}
    assert got == {(name, user): m for name, (_, both) in cases.items() for user, m in zip(("u1", "u2"), both)}


def test_variants_are_walked_in_order_and_may_leave_a_gap(spark):
    weights = {"gap": [0.5, 0.4], "whole": [0.1, 0.2, 0.7], "unweighted": [None, 1.0], "none": []}
    tests = configs(spark, {name: ([(str(k), f"v{k}", w, None) for k, w in enumerate(ws)], None) for name, ws in weights.items()})
    users = spark.range(3000).select(F.concat(F.lit("u"), "id").alias("user_id"))
    rows = XO.assign_variants(XO.hash_users(users, tests)).collect()
    assert len(rows) == 12_000
    for r in rows:
        assert r["hash"] == signed_abs(string_hash_unsigned(f"{r['user_id']}_{r['test_name']}"))
        upto, expected = 0.0, None
        for k, weight in enumerate(weights[r["test_name"]]):
            upto += (weight or 0.0) * 1000
            if upto > r["hash"] % 1000:
                expected = str(k)
                break
        assert (r["bucket"], r["variant_id"]) == (r["hash"] % 1000, expected)


def test_any_number_of_experiments(spark):
    tests = configs(spark, {f"t{k}": ([("a", "A", 1.0, {"k": "v"})], None) for k in range(12_000)})
    users = spark.createDataFrame([("u1", "d1", 1, None), ("u2", None, None, None)],
                                  "user_id string, device_id string, level int, last_seen timestamp")
    found = XO.new_assignments(users, tests, 1_773_000_000_000)
    assert found.count() == found.select("user_id", "test_name").distinct().count() == 24_000


def test_sticky_assignments_rerun_creates_nothing(spark, sf001, scratch):
    store = os.path.join(scratch, "store")
    first = X.sticky_assignments(spark, sf001, store_dir=store)
    new_first = first.where("is_new").count()
    assert new_first > 0
    keys = first.select("user_id", "test_name")
    assert keys.distinct().count() == keys.count()
    again = X.sticky_assignments(spark, sf001, store_dir=store)
    assert again.where("is_new").count() == 0
    assert again.count() == first.count()
    stored = spark.read.parquet(f"{sf001}/assignments.parquet")
    kept = first.where(~F.col("is_new")).join(stored.dropDuplicates(["user_id", "test_name"]),
                                              ["user_id", "test_name", "variant_id"], "left_anti")
    assert kept.count() == 0


def test_judged_attributes_matches_window_top_one(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from waymark.operators.experiments import judged_attributes

    schema = ("user_id string, level int, registration_date string, platform string, app_version string, "
              "device_id string, device_model string, last_seen timestamp")
    t1, t2 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2)
    # made-up profiles and devices: null last_seen, ties on last_seen, null devices
    rows = [("a", 1, None, "ios", "1", "d1", "m", t1), ("a", 1, None, "ios", "1", "d2", "m", t1),
            ("a", 1, None, "ios", "1", "d0", "m", None), ("b", 0, None, None, None, None, None, None),
            ("c", 2, None, "android", "2", None, "m", t2), ("c", 2, None, "android", "2", "d9", "m", t1),
            ("d", 3, None, "ios", "3", None, None, None), ("d", 3, None, "ios", "3", "d5", None, None)]
    df = spark.createDataFrame(rows, schema)
    w = Window.partitionBy("user_id").orderBy(F.desc_nulls_last("last_seen"), F.desc_nulls_last("device_id"))
    expected = sorted(df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r").collect())
    assert sorted(judged_attributes(df).collect()) == expected


def test_stopped_run_still_emits_its_events(spark, sf0001, scratch):
    done, stopped = os.path.join(scratch, "done"), os.path.join(scratch, "stopped")
    new = X.sticky_assignments(spark, sf0001, store_dir=done).where("is_new").count()
    # a run that stored its assignments and went no further
    spark.read.parquet(f"{done}/assignments").write.partitionBy("run").parquet(f"{stopped}/assignments")
    for _ in range(2):
        assert X.sticky_assignments(spark, sf0001, store_dir=stopped).where("is_new").count() == 0
        assert spark.read.parquet(f"{stopped}/events").count() == new > 0


def test_damaged_store_is_no_empty_store(spark, sf0001, scratch):
    store = os.path.join(scratch, "damaged")
    os.makedirs(f"{store}/assignments/run=1")
    with open(f"{store}/assignments/run=1/part-0.parquet", "w") as file:
        file.write("made up for the test: not a Parquet file")
    with pytest.raises(Exception, match="part-0.parquet"):
        X.sticky_assignments(spark, sf0001, store_dir=store).collect()
