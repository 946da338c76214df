"""Experiments: targeting, traffic allocation, variant assignment, sticky
assignments, variant lookups and conversion attribution.

Configurations stay a table with one row per test, which holds its rules and the
upper end of each variant's bucket range. Players meet tests in a join, so there may
be any number of them; Spark sends the tests to the players where they are few.
"""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from waymark.functions.hashing import concat_hash_col, hash_scale_col, string_hash_unsigned_col

TEXT_ATTRIBUTES = ["user_id", "registration_date", "platform", "app_version", "device_id", "device_model"]
NUMBER_ATTRIBUTES = ["level"]


def user_attributes(profiles: DataFrame, devices: DataFrame) -> DataFrame:
    """Profile fields merged with device fields; either side may be missing.
    Devices never signed in (null user) are left out.

    The full outer join is written as every device row left-joined to its
    profile plus the profiles with no device: adaptive execution can split a
    user with a huge number of devices on the streamed side of a left join,
    which it cannot do for a full outer join, and the anti join only sees
    distinct device users."""
    p = profiles.select("user_id", "level", "registration_date", "platform", "app_version")
    d = devices.where(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_duser"), "device_id", "device_model", "last_seen")
    with_device = d.join(p, d["_duser"] == p["user_id"], "left").select(
        F.col("_duser").alias("user_id"), "level", "registration_date", "platform", "app_version",
        "device_id", "device_model", "last_seen")
    device_users = d.select("_duser").distinct()
    without_device = p.join(device_users, p["user_id"] == device_users["_duser"], "left_anti").select(
        "user_id", "level", "registration_date", "platform", "app_version",
        F.lit(None).cast(d.schema["device_id"].dataType).alias("device_id"),
        F.lit(None).cast(d.schema["device_model"].dataType).alias("device_model"),
        F.lit(None).cast(d.schema["last_seen"].dataType).alias("last_seen"))
    j = with_device.unionByName(without_device)
    return j.select("user_id", F.coalesce(F.col("level"), F.lit(0)).cast("int").alias("level"),
                    "registration_date", "platform", "app_version", "device_id", "device_model",
                    "last_seen")


def current_configs(experiments: DataFrame) -> DataFrame:
    """The latest fetched configuration of each test."""
    latest = F.max_by(F.struct(*experiments.columns), F.struct("fetched_at", "test_id"))
    return experiments.groupBy("test_name").agg(latest.alias("c")).select("c.*")


def current_tests(experiments: DataFrame) -> DataFrame:
    """The current configurations, ready to be matched with players.

    ``ranges`` holds the variants in their order, each with ``upto``, the running sum
    of weights times 1000 in double arithmetic."""
    instant = lambda name: F.unix_millis(F.col(name).try_cast("timestamp"))
    running = lambda place: F.aggregate(F.slice("variants", 1, place + 1), F.lit(0.0), lambda total, v: total + F.coalesce(
        v["traffic_weight"], F.lit(0.0)) * 1000)
    ranges = F.transform("variants", lambda v, place: F.struct(
        v["variant_id"].alias("variant_id"), v["variant_name"].alias("variant_name"),
        F.coalesce(v["config"], F.create_map().cast("map<string,string>")).alias("config"), running(place).alias("upto")))
    suffix = F.concat(F.lit("_"), "test_name")
    return current_configs(experiments).select(
        "test_name", "status", instant("start_date").alias("start_ms"), instant("end_date").alias("end_ms"),
        (F.coalesce("traffic_allocation", F.lit(0.0)) * 100).alias("traffic_percent"), "targeting_rules",
        ranges.alias("ranges"), string_hash_unsigned_col(suffix).alias("suffix_hash"),
        hash_scale_col(suffix).alias("suffix_scale"))


def active_experiments(experiments: DataFrame, at: str) -> DataFrame:
    """Tests whose current config is 'active' with start <= at <= end."""
    at_ts = F.lit(dt.datetime.fromisoformat(at.replace("Z", "+00:00")))
    cur = current_configs(experiments)
    start = F.col("start_date").try_cast("timestamp")
    end = F.col("end_date").try_cast("timestamp")
    return (cur.where((F.col("status") == "active") & (start <= at_ts) & (at_ts <= end))
               .select("test_name", "test_id", "traffic_allocation",
                       F.size("variants").cast("int").alias("variant_count"),
                       F.aggregate("variants", F.lit(0.0),
                                   lambda acc, v: acc + F.coalesce(v["traffic_weight"], F.lit(0.0)))
                       .alias("weight_sum")))


def with_tests(players: DataFrame, tests: DataFrame) -> DataFrame:
    """Every player row with every test.

    Rows are dealt into shares and each share gets a copy of the tests. If these are too
    many to be broadcast, players are shuffled evenly, whatever their ids are."""
    shares = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    plain = [name for name, kind in players.dtypes if not kind.startswith("map")]
    dealt = players.withColumn("_share", F.pmod(F.xxhash64(*plain), F.lit(shares)))
    copies = tests.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shares - 1).cast("bigint"))))
    return dealt.join(copies, "_share").drop("_share")


def matched(texts: Column, numbers: Column) -> Column:
    """Whether a player, given as maps of attributes, meets all ``targeting_rules`` of a test.

    A rule compares only values of its own type. Missing attributes fail every operator
    but ``not_equals``, and unknown operators fail."""
    def holds(rule: Column) -> Column:
        text, number = F.try_element_at(texts, rule["attribute"]), F.try_element_at(numbers, rule["attribute"])
        value, operator = rule["value"], rule["operator"]
        equal = F.coalesce(F.when(value["str"].isNotNull(), text == value["str"]).otherwise(number == value["num"]), F.lit(False))
        return (F.when(operator == "equals", equal).when(operator == "not_equals", ~equal)
                .when(operator == "contains", F.coalesce(text.contains(value["str"]), F.lit(False)))
                .when(operator == "greater_than", F.coalesce(number > value["num"], F.lit(False)))
                .when(operator == "less_than", F.coalesce(number < value["num"], F.lit(False))).otherwise(False))

    return F.coalesce(F.forall("targeting_rules", holds), F.lit(True))


def _attribute_maps(attributes: DataFrame) -> dict[str, Column]:
    """Attributes by name; the join that follows keeps them from being rebuilt for every rule."""
    pairs = lambda names, kind: F.create_map(*[c for n in names if n in attributes.columns for c in (F.lit(n), F.col(n).cast(kind))])
    return {"_texts": pairs(TEXT_ATTRIBUTES, "string"), "_numbers": pairs(NUMBER_ATTRIBUTES, "double")}


def match_targeting(attributes: DataFrame, tests: DataFrame) -> DataFrame:
    players = attributes.select("user_id", "device_id", *[c.alias(n) for n, c in _attribute_maps(attributes).items()])
    return _matched_pairs(players, tests.select("test_name", "targeting_rules")).select("user_id", "device_id", "test_name", "matched")


def _matched_pairs(players: DataFrame, tests: DataFrame) -> DataFrame:
    return with_tests(players, tests).withColumn("matched", matched(F.col("_texts"), F.col("_numbers")))


def hash_users(users: DataFrame, tests: DataFrame) -> DataFrame:
    """Per user and test: ``hash`` of '<user>_<test>' and ``in_traffic``."""
    hashed = users.withColumn("_hash", string_hash_unsigned_col(F.coalesce("user_id", F.lit("anonymous"))))
    return _in_traffic(with_tests(hashed, tests.drop("targeting_rules"))).drop("_hash")


def _in_traffic(pairs: DataFrame) -> DataFrame:
    hashed = pairs.withColumn("hash", concat_hash_col(F.col("_hash"), F.col("suffix_hash"), F.col("suffix_scale")))
    return hashed.withColumn("in_traffic", (F.col("hash") % 100).cast("double") < F.col("traffic_percent"))


def assign_variants(hashed: DataFrame) -> DataFrame:
    """Adds ``bucket`` and the id, name and config of the first variant whose range goes
    beyond it; these are null when the weights fall short."""
    rows = hashed.withColumn("bucket", (F.col("hash") % 1000).cast("int"))
    beyond = F.filter("ranges", lambda v: v["upto"] > F.col("bucket").cast("double"))
    return rows.withColumn("_variant", F.get(beyond, F.lit(0))).select(
        "*", "_variant.variant_id", "_variant.variant_name", "_variant.config").drop("_variant")


def traffic_users(profiles: DataFrame, devices: DataFrame) -> DataFrame:
    """Distinct non-null player ids of profiles and devices, plus 'anonymous'."""
    ids = (profiles.select("user_id").unionByName(devices.select("user_id"))
           .where(F.col("user_id").isNotNull()))
    anon = profiles.sparkSession.createDataFrame([("anonymous",)], "user_id string")
    return ids.unionByName(anon).distinct()


def stored_assignments(assignments: DataFrame) -> DataFrame:
    """Stored assignments, one per user and test (stored repeats are copies)."""
    return (assignments.select("user_id", "test_name", "variant_id", "variant_name",
                               "assignment_timestamp", "config")
            .dropDuplicates(["user_id", "test_name"]))


def judged_attributes(attributes: DataFrame) -> DataFrame:
    """One attribute row per user: the device with the latest last_seen, then
    the greatest device_id.

    An aggregation, not a per-user window: partial maxima are combined before
    the shuffle, so a user with a huge number of devices costs no more than
    any other. Nulls order below every value, as in a descending nulls-last
    sort; the remaining columns break exact ties."""
    cols = attributes.columns
    rest = [c for c in cols if c not in ("user_id", "last_seen", "device_id")]
    best = F.max(F.struct("last_seen", "device_id", *rest)).alias("_b")
    return attributes.groupBy("user_id").agg(best).select("user_id", *[F.col(f"_b.{c}") for c in cols
                                                                       if c != "user_id"]).select(*cols)


def new_assignments(attributes: DataFrame, tests: DataFrame, at_ms: int) -> DataFrame:
    """Candidate new assignments at ``at_ms`` for every judged user and active test:
    matched, in traffic and given a variant."""
    active = tests.where((F.col("status") == "active") & F.lit(at_ms).between(F.col("start_ms"), F.col("end_ms")))
    users = judged_attributes(attributes)
    users = users.select("user_id", string_hash_unsigned_col(F.col("user_id")).alias("_hash"),
                         *[c.alias(n) for n, c in _attribute_maps(users).items()])
    eligible = _in_traffic(_matched_pairs(users, active)).where("in_traffic AND matched")
    return assign_variants(eligible).where("variant_id IS NOT NULL").select(
        "user_id", "test_name", "variant_id", "variant_name", F.lit(at_ms).cast("bigint").alias("assignment_timestamp"), "config")


def attribute_conversions(calls: DataFrame, stored: DataFrame) -> DataFrame:
    """Conversion calls tagged with the variant held at that moment.

    A player holds at most one assignment per test, so the as-of lookup is an
    equi-join on (user_id, test_name) plus ``assignment_timestamp <= timestamp``."""
    a = stored.select("user_id", "test_name", "variant_id", "variant_name", "assignment_timestamp")
    j = calls.join(a, on=["user_id", "test_name"]).where(F.col("assignment_timestamp") <= F.col("timestamp"))
    return j.select("user_id", "test_name", "variant_id", "variant_name", "metric_name",
                    F.coalesce(F.col("value"), F.lit(1.0)).alias("value"), "timestamp")


def variant_conversion_summary(conversions: DataFrame, stored: DataFrame) -> DataFrame:
    per = conversions.groupBy("test_name", "variant_id", "variant_name", "metric_name").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("value").alias("total_value"))
    assigned = stored.groupBy("test_name", "variant_id").agg(F.count_distinct("user_id").alias("assigned_users"))
    j = per.join(assigned, on=["test_name", "variant_id"], how="left")
    return j.select("test_name", "variant_id", "variant_name", "metric_name", "conversions", "users",
                    "total_value", (F.col("total_value") / F.col("conversions")).alias("mean_value"),
                    F.coalesce("assigned_users", F.lit(0)).cast("bigint").alias("assigned_users"),
                    F.try_divide(F.col("users"), F.col("assigned_users")).cast("double").alias("conversion_rate"))


@F.pandas_udf(DoubleType())
def _two_sided(z: pd.Series) -> pd.Series:
    """Chance of a normal value at least as far from 0 as ``z``."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2)), na_action="ignore")


def judge_experiments(experiments: DataFrame, stored: DataFrame, conversions: DataFrame) -> DataFrame:
    """Per test and variant of the current configurations: conversion on the primary
    metric, its lift over the first variant with a two-proportion z-test, and how far
    the split of players is from the planned weights.

    Variants without players appear; what would divide by zero is null."""
    variants = current_configs(experiments).select(
        "test_name", "primary_metric", F.posexplode("variants").alias("_place", "_v")).select(
        "test_name", F.col("_v.variant_id").alias("variant_id"), F.col("_v.variant_name").alias("variant_name"),
        "primary_metric", "_place", F.coalesce("_v.traffic_weight", F.lit(0.0)).alias("_weight"))
    key = ["test_name", "variant_id"]
    users = stored.groupBy(*key).agg(F.count_distinct("user_id").alias("users"))
    converted = (conversions.groupBy(*key, F.col("metric_name").alias("primary_metric"))
                 .agg(F.count_distinct("user_id").alias("converted")))
    rows = (variants.join(users, key, "left").join(converted, [*key, "primary_metric"], "left")
            .fillna(0, ["users", "converted"]).withColumn("conversion_rate", F.try_divide("converted", "users")))
    test = Window.partitionBy("test_name")  # a row per variant
    base = lambda name: F.first(name).over(test.orderBy("_place"))
    pooled = F.try_divide(F.col("converted") + base("converted"), F.col("users") + base("users"))
    spread = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), "users") + F.try_divide(F.lit(1.0), base("users"))))
    lift = F.when(F.col("_place") > 0, F.col("conversion_rate") - base("conversion_rate"))
    expected = F.try_divide(F.sum("users").over(test) * F.col("_weight"), F.sum("_weight").over(test))
    rows = rows.withColumns({"lift": lift, "_z": F.try_divide(lift, spread), "expected_users": expected})
    rows = rows.withColumn("_off", F.try_divide(F.pow(F.col("users") - F.col("expected_users"), 2), "expected_users"))
    chi2 = F.when(F.count("_off").over(test) == F.count(F.lit(1)).over(test), F.sum("_off").over(test))
    return rows.withColumn("split_chi2", F.when(chi2 < 1e-9, 0.0).otherwise(chi2)).select(
        *key, "variant_name", "primary_metric", "users", "converted", "conversion_rate", "lift",
        _two_sided("_z").alias("p_value"), "expected_users", "split_chi2")


def measure_impact(experiments: DataFrame, assignments: DataFrame, locations: DataFrame, period: tuple[int, int],
                   span_ms: int) -> DataFrame:
    """Per test and variant, how many tiles players explored within ``span_ms`` before and after
    they were assigned, and how far the variant's mean lies from the first variant's.

    Players who explored much before also do so afterwards. That part is taken out with a
    regression over all players of the test, which leaves a smaller error. Only players
    whose two spans lie inside ``period`` (epoch milliseconds) count."""
    key, time = ["test_name", "variant_id"], F.col("assignment_timestamp")
    variants = current_configs(experiments).select("test_name", F.posexplode("variants").alias("_place", "_v")).select(
        "test_name", F.col("_v.variant_id").alias("variant_id"), F.col("_v.variant_name").alias("variant_name"), "_place")
    players = (stored_assignments(assignments).where((time - span_ms >= period[0]) & (time + span_ms <= period[1]))
               .select("user_id", *key, "assignment_timestamp").join(variants.select(*key), key, "left_semi"))
    tile = ["tile_x", "tile_y", "tile_z"]
    near = (locations.select("user_id", "timestamp", *tile).dropna().where(F.col("timestamp").between(*period))
            .join(players, "user_id").where((F.col("timestamp") >= time - span_ms) & (F.col("timestamp") < time + span_ms)))
    # a row per player, test and tile first, so that no player's events meet in one task
    tiles = near.groupBy("user_id", "test_name", *tile).agg(
        F.max((F.col("timestamp") < time).cast("int")).alias("before"), F.max((F.col("timestamp") >= time).cast("int")).alias("after"))
    counts = tiles.groupBy("user_id", "test_name").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    explored = players.join(counts, ["user_id", "test_name"], "left").fillna(0, ["before", "after"]).checkpoint()
    slope = explored.groupBy("test_name").agg(F.coalesce(
        F.try_divide(F.covar_pop("before", "after"), F.var_pop("before")), F.lit(0.0)).alias("_slope"))
    means = explored.join(slope, "test_name").withColumn("_adjusted", F.col("after") - F.col("_slope") * F.col("before")).groupBy(*key).agg(
        F.count(F.lit(1)).alias("players"), F.avg("before").alias("mean_before"), F.avg("after").alias("mean_after"),
        F.avg("_adjusted").alias("_mean"), F.when(F.count(F.lit(1)) > 1, F.var_samp("_adjusted") / F.count(F.lit(1))).alias("_error"))
    rows = variants.join(means, key, "left").fillna(0, ["players"])
    base = lambda name: F.first(name).over(Window.partitionBy("test_name").orderBy("_place"))  # a row per variant
    against = lambda value: F.when(F.col("_place") > 0, F.when(F.abs(value) < 1e-9, 0.0).otherwise(value))
    return rows.select(*key, "variant_name", "players", "mean_before", "mean_after",
                       against(F.col("_mean") - base("_mean")).alias("effect"),
                       against(F.sqrt(F.col("_error") + base("_error"))).alias("std_error"))
