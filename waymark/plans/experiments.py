"""Experiment jobs over player, device, experiment, assignment and
conversion tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timeparts import DAY_MS, parse_instant_ms
from waymark.operators import experiments as X
from waymark.operators.curated import location_events
from waymark.operators.events import user_action_events
from waymark.session import new_run_folder, shared_root
from waymark.sources.tables import read_table

DEFAULT_AT = "2026-03-16T00:00:00Z"


def _t(spark, d, name):
    return read_table(spark, d, name)


def _attributes(spark, d) -> DataFrame:
    return X.user_attributes(_t(spark, d, "player_profiles"), _t(spark, d, "player_devices"))


def user_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _attributes(spark, tables_dir).drop("last_seen")


def active_experiments(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    return X.active_experiments(_t(spark, tables_dir, "experiments"), at)


def match_targeting(spark: SparkSession, tables_dir: str) -> DataFrame:
    tests = X.current_tests(_t(spark, tables_dir, "experiments"))
    return X.match_targeting(_attributes(spark, tables_dir), tests)


def _hashed(spark, d):
    users = X.traffic_users(_t(spark, d, "player_profiles"), _t(spark, d, "player_devices"))
    return X.hash_users(users, X.current_tests(_t(spark, d, "experiments")))


def allocate_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _hashed(spark, tables_dir).select("user_id", "test_name", "hash", "in_traffic")


def assign_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.assign_variants(_hashed(spark, tables_dir)).select("user_id", "test_name", "bucket", "variant_id", "variant_name")


ASSIGNMENT_COLUMNS = ["user_id", "test_name", "variant_id", "variant_name", "assignment_timestamp", "config"]


STORE_SCHEMA = ("user_id string, test_name string, variant_id string, variant_name string, "
                "assignment_timestamp bigint, config map<string,string>, run string")


def _read_store(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What earlier runs stored under ``path``; no rows if there was none yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _emit_assignment_events(spark: SparkSession, store_dir: str) -> None:
    """Write one action per stored assignment for every run that has none yet, so a
    run that stopped after storing its assignments is made up for by the next."""
    emitted = _read_store(spark, f"{store_dir}/events", "run string").select("run").distinct()
    pending = _read_store(spark, f"{store_dir}/assignments", STORE_SCHEMA).join(emitted, on="run", how="left_anti")
    actions = user_action_events(
        pending, "ab_test_assignment",
        {"test_name": F.col("test_name"), "variant_id": F.col("variant_id"),
         "variant_name": F.col("variant_name"),
         "assignment_timestamp": F.col("assignment_timestamp").cast("string")},
        timestamp=F.col("assignment_timestamp"), keep=["run"])
    actions.write.mode("append").partitionBy("run").parquet(f"{store_dir}/events")


def run_assignment_job(spark: SparkSession, tables_dir: str, store_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Keep stored assignments and create new ones for eligible players.

    Stored assignments are the uploaded ``assignments`` table together with
    everything earlier runs appended under ``store_dir``. New assignments are
    appended there, with one ``ab_test_assignment`` action each, so rerunning
    at the same instant finds them stored and creates nothing new; the
    uploaded table itself is never rewritten. Returns every resulting
    assignment of the judged players with ``is_new``."""
    at_ms = parse_instant_ms(at)
    store_path = f"{store_dir}/assignments"
    stored_src = _t(spark, tables_dir, "assignments").select(*ASSIGNMENT_COLUMNS)
    stored_src = stored_src.unionByName(_read_store(spark, store_path, STORE_SCHEMA).select(*ASSIGNMENT_COLUMNS))
    attrs = _attributes(spark, tables_dir)
    users = attrs.select("user_id").distinct()
    stored = X.stored_assignments(stored_src).join(users, on="user_id", how="left_semi")
    fresh = X.new_assignments(attrs, X.current_tests(_t(spark, tables_dir, "experiments")), at_ms)
    fresh = fresh.join(stored.select("user_id", "test_name"), on=["user_id", "test_name"], how="left_anti")
    # Each run appends its own partition of the store, read back as this
    # run's new assignments.
    run_path = f"{store_path}/run={uuid.uuid4().hex[:12]}"
    fresh.write.mode("overwrite").parquet(run_path)
    fresh = spark.read.parquet(run_path)
    _emit_assignment_events(spark, store_dir)
    result = stored.withColumn("is_new", F.lit(False)).unionByName(fresh.withColumn("is_new", F.lit(True)))
    return result.select(*ASSIGNMENT_COLUMNS, "is_new")


def sticky_assignments(spark: SparkSession, tables_dir: str, at: str = DEFAULT_AT,
                       store_dir: str | None = None) -> DataFrame:
    store_dir = store_dir or new_run_folder(spark, "assignments")
    return run_assignment_job(spark, tables_dir, store_dir, at)


def _stored(spark, d):
    return X.stored_assignments(_t(spark, d, "assignments"))


def in_variant(spark: SparkSession, tables_dir: str, test_name: str = "map_theme",
               variant_name: str = "night_mode") -> DataFrame:
    users = _attributes(spark, tables_dir).select("user_id").distinct()
    held = _stored(spark, tables_dir).where(F.col("test_name") == test_name).select("user_id", "variant_name")
    j = users.join(held, on="user_id", how="left")
    return j.select("user_id", F.coalesce(F.col("variant_name") == variant_name, F.lit(False)).alias("in_variant"))


def resolve_config(spark: SparkSession, tables_dir: str, test_name: str = "map_theme",
                   config_key: str = "contrast", default_value: str = "1") -> DataFrame:
    users = _attributes(spark, tables_dir).select("user_id").distinct()
    held = _stored(spark, tables_dir).where(F.col("test_name") == test_name).select("user_id", "config")
    j = users.join(held, on="user_id", how="left")
    return j.select("user_id", F.coalesce(F.try_element_at("config", F.lit(config_key)),
                                          F.lit(default_value)).alias("value"))


def _conversions(spark, d):
    return X.attribute_conversions(_t(spark, d, "conversion_calls"), _stored(spark, d))


def judge_experiments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decision report of every experiment; all stored assignments count as players."""
    return X.judge_experiments(_t(spark, tables_dir, "experiments"), _t(spark, tables_dir, "assignments"),
                               _conversions(spark, tables_dir))


def measure_experiment_impact(spark: SparkSession, tables_dir: str, start: str = "2026-03-02", end: str = "2026-03-30",
                              days: int = 7) -> DataFrame:
    """How each variant changes the tiles that players explore in the ``days`` after they were assigned."""
    shared_root(spark)
    return X.measure_impact(_t(spark, tables_dir, "experiments"), _t(spark, tables_dir, "assignments"),
                            location_events(_t(spark, tables_dir, "game_events")),
                            (parse_instant_ms(start), parse_instant_ms(end)), days * DAY_MS)


def attribute_conversions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Attribute conversion calls and emit one ``ab_test_conversion`` action each."""
    out_dir = out_dir or new_run_folder(spark, "conversions")
    conv = _conversions(spark, tables_dir)
    conv.write.mode("overwrite").parquet(f"{out_dir}/conversions")
    conv = spark.read.parquet(f"{out_dir}/conversions")
    actions = user_action_events(
        conv, "ab_test_conversion",
        {"test_name": F.col("test_name"), "variant_id": F.col("variant_id"),
         "variant_name": F.col("variant_name"), "metric_name": F.col("metric_name"),
         "value": F.col("value").cast("string")})
    actions.write.mode("overwrite").parquet(f"{out_dir}/events")
    return conv


def variant_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.variant_conversion_summary(_conversions(spark, tables_dir), _stored(spark, tables_dir))


# The same results as SQL statements (DuckDB dialect).

USER_ATTRIBUTES_SQL = """
SELECT coalesce(p.user_id, d.user_id) AS user_id, CAST(coalesce(p.level, 0) AS INTEGER) AS level,
       p.registration_date, p.platform, p.app_version, d.device_id, d.device_model
FROM player_profiles p
FULL OUTER JOIN (SELECT * FROM player_devices WHERE user_id IS NOT NULL) d ON p.user_id = d.user_id"""

_CURRENT_SQL = """
current_cfg AS (SELECT * FROM experiments QUALIFY row_number() OVER (
    PARTITION BY test_name ORDER BY fetched_at DESC, test_id DESC) = 1)"""

ACTIVE_EXPERIMENTS_SQL = f"""WITH {_CURRENT_SQL}
SELECT test_name, test_id, traffic_allocation, CAST(len(variants) AS INTEGER) AS variant_count,
       list_sum([coalesce(v.traffic_weight, 0.0) for v in variants]) AS weight_sum
FROM current_cfg
WHERE status = 'active'
  AND TRY_CAST(start_date AS TIMESTAMPTZ) <= TIMESTAMPTZ '2026-03-16 00:00:00+00'
  AND TIMESTAMPTZ '2026-03-16 00:00:00+00' <= TRY_CAST(end_date AS TIMESTAMPTZ)"""

_STORED_SQL = """
stored AS (SELECT DISTINCT ON (user_id, test_name) * FROM assignments)"""

IN_VARIANT_SQL = f"""WITH {_STORED_SQL}, users AS (SELECT DISTINCT user_id FROM ({USER_ATTRIBUTES_SQL}))
SELECT u.user_id, coalesce(s.variant_name = 'night_mode', false) AS in_variant
FROM users u LEFT JOIN stored s ON s.user_id = u.user_id AND s.test_name = 'map_theme'"""

RESOLVE_CONFIG_SQL = f"""WITH {_STORED_SQL}, users AS (SELECT DISTINCT user_id FROM ({USER_ATTRIBUTES_SQL}))
SELECT u.user_id, coalesce(s.config['contrast'], '1') AS value
FROM users u LEFT JOIN stored s ON s.user_id = u.user_id AND s.test_name = 'map_theme'"""

ATTRIBUTE_CONVERSIONS_SQL = f"""WITH {_STORED_SQL}
SELECT c.user_id, c.test_name, s.variant_id, s.variant_name, c.metric_name,
       coalesce(c.value, 1.0) AS value, c.timestamp
FROM conversion_calls c JOIN stored s ON s.user_id = c.user_id AND s.test_name = c.test_name
WHERE s.assignment_timestamp <= c.timestamp"""

VARIANT_CONVERSION_SUMMARY_SQL = f"""WITH {_STORED_SQL}, conv AS ({ATTRIBUTE_CONVERSIONS_SQL}),
assigned AS (SELECT test_name, variant_id, count(DISTINCT user_id) AS assigned_users FROM stored GROUP BY ALL)
SELECT c.test_name, c.variant_id, c.variant_name, c.metric_name, count(*) AS conversions,
       count(DISTINCT c.user_id) AS users, sum(c.value) AS total_value, sum(c.value) / count(*) AS mean_value,
       coalesce(a.assigned_users, 0) AS assigned_users,
       count(DISTINCT c.user_id) / a.assigned_users AS conversion_rate
FROM conv c LEFT JOIN assigned a ON a.test_name = c.test_name AND a.variant_id = c.variant_id
GROUP BY c.test_name, c.variant_id, c.variant_name, c.metric_name, a.assigned_users"""
