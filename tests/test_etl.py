"""Curated tables, session and daily metrics and the daily job against
SQL statements of the same results on the sf0.01 tables."""

import os

import pytest

from tests.compare import assert_same_rows
from waymark.plans import etl

CASES = [
    ("read_events", etl.read_events, etl.READ_EVENTS_SQL, ()),
    ("out_of_day_events", etl.out_of_day_events, etl.OUT_OF_DAY_EVENTS_SQL, ()),
    ("location_events", etl.location_events, etl.LOCATION_EVENTS_SQL, ()),
    ("user_actions", etl.user_actions, etl.USER_ACTIONS_SQL, ("metadata_json",)),
    ("suspicious_activities", etl.suspicious_activities, etl.SUSPICIOUS_ACTIVITIES_SQL, ("fraud_details",)),
    ("session_location_metrics", etl.session_location_metrics, etl.SESSION_LOCATION_METRICS_SQL, ()),
    ("session_action_metrics", etl.session_action_metrics, etl.SESSION_ACTION_METRICS_SQL, ()),
    ("session_metrics", etl.session_metrics, etl.SESSION_METRICS_SQL, ()),
    ("daily_user_metrics", etl.daily_user_metrics, etl.DAILY_USER_METRICS_SQL, ()),
    ("serving_locations", etl.serving_locations, etl.SERVING_LOCATIONS_SQL, ()),
    ("serving_actions", etl.serving_actions, etl.SERVING_ACTIONS_SQL, ()),
    ("serving_suspicious", etl.serving_suspicious, etl.SERVING_SUSPICIOUS_SQL, ()),
    ("serving_daily", etl.serving_daily, etl.SERVING_DAILY_SQL, ()),
]


@pytest.mark.parametrize("name,query,sql,json_cols", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, name, query, sql, json_cols):
    assert_same_rows(query(spark, sf001), duck001, sql, json_cols)


def test_daily_job_matches_sql_and_reruns_idempotently(spark, sf001, duck001, scratch):
    out = os.path.join(scratch, "etl")
    first = etl.daily_event_etl(spark, sf001, out_dir=out)
    assert_same_rows(first, duck001, etl.DAILY_EVENT_ETL_SQL)
    first_rows = first.count()
    first_locations = spark.read.parquet(f"{out}/location_events").where("day = 16").count()
    other = etl.run_daily_etl(spark, sf001, out, "2026-03-17")
    assert other["rows_read"] > 0 and other["rows_set_aside"] > 0
    again = etl.daily_event_etl(spark, sf001, out_dir=out)
    assert_same_rows(again, duck001, etl.DAILY_EVENT_ETL_SQL)
    daily = spark.read.parquet(f"{out}/daily_user_metrics")
    assert daily.where("day = 17").count() > 0
    assert daily.where("day = 16").count() == first_rows
    locations = spark.read.parquet(f"{out}/location_events")
    assert locations.where("day = 16").count() == first_locations
    assert locations.where("day = 17").count() > 0


def test_serving_extracts_counts(spark, sf001, duck001, scratch):
    df = etl.serving_extracts(spark, sf001, out_dir=os.path.join(scratch, "serving"))
    assert_same_rows(df, duck001, etl.SERVING_EXTRACTS_SQL)
    files = os.listdir(os.path.join(scratch, "serving", "locations", etl.DEFAULT_DAY))
    assert len([f for f in files if f.endswith(".json")]) <= 10


def test_serving_extracts_take_larger_file_counts(spark, sf001, scratch):
    default = {r["extract"]: r["rows"] for r in etl.serving_extracts(
        spark, sf001, out_dir=os.path.join(scratch, "a")).collect()}
    wide = {r["extract"]: r["rows"] for r in etl.serving_extracts(
        spark, sf001, out_dir=os.path.join(scratch, "b"), files={"locations": 16}).collect()}
    assert wide == default
    files = os.listdir(os.path.join(scratch, "b", "locations", etl.DEFAULT_DAY))
    assert 10 < len([f for f in files if f.endswith(".json")]) <= 16


def test_registered_table_full_read(spark, sf001, duck001, scratch):
    out = os.path.join(scratch, "table")
    df = etl.register_location_table(spark, sf001, table_name="loc_reg_test", out_dir=out)
    assert_same_rows(df, duck001, etl.REGISTER_LOCATION_TABLE_SQL)
    again = etl.register_location_table(spark, sf001, table_name="loc_reg_test", out_dir=out)
    assert again.count() == df.count()


def test_json_day_folder_reader_keeps_fixed_schema(spark, scratch):
    from waymark.schemas import EVENT_ENVELOPE
    from waymark.sources.events import read_event_json

    day_dir = os.path.join(scratch, "raw", "year=2026", "month=03", "day=16")
    os.makedirs(day_dir)
    # made-up events; the second lacks location and metadata entirely
    with open(os.path.join(day_dir, "part-0.json"), "w") as fh:
        fh.write('{"event_type": "user_action", "timestamp": 5, "user_id": "u", "metadata": {"action_type": "x"}}\n')
        fh.write('{"event_type": "app_lifecycle", "timestamp": 6}\n')
    df = read_event_json(spark, os.path.join(scratch, "raw"), "2026-03-16")
    assert df.schema == EVENT_ENVELOPE
    assert df.count() == 2
    one = os.path.join(scratch, "raw1", "year=2026", "month=03", "day=17")
    os.makedirs(one)
    with open(os.path.join(one, "doc.json"), "w") as fh:
        fh.write('{\n  "event_type": "user_action",\n  "timestamp": 7\n}\n')
    doc = read_event_json(spark, os.path.join(scratch, "raw1"), "2026-03-17", multiline=True)
    assert doc.first()["timestamp"] == 7


def test_daily_job_from_json_day_folder(spark, sf001, scratch):
    from waymark.sources.events import arrivals_of_day

    day = etl.DEFAULT_DAY
    folder = os.path.join(scratch, "json", "year=2026", "month=03", "day=16")
    arrivals_of_day(spark, sf001, day).drop("received_at").write.json(folder)
    from_json = etl.run_daily_etl(spark, sf001, os.path.join(scratch, "a"), day,
                                  json_root=os.path.join(scratch, "json"))
    from_table = etl.run_daily_etl(spark, sf001, os.path.join(scratch, "b"), day)
    assert from_json["rows_read"] == from_table["rows_read"] > 0
    a = spark.read.parquet(os.path.join(scratch, "a", "daily_user_metrics")).collect()
    b = spark.read.parquet(os.path.join(scratch, "b", "daily_user_metrics")).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_rerun_on_changed_or_missing_rows_equals_a_fresh_run(spark, sf0001, scratch):
    day = etl.DEFAULT_DAY
    events = spark.read.parquet(f"{sf0001}/game_events.parquet")
    folders = {}
    for name, rows in (("all", events), ("fewer", events.where("hour(timestamp_millis(timestamp)) < 12 and event_type <> 'suspicious_activity'")),
                       ("none", events.limit(0))):
        folders[name] = f"{scratch}/{name}"
        rows.write.parquet(f"{folders[name]}/game_events.parquet")
    result = lambda name, out: sorted(map(str, etl.daily_event_etl(spark, folders[name], day, f"{scratch}/{out}").collect()))
    assert result("all", "out")
    assert result("fewer", "out") == result("fewer", "fresh")
    assert result("none", "out") == [] == result("none", "empty")
