"""Repair of single days against a history built at once."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from waymark.operators.events import deduplicate_events
from waymark.plans import late_events
from waymark.schemas import GAME_EVENTS
from waymark.sources import day_store
from waymark.sources.tables import read_table

DAY = "2026-03-16"


def _tables(spark, root):
    number, runs = day_store.current_days(spark, root)
    found = {"events": spark_rows(day_store.read_days(spark, root, "events", GAME_EVENTS))[1]}
    for name in ("location_events", "session_metrics", "daily_user_metrics"):
        any_run = next(iter(runs.values()))
        schema = spark.read.parquet(f"{root}/{name}/run={any_run}").drop("event_date").schema
        found[name] = spark_rows(day_store.read_days(spark, root, name, schema))[1]
    return {name: sorted(rows, key=repr) for name, rows in found.items()}


def test_repaired_days_equal_a_full_rebuild(spark, sf0001, scratch, monkeypatch):
    repaired, whole = f"{scratch}/repaired", f"{scratch}/whole"
    got = late_events.repair_late_days(spark, sf0001, DAY, repaired)
    raw = read_table(spark, sf0001, "game_events")
    upto = raw.where(F.col("received_at") < F.to_timestamp(F.lit("2026-03-17")))
    _, report = late_events.add_events(upto, whole)
    assert report["rows_read"] == upto.count() == report["new"] + report["repeated"]
    tables = _tables(spark, repaired)
    assert tables == _tables(spark, whole) and all(tables.values())

    first = defaultdict(str)
    for r in deduplicate_events(upto).withColumn("on", F.date_format("received_at", "yyyy-MM-dd")).collect():
        if r["timestamp"] is not None and r["on"] == DAY:
            first[str(r["timestamp"] // 86_400_000)] = r["on"]
    dates = {r["date"] for r in got.collect()}
    touched = {str(r[0]) for r in got.select(F.unix_date(F.to_date("date"))).distinct().collect()}
    assert touched <= set(first) and DAY in dates and len(dates) > 1
    runs = day_store.current_days(spark, repaired)[1]
    assert len(set(runs.values())) == 2 and len({d for d, r in runs.items() if r == runs[DAY]} - {"undated"}) == len(first)

    # a run that stops before the switch changes nothing for readers; a rerun gives the same again
    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(day_store, "switch_days", stop)
        with pytest.raises(KeyboardInterrupt):
            late_events.repair_late_days(spark, sf0001, DAY, repaired)
    assert day_store.current_days(spark, repaired)[1] == runs
    again = late_events.repair_late_days(spark, sf0001, DAY, repaired)
    assert sorted(spark_rows(again)[1], key=repr) == sorted(spark_rows(got)[1], key=repr)
    assert _tables(spark, repaired) == tables
