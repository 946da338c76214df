"""Curated-table parsing rules on hand-built raw events, odd values included."""

import datetime as dt

from waymark.operators import curated as C
from waymark.plans.etl import split_day
from waymark.schemas import GAME_EVENTS

DAY = dt.datetime(2026, 3, 16, 12, tzinfo=dt.timezone.utc)


def _event(event_type, ts, meta, location=True, device=True):
    # made-up raw events for the test
    loc = (1.0, 2.0, 5.0, None, None, None) if location else None
    dev = ("d", "ios", "3.5", "17", "wifi") if device else None
    return (event_type, ts, "u", "s", dev, loc, meta, DAY)


def test_location_parsing(spark):
    rows = [
        _event("location_exploration", 1773619200123,
               {"tile_x": "12345.0", "tile_y": "-7", "tile_z": "+17", "event_type": "1", "movement_speed": "4.5"}),
        _event("location_exploration", 1773619201000,
               {"tile_x": "NaN", "tile_y": "", "tile_z": "17\n", "exploration_type": "walk", "movement_speed": "fast"}),
        _event("location_exploration", None, None, location=False, device=False),
        _event("Location_Exploration", 1773619202000, {"tile_x": "1"}),
    ]
    df = spark.createDataFrame(rows, GAME_EVENTS)
    got = sorted(C.location_events(df).collect(), key=lambda r: (r["timestamp"] is None, r["timestamp"] or 0))
    assert len(got) == 3                       # event type matched exactly
    a, b, c = got
    assert (a["tile_x"], a["tile_y"], a["tile_z"]) == (None, -7, 17)
    assert a["exploration_type"] == "1" and a["movement_speed"] == 4.5
    assert a["event_datetime"] == "2026-03-16 00:00:00" and (a["year"], a["month"], a["day"], a["hour"]) == (2026, 3, 16, 0)
    assert (b["tile_x"], b["tile_y"], b["tile_z"]) == (None, None, None)
    assert b["exploration_type"] == "walk" and b["movement_speed"] is None
    assert c["platform"] is None and c["latitude"] is None and c["event_datetime"] is None and c["year"] is None


def test_suspicious_risk_and_out_of_day(spark):
    rows = [
        _event("suspicious_activity", 1773619200000, {"risk_score": "87.5", "suspicious_type": "x"}),
        _event("suspicious_activity", 1773500000000, {"risk_score": "high"}),
        _event("suspicious_activity", None, {"risk_score": "70"}),
        _event("suspicious_activity", 1773800000000, None),
    ]
    df = spark.createDataFrame(rows, GAME_EVENTS)
    risks = sorted((r["risk_score"] for r in C.suspicious_activities(df).collect()), key=lambda x: (x is None, x))
    assert risks == [70.0, 87.5, None, None]
    in_day, aside = split_day(df, "2026-03-16")
    assert in_day.count() == 1
    assert sorted(r["reason"] for r in aside.collect()) == ["after_day", "before_day", "no_timestamp"]
