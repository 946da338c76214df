"""Hourly rollups: trends against an SQL statement and a plain program, reports against those over
the events, and replacing single days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import duck_for
from waymark.operators import rollups as R
from waymark.operators.dashboard import Interval
from waymark.plans import dashboard, rollups
from waymark.sources.tables import read_table


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("rollups"))
    rollups.store_rollups(read_table(spark, sf001, "game_events"), root)
    return root


def test_trend_matches_sql_statement(spark, sf001, duck001, stored):
    assert_same_rows(rollups.rolling_active_players(spark, sf001, stored), duck001, rollups.ROLLING_ACTIVE_PLAYERS_SQL)


def test_trend_over_odd_rows(spark, odd):
    assert_same_rows(rollups.rolling_active_players(spark, odd), duck_for(odd), rollups.ROLLING_ACTIVE_PLAYERS_SQL)


@pytest.mark.parametrize("as_of", ["2026-03-30T00:00:00Z", "2026-03-17T15:00:00Z", "1999-01-01T00:00:00Z"])
def test_reports_equal_those_over_events(spark, sf001, stored, as_of):
    for report in ("overview", "platform_distribution"):
        assert spark_rows(getattr(rollups, report)(spark, stored, as_of)) == spark_rows(getattr(dashboard, report)(spark, sf001, as_of))


def test_reports_refuse_parts_of_hours(spark, stored):
    with pytest.raises(ValueError, match="whole hours"):
        rollups.overview(spark, stored, "2026-03-17T15:30:00Z")


def test_trend_of_few_players_matches_plain_program(spark):
    # made-up activity: gaps of exactly, just under and just over each window, and hours before 1970
    played = [("a", h) for h in (0, 23, 24, 48, 49, 73, 240, 241)] + [("b", h) for h in (5, 5 + 168, 5 + 337, 900)]
    played += [("c", h) for h in (-30, -3, 669, 1341, 1342)] + [(None, 100), (None, 2000)]
    rows = [(dt.datetime(1970, 1, 1) + dt.timedelta(hours=h), p, u, 2) for u, h in played for p in ("x", None)]
    got = {round((r["as_of"] - dt.datetime(1970, 1, 1)).total_seconds() / 3600): tuple(r)[1:]
           for r in R.rolling_active_players(spark.createDataFrame(rows, R.PLAYERS)).collect()}
    expected = {}
    for end in {h + 1 for _, h in played}:
        counts = [len({u for u, h in played if u and end - hours <= h < end}) for hours in (24, 168, 672)]
        events = 4 * sum(end - 24 <= h < end for _, h in played)
        expected[end] = (events, *counts, counts[0] / counts[2] if counts[2] else None)
    assert got == expected


def test_single_days_are_replaced(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "game_events")
    late = F.col("timestamp").between(1_773_619_200_000, 1_773_619_200_000 + 43_200_000)  # half of 16 March 2026
    rollups.store_rollups(events.where(~late | F.col("timestamp").isNull()), scratch)
    before = spark_rows(rollups.overview(spark, scratch, "2026-03-17T00:00:00Z"))
    assert rollups.store_rollups(events, scratch, ["2026-03-16"]) == ["2026-03-16"]
    after = spark_rows(rollups.overview(spark, scratch, "2026-03-17T00:00:00Z"))
    assert before != after == spark_rows(dashboard.overview(spark, sf0001, "2026-03-17T00:00:00Z"))
    whole = rollups.rolling_active_players(spark, sf0001)
    assert sorted(rollups.rolling_active_players(spark, sf0001, scratch).collect()) == sorted(whole.collect())
    assert rollups.store_rollups(events.limit(0), scratch)  # all days are empty now
    assert rollups.read_rollup(spark, scratch, "hourly_players").count() == 0


def test_no_events(spark):
    assert R.rolling_active_players(spark.createDataFrame([], R.PLAYERS)).collect() == []
    row = R.overview(spark.createDataFrame([], R.PLAYERS), spark.createDataFrame([], R.RISK), Interval(0, 3_600_000)).first()
    assert tuple(row) == (0, 0, 0, 0.0, 0.0)
