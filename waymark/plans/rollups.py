"""Stored hourly rollups: kept up to date by day, they answer the dashboard's look-back
reports without reading events again."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.functions.timeparts import DAY_MS, utc_date_text
from waymark.operators import curated as C
from waymark.operators import rollups as R
from waymark.operators.dashboard import Interval
from waymark.plans import etl
from waymark.plans.dashboard import DEFAULT_AS_OF
from waymark.session import new_run_folder
from waymark.sources import day_store as D
from waymark.sources.tables import read_table

TABLES = {"hourly_players": R.PLAYERS, "hourly_risk": R.RISK}


def store_rollups(events: DataFrame, root: str, days: list[str] | None = None) -> list[str]:
    """Roll up raw events and store them under ``root``; returns the days that were replaced.

    With ``days``, such as those that late events touch, only these days are replaced, and
    ``events`` must hold all that happened on them. Otherwise the rollups become those of
    ``events`` alone. Readers see both tables change in one step."""
    spark, run = events.sparkSession, uuid.uuid4().hex[:12]
    if days is not None:
        events = events.where(utc_date_text("timestamp").isin(days))
    rollups = {"hourly_players": R.hourly_players(C.location_events(events)),
               "hourly_risk": R.hourly_risk(C.suspicious_activities(events))}
    replaced = set(D.current_days(spark, root)[1] if days is None else days)
    for name, rows in rollups.items():
        D.write_days(rows.withColumn("event_date", F.date_format("hour", "yyyy-MM-dd")), root, name, run)
        written = D.read_days(spark, root, name, _schema(name), run=run)
        replaced |= {r["event_date"] for r in written.select("event_date").distinct().collect()}  # a row per day
    if replaced:
        D.switch_days(spark, root, sorted(replaced), run)
    return sorted(replaced)


def _schema(table: str) -> StructType:
    return StructType.fromDDL(TABLES[table])


def read_rollup(spark: SparkSession, root: str, table: str, interval: Interval | None = None) -> DataFrame:
    """A stored rollup; with an ``interval``, only the days that it touches are read."""
    days = None
    if interval is not None:
        first, last = interval.start_ms // DAY_MS, (interval.end_ms - 1) // DAY_MS
        days = [str(dt.date(1970, 1, 1) + dt.timedelta(days=day)) for day in range(first, last + 1)]
    return D.read_days(spark, root, table, _schema(table), days).drop("event_date")


def overview(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """The dashboard's headline numbers from the rollups under ``root``."""
    span = Interval.lookback(as_of, hours)
    return R.overview(read_rollup(spark, root, "hourly_players", span), read_rollup(spark, root, "hourly_risk", span), span)


def platform_distribution(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, hours: int = 24) -> DataFrame:
    """The dashboard's top platforms from the rollups under ``root``."""
    span = Interval.lookback(as_of, hours)
    return R.platform_distribution(read_rollup(spark, root, "hourly_players", span), span)


def rolling_active_players(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Hour-by-hour trend of daily, weekly and monthly active players.

    A new ``root`` first gets the rollups of all events; later calls only read them."""
    root = root or new_run_folder(spark, "rollups")
    if not D.current_days(spark, root)[0]:
        store_rollups(read_table(spark, tables_dir, "game_events"), root)
    return R.rolling_active_players(read_rollup(spark, root, "hourly_players"))


# The same result as an SQL statement (DuckDB dialect), which counts every window anew.

ROLLING_ACTIVE_PLAYERS_SQL = f"""
WITH hourly AS (
  SELECT CAST(floor(timestamp / 3600000.0) AS BIGINT) AS hour, user_id, count(*) AS events
  FROM ({etl.LOCATION_EVENTS_SQL}) WHERE timestamp BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL),
ends AS (SELECT DISTINCT hour + 1 AS ended FROM hourly)
SELECT make_timestamp(ended * 3600000000) AS as_of,
       CAST(sum(events) FILTER (WHERE hour >= ended - 24) AS BIGINT) AS total_events,
       count(DISTINCT user_id) FILTER (WHERE hour >= ended - 24) AS daily_active_users,
       count(DISTINCT user_id) FILTER (WHERE hour >= ended - 168) AS weekly_active_users,
       count(DISTINCT user_id) AS monthly_active_users,
       count(DISTINCT user_id) FILTER (WHERE hour >= ended - 24) / nullif(count(DISTINCT user_id), 0) AS stickiness
FROM ends JOIN hourly ON hour < ended AND hour >= ended - 672 GROUP BY ended"""
