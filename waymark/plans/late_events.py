"""Nightly repair of the event history: late events count on their own day, and
only the days that they touch are rebuilt."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timeparts import utc_date_text
from waymark.operators import curated as C
from waymark.operators import sessions as S
from waymark.operators.events import deduplicate_events
from waymark.plans.etl import DAILY_COLUMNS, DEFAULT_DAY, SERVING_FILES
from waymark.schemas import GAME_EVENTS
from waymark.session import new_run_folder
from waymark.sources import day_store as D
from waymark.sources.events import arrival_day_filter
from waymark.sources.tables import read_table

log = logging.getLogger(__name__)

UNDATED = "undated"  # events without a possible time are stored like a day of their own


def add_events(arrivals: DataFrame, root: str, new: str = "true") -> tuple[list[str], dict]:
    """Add raw events to the history under ``root`` and rebuild the days that they touch.

    ``new`` is an SQL condition on an event's first ``received_at``: of events that are
    stored already, those that meet it count as new again, so a rerun changes the same
    days. Returns the touched days and the numbers of rows read, new, repeated and
    undated. Stored tables hold each event once."""
    spark, run = arrivals.sparkSession, uuid.uuid4().hex[:12]
    day = F.coalesce(utc_date_text("timestamp"), F.lit(UNDATED))
    read = {r["day"]: r["count"] for r in arrivals.groupBy(day.alias("day")).count().collect()}  # a row per day
    stored = D.read_days(spark, root, "events", GAME_EVENTS, list(read)).drop("event_date")
    once = deduplicate_events(stored.unionByName(arrivals.select(*GAME_EVENTS.fieldNames()))).drop("deliveries")
    D.write_days(once.withColumn("event_date", day), root, "events", run)

    written = D.read_days(spark, root, "events", GAME_EVENTS, run=run)
    fresh = {r["event_date"]: r["count"] for r in written.where(new).groupBy("event_date").count().collect()}
    touched = sorted(d for d in fresh if d != UNDATED)
    events = written.where(F.col("event_date").isin(touched)).drop("event_date") if touched else written.limit(0).drop("event_date")

    def rebuilt(rows: DataFrame, name: str) -> DataFrame:
        date = F.date_format(F.make_date("year", "month", "day"), "yyyy-MM-dd")
        D.write_days(rows.withColumn("event_date", date), root, name, run)
        return D.read_days(spark, root, name, rows.schema, run=run).drop("event_date")

    locations, actions, suspicious = (rebuilt(build(events), name) for name, build in C.CURATED.items())
    sessions = rebuilt(S.session_and_daily(locations, actions)[2], "session_metrics")
    daily = rebuilt(S.daily_user_metrics(sessions), "daily_user_metrics")
    extracts = {"locations": C.serving_locations(locations), "actions": C.serving_actions(actions),
                "suspicious": C.serving_suspicious(suspicious), "daily": C.serving_daily(daily)}
    for name, rows in extracts.items():
        D.write_days(rows.withColumn("event_date", utc_date_text("__time")), root, f"serving_{name}", run, SERVING_FILES[name])
    if fresh:
        D.switch_days(spark, root, list(fresh), run)
    report = {"rows_read": sum(read.values()), "new": sum(fresh.values()), "repeated": sum(read.values()) - sum(fresh.values()),
              "undated": read.get(UNDATED, 0)}
    log.info("late events: %s, days rebuilt: %s", report, touched)
    return touched, report


def repair_late_days(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY, root: str | None = None) -> DataFrame:
    """Add the events received on ``day`` to the history and return the daily player metrics
    of the days that they touch. A new ``root`` first gets the history of all earlier arrivals."""
    raw = read_table(spark, tables_dir, "game_events")
    root = root or new_run_folder(spark, "late-days")
    if not D.current_days(spark, root)[0]:
        add_events(raw.where(F.col("received_at") < F.to_timestamp(F.lit(day))), root)
    new = f"received_at >= timestamp '{day}' AND received_at < timestamp '{day}' + INTERVAL 1 DAY"
    touched, _ = add_events(raw.where(arrival_day_filter(day)), root, new)
    schema = S.daily_user_metrics(S.session_and_daily(C.location_events(raw), C.user_actions(raw))[2]).schema
    return D.read_days(spark, root, "daily_user_metrics", schema, touched).select(*DAILY_COLUMNS)
