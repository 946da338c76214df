"""Reading one arrival day of raw events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.schemas import ENVELOPE_COLUMNS, EVENT_ENVELOPE
from waymark.sources.tables import read_table


def arrival_day_filter(day: str, column: str = "received_at"):
    """Predicate for rows whose arrival time falls on UTC day ``day``.

    Written as a range on the raw column so Parquet row-group statistics can
    skip other days."""
    start = dt.datetime.fromisoformat(day).replace(tzinfo=dt.timezone.utc)
    end = start + dt.timedelta(days=1)
    return (F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end))


def arrivals_of_day(spark: SparkSession, tables_dir: str, day: str) -> DataFrame:
    """All stored raw events received on ``day`` (UTC), arrival time included."""
    return read_table(spark, tables_dir, "game_events").where(arrival_day_filter(day))


def read_events(spark: SparkSession, tables_dir: str, day: str,
                observation: Observation | None = None) -> DataFrame:
    """One arrival day of raw events in the fixed envelope schema.

    The row count is gathered as an observed metric of whatever action runs
    the plan, so reporting it costs no extra pass over the data."""
    df = arrivals_of_day(spark, tables_dir, day).select(*ENVELOPE_COLUMNS)
    # Observed metrics reach the caller's Observation, or Spark's query
    # listeners under the name 'read_events' when none is given.
    return df.observe(observation or "read_events", F.count(F.lit(1)).alias("rows_read"))


def read_event_json(spark: SparkSession, root: str, day: str, multiline: bool = False) -> DataFrame:
    """Raw JSON-lines event files of one day under ``root/year=YYYY/month=MM/day=DD/``.

    The explicit envelope schema makes every column present whatever keys the
    day's files hold; ``multiline`` reads files holding one JSON document each."""
    d = dt.date.fromisoformat(day)
    path = f"{root.rstrip('/')}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}/"
    return spark.read.schema(EVENT_ENVELOPE).option("multiLine", multiline).json(path)


__all__ = ["arrival_day_filter", "arrivals_of_day", "read_events", "read_event_json"]
