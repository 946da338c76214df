"""Curated event tables: one row per raw event of a kind, with nested device,
location and metadata fields flattened and UTC date parts added."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.timeparts import date_part_columns

LOCATION_EXPLORATION = "location_exploration"
USER_ACTION = "user_action"
SUSPICIOUS_ACTIVITY = "suspicious_activity"

_INTEGER_TEXT = r"^[+-]?[0-9]+\z"
_NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def meta(key: str) -> Column:
    """Metadata value for ``key``; null when the map or the key is missing."""
    return F.try_element_at(F.col("metadata"), F.lit(key))


def int_text(c: Column) -> Column:
    """Integer from text that is an optional sign and digits; anything else
    (fractions, 'NaN', empty, out of range) becomes null."""
    return F.when(c.rlike(_INTEGER_TEXT), c.try_cast("int"))


def double_text(c: Column) -> Column:
    """Double from decimal text, blanks around it allowed; anything else
    ('12d', 'NaN', 'Infinity', empty) becomes null."""
    return F.when(F.trim(c).rlike(_NUMBER_TEXT), c.try_cast("double"))


def location_events(events: DataFrame) -> DataFrame:
    """Exploration events (event_type exactly 'location_exploration')."""
    return (events.where(F.col("event_type") == LOCATION_EXPLORATION)
            .select(
                "timestamp", "user_id", "session_id",
                F.col("device_info.platform").alias("platform"),
                F.col("device_info.app_version").alias("app_version"),
                F.col("location.latitude").alias("latitude"),
                F.col("location.longitude").alias("longitude"),
                F.col("location.accuracy").alias("accuracy"),
                F.col("location.speed").alias("speed"),
                int_text(meta("tile_x")).alias("tile_x"),
                int_text(meta("tile_y")).alias("tile_y"),
                int_text(meta("tile_z")).alias("tile_z"),
                # Newer producers send the kind as 'event_type', older ones as
                # 'exploration_type'.
                F.coalesce(meta("event_type"), meta("exploration_type")).alias("exploration_type"),
                double_text(meta("movement_speed")).alias("movement_speed"),
                *date_part_columns("timestamp")))


def user_actions(events: DataFrame) -> DataFrame:
    """Player actions with the whole metadata map kept as JSON text."""
    return (events.where(F.col("event_type") == USER_ACTION)
            .select(
                "timestamp", "user_id", "session_id",
                F.col("device_info.platform").alias("platform"),
                F.col("device_info.app_version").alias("app_version"),
                meta("action_type").alias("action_type"),
                F.to_json("metadata").alias("metadata_json"),
                *date_part_columns("timestamp")))


def suspicious_activities(events: DataFrame) -> DataFrame:
    """Device-reported suspicious activity with a numeric risk score."""
    return (events.where(F.col("event_type") == SUSPICIOUS_ACTIVITY)
            .select(
                "timestamp", "user_id", "session_id",
                F.col("device_info.platform").alias("platform"),
                F.col("location.latitude").alias("latitude"),
                F.col("location.longitude").alias("longitude"),
                meta("suspicious_type").alias("suspicious_type"),
                double_text(meta("risk_score")).alias("risk_score"),
                F.to_json("metadata").alias("fraud_details"),
                *date_part_columns("timestamp")))


CURATED = {
    "location_events": location_events,
    "user_actions": user_actions,
    "suspicious_activities": suspicious_activities,
}


# Serving extracts: flat rows keyed by event time in epoch milliseconds.

def serving_locations(locations: DataFrame) -> DataFrame:
    return locations.select(
        F.col("timestamp").alias("__time"), "user_id", "platform", "latitude", "longitude",
        "tile_x", "tile_y", "tile_z", "movement_speed", "accuracy")


def serving_actions(actions: DataFrame) -> DataFrame:
    return actions.select(F.col("timestamp").alias("__time"), "user_id", "platform",
                          "action_type", "app_version")


def serving_suspicious(suspicious: DataFrame) -> DataFrame:
    return suspicious.select(F.col("timestamp").alias("__time"), "user_id", "platform",
                             "suspicious_type", "risk_score", "latitude", "longitude")


def serving_daily(daily: DataFrame) -> DataFrame:
    """Daily metrics keyed by the epoch milliseconds of the day's UTC midnight."""
    midnight = F.unix_millis(F.to_timestamp(F.col("date"), "yyyy-MM-dd"))
    return daily.select(midnight.alias("__time"), "user_id", "platform", "daily_sessions",
                        "daily_tiles_explored", "daily_unique_tiles", "daily_play_time_minutes",
                        "tiles_per_minute", "max_daily_speed")
