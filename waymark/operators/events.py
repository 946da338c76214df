"""Building standard event envelopes from flat facts, with the producer's
defaults: a missing player is 'anonymous', a missing device 'unknown'."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions import geo
from waymark.schemas import DEVICE_INFO, LOCATION

ANONYMOUS = "anonymous"
UNKNOWN_DEVICE = "unknown"
DEFAULT_EXPLORATION_RADIUS = "100"
EXPLORATION_KIND = "1"


def _opt(df: DataFrame, name: str, dtype: str = "string") -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def device_info(df: DataFrame) -> Column:
    return F.struct(
        F.coalesce(_opt(df, "device_id"), F.lit(UNKNOWN_DEVICE)).alias("device_id"),
        _opt(df, "platform").alias("platform"),
        _opt(df, "app_version").alias("app_version"),
        _opt(df, "os_version").alias("os_version"),
        _opt(df, "network_type").alias("network_type")).cast(DEVICE_INFO)


def location_struct(df: DataFrame) -> Column:
    return F.struct(
        F.col("latitude").alias("latitude"), F.col("longitude").alias("longitude"),
        _opt(df, "accuracy", "double").alias("accuracy"), _opt(df, "speed", "double").alias("speed"),
        _opt(df, "altitude", "double").alias("altitude"),
        _opt(df, "heading", "double").alias("heading")).cast(LOCATION)


def _envelope(df: DataFrame, event_type: str, timestamp: Column, location: Column,
              metadata: Column, keep: list[str]) -> DataFrame:
    return df.select(
        *keep,
        F.lit(event_type).alias("event_type"),
        timestamp.cast("bigint").alias("timestamp"),
        F.coalesce(_opt(df, "user_id"), F.lit(ANONYMOUS)).alias("user_id"),
        _opt(df, "session_id").alias("session_id"),
        device_info(df).alias("device_info"),
        location.alias("location"),
        metadata.alias("metadata"))


def _text_map(entries: dict[str, Column]) -> Column:
    return F.create_map(*[x for k, v in entries.items() for x in (F.lit(k), v.cast("string"))])


def user_action_events(df: DataFrame, action_type: str, extra: dict[str, Column],
                       timestamp: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """``user_action`` envelopes whose metadata holds ``action_type`` plus ``extra``."""
    meta = _text_map({"action_type": F.lit(action_type), **extra})
    ts = timestamp if timestamp is not None else F.col("timestamp")
    return _envelope(df, "user_action", ts, F.lit(None).cast(LOCATION), meta, keep or [])


def suspicious_events(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``suspicious_activity`` envelopes from rows with suspicious_type, a whole risk_score and details."""
    meta = _text_map({"suspicious_type": F.col("suspicious_type"), "risk_score": F.col("risk_score").cast("long"),
                      "details": F.col("details")})
    return _envelope(df, "suspicious_activity", F.col("timestamp"), location_struct(df), meta, keep or [])


def exploration_events(fixes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``location_exploration`` envelopes at each fix's raw position, with the
    zoom-17 tile, exploration kind '1', radius '100' and movement speed
    ('0' when the fix has none)."""
    meta = _text_map({
        "tile_x": geo.tile_x("longitude"), "tile_y": geo.tile_y("latitude"),
        "tile_z": F.lit(geo.DEFAULT_ZOOM),
        "event_type": F.lit(EXPLORATION_KIND),
        "exploration_radius": F.lit(DEFAULT_EXPLORATION_RADIUS),
        "movement_speed": F.coalesce(F.col("speed").cast("string"), F.lit("0")),
    })
    return _envelope(fixes, "location_exploration", F.col("timestamp"), location_struct(fixes), meta, keep or [])


def build_events(gps: DataFrame) -> DataFrame:
    """One exploration envelope per recorded fix with a position, with its seq."""
    fx = gps.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return exploration_events(fx, keep=["seq"])


def lifecycle_events(gps: DataFrame, extra_metadata: dict[str, str] | None = None) -> DataFrame:
    """``app_lifecycle`` envelopes: per player session one for opening the app, from the
    session's first fix, and one for closing it, from the last.

    Fixes without a session are left out; positions may be missing. Entries of
    ``extra_metadata`` replace those of the same name.
    """
    fix = F.struct("timestamp", "seq", _opt(gps, "device_id").alias("device_id"), _opt(gps, "platform").alias("platform"))
    sessions = (gps.where(F.col("session_id").isNotNull()).groupBy("user_id", "session_id")
                .agg(F.min(fix).alias("opened"), F.max(fix).alias("closed")))
    ends = sessions.select("user_id", "session_id", F.inline(F.array(
        F.struct(F.lit("app_open").alias("lifecycle_event"), F.col("opened").alias("fix")),
        F.struct(F.lit("app_close").alias("lifecycle_event"), F.col("closed").alias("fix")))))
    extra = {k: F.lit(v) for k, v in (extra_metadata or {}).items()}
    return _envelope(ends.select("user_id", "session_id", "lifecycle_event", "fix.*"), "app_lifecycle", F.col("timestamp"),
                     F.lit(None).cast(LOCATION), _text_map({"lifecycle_event": F.col("lifecycle_event"), **extra}),
                     ["seq", "lifecycle_event"])


def deduplicate_events(events: DataFrame) -> DataFrame:
    """One row per event, however often it arrived: its first ``received_at`` and the
    number of its ``deliveries``.

    Devices count their retries in the metadata entry ``retry_count``, which is dropped.
    Missing metadata is the same as empty metadata; anything else that differs makes
    another event.
    """
    same = ["event_type", "timestamp", "user_id", "session_id", "device_info", "location"]
    kept = F.map_filter("metadata", lambda key, _: key != "retry_count")
    # maps have no order of their own, so equal ones are grouped by their sorted entries
    entries = F.coalesce(F.array_sort(F.map_entries(kept)), F.array().cast("array<struct<key:string,value:string>>"))
    return (events.groupBy(*same, entries.alias("_entries"))
            .agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("deliveries"))
            .select(*same, F.map_from_entries("_entries").alias("metadata"), "received_at", "deliveries"))
