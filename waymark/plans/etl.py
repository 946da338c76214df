"""Daily batch ETL: raw events into curated tables, session and daily player
metrics and serving extracts."""

from __future__ import annotations

import logging
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timeparts import day_bounds_ms, event_time, utc_date_text
from waymark.operators import curated as C
from waymark.operators import sessions as S
from waymark.operators.events import deduplicate_events as deduplicate
from waymark.session import new_run_folder
from waymark.sources import events as E
from waymark.sources import sinks
from waymark.sources.tables import read_table

log = logging.getLogger(__name__)

DEFAULT_DAY = "2026-03-16"


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_events")


# Curated tables and metrics over every stored event.

def location_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.location_events(_events(spark, tables_dir))


def user_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.user_actions(_events(spark, tables_dir))


def suspicious_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.suspicious_activities(_events(spark, tables_dir))


def session_location_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_location_metrics(location_events(spark, tables_dir))


def session_action_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_action_metrics(user_actions(spark, tables_dir))


def session_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.session_metrics(session_location_metrics(spark, tables_dir),
                             session_action_metrics(spark, tables_dir))


def daily_user_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.daily_user_metrics(session_metrics(spark, tables_dir))


def serving_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.serving_locations(location_events(spark, tables_dir))


def serving_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.serving_actions(user_actions(spark, tables_dir))


def serving_suspicious(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.serving_suspicious(suspicious_activities(spark, tables_dir))


def serving_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.serving_daily(daily_user_metrics(spark, tables_dir))


# One arrival day.

def read_events(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Raw events received on ``day``, in the fixed envelope schema."""
    return E.read_events(spark, tables_dir, day)


def deduplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All raw events, with copies and device retries collapsed into one row each."""
    return deduplicate(read_table(spark, tables_dir, "game_events"))


def _out_of_day_reason(day: str):
    event_date = utc_date_text("timestamp")
    return (F.when(event_date.isNull(), F.lit("no_timestamp"))
            .when(event_date < F.lit(day), F.lit("before_day"))
            .when(event_date > F.lit(day), F.lit("after_day")))


def split_day(arrivals: DataFrame, day: str) -> tuple[DataFrame, DataFrame]:
    """Split one day's arrivals into rows dated ``day`` and rows set aside
    (undated, or dated on another day, such as late device uploads)."""
    start, end = day_bounds_ms(day)
    in_day = arrivals.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
    aside = (arrivals.where(F.col("timestamp").isNull() | (F.col("timestamp") < start)
                            | (F.col("timestamp") >= end))
             .select("user_id", "session_id", "event_type", "timestamp", "received_at",
                     utc_date_text("timestamp").alias("event_date"),
                     _out_of_day_reason(day).alias("reason")))
    return in_day, aside


def out_of_day_events(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Arrivals of ``day`` whose event time is missing or on another day."""
    return split_day(E.arrivals_of_day(spark, tables_dir, day), day)[1]


# Most files per day of each serving extract, as the serving loaders expect.
SERVING_FILES = {"locations": 10, "actions": 5, "suspicious": 2, "daily": 2}


def write_serving_extracts(out_dir: str, day: str, locations: DataFrame, actions: DataFrame,
                           suspicious: DataFrame, daily: DataFrame,
                           files: dict[str, int] | None = None) -> dict[str, int]:
    """Write the four serving extracts of ``day`` as JSON lines under
    ``<out_dir>/<extract>/<day>/``; returns lines written per extract.

    Each extract is written by as many tasks as it may have files
    (``files``, by default ``SERVING_FILES``); a deployment whose daily
    volume outgrows that many writers passes larger counts."""
    files = {**SERVING_FILES, **(files or {})}
    frames = {
        "locations": C.serving_locations(locations),
        "actions": C.serving_actions(actions),
        "suspicious": C.serving_suspicious(suspicious),
        "daily": C.serving_daily(daily),
    }
    return {name: sinks.write_json_lines(df, f"{out_dir}/{name}/{day}", files[name], name)
            for name, df in frames.items()}


def run_daily_etl(spark: SparkSession, tables_dir: str, out_dir: str, day: str = DEFAULT_DAY,
                  json_root: str | None = None, serving_files: dict[str, int] | None = None) -> dict:
    """The whole daily job for one arrival day.

    Reads the day once with a fixed schema, sets aside undated and
    other-day rows, writes the three curated event tables (partitioned by
    year/month/day/hour) and the session and daily metric tables (by
    year/month/day), then the serving extracts. Every write replaces the
    whole of day ``day`` and nothing else, so a rerun equals a fresh run even
    if the input changed or has no rows left. The
    metrics are computed from the curated tables as written, which cuts the
    lineage back to the raw scan.

    With ``json_root`` the day is read from the JSON-lines files under
    ``<json_root>/year=YYYY/month=MM/day=DD/`` (the files received that day)
    instead of the stored table; their arrival time is unknown.
    ``serving_files`` overrides the extracts' file counts."""
    read_obs = Observation("daily_read")
    if json_root:
        source = (E.read_event_json(spark, json_root, day)
                  .withColumn("received_at", F.lit(None).cast("timestamp")))
    else:
        source = E.arrivals_of_day(spark, tables_dir, day)
    arrivals = source.observe(read_obs, F.count(F.lit(1)).alias("rows_read"))
    in_day, aside = split_day(arrivals, day)
    in_day = in_day.persist(StorageLevel.MEMORY_AND_DISK)
    curated = {}
    try:
        aside_obs = Observation("daily_aside")
        (aside.observe(aside_obs, F.count(F.lit(1)).alias("rows_set_aside"))
              .write.mode("overwrite").parquet(f"{out_dir}/set_aside/date={day}"))
        for name, build in C.CURATED.items():
            curated[name] = sinks.write_day(build(in_day), f"{out_dir}/{name}", day, by_hour=True)
    finally:
        in_day.unpersist()

    locations, actions, suspicious = (curated[n] for n in ("location_events", "user_actions", "suspicious_activities"))
    _, _, sessions, daily = S.session_and_daily(locations, actions)
    sinks.write_day(sessions, f"{out_dir}/session_metrics", day)
    daily_written = sinks.write_day(daily, f"{out_dir}/daily_user_metrics", day)
    written = write_serving_extracts(f"{out_dir}/serving", day, locations, actions, suspicious,
                                     daily_written, serving_files)
    report = {
        "day": day,
        "rows_read": int(read_obs.get.get("rows_read", 0)),
        "rows_set_aside": int(aside_obs.get.get("rows_set_aside", 0)),
        "serving_rows": written,
    }
    log.info("daily ETL %s: %s", day, report)
    return report


DAILY_COLUMNS = ["user_id", "platform", "year", "month", "day", "daily_sessions",
                 "daily_tiles_explored", "daily_unique_tiles", "daily_play_time_minutes",
                 "avg_exploration_efficiency", "max_daily_speed", "daily_total_actions",
                 "first_activity", "last_activity", "tiles_per_minute", "date"]


def daily_event_etl(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                    out_dir: str | None = None) -> DataFrame:
    """Run the daily job and return day ``day``'s daily player metrics as written."""
    out_dir = out_dir or new_run_folder(spark, "daily-etl")
    run_daily_etl(spark, tables_dir, out_dir, day)
    schema = daily_user_metrics(spark, tables_dir).schema
    return sinks.read_day(spark, f"{out_dir}/daily_user_metrics", day, schema).select(*DAILY_COLUMNS)


def run_history_rebuild(spark: SparkSession, tables_dir: str, out_dir: str,
                        files: dict[str, int] | None = None) -> dict:
    """Rebuild every curated table, metric table and serving extract from all raw events.

    Copies and resends count once, on the UTC day of their own timestamp, however
    late they arrived; undated events are set aside. All tables under ``out_dir``
    are replaced as a whole. Returns the rows read, resends collapsed and events
    set aside. ``files`` has the most files per extract and day."""
    seen = Observation("history_read")
    (deduplicate(_events(spark, tables_dir))
     .observe(seen, F.sum("deliveries").alias("rows"), F.count(F.lit(1)).alias("events"), F.count(event_time("timestamp")).alias("dated"))
     .write.mode("overwrite").parquet(f"{out_dir}/events"))
    events = spark.read.parquet(f"{out_dir}/events")
    events.where(event_time("timestamp").isNull()).write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    dated = events.where(event_time("timestamp").isNotNull())

    def written(rows: DataFrame, name: str, partitions: list[str]) -> DataFrame:
        sinks.write_partitioned(rows, f"{out_dir}/{name}", partitions, replace_all=True)
        return spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}").select(*rows.columns)

    locations, actions, suspicious = (written(build(dated), name, sinks.EVENT_PARTITIONS) for name, build in C.CURATED.items())
    sessions = written(S.session_and_daily(locations, actions)[2], "session_metrics", sinks.METRIC_PARTITIONS)
    daily = written(S.daily_user_metrics(sessions), "daily_user_metrics", sinks.METRIC_PARTITIONS)
    extracts = {"locations": C.serving_locations(locations), "actions": C.serving_actions(actions),
                "suspicious": C.serving_suspicious(suspicious), "daily": C.serving_daily(daily)}
    for name, rows in extracts.items():
        part = F.pmod(F.xxhash64(*rows.columns), F.lit({**SERVING_FILES, **(files or {})}[name]))
        (rows.withColumn("date", utc_date_text("__time")).repartition("date", part)
         .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("date")
         .json(f"{out_dir}/serving/{name}"))
    found = seen.get
    rows_read = int(found["rows"] or 0)
    report = {"rows_read": rows_read, "resends_collapsed": rows_read - found["events"],
              "undated": found["events"] - found["dated"]}
    log.info("history rebuild: %s", report)
    return report


def rebuild_event_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the rebuild and return the daily player metrics of all days as written."""
    out_dir = out_dir or new_run_folder(spark, "event-history")
    run_history_rebuild(spark, tables_dir, out_dir)
    schema = daily_user_metrics(spark, tables_dir).schema
    return spark.read.schema(schema).parquet(f"{out_dir}/daily_user_metrics").select(*DAILY_COLUMNS)


def serving_extracts(spark: SparkSession, tables_dir: str, day: str = DEFAULT_DAY,
                     out_dir: str | None = None, files: dict[str, int] | None = None) -> DataFrame:
    """Write the serving extracts of ``day`` and report the lines written per extract."""
    out_dir = out_dir or new_run_folder(spark, "serving-extracts")
    arrivals = E.arrivals_of_day(spark, tables_dir, day)
    in_day = split_day(arrivals, day)[0].persist(StorageLevel.MEMORY_AND_DISK)  # read by every extract
    try:
        locations, actions = C.location_events(in_day), C.user_actions(in_day)
        suspicious = C.suspicious_activities(in_day)
        daily = S.session_and_daily(locations, actions)[3]
        written = write_serving_extracts(out_dir, day, locations, actions, suspicious, daily, files)
    finally:
        in_day.unpersist()
    return spark.createDataFrame([(k, int(v)) for k, v in written.items()], "extract string, rows bigint")


LOCATION_TABLE_DDL = (
    "timestamp BIGINT, user_id STRING, session_id STRING, platform STRING, app_version STRING, "
    "latitude DOUBLE, longitude DOUBLE, accuracy DOUBLE, speed DOUBLE, tile_x INT, tile_y INT, "
    "tile_z INT, exploration_type STRING, movement_speed DOUBLE, event_datetime STRING, "
    "year INT, month INT, day INT, hour INT")


def register_location_table(spark: SparkSession, tables_dir: str, table_name: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """Write exploration events as a partitioned table, register it and
    discover its partitions; returns a full read of the registered table."""
    out_dir = out_dir or new_run_folder(spark, "location-table")
    table_name = table_name or f"location_events_{uuid.uuid4().hex[:12]}"
    path = f"{out_dir}/location_events"
    sinks.write_partitioned(location_events(spark, tables_dir), path, sinks.EVENT_PARTITIONS, replace_all=True)
    table = sinks.register_partitioned_table(spark, table_name, path, LOCATION_TABLE_DDL,
                                             sinks.EVENT_PARTITIONS)
    return table.select(*[c.split(" ")[0] for c in LOCATION_TABLE_DDL.split(", ")])


# The same results as SQL statements (DuckDB dialect, raw tables as views named after them) for
# the queries above whose result plain SQL states exactly. Tests compare
# each query with its statement.

_DATE_PARTS_SQL = """
       strftime(epoch_ms(timestamp), '%Y-%m-%d %H:%M:%S') AS event_datetime,
       CAST(year(epoch_ms(timestamp)) AS INTEGER) AS year,
       CAST(month(epoch_ms(timestamp)) AS INTEGER) AS month,
       CAST(day(epoch_ms(timestamp)) AS INTEGER) AS day,
       CAST(hour(epoch_ms(timestamp)) AS INTEGER) AS hour"""


def _int_text_sql(key: str) -> str:
    return (f"CASE WHEN regexp_full_match(metadata['{key}'], '[+-]?[0-9]+') "
            f"THEN TRY_CAST(metadata['{key}'] AS INTEGER) END AS {key}")


def location_events_sql(source: str = "game_events") -> str:
    return f"""
SELECT timestamp, user_id, session_id, device_info.platform AS platform,
       device_info.app_version AS app_version, location.latitude AS latitude,
       location.longitude AS longitude, location.accuracy AS accuracy, location.speed AS speed,
       {_int_text_sql('tile_x')}, {_int_text_sql('tile_y')}, {_int_text_sql('tile_z')},
       coalesce(metadata['event_type'], metadata['exploration_type']) AS exploration_type,
       TRY_CAST(metadata['movement_speed'] AS DOUBLE) AS movement_speed,{_DATE_PARTS_SQL}
FROM {source} WHERE event_type = 'location_exploration'"""


def user_actions_sql(source: str = "game_events") -> str:
    return f"""
SELECT timestamp, user_id, session_id, device_info.platform AS platform,
       device_info.app_version AS app_version, metadata['action_type'] AS action_type,
       CAST(to_json(metadata) AS VARCHAR) AS metadata_json,{_DATE_PARTS_SQL}
FROM {source} WHERE event_type = 'user_action'"""


def suspicious_activities_sql(source: str = "game_events") -> str:
    return f"""
SELECT timestamp, user_id, session_id, device_info.platform AS platform,
       location.latitude AS latitude, location.longitude AS longitude,
       metadata['suspicious_type'] AS suspicious_type,
       TRY_CAST(metadata['risk_score'] AS DOUBLE) AS risk_score,
       CAST(to_json(metadata) AS VARCHAR) AS fraud_details,{_DATE_PARTS_SQL}
FROM {source} WHERE event_type = 'suspicious_activity'"""


_SK = "user_id, session_id, platform, year, month, day"


def session_location_metrics_sql(source: str = "game_events") -> str:
    return f"""
WITH loc AS ({location_events_sql(source)})
SELECT {_SK}, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS tiles_explored,
       count(DISTINCT [tile_x, tile_y, tile_z]) FILTER (
           WHERE tile_x IS NOT NULL AND tile_y IS NOT NULL AND tile_z IS NOT NULL) AS unique_tiles,
       avg(movement_speed) AS avg_movement_speed, max(movement_speed) AS max_movement_speed,
       min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lng, max(longitude) AS max_lng,
       (max(timestamp) - min(timestamp)) / 60000.0 AS session_duration_minutes,
       count(DISTINCT [tile_x, tile_y, tile_z]) FILTER (
           WHERE tile_x IS NOT NULL AND tile_y IS NOT NULL AND tile_z IS NOT NULL)
         / greatest(count(*), 1) AS exploration_efficiency
FROM loc GROUP BY {_SK}"""


def session_action_metrics_sql(source: str = "game_events") -> str:
    return f"""
WITH act AS ({user_actions_sql(source)})
SELECT {_SK}, count(*) AS total_actions, count(DISTINCT action_type) AS unique_action_types,
       coalesce(list(action_type ORDER BY timestamp, action_type) FILTER (WHERE action_type IS NOT NULL),
                []::VARCHAR[]) AS action_sequence
FROM act GROUP BY {_SK}"""


def session_metrics_sql(source: str = "game_events") -> str:
    return f"""
WITH l AS ({session_location_metrics_sql(source)}),
     a AS ({session_action_metrics_sql(source)})
SELECT l.*, coalesce(a.total_actions, 0) AS total_actions,
       coalesce(a.unique_action_types, 0) AS unique_action_types, a.action_sequence
FROM l LEFT JOIN a ON l.user_id = a.user_id AND l.session_id = a.session_id AND l.platform = a.platform
     AND l.year = a.year AND l.month = a.month AND l.day = a.day"""


def daily_user_metrics_sql(source: str = "game_events") -> str:
    return f"""
WITH s AS ({session_metrics_sql(source)})
SELECT user_id, platform, year, month, day,
       count(session_id) AS daily_sessions,
       CAST(sum(tiles_explored) AS BIGINT) AS daily_tiles_explored,
       CAST(sum(unique_tiles) AS BIGINT) AS daily_unique_tiles,
       sum(session_duration_minutes) AS daily_play_time_minutes,
       avg(exploration_efficiency) AS avg_exploration_efficiency,
       max(max_movement_speed) AS max_daily_speed,
       CAST(sum(total_actions) AS BIGINT) AS daily_total_actions,
       min(session_start) AS first_activity, max(session_end) AS last_activity,
       CAST(sum(tiles_explored) AS BIGINT) / greatest(sum(session_duration_minutes), 1.0) AS tiles_per_minute,
       CASE WHEN year IS NOT NULL AND month IS NOT NULL AND day IS NOT NULL
            THEN strftime(make_date(year, month, day), '%Y-%m-%d') END AS date
FROM s GROUP BY user_id, platform, year, month, day"""


def _arrivals_sql(day: str) -> str:
    return (f"(SELECT * FROM game_events WHERE received_at >= TIMESTAMPTZ '{day} 00:00:00+00' "
            f"AND received_at < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY)")


def _in_day_sql(day: str) -> str:
    start, end = day_bounds_ms(day)
    return f"(SELECT * FROM {_arrivals_sql(day)} WHERE timestamp >= {start} AND timestamp < {end})"


READ_EVENTS_SQL = f"""
SELECT event_type, timestamp, user_id, session_id, device_info, location, metadata
FROM {_arrivals_sql(DEFAULT_DAY)}"""

OUT_OF_DAY_EVENTS_SQL = f"""
SELECT user_id, session_id, event_type, timestamp, received_at,
       strftime(epoch_ms(timestamp), '%Y-%m-%d') AS event_date,
       CASE WHEN timestamp IS NULL THEN 'no_timestamp'
            WHEN strftime(epoch_ms(timestamp), '%Y-%m-%d') < '{DEFAULT_DAY}' THEN 'before_day'
            ELSE 'after_day' END AS reason
FROM {_arrivals_sql(DEFAULT_DAY)}
WHERE timestamp IS NULL OR strftime(epoch_ms(timestamp), '%Y-%m-%d') <> '{DEFAULT_DAY}'"""

LOCATION_EVENTS_SQL = location_events_sql()
USER_ACTIONS_SQL = user_actions_sql()
SUSPICIOUS_ACTIVITIES_SQL = suspicious_activities_sql()
SESSION_LOCATION_METRICS_SQL = session_location_metrics_sql()
SESSION_ACTION_METRICS_SQL = session_action_metrics_sql()
SESSION_METRICS_SQL = session_metrics_sql()
DAILY_USER_METRICS_SQL = daily_user_metrics_sql()
DAILY_EVENT_ETL_SQL = daily_user_metrics_sql(_in_day_sql(DEFAULT_DAY))

SERVING_LOCATIONS_SQL = f"""
SELECT timestamp AS __time, user_id, platform, latitude, longitude, tile_x, tile_y, tile_z,
       movement_speed, accuracy FROM ({LOCATION_EVENTS_SQL})"""

SERVING_ACTIONS_SQL = f"""
SELECT timestamp AS __time, user_id, platform, action_type, app_version FROM ({USER_ACTIONS_SQL})"""

SERVING_SUSPICIOUS_SQL = f"""
SELECT timestamp AS __time, user_id, platform, suspicious_type, risk_score, latitude, longitude
FROM ({SUSPICIOUS_ACTIVITIES_SQL})"""

SERVING_DAILY_SQL = f"""
SELECT epoch_ms(CAST(strptime(date, '%Y-%m-%d') AS TIMESTAMP)) AS __time, user_id, platform,
       daily_sessions, daily_tiles_explored, daily_unique_tiles, daily_play_time_minutes,
       tiles_per_minute, max_daily_speed
FROM ({DAILY_USER_METRICS_SQL})"""

SERVING_EXTRACTS_SQL = f"""
SELECT 'locations' AS extract, count(*) AS rows FROM ({location_events_sql(_in_day_sql(DEFAULT_DAY))})
UNION ALL SELECT 'actions', count(*) FROM ({user_actions_sql(_in_day_sql(DEFAULT_DAY))})
UNION ALL SELECT 'suspicious', count(*) FROM ({suspicious_activities_sql(_in_day_sql(DEFAULT_DAY))})
UNION ALL SELECT 'daily', count(*) FROM ({daily_user_metrics_sql(_in_day_sql(DEFAULT_DAY))})"""

REGISTER_LOCATION_TABLE_SQL = LOCATION_EVENTS_SQL

# Copies and resends of an event as one row, undated events left out.
REBUILD_EVENT_HISTORY_SQL = f"""
WITH once AS (
  SELECT DISTINCT event_type, timestamp, user_id, session_id, device_info, location,
         map_from_entries(list_sort(list_filter(coalesce(map_entries(metadata), []), lambda e: e.key <> 'retry_count'))) AS metadata
  FROM game_events WHERE timestamp IS NOT NULL)
SELECT * FROM ({daily_user_metrics_sql("once")})"""
