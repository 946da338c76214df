"""Dashboard reports over the curated event tables derived from raw events.

Report windows end at ``as_of`` (default 2026-03-30T00:00:00Z) and look back
24 hours unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.operators import curated as C
from waymark.operators import dashboard as D
from waymark.plans import etl
from waymark.sources.tables import read_table

DEFAULT_AS_OF = "2026-03-30T00:00:00Z"
DATASOURCES = C.CURATED


def _events(spark, d) -> DataFrame:
    return read_table(spark, d, "game_events")


def _source(spark, d, name: str) -> DataFrame:
    return DATASOURCES[name](_events(spark, d))


def _last(as_of: str, hours: float = 24) -> D.Interval:
    return D.Interval.lookback(as_of, hours)


def overview(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.overview(_events(spark, tables_dir), _last(as_of))


def platform_distribution(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    top = D.top_n(_source(spark, tables_dir, "location_events"), "platform", "unique_users", 10, _last(as_of))
    return top.select("platform", "unique_users", "events")


def user_activity(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                  granularity: str = "hour") -> DataFrame:
    return D.user_activity(_source(spark, tables_dir, "location_events"), _last(as_of), granularity)


def feature_usage(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    top = D.top_n(_source(spark, tables_dir, "user_actions"), "action_type", "events", 20, _last(as_of))
    return top.select("action_type", "events", "unique_users")


def fraud_timeline(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.fraud_timeline(_source(spark, tables_dir, "suspicious_activities"), _last(as_of))


def top_suspicious_types(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.top_suspicious_types(_source(spark, tables_dir, "suspicious_activities"), _last(as_of))


def high_risk_users(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.high_risk_users(_source(spark, tables_dir, "suspicious_activities"), _last(as_of))


def retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Player retention by day of first activity, over the whole event history."""
    return D.retention_cohorts(read_table(spark, tables_dir, "game_events"))


def ab_test_results(spark: SparkSession, tables_dir: str, test_name: str = "map_theme", days: int = 7,
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.ab_test_results(_events(spark, tables_dir), test_name, _last(as_of, 24 * days))


def heatmap_points(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.heatmap_points(_source(spark, tables_dir, "location_events"), _last(as_of))


def heatmap_grid(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return D.heatmap_grid(_source(spark, tables_dir, "location_events"), _last(as_of))


def approx_unique_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.approx_unique_users(_source(spark, tables_dir, "location_events"))


def filter_events(spark: SparkSession, tables_dir: str, start: str = "2026-03-23T00:00:00Z",
                  end: str = "2026-03-30T00:00:00Z",
                  selectors: list[D.Selector] | None = None, bounds: list[D.Bound] | None = None) -> DataFrame:
    selectors = [D.Selector("suspicious_type", "location_spoofing")] if selectors is None else selectors
    bounds = [D.Bound("risk_score", 70.0)] if bounds is None else bounds
    return D.filter_events(_source(spark, tables_dir, "suspicious_activities"), D.Interval.between(start, end),
                           selectors, bounds)


def event_timeseries(spark: SparkSession, tables_dir: str, datasource: str = "location_events",
                     start: str | None = None, end: str | None = None, granularity: str = "hour",
                     dimensions: list[str] = ()) -> DataFrame:
    return D.timeseries(_source(spark, tables_dir, datasource), D.Interval.between(start, end), granularity,
                        dimensions=list(dimensions))


def top_n_values(spark: SparkSession, tables_dir: str, datasource: str = "user_actions",
                 start: str | None = None, end: str | None = None, dimension: str = "action_type",
                 metric: str = "events", n: int = 10) -> DataFrame:
    interval = D.Interval.between(start, end) if (start or end) else None
    top = D.top_n(_source(spark, tables_dir, datasource), dimension, metric, n, interval)
    return top.select(top[dimension].cast("string").alias("value"), "events", "unique_users")


# The same results as SQL statements (DuckDB dialect), for the default parameters.

def _window_sql(hours: int = 24) -> str:
    end = D.parse_instant_ms(DEFAULT_AS_OF)
    return f"timestamp >= {end - hours * 3_600_000} AND timestamp < {end}"


def _curated(name: str) -> str:
    return {"location_events": etl.LOCATION_EVENTS_SQL, "user_actions": etl.USER_ACTIONS_SQL,
            "suspicious_activities": etl.SUSPICIOUS_ACTIVITIES_SQL}[name]


OVERVIEW_SQL = f"""
SELECT count(DISTINCT user_id) FILTER (WHERE event_type = 'location_exploration') AS daily_active_users,
       count(*) FILTER (WHERE event_type = 'location_exploration') AS total_events,
       count(*) FILTER (WHERE event_type = 'suspicious_activity') AS fraud_alerts,
       coalesce(avg(TRY_CAST(metadata['risk_score'] AS DOUBLE)) FILTER (WHERE event_type = 'suspicious_activity'),
                0.0) AS avg_risk_score,
       coalesce(sum(TRY_CAST(metadata['risk_score'] AS DOUBLE)) FILTER (WHERE event_type = 'suspicious_activity'),
                0.0) AS total_risk
FROM game_events WHERE {_window_sql()}"""

PLATFORM_DISTRIBUTION_SQL = f"""
SELECT platform, count(DISTINCT user_id) AS unique_users, count(*) AS events
FROM ({_curated('location_events')}) WHERE {_window_sql()}
GROUP BY platform ORDER BY unique_users DESC, platform ASC NULLS FIRST LIMIT 10"""

USER_ACTIVITY_SQL = f"""
WITH w AS (SELECT * FROM ({_curated('location_events')}) WHERE {_window_sql()}),
pos AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, latitude, longitude) AS rn
        FROM w WHERE user_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
legs AS (
  SELECT a.timestamp, 2 * 6371.0 * asin(sqrt(least(greatest(
             pow(sin(radians(a.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(a.latitude))
               * pow(sin(radians(a.longitude - p.longitude) / 2), 2), 0.0), 1.0))) AS km
  FROM pos a JOIN pos p ON p.user_id = a.user_id AND p.rn = a.rn - 1),
dist AS (SELECT date_trunc('hour', epoch_ms(timestamp)) AS bucket_start, sum(km) AS km FROM legs GROUP BY 1)
SELECT date_trunc('hour', epoch_ms(w.timestamp)) AS bucket_start, count(*) AS events,
       count(DISTINCT w.user_id) AS active_users, count(*) AS tiles_explored,
       coalesce(any_value(d.km), 0.0) AS distance_covered
FROM w LEFT JOIN dist d ON d.bucket_start = date_trunc('hour', epoch_ms(w.timestamp))
GROUP BY 1"""

FEATURE_USAGE_SQL = f"""
SELECT action_type, count(*) AS events, count(DISTINCT user_id) AS unique_users
FROM ({_curated('user_actions')}) WHERE {_window_sql()}
GROUP BY action_type ORDER BY events DESC, action_type ASC NULLS FIRST LIMIT 20"""

FRAUD_TIMELINE_SQL = f"""
SELECT date_trunc('hour', epoch_ms(timestamp)) AS bucket_start, count(*) AS alerts,
       count(DISTINCT user_id) AS flagged_users, max(risk_score) AS max_risk_score,
       coalesce(sum(risk_score), 0.0) AS total_risk
FROM ({_curated('suspicious_activities')}) WHERE {_window_sql()} GROUP BY 1"""

TOP_SUSPICIOUS_TYPES_SQL = f"""
SELECT suspicious_type, count(*) AS alerts, coalesce(sum(risk_score), 0.0) AS total_risk
FROM ({_curated('suspicious_activities')}) WHERE {_window_sql()}
GROUP BY suspicious_type ORDER BY alerts DESC, suspicious_type ASC NULLS FIRST LIMIT 10"""

HIGH_RISK_USERS_SQL = f"""
SELECT user_id, sum(risk_score) AS total_risk, count(*) AS alerts
FROM ({_curated('suspicious_activities')})
WHERE {_window_sql()} AND risk_score >= 70 AND user_id IS NOT NULL
GROUP BY user_id ORDER BY total_risk DESC, user_id ASC LIMIT 20"""

AB_TEST_RESULTS_SQL = f"""
SELECT strftime(epoch_ms(timestamp), '%Y-%m-%d') AS date, metadata['variant_name'] AS variant_name,
       count(*) AS events, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE metadata['action_type'] = 'ab_test_conversion') AS conversions
FROM game_events
WHERE event_type = 'user_action' AND {_window_sql(24 * 7)} AND metadata['test_name'] = 'map_theme'
GROUP BY 1, 2"""

HEATMAP_GRID_SQL = f"""
WITH w AS (SELECT * FROM ({_curated('location_events')})
           WHERE {_window_sql()} AND latitude IS NOT NULL AND longitude IS NOT NULL),
t AS (SELECT latitude, longitude,
        CAST(floor((0.5 + longitude / 360.0) * 131072) AS INTEGER) AS tile_x,
        CAST(floor((0.5 - ln((1 + least(greatest(sin(radians(latitude)), -0.9999), 0.9999))
                   / (1 - least(greatest(sin(radians(latitude)), -0.9999), 0.9999))) / (4 * pi())) * 131072)
             AS INTEGER) AS tile_y FROM w)
SELECT tile_x, tile_y, 17 AS tile_z, count(*) AS weight, min(latitude) AS min_lat, max(latitude) AS max_lat,
       min(longitude) AS min_lng, max(longitude) AS max_lng
FROM t GROUP BY tile_x, tile_y"""

HEATMAP_POINTS_SQL = f"""
SELECT latitude AS lat, longitude AS lng, 1 AS weight, platform, timestamp
FROM ({_curated('location_events')})
WHERE {_window_sql()} AND latitude IS NOT NULL AND longitude IS NOT NULL
ORDER BY timestamp, user_id NULLS FIRST, latitude, longitude, platform NULLS FIRST LIMIT 1000"""

FILTER_EVENTS_SQL = f"""
SELECT * FROM ({_curated('suspicious_activities')})
WHERE timestamp >= {D.parse_instant_ms('2026-03-23T00:00:00Z')} AND timestamp < {D.parse_instant_ms(DEFAULT_AS_OF)}
  AND suspicious_type = 'location_spoofing' AND risk_score >= 70"""

EVENT_TIMESERIES_SQL = f"""
SELECT date_trunc('hour', epoch_ms(timestamp)) AS bucket_start, count(*) AS events,
       count(DISTINCT user_id) AS unique_users
FROM ({_curated('location_events')}) WHERE timestamp IS NOT NULL GROUP BY 1"""

TOP_N_VALUES_SQL = f"""
SELECT CAST(action_type AS VARCHAR) AS value, count(*) AS events, count(DISTINCT user_id) AS unique_users
FROM ({_curated('user_actions')})
GROUP BY action_type ORDER BY events DESC, action_type ASC NULLS FIRST LIMIT 10"""
