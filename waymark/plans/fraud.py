"""Server fraud detection over stored GPS fixes: trajectory features, the six
rules, alert cooldowns, severity, notification messages and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.operators import alerts as A
from waymark.operators import server_rules as R
from waymark.operators import trajectory as TR
from waymark.session import shared_root
from waymark.sources.tables import read_table


def _gps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "gps_fixes")


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rule_features(_gps(spark, tables_dir))


def movement_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.movement_legs(_gps(spark, tables_dir))


def recent_locations(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return TR.recent_locations(_gps(spark, tables_dir), n)


def update_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.update_rate(_gps(spark, tables_dir))


def impossible_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.impossible_speed(_features(spark, tables_dir))


def teleportation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.teleportation(_features(spark, tables_dir))


def rapid_location_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rapid_location_updates(_features(spark, tables_dir))


def poor_gps_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.poor_gps_accuracy(_features(spark, tables_dir))


def identical_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.identical_coordinates(_features(spark, tables_dir))


def robotic_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.robotic_timing(_features(spark, tables_dir))


def detect_fraud(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.detect_fraud(_gps(spark, tables_dir))


def emitted_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts that survive the cooldown, graded, with their detail columns."""
    alerts = R.detect_fraud_alerts(_features(spark, tables_dir))
    return A.with_severity(A.throttle_alerts(alerts))


def throttle_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return emitted_alerts(spark, tables_dir).select(*R.ALERT_COLUMNS, "severity")


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_messages(emitted_alerts(spark, tables_dir))


def alert_counts_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.alert_counts_by_type(emitted_alerts(spark, tables_dir))


FACTORS = [0.5, 0.75, 1.0, 1.5, 2.0, 3.0]


def sweep_fraud_thresholds(spark: SparkSession, tables_dir: str, factors: list[float] | None = None) -> DataFrame:
    """What the server rules would flag and send at multiples of their thresholds.

    Fixes are read and judged once for all thresholds. Rules that never fire have a row of zeros."""
    factors = FACTORS if factors is None else factors
    shared_root(spark)
    alerts = R.alerts_at_thresholds(_features(spark, tables_dir), factors).checkpoint()
    flagged = alerts.groupBy("alert_type").agg(F.count(F.lit(1)).alias("flagged_fixes"), F.count_distinct("user_id").alias("flagged_players"))
    emitted = A.throttle_alerts(alerts).groupBy("alert_type").agg(F.count(F.lit(1)).alias("emitted_alerts"))
    grid = spark.createDataFrame(
        [(f"{name} {place}", name, float(factor), threshold * factor) for name, threshold in R.tunable_thresholds().items()
         for place, factor in enumerate(factors)], "alert_type string, rule string, factor double, threshold double")
    rows = grid.join(flagged, "alert_type", "left").join(emitted, "alert_type", "left")
    return rows.fillna(0).select(F.col("rule").alias("alert_type"), "factor", "threshold", "flagged_fixes", "flagged_players", "emitted_alerts")


# The same results as SQL statements (DuckDB dialect). The rules are stated with self-joins over
# each player's fix ranks rather than window frames.

FIXES_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, seq) AS rn
  FROM gps_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
legs AS (
  SELECT a.*, p.seq AS prev_seq, p.timestamp AS prev_ts, p.latitude AS prev_lat, p.longitude AS prev_lon,
         CASE WHEN p.seq IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(greatest(
             pow(sin(radians(a.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(a.latitude))
               * pow(sin(radians(a.longitude - p.longitude) / 2), 2), 0.0), 1.0))) END AS distance_km,
         (a.timestamp - p.timestamp) / 1000.0 AS dt_s
  FROM ranked a LEFT JOIN ranked p ON p.user_id = a.user_id AND p.rn = a.rn - 1),
speeds AS (SELECT *, CASE WHEN dt_s > 0 THEN distance_km / (dt_s / 3600.0) END AS speed_kmh FROM legs)"""

MOVEMENT_LEGS_SQL = f"""WITH {FIXES_SQL}
SELECT seq, user_id, timestamp, prev_seq, distance_km, dt_s, speed_kmh FROM speeds"""

RECENT_LOCATIONS_SQL = f"""WITH {FIXES_SQL},
counted AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM ranked)
SELECT user_id, seq, timestamp, latitude, longitude, CAST(rn - greatest(n - 10, 0) AS INTEGER) AS position
FROM counted WHERE rn > n - 10"""

UPDATE_RATE_SQL = f"""WITH {FIXES_SQL}
SELECT a.seq, a.user_id, a.timestamp, count(b.seq) AS updates_in_window
FROM ranked a LEFT JOIN ranked b
  ON b.user_id = a.user_id AND b.rn < a.rn
 AND b.timestamp // 10000 BETWEEN a.timestamp // 10000 - 5 AND a.timestamp // 10000
GROUP BY a.seq, a.user_id, a.timestamp"""

IMPOSSIBLE_SPEED_SQL = f"""WITH {FIXES_SQL}
SELECT seq, user_id, timestamp, latitude, longitude, speed_kmh AS calculated_speed_kmh, distance_km,
       dt_s AS time_diff_seconds, 50.0 AS max_allowed_speed, least(95.0, speed_kmh) AS risk_score
FROM speeds WHERE speed_kmh > 50 AND dt_s > 5"""

TELEPORTATION_SQL = f"""WITH {FIXES_SQL}
SELECT seq, user_id, timestamp, latitude, longitude, distance_km, dt_s AS time_diff_seconds,
       1.0 AS threshold_km, 3.0 AS threshold_seconds, 90.0 AS risk_score
FROM speeds WHERE distance_km > 1 AND dt_s < 3"""

RAPID_LOCATION_UPDATES_SQL = f"""
SELECT seq, user_id, timestamp, updates_in_window AS updates_per_minute, 20 AS threshold, 70.0 AS risk_score
FROM ({UPDATE_RATE_SQL}) WHERE updates_in_window > 20"""

POOR_GPS_ACCURACY_SQL = f"""WITH {FIXES_SQL}
SELECT seq, user_id, timestamp, latitude, longitude, accuracy AS accuracy_meters,
       100.0 AS threshold_meters, 40.0 AS risk_score
FROM ranked WHERE accuracy > 100"""

_PATTERN_SQL = f"""WITH {FIXES_SQL},
same AS (
  SELECT a.seq, count(*) FILTER (WHERE abs(b.latitude - a.latitude) < 0.000001
                                   AND abs(b.longitude - a.longitude) < 0.000001) AS identical_count
  FROM ranked a JOIN ranked b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn - 10 AND a.rn - 1
  WHERE a.rn > 5 GROUP BY a.seq),
gaps AS (
  SELECT a.seq, var_pop(b.timestamp - p.timestamp) AS timing_variance,
         avg(b.timestamp - p.timestamp) AS average_interval_ms
  FROM ranked a JOIN ranked b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn - 9 AND a.rn - 1
  JOIN ranked p ON p.user_id = b.user_id AND p.rn = b.rn - 1
  WHERE a.rn > 5 GROUP BY a.seq),
pattern AS (
  SELECT r.*, s.identical_count, g.timing_variance, g.average_interval_ms
  FROM ranked r JOIN same s ON s.seq = r.seq LEFT JOIN gaps g ON g.seq = r.seq)"""

IDENTICAL_COORDINATES_SQL = f"""{_PATTERN_SQL}
SELECT seq, user_id, timestamp, latitude, longitude, CAST(identical_count AS INTEGER) AS identical_count,
       CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS coordinate, 75.0 AS risk_score
FROM pattern WHERE identical_count > 3"""

ROBOTIC_TIMING_SQL = f"""{_PATTERN_SQL}
SELECT seq, user_id, timestamp, latitude, longitude, timing_variance, average_interval_ms, 80.0 AS risk_score
FROM pattern WHERE identical_count <= 3 AND timing_variance < 1000 AND average_interval_ms > 0"""

DETECT_FRAUD_SQL = f"""
SELECT seq, user_id, timestamp, 'impossible_speed' AS alert_type, risk_score, latitude, longitude
FROM ({IMPOSSIBLE_SPEED_SQL})
UNION ALL SELECT seq, user_id, timestamp, 'teleportation', risk_score, latitude, longitude FROM ({TELEPORTATION_SQL})
UNION ALL SELECT seq, user_id, timestamp, 'rapid_location_updates', risk_score, CAST(NULL AS DOUBLE),
                 CAST(NULL AS DOUBLE) FROM ({RAPID_LOCATION_UPDATES_SQL})
UNION ALL SELECT seq, user_id, timestamp, 'poor_gps_accuracy', risk_score, latitude, longitude
FROM ({POOR_GPS_ACCURACY_SQL})
UNION ALL SELECT seq, user_id, timestamp, 'identical_coordinates', risk_score, latitude, longitude
FROM ({IDENTICAL_COORDINATES_SQL})
UNION ALL SELECT seq, user_id, timestamp, 'robotic_timing', risk_score, latitude, longitude
FROM ({ROBOTIC_TIMING_SQL})"""
