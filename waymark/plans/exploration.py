"""Device-side jobs over recorded GPS fixes: admission, device rules and
verdicts, tiles, first visits, explored-point records, the zoom pyramid,
the whole location flow and user erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from waymark.operators import admission as AD
from waymark.operators import dashboard as D
from waymark.operators import device_rules as V
from waymark.operators import events as EV
from waymark.operators import server_rules as R
from waymark.operators import tiles as TL
from waymark.operators import trajectory as TR
from waymark.session import new_run_folder
from waymark.sources.tables import read_table


def _gps(spark, d) -> DataFrame:
    return read_table(spark, d, "gps_fixes")


def _feats(spark, d) -> DataFrame:
    return V.device_features(_gps(spark, d))


def admit_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return AD.admit_fixes(_gps(spark, tables_dir), read_table(spark, tables_dir, "player_devices"),
                          read_table(spark, tables_dir, "blocked_regions"))


def build_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return EV.build_events(_gps(spark, tables_dir))


def build_lifecycle_events(spark: SparkSession, tables_dir: str, extra_metadata: dict[str, str] | None = None) -> DataFrame:
    """App opening and closing events of every recorded session."""
    return EV.lifecycle_events(_gps(spark, tables_dir), extra_metadata)


def device_impossible_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.device_impossible_speed(_feats(spark, tables_dir))


def device_poor_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.device_poor_accuracy(_feats(spark, tables_dir))


def device_identical_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.device_identical_coordinates(_feats(spark, tables_dir))


def device_teleportation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.device_teleportation(_feats(spark, tables_dir))


def location_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.location_verdicts(_feats(spark, tables_dir))


def movement_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.movement_patterns(_feats(spark, tables_dir))


def repetitive_movement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.repetitive_movement(_feats(spark, tables_dir))


def automation_detected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.automation_detected(_feats(spark, tables_dir))


def _tiled(spark, d) -> DataFrame:
    return TL.assign_tiles(TR.fixes(_gps(spark, d)))


def assign_tiles(spark: SparkSession, tables_dir: str, zoom: int = 17) -> DataFrame:
    return TL.assign_tiles(TR.fixes(_gps(spark, tables_dir)), zoom).select(
        "seq", "user_id", "tile_x", "tile_y", "tile_z", "tile_id")


def snap_to_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.snap_to_tiles(_tiled(spark, tables_dir))


def _visits(spark, d) -> DataFrame:
    return TL.classify_tile_visits(_tiled(spark, d), read_table(spark, d, "known_tiles"))


def classify_tile_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _visits(spark, tables_dir).select("seq", "user_id", "timestamp", *TL.TILE, "first_visit")


def _first_visits(spark, d, keep=()) -> DataFrame:
    return TL.first_visits(_tiled(spark, d), read_table(spark, d, "known_tiles"), keep)


def rapid_exploration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.rapid_exploration(_first_visits(spark, tables_dir))


POSITION = ["latitude", "longitude"]
DEVICE_FIELDS = ["session_id", "device_id", "platform", "accuracy", "speed"]


def _suspicious_reports(spark, d, keep=()) -> DataFrame:
    verdicts = V.location_verdicts(_feats(spark, d), keep=["n_before", *keep])
    rapid = V.rapid_exploration(_first_visits(spark, d, [*POSITION, *keep]), keep=[*POSITION, *keep])
    return V.suspicious_reports(verdicts, rapid, keep)


def score_suspicious_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _suspicious_reports(spark, tables_dir).drop("details")


def build_suspicious_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The suspicious-activity envelopes devices send, with the details that show
    why each was raised."""
    return EV.suspicious_events(_suspicious_reports(spark, tables_dir, DEVICE_FIELDS), keep=["seq", "suspicious_type"])


def explored_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.explored_tiles(_first_visits(spark, tables_dir))


def _merged(spark, d) -> DataFrame:
    return TL.merge_explored_tiles(TL.explored_tiles(_first_visits(spark, d)), read_table(spark, d, "known_tiles"))


def merge_explored_tiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the server store into explored tiles, write the merged store and
    the pyramid extended with the imported tiles; returns the merged store."""
    out_dir = out_dir or new_run_folder(spark, "merged-tiles")
    _merged(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/explored_tiles")
    merged = spark.read.parquet(f"{out_dir}/explored_tiles")
    TL.tile_pyramid(merged).write.mode("overwrite").parquet(f"{out_dir}/tile_pyramid")
    return merged


def explored_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.explored_counts(_merged(spark, tables_dir))


def tile_pyramid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TL.tile_pyramid(_merged(spark, tables_dir))


def reject_risky_fixes(spark: SparkSession, tables_dir: str, max_risk: float = 80.0) -> DataFrame:
    v = V.location_verdicts(_feats(spark, tables_dir))
    return v.where(F.col("risk_score") > max_risk).select(
        "seq", "user_id", "timestamp", F.lit("location_rejected").alias("action_type"), "reason",
        "risk_score", "latitude", "longitude")


def run_record_locations(spark: SparkSession, tables_dir: str, out_dir: str, max_risk: float = 80.0) -> None:
    """The whole device-side location flow for every player.

    Admits fixes, judges each against the player's admitted history, rejects
    risky fixes (they stay in history), tiles accepted fixes, finds first
    visits against the tiles the store already holds, flags rapid
    exploration, and writes: tile claims, explored-point records, the tile
    pyramid over these and the tiles already held, and the events the devices would send (one exploration event per
    first visit at the raw position, a tile_revisited action per accepted
    revisit, a location_rejected action per rejected fix, and the
    suspicious-activity events)."""
    known = read_table(spark, tables_dir, "known_tiles")
    admitted = admit_fixes(spark, tables_dir)
    # Verdicts are stored with their fix's columns; all that follows derives from them.
    judged = V.location_verdicts(V.device_features(admitted), keep=["n_before", *DEVICE_FIELDS])
    judged.write.mode("overwrite").parquet(f"{out_dir}/verdicts")
    judged = spark.read.parquet(f"{out_dir}/verdicts")
    accepted = judged.where(F.col("risk_score") <= max_risk)
    rejected = judged.where(F.col("risk_score") > max_risk)
    visits = TL.classify_tile_visits(TL.assign_tiles(accepted), known)
    visits.write.mode("overwrite").parquet(f"{out_dir}/visits")
    visits = spark.read.parquet(f"{out_dir}/visits")
    first = visits.where(F.col("first_visit"))
    carried = [*POSITION, *DEVICE_FIELDS]
    rapid = V.rapid_exploration(first, keep=carried)
    claims = (TL.with_anchor(first)
              .join(rapid.select("seq", F.lit(True).alias("_rapid")), on="seq", how="left")
              .select("seq", "user_id", "timestamp", F.col("anchor_lat").alias("lat"),
                      F.col("anchor_lng").alias("lng"), *TL.TILE, F.col("risk_score").alias("fraud_score"),
                      F.coalesce("_rapid", F.lit(False)).alias("exploration_suspicious")))
    claims.write.mode("overwrite").parquet(f"{out_dir}/tile_claims")
    explored = TL.explored_tiles(first)
    explored.write.mode("overwrite").parquet(f"{out_dir}/explored_tiles")
    held = TL.merge_explored_tiles(spark.read.parquet(f"{out_dir}/explored_tiles"), known)
    TL.tile_pyramid(held).write.mode("overwrite").parquet(f"{out_dir}/tile_pyramid")
    events = EV.exploration_events(first, keep=["seq"])
    revisits = visits.where(~F.col("first_visit"))
    events = events.unionByName(EV.user_action_events(
        revisits, "tile_revisited",
        {"tile_x": F.col("tile_x"), "tile_y": F.col("tile_y"), "tile_z": F.col("tile_z"),
         "latitude": F.col("latitude"), "longitude": F.col("longitude")}, keep=["seq"]))
    events = events.unionByName(EV.user_action_events(
        rejected, "location_rejected",
        {"reason": F.col("reason"), "risk_score": F.col("risk_score"),
         "latitude": F.col("latitude"), "longitude": F.col("longitude")}, keep=["seq"]))
    events = events.unionByName(EV.suspicious_events(V.suspicious_reports(judged, rapid, DEVICE_FIELDS), keep=["seq"]))
    events.write.mode("overwrite").parquet(f"{out_dir}/events")


def record_locations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out_dir = out_dir or new_run_folder(spark, "record-locations")
    run_record_locations(spark, tables_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/tile_claims")


def audit_tile_claims(spark: SparkSession, tables_dir: str, disputed_from: float = 80.0) -> DataFrame:
    """Every accepted tile claim with what the server's fraud rules say of its fix.

    The server judges a fix among all of the player's, also those that the device
    did not admit or accept. Claims with a risk of at least ``disputed_from`` are
    disputed, since their tiles may have been gained by cheating."""
    alerts = R.detect_fraud(_gps(spark, tables_dir)).groupBy("seq").agg(
        F.array_sort(F.collect_list("alert_type")).alias("server_alerts"), F.max("risk_score").alias("server_risk"))
    claims = record_locations(spark, tables_dir).drop("lat", "lng").join(alerts, on="seq", how="left")
    risk = F.coalesce("server_risk", F.lit(0.0))
    return claims.withColumns({"server_alerts": F.coalesce("server_alerts", F.array().cast("array<string>")),
                               "server_risk": risk, "disputed": risk >= disputed_from})


def settle_tile_claims(spark: SparkSession, tables_dir: str, disputed_from: float = 80.0, out_dir: str | None = None) -> DataFrame:
    """Revoke tiles gained by cheating, unless the player later reached them honestly.

    Fixes that the server's rules give a risk of at least ``disputed_from`` gain no tiles.
    Returns the outcome of every claim. ``explored_tiles`` and ``tile_pyramid`` under
    ``out_dir`` are the corrected ones; tiles that the store held before have no claim and stay."""
    out_dir = out_dir or new_run_folder(spark, "settled-claims")
    run_record_locations(spark, tables_dir, f"{out_dir}/recorded")
    recorded = lambda name: spark.read.parquet(f"{out_dir}/recorded/{name}")
    risky = R.detect_fraud(_gps(spark, tables_dir)).where(F.col("risk_score") >= disputed_from).select("seq").distinct()
    TL.settle_claims(recorded("tile_claims"), recorded("visits"), risky).write.parquet(f"{out_dir}/settled_claims")
    settled = spark.read.parquet(f"{out_dir}/settled_claims")
    holders = settled.where("outcome != 'revoked'").select(
        F.col("holder_seq").alias("seq"), *TL.USER_TILE, F.col("held_since").alias("timestamp"))
    TL.explored_tiles(holders).write.parquet(f"{out_dir}/explored_tiles")
    held = TL.merge_explored_tiles(spark.read.parquet(f"{out_dir}/explored_tiles"), read_table(spark, tables_dir, "known_tiles"))
    TL.tile_pyramid(held).write.parquet(f"{out_dir}/tile_pyramid")
    return settled


ERASE_TABLES = ["known_tiles", "gps_fixes", "assignments"]


def erase_users(spark: SparkSession, tables_dir: str, users: list[str] | None = None,
                out_dir: str | None = None, source_dir: str | None = None) -> DataFrame:
    """Rewrite the tile store, location history and assignments without the
    listed players (default: players of devices that refused upload
    consent). Tables are read from ``source_dir`` when given (a previous
    run's output), else from ``tables_dir``; a rerun removes nothing more."""
    out_dir = out_dir or new_run_folder(spark, "erase-users")
    if users is None:
        erase = (read_table(spark, tables_dir, "player_devices")
                 .where((F.col("upload_consent") == F.lit(False)) & F.col("user_id").isNotNull())
                 .select("user_id").distinct())
    else:
        erase = spark.createDataFrame([(u,) for u in users], "user_id string")
    rows = []
    for name in ERASE_TABLES:
        src = (spark.read.parquet(f"{source_dir}/{name}") if source_dir
               else read_table(spark, tables_dir, name))
        kept = src.join(erase, on="user_id", how="left_anti")

        obs = Observation(f"erase_{name}")
        kept.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{out_dir}/{name}")
        before = src.count()
        after = int(obs.get["n"])
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_removed bigint, rows_after bigint")


# The same results as SQL statements (DuckDB dialect), stated with self-joins over fix ranks.

_RANKED_SQL = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, seq) AS rn
  FROM gps_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
legs AS (
  SELECT a.*, p.latitude AS prev_lat, p.longitude AS prev_lon, p.timestamp AS prev_ts,
         CASE WHEN p.seq IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(greatest(
             pow(sin(radians(a.latitude - p.latitude) / 2), 2)
             + cos(radians(p.latitude)) * cos(radians(a.latitude))
               * pow(sin(radians(a.longitude - p.longitude) / 2), 2), 0.0), 1.0))) END AS distance_km,
         (a.timestamp - p.timestamp) / 1000.0 AS dt_s
  FROM ranked a LEFT JOIN ranked p ON p.user_id = a.user_id AND p.rn = a.rn - 1),
speeds AS (SELECT *, CASE WHEN dt_s > 0 THEN distance_km / (dt_s / 3600.0) END AS speed_kmh FROM legs)"""

DEVICE_IMPOSSIBLE_SPEED_SQL = f"""WITH {_RANKED_SQL}
SELECT seq, user_id, timestamp, speed_kmh, distance_km, dt_s AS time_diff_seconds,
       'impossible_speed' AS reason, least(90.0, speed_kmh) AS risk_score
FROM speeds WHERE speed_kmh > 50 AND dt_s > 5"""

DEVICE_POOR_ACCURACY_SQL = f"""WITH {_RANKED_SQL}
SELECT seq, user_id, timestamp, accuracy, 100.0 AS threshold, 'poor_accuracy' AS reason, 30.0 AS risk_score
FROM ranked WHERE accuracy > 100"""

_DUPLICATES_SQL = """
dups AS (
  SELECT a.seq, count(*) FILTER (WHERE abs(b.latitude - a.latitude) < 0.000001
                                   AND abs(b.longitude - a.longitude) < 0.000001) AS duplicate_count
  FROM ranked a JOIN ranked b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn - 99 AND a.rn
  WHERE a.rn >= 5 GROUP BY a.seq)"""

DEVICE_IDENTICAL_COORDINATES_SQL = f"""WITH {_RANKED_SQL}, {_DUPLICATES_SQL}
SELECT r.seq, r.user_id, r.timestamp, CAST(d.duplicate_count AS INTEGER) AS duplicate_count,
       'identical_coordinates' AS reason, 70.0 AS risk_score
FROM ranked r JOIN dups d ON d.seq = r.seq WHERE d.duplicate_count > 3"""

DEVICE_TELEPORTATION_SQL = f"""WITH {_RANKED_SQL}
SELECT seq, user_id, timestamp, distance_km, dt_s AS time_diff_seconds,
       CAST(prev_lat AS VARCHAR) || ',' || CAST(prev_lon AS VARCHAR) AS from_position,
       CAST(latitude AS VARCHAR) || ',' || CAST(longitude AS VARCHAR) AS to_position,
       'teleportation' AS reason, 95.0 AS risk_score
FROM speeds WHERE distance_km > 1 AND dt_s < 2"""

LOCATION_VERDICTS_SQL = f"""WITH {_RANKED_SQL}, {_DUPLICATES_SQL},
checks AS (
  SELECT s.seq, s.user_id, s.timestamp, s.latitude, s.longitude,
         list_filter([
           CASE WHEN s.speed_kmh > 50 AND s.dt_s > 5
                THEN {{'nrisk': -least(90.0, s.speed_kmh), 'o': 0, 'reason': 'impossible_speed'}} END,
           CASE WHEN s.accuracy > 100 THEN {{'nrisk': -30.0, 'o': 1, 'reason': 'poor_accuracy'}} END,
           CASE WHEN d.duplicate_count > 3 THEN {{'nrisk': -70.0, 'o': 2, 'reason': 'identical_coordinates'}} END,
           CASE WHEN s.distance_km > 1 AND s.dt_s < 2 THEN {{'nrisk': -95.0, 'o': 3, 'reason': 'teleportation'}} END
         ], lambda x: x IS NOT NULL) AS failed
  FROM speeds s LEFT JOIN dups d ON d.seq = s.seq)
SELECT seq, user_id, timestamp, latitude, longitude, len(failed) > 0 AS is_suspicious,
       CASE WHEN len(failed) > 0 THEN list_sort(failed, 'ASC')[1].reason ELSE 'location_valid' END AS reason,
       CASE WHEN len(failed) > 0 THEN -list_sort(failed, 'ASC')[1].nrisk ELSE 0.0 END AS risk_score,
       [f.reason for f in failed] AS failed_checks
FROM checks"""

_PATTERNS_SQL = f"""WITH {_RANKED_SQL},
win AS (
  SELECT a.seq, avg(b.timestamp - b.prev_ts) AS avg_interval_ms,
         var_pop(b.timestamp - b.prev_ts) AS interval_variance,
         bool_and(b.distance_km > 0 AND b.distance_km < 0.001) AS unnatural_precision
  FROM legs a JOIN legs b ON b.user_id = a.user_id AND b.rn BETWEEN a.rn - 18 AND a.rn AND b.rn > 1
  WHERE a.rn >= 10 GROUP BY a.seq),
firsts AS (
  SELECT a.seq,
         bool_and(abs(p.latitude - q.latitude) < 0.0001 AND abs(p.longitude - q.longitude) < 0.0001) AS repetitive
  FROM ranked a
  JOIN ranked p ON p.user_id = a.user_id AND p.rn BETWEEN greatest(a.rn - 19, 1) AND greatest(a.rn - 19, 1) + 2
  JOIN ranked q ON q.user_id = a.user_id AND q.rn = p.rn + 3
  WHERE a.rn >= 6 GROUP BY a.seq)"""

MOVEMENT_PATTERNS_SQL = f"""{_PATTERNS_SQL}
SELECT r.seq, r.user_id, r.timestamp, w.avg_interval_ms, w.interval_variance,
       w.interval_variance < 100 AS perfect_timing, w.unnatural_precision
FROM ranked r JOIN win w ON w.seq = r.seq"""

REPETITIVE_MOVEMENT_SQL = f"""{_PATTERNS_SQL}
SELECT r.seq, r.user_id, r.timestamp, f.repetitive FROM ranked r JOIN firsts f ON f.seq = r.seq"""

AUTOMATION_DETECTED_SQL = f"""{_PATTERNS_SQL},
flag AS (
  SELECT r.seq, r.user_id, r.timestamp, r.rn,
         coalesce(w.interval_variance < 100, false) OR coalesce(w.unnatural_precision, false)
           OR coalesce(f.repetitive, false) AS hit
  FROM ranked r LEFT JOIN win w ON w.seq = r.seq LEFT JOIN firsts f ON f.seq = r.seq)
SELECT seq, user_id, timestamp, rn >= 10 AND hit AS is_suspicious,
       CASE WHEN rn < 10 THEN 'insufficient_data' WHEN hit THEN 'automation_detected'
            ELSE 'human_behavior' END AS reason,
       CASE WHEN rn >= 10 AND hit THEN 95.0 ELSE 0.0 END AS risk_score
FROM flag"""

_TILE_SQL = """
CAST(floor((0.5 + longitude / 360.0) * 131072) AS INTEGER) AS tile_x,
CAST(floor((0.5 - ln((1 + least(greatest(sin(radians(latitude)), -0.9999), 0.9999))
                   / (1 - least(greatest(sin(radians(latitude)), -0.9999), 0.9999))) / (4 * pi())) * 131072)
     AS INTEGER) AS tile_y,
17 AS tile_z"""

ASSIGN_TILES_SQL = f"""
SELECT seq, user_id, tile_x, tile_y, tile_z, tile_x || '-' || tile_y || '-' || tile_z AS tile_id
FROM (SELECT seq, user_id, {_TILE_SQL} FROM gps_fixes
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL)"""

SNAP_TO_TILES_SQL = f"""
SELECT DISTINCT tile_x, tile_y, tile_z,
       degrees(atan(sinh(pi() * (1 - (2 * tile_y + 1) / 131072.0)))) AS anchor_lat,
       360.0 * tile_x / 131072.0 - 180 AS anchor_lng
FROM ({ASSIGN_TILES_SQL})"""

CLASSIFY_TILE_VISITS_SQL = f"""
WITH t AS (SELECT seq, user_id, timestamp, {_TILE_SQL} FROM gps_fixes
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
firsts AS (SELECT user_id, tile_x, tile_y, tile_z, arg_min(seq, (timestamp, seq)) AS first_seq
           FROM t GROUP BY ALL)
SELECT t.seq, t.user_id, t.timestamp, t.tile_x, t.tile_y, t.tile_z,
       f.first_seq = t.seq AND NOT EXISTS (
         SELECT 1 FROM known_tiles k WHERE k.user_id = t.user_id AND k.tile_x = t.tile_x
            AND k.tile_y = t.tile_y AND k.tile_z = t.tile_z) AS first_visit
FROM t JOIN firsts f USING (user_id, tile_x, tile_y, tile_z)"""

EXPLORED_COUNTS_SQL = f"""
WITH v AS ({CLASSIFY_TILE_VISITS_SQL}),
tiles AS (SELECT user_id, tile_x, tile_y, tile_z FROM v WHERE first_visit
          UNION SELECT user_id, tile_x, tile_y, tile_z FROM known_tiles)
SELECT user_id, count(*) AS explored_points FROM tiles GROUP BY user_id"""

ADMIT_FIXES_SQL = """
SELECT g.seq, g.user_id, g.device_id, g.session_id, g.platform, g.timestamp, g.latitude, g.longitude,
       CASE WHEN g.accuracy IS NULL OR g.accuracy = 0 THEN 50.0 ELSE g.accuracy END AS accuracy,
       g.speed, g.received_at
FROM gps_fixes g
WHERE g.latitude IS NOT NULL AND g.longitude IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM player_devices d WHERE d.device_id = g.device_id AND d.upload_consent = false)
  AND NOT EXISTS (SELECT 1 FROM blocked_regions r WHERE g.latitude BETWEEN r.min_lat AND r.max_lat
                  AND g.longitude BETWEEN r.min_lng AND r.max_lng)"""


def verdict_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts of device verdicts by reason."""
    return D.verdict_daily(V.location_verdicts(_feats(spark, tables_dir)))


def exploration_leaderboard(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Top players by tiles held after merging the server store."""
    return D.exploration_leaderboard(_merged(spark, tables_dir), n)

VERDICT_DAILY_SQL = f"""
SELECT strftime(epoch_ms(timestamp), '%Y-%m-%d') AS date, reason, count(*) AS fixes,
       count(*) FILTER (WHERE is_suspicious) AS suspicious_fixes, count(DISTINCT user_id) AS players,
       max(risk_score) AS max_risk_score
FROM ({LOCATION_VERDICTS_SQL}) GROUP BY 1, 2"""
