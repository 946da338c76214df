"""Device-side location rules, re-aimed as jobs over every player.

On the device a fix joins the history before it is judged, so a fix's
history includes itself; legs still run from the previous fix. Thresholds
live in ``DeviceRules``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators import trajectory as TR
from waymark.operators.history import DEFAULT_SPLIT, HotKeySplit, history_window, ordered_history, own_rows


@dataclass(frozen=True)
class DeviceRules:
    max_speed_kmh: float = 50.0
    speed_min_dt_s: float = 5.0
    speed_risk_cap: float = 90.0
    accuracy_m: float = 100.0
    accuracy_risk: float = 30.0
    identical_window: int = 100
    identical_min_history: int = 5
    identical_tolerance_deg: float = 1e-6
    identical_min_count: int = 3
    identical_risk: float = 70.0
    teleport_km: float = 1.0
    teleport_max_dt_s: float = 2.0
    teleport_risk: float = 95.0
    pattern_window: int = 20
    automation_min_history: int = 10
    perfect_timing_variance_ms2: float = 100.0
    tiny_step_km: float = 0.001
    repeat_min_history: int = 6
    repeat_tolerance_deg: float = 1e-4
    automation_risk: float = 95.0


DEVICE = DeviceRules()

# Checks of a location verdict, in order.
CHECKS = ["impossible_speed", "poor_accuracy", "identical_coordinates", "teleportation"]


def _position_text(lat: Column, lon: Column) -> Column:
    return F.concat_ws(",", lat.cast("string"), lon.cast("string"))


def device_features(gps: DataFrame, rules: DeviceRules = DEVICE,
                    split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """One row per fix with every device rule's inputs and verdicts."""
    m = rules.pattern_window
    n = rules.identical_window
    h = TR.with_history(TR.fixes(gps), max(n - 1, m), 0, split)
    w = history_window(TR.KEY, TR.ORDER)
    point = F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    tol = rules.identical_tolerance_deg
    last_n = F.collect_list(point).over(w.rowsBetween(-(n - 1), 0))
    last_m = F.collect_list(point).over(w.rowsBetween(-(m - 1), 0))
    legs = w.rowsBetween(-(m - 2), 0)   # gaps and legs between the last m fixes
    tiny = (F.col("distance_km") > 0) & (F.col("distance_km") < rules.tiny_step_km)
    h = (h.withColumn("duplicate_count", F.size(F.filter(
            last_n, lambda p: (F.abs(p["lat"] - F.col("latitude")) < tol)
            & (F.abs(p["lon"] - F.col("longitude")) < tol))).cast("int"))
          .withColumn("avg_interval_ms", F.avg("gap_ms").over(legs))
          .withColumn("interval_variance", F.var_pop("gap_ms").over(legs))
          # every leg tiny: no leg that is not (a null leg is the first fix)
          .withColumn("_not_tiny", F.sum(F.when(F.col("distance_km").isNotNull() & ~tiny, 1)
                                           .otherwise(0)).over(legs))
          .withColumn("_first6", F.slice(last_m, 1, 6))
          .withColumn("from_position", _position_text(F.col("prev_lat"), F.col("prev_lon"))))
    h = own_rows(h)
    size = F.col("n_before") + 1                 # history size, this fix included
    rt = rules.repeat_tolerance_deg
    p = F.col("_first6")
    repeats = F.forall(F.array(F.lit(0), F.lit(1), F.lit(2)), lambda i: (
        (F.abs(F.get(p, i)["lat"] - F.get(p, i + 3)["lat"]) < rt)
        & (F.abs(F.get(p, i)["lon"] - F.get(p, i + 3)["lon"]) < rt)))
    return h.select(
        "*",
        ((F.col("speed_kmh") > rules.max_speed_kmh) & (F.col("dt_s") > rules.speed_min_dt_s))
        .alias("v_impossible_speed"),
        (F.col("accuracy") > rules.accuracy_m).alias("v_poor_accuracy"),
        ((size >= rules.identical_min_history) & (F.col("duplicate_count") > rules.identical_min_count))
        .alias("v_identical_coordinates"),
        ((F.col("distance_km") > rules.teleport_km) & (F.col("dt_s") < rules.teleport_max_dt_s))
        .alias("v_teleportation"),
        (size >= rules.automation_min_history).alias("has_pattern_history"),
        (F.col("interval_variance") < rules.perfect_timing_variance_ms2).alias("perfect_timing"),
        (F.col("_not_tiny") == 0).alias("unnatural_precision"),
        F.when(size >= rules.repeat_min_history, repeats).alias("repetitive"),
    )


def _on(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def _check_risk(name: str, rules: DeviceRules) -> Column:
    if name == "impossible_speed":
        return F.least(F.lit(rules.speed_risk_cap), F.col("speed_kmh"))
    return F.lit({"poor_accuracy": rules.accuracy_risk, "identical_coordinates": rules.identical_risk,
                  "teleportation": rules.teleport_risk}[name])


def device_impossible_speed(feats: DataFrame, rules: DeviceRules = DEVICE) -> DataFrame:
    return feats.where(_on("v_impossible_speed")).select(
        "seq", "user_id", "timestamp", "speed_kmh", "distance_km", F.col("dt_s").alias("time_diff_seconds"),
        F.lit("impossible_speed").alias("reason"),
        _check_risk("impossible_speed", rules).alias("risk_score"))


def device_poor_accuracy(feats: DataFrame, rules: DeviceRules = DEVICE) -> DataFrame:
    return feats.where(_on("v_poor_accuracy")).select(
        "seq", "user_id", "timestamp", "accuracy", F.lit(rules.accuracy_m).alias("threshold"),
        F.lit("poor_accuracy").alias("reason"), F.lit(rules.accuracy_risk).alias("risk_score"))


def device_identical_coordinates(feats: DataFrame, rules: DeviceRules = DEVICE) -> DataFrame:
    return feats.where(_on("v_identical_coordinates")).select(
        "seq", "user_id", "timestamp", "duplicate_count", F.lit("identical_coordinates").alias("reason"),
        F.lit(rules.identical_risk).alias("risk_score"))


def device_teleportation(feats: DataFrame, rules: DeviceRules = DEVICE) -> DataFrame:
    return feats.where(_on("v_teleportation")).select(
        "seq", "user_id", "timestamp", "distance_km", F.col("dt_s").alias("time_diff_seconds"),
        "from_position", _position_text(F.col("latitude"), F.col("longitude")).alias("to_position"),
        F.lit("teleportation").alias("reason"), F.lit(rules.teleport_risk).alias("risk_score"))


def location_verdicts(feats: DataFrame, rules: DeviceRules = DEVICE, keep: Sequence[str] = ()) -> DataFrame:
    """One verdict per fix: the highest-risk failed check (first in check
    order on ties), its risk and every failed check; else 'location_valid'.
    The columns ``keep`` of ``feats`` come along."""
    failed = F.array_compact(F.array(*[
        F.when(_on(f"v_{c}"), F.struct(_check_risk(c, rules).cast("double").alias("risk"),
                                         F.lit(-i).alias("neg_order"), F.lit(c).alias("reason")))
        for i, c in enumerate(CHECKS)]))
    top = F.array_max(failed)                       # highest risk, then earliest check
    suspicious = F.size(failed) > 0
    return feats.select(
        "seq", "user_id", "timestamp", "latitude", "longitude",
        suspicious.alias("is_suspicious"),
        F.when(suspicious, top["reason"]).otherwise(F.lit("location_valid")).alias("reason"),
        F.when(suspicious, top["risk"]).otherwise(F.lit(0.0)).alias("risk_score"),
        F.transform(failed, lambda s: s["reason"]).alias("failed_checks"), *keep)


def movement_patterns(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("has_pattern_history")).select(
        "seq", "user_id", "timestamp", "avg_interval_ms", "interval_variance",
        F.coalesce("perfect_timing", F.lit(False)).alias("perfect_timing"),
        "unnatural_precision")


def repetitive_movement(feats: DataFrame) -> DataFrame:
    return feats.where(F.col("repetitive").isNotNull()).select("seq", "user_id", "timestamp", "repetitive")


def automation_detected(feats: DataFrame, rules: DeviceRules = DEVICE) -> DataFrame:
    flagged = _on("perfect_timing") | _on("unnatural_precision") | _on("repetitive")
    reason = (F.when(~F.col("has_pattern_history"), "insufficient_data")
              .when(flagged, "automation_detected").otherwise("human_behavior"))
    hit = F.col("has_pattern_history") & flagged
    return feats.select("seq", "user_id", "timestamp", hit.alias("is_suspicious"), reason.alias("reason"),
                        F.when(hit, F.lit(rules.automation_risk)).otherwise(F.lit(0.0)).alias("risk_score"))


# Rapid exploration over first visits to new tiles.

@dataclass(frozen=True)
class ExplorationRate:
    window_ms: int = 60_000
    max_new_tiles: int = 8
    risk: float = 85.0


EXPLORATION = ExplorationRate()


def rapid_exploration(first_visits: DataFrame, policy: ExplorationRate = EXPLORATION,
                      split: HotKeySplit = DEFAULT_SPLIT, keep: Sequence[str] = ()) -> DataFrame:
    """First visits preceded, within the last minute, by more than
    ``max_new_tiles`` first visits of the same player (itself included).

    The window is ``(t - 60 s, t]`` in player order; visits sharing the same
    millisecond but later in order are not counted. The columns ``keep`` of
    ``first_visits`` come along."""

    fv = first_visits.select("seq", "user_id", "timestamp", "tile_x", "tile_y", "tile_z", *keep)
    h = ordered_history(fv, TR.KEY, TR.ORDER, 0, policy.window_ms, split)
    tile = F.concat_ws("-", F.col("tile_x").cast("string"), F.col("tile_y").cast("string"),
                       F.col("tile_z").cast("string"))
    frame = history_window(TR.KEY, ["timestamp"]).rangeBetween(-(policy.window_ms - 1), 0)
    ordered_tiles = F.array_sort(F.collect_list(F.struct("timestamp", "seq", tile.alias("tile"))).over(frame))
    same_ms_later = (F.count(F.lit(1)).over(Window.partitionBy(TR.KEY, "_part", "timestamp"))
                     - F.row_number().over(Window.partitionBy(TR.KEY, "_part", "timestamp").orderBy("seq")))
    h = (h.withColumn("_tiles", ordered_tiles).withColumn("_later", same_ms_later))
    h = own_rows(h)
    kept = F.slice(F.col("_tiles"), 1, F.size("_tiles") - F.col("_later"))
    h = h.withColumn("recent", F.transform(kept, lambda s: s["tile"]))
    return (h.where(F.size("recent") > policy.max_new_tiles)
             .select("seq", "user_id", "timestamp", F.size("recent").cast("int").alias("tiles_per_minute"),
                     F.lit(policy.max_new_tiles).cast("int").alias("threshold"),
                     F.lit(policy.risk).alias("risk_score"), F.col("recent").alias("recent_tiles"), *keep))


def suspicious_reports(verdicts: DataFrame, rapid: DataFrame, keep: Sequence[str] = (),
                       rules: DeviceRules = DEVICE) -> DataFrame:
    """Suspicious-activity reports of the devices, with their reported risk:
    location spoofing (80 with impossible speed, else 60) and rapid
    exploration (90 above 10 tiles a minute, else 70), at the real position.

    ``details`` is JSON text that shows why. Both inputs bring ``latitude``,
    ``longitude`` and the columns ``keep``; ``verdicts`` also ``n_before``."""
    why = F.struct("failed_checks", F.least(F.col("n_before") + 1, F.lit(rules.identical_window)).alias("location_history_count"),
                   F.col("reason").alias("primary_reason"))
    spoof = verdicts.where(F.col("is_suspicious")).select(
        "seq", "user_id", "timestamp", F.lit("location_spoofing").alias("suspicious_type"),
        F.when(F.array_contains("failed_checks", "impossible_speed"), 80.0).otherwise(60.0).alias("risk_score"),
        "latitude", "longitude", F.to_json(why).alias("details"), *keep)
    fast = rapid.select(
        "seq", "user_id", "timestamp", F.lit("rapid_exploration").alias("suspicious_type"),
        F.when(F.col("tiles_per_minute") > 10, 90.0).otherwise(70.0).alias("risk_score"),
        "latitude", "longitude", F.to_json(F.struct("tiles_per_minute", "threshold", "recent_tiles")).alias("details"), *keep)
    return spoof.unionByName(fast)
