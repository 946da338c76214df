"""Server-side fraud rules over every GPS fix, computed in one window pass.

A fix's history is the player's earlier fixes; the fix itself is judged
before it joins the history. Thresholds live in ``ServerRules``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.operators import trajectory as TR
from waymark.operators.history import DEFAULT_SPLIT, HotKeySplit, history_window, own_rows


@dataclass(frozen=True)
class ServerRules:
    max_speed_kmh: float = 50.0
    speed_min_dt_s: float = 5.0
    speed_risk_cap: float = 95.0
    teleport_km: float = 1.0
    teleport_max_dt_s: float = 3.0
    teleport_risk: float = 90.0
    rapid_updates: int = 20
    rapid_risk: float = 70.0
    accuracy_m: float = 100.0
    accuracy_risk: float = 40.0
    pattern_min_history: int = 5
    pattern_window: int = 10
    identical_tolerance_deg: float = 1e-6
    identical_min_count: int = 3
    identical_risk: float = 75.0
    timing_max_variance_ms2: float = 1000.0
    robotic_risk: float = 80.0


SERVER = ServerRules()

# Rule names in evaluation order; they are also the alert types.
RULES = ["impossible_speed", "teleportation", "rapid_location_updates", "poor_gps_accuracy",
         "identical_coordinates", "robotic_timing"]

ALERT_COLUMNS = ["seq", "user_id", "timestamp", "alert_type", "risk_score", "latitude", "longitude"]


def _near_count(points: Column, tol: float) -> Column:
    """How many of ``points`` (structs of lat/lon) lie within ``tol`` degrees
    of this fix on both axes."""
    return F.size(F.filter(points, lambda p: (F.abs(p["lat"] - F.col("latitude")) < tol)
                           & (F.abs(p["lon"] - F.col("longitude")) < tol))).cast("int")


def rule_features(gps: DataFrame, rules: ServerRules = SERVER,
                  split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """One row per fix with every server rule's inputs and verdicts."""
    n = rules.pattern_window
    h = TR.with_history(TR.fixes(gps), n, 60_000, split)
    h = TR.update_rate_column(h)
    w = history_window(TR.KEY, TR.ORDER)
    prev_points = F.collect_list(F.struct(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
                                 ).over(w.rowsBetween(-n, -1))
    gaps = w.rowsBetween(-(n - 1), -1)
    h = (h.withColumn("identical_count", _near_count(prev_points, rules.identical_tolerance_deg))
          .withColumn("timing_variance", F.var_pop("gap_ms").over(gaps))
          .withColumn("average_interval_ms", F.avg("gap_ms").over(gaps)))
    h = own_rows(h)
    enough = F.col("n_before") >= rules.pattern_min_history
    fires_identical = enough & (F.col("identical_count") > rules.identical_min_count)
    return h.select(
        "*",
        ((F.col("speed_kmh") > rules.max_speed_kmh) & (F.col("dt_s") > rules.speed_min_dt_s))
        .alias("f_impossible_speed"),
        ((F.col("distance_km") > rules.teleport_km) & (F.col("dt_s") < rules.teleport_max_dt_s))
        .alias("f_teleportation"),
        (F.col("updates_in_window") > rules.rapid_updates).alias("f_rapid_location_updates"),
        (F.col("accuracy") > rules.accuracy_m).alias("f_poor_gps_accuracy"),
        fires_identical.alias("f_identical_coordinates"),
        (enough & ~fires_identical & (F.col("timing_variance") < rules.timing_max_variance_ms2)
         & (F.col("average_interval_ms") > 0)).alias("f_robotic_timing"),
    )


def _fired(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(False))


def impossible_speed(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_impossible_speed")).select(
        "seq", "user_id", "timestamp", "latitude", "longitude",
        F.col("speed_kmh").alias("calculated_speed_kmh"), "distance_km",
        F.col("dt_s").alias("time_diff_seconds"),
        F.lit(rules.max_speed_kmh).alias("max_allowed_speed"),
        F.least(F.lit(rules.speed_risk_cap), F.col("speed_kmh")).alias("risk_score"))


def teleportation(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_teleportation")).select(
        "seq", "user_id", "timestamp", "latitude", "longitude", "distance_km",
        F.col("dt_s").alias("time_diff_seconds"),
        F.lit(rules.teleport_km).alias("threshold_km"),
        F.lit(rules.teleport_max_dt_s).alias("threshold_seconds"),
        F.lit(rules.teleport_risk).alias("risk_score"))


def rapid_location_updates(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_rapid_location_updates")).select(
        "seq", "user_id", "timestamp",
        F.col("updates_in_window").alias("updates_per_minute"),
        F.lit(rules.rapid_updates).cast("int").alias("threshold"),
        F.lit(rules.rapid_risk).alias("risk_score"))


def poor_gps_accuracy(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_poor_gps_accuracy")).select(
        "seq", "user_id", "timestamp", "latitude", "longitude",
        F.col("accuracy").alias("accuracy_meters"),
        F.lit(rules.accuracy_m).alias("threshold_meters"),
        F.lit(rules.accuracy_risk).alias("risk_score"))


def _coordinate() -> Column:
    return F.concat_ws(",", F.col("latitude").cast("string"), F.col("longitude").cast("string"))


def identical_coordinates(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_identical_coordinates")).select(
        "seq", "user_id", "timestamp", "latitude", "longitude", "identical_count",
        _coordinate().alias("coordinate"), F.lit(rules.identical_risk).alias("risk_score"))


def robotic_timing(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    return features.where(_fired("f_robotic_timing")).select(
        "seq", "user_id", "timestamp", "latitude", "longitude", "timing_variance",
        "average_interval_ms", F.lit(rules.robotic_risk).alias("risk_score"))


# Detail fields each alert type carries in its notification, in order.
DETAIL_FIELDS = {
    "impossible_speed": ["calculated_speed_kmh", "distance_km", "time_diff_seconds", "max_allowed_speed"],
    "teleportation": ["distance_km", "time_diff_seconds", "threshold_km", "threshold_seconds"],
    "rapid_location_updates": ["updates_per_minute", "threshold"],
    "poor_gps_accuracy": ["accuracy_meters", "threshold_meters"],
    "identical_coordinates": ["identical_count", "coordinate"],
    "robotic_timing": ["timing_variance", "average_interval_ms"],
}

DETAIL_SCHEMA = ("calculated_speed_kmh double, distance_km double, time_diff_seconds double, "
                 "max_allowed_speed double, threshold_km double, threshold_seconds double, "
                 "updates_per_minute bigint, threshold int, accuracy_meters double, "
                 "threshold_meters double, identical_count int, coordinate string, "
                 "timing_variance double, average_interval_ms double")


def _rule_columns(name: str, rules: ServerRules) -> dict[str, Column]:
    """Risk score and detail values of one rule, by output column name."""
    if name == "impossible_speed":
        return {"risk_score": F.least(F.lit(rules.speed_risk_cap), F.col("speed_kmh")),
                "calculated_speed_kmh": F.col("speed_kmh"), "distance_km": F.col("distance_km"),
                "time_diff_seconds": F.col("dt_s"), "max_allowed_speed": F.lit(rules.max_speed_kmh)}
    if name == "teleportation":
        return {"risk_score": F.lit(rules.teleport_risk), "distance_km": F.col("distance_km"),
                "time_diff_seconds": F.col("dt_s"), "threshold_km": F.lit(rules.teleport_km),
                "threshold_seconds": F.lit(rules.teleport_max_dt_s)}
    if name == "rapid_location_updates":
        return {"risk_score": F.lit(rules.rapid_risk), "updates_per_minute": F.col("updates_in_window"),
                "threshold": F.lit(rules.rapid_updates)}
    if name == "poor_gps_accuracy":
        return {"risk_score": F.lit(rules.accuracy_risk), "accuracy_meters": F.col("accuracy"),
                "threshold_meters": F.lit(rules.accuracy_m)}
    if name == "identical_coordinates":
        return {"risk_score": F.lit(rules.identical_risk), "identical_count": F.col("identical_count"),
                "coordinate": _coordinate()}
    return {"risk_score": F.lit(rules.robotic_risk), "timing_variance": F.col("timing_variance"),
            "average_interval_ms": F.col("average_interval_ms")}


def detect_fraud_alerts(features: DataFrame, rules: ServerRules = SERVER) -> DataFrame:
    """Every rule on every fix in a single pass: zero or more alerts per fix,
    each with its detail fields (null where they belong to another rule).
    rapid_location_updates alerts carry no position."""
    types = dict(f.split(" ") for f in DETAIL_SCHEMA.split(", "))
    alerts = []
    for name in RULES:
        vals = _rule_columns(name, rules)
        positioned = name != "rapid_location_updates"
        fields = [F.lit(name).alias("alert_type"),
                  vals["risk_score"].cast("double").alias("risk_score"),
                  (F.col("latitude") if positioned else F.lit(None).cast("double")).alias("latitude"),
                  (F.col("longitude") if positioned else F.lit(None).cast("double")).alias("longitude")]
        fields += [(vals[d] if d in vals else F.lit(None)).cast(t).alias(d) for d, t in types.items()]
        alerts.append(F.when(_fired(f"f_{name}"), F.struct(*fields)))
    return (features.select("seq", "user_id", "timestamp",
                            F.explode(F.array_compact(F.array(*alerts))).alias("a"))
            .select("seq", "user_id", "timestamp", "a.*"))


def detect_fraud(gps: DataFrame, rules: ServerRules = SERVER,
                 split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """All six server rules over every fix: one row per fix and firing rule."""
    feats = rule_features(gps, rules, split)
    return detect_fraud_alerts(feats, rules).select(*ALERT_COLUMNS)


def alerts_at_thresholds(features: DataFrame, factors: list[float], rules: ServerRules = SERVER) -> DataFrame:
    """Alerts of the four rules with a tunable threshold, at each multiple of it.

    ``alert_type`` is followed by the factor's place in ``factors``, so that alerts of
    different thresholds have cooldowns of their own."""
    measured = {
        "impossible_speed": (F.col("speed_kmh"), F.col("dt_s") > rules.speed_min_dt_s),
        "teleportation": (F.col("distance_km"), F.col("dt_s") < rules.teleport_max_dt_s),
        "rapid_location_updates": (F.col("updates_in_window"), F.lit(True)),
        "poor_gps_accuracy": (F.col("accuracy"), F.lit(True)),
    }
    alerts = []
    for name, threshold in tunable_thresholds(rules).items():
        value, other = measured[name]
        for place, factor in enumerate(factors):
            risk = _rule_columns(name, rules)["risk_score"]
            if name == "impossible_speed":  # the risk is how far the speed is beyond the threshold
                risk = F.least(F.lit(rules.speed_risk_cap), value + (threshold - threshold * factor))
            alerts.append(F.when((value > threshold * factor) & other, F.struct(
                F.lit(f"{name} {place}").alias("alert_type"), risk.cast("double").alias("risk_score"))))
    return features.select("seq", "user_id", "timestamp", F.inline(F.array_compact(F.array(*alerts))))


def tunable_thresholds(rules: ServerRules = SERVER) -> dict[str, float]:
    return {"impossible_speed": rules.max_speed_kmh, "teleportation": rules.teleport_km,
            "rapid_location_updates": float(rules.rapid_updates), "poor_gps_accuracy": rules.accuracy_m}
