"""The server fraud rules as an in-order fold over one player's fixes.

Streams are judged in arrival order, which window frames cannot express on
an unbounded input, so the rules are re-stated here over a per-player
state: the last ``pattern_window`` fixes, fixes counted in 10-second buckets
and, for the alert pipeline, one cooldown expiry per alert type. Counts and
expiries are map state, of which a batch reads and writes only the entries that
its fixes need, however long a player's past is.
Thresholds come from the same ``ServerRules`` and ``Cooldown`` objects as
the batch rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from waymark.functions.geo import EARTH_RADIUS_KM
from waymark.operators.alerts import COOLDOWN, Cooldown
from waymark.operators.server_rules import DETAIL_SCHEMA, SERVER, ServerRules

BUCKET_MS = 10_000
DETAIL_NAMES = [f.split(" ")[0] for f in DETAIL_SCHEMA.split(", ")]

ALERT_SCHEMA = ("seq_no bigint, user_id string, timestamp bigint, alert_type string, risk_score double, "
                "latitude double, longitude double, " + DETAIL_SCHEMA)


def haversine_km(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    dlat = math.radians(lat2 - lat1)
    dlon = math.radians(lon2 - lon1)
    a = (math.pow(math.sin(dlat / 2), 2)
         + math.cos(math.radians(lat1)) * math.cos(math.radians(lat2)) * math.pow(math.sin(dlon / 2), 2))
    a = min(max(a, 0.0), 1.0)
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(a))


@dataclass
class PlayerState:
    ts: list = field(default_factory=list)
    lat: list = field(default_factory=list)
    lon: list = field(default_factory=list)
    n_seen: int = 0
    buckets: dict = field(default_factory=dict)
    cooldowns: dict = field(default_factory=dict)


def _alert(fix: dict, name: str, risk: float, positioned: bool = True, **details) -> dict:
    row = {"seq_no": fix["seq_no"], "user_id": fix["user_id"], "timestamp": fix["timestamp"],
           "alert_type": name, "risk_score": float(risk),
           "latitude": fix["latitude"] if positioned else None,
           "longitude": fix["longitude"] if positioned else None}
    row.update({d: details.get(d) for d in DETAIL_NAMES})
    return row


def judge_fix(st: PlayerState, fix: dict, rules: ServerRules) -> list[dict]:
    """All rule alerts for ``fix`` against the fixes that arrived before it,
    then adds the fix to the state."""
    ts, lat, lon = int(fix["timestamp"]), float(fix["latitude"]), float(fix["longitude"])
    acc = fix["accuracy"]
    out = []
    if st.ts:
        dist = haversine_km(st.lat[-1], st.lon[-1], lat, lon)
        dt_s = (ts - st.ts[-1]) / 1000.0
        if dt_s > 0:
            speed = dist / (dt_s / 3600.0)
            if speed > rules.max_speed_kmh and dt_s > rules.speed_min_dt_s:
                out.append(_alert(fix, "impossible_speed", min(rules.speed_risk_cap, speed),
                                  calculated_speed_kmh=speed, distance_km=dist, time_diff_seconds=dt_s,
                                  max_allowed_speed=rules.max_speed_kmh))
        if dist > rules.teleport_km and dt_s < rules.teleport_max_dt_s:
            out.append(_alert(fix, "teleportation", rules.teleport_risk, distance_km=dist, time_diff_seconds=dt_s,
                              threshold_km=rules.teleport_km, threshold_seconds=rules.teleport_max_dt_s))
    b = ts // BUCKET_MS
    updates = sum(st.buckets.get(k, 0) for k in range(b - 5, b + 1))
    if updates > rules.rapid_updates:
        out.append(_alert(fix, "rapid_location_updates", rules.rapid_risk, positioned=False,
                          updates_per_minute=updates, threshold=rules.rapid_updates))
    if acc is not None and not math.isnan(acc) and acc > rules.accuracy_m:
        out.append(_alert(fix, "poor_gps_accuracy", rules.accuracy_risk, accuracy_meters=float(acc),
                          threshold_meters=rules.accuracy_m))
    if st.n_seen >= rules.pattern_min_history:
        tol = rules.identical_tolerance_deg
        same = sum(1 for a, o in zip(st.lat, st.lon) if abs(a - lat) < tol and abs(o - lon) < tol)
        if same > rules.identical_min_count:
            out.append(_alert(fix, "identical_coordinates", rules.identical_risk, identical_count=same,
                              coordinate=f"{lat},{lon}"))
        else:
            gaps = [float(y - x) for x, y in zip(st.ts, st.ts[1:])]
            if gaps:
                mean = sum(gaps) / len(gaps)
                var = sum((g - mean) ** 2 for g in gaps) / len(gaps)
                if var < rules.timing_max_variance_ms2 and mean > 0:
                    out.append(_alert(fix, "robotic_timing", rules.robotic_risk, timing_variance=var,
                                      average_interval_ms=mean))
    st.ts.append(ts)
    st.lat.append(lat)
    st.lon.append(lon)
    keep = rules.pattern_window
    if len(st.ts) > keep:
        st.ts, st.lat, st.lon = st.ts[-keep:], st.lat[-keep:], st.lon[-keep:]
    st.n_seen += 1
    st.buckets[b] = st.buckets.get(b, 0) + 1
    return out


def apply_cooldown(st: PlayerState, alerts: list[dict], policy: Cooldown) -> list[dict]:
    kept = []
    for a in alerts:
        expiry = st.cooldowns.get(a["alert_type"])
        t = int(a["timestamp"])
        if expiry is not None and t < expiry and a["risk_score"] < policy.bypass_risk:
            continue
        kept.append(a)
        st.cooldowns[a["alert_type"]] = t + (policy.high_risk_ms if a["risk_score"] >= policy.bypass_risk
                                             else policy.normal_ms)
    return kept


class PlayerRules(StatefulProcessor):
    """Folds each player's fixes of a micro-batch, in order of arrival, through the rules."""

    columns = [f.split(" ")[0] for f in ALERT_SCHEMA.split(", ")]

    def __init__(self, cooldown: bool, rules: ServerRules = SERVER, policy: Cooldown = COOLDOWN):
        self.cooldown, self.rules, self.policy = cooldown, rules, policy

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getValueState("recent", "ts array<bigint>, lat array<double>, lon array<double>, n_seen bigint")
        self.buckets = handle.getMapState("buckets", "bucket bigint", "fixes bigint")
        self.expiries = handle.getMapState("expiries", "alert_type string", "expiry bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        fixes = pd.concat(list(rows), ignore_index=True).sort_values("seq_no", kind="stable")
        own = set((fixes["timestamp"] // BUCKET_MS).tolist())
        st = PlayerState()
        if self.recent.exists():
            ts, lat, lon, n_seen = self.recent.get()
            near = {b - k for b in own for k in range(6)}
            st = PlayerState(list(ts), list(lat), list(lon), n_seen, _entries(self.buckets, near),
                             {t[0]: e[0] for t, e in self.expiries.iterator()})
        out = []
        for fix in fixes.to_dict("records"):
            alerts = judge_fix(st, fix, self.rules)
            out.extend(apply_cooldown(st, alerts, self.policy) if self.cooldown else alerts)
        self.recent.update((st.ts, st.lat, st.lon, st.n_seen))
        for bucket in own:
            self.buckets.updateValue((bucket,), (st.buckets[bucket],))
        for alert_type in {a["alert_type"] for a in out} if self.cooldown else ():
            self.expiries.updateValue((alert_type,), (st.cooldowns[alert_type],))
        yield pd.DataFrame(out, columns=self.columns)

    def close(self) -> None:
        pass


def _entries(state, keys: set) -> dict:
    """The values that a map state has for ``keys``."""
    return {k: state.getValue((k,))[0] for k in keys if state.containsKey((k,))}


class FirstVisits(StatefulProcessor):
    """Passes on each player's first-arriving fix in every tile."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getMapState("seen", "tile_x int, tile_y int, tile_z int", "seq_no bigint")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        tile = ["tile_x", "tile_y", "tile_z"]
        first = pd.concat([r.sort_values("seq_no").drop_duplicates(tile) for r in rows]).sort_values("seq_no").drop_duplicates(tile)
        new = []
        for *at, seq_no in first[[*tile, "seq_no"]].itertuples(index=False, name=None):
            new.append(not self.seen.containsKey(tuple(at)))
            if new[-1]:
                self.seen.updateValue(tuple(at), (seq_no,))
        yield first[new]

    def close(self) -> None:
        pass
