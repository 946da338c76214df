"""Queries without a SQL statement, checked against brute-force Python
versions computed from the same tables."""

import datetime as dt
import json
import os
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from waymark.functions.hashing import signed_abs, string_hash_unsigned
from waymark.operators import experiments as XO
from waymark.plans import experiments as X
from waymark.plans import exploration as E
from waymark.plans import fraud


@pytest.fixture(scope="module")
def emitted(spark, sf001):
    return [r.asDict() for r in fraud.emitted_alerts(spark, sf001).collect()]


def test_alert_messages_carry_rule_details(spark, sf001, emitted):
    msgs = {(r["seq"], r["alert_type"]): r for r in fraud.alert_messages(spark, sf001).collect()}
    assert len(msgs) == len(emitted) > 0
    for a in emitted:
        m = msgs[(a["seq"], a["alert_type"])]
        body = json.loads(m["message"])
        assert set(body) == {"alert_type", "user_id", "risk_score", "timestamp", "details", "location", "severity"}
        assert body["risk_score"] == pytest.approx(a["risk_score"], rel=1e-9)
        assert set(body["details"]) == set(fraud.R.DETAIL_FIELDS[a["alert_type"]])
        if a["alert_type"] == "rapid_location_updates":
            assert body["location"] is None
        else:
            assert body["location"] == pytest.approx([a["latitude"], a["longitude"]])
        assert m["subject"].startswith(f"Fraud Alert: {a['alert_type']} (Score: ")
        sev = "HIGH" if a["risk_score"] >= 80 else "MEDIUM" if a["risk_score"] >= 60 else "LOW"
        assert body["severity"] == m["severity"] == sev


def test_alert_counts_by_type(spark, sf001, emitted):
    groups = defaultdict(list)
    for a in emitted:
        day = dt.datetime.fromtimestamp(a["timestamp"] / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
        groups[(day, a["alert_type"])].append(a)
    got = {(r["date"], r["alert_type"]): r for r in fraud.alert_counts_by_type(spark, sf001).collect()}
    assert got.keys() == groups.keys()
    for k, rows in groups.items():
        r = got[k]
        assert r["alerts"] == len(rows) and r["users"] == len({x["user_id"] for x in rows})
        assert r["high_risk_alerts"] == sum(1 for x in rows if x["risk_score"] >= 90)
        assert r["max_risk_score"] == pytest.approx(max(x["risk_score"] for x in rows))


def _first_visits(spark, sf):
    return sorted([r.asDict() for r in E.classify_tile_visits(spark, sf).where("first_visit").collect()],
                  key=lambda r: (r["user_id"], r["timestamp"], r["seq"]))


def test_rapid_exploration_brute_force(spark, sf001):
    fv = _first_visits(spark, sf001)
    by_user = defaultdict(list)
    for r in fv:
        by_user[r["user_id"]].append(r)
    expected = {}
    for rows in by_user.values():
        for i, r in enumerate(rows):
            window = [x for x in rows[: i + 1] if x["timestamp"] > r["timestamp"] - 60_000]
            if len(window) > 8:
                expected[r["seq"]] = [f"{x['tile_x']}-{x['tile_y']}-{x['tile_z']}" for x in window]
    got = {r["seq"]: list(r["recent_tiles"]) for r in E.rapid_exploration(spark, sf001).collect()}
    assert got == expected and got


def test_score_and_reject_follow_verdicts(spark, sf001):
    verdicts = {r["seq"]: r for r in E.location_verdicts(spark, sf001).collect()}
    rapid = {r["seq"]: r for r in E.rapid_exploration(spark, sf001).collect()}
    expected = set()
    for s, v in verdicts.items():
        if v["is_suspicious"]:
            expected.add((s, "location_spoofing", 80.0 if "impossible_speed" in v["failed_checks"] else 60.0))
    for s, r in rapid.items():
        expected.add((s, "rapid_exploration", 90.0 if r["tiles_per_minute"] > 10 else 70.0))
    got = {(r["seq"], r["suspicious_type"], r["risk_score"]) for r in E.score_suspicious_events(spark, sf001).collect()}
    assert got == expected
    rejected = {r["seq"] for r in E.reject_risky_fixes(spark, sf001).collect()}
    assert rejected == {s for s, v in verdicts.items() if v["risk_score"] > 80}


def test_assign_variants_brute_force(spark, sf001):
    tests = {t.test_name: t for t in XO.current_configs(spark.read.parquet(f"{sf001}/experiments.parquet")).collect()}
    rows = X.assign_variants(spark, sf001).collect()
    assert rows
    for r in rows:
        h = signed_abs(string_hash_unsigned(f"{r['user_id']}_{r['test_name']}"))
        bucket = h % 1000
        running, pick = 0.0, None
        for v in tests[r["test_name"]].variants:
            running += v.traffic_weight * 1000
            if running > bucket:
                pick = v.variant_id
                break
        assert (r["bucket"], r["variant_id"]) == (bucket, pick)


def test_build_events_defaults(spark, sf001):
    gps = {r["seq"]: r for r in spark.read.parquet(f"{sf001}/gps_fixes.parquet").collect()}
    got = E.build_events(spark, sf001).collect()
    assert len(got) == sum(1 for g in gps.values() if g["latitude"] is not None and g["longitude"] is not None)
    tiles = {r["seq"]: r for r in E.assign_tiles(spark, sf001).collect()}
    for e in got:
        g, m = gps[e["seq"]], e["metadata"]
        assert set(m) == {"tile_x", "tile_y", "tile_z", "event_type", "exploration_radius", "movement_speed"}
        assert int(m["tile_x"]) == tiles[e["seq"]]["tile_x"] and m["tile_z"] == "17"
        assert float(m["movement_speed"]) == (g["speed"] if g["speed"] is not None else 0.0)
        assert e["device_info"]["device_id"] == (g["device_id"] or "unknown")
        assert e["user_id"] == (g["user_id"] or "anonymous")


def test_explored_tiles_text_matches_decimal_rounding(spark, sf001):
    anchors = {(r["tile_x"], r["tile_y"]): r for r in E.snap_to_tiles(spark, sf001).collect()}
    q = Decimal("0.0000000001")
    for r in E.explored_tiles(spark, sf001).collect():
        a = anchors.get((r["tile_x"], r["tile_y"]))
        if a is None:
            continue
        assert r["lat"] == str(Decimal(repr(a["anchor_lat"])).quantize(q, rounding=ROUND_HALF_UP))
        assert r["lng"] == str(Decimal(repr(a["anchor_lng"])).quantize(q, rounding=ROUND_HALF_UP))


def test_erase_users_counts_and_rerun(spark, sf001, scratch):
    out = os.path.join(scratch, "erase")
    first = {r["table_name"]: r for r in E.erase_users(spark, sf001, out_dir=out).collect()}
    devices = spark.read.parquet(f"{sf001}/player_devices.parquet")
    users = {r["user_id"] for r in devices.where("upload_consent = false AND user_id IS NOT NULL").collect()}
    for name in E.ERASE_TABLES:
        rows = spark.read.parquet(f"{sf001}/{name}.parquet").select("user_id").collect()
        removed = sum(1 for r in rows if r["user_id"] in users)
        assert (first[name]["rows_before"], first[name]["rows_removed"]) == (len(rows), removed)
    again = E.erase_users(spark, sf001, out_dir=os.path.join(scratch, "erase2"), source_dir=out).collect()
    assert all(r["rows_removed"] == 0 for r in again)


def test_record_locations_invariants(spark, sf001, scratch):
    out = os.path.join(scratch, "rec")
    claims = E.record_locations(spark, sf001, out_dir=out)
    verdicts = spark.read.parquet(f"{out}/verdicts")
    visits = spark.read.parquet(f"{out}/visits")
    n_claims = claims.count()
    assert n_claims == visits.where("first_visit").count() > 0
    assert claims.where(F.col("fraud_score") > 80).count() == 0
    keys = claims.select("user_id", "tile_x", "tile_y", "tile_z")
    assert keys.distinct().count() == n_claims
    events = spark.read.parquet(f"{out}/events")
    by_kind = {(r["event_type"], r["a"]): r["n"] for r in events.groupBy(
        "event_type", F.col("metadata")["action_type"].alias("a")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert by_kind[("location_exploration", None)] == n_claims
    assert by_kind.get(("user_action", "location_rejected"), 0) == verdicts.where("risk_score > 80").count()
    assert by_kind.get(("user_action", "tile_revisited"), 0) == visits.where("NOT first_visit").count()
    known = spark.read.parquet(f"{sf001}/known_tiles.parquet").select("user_id", "tile_x", "tile_y", "tile_z")
    assert claims.join(known, ["user_id", "tile_x", "tile_y", "tile_z"], "left_semi").count() == 0
    # the pyramid covers the tiles held before as well as the new ones
    base = spark.read.parquet(f"{out}/tile_pyramid").where("zoom = 17").select("user_id", "tile_x", "tile_y")
    assert base.count() == keys.unionByName(known).distinct().count()


def _rule_holds(rule, attrs):
    strings = {"user_id", "registration_date", "platform", "app_version", "device_id", "device_model"}
    value = attrs.get(rule.attribute)
    is_str = rule.attribute in strings and value is not None
    is_num = rule.attribute == "level" and value is not None

    def equals():
        if rule.value.str is not None:
            return is_str and value == rule.value.str
        if rule.value.num is not None:
            return is_num and float(value) == float(rule.value.num)
        return False

    if rule.operator == "equals":
        return equals()
    if rule.operator == "not_equals":
        return not equals()
    if rule.operator == "contains":
        return is_str and rule.value.str is not None and rule.value.str in value
    if rule.operator == "greater_than":
        return is_num and rule.value.num is not None and float(value) > rule.value.num
    if rule.operator == "less_than":
        return is_num and rule.value.num is not None and float(value) < rule.value.num
    return False


def test_new_assignments_brute_force(spark, sf001, scratch):
    at_ms = 1773619200000      # 2026-03-16T00:00:00Z
    configs = spark.read.parquet(f"{sf001}/experiments.parquet")
    active = {r["test_name"] for r in XO.active_experiments(configs, "2026-03-16T00:00:00Z").collect()}
    tests = [t for t in XO.current_configs(configs).collect() if t.test_name in active]
    attrs = X._attributes(spark, sf001).collect()
    judged = {}
    for a in sorted(attrs, key=lambda a: (a["last_seen"] is not None, a["last_seen"] or 0, a["device_id"] or "")):
        judged[a["user_id"]] = a.asDict()
    stored = {(r["user_id"], r["test_name"]) for r in spark.read.parquet(f"{sf001}/assignments.parquet").collect()}
    expected = set()
    for uid, a in judged.items():
        for t in tests:
            if (uid, t.test_name) in stored or not all(_rule_holds(r, a) for r in t.targeting_rules or []):
                continue
            h = signed_abs(string_hash_unsigned(f"{uid}_{t.test_name}"))
            if not (h % 100) < t.traffic_allocation * 100:
                continue
            running, pick = 0.0, None
            for v in t.variants:
                running += v.traffic_weight * 1000
                if running > h % 1000:
                    pick = v.variant_id
                    break
            if pick is not None:
                expected.add((uid, t.test_name, pick))
    got = {(r["user_id"], r["test_name"], r["variant_id"])
           for r in X.sticky_assignments(spark, sf001, store_dir=os.path.join(scratch, "s")).where("is_new").collect()}
    assert got == expected and got
