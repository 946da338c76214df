"""Settled tile claims against a plain walk through each player's visits, and fraud rules at other
thresholds against the rules themselves and a plain cooldown."""

import os
from dataclasses import replace

import pytest

from tests.test_server_rules import _throttle_brute
from waymark.operators import server_rules as R
from waymark.operators import tiles as TL
from waymark.plans import exploration, fraud
from waymark.sources.tables import read_table


def test_settled_claims(spark, sf001, scratch):
    out = os.path.join(scratch, "settled")
    settled = {r["seq"]: r for r in exploration.settle_tile_claims(spark, sf001, out_dir=out).collect()}
    risk = {}
    for r in fraud.detect_fraud(spark, sf001).collect():
        risk[r["seq"]] = max(risk.get(r["seq"], 0.0), r["risk_score"])
    accepted = {r["seq"] for r in spark.read.parquet(f"{out}/recorded/verdicts").collect() if r["risk_score"] <= 80}
    visits = {}
    for r in exploration.assign_tiles(spark, sf001).join(read_table(spark, sf001, "gps_fixes").select("seq", "timestamp"), "seq").collect():
        if r["seq"] in accepted:
            visits.setdefault((r["user_id"], r["tile_x"], r["tile_y"]), []).append((r["timestamp"], r["seq"]))
    claims = spark.read.parquet(f"{out}/recorded/tile_claims").collect()
    assert settled.keys() == {c["seq"] for c in claims}
    explored = {}
    for c in claims:
        tile = (c["user_id"], c["tile_x"], c["tile_y"])
        if risk.get(c["seq"], 0.0) < 80:
            expected = ("upheld", c["seq"], c["timestamp"])
        else:
            later = sorted(v for v in visits[tile] if v > (c["timestamp"], c["seq"]) and risk.get(v[1], 0.0) < 80)
            expected = ("replaced", later[0][1], later[0][0]) if later else ("revoked", None, None)
        r = settled[c["seq"]]
        assert (r["outcome"], r["holder_seq"], r["held_since"]) == expected
        if expected[1] is not None:
            explored[tile] = expected[2] // 1000
    assert {r["outcome"] for r in settled.values()} >= {"upheld", "revoked"}
    rows = spark.read.parquet(f"{out}/explored_tiles").collect()
    assert {(r["user_id"], r["tile_x"], r["tile_y"]): r["date"] for r in rows} == explored and len(rows) == len(explored)
    known = {(r["user_id"], r["tile_x"], r["tile_y"]) for r in read_table(spark, sf001, "known_tiles").collect()}
    base = spark.read.parquet(f"{out}/tile_pyramid").where("zoom = 17").collect()
    assert {(r["user_id"], r["tile_x"], r["tile_y"]) for r in base} == explored.keys() | known


def test_claims_are_replaced_by_the_first_honest_visit(spark):
    # made-up visits: (seq, player, tile column, time)
    rows = [(1, "a", 1, 10), (2, "a", 1, 20), (3, "a", 1, 20), (4, "b", 1, 5), (5, "a", 2, 30), (6, "a", 2, 40), (7, "a", 3, 50)]
    visits = spark.createDataFrame([(s, u, x, 0, 17, t) for s, u, x, t in rows],
                                   "seq bigint, user_id string, tile_x int, tile_y int, tile_z int, timestamp bigint")
    claims = visits.where("seq IN (1, 4, 5, 7)")
    risky = spark.createDataFrame([(1,), (5,), (6,)], "seq bigint")
    got = {r["seq"]: (r["outcome"], r["holder_seq"], r["held_since"]) for r in TL.settle_claims(claims, visits, risky).collect()}
    assert got == {1: ("replaced", 2, 20), 4: ("upheld", 4, 5), 5: ("revoked", None, None), 7: ("upheld", 7, 50)}


@pytest.mark.parametrize("factor", [0.5, 1.0, 2.0])
def test_rules_at_other_thresholds(spark, sf001, factor):
    rules = replace(R.SERVER, max_speed_kmh=50 * factor, teleport_km=factor, rapid_updates=20 * factor, accuracy_m=100 * factor)
    alerts = [r.asDict() for r in R.detect_fraud(read_table(spark, sf001, "gps_fixes"), rules).collect()]
    speeds = {r["seq"]: r["speed_kmh"] for r in R.rule_features(read_table(spark, sf001, "gps_fixes")).select("seq", "speed_kmh").collect()}
    for a in alerts:
        if a["alert_type"] == "impossible_speed":
            a["risk_score"] = min(95.0, 50 + speeds[a["seq"]] - 50 * factor)
    sent = _throttle_brute(alerts)
    rows = {r["alert_type"]: r for r in fraud.sweep_fraud_thresholds(spark, sf001, [factor, 1e9]).collect() if r["factor"] == factor}
    assert rows.keys() == R.tunable_thresholds().keys()
    for name, r in rows.items():
        mine = [a for a in alerts if a["alert_type"] == name]
        assert (r["flagged_fixes"], r["flagged_players"]) == (len(mine), len({a["user_id"] for a in mine}))
        assert r["emitted_alerts"] == sum(kind == name for _, kind in sent)
        assert r["threshold"] == R.tunable_thresholds()[name] * factor


def test_higher_thresholds_never_flag_more(spark, sf001):
    rows = sorted(fraud.sweep_fraud_thresholds(spark, sf001).collect())
    assert len(rows) == 4 * 6
    for a, b in zip(rows, rows[1:]):
        if a["alert_type"] == b["alert_type"]:
            assert a["flagged_fixes"] >= b["flagged_fixes"] and a["flagged_players"] >= b["flagged_players"]
    none = fraud.sweep_fraud_thresholds(spark, sf001, [1e9]).collect()
    assert {tuple(r)[3:] for r in none} == {(0, 0, 0)}
