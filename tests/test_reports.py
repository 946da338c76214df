"""Envelopes of suspicious activity, rechecked tile claims and experiment decisions,
each against a plain computation over the tables."""

import json
import math

from waymark.operators import experiments as XO
from waymark.plans import experiments, exploration, fraud


def test_suspicious_events_say_why(spark, sf001):
    verdicts = {r["seq"]: r for r in exploration.location_verdicts(spark, sf001).collect()}
    rapid = {r["seq"]: r for r in exploration.rapid_exploration(spark, sf001).collect()}
    scores = {(r["seq"], r["suspicious_type"]): r for r in exploration.score_suspicious_events(spark, sf001).collect()}
    events = {(r["seq"], r["suspicious_type"]): r for r in exploration.build_suspicious_events(spark, sf001).collect()}
    fixes = {r["seq"]: r for r in spark.read.parquet(f"{sf001}/gps_fixes.parquet").collect()}
    assert events.keys() == scores.keys() and rapid
    earlier = {}
    for seq, v in sorted(verdicts.items(), key=lambda kv: (kv[1]["timestamp"], kv[0])):
        earlier[v["user_id"]] = earlier.get(v["user_id"], 0) + 1
        event = events.get((seq, "location_spoofing"))
        if event:
            why = {"failed_checks": v["failed_checks"], "location_history_count": min(earlier[v["user_id"]], 100),
                   "primary_reason": v["reason"]}
            assert event["metadata"]["details"] == json.dumps(why, separators=(",", ":"))
    for (seq, kind), event in events.items():
        assert event["metadata"].keys() == {"suspicious_type", "risk_score", "details"}
        assert event["metadata"]["risk_score"] == str(int(scores[seq, kind]["risk_score"]))
        assert (event["session_id"], event["location"]["speed"]) == (fixes[seq]["session_id"], fixes[seq]["speed"])
        if kind == "rapid_exploration":
            assert json.loads(event["metadata"]["details"])["recent_tiles"] == rapid[seq]["recent_tiles"]


def test_audited_claims(spark, sf0001):
    alerts = {}
    for r in fraud.detect_fraud(spark, sf0001).collect():
        alerts.setdefault(r["seq"], []).append((r["alert_type"], r["risk_score"]))
    audited = exploration.audit_tile_claims(spark, sf0001).collect()
    assert {r["seq"] for r in audited} == {r["seq"] for r in exploration.record_locations(spark, sf0001).collect()}
    for r in audited:
        mine = alerts.get(r["seq"], [])
        assert r["server_alerts"] == sorted(kind for kind, _ in mine)
        assert r["server_risk"] == max([risk for _, risk in mine], default=0.0)
        assert r["disputed"] == (r["server_risk"] >= 80)


def test_experiment_decisions(spark, sf001):
    rows = experiments.judge_experiments(spark, sf001).collect()
    held = {}
    for r in spark.read.parquet(f"{sf001}/assignments.parquet").collect():
        held.setdefault((r["test_name"], r["variant_id"]), set()).add(r["user_id"])
    calls = experiments.attribute_conversions(spark, sf001).collect()
    by_test = {}
    for r in rows:
        by_test.setdefault(r["test_name"], []).append(r)
    for test in XO.current_configs(spark.read.parquet(f"{sf001}/experiments.parquet")).collect():
        of = {r["variant_id"]: r for r in by_test[test.test_name]}
        assert len(of) == len(test.variants)
        counts = []
        for v in test.variants:
            r = of[v.variant_id]
            users = held.get((test.test_name, v.variant_id), set())
            hits = {c["user_id"] for c in calls if (c["test_name"], c["variant_id"], c["metric_name"])
                    == (test.test_name, v.variant_id, r["primary_metric"])}
            assert (r["users"], r["converted"]) == (len(users), len(hits))
            counts.append((len(users), len(hits), v.traffic_weight))
        (n0, x0, _), everyone, weights = counts[0], sum(c[0] for c in counts), sum(c[2] for c in counts)
        off = []
        for v, (n, x, weight) in zip(test.variants, counts):
            r = of[v.variant_id]
            expected = everyone * weight / weights
            assert math.isclose(r["expected_users"], expected, abs_tol=1e-12)
            off.append((n - expected) ** 2 / expected if expected else None)
            spread = math.sqrt((x + x0) / (n + n0) * (1 - (x + x0) / (n + n0)) * (1 / n + 1 / n0)) if n and n0 else 0
            if v is test.variants[0] or not spread:
                assert r["p_value"] is None
            else:
                z = (x / n - x0 / n0) / spread
                assert math.isclose(r["p_value"], math.erfc(abs(z) / math.sqrt(2)), rel_tol=1e-9)
        chi2 = {r["split_chi2"] for r in of.values()}
        assert len(chi2) == 1
        assert chi2 == {None} if None in off else math.isclose(chi2.pop(), sum(off), rel_tol=1e-9, abs_tol=1e-9)
