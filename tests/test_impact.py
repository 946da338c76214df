"""Impact of experiments on exploration, against a plain computation over all players."""

import statistics as st

import pytest

from waymark.operators.curated import location_events
from waymark.plans import experiments

WEEK = 7 * 86_400_000
START, END = 1_772_409_600_000, 1_774_828_800_000  # 2 and 30 March 2026


def test_impact_matches_plain_computation(spark, sf001):
    rows = experiments.measure_experiment_impact(spark, sf001).collect()
    tiles = {}
    for r in location_events(spark.read.parquet(f"{sf001}/game_events.parquet")).collect():
        tile = (r["tile_x"], r["tile_y"], r["tile_z"])
        if None not in (r["user_id"], r["timestamp"], *tile):
            tiles.setdefault(r["user_id"], []).append((r["timestamp"], tile))
    order = {r["test_name"]: [v["variant_id"] for v in r["variants"]] for r in experiments.X.current_configs(
        spark.read.parquet(f"{sf001}/experiments.parquet")).collect()}
    players = {}
    for r in {(r["test_name"], r["variant_id"], r["user_id"], r["assignment_timestamp"])
              for r in spark.read.parquet(f"{sf001}/assignments.parquet").collect()}:
        test, variant, user, at = r
        if at - WEEK >= START and at + WEEK <= END and variant in order.get(test, []):
            mine = tiles.get(user, [])
            players.setdefault(test, {}).setdefault(variant, []).append(
                (len({t for ts, t in mine if at - WEEK <= ts < at}), len({t for ts, t in mine if at <= ts < at + WEEK})))
    assert {(r["test_name"], r["variant_id"]) for r in rows} == {(t, v) for t, vs in order.items() for v in vs}
    judged = 0
    for r in rows:
        test = players.get(r["test_name"], {})
        everyone = [p for ps in test.values() for p in ps]
        before, after = [b for b, _ in everyone], [a for _, a in everyone]
        slope = st.covariance(before, after) / st.variance(before) if len(set(before)) > 1 else 0.0
        adjusted = {v: [a - slope * (b - st.mean(before)) for b, a in ps] for v, ps in test.items()}
        mine, base = adjusted.get(r["variant_id"], []), adjusted.get(order[r["test_name"]][0], [])
        assert r["players"] == len(mine)
        if mine:
            assert r["mean_before"] == pytest.approx(st.mean(b for b, _ in test[r["variant_id"]]))
            assert r["mean_after"] == pytest.approx(st.mean(a for _, a in test[r["variant_id"]]))
        if r["variant_id"] == order[r["test_name"]][0] or not mine or not base:
            assert r["effect"] is None and r["std_error"] is None
            continue
        judged += 1
        assert r["effect"] == pytest.approx(st.mean(mine) - st.mean(base), abs=1e-9)
        if min(len(mine), len(base)) > 1:
            assert r["std_error"] == pytest.approx((st.variance(mine) / len(mine) + st.variance(base) / len(base)) ** 0.5, abs=1e-9)
        else:
            assert r["std_error"] is None
    assert judged
