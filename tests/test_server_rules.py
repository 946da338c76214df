"""Server fraud rules against SQL statements of the same results, boundary cases built by hand,
and the hot-key split against the unsplit layout."""

import pytest

from tests.compare import assert_same_rows, spark_rows
from waymark.operators import server_rules as R
from waymark.operators import trajectory as TR
from waymark.operators.alerts import throttle_alerts
from waymark.operators.history import NO_SPLIT, HotKeySplit
from waymark.plans import fraud

CASES = [
    ("movement_legs", fraud.movement_legs, fraud.MOVEMENT_LEGS_SQL),
    ("recent_locations", fraud.recent_locations, fraud.RECENT_LOCATIONS_SQL),
    ("update_rate", fraud.update_rate, fraud.UPDATE_RATE_SQL),
    ("impossible_speed", fraud.impossible_speed, fraud.IMPOSSIBLE_SPEED_SQL),
    ("teleportation", fraud.teleportation, fraud.TELEPORTATION_SQL),
    ("rapid_location_updates", fraud.rapid_location_updates, fraud.RAPID_LOCATION_UPDATES_SQL),
    ("poor_gps_accuracy", fraud.poor_gps_accuracy, fraud.POOR_GPS_ACCURACY_SQL),
    ("identical_coordinates", fraud.identical_coordinates, fraud.IDENTICAL_COORDINATES_SQL),
    ("robotic_timing", fraud.robotic_timing, fraud.ROBOTIC_TIMING_SQL),
    ("detect_fraud", fraud.detect_fraud, fraud.DETECT_FRAUD_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


FIX = "seq long, user_id string, device_id string, session_id string, platform string, timestamp long, " \
      "latitude double, longitude double, accuracy double, speed double, received_at timestamp"


def _fixes(spark, rows):
    # made-up fixes for the test: (user, time ms, latitude, longitude, accuracy)
    full = [(i + 1, u, "d", "s", "ios", t, la, lo, acc, None, None) for i, (u, t, la, lo, acc) in enumerate(rows)]
    return spark.createDataFrame(full, FIX)


def _alerts(spark, rows):
    return {(r["seq"], r["alert_type"]): r for r in R.detect_fraud(_fixes(spark, rows)).collect()}


def test_speed_boundaries(spark):
    # 0.002 degrees north: 10 s -> 80.06 km/h, 6 s -> capped at 95, 5 s -> no alert
    rows = [("a", 0, 0.0, 0.0, 5.0), ("a", 10_000, 0.002, 0.0, 5.0),
            ("b", 0, 0.0, 0.0, 5.0), ("b", 6_000, 0.002, 0.0, 5.0),
            ("c", 0, 0.0, 0.0, 5.0), ("c", 5_000, 0.002, 0.0, 5.0)]
    got = _alerts(spark, rows)
    assert got[(2, "impossible_speed")]["risk_score"] == pytest.approx(80.06, abs=0.01)
    assert got[(4, "impossible_speed")]["risk_score"] == 95.0
    assert (6, "impossible_speed") not in got


def test_teleport_and_accuracy_boundaries(spark):
    rows = [("a", 0, 0.0, 0.0, 100.0), ("a", 2_999, 0.01, 0.0, 100.1),
            ("b", 0, 0.0, 0.0, 5.0), ("b", 3_000, 0.01, 0.0, None),
            ("c", 0, 0.0, 0.0, 5.0), ("c", 0, 0.01, 0.0, 5.0)]
    got = _alerts(spark, rows)
    assert (2, "teleportation") in got and (4, "teleportation") not in got
    assert (6, "teleportation") in got                       # a gap of 0 counts
    assert (2, "poor_gps_accuracy") in got and (1, "poor_gps_accuracy") not in got
    assert (4, "poor_gps_accuracy") not in got


def test_rapid_updates_fire_on_the_22nd_fix_of_a_bucket(spark):
    rows = [("a", 1_000 + i * 10, 10.0 + i * 1e-3, 10.0, 5.0) for i in range(22)]
    got = _alerts(spark, rows)
    rapid = [k for k in got if k[1] == "rapid_location_updates"]
    assert rapid == [(22, "rapid_location_updates")]
    assert got[(22, "rapid_location_updates")]["latitude"] is None


def test_pattern_rules(spark):
    same = [("a", i * 20_000 + (i % 2) * 777, 1.0, 1.0, 5.0) for i in range(6)]
    metronome = [("b", i * 15_000, 2.0 + i * 0.001, 2.0, 5.0) for i in range(5)] + [("b", 5 * 15_000 + 3, 2.01, 2.0, 5.0)]
    got = _alerts(spark, same + metronome)
    assert [k for k in got if k[1] == "identical_coordinates"] == [(6, "identical_coordinates")]
    assert (12, "robotic_timing") in got
    assert not any(k[1] == "robotic_timing" and k[0] <= 6 for k in got)


def test_hot_key_split_is_exact(spark, sf001):
    gps = spark.read.parquet(f"{sf001}/gps_fixes.parquet")
    tiny = HotKeySplit(min_hot_rows=50, max_hot_keys=20, rows_per_chunk=40, min_input_bytes=0)
    plain = R.detect_fraud_alerts(R.rule_features(gps, split=NO_SPLIT))
    split = R.detect_fraud_alerts(R.rule_features(gps, split=tiny))
    assert sorted(spark_rows(plain)[1], key=repr) == sorted(spark_rows(split)[1], key=repr)
    legs_plain = TR.movement_legs(gps, NO_SPLIT)
    legs_split = TR.movement_legs(gps, tiny)
    assert sorted(spark_rows(legs_plain)[1], key=repr) == sorted(spark_rows(legs_split)[1], key=repr)
    rec_plain = TR.recent_locations(gps, 10, NO_SPLIT)
    rec_split = TR.recent_locations(gps, 10, tiny)
    assert sorted(spark_rows(rec_plain)[1], key=repr) == sorted(spark_rows(rec_split)[1], key=repr)


def _throttle_brute(rows):
    out, expiry = [], {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["alert_type"], r["timestamp"], r["seq"])):
        k = (r["user_id"], r["alert_type"])
        if k in expiry and r["timestamp"] < expiry[k] and r["risk_score"] < 90:
            continue
        out.append((r["seq"], r["alert_type"]))
        expiry[k] = r["timestamp"] + (60_000 if r["risk_score"] >= 90 else 300_000)
    return sorted(out)


def test_throttle_examples(spark):
    schema = "seq long, user_id string, timestamp long, alert_type string, risk_score double"
    a = [(1, "u", 0, "x", 70.0), (2, "u", 299_000, "x", 70.0), (3, "u", 300_000, "x", 70.0)]
    b = [(4, "v", 0, "x", 70.0), (5, "v", 10_000, "x", 95.0), (6, "v", 69_000, "x", 70.0), (7, "v", 70_000, "x", 70.0)]
    got = sorted(r["seq"] for r in throttle_alerts(spark.createDataFrame(a + b, schema)).collect())
    assert got == [1, 3, 4, 5, 7]


def test_throttle_matches_sequential_fold(spark, sf001):
    gps = spark.read.parquet(f"{sf001}/gps_fixes.parquet")
    alerts = R.detect_fraud_alerts(R.rule_features(gps)).select(*R.ALERT_COLUMNS)
    expected = _throttle_brute([r.asDict() for r in alerts.collect()])
    got = sorted((r["seq"], r["alert_type"]) for r in throttle_alerts(alerts.repartition(5)).collect())
    assert got == expected and got


def test_cooldown_fold_matches_row_by_row_on_random_floods():
    import random

    import numpy as np

    from waymark.operators.alerts import cooldown_fold

    rng = random.Random(7)
    for _ in range(200):
        rows = []
        for u in ("a", "b"):
            for t in ("x", "y"):
                ts = sorted(rng.randrange(0, 2_000_000, 1000) for _ in range(rng.randrange(0, 40)))
                rows += [(u, t, x, rng.choice([40.0, 70.0, 89.9, 90.0, 95.0])) for x in ts]
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        expected, expiry = [], {}
        for u, t, x, r in rows:
            k = (u, t)
            ok = not (k in expiry and x < expiry[k] and r < 90)
            expected.append(ok)
            if ok:
                expiry[k] = x + (60_000 if r >= 90 else 300_000)
        if not rows:
            continue
        cols = list(zip(*rows))
        arrays = (np.array(cols[0], dtype=object), np.array(cols[1], dtype=object),
                  np.array(cols[2]), np.array(cols[3]))
        assert cooldown_fold(*arrays, {}).tolist() == expected
        # the same rows cut into two batches, the expiry carried across the cut
        cut = rng.randrange(0, len(rows) + 1)
        state = {}
        first = cooldown_fold(*[a[:cut] for a in arrays], state)
        second = cooldown_fold(*[a[cut:] for a in arrays], state)
        assert first.tolist() + second.tolist() == expected


TINY_CHUNKS = HotKeySplit(min_hot_rows=5, max_hot_keys=1000, rows_per_chunk=7, min_input_bytes=0)


def _flood(rng, seq0=0):
    # made-up alert floods: dense bursts, sparse stretches and ties in time
    rows, seq = [], seq0
    for u in ("a", "b", "c"):
        for t in ("x", "y"):
            step = rng.choice([1000, 15_000, 100_000])
            base = rng.randrange(0, 3_000_000)
            ts = sorted(base + rng.randrange(0, 200 * step, step) for _ in range(rng.randrange(0, 150)))
            for x in ts:
                rows.append((seq, u, x, t, rng.choice([40.0, 70.0, 89.9, 90.0, 95.0])))
                seq += 1
    return rows


def test_throttle_split_into_chunks_matches_row_by_row(spark):
    import random

    from waymark.operators.alerts import chunk_entries
    from waymark.operators.history import find_hot_keys

    schema = "seq long, user_id string, timestamp long, alert_type string, risk_score double"
    rng = random.Random(11)
    for _ in range(5):
        rows = _flood(rng)
        df = spark.createDataFrame(rows, schema)
        got = sorted(r["seq"] for r in throttle_alerts(df, split=TINY_CHUNKS, min_chunk_ms=300_000).collect())
        expected = sorted(s for s, _ in _throttle_brute(
            [dict(zip(("seq", "user_id", "timestamp", "alert_type", "risk_score"), r)) for r in rows]))
        assert got == expected
    # the split path really ran: several chunks per hot key
    from pyspark.sql import functions as F
    hot = find_hot_keys(df, ["user_id", "alert_type"], "timestamp", TINY_CHUNKS, 300_000)
    chunked = (df.join(hot, on=["user_id", "alert_type"])
               .withColumn("_chunk", F.floor(F.col("timestamp") / F.col("_chunk_ms")).cast("long")))
    entries = chunk_entries(chunked)
    assert entries.count() > 2 * hot.count()


def test_chunk_with_null_time_stays_on_the_single_fold(spark):
    schema = "seq long, user_id string, timestamp long, alert_type string, risk_score double"
    rows = [(i, "u", i * 100_000, "x", 70.0) for i in range(40)] + [(99, "u", None, "x", 70.0)]
    got = sorted(r["seq"] for r in throttle_alerts(spark.createDataFrame(rows, schema),
                                                    split=TINY_CHUNKS, min_chunk_ms=300_000).collect())
    # sorted first, the timeless alert is emitted and leaves no usable expiry
    assert got[0] == 0 and 99 in got


def test_throttle_split_on_real_alerts(spark, sf001):
    gps = spark.read.parquet(f"{sf001}/gps_fixes.parquet")
    alerts = R.detect_fraud_alerts(R.rule_features(gps)).select(*R.ALERT_COLUMNS)
    expected = _throttle_brute([r.asDict() for r in alerts.collect()])
    split = HotKeySplit(min_hot_rows=20, max_hot_keys=1000, rows_per_chunk=25, min_input_bytes=0)
    got = sorted((r["seq"], r["alert_type"]) for r in
                 throttle_alerts(alerts, split=split, min_chunk_ms=300_000).collect())
    assert got == expected and got
