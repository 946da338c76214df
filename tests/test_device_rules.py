"""Device rules, verdicts, tiles and exploration records against SQL
statements of the same results, plus hand-built boundary cases and round trips."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from waymark.functions import geo
from waymark.operators import device_rules as V
from waymark.operators import tiles as TL
from waymark.operators.history import NO_SPLIT, HotKeySplit
from waymark.plans import exploration as X

CASES = [
    ("device_impossible_speed", X.device_impossible_speed, X.DEVICE_IMPOSSIBLE_SPEED_SQL),
    ("device_poor_accuracy", X.device_poor_accuracy, X.DEVICE_POOR_ACCURACY_SQL),
    ("device_identical_coordinates", X.device_identical_coordinates, X.DEVICE_IDENTICAL_COORDINATES_SQL),
    ("device_teleportation", X.device_teleportation, X.DEVICE_TELEPORTATION_SQL),
    ("location_verdicts", X.location_verdicts, X.LOCATION_VERDICTS_SQL),
    ("movement_patterns", X.movement_patterns, X.MOVEMENT_PATTERNS_SQL),
    ("repetitive_movement", X.repetitive_movement, X.REPETITIVE_MOVEMENT_SQL),
    ("automation_detected", X.automation_detected, X.AUTOMATION_DETECTED_SQL),
    ("assign_tiles", X.assign_tiles, X.ASSIGN_TILES_SQL),
    ("snap_to_tiles", X.snap_to_tiles, X.SNAP_TO_TILES_SQL),
    ("classify_tile_visits", X.classify_tile_visits, X.CLASSIFY_TILE_VISITS_SQL),
    ("explored_counts", X.explored_counts, X.EXPLORED_COUNTS_SQL),
    ("admit_fixes", X.admit_fixes, X.ADMIT_FIXES_SQL),
    ("verdict_daily", X.verdict_daily, X.VERDICT_DAILY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf001, duck001, name, query, sql):
    assert_same_rows(query(spark, sf001), duck001, sql)


def test_tile_examples(spark):
    df = spark.createDataFrame([(37.7749, -122.4194), (0.0, 0.0), (90.0, 180.0)], "latitude double, longitude double")
    rows = TL.assign_tiles(df).collect()
    assert (rows[0]["tile_x"], rows[0]["tile_y"]) == (20964, 50662)
    assert (rows[1]["tile_x"], rows[1]["tile_y"]) == (65536, 65536)
    assert rows[2]["tile_y"] == -37761 and rows[2]["tile_x"] == 131072
    a = TL.with_anchor(spark.createDataFrame([(20964, 50662, 17)], "tile_x int, tile_y int, tile_z int")).first()
    assert a["anchor_lat"] == pytest.approx(37.7739712953, abs=1e-9)
    assert a["anchor_lng"] == pytest.approx(-122.4206542969, abs=1e-9)


def test_anchor_round_trip(spark):
    tiles = spark.range(0, 131072, 97).select(F.col("id").cast("int").alias("tile_x"),
                                               ((F.col("id") * 7) % 131072).cast("int").alias("tile_y"),
                                               F.lit(17).alias("tile_z"))
    back = TL.with_anchor(tiles).select("tile_x", "tile_y", geo.tile_x("anchor_lng").alias("bx"),
                                        geo.tile_y("anchor_lat").alias("by"))
    bad = back.where((F.col("bx") != F.col("tile_x")) | (F.col("by") != F.col("tile_y"))
                     & (F.col("tile_y").between(1000, 130000))).count()
    assert bad == 0


def test_explored_tiles_text_and_seconds(spark, sf001):
    df = X.explored_tiles(spark, sf001)
    r = df.first()
    assert len(r["lat"].split(".")[1]) == 10 and len(r["lng"].split(".")[1]) == 10
    assert df.select("user_id", *TL.TILE).distinct().count() == df.count()


def test_pyramid_keys(spark):
    merged = spark.createDataFrame([("u", 20964, 50662, 17, 5), ("u", 20964, 50663, 17, 3)],
                                   "user_id string, tile_x int, tile_y int, tile_z int, date long")
    p = {r["level_xy"]: r for r in TL.tile_pyramid(merged).collect()}
    assert p["17-20964-50662"]["date"] == 5
    assert p["16-10482-25331"]["date"] == 3            # both tiles share the parent
    assert p["18-41928-101325"]["tile_y"] == 101325    # (2y + 1) << 0
    assert p["21-335424-810600"]["tile_x"] == 20964 << 4
    assert len([k for k in p if k.startswith("2-")]) == 1


def test_merge_is_idempotent(spark, sf001):
    known = spark.read.parquet(f"{sf001}/known_tiles.parquet")
    first = X._first_visits(spark, sf001)
    merged = TL.merge_explored_tiles(TL.explored_tiles(first), known)
    again = TL.merge_explored_tiles(merged, known)
    assert sorted(spark_rows(merged.drop("source"))[1], key=repr) == sorted(spark_rows(again.drop("source"))[1], key=repr)
    assert merged.select("user_id", *TL.TILE).distinct().count() == merged.count()


def test_rapid_exploration_window(spark):
    rows = [(i + 1, "u", i * 7_499, i, 0, 17) for i in range(9)]       # nine tiles over 59.992 s
    rows += [(100 + i, "v", i * 7_500, i, 0, 17) for i in range(9)]    # nine tiles over exactly 60 s
    fv = spark.createDataFrame(rows, "seq long, user_id string, timestamp long, tile_x int, tile_y int, tile_z int")
    got = V.rapid_exploration(fv).collect()
    assert [(r["seq"], r["tiles_per_minute"]) for r in got] == [(9, 9)]
    assert got[0]["recent_tiles"][0] == "0-0-17"


def test_device_hot_key_split_is_exact(spark, sf001):
    gps = spark.read.parquet(f"{sf001}/gps_fixes.parquet")
    tiny = HotKeySplit(min_hot_rows=50, max_hot_keys=20, rows_per_chunk=60, min_input_bytes=0)
    a = V.location_verdicts(V.device_features(gps, split=NO_SPLIT))
    b = V.location_verdicts(V.device_features(gps, split=tiny))
    assert sorted(spark_rows(a)[1], key=repr) == sorted(spark_rows(b)[1], key=repr)
    fa = V.movement_patterns(V.device_features(gps, split=NO_SPLIT))
    fb = V.movement_patterns(V.device_features(gps, split=tiny))
    assert sorted(spark_rows(fa)[1], key=repr) == sorted(spark_rows(fb)[1], key=repr)


def test_exploration_leaderboard(spark, sf001):
    board = X.exploration_leaderboard(spark, sf001, n=5).collect()
    counts = sorted(((-r["explored_points"], r["user_id"]) for r in X.explored_counts(spark, sf001).collect()))[:5]
    assert [(r["user_id"], r["explored_tiles"]) for r in board] == [(u, -c) for c, u in counts]
