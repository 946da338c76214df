"""Streaming jobs: the stream result must not depend on micro-batch cuts or
on a stop and restart from the checkpoint, and must equal the in-order
batch computation."""

import os

from tests.compare import spark_rows
from waymark.operators import server_rules as R


def _split_source(spark, sf, dest, parts=4):
    """Writes the stored records into ``parts`` files in arrival order."""
    recs = spark.read.parquet(f"{sf}/stream_records.parquet")
    n = recs.count()
    bounds = [i * n // parts for i in range(parts + 1)]
    ordered = recs.orderBy("seq_no").collect()
    paths = []
    for i in range(parts):
        chunk = spark.createDataFrame(ordered[bounds[i]:bounds[i + 1]], recs.schema)
        path = os.path.join(dest, f"part{i}")
        chunk.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, live):
    """Moves the next prepared file into the live source folder."""
    import shutil
    import time
    for p in src_paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(live, os.path.basename(p) + "-" + f)
                shutil.copy(os.path.join(p, f), target)
                # files land one after another, as in a real landing folder
                stamp = time.time() + len(os.listdir(live))
                os.utime(target, (stamp, stamp))


def _sorted(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_late_fix_in_arrival_order():
    from waymark.operators.server_rules import SERVER
    from waymark.streaming.state_rules import PlayerState, judge_fix

    def fix(seq, t, lat):
        # made-up fixes for the test
        return {"seq_no": seq, "user_id": "u", "timestamp": t, "latitude": lat, "longitude": 0.0, "accuracy": 5.0}

    st = PlayerState()
    assert judge_fix(st, fix(1, 100_000, 0.0), SERVER) == []
    late = judge_fix(st, fix(2, 40_000, 0.05), SERVER)      # arrives later, happened earlier
    assert [a["alert_type"] for a in late] == ["teleportation"]
    assert late[0]["time_diff_seconds"] == -60.0
    # the same three fixes folded in one batch or in two give the same counts
    a, b = PlayerState(), PlayerState()
    fixes = [fix(i, 1_000 + i * 100, 0.001 * i) for i in range(25)]
    one = [judge_fix(a, f, SERVER) for f in fixes]
    two = [judge_fix(b, f, SERVER) for f in fixes[:10]]
    b = PlayerState(list(b.ts), list(b.lat), list(b.lon), b.n_seen, dict(b.buckets))
    two += [judge_fix(b, f, SERVER) for f in fixes[10:]]
    assert one == two
    assert "rapid_location_updates" in [x["alert_type"] for x in one[21]]
    assert "rapid_location_updates" not in [x["alert_type"] for x in one[20]]
    # thirty fixes of one moment count in full, though they arrive three hours late
    c = PlayerState()
    judge_fix(c, fix(0, 11_000_000, 0.0), SERVER)
    late = [judge_fix(c, fix(i, 1_000 + i, 0.0), SERVER) for i in range(1, 31)]
    assert sum(a["alert_type"] == "rapid_location_updates" for alerts in late for a in alerts) == 9
