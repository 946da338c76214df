"""Session lifecycle events, collapsed resends and player retention, against plain programs."""

import datetime as dt
from collections import Counter, defaultdict

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from waymark.operators import dashboard, events
from waymark.plans import etl, exploration
from waymark.plans import dashboard as reports
from waymark.schemas import GAME_EVENTS
from waymark.sources.tables import read_table

NOON = dt.datetime(2026, 3, 16, 12, tzinfo=dt.timezone.utc)
DAY_MS = 86_400_000


def _event(user="u", ts=DAY_MS, metadata=None, device=("d", "ios", None, None, None), received=NOON):
    # made-up raw events for the test
    return ("user_action", ts, user, "s", device, None, metadata, received)


def test_sessions_open_and_close(spark, sf001):
    sessions = defaultdict(list)
    for r in read_table(spark, sf001, "gps_fixes").collect():
        if r["session_id"] is not None:
            sessions[r["user_id"] or "anonymous", r["session_id"]].append((r["timestamp"], r["seq"]))
    want = {(*key, name): pick(fixes) for key, fixes in sessions.items() for name, pick in (("app_open", min), ("app_close", max))}
    got = exploration.build_lifecycle_events(spark, sf001, {"app": "map"}).collect()
    assert {(r["user_id"], r["session_id"], r["lifecycle_event"]): (r["timestamp"], r["seq"]) for r in got} == want
    assert len(got) == len(want) and all(r["location"] is None and r["event_type"] == "app_lifecycle" for r in got)
    assert all(r["metadata"] == {"lifecycle_event": r["lifecycle_event"], "app": "map"} for r in got)


def test_resends_collapse(spark):
    later = NOON + dt.timedelta(hours=1)
    rows = [_event(metadata={"a": "1", "b": "2"}, received=later), _event(metadata={"b": "2", "retry_count": "3", "a": "1"}),
            _event(metadata=None), _event(metadata={}), _event(metadata={"retry_count": "1"}), _event(metadata={"a": None}),
            _event(device=None), _event(device=(None,) * 5), _event(ts=DAY_MS + 1), _event(user=None), _event(user=None)]
    once = events.deduplicate_events(spark.createDataFrame(rows, GAME_EVENTS))
    got = Counter((r["user_id"], r["timestamp"], str(sorted(r["metadata"].items())), r["device_info"] is None, r["deliveries"])
                  for r in once.collect())
    assert got == Counter({("u", DAY_MS, "[('a', '1'), ('b', '2')]", False, 2): 1, ("u", DAY_MS, "[]", False, 3): 1,
                           ("u", DAY_MS, "[('a', None)]", False, 1): 1, ("u", DAY_MS, "[]", True, 1): 1,
                           ("u", DAY_MS, "[]", False, 1): 1, ("u", DAY_MS + 1, "[]", False, 1): 1, (None, DAY_MS, "[]", False, 2): 1})
    first = once.where("metadata['b'] = '2'").selectExpr("unix_timestamp(received_at) AS t").first()["t"]
    assert first == NOON.timestamp()


def test_deliveries_add_up(spark, sf001):
    once = etl.deduplicate_events(spark, sf001)
    assert once.agg({"deliveries": "sum"}).first()[0] == read_table(spark, sf001, "game_events").count()
    assert events.deduplicate_events(once.drop("deliveries")).where("deliveries > 1").count() == 0


def test_retention(spark, sf001):
    days = defaultdict(set)
    for r in read_table(spark, sf001, "game_events").select("user_id", "timestamp").collect():
        if r["user_id"] not in (None, "anonymous") and r["timestamp"] is not None:
            days[r["user_id"]].add(r["timestamp"] // DAY_MS)
    size = Counter(min(d) for d in days.values())
    active = Counter((min(d), day - min(d)) for d in days.values() for day in d)
    epoch = dt.date(1970, 1, 1)
    got = {((r["cohort_date"] - epoch).days, r["day_number"]): (r["cohort_players"], r["active_players"], r["retention"])
           for r in reports.retention_cohorts(spark, sf001).collect()}
    assert got == {(c, n): (size[c], k, k / size[c]) for (c, n), k in active.items()}
    assert dashboard.retention_cohorts(spark.createDataFrame([_event("anonymous"), _event(None)], GAME_EVENTS)).count() == 0


def test_rebuilt_history(spark, sf0001, scratch):
    out = f"{scratch}/history"
    report = etl.run_history_rebuild(spark, sf0001, out)
    raw = read_table(spark, sf0001, "game_events")
    once = etl.deduplicate_events(spark, sf0001).collect()
    assert report == {"rows_read": raw.count(), "resends_collapsed": raw.count() - len(once),
                      "undated": sum(r["timestamp"] is None for r in once)}
    assert_same_rows(etl.rebuild_event_history(spark, sf0001, out), duck_for(sf0001), etl.REBUILD_EVENT_HISTORY_SQL)
    dated = [r for r in once if r["timestamp"] is not None]
    lines = spark.read.json(f"{out}/serving/actions")
    assert lines.count() == sum(r["event_type"] == "user_action" for r in dated)
