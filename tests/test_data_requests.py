"""Exports of players' data, read back and compared with a plain search of every table."""

import hashlib
import json
import os

from waymark.plans.data_requests import PLAYER_COLUMNS, export_player_data
from waymark.plans.ingest import ingest_upload_batches
from waymark.sources.tables import read_table


def _records(spark, tables_dir, users):
    counts = {}
    for table, column in [*PLAYER_COLUMNS.items(), ("upload_batches", "user_id")]:
        rows = ingest_upload_batches(spark, tables_dir) if table == "upload_batches" else read_table(spark, tables_dir, table)
        for (user,) in rows.select(column).collect():
            if user in users and user != "anonymous":
                counts[user, table] = counts.get((user, table), 0) + 1
    return counts


def test_export_by_default_and_of_odd_rows(spark, sf0001, odd):
    for tables_dir in (sf0001, odd):
        refused = {r["user_id"] for r in read_table(spark, tables_dir, "player_devices").collect() if r["upload_consent"] is False}
        got = {(r["user_id"], r["table_name"]): r["records"] for r in export_player_data(spark, tables_dir).collect()}
        assert got == _records(spark, tables_dir, refused - {None}) and got


def test_each_player_gets_their_own_copy(spark, sf0001, scratch):
    events = read_table(spark, sf0001, "game_events")
    a, b = (r["user_id"] for r in events.where("user_id != 'anonymous'").groupBy("user_id").count().orderBy("user_id").limit(2).collect())
    users = [a, a, b, b.swapcase() + " ", "anonymous", "nobody", ""]
    out = os.path.join(scratch, "export")
    for _ in range(2):  # a rerun gives the same
        got = {(r["user_id"], r["table_name"]): r["records"] for r in export_player_data(spark, sf0001, users, out).collect()}
        assert got == _records(spark, sf0001, set(users))
    folder = lambda user: f"{out}/player={hashlib.sha256(user.encode()).hexdigest()}"
    assert not os.path.exists(folder("anonymous")) and os.path.exists(folder("nobody"))
    lines = spark.read.json(folder(a)).where("record IS NOT NULL").collect()
    assert {r["user_id"] for r in lines} == {a} and len(lines) == sum(n for (user, _), n in got.items() if user == a)
    for r in lines:
        if r["table_name"] == "game_events":
            assert json.loads(r["record"]).keys() == set(events.columns)
    # another export to the same place leaves b's copy alone and replaces a's
    only = export_player_data(spark, sf0001, [a], out).collect()
    assert {r["user_id"] for r in only} == {a}
    assert spark.read.json(folder(a)).count() == len(lines) + 1 and os.path.exists(folder(b))
