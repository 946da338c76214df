"""Churn job: train on earlier weeks, report quality on a held-out one, score current players."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.functions.timeparts import DAY_MS, parse_instant_ms
from waymark.operators import churn as C
from waymark.session import new_run_folder
from waymark.sources.tables import read_table

log = logging.getLogger(__name__)

TRAINING_DAYS = 8  # points in time to learn from, a day apart; the last one's week ends now


def predict_churn(spark: SparkSession, tables_dir: str, at: str = "2026-03-23T00:00:00Z", out_dir: str | None = None) -> DataFrame:
    """Every recently active player's chance of having no event in the week from ``at``.

    Only events that had happened and arrived by then are used. ``out_dir`` gets the trained
    ``model`` and its ``quality`` on the last week before ``at``, which a model of the weeks
    before that is tested on."""
    out_dir = out_dir or new_run_folder(spark, "churn")
    now = parse_instant_ms(at)
    events = read_table(spark, tables_dir, "game_events").where(
        (F.col("timestamp") < now) & (F.col("received_at") < F.timestamp_millis(F.lit(now)))).select("user_id", "timestamp")
    latest = now - C.AWAY_DAYS * DAY_MS
    C.snapshots(events, [now] + [latest - k * DAY_MS for k in range(TRAINING_DAYS)]).write.mode("overwrite").parquet(f"{out_dir}/players")
    players = spark.read.parquet(f"{out_dir}/players")
    past, current = players.where(F.col("at") < now), players.where(F.col("at") == now)

    earlier = past.where(F.col("at") <= latest - C.AWAY_DAYS * DAY_MS)  # their weeks end before the held-out one begins
    tested = C.fit(earlier, new_run_folder(spark, "churn-test"))
    C.quality(C.scored(tested, past.where(F.col("at") == latest), earlier)).write.mode("overwrite").parquet(f"{out_dir}/quality")
    log.info("churn model on the held-out week: %s", spark.read.parquet(f"{out_dir}/quality").first())

    return C.scored(C.fit(past, f"{out_dir}/model"), current, past).select("user_id", "last_seen", "churn_probability")
