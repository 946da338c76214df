"""Hourly rollups of player activity, from which any span of whole hours is answered exactly.

``hourly_players`` has one row per hour, platform and player, so distinct players of several
hours can still be counted; it grows with players and hours played, not with events.
``hourly_risk`` has one row per hour of device-reported suspicious activity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.dashboard import Interval, bucket_start
from waymark.functions.timeparts import HOUR_MS, event_time

PLAYERS = "hour timestamp, platform string, user_id string, events bigint"
RISK = "hour timestamp, alerts bigint, rated bigint, total_risk double"

TREND_HOURS = {"daily_active_users": 24, "weekly_active_users": 7 * 24, "monthly_active_users": 28 * 24}


def hourly_players(locations: DataFrame) -> DataFrame:
    """Exploration events per hour, platform and player; events without a possible time are left out."""
    dated = locations.where(event_time("timestamp").isNotNull())
    return dated.groupBy(bucket_start("hour").alias("hour"), "platform", "user_id").agg(F.count(F.lit(1)).alias("events"))


def hourly_risk(suspicious: DataFrame) -> DataFrame:
    """Suspicious events per hour, how many of them have a risk score, and the scores' sum."""
    dated = suspicious.where(event_time("timestamp").isNotNull())
    return dated.groupBy(bucket_start("hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("alerts"), F.count("risk_score").alias("rated"),
        F.coalesce(F.sum("risk_score"), F.lit(0.0)).alias("total_risk"))


def hours_within(rollup: DataFrame, interval: Interval) -> DataFrame:
    """The rollup's hours in ``interval``, which must begin and end at whole hours."""
    if any(ms is None or ms % HOUR_MS for ms in (interval.start_ms, interval.end_ms)):
        raise ValueError("hourly rollups answer spans of whole hours only")
    return rollup.where((F.col("hour") >= F.timestamp_millis(F.lit(interval.start_ms)))
                        & (F.col("hour") < F.timestamp_millis(F.lit(interval.end_ms))))


def overview(players: DataFrame, risk: DataFrame, interval: Interval) -> DataFrame:
    """The dashboard's headline numbers; equals :func:`waymark.operators.dashboard.overview` over the events."""
    active = hours_within(players, interval).agg(F.count_distinct("user_id").alias("daily_active_users"),
                                                 F.coalesce(F.sum("events"), F.lit(0)).alias("total_events"))
    alerts = hours_within(risk, interval).agg(
        F.coalesce(F.sum("alerts"), F.lit(0)).alias("fraud_alerts"),
        F.coalesce(F.try_divide(F.sum("total_risk"), F.sum("rated")), F.lit(0.0)).alias("avg_risk_score"),
        F.coalesce(F.sum("total_risk"), F.lit(0.0)).alias("total_risk"))
    return active.crossJoin(alerts)  # one row each


def platform_distribution(players: DataFrame, interval: Interval, n: int = 10) -> DataFrame:
    """The ``n`` platforms with most players, ties by name with null first."""
    platforms = hours_within(players, interval).groupBy("platform").agg(
        F.count_distinct("user_id").alias("unique_users"), F.sum("events").alias("events"))
    return platforms.orderBy(F.desc("unique_users"), F.asc_nulls_first("platform")).limit(n)


def rolling_active_players(players: DataFrame) -> DataFrame:
    """For the end of every hour with events: events of the last 24 hours, distinct players of
    the last 24 hours, 7 days and 28 days, and the first of these as a share of the last.

    A player counts from the end of an hour played until it is too long ago or the next one
    takes over. So each hour played adds one at a point in time and takes it back at another,
    and running sums of these changes are the exact numbers: no player is counted again for
    every window, and only one row per hour meets in one place."""
    hour = F.unix_timestamp("hour") / 3600
    rows = players.withColumn("_hour", hour.cast("bigint"))
    played = rows.where(F.col("user_id").isNotNull()).select("user_id", "_hour").distinct()
    following = F.lead("_hour").over(Window.partitionBy("user_id").orderBy("_hour"))
    no = F.lit(0).cast("bigint")

    def change(at, **values):
        return F.struct(at.alias("at"), *[values.get(name, no).cast("bigint").alias(name) for name in ("total_events", "_seen", *TREND_HOURS)])

    over = [change(F.least(F.col("_hour") + hours, F.col("_next")) + 1, **{name: F.lit(-1)}) for name, hours in TREND_HOURS.items()]
    people = played.withColumn("_next", following).select(
        F.inline(F.array(change(F.col("_hour") + 1, **dict.fromkeys(TREND_HOURS, F.lit(1))), *over)))
    totals = rows.groupBy("_hour").agg(F.sum("events").alias("_events")).select(F.inline(F.array(
        change(F.col("_hour") + 1, total_events=F.col("_events"), _seen=F.lit(1)),
        change(F.col("_hour") + 25, total_events=-F.col("_events")))))
    changes = people.unionByName(totals).groupBy("at").agg(*[F.sum(c).alias(c) for c in people.columns[1:]])
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbers = changes.select("at", "_seen", *[F.sum(c).over(so_far).alias(c) for c in ("total_events", *TREND_HOURS)])
    return numbers.where("_seen > 0").select(
        F.timestamp_seconds(F.col("at") * 3600).alias("as_of"), "total_events", *TREND_HOURS,
        F.try_divide("daily_active_users", "monthly_active_users").alias("stickiness"))
