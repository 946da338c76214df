"""Dashboard queries: interval filters, time series, top-N lists, headline
numbers, heatmaps and mergeable distinct-player sketches.

Intervals are half-open ``[start, end)`` on the event timestamp (epoch ms,
UTC); a null timestamp never falls inside one. Distinct players are exact
unless a sketch is asked for.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.operators.curated import double_text, meta
from waymark.functions import geo
from waymark.functions.timeparts import HOUR_MS, event_time, parse_instant_ms
from waymark.operators.history import DEFAULT_SPLIT, HotKeySplit, history_window, ordered_history, own_rows

GRANULARITY = {"minute": "minute", "hour": "hour", "day": "day"}


@dataclass(frozen=True)
class Interval:
    start_ms: int | None = None
    end_ms: int | None = None

    @staticmethod
    def lookback(as_of: str, hours: float) -> "Interval":
        end = parse_instant_ms(as_of)
        return Interval(end - int(hours * HOUR_MS), end)

    @staticmethod
    def between(start: str | None, end: str | None) -> "Interval":
        return Interval(parse_instant_ms(start) if start else None, parse_instant_ms(end) if end else None)

    def predicate(self, ts: str = "timestamp") -> Column:
        cond = F.col(ts).isNotNull()
        if self.start_ms is not None:
            cond = cond & (F.col(ts) >= F.lit(self.start_ms))
        if self.end_ms is not None:
            cond = cond & (F.col(ts) < F.lit(self.end_ms))
        return cond

    def partition_predicate(self) -> Column | None:
        """The same interval on year/month/day partition columns (a superset),
        so partitioned tables skip whole folders."""
        if self.start_ms is None and self.end_ms is None:
            return None
        day = F.make_date("year", "month", "day")
        cond = F.lit(True)
        if self.start_ms is not None:
            cond = cond & (day >= F.lit(dt.datetime.fromtimestamp(self.start_ms / 1000, dt.timezone.utc).date()))
        if self.end_ms is not None:
            last = dt.datetime.fromtimestamp((self.end_ms - 1) / 1000, dt.timezone.utc).date()
            cond = cond & (day <= F.lit(last))
        return cond


def within(df: DataFrame, interval: Interval) -> DataFrame:
    out = df.where(interval.predicate())
    part = interval.partition_predicate()
    if part is not None and {"year", "month", "day"} <= set(df.columns):
        out = out.where(part)
    return out


@dataclass(frozen=True)
class Selector:
    """``column`` equals ``value`` as exact text."""
    column: str
    value: str


@dataclass(frozen=True)
class Bound:
    """``column >= limit`` (or ``>`` when strict), compared as numbers."""
    column: str
    limit: float
    strict: bool = False


def filter_events(df: DataFrame, interval: Interval, selectors: list[Selector] = (),
                  bounds: list[Bound] = ()) -> DataFrame:
    """Rows inside ``interval`` satisfying every selector and bound; a null
    value fails its selector or bound."""
    out = within(df, interval)
    for s in selectors:
        out = out.where(F.col(s.column).cast("string") == F.lit(s.value))
    for b in bounds:
        v = F.col(b.column).try_cast("double")
        out = out.where(v > F.lit(b.limit) if b.strict else v >= F.lit(b.limit))
    return out


def bucket_start(granularity: str, ts: str = "timestamp") -> Column:
    return F.date_trunc(GRANULARITY[granularity], event_time(ts)).alias("bucket_start")


@dataclass(frozen=True)
class Aggregation:
    """One time-series aggregator: ``count``, ``hyperUnique`` (distinct
    players, exact unless ``approx``), ``longSum``, ``doubleSum`` or ``doubleMax``."""
    kind: str
    name: str
    field: str | None = None


DEFAULT_AGGREGATIONS = (Aggregation("count", "events"), Aggregation("hyperUnique", "unique_users", "user_id"))


def _agg(a: Aggregation, approx: bool) -> Column:
    if a.kind == "count":
        return F.count(F.lit(1)).alias(a.name)
    if a.kind == "hyperUnique":
        col = F.col(a.field or "user_id")
        if approx:
            return F.hll_sketch_estimate(F.hll_sketch_agg(col, 14)).cast("double").alias(a.name)
        return F.count_distinct(col).alias(a.name)
    if a.kind == "longSum":
        return F.coalesce(F.sum(F.col(a.field).cast("bigint")), F.lit(0)).alias(a.name)
    if a.kind == "doubleSum":
        return F.coalesce(F.sum(F.col(a.field).cast("double")), F.lit(0.0)).alias(a.name)
    if a.kind == "doubleMax":
        return F.max(F.col(a.field).cast("double")).alias(a.name)
    raise ValueError(f"unknown aggregator {a.kind}")


def timeseries(df: DataFrame, interval: Interval = Interval(), granularity: str = "hour",
               aggregations=DEFAULT_AGGREGATIONS, dimensions: list[str] = (),
               approx: bool = False) -> DataFrame:
    """Buckets of ``granularity`` (UTC-aligned) and optional dimensions; empty
    buckets are absent."""
    rows = within(df, interval)
    return rows.groupBy(bucket_start(granularity), *dimensions).agg(*[_agg(a, approx) for a in aggregations])


def top_n(df: DataFrame, dimension: str, metric: str = "events", n: int = 10,
          interval: Interval | None = None, extra=()) -> DataFrame:
    """Top ``n`` values of ``dimension`` by ``metric`` (``events`` or
    ``unique_users``), ties by value ascending with null first. Without an
    interval, undated rows are included too."""
    rows = within(df, interval) if interval is not None else df
    g = rows.groupBy(dimension).agg(F.count(F.lit(1)).alias("events"),
                                    F.count_distinct("user_id").alias("unique_users"), *extra)
    return g.orderBy(F.desc(metric), F.asc_nulls_first(dimension)).limit(n)


def overview(events: DataFrame, interval: Interval) -> DataFrame:
    """Headline numbers in one pass over the raw events."""
    rows = events.where(interval.predicate())
    is_loc = F.col("event_type") == "location_exploration"
    is_sus = F.col("event_type") == "suspicious_activity"
    risk = double_text(meta("risk_score"))
    return rows.agg(
        F.count_distinct(F.when(is_loc, F.col("user_id"))).alias("daily_active_users"),
        F.count(F.when(is_loc, 1)).alias("total_events"),
        F.count(F.when(is_sus, 1)).alias("fraud_alerts"),
        F.coalesce(F.avg(F.when(is_sus, risk)), F.lit(0.0)).alias("avg_risk_score"),
        F.coalesce(F.sum(F.when(is_sus, risk)), F.lit(0.0)).alias("total_risk"))


def user_activity(locations: DataFrame, interval: Interval, granularity: str = "hour",
                  split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Per bucket: events, active players, tiles explored (one per row) and
    distance covered. Each player's in-interval positions are ordered by
    time, then latitude, then longitude; each leg's great-circle distance is
    added to the bucket of the row that ends it."""
    rows = within(locations, interval).select("timestamp", "user_id", "latitude", "longitude")
    has_leg = F.col("user_id").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    order = ["timestamp", "latitude", "longitude"]
    eligible = ordered_history(rows.where(has_leg), "user_id", order, 1, 0, split)
    w = history_window("user_id", order)
    legs = eligible.withColumn("leg_km", geo.haversine_km(F.lag("latitude").over(w), F.lag("longitude").over(w),
                                                          F.col("latitude"), F.col("longitude")))
    legs = own_rows(legs)
    rest = rows.where(~has_leg).withColumn("leg_km", F.lit(None).cast("double"))
    allr = legs.unionByName(rest)
    return allr.groupBy(bucket_start(granularity)).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("tiles_explored"),
        F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("distance_covered"))


def fraud_timeline(suspicious: DataFrame, interval: Interval) -> DataFrame:
    return within(suspicious, interval).groupBy(bucket_start("hour")).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count_distinct("user_id").alias("flagged_users"),
        F.max("risk_score").alias("max_risk_score"),
        F.coalesce(F.sum("risk_score"), F.lit(0.0)).alias("total_risk"))


def top_suspicious_types(suspicious: DataFrame, interval: Interval, n: int = 10) -> DataFrame:
    g = within(suspicious, interval).groupBy("suspicious_type").agg(
        F.count(F.lit(1)).alias("alerts"), F.coalesce(F.sum("risk_score"), F.lit(0.0)).alias("total_risk"))
    return g.orderBy(F.desc("alerts"), F.asc_nulls_first("suspicious_type")).limit(n)


def high_risk_users(suspicious: DataFrame, interval: Interval, min_risk: float = 70.0, n: int = 20) -> DataFrame:
    rows = filter_events(suspicious, interval, bounds=[Bound("risk_score", min_risk)]) \
        .where(F.col("user_id").isNotNull())
    g = rows.groupBy("user_id").agg(F.sum("risk_score").alias("total_risk"), F.count(F.lit(1)).alias("alerts"))
    return g.orderBy(F.desc("total_risk"), F.asc("user_id")).limit(n)


def ab_test_results(events: DataFrame, test_name: str, interval: Interval) -> DataFrame:
    """Per UTC day and variant of one test: experiment actions, players and conversions."""
    def meta(k: str) -> Column:
        return F.try_element_at("metadata", F.lit(k))

    rows = (events.where((F.col("event_type") == "user_action") & interval.predicate()
                         & (meta("test_name") == F.lit(test_name))))
    day = F.date_format(event_time("timestamp"), "yyyy-MM-dd")
    return rows.groupBy(day.alias("date"), meta("variant_name").alias("variant_name")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("unique_users"),
        F.count(F.when(meta("action_type") == "ab_test_conversion", 1)).alias("conversions"))


def heatmap_points(locations: DataFrame, interval: Interval, n: int = 1000) -> DataFrame:
    """The earliest ``n`` positioned exploration rows as weighted points."""
    rows = within(locations, interval).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    top = rows.orderBy(F.asc("timestamp"), F.asc_nulls_first("user_id"), F.asc("latitude"),
                       F.asc("longitude"), F.asc_nulls_first("platform")).limit(n)
    return top.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lng"),
                      F.lit(1).alias("weight"), "platform", "timestamp")


def heatmap_grid(locations: DataFrame, interval: Interval, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Point density and bounds per map tile, over all positioned rows."""
    rows = within(locations, interval).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    t = rows.select(geo.tile_x("longitude", zoom).alias("tile_x"), geo.tile_y("latitude", zoom).alias("tile_y"),
                    F.lit(zoom).cast("int").alias("tile_z"), "latitude", "longitude")
    return t.groupBy("tile_x", "tile_y", "tile_z").agg(
        F.count(F.lit(1)).alias("weight"), F.min("latitude").alias("min_lat"), F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"), F.max("longitude").alias("max_lng"))


SKETCH_LG_K = 14


def hourly_user_sketches(locations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per UTC hour: exact row count and an HLL sketch of distinct players.
    Sketches of any set of hours merge with ``merge_user_sketches``."""
    rows = locations.where(F.col("timestamp").isNotNull())
    return rows.groupBy(bucket_start("hour")).agg(F.count(F.lit(1)).alias("events"),
                                                  F.hll_sketch_agg("user_id", lg_k).alias("users_sketch"))


def merge_user_sketches(sketches: DataFrame, *group_cols) -> DataFrame:
    """Distinct-player estimate over a union of buckets."""
    return sketches.groupBy(*group_cols).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users_sketch")).cast("double").alias("unique_users_estimate"))


def approx_unique_users(locations: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    s = hourly_user_sketches(locations, lg_k)
    return s.select("bucket_start", "events",
                    F.hll_sketch_estimate("users_sketch").cast("double").alias("unique_users_estimate"))





def verdict_daily(verdicts: DataFrame) -> DataFrame:
    """Per UTC day and verdict reason: fixes judged, suspicious fixes, players
    and the highest risk, to watch the device rule set over time."""
    day = F.date_format(event_time("timestamp"), "yyyy-MM-dd")
    return verdicts.groupBy(day.alias("date"), "reason").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.count(F.when(F.col("is_suspicious"), 1)).alias("suspicious_fixes"),
        F.count_distinct("user_id").alias("players"),
        F.max("risk_score").alias("max_risk_score"))


def exploration_leaderboard(explored: DataFrame, n: int = 20) -> DataFrame:
    """Top ``n`` players by distinct explored tiles, ties by player id; also
    the number of days on which they explored."""
    day = F.to_date(F.timestamp_seconds("date"))
    g = explored.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("explored_tiles"),
        F.count_distinct(day).alias("active_days"),
        F.min("date").alias("first_explored"), F.max("date").alias("last_explored"))
    return g.orderBy(F.desc("explored_tiles"), F.asc("user_id")).limit(n)


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Of the players first active on each UTC day, how many were active again on each later day.

    Signed-out players share one id and are left out, as are events without a player or time.
    """
    players = (events.where((F.col("user_id") != "anonymous") & F.col("timestamp").isNotNull())
               .groupBy("user_id").agg(F.collect_set(F.to_date(event_time("timestamp"))).alias("days")))
    active = (players.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("day"))
              .groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("day_number"))
              .agg(F.count(F.lit(1)).alias("active_players")))
    whole = F.max("active_players").over(Window.partitionBy("cohort_date"))  # all are active on the first day
    return active.select("cohort_date", "day_number", whole.alias("cohort_players"), "active_players",
                         (F.col("active_players") / whole).alias("retention"))
