"""Session and daily player metrics.

Both inputs are reduced to one row per session-day before they are joined,
and both reductions hash-partition on the same six keys, so the join reuses
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_KEY = ["user_id", "session_id", "platform", "year", "month", "day"]
DAY_KEY = ["user_id", "platform", "year", "month", "day"]


def session_location_metrics(locations: DataFrame) -> DataFrame:
    """Per session-day: time span, row and distinct-tile counts, speed, bounding box."""
    agg = locations.groupBy(*SESSION_KEY).agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("tiles_explored"),
        # counts distinct (x, y, z) over rows where all three are non-null
        F.count_distinct("tile_x", "tile_y", "tile_z").alias("unique_tiles"),
        F.avg("movement_speed").alias("avg_movement_speed"),
        F.max("movement_speed").alias("max_movement_speed"),
        F.min("latitude").alias("min_lat"),
        F.max("latitude").alias("max_lat"),
        F.min("longitude").alias("min_lng"),
        F.max("longitude").alias("max_lng"),
    )
    return agg.select(
        *SESSION_KEY, "session_start", "session_end", "tiles_explored", "unique_tiles",
        "avg_movement_speed", "max_movement_speed", "min_lat", "max_lat", "min_lng", "max_lng",
        ((F.col("session_end") - F.col("session_start")) / 60000.0).alias("session_duration_minutes"),
        (F.col("unique_tiles") / F.greatest(F.col("tiles_explored"), F.lit(1))).alias("exploration_efficiency"),
    )


def session_action_metrics(actions: DataFrame) -> DataFrame:
    """Per session-day: action count, distinct action types and the action
    sequence ordered by time, then by text.

    The distinct count is taken from the gathered sequence (every non-null
    type is in it), so the whole result is one partial-then-final
    aggregation, without the row expansion a distinct aggregate adds."""
    agg = actions.groupBy(*SESSION_KEY).agg(
        F.count(F.lit(1)).alias("total_actions"),
        F.array_sort(F.collect_list(
            F.when(F.col("action_type").isNotNull(),
                   F.struct(F.col("timestamp").alias("t"), F.col("action_type").alias("a"))))
        ).alias("_seq"),
    )
    seq = F.transform("_seq", lambda s: s["a"])
    return agg.select(*SESSION_KEY, "total_actions",
                      F.size(F.array_distinct(seq)).cast("bigint").alias("unique_action_types"),
                      seq.alias("action_sequence"))


def session_metrics(location_metrics: DataFrame, action_metrics: DataFrame) -> DataFrame:
    """Location metrics of each session-day with its action metrics attached.

    A left join on all six keys: a null key never matches, sessions with only
    actions do not appear, counts default to 0 and the sequence stays null."""
    joined = location_metrics.join(action_metrics, on=SESSION_KEY, how="left")
    return joined.select(
        *location_metrics.columns,
        F.coalesce("total_actions", F.lit(0)).cast("bigint").alias("total_actions"),
        F.coalesce("unique_action_types", F.lit(0)).cast("bigint").alias("unique_action_types"),
        "action_sequence",
    )


def daily_user_metrics(sessions: DataFrame) -> DataFrame:
    """Per player, platform and day, rolled up from session-day rows."""
    agg = sessions.groupBy(*DAY_KEY).agg(
        F.count("session_id").alias("daily_sessions"),
        F.sum("tiles_explored").alias("daily_tiles_explored"),
        F.sum("unique_tiles").alias("daily_unique_tiles"),
        F.sum("session_duration_minutes").alias("daily_play_time_minutes"),
        F.avg("exploration_efficiency").alias("avg_exploration_efficiency"),
        F.max("max_movement_speed").alias("max_daily_speed"),
        F.sum("total_actions").alias("daily_total_actions"),
        F.min("session_start").alias("first_activity"),
        F.max("session_end").alias("last_activity"),
    )
    date = F.when(F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull(),
                  F.date_format(F.make_date("year", "month", "day"), "yyyy-MM-dd"))
    return agg.select(
        *DAY_KEY, "daily_sessions", "daily_tiles_explored", "daily_unique_tiles",
        "daily_play_time_minutes", "avg_exploration_efficiency", "max_daily_speed",
        "daily_total_actions", "first_activity", "last_activity",
        (F.col("daily_tiles_explored") / F.greatest(F.col("daily_play_time_minutes"), F.lit(1.0)))
        .alias("tiles_per_minute"),
        date.alias("date"),
    )


def session_and_daily(locations: DataFrame, actions: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """All four metric levels from curated location and action rows."""
    loc = session_location_metrics(locations)
    act = session_action_metrics(actions)
    sess = session_metrics(loc, act)
    return loc, act, sess, daily_user_metrics(sess)
