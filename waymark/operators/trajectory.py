"""Per-player GPS trajectories: the ordered fix history every rule reads.

Fixes are rows with a position; resent copies count as separate fixes. A
player's fixes are ordered by device time, then by arrival number ``seq``,
across sessions and devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waymark.functions.geo import haversine_km
from waymark.operators.history import (DEFAULT_SPLIT, HotKeySplit, history_window, own_rows,
                                       ordered_history, position)

KEY = "user_id"
ORDER = ["timestamp", "seq"]
BUCKET_MS = 10_000


def fixes(gps: DataFrame) -> DataFrame:
    """GPS fixes that carry a position."""
    return gps.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def with_history(fx: DataFrame, lookback_rows: int, lookback_ms: int = 0,
                 split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Fixes laid out for look-back windows, with the standard leg columns:
    position ``n_before`` (number of earlier fixes), the previous fix's seq,
    time and position, ``distance_km``, ``dt_s``, ``speed_kmh`` and the gap
    ``gap_ms`` to the previous fix."""
    h = ordered_history(fx, KEY, ORDER, max(lookback_rows, 1), lookback_ms, split)
    w = history_window(KEY, ORDER)
    h = (h.withColumn("n_before", position(KEY, ORDER))
          .withColumn("prev_seq", F.lag("seq").over(w))
          .withColumn("prev_ts", F.lag("timestamp").over(w))
          .withColumn("prev_lat", F.lag("latitude").over(w))
          .withColumn("prev_lon", F.lag("longitude").over(w)))
    # The first row of a split chunk is a halo row or has a halo row before
    # it, so lag() only returns null for a player's very first fix.
    first = F.col("n_before") == 0
    dt_s = (F.col("timestamp") - F.col("prev_ts")) / 1000.0
    dist = haversine_km("prev_lat", "prev_lon", "latitude", "longitude")
    return (h.withColumn("prev_seq", F.when(~first, F.col("prev_seq")))
             .withColumn("distance_km", F.when(~first, dist))
             .withColumn("dt_s", F.when(~first, dt_s))
             .withColumn("speed_kmh", F.when(F.col("dt_s") > 0, F.col("distance_km") / (F.col("dt_s") / 3600.0)))
             .withColumn("gap_ms", F.when(~first, F.col("timestamp") - F.col("prev_ts"))))


def movement_legs(gps: DataFrame, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """For every fix: distance, time gap and speed from the previous fix."""
    h = with_history(fixes(gps), 1, 0, split)
    return own_rows(h).select("seq", "user_id", "timestamp", "prev_seq", "distance_km", "dt_s", "speed_kmh")


def update_rate_column(h: DataFrame) -> DataFrame:
    """``updates_in_window``: earlier fixes whose 10 s bucket lies in the five
    buckets before this fix's bucket or in its own bucket. Needs a history
    laid out with at least 60 s of time look-back."""
    h = h.withColumn("_bucket", F.floor(F.col("timestamp") / BUCKET_MS).cast("long"))
    before = (F.count(F.lit(1)).over(
        history_window(KEY, ["_bucket"]).rangeBetween(-5, -1)))
    same_bucket_earlier = F.row_number().over(
        Window.partitionBy(KEY, "_part", "_bucket").orderBy(*ORDER)) - 1
    return h.withColumn("updates_in_window", (F.coalesce(before, F.lit(0)) + same_bucket_earlier).cast("long"))


def update_rate(gps: DataFrame, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    h = with_history(fixes(gps), 1, 60_000, split)
    h = update_rate_column(h)
    return own_rows(h).select("seq", "user_id", "timestamp", "updates_in_window")


def recent_locations(gps: DataFrame, n: int = 10, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Each player's last ``n`` fixes (n at most 100), oldest first.

    Two-phase top-n: the last n of every hot-key chunk first, then the last n
    of those candidates per player, so no single task sorts a hot player."""
    if not 1 <= n <= 100:
        raise ValueError("n must be between 1 and 100")
    fx = fixes(gps)
    newest_first = [F.desc("timestamp"), F.desc("seq")]
    h = ordered_history(fx, KEY, ORDER, 0, 0, split).where(~F.col("_halo"))
    cand = (h.withColumn("_r", F.row_number().over(Window.partitionBy(KEY, "_part").orderBy(*newest_first)))
             .where(F.col("_r") <= n))
    last = (cand.withColumn("_r", F.row_number().over(Window.partitionBy(KEY).orderBy(*newest_first)))
                .where(F.col("_r") <= n))
    pos = F.row_number().over(Window.partitionBy(KEY).orderBy(*ORDER))
    return last.select("user_id", "seq", "timestamp", "latitude", "longitude", pos.cast("int").alias("position"))
