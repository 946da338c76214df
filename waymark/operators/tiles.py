"""Map tiles and exploration records.

Tiles are Web Mercator cells at zoom 17. A player's first fix in a tile is a
first visit unless the player already holds that tile; explored-point
records, tile claims and the zoom pyramid derive from first visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.functions import geo

TILE = ["tile_x", "tile_y", "tile_z"]
USER_TILE = ["user_id"] + TILE
PYRAMID_ZOOMS = (2, 21)


def assign_tiles(points: DataFrame, zoom: int = geo.DEFAULT_ZOOM, lat: str = "latitude",
                 lng: str = "longitude") -> DataFrame:
    """Adds ``tile_x, tile_y, tile_z, tile_id`` for each row's position."""
    return (points.withColumn("tile_x", geo.tile_x(lng, zoom))
                  .withColumn("tile_y", geo.tile_y(lat, zoom))
                  .withColumn("tile_z", F.lit(zoom).cast("int"))
                  .withColumn("tile_id", geo.tile_id("tile_x", "tile_y", "tile_z")))


def with_anchor(tiles: DataFrame, true_center: bool = False) -> DataFrame:
    """Adds ``anchor_lat, anchor_lng``: the point halfway down each tile's
    west edge (mid-height, not the centre), which is where stored explored
    points sit; ``true_center`` moves the longitude to the tile's middle."""
    return (tiles.withColumn("anchor_lat", geo.anchor_lat("tile_y", "tile_z"))
                 .withColumn("anchor_lng", geo.anchor_lng("tile_x", "tile_z", true_center)))


def snap_to_tiles(tiled: DataFrame, true_center: bool = False) -> DataFrame:
    """One row per distinct tile with its anchor point."""
    return with_anchor(tiled.select(*TILE).distinct(), true_center)


def classify_tile_visits(tiled_fixes: DataFrame, known_tiles: DataFrame) -> DataFrame:
    """Marks each fix ``first_visit`` unless the player already holds its tile
    (in ``known_tiles``) or an earlier fix of the player has it.

    The earliest fix per player and tile comes from an aggregation (partial
    aggregation collapses a tile a device sits on for hours before any
    shuffle); tiles already held are removed with an anti-join of one row per
    key on each side; fixes are then flagged by a join on their unique seq,
    which no key can skew."""
    held = known_tiles.select(*USER_TILE).distinct()
    earliest = (tiled_fixes.groupBy(*USER_TILE)
                .agg(F.min(F.struct("timestamp", "seq")).alias("_first"))
                .join(held, on=USER_TILE, how="left_anti")
                .select(F.col("_first.seq").alias("seq"), F.lit(True).alias("_new")))
    return (tiled_fixes.join(earliest, on="seq", how="left")
            .withColumn("first_visit", F.coalesce(F.col("_new"), F.lit(False)))
            .drop("_new"))


def first_visits(tiled_fixes: DataFrame, known_tiles: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The first visits alone: per player and tile not yet held, the earliest fix's
    ``timestamp`` and ``seq`` and its columns ``keep``, straight from the aggregation."""
    held = known_tiles.select(*USER_TILE).distinct()
    return (tiled_fixes.groupBy(*USER_TILE).agg(F.min(F.struct("timestamp", "seq", *keep)).alias("_first"))
            .join(held, on=USER_TILE, how="left_anti").select(*USER_TILE, "_first.*"))


def explored_tiles(first_visits: DataFrame, zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Explored-point records: tile, anchor as 10-decimal text, zoom, epoch seconds."""
    a = with_anchor(first_visits)
    return a.select("seq", "user_id", *TILE, geo.fixed10("anchor_lat").alias("lat"),
                    geo.fixed10("anchor_lng").alias("lng"), F.lit(zoom).cast("int").alias("zoom_level"),
                    F.floor(F.col("timestamp") / 1000).cast("bigint").alias("date"))


def settle_claims(claims: DataFrame, visits: DataFrame, risky: DataFrame) -> DataFrame:
    """Who holds each claimed tile once visits by ``risky`` fixes (``seq``) don't count.

    The player's first visit that counts holds the tile: that of the claim (``upheld``),
    a later one (``replaced``), or none (``revoked``)."""
    clean = visits.join(risky, "seq", "left_anti").groupBy(*USER_TILE).agg(F.min(F.struct("timestamp", "seq")).alias("_holder"))
    held = claims.select("seq", *USER_TILE).join(clean, USER_TILE, "left")
    outcome = (F.when(F.col("_holder").isNull(), "revoked").when(F.col("_holder.seq") == F.col("seq"), "upheld")
               .otherwise("replaced"))
    return held.select("seq", *USER_TILE, outcome.alias("outcome"), F.col("_holder.seq").alias("holder_seq"),
                       F.col("_holder.timestamp").alias("held_since"))


def merge_explored_tiles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Idempotent merge: one row per player and tile; an existing row wins,
    otherwise the incoming row with the smallest date (exact repeats collapse)."""
    ex = existing.select(*USER_TILE, "lat", "lng", "date", F.lit("explored").alias("source"),
                         F.lit(0).alias("_rank"))
    inc = (incoming.select(*USER_TILE, "lat", "lng", "date").distinct()
           .select("*", F.lit("imported").alias("source"), F.lit(1).alias("_rank")))
    both = ex.unionByName(inc)
    best = F.min_by(F.struct("lat", "lng", "date", "source"),
                    F.struct("_rank", "date", "lat", "lng"))
    return (both.groupBy(*USER_TILE).agg(best.alias("_w"))
                .select(*USER_TILE, "_w.lat", "_w.lng", "_w.date", "_w.source"))


def explored_counts(merged: DataFrame) -> DataFrame:
    return merged.groupBy("user_id").agg(F.count(F.lit(1)).alias("explored_points"))


def tile_pyramid(merged: DataFrame, base_zoom: int = geo.DEFAULT_ZOOM) -> DataFrame:
    """Each player's tiles projected to zooms 2..21 in integer arithmetic;
    each ``z-x-y`` key once per player with the smallest date.

    Coarser zooms shift right; finer zooms pick one descendant: column
    ``x << d`` and row ``(2y + 1) << (d - 1)``."""
    z = F.explode(F.sequence(F.lit(PYRAMID_ZOOMS[0]), F.lit(PYRAMID_ZOOMS[1]))).alias("zoom")
    p = merged.select("user_id", F.col("tile_x").cast("long").alias("x"),
                      F.col("tile_y").cast("long").alias("y"), "date", z)
    d = f"(zoom - {int(base_zoom)})"
    px = F.expr(f"CASE WHEN {d} <= 0 THEN shiftright(x, -{d}) ELSE shiftleft(x, {d}) END")
    py = F.expr(f"CASE WHEN {d} <= 0 THEN shiftright(y, -{d}) ELSE shiftleft(2 * y + 1, {d} - 1) END")
    p = p.select("user_id", F.col("zoom").cast("int").alias("zoom"), px.alias("tile_x"),
                 py.alias("tile_y"), "date")
    level = F.concat_ws("-", F.col("zoom").cast("string"), F.col("tile_x").cast("string"),
                        F.col("tile_y").cast("string"))
    return (p.groupBy("user_id", "zoom", "tile_x", "tile_y").agg(F.min("date").alias("date"))
             .select("user_id", level.alias("level_xy"), "zoom", "tile_x", "tile_y", "date"))
