"""Admission of GPS fixes before any device-side processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.functions.geo import on_earth

DEFAULT_ACCURACY_M = 50.0
# Regions are matched by the grid cells, so many degrees wide, that they touch.
GRID_DEG = 1.0


def _grid_cells(lo: str, hi: str) -> Column:
    return F.sequence(F.floor(F.col(lo) / GRID_DEG).cast("int"), F.floor(F.col(hi) / GRID_DEG).cast("int"))


def _grid_cell(degrees: str, most: int) -> Column:
    return F.when(F.col(degrees).between(-most, most), F.floor(F.col(degrees) / GRID_DEG).cast("int"))


def drop_blocked(fixes: DataFrame, regions: DataFrame) -> DataFrame:
    """Removes fixes inside any region box, bounds included."""
    cells = (regions.select("min_lat", "max_lat", "min_lng", "max_lng",
                            F.explode(_grid_cells("min_lat", "max_lat")).alias("_clat"))
             .select("*", F.explode(_grid_cells("min_lng", "max_lng")).alias("_clng")))
    keyed = fixes.select("*", _grid_cell("latitude", 90).alias("_clat"),
                         _grid_cell("longitude", 180).alias("_clng"))
    cond = ((keyed["_clat"] == cells["_clat"]) & (keyed["_clng"] == cells["_clng"])
            & (keyed["latitude"] >= cells["min_lat"]) & (keyed["latitude"] <= cells["max_lat"])
            & (keyed["longitude"] >= cells["min_lng"]) & (keyed["longitude"] <= cells["max_lng"]))
    return keyed.join(cells, cond, "left_anti").drop("_clat", "_clng")


def admit_fixes(gps: DataFrame, devices: DataFrame, regions: DataFrame) -> DataFrame:
    """Fixes with a possible position, from devices that did not refuse upload consent,
    outside blocked regions; missing or zero accuracy becomes 50 m."""
    cols = gps.columns
    fx = gps.where(on_earth("latitude", "longitude"))
    refused = devices.where(F.col("upload_consent") == F.lit(False)).select("device_id").distinct()
    fx = fx.join(refused, on="device_id", how="left_anti")
    fx = drop_blocked(fx, regions)
    acc = F.when(F.col("accuracy").isNull() | (F.col("accuracy") == 0), F.lit(DEFAULT_ACCURACY_M)) \
        .otherwise(F.col("accuracy"))
    return fx.select(*[acc.alias("accuracy") if c == "accuracy" else F.col(c) for c in cols])
