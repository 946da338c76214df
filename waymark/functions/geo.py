"""Great-circle distance and Web Mercator tile arithmetic as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
DEFAULT_ZOOM = 17
# Sine of latitude is clamped to this magnitude before the Mercator log.
MERCATOR_SIN_LIMIT = 0.9999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Haversine distance in km between two points given in degrees.

    The inner term is clamped to [0, 1] so rounding can never push asin
    outside its domain.
    """
    lat1, lon1, lat2, lon2 = map(_col, (lat1, lon1, lat2, lon2))
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def on_earth(lat, lng) -> Column:
    """Whether both are degrees that exist; false for null, NaN and infinite ones."""
    return F.coalesce(_col(lat).between(-90.0, 90.0) & _col(lng).between(-180.0, 180.0), F.lit(False))


def tile_x(lng, zoom: int | Column = DEFAULT_ZOOM) -> Column:
    """Web Mercator column index, null for impossible degrees; longitude 180 gives 2^zoom."""
    n = _pow2(zoom)
    return F.when(_col(lng).between(-180.0, 180.0), F.floor((F.lit(0.5) + _col(lng) / 360.0) * n).cast("int"))


def tile_y(lat, zoom: int | Column = DEFAULT_ZOOM) -> Column:
    """Web Mercator row index with the sine of latitude clamped to +-0.9999, null for impossible degrees."""
    n = _pow2(zoom)
    s = F.sin(F.radians(_col(lat)))
    s = F.least(F.greatest(s, F.lit(-MERCATOR_SIN_LIMIT)), F.lit(MERCATOR_SIN_LIMIT))
    merc = F.log((F.lit(1.0) + s) / (F.lit(1.0) - s)) / (4 * math.pi)
    return F.when(_col(lat).between(-90.0, 90.0), F.floor((F.lit(0.5) - merc) * n).cast("int"))


def tile_id(x, y, z) -> Column:
    """Tile id text 'x-y-z'."""
    return F.concat_ws("-", _col(x).cast("string"), _col(y).cast("string"), _col(z).cast("string"))


def anchor_lng(x, z, true_center: bool = False) -> Column:
    """Longitude of a tile's west edge (or of its centre)."""
    offset = 0.5 if true_center else 0.0
    return F.lit(360.0) * (_col(x) + offset) / _pow2(z) - 180.0


def anchor_lat(y, z) -> Column:
    """Latitude halfway down the tile (mid-height of its west edge)."""
    n = _pow2(z)
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - (F.lit(2.0) * _col(y) + 1.0) / n))))


def fixed10(c) -> Column:
    """Fixed-point text with exactly 10 decimals, rounded half away from zero.

    Built from the digits, since decimals near zero may print with an exponent."""
    value = _col(c).cast("decimal(14,10)")
    digits = F.concat(F.lit("0" * 10), F.abs(value * 10**10).cast("bigint").cast("string"))
    return F.concat(F.when(value < 0, "-").otherwise(""), F.regexp_replace(digits, r"^0*(\d+)(\d{10})$", "$1.$2"))


def _pow2(zoom) -> Column:
    if isinstance(zoom, int):
        return F.lit(float(2 ** zoom))
    return F.pow(F.lit(2.0), _col(zoom))
