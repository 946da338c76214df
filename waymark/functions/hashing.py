"""The device's experiment hash as Column arithmetic.

For a string s the hash folds its UTF-16 code units as ``h = 31 * h + unit``
wrapped to signed 32 bits (Java's ``String.hashCode``), then takes the
absolute value as a 64-bit integer. Arithmetic stays in bigint modulo 2^32,
so nothing overflows under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOD32 = 1 << 32


def utf16_units(text: str) -> list[int]:
    raw = text.encode("utf-16-be")
    return [int.from_bytes(raw[i:i + 2], "big") for i in range(0, len(raw), 2)]


def string_hash_unsigned(text: str) -> int:
    """Unsigned 32-bit fold of ``text`` (driver-side, for constants)."""
    h = 0
    for unit in utf16_units(text):
        h = (31 * h + unit) % MOD32
    return h


def signed_abs(h_unsigned: int) -> int:
    """abs() of the signed 32-bit value, as a 64-bit integer."""
    return abs(h_unsigned - MOD32 if h_unsigned >= (1 << 31) else h_unsigned)


def string_hash_unsigned_col(c: Column) -> Column:
    """Unsigned 32-bit fold of a string column's UTF-16 code units."""
    hexed = F.hex(F.encode(c, "UTF-16BE"))
    units = F.length(hexed) / 4
    idx = F.sequence(F.lit(0), (units - 1).cast("int"))
    folded = F.aggregate(
        idx, F.lit(0).cast("bigint"),
        lambda acc, i: (acc * 31 + F.conv(F.substring(hexed, i * 4 + 1, 4), 16, 10).cast("bigint")) % MOD32)
    return F.when(F.length(hexed) == 0, F.lit(0).cast("bigint")).otherwise(folded)


def hash_scale_col(c: Column) -> Column:
    """31 to the power of a string's length in UTF-16 code units, modulo 2^32."""
    units = F.array_repeat(F.lit(31), (F.length(F.encode(c, "UTF-16BE")) / 2).cast("int"))
    return F.aggregate(units, F.lit(1).cast("bigint"), lambda acc, base: acc * base % MOD32)


def concat_hash_col(head: Column, tail: Column, tail_scale: Column) -> Column:
    """Hash of two strings in a row from their unsigned hashes and the second one's
    :func:`hash_scale_col`, as ``abs(signed32)`` in bigint: h(a + b) = h(a) * 31^len(b) + h(b)
    mod 2^32. The factor is split in halves, so that no product overflows 64 bits."""
    low, high = tail_scale % (1 << 16), F.shiftright(tail_scale, 16)
    product = (head * low) % MOD32 + ((head * high) % (1 << 16)) * (1 << 16)
    h = (product + tail) % MOD32
    return F.when(h >= (1 << 31), F.lit(MOD32) - h).otherwise(h)
