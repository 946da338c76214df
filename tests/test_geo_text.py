"""Fixed-point coordinate text near zero and at the limits."""

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from waymark.functions.geo import fixed10


def test_ten_decimals_with_and_without_ansi(spark):
    values = [0.0, -0.0, 1e-10, -1.234e-7, 0.00000000005, 5.5, -180.0, 179.99999999995, 12.3456789012]
    want = [f"{Decimal(repr(v)).quantize(Decimal('1e-10'), ROUND_HALF_UP) + 0:f}" for v in values] + [None]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*values, None])], "i int, v double")
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            got = [r["t"] for r in rows.select("i", fixed10("v").alias("t")).orderBy(F.col("i")).collect()]
            assert got == want
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
