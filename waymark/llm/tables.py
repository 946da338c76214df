"""Shared steps of the corpus operators: stored intermediates and running totals."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waymark.session import shared_root

# Words are runs of characters other than space, tab, line feed, vertical tab,
# form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
BITMAP_BITS = 27
BLANKS = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run below the cluster's shared folder."""
    return f"{shared_root(spark)}/waymark/{job}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, job: str) -> DataFrame:
    """Write ``rows`` once to shared storage and read them back.

    Later steps then neither recompute nor depend on the executors that made
    the rows.
    """
    spark = rows.sparkSession
    path = run_folder(spark, job)
    rows.write.parquet(path)
    spark.sparkContext._jvm.System.gc()  # shuffle files go once nothing refers to them
    table = spark.read.schema(rows.schema).parquet(path)
    vars(table)["_stored_at"] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` wrote in this run, when nothing reads them any more."""
    for table in tables:
        spark = table.sparkSession
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(vars(table).pop("_stored_at"))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def bitmap(rows: DataFrame, key: str) -> np.ndarray:
    """Which values the first ``BITMAP_BITS`` bits of ``key`` take: always 16 MiB, however many rows there are."""
    place = F.shiftrightunsigned(key, 64 - BITMAP_BITS) + 1
    blocks = rows.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros((1 << BITMAP_BITS) // 8, np.uint8)
    for block, part in blocks:
        bits[(block - 1) * len(part):block * len(part)] = np.frombuffer(part, np.uint8)
    return bits


def in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit key may be in a :func:`bitmap`; false means that it isn't."""
    at = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def spread(rows: DataFrame) -> int:
    """Number of slices that large groups are cut into: one per shuffle partition."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_total(rows: DataFrame, key: str, slice_: str, order: list[str | Column], value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same ``key``.

    Rows come in the order of ``slice_``, then of ``order``. Only the totals of
    the slices meet in one place, so a key that holds most rows is still summed
    by many tasks. ``key`` may be null; ``slice_`` and ``value`` may not.
    """
    totals = rows.groupBy(F.col(key).alias("_total_key"), F.col(slice_).alias("_total_slice")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_total_key").orderBy("_total_slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_total_key", "_total_slice", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    inside = rows.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    joined = inside.join(totals, F.col(key).eqNullSafe(F.col("_total_key")) & (F.col(slice_) == F.col("_total_slice")))
    return joined.withColumn(name, F.col("_before") + F.col("_within")).drop("_total_key", "_total_slice", "_before", "_within")
