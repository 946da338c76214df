"""Writers: partitioned Parquet tables, JSON-lines extracts and catalog registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from waymark.operators.history import estimated_bytes

EVENT_PARTITIONS = ["year", "month", "day", "hour"]
METRIC_PARTITIONS = ["year", "month", "day"]


REBALANCE_MIN_BYTES = 1 << 30


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      rebalance_min_bytes: int = REBALANCE_MIN_BYTES, replace_all: bool = False) -> None:
    """Write Parquet partitioned by ``partition_cols``, replacing only the
    partitions present in ``df`` (dynamic overwrite), so rerunning one day
    leaves every other day untouched; ``replace_all`` replaces the whole
    table instead, which commits faster when every partition is rewritten.

    Large inputs are rebalanced on the partition columns: adaptive execution
    groups each folder's rows into few tasks, merges small groups and splits
    oversized ones, so a busy hour is not written by a single task and files
    are neither tiny nor huge. Inputs the optimizer estimates below
    ``rebalance_min_bytes`` are hash-partitioned on the folder columns
    instead, which writes their many small folders in parallel."""
    laid_out = (df.hint("rebalance", *partition_cols) if estimated_bytes(df) >= rebalance_min_bytes
                else df.repartition(*partition_cols))
    (laid_out.write.mode("overwrite")
       .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
       .partitionBy(*partition_cols)
       .parquet(path))


def _day_folder(path: str, day: str) -> str:
    year, month, date = (int(part) for part in day.split("-"))
    return f"{path}/year={year}/month={month}/day={date}"


def write_day(df: DataFrame, path: str, day: str, by_hour: bool = False) -> DataFrame:
    """Replace one day's folder of a table partitioned by year, month and day
    (and hour), and return the day as written. Hours that ``df`` no longer has
    go with it; other days stay untouched."""
    rows = df.drop(*METRIC_PARTITIONS)
    rows = rows.hint("rebalance", "hour") if by_hour else rows
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (writer.partitionBy("hour") if by_hour else writer).parquet(_day_folder(path, day))
    return read_day(df.sparkSession, path, day, df.schema)


def read_day(spark: SparkSession, path: str, day: str, schema: StructType) -> DataFrame:
    """One day of a table that ``write_day`` wrote; other days are not listed.
    The schema is given, since a day without rows has no files to take it from."""
    day_rows = spark.read.schema(schema).option("basePath", path).parquet(_day_folder(path, day))
    return day_rows.select(*schema.fieldNames())


def write_json_lines(df: DataFrame, path: str, max_files: int, name: str = "rows") -> int:
    """Write ``df`` as JSON lines into at most ``max_files`` files, replacing
    the folder, and return the number of lines written.

    The count is an observed metric of the write itself: no second pass."""
    obs = Observation(f"{name}_written")
    (df.observe(obs, F.count(F.lit(1)).alias("n"))
       .repartition(max_files)
       .write.mode("overwrite").json(path))
    return int(obs.get.get("n", 0))


def register_partitioned_table(spark: SparkSession, name: str, path: str, schema_ddl: str,
                               partition_cols: list[str]) -> DataFrame:
    """Register Parquet files at ``path`` as an external partitioned table and
    discover all of its partitions."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet "
        f"PARTITIONED BY ({', '.join(partition_cols)}) LOCATION '{path}'")
    # Discovery needs the partition folders, not per-folder file statistics,
    # whose gathering would run one task per folder.
    previous = spark.conf.get("spark.sql.gatherFastStats", "true")
    spark.conf.set("spark.sql.gatherFastStats", "false")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    finally:
        spark.conf.set("spark.sql.gatherFastStats", previous)
    return spark.table(name)
