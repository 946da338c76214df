"""Access to the raw tables kept as Parquet under one folder (``<dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waymark.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def ensure_utc(spark: SparkSession) -> None:
    """Every calendar value here (date parts, day and hour buckets, UTC
    midnights) is defined in UTC, so the session time zone is pinned to it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table. Tables with a declared schema are read with it, so
    column types never depend on what a file happens to contain."""
    ensure_utc(spark)
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Path of one stored table usable as a file-stream source: a glob that
    matches exactly that table's file (stream sources need a directory or a
    pattern, not a bare file)."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"
