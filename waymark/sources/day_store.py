"""Tables stored by day, of which any days can be replaced together in one step.

A run writes its days into folders of its own, ``<table>/run=<run>/event_date=<day>``.
A small list then names the run that each day is read from. Lists are numbered, and
renaming a finished one into place is the only step that readers notice: they see all
tables as they were before it or as they are after it, wherever a run stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _hadoop(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _matches(spark: SparkSession, pattern: str) -> list[str]:
    path, files = _hadoop(spark, pattern)
    return [f.getPath().toString() for f in files.globStatus(path) or []]


def current_days(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    """The number of the latest list, 0 if there is none, and the run of each day in it."""
    numbers = [int(path.rsplit("=", 1)[1]) for path in _matches(spark, f"{root}/lists/number=*")]
    if not numbers:
        return 0, {}
    rows = spark.read.schema("day string, run string").parquet(f"{root}/lists/number={max(numbers)}").collect()
    return max(numbers), {r["day"]: r["run"] for r in rows}


def write_days(rows: DataFrame, root: str, table: str, run: str, files: int | None = None) -> None:
    """Write ``rows``, which have their ``event_date``, as days of ``run``; readers don't see them yet.

    With ``files`` they become JSON lines in at most so many files a day."""
    if files is None:
        rows.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(f"{root}/{table}/run={run}")
    else:
        part = F.pmod(F.xxhash64(*[c for c, kind in rows.dtypes if not kind.startswith("map")]), F.lit(files))
        rows.repartition("event_date", part).write.mode("overwrite").partitionBy("event_date").json(f"{root}/{table}/run={run}")


def switch_days(spark: SparkSession, root: str, days: list[str], run: str) -> None:
    """Let readers see ``days`` as ``run`` wrote them, in all tables at once.

    If another run has switched days meanwhile, this one fails and changes nothing."""
    number, runs = current_days(spark, root)
    new = f"{root}/lists/_new-{uuid.uuid4().hex}"
    listed = [(day, r) for day, r in sorted((runs | dict.fromkeys(days, run)).items())]
    spark.createDataFrame(listed, "day string, run string").coalesce(1).write.parquet(new)
    source, files = _hadoop(spark, new)
    target, _ = _hadoop(spark, f"{root}/lists/number={number + 1}")
    if files.exists(target) or not files.rename(source, target):
        raise RuntimeError(f"another run has replaced days of {root} at the same time")


def read_days(spark: SparkSession, root: str, table: str, schema: StructType, days: list[str] | None = None,
              run: str | None = None) -> DataFrame:
    """``days`` of a table, by default all, with their ``event_date``.

    ``run`` reads what that run has written, whether readers see it yet or not."""
    runs = current_days(spark, root)[1] if run is None else None
    paths = []
    for path in _matches(spark, f"{root}/{table}/run={run or '*'}/event_date=*"):
        own, day = path.rsplit("/run=", 1)[1].split("/event_date=")
        if (days is None or day in days) and (run or runs.get(day) == own):
            paths.append(path)
    full = StructType([*[f for f in schema.fields if f.name != "event_date"]]).add("event_date", "string")
    if not paths:
        return spark.createDataFrame([], full)
    read = spark.read.schema(StructType(full.fields).add("run", "string")).option("basePath", f"{root}/{table}")
    return read.parquet(*paths).select(*full.fieldNames())
