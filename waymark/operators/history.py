"""Per-key ordered history that stays balanced when one key is huge.

Trajectory rules look at each fix together with the same player's previous
fixes, which in Spark is a window partitioned by player. A single player id
can hold a large share of all rows (every signed-out player shares
``anonymous``), and a window partition is processed by one task. This module
lays rows out so that window functions stay exact while hot keys are split:

* Hot keys are found with one aggregation: keys holding more than
  ``min_hot_rows`` rows, at most ``max_hot_keys`` of them (the largest), so
  the list broadcast to executors has a fixed size bound. Every key holding
  more than 1/``max_hot_keys`` of all rows is necessarily in that list.
* A hot key's rows are cut into time chunks of about ``rows_per_chunk`` rows.
  Each chunk also receives a read-only *halo*: the ``lookback_rows`` rows
  that precede it in key order and every row in the ``lookback_ms`` before
  the chunk starts. Row frames up to ``lookback_rows`` back and time or
  bucket frames up to ``lookback_ms`` back therefore see exactly the rows
  they would see in one unsplit partition.
* Every row carries ``_g``, its 0-based position in the key's whole order,
  so "at least k earlier rows" conditions stay exact across chunks.

Windows over the result partition by ``(key, "_part")``; rows with
``_halo`` true only feed frames and are dropped afterwards (``own_rows``).
Keys that are not hot keep a single partition (``_part`` = -1) and no halo.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET_ALIGN_MS = 10_000


@dataclass(frozen=True)
class HotKeySplit:
    """When and how finely to split hot keys."""
    min_hot_rows: int = 2_000_000
    max_hot_keys: int = 1000
    rows_per_chunk: int = 500_000
    # Inputs estimated below this size skip the search: they cannot hold a
    # key large enough to matter, and the search would cost a job.
    min_input_bytes: int = 256 * 1024 * 1024
    enabled: bool = True


DEFAULT_SPLIT = HotKeySplit()
NO_SPLIT = HotKeySplit(enabled=False)


def find_hot_keys(df: DataFrame, key: str | list[str], time_col: str, split: HotKeySplit,
                  min_chunk_ms: int, skip_null_times: bool = False) -> DataFrame | None:
    """Hot keys with their chunk length in ms, or None when there are none.

    ``key`` is one column or several. The chunk length spreads a key's time
    span over enough chunks to hold about ``rows_per_chunk`` rows each; it is
    a multiple of 10 s and never shorter than ``min_chunk_ms`` (the longest
    time look-back). The result also carries ``_chunks``, an upper bound on
    the number of chunks of the key. With ``skip_null_times`` a key that has
    any row without a time is never reported hot."""
    if not split.enabled:
        return None
    if split.min_input_bytes > 0 and estimated_bytes(df) < split.min_input_bytes:
        return None
    keys = [key] if isinstance(key, str) else list(key)
    t = F.col(time_col)
    stats = (df.groupBy(*keys).agg(F.count(t).alias("n"), F.count(F.lit(1)).alias("rows"),
                                   F.min(t).alias("t0"), F.max(t).alias("t1"))
             .where((F.col("n") > split.min_hot_rows)
                    & (F.col("n") == F.col("rows") if skip_null_times else F.lit(True)))
             .orderBy(F.desc("n"), *keys).limit(split.max_hot_keys)
             .collect())
    if not stats:
        return None
    rows = []
    for r in stats:
        chunks = max(1, math.ceil(r["n"] / split.rows_per_chunk))
        span = int(r["t1"]) - int(r["t0"]) + 1
        chunk_ms = max(min_chunk_ms, BUCKET_ALIGN_MS, math.ceil(span / chunks))
        chunk_ms = int(math.ceil(chunk_ms / BUCKET_ALIGN_MS) * BUCKET_ALIGN_MS)
        rows.append((*[r[k] for k in keys], chunk_ms, math.ceil(span / chunk_ms) + 1))
    schema = StructType([df.schema[k] for k in keys]
                        + [StructField("_chunk_ms", LongType()), StructField("_chunks", LongType())])
    return df.sparkSession.createDataFrame(rows, schema)


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job runs); a
    very large number when no estimate is available."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size) if isinstance(size, int) else int(size.toString())
    except Exception:
        return 1 << 62


def ordered_history(df: DataFrame, key: str, order_cols: list[str], lookback_rows: int,
                    lookback_ms: int = 0, split: HotKeySplit = DEFAULT_SPLIT) -> DataFrame:
    """Lay ``df`` out for exact look-back windows; see the module docstring.

    ``order_cols[0]`` must be the epoch-millisecond time column, non-null."""
    time_col = order_cols[0]
    hot = find_hot_keys(df, key, time_col, split, lookback_ms)
    cols = df.columns
    if hot is None:
        return df.select(*cols, F.lit(-1).cast("long").alias("_part"),
                         F.lit(False).alias("_halo"), F.lit(None).cast("long").alias("_g"))

    hot = F.broadcast(hot)
    cold = (df.join(hot, on=key, how="left_anti")
            .select(*cols, F.lit(-1).cast("long").alias("_part"),
                    F.lit(False).alias("_halo"), F.lit(None).cast("long").alias("_g")))

    h = df.join(hot, on=key, how="inner")
    h = h.withColumn("_chunk", F.floor(F.col(time_col) / F.col("_chunk_ms")).cast("long"))
    in_chunk = Window.partitionBy(key, "_chunk").orderBy(*order_cols)
    h = (h.withColumn("_li", F.row_number().over(in_chunk) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(key, "_chunk"))))
    by_chunk = Window.partitionBy(key).orderBy("_chunk")
    chunks = (h.select(key, "_chunk", "_n").distinct()
              .withColumn("_cum", F.coalesce(F.sum("_n").over(
                  by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("long"))
              .withColumn("_rank", F.row_number().over(by_chunk)))
    h = h.join(chunks.select(key, "_chunk", "_cum", "_rank"), on=[key, "_chunk"])
    h = h.withColumn("_g", F.col("_cum") + F.col("_li"))
    own = h.select(*cols, F.col("_chunk").alias("_part"), F.lit(False).alias("_halo"), "_g")

    from_end = F.col("_n") - F.col("_li")          # 1 for a chunk's last row
    next_start = (F.col("_chunk") + 1) * F.col("_chunk_ms")
    in_time_halo = F.col(time_col) >= next_start - F.lit(lookback_ms)
    halo_parts = []
    if lookback_rows > 0:
        # A row is among the lookback_rows rows preceding chunk rank r+j only
        # if it is within lookback_rows of its own chunk's end; j is bounded
        # because every chunk holds at least one row.
        cand = h.where(from_end <= lookback_rows)
        cand = cand.withColumn("_j", F.explode(F.sequence(F.lit(1), F.lit(lookback_rows) - from_end + 1)))
        targets = chunks.select(key, F.col("_rank").alias("_trank"), F.col("_chunk").alias("_tchunk"),
                                F.col("_cum").alias("_tcum"))
        cand = (cand.withColumn("_trank", F.col("_rank") + F.col("_j"))
                .join(targets, on=[key, "_trank"])
                .where(F.col("_tcum") <= F.col("_g") + lookback_rows))
        if lookback_ms > 0:
            cand = cand.where(~((F.col("_tchunk") == F.col("_chunk") + 1) & in_time_halo))
        halo_parts.append(cand.select(*cols, F.col("_tchunk").alias("_part"),
                                      F.lit(True).alias("_halo"), "_g"))
    if lookback_ms > 0:
        timed = h.where(in_time_halo)
        halo_parts.append(timed.select(*cols, (F.col("_chunk") + 1).alias("_part"),
                                       F.lit(True).alias("_halo"), "_g"))
    out = cold.unionByName(own)
    for part in halo_parts:
        out = out.unionByName(part)
    return out


def history_window(key: str, order_cols: list[str]):
    """Window over a laid-out history, in key order."""
    return Window.partitionBy(key, "_part").orderBy(*order_cols)


def position(key: str, order_cols: list[str]) -> Column:
    """0-based position of a row in its key's whole order."""
    return F.coalesce(F.col("_g"), F.row_number().over(history_window(key, order_cols)) - 1)


def own_rows(df: DataFrame) -> DataFrame:
    """Drop halo rows and layout columns."""
    return df.where(~F.col("_halo")).drop("_part", "_halo", "_g")
