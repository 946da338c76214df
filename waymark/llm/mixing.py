"""Mixing sources to target weights along a training run.

Each source has a weight that changes linearly from the start of training to its
end. The mean weight sets how many words a source contributes; the schedule sets
when. A source's documents lie in a fixed hash order, in 1,024 slices whose sizes
add up to its cumulative demand. Inverting the integral of the schedule turns a
document's place in that demand into its training position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waymark.llm.tables import WORD, stored

SLICES = 1024
MOST_REPEATS = 3  # no source is repeated more often than this


def targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target``: the words that each source should contribute.

    All sizes together are shared out by ``weight``. A source gets at most ``most``
    times its ``source_size``; what it can't take is shared by the others. With the
    sources in order of the level at which they fill up, the final level is the
    highest of those reached when the first ones are full.
    """
    full = (F.col("source_size") * most).cast("double")
    order = Window.orderBy(full / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(earlier), F.lit(0.0)))
             / F.sum("weight").over(onward))
    return (sources.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
            .withColumn("target", F.least(full, F.col("_level") * F.col("weight"))).drop("_level"))


def _filled(slices: Column, room: Column) -> Column:
    """The numbers of the slices taken, in order, whenever the next one still fits."""
    start = F.struct(room.alias("room"), F.array().cast("array<int>").alias("taken"))
    return F.aggregate(slices, start, lambda acc, s: F.when(
        s["words"] <= acc["room"],
        F.struct((acc["room"] - s["words"]).alias("room"), F.array_append(acc["taken"], s["slice"]).alias("taken")),
    ).otherwise(acc), lambda acc: acc["taken"])


def _position(share: Column, first: Column, last: Column) -> Column:
    """Time in 0..1 by which ``share`` of a linear schedule's area is used up."""
    area = share * (first + last) / 2
    root = F.sqrt(F.greatest(first * first + 2 * (last - first) * area, F.lit(0.0)))
    return F.least(F.coalesce(F.try_divide(2 * area, first + root), F.lit(0.0)), F.lit(1.0))


def plan_mix(docs: DataFrame, schedule: DataFrame, doc_id: str = "doc_id", text: str = "text",
             source: str = "source", most: int = MOST_REPEATS) -> DataFrame:
    """The input rows as ``doc`` with what the mix does with them.

    ``schedule`` has a row per source: ``source, first_weight, last_weight`` (above 0).
    Adds ``size`` (words; a null text has none), ``source_size``, ``target``, ``copies``
    and ``positions``, one training position for each copy. A null source is a source
    of its own; one without a schedule row is left out. Equal rows are treated alike,
    and reruns agree.
    """
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD)).cast("long")
    rows = docs.select(F.struct("*").alias("doc"), F.col(source).alias("_of"), size.alias("size"),
                       F.xxhash64(F.col(doc_id), F.length(text)).alias("_hash"))
    rows = rows.withColumn("_slice", F.pmod("_hash", F.lit(SLICES)).cast("int"))
    sizes = stored(rows.groupBy("_of", "_slice").agg(F.sum("size").alias("words")), "source-sizes")

    slices = F.sort_array(F.collect_list(F.struct(F.col("_slice").alias("slice"), "words")))  # at most SLICES
    sources = sizes.groupBy(F.col("_of").alias("source")).agg(F.sum("words").alias("source_size"), slices.alias("slices"))
    weights = schedule.select(F.col("source").alias("_source"), F.col("first_weight").cast("double").alias("first"),
                              F.col("last_weight").cast("double").alias("last"))
    sources = sources.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    sources = targets(sources.withColumn("weight", (F.col("first") + F.col("last")) / 2), most)
    whole = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    sources = sources.withColumn("whole", whole).withColumn("rest", F.col("target") - whole * F.col("source_size"))
    sources = sources.withColumn("taken", _filled(F.col("slices"), F.col("rest")))

    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    demand = (sources.select("*", F.inline("slices")).drop("slices")
              .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
              .withColumn("extra", F.array_contains("taken", F.col("slice")).cast("int")).drop("taken"))
    placed = rows.join(demand, F.col("_of").eqNullSafe(F.col("source")) & (F.col("_slice") == F.col("slice")))
    # inside its slice a document lies where the rest of its hash puts it
    inside = F.pmod(F.shiftright("_hash", 10), F.lit(1 << 20)) / F.lit(1 << 20)
    place = F.coalesce(F.try_divide(F.col("before") + inside * F.col("words"), F.col("source_size")), inside)
    copies = F.least(F.col("whole") + F.col("extra"), F.lit(most))  # texts without words fit in once too often
    # whole rounds take a source's full size each, the last one only the rest
    used = lambda k: F.when(k < F.col("whole"), (k + place) * F.col("source_size")).otherwise(
        F.col("whole") * F.col("source_size") + place * F.col("rest"))
    share = lambda k: F.coalesce(F.try_divide(used(k), F.col("target")), place)
    numbers = F.filter(F.sequence(F.lit(0), F.lit(most)), lambda k: k < copies)
    return placed.select("doc", "size", "source_size", "target", copies.alias("copies"), F.transform(
        numbers, lambda k: _position(share(k), F.col("first"), F.col("last"))).alias("positions"))


def mix(docs: DataFrame, schedule: DataFrame, **columns: str) -> DataFrame:
    """The documents as training reads them: repeated or left out, sorted by position."""
    placed = plan_mix(docs, schedule, **columns)
    return (placed.select("doc", F.explode("positions").alias("_position"))
            .orderBy("_position").select("doc.*"))


def rotating_schedule(docs: DataFrame, source: str = "source") -> DataFrame:
    """Mean weights 1, 2, 3, repeating, over the sources by code point, null last.

    Weight 1 stays level, 2 rises during training and 3 falls.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    return docs.select(F.col(source).alias("source")).distinct().select(
        "source", F.when(number == 1, 1.0).when(number == 2, 1.0).otherwise(4.0).alias("first_weight"),
        F.when(number == 1, 1.0).when(number == 2, 3.0).otherwise(2.0).alias("last_weight"))
