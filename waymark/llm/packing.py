"""Best-fit packing of documents into fixed-length training sequences.

Minimum bin slack: each sequence takes the fullest feasible combination of the
lengths still available, found by subset sums over a bitset. Lengths are bounded
by the sequence length, so the search works on their histogram and every found
combination is used as often as its lengths last. The plan therefore stays small
at any corpus size; pieces find their places in it by their rank among equals.
If the documents have a training order, equal lengths are ranked by it and the
sequences are numbered by the mean place of their tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waymark.llm.tables import running_total, spread, stored
from waymark.llm.tokens import encoder

SEQUENCE = 1024
END_OF_TEXT = 2
FILE_ROWS = 1 << 33  # places of one stored file


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths with the largest sum up to ``room``.

    Bit s of a stage's set says that the sum s can be reached with the lengths so
    far, longest first; going back through the stages gives the combination.
    """
    fits = (1 << (room + 1)) - 1
    stages = [1]
    for length in (lengths := sorted((n for n in available if n <= room), reverse=True)):
        reach, left, step = stages[-1], min(available[length], room // length), 1
        while left:  # doubling steps cover every number of repeats
            take = min(step, left)
            reach |= reach << (take * length) & fits
            left, step = left - take, step * 2
        stages.append(reach)
        if reach >> room:
            break
    total, chosen = stages[-1].bit_length() - 1, {}
    for k in range(len(stages) - 1, 0, -1):
        while not stages[k - 1] >> total & 1:
            chosen[lengths[k - 1]] = chosen.get(lengths[k - 1], 0) + 1
            total -= lengths[k - 1]
    return chosen


def plan_sequences(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int, int]]:
    """Rows ``(length, first_rank, times, per_sequence, first_sequence, offset)``.

    ``counts`` has the number of pieces of each length. A row places
    ``times * per_sequence`` pieces of that length, counted from ``first_rank``.
    """
    left, placed, sequence, plan = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        longest = max(left)
        left[longest] -= 1  # every sequence takes the longest piece left
        rest = {n: c for n, c in left.items() if c}
        left[longest] += 1
        combination = fullest(rest, size - longest)
        combination[longest] = combination.get(longest, 0) + 1
        times, offset = min(left[n] // k for n, k in combination.items()), 0
        for n, k in sorted(combination.items(), reverse=True):
            plan.append((n, placed[n], times, k, sequence, offset))
            placed[n] += times * k
            left[n] -= times * k
            offset += n * k
            if not left[n]:
                del left[n]
        sequence += times
    return plan


def with_place(docs: DataFrame, *columns: str, name: str = "place") -> DataFrame:
    """``columns`` and each row's place in the order in which ``docs``, a table read from Parquet files, was written."""
    file = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1).cast("long")
    return docs.select(*columns, (file * FILE_ROWS + F.col("_metadata.row_index")).alias(name))


def token_pieces(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                 size: int = SEQUENCE, with_ids: bool = False, place: str | None = None) -> DataFrame:
    """Documents as token pieces of at most ``size``: ``doc_id, piece, start, length, ids_crc32[, ids][, place]``.

    A document is its tokens and the end-of-text id; a null or empty one is that id
    alone. Longer ones are cut into full pieces, of which the first may be shorter.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(vocabulary)
        for batch in batches:
            rows, pending = [], 0
            for key, content, at in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("place").to_pylist()):
                ids = np.array((tokens.ids(content.as_py()) if content.is_valid else []) + [END_OF_TEXT], "<u4")
                ends = range(len(ids) - (len(ids) - 1) // size * size, len(ids) + 1, size)
                for piece, end in enumerate(ends):
                    start = max(0, end - size)
                    part = ids[start:end]
                    rows.append((key, piece, start, len(part), zlib.crc32(part.tobytes()),
                                 *[part] * with_ids, at))
                    pending += len(part) if with_ids else 1
                if pending > 1_000_000:
                    yield made(rows)
                    rows, pending = [], 0
            yield made(rows)

    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
             ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids + [("place", pa.int64())] * bool(place)

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(kinds)],
                                          [name for name, _ in kinds])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids + ", place long" * bool(place)
    at = F.col(place) if place else F.lit(None)
    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                       at.cast("long").alias("place")).mapInArrow(cut, schema)


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to token pieces; sequences are filled without gaps.

    ``pieces`` should be a stored table, since it is read more than once. Equal rows
    are placed one by one like any others; no rows give an empty result. A column
    ``place`` orders the sequences and is not returned.
    """
    ordered = "place" in pieces.columns
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``size`` rows
    plan = spark.createDataFrame(plan_sequences(counts, size), "_length long, _first long, _times long, _each long, "
                                                               "_sequence long, _offset long")
    slice_ = F.floor(F.col("place") / FILE_ROWS) if ordered else F.pmod(F.xxhash64("doc_id", "piece"), F.lit(spread(pieces)))
    ranked = running_total(pieces.withColumn("_slice", slice_).withColumn("_one", F.lit(1)), "length", "_slice",
                           ["place"] * ordered + ["doc_id", "piece"], "_one", "_rank")
    place = F.col("_rank") - F.col("_first")
    spot = (F.col("length") == F.col("_length")) & (place >= 0) & (place < F.col("_times") * F.col("_each"))
    placed = (ranked.join(F.broadcast(plan), spot)  # a few thousand rows at any corpus size
            .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each")))
            .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length"))
            .select(*pieces.columns, "sequence_id", "offset"))
    return _in_order(stored(placed, "placed")) if ordered else placed


def _in_order(placed: DataFrame) -> DataFrame:
    """Number the sequences anew by the mean ``place`` of their tokens."""
    means = placed.groupBy(F.col("sequence_id").alias("_old")).agg((F.sum(F.col("place").cast("double") * F.col("length")) / F.sum("length")).alias("_mean")).select(
        "*", F.floor(F.col("_mean") / FILE_ROWS).alias("_slice"), F.lit(1).alias("_one"), F.lit(0).alias("_all"))
    numbers = running_total(means, "_all", "_slice", ["_mean", "_old"], "_one", "_new").select("_old", "_new")
    return (placed.join(numbers, F.col("sequence_id") == F.col("_old"))
            .withColumn("sequence_id", F.col("_new")).drop("_old", "_new", "place"))


def pack_documents(docs: DataFrame, vocabulary: str, doc_id: str = "doc_id", text: str = "text",
                   size: int = SEQUENCE, with_ids: bool = False, place: str | None = None) -> DataFrame:
    """Tokenise, cut and place all documents; see ``token_pieces`` and ``pack``.

    Token ids stay in the stored pieces until all places are known.
    """
    pieces = token_pieces(docs, vocabulary, doc_id, text, size, with_ids, place)
    if not with_ids:
        return pack(stored(pieces, "pieces"), size)
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    placed = pack(pieces.drop("ids"), size).withColumnRenamed("_row", "_placed")
    return placed.join(pieces.select("_row", "ids"), F.col("_placed") == F.col("_row")).drop("_placed", "_row")
