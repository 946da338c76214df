"""Upload bodies received from devices: batches of events or single urgent
events, unpacked into one raw event row each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.schemas import ENVELOPE_COLUMNS, EVENT_ENVELOPE
from waymark.sources.stream_records import allow_repeated_keys, last_of_each_key

TEXT_MAP = "map<string,string>"


def _as_object(text: Column) -> Column:
    """Top-level keys of a JSON object, values as JSON text; null when the
    text is not a JSON object."""
    return F.from_json(text, TEXT_MAP)


def _one_value(text: Column) -> Column:
    """Whether the whole text is one JSON value, with nothing after it. The parser
    stops at the end of a value, so a mark made from the text must follow it."""
    mark = F.xxhash64(text).cast("string")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>")
    return F.coalesce(F.get(listed, F.lit(1)) == mark, F.lit(False))


def unpack_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns ``(events, quarantine)``.

    A body that is an object with an ``events`` array yields one row per
    array element that is itself an object, with its 0-based ``position`` and
    the row's ``batch_id``; any other object is one urgent event (position 0,
    null batch_id). Metadata values become text: strings unchanged, numbers
    and booleans as JSON text, objects and arrays as compact JSON in input
    key order. Of a key that an object repeats, the last value counts. Bodies
    that are not JSON objects go to ``quarantine`` with the reason."""
    allow_repeated_keys(uploads.sparkSession)
    # Parse each body once; the partition-id column keeps later filters from
    # being pushed below this projection and parsing the body again.
    body = F.col("body")
    top = uploads.select("batch_id", "received_at", "body", F.when(_one_value(body), _as_object(body)).alias("_top"),
                         F.expr("try_variant_get(try_parse_json(body), '$.events', 'variant')").alias("_events"),
                         F.spark_partition_id().alias("_pid"))
    events_text = F.try_element_at(last_of_each_key(F.col("_top")), F.lit("events"))
    is_batch = F.coalesce(F.expr("schema_of_variant(_events)").startswith("ARRAY"), F.lit(False))
    # the text of an element doesn't tell an object from a string that holds one
    kinds = F.expr("transform(try_variant_get(_events, '$', 'array<variant>'), e -> schema_of_variant(e))")
    ok = top.where(F.col("_top").isNotNull())

    batched = (ok.where(is_batch)
               .select("batch_id", "received_at",
                       F.posexplode(F.arrays_zip(F.from_json(events_text, "array<string>").alias("text"),
                                                 kinds.alias("kind"))).alias("position", "_item"))
               .where(F.col("_item.kind").startswith("OBJECT"))
               .select("batch_id", "received_at", "position", F.col("_item.text").alias("_elem")))
    urgent = (ok.where(~is_batch)
              .select(F.lit(None).cast("string").alias("batch_id"), "received_at",
                      F.lit(0).alias("position"), F.col("body").alias("_elem")))
    elems = (batched.unionByName(urgent)
             .select("*", _as_object(F.col("_elem")).alias("_obj"), F.spark_partition_id().alias("_pid"))
             .where(F.col("_obj").isNotNull()))
    events = elems.select("batch_id", F.col("position").cast("int").alias("position"), "received_at",
                          F.from_json("_elem", EVENT_ENVELOPE).alias("_e")).select(
        "batch_id", "position", "received_at", *[F.col(f"_e.{c}").alias(c) if c != "metadata" else last_of_each_key(F.col("_e.metadata")).alias(c)
                                                  for c in ENVELOPE_COLUMNS])

    parsed = F.when(_one_value(body), F.expr("try_parse_json(body)"))
    quarantine = (top.where(F.col("_top").isNull())
                  .select("batch_id", "received_at", "body",
                          F.when(parsed.isNull(), F.lit("invalid_json"))
                          .otherwise(F.lit("not_a_json_object")).alias("error")))
    return events, quarantine
