"""Explicit schemas of the raw inputs. Readers never infer a schema, so a day
that happens to lack a metadata key or an event kind still yields the same
columns and types."""

from pyspark.sql import types as T

DEVICE_INFO = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("os_version", T.StringType()),
    T.StructField("network_type", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("altitude", T.DoubleType()),
    T.StructField("heading", T.DoubleType()),
])

# One game event as the device produces it.
EVENT_ENVELOPE = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_info", DEVICE_INFO),
    T.StructField("location", LOCATION),
    T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
])

ENVELOPE_COLUMNS = [f.name for f in EVENT_ENVELOPE.fields]

# The stored raw event table adds the server arrival time.
GAME_EVENTS = T.StructType(EVENT_ENVELOPE.fields + [
    T.StructField("received_at", T.TimestampType()),
])

GPS_FIXES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

STREAM_RECORDS = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("shard_id", T.StringType()),
    T.StructField("partition_key", T.StringType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("data", T.StringType()),
])

UPLOAD_BATCHES = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("app_version", T.StringType()),
    T.StructField("body", T.StringType()),
])

# A decoded GPS fix from the record stream.
STREAM_FIX = T.StructType([
    T.StructField("seq_no", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("platform", T.StringType()),
    T.StructField("session_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
])

TABLE_SCHEMAS = {
    "game_events": GAME_EVENTS,
    "gps_fixes": GPS_FIXES,
    "stream_records": STREAM_RECORDS,
    "upload_batches": UPLOAD_BATCHES,
}
