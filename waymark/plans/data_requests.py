"""Players' requests for their data: one complete copy of everything held about each of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waymark.session import new_run_folder
from waymark.sources.tables import read_table
from waymark.sources.uploads import unpack_uploads

# Each table and the column that names the player; uploads hold events of several players and are unpacked first.
PLAYER_COLUMNS = {"game_events": "user_id", "gps_fixes": "user_id", "stream_records": "partition_key", "player_profiles": "user_id",
                  "player_devices": "user_id", "assignments": "user_id", "conversion_calls": "user_id", "known_tiles": "user_id"}
SHARED_ID = "anonymous"  # of all signed-out players, so nobody may have its data


def export_player_data(spark: SparkSession, tables_dir: str, users: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Write all records of the listed players and return how many each table holds.

    By default these are the players of devices that refused upload consent. Every player
    gets a folder of JSON lines under ``out_dir``, named by the SHA-256 of their id, which
    replaces the one of an earlier export as a whole, even if nothing is held any more."""
    out_dir = out_dir or new_run_folder(spark, "player-data")
    if users is None:
        devices = read_table(spark, tables_dir, "player_devices").where("NOT upload_consent")
        listed = devices.select(F.col("user_id").alias("_player"))
    else:
        listed = spark.createDataFrame([(user,) for user in users], "_player string")
    listed = listed.where(F.col("_player") != SHARED_ID).distinct()

    def held(rows: DataFrame, table: str, column: str) -> DataFrame:
        mine = rows.join(listed, F.col(column) == F.col("_player"), "left_semi")
        record = F.to_json(F.struct(*[F.col(f"`{name}`") for name in rows.columns]), {"ignoreNullFields": "false"})
        return mine.select(F.col(column).alias("user_id"), F.lit(table).alias("table_name"), record.alias("record"))

    tables = [held(read_table(spark, tables_dir, name), name, column) for name, column in PLAYER_COLUMNS.items()]
    tables.append(held(unpack_uploads(read_table(spark, tables_dir, "upload_batches"))[0], "upload_batches", "user_id"))
    # a line without a record makes sure that every listed player's folder is written
    tables.append(listed.select(F.col("_player").alias("user_id"), F.lit(None).cast("string").alias("table_name"),
                                F.lit(None).cast("string").alias("record")))
    rows = reduce(DataFrame.unionByName, tables).withColumn("player", F.sha2("user_id", 256))
    (rows.hint("rebalance", "player").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("player").json(out_dir))
    written = spark.read.schema("user_id string, table_name string, player string").json(out_dir)
    return (written.where("table_name IS NOT NULL").join(listed, F.col("user_id") == F.col("_player"), "left_semi")
            .groupBy("user_id", "table_name").agg(F.count(F.lit(1)).alias("records")))
