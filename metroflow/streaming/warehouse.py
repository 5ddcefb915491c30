"""Streamed rides stored exactly once, however often their messages are delivered.

A ride delivered again has the same topic, key and value. It is recognised in
the stored table itself, by a digest of the three, at any distance in time and
without state in the stream: equal values have equal pickup times, so only the
day folders that a batch touches are read. A batch that is run again after a
stop finds what it had stored, even if only some of its files had become
visible, and adds the rest. Nothing is ever deleted or overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroflow.functions.columns import day_of
from metroflow.functions.json_codec import decode_value, typed_ride_fields
from metroflow.sources import tables
from metroflow.sources.storage import path_exists, run_folder
from metroflow.streaming.replay import replay

RIDE_COLUMNS = ["topic", "pickup_location_id", "dropoff_location_id", "pickup_datetime", "dropoff_datetime"]
RIDE_TABLE_SCHEMA = (
    "topic string, pickup_location_id long, dropoff_location_id long, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, ride binary, pickup_day date"
)


def read_rides(messages: DataFrame) -> DataFrame:
    """All columns of ``messages`` and the typed ride; ``pickup_datetime`` is NULL if the message is no ride."""
    pickup_id, dropoff_id, pickup, dropoff, _ = typed_ride_fields("_parsed")
    readable = F.is_valid_utf8(F.col("value").cast("string"))
    # Filters on the typed columns stop at the explode, so they don't parse the values again.
    parsed = messages.select("*", F.explode(F.array(F.when(readable, decode_value("value")))).alias("_parsed"))
    return parsed.select(*messages.columns, pickup_id, dropoff_id, pickup, dropoff)


def _digest():
    """One value per topic, key and value; a NULL key differs from an empty one."""
    key = F.coalesce(F.hex("key"), F.lit("-"))
    return F.unhex(F.sha2(F.concat_ws(":", F.hex("topic"), key, F.hex("value")), 256))


def store_batch(messages: DataFrame, batch_id: int, rides_path: str, quarantine_path: str) -> None:
    """Add a batch's new rides and its unreadable messages to the stored tables."""
    spark = messages.sparkSession
    read = read_rides(messages).persist()
    try:
        rides = read.where("pickup_datetime IS NOT NULL").select(
            *RIDE_COLUMNS, _digest().alias("ride"), day_of("pickup_datetime").alias("pickup_day")
        )
        days = [r.pickup_day for r in rides.select("pickup_day").distinct().collect()]
        if days:
            new = rides.dropDuplicates(["pickup_day", "ride"])
            if path_exists(spark, rides_path):
                stored = spark.read.schema(RIDE_TABLE_SCHEMA).parquet(rides_path).where(F.col("pickup_day").isin(days))
                new = new.join(stored, ["pickup_day", "ride"], "left_anti")
            new.write.mode("append").partitionBy("pickup_day").parquet(rides_path)
        unread = read.where("pickup_datetime IS NULL").select(*messages.columns)
        place = f"{quarantine_path}/stream_batch={batch_id}"
        if path_exists(spark, place):
            earlier = spark.read.schema(messages.schema).parquet(place)
            unread = unread.join(earlier, ["topic", "partition", "offset"], "left_anti").select(*messages.columns)
        unread.write.mode("append").parquet(place)
    finally:
        read.unpersist()


def start_ride_warehouse(messages: DataFrame, folder: str) -> StreamingQuery:
    """Store the rides of a message stream in ``<folder>/rides`` and all other messages in ``<folder>/quarantine``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        store_batch(batch, batch_id, f"{folder}/rides", f"{folder}/quarantine")

    writer = messages.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(each)
    return writer.trigger(availableNow=True).start()


def stored_rides(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RIDE_TABLE_SCHEMA).parquet(f"{folder}/rides").select(*RIDE_COLUMNS)


def stream_rides_to_warehouse_job(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Replay the ride log in order of arrival and store every ride once; return the ride table."""
    folder = run_folder(spark, "stream_rides_to_warehouse")
    log = tables.read_table(spark, data_dir, "ride_arrivals")
    replay(log, "batch", f"{folder}/inbox", slices, lambda messages: start_ride_warehouse(messages, folder))
    return stored_rides(spark, folder)
