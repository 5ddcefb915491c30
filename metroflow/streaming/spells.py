"""Busy spells of each pickup zone, kept right however late rides arrive.

A spell is a series of pickups with gaps of at most ten minutes. Spells can be
merged like the rides they come from: those of a batch, put together with the
stored ones, give the spells of all rides so far. So no ride is kept, and a late
one lengthens a spell or joins two. Each batch publishes a new version of the
table with the number of the batch, and a batch that runs again after a stop is
recognised by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroflow.sources import tables
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import current, publish
from metroflow.streaming.replay import replay
from metroflow.streaming.warehouse import read_rides

GAP = "INTERVAL 10 MINUTES"
SPELL_COLUMNS = ["pickup_location_id", "spell_start", "spell_end", "rides"]


def merged_spells(spells: DataFrame) -> DataFrame:
    """Join spells of one zone that overlap or follow each other within ``GAP``."""
    earlier = Window.partitionBy("pickup_location_id").orderBy("spell_start", "spell_end")
    last_end = F.max("spell_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("spell_start") <= last_end + F.expr(GAP), 0).otherwise(1)
    numbered = spells.select(*SPELL_COLUMNS, fresh.alias("fresh")).withColumn("number", F.sum("fresh").over(earlier))
    return numbered.groupBy("pickup_location_id", "number").agg(
        F.min("spell_start").alias("spell_start"), F.max("spell_end").alias("spell_end"), F.sum("rides").alias("rides")
    ).select(*SPELL_COLUMNS)


def ride_slots(messages: DataFrame) -> DataFrame:
    """The rides of a set of messages, added up by zone and slot of ``GAP``: parts of spells for ``merged_spells``.

    Pickups of one slot are never further apart than a spell allows. So a zone has
    as many rows as slots, however many rides it has.
    """
    rides = read_rides(messages).where("pickup_location_id IS NOT NULL AND pickup_datetime IS NOT NULL")
    return rides.groupBy("pickup_location_id", F.window("pickup_datetime", GAP)).agg(
        F.min("pickup_datetime").alias("spell_start"), F.max("pickup_datetime").alias("spell_end"), F.count(F.lit(1)).alias("rides")
    ).select(*SPELL_COLUMNS)


def add_batch(messages: DataFrame, batch_id: int, table: str) -> None:
    """Bring the stored spells up to date with a batch, once."""
    stored, parts = current(messages.sparkSession, table), ride_slots(messages)
    if stored is not None:
        done = stored.agg(F.max("stream_batch")).first()[0]
        if done is not None and done >= batch_id:
            return
        parts = stored.select(*SPELL_COLUMNS).unionByName(parts)
    publish(merged_spells(parts).withColumn("stream_batch", F.lit(batch_id).cast("long")), table)


def start_spells(messages: DataFrame, folder: str) -> StreamingQuery:
    """Keep the table ``<folder>/spells`` in step with a message stream."""
    writer = messages.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
    return writer.foreachBatch(lambda batch, batch_id: add_batch(batch, batch_id, f"{folder}/spells")).trigger(availableNow=True).start()


def stored_spells(spark: SparkSession, folder: str) -> DataFrame:
    return current(spark, f"{folder}/spells").select(*SPELL_COLUMNS)


def stream_zone_busy_spells_job(spark: SparkSession, data_dir: str, slices: int = 4) -> DataFrame:
    """Replay the ride log in order of arrival and keep each pickup zone's busy spells; return the final table."""
    folder = run_folder(spark, "stream_zone_busy_spells")
    log = tables.read_table(spark, data_dir, "ride_arrivals")
    replay(log, "batch", f"{folder}/inbox", slices, lambda messages: start_spells(messages, folder))
    return stored_spells(spark, folder)
