"""Documents dealt over shards by jump consistent hashing.

A key starts in shard 0 and jumps ahead: from shard ``b`` it goes to
``floor((b + 1) / u)``, where ``u`` in (0, 1] is drawn from a hash of the key
and ``b`` alone, as long as that shard exists. No ring table is kept, every
shard gets an equal share of the keys, and one more shard only takes keys into
itself: the way of a key up to there stays the same.

Shards are written as one folder each. Rows are range-partitioned by shard and
a hash, so a shard may take many tasks and many files, however large it is, and
each task notes its rows' places. What the tasks wrote is then counted to give
every document a slot in its shard without a gap.

Defined results for odd rows: equal keys share a shard, and so do all NULL
keys; repeated rows each have a slot of their own; an empty table gives an
empty result; the documents' own columns come back as they are in ``doc``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metroflow.operators.lookups import checked_broadcast
from metroflow.sources.storage import run_folder

# A key jumps about ln(shards) times. Keys that jump more often than this go on until they stay.
USUAL_JUMPS = 64


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0, of ``key`` among ``shards``."""

    def target(b: Column) -> Column:
        drawn = (F.shiftrightunsigned(F.xxhash64(key, b), 33) + 1) / F.lit(float(1 << 31))
        return F.floor((b + 1) / drawn)

    def jump(b: Column, _: Column) -> Column:
        return F.when(target(b) < shards, target(b)).otherwise(b)

    def jumps(start: Column, most: int) -> Column:
        return F.aggregate(F.array_repeat(F.lit(0), most), start, jump)

    shard = jumps(F.lit(0).cast("long"), min(shards - 1, USUAL_JUMPS))
    if shards - 1 > USUAL_JUMPS:
        shard = F.when(target(shard) >= shards, shard).otherwise(jumps(shard, shards - 1))
    return shard.cast("int")


def write_shards(docs: DataFrame, shards: int, key_col: str = "doc_id") -> DataFrame:
    """Store ``docs`` in one folder per shard and return the stored rows: ``doc, shard, slot``."""
    spark, key = docs.sparkSession, F.col(f"`{key_col}`")
    placed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        jump_shard(key, shards).alias("shard"),
        F.xxhash64(key, F.spark_partition_id()).alias("mix"),  # rows of one key come from many partitions and part again
    )
    ordered = placed.repartitionByRange("shard", "mix").sortWithinPartitions("shard", "mix")
    rows = ordered.select("doc", "shard", F.monotonically_increasing_id().alias("place"))
    path = run_folder(spark, "document_shards")
    rows.write.partitionBy("shard").parquet(path)
    stored = spark.read.schema(rows.schema).parquet(path)

    # The upper bits of a place are the task; its rows of one shard lie next to each other.
    task = F.shiftright("place", 33)
    runs = stored.groupBy("shard", task.alias("task")).agg(F.min("place").alias("first"), F.count("place").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")
    starts = runs.select("shard", "task", (before - F.col("first")).alias("shift"))
    slots = stored.withColumn("task", task).join(checked_broadcast(starts), ["shard", "task"])
    return slots.select("doc", "shard", (F.col("place") + F.col("shift")).alias("slot"))
