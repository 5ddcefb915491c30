"""A contiguous 0..n-1 row index computed without funnelling rows into one task.

``row_number()`` over an unpartitioned window would move every row into a
single task. Instead each row gets ``monotonically_increasing_id()``, whose
upper bits hold the partition number and lower 33 bits the position within
the partition. A small aggregation counts rows per partition (one row per
partition), a running sum over those counts gives each partition's offset,
and a broadcast join of that per-partition table adds the offset back. The
broadcast side has one row per input partition, so its size is bounded by
the partition count, not by the data.

Rows are stored once with their partition and position, and both the counts and
the indexes come from that stored copy: a second read of the input could split
its files differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metroflow.sources.sinks import materialize
from metroflow.sources.storage import run_folder

_LOW_BITS = (1 << 33) - 1


def _tagged(df: DataFrame) -> DataFrame:
    mid = F.monotonically_increasing_id()
    return df.withColumn("_mid", mid).withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )


def with_row_index(df: DataFrame, name: str = "row_index", compression: str | None = None) -> DataFrame:
    """Prepend a ``bigint`` column ``name`` numbering the rows 0..n-1; the rows are stored in the shared folder."""
    rows = materialize(_tagged(df), run_folder(df.sparkSession, "row_index"), compression)
    counts = rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("_part", F.coalesce(before, F.lit(0)).alias("_offset"))
    indexed = rows.join(F.broadcast(offsets), "_part", "inner")
    return indexed.select((F.col("_offset") + F.col("_pos")).alias(name), *df.columns)
