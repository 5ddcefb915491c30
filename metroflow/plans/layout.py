"""The trip fact laid out so that three different lookups each read only part of it.

Sorting by one column helps lookups by that column alone. Here each column is
cut into ranges of about equal row counts and the bits of the three range
numbers are interleaved, so trips that are near in day, pickup zone and
drop-off zone lie in the same files, and the files' smallest and largest values
rule out most of them for a lookup by any of the three.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import day_of
from metroflow.plans.trips import FACT_TRIP_COLUMNS, fact_trips_frame
from metroflow.sources.sinks import materialize
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import table_folder
from metroflow.sources import versions

LOOKUPS = {"pickup_day": F.unix_date, "pickup_locationid": lambda c: c, "dropoff_locationid": lambda c: c}
RANGE_BITS = 6
LEAST_FILES, ROWS_PER_FILE = 128, 1_000_000


def interleaved(numbers: list[Column], bits: int) -> Column:
    """One number from the bits of several, highest bits first."""
    place = lambda bit, i: bit * len(numbers) + len(numbers) - 1 - i
    parts = [
        F.shiftleft(F.shiftright(n, bit).bitwiseAND(F.lit(1)).cast("long"), place(bit, i)) for i, n in enumerate(numbers) for bit in range(bits)
    ]
    return sum(parts[1:], parts[0])


def range_number(column: Column, bounds: list[float]) -> Column:
    """How many of the rising ``bounds`` lie below ``column``."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*[F.lit(float(b)) for b in bounds]), lambda b: b < column))


def store_for_lookups(facts: DataFrame, table: str) -> DataFrame:
    """Replace ``table`` by the facts with their ``pickup_day``, in files that suit every lookup; return the stored rows."""
    spark = facts.sparkSession
    rows = materialize(facts.withColumn("pickup_day", day_of("pickup_datetime")), run_folder(spark, "lookup_layout"))
    keys = rows.select(*[as_number(F.col(c)).cast("double").alias(c) for c, as_number in LOOKUPS.items()])
    shares = [i / 2**RANGE_BITS for i in range(1, 2**RANGE_BITS)]
    bounds = keys.approxQuantile(list(LOOKUPS), shares, 0.002)
    numbers = [range_number(as_number(F.col(c)), sorted(set(b))) for (c, as_number), b in zip(LOOKUPS.items(), bounds)]
    files = max(LEAST_FILES, rows.count() // ROWS_PER_FILE)
    near = interleaved(numbers, RANGE_BITS).alias("near")
    ordered = rows.select("*", near).repartitionByRange(files, "near", "pickup_datetime").sortWithinPartitions("near").drop("near")
    return versions.publish(ordered, table)


def lookup_costs(stored: DataFrame) -> DataFrame:
    """For every value of the three columns: the trips it has and the rows in files that may hold it."""
    value = lambda c, as_number: F.struct(
        F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), as_number(F.col(c)).cast("long").alias("number")
    )
    values = F.inline(F.array(*[value(c, as_number) for c, as_number in LOOKUPS.items()]))
    per_file = (
        stored.select(F.col("_metadata.file_path").alias("file"), values)
        .groupBy("column_name", "file", "value", "number").agg(F.count(F.lit(1)).alias("trips"))
    )
    files = per_file.groupBy("column_name", "file").agg(
        F.min("number").alias("least"), F.max("number").alias("most"), F.sum("trips").alias("rows")
    )
    lookups = per_file.groupBy("column_name", "value", "number").agg(F.sum("trips").alias("trips"))
    read = lookups.join(files.withColumnRenamed("column_name", "of"), F.expr("column_name = of AND number BETWEEN least AND most"))
    return read.groupBy("column_name", "value", "trips").agg(F.sum("rows").alias("rows_read"))


def trip_lookup_layout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the trip fact for lookups by day, pickup zone and drop-off zone; return what each lookup finds and reads."""
    facts = fact_trips_frame(spark, data_dir).select(*FACT_TRIP_COLUMNS)
    return lookup_costs(store_for_lookups(facts, table_folder(spark, "fact_trips_by_lookup")))
