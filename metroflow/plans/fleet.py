"""How many trips each dispatching base has under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.functions.columns import day_of
from metroflow.sources import tables


def daily_peaks(trips: DataFrame) -> DataFrame:
    """``dispatching_base_num, day, peak_trips, peak_at`` for every day on which a trip of the base gets under way.

    Trips become steps up and down, added up per second first, so a base's day
    has at most 86,400 rows however many trips it has. Running totals start
    from what earlier days leave under way.
    """
    base = "dispatching_base_num"
    steps = F.array(
        F.struct(F.col("pickup_datetime").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
        F.struct(F.col("dropoff_datetime").alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun")),
    )
    seconds = trips.where("dropoff_datetime > pickup_datetime").select(base, F.inline(steps)).groupBy(base, "at").agg(
        F.sum("step").alias("step"), F.sum("begun").alias("begun")
    ).withColumn("day", day_of("at"))
    days = seconds.groupBy(base, "day").agg(
        F.sum("step").alias("change"), F.sum("begun").alias("begun"), F.min("at").alias("first")
    )
    midnight = F.col("day").cast("timestamp_ntz")
    left = F.sum("change").over(Window.partitionBy(base).orderBy("day")) - F.col("change")
    opened = days.select(base, "day", "begun", "first", left.alias("left")).where("begun > 0")
    within = F.sum("step").over(Window.partitionBy(base, "day").orderBy("at"))
    peaks = seconds.select(base, "day", "at", within.alias("more")).groupBy(base, "day").agg(
        F.min(F.struct((-F.col("more")).alias("less"), "at")).alias("peak")
    )
    # Before the first step of a day, the trips left from the day before are under way.
    opening = (F.col("peak.less") >= 0) & (F.col("first") > midnight)
    return opened.join(peaks, [base, "day"]).select(
        base, "day",
        F.when(opening, F.col("left")).otherwise(F.col("left") - F.col("peak.less")).cast("long").alias("peak_trips"),
        F.when(opening, midnight).otherwise(F.col("peak.at")).alias("peak_at"),
    )


def peak_trips_under_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The greatest number of high-volume trips under way at once per dispatching base and day, and when it is first reached."""
    return daily_peaks(tables.hvfhv_trips(spark, data_dir))
