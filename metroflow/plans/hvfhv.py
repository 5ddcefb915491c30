"""High-volume for-hire trip reports: day counts, durations, busiest bases and zones.

All reports are aggregations with map-side partial aggregation, so a base or
zone that holds a large share of the trips is pre-combined inside every input
task before the shuffle. Top-k reports end in ``orderBy(...).limit(k)``, which
Spark plans as a per-task top-k followed by one small merge; ties are broken
explicitly so the answer is repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import datetime_literal, day_of, duration, hour_of
from metroflow.operators.lookups import checked_broadcast
from metroflow.sources import tables

DEFAULT_DAY = dt.date(2021, 6, 15)


def trips_on_day(trips: DataFrame, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Trips picked up on ``day`` (midnight inclusive to next midnight exclusive)."""
    start = datetime_literal(dt.datetime.combine(day, dt.time()))
    end = datetime_literal(dt.datetime.combine(day + dt.timedelta(days=1), dt.time()))
    return trips.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)).agg(
        F.count(F.lit(1)).alias("trips")
    )


TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips
FROM {view}
WHERE pickup_datetime >= CAST(:day AS TIMESTAMP_NTZ)
  AND pickup_datetime < CAST(:day AS TIMESTAMP_NTZ) + INTERVAL 1 DAY
"""


def trips_on_day_sql(spark: SparkSession, trips: DataFrame, day: dt.date = DEFAULT_DAY, view: str = "hvfhv_trips") -> DataFrame:
    """The same count through SQL over a named temporary view."""
    trips.createOrReplaceTempView(view)
    return spark.sql(TRIPS_ON_DAY_SQL.format(view=view), args={"day": day.isoformat()})


def longest_trip_days(trips: DataFrame, k: int = 5, unit: str = "hours") -> DataFrame:
    """The ``k`` pickup dates with the longest single trip, longest first, earlier date on ties."""
    per_day = trips.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(
        F.max(duration("pickup_datetime", "dropoff_datetime", unit)).alias("duration")
    )
    return per_day.orderBy(F.col("duration").desc(), F.col("pickup_date").asc()).limit(k)


def top_dispatch_bases(trips: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` busiest dispatching bases; equal counts ordered by base text."""
    counts = trips.groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("dispatching_base_num").asc_nulls_last()).limit(k)


def _zone_names(zones: DataFrame, prefix: str) -> DataFrame:
    return checked_broadcast(
        zones.select(F.col("locationid").cast("long").alias(f"{prefix}_id"), F.col("zone").alias(f"{prefix}_zone"))
    )


def top_zone_pairs(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` commonest ``pickup / drop-off`` zone-name labels.

    Trips are first counted per (pickup ID, drop-off ID), which collapses the
    fact side to at most one row per ID pair before the two zone lookups. A
    label is NULL when either end has no zone row or no zone name; all such
    trips form one group.
    """
    pairs = trips.groupBy(
        F.col("pulocationid").cast("long").alias("pu"), F.col("dolocationid").cast("long").alias("do")
    ).agg(F.count(F.lit(1)).alias("n"))
    labelled = pairs.join(_zone_names(zones, "pu"), F.col("pu") == F.col("pu_id"), "left").join(
        _zone_names(zones, "do"), F.col("do") == F.col("do_id"), "left"
    )
    label = F.concat(F.col("pu_zone"), F.lit(" / "), F.col("do_zone"))
    counts = labelled.groupBy(label.alias("pu_do_pair")).agg(F.sum("n").alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("pu_do_pair").asc_nulls_last()).limit(k)


def top_pickup_zones(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` pickup zone names with most trips; IDs without a zone row are dropped."""
    per_id = trips.groupBy(F.col("pulocationid").cast("long").alias("pu")).agg(F.count(F.lit(1)).alias("n"))
    named = per_id.join(_zone_names(zones, "z"), F.col("pu") == F.col("z_id"), "inner")
    totals = named.groupBy(F.col("z_zone").alias("zone")).agg(F.sum("n").alias("total"))
    return totals.orderBy(F.col("total").desc(), F.col("zone").asc_nulls_last()).limit(k)


def zone_duration_stats(trips: DataFrame) -> DataFrame:
    """Per pickup zone ID: trips, mean and longest duration in minutes, negative durations."""
    secs = duration("pickup_datetime", "dropoff_datetime")
    return trips.groupBy("pulocationid").agg(
        F.count(F.lit(1)).alias("trips"),
        (F.avg(secs) / F.lit(60.0)).alias("avg_minutes"),
        (F.max(secs) / F.lit(60.0)).alias("max_minutes"),
        F.count_if(F.col("dropoff_datetime") < F.col("pickup_datetime")).alias("negative_durations"),
    )


def hourly_pickups_by_zone(trips: DataFrame) -> DataFrame:
    """Trips per pickup zone ID and hour of day."""
    return trips.groupBy("pulocationid", hour_of("pickup_datetime").alias("pickup_hour")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def base_daily_activity(trips: DataFrame) -> DataFrame:
    """Per dispatching base and pickup date: trips, distinct pickup zones, shared rides."""
    return trips.groupBy("dispatching_base_num", day_of("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("pulocationid").alias("pickup_zones"),
        F.count_if(F.col("sr_flag") == F.lit("Y")).alias("shared"),
    )


def approx_duration_percentiles(trips: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per pickup zone ID: exact trip count and approximate median and 90th-percentile minutes.

    ``percentile_approx`` keeps a bounded sketch per zone (rank error about
    ``1/accuracy`` of the zone's trips) and returns actual durations.
    """
    minutes = duration("pickup_datetime", "dropoff_datetime", "minutes")
    q = F.percentile_approx(minutes, [0.5, 0.9], accuracy)
    return (
        trips.groupBy("pulocationid")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("_q"))
        .select("pulocationid", "trips", F.col("_q")[0].alias("p50_minutes"), F.col("_q")[1].alias("p90_minutes"))
    )


def approx_zone_pairs_by_day(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per pickup date: exact trips and an estimate of distinct (pickup, drop-off) zone pairs."""
    pair = F.struct(F.col("pulocationid"), F.col("dolocationid"))
    return trips.groupBy(day_of("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(pair, rsd).cast("double").alias("pairs_estimate"),
    )


# --------------------------------------------------------------------------- jobs


def trips_on_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume trips picked up on 2021-06-15."""
    return trips_on_day(tables.hvfhv_trips(spark, data_dir))


def longest_trip_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pickup dates with the longest single trip, in hours."""
    return longest_trip_days(tables.hvfhv_trips(spark, data_dir))


def top_dispatch_bases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest dispatching bases of high-volume trips."""
    return top_dispatch_bases(tables.hvfhv_trips(spark, data_dir))


def top_zone_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five commonest pickup / drop-off zone-name pairs of high-volume trips."""
    return top_zone_pairs(tables.hvfhv_trips(spark, data_dir), tables.zone_lookup(spark, data_dir))


def top_pickup_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five pickup zone names with the most high-volume trips."""
    return top_pickup_zones(tables.hvfhv_trips(spark, data_dir), tables.zone_lookup(spark, data_dir))


def zone_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone ID: trips, mean and longest duration in minutes, negative durations."""
    return zone_duration_stats(tables.hvfhv_trips(spark, data_dir))


def hourly_pickups_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-volume pickups per zone ID and hour of day."""
    return hourly_pickups_by_zone(tables.hvfhv_trips(spark, data_dir))


def base_daily_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dispatching base and day: trips, distinct pickup zones and shared rides."""
    return base_daily_activity(tables.hvfhv_trips(spark, data_dir))


def approx_duration_percentiles_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup zone ID: trips and approximate median and 90th-percentile minutes."""
    return approx_duration_percentiles(tables.hvfhv_trips(spark, data_dir))


def approx_distinct_zone_pairs_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup date: trips and an estimate of distinct pickup/drop-off zone pairs."""
    return approx_zone_pairs_by_day(tables.hvfhv_trips(spark, data_dir))
