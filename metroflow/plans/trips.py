"""The taxi trip star: staging, zone dimension, trip facts and the revenue mart.

Each model is a ``DataFrame -> DataFrame`` function; jobs at the bottom read
the raw tables, compose the models and store the tables a model must keep.
Catalyst sees one plan from the raw scan to each stored table, so the year
filter reaches the Parquet scan and unused columns are never read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import (
    datetime_literal,
    DECIMAL,
    day_of,
    month_start,
    month_start_date,
    payment_label,
    replace_text,
    surrogate_key,
    timestamp_text,
    to_decimal,
    to_integer,
    whole_number,
)
from metroflow.operators.dedupe import first_per_key
from metroflow.operators.lookups import checked_broadcast, prefixed
from metroflow.sources import tables
from metroflow.sources.versions import publish, table_folder

STAGED_TRIP_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description", "congestion_surcharge",
]

FACT_TRIP_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "dropoff_datetime", "store_and_fwd_flag", "passenger_count", "trip_distance", "trip_type",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "payment_type_description",
    "congestion_surcharge",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "congestion_surcharge",
]

# Mart measure names, in output order, for each summed trip column.
REVENUE_MEASURES = [
    ("revenue_monthly_fare", "fare_amount"),
    ("revenue_monthly_extra", "extra"),
    ("revenue_monthly_mta_tax", "mta_tax"),
    ("revenue_monthly_tip_amount", "tip_amount"),
    ("revenue_monthly_tolls_amount", "tolls_amount"),
    ("revenue_monthly_ehail_fee", "ehail_fee"),
    ("revenue_monthly_improvement_surcharge", "improvement_surcharge"),
    ("revenue_monthly_total_amount", "total_amount"),
    ("revenue_monthly_congestion_surcharge", "congestion_surcharge"),
]

DEFAULT_YEARS = (2019, 2020)

REVENUE_TABLE = "dm_monthly_zone_revenue"


def year_range(ts: str, years: Sequence[int]):
    """Pickup within the given consecutive years, as a range the Parquet scan can use."""
    lo, hi = min(years), max(years)
    if sorted(years) != list(range(lo, hi + 1)):
        return F.year(day_of(ts)).isin(list(years))
    return (F.col(ts) >= datetime_literal(dt.datetime(lo, 1, 1))) & (
        F.col(ts) < datetime_literal(dt.datetime(hi + 1, 1, 1))
    )


def stage_taxi_trips(raw: DataFrame, prefix: str, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """Stage a green (``lpep``) or yellow (``tpep``) feed.

    Keeps rows with a whole-number vendor and a pickup in ``years``; one row
    per (vendor, pickup second), the survivor being the row whose raw columns
    sort first (NULLs last); types every column and labels the payment type.
    Feeds without ``trip_type`` / ``ehail_fee`` (yellow) get 1 and 0.
    """
    pickup, dropoff = f"{prefix}_pickup_datetime", f"{prefix}_dropoff_datetime"
    raw_cols = raw.columns
    filtered = (
        raw.where(year_range(pickup, years))
        .withColumn("_vendor", whole_number("vendorid"))
        .where(F.col("_vendor").isNotNull())
        .withColumn("_pickup_text", timestamp_text(pickup))
    )
    one = first_per_key(filtered, keys=["_vendor", "_pickup_text"], order_cols=raw_cols, keep_cols=raw_cols)
    has = set(raw_cols)
    trip_type = to_integer("trip_type") if "trip_type" in has else F.lit(1).cast("long")
    ehail = to_decimal("ehail_fee") if "ehail_fee" in has else F.lit(0).cast(DECIMAL)
    payment = to_integer("payment_type")
    return one.select(
        surrogate_key("_vendor", "_pickup_text").alias("tripid"),
        F.col("_vendor").alias("vendorid"),
        to_integer("ratecodeid").alias("ratecodeid"),
        F.col("pulocationid").cast("long").alias("pickup_locationid"),
        F.col("dolocationid").cast("long").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        to_integer("passenger_count").alias("passenger_count"),
        to_decimal("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        to_decimal("fare_amount").alias("fare_amount"),
        to_decimal("extra").alias("extra"),
        to_decimal("mta_tax").alias("mta_tax"),
        to_decimal("tip_amount").alias("tip_amount"),
        to_decimal("tolls_amount").alias("tolls_amount"),
        ehail.alias("ehail_fee"),
        to_decimal("improvement_surcharge").alias("improvement_surcharge"),
        to_decimal("total_amount").alias("total_amount"),
        payment.alias("payment_type"),
        payment_label(payment).alias("payment_type_description"),
        to_decimal("congestion_surcharge").alias("congestion_surcharge"),
    )


def stage_green_trips(raw: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    return stage_taxi_trips(raw, "lpep", years)


def stage_yellow_trips(raw: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    return stage_taxi_trips(raw, "tpep", years)


def sample_rows(df: DataFrame, n: int = 100, enabled: bool = True) -> DataFrame:
    """Test-run cap: at most ``n`` arbitrary rows when ``enabled``, else all rows."""
    return df.limit(n) if enabled else df


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Zone dimension: ``Boro Zone`` service areas relabelled ``Green Zone``; all rows kept."""
    return zones.select(
        F.col("locationid").cast("long").alias("locationid"),
        "borough",
        "zone",
        replace_text("service_zone", "Boro Zone", "Green Zone").alias("service_zone"),
    )


def known_zones(zones: DataFrame) -> DataFrame:
    """Zones in a known borough (``Unknown`` and NULL boroughs excluded)."""
    return zones.where(F.col("borough") != F.lit("Unknown")).select(
        F.col("locationid").cast("long").alias("locationid"), "borough", "zone"
    )


def tag_service(df: DataFrame, service: str) -> DataFrame:
    return df.withColumn("service_type", F.lit(service))


def trip_facts(green_staged: DataFrame, yellow_staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Union the staged feeds and attach both trip ends' borough and zone.

    The zone table is joined twice (pickup and drop-off roles) and is
    broadcast after a size check; a trip is kept only when both ends match a
    zone in a known borough. ``tripid`` stays unique only within a service.
    """
    trips = tag_service(green_staged, "Green").unionByName(tag_service(yellow_staged, "Yellow"))
    known = checked_broadcast(known_zones(zones))
    pu = prefixed(known, "pu_", ["locationid", "borough", "zone"])
    do = prefixed(known, "do_", ["locationid", "borough", "zone"])
    joined = trips.join(pu, F.col("pickup_locationid") == F.col("pu_locationid"), "inner").join(
        do, F.col("dropoff_locationid") == F.col("do_locationid"), "inner"
    )
    renamed = joined.withColumnsRenamed(
        {"pu_borough": "pickup_borough", "pu_zone": "pickup_zone", "do_borough": "dropoff_borough", "do_zone": "dropoff_zone"}
    )
    return renamed.select(*FACT_TRIP_COLUMNS)


def zone_revenue(facts: DataFrame) -> DataFrame:
    """Monthly revenue per pickup zone name and service.

    Exact decimal sums (a sum of only NULLs stays NULL), a row count and the
    means of passenger count and distance over their non-NULL values. IDs that
    share a zone name fall into one group.
    """
    sums = [F.sum(src).alias(name) for name, src in REVENUE_MEASURES]
    grouped = facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        month_start("pickup_datetime").alias("revenue_month"),
        "service_type",
    ).agg(
        *sums,
        F.count(F.lit(1)).alias("total_monthly_trips"),
        F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
        (F.sum("trip_distance").cast("double") / F.count("trip_distance")).alias("avg_monthly_trip_distance"),
    )
    return grouped


# --------------------------------------------------------------------------- jobs


def staged_green(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_green_trips(tables.green_trips(spark, data_dir))


def staged_yellow(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_yellow_trips(tables.yellow_trips(spark, data_dir))


def fact_trips_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unstored ``fact_trips`` over the raw feeds and zone seed."""
    return trip_facts(staged_green(spark, data_dir), staged_yellow(spark, data_dir), tables.zone_lookup(spark, data_dir))


def store_fact_trips(facts: DataFrame, table: str) -> DataFrame:
    """Replace the trip facts, partitioned by pickup day and clustered by vendor; return the stored rows."""
    by_day = facts.withColumn("pickup_day", day_of("pickup_datetime"))
    return publish(by_day, table, ["pickup_day"], ["vendorid"], spread_by=["pickup_datetime"]).select(*FACT_TRIP_COLUMNS)


def stg_green_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged green trips (unstored view)."""
    return staged_green(spark, data_dir)


def stg_yellow_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged yellow trips (unstored view)."""
    return staged_yellow(spark, data_dir)


def staging_sample_run_job(spark: SparkSession, data_dir: str, test_run: bool = True) -> DataFrame:
    """Staged green trips in test mode: capped at 100 arbitrary rows unless ``test_run`` is off."""
    return sample_rows(staged_green(spark, data_dir), 100, test_run)


def dim_zones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store (replace) the zone dimension; return the stored rows."""
    return publish(zone_dimension(tables.zone_lookup(spark, data_dir)).coalesce(1), table_folder(spark, "dim_zones"))


def fact_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the trip facts; return the stored rows."""
    return store_fact_trips(fact_trips_frame(spark, data_dir), table_folder(spark, "fact_trips"))


def monthly_zone_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: build the revenue mart from the raw feeds, replace the stored mart, return it."""
    return publish(zone_revenue(fact_trips_frame(spark, data_dir)), table_folder(spark, REVENUE_TABLE))


def daily_trip_counts(facts: DataFrame) -> DataFrame:
    """Trips and exact total amount per service and pickup day."""
    return facts.groupBy("service_type", day_of("pickup_datetime").alias("pickup_date")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )


def payment_mix_by_month(facts: DataFrame) -> DataFrame:
    """Trips, total and tip per service, month and payment label (NULL label is a group)."""
    return facts.groupBy(
        "service_type", month_start_date("pickup_datetime").alias("month"), "payment_type_description"
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("total_amount"),
        F.sum("tip_amount").alias("tip_amount"),
    )


def borough_flow_matrix(facts: DataFrame) -> DataFrame:
    """Trips and exact total amount between pickup and drop-off boroughs per service."""
    return facts.groupBy("service_type", "pickup_borough", "dropoff_borough").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("total_amount")
    )


def tip_rate_by_zone(facts: DataFrame) -> DataFrame:
    """Tip share of fare for card-paid trips per pickup zone name.

    The rate uses only rows where both tip and fare are present and is NULL
    when that fare sum is zero.
    """
    card = facts.where(F.col("payment_type") == 1)
    both = F.col("tip_amount").isNotNull() & F.col("fare_amount").isNotNull()
    tip = F.sum(F.when(both, F.col("tip_amount")))
    fare = F.sum(F.when(both, F.col("fare_amount")))
    return card.groupBy("pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.when(fare != 0, tip.cast("double") / fare.cast("double")).alias("tip_rate"),
    )


def daily_trip_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trips and exact total amount per service and pickup day, over the trip facts."""
    return daily_trip_counts(fact_trips_frame(spark, data_dir))


def payment_mix_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly taxi trips, revenue and tips per payment label and service."""
    return payment_mix_by_month(fact_trips_frame(spark, data_dir))


def borough_flow_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi trips and revenue between pickup and drop-off boroughs per service."""
    return borough_flow_matrix(fact_trips_frame(spark, data_dir))


def tip_rate_by_zone_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips as a share of fares for card-paid taxi trips per pickup zone name."""
    return tip_rate_by_zone(fact_trips_frame(spark, data_dir))


def trip_zone_orphans(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame) -> DataFrame:
    """Raw trip location IDs, per service and trip end, that match no zone, with trip counts.

    IDs are counted per (service, end, ID) first, so the anti-join against the
    zone seed runs over distinct IDs rather than over every trip.
    """
    def ends(df: DataFrame, service: str) -> DataFrame:
        # Both trip ends from one scan: each row becomes a pickup and a drop-off entry.
        pair = F.array(
            F.struct(F.lit("pickup").alias("trip_end"), F.col("pulocationid").cast("long").alias("locationid")),
            F.struct(F.lit("dropoff").alias("trip_end"), F.col("dolocationid").cast("long").alias("locationid")),
        )
        return df.select(F.lit(service).alias("service_type"), F.inline(pair))

    counted = (
        ends(green_raw, "Green")
        .unionByName(ends(yellow_raw, "Yellow"))
        .where(F.col("locationid").isNotNull())
        .groupBy("service_type", "trip_end", "locationid")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    ids = checked_broadcast(zones.select(F.col("locationid").cast("long").alias("locationid")))
    return counted.join(ids, "locationid", "left_anti").select("service_type", "trip_end", "locationid", "trips")


def trip_zone_orphans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw taxi location IDs that match no zone, per service and trip end, with trip counts."""
    return trip_zone_orphans(tables.green_trips(spark, data_dir), tables.yellow_trips(spark, data_dir), tables.zone_lookup(spark, data_dir))


def payment_type_violations(green_staged: DataFrame, yellow_staged: DataFrame, accepted: Sequence[int] = range(1, 7)) -> DataFrame:
    """Staged payment codes outside ``accepted`` per service, with row counts; NULL is not a violation."""
    trips = tag_service(green_staged, "Green").unionByName(tag_service(yellow_staged, "Yellow"))
    return (
        trips.where(F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(list(accepted)))
        .groupBy("service_type", "payment_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def payment_type_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged taxi payment codes outside 1-6 per service, with row counts."""
    return payment_type_violations(staged_green(spark, data_dir), staged_yellow(spark, data_dir))



def monthly_trips_by_service(taxi_facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Trips per service (Green, Yellow, FHV) and pickup month; repeated for-hire keys each count."""
    taxi = taxi_facts.select("service_type", "pickup_datetime")
    fhv = fhv_facts.select(F.lit("FHV").alias("service_type"), "pickup_datetime")
    return (
        taxi.unionByName(fhv)
        .groupBy("service_type", month_start_date("pickup_datetime").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def monthly_trips_by_service_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month for green, yellow and for-hire services, for the trips dashboard."""
    from metroflow.plans.fhv import staged_fhv_frame

    return monthly_trips_by_service(fact_trips_frame(spark, data_dir), staged_fhv_frame(spark, data_dir))
