"""For-hire trips: typing, staging, stored layouts and the warehouse reports.

The for-hire feed lands as text. Typing keeps rows whose pickup text is a
valid ``yyyy-MM-dd HH:mm:ss`` time and parses both datetimes; everything else
about a row is kept, repeats included. The stored layouts (plain, partitioned
by pickup day, and partitioned plus clustered by affiliated base) let date and
base filters skip data: a filter on ``pickup_day`` prunes folders, and sorted
files let Parquet statistics skip row groups for a base.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import (
    datetime_literal,
    day_of,
    month_start_date,
    parse_datetime,
    surrogate_key,
    timestamp_text,
    to_integer,
)
from metroflow.sources import tables
from metroflow.sources.files import csv_scan_inferred, external_table
from metroflow.sources.sinks import replace_table, write_csv
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import publish, table_folder

FHV_COLUMNS = [
    "int64_field_0", "dispatching_base_num", "pickup_datetime", "dropoff_datetime",
    "pulocationid", "dolocationid", "sr_flag", "affiliated_base_number",
]

STAGED_FHV_COLUMNS = [
    "tripid", "ref_id", "dispatching_base_num", "affiliated_base_number", "pickup_datetime",
    "dropoff_datetime", "pickup_locationid", "dropoff_locationid", "share_ride", "payment_type",
    "payment_type_description",
]


def typed_fhv(raw: DataFrame) -> DataFrame:
    """Rows with a parseable pickup, both datetimes as timestamps; repeats kept."""
    pickup = parse_datetime("pickup_datetime")
    return raw.where(pickup.isNotNull()).select(
        F.col("int64_field_0").cast("long").alias("int64_field_0"),
        "dispatching_base_num",
        pickup.alias("pickup_datetime"),
        parse_datetime("dropoff_datetime").alias("dropoff_datetime"),
        F.col("pulocationid").cast("double").alias("pulocationid"),
        F.col("dolocationid").cast("double").alias("dolocationid"),
        F.col("sr_flag").cast("double").alias("sr_flag"),
        "affiliated_base_number",
    )


def quarantined_fhv(raw: DataFrame) -> DataFrame:
    """Rows the typing drops, unchanged, with ``reason`` ``missing`` or ``unparseable``."""
    text = F.col("pickup_datetime")
    missing = text.isNull() | (text == F.lit(""))
    return raw.where(parse_datetime(text).isNull()).select(
        *FHV_COLUMNS, F.when(missing, F.lit("missing")).otherwise(F.lit("unparseable")).alias("reason")
    )


def stage_fhv_trips(typed: DataFrame) -> DataFrame:
    """Staged for-hire trips: a hashed ``tripid`` and a fixed card payment; no deduplication."""
    return typed.select(
        surrogate_key("affiliated_base_number", timestamp_text("pickup_datetime")).alias("tripid"),
        F.col("int64_field_0").alias("ref_id"),
        "dispatching_base_num",
        "affiliated_base_number",
        "pickup_datetime",
        "dropoff_datetime",
        to_integer("pulocationid").alias("pickup_locationid"),
        to_integer("dolocationid").alias("dropoff_locationid"),
        F.col("sr_flag").alias("share_ride"),
        F.lit(1).cast("long").alias("payment_type"),
        F.lit("Credit card").alias("payment_type_description"),
    )


def with_pickup_day(typed: DataFrame) -> DataFrame:
    return typed.withColumn("pickup_day", day_of("pickup_datetime"))


def trip_key_duplicates(staged: DataFrame) -> DataFrame:
    """Trip keys that occur in two or more staged rows, with their row counts."""
    return (
        staged.groupBy("tripid")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def trip_count(typed: DataFrame) -> DataFrame:
    return typed.agg(F.count(F.lit(1)).alias("trips"))


def trips_without_locations(typed: DataFrame) -> DataFrame:
    both_missing = F.col("pulocationid").isNull() & F.col("dolocationid").isNull()
    return typed.agg(F.count_if(both_missing).alias("trips"))


def distinct_bases(raw: DataFrame) -> DataFrame:
    """Distinct affiliated bases over typed rows and over every raw row, in one scan."""
    typed_base = F.when(parse_datetime("pickup_datetime").isNotNull(), F.col("affiliated_base_number"))
    return raw.agg(
        F.count_distinct(typed_base).alias("bases_typed"),
        F.count_distinct("affiliated_base_number").alias("bases_external"),
    )


def bases_in_range(trips: DataFrame, lo: dt.date, hi: dt.date, day_col: str | None = None) -> DataFrame:
    """Distinct affiliated bases among trips picked up on days ``lo``..``hi`` inclusive.

    On a day-partitioned table pass ``day_col`` (the partition column) so the
    filter prunes partitions; otherwise the pickup timestamp is filtered as a
    half-open range, which the Parquet scan can push down.
    """
    if day_col:
        cond = F.col(day_col).between(F.lit(lo), F.lit(hi))
    else:
        start = datetime_literal(dt.datetime.combine(lo, dt.time()))
        end = datetime_literal(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()))
        cond = (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)
    return trips.where(cond).agg(F.count_distinct("affiliated_base_number").alias("bases"))


def monthly_profile(typed: DataFrame) -> DataFrame:
    """Per pickup month: trips, missing locations, shared rides and distinct bases."""
    return typed.groupBy(month_start_date("pickup_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("pulocationid").isNull()).alias("missing_pickup_location"),
        F.count_if(F.col("dolocationid").isNull()).alias("missing_dropoff_location"),
        F.count_if(F.col("sr_flag") == 1).alias("shared"),
        F.count_distinct("dispatching_base_num").alias("dispatch_bases"),
        F.count_distinct("affiliated_base_number").alias("affiliated_bases"),
    )


def shared_ride_share(typed: DataFrame) -> DataFrame:
    """Trips, shared rides and their share per affiliated base (NULL base is a group)."""
    return (
        typed.groupBy("affiliated_base_number")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(F.col("sr_flag") == 1).alias("shared"))
        .withColumn("share", F.col("shared") / F.col("trips"))
    )


def approx_bases_by_month(typed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct affiliated bases per pickup month."""
    return typed.groupBy(month_start_date("pickup_datetime").alias("month")).agg(
        F.approx_count_distinct("affiliated_base_number", rsd).cast("double").alias("bases_estimate")
    )


# --------------------------------------------------------------------------- jobs


def typed_fhv_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_fhv(tables.fhv_trips(spark, data_dir))


def staged_fhv_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_fhv_trips(typed_fhv_frame(spark, data_dir))


def store_partitioned(typed: DataFrame, table: str, cluster_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the typed trips, with one folder per pickup day; return the stored table."""
    stored = publish(with_pickup_day(typed), table, ["pickup_day"], list(cluster_by), spread_by=["pickup_datetime"])
    return stored.select(*FHV_COLUMNS, "pickup_day")


def fhv_typed_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the stored typed table and return it."""
    return publish(typed_fhv_frame(spark, data_dir), table_folder(spark, "fhv_trips"))


def fhv_bad_pickup_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the typed table and, beside it, the rows it drops; return the quarantine."""
    folder = run_folder(spark, "fhv_bad_pickup_quarantine")
    raw = tables.fhv_trips(spark, data_dir)
    replace_table(typed_fhv(raw), f"{folder}/fhv_trips")
    replace_table(quarantined_fhv(raw), f"{folder}/fhv_trips_quarantine")
    return spark.read.parquet(f"{folder}/fhv_trips_quarantine")


def fhv_partitioned_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed for-hire trips with one partition per pickup day; return the stored table."""
    return store_partitioned(typed_fhv_frame(spark, data_dir), table_folder(spark, "fhv_trips_partitioned"))


def fhv_partitioned_clustered_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store typed for-hire trips by pickup day, sorted by affiliated base within each day."""
    table = table_folder(spark, "fhv_trips_partitioned_clustered")
    return store_partitioned(typed_fhv_frame(spark, data_dir), table, ("affiliated_base_number",))


def stg_fhv_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trips: hashed trip key, fixed card payment, no deduplication."""
    return staged_fhv_frame(spark, data_dir)


def fact_fhv_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store staged for-hire trips partitioned by pickup day, clustered by affiliated base."""
    return store_fact_fhv(staged_fhv_frame(spark, data_dir), table_folder(spark, "fact_fhv_trips"))


def store_fact_fhv(staged: DataFrame, table: str) -> DataFrame:
    by_day = staged.withColumn("pickup_day", day_of("pickup_datetime"))
    stored = publish(by_day, table, ["pickup_day"], ["affiliated_base_number"], spread_by=["pickup_datetime"])
    return stored.select(*STAGED_FHV_COLUMNS)


def trip_key_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged for-hire trip keys that occur more than once, with how often."""
    return trip_key_duplicates(staged_fhv_frame(spark, data_dir))


def fhv_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of typed for-hire trips."""
    return trip_count(typed_fhv_frame(spark, data_dir))


def trips_without_locations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed for-hire trips with neither a pickup nor a drop-off location."""
    return trips_without_locations(typed_fhv_frame(spark, data_dir))


def distinct_bases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct affiliated bases over the typed trips and over all raw rows."""
    return distinct_bases(tables.fhv_trips(spark, data_dir))


MARCH_2019 = (dt.date(2019, 3, 1), dt.date(2019, 3, 31))


def distinct_bases_in_range_job(spark: SparkSession, data_dir: str, lo: dt.date = MARCH_2019[0], hi: dt.date = MARCH_2019[1]) -> DataFrame:
    """Distinct bases in a date range, answered on the day-partitioned layout.

    The typed trips are stored partitioned by pickup day and the range filter
    is applied to the partition column, so only the range's day folders are
    read. ``bases_in_range`` over the plain typed frame gives the same answer.
    """
    stored = store_partitioned(typed_fhv_frame(spark, data_dir), table_folder(spark, "fhv_trips_partitioned"))
    return bases_in_range(stored, lo, hi, day_col="pickup_day")


def fhv_monthly_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month: trips, missing locations, shared rides and distinct bases."""
    return monthly_profile(typed_fhv_frame(spark, data_dir))


def shared_ride_share_by_base_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of shared rides per affiliated base among typed for-hire trips."""
    return shared_ride_share(typed_fhv_frame(spark, data_dir))


def approx_distinct_bases_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct affiliated bases per pickup month."""
    return approx_bases_by_month(typed_fhv_frame(spark, data_dir))


def land_as_csv(raw: DataFrame, path: str, files: int = 4) -> str:
    """Write every value as text into ``files`` gzip CSV files with a header."""
    as_text = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    return write_csv(as_text.repartition(files), path, compression="gzip")


def external_fhv_table(spark: SparkSession, glob: str, name: str | None = None) -> DataFrame:
    """Expose landed gzip CSV files as one table without copying them.

    Column types are inferred over the whole input. With ``name`` the files are
    also registered in the catalog as an unmanaged (external) CSV table.
    """
    if name:
        return external_table(spark, name, glob)
    return csv_scan_inferred(spark, glob)


def external_fhv_trips(spark: SparkSession, glob: str, name: str | None = "fhv_trips_external") -> DataFrame:
    """Landed for-hire CSV files as one external table, typed as the landed columns.

    Inference may pick timestamps or strings for the datetime columns
    depending on what the files hold; both come back as their text.
    """
    ext = external_fhv_table(spark, glob, name=name)
    return ext.select(
        F.col("int64_field_0").cast("long").alias("int64_field_0"),
        F.col("dispatching_base_num").cast("string").alias("dispatching_base_num"),
        timestamp_or_text("pickup_datetime").alias("pickup_datetime"),
        timestamp_or_text("dropoff_datetime").alias("dropoff_datetime"),
        F.col("pulocationid").cast("double").alias("pulocationid"),
        F.col("dolocationid").cast("double").alias("dolocationid"),
        F.col("sr_flag").cast("double").alias("sr_flag"),
        F.col("affiliated_base_number").cast("string").alias("affiliated_base_number"),
    )


def timestamp_or_text(name: str):
    """Datetime text of a column whatever type inference chose for it."""
    return F.col(name).cast("string")
