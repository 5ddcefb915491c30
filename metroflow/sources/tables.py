"""Readers for the raw trip, turnstile and message tables and the two seeds.

Every raw table is one Parquet dataset under a data folder. Reads are lazy;
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "zone_lookup",
    "booth_stations",
    "green_trips",
    "yellow_trips",
    "fhv_trips",
    "hvfhv_trips",
    "turnstile_readings",
    "ride_messages",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "green_trips")


def yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "yellow_trips")


def fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fhv_trips")


def hvfhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hvfhv_trips")


def zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zone_lookup")


def booth_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "booth_stations")


def turnstile_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "turnstile_readings")


def ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_messages")
