"""The declared checks of the trip and turnstile models, and the full trip-star build.

Models are materialised once as Parquet before their checks run, so the
fifteen or twenty-one checks read stored columns (each check only the column
it inspects) instead of recomputing the staging, and its deduplication
shuffle, once per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metroflow.operators.quality import Check, run_checks
from metroflow.plans import fhv, trips, turnstiles
from metroflow.sources import tables
from pyspark import StorageLevel

from metroflow.sources.sinks import materialize
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import publish, table_folder

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5, 6)

TRIP_MODELS = ("stg_green_trips", "stg_yellow_trips", "stg_fhv_trips")
# Drop-off relationship checks that fail the build rather than warn.
ERROR_CHECKS = {("stg_green_trips", "dropoff_locationid"), ("stg_fhv_trips", "dropoff_locationid")}


def trip_checks() -> list[Check]:
    checks = []
    for m in TRIP_MODELS:
        checks += [
            Check(m, "tripid", "unique"),
            Check(m, "tripid", "not_null"),
            Check(m, "pickup_locationid", "relationships", parent=("zone_lookup", "locationid")),
            Check(
                m,
                "dropoff_locationid",
                "relationships",
                "error" if (m, "dropoff_locationid") in ERROR_CHECKS else "warn",
                parent=("zone_lookup", "locationid"),
            ),
            Check(m, "payment_type", "accepted_values", values=ACCEPTED_PAYMENT_TYPES),
        ]
    return checks


def turnstile_checks() -> list[Check]:
    checks = []
    for model, col in [
        ("stg_station", "station_id"), ("dim_station", "station_id"),
        ("stg_booth", "booth_id"), ("dim_booth", "booth_id"),
        ("stg_turnstile", "log_id"), ("fact_turnstile", "log_id"),
    ]:
        checks += [Check(model, col, "unique"), Check(model, col, "not_null")]
    checks.append(Check("dim_station", "station_name", "not_null"))
    checks += [Check("dim_booth", c, "not_null") for c in ("remote", "booth_name", "station_id")]
    checks += [Check("fact_turnstile", c, "not_null") for c in ("created_dt", "entries", "exits")]
    checks += [
        Check("fact_turnstile", "booth_id", "relationships", parent=("dim_booth", "booth_id")),
        Check("fact_turnstile", "station_id", "relationships", parent=("dim_station", "station_id")),
    ]
    return checks


def trip_models(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    return {
        "stg_green_trips": materialize(trips.staged_green(spark, data_dir), f"{folder}/stg_green_trips"),
        "stg_yellow_trips": materialize(trips.staged_yellow(spark, data_dir), f"{folder}/stg_yellow_trips"),
        "stg_fhv_trips": materialize(fhv.staged_fhv_frame(spark, data_dir), f"{folder}/stg_fhv_trips"),
        "zone_lookup": tables.zone_lookup(spark, data_dir),
    }


def trip_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fifteen declared checks on the staged trip models."""
    folder = run_folder(spark, "trip_quality_report")
    return run_checks(trip_models(spark, data_dir, folder), trip_checks())


def turnstile_models(spark: SparkSession, data_dir: str, folder: str) -> dict[str, DataFrame]:
    readings = tables.turnstile_readings(spark, data_dir)
    stg_station = materialize(turnstiles.stage_stations(readings), f"{folder}/stg_station")
    stg_booth = materialize(turnstiles.stage_booths(readings), f"{folder}/stg_booth")
    stg_turnstile = materialize(turnstiles.stage_readings(readings), f"{folder}/stg_turnstile")
    # The dimension and the fact add only broadcast lookups to the stored
    # staging, with no shuffle, so they are left as views over it.
    dim_booth = turnstiles.resolve_booths(stg_booth, stg_station)
    fact = turnstiles.reading_facts(stg_turnstile, stg_station, dim_booth)
    return {
        "stg_station": stg_station,
        "dim_station": stg_station,
        "stg_booth": stg_booth,
        "dim_booth": dim_booth,
        "stg_turnstile": stg_turnstile,
        "fact_turnstile": fact,
    }


def turnstile_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twenty-one declared checks on the turnstile models (all readings as one load)."""
    folder = run_folder(spark, "turnstile_quality_report")
    return run_checks(turnstile_models(spark, data_dir, folder), turnstile_checks())


def trip_star_build_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the whole trip star in dependency order and return the stored revenue mart.

    Stored: the zone dimension, both fact tables, the mart and the check
    report. Staging stays as unstored views. A failing check is reported; it
    never alters a model's rows.
    """
    zones = tables.zone_lookup(spark, data_dir)
    publish(trips.zone_dimension(zones).coalesce(1), table_folder(spark, "dim_zones"))
    # Staging stays unstored; it is kept in executor memory (spilling to disk)
    # for the length of the build so facts and checks share one computation.
    staged = [
        trips.staged_green(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK),
        trips.staged_yellow(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK),
        fhv.staged_fhv_frame(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK),
    ]
    green, yellow, staged_fhv = staged
    try:
        facts = trips.store_fact_trips(trips.trip_facts(green, yellow, zones), table_folder(spark, "fact_trips"))
        fhv.store_fact_fhv(staged_fhv, table_folder(spark, "fact_fhv_trips"))
        mart = publish(trips.zone_revenue(facts), table_folder(spark, trips.REVENUE_TABLE))
        models = {"stg_green_trips": green, "stg_yellow_trips": yellow, "stg_fhv_trips": staged_fhv, "zone_lookup": zones}
        publish(run_checks(models, trip_checks()).coalesce(1), table_folder(spark, "trip_check_report"))
    finally:
        for df in staged:
            df.unpersist()
    return mart
