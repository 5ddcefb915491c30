"""The trip warehouse grown one month at a time, and how its checks stand after every load.

A load brings the trips picked up in one month. What they add to the trip facts,
the for-hire facts, the revenue mart and the check summaries lies in one folder
per month, published by a single marker (see ``sources.versions``): readers see
all of a load or none of it, and loading a month again replaces its part instead
of adding to it. No load reads an earlier month's trips, because nothing links
trips of two months: trip keys are made from the pickup second, the mart is
grouped by month, and the checks' summaries add up.

Files of the facts are sorted by pickup time, so their statistics lead a day's
readers to few of them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import month_start_date
from metroflow.operators.quality import standing_by_part, summarise_part
from metroflow.plans import fhv, trips
from metroflow.plans.quality_reports import TRIP_MODELS, trip_checks
from metroflow.sources import tables
from metroflow.sources.sinks import replace_table
from metroflow.sources.storage import list_files, run_folder
from metroflow.sources.versions import make_current, new_version, versions

STANDING_SCHEMA = "load_month date, model string, column_name string, check_name string, violations bigint, status string"
FACTS, FHV_FACTS, CHECKS = "fact_trips", "fact_fhv_trips", "check_summaries"


def load_month(staged: dict[str, DataFrame], zones: DataFrame, warehouse: str, month: dt.date) -> None:
    """Add one month to the ``warehouse`` folder, or replace it there.

    ``staged`` holds the month's rows of the three staged trip models by name.
    """
    spark, part = zones.sparkSession, new_version(f"{warehouse}/{month:%Y-%m}")
    green, yellow, for_hire = (staged[m] for m in TRIP_MODELS)

    def add_facts_and_revenue() -> None:
        facts = replace_table(trips.trip_facts(green, yellow, zones), f"{part}/{FACTS}", cluster_by=["pickup_datetime"])
        replace_table(trips.zone_revenue(spark.read.parquet(facts)), f"{part}/{trips.REVENUE_TABLE}")

    def add_for_hire_facts() -> None:
        replace_table(for_hire, f"{part}/{FHV_FACTS}", cluster_by=["pickup_datetime", "affiliated_base_number"])

    def add_checks() -> None:
        found = summarise_part({**staged, "zone_lookup": zones}, trip_checks())
        replace_table(found.withColumn("load_month", F.lit(month)).coalesce(1), f"{part}/{CHECKS}")

    _side_by_side(add_facts_and_revenue, add_for_hire_facts, add_checks)
    make_current(spark, part)


def _side_by_side(*writes: Callable[[], object]) -> list:
    """Run writes that don't need each other at once, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(len(writes)) as pool:
        return [done.result() for done in [pool.submit(write) for write in writes]]


def warehouse_table(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The table ``name`` over all months loaded so far."""
    loads = (versions(spark, f"{warehouse}/{month}") for month in list_files(spark, warehouse))
    return spark.read.parquet(*[f"{published[-1]}/{name}" for published in loads if published])


def checks_by_load(spark: SparkSession, warehouse: str) -> DataFrame:
    """Violations and status of every check after each load, over all trips loaded up to then."""
    if not list_files(spark, warehouse):
        return spark.createDataFrame([], STANDING_SCHEMA)
    return standing_by_part(warehouse_table(spark, warehouse, CHECKS), "load_month")


def land_by_month(staged: DataFrame, folder: str) -> DataFrame:
    """Store staged trips in one folder per pickup month, so that a load reads only its own."""
    by_month = staged.withColumn("load_month", month_start_date("pickup_datetime"))
    path = replace_table(by_month, folder, ["load_month"], ["pickup_datetime"])
    return staged.sparkSession.read.schema(by_month.schema).parquet(path)


def load_all_months(staged: dict[str, DataFrame], zones: DataFrame, folder: str) -> str:
    """Load every month in which any staged model has a pickup, in order; return the warehouse folder."""
    landing = [partial(land_by_month, rows, f"{folder}/landed/{name}") for name, rows in staged.items()]
    landed = dict(zip(staged, _side_by_side(*landing)))
    months = reduce(DataFrame.union, [rows.select("load_month") for rows in landed.values()]).distinct()
    for (month,) in months.orderBy("load_month").collect():
        arrived = {name: rows.where(F.col("load_month") == month).drop("load_month") for name, rows in landed.items()}
        load_month(arrived, zones, f"{folder}/warehouse", month)
    return f"{folder}/warehouse"


def trip_star_monthly_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow the trip warehouse month by month; return how the fifteen trip checks stand after every load."""
    staged = dict(
        zip(TRIP_MODELS, [trips.staged_green(spark, data_dir), trips.staged_yellow(spark, data_dir), fhv.staged_fhv_frame(spark, data_dir)])
    )
    warehouse = load_all_months(staged, tables.zone_lookup(spark, data_dir), run_folder(spark, "trip_star_monthly_loads"))
    return checks_by_load(spark, warehouse)
