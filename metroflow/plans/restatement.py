"""The revenue mart rebuilt in place once held-back trips have arrived, and what that changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.plans import trips
from metroflow.sources import tables
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import current, publish

KEY = ["revenue_zone", "revenue_month", "service_type"]
SUMS = [name for name, _ in trips.REVENUE_MEASURES]


def revenue_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Mart rows that were added or removed, or whose trip count or any revenue sum differs.

    Both versions are grouped together rather than joined, so NULL zones match
    each other and each version is combined before the shuffle.
    """
    figures = F.struct("total_monthly_trips", *SUMS)
    tagged = before.select(*KEY, figures.alias("before"), F.lit(None).cast(after.select(figures).schema[0].dataType).alias("after"))
    both = tagged.union(after.select(*KEY, F.lit(None).cast(tagged.schema["before"].dataType), figures))
    rows = both.groupBy(*KEY).agg(F.first("before", True).alias("before"), F.first("after", True).alias("after"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")
    return rows.where(~F.col("before").eqNullSafe(F.col("after"))).select(
        *KEY,
        change.alias("change"),
        F.col("before.total_monthly_trips").alias("trips_before"),
        F.col("after.total_monthly_trips").alias("trips_after"),
        F.col("before.revenue_monthly_total_amount").cast(trips.DECIMAL).alias("total_before"),
        F.col("after.revenue_monthly_total_amount").cast(trips.DECIMAL).alias("total_after"),
    )


def restate_revenue(green_raw: DataFrame, yellow_raw: DataFrame, zones: DataFrame, table: str) -> DataFrame:
    """Rebuild the mart at ``table`` from the rows at hand; return how it differs from the version it replaces."""
    before = current(green_raw.sparkSession, table)
    facts = trips.trip_facts(trips.stage_green_trips(green_raw), trips.stage_yellow_trips(yellow_raw), zones)
    after = publish(trips.zone_revenue(facts), table)
    return revenue_changes(after.limit(0) if before is None else before, after)


def revenue_restatement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the revenue mart without trips held back in the vehicle, then with them; return what the rebuild changed."""
    table = f"{run_folder(spark, 'revenue_restatement')}/{trips.REVENUE_TABLE}"
    green, yellow = tables.green_trips(spark, data_dir), tables.yellow_trips(spark, data_dir)
    zones = tables.zone_lookup(spark, data_dir)
    on_time = ~F.col("store_and_fwd_flag").eqNullSafe("Y")
    restate_revenue(green.where(on_time), yellow.where(on_time), zones, table)
    return restate_revenue(green, yellow, zones, table)
