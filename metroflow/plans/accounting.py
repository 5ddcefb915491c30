"""Where raw taxi rows go: every row that does not become a stored trip has one reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import DECIMAL, timestamp_text, to_decimal, whole_number
from metroflow.operators.dedupe import first_per_key
from metroflow.operators.lookups import checked_broadcast
from metroflow.plans.trips import DEFAULT_YEARS, known_zones, year_range
from metroflow.sources import tables

OUTCOMES = ["invalid_vendor", "outside_years", "repeated_key", "unknown_zone", "stored"]
# Room for exact differences of sums.
AMOUNT = "decimal(30,9)"


def row_outcomes(raw: DataFrame, prefix: str, zones: DataFrame, years: Sequence[int] = DEFAULT_YEARS) -> DataFrame:
    """``outcome, trips, total_amount`` of one feed, all five outcomes, from a single aggregation over its rows.

    Rows that share vendor and pickup second are combined before the shuffle
    into their number, their total and the one that staging keeps; rows dropped
    before that fall into one group per reason.
    """
    pickup = f"{prefix}_pickup_datetime"
    vendor = whole_number("vendorid")
    dropped = F.when(vendor.isNull(), OUTCOMES[0]).when(~F.coalesce(year_range(pickup, years), F.lit(False)), OUTCOMES[1])
    keyed = raw.withColumn("_dropped", dropped).withColumns(
        {"_vendor": F.when(F.col("_dropped").isNull(), vendor), "_pickup": F.when(F.col("_dropped").isNull(), timestamp_text(pickup))}
    )
    amount = F.coalesce(F.sum(to_decimal("total_amount")), F.lit(0)).cast(AMOUNT)
    survivors = first_per_key(
        keyed, ["_dropped", "_vendor", "_pickup"], raw.columns, ["pulocationid", "dolocationid", "total_amount"],
        also=[F.count(F.lit(1)).alias("_rows"), amount.alias("_total")],
    )
    ids = known_zones(zones).select(F.col("locationid").alias("_id"), F.lit(True).alias("_known")).distinct()
    known = checked_broadcast(ids)
    for end, flag in (("pulocationid", "_pickup_known"), ("dolocationid", "_dropoff_known")):
        survivors = survivors.join(known.select(F.col("_id").alias(end), F.col("_known").alias(flag)), end, "left")
    own = F.coalesce(to_decimal("total_amount"), F.lit(0)).cast(AMOUNT)
    one, kept = F.lit(1).cast("long"), F.col("_pickup_known") & F.col("_dropoff_known")

    def part(outcome, trips, total):
        return F.struct(outcome.alias("outcome"), trips.alias("trips"), total.cast(DECIMAL).alias("total_amount"))

    parts = F.when(F.col("_dropped").isNotNull(), F.array(part(F.col("_dropped"), F.col("_rows"), F.col("_total")))).otherwise(
        F.array(
            part(F.lit("repeated_key"), F.col("_rows") - 1, F.col("_total") - own),
            part(F.when(kept, "stored").otherwise("unknown_zone"), one, own),
        )
    )
    none = F.array(*[part(F.lit(o), F.lit(0).cast("long"), F.lit(0)) for o in OUTCOMES])
    every = raw.sparkSession.range(1).select(F.inline(none))
    return survivors.select(F.inline(parts)).union(every).groupBy("outcome").agg(
        F.sum("trips").alias("trips"), F.sum("total_amount").cast(DECIMAL).alias("total_amount")
    )


def trip_row_accounting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw taxi rows and dollars per service by what became of them on the way into the trip fact."""
    zones = tables.zone_lookup(spark, data_dir)
    green = row_outcomes(tables.green_trips(spark, data_dir), "lpep", zones).select(F.lit("Green").alias("service_type"), "*")
    yellow = row_outcomes(tables.yellow_trips(spark, data_dir), "tpep", zones).select(F.lit("Yellow").alias("service_type"), "*")
    return green.unionByName(yellow)
