"""Hourly pickups per zone for the coming week, from the weeks before.

The week has 168 hour slots. A borough's expected pickups in a slot are the
mean of its past counts there, drawn towards the mean of that hour over all
days, since a few weeks hold only a few examples of each slot. A zone's are its
own past mean, drawn towards its share of the borough's, so a zone with few or
no trips follows its borough. All counts are made in one aggregation over the
trips; what follows works on zones times slots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metroflow.functions.columns import datetime_literal, epoch_seconds
from metroflow.sources import tables
from metroflow.sources.sinks import materialize
from metroflow.sources.storage import run_folder

SLOTS = 168
# Past weeks that the borough's daily profile, and a zone's share of its borough, count for.
PROFILE_WEEKS = 1.0
SHARE_WEEKS = 3.0


def _hour(ts) -> F.Column:
    return F.floor(epoch_seconds(ts) / 3600)


def _between(trips: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return trips.where((F.col("pickup_datetime") >= datetime_literal(start)) & (F.col("pickup_datetime") < datetime_literal(end)))


def train(trips: DataFrame, zones: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """``locationid, borough, slot, predicted_pickups`` from the trips picked up from ``start`` to before ``end``."""
    first, hours = int((start - dt.datetime(1970, 1, 1)).total_seconds() // 3600), int((end - start).total_seconds() // 3600)
    counts = _between(trips, start, end).groupBy(F.col("pulocationid").cast("long").alias("locationid"), (_hour("pickup_datetime") % SLOTS).alias("slot")).agg(
        F.count(F.lit(1)).alias("n")
    )
    slots = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SLOTS - 1).cast("long"))).alias("slot")
    grid = zones.select(F.col("locationid").cast("long").alias("locationid"), "borough", slots)
    seen = F.floor((hours - 1 - F.pmod(F.col("slot") - first, F.lit(SLOTS))) / SLOTS) + 1  # how often the slot occurred
    cells = grid.join(counts, ["locationid", "slot"], "left").select(
        "locationid", "borough", "slot", F.coalesce("n", F.lit(0)).alias("n"), seen.alias("seen"), (F.col("slot") % 24).alias("hour")
    )

    def total(column: str, *keys: str) -> F.Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    profile = total("n", "borough", "hour") * F.count("n").over(Window.partitionBy("borough", "slot")) / total("seen", "borough", "hour")
    borough = (total("n", "borough", "slot") + PROFILE_WEEKS * profile) / (F.col("seen") + PROFILE_WEEKS)
    share = (total("n", "locationid") + 1) / (total("n", "borough") + F.count("n").over(Window.partitionBy("borough", "slot")))
    own = (F.col("n") + SHARE_WEEKS * borough * share) / (F.col("seen") + SHARE_WEEKS)
    return cells.select("locationid", "borough", "slot", own.cast("double").alias("predicted_pickups"))


def forecast(model: DataFrame, start: dt.datetime, hours: int = SLOTS) -> DataFrame:
    """``locationid, pickup_hour, predicted_pickups`` for every zone and each of the ``hours`` from ``start``."""
    times = F.sequence(datetime_literal(start), datetime_literal(start + dt.timedelta(hours=hours - 1)), F.expr("INTERVAL 1 HOUR"))
    upcoming = model.sparkSession.range(1).select(F.explode(times).alias("pickup_hour"))
    slots = upcoming.select("pickup_hour", (_hour("pickup_hour") % SLOTS).alias("slot"))
    return model.join(F.broadcast(slots), "slot").select("locationid", "pickup_hour", "predicted_pickups")


def forecast_errors(
    predicted: DataFrame, trips: DataFrame, zones: DataFrame, start: dt.datetime, split: dt.datetime, end: dt.datetime
) -> DataFrame:
    """One row: mean absolute error per borough and hour from ``split`` to ``end``, of the forecast and of each borough's past mean."""
    boroughs = zones.select(F.col("locationid").cast("long").alias("locationid"), "borough")
    counted = _between(trips, start, end).groupBy(F.col("pulocationid").cast("long").alias("locationid"), _hour("pickup_datetime").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    past = F.col("hour") < _hour(datetime_literal(split))
    mean = counted.where(past).join(boroughs, "locationid").groupBy("borough").agg(
        (F.sum("n") / ((split - start).total_seconds() / 3600)).alias("baseline")
    )
    hours = predicted.withColumn("hour", _hour("pickup_hour"))
    actual = hours.join(counted.where(~past), ["locationid", "hour"], "left").join(boroughs, "locationid")
    hourly = actual.groupBy("borough", "hour").agg(
        F.sum("predicted_pickups").alias("predicted"), F.sum(F.coalesce("n", F.lit(0))).alias("actual")
    )
    compared = hourly.join(mean, "borough", "left").fillna(0.0, ["baseline"])
    return compared.agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("forecast_error"),
        F.avg(F.abs(F.col("baseline") - F.col("actual"))).alias("baseline_error"),
    )


def pickup_demand_forecast_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.datetime = dt.datetime(2021, 6, 1),
    split: dt.datetime = dt.datetime(2021, 6, 24),
) -> DataFrame:
    """Expected high-volume pickups per zone and hour of the week after ``split``; the model and its errors are stored."""
    folder = run_folder(spark, "pickup_demand_forecast")
    trips, zones = tables.hvfhv_trips(spark, data_dir), tables.zone_lookup(spark, data_dir)
    model = materialize(train(trips, zones, start, split), f"{folder}/model")
    predicted = forecast(model, split)
    materialize(forecast_errors(predicted, trips, zones, start, split, split + dt.timedelta(days=7)), f"{folder}/errors")
    return predicted
