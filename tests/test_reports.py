"""The demand forecast, fleet peaks, the layout for lookups and the compacted ride log."""

import datetime as dt

from pyspark.sql import functions as F

from metroflow.plans import demand, fleet, layout, trips
from metroflow.plans import reference_sql as plan_sql
from metroflow.sources import tables
from metroflow.sources.versions import current, publish
from metroflow.streaming import compaction
from metroflow.streaming import reference_sql as stream_sql
from oracle import assert_same_rows

START, SPLIT, END = dt.datetime(2021, 6, 1), dt.datetime(2021, 6, 24), dt.datetime(2021, 7, 1)


def test_forecast_beats_the_past_mean_and_covers_every_zone_and_hour(spark, data_root):
    folder = str(data_root / "sf0.1")
    hvfhv, zones = tables.hvfhv_trips(spark, folder), tables.zone_lookup(spark, folder)
    model = demand.train(hvfhv, zones, START, SPLIT).persist()
    predicted = demand.forecast(model, SPLIT)
    rows = predicted.agg(F.count("*"), F.count_distinct("locationid", "pickup_hour"), F.min("predicted_pickups"), F.min("pickup_hour"), F.max("pickup_hour"))
    n, distinct, least, first, last = rows.first()
    assert n == distinct == 265 * 168 and least >= 0 and (first, last) == (SPLIT, END - dt.timedelta(hours=1))
    errors = demand.forecast_errors(predicted, hvfhv, zones, START, SPLIT, END).first()
    assert errors.baseline_error > 1 and errors.forecast_error <= 0.8 * errors.baseline_error


def test_later_trips_do_not_influence_the_forecast(spark, sf001):
    hvfhv, zones = tables.hvfhv_trips(spark, sf001), tables.zone_lookup(spark, sf001)
    rows = lambda df: sorted(map(tuple, demand.train(df, zones, START, SPLIT).collect()))
    assert rows(hvfhv) == rows(hvfhv.where(F.col("pickup_datetime") < F.lit("2021-06-24").cast("timestamp_ntz")))


def test_fleet_peaks_match_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(fleet.peak_trips_under_way_job(spark, folder), folder, plan_sql.query("peak_trips_under_way"))


def test_a_trip_that_ends_as_another_begins_does_not_overlap_it(spark):
    at = lambda day, hour: dt.datetime(2021, 6, day, hour)
    rows = [("B1", at(1, 23), at(2, 5)), ("B1", at(1, 22), at(2, 5)), ("B1", at(2, 5), at(2, 6)), ("B1", at(2, 7), at(2, 7)), ("B2", at(3, 0), at(3, 1))]
    schema = "dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz"
    got = {tuple(r) for r in fleet.daily_peaks(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        ("B1", dt.date(2021, 6, 1), 2, at(1, 23)), ("B1", dt.date(2021, 6, 2), 2, at(2, 0)), ("B2", dt.date(2021, 6, 3), 1, at(3, 0)),
    }


def test_each_lookup_reads_only_part_of_the_trips(spark, data_root):
    folder = str(data_root / "sf0.1")
    costs = layout.trip_lookup_layout_job(spark, folder).persist()
    facts = trips.fact_trips_frame(spark, folder).count()
    by_column = costs.groupBy("column_name").agg(F.sum("trips").alias("trips"), F.avg("rows_read").alias("read")).collect()
    assert {r.column_name for r in by_column} == set(layout.LOOKUPS)
    assert all(r.trips == facts and r.read <= 0.5 * facts for r in by_column)
    assert costs.where("rows_read < trips").count() == 0


def test_compacted_log_matches_reference_sql(spark, sf001, odd_dir):
    for folder in (sf001, odd_dir):
        assert_same_rows(compaction.compact_ride_log_job(spark, folder), folder, stream_sql.query("compact_ride_log"))


def test_compacting_again_changes_nothing(spark, sf001, scratch_dir):
    log = tables.ride_messages(spark, sf001).select(*compaction.LOG_COLUMNS)
    as_of, hour = log.agg(F.max("timestamp")).first()[0], dt.timedelta(hours=1)
    publish(log, scratch_dir)
    once = compaction.compact_log(spark, scratch_dir, hour, as_of)
    compaction.compact_log(spark, scratch_dir, hour, as_of)
    again = current(spark, scratch_dir)
    assert 0 < once.count() < log.count() and once.exceptAll(again).count() == again.exceptAll(once).count() == 0
