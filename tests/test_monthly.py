"""The trip warehouse grown by months: check standings, stored tables, repeated and interrupted loads."""

import datetime as dt
import threading

import pytest
from pyspark.sql import functions as F

from builders import green_frame, green_row, yellow_frame, zones_frame
from metroflow.operators.quality import Check, run_checks, standing_by_part, summarise_part
from metroflow.plans import fhv, monthly, quality_reports, trips
from metroflow.sources import tables
from metroflow.sources.sinks import replace_table
from metroflow.sources.versions import new_version
from oracle import normalised


def rows_of(df):
    return normalised(map(tuple, df.collect()))


def staged_models(spark, folder):
    frames = trips.staged_green(spark, folder), trips.staged_yellow(spark, folder), fhv.staged_fhv_frame(spark, folder)
    return dict(zip(quality_reports.TRIP_MODELS, frames))


def month_of_trips(spark, month, *payments):
    # Made-up trips, one a minute.
    pickups = [dt.datetime(2019, month, 3, 8, minute) for minute in range(len(payments))]
    green = green_frame(spark, [green_row(lpep_pickup_datetime=at, payment_type=p) for at, p in zip(pickups, payments)])
    yellow = yellow_frame(spark, [green_row()]).limit(0)
    for_hire = fhv.stage_fhv_trips(
        spark.createDataFrame([], "int64_field_0 long, dispatching_base_num string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pulocationid double, dolocationid double, sr_flag double, affiliated_base_number string")
    )
    return dict(zip(quality_reports.TRIP_MODELS, [trips.stage_green_trips(green), trips.stage_yellow_trips(yellow), for_hire]))


def test_a_repeated_load_replaces_its_month_and_an_interrupted_one_changes_nothing(spark, scratch_dir):
    zones, may, june = zones_frame(spark), dt.date(2019, 5, 1), dt.date(2019, 6, 1)
    warehouse = f"{scratch_dir}/warehouse"
    monthly.load_month(month_of_trips(spark, 5, 1, 9), zones, warehouse, may)
    monthly.load_month(month_of_trips(spark, 6, 9, 8, 2), zones, warehouse, june)
    facts = lambda: monthly.warehouse_table(spark, warehouse, monthly.FACTS)
    before, standing = rows_of(facts()), rows_of(monthly.checks_by_load(spark, warehouse))
    assert len(before) == 5
    # Payment type 9 occurs in both months and is one violation.
    odd = {r.load_month: r.violations for r in monthly.checks_by_load(spark, warehouse).where("check_name = 'accepted_values' AND model = 'stg_green_trips'").collect()}
    assert odd == {may: 1, june: 2}
    monthly.load_month(month_of_trips(spark, 5, 1, 9), zones, warehouse, may)
    assert (rows_of(facts()), rows_of(monthly.checks_by_load(spark, warehouse))) == (before, standing)
    # A load that stops before its marker is written is never read.
    replace_table(facts(), f"{new_version(f'{warehouse}/2019-07')}/{monthly.FACTS}")
    assert rows_of(facts()) == before


def test_tables_of_a_load_that_need_no_other_are_written_at_once(spark, scratch_dir, monkeypatch):
    all_three = threading.Barrier(3, timeout=60)

    def write(df, path, *layout, **more):
        if not path.endswith(trips.REVENUE_TABLE):
            all_three.wait()
        return replace_table(df, path, *layout, **more)

    monkeypatch.setattr(monthly, "replace_table", write)
    monthly.load_month(month_of_trips(spark, 5, 1, 9), zones_frame(spark), scratch_dir, dt.date(2019, 5, 1))
    assert monthly.warehouse_table(spark, scratch_dir, trips.REVENUE_TABLE).count() == 1


def test_no_trips_no_loads(spark, scratch_dir):
    staged = {name: rows.limit(0) for name, rows in month_of_trips(spark, 5, 1).items()}
    got = monthly.checks_by_load(spark, monthly.load_all_months(staged, zones_frame(spark), scratch_dir))
    assert got.count() == 0 and got.columns == ["load_month", "model", "column_name", "check_name", "violations", "status"]


def test_summaries_of_parts_add_up_to_the_whole_report(spark):
    checks = [
        Check("t", "k", "unique"), Check("t", "k", "not_null"), Check("t", "v", "accepted_values", "error", values=("a", "b")),
        Check("t", "v", "relationships", parent=("p", "v")),
    ]
    rows = [(1, 1, "a"), (1, 1, "x"), (1, None, None), (2, 2, "x"), (2, 3, "y"), (2, None, "b"), (3, 4, "a"), (3, 4, "y"), (3, 4, "z")]
    t, p = spark.createDataFrame(rows, "part int, k int, v string"), spark.createDataFrame([("a",), ("x",), (None,)], "v string")
    parts = [summarise_part({"t": t.where(F.col("part") == i), "p": p}, checks).withColumn("part", F.lit(i)) for i in (1, 2, 3)]
    got = standing_by_part(parts[0].unionByName(parts[1]).unionByName(parts[2]), "part")
    for i in (1, 2, 3):
        expected = run_checks({"t": t.where(F.col("part") <= i), "p": p}, checks)
        assert rows_of(got.where(F.col("part") == i).drop("part")) == rows_of(expected)
