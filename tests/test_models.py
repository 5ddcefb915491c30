"""Trip and turnstile models on hand-built rows with known answers."""

import datetime as dt

from builders import green_frame, green_row, yellow_frame, zones_frame
from metroflow.plans import fhv, hvfhv, trips


def test_staging_keeps_valid_vendors_and_years(spark):
    rows = [
        green_row(vendorid="1", lpep_pickup_datetime=dt.datetime(2018, 12, 31, 23, 59, 59)),
        green_row(vendorid="1.0", lpep_pickup_datetime=dt.datetime(2019, 1, 1, 0, 0, 0)),
        green_row(vendorid="2", lpep_pickup_datetime=dt.datetime(2020, 12, 31, 23, 59, 59)),
        green_row(vendorid="2", lpep_pickup_datetime=dt.datetime(2021, 1, 1, 0, 0, 0)),
        green_row(vendorid="bad", lpep_pickup_datetime=dt.datetime(2019, 6, 1)),
        green_row(vendorid=None, lpep_pickup_datetime=dt.datetime(2019, 6, 2)),
    ]
    got = trips.stage_green_trips(green_frame(spark, rows)).select("vendorid", "pickup_datetime").collect()
    assert sorted(map(tuple, got)) == [(1, dt.datetime(2019, 1, 1)), (2, dt.datetime(2020, 12, 31, 23, 59, 59))]


def test_staging_survivor_does_not_depend_on_input_order(spark):
    rows = [green_row(fare_amount=12.0), green_row(fare_amount=9.0), green_row(fare_amount=None)]
    for order in (rows, rows[::-1]):
        got = trips.stage_green_trips(green_frame(spark, order).repartition(3)).collect()
        assert len(got) == 1 and float(got[0].fare_amount) == 9.0


def test_yellow_staging_sets_trip_type_and_ehail(spark):
    got = trips.stage_yellow_trips(yellow_frame(spark, [green_row()])).first()
    assert got.trip_type == 1 and float(got.ehail_fee) == 0.0


def test_fact_trips_drop_unknown_orphan_and_null_ends(spark):
    green = green_frame(
        spark,
        [
            green_row(pulocationid=1, dolocationid=2),
            green_row(pulocationid=4, dolocationid=2, lpep_pickup_datetime=dt.datetime(2019, 5, 2)),
            green_row(pulocationid=1, dolocationid=999, lpep_pickup_datetime=dt.datetime(2019, 5, 3)),
            green_row(pulocationid=None, dolocationid=2, lpep_pickup_datetime=dt.datetime(2019, 5, 4)),
        ],
    )
    yellow = yellow_frame(spark, [green_row(pulocationid=1, dolocationid=2)])
    facts = trips.trip_facts(trips.stage_green_trips(green), trips.stage_yellow_trips(yellow), zones_frame(spark))
    got = facts.select("service_type", "tripid", "pickup_zone", "dropoff_borough").collect()
    assert sorted(r.service_type for r in got) == ["Green", "Yellow"]
    assert got[0].tripid == got[1].tripid


def test_mart_merges_ids_sharing_a_zone_name_and_keeps_null_ehail(spark):
    green = green_frame(
        spark,
        [
            green_row(pulocationid=1, lpep_pickup_datetime=dt.datetime(2019, 5, 1, 8)),
            green_row(pulocationid=3, lpep_pickup_datetime=dt.datetime(2019, 5, 9, 8)),
        ],
    )
    yellow = yellow_frame(spark, [green_row(pulocationid=1)])
    mart = trips.zone_revenue(trips.trip_facts(trips.stage_green_trips(green), trips.stage_yellow_trips(yellow), zones_frame(spark)))
    got = {r.service_type: r for r in mart.collect()}
    assert got["Green"].revenue_zone == "Alpha Park" and got["Green"].total_monthly_trips == 2
    assert got["Green"].revenue_monthly_ehail_fee is None
    assert float(got["Yellow"].revenue_monthly_ehail_fee) == 0.0
    assert got["Green"].revenue_month == dt.datetime(2019, 5, 1)


def test_zone_dimension_relabels_and_keeps_unknown(spark):
    got = {r.locationid: r.service_zone for r in trips.zone_dimension(zones_frame(spark)).collect()}
    assert got == {1: "Green Zone", 2: "Yellow Zone", 3: "Green Zone", 4: "N/A", 5: "N/A"}


def test_fhv_staging_keeps_repeated_keys(spark):
    rows = [(0, "B00001", "2019-01-01 10:00:00", None, 1.0, None, None, "B00002")] * 2
    raw = spark.createDataFrame(rows, "int64_field_0 long, dispatching_base_num string, pickup_datetime string, "
                                "dropoff_datetime string, pulocationid double, dolocationid double, sr_flag double, "
                                "affiliated_base_number string")
    staged = fhv.stage_fhv_trips(fhv.typed_fhv(raw))
    assert staged.count() == 2
    dups = fhv.trip_key_duplicates(staged).collect()
    assert len(dups) == 1 and dups[0].occurrences == 2


def test_top_zone_pairs_groups_unmatched_ends(spark):
    trips_df = spark.createDataFrame(
        [(1, 2), (999, 2), (1, 998), (1, 2)], "pulocationid int, dolocationid int"
    )
    got = [tuple(r) for r in hvfhv.top_zone_pairs(trips_df, zones_frame(spark)).collect()]
    assert got == [("Alpha Park / Beta Square", 2), (None, 2)]


def test_staging_sample_run_caps_rows(spark, sf001):
    full = trips.stg_green_trips_job(spark, sf001)
    capped = trips.staging_sample_run_job(spark, sf001)
    n = full.count()
    assert capped.count() == min(100, n)
    assert capped.exceptAll(full).count() == 0
    assert trips.staging_sample_run_job(spark, sf001, test_run=False).count() == n
