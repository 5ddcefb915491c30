"""Hand-made rows at the edges: session time zones, reruns of a load, and values that are not JSON objects."""

from __future__ import annotations

import datetime as dt

import pytest

from metroflow.plans import hvfhv, ingest


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_day_and_month_bounds_ignore_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        times = ["2021-06-14 23:59:59", "2021-06-15 00:00:00", "2021-06-15 23:59:59", "2021-06-16 00:00:00", "2021-07-01 00:00:00"]
        rows = spark.createDataFrame([(t,) for t in times], "t string").selectExpr("cast(t as timestamp_ntz) pickup_datetime")
        assert hvfhv.trips_on_day(rows, dt.date(2021, 6, 15)).first()[0] == 2
        assert ingest.rows_in_month(rows, "pickup_datetime", 2021, 6).count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
