"""Small raw-table rows built by the tests; every value is made up for the tests."""

import datetime as dt

GREEN_SCHEMA = (
    "vendorid string, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, ratecodeid double, pulocationid long, dolocationid long, passenger_count double, "
    "trip_distance double, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "ehail_fee double, improvement_surcharge double, total_amount double, payment_type long, trip_type double, "
    "congestion_surcharge double"
)
GREEN_COLS = [c.split()[0] for c in GREEN_SCHEMA.split(", ")]

ZONE_SCHEMA = "locationid long, borough string, zone string, service_zone string"

TURNSTILE_SCHEMA = (
    "ca string, unit string, scp string, station string, linename string, division string, "
    "date string, time string, entries long, exits long"
)


def green_row(**kw):
    base = {
        "vendorid": "2",
        "lpep_pickup_datetime": dt.datetime(2019, 5, 1, 8, 0, 0),
        "lpep_dropoff_datetime": dt.datetime(2019, 5, 1, 8, 20, 0),
        "store_and_fwd_flag": "N",
        "ratecodeid": 1.0,
        "pulocationid": 1,
        "dolocationid": 2,
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "ehail_fee": None,
        "improvement_surcharge": 0.3,
        "total_amount": 13.3,
        "payment_type": 1,
        "trip_type": 1.0,
        "congestion_surcharge": 2.75,
    }
    base.update(kw)
    return tuple(base[c] for c in GREEN_COLS)


def green_frame(spark, rows):
    return spark.createDataFrame(rows, GREEN_SCHEMA)


def yellow_frame(spark, rows):
    df = green_frame(spark, rows).drop("ehail_fee", "trip_type")
    return df.withColumnsRenamed({"lpep_pickup_datetime": "tpep_pickup_datetime", "lpep_dropoff_datetime": "tpep_dropoff_datetime"})


def zones_frame(spark):
    rows = [
        (1, "Northside", "Alpha Park", "Boro Zone"),
        (2, "Northside", "Beta Square", "Yellow Zone"),
        (3, "Southside", "Alpha Park", "Boro Zone"),
        (4, "Unknown", "NV", "N/A"),
        (5, "Unknown", None, "N/A"),
    ]
    return spark.createDataFrame(rows, ZONE_SCHEMA)


def reading(ca, unit, scp, station, date, time, entries, exits=0, linename="L1", division="D1"):
    return (ca, unit, scp, station, linename, division, date, time, entries, exits)
