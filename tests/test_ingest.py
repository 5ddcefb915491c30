"""Landing, conversion and loading jobs: round trips, restarts and header checks."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from metroflow.plans import ingest
from metroflow.sources import tables
from metroflow.sources.sinks import write_csv
from metroflow.sources.storage import is_committed, list_files


def test_land_missing_months_lands_only_uncommitted_months(spark, sf001, scratch_dir):
    src = tables.hvfhv_trips(spark, sf001)
    root = f"{scratch_dir}/lake"
    first = ingest.land_missing_months(spark, src, root, 2021, month=6)
    assert len(first) == 1
    june = first[0]
    # A month that stopped half-way: an attempt folder without the commit marker.
    may = ingest.month_file(root, "fhvhv", "fhvhv_tripdata", 2021, 5, "csv.gz")
    os.makedirs(f"{root}/_attempts/stopped/fhvhv_tripdata_2021-05.csv.gz")
    with open(f"{root}/_attempts/stopped/fhvhv_tripdata_2021-05.csv.gz/part-00000.csv", "w") as f:
        f.write("row_index\n0\n")
    assert not is_committed(spark, may)
    second = ingest.land_missing_months(spark, src, root, 2021, month=0)
    assert second == [may]
    landed = ingest.read_landed_months(spark, [may, june], ingest.HVFHV_SCHEMA)
    assert landed.count() == src.count()
    per_month = landed.groupBy(F.month("pickup_datetime").alias("m")).agg(
        F.min("row_index").alias("lo"), F.max("row_index").alias("hi"), F.count_distinct("row_index").alias("n"), F.count("*").alias("rows")
    ).collect()
    for r in per_month:
        assert r.lo == 0 and r.hi == r.rows - 1 and r.n == r.rows


def test_land_trips_parquet_appends_on_rerun(spark, sf001, scratch_dir):
    green = tables.green_trips(spark, sf001)
    path = ingest.land_month_parquet(green, scratch_dir, "green", 2020, 1, "lpep_pickup_datetime")
    assert path.endswith("green/green_tripdata_2020-01.parquet")
    n = spark.read.parquet(path).count()
    ingest.land_month_parquet(green, scratch_dir, "green", 2020, 1, "lpep_pickup_datetime")
    assert spark.read.parquet(path).count() == 2 * n
    assert all(f.endswith(".gz.parquet") for f in list_files(spark, path))


def test_csv_to_parquet_writes_even_files_and_rejects_wrong_header(spark, sf001, scratch_dir):
    src = tables.hvfhv_trips(spark, sf001)
    text = src.select(*[F.substring(F.col(c).cast("string"), 1, 19).alias(c) if c.endswith("datetime") else F.col(c) for c in src.columns])
    write_csv(text.repartition(2), f"{scratch_dir}/good")
    out = ingest.csv_to_parquet(spark, f"{scratch_dir}/good", ingest.HVFHV_SCHEMA, f"{scratch_dir}/pq", files=24)
    assert out.count() == src.count()
    assert len(list_files(spark, f"{scratch_dir}/pq", ".parquet")) == 24
    write_csv(text.withColumnRenamed("sr_flag", "shared"), f"{scratch_dir}/bad")
    with pytest.raises(Exception):
        ingest.csv_to_parquet(spark, f"{scratch_dir}/bad", ingest.HVFHV_SCHEMA, f"{scratch_dir}/pq_bad").count()


def test_missing_passengers_counts_nan_and_null(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2019, 2, 3), None), (dt.datetime(2019, 2, 4), float("nan")), (dt.datetime(2019, 3, 1), 1.0), (dt.datetime(2019, 4, 1), None)],
        "tpep_pickup_datetime timestamp_ntz, passenger_count double",
    )
    got = sorted(tuple(r) for r in ingest.missing_passenger_counts(df, "tpep_pickup_datetime", 2019, [2, 3]).collect())
    assert got == [(dt.date(2019, 2, 1), 2, 2), (dt.date(2019, 3, 1), 1, 0)]


def test_feed_freshness_status(spark, scratch_dir):
    # Made-up pickups for the test: one feed is current but for a clock that went astray, one is old, one has no date.
    at = lambda *when: (dt.datetime(*when),)
    feeds = {
        "green_trips": ("lpep_pickup_datetime timestamp_ntz", [at(2021, 6, 30, 18), at(2041, 1, 1)]),
        "yellow_trips": ("tpep_pickup_datetime timestamp_ntz", [at(2021, 6, 30, 17, 59, 59), at(2021, 7, 1, 0, 0, 1)]),
        "fhv_trips": ("pickup_datetime string", [("2021-07-01 00:00:00",), ("2021-06-31 10:00:00",), (None,)]),
        "hvfhv_trips": ("pickup_datetime timestamp_ntz", [at(2021, 7, 2), (None,)]),
    }
    for feed, (schema, rows) in feeds.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{feed}.parquet")
    expected = {
        "green_trips": (dt.datetime(2021, 6, 30, 18), "pass"), "yellow_trips": (dt.datetime(2021, 6, 30, 17, 59, 59), "error"),
        "fhv_trips": (dt.datetime(2021, 7, 1), "pass"), "hvfhv_trips": (None, "error"),
    }
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for session_zone in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            assert {r.feed: (r.latest_pickup, r.status) for r in ingest.feed_freshness(spark, scratch_dir).collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    warned = ingest.feed_freshness(spark, scratch_dir, warn_after=dt.timedelta(hours=5)).collect()
    assert {r.feed: r.status for r in warned} == {"green_trips": "warn", "yellow_trips": "error", "fhv_trips": "pass", "hvfhv_trips": "error"}


def test_monthly_scan_reads_only_present_months(spark, sf001, scratch_dir):
    from metroflow.sources.files import monthly_scan

    src = tables.hvfhv_trips(spark, sf001)
    ingest.land_missing_months(spark, src, scratch_dir, 2021, month=0)
    df = monthly_scan(spark, f"{scratch_dir}/fhvhv", "fhvhv_tripdata", 2021, 0, schema=None)
    periods = {r.period: r["count"] for r in df.groupBy("period").count().collect()}
    assert set(periods) == {"2021-05", "2021-06"}
    assert sum(periods.values()) == src.count()


def test_seed_load_types_overridden_columns(spark, scratch_dir):
    from metroflow.sources.files import seed_load

    zones = spark.createDataFrame([("1", "Northside", "Alpha Park", "Boro Zone"), ("x", "Unknown", None, "N/A")],
                                  "LocationID string, Borough string, Zone string, service_zone string")
    write_csv(zones.coalesce(1), f"{scratch_dir}/seed.csv", compression=None, quote_all=True)
    got = seed_load(spark, f"{scratch_dir}/seed.csv", {"LocationID": "bigint"}).orderBy("borough").collect()
    assert got[0].locationid == 1 and got[1].locationid is None and got[1].zone is None
