"""Physical plans: filters reach the scan, partitions are pruned, lookups broadcast, no Python UDFs."""

import datetime as dt
import re

from plans import plan_text
from metroflow.plans import fhv, hvfhv, trips
from metroflow.sources import tables
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import versions


def test_year_filter_is_pushed_into_the_scan(spark, sf001):
    text = plan_text(trips.staged_green(spark, sf001))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_trip_facts_broadcast_the_zone_lookup(spark, sf001):
    text = plan_text(trips.fact_trips_frame(spark, sf001))
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", text)) == 2
    assert "SortMergeJoin" not in text


def test_range_query_reads_only_matching_day_partitions(spark, sf001):
    path = run_folder(spark, "plan_test") + "/fhv_partitioned"
    stored = fhv.store_partitioned(fhv.typed_fhv_frame(spark, sf001), path)
    q = fhv.bases_in_range(stored, dt.date(2019, 3, 1), dt.date(2019, 3, 31), day_col="pickup_day")
    text = plan_text(q)
    assert "PartitionFilters: [isnotnull(pickup_day" in text
    plain = fhv.bases_in_range(fhv.typed_fhv_frame(spark, sf001), dt.date(2019, 3, 1), dt.date(2019, 3, 31))
    assert q.first()[0] == plain.first()[0]


def test_top_k_reads_only_needed_columns(spark, sf001):
    text = plan_text(hvfhv.top_dispatch_bases(tables.hvfhv_trips(spark, sf001)))
    assert "ReadSchema: struct<dispatching_base_num:string>" in text
    assert "TakeOrderedAndProject" in text


def test_trips_on_day_same_through_sql(spark, sf001):
    df = tables.hvfhv_trips(spark, sf001)
    assert hvfhv.trips_on_day(df).first()[0] == hvfhv.trips_on_day_sql(spark, df).first()[0]


def test_command_line_registry_names_every_job():
    from metroflow.jobs import JOBS

    assert len(JOBS) > 70
    assert all(callable(f) for f in JOBS.values())


def test_clustered_layout_sorts_each_file_by_base(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    path = run_folder(spark, "plan_test") + "/fhv_clustered"
    stored = fhv.store_partitioned(fhv.typed_fhv_frame(spark, sf001), path, ("affiliated_base_number",))
    files = spark.read.parquet(versions(spark, path)[-1]).select(
        F.input_file_name().alias("f"), F.monotonically_increasing_id().alias("i"), "affiliated_base_number"
    )
    w = Window.partitionBy("f").orderBy("i")
    with_prev = files.withColumn("prev", F.lag("affiliated_base_number").over(w))
    out_of_order = with_prev.where(
        F.col("prev").isNotNull()
        & F.col("affiliated_base_number").isNotNull()
        & (F.col("affiliated_base_number") < F.col("prev"))
    )
    assert stored.count() > 0 and out_of_order.count() == 0
