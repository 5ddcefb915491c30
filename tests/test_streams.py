"""Ride streams: the drained result equals the batch answer, also across a restart."""

import datetime as dt
import json

import pytest
from builders import zones_frame
from pyspark.sql import functions as F

from metroflow.sources import tables
from metroflow.sources.storage import list_files
from metroflow.streaming import spells, warehouse
from metroflow.streaming.replay import follow, land_in_order, replay


def _split_messages(spark, data_dir, folder):
    msgs = tables.ride_messages(spark, data_dir)
    msgs.where(F.col("offset") % 2 == 0).coalesce(1).write.parquet(f"{folder}/part1")
    msgs.where(F.col("offset") % 2 == 1).coalesce(1).write.parquet(f"{folder}/part2")
    return msgs


def _copy_in(spark, src, dst):
    spark.read.parquet(src).coalesce(1).write.mode("append").parquet(dst)


def expected_rides(log):
    """Distinct rides and all other messages, worked out one by one."""
    found, unread = {}, []
    for r in log.collect():
        try:
            value = json.loads(r.value)
            pickup = dt.datetime.strptime(value["pickup_datetime"], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError, KeyError):
            unread.append((r.topic, r.partition, r.offset))
            continue
        whole = lambda name: None if value.get(name) is None else int(float(value[name]))
        dropoff = value.get("dropoff_datetime") and dt.datetime.strptime(value["dropoff_datetime"], "%Y-%m-%d %H:%M:%S")
        ride = (r.topic, whole("pickup_location_id"), whole("dropoff_location_id"), pickup, dropoff or None)
        found[(r.topic, None if r.key is None else bytes(r.key), bytes(r.value))] = ride
    return sorted(found.values(), key=str), sorted(unread)


def test_rides_are_stored_once_across_batches_and_restarts(spark, sf001, scratch_dir):
    log = tables.read_table(spark, sf001, "ride_arrivals")
    rides_expected, unread_expected = expected_rides(log)
    assert 0 < len(unread_expected) and len(rides_expected) + len(unread_expected) < log.count()

    def stored(folder):
        unread = spark.read.parquet(f"{folder}/quarantine").select("topic", "partition", "offset").collect()
        return sorted(map(tuple, warehouse.stored_rides(spark, folder).collect()), key=str), sorted(map(tuple, unread))

    # In one batch; then in several, with a stop in between and a batch that had stored everything before it stopped.
    whole, cut = f"{scratch_dir}/whole", f"{scratch_dir}/cut"
    land_in_order(log, "batch", f"{whole}/inbox", 1)
    warehouse.start_ride_warehouse(follow(spark, f"{whole}/inbox", log), whole).awaitTermination()
    assert stored(whole) == (rides_expected, unread_expected)
    land_in_order(log.where("batch < 30"), "batch", f"{cut}/inbox", 2)
    warehouse.start_ride_warehouse(follow(spark, f"{cut}/inbox", log), cut).awaitTermination()
    later = log.where("batch >= 30")
    warehouse.store_batch(later, 2, f"{cut}/rides", f"{cut}/quarantine")
    later.write.mode("append").parquet(f"{cut}/inbox")
    warehouse.start_ride_warehouse(follow(spark, f"{cut}/inbox", log), cut).awaitTermination()
    assert stored(cut) == (rides_expected, unread_expected)


def test_spells_are_those_of_all_rides_in_any_order(spark, sf001, scratch_dir):
    log = tables.read_table(spark, sf001, "ride_arrivals")
    pickups: dict[int, list[dt.datetime]] = {}
    for r in log.collect():
        try:
            value = json.loads(r.value)
            zone, when = int(float(value["pickup_location_id"])), dt.datetime.strptime(value["pickup_datetime"], "%Y-%m-%d %H:%M:%S")
        except (TypeError, ValueError, KeyError):
            continue
        pickups.setdefault(zone, []).append(when)
    expected = []
    for zone, times in pickups.items():
        run: list[dt.datetime] = []
        for when in [*sorted(times), dt.datetime.max]:
            if run and when - run[-1] > dt.timedelta(minutes=10):
                expected.append((zone, run[0], run[-1], len(run)))
                run = []
            run.append(when)
    assert max(n for *_, n in expected) > 3
    assert sorted(map(tuple, spells.stream_zone_busy_spells_job(spark, sf001).collect())) == sorted(expected)

    # Late hours first, a stop, and a batch that had published before it stopped.
    land_in_order(log.where("batch >= 20"), "batch", f"{scratch_dir}/inbox", 2)
    spells.start_spells(follow(spark, f"{scratch_dir}/inbox", log), scratch_dir).awaitTermination()
    early = log.where("batch < 20")
    last = spells.current(spark, f"{scratch_dir}/spells").agg(F.max("stream_batch")).first()[0]
    spells.add_batch(early, last + 1, f"{scratch_dir}/spells")
    early.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/inbox")
    spells.start_spells(follow(spark, f"{scratch_dir}/inbox", log), scratch_dir).awaitTermination()
    assert sorted(map(tuple, spells.stored_spells(spark, scratch_dir).collect())) == sorted(expected)


def test_a_busy_zone_has_one_row_for_each_slot_before_spells_are_merged(spark):
    # Made-up rides for the test: one a second for twenty minutes, one just within the gap of a spell and one just beyond it.
    start = dt.datetime(2019, 1, 1, 10)
    seconds = [*range(1200), 1199 + 600, 1199 + 600 + 601]
    rows = [(json.dumps({"pickup_location_id": 1, "pickup_datetime": str(start + dt.timedelta(seconds=s))}).encode(),) for s in seconds]
    slots = spells.ride_slots(spark.createDataFrame(rows, "value binary"))
    assert sorted(r.rides for r in slots.collect()) == [1, 1, 600, 600]
    found = sorted((r.spell_start, r.spell_end, r.rides) for r in spells.merged_spells(slots).collect())
    at = [start + dt.timedelta(seconds=s) for s in (0, 1799, 2400)]
    assert found == [(at[0], at[1], 1201), (at[2], at[2], 1)]


@pytest.fixture(scope="module")
def messages_in_files(spark, tmp_path_factory):
    """A data folder whose message table is a folder of two files."""
    # Made-up ride messages for the test: two green and two for-hire rides of one zone within ten minutes.
    value = '{"pickup_location_id": 1, "pickup_datetime": "2019-01-01 10:0%d:00"}'
    rows = [
        (b"1", (value % n).encode(), "rides_green" if n < 2 else "rides_fhv", 0, n, dt.datetime(2019, 1, 1, 10, n), 0)
        for n in range(4)
    ]
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp_ntz, timestamptype int"
    folder = str(tmp_path_factory.mktemp("messages"))
    for half in (rows[::2], rows[1::2]):
        spark.createDataFrame(half, schema).coalesce(1).write.mode("append").parquet(f"{folder}/ride_messages.parquet")
    zones_frame(spark).write.parquet(f"{folder}/zone_lookup.parquet")
    return folder


@pytest.mark.parametrize("start, stored", [
    (warehouse.start_ride_warehouse, warehouse.stored_rides),
    (spells.start_spells, spells.stored_spells),
])
def test_a_replayed_step_is_one_batch_however_many_files_it_has(spark, scratch_dir, start, stored):
    # Made-up rides for the test, an hour apart, in eight files; two steps bring four each.
    value = F.format_string('{"pickup_location_id": 1, "pickup_datetime": "2019-01-01 %02d:00:00"}', "batch").cast("binary")
    log = spark.range(8).repartition(8).select(
        F.col("id").alias("batch"), F.lit("rides_fhv").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset")
    ).withColumn("key", F.lit("1").cast("binary")).withColumn("value", value)
    replay(log, "batch", f"{scratch_dir}/inbox", 2, lambda messages: start(messages, scratch_dir))
    assert stored(spark, scratch_dir).count() == 8
    assert len(list_files(spark, f"{scratch_dir}/inbox", ".parquet")) > 2
    assert len(list_files(spark, f"{scratch_dir}/checkpoint/commits")) == 2


def test_filters_on_ride_columns_do_not_parse_values_again(spark):
    messages = spark.createDataFrame([(b"{}",)], "value binary")
    plan = warehouse.read_rides(messages).where("pickup_location_id IS NOT NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
