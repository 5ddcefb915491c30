"""Tables replaced in place: by another process, while a reader looks on, and after a stop midway."""

import subprocess
import sys

from metroflow.plans import restatement, trips
from metroflow.sources import tables
from metroflow.sources.sinks import replace_table
from metroflow.sources.versions import current, publish, versions

PUBLISH_ELSEWHERE = """
import sys
from pyspark.sql import SparkSession
from metroflow.sources.versions import current, publish
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
assert current(spark, sys.argv[1]).count() == 5
publish(spark.range(7), sys.argv[1])
"""


def test_a_new_process_replaces_the_table_under_a_reader(spark, scratch_dir):
    table = f"{scratch_dir}/numbers"
    assert current(spark, table) is None
    old = publish(spark.range(5), table)
    subprocess.run([sys.executable, "-c", PUBLISH_ELSEWHERE, table], check=True, timeout=300)
    assert old.count() == 5 and current(spark, table).count() == 7
    # A run that stops before it publishes leaves the table as it was.
    replace_table(spark.range(9), f"{table}/versions/stopped")
    assert current(spark, table).count() == 7 and len(versions(spark, table)) == 2


def test_nothing_changes_without_late_trips(spark, sf0001, scratch_dir):
    on_time = lambda name: tables.read_table(spark, sf0001, name).where("NOT store_and_fwd_flag <=> 'Y'")
    inputs = on_time("green_trips"), on_time("yellow_trips"), tables.zone_lookup(spark, sf0001)
    first = restatement.restate_revenue(*inputs, f"{scratch_dir}/mart")
    assert {r.change for r in first.collect()} == {"added"}
    assert restatement.restate_revenue(*inputs, f"{scratch_dir}/mart").count() == 0
