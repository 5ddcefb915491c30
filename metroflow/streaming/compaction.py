"""A stored message log cut down to its last hour and, before that, the latest message per key."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metroflow.functions.columns import datetime_literal
from metroflow.sources import tables
from metroflow.sources.storage import run_folder
from metroflow.sources.versions import current, publish

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def compacted(log: DataFrame, retention: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
    """Messages later than ``as_of`` minus ``retention``, and older ones that are the last of their topic and key.

    ``as_of`` is the greatest timestamp of the log unless given. Older messages
    without a key or value go: a value that is NULL deletes its key. The last
    messages come from one aggregation, combined before the shuffle.
    """
    rows = log.select(*LOG_COLUMNS)
    as_of = as_of or log.agg(F.max("timestamp")).first()[0]
    if as_of is None:
        return rows
    recent = F.col("timestamp") > datetime_literal(as_of - retention)
    order = F.struct("timestamp", "offset", "partition", "value")
    last = rows.where("key IS NOT NULL").groupBy("topic", "key").agg(F.max(order).alias("m")).select("topic", "key", "m.*")
    return rows.where(recent).unionByName(last.where(~recent & F.col("value").isNotNull()))


def compact_log(spark: SparkSession, table: str, retention: dt.timedelta, as_of: dt.datetime | None = None) -> DataFrame:
    """Replace the stored log at ``table`` by its compacted form and return it; readers see the old log or the new one."""
    return publish(compacted(current(spark, table), retention, as_of), table)


def compact_ride_log_job(spark: SparkSession, data_dir: str, retention: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Store the ride log, compact it in place and return the messages that stay."""
    table = f"{run_folder(spark, 'compact_ride_log')}/ride_log"
    publish(tables.ride_messages(spark, data_dir).select(*LOG_COLUMNS), table)
    return compact_log(spark, table, retention)
