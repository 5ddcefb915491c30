"""Tables that later runs replace in place while others read them.

A table is a folder. Each run writes its rows to a new version folder and, once
Spark has committed them, publishes the version by creating one empty marker
file. Creating a file is atomic on disks, HDFS and object stores alike, so
readers see the old rows or the new ones, never a mix and never nothing; a run
that stops midway leaves the old version current. Markers are numbered, and the
last one names the current version. Readers that started on an older version
can finish, because no version is ever deleted here: remove old ones when no
reader needs them. One writer at a time is assumed where a new version is
computed from the last one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metroflow.sources.sinks import replace_table
from metroflow.sources.storage import APP_FOLDER, create_marker, list_files, storage_root

MARKERS = "published"


def table_folder(spark: SparkSession, name: str) -> str:
    """The place that every run of every process uses for the table ``name``."""
    return f"{storage_root(spark)}/{APP_FOLDER}/tables/{name}"


def versions(spark: SparkSession, table: str) -> list[str]:
    """Folders of the published versions, the current one last."""
    return [f"{table}/versions/{marker.split('.')[1]}" for marker in list_files(spark, f"{table}/{MARKERS}")]


def current(spark: SparkSession, table: str) -> DataFrame | None:
    """The table as last published; None if it never was."""
    published = versions(spark, table)
    return spark.read.parquet(published[-1]) if published else None


def new_version(table: str) -> str:
    """A folder for the next version of ``table``; nobody reads it before ``make_current``."""
    return f"{table}/versions/{uuid.uuid4().hex}"


def make_current(spark: SparkSession, version: str) -> None:
    """Publish the finished folder ``version``, made by ``new_version``, in one step."""
    table, name = version.rsplit("/versions/", 1)
    published = list_files(spark, f"{table}/{MARKERS}")
    number = int(published[-1].split(".")[0]) + 1 if published else 1
    create_marker(spark, f"{table}/{MARKERS}/{number:012d}.{name}")


def publish(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    compression: str | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the rows of ``table`` by ``df`` (layout as in ``replace_table``); return the new version as stored."""
    path = replace_table(df, new_version(table), partition_by, cluster_by, compression, spread_by=spread_by)
    make_current(df.sparkSession, path)
    return df.sparkSession.read.parquet(path)
