"""Landing and loading jobs: monthly files into the lake, the warehouse and SQL tables.

A month of a feed is selected with a pickup-time range, which the Parquet scan
pushes down. Landing writes are committed by Spark's file committer, so a
month counts as landed only once its ``_SUCCESS`` marker exists; a rerun after
a crash redoes exactly the months without one.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metroflow.functions.columns import datetime_literal, month_start_date, parse_datetime, timestamp_text
from metroflow.operators.indexing import with_row_index
from metroflow.sources import tables
from metroflow.sources.files import csv_scan_typed, seed_load
from metroflow.sources.sinks import append_table, replace_table, rewrite_even_files, write_csv
from metroflow.sources.storage import claim_for_replace, commit_by_rename, is_committed, run_folder

log = logging.getLogger(__name__)

# Declared schema of high-volume trip files, bound by position.
HVFHV_SCHEMA = T.StructType(
    [
        T.StructField("hvfhs_license_num", T.StringType()),
        T.StructField("dispatching_base_num", T.StringType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("sr_flag", T.StringType()),
        T.StructField("affiliated_base_number", T.StringType()),
    ]
)


def month_range(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1)
    end = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return start, end


def rows_in_month(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    """Rows whose ``ts`` falls in the calendar month (a pushed-down half-open range)."""
    start, end = month_range(year, month)
    return df.where(
        (F.col(ts) >= datetime_literal(start)) & (F.col(ts) < datetime_literal(end))
    )


def normalize_timestamps(df: DataFrame, columns: Sequence[str], fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Parse the given datetime columns that are present; text columns become timestamps."""
    present = {c: c for c in columns if c in df.columns}
    casts = {}
    for c in present:
        if isinstance(df.schema[c].dataType, T.StringType):
            casts[c] = parse_datetime(c, fmt)
        else:
            casts[c] = F.col(c).cast("timestamp_ntz")
    return df.withColumns(casts)


def month_file(root: str, folder: str, prefix: str, year: int, month: int, ext: str) -> str:
    return f"{root}/{folder}/{prefix}_{year}-{month:02d}.{ext}"


def land_month_parquet(df: DataFrame, root: str, color: str, year: int, month: int, ts: str) -> str:
    """Append one month of a feed as gzip Parquet at ``<root>/<color>/<color>_tripdata_Y-MM.parquet``."""
    path = month_file(root, color, f"{color}_tripdata", year, month, "parquet")
    rows = normalize_timestamps(rows_in_month(df, ts, year, month), [ts, ts.replace("pickup", "dropoff")])
    append_table(rows, path, compression="gzip")
    return path


def append_months(spark: SparkSession, df: DataFrame, table_path: str, ts: str, year: int, months: Sequence[int]) -> dict[int, int]:
    """Append each month's rows to a warehouse table (no deduplication); return rows per month."""
    appended = {}
    for m in months:
        rows = rows_in_month(df, ts, year, m)
        n = rows.count()
        append_table(rows, table_path)
        appended[m] = n
        log.info("appended %d rows of %d-%02d to %s", n, year, m, table_path)
    return appended


def land_missing_months(
    spark: SparkSession,
    source: DataFrame,
    root: str,
    year: int,
    month: int = 0,
    ts: str = "pickup_datetime",
    folder: str = "fhvhv",
    prefix: str = "fhvhv_tripdata",
) -> list[str]:
    """Land, as gzip CSV with a header and a leading row index, each month without committed output.

    ``month`` 0 means all twelve. A month with no source rows produces no
    file. Each month is written to a fresh attempt folder and moved to its
    final path only once Spark has committed it, so the final path holds
    either nothing or a whole month: a stop mid-run leaves finished months in
    place, and the next run lands exactly the months still missing.
    """
    landed = []
    attempts = f"{root}/_attempts/{uuid.uuid4().hex}"
    for m in range(1, 13) if month == 0 else [month]:
        path = month_file(root, folder, prefix, year, m, "csv.gz")
        if is_committed(spark, path):
            continue
        rows = rows_in_month(source, ts, year, m)
        text = rows.select(
            *[timestamp_text(c).alias(c) if isinstance(rows.schema[c].dataType, (T.TimestampNTZType, T.TimestampType)) else F.col(c) for c in rows.columns]
        )
        attempt = f"{attempts}/{prefix}_{year}-{m:02d}.csv.gz"
        indexed = with_row_index(text, "row_index")
        if indexed.isEmpty():
            continue
        write_csv(indexed, attempt, compression="gzip")
        commit_by_rename(spark, attempt, path)
        landed.append(path)
    return landed


def read_landed_months(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """Read landed month files back with a declared schema (row index first)."""
    full = T.StructType([T.StructField("row_index", T.LongType())] + list(schema.fields))
    if not paths:
        return spark.createDataFrame([], full)
    return (
        spark.read.schema(full)
        .option("header", True)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(list(paths))
    )


def csv_to_parquet(
    spark: SparkSession,
    csv_path: str,
    schema: T.StructType,
    out_path: str,
    files: int = 24,
    compression: str | None = None,
) -> DataFrame:
    """Read CSV with a declared schema, checking each file's header, and rewrite it as even Parquet files.

    A file whose header does not name the schema's columns (case ignored) is
    rejected rather than read by position; cells that do not fit their type
    become NULL.
    """
    rewrite_even_files(csv_scan_typed(spark, csv_path, schema), out_path, files, compression)
    return spark.read.parquet(out_path)


def seed_csv_to_parquet(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read a zone seed CSV as text, type its ID as a number and overwrite one Parquet file."""
    typed = seed_load(spark, csv_path, {"locationid": "bigint"}).select("locationid", "borough", "zone", "service_zone")
    claim_for_replace(spark, out_path)
    typed.coalesce(1).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def missing_passenger_counts(trips: DataFrame, ts: str, year: int, months: Sequence[int]) -> DataFrame:
    """Per landed month: all rows and rows whose passenger count is NULL or NaN."""
    start, _ = month_range(year, min(months))
    _, end = month_range(year, max(months))
    in_range = trips.where(
        (F.col(ts) >= datetime_literal(start)) & (F.col(ts) < datetime_literal(end))
    )
    month = month_start_date(ts)
    wanted = [dt.date(year, m, 1) for m in months]
    missing = F.col("passenger_count").isNull() | F.isnan("passenger_count")
    return (
        in_range.withColumn("month", month)
        .where(F.col("month").isin(wanted))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(missing).alias("missing_passenger_count"))
    )


FEED_PICKUPS = {
    "green_trips": "lpep_pickup_datetime",
    "yellow_trips": "tpep_pickup_datetime",
    "fhv_trips": "pickup_datetime",
    "hvfhv_trips": "pickup_datetime",
}


def feed_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: dt.datetime = dt.datetime(2021, 7, 1),
    warn_after: dt.timedelta | None = None,
    error_after: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """Latest pickup of each raw feed and ``pass`` / ``warn`` / ``error`` against ``as_of``.

    Pickups after ``as_of`` come from clocks that went astray and would hide a
    stale feed, so they are ignored; text pickups count only when they parse.
    Each feed's maximum is a single aggregation reading one column.
    """
    cut_off = datetime_literal(as_of)
    latest = None
    for feed, ts in FEED_PICKUPS.items():
        df = tables.read_table(spark, data_dir, feed)
        pickup = parse_datetime(ts) if isinstance(df.schema[ts].dataType, T.StringType) else F.col(ts)
        one = df.select(pickup.alias("pickup")).where(F.col("pickup") <= cut_off).agg(F.max("pickup").alias("latest_pickup")).select(F.lit(feed).alias("feed"), "latest_pickup")
        latest = one if latest is None else latest.unionByName(one)
    age = cut_off - F.col("latest_pickup")
    status = F.when(F.col("latest_pickup").isNull() | (age > F.lit(error_after)), F.lit("error"))
    if warn_after is not None:
        status = status.when(age > F.lit(warn_after), F.lit("warn"))
    status = status.otherwise(F.lit("pass"))
    return latest.select("feed", "latest_pickup", status.alias("status"))


def store_seeds(spark: SparkSession, zones: DataFrame, booths: DataFrame, folder: str) -> DataFrame:
    """Store the zone seed (ID as a number, text as given) and the booth seed (all text)."""
    zone_seed = zones.select(
        F.col("locationid").cast("long").alias("locationid"),
        *[F.col(c).cast("string").alias(c) for c in ("borough", "zone", "service_zone")],
    )
    booth_seed = booths.select(*[F.col(c).cast("string").alias(c) for c in booths.columns])
    replace_table(zone_seed.coalesce(1), f"{folder}/zone_lookup")
    replace_table(booth_seed.coalesce(1), f"{folder}/booth_stations")
    return spark.read.parquet(f"{folder}/zone_lookup")


# --------------------------------------------------------------------------- jobs


def land_trips_parquet_job(spark: SparkSession, data_dir: str, year: int = 2020, month: int = 1) -> DataFrame:
    """Land one month of green trips as gzip Parquet in a fresh lake; return what was written."""
    root = run_folder(spark, "land_trips_parquet")
    path = land_month_parquet(tables.green_trips(spark, data_dir), root, "green", year, month, "lpep_pickup_datetime")
    return spark.read.parquet(path)


def lake_to_warehouse_append_job(spark: SparkSession, data_dir: str, year: int = 2019, months: Sequence[int] = (2, 3)) -> DataFrame:
    """Append the chosen yellow months to an empty warehouse table ``rides``; return the table."""
    folder = run_folder(spark, "lake_to_warehouse_append")
    table = f"{folder}/rides"
    appended = append_months(spark, tables.yellow_trips(spark, data_dir), table, "tpep_pickup_datetime", year, months)
    report = spark.createDataFrame([(m, n) for m, n in appended.items()], "month int, rows bigint")
    replace_table(report.coalesce(1), f"{folder}/rides_append_report")
    return spark.read.parquet(table)


def land_missing_months_job(spark: SparkSession, data_dir: str, year: int = 2021, month: int = 0) -> DataFrame:
    """Land every missing month of high-volume trips as gzip CSV; return the landed rows."""
    root = run_folder(spark, "land_missing_months")
    paths = land_missing_months(spark, tables.hvfhv_trips(spark, data_dir), root, year, month)
    return read_landed_months(spark, paths, HVFHV_SCHEMA)


def count_missing_passengers_job(spark: SparkSession, data_dir: str, year: int = 2019, months: Sequence[int] = (2, 3)) -> DataFrame:
    """Per month of February and March 2019: yellow trips and those missing a passenger count."""
    return missing_passenger_counts(tables.yellow_trips(spark, data_dir), "tpep_pickup_datetime", year, months)


def feed_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest pickup of each raw trip feed and whether it is fresh, stale or missing."""
    return feed_freshness(spark, data_dir)


def load_seeds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the zone seed (ID as a number) and the booth seed (all text); return the zone seed."""
    folder = run_folder(spark, "load_seeds")
    return store_seeds(spark, tables.zone_lookup(spark, data_dir), tables.booth_stations(spark, data_dir), folder)
