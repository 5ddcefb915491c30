"""File sources: CSV with inferred, declared or text-only schemas, Parquet, external tables, monthly files and seeds.

All readers are lazy ``DataFrameReader`` calls; reading many files is one
scan over a path list (Spark splits plain files and reads each gzip file in
one task), never a driver loop over file contents.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def csv_scan_inferred(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV (plain or gzip) with a header; column types inferred over the whole input."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def csv_scan_typed(spark: SparkSession, path: str | list[str], schema: T.StructType, check_header: bool = True) -> DataFrame:
    """CSV read into a declared schema, bound by position; cells that do not fit become NULL.

    With ``check_header`` each file's header must name the schema's columns
    (case ignored); a file that does not is rejected instead of being read.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not check_header)
        .option("mode", "PERMISSIVE")
        .option("timestampFormat", DATETIME_FORMAT)
        .option("timestampNTZFormat", DATETIME_FORMAT)
        .csv(path)
    )


def csv_scan_strings(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """CSV with a header and every column as text, for dirty input typed later with safe casts."""
    return spark.read.option("header", True).csv(path)


def parquet_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    return spark.read.parquet(*([path] if isinstance(path, str) else path))


def external_table(spark: SparkSession, name: str, glob: str, fmt: str = "csv", infer: bool = True) -> DataFrame:
    """Register files matching ``glob`` as an unmanaged table ``name`` without copying them.

    An earlier external table of that name is unregistered first (its files
    stay); a managed table of that name is never dropped.
    """
    options = {"header": "true", "inferSchema": "true" if infer else "false"} if fmt == "csv" else {}
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"table {name} exists and is not external; choose another name")
        spark.sql(f"DROP TABLE {name}")
    return spark.catalog.createTable(name, path=glob, source=fmt, **options)


def month_paths(root: str, prefix: str, year: int, month: int = 0, ext: str = "csv.gz") -> list[str]:
    """Paths ``<root>/<prefix>_<year>-<MM>.<ext>`` of one month, or of all twelve when ``month`` is 0."""
    months = range(1, 13) if month == 0 else [month]
    return [f"{root.rstrip('/')}/{prefix}_{year}-{m:02d}.{ext}" for m in months]


def monthly_scan(
    spark: SparkSession,
    root: str,
    prefix: str,
    year: int,
    month: int = 0,
    ext: str = "csv.gz",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read the monthly files of a feed in one scan, adding ``period`` (``YYYY-MM``) from each file name.

    Months whose file is missing are skipped.
    """
    from metroflow.sources.storage import path_exists

    paths = [p for p in month_paths(root, prefix, year, month, ext) if path_exists(spark, p)]
    if not paths:
        raise FileNotFoundError(f"no {prefix} files for {year}-{month:02d} under {root}")
    df = csv_scan_typed(spark, paths, schema) if schema is not None else csv_scan_inferred(spark, paths)
    period = F.regexp_extract(F.col("_metadata.file_path"), r"_(\d{4}-\d{2})\.", 1)
    return df.withColumn("period", period)


def seed_load(spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None) -> DataFrame:
    """Load a small lookup CSV as text and apply per-column type overrides (safe casts).

    Column names are lower-cased; ``column_types`` maps a lower-case name to a
    Spark SQL type.
    """
    raw = csv_scan_strings(spark, path)
    types = {k.lower(): v for k, v in (column_types or {}).items()}
    return raw.select(
        *[
            (F.col(c).try_cast(types[c.lower()]) if c.lower() in types else F.col(c)).alias(c.lower())
            for c in raw.columns
        ]
    )
