"""Table writers: replace, append, partitioned and clustered layouts, CSV and JDBC.

Each writer commits with Spark's file committer, so a finished write leaves a
``_SUCCESS`` marker and a failed task is simply retried; readers never see a
half-written table. Layout choices for scale:

* Day-partitioned tables are range-partitioned on ``(day, cluster key)``
  before the write. A very busy day is split across several tasks by the
  cluster key instead of being funnelled into one task, each task writes few
  day folders, and rows inside every file are sorted by the cluster key so
  Parquet min/max statistics skip unrelated row groups.
* Even-file rewrites use a round-robin ``repartition(n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from metroflow.sources.storage import claim_for_replace, note_written


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
    compression: str | None = None,
    fmt: str = "parquet",
    spread_by: Sequence[str] = (),
) -> str:
    """Write ``df`` to ``path``, replacing what was there; return ``path``.

    With ``partition_by`` the table gets one folder per value; with
    ``cluster_by`` rows are co-located and sorted by those columns (within each
    partition value when both are given). ``spread_by`` adds finer range keys
    (e.g. a timestamp) so that a single very large (partition, cluster) value
    is split across several tasks and files instead of one.
    """
    claim_for_replace(df.sparkSession, path)
    out = df
    part, clus = list(partition_by), list(cluster_by)
    if part or clus:
        keys = part + clus + list(spread_by)
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys)
    writer = out.write.mode("overwrite").format(fmt)
    if part:
        writer = writer.partitionBy(*part)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def append_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    compression: str | None = None,
    fmt: str = "parquet",
) -> str:
    """Append the rows of ``df`` to the table at ``path`` (created if absent)."""
    note_written(path)
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> str:
    """Replace only the partitions that ``df`` holds rows for; others stay untouched."""
    if not partition_by:
        raise ValueError("overwrite_partitions needs partition columns")
    claim_for_replace(df.sparkSession, path)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return path


def rewrite_even_files(df: DataFrame, path: str, files: int, compression: str | None = None, mode: str = "overwrite") -> str:
    """Rewrite a dataset as ``files`` Parquet files of roughly equal row count."""
    if mode == "overwrite":
        claim_for_replace(df.sparkSession, path)
    writer = df.repartition(files).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, compression: str | None = "gzip", mode: str = "overwrite", quote_all: bool = False) -> str:
    """Write CSV with a header (gzip by default).

    Text is written exactly as given (no whitespace trimming); NULL and empty
    text are both written as an empty field.
    """
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
    )
    if compression:
        writer = writer.option("compression", compression)
    if quote_all:
        writer = writer.option("quoteAll", True)
    writer.csv(path)
    return path


def jdbc_replace(df: DataFrame, url: str, table: str, batch_size: int = 100_000, properties: dict | None = None) -> None:
    """Drop and recreate a SQL table from ``df``, inserting rows in batches.

    Each task opens its own connection and inserts its rows ``batch_size`` at a
    time; ``truncate`` is off so the table is dropped and recreated with the
    frame's columns.
    """
    (
        df.write.mode("overwrite")
        .option("batchsize", batch_size)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the stored rows.

    Cuts the lineage (a lost executor recomputes from the stored files, not
    from the raw input) and lets later readers prune columns and push filters,
    which a row-format checkpoint cannot.
    """
    replace_table(df, path, compression=compression)
    return df.sparkSession.read.parquet(path)
