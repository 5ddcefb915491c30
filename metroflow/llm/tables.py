"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metroflow.sources.sinks import replace_table
from metroflow.sources.storage import run_folder


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh shared folder and return the stored rows.

    Later readers prune columns and survive lost executors, because nothing
    upstream is computed again.
    """
    path = replace_table(df, run_folder(df.sparkSession, name), compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_in_buckets(df: DataFrame, name: str, column: str, buckets: int) -> DataFrame:
    """Like ``stored``, with rows dealt over files by a hash of ``column``.

    A later join or grouping by ``column`` reads the files in place, without a
    shuffle. Only the files remain; the catalog entry goes as soon as they are bound.
    """
    spark = df.sparkSession
    table = f"{name}_{uuid.uuid4().hex}"
    writer = df.write.option("path", run_folder(spark, name)).option("compression", "zstd")
    writer.bucketBy(buckets, column).saveAsTable(table)
    bound = spark.table(table)
    spark.sql(f"DROP TABLE {table}")  # the table is external: its files stay
    return bound


def packed(docs: DataFrame, text_col: str, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` (a struct of the ``carry`` columns, by default all) and ``text`` (NULL as empty).

    Inside the struct, input columns cannot clash with those an operator adds.
    """
    columns = docs.columns if carry is None else carry
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc"), text.alias("text"))
