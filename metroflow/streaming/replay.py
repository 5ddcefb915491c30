"""A stored message log replayed as a stream in the order in which its messages arrived."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EMPTY_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def land_in_order(log: DataFrame, order_col: str, inbox: str, slices: int, landed: Callable[[], None] | None = None) -> None:
    """Append ``log`` to the folder ``inbox`` in ``slices`` steps of rising ``order_col``.

    Streams read the files of a folder by age, so each step's rows follow those
    of the step before. The filter on ``order_col`` reaches the scan of the log.
    ``landed`` is called after every step.
    """
    first, last = log.agg(F.min(order_col), F.max(order_col)).first()
    if first is None:
        steps = [log]
    else:
        step = -(-(last - first + 1) // slices)
        steps = [log.where(F.col(order_col).between(start, start + step - 1)) for start in range(first, last + 1, step)]
    for rows in steps:
        rows.write.mode("append").parquet(inbox)
        if landed:
            landed()


def replay(log: DataFrame, order_col: str, inbox: str, slices: int, start: Callable[[DataFrame], StreamingQuery]) -> None:
    """Let ``log`` arrive in ``slices`` steps, each of which the query made by ``start`` takes in as one batch.

    The query stops after each step and resumes from its checkpoint for the
    next, so there are as many batches as steps, however many files a step has.
    """
    spark = log.sparkSession

    def catch_up() -> None:
        start(follow(spark, inbox, log, files_per_batch=None)).awaitTermination()

    # An empty batch between two steps would move watermarks on, unlike in a query that never stops.
    before = spark.conf.get(EMPTY_BATCHES)
    spark.conf.set(EMPTY_BATCHES, "false")
    try:
        land_in_order(log, order_col, inbox, slices, catch_up)
    finally:
        spark.conf.set(EMPTY_BATCHES, before)


def follow(spark: SparkSession, inbox: str, log: DataFrame, files_per_batch: int | None = 1) -> DataFrame:
    """The messages landed in ``inbox`` so far and later, as a stream with the columns of ``log``.

    Without ``files_per_batch``, a batch takes everything that is new.
    """
    reader = spark.readStream.schema(log.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)
