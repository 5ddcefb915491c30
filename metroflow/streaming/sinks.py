"""Streaming sinks: topics, changelog tables and the console.

A *topic* is written with the Kafka sink when ``fmt="kafka"`` (the connector
must be on the classpath) or, for file-based deployments and tests, as a
Parquet folder of ``(topic, key, value)`` rows through the exactly-once file
sink. Aggregations that update keys over time are written in update mode
through ``foreachBatch`` into an append-only *changelog*: every micro-batch's
changed rows are appended under their ``batch_id``; a batch replayed after a
restart appends the same rows again, which the reader ignores, because the
current table is the latest row per key and replayed rows are identical. Now
and then the latest rows are published as a snapshot beside the log, so readers
take the snapshot and the few batches after it, however long the log has grown;
if a snapshot is not finished, the one before it still counts.
Nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from metroflow.sources.versions import current, publish

# Batches of a changelog between two snapshots.
SNAPSHOT_EVERY = 20


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` processes what is available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_topic_sink(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    trigger: str | None = None,
    name: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Append ``(key, value)`` messages to ``topic``; progress is kept in ``checkpoint``."""
    out = df.select(F.lit(topic).alias("topic"), "key", "value")
    writer = out.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if fmt == "kafka":
        writer = writer.format("kafka").option("topic", topic).options(**(options or {}))
        return _trigger(writer, trigger).start()
    writer = writer.format(fmt).options(**(options or {}))
    return _trigger(writer, trigger).start(path)


def write_batch_changes(path: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function appending each batch's rows under ``batch_id=<id>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)

    return write


def start_changelog_sink(
    df: DataFrame,
    path: str,
    checkpoint: str,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    output_mode: str = "update",
    trigger: str | None = None,
    also: Callable[[DataFrame, int], None] | None = None,
    keys: Sequence[str] = (),
) -> StreamingQuery:
    """Write every micro-batch's changed rows to a changelog table at ``path``; with ``keys``, keep snapshots too."""
    write = write_batch_changes(path, prepare)

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write(batch, batch_id)
            if also:
                also(batch, batch_id)
            if keys and batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
                take_snapshot(batch.sparkSession, path, keys)
        finally:
            batch.unpersist()

    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    return _trigger(writer, trigger).start()


def _latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """For each key, its row from the latest batch, with that ``batch_id``."""
    log, snapshot = spark.read.parquet(path), current(spark, f"{path}_snapshot")
    if snapshot is not None:
        # The last batch that changed a key is in the snapshot, and so is everything before it.
        upto = snapshot.agg(F.max("batch_id")).first()[0]
        log = snapshot.unionByName(log.where(F.col("batch_id") > (-1 if upto is None else upto)))
    row = F.struct(*[c for c in log.columns if c not in keys])
    latest = log.groupBy(*keys).agg(F.max_by(row, "batch_id").alias("_row"))
    return latest.select(*keys, "_row.*")


def take_snapshot(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Publish the latest row per key of the changelog at ``path``, from the last snapshot and what came after it."""
    publish(_latest_rows(spark, path, keys), f"{path}_snapshot")


def latest_by_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The current table of a changelog: for each key, its row from the latest batch."""
    return _latest_rows(spark, path, keys).drop("batch_id")


def start_console_sink(
    df: DataFrame,
    output_mode: str = "append",
    trigger: str | None = "5 seconds",
    rows: int = 2**31 - 1,
    checkpoint: str | None = None,
    keep: str | None = None,
) -> StreamingQuery:
    """Print every micro-batch to the console, whole and untruncated (``trigger=None`` drains and stops).

    With ``keep``, the table of that place always holds what was printed last.
    """
    if keep:

        def show(batch: DataFrame, batch_id: int) -> None:
            publish(batch, keep).show(rows, truncate=False)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(show)
        return _trigger(writer.option("checkpointLocation", checkpoint) if checkpoint else writer, trigger).start()
    writer = df.writeStream.outputMode(output_mode).format("console").option("truncate", False).option("numRows", rows)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()
