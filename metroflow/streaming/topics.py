"""Message topics at a place of the caller's choice: a Kafka broker or a shared folder.

Producers, relays and followers use the same calls for both. In a folder, each
topic is a sub-folder of Parquet messages; counts that change over time are
appended batch by batch, with snapshots of the last message per key, so the
current values cost as much as there are keys, not as much as was ever written.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from metroflow.streaming.sinks import latest_by_key, start_changelog_sink, start_topic_sink

MESSAGE_SCHEMA = "key binary, value binary"


@dataclass(frozen=True)
class Topics:
    """``folder`` holds the topics as files; without one, ``options`` name the broker (``kafka.bootstrap.servers``)."""

    folder: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _path(self, topic: str) -> str:
        return f"{self.folder}/{topic}"

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Add a batch of ``key, value`` messages."""
        if self.folder is None:
            messages.select("key", "value").write.format("kafka").options(**self.options).option("topic", topic).save()
        else:
            messages.select("key", "value").write.mode("append").parquet(self._path(topic))

    def subscribe(self, spark: SparkSession, topic: str, **options: str) -> DataFrame:
        """Follow a topic from its first message: a stream of ``topic, key, value``."""
        if self.folder is None:
            reader = spark.readStream.format("kafka").options(**self.options).option("subscribe", topic)
            stream = reader.option("startingOffsets", "earliest").options(**options).load()
        else:
            stream = spark.readStream.schema(MESSAGE_SCHEMA).options(**options).parquet(self._path(topic))
        return stream.select(F.lit(topic).alias("topic"), "key", "value")

    def relay(self, messages: DataFrame, topic: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Pass a stream of messages on to ``topic``, each exactly once in a folder and at least once to a broker."""
        if self.folder is None:
            return start_topic_sink(messages, topic, checkpoint, fmt="kafka", options=self.options, trigger=trigger)
        return start_topic_sink(messages, topic, checkpoint, self._path(topic), trigger=trigger)

    def emit_updates(self, messages: DataFrame, topic: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
        """Write the messages of a streaming aggregation whenever they change; the last one per key counts."""
        messages = messages.select("key", "value")
        if self.folder is None:
            return start_topic_sink(messages, topic, checkpoint, fmt="kafka", options=self.options, trigger=trigger, output_mode="update")
        return start_changelog_sink(messages, self._path(topic), checkpoint, trigger=trigger, keys=["key"])

    def last_messages(self, spark: SparkSession, topic: str) -> DataFrame:
        """The last message per key of a topic written by ``emit_updates``."""
        if self.folder is not None:
            return latest_by_key(spark, self._path(topic), ["key"])
        log = spark.read.format("kafka").options(**self.options).option("subscribe", topic).load()
        return log.groupBy("key").agg(F.max_by("value", "offset").alias("value"))  # a key stays in one partition
