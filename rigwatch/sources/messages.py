"""Message sources and sinks: Kafka topics, or a Parquet directory used in place of Kafka."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rigwatch.defaults import TOPIC_PATTERN
from rigwatch.schema import MESSAGE_SCHEMA
from rigwatch.sources.files import stream_parquet


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the message log schema."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        "topic",
        F.col("partition").cast("bigint").alias("msg_partition"),
        F.col("timestamp").alias("received_at"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the columns expected by Spark's Kafka sink."""
    return messages.select(
        "topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Source and sink for Kafka topics, subscribed to by pattern. Requires the ``spark-sql-kafka-0-10`` package.

    Producers key messages by platform, so few Kafka partitions contain data. The reader therefore splits
    their offset ranges into at least one task per core. ``options`` are passed to the connector unchanged.
    """

    servers: str
    pattern: str = TOPIC_PATTERN
    starting_offsets: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Kafka source options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribePattern": self.pattern,
            "startingOffsets": self.starting_offsets,
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages from the subscribed topics as a batch."""
        options = {**self.reader_options(spark), "startingOffsets": "earliest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the subscribed topics."""
        return from_kafka_records(
            spark.readStream.format("kafka")
            .options(**self.reader_options(spark))
            .load()
        )

    def send(self, messages: DataFrame) -> None:
        """Publish each message to the topic in its ``topic`` column."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka_records(messages).write.format("kafka").options(**options).save()


@dataclass(frozen=True)
class MessageFolder:
    """A message log stored as Parquet. Each micro-batch reads all new files unless ``files_per_batch`` is set."""

    path: str
    pattern: str | None = TOPIC_PATTERN
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read messages from the subscribed topics as a batch."""
        return self._subscribed(spark.read.schema(MESSAGE_SCHEMA).parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the subscribed topics."""
        return self._subscribed(
            stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.files_per_batch)
        )

    def send(self, messages: DataFrame) -> None:
        """Append messages to the log."""
        messages.write.mode("append").parquet(self.path)

    def _subscribed(self, messages: DataFrame) -> DataFrame:
        if self.pattern is None:
            return messages
        return messages.where(F.col("topic").rlike(rf"\A(?:{self.pattern})\z"))


Broker = KafkaTopics | MessageFolder
