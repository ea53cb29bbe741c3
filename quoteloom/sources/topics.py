"""Message topics backed by Kafka or a directory of Parquet files.

Both backends return rows with the schema `schemas.MESSAGES`, so jobs can use them interchangeably.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from quoteloom import schemas
from quoteloom.session import configure_session
from quoteloom.sources import files

# Number of low bits of a Kafka message ID reserved for the partition; the higher bits hold the offset.
_PARTITION_BITS = 16

_PUBLICATION_PREFIX = "publication="
_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": "true"}


class Topic(ABC):
    """An append-only sequence of unkeyed messages."""

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream. Each streaming query tracks its offsets in its own checkpoint."""

    @abstractmethod
    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        """Append each row's binary `value` as a message. `key` identifies the published batch."""

    def has_published(self, spark: SparkSession, key: str) -> bool:
        """Return whether the batch identified by `key` is known to have been published."""
        return False


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic stored as Parquet at `path`. Without `files_per_batch`, a backlog is read as one micro-batch.

    Each published batch is committed atomically as a subdirectory. Its name encodes the next available message
    ID and the batch key, so the publisher does not need to scan earlier messages. Only one publisher may write
    at a time.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            configure_session(spark)
            .read.schema(schemas.MESSAGES)
            .options(**_RECURSIVE_LOOKUP_OPTIONS)
            .parquet(self.path)
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return files.stream_parquet(
            spark,
            self.path,
            schemas.MESSAGES,
            self.files_per_batch,
            **_RECURSIVE_LOOKUP_OPTIONS,
        )

    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        spark = messages.sparkSession
        staging_id = uuid4().hex
        observation = Observation()
        first_id = self._next_id(spark)
        records = messages.select(
            (monotonically_increasing_id() + first_id).alias("message_id"),
            spark_partition_id().alias("topic_partition"),
            current_timestamp().alias("broker_time"),
            "value",
        )
        next_id = coalesce(F.max("message_id") + 1, lit(first_id)).alias("next_id")
        records.observe(observation, next_id).write.parquet(
            f"{self.path}/_drafts/{staging_id}"
        )
        dir_name = f"{_PUBLICATION_PREFIX}{observation.get['next_id']:019d}_{key or staging_id}"
        files.publish(
            spark, f"{self.path}/_drafts/{staging_id}", f"{self.path}/{dir_name}"
        )

    def has_published(self, spark: SparkSession, key: str) -> bool:
        return (
            files.find_last_match(spark, f"{self.path}/{_PUBLICATION_PREFIX}*_{key}")
            is not None
        )

    def _next_id(self, spark: SparkSession) -> int:
        if latest_dir := files.find_last_match(
            spark, f"{self.path}/{_PUBLICATION_PREFIX}*"
        ):
            return int(latest_dir.removeprefix(_PUBLICATION_PREFIX).partition("_")[0])
        if not files.exists(spark, self.path):
            return 0
        # A message scan is only needed on the first publish to an externally populated directory.
        return (
            self.read(spark).agg(coalesce(F.max("message_id") + 1, lit(0))).first()[0]
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires the `spark-sql-kafka-0-10` package on the cluster.

    `options` are passed to the connector. New queries start at the earliest offset unless
    `startingOffsets` is set.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    @property
    def source_options(self) -> dict[str, str]:
        """The connector's options for reading."""
        connection_options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
        }
        return {**connection_options, "startingOffsets": "earliest", **self.options}

    @property
    def sink_options(self) -> dict[str, str]:
        """The connector's options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            configure_session(spark).read.load(format="kafka", **self.source_options)
        )

    def subscribe(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            configure_session(spark).readStream.load(
                format="kafka", **self.source_options
            )
        )

    def publish(self, messages: DataFrame, key: str | None = None) -> None:
        messages.select("value").write.save(format="kafka", **self.sink_options)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to the schema `schemas.MESSAGES`."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("partition").alias("topic_partition"),
        col("timestamp").alias("broker_time"),
        "value",
    )


def open_topic(address: str) -> Topic:
    """Return a `KafkaTopic` for `kafka://SERVERS/NAME[?OPTION=VALUE&...]`, or a `FolderTopic` for any other path."""
    url = urlsplit(address)
    if url.scheme != "kafka":
        return FolderTopic(address)
    name = url.path.strip("/")
    if not url.netloc or not name:
        raise ValueError(f"expected kafka://SERVERS/NAME, got {address}")
    return KafkaTopic(url.netloc, name, dict(parse_qsl(url.query)))
