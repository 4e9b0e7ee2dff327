"""Topics of JSON messages. Each is read as a stream of ``(msg_offset, logged_at, payload)``.

There is no global offset across Kafka partitions or across the files in a directory, so
``msg_offset`` is a synthetic offset ordered by log time in milliseconds, then by message position.
"""

import sys
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.wire import payload_to_text
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.batches import Batch
from signalbox.sources.files import Folder
from signalbox.sources.positions import position_in_file
from signalbox.sources.tables import file_stream, create_small_table, stream_parquet

KAFKA_FORMAT = "kafka"
KAFKA_SCHEME = "kafka://"
# Offsets use a 2020 epoch, so the timestamp and position bits fit in a bigint until 2089.
_EPOCH_MILLIS = 1_577_836_800_000
_PARTITION_BITS = 10
_POSITION_BITS = 22


class Publisher(Protocol):
    """Interface for sinks that publish batches of messages."""

    def prepare(self, spark: SparkSession) -> None:
        """Set up the sink before the first batch, raising if it is unavailable."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish the ``payload`` of every row."""


@dataclass(frozen=True)
class KafkaTopic(Publisher):
    """A Kafka topic. Requires Spark's Kafka connector, which provides at-least-once delivery."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate expired offsets."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return sink options for writing to this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic, using all cores even if it has a single partition."""
        options = {
            "minPartitions": spark.sparkContext.defaultParallelism,
            **self.read_options(),
        }
        reader = spark.readStream.format(KAFKA_FORMAT).options(**options)
        return from_kafka_records(reader.load())

    def prepare(self, spark: SparkSession) -> None:
        """Write an empty batch to fail fast if the connector is missing."""
        self._send(create_small_table(spark, [], "value binary"))

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish messages without a key."""
        self._send(messages.select(F.col("payload").alias("value")))

    def _send(self, records_df: DataFrame) -> None:
        records_df.write.format(KAFKA_FORMAT).options(**self.write_options()).save(
            mode="append"
        )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with synthetic offsets.

    Offsets are unique for up to 1,024 partitions, each logging up to 4,096 messages a millisecond.
    """
    position = F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")
    return _as_messages(
        records_df, F.col("timestamp"), F.pmod(position, 1 << _POSITION_BITS)
    )


def _as_messages(
    records_df: DataFrame, logged_at: Column, position: Column
) -> DataFrame:
    offset = (
        F.shiftleft(F.unix_millis(logged_at) - _EPOCH_MILLIS, _POSITION_BITS) + position
    )
    messages_df = records_df.select(offset, logged_at, F.col("value").cast("binary"))
    return messages_df.toDF("msg_offset", "logged_at", "payload")


@dataclass(frozen=True)
class FolderTopic(Publisher):
    """A topic backed by a directory of JSON Lines files.

    Each message's ``logged_at`` is the modification time of its file.
    """

    path: str

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream existing and new messages."""
        return _from_lines(file_stream(spark).text(self.path, recursiveFileLookup=True))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read existing messages as a batch."""
        return _from_lines(spark.read.text(self.path, recursiveFileLookup=True))

    def prepare(self, spark: SparkSession) -> None:
        """Create the directory so that readers can start before the first message."""
        Folder(spark, self.path).make()

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish a batch exactly once by writing to a hidden staging directory and renaming it."""
        folder = Folder(messages.sparkSession, self.path)
        batch_dir = f"batch-{batch}"
        if not folder.has(batch_dir):
            lines_df = messages.select(payload_to_text("payload"))
            lines_df.write.mode("overwrite").text(f"{folder.path}/_{batch_dir}")
            folder.rename(f"_{batch_dir}", batch_dir)


def _from_lines(lines_df: DataFrame) -> DataFrame:
    return _as_messages(
        lines_df, F.col("_metadata.file_modification_time"), position_in_file()
    )


class ConsolePublisher(Publisher):
    """Prints messages to standard output, for debugging a small feed."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Print one message per line, fetching one partition at a time."""
        for (text,) in messages.select(payload_to_text("payload")).toLocalIterator():
            sys.stdout.write(f"{text}\n")
        sys.stdout.flush()


def open_topic(address: str) -> KafkaTopic | FolderTopic:
    """Open ``kafka://host:port/name?option=value``, treating any other address as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    url = urlsplit(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/topic, got {address}")
    return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))


def stream_messages(spark: SparkSession, address: str) -> DataFrame:
    """Stream messages from a topic, or from a table if the address ends in ``.parquet``."""
    if address.rstrip("/").endswith(".parquet"):
        return stream_parquet(spark, address, TABLE_SCHEMAS["run_messages"])
    return open_topic(address).stream(spark)
