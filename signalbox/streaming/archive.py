"""Streaming jobs that archive topic messages and dead letters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.times import parse_iso_time, utc_day
from signalbox.operators.messages import dead_letters, decode_messages
from signalbox.schemas import RUN_FIELDS, TABLE_SCHEMAS
from signalbox.sources.batches import BatchTable
from signalbox.sources.tables import stream_table, table_path
from signalbox.streaming.runner import Schedule, StreamJob, append_to_table, run_once

# monotonically_increasing_id() reserves 2 ** 33 IDs per partition.
_MAX_LOAD_TASKS = 2048
_OFFSETS_PER_LOAD = _MAX_LOAD_TASKS << 33


def start_archive(messages: DataFrame, output: str, schedule: Schedule) -> StreamJob:
    """Append every message, decoded but not validated, to a table partitioned by log day."""
    decoded = decode_messages(messages).select(
        "msg_offset",
        utc_day("logged_at").alias("log_day"),
        *RUN_FIELDS,
        "dep_region",
        parse_iso_time("ingested_at").alias("ingested_at"),
    )
    return append_to_table(decoded, output, schedule, folders=["log_day"])


def start_dead_letters(
    messages: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Append unscorable messages to a dead-letter table, with their payload and failure reason."""
    return append_to_table(dead_letters(messages), output, schedule)


def load_topic(messages: DataFrame, data_dir: str) -> None:
    """Incrementally load a stream's messages into the ``run_messages`` table for reporting.

    Messages are assigned unique, order-preserving offsets above those of all previous loads.
    """
    spark = messages.sparkSession
    table = BatchTable(
        spark, table_path(data_dir, "run_messages"), TABLE_SCHEMAS["run_messages"]
    )
    num_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_LOAD_TASKS
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        sorted_df = batch_df.repartitionByRange(
            num_partitions, "msg_offset"
        ).sortWithinPartitions("msg_offset")
        offset = F.monotonically_increasing_id() + batch_id * _OFFSETS_PER_LOAD
        table.write(sorted_df.withColumn("msg_offset", offset), batch_id)

    schedule = Schedule(f"{table.folder.path}/_progress")
    StreamJob([schedule.start(messages.writeStream.foreachBatch(write_batch))]).wait()


@query
def archive_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive a decoded copy of the topic.

    One row per message, including malformed ones, partitioned by log day.
    """
    return run_once(start_archive, stream_table(spark, data_dir, "run_messages"))


@query
def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages that cannot be indexed, with their failure reasons.

    One row per message. The stored table keeps the payload, so it can be repaired and resent.
    """
    dead_letter_df = run_once(
        start_dead_letters, stream_table(spark, data_dir, "run_messages")
    )
    return dead_letter_df.select("msg_offset", "reason", "missing_fields")
