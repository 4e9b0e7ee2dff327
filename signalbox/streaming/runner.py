"""Helpers for running streaming queries, and shared sinks."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from signalbox.sources.batches import Batch
from signalbox.sources.day_table import Combine, Day, DayTable
from signalbox.workspace import get_output_dir

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    Without ``every`` (such as ``"120 seconds"``), the query processes all available input and
    stops. When restarted with the same checkpoint and output, it resumes where it left off.
    """

    checkpoint: str
    every: str | None = None

    def part(self, name: str) -> "Schedule":
        """Return a copy with its own checkpoint subdirectory, for one of a job's queries."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this checkpoint and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


@dataclass(frozen=True)
class StreamJob:
    """A job's streaming queries, with an optional reader for its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame] | None = None

    def wait(self) -> None:
        """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
        try:
            running = list(self.queries)
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def result(self) -> DataFrame:
        """Wait for the job to finish and read its output."""
        self.wait()
        return self.read()


def run_once(
    start_job: Callable[..., StreamJob], stream: DataFrame, *args: object
) -> DataFrame:
    """Run ``start_job(stream, *args, output, schedule)`` on available input and read its output."""
    label = start_job.__name__.replace("start_", "live-").replace("_", "-")
    job_dir = get_output_dir(stream.sparkSession, label)
    return start_job(
        stream, *args, f"{job_dir}/output", Schedule(f"{job_dir}/checkpoint")
    ).result()


def for_each_batch(
    stream: DataFrame, handler: Callable[[DataFrame, Batch], object]
) -> DataStreamWriter:
    """Like ``foreachBatch``, but pass ``handler`` a ``Batch`` with the query ID and batch ID."""
    sc = stream.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, Batch(sc.getLocalProperty(_QUERY_ID_PROPERTY), batch_id))

    return stream.writeStream.foreachBatch(process_batch)


def write_to_console(stream: DataFrame, schedule: Schedule) -> StreamJob:
    """Print the first rows of each micro-batch to preview a stream before adding a sink."""
    writer = stream.writeStream.format("console").option("truncate", False)
    return StreamJob([schedule.start(writer)])


def append_to_table(
    stream: DataFrame, path: str, schedule: Schedule, folders: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table exactly once, partitioned by the ``folders`` columns."""
    writer = (
        stream.writeStream.format("parquet").option("path", path).partitionBy(*folders)
    )
    reader = stream.sparkSession.read.schema(stream.schema)
    return StreamJob(
        [schedule.start(writer)], lambda: reader.parquet(path).select(*stream.columns)
    )


def upsert_into_table(
    stream: DataFrame,
    path: str,
    schedule: Schedule,
    key: Sequence[str],
    partition_column: str,
) -> StreamJob:
    """Upsert a streaming aggregate's latest values into a table, including groups not yet final."""
    table = DayTable(stream.sparkSession, path, stream.schema, partition_column)

    def upsert_batch(updates: DataFrame, _: int) -> None:
        table.upsert(updates, key)

    writer = stream.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob([schedule.start(writer)], table.read)


def merge_into_table(
    stream: DataFrame,
    table: DayTable,
    schedule: Schedule,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    combine: Combine,
    get_affected_partitions: Callable[[list[Day]], Iterable[Day]] | None = None,
) -> StreamJob:
    """Aggregate each micro-batch and merge it into a table exactly once.

    The table is the only state: nothing is held between batches, and a batch reads only the day
    partitions that it can affect.
    """

    def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.merge(aggregate_batch(batch_df), combine, batch, get_affected_partitions)

    return StreamJob([schedule.start(for_each_batch(stream, merge_batch))], table.read)
