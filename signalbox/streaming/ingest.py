"""Streaming ingestion from snapshot files to the message topic and the search index."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import FEED_ZONE
from signalbox.models.linear import DelayModel
from signalbox.operators.dedupe import new_runs
from signalbox.operators.feed import (
    REJECT_SCHEMA,
    RUN_KEY,
    TRAIN_KEY,
    first_lines_and_rejects,
    to_events,
    to_messages,
)
from signalbox.operators.lookup import Lookup
from signalbox.operators.regions import build_region_lookup
from signalbox.schemas import UNKNOWN_REGION
from signalbox.sources.batches import Batch, BatchTable
from signalbox.sources.region_map import read_region_map
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.snapshots import number_lines, stream_snapshots
from signalbox.sources.tables import collect_small
from signalbox.sources.topics import FolderTopic, KafkaTopic, Publisher
from signalbox.streaming.runner import Schedule, StreamJob, for_each_batch
from signalbox.streaming.scoring import start_scoring
from signalbox.workspace import cached, run_concurrently, materialise

POLL_INTERVAL = "120 seconds"

_PUBLISHED_SCHEMA = (
    "train_id string, service_day date, dep_time string, polled_at timestamp"
)


@dataclass(frozen=True)
class FeedConfig:
    """Source and publishing configuration for the feed.

    ``state`` is the directory for the published keys and the quarantine table. Each train is
    published only once, or once per service day if ``daily`` is set.
    """

    landing: str
    region_map: str
    state: str
    daily: bool = False
    zone: str = FEED_ZONE
    unmapped_region: str = UNKNOWN_REGION
    retire_to: str | None = None

    @property
    def key(self) -> tuple[str, ...]:
        """The deduplication key for published runs."""
        return RUN_KEY if self.daily else TRAIN_KEY

    def published(self, spark: SparkSession) -> RevisionTable:
        """Open the table of published runs, with one row per run and its source poll time."""
        path = f"{self.state}/published"
        return RevisionTable(
            spark, path, _PUBLISHED_SCHEMA, lambda runs: runs, self.key[::-1]
        )

    def intake(self, spark: SparkSession) -> BatchTable:
        """Open the table of line counts per snapshot, retained after snapshots are archived."""
        return BatchTable(
            spark, f"{self.state}/intake", "polled_at timestamp, line_count bigint"
        )

    def quarantine(self, spark: SparkSession) -> BatchTable:
        """Open the table of invalid lines and their rejection reasons."""
        return BatchTable(spark, f"{self.state}/quarantine", REJECT_SCHEMA)


def filter_unpublished(
    first_lines: DataFrame, published: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the runs in a batch that have not been published yet.

    The batch's keys are the lookup side of the join, to avoid shuffling the published table.
    """
    if "service_day" in key:
        days = collect_small(
            first_lines.select(F.unix_date("service_day")).distinct(), "days"
        )
        dates = [F.date_from_unix_date(F.lit(day)) for (day,) in days]
        published = published.where(F.col("service_day").isin(dates))
    already_published = Lookup.measure(first_lines.select(*key)).join(
        published, key, "left_semi"
    )
    return new_runs(first_lines, already_published, key)


def start_ingest(
    spark: SparkSession,
    feed: FeedConfig,
    topic: Publisher,
    schedule: Schedule,
    secondary_sink: Publisher | None = None,
) -> StreamJob:
    """Publish the first valid line of each train as snapshots arrive.

    A batch's trains are recorded only after they have been published, so an interruption loses no
    data, and a replay either finds nothing new or republishes the same batch. A single query writes
    to the topic, the quarantine table and the secondary sink, so a snapshot can safely be archived
    once its batch completes.
    """
    regions = build_region_lookup(materialise(read_region_map(spark, feed.region_map)))
    published = feed.published(spark)
    intake = feed.intake(spark)
    quarantine = feed.quarantine(spark)
    sinks = [topic, secondary_sink] if secondary_sink else [topic]
    for sink in sinks:
        sink.prepare(spark)

    def publish_batch(batch_df: DataFrame, batch: Batch) -> None:
        lines = number_lines(batch_df)
        first_lines, rejects = first_lines_and_rejects(lines, feed.key)
        counts = lines.groupBy("polled_at").agg(F.count("*").alias("line_count"))
        *_, unpublished = run_concurrently(
            spark,
            [
                lambda: intake.write(counts, batch.number),
                lambda: quarantine.write(rejects, batch.number),
                lambda: filter_unpublished(first_lines, published.read(), feed.key),
            ],
        )
        with cached(
            to_events(unpublished, regions, feed.zone, feed.unmapped_region)
        ) as events:
            if events.count():
                messages = to_messages(events, at=F.lit(datetime.now(UTC)))
                for sink in sinks:
                    sink.publish(messages, batch)
                published.add(events)

    snapshots = stream_snapshots(spark, feed.landing, feed.retire_to)
    return StreamJob([schedule.start(for_each_batch(snapshots, publish_batch))])


def start_live_system(
    spark: SparkSession,
    feed: FeedConfig,
    topic: KafkaTopic | FolderTopic,
    model: DelayModel,
    index: str,
    schedule: Schedule,
    secondary_sink: Publisher | None = None,
) -> StreamJob:
    """Start the ingest and scoring queries, connected by a topic, with separate checkpoints.

    In a one-off run, scoring starts after ingest has finished, so that it reads every message.
    """
    ingest = start_ingest(spark, feed, topic, schedule.part("ingest"), secondary_sink)
    if not schedule.every:
        ingest.wait()
    scoring = start_scoring(topic.stream(spark), model, index, schedule.part("scoring"))
    return StreamJob([*ingest.queries, *scoring.queries], scoring.read)
