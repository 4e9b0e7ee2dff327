"""Run the streaming pipeline end to end and reconcile record counts across its stages."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.functions.times import utc_day
from signalbox.models.linear import DelayModel
from signalbox.operators.documents import DOCUMENT_KEY
from signalbox.operators.messages import decode_messages
from signalbox.operators.regions import add_region, build_region_lookup
from signalbox.sources.region_map import read_region_map
from signalbox.sources.tables import (
    collect_small,
    read_table,
    overwrite_table,
    table_path,
)
from signalbox.sources.topics import FolderTopic, KafkaTopic
from signalbox.streaming.archive import load_topic, start_dead_letters
from signalbox.streaming.ingest import FeedConfig, start_live_system
from signalbox.streaming.runner import Schedule
from signalbox.workspace import materialise

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "line_count",
    "rejected",
    "claimed",
    "published",
    "dead_letters",
    "indexed",
    "unmapped",
)


def run_and_audit(
    spark: SparkSession,
    feed: FeedConfig,
    topic: KafkaTopic | FolderTopic,
    model: DelayModel,
    data_dir: str,
    checkpoint: str,
) -> DataFrame:
    """Process all available snapshots and return each stage's record counts per feed day.

    Writes the ``station_regions`` and ``run_messages`` tables used by the named queries, and the
    ``index`` and ``dead_letters`` directories, under ``data_dir``. Every stage resumes from its
    checkpoint. Days whose counts do not reconcile are logged as errors. Messages that were not
    published by ingest are counted under a null day.
    """
    overwrite_table(
        read_region_map(spark, feed.region_map), table_path(data_dir, "station_regions")
    )
    schedule = Schedule(checkpoint)
    index_df = start_live_system(
        spark, feed, topic, model, f"{data_dir}/index", schedule
    ).result()
    load_topic(topic.stream(spark), data_dir)
    dead_letter_df = start_dead_letters(
        topic.stream(spark), f"{data_dir}/dead_letters", schedule.part("dead-letters")
    ).result()

    regions = build_region_lookup(read_table(spark, data_dir, "station_regions"))
    outcomes = _union_all(
        decode_messages(read_table(spark, data_dir, "run_messages")).selectExpr(
            *DOCUMENT_KEY, "1L AS published"
        ),
        decode_messages(dead_letter_df).selectExpr(*DOCUMENT_KEY, "1L AS dead_letters"),
        add_region(index_df, regions, None, "mapped").selectExpr(
            *DOCUMENT_KEY,
            "1L AS indexed",
            "bigint(mapped IS NULL) AS unmapped",
            "prediction",
        ),
    )
    return _reconcile_counts(spark, feed, outcomes)


def _union_all(df: DataFrame, *others: DataFrame) -> DataFrame:
    for other in others:
        df = df.unionByName(other, allowMissingColumns=True)
    return df


def _reconcile_counts(
    spark: SparkSession, feed: FeedConfig, outcomes: DataFrame
) -> DataFrame:
    """Aggregate each stage's counts per feed day and log any mismatches.

    Intake and quarantine rows are deduplicated because ingest records the same snapshots again
    after a checkpoint is lost.
    """
    published_keys = feed.published(spark).read().select(*DOCUMENT_KEY, "polled_at")
    audit_records = _union_all(
        feed.intake(spark).read().distinct(),
        feed.quarantine(spark)
        .read()
        .distinct()
        .selectExpr("polled_at", "1L AS rejected"),
        published_keys.selectExpr("polled_at", "1L AS claimed"),
        outcomes.join(published_keys, list(DOCUMENT_KEY), "left"),
    )
    daily_counts = materialise(
        audit_records.groupBy(utc_day("polled_at").alias("feed_day")).agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS),
            F.avg("prediction").alias("mean_prediction"),
        )
    )
    mismatches = daily_counts.where(
        "published != claimed OR published != dead_letters + indexed "
        "OR line_count < rejected + claimed"
    )
    for row in collect_small(mismatches.drop("unmapped", "mean_prediction"), "days"):
        log.error("the stages do not add up: %s", row.asDict())
    suppressed = F.expr("line_count - rejected - claimed")
    return daily_counts.withColumn("claimed", suppressed).withColumnRenamed(
        "claimed", "suppressed"
    )
