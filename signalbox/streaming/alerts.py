"""Streaming station and train alerts. Only uses messages logged within a day of departure."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_double, lenient_int
from signalbox.functions.times import HOUR, floor_time, shift, utc_day
from signalbox.operators.messages import (
    MAX_EVENT_TIME_SKEW,
    filter_by_event_time_skew,
    with_departure_watermark,
)
from signalbox.operators.project import drop_blank
from signalbox.operators.temporal import merge_intervals
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.batches import Batch, BatchTable
from signalbox.sources.day_table import Day, DayTable
from signalbox.sources.revisions import RevisionTable
from signalbox.sources.tables import stream_table
from signalbox.streaming.feed_state import stream_distinct
from signalbox.streaming.runner import (
    Schedule,
    StreamJob,
    for_each_batch,
    merge_into_table,
    run_once,
)
from signalbox.workspace import materialise

ALERT_WINDOW = "3 hours"
ALERT_SLIDE_DURATION = "1 hour"
ALERT_MIN_TRAINS = 2
ALERT_LATE_SHARE = 0.5
WINDOW_SCHEMA = "dep_station string, window_start timestamp, trains bigint, late_trains bigint, utc_day date"
_WINDOW_KEY = ["utc_day", "dep_station", "window_start"]

SEVERE_DELAY_MINUTES = 15
EPISODE_GAP = HOUR
EPISODE_SCHEMA = (
    "dep_station string, first_dep timestamp, last_dep timestamp, messages bigint, "
    "max_dep_delay int, last_day date"
)

NEXT_DAY_EARLIEST = 23 * HOUR
NEXT_DAY_LATEST = 25 * HOUR
REPEAT_SCHEMA = "train_id string, dep_time timestamp, previous_dep_time timestamp"


def start_station_alerts(
    messages: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Maintain a table of three-hour windows in which at least half a station's trains left late.

    Streaming does not support distinct counts, so each train emits one deduplicated flag row when
    it is seen and another when it is late. Each micro-batch adds its new flags to the stored
    counts. An alert is retracted if on-time trains later bring the late share below the threshold.
    """
    runs = (
        drop_blank(filter_by_event_time_skew(messages), ["train_id", "dep_station"])
        .select(
            "dep_station",
            "train_id",
            "dep_time",
            lenient_int("dep_delay").alias("dep_delay"),
        )
        .where("dep_delay IS NOT NULL")
    )
    train_flags = with_departure_watermark(runs).select(
        "dep_station",
        "train_id",
        F.window("dep_time", ALERT_WINDOW, ALERT_SLIDE_DURATION),
        F.expr(
            f"explode(array_distinct(array(false, dep_delay > {LATE_MINUTES}))) AS late"
        ),
    )
    spark = messages.sparkSession
    schema = StructType.fromDDL(WINDOW_SCHEMA)
    counts = RevisionTable(
        spark, f"{output}/_counts/windows", schema, _sum_window_counts, _WINDOW_KEY
    )
    alerts = DayTable(spark, output, schema, "utc_day")

    def merge_alerts(existing: DataFrame, updates: DataFrame) -> DataFrame:
        is_alert = f"trains >= {ALERT_MIN_TRAINS} AND late_trains >= {ALERT_LATE_SHARE} * trains"
        return existing.join(updates, _WINDOW_KEY, "left_anti").unionByName(
            updates.where(is_alert)
        )

    def process_batch(new_flags: DataFrame, batch: Batch) -> None:
        increments = new_flags.selectExpr(
            "dep_station",
            "window.start AS window_start",
            "bigint(NOT late) AS trains",
            "bigint(late) AS late_trains",
        ).withColumn("utc_day", utc_day("window_start"))
        deltas = materialise(_sum_window_counts(increments))
        if days := alerts.days_of(deltas):
            counts.add(deltas, batch)
            current_counts = counts.read().where(F.col("utc_day").isin(days))
            alerts.merge(
                current_counts.join(deltas, _WINDOW_KEY, "left_semi"), merge_alerts
            )

    writer = for_each_batch(stream_distinct(train_flags), process_batch).outputMode(
        "update"
    )
    return StreamJob([schedule.start(writer)], alerts.read)


def _sum_window_counts(counts: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("trains", "late_trains"))
    return counts.groupBy(*_WINDOW_KEY).agg(*totals)


def start_disruption_episodes(
    messages: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Sessionise each station's severely delayed departures into episodes, using a one-hour gap.

    A session window would not emit an episode until the watermark closes it, two days later.
    Merging into the table makes it visible immediately. Episodes are partitioned by their last
    day, so a micro-batch can skip partitions that are too old for it to affect.
    """
    departures = (
        drop_blank(filter_by_event_time_skew(messages), ["dep_station"])
        .select("dep_station", "dep_time", lenient_int("dep_delay").alias("dep_delay"))
        .where(F.col("dep_delay") > SEVERE_DELAY_MINUTES)
    )
    table = DayTable(
        messages.sparkSession, output, StructType.fromDDL(EPISODE_SCHEMA), "last_day"
    )

    def aggregate_batch(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(
                "dep_station", floor_time("dep_time", EPISODE_GAP).alias("period")
            )
            .agg(
                F.min("dep_time").alias("first_dep"),
                F.max("dep_time").alias("last_dep"),
                F.count("*").alias("messages"),
                F.max("dep_delay").alias("max_dep_delay"),
            )
            .drop("period")
            .withColumn("last_day", utc_day("last_dep"))
        )

    def merge_episodes(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return merge_intervals(
            existing.unionByName(updates),
            ["dep_station"],
            "first_dep",
            "last_dep",
            EPISODE_GAP,
            messages=F.sum("messages"),
            max_dep_delay=F.max("max_dep_delay"),
        ).withColumn("last_day", utc_day("last_dep"))

    def get_affected_partitions(batch_days: list[Day]) -> list[Day]:
        earliest = min(batch_days, default=date.max)
        return [day for day in table.days() if (earliest - day).days <= 1]

    return merge_into_table(
        departures,
        table,
        schedule,
        aggregate_batch,
        merge_episodes,
        get_affected_partitions,
    )


def start_repeat_late_alerts(
    messages: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Append an alert when the same train arrives late on two runs about a day apart.

    Each late run is assigned to its train's two-hour time bucket and to the buckets where the next
    day's run may fall. A bucket stores only departure times and their batch timestamps, so
    duplicates are removed before the shuffle. A pair is emitted unless both of its departure times
    were seen in earlier micro-batches.
    """
    late_runs = drop_blank(filter_by_event_time_skew(messages), ["train_id"]).where(
        lenient_double("arr_delay") > LATE_MINUTES
    )
    bucket_size = NEXT_DAY_LATEST - NEXT_DAY_EARLIEST
    batch_time = F.current_timestamp()
    offsets = (timedelta(), NEXT_DAY_EARLIEST, NEXT_DAY_LATEST)
    buckets = F.array(
        *(floor_time(shift("dep_time", offset), bucket_size) for offset in offsets)
    )
    watermark_delay = 2 * MAX_EVENT_TIME_SKEW + NEXT_DAY_LATEST + bucket_size + HOUR
    bucketed_runs = (
        late_runs.select(
            "train_id",
            "dep_time",
            batch_time.alias("batch"),
            F.explode(buckets).alias("slot"),
        )
        .withWatermark("slot", f"{watermark_delay.total_seconds():.0f} seconds")
        .groupBy("train_id", "slot")
        .agg(F.collect_set(F.struct("dep_time", "batch")).alias("seen"))
        .withColumn("times", F.array_distinct("seen.dep_time"))
        .withColumn(
            "known",
            F.filter("seen", lambda run: run["batch"] != batch_time)["dep_time"],
        )
    )
    dep_time = F.col("dep_time")
    lookback_range = shift(dep_time, -NEXT_DAY_LATEST), shift(
        dep_time, -NEXT_DAY_EARLIEST
    )
    previous_dep_time = F.explode(
        F.filter("times", lambda time: time.between(*lookback_range))
    )
    pairs = (
        bucketed_runs.withColumn("dep_time", F.explode("times"))
        .where(floor_time(dep_time, bucket_size) == F.col("slot"))
        .withColumn("previous_dep_time", previous_dep_time)
        .where(
            "NOT (array_contains(known, dep_time) AND array_contains(known, previous_dep_time))"
        )
        .select("train_id", "dep_time", "previous_dep_time")
    )
    table = BatchTable(messages.sparkSession, output, REPEAT_SCHEMA)

    def write_batch(new_pairs: DataFrame, batch_id: int) -> None:
        table.write(new_pairs, batch_id)

    writer = pairs.writeStream.outputMode("update").foreachBatch(write_batch)
    return StreamJob([schedule.start(writer)], table.read)


@query
def stream_station_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations and time windows with a high share of late departures.

    One row per station and three-hour window in which at least half of two or more trains left
    late.
    """
    alerts = run_once(
        start_station_alerts, stream_table(spark, data_dir, "run_messages")
    )
    return alerts.drop("utc_day")


@query
def stream_disruption_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each station's severe delays into disruption episodes.

    One row per session of departures over 15 minutes late with no gap longer than an hour.
    """
    episodes = run_once(
        start_disruption_episodes, stream_table(spark, data_dir, "run_messages")
    )
    return episodes.drop("last_day")


@query
def stream_repeat_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trains that are late at about the same time on consecutive days.

    One row per pair of late runs, emitted once, when the second of their messages arrives.
    """
    return run_once(
        start_repeat_late_alerts, stream_table(spark, data_dir, "run_messages")
    )
