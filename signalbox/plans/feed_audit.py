"""Audits of how the feed changes between polls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_double
from signalbox.functions.times import (
    HOUR,
    RAILWAY_ZONE,
    to_micros,
    parse_feed_time,
    to_utc,
    utc_day,
)
from signalbox.operators.dedupe import first_seen
from signalbox.operators.feed import FEED_ORDER, RUN_KEY, valid_lines
from signalbox.schemas import RUN_FIELDS
from signalbox.sources.tables import read_table

_MUTABLE_FIELDS = ("dep_delay", "arr_delay", "measures")


def _deduplicate_per_snapshot(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Keep each run's first valid line per snapshot, giving at most one row per run and poll."""
    valid = valid_lines(lines).select(
        *RUN_KEY, *FEED_ORDER, F.struct(*fields).alias("state")
    )
    return first_seen(valid, [*RUN_KEY, "polled_at"], ["line_id"])


def revision_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each run's delays and measures, with one row per version.

    A version is valid until the next begins. Being absent from a snapshot does not close it.
    """
    poll_window = Window.partitionBy(*RUN_KEY).orderBy("polled_at")
    version_window = Window.partitionBy(*RUN_KEY).orderBy("version_no")
    return (
        _deduplicate_per_snapshot(lines, _MUTABLE_FIELDS)
        .withColumn(
            "revised", ~F.col("state").eqNullSafe(F.lag("state").over(poll_window))
        )
        .withColumn("version_no", F.count_if("revised").over(poll_window).cast("int"))
        .groupBy(*RUN_KEY, "version_no", "state")
        .agg(F.min("polled_at").alias("valid_from"), F.count("*").alias("sightings"))
        .withColumn("valid_to", F.lead("valid_from").over(version_window))
        .select(
            *RUN_KEY, "version_no", "state.*", "valid_from", "valid_to", "sightings"
        )
    )


def compare_snapshots(lines: DataFrame) -> DataFrame:
    """Count runs added, removed, changed and unchanged since the previous snapshot that UTC day.

    Each observation is compared with the run's previous one and the results are counted per pair of
    polls. Only those counts are joined to the snapshot list, which avoids self-joining the feed.
    """
    poll_day = utc_day("polled_at")
    poll_window = Window.partitionBy(*RUN_KEY, poll_day).orderBy("polled_at")
    change_counts = (
        _deduplicate_per_snapshot(lines, RUN_FIELDS)
        .select(
            "polled_at",
            F.lag("polled_at").over(poll_window).alias("last_sighted"),
            (F.col("state") == F.lag("state").over(poll_window)).alias("same"),
        )
        .groupBy("polled_at", "last_sighted", "same")
        .agg(F.count("*").alias("runs"))
    )
    day_window = Window.partitionBy(poll_day).orderBy("polled_at")
    return (
        lines.select("polled_at")
        .distinct()
        .withColumn("previous", F.lag("polled_at").over(day_window))
        .join(change_counts, "polled_at", "left")
        .groupBy("polled_at", "previous")
        .agg(
            F.expr("coalesce(sum(runs), 0) AS runs"),
            F.expr(
                "sum(if(last_sighted = previous AND NOT same, runs, 0)) AS runs_changed"
            ),
            F.expr("sum(if(last_sighted = previous AND same, runs, 0)) AS runs_same"),
        )
        .withColumn("previous_runs", F.lag("runs", 1, 0).over(day_window))
        .selectExpr(
            "polled_at",
            "(unix_micros(polled_at) - unix_micros(previous)) div 1000000 AS gap_seconds",
            "runs - runs_changed - runs_same AS runs_added",
            "previous_runs - runs_changed - runs_same AS runs_removed",
            "runs_changed",
            "runs_same",
        )
    )


def measure_deduplication_loss(lines: DataFrame) -> DataFrame:
    """Count the runs per service day that deduplicating by train id suppresses or leaves stale."""
    line = F.struct(*FEED_ORDER, "arr_delay")
    runs = (
        valid_lines(lines)
        .groupBy(*RUN_KEY)
        .agg(F.min(line).alias("first_line"), F.max(line).alias("last_line"))
    )
    train_window = Window.partitionBy("train_id").orderBy("first_line")
    return (
        runs.withColumn("is_first", F.row_number().over(train_window) == 1)
        .groupBy("service_day")
        .agg(
            F.count("*").alias("runs"),
            F.expr("count_if(is_first) AS published"),
            F.expr("count_if(NOT is_first) AS suppressed"),
            F.expr(
                "count_if(is_first AND first_line.arr_delay != last_line.arr_delay) AS stale"
            ),
        )
    )


def delay_convergence_curve(
    lines: DataFrame, min_hours: int = -3, max_hours: int = 6
) -> DataFrame:
    """Compare reported delays with each run's latest, by whole hours since the scheduled arrival.

    Runs whose latest delay is not numeric are excluded. The outer hour buckets are unbounded.
    """
    scheduled_arr = to_utc(parse_feed_time("state.arr_time"), RAILWAY_ZONE)
    elapsed = F.floor(
        (F.unix_micros("polled_at") - F.unix_micros(scheduled_arr)) / to_micros(HOUR)
    )
    hour_bucket = F.least(F.greatest(elapsed, F.lit(min_hours)), F.lit(max_hours))
    latest_first_window = Window.partitionBy(*RUN_KEY).orderBy(F.desc("polled_at"))
    return (
        _deduplicate_per_snapshot(lines, ("arr_time", "arr_delay"))
        .select(
            *RUN_KEY,
            "polled_at",
            hour_bucket.cast("int").alias("hours_after"),
            lenient_double("state.arr_delay").alias("reported"),
        )
        .withColumn("last_reported", F.first("reported").over(latest_first_window))
        .where("last_reported IS NOT NULL")
        .groupBy("hours_after")
        .agg(
            F.count("*").alias("sightings"),
            F.count("reported").alias("measured"),
            F.expr("count_if(reported = last_reported) / count(*) AS settled_share"),
            F.expr("avg(abs(reported - last_reported)) AS mean_revision"),
        )
    )


@query
def run_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revision history of each run in the feed.

    One row per version with its validity interval, to support point-in-time lookups.
    """
    return revision_history(read_table(spark, data_dir, "feed_lines"))


@query
def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes between consecutive polls.

    One row per snapshot. A long gap indicates missed polls, and many removals a truncated download.
    """
    return compare_snapshots(read_table(spark, data_dir, "feed_lines"))


@query
def first_seen_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost when ingest publishes each train number only once.

    One row per service day, with the runs never published and those whose published delay went
    stale. This loss is the reason for daily ingest.
    """
    return measure_deduplication_loss(read_table(spark, data_dir, "feed_lines"))


@query
def delay_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how long after the scheduled arrival a reported delay becomes a reliable label.

    One row per hour before or after that arrival.
    """
    return delay_convergence_curve(read_table(spark, data_dir, "feed_lines"))
