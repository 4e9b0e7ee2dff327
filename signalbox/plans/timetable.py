"""Infer the timetable from the run history and detect deviations from it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.times import parse_feed_time
from signalbox.operators.dedupe import last_seen
from signalbox.operators.feed import RUN_KEY
from signalbox.operators.history import get_rows_with_service_day
from signalbox.operators.project import drop_blank, evaluate_once
from signalbox.sources.tables import read_table
from signalbox.workspace import materialise

MIN_STABLE_RUNS = 3
PATTERN_WEEKS = 4
MIN_PATTERN_RUNS = 2

# Bitmaps use one bit per day, and two periods must fit into a bigint.
_PERIOD_DAYS = 7 * PATTERN_WEEKS
_WEEKLY_BITMASK = sum(1 << 7 * week for week in range(PATTERN_WEEKS))


def _get_departures(history: DataFrame) -> DataFrame:
    """Return each row's train id, service day and scheduled departure ``minute`` of the day."""
    parsed = evaluate_once(
        drop_blank(history, ["train_id"]), clock=parse_feed_time("dep_time")
    )
    return parsed.where("clock IS NOT NULL").selectExpr(
        "row_id",
        "train_id",
        "date(clock) AS service_day",
        "60 * hour(clock) + minute(clock) AS minute",
    )


def _format_time_sql(minute_col: str) -> str:
    return f"format_string('%02d:%02d', {minute_col} div 60, {minute_col} % 60)"


def find_run_key_collisions(history: DataFrame) -> DataFrame:
    """Find run keys with multiple departure times, of which deduplication keeps only one."""
    return (
        _get_departures(history)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("row_count"),
            F.min("minute").alias("first"),
            F.max("minute").alias("last"),
        )
        .where("first < last")
        .selectExpr(
            *RUN_KEY,
            "row_count",
            f"{_format_time_sql('first')} AS first_departure",
            f"{_format_time_sql('last')} AS last_departure",
        )
    )


def find_schedule_changes(
    history: DataFrame, min_runs: int = MIN_STABLE_RUNS
) -> DataFrame:
    """Find the days on which a train's scheduled departure time changed.

    A time must hold for ``min_runs`` consecutive runs, based on the latest row of each run. This
    filters out reused ids and typos. Changes across midnight use the shorter time difference.
    """
    by_day = Window.partitionBy("train_id").orderBy("service_day")
    time_changed = F.col("minute") != F.lag("minute").over(by_day)
    return (
        last_seen(_get_departures(history), RUN_KEY, ["row_id"])
        .withColumn("stretch", F.count_if(time_changed).over(by_day))
        .groupBy("train_id", "stretch", "minute")
        .agg(F.min("service_day").alias("service_day"), F.count("*").alias("runs"))
        .where(F.col("runs") >= min_runs)
        .withColumn("old_minute", F.lag("minute").over(by_day))
        .where("minute != old_minute")
        .selectExpr(
            "train_id",
            "service_day AS first_day",
            f"{_format_time_sql('old_minute')} AS old_departure",
            f"{_format_time_sql('minute')} AS new_departure",
            "pmod(minute - old_minute + 720, 1440) - 720 AS moved_minutes",
        )
    )


def _build_run_bitmaps(history: DataFrame) -> DataFrame:
    """Build a bitmap per train and four-week period in which it ran, starting on ``first_day``.

    ``calendar`` has one bit per day of the previous and current periods, set if the train ran, with
    the oldest day in the lowest bit. A row covers ``n_days``: its own period, plus the next period
    if that has no runs.
    """
    by_period = Window.partitionBy("train_id").orderBy("first_day")
    has_prev_period = (
        F.datediff("first_day", F.lag("first_day").over(by_period)) == _PERIOD_DAYS
    )
    has_next_period = (
        F.datediff(F.lead("first_day").over(by_period), "first_day") == _PERIOD_DAYS
    )
    prev_bitmap = F.when(has_prev_period, F.lag("runs").over(by_period)).otherwise(0)
    return (
        get_rows_with_service_day(drop_blank(history, ["train_id"]))
        .withColumn("place", F.pmod(F.unix_date("service_day"), _PERIOD_DAYS))
        .groupBy("train_id", F.expr("date_sub(service_day, place) AS first_day"))
        .agg(F.expr("bit_or(shiftleft(1L, place)) AS runs"))
        .select(
            "first_day",
            F.shiftleft("runs", _PERIOD_DAYS).bitwiseOR(prev_bitmap).alias("calendar"),
            F.when(has_next_period, _PERIOD_DAYS)
            .otherwise(2 * _PERIOD_DAYS)
            .alias("n_days"),
        )
    )


def find_weekly_pattern_gaps(
    history: DataFrame, until: date | None = None
) -> DataFrame:
    """Count the expected and missing trains per day, based on their weekly patterns.

    A train is expected if it ran on that weekday in at least two of the previous four weeks. The
    report ends on ``until``, which defaults to the last day on which an expected train ran.
    """
    # Bitmaps are exploded directly into the daily aggregate, so no task buffers the exploded rows.
    daily_counts = (
        _build_run_bitmaps(history)
        .withColumn("place", F.expr("explode(sequence(0, n_days - 1))"))
        .selectExpr(
            "date_add(first_day, place) AS service_day",
            f"getbit(shiftright(calendar, place), {_PERIOD_DAYS}) = 1 AS ran",
            f"bit_count(shiftright(calendar, place) & {_WEEKLY_BITMASK}) AS precedents",
        )
        .where(F.col("precedents") >= MIN_PATTERN_RUNS)
        .groupBy("service_day")
        .agg(F.count("*").alias("expected"), F.expr("count_if(NOT ran) AS missing"))
    )
    daily_counts = materialise(
        daily_counts.withColumn("missing_share", F.expr("missing / expected"))
    )
    last_regular_day = (
        daily_counts.where("missing < expected").agg(F.max("service_day")).scalar()
    )
    return daily_counts.where(F.col("service_day") <= (until or last_regular_day))


@query
def train_id_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find train ids used for more than one departure on the same day.

    One row per train and service day. Jobs keyed by run see only one of these departures.
    """
    return find_run_key_collisions(read_table(spark, data_dir, "run_history"))


@query
def timetable_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each train's scheduled departure changed, and by how much.

    One row per sustained change, for comparing the train's delays before and after it.
    """
    return find_schedule_changes(read_table(spark, data_dir, "run_history"))


@query
def missing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the regular trains missing from the history to detect lost downloads.

    One row per service day, up to the latest.
    """
    return find_weekly_pattern_gaps(read_table(spark, data_dir, "run_history"))
