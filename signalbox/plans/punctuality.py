"""Punctuality and disruption metrics from the run history.

All window functions run on data already reduced to daily or monthly grain, so partition size
depends on the date range rather than the traffic of a train, region or category.
"""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_int
from signalbox.functions.text import is_cancelled, note_terms, null_to_empty
from signalbox.operators.history import (
    get_latest_runs,
    get_rows_with_service_day,
    get_rows_with_arr_delay,
)
from signalbox.operators.lookup import Lookup
from signalbox.operators.project import drop_blank
from signalbox.operators.regions import add_region, build_region_lookup
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table
from signalbox.workspace import materialise, scratch_table

LOOK_BACK_DAYS = 28
MIN_BASELINE_DAYS = 14
DISRUPTION_DEVIATIONS = 3
DISRUPTION_MINUTES = 1
MIN_STREAK_DAYS = 3


def punctuality_by_month(history: DataFrame) -> DataFrame:
    """Compute runs, cancellations, on-time share and its monthly change per month and category."""
    runs = get_latest_runs(
        history,
        category=null_to_empty("category"),
        cancelled=is_cancelled("measures"),
        on_time=lenient_int("arr_delay") <= LATE_MINUTES,
    )
    prev_month_window = (
        Window.partitionBy("category")
        .orderBy(F.expr("12 * year(month_start) + month(month_start)"))
        .rangeBetween(-1, -1)
    )
    on_time_share = F.col("on_time_share")
    return (
        runs.groupBy(F.trunc("service_day", "month").alias("month_start"), "category")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("cancelled").alias("cancelled"),
            F.expr("count(on_time) FILTER (WHERE NOT cancelled) AS measured"),
            F.expr("avg(int(on_time)) FILTER (WHERE NOT cancelled) AS on_time_share"),
        )
        .withColumn(
            "share_change", on_time_share - F.max(on_time_share).over(prev_month_window)
        )
    )


def flag_disrupted_days(history: DataFrame, regions: Lookup) -> DataFrame:
    """Flag high daily mean arrival delays per region by rolling mean and standard deviation."""
    daily_delays = (
        add_region(get_rows_with_arr_delay(get_rows_with_service_day(history)), regions)
        .groupBy("dep_region", "service_day")
        .agg(F.avg("arr_delay").alias("mean_arr_delay"))
    )
    window = _lookback_window("dep_region")
    has_baseline = F.count("*").over(window) >= MIN_BASELINE_DAYS
    threshold = f"greatest({DISRUPTION_DEVIATIONS} * baseline_sd, {DISRUPTION_MINUTES})"
    return daily_delays.withColumns(
        {
            "baseline_mean": F.when(has_baseline, F.avg("mean_arr_delay").over(window)),
            "baseline_sd": F.when(
                has_baseline, F.stddev_samp("mean_arr_delay").over(window)
            ),
        }
    ).withColumn(
        "disrupted", F.expr(f"(mean_arr_delay - baseline_mean > {threshold}) IS TRUE")
    )


def find_late_streaks(history: DataFrame, min_days: int = MIN_STREAK_DAYS) -> DataFrame:
    """Find each train's streaks of consecutive days with a late arrival (gaps and islands)."""
    runs = get_latest_runs(history, arr_delay=lenient_int("arr_delay"))
    row_number = F.row_number().over(
        Window.partitionBy("train_id").orderBy("service_day")
    )
    return (
        runs.where(F.col("arr_delay") > LATE_MINUTES)
        .withColumn("streak", F.unix_date("service_day") - row_number)
        .groupBy("train_id", "streak")
        .agg(
            F.min("service_day").alias("first_day"),
            F.max("service_day").alias("last_day"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("arr_delay").alias("total_delay"),
        )
        .where(F.col("day_count") >= min_days)
        .drop("streak")
    )


def delay_by_note_term(history: DataFrame) -> DataFrame:
    """Compute the row count, cancellations and mean arrival delay for each term in the notes."""
    notes = drop_blank(history, ["variations"]).select(
        "variations",
        is_cancelled("measures").alias("cancelled"),
        lenient_int("arr_delay").alias("arr_delay"),
    )
    return (
        notes.withColumn("term", F.explode(note_terms("variations")))
        .groupBy("term")
        .agg(
            F.count("*").alias("mentions"),
            F.count_if("cancelled").alias("cancelled"),
            F.avg("arr_delay").alias("mean_arr_delay"),
        )
    )


def forecast_from_recent_days(history: DataFrame) -> DataFrame:
    """Forecast each run's delay as its train's rolling mean, falling back to the network's."""
    runs = scratch_table(get_latest_runs(history, arr_delay=lenient_int("arr_delay")))
    network_means = (
        runs.groupBy("service_day")
        .agg(F.sum("arr_delay").alias("total"), F.count("arr_delay").alias("measured"))
        .withColumn("days_ahead", F.explode(F.lit(list(range(1, LOOK_BACK_DAYS + 1)))))
        .groupBy(F.date_add("service_day", "days_ahead").alias("service_day"))
        .agg(F.expr("try_divide(sum(total), sum(measured)) AS network_mean"))
    )
    train_means = runs.withColumn(
        "train_mean", F.avg("arr_delay").over(_lookback_window("train_id"))
    )
    return (
        Lookup.measure(materialise(network_means))
        .join(train_means, ["service_day"])
        .selectExpr(
            *runs.columns,
            "coalesce(train_mean, network_mean) AS forecast",
            """CASE WHEN train_mean IS NOT NULL THEN 'train'
                    WHEN network_mean IS NOT NULL THEN 'network' ELSE 'none' END AS basis""",
        )
    )


def _lookback_window(partition_col: str) -> WindowSpec:
    window = Window.partitionBy(partition_col).orderBy(F.unix_date("service_day"))
    return window.rangeBetween(-LOOK_BACK_DAYS, -1)


@query
def monthly_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly punctuality metrics that an operator publishes for each category.

    One row per month and category. Cancelled runs are counted separately and excluded from the
    on-time share.
    """
    return punctuality_by_month(read_table(spark, data_dir, "run_history"))


@query
def disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean delays per region, flagging outliers against the previous four weeks.

    A day is ``disrupted`` if its mean delay exceeds the baseline by more than three standard
    deviations and by more than one minute.
    """
    regions = build_region_lookup(read_table(spark, data_dir, "station_regions"))
    return flag_disrupted_days(read_table(spark, data_dir, "run_history"), regions)


@query
def late_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of consecutive days on which a train was late.

    One row per streak of at least three days. These suggest a timetable problem rather than
    random variation.
    """
    return find_late_streaks(read_table(spark, data_dir, "run_history"))


@query
def disruption_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delay and cancellation statistics for each term in the notes.

    One row per term. Use it to rank staff-reported causes by impact.
    """
    return delay_by_note_term(read_table(spark, data_dir, "run_history"))


@query
def day_ahead_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each run's arrival delay using only data from earlier service days.

    One row per run. ``basis`` indicates whether the train mean or the network mean was used.
    """
    return forecast_from_recent_days(read_table(spark, data_dir, "run_history"))
