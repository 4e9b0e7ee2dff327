"""Streaming metrics for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import arrival_delay_metrics, error_metrics
from signalbox.functions.numbers import lenient_double
from signalbox.functions.times import utc_day
from signalbox.models.linear import DelayModel, predict_delay
from signalbox.models.store import ModelStore
from signalbox.operators.messages import (
    get_scorable_runs,
    filter_by_event_time_skew,
    with_departure_watermark,
)
from signalbox.sources.tables import stream_table
from signalbox.streaming.runner import Schedule, StreamJob, run_once, upsert_into_table


def start_delay_timeline(
    messages: DataFrame, output: str, schedule: Schedule
) -> StreamJob:
    """Maintain a table of arrival delay metrics per region and departure hour."""
    runs = filter_by_event_time_skew(messages).where("dep_region IS NOT NULL")
    delays = runs.select(
        "dep_region", "dep_time", lenient_double("arr_delay").alias("arr_delay")
    )
    hourly_metrics = (
        with_departure_watermark(delays)
        .groupBy("dep_region", F.window("dep_time", "1 hour").alias("hour_start"))
        .agg(F.count("*").alias("messages"), *arrival_delay_metrics())
        .withColumn("hour_start", F.col("hour_start.start"))
        .withColumn("utc_day", utc_day("hour_start"))
    )
    return upsert_into_table(
        hourly_metrics, output, schedule, ["dep_region", "hour_start"], "utc_day"
    )


def start_error_monitor(
    messages: DataFrame, model: DelayModel, output: str, schedule: Schedule
) -> StreamJob:
    """Maintain a table of the model's bias and RMSE per log day and category.

    There is no watermark, so late data always counts. State is one small row per day and category.
    """
    daily_metrics = (
        predict_delay(get_scorable_runs(messages), model)
        .groupBy(utc_day("logged_at").alias("log_day"), "category")
        .agg(
            F.count("*").alias("scored"),
            F.count("arr_delay").alias("measured"),
            *error_metrics(),
        )
    )
    return upsert_into_table(
        daily_metrics, output, schedule, ["log_day", "category"], "log_day"
    )


@query
def stream_delay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly delay metrics for the live dashboard.

    One row per region and departure hour, updated until the watermark closes that window.
    """
    hourly_metrics = run_once(
        start_delay_timeline, stream_table(spark, data_dir, "run_messages")
    )
    return hourly_metrics.drop("utc_day")


@query
def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the serving model's prediction error to detect drift.

    One row per log day and category, with the running bias and RMSE.
    """
    messages = stream_table(spark, data_dir, "run_messages")
    return run_once(start_error_monitor, messages, ModelStore(spark, data_dir).load())
