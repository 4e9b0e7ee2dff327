"""Dashboard metrics over the indexed runs. Runs are not deduplicated first."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import arrival_delay_metrics
from signalbox.functions.columns import ColumnOrName
from signalbox.functions.times import (
    FEED_OFFSET,
    HOUR,
    to_local_time,
    floor_time,
    service_day,
)
from signalbox.operators.history import ROUTE_KEY
from signalbox.operators.quantiles import exact_quantiles
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table, pad_with_default_rows
from signalbox.workspace import materialise

TREND_WINDOW_DAYS = 7


def delay_summary(
    documents: DataFrame, group_cols: Sequence[ColumnOrName]
) -> DataFrame:
    """Aggregate document counts and actual and predicted delays by ``group_cols``."""
    measured, mean_arr_delay, max_arr_delay = arrival_delay_metrics()
    return documents.groupBy(*group_cols).agg(
        F.count("*").alias("documents"),
        measured,
        F.avg("dep_delay").alias("mean_dep_delay"),
        mean_arr_delay,
        max_arr_delay,
        F.avg("prediction").alias("mean_prediction"),
    )


def timeline(documents: DataFrame, interval: timedelta = HOUR) -> DataFrame:
    """Compute ``delay_summary`` per departure time bucket, keyed by ``period_start``."""
    return delay_summary(
        documents, [floor_time("dep_time", interval).alias("period_start")]
    )


def region_category_overview(documents: DataFrame) -> DataFrame:
    """Aggregate delays by region and category, with subtotals; ``*`` marks a rolled-up dimension.

    Subtotals are computed from pre-aggregated rows to avoid duplicating documents for each grain.
    """
    base_totals = documents.groupBy("dep_region", "category").agg(
        F.count("*").alias("documents"),
        F.count("arr_delay").alias("measured"),
        F.sum("arr_delay").alias("total_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
        F.sum("prediction").alias("total_prediction"),
    )
    grains = base_totals.selectExpr(
        """stack(4, 'both', dep_region, category, 'region', dep_region, '*',
                    'category', '*', category, 'total', '*', '*')
           AS (grain, dep_region, category)""",
        "* EXCEPT (dep_region, category)",
    )
    return (
        pad_with_default_rows(grains, [("total", "*", "*", 0, 0, None, None, None)])
        .groupBy("grain", "dep_region", "category")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("measured").alias("measured"),
            F.expr("try_divide(sum(total_delay), sum(measured)) AS mean_arr_delay"),
            F.max("max_arr_delay").alias("max_arr_delay"),
            F.expr(
                "try_divide(sum(total_prediction), sum(documents)) AS mean_prediction"
            ),
        )
    )


def station_scorecards(documents: DataFrame) -> DataFrame:
    """Aggregate departures, arrivals and their delays by station, in one scan without a join."""
    station_events = documents.selectExpr(
        """stack(2, dep_station, true, dep_delay, NULL, arr_station, false, NULL, arr_delay)
           AS (station, leaves, dep_delay, arr_delay)"""
    )
    return station_events.groupBy("station").agg(
        F.expr("count_if(leaves) AS departures"),
        F.avg("dep_delay").alias("mean_dep_delay"),
        F.max("dep_delay").alias("max_dep_delay"),
        F.expr("count_if(NOT leaves) AS arrivals"),
        F.avg("arr_delay").alias("mean_arr_delay"),
        F.max("arr_delay").alias("max_arr_delay"),
    )


def route_scorecards(documents: DataFrame) -> DataFrame:
    """Compute each route's arrival delay statistics and the mean delay added en route.

    A single scan of the index pre-aggregates both by route and train and by route and delay.
    """
    stack_expr = "stack(2, true, NULL, arr_delay, false, train_id, NULL) AS (by_delay, train_id, delay)"
    base_totals = materialise(
        documents.selectExpr(*ROUTE_KEY, stack_expr, "dep_delay")
        .groupBy(*ROUTE_KEY, "by_delay", "train_id", "delay")
        .agg(F.count("*").alias("runs"), F.expr("sum(delay - dep_delay) AS added"))
    )
    measured_expr = "coalesce(sum(runs) FILTER (WHERE delay IS NOT NULL), 0)"
    totals = base_totals.groupBy(*ROUTE_KEY).agg(
        F.expr("sum(runs) FILTER (WHERE by_delay) AS documents"),
        F.count("train_id").alias("trains"),
        F.expr(f"{measured_expr} AS measured"),
        F.expr(f"try_divide(sum(delay * runs), {measured_expr}) AS mean_arr_delay"),
        F.max("delay").alias("max_arr_delay"),
        F.expr(f"try_divide(sum(added), {measured_expr}) AS mean_added_delay"),
    )
    percentiles = {"median_arr_delay": 50, "p90_arr_delay": 90}
    quantiles = exact_quantiles(
        base_totals, ROUTE_KEY, "delay", percentiles, weight="runs"
    )
    count_cols = ("documents", "trains", "measured")
    return totals.join(quantiles, list(ROUTE_KEY), "left").select(
        *ROUTE_KEY,
        *count_cols,
        "mean_arr_delay",
        *percentiles,
        "max_arr_delay",
        "mean_added_delay",
    )


def histogram(
    documents: DataFrame, width: int = 5, min_bin: int = -15, max_bin: int = 120
) -> DataFrame:
    """Count actual and predicted arrival delays per category and bin. Outer bins are unbounded."""
    bin_start = f"int(least(greatest(floor(minutes / {width}) * {width}D, {min_bin}), {max_bin}))"
    return (
        documents.where("arr_delay IS NOT NULL")
        .selectExpr(
            "category",
            "stack(2, arr_delay, true, prediction, false) AS (minutes, actual)",
        )
        .groupBy("category", F.expr(bin_start).alias("bin_start"))
        .agg(
            F.expr("count_if(actual) AS actual_count"),
            F.expr("count_if(NOT actual) AS predicted_count"),
        )
    )


def weekly_pattern(documents: DataFrame) -> DataFrame:
    """Aggregate delays by region, day of week and local hour; day 1 is Monday."""
    return (
        documents.withColumn("clock", to_local_time("dep_time", FEED_OFFSET))
        .groupBy(
            "dep_region",
            F.expr("weekday(date(clock)) + 1 AS day_of_week"),
            F.hour("clock").alias("local_hour"),
        )
        .agg(
            F.count("*").alias("documents"),
            F.count("arr_delay").alias("measured"),
            F.avg("arr_delay").alias("mean_arr_delay"),
            F.expr(f"avg(int(arr_delay > {LATE_MINUTES})) AS late_share"),
        )
    )


def region_trend(documents: DataFrame) -> DataFrame:
    """Compute each region's daily mean arrival delay and its trailing seven-day mean."""
    daily_totals = (
        documents.where("arr_delay IS NOT NULL")
        .groupBy("dep_region", service_day("dep_time").alias("service_day"))
        .agg(F.count("*").alias("measured"), F.sum("arr_delay").alias("total"))
    )
    region_window = Window.partitionBy("dep_region").orderBy(F.unix_date("service_day"))
    week_window = region_window.rangeBetween(1 - TREND_WINDOW_DAYS, 0)
    return daily_totals.select(
        "dep_region",
        "service_day",
        "measured",
        F.expr("total / measured AS mean_arr_delay"),
        F.sum("measured").over(week_window).alias("measured_7d"),
        (F.sum("total").over(week_window) / F.sum("measured").over(week_window)).alias(
            "mean_7d"
        ),
    )


@query
def delay_by_region_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard overview of delays by region and category.

    ``grain`` distinguishes detail rows, region subtotals, category subtotals and the grand total.
    """
    return region_category_overview(read_table(spark, data_dir, "indexed_runs"))


@query
def delay_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departure and arrival delay metrics for each station.

    One row per station, to distinguish stations that cause delays from those that inherit them.
    """
    return station_scorecards(read_table(spark, data_dir, "indexed_runs"))


@query
def delay_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrival delay metrics for each route.

    One row per origin and destination, with the exact median and 90th percentile delay.
    """
    return route_scorecards(read_table(spark, data_dir, "indexed_runs"))


@query
def delay_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's time series of traffic and of actual and predicted delay.

    One row per UTC hour in which a train departs.
    """
    hourly_summary = timeline(read_table(spark, data_dir, "indexed_runs"))
    return hourly_summary.withColumnRenamed("period_start", "hour_start")


@query
def delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actual and predicted delays in five-minute bins.

    One row per category and bin. Comparing the counts shows whether the model misses the long tail.
    """
    return histogram(read_table(spark, data_dir, "indexed_runs"))


@query
def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly delay pattern for each region.

    One row per region, weekday and local hour, to show rush-hour and weekend effects.
    """
    return weekly_pattern(read_table(spark, data_dir, "indexed_runs"))


@query
def rolling_region_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily delay per region, with a seven-day rolling mean to smooth weekly seasonality.

    One row per region and service day.
    """
    return region_trend(read_table(spark, data_dir, "indexed_runs"))
