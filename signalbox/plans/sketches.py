"""Reports based on sketches: bounded-size summaries that are built per task and merged by Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.text import null_to_empty
from signalbox.functions.times import service_day
from signalbox.operators.history import (
    ROUTE_KEY,
    get_rows_with_service_day,
    get_rows_with_arr_delay,
)
from signalbox.operators.project import drop_blank
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table, overwrite_table
from signalbox.workspace import get_output_dir

# 2^14 registers give a standard error of 0.8% in about 16 KB.
HLL_BITS = 14
# Quantiles have a relative rank error of at most 1/2000.
QUANTILE_ACCURACY = 2000
MIN_SUPPORT = 0.002


def daily_sketches(documents: DataFrame) -> DataFrame:
    """Count documents and build HyperLogLog sketches of trains and routes per region and day.

    Values are hashed first because sketches ignore empty strings and do not accept composite keys.
    """
    return documents.groupBy(
        "dep_region", service_day("dep_time").alias("service_day")
    ).agg(
        F.count("*").alias("documents"),
        F.hll_sketch_agg(F.xxhash64("train_id"), HLL_BITS).alias("trains"),
        F.hll_sketch_agg(F.xxhash64(*ROUTE_KEY), HLL_BITS).alias("routes"),
    )


def distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per region by day, month and overall (``*``) from daily sketches."""
    time_spans = "array(string(service_day), left(string(service_day), 7), '*')"
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("trains", "routes")
    ]
    return (
        sketches.withColumn("time_span", F.explode(F.expr(time_spans)))
        .groupBy("dep_region", "time_span")
        .agg(F.sum("documents").alias("documents"), *estimates)
    )


def monthly_percentiles(history: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile arrival delay per month and category."""
    month = F.trunc("service_day", "month").alias("month_start")
    return (
        get_rows_with_arr_delay(get_rows_with_service_day(history))
        .groupBy(month, null_to_empty("category").alias("category"))
        .agg(
            F.count("*").alias("measured"),
            F.percentile_approx("arr_delay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr("* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99")
    )


def frequent_late_routes(
    history: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return the routes whose share of all late arrivals is at least ``min_support``.

    Route cardinality is low relative to run count, so exact counts cost no more than a sketch.
    """
    routes = (
        get_rows_with_arr_delay(drop_blank(history, ROUTE_KEY))
        .where(F.col("arr_delay") > LATE_MINUTES)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("late_rows"))
    )
    with_total = routes.withColumn(
        "total_late", routes.agg(F.sum("late_rows")).scalar()
    )
    return with_total.where(F.expr("late_rows / total_late") >= min_support)


@query
def approx_distinct_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct trains and routes in each region.

    One row per region and day, month or all time. Distinct counts are not additive, but the
    stored daily sketches can be merged.
    """
    sketches = daily_sketches(read_table(spark, data_dir, "indexed_runs"))
    return distinct_counts(
        overwrite_table(sketches, get_output_dir(spark, "daily-sketches"))
    )


@query
def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate arrival delay percentiles, which are robust to outliers.

    One row per month and category.
    """
    return monthly_percentiles(read_table(spark, data_dir, "run_history"))


@query
def approx_frequent_late_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes with the most late arrivals.

    One row per route with at least 0.2% of all late arrivals.
    """
    return frequent_late_routes(read_table(spark, data_dir, "run_history"))
