"""Accuracy reports for indexed predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import error_metrics
from signalbox.functions.numbers import lenient_int
from signalbox.functions.times import service_day
from signalbox.operators.dedupe import first_seen
from signalbox.operators.feed import RUN_KEY
from signalbox.operators.history import get_latest_runs
from signalbox.operators.lookup import Lookup
from signalbox.operators.project import drop_blank
from signalbox.operators.quantiles import exact_quantiles
from signalbox.sources.tables import read_table
from signalbox.workspace import materialise


def error_by_grain(documents: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE per category, per region, per day and overall."""
    partial_sums = (
        documents.where("arr_delay IS NOT NULL")
        .withColumn("error", F.expr("prediction - arr_delay"))
        .groupBy("category", "dep_region", service_day("dep_time").alias("day"))
        .agg(
            F.count("*").alias("documents"),
            F.sum("error").alias("signed"),
            F.expr("sum(abs(error)) AS absolute"),
            F.expr("sum(error * error) AS squared"),
        )
    )
    grains = (
        "'category', category, 'region', dep_region, 'day', string(day), 'total', '*'"
    )
    return (
        partial_sums.selectExpr("*", f"stack(4, {grains}) AS (grain, group_value)")
        .groupBy("grain", "group_value")
        .agg(
            F.sum("documents").alias("measured"),
            F.expr("sum(signed) / sum(documents) AS bias"),
            F.expr("sum(absolute) / sum(documents) AS mae"),
            F.expr("sqrt(sum(squared) / sum(documents)) AS rmse"),
        )
    )


def error_against_final_delays(documents: DataFrame, history: DataFrame) -> DataFrame:
    """Evaluate each run's first prediction against its latest recorded delay, per category."""
    keyed_docs = drop_blank(documents, ["train_id"]).withColumn(
        "service_day", service_day("dep_time")
    )
    predictions = keyed_docs.select(
        *RUN_KEY, "doc_id", "category", "arr_delay", "prediction"
    )
    final_delays = get_latest_runs(history, final_delay=lenient_int("arr_delay"))
    return (
        first_seen(predictions, RUN_KEY, ["doc_id"])
        .join(final_delays, list(RUN_KEY), "left")
        .groupBy("category")
        .agg(
            F.count("*").alias("runs"),
            F.count("final_delay").alias("labelled"),
            F.expr(
                "count(final_delay) FILTER (WHERE NOT arr_delay <=> final_delay) AS revised"
            ),
            *error_metrics("final_delay"),
        )
    )


def weekly_prediction_intervals(
    documents: DataFrame, lower_pct: int = 5, upper_pct: int = 95
) -> DataFrame:
    """Compute the prior week's residual interval and its coverage for each category and week."""
    group_keys = ["category", "week_start"]
    residuals = documents.where("arr_delay IS NOT NULL").select(
        "category",
        F.trunc(service_day("dep_time"), "week").alias("week_start"),
        F.expr("arr_delay - prediction AS residual"),
    )
    percentiles = {"low_residual": lower_pct, "high_residual": upper_pct}
    bounds = exact_quantiles(residuals, group_keys, "residual", percentiles)
    lagged_bounds = materialise(
        bounds.withColumn("week_start", F.date_add("week_start", 7))
    )
    return (
        Lookup.measure(lagged_bounds)
        .join(residuals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("measured"),
            *(F.max(name).alias(name) for name in percentiles),
            F.expr(
                "avg(int(residual BETWEEN low_residual AND high_residual)) AS coverage"
            ),
        )
    )


@query
def prediction_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the error and bias of indexed predictions.

    One row per category, region and day, plus a total. Positive ``bias`` means overestimated delays.
    """
    return error_by_grain(read_table(spark, data_dir, "indexed_runs"))


@query
def final_delay_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate live predictions against final delays once they are available in the history.

    One row per category. Indexed delays are often provisional; ``revised`` counts those that changed.
    """
    return error_against_final_delays(
        read_table(spark, data_dir, "indexed_runs"),
        read_table(spark, data_dir, "run_history"),
    )


@query
def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prediction intervals and their empirical coverage.

    One row per category and week. The interval spans 90% of the prior week's residuals, so
    ``coverage`` should stay near 0.9.
    """
    return weekly_prediction_intervals(read_table(spark, data_dir, "indexed_runs"))
