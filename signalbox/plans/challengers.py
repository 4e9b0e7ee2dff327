"""Challenger arrival delay models to compare with the production model."""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import rmse
from signalbox.models.kinds import (
    CATEGORICAL_FEATURES,
    KindModel,
    with_calendar_features,
)
from signalbox.operators.history import NUMERIC_FIELDS, ROUTE_KEY, get_training_rows
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table, overwrite_table
from signalbox.workspace import cached, materialise, get_output_dir, scratch_table

log = logging.getLogger(__name__)

FIRST_TEST_DAY = date(2024, 10, 1)
NEGLIGIBLE_THRESHOLD = 1e-4

# A small L2 penalty keeps the fit well-defined when features are constant or collinear.
_RIDGE_PENALTY = 1e-4


def fit_route_regressions(history: DataFrame) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay for each route.

    A route with a single distinct departure delay gets slope 1 and its mean delay change as the
    intercept. RMSE is computed from residuals, as the shortcut formula loses precision on a
    perfect fit.
    """
    delay_stats = materialise(
        get_training_rows(history)
        .groupBy(*ROUTE_KEY, "dep_delay")
        .agg(
            F.count("*").alias("n"),
            F.avg("arr_delay").alias("arr_delay"),
            F.var_pop("arr_delay").alias("scatter"),
        )
    )
    means = delay_stats.groupBy(*ROUTE_KEY).agg(
        F.expr("sum(n * double(dep_delay)) / sum(n) AS mean_dep"),
        F.expr("sum(n * arr_delay) / sum(n) AS mean_arr"),
    )
    centred = delay_stats.join(means, list(ROUTE_KEY)).selectExpr(
        "*", "dep_delay - mean_dep AS x", "arr_delay - mean_arr AS y"
    )
    slopes = centred.groupBy(*ROUTE_KEY).agg(
        F.expr(
            "if(count(*) = 1, 1D, try_divide(sum(n * x * y), sum(n * x * x))) AS slope"
        )
    )
    regressions = (
        centred.join(slopes, list(ROUTE_KEY))
        .groupBy(*ROUTE_KEY)
        .agg(
            F.sum("n").alias("row_count"),
            F.expr("max(mean_arr - slope * mean_dep) AS intercept"),
            F.max("slope").alias("slope"),
            F.expr("sqrt(sum(n * (scatter + pow(y - slope * x, 2))) / sum(n)) AS rmse"),
        )
    )
    stat_cols = ("intercept", "slope", "rmse")
    return regressions.withColumns(
        {c: F.expr(f"if(abs({c}) < {NEGLIGIBLE_THRESHOLD}, 0, {c})") for c in stat_cols}
    )


def _prepare_model_inputs(history: DataFrame) -> DataFrame:
    df = with_calendar_features(get_training_rows(history))
    return df.select("row_id", "service_day", *NUMERIC_FIELDS, *CATEGORICAL_FEATURES)


def challenge_with_kinds(
    history: DataFrame, model_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Fit and save a regression with categorical features on data before ``first_test_day``.

    Returns predictions for the held-out rows. Logs their RMSE alongside that of a baseline that
    adds the mean delay change to the departure delay.
    """
    delay_change = F.expr("double(arr_delay) - dep_delay")
    is_test = F.col("service_day") >= first_test_day
    regression = LinearRegression(
        labelCol="arr_delay", regParam=_RIDGE_PENALTY, solver="normal"
    )
    with cached(_prepare_model_inputs(history)) as df:
        training_df = df.where(~is_test)
        model = KindModel.fit(training_df, ["dep_delay"], delay_change, regression)
        mean_change = training_df.agg(F.avg(delay_change)).first()[0]
        predictions = model.transform(df.where(is_test))
        scored = scratch_table(
            predictions.select("row_id", "dep_delay", "arr_delay", "prediction")
        )
    model.save(model_dir)
    metrics = scored.agg(
        rmse(F.expr("prediction - arr_delay")), rmse(delay_change - mean_change)
    ).first()
    log.info("held-out RMSE: %s, against %s for the baseline", *metrics)
    return scored.drop("dep_delay")


def classify_late_arrivals(
    history: DataFrame, model_dir: str, first_test_day: date = FIRST_TEST_DAY
) -> DataFrame:
    """Fit and save a logistic regression for late arrivals on data before ``first_test_day``.

    Returns the held-out rows with their predicted probability and logs the ROC AUC.
    """
    delay_change = F.expr("double(arr_delay) - dep_delay")
    is_test = F.col("service_day") >= first_test_day
    label = (F.col("arr_delay") > LATE_MINUTES).cast("int")
    classifier = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    with cached(_prepare_model_inputs(history).withColumn("label", label)) as df:
        model = KindModel.fit(
            df.where(~is_test), ["dep_delay"], delay_change, classifier
        )
        probability = vector_to_array(F.col("probability"))[1].alias("late_probability")
        predictions = model.transform(df.where(is_test))
        scored = scratch_table(predictions.select("row_id", "label", probability))
    model.save(model_dir)
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="late_probability", numBins=0
    )
    log.info("held-out area under the ROC curve: %.4f", evaluator.evaluate(scored))
    return scored.selectExpr("row_id", "label = 1 AS is_late", "late_probability")


@query
def per_route_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-route regressions showing whether departure delays shrink or grow by arrival.

    One row per route. A ``slope`` below 1 means trains recover part of the departure delay.
    """
    regressions = fit_route_regressions(read_table(spark, data_dir, "run_history"))
    return overwrite_table(regressions, get_output_dir(spark, "route-models"))


@query
def categorical_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delays with a challenger that learns an effect for each station, category and hour.

    One row per held-out history row. Shows the accuracy lost by treating label indices as numeric.
    """
    history = read_table(spark, data_dir, "run_history")
    return challenge_with_kinds(history, get_output_dir(spark, "kind-model"))


@query
def late_arrival_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a late arrival from features available at departure.

    One row per held-out history row. A probability is more useful for alerts than a delay estimate.
    """
    history = read_table(spark, data_dir, "run_history")
    return classify_late_arrivals(history, get_output_dir(spark, "late-model"))
