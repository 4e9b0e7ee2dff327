"""Training, tuning and evaluation of the delay model."""

import logging
import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import rmse
from signalbox.models.dictionaries import fit_label_dictionaries
from signalbox.models.features import is_held_out
from signalbox.models.linear import (
    DEFAULT_PENALTY,
    TERMS,
    DelayModel,
    Penalty,
    encode_for_training,
    fit_delay_model,
    predict_delay,
)
from signalbox.models.moments import (
    Moments,
    aggregate_by_labels,
    fit_dictionaries_and_moments,
    aggregate_moments,
)
from signalbox.models.store import ModelStore
from signalbox.operators.history import (
    LABEL_FIELDS,
    NUMERIC_FIELDS,
    get_rows_with_service_day,
    get_training_rows,
)
from signalbox.operators.ranking import preview
from signalbox.sources.tables import collect_small, read_table, create_small_table
from signalbox.workspace import materialise, get_output_dir, scratch_table

log = logging.getLogger(__name__)

EXAMPLE_COUNT = 10
NUM_FOLDS = 3
PENALTY_GRID = tuple(
    Penalty(strength, l1_ratio)
    for strength in (0.01, 0.1, 1.0)
    for l1_ratio in (0.0, 0.5, 1.0)
)
BACKTEST_SCHEMA = "month_start date, train_rows bigint, test_rows bigint, rmse double, baseline_rmse double"

# Weights of the baseline model, which predicts that arrival delay equals departure delay.
_BASELINE_WEIGHTS = tuple(float(term == "dep_delay") for term in TERMS)


def train_with_holdout(
    history: DataFrame, store: ModelStore, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit on 80% of the usable rows and replace all models in the store with the result.

    Dictionaries are fitted before the split. Returns every usable row with the prediction of the
    model as reloaded from the store, and with the RMSE over the held-out rows.
    """
    is_test = is_held_out(["row_id"])
    rows = scratch_table(
        get_training_rows(history).select("row_id", *NUMERIC_FIELDS, *LABEL_FIELDS)
    )
    encoded, dictionaries = encode_for_training(rows)
    store.replace(fit_delay_model(encoded.where(~is_test), dictionaries, penalty))
    predictions = predict_delay(rows, store.load())
    scored = predictions.select(
        "row_id", is_test.alias("is_test"), "arr_delay", "prediction"
    )
    held_out = scored.where("is_test")
    test_rmse = held_out.agg(rmse(F.expr("prediction - arr_delay"))).first()[0]
    log.info("held-out RMSE: %s", test_rmse)
    for row in preview(held_out, EXAMPLE_COUNT, ["row_id"]).collect():
        log.info(
            "row %d: delay %d, predicted %.2f",
            row.row_id,
            row.arr_delay,
            row.prediction,
        )
    return scored.withColumn("test_rmse", F.lit(test_rmse).cast("double"))


def release_model(
    history: DataFrame, store: ModelStore, penalty: Penalty = DEFAULT_PENALTY
) -> DataFrame:
    """Fit on all usable rows, publish the model as a new version, and return its coefficients.

    A term's ``effect`` is its weight times its feature's standard deviation, which makes terms
    comparable.
    """
    totals, dictionaries = fit_dictionaries_and_moments(get_training_rows(history))
    moments = Moments.of(totals.first())
    intercept, weights = moments.fit(penalty)
    train_rmse = moments.rmse(intercept, weights)
    model_id = store.publish(DelayModel(intercept, weights, dictionaries))
    log.info(
        "published model %d: RMSE %.4f on %d rows",
        model_id,
        train_rmse,
        moments.row_count,
    )
    effects = moments.covariance().diagonal()[:-1] ** 0.5 * weights
    terms = [("intercept", intercept, None), *zip(TERMS, weights, effects, strict=True)]
    return create_small_table(
        history.sparkSession,
        [(*term, moments.row_count, train_rmse) for term in terms],
        "term string, weight double, effect double, row_count bigint, rmse double",
    )


def cross_validate(
    history: DataFrame, store: ModelStore, grid: Sequence[Penalty] = PENALTY_GRID
) -> DataFrame:
    """Cross-validate each penalty on folds grouped by train, then refit and publish the best.

    The history is read once, regardless of grid size. If any fold is empty, all scores are null
    and the first penalty is selected.
    """
    rows = get_training_rows(history).withColumn(
        "fold", F.expr(f"abs(train_number % {NUM_FOLDS})")
    )
    totals, dictionaries = fit_dictionaries_and_moments(rows, "fold")
    dictionaries.require_labels()
    fold_moments = [Moments.of(row) for row in totals.take(NUM_FOLDS)]
    total_moments = reduce(operator.add, fold_moments)

    def compute_cv_rmse(penalty: Penalty) -> float | None:
        if len(fold_moments) < NUM_FOLDS:
            return None
        return fmean(
            fold.rmse(*(total_moments - fold).fit(penalty)) for fold in fold_moments
        )

    scores = {penalty: compute_cv_rmse(penalty) for penalty in grid}
    best = min(grid, key=lambda penalty: scores[penalty] or 0)
    store.publish(DelayModel(*total_moments.fit(best), dictionaries))
    return create_small_table(
        history.sparkSession,
        [
            (
                Decimal(str(penalty.strength)),
                Decimal(str(penalty.l1_ratio)),
                cv_rmse,
                penalty == best,
            )
            for penalty, cv_rmse in scores.items()
        ],
        "strength decimal(3, 2), l1_ratio decimal(3, 2), cv_rmse double, is_best boolean",
    )


def backtest(history: DataFrame, penalty: Penalty = DEFAULT_PENALTY) -> DataFrame:
    """Evaluate each month with dictionaries and a model fitted on all preceding months.

    The history is read once and pre-aggregated; only the aggregates are replicated across splits.
    """
    spark = history.sparkSession
    rows = get_rows_with_service_day(get_training_rows(history)).withColumn(
        "month", F.trunc("service_day", "month")
    )
    aggregates = materialise(aggregate_by_labels(rows, "month"))
    months = sorted(
        month
        for (month,) in collect_small(aggregates.select("month").distinct(), "months")
    )
    if len(months) < 2:
        return create_small_table(spark, [], BACKTEST_SCHEMA)

    splits = (
        aggregates.withColumn(
            "trial", F.explode(F.lit([*map(str, months[1:])]).cast("array<date>"))
        )
        .where("month <= trial")
        .withColumn("is_test", F.expr("month = trial"))
    )
    dictionaries = fit_label_dictionaries(
        splits.where("NOT is_test"), LABEL_FIELDS, "row_count", "trial"
    )
    totals = collect_small(
        aggregate_moments(splits, dictionaries, "trial", "is_test"), "months"
    )
    moments = {(row.trial, row.is_test): Moments.of(row) for row in totals}
    results = []
    for month in months[1:]:
        train = moments[month, False]
        test = moments[month, True]
        errors = test.rmse(*train.fit(penalty)), test.rmse(0, _BASELINE_WEIGHTS)
        results.append((month, train.row_count, test.row_count, *errors))
    return create_small_table(spark, results, BACKTEST_SCHEMA)


@query
def refit_delay_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the delay model on the full history and return its coefficients.

    One row per term. ``effect`` is the change in predicted minutes per feature standard deviation.
    """
    store = ModelStore(spark, get_output_dir(spark, "models"))
    return release_model(read_table(spark, data_dir, "run_history"), store)


@query
def tune_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search the delay model's penalty, scoring each candidate on held-out trains.

    One row per penalty. The best model is refitted on all rows and saved.
    """
    store = ModelStore(spark, get_output_dir(spark, "models"))
    return cross_validate(read_table(spark, data_dir, "run_history"), store)


@query
def backtest_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the delay model, refitting it at the start of each month.

    One row per month. The baseline predicts that arrival delay equals departure delay.
    """
    return backtest(read_table(spark, data_dir, "run_history"))
