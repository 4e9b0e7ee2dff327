"""Retrain the delay model on live messages, with champion/challenger promotion.

Each day is a holdout set for comparing the serving model with a challenger trained on the history
and all earlier days, so neither is evaluated on its training data. A day is evaluated as soon as a
later one has begun, and the result is final: late-arriving messages only contribute to later
training. The stream stores only daily sufficient statistics, so retraining never rereads old rows.
"""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import rmse
from signalbox.functions.times import DAY, utc_day
from signalbox.models.dictionaries import Dictionaries, index_labels_keep_unseen
from signalbox.models.linear import DEFAULT_PENALTY, DelayModel, Penalty, predict_delay
from signalbox.models.moments import (
    Moments,
    row_moments_agg,
    fit_dictionaries_and_moments,
)
from signalbox.models.store import ModelStore
from signalbox.operators.history import LABEL_FIELDS, get_training_rows
from signalbox.operators.messages import get_scorable_runs
from signalbox.sources.batches import BatchTable
from signalbox.sources.day_table import DayTable
from signalbox.sources.files import Folder
from signalbox.sources.tables import (
    collect_small,
    read_table,
    create_small_table,
    overwrite_table,
    stream_table,
)
from signalbox.streaming.runner import Schedule, StreamJob, run_once

TRIAL_SCHEMA = (
    "log_day date, labelled bigint, fitted_rows bigint, serving_model_id bigint, "
    "serving_rmse double, challenger_rmse double, promoted boolean, "
    "intercept double, weights array<double>"
)


@dataclass(frozen=True)
class PromotionRule:
    """Regularisation settings and promotion thresholds for a challenger model."""

    min_labelled: int = 100
    min_gain: float = 0.005
    penalty: Penalty = DEFAULT_PENALTY

    def favours(
        self, labelled_count: int, serving_rmse: float, challenger_rmse: float
    ) -> bool:
        """Return whether the challenger meets the relative RMSE gain and sample size thresholds."""
        is_better = challenger_rmse < (1 - self.min_gain) * serving_rmse
        return is_better and labelled_count >= self.min_labelled


DEFAULT_RULE = PromotionRule()


@dataclass(frozen=True)
class Baseline:
    """The initial serving model, with the label dictionaries and moments of the historical data."""

    incumbent: DelayModel
    dictionaries: Dictionaries
    moments: Moments

    @classmethod
    def prepare(
        cls, history: DataFrame, incumbent: DelayModel, path: str
    ) -> "Baseline":
        """Compute and save the baseline on the first run, and load the saved one on restarts."""
        spark = history.sparkSession
        store = ModelStore(spark, path)
        if not Folder(spark, path).has("moments/_SUCCESS"):
            store.replace(incumbent)
            moments_df, fitted_dictionaries = fit_dictionaries_and_moments(
                get_training_rows(history)
            )
            fitted_dictionaries.save(f"{path}/labels")
            overwrite_table(moments_df, f"{path}/moments")
        dictionaries = Dictionaries.load(spark, f"{path}/labels")
        moments = Moments.of(spark.read.parquet(f"{path}/moments").first())
        return cls(store.load(), dictionaries, moments)


def compute_daily_stats(messages: DataFrame, baseline: Baseline) -> DataFrame:
    """Compute the moments of the labelled messages and the incumbent's RMSE per log day.

    Target values are truncated to whole minutes to match the historical data.
    """
    labelled = (
        predict_delay(get_scorable_runs(messages), baseline.incumbent)
        .selectExpr(
            "logged_at",
            *LABEL_FIELDS,
            "int(train_number)",
            "int(dep_delay)",
            "try_cast(arr_delay AS int) AS arr_delay",
            "prediction",
        )
        .where("arr_delay IS NOT NULL")
    )
    return (
        index_labels_keep_unseen(labelled, baseline.dictionaries, LABEL_FIELDS)
        .groupBy(utc_day("logged_at").alias("log_day"))
        .agg(
            row_moments_agg(),
            rmse(F.expr("prediction - arr_delay")).alias("incumbent_rmse"),
        )
    )


def evaluate_challengers(
    daily_stats: list[Row],
    train_moments: Moments,
    serving: DelayModel,
    baseline: Baseline,
    rule: PromotionRule,
) -> list[tuple]:
    """Evaluate a challenger on each completed day in order and return the trial records.

    ``train_moments`` must cover all data before the first of these days.
    """
    trials = []
    for day in daily_stats:
        holdout = Moments.of(day)
        if train_moments.row_count:
            intercept, weights = train_moments.fit(rule.penalty)
            # The incumbent uses its own dictionaries, so these moments cannot give its RMSE.
            moments_rmse = holdout.rmse(serving.intercept, serving.weights)
            serving_rmse = (
                day.incumbent_rmse if serving is baseline.incumbent else moments_rmse
            )
            errors = serving_rmse, holdout.rmse(intercept, weights)
            promoted = rule.favours(holdout.row_count, *errors)
            trial = (
                day.log_day,
                holdout.row_count,
                train_moments.row_count,
                serving.model_id,
            )
            trials.append((*trial, *errors, promoted, intercept, weights))
            if promoted:
                next_id = serving.model_id + 1
                serving = DelayModel(intercept, weights, baseline.dictionaries, next_id)
        train_moments += holdout
    return trials


def get_serving_timeline(
    trials: list[Row], baseline: Baseline
) -> dict[datetime, DelayModel]:
    """Return the incumbent and each promoted challenger, keyed by the time it starts serving."""
    timeline = {datetime.fromtimestamp(0, UTC): baseline.incumbent}
    for trial in trials:
        if trial.promoted:
            model_params = trial.intercept, tuple(trial.weights), baseline.dictionaries
            effective_from = datetime.combine(trial.log_day + DAY, time(), UTC)
            timeline[effective_from] = DelayModel(
                *model_params, trial.serving_model_id + 1
            )
    return timeline


def start_refitting(
    messages: DataFrame,
    history: DataFrame,
    incumbent: DelayModel,
    output: str,
    schedule: Schedule,
    rule: PromotionRule = DEFAULT_RULE,
) -> StreamJob:
    """Log each day's trial and publish promoted models to the store at ``<output>/models``.

    A promoted model takes effect at the end of its evaluation day, which is when rollover scoring
    on that store switches to it. The store is populated from the trial log to keep them consistent.
    """
    spark = messages.sparkSession
    baseline = Baseline.prepare(history, incumbent, f"{output}/baseline")
    daily_stats = compute_daily_stats(messages, baseline)
    table = DayTable(spark, f"{output}/evidence", daily_stats.schema, "log_day")
    store = ModelStore(spark, f"{output}/models")
    trial_log = BatchTable(spark, f"{output}/trials", TRIAL_SCHEMA)

    def sync_model_store() -> list[Row]:
        trials = sorted(
            collect_small(trial_log.read(before=trial_log.next_number()), "trials")
        )
        store.publish_missing(get_serving_timeline(trials, baseline))
        return trials

    trials = sync_model_store()

    def process_batch(updates: DataFrame, _: int) -> None:
        table.upsert(updates, ["log_day"])
        last_evaluated = trials[-1].log_day if trials else date.min
        if sum(day > last_evaluated for day in table.days()) < 2:
            return
        *completed, _ = sorted(
            collect_small(table.read(), "days"), key=lambda day: day.log_day
        )
        past_moments = (
            Moments.of(day) for day in completed if day.log_day <= last_evaluated
        )
        pending = [day for day in completed if day.log_day > last_evaluated]
        *_, serving = get_serving_timeline(trials, baseline).values()
        new_trials = evaluate_challengers(
            pending, sum(past_moments, baseline.moments), serving, baseline, rule
        )
        trial_log.write(
            create_small_table(spark, new_trials, TRIAL_SCHEMA), trial_log.next_number()
        )
        trials[:] = sync_model_store()

    writer = daily_stats.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(
        [schedule.start(writer)], lambda: trial_log.read().drop("intercept", "weights")
    )


@query
def stream_refit_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model each day with a challenger retrained to include live messages.

    One row per completed day, with both models' RMSE and whether the challenger was promoted.
    """
    return run_once(
        start_refitting,
        stream_table(spark, data_dir, "run_messages"),
        read_table(spark, data_dir, "run_history"),
        ModelStore(spark, data_dir).load(),
    )
