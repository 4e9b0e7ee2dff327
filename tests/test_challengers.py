"""Tests that challenger models outperform their baselines on the test set without label leakage."""

import itertools
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from signalbox.functions.times import feed_day
from signalbox.models.kinds import KindModel, with_calendar_features
from signalbox.operators.history import get_training_rows
from signalbox.plans import challengers
from signalbox.sources.tables import read_table, pad_with_default_rows
from tests.brute_force import rmse
from tests.support import assert_rows_equal, collect_sorted_rows, select


def load_train_test_split(data_dir):
    pdf = select(
        "FROM usable WHERE service_day IS NOT NULL ORDER BY row_id", data_dir
    ).to_pandas()
    is_test = pdf["service_day"] >= challengers.FIRST_TEST_DAY
    return pdf[~is_test], pdf[is_test].reset_index()


def test_categorical_model_outperforms_departure_delay_baseline(spark, medium_data):
    train_pdf, test_pdf = load_train_test_split(medium_data)

    scored_pdf = (
        challengers.categorical_delay_model(spark, medium_data)
        .orderBy("row_id")
        .toPandas()
    )

    assert scored_pdf["row_id"].tolist() == test_pdf["row_id"].tolist()
    assert set(test_pdf["dep_station"]) - set(train_pdf["dep_station"])
    assert np.isfinite(scored_pdf["prediction"]).all()
    baseline = (
        test_pdf["dep_delay"] + (train_pdf["arr_delay"] - train_pdf["dep_delay"]).mean()
    )
    assert rmse(scored_pdf["prediction"] - test_pdf["arr_delay"]) < 0.9 * rmse(
        baseline - test_pdf["arr_delay"]
    )


def test_late_probabilities_have_high_auc_and_are_calibrated(spark, medium_data):
    train_pdf, test_pdf = load_train_test_split(medium_data)

    scored_pdf = (
        challengers.late_arrival_classifier(spark, medium_data)
        .orderBy("row_id")
        .toPandas()
    )

    is_late = scored_pdf["is_late"]
    probability = scored_pdf["late_probability"]
    assert is_late.tolist() == (test_pdf["arr_delay"] > 5).tolist()
    assert probability.between(0, 1).all()
    auc = (probability.rank()[is_late].mean() - (is_late.sum() + 1) / 2) / (
        ~is_late
    ).sum()
    assert auc > 0.85
    assert rmse(probability - is_late) < 0.8 * rmse(
        (train_pdf["arr_delay"] > 5).mean() - is_late
    )


def test_models_recover_synthetic_effects_among_edge_case_rows(
    spark, odd_data, tmp_path
):
    """Departing from B adds 12 minutes of delay, and departing at 17:00 adds another 3."""
    synthetic_rows, expected = [], []
    for day, origin, hour, dep_delay in itertools.product(
        range(60), "BCD", (8, 17), range(3)
    ):
        dep_time = f"{date(2024, 8, 10) + timedelta(day):%d/%m/%Y} {hour}:00:00"
        arr_delay = dep_delay + 12 * (origin == "B") + 3 * (hour == 17) - 2
        run = (
            "RL",
            "1",
            origin,
            dep_time,
            str(dep_delay),
            "Z",
            None,
            str(arr_delay),
            None,
            None,
        )
        expected.append(arr_delay)
        synthetic_rows.append((2**62 + len(synthetic_rows), *run))
    history_df = pad_with_default_rows(
        read_table(spark, odd_data, "run_history"), synthetic_rows
    )

    delays_df = challengers.challenge_with_kinds(history_df, str(tmp_path / "delay"))
    probabilities_df = challengers.classify_late_arrivals(
        history_df, str(tmp_path / "late")
    )

    _, actual, predicted = zip(
        *collect_sorted_rows(delays_df.where(F.col("row_id") >= 2**62)), strict=True
    )
    assert list(actual) == expected[-8 * 18 :]
    assert predicted == pytest.approx(actual, abs=1.5)
    for _, is_late, probability in collect_sorted_rows(
        probabilities_df.where(F.col("row_id") >= 2**62)
    ):
        assert (probability > 0.5) == is_late


@pytest.mark.parametrize(
    "job", [challengers.challenge_with_kinds, challengers.classify_late_arrivals]
)
def test_held_out_labels_do_not_leak_into_predictions(spark, odd_data, tmp_path, job):
    history_df = read_table(spark, odd_data, "run_history").where(
        "arr_delay RLIKE '^[0-9]{1,3}$'"
    )
    is_test = feed_day("dep_time") >= challengers.FIRST_TEST_DAY
    altered_df = history_df.withColumn(
        "arr_delay", F.when(is_test, "999").otherwise(F.col("arr_delay"))
    )

    expected_df, actual_df = (job(df, str(tmp_path)) for df in (history_df, altered_df))

    output_columns = ["row_id", expected_df.columns[-1]]
    assert_rows_equal(
        actual_df.select(*output_columns),
        collect_sorted_rows(expected_df.select(*output_columns)),
    )


def test_reloaded_model_reproduces_predictions(spark, odd_data, tmp_path):
    history_df = read_table(spark, odd_data, "run_history")
    scored_df = challengers.challenge_with_kinds(history_df, str(tmp_path))

    rescored_df = KindModel.load(spark, str(tmp_path)).transform(
        with_calendar_features(get_training_rows(history_df))
    )

    held_out_df = rescored_df.where(F.col("service_day") >= challengers.FIRST_TEST_DAY)
    assert_rows_equal(
        held_out_df.select(*scored_df.columns), collect_sorted_rows(scored_df)
    )
