"""Tests for streaming retraining, compared with brute-force champion/challenger trials."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from signalbox.models.store import ModelStore
from signalbox.sources.tables import read_table, stream_table
from signalbox.streaming import promotion
from signalbox.streaming.runner import Schedule
from tests.brute_force import fit_elastic_net, features, predict, rmse
from tests.odd_tables import make_delay_history, make_run_message, write_table
from tests.support import (
    assert_rows_equal,
    collect_sorted_rows,
    select,
    copy_checkpoint_without_last_commit,
)


def expected_trials(data_dir: str, rule: promotion.PromotionRule) -> list[tuple]:
    history = select("FROM usable", data_dir).to_pandas()
    live = select(
        "FROM scored_topic WHERE is_newest AND arr_delay < 2^31", data_dir
    ).to_pandas()
    live["arr_delay"] = np.trunc(live["arr_delay"])
    trials = []
    train_rows = history
    champion = None
    model_id = live["model_id"][0]
    for day, eval_rows in list(live.groupby(live["logged_at"].dt.date))[:-1]:
        x = features(eval_rows, history)
        y = eval_rows["arr_delay"]
        challenger = fit_elastic_net(
            features(train_rows, history), train_rows["arr_delay"]
        )
        champion_predictions = (
            predict(champion, x) if champion else eval_rows["prediction"]
        )
        errors = rmse(champion_predictions - y), rmse(predict(challenger, x) - y)
        promoted = len(eval_rows) >= rule.min_labelled and errors[1] < errors[0] * (
            1 - rule.min_gain
        )
        trials.append(
            (day, len(eval_rows), len(train_rows), model_id, *errors, promoted)
        )
        if promoted:
            champion, model_id = challenger, model_id + 1
        train_rows = pd.concat(
            [train_rows, eval_rows[eval_rows.columns.intersection(train_rows.columns)]]
        )
    return trials


def test_trials_on_edge_case_messages(spark, odd_data, tmp_path):
    rule = promotion.PromotionRule(min_labelled=20)

    trials_df = promotion.start_refitting(
        stream_table(spark, odd_data, "run_messages"),
        read_table(spark, odd_data, "run_history"),
        ModelStore(spark, odd_data).load(),
        str(tmp_path / "output"),
        Schedule(str(tmp_path / "checkpoint")),
        rule,
    ).result()

    expected = expected_trials(odd_data, rule)
    assert {trial[-1] for trial in expected} == {True, False}
    assert_rows_equal(trials_df, expected)


def test_trials_with_default_rule(spark, small_data):
    trials_df = promotion.stream_refit_and_promote(spark, small_data)

    assert_rows_equal(trials_df, expected_trials(small_data, promotion.DEFAULT_RULE))


def test_challenger_is_served_only_after_promotion_and_decisions_are_final(
    spark, odd_data, tmp_path
):
    """Arrival delay equals departure delay for two days, then doubles; the fourth day has too few labels."""
    first_day = datetime(2024, 11, 17, 12, tzinfo=UTC)
    daily_runs = [
        [(1, dep_delay, dep_delay * factor) for dep_delay in range(count)]
        for factor, count in (
            (1, 30),
            (1, 30),
            (2, 30),
            (2, 5),
            (2, 30),
            (2, 30),
            (2, 30),
        )
    ]
    messages = []
    for day, runs in enumerate(daily_runs):
        for _, dep_delay, arr_delay in runs:
            delays = {"dep_delay": str(dep_delay), "arr_delay": str(arr_delay)}
            messages.append(
                make_run_message(
                    len(messages), first_day + timedelta(day), first_day, **delays
                )
            )
    saved_model = ModelStore(spark, odd_data).load()
    champion = replace(
        saved_model, intercept=0.0, weights=(0.0, 1.0, 0.0, 0.0, 0.0), model_id=7
    )
    rule = promotion.PromotionRule(min_labelled=20)
    output_dir = str(tmp_path / "output")

    def run_refitting(part_name, rows, history, checkpoint):
        write_table(tmp_path, "run_messages", rows, part_name)
        messages_df = stream_table(spark, str(tmp_path), "run_messages")
        inputs = (messages_df, make_delay_history(spark, history), champion)
        return promotion.start_refitting(
            *inputs, output_dir, Schedule(checkpoint), rule
        ).result()

    run_refitting("first", messages[:140], daily_runs[0], str(tmp_path / "checkpoint"))
    crashed_checkpoint = copy_checkpoint_without_last_commit(
        tmp_path / "checkpoint", tmp_path / "crashed"
    )
    trials = (
        run_refitting("second", messages[140:], daily_runs[2], crashed_checkpoint)
        .orderBy("log_day")
        .toPandas()
    )

    assert trials["promoted"].tolist() == [False, False, False, False, True, True]
    assert trials["serving_model_id"].tolist() == [7, 7, 7, 7, 7, 8]
    for day, trial in trials.iterrows():
        train_rows = np.array(sum(daily_runs[:day], daily_runs[0]), float)
        eval_rows = np.array(daily_runs[day], float)
        challenger = fit_elastic_net(train_rows[:, :2], train_rows[:, 2])
        expected_rmse = rmse(predict(challenger, eval_rows[:, :2]) - eval_rows[:, 2])
        assert trial["challenger_rmse"] == pytest.approx(expected_rmse)
    versions_df = (
        ModelStore(spark, f"{output_dir}/models")
        .weights()
        .select("model_id", "saved_at")
    )
    assert collect_sorted_rows(versions_df)[1:] == [
        (8, datetime(2024, 11, 22)),
        (9, datetime(2024, 11, 23)),
    ]

    # These late messages would have prevented the first promotion had they arrived on time.
    delays = {"dep_delay": "50", "arr_delay": "50"}
    late_messages = [
        make_run_message(1000 + n, first_day + timedelta(4), first_day, **delays)
        for n in range(500)
    ]
    rerun_trials = (
        run_refitting("third", late_messages, daily_runs[2], crashed_checkpoint)
        .orderBy("log_day")
        .toPandas()
    )

    assert rerun_trials.equals(trials)
    assert [
        model.model_id for model in ModelStore(spark, f"{output_dir}/models").load_all()
    ] == [7, 8, 9]
