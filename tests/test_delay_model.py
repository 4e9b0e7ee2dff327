"""Tests for fitting, saving and serving the delay model, compared with a brute-force fit."""

import logging

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.ml.regression import LinearRegression

from signalbox.models.dictionaries import (
    fit_label_dictionaries,
    index_column,
    index_labels_keep_unseen,
    index_labels_strict,
)
from signalbox.models.features import assemble_features
from signalbox.models.linear import (
    FEATURES,
    Penalty,
    encode_for_training,
    fit_delay_model,
    predict_delay,
)
from signalbox.models.moments import Moments, fit_dictionaries_and_moments
from signalbox.models.store import ModelStore, import_mllib_model
from signalbox.operators import lookup
from signalbox.operators.history import LABEL_FIELDS, get_training_rows
from signalbox.plans import model_inputs, training
from signalbox.sources.tables import read_table, create_small_table
from signalbox.streaming import scoring
from tests.brute_force import fit_elastic_net, features, predict, rmse
from tests.odd_tables import make_delay_history
from tests.support import assert_rows_equal, collect_sorted_rows, select, stop


@pytest.fixture(params=["odd_data", "small_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def store(spark, tmp_path):
    return ModelStore(spark, str(tmp_path / "models"))


def load_usable_rows(data_dir):
    return select("FROM usable ORDER BY row_id", data_dir).to_pandas()


def test_dictionaries_are_the_same_when_too_large_to_broadcast(
    spark, odd_data, monkeypatch
):
    history_df = read_table(spark, odd_data, "run_history")
    expected = collect_sorted_rows(model_inputs.build_feature_table(history_df))

    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)

    assert_rows_equal(model_inputs.build_feature_table(history_df), expected)


def test_unseen_label_maps_to_dictionary_size_or_raises_when_strict(spark):
    train_df = create_small_table(spark, zip("bbac"), "category string")
    live_df = create_small_table(spark, zip("acB"), "category string")
    dictionaries = fit_label_dictionaries(train_df, ["category"])

    indexed_df = index_labels_keep_unseen(live_df, dictionaries, ["category"])

    assert_rows_equal(indexed_df, [("a", 1, 0), ("c", 2, 0), ("B", 3, 1)])
    with pytest.raises(Exception, match="unseen category label: B"):
        index_labels_strict(live_df, dictionaries, ["category"]).collect()


def test_assemble_features_can_skip_invalid_rows(spark):
    df = create_small_table(
        spark, [(1.0, 2.0), (None, 2.0), (float("nan"), 2.0)], "a double, b double"
    )

    (valid_row,) = assemble_features(df, ["b", "a"], skip_invalid=True).collect()

    assert list(valid_row.features) == [2.0, 1.0]


def test_training_holds_out_20_percent_and_converges_to_optimum(
    spark, folder, store, caplog
):
    rows = load_usable_rows(folder)
    x = features(rows, rows)

    with caplog.at_level(logging.INFO, "signalbox"):
        result = training.train_with_holdout(
            read_table(spark, folder, "run_history"), store
        )

    result = result.orderBy("row_id").toPandas()
    is_test = result["is_test"].to_numpy()
    assert result["row_id"].tolist() == rows["row_id"].tolist()
    assert is_test.mean() == pytest.approx(0.2, abs=2 / len(rows) ** 0.5)
    expected_predictions = predict(
        fit_elastic_net(x[~is_test], rows["arr_delay"][~is_test]), x
    )
    assert result["prediction"].to_numpy() == pytest.approx(
        expected_predictions, abs=0.001
    )
    expected_rmse = rmse((result["prediction"] - result["arr_delay"])[is_test])
    assert result["test_rmse"].unique() == pytest.approx([expected_rmse])
    assert "held-out RMSE" in caplog.text and caplog.text.count("predicted") == 10


@pytest.mark.parametrize(
    "penalty", [Penalty(), Penalty(1.0, 0.0), Penalty(0.5, 1.0)], ids=str
)
def test_fit_from_moments_matches_mllib(spark, small_data, penalty):
    train_df = get_training_rows(read_table(spark, small_data, "run_history"))

    intercept, weights = Moments.of(
        fit_dictionaries_and_moments(train_df)[0].first()
    ).fit(penalty)

    mllib_fit = fit_delay_model(*encode_for_training(train_df), penalty)
    assert (intercept, *weights) == pytest.approx(
        (mllib_fit.intercept, *mllib_fit.weights), rel=1e-3
    )


def test_released_weights_match_brute_force(spark, folder):
    rows = load_usable_rows(folder)
    x = features(rows, rows)
    intercept, weights = fit_elastic_net(x, rows["arr_delay"])

    terms = training.refit_delay_weights(spark, folder).toPandas()

    assert terms["weight"].tolist() == pytest.approx([intercept, *weights])
    expected_effects = [np.nan, *weights * x.std(axis=0)]
    assert terms["effect"].tolist() == pytest.approx(expected_effects, nan_ok=True)
    assert set(terms["row_count"]) == {len(rows)}
    expected_rmse = rmse(intercept + x @ weights - rows["arr_delay"])
    assert terms["rmse"].unique() == pytest.approx([expected_rmse])


def test_constant_label_gives_intercept_only_model(spark, store):
    history_df = make_delay_history(
        spark, [(train, train % 7, 4) for train in range(40)]
    )

    terms_df = training.release_model(history_df, store)
    scored_df = training.train_with_holdout(history_df, store)

    assert [row.weight for row in terms_df.collect()] == [4, 0, 0, 0, 0, 0]
    assert {row.prediction for row in scored_df.collect()} == {4}


def test_cross_validation(spark, folder, store):
    rows = load_usable_rows(folder)
    x = features(rows, rows)
    y = rows["arr_delay"].to_numpy()
    fold_masks = [
        (rows["train_number"].abs() % 3 == fold).to_numpy() for fold in range(3)
    ]

    scores = training.cross_validate(
        read_table(spark, folder, "run_history"), store
    ).collect()

    assert len(scores) == 9
    for strength, l1_ratio, cv_rmse, is_best in scores:
        params = float(strength), float(l1_ratio)
        fold_rmses = [
            rmse(
                predict(fit_elastic_net(x[~mask], y[~mask], *params), x[mask]) - y[mask]
            )
            for mask in fold_masks
        ]
        assert cv_rmse == pytest.approx(np.mean(fold_rmses))
        assert is_best == (cv_rmse == min(score.cv_rmse for score in scores))
        if is_best:
            assert store.load().weights == pytest.approx(
                fit_elastic_net(x, y, *params)[1]
            )


def test_empty_fold_gives_null_cv_scores(spark, store):
    scores = training.cross_validate(
        make_delay_history(spark, [(3, 1, 2), (4, 2, 5)]), store
    ).collect()

    assert {score.cv_rmse for score in scores} == {None}
    assert sum(score.is_best for score in scores) == 1


def test_backtest_trains_only_on_earlier_months(spark, folder):
    rows = load_usable_rows(folder).dropna(subset="service_day")
    months = rows["service_day"].map(lambda day: day.replace(day=1))
    expected = []
    for month in sorted(set(months))[1:]:
        train, test = rows[months < month], rows[months == month]
        model = fit_elastic_net(features(train, train), train["arr_delay"])
        predictions = predict(model, features(test, train)), test["dep_delay"]
        residuals = [y_pred - test["arr_delay"] for y_pred in predictions]
        expected.append((month, len(train), len(test), *map(rmse, residuals)))

    assert_rows_equal(training.backtest_delay_model(spark, folder), expected)


def test_released_model_scores_topic_messages(spark, folder):
    rows = load_usable_rows(folder)
    live = select("FROM scorable ORDER BY msg_offset", folder).to_pandas()
    model = fit_elastic_net(features(rows, rows), rows["arr_delay"])
    unseen_counts = sum(~live[field].isin(rows[field]) for field in LABEL_FIELDS)

    scored_df = scoring.train_and_serve(spark, folder)

    predictions = predict(model, features(live, rows))
    assert_rows_equal(
        scored_df,
        zip(
            live["msg_offset"],
            live["train_id"],
            unseen_counts,
            predictions,
            strict=True,
        ),
    )


def test_holdout_split_is_grouped_by_run_and_deterministic(spark, folder):
    history_df = read_table(spark, folder, "run_history")

    split_df = model_inputs.holdout_split(spark, folder)

    usable = select("SELECT row_id, train_number, service_day FROM usable", folder)
    assert_rows_equal(split_df.drop("is_test"), collect_sorted_rows(usable))
    assignments = set(collect_sorted_rows(split_df.drop("row_id")))
    assert len(assignments) == len({row[:2] for row in assignments})
    assert np.mean([row[2] for row in assignments]) == pytest.approx(
        0.2, abs=2 / len(assignments) ** 0.5
    )
    subset_split_df = model_inputs.split_by_run(
        history_df.where("row_id % 3 = 0").repartition(5)
    )
    assert set(collect_sorted_rows(subset_split_df.drop("row_id"))) <= assignments


def test_partially_written_version_is_never_served(spark, odd_data, store, monkeypatch):
    first, second, *_ = ModelStore(spark, odd_data).load_all()
    store.publish(first)

    with monkeypatch.context() as patch:
        patch.setattr(ModelStore, "_write_weights", lambda *_: None)
        store.publish(second)
    assert (store.load().model_id, store.load().weights) == (1, first.weights)

    assert store.publish(second) == 3
    assert_rows_equal(
        store.load().dictionaries.table, collect_sorted_rows(second.dictionaries.table)
    )


def test_replace_leaves_single_model(spark, odd_data, store):
    first, second, *_ = ModelStore(spark, odd_data).load_all()
    with pytest.raises(LookupError):
        store.load()

    store.publish(first)
    store.replace(second)

    assert [model.weights for model in store.load_all()] == [second.weights]
    assert store.labels().count() == second.dictionaries.table.count()


def test_interrupted_replace_preserves_previous_model(
    spark, odd_data, store, monkeypatch
):
    first, second, *_ = ModelStore(spark, odd_data).load_all()
    store.replace(first)
    monkeypatch.setattr(ModelStore, "_write_weights", stop)

    with pytest.raises(KeyboardInterrupt):
        store.replace(second)

    assert store.load().weights == first.weights
    assert_rows_equal(
        store.load().dictionaries.table, collect_sorted_rows(first.dictionaries.table)
    )


def test_loaded_model_is_usable_after_its_files_are_deleted(spark, odd_data, store):
    first, second, *_ = ModelStore(spark, odd_data).load_all()
    store.replace(first)
    loaded_model = store.load()

    store.replace(second)

    assert_rows_equal(
        loaded_model.dictionaries.table, collect_sorted_rows(first.dictionaries.table)
    )


def test_imported_model_matches_mllib_predictions(spark, small_data, tmp_path):
    train_df = get_training_rows(read_table(spark, small_data, "run_history"))
    indexed_df = train_df
    for field in LABEL_FIELDS:
        indexer = StringIndexer(
            inputCol=field, outputCol=index_column(field), handleInvalid="keep"
        )
        indexer_model = indexer.fit(train_df.where("row_id < 500"))
        indexer_model.save(str(tmp_path / field))
        indexed_df = indexer_model.transform(indexed_df)
    features_df = assemble_features(indexed_df, FEATURES)
    regression = LinearRegression(labelCol="arr_delay", regParam=0.1).fit(features_df)
    regression.save(str(tmp_path / "regression"))

    indexer_paths = [str(tmp_path / field) for field in LABEL_FIELDS]
    model = import_mllib_model(spark, str(tmp_path / "regression"), indexer_paths)

    expected_df = regression.transform(features_df).select("row_id", "prediction")
    assert_rows_equal(
        predict_delay(train_df, model).select("row_id", "prediction"),
        collect_sorted_rows(expected_df),
    )
