"""Tests that compare clustering results with brute-force reference implementations."""

import logging
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from signalbox.models import clustering
from signalbox.models.clustering import (
    FEATURES,
    COORDINATE_COLUMNS,
    SCALED_COLUMNS,
    Clustering,
    Scaling,
    assign_clusters,
    load_centres,
)
from signalbox.models.features import IncompatibleModelError, assemble_features
from signalbox.operators.history import get_clustering_rows
from signalbox.plans import clusters
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.tables import read_table, create_small_table
from tests.brute_force import update_centroids, find_nearest_centroids
from tests.odd_tables import make_delay_history
from tests.support import assert_rows_equal, collect_sorted_rows, select, stop


@pytest.fixture(params=["odd_data", "small_data"])
def folder(request):
    return request.getfixturevalue(request.param)


def load_points(data_dir):
    table = select("SELECT row_id, point FROM points ORDER BY row_id", data_dir)
    return table["row_id"].to_pylist(), np.array(table["point"].to_pylist())


def test_assigns_rows_to_nearest_of_two_converged_centroids(
    spark, folder, tmp_path, caplog
):
    row_ids, points = load_points(folder)

    with caplog.at_level(logging.INFO, "signalbox"):
        result_df = clusters.cluster_history(
            read_table(spark, folder, "run_history"), str(tmp_path)
        )

    centroids = np.array(list(Clustering.load(spark, str(tmp_path)).centres.values()))
    labels, distances = find_nearest_centroids(points, centroids)
    sizes = np.bincount(labels)
    assert len(sizes) == 2 and sizes.all()
    assert centroids == pytest.approx(update_centroids(points, centroids), abs=0.001)
    assert_rows_equal(
        result_df, zip(row_ids, labels, distances, sizes[labels], strict=True)
    )
    assert all(f"{size} runs" in caplog.text for size in sizes)


def test_identical_rows_form_single_cluster_at_origin(spark, tmp_path):
    rows = [
        (n, None, "7", "A", None, "3.7", "B", None, " 3", None, None) for n in range(30)
    ]
    history_df = create_small_table(
        spark, rows, TABLE_SCHEMAS["run_history"]
    ).repartition(7)

    result_df = clusters.cluster_history(history_df, str(tmp_path))

    assert_rows_equal(result_df, [(n, 0, 0.0, 30) for n in range(30)])


def test_sweep_reuses_cached_input_and_is_independent_of_partitioning(
    spark, small_data, monkeypatch, setting
):
    history_df = read_table(spark, small_data, "run_history")
    fit_inputs = set()
    original_fit = KMeans.fit

    def spy_fit(self, df):
        fit_inputs.add((id(df), df.is_cached))
        return original_fit(self, df)

    monkeypatch.setattr(KMeans, "fit", spy_fit)

    expected = collect_sorted_rows(clusters.sweep_cluster_counts(history_df, [3, 4]))

    assert [is_cached for _, is_cached in fit_inputs] == [True]
    setting("spark.sql.shuffle.partitions", "3")
    assert_rows_equal(
        clusters.sweep_cluster_counts(history_df.repartition(5), [3, 4]), expected
    )


def test_interrupted_save_preserves_previous_clustering(spark, tmp_path, monkeypatch):
    scaling = Scaling.fit(
        get_clustering_rows(make_delay_history(spark, [(1, 2, 3), (4, 6, 8)]))
    )
    Clustering(scaling, {0: (1.0,) * 5}).save(str(tmp_path))
    monkeypatch.setattr(clustering, "centre_table", stop)

    with pytest.raises(KeyboardInterrupt):
        Clustering(replace(scaling, divisors=(9.0,) * 5), {0: (2.0,) * 5}).save(
            str(tmp_path)
        )

    saved_model = Clustering.load(spark, str(tmp_path))
    assert (saved_model.scaling.divisors, saved_model.centres) == (
        scaling.divisors,
        {0: (1.0,) * 5},
    )


def test_imported_kmeans_matches_mllib_assignments(spark, small_data, tmp_path):
    history_df = read_table(spark, small_data, "run_history")
    features_df = assemble_features(
        clusters.scale_history(history_df, reread=True)[0], SCALED_COLUMNS
    )
    model = KMeans(k=3, seed=5, maxIter=3).fit(features_df)
    model.save(str(tmp_path / "kmeans"))

    clusters.import_clustering(
        history_df, str(tmp_path / "kmeans"), str(tmp_path / "imported")
    )

    imported_model = Clustering.load(spark, str(tmp_path / "imported"))
    assigned_df = assign_clusters(
        imported_model.scaling.scale(get_clustering_rows(history_df)),
        imported_model.centres,
    )
    expected_df = model.transform(features_df).select("row_id", "prediction")
    assert_rows_equal(
        assigned_df.select("row_id", "cluster_id"), collect_sorted_rows(expected_df)
    )


def test_read_mllib_kmeans_rejects_incompatible_models(spark, tmp_path):
    features_df = assemble_features(
        spark.range(9).withColumn("label", F.col("id")), ["id"]
    )

    for name, estimator in (
        ("narrow", KMeans(maxIter=1)),
        ("regression", LinearRegression()),
    ):
        estimator.fit(features_df).save(str(tmp_path / name))
        with pytest.raises(IncompatibleModelError):
            clustering.read_mllib_kmeans(str(tmp_path / name))


def test_refresh_preserves_cluster_ids(spark, folder, tmp_path):
    _, points = load_points(folder)
    initial_centroids = load_centres(spark, folder)
    centroids = np.array(list(initial_centroids.values()))
    for _ in range(100):
        previous_centroids = centroids
        centroids = update_centroids(points, centroids)
        if np.linalg.norm(centroids - previous_centroids, axis=1).max() <= 1e-4:
            break
    sizes = np.bincount(
        find_nearest_centroids(points, centroids)[0], minlength=len(initial_centroids)
    )
    history_df = read_table(spark, folder, "run_history")

    refreshed_df = clusters.refresh_clustering(
        history_df, initial_centroids, str(tmp_path)
    )

    assert_rows_equal(
        refreshed_df, zip(initial_centroids, *centroids.T, sizes, strict=True)
    )
    saved_centroids = Clustering.load(spark, str(tmp_path)).centres
    assert np.array(
        [saved_centroids[cluster_id] for cluster_id in initial_centroids]
    ) == pytest.approx(centroids)


def test_sweep_evaluates_each_k_on_all_rows(spark, folder):
    _, points = load_points(folder)

    sweep_pdf = clusters.choose_cluster_count(spark, folder).toPandas()

    assert sorted(set(sweep_pdf["k"])) == [2, 3, 4, 5, 6]
    for k, clusters_pdf in sweep_pdf.groupby("k"):
        centroids = clusters_pdf[list(COORDINATE_COLUMNS)].to_numpy()
        labels, distances = find_nearest_centroids(points, centroids)
        assert clusters_pdf["cluster_id"].tolist() == list(range(k))
        assert centroids == pytest.approx(
            update_centroids(points, centroids), abs=0.001
        )
        assert clusters_pdf["cluster_size"].tolist() == np.bincount(labels).tolist()
        assert clusters_pdf["squared_error"].tolist() == pytest.approx(
            np.bincount(labels, distances**2)
        )
        assert set(clusters_pdf["row_count"]) == {len(points)}


def test_reported_centroids_match_unscaled_cluster_means(spark, folder):
    _, points = load_points(folder)
    delays = select("SELECT arr_delay FROM points ORDER BY row_id", folder)[
        "arr_delay"
    ].to_numpy()

    report_pdf = clusters.cluster_centres(spark, folder).toPandas()

    centroids_pdf = report_pdf.pivot(
        index="cluster_id", columns="feature", values="scaled_value"
    )[list(FEATURES)]
    labels, _ = find_nearest_centroids(points, centroids_pdf.to_numpy())
    for centroid in report_pdf[report_pdf["feature"] == "arr_delay"].itertuples():
        cluster_delays = delays[labels == centroid.cluster_id]
        assert centroid.cluster_size == len(cluster_delays)
        assert centroid.plain_value == pytest.approx(cluster_delays.mean(), abs=0.01)


def test_silhouette_scores_match_pairwise_brute_force(spark, odd_data):
    _, points = load_points(odd_data)
    centroids = load_centres(spark, odd_data)
    labels = np.array(list(centroids))[
        find_nearest_centroids(points, np.array(list(centroids.values())))[0]
    ]
    squared_distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    expected = []
    for cluster_id in set(labels):
        rows = squared_distances[labels == cluster_id]
        intra_distances = rows[:, labels == cluster_id].sum(axis=1) / (len(rows) - 1)
        inter_distances = np.min(
            [
                rows[:, labels == other_id].mean(axis=1)
                for other_id in set(labels) - {cluster_id}
            ],
            0,
        )
        scores = (inter_distances - intra_distances) / np.maximum(
            intra_distances, inter_distances
        )
        expected.append((cluster_id, len(rows), scores.mean(), (scores < 0).sum()))

    assert_rows_equal(clusters.cluster_silhouette(spark, odd_data), expected)


def test_rejects_empty_history(spark, tmp_path):
    history_df = create_small_table(spark, [], TABLE_SCHEMAS["run_history"])

    with pytest.raises(ValueError, match="no usable row"):
        clusters.cluster_history(history_df, str(tmp_path))
