"""K-means clustering of historical runs."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import rmse
from signalbox.models.clustering import (
    FEATURES,
    COORDINATE_COLUMNS,
    SCALED_COLUMNS,
    Centres,
    Clustering,
    Scaling,
    assign_clusters,
    centre_table,
    cluster_sizes,
    fit_clusters,
    load_centres,
    read_mllib_kmeans,
    refine_centres,
    squared_distance_to,
    get_weighted_points,
)
from signalbox.models.features import assemble_features
from signalbox.operators.history import NUMERIC_FIELDS, ROUTE_KEY, get_clustering_rows
from signalbox.operators.lookup import Lookup
from signalbox.sources.tables import collect_small, read_table, create_small_table
from signalbox.workspace import (
    cached,
    run_concurrently,
    materialise,
    get_output_dir,
    scratch_table,
)

log = logging.getLogger(__name__)

OUTLIER_FACTOR = 3
_TIE_TOLERANCE = 1e-5
CLUSTER_COUNTS = (2, 3, 4, 5, 6)
IMPORT_SCHEMA = (
    "cluster_id bigint, feature string, scaled_centre double, divisor double, plain_centre double, "
    "cluster_size bigint"
)
SWEEP_SCHEMA = (
    f"k int, cluster_id int, {' double, '.join(COORDINATE_COLUMNS)} double, "
    "cluster_size bigint, squared_error double, row_count bigint"
)


def scale_history(
    history: DataFrame, reread: bool = False
) -> tuple[DataFrame, Scaling]:
    """Return the valid history rows with scaled features, and the scaling fitted on them.

    Set ``reread`` if the rows will be read many times; they are then parsed once and materialised.
    """
    rows = get_clustering_rows(history).select("row_id", *NUMERIC_FIELDS, *ROUTE_KEY)
    if reread:
        rows = scratch_table(rows)
    scaling = Scaling.fit(rows)
    return scaling.scale(rows), scaling


@contextmanager
def _cached_points(history: DataFrame) -> Iterator[tuple[DataFrame, Scaling]]:
    points, scaling = scale_history(history)
    with cached(points.select(*SCALED_COLUMNS)) as cached_points:
        yield cached_points, scaling


def fit_clustering(history: DataFrame, k: int = 2) -> tuple[DataFrame, Clustering]:
    """Fit ``k`` clusters on the valid history rows and return the scaled rows and the model."""
    points, scaling = scale_history(history, reread=True)
    scaling.dictionaries.require_labels()
    return points, Clustering(scaling, fit_clusters(get_weighted_points(points), k))


def cluster_history(history: DataFrame, output_dir: str, k: int = 2) -> DataFrame:
    """Fit and save a k-means model, and return each row's cluster, distance and cluster size.

    Raises ``RuntimeError`` if the reloaded model has different centres or cluster assignments.
    """
    points, fitted = fit_clustering(history, k)
    fitted.save(output_dir)
    saved = Clustering.load(history.sparkSession, output_dir)

    scored = assign_clusters(points, fitted.centres).selectExpr(
        "row_id", *NUMERIC_FIELDS, *ROUTE_KEY, "cluster_id AS fitted_id"
    )
    rescored = assign_clusters(saved.scaling.scale(scored), saved.centres)
    rescored = scratch_table(
        rescored.select("row_id", "fitted_id", "cluster_id", "squared_distance")
    )
    totals = rescored.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size"),
        F.expr("count_if(cluster_id != fitted_id) AS moved"),
    )
    clusters = collect_small(totals, "clusters")
    if saved.centres != fitted.centres or any(cluster.moved for cluster in clusters):
        raise RuntimeError(
            f"the clustering saved in {output_dir} differs from the fitted one"
        )
    sizes = dict.fromkeys(saved.centres, 0) | {
        c.cluster_id: c.cluster_size for c in clusters
    }
    for cluster_id, size in sizes.items():
        log.info(
            "cluster %d: %d runs around %s", cluster_id, size, saved.centres[cluster_id]
        )
    return rescored.select(
        "row_id",
        F.col("cluster_id").cast("int"),
        F.sqrt("squared_distance").alias("distance"),
        F.lit([*sizes.values()])[F.col("cluster_id")]
        .cast("bigint")
        .alias("cluster_size"),
    )


def import_clustering(
    history: DataFrame,
    model_path: str,
    output_dir: str,
    cluster_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Import an MLlib k-means model, fitting its missing dictionaries and scaling on the history.

    Centres are assigned ``cluster_ids`` in order, defaulting to their indices. Returns one row per
    centre and feature of the reloaded model. Raises ``RuntimeError`` if its centres or cluster
    assignments differ from MLlib's, ignoring ties.
    """
    spark = history.sparkSession
    model = read_mllib_kmeans(model_path)
    mllib_centres = [tuple(centre.tolist()) for centre in model.clusterCenters()]
    centres = dict(
        zip(cluster_ids or range(len(mllib_centres)), mllib_centres, strict=True)
    )
    rows = get_clustering_rows(history)
    Clustering(Scaling.fit(rows), centres).save(output_dir)
    saved = Clustering.load(spark, output_dir)

    assigned = assemble_features(
        assign_clusters(saved.scaling.scale(rows), saved.centres), SCALED_COLUMNS
    )
    predictions = (
        model.setFeaturesCol("features").setPredictionCol("place").transform(assigned)
    )
    excess = F.array(*map(squared_distance_to, mllib_centres))[F.col("place")] - F.col(
        "squared_distance"
    )
    is_mismatch = excess > _TIE_TOLERANCE * F.col("squared_distance")
    totals = collect_small(
        predictions.groupBy("cluster_id").agg(F.count("*"), F.bool_or(is_mismatch)),
        "clusters",
    )
    if saved.centres != centres or any(has_mismatch for *_, has_mismatch in totals):
        raise RuntimeError(
            f"the clustering saved in {output_dir} differs from {model_path}"
        )

    sizes = {cluster_id: size for cluster_id, size, _ in totals}
    coordinates = [
        (cluster_id, feature, value, divisor, value * divisor, sizes.get(cluster_id, 0))
        for cluster_id, centre in saved.centres.items()
        for feature, value, divisor in zip(
            FEATURES, centre, saved.scaling.divisors, strict=True
        )
    ]
    return create_small_table(spark, coordinates, IMPORT_SCHEMA)


def flag_outliers(points: DataFrame, centres: Centres) -> DataFrame:
    """Assign clusters and flag rows beyond ``OUTLIER_FACTOR`` times their cluster's RMS radius."""
    distance = F.sqrt("squared_distance").alias("distance")
    rows = scratch_table(
        assign_clusters(points, centres).select("row_id", "cluster_id", distance)
    )
    radii = rows.groupBy("cluster_id").agg(rmse(F.col("distance")).alias("radius"))
    is_outlier = F.col("distance") > OUTLIER_FACTOR * F.col("radius")
    with_radius = Lookup.measure(materialise(radii)).join(rows, ["cluster_id"])
    return with_radius.select(*rows.columns, is_outlier.alias("is_outlier"))


def describe_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Return each cluster's size, mean delays in minutes, most common origin and squared error."""
    origin_totals = (
        assign_clusters(points, centres)
        .groupBy("cluster_id", "dep_station")
        .agg(
            F.count("*").alias("runs"),
            *(
                F.sum(name).alias(name)
                for name in ("dep_delay", "arr_delay", "squared_distance")
            ),
        )
    )
    default_rows = centre_table(points.sparkSession, centres).selectExpr(
        "cluster_id", "0L AS runs", "0D AS squared_distance"
    )
    return (
        origin_totals.unionByName(default_rows, allowMissingColumns=True)
        .groupBy("cluster_id")
        .agg(
            F.sum("runs").alias("cluster_size"),
            F.expr("try_divide(sum(dep_delay), sum(runs)) AS mean_dep_delay"),
            F.expr("try_divide(sum(arr_delay), sum(runs)) AS mean_arr_delay"),
            F.expr(
                "min_by(dep_station, struct(-runs, dep_station)) AS top_dep_station"
            ),
            F.sum("squared_distance").alias("squared_error"),
        )
    )


def silhouettes(points: DataFrame, centres: Centres) -> DataFrame:
    """Compute the mean silhouette score of each non-empty cluster, using squared distance.

    A row's mean squared distance to a cluster is its squared distance to that cluster's mean plus
    the cluster's variance, so no pairwise distances are needed.
    """
    assigned = assign_clusters(points, centres)
    cluster_stats = assigned.groupBy("cluster_id").agg(
        F.count("*"), sum(map(F.var_pop, SCALED_COLUMNS)), *map(F.avg, SCALED_COLUMNS)
    )
    null_double = F.lit(None).cast("double")
    intra_distances = [null_double]
    inter_distances = [null_double, null_double]
    for cluster_id, size, variance, *mean in collect_small(cluster_stats, "clusters"):
        is_member = F.col("cluster_id") == cluster_id
        distance = squared_distance_to(mean) + variance
        inter_distances.append(F.when(~is_member, distance))
        if size > 1:
            intra_distances.append(F.when(is_member, distance * size / (size - 1)))
    return (
        assigned.withColumns(
            {"own": F.coalesce(*intra_distances), "other": F.least(*inter_distances)}
        )
        .withColumn(
            "silhouette", F.expr("try_divide(other - own, greatest(own, other))")
        )
        .fillna({"silhouette": 0.0})
        .groupBy("cluster_id")
        .agg(
            F.count("*").alias("cluster_size"),
            F.avg("silhouette").alias("silhouette"),
            F.expr("count_if(silhouette < 0) AS misplaced"),
        )
    )


def report_centres(points: DataFrame, clustering: Clustering) -> DataFrame:
    """Return one row per centre and feature, with scaled and unscaled values and cluster size."""
    coordinates = [
        (cluster_id, feature, value, value * divisor if divisor else None)
        for cluster_id, centre in clustering.centres.items()
        for feature, value, divisor in zip(
            FEATURES, centre, clustering.scaling.divisors, strict=True
        )
    ]
    schema = (
        "cluster_id bigint, feature string, scaled_value double, plain_value double"
    )
    sizes = cluster_sizes(assign_clusters(points, clustering.centres))
    centres_df = create_small_table(points.sparkSession, coordinates, schema)
    return centres_df.join(sizes, "cluster_id", "left").fillna({"cluster_size": 0})


def refresh_clustering(
    history: DataFrame, centres: Centres, output_dir: str
) -> DataFrame:
    """Refit and save a clustering, warm-starting from ``centres`` to keep cluster ids stable."""
    with _cached_points(history) as (points, scaling):
        refined = refine_centres(points, centres)
        sizes = materialise(cluster_sizes(assign_clusters(points, refined)))
    Clustering(scaling, refined).save(output_dir)
    centres_df = centre_table(history.sparkSession, refined)
    return centres_df.join(sizes, "cluster_id", "left").fillna({"cluster_size": 0})


def sweep_cluster_counts(
    history: DataFrame, k_values: Sequence[int] = CLUSTER_COUNTS
) -> DataFrame:
    """Fit k-means concurrently for each k and return per-cluster metrics."""
    spark = history.sparkSession
    scaled, scaling = scale_history(history, reread=True)
    scaling.dictionaries.require_labels()
    with cached(get_weighted_points(scaled)) as points:
        row_count = points.agg(F.sum("weight")).first()[0]
        fits = run_concurrently(
            spark, [partial(fit_clusters, points, k) for k in k_values]
        )
        centres = dict(zip(k_values, fits, strict=True))
        assigned = (
            assign_clusters(points, centres[k]).withColumn("k", F.lit(k))
            for k in k_values
        )
        grouped = reduce(DataFrame.union, assigned).groupBy("k", "cluster_id")
        metrics = F.sum("weight"), F.expr("sum(weight * squared_distance)")
        clusters = collect_small(grouped.agg(*metrics), "clusters")
    rows = []
    for k in k_values:
        cluster_stats = sorted(cluster[1:] for cluster in clusters if cluster.k == k)
        log.info(
            "%d clusters: squared error %.1f",
            k,
            sum(error for *_, error in cluster_stats),
        )
        for cluster_id, (fitted_id, size, error) in enumerate(cluster_stats):
            rows.append((k, cluster_id, *centres[k][fitted_id], size, error, row_count))
    return create_small_table(spark, rows, SWEEP_SCHEMA)


@query
def scaled_cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled features used for clustering.

    One row per valid history row. Scaling keeps train numbers from dominating features in minutes.
    """
    points, scaling = scale_history(read_table(spark, data_dir, "run_history"))
    scaling.save(get_output_dir(spark, "scaling"))
    return points.select("row_id", *SCALED_COLUMNS)


@query
def assign_saved_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each historical run to a saved cluster and report its distance from the centre.

    One row per valid history row. Outliers may indicate data errors or incidents.
    """
    points, _ = scale_history(read_table(spark, data_dir, "run_history"))
    return flag_outliers(points, load_centres(spark, data_dir))


@query
def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the runs in each saved cluster.

    One row per cluster. Uses minutes and station names, as scaled coordinates are hard to read.
    """
    points, _ = scale_history(read_table(spark, data_dir, "run_history"))
    return describe_clusters(points, load_centres(spark, data_dir))


@query
def refine_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the saved centres on the current history.

    One row per cluster. Unlike fitting from scratch, this keeps cluster ids stable for reports
    that reference them.
    """
    history = read_table(spark, data_dir, "run_history")
    centres = load_centres(spark, data_dir)
    return refresh_clustering(history, centres, get_output_dir(spark, "clustering"))


@query
def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for each k from 2 to 6, for choosing k with the elbow method.

    One row per k and cluster, with its centre, size and squared error.
    """
    return sweep_cluster_counts(read_table(spark, data_dir, "run_history"))


@query
def cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two clusters and return their centres and sizes.

    One row per cluster and feature, in scaled and original units.
    """
    return report_centres(*fit_clustering(read_table(spark, data_dir, "run_history")))


@query
def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores for the saved clusters on the current history.

    One row per non-empty cluster. Scores range from -1 (poorly separated) to 1 (well separated).
    """
    points, _ = scale_history(read_table(spark, data_dir, "run_history"))
    return silhouettes(points, load_centres(spark, data_dir))
