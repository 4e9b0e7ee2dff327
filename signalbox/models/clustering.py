"""K-means clustering of train runs by train number, delays and stations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.errors import IllegalArgumentException
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.models.dictionaries import (
    Dictionaries,
    fit_label_dictionaries,
    index_column,
    index_labels_keep_unseen,
)
from signalbox.models.features import (
    IncompatibleModelError,
    assemble_features,
    exact_sum_sql,
)
from signalbox.operators.history import ROUTE_KEY
from signalbox.schemas import TABLE_SCHEMAS
from signalbox.sources.files import Folder
from signalbox.sources.tables import (
    collect_small,
    read_table,
    create_small_table,
    overwrite_table,
    table_path,
)
from signalbox.workspace import materialise

FEATURES = ("train_number", "arr_delay", "dep_delay", *ROUTE_KEY)
SCALED_COLUMNS = tuple(f"s_{feature}" for feature in FEATURES)
COORDINATE_COLUMNS = tuple(f"c_{feature}" for feature in FEATURES)

CLUSTER_SEED = 1
MAX_ITERATIONS = 100
TOLERANCE = 1e-4

Centres = dict[int, tuple[float, ...]]

# Baseline task size. Task count and rows per task both grow with the square root of the row count.
_ROWS_PER_TASK = 6000
_NUMERIC_COLUMNS = FEATURES[: -len(ROUTE_KEY)]
_INDEX_COLUMNS = tuple(map(index_column, ROUTE_KEY))
_UNSCALED_COLUMNS = (*_NUMERIC_COLUMNS, *_INDEX_COLUMNS)
_DIVISOR_SCHEMA = ", ".join(f"{feature} double" for feature in FEATURES)


@dataclass(frozen=True)
class Scaling:
    """Feature scaling parameters for runs: two station dictionaries and a divisor per feature.

    Each divisor is the feature's sample standard deviation. A constant feature has divisor 0 and
    is scaled to 0. Features are not mean-centred.
    """

    dictionaries: Dictionaries
    divisors: tuple[float, ...]

    @classmethod
    def fit(cls, rows: DataFrame) -> "Scaling":
        """Fit on typed rows in a single scan, aggregating them to exact sums per route."""
        sum_exprs = [
            F.expr(f"{exact_sum_sql([name] * power)} AS {name}_{power}")
            for name in _NUMERIC_COLUMNS
            for power in (1, 2)
        ]
        routes_df = materialise(
            rows.groupBy(*ROUTE_KEY).agg(F.count("*").alias("runs"), *sum_exprs)
        )
        dictionaries = fit_label_dictionaries(routes_df, ROUTE_KEY, weight="runs")
        runs = "CAST(runs AS decimal(18, 0))"
        count, *totals = (
            dictionaries.look_up(routes_df, ROUTE_KEY)
            .selectExpr(
                "coalesce(sum(runs), 0)",
                *(f"struct(sum({name}_1), sum({name}_2))" for name in _NUMERIC_COLUMNS),
                *(
                    f"struct(sum({runs} * {i}), sum({runs} * {i} * {i}))"
                    for i in _INDEX_COLUMNS
                ),
            )
            .first()
        )
        return cls(dictionaries, tuple(_sample_stddev(count, *sums) for sums in totals))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Scaling":
        """Load scaling parameters written by ``save``."""
        dictionaries = Dictionaries.load(spark, table_path(folder, "station_labels"))
        divisors_df = spark.read.schema(_DIVISOR_SCHEMA).parquet(
            table_path(folder, "divisors")
        )
        return cls(dictionaries, tuple(divisors_df.first()))

    def save(self, folder: str) -> None:
        """Save the dictionaries and divisors, overwriting any existing ones."""
        labels_df = self.dictionaries.save(table_path(folder, "station_labels"))
        divisors_df = create_small_table(
            labels_df.sparkSession, [self.divisors], _DIVISOR_SCHEMA
        )
        overwrite_table(divisors_df, table_path(folder, "divisors"))

    def scale(self, rows: DataFrame) -> DataFrame:
        """Add scaled feature columns to a batch or streaming DataFrame of typed rows."""
        scaled_cols = {
            name: F.col(feature) / divisor if divisor else F.lit(0.0)
            for name, feature, divisor in zip(
                SCALED_COLUMNS, _UNSCALED_COLUMNS, self.divisors, strict=True
            )
        }
        return index_labels_keep_unseen(rows, self.dictionaries, ROUTE_KEY).withColumns(
            scaled_cols
        )


def _sample_stddev(
    count: int, total: Decimal | None, sum_squares: Decimal | None
) -> float:
    if count < 2:
        return 0.0
    return math.sqrt(
        (count * int(sum_squares) - int(total) ** 2) / (count * (count - 1))
    )


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and the scaling used to fit them, which is needed to assign new runs."""

    scaling: Scaling
    centres: Centres

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Clustering":
        """Load the current version of a model written by ``save``."""
        version_dir = Folder(spark, folder).current_edition()
        return cls(Scaling.load(spark, version_dir), load_centres(spark, version_dir))

    def save(self, folder: str) -> None:
        """Save the scaling and centres, atomically replacing the previous version."""
        spark = self.scaling.dictionaries.table.sparkSession
        with Folder(spark, folder).new_edition() as version_dir:
            self.scaling.save(version_dir)
            overwrite_table(
                centre_table(spark, self.centres),
                table_path(version_dir, "saved_centres"),
            )


def read_mllib_kmeans(path: str) -> KMeansModel:
    """Load an MLlib k-means model, which must use Euclidean distance on the five ``FEATURES``."""
    try:
        model = KMeansModel.load(path)
    except IllegalArgumentException as exc:
        raise IncompatibleModelError(f"{path} holds no k-means model") from exc
    if model.getDistanceMeasure() != "euclidean" or len(
        model.clusterCenters()[0]
    ) != len(FEATURES):
        raise IncompatibleModelError(
            f"expected Euclidean clusters on {', '.join(FEATURES)}"
        )
    return model


def load_centres(spark: SparkSession, folder: str) -> Centres:
    """Load the centres from the ``saved_centres`` table in ``folder``, keyed by cluster id."""
    version_dir = Folder(spark, folder).current_edition()
    rows = collect_small(read_table(spark, version_dir, "saved_centres"), "centres")
    return {cluster_id: tuple(centre) for cluster_id, *centre in sorted(rows)}


def centre_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Return a DataFrame with one row per centre, in scaled feature space."""
    rows = [(cluster_id, *centre) for cluster_id, centre in centres.items()]
    return create_small_table(spark, rows, TABLE_SCHEMAS["saved_centres"])


def assign_clusters(points: DataFrame, centres: Centres) -> DataFrame:
    """Add the nearest centre's ``cluster_id`` and ``squared_distance``. Ties use the lowest id."""
    return _assign_nearest_centre(
        points, {key: _to_sql_literals(centre) for key, centre in centres.items()}
    )


def squared_distance_to(centre: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from a row's scaled features to ``centre``."""
    return F.expr(_squared_distance_sql(_to_sql_literals(centre)))


def _to_sql_literals(centre: Sequence[float]) -> list[str]:
    return [f"{value!r}D" for value in centre]


def _squared_distance_sql(centre: list[str]) -> str:
    diffs = [
        f"({column} - {value})"
        for column, value in zip(SCALED_COLUMNS, centre, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def _assign_nearest_centre(
    points: DataFrame, centres: dict[int, list[str]]
) -> DataFrame:
    """Assign rows to the nearest centre. Centres are SQL expressions to avoid a join or shuffle."""
    aliases = {key: f"to_centre_{i}" for i, key in enumerate(sorted(centres))}
    distances = [
        f"{_squared_distance_sql(centres[key])} AS {alias}"
        for key, alias in aliases.items()
    ]
    min_distance_sql = f"least({', '.join(aliases.values())}, NULL)"
    when_clauses = " ".join(
        f"WHEN {alias} THEN {key}L" for key, alias in aliases.items()
    )
    return (
        points.selectExpr("*", *distances)
        .withColumn("squared_distance", F.expr(min_distance_sql))
        .withColumn("cluster_id", F.expr(f"CASE squared_distance {when_clauses} END"))
        .drop(*aliases.values())
    )


def cluster_sizes(assigned: DataFrame) -> DataFrame:
    """Count the rows in each non-empty cluster."""
    return assigned.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))


def get_weighted_points(points: DataFrame) -> DataFrame:
    """Deduplicate scaled points, adding a ``features`` vector and the row count as ``weight``.

    K-means samples its initial centres from each partition, so the partitioning and sort order
    depend only on the data, not on the number of files or cores.
    """
    n_partitions = math.isqrt(points.count() // _ROWS_PER_TASK) + 1
    distinct_df = points.groupBy(*SCALED_COLUMNS).agg(F.count("*").alias("weight"))
    return assemble_features(
        distinct_df.repartition(n_partitions, *SCALED_COLUMNS).sortWithinPartitions(
            *SCALED_COLUMNS
        ),
        SCALED_COLUMNS,
    )


def fit_clusters(
    weighted_df: DataFrame, k: int = 2, seed: int = CLUSTER_SEED
) -> Centres:
    """Fit k-means on the output of ``get_weighted_points``.

    Centres are numbered in sorted order to keep cluster ids stable. MLlib persists its own copy of
    the points unless they are already cached.
    """
    kmeans = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=TOLERANCE, solver="row")
    model = kmeans.setWeightCol("weight").fit(weighted_df)
    return dict(
        enumerate(sorted(tuple(centre.tolist()) for centre in model.clusterCenters()))
    )


def refine_centres(points: DataFrame, centres: Centres) -> Centres:
    """Refine the given centres with Lloyd's algorithm. Empty clusters keep their centre.

    ``KMeans`` does not accept initial centres, so each iteration runs as one aggregation. Cache
    ``points`` first. Centres are passed as data rather than literals so that all iterations reuse
    the same generated code.
    """
    centre_exprs = {
        key: [f"centres[{i * len(FEATURES) + dim}]" for dim in range(len(FEATURES))]
        for i, key in enumerate(centres)
    }
    for _ in range(MAX_ITERATIONS):
        values = [value for centre in centres.values() for value in centre]
        centres_col = create_small_table(
            points.sparkSession, [[values]], "centres array<double>"
        ).scalar()
        assigned_df = _assign_nearest_centre(
            points.withColumn("centres", centres_col), centre_exprs
        )
        means_df = assigned_df.groupBy("cluster_id").avg(*SCALED_COLUMNS)
        updated = {cluster_id: tuple(mean) for cluster_id, *mean in means_df.collect()}
        max_shift = max(
            (math.dist(centres[key], updated[key]) for key in updated), default=0
        )
        centres = {**centres, **updated}
        if max_shift <= TOLERANCE:
            break
    return centres
