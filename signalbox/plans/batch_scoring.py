"""Batch scoring with saved delay models."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.times import FEED_ZONE
from signalbox.models.linear import DelayModel, linear_prediction, predict_delay
from signalbox.models.store import ModelStore
from signalbox.operators.dedupe import first_seen
from signalbox.operators.feed import FEED_ORDER, RUN_KEY, to_events, valid_lines
from signalbox.operators.history import (
    LABEL_FIELDS,
    get_scorable_rows,
    get_training_rows,
)
from signalbox.operators.lookup import Lookup
from signalbox.operators.messages import prepare_for_scoring
from signalbox.operators.regions import build_region_lookup
from signalbox.schemas import DOCUMENT_KEYS, UNKNOWN_REGION
from signalbox.sources.indexes import open_keyed_table, make_upserter
from signalbox.sources.tables import read_table, overwrite_table, pad_with_default_rows
from signalbox.workspace import run_concurrently, materialise, get_output_dir

MISMATCH_TOLERANCE_MINUTES = 1e-6
_BACKFILL_OFFSET = -(2**63)


def store_predictions(history: DataFrame, model: DelayModel, path: str) -> DataFrame:
    """Score all rows with complete features and overwrite this model's output partition."""
    scored = predict_delay(get_scorable_rows(history), model).selectExpr(
        "row_id", "arr_delay", "prediction", "arr_delay - prediction AS residual"
    )
    stored = overwrite_table(scored, f"{path}/model_id={model.model_id}")
    return stored.selectExpr(
        "row_id", f"{model.model_id}L AS model_id", "* EXCEPT (row_id)"
    )


def backfill_index(
    lines: DataFrame,
    regions: Lookup,
    model: DelayModel,
    index_path: str,
    timezone: str = FEED_ZONE,
    unmapped_region: str = UNKNOWN_REGION,
) -> None:
    """Backfill a keyed index with the documents that daily ingest and scoring produce for a feed.

    Backfilled documents use the minimum offset, so the upsert never overwrites a live document.
    Ids depend on the departure time, so ``timezone`` must match the one used during ingest.
    """
    valid = valid_lines(lines).drop("measures", "variations")
    deduped = first_seen(valid, RUN_KEY, FEED_ORDER)
    runs = prepare_for_scoring(to_events(deduped, regions, timezone, unmapped_region))
    offset = F.lit(_BACKFILL_OFFSET).alias("msg_offset")
    make_upserter(lines.sparkSession, index_path)(
        predict_delay(runs, model).select(offset, *DOCUMENT_KEYS)
    )


def save_and_reload(
    spark: SparkSession, model: DelayModel, model_dir: str
) -> DelayModel:
    """Save a model to ``model_dir``, replacing any existing models, and reload it."""
    store = ModelStore(spark, model_dir)
    store.replace(model)
    return store.load()


def predict_with_models(df: DataFrame, models: Sequence[DelayModel]) -> DataFrame:
    """Add a ``predictions`` array with one entry per model, using three joins in total."""
    labels = reduce(
        DataFrame.unionByName,
        (
            m.dictionaries.table.withColumn("place", F.lit(i))
            for i, m in enumerate(models)
        ),
    )
    label_indices = materialise(
        labels.groupBy("field_name", "label_text").agg(
            F.expr(
                "map_from_entries(collect_list(struct(place, label_index))) AS indices"
            )
        )
    )
    lookup_size = sum(model.dictionaries.labels.size for model in models)
    for field in LABEL_FIELDS:
        entries = label_indices.where(f"field_name = '{field}'")
        field_indices = entries.selectExpr(
            f"label_text AS {field}", f"indices AS {field}_indices"
        )
        df = Lookup(field_indices, lookup_size).join(df, [field])

    predictions = []
    for i, model in enumerate(models):
        features = [F.col("train_number"), F.col("dep_delay")] + [
            F.coalesce(
                F.col(f"{field}_indices")[i], model.dictionaries.unseen_index(field)
            )
            for field in LABEL_FIELDS
        ]
        predictions.append(linear_prediction(model.intercept, model.weights, features))
    return df.withColumn("predictions", F.array(*predictions))


def compare_models(
    df: DataFrame, models_a: Sequence[DelayModel], models_b: Sequence[DelayModel]
) -> DataFrame:
    """Compare row-level predictions for each pair from ``models_a`` and ``models_b``.

    Pairs in which the second model is older than the first are skipped.
    """
    models = [*models_a, *models_b]
    pairs = [
        (model_a.model_id, model_b.model_id, i, j)
        for i, model_a in enumerate(models_a)
        for j, model_b in enumerate(models_b, start=len(models_a))
        if model_a.model_id <= model_b.model_id
    ]
    stack_args = ", ".join(
        f"{id_a}L, {id_b}L, predictions[{i}], predictions[{j}]"
        for id_a, id_b, i, j in pairs
    )
    paired_predictions = predict_with_models(df, models).selectExpr(
        f"stack({len(pairs)}, {stack_args}) AS (model_a, model_b, a, b)", "arr_delay"
    )
    return (
        pad_with_default_rows(
            paired_predictions, [(*pair[:2], None, None, None) for pair in pairs]
        )
        .withColumn(
            "gap",
            F.expr(f"if(abs(a - b) > {MISMATCH_TOLERANCE_MINUTES}, abs(a - b), NULL)"),
        )
        .groupBy("model_a", "model_b")
        .agg(
            F.count("arr_delay").alias("row_count"),
            F.count("gap").alias("mismatches"),
            F.expr("coalesce(avg(gap), 0) AS mean_gap"),
            F.expr("coalesce(max(gap), 0) AS max_gap"),
            F.expr("sqrt(avg((a - arr_delay) * (a - arr_delay))) AS rmse_a"),
            F.expr("sqrt(avg((b - arr_delay) * (b - arr_delay))) AS rmse_b"),
        )
    )


@query
def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predictions and residuals for historical runs using the latest model.

    One row per history row with complete features, partitioned by model id for later analysis.
    """
    history = read_table(spark, data_dir, "run_history")
    model = ModelStore(spark, data_dir).load()
    return store_predictions(history, model, get_output_dir(spark, "scored-history"))


@query
def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions and RMSE of saved models on historical runs.

    One row per pair of models. Each model is also paired with its reloaded copy, which must match.
    """
    models = ModelStore(spark, data_dir).load_all()
    output_dir = get_output_dir(spark, "model-copies")
    reloaded = run_concurrently(
        spark,
        [
            partial(save_and_reload, spark, m, f"{output_dir}/{m.model_id}")
            for m in models
        ],
    )
    return compare_models(
        get_training_rows(read_table(spark, data_dir, "run_history")), models, reloaded
    )


@query
def score_feed_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a keyed index from the archived feed, as in recovery from an outage.

    One row per document read back from the index: one for each scorable train and service day.
    """
    regions = build_region_lookup(read_table(spark, data_dir, "station_regions"))
    model = ModelStore(spark, data_dir).load()
    index_path = get_output_dir(spark, "refilled-index")
    backfill_index(
        read_table(spark, data_dir, "feed_lines"), regions, model, index_path
    )
    return (
        open_keyed_table(spark, index_path).read().select("service_day", *DOCUMENT_KEYS)
    )
