"""Streaming model inference on messages from the topic.

An ``index`` is either ``es://host:port/name`` or the path of a Parquet table. ``start_scoring``
also accepts ``console``, which prints results without storing them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.models.clustering import (
    Clustering,
    Scaling,
    assign_clusters,
    load_centres,
)
from signalbox.models.dictionaries import Dictionaries, index_labels_keep_unseen
from signalbox.models.linear import DelayModel, linear_prediction, predict_delay
from signalbox.models.store import WEIGHT_COLUMNS, ModelStore
from signalbox.operators.documents import DOCUMENT_KEY
from signalbox.operators.history import LABEL_FIELDS, get_clustering_rows
from signalbox.operators.lookup import Lookup
from signalbox.operators.messages import decode_messages, get_scorable_runs
from signalbox.plans.search import RunFilter, search_panels
from signalbox.plans.training import release_model
from signalbox.schemas import DOCUMENT_KEYS, LATE_MINUTES, SCORED_SCHEMA
from signalbox.sources.batches import BatchTable
from signalbox.sources.indexes import read_index, make_upserter
from signalbox.sources.search_index import INDEX_SCHEME, SearchIndex
from signalbox.sources.tables import collect_small, read_table, stream_table
from signalbox.streaming.runner import (
    Schedule,
    StreamJob,
    append_to_table,
    run_once,
    write_to_console,
)
from signalbox.workspace import get_output_dir

CONSOLE = "console"
DASHBOARD_SEARCHES = {
    "all": RunFilter(),
    "late_start": RunFilter(min_dep_delay=LATE_MINUTES + 1),
}


def score_messages(messages: DataFrame, model: DelayModel) -> DataFrame:
    """Return one document per scorable message, in batch or streaming mode, without a shuffle."""
    return predict_delay(get_scorable_runs(messages), model).select(
        "msg_offset", *DOCUMENT_KEYS
    )


def start_scoring(
    messages: DataFrame, model: DelayModel, index: str, schedule: Schedule
) -> StreamJob:
    """Append a document to the index per scorable message, including late and duplicate ones."""
    scored_df = score_messages(messages, model)
    if index == CONSOLE:
        return write_to_console(scored_df, schedule)
    if index.startswith(INDEX_SCHEME):
        return StreamJob([schedule.start(SearchIndex.at(index).appender(scored_df))])
    append_job = append_to_table(scored_df, index, schedule)
    return StreamJob(
        append_job.queries, lambda: read_index(messages.sparkSession, index)
    )


def start_keyed_scoring(
    messages: DataFrame, model: DelayModel, index: str, schedule: Schedule
) -> StreamJob:
    """Upsert one document per run into the index, keeping the one with the highest offset.

    Replaying the topic is idempotent, so it is safe to restart after losing a checkpoint.
    """
    spark = messages.sparkSession
    upsert = make_upserter(spark, index)
    writer = score_messages(messages, model).writeStream.foreachBatch(
        lambda df, _: upsert(df)
    )
    return StreamJob([schedule.start(writer)], lambda: read_index(spark, index))


def score_point_in_time(runs: DataFrame, store: ModelStore) -> DataFrame:
    """Score each run with the latest model as of its ``logged_at``; null if none existed yet."""
    weights = store.weights()
    rollovers_df = weights.groupBy(F.unix_micros("saved_at")).agg(F.max("model_id"))
    model_id_cases = [
        f"if(unix_micros(logged_at) >= {saved_at}, {model_id}L, NULL)"
        for saved_at, model_id in sorted(
            collect_small(rollovers_df, "models"), reverse=True
        )
    ]
    active_model_id = F.expr(
        f"coalesce({', '.join([*model_id_cases, 'bigint(NULL)'])})"
    )
    assigned_df = runs.withColumn("model_id", active_model_id)
    encoded_df = index_labels_keep_unseen(
        assigned_df, Dictionaries.of(store.labels(), "model_id"), LABEL_FIELDS
    )
    prediction = linear_prediction(
        F.col("intercept"), [F.col(name) for name in WEIGHT_COLUMNS]
    )
    return (
        Lookup.measure(weights)
        .join(encoded_df, ["model_id"])
        .withColumn("prediction", prediction)
    )


def start_rollover_scoring(
    messages: DataFrame, store: ModelStore, index: str, schedule: Schedule
) -> StreamJob:
    """Append documents with their ``model_id``, checking for new models in each micro-batch."""
    writer = get_scorable_runs(messages).drop("payload").writeStream

    def score_batch(df: DataFrame) -> DataFrame:
        return score_point_in_time(df, store).select(
            "msg_offset", *DOCUMENT_KEYS, "model_id"
        )

    if index.startswith(INDEX_SCHEME):
        sink = SearchIndex.at(index)
        writer = writer.foreachBatch(
            lambda df, _: sink.append(score_batch(df), "model_id")
        )
        return StreamJob([schedule.start(writer)])

    table = BatchTable(
        messages.sparkSession, index, f"{SCORED_SCHEMA}, model_id bigint"
    )

    def write_batch(df: DataFrame, batch_id: int) -> None:
        table.write(score_batch(df), batch_id)

    return StreamJob([schedule.start(writer.foreachBatch(write_batch))], table.read)


def start_cluster_labelling(
    messages: DataFrame, clustering: Clustering, output: str, schedule: Schedule
) -> StreamJob:
    """Append the nearest cluster of every message that has the clustering features."""
    scaled_df = clustering.scaling.scale(get_clustering_rows(decode_messages(messages)))
    labelled_df = assign_clusters(scaled_df, clustering.centres).selectExpr(
        "msg_offset", "cluster_id", "sqrt(squared_distance) AS distance"
    )
    return append_to_table(labelled_df, output, schedule)


def start_serving(
    messages: DataFrame, store: ModelStore, output: str, schedule: Schedule
) -> StreamJob:
    """Append documents scored by the store's latest model, each with its count of unseen labels."""
    scored_df = predict_delay(get_scorable_runs(messages), store.load())
    documents_df = scored_df.select("msg_offset", *DOCUMENT_KEYS, "unseen_count")
    return append_to_table(documents_df, output, schedule)


@query
def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream and return the resulting index.

    One row per scorable message, with the latest model's predicted arrival delay.
    """
    messages = stream_table(spark, data_dir, "run_messages")
    return run_once(start_scoring, messages, ModelStore(spark, data_dir).load())


@query
def score_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dashboard panels from the scoring index, for all runs and for late departures.

    One row per search and per region, category or hour of departure.
    """
    return search_panels(score_message_stream(spark, data_dir), DASHBOARD_SEARCHES)


@query
def train_and_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an end-to-end model release: fit, publish, load and score the topic.

    One row per scorable message. Scoring uses only the saved model files, as in production.
    """
    store = ModelStore(spark, get_output_dir(spark, "models"))
    release_model(read_table(spark, data_dir, "run_history"), store)
    scored_df = run_once(
        start_serving, stream_table(spark, data_dir, "run_messages"), store
    )
    return scored_df.select("msg_offset", "train_id", "unseen_count", "prediction")


@query
def stream_score_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert scored messages into an index so that producer retries create no duplicates.

    One row per train and departure, from its latest scorable message.
    """
    messages = stream_table(spark, data_dir, "run_messages")
    index_df = run_once(
        start_keyed_scoring, messages, ModelStore(spark, data_dir).load()
    )
    return index_df.select(*DOCUMENT_KEY, "msg_offset", "arr_delay", "prediction")


@query
def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream, switching to newly saved models without a restart.

    One row per scorable message. The model is selected by log time, so replays are reproducible.
    """
    messages = stream_table(spark, data_dir, "run_messages")
    scored_df = run_once(start_rollover_scoring, messages, ModelStore(spark, data_dir))
    return scored_df.select("msg_offset", "model_id", "prediction")


@query
def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run on the topic to the nearest saved cluster.

    One row per usable message. Scaling is fitted on the history once, before the stream starts.
    """
    scaling = Scaling.fit(
        get_clustering_rows(read_table(spark, data_dir, "run_history"))
    )
    clustering = Clustering(scaling, load_centres(spark, data_dir))
    messages = stream_table(spark, data_dir, "run_messages")
    return run_once(start_cluster_labelling, messages, clustering)
