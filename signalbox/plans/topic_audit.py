"""Topic health checks: ingest lag, late and duplicate messages, unseen labels and feature drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import error_metrics, rmse
from signalbox.functions.times import HOUR, floor_time, to_micros, parse_iso_time
from signalbox.models.dictionaries import Dictionaries, unpivot_labels
from signalbox.models.linear import DelayModel, predict_delay
from signalbox.models.store import ModelStore
from signalbox.operators.documents import DOCUMENT_KEY
from signalbox.operators.history import LABEL_FIELDS, get_training_rows
from signalbox.operators.messages import decode_messages, get_scorable_runs
from signalbox.operators.project import drop_incomplete, evaluate_once
from signalbox.operators.running import max_before, with_id_levels
from signalbox.sources.tables import read_table, pad_with_default_rows
from signalbox.workspace import materialise, scratch_table

LAG_THRESHOLD_MS = 60_000
ALLOWED_LATENESS_HOURS = (1, 3, 6, 12, 24, 48, 96)
DRIFT_FIELDS = (*LABEL_FIELDS, "dep_delay")
DRIFT_BUCKET_MINUTES = 5


def hourly_lag(messages: DataFrame, threshold_ms: int = LAG_THRESHOLD_MS) -> DataFrame:
    """Summarise the lag between the ingest timestamp and arrival in the topic, per UTC hour."""
    lag = (
        F.unix_micros("logged_at") - F.unix_micros(parse_iso_time("ingested_at"))
    ) / 1000
    return (
        decode_messages(messages)
        .select(floor_time("logged_at", HOUR).alias("hour_start"), lag.alias("lag_ms"))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.count("lag_ms").alias("stamped"),
            F.avg("lag_ms").alias("mean_lag_ms"),
            F.max("lag_ms").alias("max_lag_ms"),
            F.count_if(F.col("lag_ms") > threshold_ms).alias("slow"),
        )
    )


def count_late_messages(
    messages: DataFrame, lateness_hours: Sequence[int] = ALLOWED_LATENESS_HOURS
) -> DataFrame:
    """Count the messages whose departure time is behind the watermark, per allowed lateness.

    The watermark is the latest departure in any earlier message minus the allowed lateness. The
    topic is a single ordered sequence, so this running maximum is computed in blocks of offsets.
    """
    parsed = evaluate_once(
        decode_messages(messages), dep=F.unix_micros(parse_iso_time("dep_time"))
    )
    departures = scratch_table(parsed.select("msg_offset", "dep").dropna())
    bucketed, levels = with_id_levels(departures, "msg_offset")
    with_running_max = max_before(bucketed, [], levels, "dep", "latest")
    late_counts_sql = ", ".join(
        f"{hours}, count_if(latest - dep > {to_micros(hours * HOUR)})"
        for hours in lateness_hours
    )
    return (
        with_running_max.selectExpr(
            "count(*) AS messages", f"map({late_counts_sql}) AS losses"
        )
        .selectExpr("messages", "explode(losses) AS (allowed_hours, lost)")
        .selectExpr(
            "allowed_hours",
            "messages",
            "lost",
            "try_divide(lost, messages) AS lost_share",
        )
    )


def hourly_resends(messages: DataFrame) -> DataFrame:
    """Count new runs, delay updates to known runs and duplicate messages per UTC hour.

    A spike in updates and duplicates indicates that a producer restarted and replayed its day.
    """
    version_key = [*DOCUMENT_KEY, "dep_delay", "arr_delay"]
    hourly_counts = scratch_table(
        drop_incomplete(decode_messages(messages), DOCUMENT_KEY)
        .groupBy(*version_key, floor_time("logged_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("messages"))
    )

    def get_first_seen(key: Sequence[str]) -> DataFrame:
        return hourly_counts.groupBy(*key).agg(F.min("hour_start").alias("hour_start"))

    return (
        hourly_counts.selectExpr("hour_start", "messages", "0 AS versions", "0 AS runs")
        .union(get_first_seen(version_key).selectExpr("hour_start", "0", "1", "0"))
        .union(get_first_seen(DOCUMENT_KEY).selectExpr("hour_start", "0", "0", "1"))
        .groupBy("hour_start")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("runs").alias("new_runs"),
            F.expr("sum(versions - runs) AS revised"),
            F.expr("sum(messages - versions) AS repeated"),
        )
    )


def error_by_unseen_label_count(runs: DataFrame, model: DelayModel) -> DataFrame:
    """Compute model error by number of unseen labels, showing the impact of stale dictionaries."""
    return (
        predict_delay(runs, model)
        .groupBy("unseen_count")
        .agg(
            F.count("*").alias("messages"),
            F.count("arr_delay").alias("measured"),
            *error_metrics(),
            rmse(F.expr("dep_delay - arr_delay")).alias("baseline_rmse"),
        )
    )


def find_unseen_labels(runs: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Return labels of scorable runs missing from the dictionaries, with their fallback index."""
    live_labels = (
        unpivot_labels(runs, LABEL_FIELDS, "msg_offset")
        .groupBy("field_name", "label_text")
        .agg(F.count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )
    fallback = F.coalesce(
        *(
            F.when(F.col("field_name") == f, dictionaries.unseen_index(f))
            for f in LABEL_FIELDS
        )
    )
    unseen = live_labels.join(
        dictionaries.table, ["field_name", "label_text"], "left_anti"
    )
    return unseen.withColumn("fallback_index", fallback)


def compute_feature_drift(history_rows: DataFrame, live_runs: DataFrame) -> DataFrame:
    """Compute each feature's total variation distance between typed history rows and live runs."""

    def bucket_features(df: DataFrame, is_live: bool) -> DataFrame:
        delay_bucket = (
            f"CAST(floor(dep_delay / {DRIFT_BUCKET_MINUTES}) AS string) AS dep_delay"
        )
        return df.selectExpr(*LABEL_FIELDS, delay_bucket, f"{is_live} AS is_live")

    combined = bucket_features(history_rows, False).union(
        bucket_features(live_runs, True)
    )
    bucket_counts = materialise(
        unpivot_labels(combined, DRIFT_FIELDS, "is_live")
        .groupBy("field_name", "label_text")
        .agg(
            F.expr("count_if(NOT is_live) AS past"), F.expr("count_if(is_live) AS live")
        )
    )
    first_field_counts = bucket_counts.where(F.col("field_name") == DRIFT_FIELDS[0])
    history_count, live_count = first_field_counts.selectExpr(
        "sum(past)", "sum(live)"
    ).first()
    is_comparable = bool(history_count and live_count)
    history_share = F.try_divide("past", F.lit(history_count if is_comparable else 0))
    live_share = F.try_divide("live", F.lit(live_count if is_comparable else 0))

    return (
        pad_with_default_rows(
            bucket_counts, [(field, None, 0, 0) for field in DRIFT_FIELDS]
        )
        .groupBy("field_name")
        .agg(
            F.expr("count_if(past > 0) AS history_buckets"),
            F.expr("count_if(live > 0) AS live_buckets"),
            (F.sum(F.abs(history_share - live_share)) / 2).alias("total_variation"),
            F.sum(F.when(F.col("past") == 0, live_share)).alias("unseen_share"),
        )
    )


@query
def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message latency between ingest and the topic.

    One row per hour of log time. Rising lag indicates that a relay is falling behind.
    """
    return hourly_lag(read_table(spark, data_dir, "run_messages"))


@query
def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of messages that a given watermark delay would drop.

    One row per candidate delay, for weighing dropped messages against state size.
    """
    return count_late_messages(read_table(spark, data_dir, "run_messages"))


@query
def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live labels that are missing from the latest model's dictionaries.

    One row per field and label. Frequent labels call for a refit; rare ones are usually typos.
    """
    runs = get_scorable_runs(read_table(spark, data_dir, "run_messages"))
    return find_unseen_labels(runs, ModelStore(spark, data_dir).load().dictionaries)


@query
def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between the training and live distributions of the model's features.

    One row per feature, from 0 for identical distributions to 1 for no overlap. Refit when it grows.
    """
    return compute_feature_drift(
        get_training_rows(read_table(spark, data_dir, "run_history")),
        get_scorable_runs(read_table(spark, data_dir, "run_messages")),
    )


@query
def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, updated and duplicate messages to detect producer restarts.

    One row per hour of log time.
    """
    return hourly_resends(read_table(spark, data_dir, "run_messages"))


@query
def unseen_label_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest model on messages with unseen labels.

    One row per unseen label count. The baseline predicts that arrival delay equals departure delay.
    """
    runs = get_scorable_runs(read_table(spark, data_dir, "run_messages"))
    return error_by_unseen_label_count(runs, ModelStore(spark, data_dir).load())
