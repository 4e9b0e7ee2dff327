"""Index maintenance: deduplication, compaction, repair, reconciliation and rollups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.catalog import query
from signalbox.functions.aggregates import has_multiple_values
from signalbox.functions.times import RAILWAY_ZONE, service_day, true_instant
from signalbox.operators.dedupe import last_seen
from signalbox.operators.documents import DOCUMENT_KEY, get_latest_documents
from signalbox.operators.feed import RUN_KEY
from signalbox.operators.history import get_rows_with_service_day
from signalbox.operators.lookup import Lookup
from signalbox.operators.project import drop_blank
from signalbox.operators.regions import add_region, build_region_lookup
from signalbox.sources.appended import TARGET_FILE_BYTES, AppendOnlyTable
from signalbox.sources.day_table import DayTable
from signalbox.sources.files import Folder
from signalbox.sources.tables import read_table, overwrite_table
from signalbox.workspace import get_output_dir, scratch_table

CATCH_UP_INCREMENTS = 3


def deduplicate_documents(documents: DataFrame, output_dir: str) -> DataFrame:
    """Write each run's latest document to ``kept`` and the duplicate ids to ``removed``.

    A kept document also has the number of ``copies``, and whether their delay was ``revised``.
    """
    latest = last_seen(
        documents,
        DOCUMENT_KEY,
        ["doc_id"],
        copies=F.count("*"),
        revised=has_multiple_values("arr_delay"),
    )
    deduped = overwrite_table(latest, f"{output_dir}/kept")
    overwrite_table(
        documents.select("doc_id").join(deduped, "doc_id", "left_anti"),
        f"{output_dir}/removed",
    )
    return deduped


def compact_documents(
    archive: AppendOnlyTable, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact an archive's small files and return daily file stats and post-compaction totals."""
    file_stats = archive.compact(target_bytes)
    totals = (
        archive.read()
        .groupBy(archive.day.alias("service_day"))
        .agg(
            F.count("*").alias("documents"),
            F.count("arr_delay").alias("measured"),
            F.max("doc_id").alias("last_doc_id"),
            F.avg("prediction").alias("mean_prediction"),
        )
    )
    join_cond = F.expr("service_day <=> day")
    return totals.join(
        file_stats.withColumnRenamed("service_day", "day"), join_cond
    ).drop("day")


def correct_times(documents: DataFrame, zone: str = RAILWAY_ZONE) -> DataFrame:
    """Reinterpret fixed-offset timestamps in ``zone`` and flag the documents that changed.

    Documents with a non-null ``corrected`` are left unchanged, so the job is idempotent and can be
    rerun on its own output, even with newer documents added.
    """
    if "corrected" not in documents.columns:
        documents = documents.withColumn("corrected", F.lit(None).cast("boolean"))
    is_pending = F.col("corrected").isNull()
    dep_time, arr_time = (
        F.when(is_pending, true_instant(name, zone)).otherwise(F.col(name))
        for name in ("dep_time", "arr_time")
    )
    changed = (dep_time != F.col("dep_time")) | (arr_time != F.col("arr_time"))
    return documents.withColumns(
        {
            "dep_time": dep_time,
            "arr_time": arr_time,
            "corrected": F.coalesce("corrected", changed),
        }
    )


def copy_index(documents: DataFrame, path: str) -> DayTable:
    """Write documents partitioned by service day, so repairs rewrite only affected partitions."""
    with_day = documents.withColumn("service_day", service_day("dep_time"))
    index = DayTable(documents.sparkSession, path, with_day.schema)
    index.replace(with_day)
    return index


def find_stale_regions(documents: DataFrame, regions: Lookup) -> DataFrame:
    """Return documents whose station maps to a ``new_region`` that differs from ``dep_region``."""
    return add_region(documents, regions, None, "new_region").where(
        "new_region != dep_region"
    )


def repair_regions(index: DayTable, regions: Lookup) -> DataFrame:
    """Update stale regions in a stored index from the region lookup, and return the changes."""
    changes = scratch_table(
        find_stale_regions(index.read(), regions).selectExpr(
            "doc_id",
            "dep_station",
            "dep_region AS old_region",
            "new_region",
            "service_day",
        )
    )

    def update_regions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        joined = existing.join(
            incoming.select("doc_id", "new_region"), "doc_id", "left"
        )
        return joined.withColumn("dep_region", F.coalesce("new_region", "dep_region"))

    affected_days = index.merge(changes, update_regions)
    if stale_count := find_stale_regions(index.read(affected_days), regions).count():
        raise RuntimeError(f"{stale_count} documents still hold an outdated region")
    return changes.drop("service_day")


def reconcile(history: DataFrame, documents: DataFrame) -> DataFrame:
    """Count the runs per service day found only in the history, only in the index or in both."""
    history_keys = get_rows_with_service_day(history).select(
        *RUN_KEY, F.lit(False).alias("indexed")
    )
    index_keys = documents.select("train_id", service_day("dep_time"), F.lit(True))
    return (
        drop_blank(history_keys.union(index_keys), ["train_id"])
        .groupBy(*RUN_KEY)
        .agg(
            F.expr("bool_or(indexed) AS in_index"),
            F.expr("bool_or(NOT indexed) AS in_history"),
        )
        .groupBy("service_day")
        .agg(
            F.expr("count_if(in_index AND in_history) AS in_both"),
            F.expr("count_if(NOT in_index) AS history_only"),
            F.expr("count_if(NOT in_history) AS index_only"),
        )
        .withColumn("coverage", F.expr("try_divide(in_both, in_both + history_only)"))
    )


class DailyRollup:
    """Daily totals per region and category, updated incrementally as documents arrive in id order.

    A resent document can lower a maximum or move a run to another region, so updates are not
    additive. The latest document of each run is stored by day, and the partitions affected by a
    batch are re-aggregated. The high-water mark is written last, and every step is idempotent.
    """

    _RUNS = (
        "train_id string, dep_time timestamp, doc_id bigint, dep_region string, category string, "
        "arr_delay double, service_day date"
    )
    _TOTALS = (
        "service_day date, dep_region string, category string, runs bigint, measured bigint, "
        "total_delay double, max_arr_delay double"
    )
    _APPLIED = "applied_doc_id"

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self.runs = DayTable(spark, f"{path}/runs", StructType.fromDDL(self._RUNS))
        self.totals = DayTable(
            spark, f"{path}/totals", StructType.fromDDL(self._TOTALS)
        )

    def pending(self, documents: DataFrame) -> DataFrame:
        """Return the documents that have not been applied yet."""
        last_id = self.folder.read_note(self._APPLIED)
        return (
            documents
            if last_id is None
            else documents.where(F.col("doc_id") > int(last_id))
        )

    def apply(self, batch: DataFrame) -> None:
        """Apply one incremental batch, skipping documents that were already applied."""
        new_documents = self.pending(batch)
        max_doc_id = new_documents.agg(F.max("doc_id")).first()[0]
        if max_doc_id is None:
            return
        latest = get_latest_documents(
            new_documents, "dep_region", "category", "arr_delay"
        )
        with_day = latest.withColumn("service_day", service_day("dep_time"))
        affected_days = self.runs.upsert(with_day, DOCUMENT_KEY, ["doc_id"])
        self.totals.replace_days(
            self.runs.read(affected_days)
            .groupBy("service_day", "dep_region", "category")
            .agg(
                F.count("*").alias("runs"),
                F.count("arr_delay").alias("measured"),
                F.sum("arr_delay").alias("total_delay"),
                F.max("arr_delay").alias("max_arr_delay"),
            )
        )
        self.folder.write_note(self._APPLIED, str(max_doc_id))

    def catch_up(
        self, documents: DataFrame, num_batches: int = CATCH_UP_INCREMENTS
    ) -> None:
        """Process a backlog in roughly equal batches, so at most one is redone after a failure."""
        probabilities = [i / num_batches for i in range(1, num_batches)]
        for upper_bound in self.pending(documents).approxQuantile(
            "doc_id", probabilities, 0.01
        ):
            self.apply(documents.where(f"doc_id <= {int(upper_bound)}"))
        self.apply(documents)


@query
def deduplicate_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the index.

    One row per run. A restarted producer resends the day's runs, which inflates every count.
    """
    documents = read_table(spark, data_dir, "indexed_runs")
    deduped = deduplicate_documents(documents, get_output_dir(spark, "clean-index"))
    return deduped.select(
        *DOCUMENT_KEY, "doc_id", "arr_delay", "prediction", "copies", "revised"
    )


@query
def repair_winter_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the index with timestamps corrected for daylight saving time.

    One row per document. The fixed offset makes winter times an hour early.
    """
    corrected = correct_times(read_table(spark, data_dir, "indexed_runs"))
    stored = overwrite_table(corrected, get_output_dir(spark, "true-time-index"))
    return stored.select("doc_id", "dep_time", "arr_time", "corrected")


@query
def repair_index_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current region mapping to a copy of the index and return the changes.

    One row per changed document. A document keeps its region if its station is no longer mapped.
    """
    documents = read_table(spark, data_dir, "indexed_runs")
    index = copy_index(documents, get_output_dir(spark, "repaired-index"))
    return repair_regions(
        index, build_region_lookup(read_table(spark, data_dir, "station_regions"))
    )


@query
def reconcile_index_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the index against the history, counting matched, missing and extra runs.

    One row per service day. A drop in ``coverage`` indicates an ingest or scoring outage.
    """
    return reconcile(
        read_table(spark, data_dir, "run_history"),
        read_table(spark, data_dir, "indexed_runs"),
    )


@query
def refresh_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the dashboard's stored daily totals from the index.

    One row per service day, region and category. Each batch recomputes only the affected days.
    """
    rollup = DailyRollup(spark, get_output_dir(spark, "daily-rollup"))
    rollup.catch_up(read_table(spark, data_dir, "indexed_runs"))
    return rollup.totals.read()
