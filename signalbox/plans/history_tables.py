"""Profiling, day-partitioned storage and upserts for the run history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signalbox.catalog import query
from signalbox.functions.numbers import lenient_double, lenient_int, strict_int
from signalbox.functions.text import empty_to_null
from signalbox.functions.times import feed_day, parse_feed_time
from signalbox.operators.dedupe import last_seen
from signalbox.operators.feed import FEED_ORDER, RUN_KEY, valid_lines
from signalbox.operators.history import get_latest_runs
from signalbox.operators.project import drop_blank
from signalbox.schemas import RUN_FIELDS
from signalbox.sources.day_table import DayTable
from signalbox.sources.tables import read_table, pad_with_default_rows
from signalbox.workspace import get_output_dir

RUN_RECORD_SCHEMA = (
    "train_id string, service_day date, category string, dep_station string, arr_station string, "
    "dep_delay int, arr_delay int, measures string, outcome string, polled_at timestamp, "
    "line_id bigint"
)


def profile_columns(history: DataFrame) -> DataFrame:
    """Count missing and parseable values per run field, and infer the narrowest type that fits.

    Values are grouped and counted first, so each distinct value is parsed once.
    """
    unpivoted = history.unpivot([], list(RUN_FIELDS), "column_name", "text")
    value_counts = unpivoted.groupBy(
        "column_name", empty_to_null("text").alias("text")
    ).count()

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    metrics = {
        "missing": count_where(F.col("text").isNull()),
        "distinct_values": F.count("text"),
        "strict_integers": count_where(strict_int("text").isNotNull()),
        "loose_integers": count_where(lenient_int("text").isNotNull()),
        "numbers": count_where(lenient_double("text").isNotNull()),
        "feed_times": count_where(parse_feed_time("text").isNotNull()),
        "max_length": F.coalesce(F.max(F.length("text")), F.lit(0)),
        "present": count_where(F.col("text").isNotNull()),
    }
    inferred_type = """CASE present WHEN 0 THEN 'string' WHEN strict_integers THEN 'int'
                                    WHEN numbers THEN 'double' ELSE 'string' END"""
    return (
        pad_with_default_rows(value_counts, [(field, None, 0) for field in RUN_FIELDS])
        .groupBy("column_name")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .withColumn("inferred_type", F.expr(inferred_type))
        .drop("present")
    )


def store_history(history: DataFrame, path: str) -> DayTable:
    """Overwrite the table at ``path`` with the typed history, partitioned by service day."""
    typed_cols = {name: empty_to_null(name).alias(name) for name in RUN_FIELDS} | {
        "train_id": strict_int("train_id").alias("train_number"),
        "dep_delay": strict_int("dep_delay").alias("dep_delay"),
        "arr_delay": strict_int("arr_delay").alias("arr_delay"),
    }
    rows = history.select(
        "row_id", feed_day("dep_time").alias("service_day"), *typed_cols.values()
    )
    table = DayTable(history.sparkSession, path, rows.schema, one_pass=True)
    table.replace(rows)
    return table


def run_records(spark: SparkSession, path: str) -> DayTable:
    """Return the table with one current record per run. Feed records track their source line."""
    return DayTable(spark, path, StructType.fromDDL(RUN_RECORD_SCHEMA), one_pass=True)


def _record_values() -> dict[str, Column]:
    string_cols = ("category", "dep_station", "arr_station", "measures")
    return {name: empty_to_null(name) for name in string_cols} | {
        name: lenient_int(name) for name in ("dep_delay", "arr_delay")
    }


def seed_run_records(history: DataFrame, records: DayTable) -> None:
    """Overwrite ``records`` with the latest history row for each run."""
    metadata_exprs = (
        "'kept' AS outcome",
        "timestamp(NULL) AS polled_at",
        "bigint(NULL) AS line_id",
    )
    runs = get_latest_runs(history, wide=True, **_record_values())
    records.replace(runs.selectExpr("*", *metadata_exprs))


def upsert_run_records(lines: DataFrame, records: DayTable) -> None:
    """Upsert each run's record from its latest feed line, rewriting only the affected partitions.

    Records track their source line, so replaying the same or an older feed changes nothing.
    """
    value_cols = _record_values()
    feed_rows = drop_blank(valid_lines(lines), ["train_id"]).select(
        *RUN_KEY, *FEED_ORDER, *value_cols
    )
    updates = last_seen(feed_rows, RUN_KEY, FEED_ORDER).withColumns(value_cols)

    def merge_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        combined = existing.unionByName(
            incoming.withColumn("outcome", F.lit("inserted"))
        )
        latest = last_seen(
            combined, RUN_KEY, FEED_ORDER, seeded=F.expr("max(outcome != 'inserted')")
        )
        outcome = "if(line_id IS NULL, 'kept', if(seeded, 'replaced', 'inserted'))"
        return latest.withColumn("outcome", F.expr(outcome))

    records.merge(updates, merge_records)


@query
def history_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and validity of each history column.

    One row per field. Check it before training, which excludes rows with unparseable numbers.
    """
    return profile_columns(read_table(spark, data_dir, "run_history"))


@query
def merge_feed_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the history and return one record per run.

    A record's ``outcome`` says whether it was kept from the history, inserted or replaced.
    """
    records = run_records(spark, get_output_dir(spark, "run-records"))
    if not records.is_seeded():
        seed_run_records(read_table(spark, data_dir, "run_history"), records)
    upsert_run_records(read_table(spark, data_dir, "feed_lines"), records)
    return records.read().drop(*FEED_ORDER)
