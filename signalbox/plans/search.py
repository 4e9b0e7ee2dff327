"""Searches and top-N queries over the indexed runs."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.text import ascii_lower
from signalbox.functions.times import HOUR, floor_time, format_iso
from signalbox.operators.documents import get_latest_documents, with_typed_times
from signalbox.operators.ranking import top_per_group, top_rows
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table

RESULT_COLUMNS = (
    "doc_id",
    "train_id",
    "category",
    "dep_region",
    "dep_station",
    "arr_station",
    "dep_time",
    "dep_delay",
    "arr_delay",
    "prediction",
)


@dataclass(frozen=True)
class RunFilter:
    """Optional filter criteria for runs. Bounds are inclusive, except for ``departs_before``.

    ``station`` is a substring match on either station name, ignoring ASCII case. Other string
    fields must match exactly.
    """

    train_id: str | None = None
    station: str | None = None
    regions: Sequence[str] | None = None
    categories: Sequence[str] | None = None
    departs_from: datetime | None = None
    departs_before: datetime | None = None
    min_dep_delay: float | None = None
    max_dep_delay: float | None = None
    min_arr_delay: float | None = None
    max_arr_delay: float | None = None

    def condition(self) -> Column:
        """Return a predicate that matches documents meeting all configured criteria."""
        if self.station is None:
            return self.comparisons()
        substring = ascii_lower(F.lit(self.station))
        origin = ascii_lower("dep_station")
        destination = ascii_lower("arr_station")
        return self.comparisons() & (
            origin.contains(substring) | destination.contains(substring)
        )

    def comparisons(self) -> Column:
        """Combine all predicates except ``station``. Parquet can use these to skip row groups."""
        filters = (
            ("train_id", operator.eq, self.train_id),
            ("dep_region", _is_among, self.regions),
            ("category", _is_among, self.categories),
            ("dep_time", operator.ge, self.departs_from),
            ("dep_time", operator.lt, self.departs_before),
            ("dep_delay", operator.ge, self.min_dep_delay),
            ("dep_delay", operator.le, self.max_dep_delay),
            ("arr_delay", operator.ge, self.min_arr_delay),
            ("arr_delay", operator.le, self.max_arr_delay),
        )
        predicates = [
            op(F.col(name), value) for name, op, value in filters if value is not None
        ]
        return reduce(operator.and_, predicates, F.lit(True))


def _is_among(column: Column, values: Sequence[str]) -> Column:
    return column.isin(list(values))


SAVED_SEARCHES = {
    "hub_late": RunFilter(
        station="zuvarella",
        min_arr_delay=15,
        max_arr_delay=120,
        departs_from=datetime(2024, 10, 1, tzinfo=UTC),
        departs_before=datetime(2024, 11, 1, tzinfo=UTC),
    ),
    "regional_start": RunFilter(
        regions=("Zuvaria", "Kraldonia", "Dorzania"),
        categories=("RL", "RX"),
        min_dep_delay=10,
    ),
    "one_train": RunFilter(train_id="80003"),
}


def run_searches(documents: DataFrame, searches: Mapping[str, RunFilter]) -> DataFrame:
    """Return one row per search and matching document, using one scan with predicate pushdown."""
    return _matches(documents, searches).select("search_name", *RESULT_COLUMNS)


def search_panels(
    scored_docs: DataFrame, searches: Mapping[str, RunFilter]
) -> DataFrame:
    """Aggregate each search's matches in an index by region, by category and by departure hour.

    Panels are rolled up from pre-aggregated rows to avoid duplicating documents for each panel.
    """
    hour = F.coalesce(F.substring(format_iso("hour"), 1, 13), F.lit("undated"))
    pre_aggregated = (
        _matches(with_typed_times(scored_docs), searches)
        .groupBy(
            "search_name",
            "dep_region",
            "category",
            floor_time("dep_time", HOUR).alias("hour"),
        )
        .agg(
            F.count("*").alias("documents"),
            F.count("arr_delay").alias("measured"),
            *(F.sum(name).alias(name) for name in ("arr_delay", "prediction")),
        )
        .withColumn("hour", hour)
    )
    panels = "stack(3, 'region', dep_region, 'category', category, 'hour', hour) AS (panel, bucket)"
    return (
        pre_aggregated.selectExpr("*", panels)
        .groupBy("search_name", "panel", "bucket")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("measured").alias("measured"),
            F.expr("try_divide(sum(arr_delay), sum(measured)) AS mean_arr_delay"),
            F.expr("sum(prediction) / sum(documents) AS mean_prediction"),
        )
    )


def _matches(documents: DataFrame, searches: Mapping[str, RunFilter]) -> DataFrame:
    matched = F.array(
        *(F.when(search.condition(), name) for name, search in searches.items())
    )
    return (
        documents.where(
            reduce(operator.or_, (search.comparisons() for search in searches.values()))
        )
        .withColumn("search_name", F.explode(matched))
        .where("search_name IS NOT NULL")
    )


def station_boards(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest departures from each station."""
    runs = get_latest_documents(
        documents, "dep_station", "arr_station", "arr_delay", "prediction"
    )
    latest = top_per_group(
        runs, ["dep_station"], limit, [F.desc("dep_time"), F.desc("doc_id")]
    )
    output_cols = (
        "doc_id",
        "train_id",
        "arr_station",
        "dep_time",
        "arr_delay",
        "prediction",
    )
    return latest.select("dep_station", "place", *output_cols)


def most_delayed(documents: DataFrame, limit: int = 100) -> DataFrame:
    """Return the runs with the largest arrival delay, based on each run's latest document."""
    detail_cols = ("category", "dep_station", "arr_station")
    runs = get_latest_documents(documents, *detail_cols, "arr_delay", "prediction")
    order_by = [F.desc("arr_delay"), "train_id", "dep_time"]
    return top_rows(runs.where("arr_delay IS NOT NULL"), limit, order_by).select(
        "place",
        "doc_id",
        "train_id",
        *detail_cols,
        "dep_time",
        "arr_delay",
        "prediction",
    )


def top_trains_by_total_delay(documents: DataFrame, limit: int = 10) -> DataFrame:
    """Return each region's top trains by total arrival delay. Early arrivals count as zero."""
    train_totals = (
        get_latest_documents(documents, "dep_region", "arr_delay")
        .where("arr_delay IS NOT NULL")
        .groupBy("dep_region", "train_id")
        .agg(
            F.count("*").alias("measured"),
            F.count_if(F.col("arr_delay") > LATE_MINUTES).alias("late_runs"),
            F.sum(F.greatest("arr_delay", F.lit(0.0))).alias("lost_minutes"),
        )
    )
    # Round so that equal totals stay tied regardless of floating-point summation order.
    order_by = [F.round("lost_minutes", 9).desc(), "train_id"]
    return top_per_group(train_totals, ["dep_region"], limit, order_by).select(
        "dep_region", "place", "train_id", "measured", "late_runs", "lost_minutes"
    )


@query
def search_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that match the saved searches.

    One row per search and document. For other searches, pass a ``RunFilter`` to ``run_searches``.
    """
    return run_searches(read_table(spark, data_dir, "indexed_runs"), SAVED_SEARCHES)


@query
def latest_runs_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a departure board for every station.

    Up to ten rows per station, latest first. Runs indexed more than once are deduplicated.
    """
    return station_boards(read_table(spark, data_dir, "indexed_runs"))


@query
def most_delayed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 runs by arrival delay.

    Runs are ranked by their latest indexed delay, so corrections supersede earlier values.
    """
    return most_delayed(read_table(spark, data_dir, "indexed_runs"))


@query
def worst_trains_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trains that contribute the most delay in each region.

    Up to ten rows per region, ranked by total delay minutes across each train's runs.
    """
    return top_trains_by_total_delay(read_table(spark, data_dir, "indexed_runs"))
