"""Interactions between runs: network load, turnarounds and connections.

Each run is represented by its latest document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.times import MINUTE, to_micros, shift, utc_day
from signalbox.operators.documents import get_latest_documents
from signalbox.operators.graph import find_roots
from signalbox.operators.history import ROUTE_KEY
from signalbox.operators.lookup import salted_join
from signalbox.operators.project import drop_blank
from signalbox.operators.temporal import (
    as_of_join,
    count_pairs_in_window,
    count_open_intervals_at_starts,
)
from signalbox.schemas import LATE_MINUTES
from signalbox.sources.tables import read_table
from signalbox.workspace import scratch_table

MIN_TURNAROUND = MINUTE
MAX_TURNAROUND = 60 * MINUTE
MIN_TRANSFER_TIME = 5 * MINUTE
MAX_TRANSFER_TIME = 30 * MINUTE

# Approximately the largest delay that can be added to a timestamp without overflow.
_UNBOUNDED_MINUTES = 10**11


def daily_peak_concurrency(documents: DataFrame) -> DataFrame:
    """Return the peak number of concurrent trains per region and UTC day, and its earliest time.

    Uses actual times, with delays truncated to whole minutes. A missing arrival delay falls back
    to the departure delay.
    """

    def add_delay(time_col: str, delay: str) -> Column:
        minutes = f"bigint(least(greatest({delay}, -{_UNBOUNDED_MINUTES}), {_UNBOUNDED_MINUTES}))"
        return F.expr(
            f"timestamp_micros(unix_micros({time_col}) + {minutes} * {to_micros(MINUTE)})"
        )

    runs = get_latest_documents(
        documents, "dep_region", "dep_delay", "arr_time", "arr_delay"
    )
    intervals = runs.select(
        "dep_region",
        add_delay("dep_time", "dep_delay").alias("starts_at"),
        add_delay("arr_time", "coalesce(arr_delay, dep_delay)").alias("ends_at"),
    ).where("ends_at > starts_at")
    return (
        count_open_intervals_at_starts(intervals, ["dep_region"])
        .groupBy("dep_region", utc_day("at").alias("utc_day"))
        .agg(
            F.max("open_spans").alias("peak_trains"),
            F.expr("min_by(at, struct(-open_spans, at)) AS peak_at"),
        )
    )


def match_inbounds(documents: DataFrame, only: Column | None = None) -> DataFrame:
    """Add ``inbound``: the latest arrival on the reverse route within the turnaround window.

    ``only`` filters the departures to match; all runs remain inbound candidates.
    """
    runs = scratch_table(
        get_latest_documents(
            documents, *ROUTE_KEY, "dep_delay", "arr_time", "arr_delay"
        )
    )
    after_departure = F.timestamp_micros(F.unix_micros("dep_time") + 1)
    inbounds = runs.select(
        F.col("arr_station").alias("dep_station"),
        F.col("dep_station").alias("arr_station"),
        F.greatest(shift("arr_time", MIN_TURNAROUND), after_departure).alias(
            "opens_at"
        ),
        F.expr("struct(arr_time AS made_at, doc_id, arr_delay) AS offer"),
    )
    departures = runs.select(*ROUTE_KEY, "doc_id", "dep_time", "dep_delay")
    if only is not None:
        departures = departures.where(only)
    matched = as_of_join(departures, inbounds, ROUTE_KEY, "dep_time", MAX_TURNAROUND)
    return matched.withColumnRenamed("offer", "inbound")


def propagated_delays(documents: DataFrame) -> DataFrame:
    """Compute the part of each run's departure delay attributable to a late inbound arrival."""
    turnaround = (
        f"(unix_micros(dep_time) - unix_micros(inbound.made_at)) / {to_micros(MINUTE)}"
    )
    return (
        match_inbounds(documents)
        .withColumn("turnaround", F.expr(turnaround))
        .withColumn("overrun", F.expr("inbound.arr_delay - turnaround"))
        .selectExpr(
            "doc_id",
            "inbound.doc_id AS inbound_doc_id",
            "turnaround",
            "if(overrun IS NULL, NULL, greatest(least(dep_delay, overrun), 0)) AS inherited_delay",
        )
    )


def trace_delay_chains(documents: DataFrame) -> DataFrame:
    """Link late departures to their late inbound runs and find the root of each chain."""
    edges = (
        match_inbounds(documents, only=F.col("dep_delay") > LATE_MINUTES)
        .where(F.col("inbound.arr_delay") > LATE_MINUTES)
        .selectExpr("doc_id AS node", "inbound.doc_id AS parent")
    )
    chains = find_roots(edges)
    affected_counts = chains.groupBy("root").agg(F.count("*").alias("root_affected"))
    return salted_join(chains, affected_counts, ["root"]).selectExpr(
        "node AS doc_id",
        "parent AS cause_doc_id",
        "root AS root_doc_id",
        "int(hops) AS hops",
        "root_affected",
    )


def count_missed_connections(documents: DataFrame) -> DataFrame:
    """Count scheduled connections per station, and those missed because of delays."""

    def delay_to_micros(delay_col: str) -> Column:
        return F.rint(F.col(delay_col) * to_micros(MINUTE)).alias("level")

    latest = get_latest_documents(
        documents, *ROUTE_KEY, "dep_delay", "arr_time", "arr_delay", wide=True
    )
    runs = scratch_table(latest)
    window_start = shift("arr_time", MIN_TRANSFER_TIME)
    arrivals = drop_blank(runs.where("arr_delay IS NOT NULL"), ["arr_station"]).select(
        F.col("arr_station").alias("station"),
        window_start.alias("at"),
        delay_to_micros("arr_delay"),
    )
    dep_time = F.col("dep_time")
    departures = drop_blank(runs, ["dep_station"]).select(
        F.col("dep_station").alias("station"),
        dep_time.alias("at"),
        delay_to_micros("dep_delay"),
    )
    window_size = MAX_TRANSFER_TIME - MIN_TRANSFER_TIME
    counts = count_pairs_in_window(
        arrivals, departures, ["station"], window_size, relative=True
    )
    return counts.selectExpr(
        "station",
        "pairs AS connections",
        "below AS missed",
        "below / pairs AS missed_share",
    )


@query
def trains_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily peak number of concurrent trains in each region.

    One row per region and UTC day, based on actual times, as a measure of required capacity.
    """
    return daily_peak_concurrency(read_table(spark, data_dir, "indexed_runs"))


@query
def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the part of each departure delay caused by a late inbound train.

    One row per run, with nulls if no train arrived on the reverse route in the preceding hour.
    """
    return propagated_delays(read_table(spark, data_dir, "indexed_runs"))


@query
def knock_on_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each propagated delay back to its root run.

    One row per affected run. Roots with a large ``root_affected`` benefit most from buffer time.
    """
    return trace_delay_chains(read_table(spark, data_dir, "indexed_runs"))


@query
def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and share of missed connections at each station.

    One row per station. Any departure 5 to 30 minutes after an arrival counts as a connection.
    """
    return count_missed_connections(read_table(spark, data_dir, "indexed_runs"))
