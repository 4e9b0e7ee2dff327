"""Maintenance of station names and the station-to-region mapping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.catalog import query
from signalbox.functions.aggregates import has_multiple_values
from signalbox.functions.text import fold_name
from signalbox.operators.dedupe import first_seen
from signalbox.operators.graph import connected_components
from signalbox.operators.lookup import salted_join
from signalbox.operators.project import drop_blank
from signalbox.operators.regions import mapped_stations
from signalbox.operators.spelling import fuzzy_join, build_one_edit_edges
from signalbox.sources.tables import read_table, overwrite_table
from signalbox.workspace import materialise, get_output_dir

MAX_SUGGESTION_EDITS = 2

# Shorter names that differ by one letter are too often different stations.
MIN_TYPO_LENGTH = 8


def store_region_map(region_map: DataFrame, path: str) -> DataFrame:
    """Write one row per mapped station and return a per-station summary that flags conflicts."""
    overwrite_table(mapped_stations(region_map), path)
    return region_map.groupBy("station").agg(
        F.max_by("region_name", "entry_no").alias("region_name"),
        F.count("*").alias("entries"),
        has_multiple_values("region_name").alias("conflicting"),
    )


def station_usage(runs: DataFrame) -> DataFrame:
    """Count ``departures`` and ``arrivals`` per station and add its normalised name as ``word``."""
    stops = runs.selectExpr(
        "stack(2, dep_station, true, arr_station, false) AS (station, leaves)"
    )
    return (
        drop_blank(stops, ["station"])
        .groupBy("station")
        .agg(
            F.expr("count_if(leaves) AS departures"),
            F.expr("count_if(NOT leaves) AS arrivals"),
        )
        .withColumn("word", fold_name("station"))
    )


def suggest_regions(
    runs: DataFrame, region_map: DataFrame, max_edits: int = MAX_SUGGESTION_EDITS
) -> DataFrame:
    """Return unmapped stations, each with its closest mapped station within ``max_edits``."""
    mapped = mapped_stations(region_map)
    unmapped = materialise(station_usage(runs).join(mapped, "station", "left_anti"))
    candidates = mapped.select(
        fold_name("station").alias("known"),
        F.col("station").alias("suggested_station"),
        F.col("region_name").alias("suggested_region"),
    )
    vocabulary = first_seen(candidates, ["known"], ["suggested_station"])
    matches = fuzzy_join(unmapped.select("station", "word"), vocabulary, max_edits)
    closest = first_seen(
        matches.drop("word", "known"), ["station"], ["edits", "suggested_station"]
    )
    return unmapped.drop("word").join(closest, "station", "left")


def group_spellings(runs: DataFrame) -> DataFrame:
    """Map each station name to the most frequent spelling in its connected component.

    Names are linked if their normalised forms are equal, or are long enough and one edit apart. The
    graph is built over distinct normalised names, so variants that normalise equally add no edges.
    """
    names = materialise(
        station_usage(runs).selectExpr(
            "station", "departures + arrivals AS mentions", "word"
        )
    )
    nodes = names.where(F.length("word") >= MIN_TYPO_LENGTH).select("word").distinct()
    components = connected_components(build_one_edit_edges(nodes)).withColumnRenamed(
        "node", "word"
    )
    # A name that normalises to an empty string has no letters or digits, so using it as the
    # cluster key cannot collide with a normalised name.
    clustered = materialise(
        names.join(components, "word", "left").selectExpr(
            "station",
            "mentions",
            "coalesce(component, nullif(word, ''), station) AS family",
        )
    )
    canonical_names = clustered.groupBy("family").agg(
        F.expr("min_by(station, struct(-mentions, station)) AS main_name"),
        F.count("*").alias("spellings"),
    )
    return salted_join(clustered, canonical_names, ["family"]).drop("family")


@query
def unmapped_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that need to be added to the region map.

    One row per unmapped station, with its traffic and the closest matching mapped name.
    """
    return suggest_regions(
        read_table(spark, data_dir, "run_history"),
        read_table(spark, data_dir, "station_regions"),
    )


@query
def station_name_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every spelling of a station name to its canonical spelling.

    One row per spelling. Join it to a report to avoid counting variants as separate stations.
    """
    stations = group_spellings(read_table(spark, data_dir, "run_history"))
    return overwrite_table(stations, get_output_dir(spark, "stations"))
