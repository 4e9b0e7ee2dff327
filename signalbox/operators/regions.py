"""Station-to-region lookup.

The mapping is maintained manually and may contain duplicate stations. The last entry takes
precedence; if its region is null, the station is unmapped. Names must match exactly.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.operators.lookup import Lookup
from signalbox.schemas import UNKNOWN_REGION


def mapped_stations(entries: DataFrame) -> DataFrame:
    """Return the latest ``(station, region_name)`` per station, excluding unmapped stations."""
    latest = entries.groupBy("station").agg(
        F.max_by("region_name", "entry_no").alias("region_name")
    )
    return latest.where(F.col("region_name").isNotNull())


def build_region_lookup(entries: DataFrame) -> Lookup:
    """Build a region lookup, deduplicated by station to prevent join fan-out."""
    return Lookup.measure(entries).narrow(mapped_stations)


def add_region(
    runs: DataFrame,
    regions: Lookup,
    default: str | None = UNKNOWN_REGION,
    output_col: str = "dep_region",
) -> DataFrame:
    """Add the region of each run's departure station, using ``default`` for unmapped stations."""
    departure_lookup = regions.narrow(lambda df: df.toDF("dep_station", output_col))
    joined = departure_lookup.join(runs, ["dep_station"])
    return joined.select(
        *runs.columns, F.coalesce(output_col, F.lit(default)).alias(output_col)
    )
