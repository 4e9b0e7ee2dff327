"""Read the manually maintained station-to-region mapping, stored as a single JSON object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_region_map(spark: SparkSession, path: str) -> DataFrame:
    """Read the mapping as ``(entry_no, station, region_name)`` rows, keeping duplicate keys."""
    entries = F.from_json("value", "map<string, string>", {"mode": "FAILFAST"})
    return (
        spark.read.text(path, wholetext=True)
        .select(F.posexplode(entries))
        .selectExpr("pos + 1L AS entry_no", "key AS station", "value AS region_name")
    )
