"""Top-N selection, globally or per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signalbox.functions.columns import ColumnOrName


def preview(df: DataFrame, limit: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``limit`` rows. Each task keeps only that many, avoiding a full sort."""
    return df.orderBy(*order_by).limit(limit)


def top_rows(df: DataFrame, limit: int, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Return the top ``limit`` rows, with a 1-based rank in ``place``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return preview(df, limit, order_by).withColumn("place", rank)


def top_per_group(
    df: DataFrame, keys: Sequence[str], limit: int, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``place``.

    Spark rewrites the row number filter as a map-side group limit, so each task shuffles at most
    ``limit`` rows per group, even for skewed keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).where(F.col("place") <= limit)
